"""Runnable reports: each function reads the school tables under a folder and returns the report.

These are the entry points a scheduler or notebook calls: ``run_<report>(spark, folder)``. The
parameters of the parameterised reports default to the school's standard report settings and
can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from peerlytics.operators import attendance, curriculum, outcomes, points, progress, reports, retention, social, teaching, validation
from peerlytics.sources.tables import load_tables

# Standard parameters of the parameterised reports.
REPORT_DAY = dt.date(2024, 3, 15)
REPORT_AS_OF = dt.date(2024, 12, 29)
LEAVER_DAYS = 30
LEAVER_MORE_THAN = 1
EARLY_BEFORE = 9 * 3600
EARLY_TIMES = 3
BLOCK = "C"
BLOCK_1, BLOCK_2 = "C", "CPP"
PATTERN_1, PATTERN_2 = "C[0-9]+_.*", "CPP[0-9]+_.*"
TASK_1, TASK_2, TASK_3 = "C1_greeter", "C2_textkit", "C3_filetool"
ROOT_TASK = "C1_greeter"
LUCKY_RUN = 5


def run_check_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.check_outcomes(load_tables(spark, folder))


def run_net_points(spark: SparkSession, folder: str) -> DataFrame:
    return points.net_points(load_tables(spark, folder).transferred_points)


def run_net_points_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    return points.net_points_as_coded(load_tables(spark, folder).transferred_points)


def run_points_change(spark: SparkSession, folder: str) -> DataFrame:
    return points.points_change(load_tables(spark, folder).transferred_points)


def run_points_change_from_net(spark: SparkSession, folder: str) -> DataFrame:
    return points.points_change_from_net(load_tables(spark, folder).transferred_points)


def run_audit_points_ledger(spark: SparkSession, folder: str) -> DataFrame:
    db = load_tables(spark, folder)
    return points.audit_points_ledger(db.transferred_points, db.p2p, db.checks)


def run_xp_by_task(spark: SparkSession, folder: str) -> DataFrame:
    return progress.xp_by_task(load_tables(spark, folder))


def run_top_task_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return progress.top_task_per_day(load_tables(spark, folder))


def run_top_xp_peer(spark: SparkSession, folder: str) -> DataFrame:
    return progress.top_xp_peer(load_tables(spark, folder))


def run_block_finishers(spark: SparkSession, folder: str, block: str = BLOCK) -> DataFrame:
    return progress.block_finishers(load_tables(spark, folder), block)


def run_block_finishers_as_coded(spark: SparkSession, folder: str, block: str = BLOCK) -> DataFrame:
    return progress.block_finishers_as_coded(load_tables(spark, folder), block)


def run_block_participation(spark: SparkSession, folder: str, block1: str = BLOCK_1, block2: str = BLOCK_2) -> DataFrame:
    return progress.block_participation(load_tables(spark, folder), block1, block2)


def run_block_participation_as_coded(
    spark: SparkSession, folder: str, pattern1: str = PATTERN_1, pattern2: str = PATTERN_2
) -> DataFrame:
    return progress.block_participation_as_coded(load_tables(spark, folder), pattern1, pattern2)


def run_birthday_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return progress.birthday_outcomes(load_tables(spark, folder))


def run_birthday_outcomes_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    return progress.birthday_outcomes_as_coded(load_tables(spark, folder))


def run_passed_two_not_third(
    spark: SparkSession, folder: str, task1: str = TASK_1, task2: str = TASK_2, task3: str = TASK_3
) -> DataFrame:
    return progress.passed_two_not_third(load_tables(spark, folder), task1, task2, task3)


def run_passed_two_not_third_as_coded(
    spark: SparkSession, folder: str, task1: str = TASK_1, task2: str = TASK_2, task3: str = TASK_3
) -> DataFrame:
    return progress.passed_two_not_third_as_coded(load_tables(spark, folder), task1, task2, task3)


def run_lucky_days(spark: SparkSession, folder: str, n: int = LUCKY_RUN) -> DataFrame:
    return progress.lucky_days(load_tables(spark, folder), n)


def run_lucky_days_as_coded(spark: SparkSession, folder: str, n: int = LUCKY_RUN) -> DataFrame:
    return progress.lucky_days_as_coded(load_tables(spark, folder), n)


def run_peer_success_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return progress.peer_success_streaks(load_tables(spark, folder))


def run_prerequisite_depth(spark: SparkSession, folder: str) -> DataFrame:
    return curriculum.prerequisite_depth(load_tables(spark, folder).tasks)


def run_prerequisite_depth_as_coded(spark: SparkSession, folder: str, root: str = ROOT_TASK) -> DataFrame:
    return curriculum.prerequisite_depth_as_coded(load_tables(spark, folder).tasks, root)


def run_task_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    return curriculum.task_ancestors(load_tables(spark, folder).tasks)


def run_audit_task_tree(spark: SparkSession, folder: str) -> DataFrame:
    return curriculum.audit_task_tree(load_tables(spark, folder).tasks)


def run_recommended_reviewer(spark: SparkSession, folder: str) -> DataFrame:
    return social.recommended_reviewer(load_tables(spark, folder))


def run_recommended_reviewer_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    return social.recommended_reviewer_as_coded(load_tables(spark, folder))


def run_campus_absences(spark: SparkSession, folder: str) -> DataFrame:
    return attendance.campus_absences(load_tables(spark, folder))


def run_time_away(spark: SparkSession, folder: str) -> DataFrame:
    return attendance.time_away(load_tables(spark, folder))


def run_stayed_on_campus(spark: SparkSession, folder: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return attendance.stayed_on_campus(load_tables(spark, folder), day)


def run_stayed_on_campus_as_coded(spark: SparkSession, folder: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return attendance.stayed_on_campus_as_coded(load_tables(spark, folder), day)


def run_early_arrivals(spark: SparkSession, folder: str, before: int = EARLY_BEFORE, n: int = EARLY_TIMES) -> DataFrame:
    return attendance.early_arrivals(load_tables(spark, folder), before, n)


def run_early_arrivals_as_coded(
    spark: SparkSession, folder: str, before: int = EARLY_BEFORE, n: int = EARLY_TIMES
) -> DataFrame:
    return attendance.early_arrivals_as_coded(load_tables(spark, folder), before, n)


def run_frequent_leavers(
    spark: SparkSession,
    folder: str,
    days: int = LEAVER_DAYS,
    more_than: int = LEAVER_MORE_THAN,
    as_of: dt.date = REPORT_AS_OF,
) -> DataFrame:
    return attendance.frequent_leavers(load_tables(spark, folder), days, more_than, as_of)


def run_frequent_leavers_as_coded(
    spark: SparkSession,
    folder: str,
    days: int = LEAVER_DAYS,
    more_than: int = LEAVER_MORE_THAN,
    as_of: dt.date = REPORT_AS_OF,
) -> DataFrame:
    return attendance.frequent_leavers_as_coded(load_tables(spark, folder), days, more_than, as_of)


def run_early_entries_by_birth_month(spark: SparkSession, folder: str) -> DataFrame:
    return attendance.early_entries_by_birth_month(load_tables(spark, folder))


def run_dropout_risk(spark: SparkSession, folder: str) -> DataFrame:
    return retention.dropout_risk(load_tables(spark, folder))


def run_peer_progress_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peer_progress_report(load_tables(spark, folder))


def run_daily_school_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_school_summary(load_tables(spark, folder))


def run_reviewer_load(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reviewer_load(load_tables(spark, folder))


def run_open_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return teaching.open_tasks(load_tables(spark, folder))


def run_task_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return teaching.task_difficulty(load_tables(spark, folder))


def run_overturned_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return teaching.overturned_reviews(load_tables(spark, folder))


def run_curriculum_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return teaching.curriculum_funnel(load_tables(spark, folder))


def run_cohort_progress(spark: SparkSession, folder: str) -> DataFrame:
    return teaching.cohort_progress(load_tables(spark, folder))


def run_assign_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return social.assign_reviewers(load_tables(spark, folder))


def run_reviewer_reputation(spark: SparkSession, folder: str) -> DataFrame:
    return social.reviewer_reputation(load_tables(spark, folder))


def run_campus_peak(spark: SparkSession, folder: str) -> DataFrame:
    return teaching.campus_peak(load_tables(spark, folder))


def run_validate_columns(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_columns(load_tables(spark, folder))


def run_validate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_keys(load_tables(spark, folder))


def run_validate_references(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_references(load_tables(spark, folder))


def run_validate_prerequisites(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_prerequisites(load_tables(spark, folder))


def run_validate_review_order(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_review_order(load_tables(spark, folder))


def run_validate_autotest_order(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_autotest_order(load_tables(spark, folder))


def run_validate_xp_cap(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_xp_cap(load_tables(spark, folder))


def run_validate_xp_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_xp_eligibility(load_tables(spark, folder))


def run_audit_stages(spark: SparkSession, folder: str) -> DataFrame:
    return validation.audit_stages(load_tables(spark, folder))


def run_audit_attendance(spark: SparkSession, folder: str) -> DataFrame:
    return validation.audit_attendance(load_tables(spark, folder))


# Reference SQL: each report has a DuckDB statement over views named after the ten tables that
# states the same result independently of the Spark plan; the tests compare the two.
SQL_DIR = Path(__file__).with_name("sql")
SQL_FRAGMENTS = ("outcomes", "gate", "absences", "net_points", "points_change")
SQL_PARAMETERS = {
    "day": REPORT_DAY.isoformat(),
    "as_of": REPORT_AS_OF.isoformat(),
    "days_back": str(LEAVER_DAYS - 1),
    "more_than": str(LEAVER_MORE_THAN),
    "before": str(EARLY_BEFORE),
    "times": str(EARLY_TIMES),
    "block": BLOCK,
    "block1": BLOCK_1,
    "block2": BLOCK_2,
    "pattern1": PATTERN_1,
    "pattern2": PATTERN_2,
    "task1": TASK_1,
    "task2": TASK_2,
    "task3": TASK_3,
    "root": ROOT_TASK,
    "n": str(LUCKY_RUN),
}


def reference_sql(name: str) -> str:
    """The DuckDB reference statement of report ``name`` with the standard parameters."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for _ in range(3):
        for fragment in SQL_FRAGMENTS:
            key = "{" + fragment + "}"
            if key in text:
                text = text.replace(key, (SQL_DIR / f"_{fragment}.sql").read_text().strip())
    for key, value in SQL_PARAMETERS.items():
        text = text.replace("{" + key + "}", value)
    return text


def reference_names() -> list[str]:
    """Names of the reports that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
