"""Whole-table validation: each rule returns (table_name, row_key, rule), one row per violation.

The school's constraints and guard triggers are expressed as set operations over whole tables:
column rules are one scan per table, key rules are map-side-combined aggregates, references and
ordering guards are anti joins against per-check aggregates (one row per key on the right side,
so a hot key on the left never multiplies rows).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.functions.columns import day_key, gate_rows, violations
from peerlytics.operators.outcomes import SUCCESS, check_outcomes, eligible_checks
from peerlytics.schema import (
    MAX_NAME_LENGTH,
    PRIMARY_KEYS,
    REFERENCES,
    REQUIRED_COLUMNS,
    SELF_REFERENCES,
    STAGE_KEYS,
    STATE_ENTRY,
    STATE_EXIT,
    STATUS_COLUMNS,
    STATUS_FAILURE,
    STATUS_START,
    STATUS_SUCCESS,
    STATUSES,
    TABLES,
    text_columns,
)
from peerlytics.session import materialize
from peerlytics.sources.tables import SchoolTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_rules(table: str) -> list[tuple[str, F.Column]]:
    """(rule, broken) pairs checked on each row of ``table`` on its own. A comparison involving
    null passes, as in a SQL CHECK constraint."""
    rules: list[tuple[str, F.Column]] = []
    for col in REQUIRED_COLUMNS[table]:
        rules.append(("null_value", F.col(col).isNull()))
    if table in STATUS_COLUMNS:
        rules.append(("bad_status", ~F.col(STATUS_COLUMNS[table]).isin(*STATUSES)))
    for col in text_columns(table):
        rules.append(("too_long", F.length(col) > MAX_NAME_LENGTH))
    if table == "time_tracking":
        rules.append(("bad_state", ~F.col("state").isin(STATE_ENTRY, STATE_EXIT)))
    if table in SELF_REFERENCES:
        left, right, name = SELF_REFERENCES[table]
        rules.append((name, F.col(left) == F.col(right)))
    return rules


def broken_rules(table: str) -> F.Column:
    """Array of the distinct names of the column rules a row breaks (empty when none)."""
    checks = [F.when(F.coalesce(broken, F.lit(False)), F.lit(rule)) for rule, broken in column_rules(table)]
    return F.array_distinct(F.array_compact(F.array(*checks)))


def _column_violations(df: DataFrame, table: str) -> DataFrame:
    key = F.col(PRIMARY_KEYS[table])
    return df.select(key.alias("_key"), F.explode(broken_rules(table)).alias("_rule")).select(
        *violations(table, F.col("_key"), F.col("_rule"))
    )


def validate_columns(db: SchoolTables) -> DataFrame:
    """Rows whose own values break a declared rule: null_value, bad_status, too_long, bad_state,
    self_parent, self_transfer, self_friend, self_recommendation."""
    return _union([_column_violations(db.table(t), t) for t in TABLES]).distinct()


def _duplicate_keys(df: DataFrame, table: str) -> DataFrame:
    key = PRIMARY_KEYS[table]
    return (
        df.where(F.col(key).isNotNull())
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*violations(table, F.col(key), "duplicate_key"))
    )


def _unique_stage(df: DataFrame, table: str, cols: list[str], rule: str) -> DataFrame:
    """Rows whose unique key ``cols`` is shared with a row of another id; null keys never collide."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    clashes = keyed.groupBy(*cols).agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where(F.col("lo") != F.col("hi"))
    return keyed.join(clashes.select(*cols), cols, "left_semi").select(*violations(table, F.col("id"), rule))


def validate_keys(db: SchoolTables) -> DataFrame:
    """Primary key values held by two or more distinct rows, and rows sharing a stage unique key."""
    dups = [_duplicate_keys(db.table(t), t) for t in TABLES]
    stages = [_unique_stage(db.table(t), t, columns, f"unique_{t}_stage") for t, columns in STAGE_KEYS.items()]
    return _union(dups + stages).distinct()


def validate_references(db: SchoolTables) -> DataFrame:
    """Rows whose non-null foreign key names no parent row; the rule is ``fk_<column>``.

    Peers and tasks are looked up once for each name. Only the few unknown names are then joined with the
    rows, so that a busy peer's rows are never brought together in one task."""
    found = []
    for child, col, parent, parent_col in REFERENCES:
        keys = db.table(parent).select(F.col(parent_col).alias(col))
        rows = db.table(child).where(F.col(col).isNotNull())
        if parent in ("peers", "tasks"):
            unknown = materialize(rows.select(col).distinct().join(keys, col, "left_anti"), "unknown-names")
            missing = rows.join(unknown, col)
        else:
            missing = rows.join(keys, col, "left_anti")
        found.append(missing.select(*violations(child, F.col(PRIMARY_KEYS[child]), f"fk_{col}")))
    return _union(found).distinct()


def _first_success(db: SchoolTables) -> DataFrame:
    """Earliest passed check date per (peer, task)."""
    return (
        check_outcomes(db)
        .where((F.col("outcome") == SUCCESS) & F.col("peer").isNotNull() & F.col("task").isNotNull())
        .groupBy("peer", "task")
        .agg(F.min("day").alias("passed_on"))
    )


def validate_prerequisites(db: SchoolTables) -> DataFrame:
    """Checks of a task whose prerequisite the peer had not passed on or before the check date.

    A prerequisite that is no task of the curriculum counts as never passed."""
    parents = db.tasks.where(F.col("entry_condition").isNotNull()).select(
        F.col("name").alias("task_name"), F.col("entry_condition").alias("parent")
    )
    checks = db.checks.where(F.col("peer_nickname").isNotNull()).join(parents, "task_name")
    passed = _first_success(db).join(db.tasks.select(F.col("name").alias("task")), "task", "left_semi").select(
        F.col("peer").alias("peer_nickname"), F.col("task").alias("parent"), "passed_on"
    )
    late = checks.join(
        passed,
        (checks["peer_nickname"] == passed["peer_nickname"])
        & (checks["parent"] == passed["parent"])
        & (passed["passed_on"] <= checks["check_date"]),
        "left_anti",
    )
    return late.select(*violations("checks", F.col("id"), "prerequisite_not_passed")).distinct()


def _verdict_without_start(df: DataFrame, table: str, status: str) -> DataFrame:
    """Verdict rows with no Start of the same check and a lower id (the reviewer need not match)."""
    first_start = (
        df.where((F.col(status) == STATUS_START) & F.col("check_id").isNotNull())
        .groupBy("check_id")
        .agg(F.min("id").alias("first_start"))
    )
    verdicts = df.where(F.col(status).isin(STATUS_SUCCESS, STATUS_FAILURE))
    joined = verdicts.join(first_start, "check_id", "left")
    bad = joined.where(F.col("first_start").isNull() | (F.col("first_start") >= F.col("id")))
    return bad.select(*violations(table, F.col("id"), "verdict_without_start"))


def validate_review_order(db: SchoolTables) -> DataFrame:
    """P2P verdicts with no Start of the same check and a lower id."""
    return _verdict_without_start(db.p2p, "p2p", "p2p_check_status").distinct()


def validate_autotest_order(db: SchoolTables) -> DataFrame:
    """Verter rows on checks without a P2P Success, and Verter verdicts without an earlier Start."""
    passed = db.p2p.where(F.col("p2p_check_status") == STATUS_SUCCESS).select("check_id")
    no_success = db.verter.join(passed, "check_id", "left_anti").select(
        *violations("verter", F.col("id"), "no_p2p_success")
    )
    no_start = _verdict_without_start(db.verter, "verter", "verter_check_status")
    return no_success.unionByName(no_start).distinct()


def validate_xp_cap(db: SchoolTables) -> DataFrame:
    """XP awards above the maximum XP of the check's task; equality passes."""
    checks = db.checks.select(F.col("id").alias("check_id"), "task_name")
    tasks = db.tasks.select(F.col("name").alias("task_name"), "max_xp")
    over = db.xp.join(checks, "check_id").join(tasks, "task_name").where(F.col("num_xp_received") > F.col("max_xp"))
    return over.select(*violations("xp", F.col("id"), "xp_over_cap")).distinct()


def validate_xp_eligibility(db: SchoolTables) -> DataFrame:
    """XP awards whose check is missing or has not passed both review stages."""
    return (
        db.xp.join(eligible_checks(db), "check_id", "left_anti")
        .select(*violations("xp", F.col("id"), "check_not_passed"))
        .distinct()
    )


def audit_stages(db: SchoolTables) -> DataFrame:
    """Checks with malformed stages: no_p2p_stage, several_p2p_starts, several_p2p_verdicts,
    several_verter_starts, several_verter_verdicts, open_review_twice."""
    p2p = db.p2p.distinct()
    verter = db.verter.distinct()
    verdict = [STATUS_SUCCESS, STATUS_FAILURE]
    ev = p2p.select("check_id", F.lit(True).alias("is_p2p"), F.col("p2p_check_status").alias("status")).unionByName(
        verter.select("check_id", F.lit(False).alias("is_p2p"), F.col("verter_check_status").alias("status"))
    )
    counts = ev.where(F.col("check_id").isNotNull()).groupBy("check_id").agg(
        F.count_if(F.col("is_p2p")).alias("p2p_rows"),
        F.count_if(F.col("is_p2p") & (F.col("status") == STATUS_START)).alias("p2p_starts"),
        F.count_if(F.col("is_p2p") & F.col("status").isin(*verdict)).alias("p2p_verdicts"),
        F.count_if(~F.col("is_p2p") & (F.col("status") == STATUS_START)).alias("verter_starts"),
        F.count_if(~F.col("is_p2p") & F.col("status").isin(*verdict)).alias("verter_verdicts"),
    )
    per_check = db.checks.select(F.col("id").alias("check_id")).join(counts, "check_id", "left").na.fill(0)
    rules = [
        ("no_p2p_stage", F.col("p2p_rows") == 0),
        ("several_p2p_starts", F.col("p2p_starts") >= 2),
        ("several_p2p_verdicts", F.col("p2p_verdicts") >= 2),
        ("several_verter_starts", F.col("verter_starts") >= 2),
        ("several_verter_verdicts", F.col("verter_verdicts") >= 2),
    ]
    flagged = per_check.select(
        "check_id", F.explode(F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in rules]))).alias("rule")
    ).select(*violations("checks", F.col("check_id"), F.col("rule")))

    open_checks = per_check.where((F.col("p2p_starts") > 0) & (F.col("p2p_verdicts") == 0)).select("check_id")
    open_reviews = (
        p2p.where((F.col("p2p_check_status") == STATUS_START) & F.col("checking_peer_nickname").isNotNull())
        .join(open_checks, "check_id", "left_semi")
        .join(db.checks.select(F.col("id").alias("check_id"), "task_name", "peer_nickname"), "check_id")
        .where(F.col("task_name").isNotNull() & F.col("peer_nickname").isNotNull())
        .select("check_id", "task_name", "peer_nickname", "checking_peer_nickname")
        .distinct()
    )
    key = ["task_name", "peer_nickname", "checking_peer_nickname"]
    shared = open_reviews.groupBy(*key).agg(F.min("check_id").alias("lo"), F.max("check_id").alias("hi")).where(
        F.col("lo") != F.col("hi")
    )
    twice = open_reviews.join(shared.select(*key), key, "left_semi").select(
        *violations("checks", F.col("check_id"), "open_review_twice")
    )
    return flagged.unionByName(twice).distinct()


def audit_attendance(db: SchoolTables) -> DataFrame:
    """Peer-days whose gate log has unequal numbers of entries and exits."""
    return (
        gate_rows(db.time_tracking)
        .groupBy("peer_nickname", "date")
        .agg(
            F.count_if(F.col("state") == STATE_ENTRY).alias("entries"),
            F.count_if(F.col("state") == STATE_EXIT).alias("exits"),
        )
        .where(F.col("entries") != F.col("exits"))
        .select(*violations("time_tracking", day_key("peer_nickname", "date"), "unbalanced_day"))
    )


def reject_on_columns(df: DataFrame, table: str) -> DataFrame:
    """``df`` with a ``rules`` array column naming each column rule the row breaks."""
    return df.withColumn("rules", broken_rules(table))
