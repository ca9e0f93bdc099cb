"""Plan shape of every report: the work stays in the JVM and is partitioned.

No cartesian product, no row-at-a-time Python UDF, and no window without a partition key (which
would pull a whole table into one task). Filters on the gate log's date reach the Parquet scan.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from peerlytics.plans import reports
from tests.conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs of a physical plan without a partition key: the spec then starts with an
    ordering (``... ASC NULLS FIRST``) or directly with its frame."""
    spec = re.compile(r"windowspecdefinition\((specifiedwindowframe|[^,()]*(ASC|DESC) NULLS)")
    return [line for line in plan.splitlines() if spec.search(line)]


BATCH_REPORTS = [name for name in reports.reference_names() if hasattr(reports, f"run_{name}")]


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_plan_is_partitioned_and_jvm_side(spark, name):
    plan = plan_text(getattr(reports, f"run_{name}")(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not unpartitioned_windows(plan)


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    whole = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    keyed = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 3).orderBy("id")))
    assert unpartitioned_windows(plan_text(whole)) and not unpartitioned_windows(plan_text(keyed))


def test_date_filters_reach_the_scan(spark):
    plan = plan_text(reports.run_frequent_leavers(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "time_tracking" in line]
    assert scans and all("GreaterThanOrEqual(date" in s and "LessThanOrEqual(date" in s for s in scans)


def test_rows_of_a_busy_reviewer_are_not_brought_together_to_look_up_the_name(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "2000")
    try:
        assert "hashpartitioning(checking_peer_nickname" not in plan_text(reports.run_validate_references(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set(threshold, before)


def test_gate_rows_are_sorted_but_not_hashed(spark):
    assert "HashAggregate" not in plan_text(reports.run_campus_absences(spark, data_dir("sf0.001")))


def test_time_away_hashes_only_its_sums(spark):
    assert plan_text(reports.run_time_away(spark, data_dir("sf0.001"))).count("HashAggregate(") <= 2
