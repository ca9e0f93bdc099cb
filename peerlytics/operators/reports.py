"""Summary reports that combine several fact tables.

Each report unions narrow per-source aggregates into one wide shape and sums them in a single
final aggregation. That replaces a chain of wide joins with one shuffle of small, already
combined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.operators.outcomes import FAILURE, PENDING, SUCCESS, check_outcomes
from peerlytics.operators.points import points_change
from peerlytics.operators.progress import xp_by_task
from peerlytics.schema import STATE_ENTRY, STATUS_FAILURE, STATUS_START, STATUS_SUCCESS
from peerlytics.sources.tables import SchoolTables


def _shape(df: DataFrame, key: str, columns: dict[str, str], values: dict[str, F.Column]) -> DataFrame:
    """``df`` projected to the key plus every report column, zero / null where not provided."""
    return df.select(
        F.col(key).alias(key),
        *[values.get(name, F.lit(None).cast(dtype)).cast(dtype).alias(name) for name, dtype in columns.items()],
    )


def peer_progress_report(db: SchoolTables) -> DataFrame:
    """One row per peer: checks, passed_tasks, total_xp, points_change and last_check."""
    cols = {"checks": "long", "passed_tasks": "long", "total_xp": "long", "points_change": "long", "last_check": "date"}
    per_task = (
        check_outcomes(db)
        .where(F.col("peer").isNotNull())
        .groupBy("peer", "task")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bool_or(F.col("outcome") == SUCCESS).alias("passed"),
            F.max("day").alias("last"),
        )
    )
    per_peer_checks = per_task.groupBy("peer").agg(
        F.sum("n").alias("checks"),
        F.count_if(F.col("passed") & F.col("task").isNotNull()).alias("passed_tasks"),
        F.max("last").alias("last_check"),
    )
    xp = xp_by_task(db).where(F.col("peer").isNotNull()).groupBy("peer").agg(F.sum(F.col("xp").cast("long")).alias("xp"))
    points = points_change(db.transferred_points)
    parts = (
        _shape(per_peer_checks, "peer", cols, {
            "checks": F.col("checks"), "passed_tasks": F.col("passed_tasks"), "last_check": F.col("last_check")})
        .unionByName(_shape(xp, "peer", cols, {"total_xp": F.col("xp")}))
        .unionByName(_shape(points, "peer", cols, {"points_change": F.col("points_change")}))
    )
    combined = parts.groupBy("peer").agg(
        F.sum("checks").alias("checks"),
        F.sum("passed_tasks").alias("passed_tasks"),
        F.sum("total_xp").alias("total_xp"),
        F.sum("points_change").alias("points_change"),
        F.max("last_check").alias("last_check"),
    )
    peers = db.peers.select(F.col("nickname").alias("peer")).distinct()
    return peers.join(combined, "peer", "left").select(
        "peer",
        F.coalesce("checks", F.lit(0)).cast("long").alias("checks"),
        F.coalesce("passed_tasks", F.lit(0)).cast("long").alias("passed_tasks"),
        F.coalesce("total_xp", F.lit(0)).cast("long").alias("total_xp"),
        F.coalesce("points_change", F.lit(0)).cast("long").alias("points_change"),
        F.col("last_check").cast("date").alias("last_check"),
    )


def daily_school_summary(db: SchoolTables) -> DataFrame:
    """Per day: checks made, passed, failed and pending; XP awarded; distinct visitors."""
    entries = db.time_tracking.where(F.col("state") == STATE_ENTRY)
    return daily_totals(check_outcomes(db), db.xp, entries.select(F.col("date").alias("day"), F.col("peer_nickname").alias("peer")))


def daily_totals(checks: DataFrame, xp: DataFrame, visits: DataFrame) -> DataFrame:
    """The daily summary of ``checks`` (check_id, day, outcome), XP awards and ``visits`` (day, peer)."""
    cols = {"checks": "long", "successes": "long", "failures": "long", "pending": "long", "xp_awarded": "long",
            "visitors": "long"}
    outcome = F.col("outcome")
    per_day_checks = checks.groupBy("day").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(outcome == SUCCESS).alias("successes"),
        F.count_if(outcome == FAILURE).alias("failures"),
        F.count_if(outcome == PENDING).alias("pending"),
    )
    awarded = xp.join(checks.select("check_id", "day"), "check_id").groupBy("day").agg(
        F.sum(F.col("num_xp_received").cast("long")).alias("xp"))
    # Every entry date gets a row; a distinct count ignores null peers, and repeats of a row
    # cannot change it, so one aggregation over one scan gives both the days and the visitors.
    visitors = visits.groupBy("day").agg(F.count_distinct("peer").alias("visitors"))
    parts = (
        _shape(per_day_checks, "day", cols, {c: F.col(c) for c in ("checks", "successes", "failures", "pending")})
        .unionByName(_shape(awarded, "day", cols, {"xp_awarded": F.col("xp")}))
        .unionByName(_shape(visitors, "day", cols, {"visitors": F.col("visitors")}))
    )
    return parts.groupBy("day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def reviewer_load(db: SchoolTables) -> DataFrame:
    """Review workload per reviewer and month of the check date.

    Columns: reviewer, month (first day), started (distinct P2P Start rows of the reviewer),
    finished (distinct verdict rows of the reviewer), left_open (checks the reviewer started that
    have no P2P verdict from anyone) and share (started / all Starts of the month, a double).
    Rows without a reviewer or a known check are left out; exact repeats count once.

    The month totals are one small aggregate joined back on the month, rather than a window over
    the month, which would put every reviewer of a month into one task.
    """
    p2p = db.p2p.where(F.col("checking_peer_nickname").isNotNull() & F.col("check_id").isNotNull()).distinct()
    months = db.checks.select(F.col("id").alias("check_id"), F.trunc("check_date", "month").alias("month"))
    closed = p2p.where(F.col("p2p_check_status").isin(STATUS_SUCCESS, STATUS_FAILURE)).select("check_id").distinct()
    rows = p2p.join(months, "check_id").join(closed.withColumn("_closed", F.lit(True)), "check_id", "left")
    status = F.col("p2p_check_status")
    per_reviewer = rows.groupBy(F.col("checking_peer_nickname").alias("reviewer"), "month").agg(
        F.count_if(status == STATUS_START).alias("started"),
        F.count_if(status.isin(STATUS_SUCCESS, STATUS_FAILURE)).alias("finished"),
        F.count_distinct(F.when((status == STATUS_START) & F.col("_closed").isNull(), F.col("check_id"))).alias("left_open"),
    )
    totals = per_reviewer.groupBy("month").agg(F.sum("started").alias("_month_starts"))
    return per_reviewer.join(totals, "month").select(
        "reviewer",
        "month",
        F.col("started").cast("long").alias("started"),
        F.col("finished").cast("long").alias("finished"),
        F.col("left_open").cast("long").alias("left_open"),
        F.when(F.col("_month_starts") > 0, F.col("started") / F.col("_month_starts")).alias("share"),
    )
