"""Check outcomes: each check's stage flags reduced from the P2P and Verter event logs.

A check has a human review stage (P2P) and, for autotested tasks, an autotest stage (Verter).
Its outcome is ``failure`` if either stage failed; otherwise ``success`` if P2P succeeded and
Verter succeeded or never ran; otherwise ``pending``.

Both event logs are reduced to one row per check in a single aggregation over their union: the
flags are ``bool_or`` and ``min`` aggregates, which ignore exact repeated rows, so no dedup
shuffle is needed and the aggregation is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlytics.schema import STATUS_FAILURE, STATUS_START, STATUS_SUCCESS, STATUSES
from peerlytics.sources.tables import SchoolTables

SUCCESS, FAILURE, PENDING = "success", "failure", "pending"


def stage_events(p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """P2P and Verter rows in one shape: check_id, stage ('p2p' or 'verter'), status, time, id."""
    return p2p.select(
        "check_id", F.lit("p2p").alias("stage"), F.col("p2p_check_status").alias("status"), "time", "id"
    ).unionByName(
        verter.select(
            "check_id", F.lit("verter").alias("stage"), F.col("verter_check_status").alias("status"), "time", "id"
        )
    )


def stage_flags(p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """One row per check id seen in either log, with its stage flags.

    ``verter_valid`` counts only Verter rows with a known status (other text is ignored), while
    ``verter_rows`` counts every Verter row whatever its status.
    """
    return flags_by_check(stage_events(p2p, verter))


def flags_by_check(events: DataFrame, *more: Column) -> DataFrame:
    """The flags of :func:`stage_flags` from rows of :func:`stage_events`, with any further aggregates."""
    ev = events.where(F.col("check_id").isNotNull())
    is_p2p = F.col("stage") == "p2p"
    is_verter = F.col("stage") == "verter"
    st = F.col("status")
    return ev.groupBy("check_id").agg(
        F.min(F.when(is_p2p & (st == STATUS_START), F.col("time"))).alias("start_time"),
        F.bool_or(is_p2p & (st == STATUS_SUCCESS)).alias("p2p_success"),
        F.bool_or(is_p2p & (st == STATUS_FAILURE)).alias("p2p_failure"),
        F.bool_or(is_verter).alias("verter_rows"),
        F.bool_or(is_verter & st.isin(*STATUSES)).alias("verter_valid"),
        F.bool_or(is_verter & (st == STATUS_SUCCESS)).alias("verter_success"),
        F.bool_or(is_verter & (st == STATUS_FAILURE)).alias("verter_failure"),
        *more,
    )


def outcome_of(flags_prefix: str = "") -> F.Column:
    """The outcome expression over the columns produced by :func:`stage_flags`."""
    def c(name: str) -> F.Column:
        return F.coalesce(F.col(f"{flags_prefix}{name}"), F.lit(False))

    return (
        F.when(c("p2p_failure") | c("verter_failure"), F.lit(FAILURE))
        .when(c("p2p_success") & (~c("verter_valid") | c("verter_success")), F.lit(SUCCESS))
        .otherwise(F.lit(PENDING))
    )


def check_outcomes(db: SchoolTables) -> DataFrame:
    """One row per check: check_id, peer, task, day, start_time (earliest P2P Start), outcome.

    Stage rows naming no check are dropped by the left join from ``checks``.
    """
    flags = stage_flags(db.p2p, db.verter)
    joined = db.checks.join(flags, db.checks["id"] == flags["check_id"], "left")
    return joined.select(
        db.checks["id"].alias("check_id"),
        F.col("peer_nickname").alias("peer"),
        F.col("task_name").alias("task"),
        F.col("check_date").alias("day"),
        F.col("start_time").cast("int").alias("start_time"),
        outcome_of().alias("outcome"),
    )


def eligible_checks(db: SchoolTables) -> DataFrame:
    """Check ids of existing checks that may carry XP: a P2P Success, and a Verter Success unless
    no Verter row of any status exists."""
    flags = stage_flags(db.p2p, db.verter).where(
        F.col("p2p_success") & (~F.col("verter_rows") | F.col("verter_success"))
    )
    return flags.join(db.checks.select(F.col("id").alias("check_id")), "check_id", "left_semi").select("check_id")
