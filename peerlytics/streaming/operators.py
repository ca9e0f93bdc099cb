"""Stream operators: the ledger, check outcomes and attendance kept current as events arrive.

Each ``*_updates`` function turns streaming input into a streaming DataFrame of changed rows
(output mode ``update``); the matching ``*_view`` function reads the sink those rows were written
to (see :mod:`peerlytics.streaming.sinks`) and returns the current result as a batch DataFrame.

There is no watermark anywhere: totals are all-time and gate rows may arrive weeks late, so no
event may be dropped for lateness. State therefore lives as long as its key; it is kept in the
RocksDB state store, which spills to local disk and is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.functions.columns import day_key, seconds_away_of, violations
from peerlytics.operators.outcomes import flags_by_check, outcome_of, stage_events, stage_flags
from peerlytics.operators.reports import daily_totals
from peerlytics.schema import STATE_ENTRY, STATE_EXIT, STATUS_START
from peerlytics.streaming import sinks

LEDGER_SCHEMA = "checking_peer string, checked_peer string, num_transferred_points long"
FLAGS_SCHEMA = (
    "check_id long, start_time int, p2p_success boolean, p2p_failure boolean, verter_rows boolean, "
    "verter_valid boolean, verter_success boolean, verter_failure boolean"
)
DAY_COUNTS_SCHEMA = "peer_nickname string, date date, entries long, exits long"
TIME_AWAY_SCHEMA = "peer string, day date, seconds_away long"


def points_ledger_updates(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Changed ledger pairs (checking_peer, checked_peer, num_transferred_points).

    A distinct Start row with a reviewer earns one point from the check's peer. Rows equal in id
    are copies, so a repeat is dropped by its id before it reaches the count; the check's peer
    comes from a stream-static join with ``checks``.
    """
    starts = (
        p2p.where((F.col("p2p_check_status") == STATUS_START) & F.col("checking_peer_nickname").isNotNull())
        .select("id", "check_id", "checking_peer_nickname")
        .dropDuplicates(["id"])
    )
    peers_of_checks = checks.where(F.col("peer_nickname").isNotNull()).select(
        F.col("id").alias("check_id"), F.col("peer_nickname").alias("checked_peer")
    )
    return (
        starts.join(peers_of_checks, "check_id")
        .groupBy(F.col("checking_peer_nickname").alias("checking_peer"), "checked_peer")
        .agg(F.count(F.lit(1)).alias("num_transferred_points"))
    )


def points_ledger_view(spark: SparkSession, sink: str) -> DataFrame:
    """The current ledger written by :func:`points_ledger_updates`."""
    return sinks.latest(spark, sink, ["checking_peer", "checked_peer"], LEDGER_SCHEMA)


def earned_points_updates(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Changed checks with what earns their review points, from two streams: check_id, the reviewers of its
    different Starts, and its peers.

    A Start and its check may arrive in any order and far apart: both are rows of one aggregation, so each
    check has a single entry in the state, and the point is earned when the later one comes. Exact repeats of a row count once.
    """
    starts = p2p.where((F.col("p2p_check_status") == STATUS_START) & F.col("checking_peer_nickname").isNotNull()).select(
        "check_id", F.struct("id", "time", "checking_peer_nickname").alias("start"), F.lit(None).cast("string").alias("peer"))
    named = checks.where("peer_nickname is not null").select(
        F.col("id").alias("check_id"), F.lit(None).cast(starts.schema["start"].dataType).alias("start"), F.col("peer_nickname").alias("peer"))
    found = starts.unionByName(named).where("check_id is not null").groupBy("check_id").agg(
        F.collect_set("start").alias("starts"), F.collect_set("peer").alias("peers"))
    return found.where("size(starts) > 0 and size(peers) > 0").select("check_id", F.col("starts.checking_peer_nickname").alias("reviewers"), "peers")


def earned_points_view(spark: SparkSession, sink: str) -> DataFrame:
    """The current ledger written by :func:`earned_points_updates`."""
    found = sinks.latest(spark, sink, ["check_id"], "check_id long, reviewers array<string>, peers array<string>")
    points = found.select(F.explode("reviewers").alias("checking_peer"), "peers").select("checking_peer", F.explode("peers").alias("checked_peer"))
    return points.groupBy("checking_peer", "checked_peer").agg(F.count("*").alias("num_transferred_points"))


def stage_flag_updates(p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Changed per-check stage flags. The flags are ``bool_or`` and ``min`` aggregates, which a
    repeated or late event cannot change beyond its first effect, so no dedup state is kept."""
    return stage_flags(p2p, verter)


def check_outcomes_view(spark: SparkSession, sink: str, checks: DataFrame) -> DataFrame:
    """Current outcome of every check: ``checks`` joined to the newest flags of each check."""
    flags = sinks.latest(spark, sink, ["check_id"], FLAGS_SCHEMA)
    joined = checks.join(flags, checks["id"] == flags["check_id"], "left")
    return joined.select(
        checks["id"].alias("check_id"),
        F.col("peer_nickname").alias("peer"),
        F.col("task_name").alias("task"),
        F.col("check_date").alias("day"),
        F.col("start_time").cast("int").alias("start_time"),
        outcome_of().alias("outcome"),
    )


def _gate(time_tracking: DataFrame) -> DataFrame:
    return time_tracking.where(F.col("peer_nickname").isNotNull() & F.col("state").isin(STATE_ENTRY, STATE_EXIT))


def day_balance_updates(time_tracking: DataFrame) -> DataFrame:
    """Changed (peer_nickname, date, entries, exits). Rows equal in id are copies, so distinct
    ids per state count distinct rows."""
    state = F.col("state")
    return (
        _gate(time_tracking)
        .groupBy("peer_nickname", "date")
        .agg(
            F.size(F.collect_set(F.when(state == STATE_ENTRY, F.col("id")))).cast("long").alias("entries"),
            F.size(F.collect_set(F.when(state == STATE_EXIT, F.col("id")))).cast("long").alias("exits"),
        )
    )


def attendance_audit_view(spark: SparkSession, sink: str) -> DataFrame:
    """Peer-days whose current entry and exit counts differ, as validation rows."""
    days = sinks.latest(spark, sink, ["peer_nickname", "date"], DAY_COUNTS_SCHEMA)
    return days.where(F.col("entries") != F.col("exits")).select(
        *violations("time_tracking", day_key("peer_nickname", "date"), "unbalanced_day")
    )


def time_away_updates(time_tracking: DataFrame) -> DataFrame:
    """Changed (peer, day, seconds_away); seconds_away is null while a day has no completed
    absence. Each peer-day keeps its distinct gate rows as a set in the state store, so a row that
    arrives days late is placed in order and the day is recomputed inside the JVM."""
    events = (
        _gate(time_tracking)
        .groupBy("peer_nickname", "date")
        .agg(F.array_sort(F.collect_set(F.struct("time", "id", "state"))).alias("events"))
    )
    return events.select(
        F.col("peer_nickname").alias("peer"), F.col("date").alias("day"), seconds_away_of(F.col("events")).alias("seconds_away")
    )


def time_away_view(spark: SparkSession, sink: str) -> DataFrame:
    """Current seconds away per peer-day with at least one completed absence."""
    return sinks.latest(spark, sink, ["peer", "day"], TIME_AWAY_SCHEMA).where(F.col("seconds_away").isNotNull())


def check_day_updates(checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Changed per-check stage flags with the check's ``day``, which is null while only stage rows have
    arrived. Checks join the stage events as rows of one aggregation, so neither waits for the other."""
    events = stage_events(p2p, verter).withColumn("day", F.lit(None).cast("date")).unionByName(
        checks.select(F.col("id").alias("check_id"), F.col("check_date").alias("day")), allowMissingColumns=True)
    return flags_by_check(events, F.max("day").alias("day"))


def visitor_updates(time_tracking: DataFrame) -> DataFrame:
    """Each (day, peer) once, at the peer's first entry of the day; a null peer keeps the day."""
    entries = time_tracking.where(F.col("state") == STATE_ENTRY)
    return entries.select(F.col("date").alias("day"), F.col("peer_nickname").alias("peer"), F.lit(True).alias("seen")).dropDuplicates(
        ["day", "peer"])


def daily_summary_view(spark: SparkSession, checks_sink: str, visitors_sink: str, xp: DataFrame) -> DataFrame:
    """Current daily summary from the sinks of the two streams above and the awards in ``xp``."""
    checks = sinks.latest(spark, checks_sink, ["check_id"], f"{FLAGS_SCHEMA}, day date").where("day is not null").select(
        "check_id", "day", outcome_of().alias("outcome"))
    visits = sinks.latest(spark, visitors_sink, ["day", "peer"], "day date, peer string, seen boolean")
    return daily_totals(checks, xp, visits)
