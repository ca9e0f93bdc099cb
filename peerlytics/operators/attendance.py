"""Campus attendance from the gate log (state 1 is an entry, state 2 an exit).

A peer-day is a sequence of gate events in (time, id) order. Every exit except the day's last
one is an *absence*: the peer left and (usually) came back. The day's last exit is going home.

The event order only matters within one peer and date, so the log is partitioned by
(peer, date) once: the dedup of exact repeats and the ordered scan share that one shuffle and sort.
Filters on date are applied before the shuffle and reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlytics.functions.columns import gate_rows
from peerlytics.schema import STATE_ENTRY, STATE_EXIT
from peerlytics.sources.tables import SchoolTables

NOON = 12 * 3600
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December")


def _dated(time_tracking: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    rows = time_tracking
    if first is not None:
        rows = rows.where(F.col("date") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("date") <= F.lit(last))
    return rows


def _absences(rows: DataFrame) -> DataFrame:
    """Absences of already filtered gate rows: peer, day, left_at, returned_at, exit id."""
    day = Window.partitionBy("peer_nickname", "date")
    ordered = day.orderBy("time", "id", "state")
    # Exact repeats lie side by side in this order, so they are found without a table of all rows in memory.
    event = F.struct("time", "id", "state")
    clean = gate_rows(rows, distinct=False).repartition("peer_nickname", "date").withColumn(
        "_repeat", event.eqNullSafe(F.lag(event).over(ordered))).where("not _repeat")
    is_exit = F.col("state") == STATE_EXIT
    with_next = clean.select(
        "peer_nickname",
        "date",
        "time",
        "id",
        "state",
        F.lead("state").over(ordered).alias("next_state"),
        F.lead("time").over(ordered).alias("next_time"),
        F.max(F.when(is_exit, F.struct("time", "id"))).over(day).alias("last_exit"),
    )
    absent = with_next.where(is_exit & (F.struct("time", "id") < F.col("last_exit")))
    return absent.select(
        F.col("peer_nickname").alias("peer"),
        F.col("date").alias("day"),
        F.col("time").alias("left_at"),
        F.when(F.col("next_state") == STATE_ENTRY, F.col("next_time")).alias("returned_at"),
        F.col("id").alias("exit_id"),
    )


def campus_absences(db: SchoolTables) -> DataFrame:
    """Every time a peer left campus during a day: peer, day, left_at and returned_at (null when
    the next event is another exit)."""
    return _absences(db.time_tracking).select("peer", "day", "left_at", "returned_at")


def time_away(db: SchoolTables) -> DataFrame:
    """Seconds each peer spent outside between leaving and returning, per day."""
    return (
        _absences(db.time_tracking)
        .where(F.col("returned_at").isNotNull())
        .groupBy("peer", "day")
        .agg(F.sum((F.col("returned_at") - F.col("left_at")).cast("long")).alias("seconds_away"))
    )


def stayed_on_campus(db: SchoolTables, day: dt.date) -> DataFrame:
    """Peers who entered on ``day`` and never left before their final exit."""
    rows = _dated(db.time_tracking, day, day)
    entered = gate_rows(rows, distinct=False).where(F.col("state") == STATE_ENTRY).select(
        F.col("peer_nickname").alias("peer")
    ).distinct()
    left = _absences(rows).select("peer").distinct()
    return entered.join(left, "peer", "left_anti")


def stayed_on_campus_as_coded(db: SchoolTables, day: dt.date) -> DataFrame:
    """As coded: peers with an entry and no exit of any kind on ``day``."""
    rows = _dated(db.time_tracking, day, day).where(F.col("peer_nickname").isNotNull())
    return (
        rows.groupBy(F.col("peer_nickname").alias("peer"))
        .agg(F.bool_or(F.col("state") == STATE_ENTRY).alias("came"), F.bool_or(F.col("state") == STATE_EXIT).alias("left"))
        .where(F.col("came") & ~F.col("left"))
        .select("peer")
    )


def early_arrivals(db: SchoolTables, before: int, n: int) -> DataFrame:
    """Peers with at least ``n`` entries strictly before ``before`` (seconds since midnight)."""
    entries = gate_rows(db.time_tracking.where((F.col("state") == STATE_ENTRY) & (F.col("time") < before)))
    return (
        entries.groupBy(F.col("peer_nickname").alias("peer"))
        .agg(F.count(F.lit(1)).alias("k"))
        .where(F.col("k") >= n)
        .select("peer")
    )


def early_arrivals_as_coded(db: SchoolTables, before: int, n: int) -> DataFrame:
    """As coded: entries at or before the time count, and repeated rows count each time."""
    entries = gate_rows(db.time_tracking.where((F.col("state") == STATE_ENTRY) & (F.col("time") <= before)), distinct=False)
    return (
        entries.groupBy(F.col("peer_nickname").alias("peer"))
        .agg(F.count(F.lit(1)).alias("k"))
        .where(F.col("k") >= n)
        .select("peer")
    )


def _window(as_of: dt.date, days: int) -> tuple[dt.date, dt.date]:
    if days < 1:
        raise ValueError("the number of days must be at least 1")
    return as_of - dt.timedelta(days=days - 1), as_of


def frequent_leavers(db: SchoolTables, days: int, more_than: int, as_of: dt.date) -> DataFrame:
    """Peers with more than ``more_than`` absences in the ``days`` days ending ``as_of``."""
    first, last = _window(as_of, days)
    return (
        _absences(_dated(db.time_tracking, first, last))
        .groupBy("peer")
        .agg(F.count(F.lit(1)).alias("k"))
        .where(F.col("k") > more_than)
        .select("peer")
    )


def frequent_leavers_as_coded(db: SchoolTables, days: int, more_than: int, as_of: dt.date) -> DataFrame:
    """As coded: every exit counts, the day's last one and repeated rows included."""
    first, last = _window(as_of, days)
    rows = _dated(db.time_tracking, first, last).where(F.col("peer_nickname").isNotNull())
    return (
        rows.groupBy(F.col("peer_nickname").alias("peer"))
        .agg(F.count_if(F.col("state") == STATE_EXIT).alias("k"))
        .where(F.col("k") > more_than)
        .select("peer")
    )


def early_entries_by_birth_month(db: SchoolTables) -> DataFrame:
    """For each birth month, the rounded percent of its peers' entries made before noon.

    Twelve rows in calendar order; 0 where a month has no entries. The percent is a double rounded
    half to even, so 1/8 gives 12 and 3/8 gives 38.
    """
    entries = gate_rows(db.time_tracking.where(F.col("state") == STATE_ENTRY))
    peers = db.peers.where(F.col("birthday").isNotNull()).select(
        F.col("nickname").alias("peer_nickname"), F.month("birthday").alias("m")
    )
    per_month = (
        entries.join(peers, "peer_nickname")
        .groupBy("m")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("time") < NOON).alias("early"))
    )
    spark = db.time_tracking.sparkSession
    months = spark.createDataFrame([(i + 1, name) for i, name in enumerate(MONTHS)], "m int, month string")
    pct = F.bround(F.col("early").cast("double") / F.col("total").cast("double") * 100.0).cast("int")
    return (
        months.join(F.broadcast(per_month), "m", "left")
        .select("m", "month", F.when(F.col("total") > 0, pct).otherwise(F.lit(0)).alias("early_entries"))
        .orderBy("m")
        .select("month", "early_entries")
    )
