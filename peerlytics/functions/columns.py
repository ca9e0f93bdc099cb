"""Column expressions shared by the operators. All are built-in Spark expressions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlytics.schema import STATE_ENTRY, STATE_EXIT


def block_of(name: Column | str) -> Column:
    """The block of a task name: its leading run of letters before the first digit (``CPP4_x`` is
    ``CPP``). Null when the name does not start with letters followed by a digit."""
    return F.regexp_substr(F.col(name) if isinstance(name, str) else name, F.lit(r"^[A-Za-z]+(?=[0-9])"))


def task_prefix(name: Column | str) -> Column:
    """The longest leading part of a task name without ``_``; null for a null name or one that
    starts with ``_``."""
    return F.regexp_substr(F.col(name) if isinstance(name, str) else name, F.lit(r"^[^_]+"))


def format_time(seconds: Column | str) -> Column:
    """Seconds since midnight as ``HH:mm:ss`` text; null for null."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(s.isNotNull(), F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60))


TIME_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def parse_time(text: Column | str) -> Column:
    """``HH:mm:ss`` text as seconds since midnight; null when the text is not a valid time."""
    t = F.col(text) if isinstance(text, str) else text
    valid = t.rlike(TIME_PATTERN)
    seconds = t.substr(1, 2).cast("int") * 3600 + t.substr(4, 2).cast("int") * 60 + t.substr(7, 2).cast("int")
    return F.when(valid, seconds)


def day_key(name: Column | str, day: Column | str) -> Column:
    """Row key of a peer-day: the nickname, a vertical bar and the date as ``yyyy-MM-dd``."""
    n = F.col(name) if isinstance(name, str) else name
    d = F.col(day) if isinstance(day, str) else day
    return F.concat(n, F.lit("|"), F.date_format(d, "yyyy-MM-dd"))


def violations(table: str, key: Column, rule: Column | str) -> list[Column]:
    """The three columns of a validation report row."""
    return [
        F.lit(table).alias("table_name"),
        key.cast("string").alias("row_key"),
        (F.lit(rule) if isinstance(rule, str) else rule).alias("rule"),
    ]


def gate_rows(time_tracking: DataFrame, distinct: bool = True) -> DataFrame:
    """Usable gate rows: a non-null peer and a state of entry or exit; exact repeats once."""
    rows = time_tracking.where(F.col("peer_nickname").isNotNull() & F.col("state").isin(STATE_ENTRY, STATE_EXIT))
    return rows.distinct() if distinct else rows


def seconds_away_of(events: Column) -> Column:
    """Seconds spent outside during one peer-day, from its gate events.

    ``events`` is an array of struct(time, id, state) sorted by (time, id). Every exit except the
    last one is an absence; it lasts until the entry that directly follows it (an absence followed
    by another exit has no return and adds nothing). Null when no absence has a return. A single
    left-to-right ``aggregate`` keeps this inside the JVM.
    """
    start = F.struct(
        F.lit(None).cast("int").alias("left"),
        F.lit(False).alias("waiting"),
        F.lit(None).cast("long").alias("gap"),
        F.lit(0).cast("long").alias("total"),
        F.lit(0).cast("long").alias("n"),
    )

    def step(acc: Column, e: Column) -> Column:
        is_exit = e["state"] == STATE_EXIT
        closes = is_exit & acc["gap"].isNotNull()
        returns = (e["state"] == STATE_ENTRY) & acc["waiting"]
        return F.struct(
            F.when(is_exit, e["time"]).otherwise(acc["left"]).alias("left"),
            F.when(is_exit, F.lit(True)).when(returns, F.lit(False)).otherwise(acc["waiting"]).alias("waiting"),
            F.when(is_exit, F.lit(None).cast("long"))
            .when(returns, (e["time"] - acc["left"]).cast("long"))
            .otherwise(acc["gap"])
            .alias("gap"),
            (acc["total"] + F.when(closes, acc["gap"]).otherwise(F.lit(0).cast("long"))).alias("total"),
            (acc["n"] + F.when(closes, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))).alias("n"),
        )

    return F.aggregate(events, start, step, lambda acc: F.when(acc["n"] > 0, acc["total"]))
