"""Longest run of flagged rows per group, in a given order, without one task per group.

A window partitioned by the group would put a hot group (say, a busy day) into a single task.
Instead the rows are range-partitioned on (group, order keys), so a hot group is spread over
many partitions in order. Each partition summarises its stretch of each group as
(length, leading run, trailing run, best run) with numpy, and the summaries of one group - at
most one per partition - are folded in order with the SQL ``aggregate`` function:

    best(a then b) = max(best a, best b, trailing a + leading b)

The fold is associative, so the result equals a sequential scan of the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summary(flags: np.ndarray) -> tuple[int, int, int, int]:
    """(length, leading run, trailing run, best run) of True values in ``flags``."""
    length = int(flags.size)
    misses = np.flatnonzero(~flags)
    if misses.size == 0:
        return length, length, length, length
    lead = int(misses[0])
    trail = int(length - 1 - misses[-1])
    inner = int((np.diff(misses) - 1).max()) if misses.size > 1 else 0
    return length, lead, trail, max(lead, trail, inner)


def _combine(a: list, b: tuple[int, int, int, int]) -> list:
    """Summary of segment ``a`` followed by segment ``b`` (``a`` is [key, len, lead, trail, best])."""
    a_len, a_lead, a_trail, a_best = a[1:]
    b_len, b_lead, b_trail, b_best = b
    lead = a_lead if a_lead < a_len else a_len + b_lead
    trail = b_trail if b_trail < b_len else b_len + a_trail
    return [a[0], a_len + b_len, lead, trail, max(a_best, b_best, a_trail + b_lead)]


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per sorted partition: one summary row per group stretch, tagged with the partition id."""
    pid = TaskContext.get().partitionId()
    current: list | None = None
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf["grp"]
        flags = pdf["flag"].fillna(False).to_numpy(dtype=bool)
        starts = np.flatnonzero(keys.ne(keys.shift()).to_numpy())
        starts[0] = 0
        ends = np.append(starts[1:], len(pdf))
        done = []
        for s, e in zip(starts, ends):
            key = keys.iloc[s]
            part = _summary(flags[s:e])
            if current is not None and current[0] == key:
                current = _combine(current, part)
            else:
                if current is not None:
                    done.append(current)
                current = [key, *part]
        if done:
            yield pd.DataFrame(done, columns=["grp", "len", "lead", "trail", "best"]).assign(pid=pid)
    if current is not None:
        yield pd.DataFrame([current], columns=["grp", "len", "lead", "trail", "best"]).assign(pid=pid)


def longest_runs(df: DataFrame, group: str, order: list[str], flag: str) -> DataFrame:
    """Per value of ``group``: the longest run of rows with ``flag`` true, ordered by the ``order``
    columns ascending with nulls first. ``order`` must end with a unique key so the order is total.
    """
    group_type = df.schema[group].dataType
    keyed = df.select(F.col(group).alias("grp"), F.col(flag).cast("boolean").alias("flag"), *order)
    sort_spec = [F.col("grp").asc()] + [F.col(c).asc_nulls_first() for c in order]
    ranged = keyed.repartitionByRange(*sort_spec).sortWithinPartitions(*sort_spec).select("grp", "flag")
    schema = T.StructType(
        [
            T.StructField("grp", group_type),
            T.StructField("len", T.LongType()),
            T.StructField("lead", T.LongType()),
            T.StructField("trail", T.LongType()),
            T.StructField("best", T.LongType()),
            T.StructField("pid", T.IntegerType()),
        ]
    )
    parts = ranged.mapInPandas(_summaries, schema)
    folded = parts.groupBy("grp").agg(
        F.sort_array(F.collect_list(F.struct("pid", "len", "lead", "trail", "best"))).alias("segs")
    )
    start = F.struct(
        F.lit(0).cast("long").alias("len"),
        F.lit(0).cast("long").alias("lead"),
        F.lit(0).cast("long").alias("trail"),
        F.lit(0).cast("long").alias("best"),
    )

    def step(acc, s):
        return F.struct(
            (acc["len"] + s["len"]).alias("len"),
            F.when(acc["lead"] < acc["len"], acc["lead"]).otherwise(acc["len"] + s["lead"]).alias("lead"),
            F.when(s["trail"] < s["len"], s["trail"]).otherwise(s["len"] + acc["trail"]).alias("trail"),
            F.greatest(acc["best"], s["best"], acc["trail"] + s["lead"]).alias("best"),
        )

    return folded.select(F.col("grp").alias(group), F.aggregate("segs", start, step)["best"].alias("best_run"))


def days_with_run(events: DataFrame, group: str, order: list[str], flag: str, n: int) -> DataFrame:
    """Values of ``group`` having at least ``n`` consecutive flagged rows in ``order``."""
    runs = longest_runs(events, group, order, flag)
    return runs.where(F.col("best_run") >= n).select(group)
