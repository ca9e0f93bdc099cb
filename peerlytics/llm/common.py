"""Helpers that the text and vector operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.session import materialize

#: Rows up to which a lookup table is broadcast: a few dozen MB of ids and numbers.
BROADCAST_ROWS = 1_000_000


def bounded(lookup: DataFrame) -> DataFrame:
    """``lookup`` with a broadcast hint if its counted rows are few; else as it is, for a shuffled join.

    Pass a stored table: it is counted here and read again by the join.
    """
    return F.broadcast(lookup) if lookup.count() <= BROADCAST_ROWS else lookup


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` stands in the stored table ``ids``."""
    return docs.join(bounded(ids.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph: ``node`` and ``component``, the smallest node that it reaches.

    ``links`` has two columns of node ids. Only nodes with a link are returned. Every round hangs
    all neighbours of a node on the smallest one, first the larger and then the smaller ones
    (alternating stars), with map-side-combined minima and equi-joins; the rounds grow with the
    logarithm of the longest path, and each is stored in the shared checkpoint folder.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    before = None
    while True:
        pairs = materialize(pairs, "components")
        state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        before = state
        both = pairs.union(pairs.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        pairs = small.union(low).distinct()
