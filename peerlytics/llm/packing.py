"""Packing documents into training sequences by conflict-constrained best fit.

Documents are dealt into shards at random, and each shard is packed by itself, the longest first.
Open bins stand in the order of their free words. Each bin carries two bitmaps: of the sources and
of the classes of near-copies that it holds. A document goes to the fullest bin that has room and no
conflict; while a bin conflicts, the search goes on to the next one.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.llm.common import bounded, read_table
from peerlytics.llm.mixing import word_count
from peerlytics.llm.near_copies import near_copy_classes
from peerlytics.session import materialize

#: Words in a sequence, and documents of one source that may share one.
CAPACITY, PER_SOURCE = 2048, 8
SHARD_DOCUMENTS = 16_384


def best_fit(sizes: list[int], sources: list, texts: list, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> list[tuple[int, int]]:
    """The bin of each item and its place there. Items of one text never share a bin, and no bin
    has more than ``per_source`` items of one source. Sizes lie between 1 and ``capacity``."""
    shift = {s: i * per_source for i, s in enumerate(dict.fromkeys(sources))}
    field = (1 << per_source) - 1
    bit = {t: 1 << i for i, t in enumerate(t for t, n in Counter(texts).items() if n > 1)}
    held_sources: list[int] = []
    held_texts: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has r words free
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    same, least = None, 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], shift[sources[i]], bit.get(texts[i], 0))):
        size, at, text = sizes[item], shift[sources[item]], bit.get(texts[item], 0)
        full = 1 << (at + per_source - 1)
        # Bins that conflicted with an equal item before still do, so the search resumes behind them.
        least = least if same == (size, at, text) else size
        same, chosen = (size, at, text), None
        while chosen is None and (above := rooms >> least):
            least += (above & -above).bit_length() - 1
            chosen = next((b for b in by_room[least] if not (held_sources[b] & full or held_texts[b] & text)), None)
            if chosen is None:
                least += 1
        if chosen is None:
            chosen, room = len(held_sources), capacity
            held_sources.append(0)
            held_texts.append(0)
        else:
            room = least
            by_room[room].remove(chosen)
            if not by_room[room]:
                rooms ^= 1 << room
        placed[item] = (chosen, capacity - room)
        held_sources[chosen] |= (((held_sources[chosen] >> at & field) << 1) | 1) << at
        held_texts[chosen] |= text
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return placed


def _pack(shard: pd.DataFrame) -> pd.DataFrame:
    placed = best_fit(shard["n_words"].tolist(), shard["source"].tolist(), shard["text_key"].tolist())
    bins, places = np.array(placed, np.int64).T
    return shard[["doc_id", "copy", "first_word", "n_words"]].assign(bin_id=shard["shard"] * 2**32 + bins, bin_start=places)


def pack(docs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """The place of every document in sequences of 2048 words.

    Returns ``doc_id``, ``copy`` (tells rows of one doc_id apart), ``first_word`` and ``n_words`` (the
    span of the document's words), ``bin_id`` and ``bin_start`` (its place in the sequence). A longer
    document fills sequences of its own, and its rest is packed. Null and empty texts have a row with
    no words and a null bin. Null sources are a source; rows without a doc_id are packed too.

    Near-copies never share a sequence; of rows without a doc_id, that holds for equal texts. If ``docs``
    are ``deduplicated``, only rows of one doc_id are copies, whole or shortened, and no others are sought.
    """
    classed = docs.select("doc_id", "source", "text").withColumn("class_id", F.col("doc_id"))
    if not deduplicated:
        copies = materialize(near_copy_classes(docs).where("not kept").select("doc_id", "class_id"), "copies")
        classed = classed.drop("class_id").join(bounded(copies), "doc_id", "left")
    sizes = materialize(classed.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), F.coalesce("class_id", "doc_id", F.xxhash64("text")).alias("text_key"),
        word_count(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("copy")), "sizes")
    shards = max(1, -(-sizes.count() // SHARD_DOCUMENTS))
    starts = F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0L), {CAPACITY}L)"))
    pieces = sizes.withColumn("first_word", starts).withColumn("n_words", F.least(F.lit(CAPACITY), F.col("size") - F.col("first_word")))
    columns = ["doc_id", "copy", "first_word", "n_words"]
    kind = "doc_id long, copy long, first_word long, n_words long, bin_id long, bin_start long"
    whole = pieces.where(f"n_words = {CAPACITY}").select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("bin_id"), F.lit(0).cast("long").alias("bin_start"))
    empty = pieces.where("n_words = 0").select(*columns, F.lit(None).cast("long"), F.lit(None).cast("long"))
    rest = (
        pieces.where(f"n_words between 1 and {CAPACITY - 1}").withColumn("shard", F.expr(f"pmod(xxhash64(copy), {shards}L)"))
        .repartition(shards, "shard").groupBy("shard").applyInPandas(_pack, kind))
    return rest.union(whole).union(empty)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The packing of the table ``documents``."""
    return pack(read_table(spark, folder, "documents"))
