"""Near-copies of documents by Order MinHash sketches, verified by banded alignment.

A document is the sequence of its five-word shingles. Each shingle is labelled with its occurrence
number, so a repeated phrase counts as often as it stands there. An Order MinHash value is drawn by
taking the few labelled shingles that a random order ranks lowest and joining them in the order of
the text: two documents agree on it if they share these shingles and their order, so the sketch
follows edit similarity and not only the share of common shingles.

Candidates are aligned, and their similarity is the share of words that lie in shingles matched in order. One
changed word spoils five shingles, but only itself is not covered by the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.llm.common import bounded, connected_components, read_table, without
from peerlytics.llm.words import WordHasher, mix, row_runs
from peerlytics.session import materialize

WORDS = 5
SIMILARITY = 0.8
#: Sketch values for each document, and shingles in each. Two texts that differ in every twentieth word
#: share about 63% of their shingles, agree on a value with probability 0.63 ** 3 and on one of 24 with 99.9%;
#: if they differ in every tenth word, with 84%.
SKETCHES, SHINGLES = 24, 3
#: Pairs of one bucket whose estimated share of common shingles is lower are not aligned.
LEAST_SHARED = 0.2
#: Documents that are compared in one task at a time.
BLOCK = 1024


def _seeds(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Occurrence-labelled hashes of the shingles, in text order; a shorter text is one shingle."""
    if not len(words):
        return words
    k, n = min(WORDS, len(words)), max(1, len(words) - WORDS + 1)
    h = np.zeros(n, np.uint64)
    for i in range(k):
        h = mix(h * np.uint64(31) + words[i : i + n])
    order = np.argsort(h, kind="stable")
    ranked = h[order]
    again = np.flatnonzero(ranked[1:] == ranked[:-1]) + 1
    if len(again):
        place = np.arange(n)
        first = place.copy()
        first[again] = 0
        nth = place - np.maximum.accumulate(first)
        h[order] = mix(ranked + nth.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    return h


def order_sketch(shingles: np.ndarray) -> np.ndarray:
    """The Order MinHash values of one document."""
    take = min(SHINGLES, len(shingles))
    keys = np.zeros(SKETCHES, np.uint64)
    step = SKETCHES if len(shingles) < 1 << 16 else 1
    seeds = _seeds(SKETCHES)
    for i in range(0, SKETCHES, step):
        ranks = shingles * seeds[i : i + step, None]  # the shingles are mixed already, so their high bits are random
        lowest = np.sort(np.argpartition(ranks, take - 1, axis=1)[:, :take], axis=1)
        key = seeds[i : i + step].copy()
        for column in shingles[lowest].T:
            key = mix(key * np.uint64(31) + column)
        keys[i : i + step] = key
    return keys


def spaced(column: pa.Array) -> pa.Array:
    """Texts with every character of a script that is written without spaces as a word of its own."""
    import pyarrow.compute as pc

    raw = np.frombuffer(column.buffers()[-1] or b"", np.uint8)
    if ((raw >= 0xE0) & (raw < 0xEA) & (raw != 0xE2)).any():  # such characters begin with these bytes
        return pc.replace_substring_regex(column, r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])", r" \1 ")
    return column


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Each document of the batches as its batch, row number and word hashes."""
    import pyarrow.compute as pc

    hasher = WordHasher()
    for batch in batches:
        for row, data, at in row_runs(spaced(pc.utf8_lower(batch.column("text")))):
            words, first = hasher(data, at)
            for i in range(len(at) - 1):
                yield batch, row + i, words[first[i] : first[i + 1]]


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


_SKETCH = pa.schema([("doc_id", pa.int64()), ("f1", pa.int64()), ("f2", pa.int64()), ("keys", pa.list_(pa.int64()))])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        ids, held = None, None
        for batch, i, words in _documents(batches):
            if batch is not held:
                held, ids = batch, batch.column("doc_id").to_pylist()
            if len(words):
                place = np.arange(1, len(words) + 1, dtype=np.uint64)
                prints = [int((mix(words * s + place)).sum().view(np.int64)) for s in _seeds(2)]
                yield ids[i], *prints, order_sketch(shingle_hashes(words)).view(np.int64).tolist()

    return _batches(rows(), _SKETCH, 4096)


_SHINGLES = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each document as 32-bit hashes: enough to tell the shingles of two texts apart."""
    return _batches(((batch.column("doc_id")[i].as_py(), (shingle_hashes(words) >> np.uint64(32)).astype(np.uint32).tobytes())
                     for batch, i, words in _documents(batches)), _SHINGLES, 512)


def rising(values: np.ndarray) -> np.ndarray:
    """The places of a longest strictly rising subsequence."""
    if (np.diff(values) > 0).all():
        return np.arange(len(values))
    from bisect import bisect_left

    ends: list[int] = []
    at: list[int] = []
    before = []
    for place, v in enumerate(values.tolist()):
        i = bisect_left(ends, v)
        ends[i : i + 1] = [v]
        at[i : i + 1] = [place]
        before.append(at[i - 1] if i else -1)
    run = [at[-1]]
    while before[run[-1]] >= 0:
        run.append(before[run[-1]])
    return np.array(run[::-1])


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The share of the words of two texts that lie in shingles which a banded alignment matches in order.

    Labelled shingles are unique within a text, so the best alignment is the longest rising run of
    matched positions. Matches further off the diagonal than texts this similar allow are ignored.
    """
    words = len(a) + len(b) + 2 * (WORDS - 1)
    if 2 * (min(len(a), len(b)) + WORDS - 1) < SIMILARITY * words:
        return 0.0
    both, i, j = np.intersect1d(a, b, return_indices=True)
    if 2 * WORDS * len(both) < SIMILARITY * words:
        return 0.0
    near = np.abs(i - j) <= (1 - SIMILARITY) * words
    order = np.argsort(i[near])
    i, j = i[near][order], j[near][order]
    if not len(i):
        return 0.0
    run = rising(j)
    return sum(int(np.minimum(np.diff(x[run]), WORDS).sum()) + WORDS for x in (i, j)) / words


def links_within(ids: list[int], texts: list[np.ndarray]) -> list[tuple[int, int]]:
    """Enough links of similarity 0.8 or more to join all texts that such links connect.

    Pairs that share few shingles by their min-hash estimate are skipped, and so are pairs that
    earlier links have joined already; every other pair is aligned.
    """
    n, links = len(ids), []
    if n == 2:
        pairs = [(0, 1)]
    else:
        seeds = _seeds(128)
        marks = np.stack([np.min(np.concatenate([
            mix(t[k : k + 4096].astype(np.uint64)[:, None] * seeds).min(axis=0)[None] for k in range(0, len(t), 4096)
        ]), axis=0).astype(np.uint16) for t in texts])
        found = []
        for i in range(n - 1):
            same = (marks[i + 1 :] == marks[i]).mean(axis=1)
            found += [(-same[j], i, i + 1 + j) for j in np.flatnonzero(same >= LEAST_SHARED)]
        pairs = [(i, j) for _, i, j in sorted(found)]
    root = list(range(n))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, j in pairs:
        if (a := top(i)) != (b := top(j)) and aligned_similarity(texts[i], texts[j]) >= SIMILARITY:
            root[a] = b
            links.append((ids[i], ids[j]))
    return links


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for members in batch.column("members"):
                members = members.as_py()
                yield from links_within([m["doc_id"] for m in members], [np.frombuffer(m["shingles"], np.uint32) for m in members])

    return _batches(rows(), _LINKS, 10_000)


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """The class of near-copies of every document.

    Two documents are linked if 80% or more of their words lie in five-word shingles that a banded
    alignment matches; linked documents, directly or by others, form a class. Returns ``doc_id``, ``class_id`` (the
    smallest doc_id of the class) and ``kept`` (true for that document), one row for each doc_id.
    Case and punctuation do not count. Null texts and texts without a word are alone in their
    class, rows without a doc_id are left out, and other columns are ignored. In scripts written
    without spaces, every character counts as a word.

    Texts of equal words are joined first, by a fingerprint. Of the others, those that agree on a
    sketch value meet in a bucket; a bucket of many texts is cut into blocks, and every pair of
    blocks is a task of its own, so neither a task nor the driver holds a whole large group.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    sketches = materialize(texts.mapInArrow(_sketches, "doc_id long, f1 long, f2 long, keys array<long>"), "sketches")
    # Only repeated texts are looked up, so the rows of one text that is copied everywhere stay where they are.
    firsts = materialize(
        sketches.groupBy("f1", "f2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    copies = materialize(
        sketches.select("doc_id", "f1", "f2").join(bounded(firsts), ["f1", "f2"], "left")
        .select("doc_id", F.coalesce("first", "doc_id").alias("first")), "copies")
    postings = materialize(
        sketches.join(copies.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", F.explode("keys").alias("key")).distinct(), "postings")
    # Buckets of the same members are compared once.
    buckets = (
        postings.groupBy("key").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(doc_id))").alias("members"))
        .where("n > 1").groupBy("n", "members").agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("n") / BLOCK).alias("parts")))
    part = F.expr("pmod(xxhash64(doc_id, 7), parts)")
    met = materialize(
        postings.join(buckets, "key").withColumn("own", part)
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
        .select("doc_id", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")), "buckets")
    wanted = bounded(materialize(met.select("doc_id").distinct(), "compared"))
    shingles = texts.join(wanted, "doc_id", "left_semi").mapInArrow(_shingles, "doc_id long, shingles binary")
    links = (
        met.join(shingles, "doc_id").groupBy("key", "i", "j")
        .agg(F.collect_list(F.struct("doc_id", "shingles")).alias("members")).where("size(members) > 1")
        .select("members").mapInArrow(_links, "a long, b long"))
    classes = connected_components(links)
    return (
        texts.select("doc_id").distinct().join(copies.groupBy("doc_id").agg(F.min("first").alias("first")), "doc_id", "left")
        .join(classes.select(F.col("node").alias("first"), "component"), "first", "left")
        .select("doc_id", F.coalesce("component", "first", "doc_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near-copies: the one of the smallest doc_id."""
    classes = materialize(near_copy_classes(docs), "classes")
    return without(docs, materialize(classes.where("not kept"), "dropped"))


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy classes of the table ``documents``."""
    return near_copy_classes(read_table(spark, folder, "documents"))
