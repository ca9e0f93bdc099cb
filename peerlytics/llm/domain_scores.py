"""Scoring documents by the cross-entropy difference of two matched n-gram models.

A target model is learned from documents that are labelled good, a background model from all. Both
have the same vocabulary and order. Words that the target model has seldom met are smoothed with the
background model. A document is scored by what the other documents hold: its own words are taken out of
the counts first, so one that the target model learned from has no advantage. A document's score is
the mean loss for each word under the background model less that under the target model: the higher,
the more the text reads like the target and unlike the rest.

Every word and word pair of the corpus is counted, so the models grow with it and no process holds
them. Documents are dealt into blocks, and the range of hashes into slices. A block sends its different
words and pairs to their slices, with its counts; a slice adds up what all blocks sent and answers each
with the totals. However common a pair is, a block asks for it once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.llm.common import bounded, read_table
from peerlytics.llm.words import WordHasher, mix, row_runs
from peerlytics.session import materialize

#: Words in a block of documents; slices of the hashes for so many words of the corpus.
BLOCK_WORDS, SLICES, SLICED_WORDS = 1 << 20, 1024, 1 << 32
#: Weight of the word pair against the single word, and a count that every word has beforehand.
PAIR_WEIGHT, PRIOR = 0.7, 0.5


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts in all documents and in those of the target."""
    hasher, held, n = WordHasher(), [], 0

    def counted() -> pa.RecordBatch:
        words, count = np.unique(np.concatenate([w for w, _ in held]), return_counts=True)
        return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": count, "good": _among(words, np.concatenate([w[g] for w, g in held]))})

    for batch in batches:
        for row, data, at in row_runs(batch.column("text")):
            words, first = hasher(data, at)
            good = batch.column("good").slice(row, len(at) - 1).to_numpy(zero_copy_only=False)
            held.append((words, np.repeat(good, np.diff(first))))
            n += len(words)
            if n > 1 << 22:
                yield counted()
                held, n = [], 0
    if held:
        yield counted()


def _among(keys: np.ndarray, some: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``keys`` stands in ``some``, which has no others."""
    found, n = np.unique(some, return_counts=True)
    count = np.zeros(len(keys), np.int64)
    count[np.searchsorted(keys, found)] = n
    return count


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block and then of each word with the one before it (0 at the start of
    a text), and the number of words before each text and at the end."""
    hasher, words, ends = WordHasher(), [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for chunk in texts.chunks:
        for _, data, at in row_runs(chunk):
            found, first = hasher(data, at)
            words.append(found)
            ends.append(first[1:] + ends[-1][-1])
    word, first = np.concatenate(words), np.concatenate(ends)
    pair = word.copy()
    pair[1:] = mix(word[:-1] * np.uint64(31) + word[1:])
    pair[first[:-1][np.diff(first) > 0]] = 0
    return np.concatenate([word, pair]), first


def _own_counts(grams: np.ndarray, doc_of: np.ndarray, n_keys: int) -> np.ndarray:
    """For each numbered word or pair, how often its own document has it."""
    _, same, n = np.unique(doc_of * n_keys + grams, return_inverse=True, return_counts=True)
    return n[same]


def _packed(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype(np.int64).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * 8, "zstd", asbytes=True), np.int64)


def _answer(requests: pa.Table) -> pa.Table:
    """The total counts of the words and pairs of a slice, for each block that has them."""
    keys = [np.frombuffer(x.as_py(), np.uint64) for x in requests["keys"]]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    answers = {"block": requests["block"], "slice": requests["slice"], "size": pa.array([len(k) for k in keys], pa.int64())}
    for kind in ("n", "good"):
        counts = np.concatenate([_unpacked(x.as_py(), len(k)) for x, k in zip(requests[kind], keys)])
        total = np.bincount(at, weights=counts)[at]
        answers[kind] = pa.array([_packed(x) for x in np.split(total, ends)], pa.binary())
    return pa.table(answers)


def domain_scores(docs: DataFrame, target: DataFrame) -> DataFrame:
    """The cross-entropy difference of every document.

    ``target`` has the ``doc_id`` of the documents that the target model learns from. Returns one row for
    each row of ``docs``: ``doc_id``, ``n_words``, ``background_loss`` and ``target_loss`` (nats for each
    word) and ``score`` (their difference). Texts without a word, null ones included, have null losses
    and score 0. Case and punctuation do not count.

    The words are counted first, for the sizes of the models and their vocabulary, which is every word.
    """
    chosen = bounded(materialize(target.select("doc_id").where("doc_id is not null").distinct().withColumn("good", F.lit(True)), "target"))
    marked = docs.select("doc_id", "text").join(chosen, "doc_id", "left").select("doc_id", "text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = marked.select("text", "good").mapInArrow(_word_counts, "word long, n long, good long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    vocabulary, variety, *totals = (int(x or 0) for x in counts.agg(F.count("*"), F.count_if(F.col("good") > 0), F.sum("n"), F.sum("good")).first())
    slices = SLICES * (1 + totals[0] // SLICED_WORDS)
    edges = np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)

    def ask(block: pa.Table) -> pa.Table:
        grams, first = _grams(block["text"])
        good = np.tile(np.repeat(block["good"].to_numpy(), np.diff(first)), 2)
        keys, n = np.unique(grams, return_counts=True)
        among = _among(keys, grams[good])
        cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        full = np.flatnonzero(np.diff(cuts))
        parts = [slice(cuts[i], cuts[i + 1]) for i in full]
        return pa.table({
            "slice": pa.array(full, pa.int64()), "block": pa.array([block["block"][0].as_py()] * len(full), pa.int64()),
            "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
            "n": pa.array([_packed(n[p]) for p in parts], pa.binary()), "good": pa.array([_packed(among[p]) for p in parts], pa.binary())})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams, first = _grams(block["text"])
        n = np.diff(first)
        keys, at = np.unique(grams, return_inverse=True)
        doc_of = np.repeat(np.arange(len(n)), n)
        own = _own_counts(at, np.tile(doc_of, 2), len(keys))
        in_target = block["good"].to_numpy()[doc_of]
        starts = first[:-1][n > 0]
        answers = answers.sort_by("slice")
        losses, alone = [], 1 / max(vocabulary, 1)
        for total, name, prior, learned in ((totals[0], "n", PRIOR * vocabulary, True), (totals[1], "good", variety + 1, in_target)):
            known = np.concatenate([np.zeros(0, np.int64), *(_unpacked(x.as_py(), size.as_py()) for x, size in zip(answers[name], answers["size"]))])
            word, pair = np.split(known[at] - own * np.tile(np.broadcast_to(learned, len(doc_of)), 2), 2)
            # The background model's chance of a word, if there is one, is what the target model expects of it.
            alone = (word + prior * alone) / (total - n[doc_of] * learned + prior)
            # The first word of a text follows nothing, so it counts as a single word.
            seen = np.concatenate([[0], word[:-1]])[: len(word)]
            seen[starts] = 0
            weight = PAIR_WEIGHT * seen / (seen + 10)
            loss = np.concatenate([[0], np.cumsum(-np.log(weight * pair / np.maximum(seen, 1) + (1 - weight) * alone))])
            with np.errstate(invalid="ignore"):
                losses.append(pa.array((loss[first[1:]] - loss[first[:-1]]) / n, pa.float64(), from_pandas=True))
        return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(n, pa.int64()), "background_loss": losses[0], "target_loss": losses[1]})

    blocks = marked.withColumn("block", F.expr(f"pmod(xxhash64(doc_id, text), {1 + totals[0] // BLOCK_WORDS}L)")).groupBy("block")
    answers = (blocks.applyInArrow(ask, "slice long, block long, keys binary, n binary, good binary")
               .groupBy("slice").applyInArrow(_answer, "block long, slice long, size long, n binary, good binary"))
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, background_loss double, target_loss double"
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(score, kind).withColumn("score", F.expr("coalesce(background_loss - target_loss, 0D)"))


def run_domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the table ``documents`` for likeness to those that ``labels`` calls good."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    return domain_scores(read_table(spark, folder, "documents"), good)
