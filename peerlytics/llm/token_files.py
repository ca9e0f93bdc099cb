"""Token ids of a corpus in compressed binary blocks, by a static range asymmetric numeral system.

An archive is a folder with two tables. ``frequencies`` holds the one table of id frequencies that all
blocks share. ``blocks`` holds a row for each block: a run of whole documents in doc_id order. A
block's ids are dealt to lanes in turn, and each lane is a coder of its own, so a step codes one id
for every lane. Every few steps the coders' states are kept as a checkpoint, from which the ids after
it can be decoded without those before; a checksum guards the ids of the block. Spark writes the
tables, so an archive can lie in any store, and a lost task leaves no part of a block behind.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlytics.llm.common import bounded, read_table
from peerlytics.llm.token_counts import text_groups
from peerlytics.session import materialize, work_folder

#: Ids after which a block is closed at the end of a document, coders of a block, and steps between checkpoints.
BLOCK_IDS, LANES, CHECKPOINT = 1 << 18, 1024, 128
#: Frequencies sum to two to this power. States lie between 2 ** 31 and 2 ** 63.
BITS = 20
END_ID = 0
_DOUBLE, _CUT = re.compile(r"\s\s"), re.compile(r" (?=\S)")


class IdEncoder(dict):
    """Token ids by the tokenizers library; for byte-level BPE, words met before are looked up.

    Byte-level BPE never joins what stands before a single white space with what follows it, so a text
    is cut there, and the ids of a word are the same in every text. The items are these words, without
    the space before them or with the line feed, and their ids as little-endian 32-bit integers.
    """

    KNOWN = 1_250_000

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        rules = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.merges = self.library.model
        self.special = [t["content"] for t in rules.get("added_tokens", [])]
        self.by_word = not rules.get("normalizer") and not rules.get("post_processor") and rules.get("pre_tokenizer") == {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        # How the merges write the bytes of Latin letters beyond ASCII.
        self.letters = {c: self._parts(chr(c))[0] for c in range(0x80, 0x250) if chr(c).isalpha()} if self.by_word else {}

    def _parts(self, text: str) -> list[str]:
        return [part for part, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def __missing__(self, word: str) -> bytes:
        feed = word[:1] == "\n"
        end = word[-1:] if word[-1:] in (".", ",") else ""
        letters = word[feed : len(word) - len(end)]
        if letters.isalpha() and (letters.isascii() or max(letters) < "\u0250"):  # most words: no need to look for the cuts
            if not letters.isascii():
                letters = letters.translate(self.letters)
            parts = ["\u010a", letters] if feed else ["\u0120" + letters]
            parts += end
        else:
            parts = self._parts(word if feed else " " + word)
        self[word] = ids = array("I", [token.id for part in parts for token in self.merges.tokenize(part)]).tobytes()
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self) > self.KNOWN:
            self.clear()
        found = []
        for text in texts:
            if not self.by_word or any(s in text for s in self.special):
                found.append(self._whole(text))
                continue
            if _DOUBLE.search(text):
                first, *words = _CUT.split(text)
            else:
                first, *words = text.replace("\n", " \n").split(" ")
            found.append(self._whole(first) + b"".join(map(self.__getitem__, words)))
        return found


#: Encoders of this process, so that a worker's next task finds the words of the last.
_ENCODERS: dict[str, IdEncoder] = {}


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies near ``counts`` that sum to ``2 ** BITS``, at least 1 for every id that occurs."""
    seen = counts > 0
    if seen.sum() > 1 << (BITS - 1):
        raise ValueError(f"more than {1 << (BITS - 1)} different ids")
    spare = (1 << BITS) - int(seen.sum())
    scaled = seen + (counts / max(1, counts.sum()) * spare).astype(np.int64)
    scaled[np.argmax(counts)] += (1 << BITS) - scaled.sum()
    return scaled.astype(np.uint64)


def encode_block(ids: np.ndarray, frequency: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The coded words of a block, and for each checkpoint its states and the words coded so far.

    Coding runs from the last step to the first, so that decoding runs forward. The last step is
    filled up with the id that ends documents.
    """
    steps = -(-len(ids) // LANES)
    rows = np.full(steps * LANES, END_ID, np.uint32)
    rows[: len(ids)] = ids
    rows = rows.reshape(steps, LANES)
    state = np.full(LANES, 1 << 31, np.uint64)
    words, n, states, counts = [], 0, [], []
    for step in range(steps - 1, -1, -1):
        f = frequency[rows[step]]
        full = state >> np.uint64(63 - BITS) >= f
        words.append((state[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        n += len(words[-1])
        state = np.where(full, state >> np.uint64(32), state)
        high, low = np.divmod(state, f)
        state = (high << np.uint64(BITS)) + low + begin[rows[step]]
        if step % CHECKPOINT == 0:
            states.append(state)
            counts.append(n)
    return np.concatenate(words), np.array(states[::-1], "<u8"), np.array(counts[::-1], "<i8")


def decode_part(words: np.ndarray, state: np.ndarray, n: int, steps: int, frequency: np.ndarray, begin: np.ndarray,
                symbols: np.ndarray) -> np.ndarray:
    """The ids of ``steps`` steps from a checkpoint with its states and number of words."""
    out = np.empty((steps, LANES), np.uint32)
    for step in range(steps):
        slot = state & np.uint64((1 << BITS) - 1)
        out[step] = ids = symbols[slot]
        state = frequency[ids] * (state >> np.uint64(BITS)) + slot - begin[ids]
        low = np.flatnonzero(state < 1 << 31)
        state[low] = (state[low] << np.uint64(32)) | words[n - len(low) : n]
        n -= len(low)
    return out.ravel()


_BLOCKS = "shard long, first_id long, doc_ids binary, lengths binary, n_ids long, words binary, states binary, counts binary, crc32 long"


def _table(rows: list) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.uint64)
    counts[[r["id"] for r in rows]] = [r["frequency"] for r in rows]
    return counts, np.cumsum(counts) - counts


def write_archive(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Writes the token ids of every whole text to the new archive ``folder``, in doc_id order.

    ``tokenizer`` is the path of a tokenizers definition (.json) on the driver. Special tokens are not
    added; each document is followed by id 0. Null texts count as empty, and rows without a doc_id are
    left out.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = IdEncoder(definition.value)
        encoder = _ENCODERS[tokenizer]
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            row = 0
            for texts in text_groups(batch.column("text")):
                ids = [x + end for x in encoder.encode(texts)]
                n = np.bincount(np.frombuffer(b"".join(ids), "<u4"))
                used = np.flatnonzero(n)
                counts = [np.stack([used, n[used]]).astype("<i8").tobytes()] + [None] * (len(ids) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(ids)), batch.column("shard").slice(row, len(ids)),
                     pa.array(ids, pa.binary()), pa.array(counts, pa.binary())], names=["doc_id", "shard", "ids", "counts"])
                row += len(ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for x in batch.column("counts"):
                used, n = np.frombuffer(x.as_py(), "<i8").reshape(2, -1)
                total = np.pad(total, (0, max(0, used[-1] + 1 - len(total))))
                total[used] += n
        yield pa.RecordBatch.from_pydict({"id": np.flatnonzero(total), "n": total[total > 0]})

    ordered = docs.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    path = f"{work_folder(spark, 'token-ids')}"
    ordered.withColumn("shard", F.spark_partition_id().cast("long")).mapInArrow(
        tokenize, "doc_id long, shard long, ids binary, counts binary").write.option("compression", "zstd").parquet(path)
    ids = spark.read.parquet(path)
    counted = ids.where("counts is not null").select("counts").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = counted.collect()  # one row for each id of the vocabulary that occurs
    totals = np.zeros(max((r["id"] for r in found), default=0) + 1, np.int64)
    totals[[r["id"] for r in found]] = [r["n"] for r in found]
    scaled = scaled_frequencies(totals)
    spark.createDataFrame([(int(i), int(scaled[i])) for i in np.flatnonzero(scaled)], "id long, frequency long").coalesce(1).write.parquet(
        f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast((scaled, np.cumsum(scaled) - scaled))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes]] = []
        shard, size = None, 0

        def block() -> pa.RecordBatch:
            data = b"".join(x for _, x in held)
            every = np.frombuffer(data, "<u4")
            words, states, counts = encode_block(every, *shared.value)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "first_id": held[0][0], "doc_ids": np.array([i for i, _ in held], "<i8").tobytes(),
                "lengths": np.array([len(x) // 4 for _, x in held], "<i8").tobytes(), "n_ids": len(every), "words": words.tobytes(),
                "states": states.tobytes(), "counts": counts.tobytes(), "crc32": zlib.crc32(data)}])

        for batch in batches:
            for doc_id, of, x in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "shard", "ids"))):
                if held and (of != shard or size >= 4 * BLOCK_IDS):
                    yield block()
                    held, size = [], 0
                shard = of
                held.append((doc_id, x))
                size += len(x)
        if held:
            yield block()

    ids.select("doc_id", "shard", "ids").mapInArrow(blocks, _BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of an archive: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (its end id included) and ``ids`` (little-endian unsigned 32-bit integers).

    Blocks are decoded in parallel. A block whose ids do not match its checksum raises an error.
    """
    shared = spark.sparkContext.broadcast(_table(spark.read.parquet(f"{folder}/frequencies").collect()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, begin = shared.value
        symbols = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64))
        for batch in batches:
            for row in batch.to_pylist():
                words, states = np.frombuffer(row["words"], "<u4"), np.frombuffer(row["states"], "<u8").reshape(-1, LANES)
                steps = -(-row["n_ids"] // LANES)
                parts = [decode_part(words, state, n, min(CHECKPOINT, steps - i * CHECKPOINT), frequency, begin, symbols)
                         for i, (state, n) in enumerate(zip(states, np.frombuffer(row["counts"], "<i8").tolist()))]
                data = np.concatenate(parts)[: row["n_ids"]].astype("<u4").tobytes()
                if zlib.crc32(data) != row["crc32"]:
                    raise ValueError(f"damaged block: shard {row['shard']}, first document {row['first_id']}")
                lengths = np.frombuffer(row["lengths"], "<i8")
                ends = np.cumsum(lengths)
                for i in range(0, len(lengths), 1000):
                    some = slice(i, i + 1000)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": np.frombuffer(row["doc_ids"], "<i8")[some], "start": (row["start"] + ends - lengths)[some],
                        "n_tokens": lengths[some], "ids": [data[4 * (e - n) : 4 * e] for e, n in zip(ends[some].tolist(), lengths[some].tolist())]})

    stored = spark.read.parquet(f"{folder}/blocks")
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    index = Window.partitionBy("shard").orderBy("first_id", "doc_ids")
    starts = materialize(
        stored.select("shard", "first_id", "doc_ids", "n_ids").withColumn("within", F.sum("n_ids").over(index) - F.col("n_ids"))
        .join(shards, "shard").select("shard", "first_id", F.xxhash64("doc_ids").alias("docs"), (F.col("before") + F.col("within")).alias("start")), "starts")
    return (
        stored.withColumn("docs", F.xxhash64("doc_ids")).join(bounded(starts), ["shard", "first_id", "docs"])
        .select("shard", "first_id", "doc_ids", "lengths", "n_ids", "words", "states", "counts", "crc32", "start")
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the table ``documents`` to an archive with the byte-level BPE of 50,000 tokens, reads it
    back, and returns where each document's ids lie and their unsigned checksum."""
    archive = f"{work_folder(spark, 'token-archive')}-{uuid.uuid4().hex}"
    write_archive(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), archive)
    return read_archive(spark, archive).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
