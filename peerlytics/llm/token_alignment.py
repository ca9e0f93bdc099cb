"""Aligns the tokens that two tokenizers make of the same texts.

To carry over what one model has learned of its tokens (embeddings, losses, labels) to another, one must
know which tokens cover the same bytes. The documents of a batch are merged in lockstep: one vector holds a
pointer into the tokens of A and one into those of B for every document. Each step links the two tokens
that the pointers show and moves on whichever ends first, or both where they end together, which cuts the
text into a further group. Finished documents leave the vector. A long document takes several places in it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.llm.common import BROADCAST_ROWS, read_table
from peerlytics.llm.token_counts import text_groups
from peerlytics.llm.token_files import IdEncoder
from peerlytics.session import materialize

#: Characters that a task aligns at a time, and tokens of A that one place of the vector walks.
READ, STRETCH = 1 << 19, 256


class PieceEncoder(dict):
    """Token ids by the sentencepiece library, as little-endian 32-bit integers.

    If no piece of the model goes on behind a space or over a line feed, a word has the same ids in every
    text, and words met before are looked up. Words begin after a single space or with a line feed.
    """

    KNOWN = 1_000_000

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_proto=model)
        self.pieces = [self.library.id_to_piece(i) for i in range(len(self.library))]
        rules = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        plain = rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
        self.by_word = plain and not any("▁" in p.lstrip("▁") or "\n" in p for p in self.pieces)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, num_threads=1), "<u4")

    def __missing__(self, word: str) -> bytes:
        ids = self._whole(word)
        self[word] = ids = (ids[1:] if word[0] == "\n" else ids).tobytes()  # without the space that the library adds
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) > self.KNOWN:
            self.clear()
        found = []
        for text in texts:
            words = text.replace("\n", " \n").split(" ")
            if self.by_word and "" not in words:
                found.append(b"".join(map(self.__getitem__, words)))
            else:
                found.append(self._whole(text).tobytes())
        return found


class Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.begins[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ids) else 0)].tobytes()


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of byte-level BPE tokens. Printable Latin-1 characters stand for themselves; the other
    bytes, in order, are written as the characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return tokens


def piece_tokens(encoder: PieceEncoder) -> list[bytes]:
    """The bytes of sentencepiece tokens; control tokens stand for none."""
    library = encoder.library
    return [bytes([int(p[3:5], 16)]) if library.is_byte(i) else b"" if library.is_control(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(encoder.pieces)]


def walk(first: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merges the tokens of all documents in lockstep.

    ``first`` has each document's first token of A, and the number of all; ``ends_*`` say behind which byte
    tokens end. Returns the linked tokens (of A, of B) and the last tokens of each group (of A, of B).
    """
    places = -(-np.diff(first) // STRETCH)
    nth = np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places)
    i = np.repeat(first[:-1], places) + nth * STRETCH
    stop = np.minimum(i + STRETCH, np.repeat(first[1:], places))
    j = np.searchsorted(ends_b, np.where(i > 0, ends_a[i - 1], 0), side="right")
    links, cuts = [(i[:0], j[:0])], [(i[:0], j[:0])]
    while len(i):
        links.append((i, j))
        a, b = ends_a[i], ends_b[j]
        both = a == b
        cuts.append((i[both], j[both]))
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    (link_a, link_b), (cut_a, cut_b) = (map(np.concatenate, zip(*x)) for x in (links, cuts))
    return link_a, link_b, np.sort(cut_a), np.sort(cut_b)


class Writer:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3`` has the ids of each group in decimal."""

    def __init__(self, highest: int) -> None:
        ids = np.arange(highest + 1)
        self.widths = np.char.str_len(ids.astype(str)) if highest else np.ones(1, np.int64)
        width = int(self.widths.max())
        self.digits = np.zeros((highest + 1, width + 1), np.uint8)
        self.digits[:, :width] = np.frombuffer(ids.astype(f"S{width}").tobytes(), np.uint8).reshape(-1, width)

    def write(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, last: np.ndarray) -> list[str]:
        """The groups of each document; ``last`` has the number of groups up to its end."""
        before_a, before_b = np.append(0, cut_a + 1), np.append(0, cut_b + 1)  # tokens before each group
        place_a = np.arange(len(a)) + np.repeat(before_b[:-1], np.diff(before_a))
        place_b = np.arange(len(b)) + np.repeat(before_a[1:], np.diff(before_b))
        ids, signs = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[place_a], ids[place_b] = a, b
        signs[place_a[cut_a]], signs[place_b[cut_b]] = ord("|"), ord(";")
        widths = self.widths[ids]
        rows = self.digits[ids]
        rows[np.arange(len(ids)), widths] = signs
        text = rows[rows > 0].tobytes().decode("ascii")
        ends = np.append(0, np.cumsum(widths + 1))[(before_a + before_b)[last]].tolist()
        return [text[x : max(x, y - 1)] for x, y in zip([0, *ends], ends)]


class Aligner:
    """Aligns a byte-level BPE definition (A) with a sentencepiece model (B)."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.a, self.b = IdEncoder(definition), PieceEncoder(model)
        self.a.special, self.a.library.encode_special_tokens = [], True  # their strings are plain text
        self.spell_a = Spelling(byte_level_tokens(self.a.library.get_vocab(with_added_tokens=True)))
        self.spell_b = Spelling(piece_tokens(self.b))
        self.writer = Writer(max(len(self.spell_a.sizes), len(self.spell_b.sizes)))

    def _tokens(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """The ids of A and B; none where their bytes are not those of the text after a space."""
        a, b = self.a.encode([" " + t for t in texts]), self.b.encode([t or " " for t in texts])
        for k, text in enumerate(texts):
            raw = (" " + text).encode()
            if not text or any(s.spell(np.frombuffer(ids[k], "<u4")) != raw for s, ids in ((self.spell_a, a), (self.spell_b, b))):
                a[k] = b[k] = b""
        return a, b

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """A row for each text, with the columns of :func:`align_tokens` but for ``doc_id``."""
        parts = self._tokens(texts)
        n_a, n_b = (np.array([len(x) // 4 for x in ids], np.int64) for ids in parts)
        a, b = (np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in parts)
        first = np.append(0, np.cumsum(n_a))
        link_a, link_b, cut_a, cut_b = walk(first, np.cumsum(self.spell_a.sizes[a]), np.cumsum(self.spell_b.sizes[b]))
        last = np.searchsorted(cut_a, first[1:])
        doc = np.repeat(np.arange(len(texts)), n_a)
        size_a, size_b = len(self.spell_a.sizes), len(self.spell_b.sizes)
        pairs, n = np.unique((doc[link_a] * size_a + a[link_a]) * size_b + b[link_b], return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * size_a * size_b)
        links = pa.StructArray.from_arrays(
            [pa.array(x.astype(np.int32)) for x in (pairs // size_b % size_a, pairs % size_b, n)], names=["a", "b", "n"])
        return pa.RecordBatch.from_arrays(
            [pa.array(n_a), pa.array(n_b), pa.array(np.diff(last, prepend=0)), pa.array(self.writer.write(a, b, cut_a, cut_b, last)),
             pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), links)], names=["n_a", "n_b", "n_groups", "groups", "links"])


#: Aligners of this process, so that a worker's next task finds the words of the last.
_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def align_tokens(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Groups and links of the tokens of every whole text.

    ``tokenizer`` (A) is the path of a byte-level BPE definition (.json) and ``model`` (B) that of a
    sentencepiece model, both on the driver. A reads a space and the text; B adds that space itself. No
    special tokens are added, and their strings in a text are plain text. Returns for each row of ``docs``:
    ``doc_id``; ``n_a``, ``n_b``, ``n_groups``; ``groups``, the ids of the shortest runs of tokens that cover
    the same bytes (``a1,a2|b1;a3|b2,b3``); ``links``, the pairs of ids (a, b) whose tokens overlap and how
    often. A text that is null, empty or not spelled by both kinds of tokens has none: zeros, an empty
    text and no links. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as json_file, open(model, "rb") as model_file:
        given = docs.sparkSession.sparkContext.broadcast((json_file.read(), model_file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _ALIGNERS.get((tokenizer, model)) or _ALIGNERS.setdefault((tokenizer, model), Aligner(*given.value))
        for batch in batches:
            row = 0
            for texts in text_groups(batch.column("text"), READ):
                found = aligner.align(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), *found.columns], names=["doc_id", *found.schema.names])
                row += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: int>>")


def weigh_links(aligned: DataFrame, lookup_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``aligned`` (a stored table) with how usual its links are in all documents.

    The count of a pair of ids is the number of rows that link it. ``n_links`` is added, ``n_best`` (links
    whose count is the highest of their token of A, ties included) and ``count_sum`` (over all links).

    The commonest pairs, at most ``lookup_rows``, are sent to every task. Only rarer ones are shuffled, and
    each of those stands in few documents, so none makes a hot key.
    """
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.inline("links"))
    counts = materialize(links.groupBy("a", "b").agg(F.count("*").alias("n_docs")), "pair-counts")
    best = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    counts = materialize(counts.join(best, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")), "pair-weights")
    powers = counts.groupBy(F.floor(F.log2("n_docs")).alias("power")).count().orderBy(F.desc("power")).collect()  # at most 63 rows
    common, held = 1 << 62, 0
    for power, n in powers:
        held += n
        if held > lookup_rows:
            break
        common = 1 << power
    lookup = F.broadcast(counts.where(F.col("n_docs") >= common))
    weighed = links.join(lookup, ["a", "b"])
    if held > lookup_rows:
        rare = links.join(lookup.select("a", "b"), ["a", "b"], "left_anti")
        weighed = weighed.unionByName(rare.join(counts.where(F.col("n_docs") < common), ["a", "b"]))
    sums = weighed.groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("n_docs")).alias("count_sum"))
    return aligned.join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of the table ``documents`` by the byte-level BPE of 50,000 tokens and the sentencepiece
    model of 32,000 pieces, aligned; the groups as their SHA-256 (empty without tokens)."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256"))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
