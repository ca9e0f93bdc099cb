"""Token counts by a compiled finite-state tokenizer.

Counting works in two deterministic transducers. The first reads characters and marks where the
tokenizer cuts the text into pieces (words with their space, numbers, symbols, runs of white space,
contractions). It runs over equal chunks of a batch at once: each chunk is first read from every
state, which gives a map from entry to exit states; a parallel prefix scan composes the maps, which
gives every chunk's true entry state; then each chunk is read from it. The second transducer reads
pieces and emits the number of tokens that the vocabulary's merges leave of each. Its transitions are
compiled when a piece is first met, with the tokenizer library's own merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.llm.common import read_table

LIMIT = 512
#: Compiled pieces that a task keeps, and characters that it reads at a time and in a chunk.
KNOWN, READ, CHUNK = 1_000_000, 1 << 21, 256

# Classes of characters, as the cutting rules tell them apart, and the end of a text.
SPACE, BLANK, NUMBER, SYMBOL, QUOTE, LETTER, STMD, E, L, RV, END = range(11)
# What was read last: nothing that goes on, a letter, number or symbol; an apostrophe that may begin
# a contraction, then its first letter if an e or an l must follow; one or more blanks, the last of
# them a space or another blank.
FRESH, IN_WORD, IN_NUMBER, IN_SYMBOLS, QUOTED, WANTS_E, WANTS_L, ONE_SPACE, SPACES, ONE_BLANK, BLANKS = range(11)
#: Outputs: a piece begins at this character, at the one before it.
HERE, BEFORE = 1, 2


def _step(state: int, char: int) -> tuple[int, int]:
    """The next state and the output of the cutting transducer."""
    letter = LETTER <= char <= RV
    if state in (WANTS_E, WANTS_L):
        if char == (E if state == WANTS_E else L):
            return FRESH, 0
        after, out = _step(IN_WORD, char)
        return after, out | BEFORE
    if char == END:
        return FRESH, 0
    if state == QUOTED:
        if char == STMD:
            return FRESH, 0
        if char in (RV, L):
            return (WANTS_E if char == RV else WANTS_L), 0
        state = IN_SYMBOLS
    if char in (SPACE, BLANK):
        if state in (ONE_SPACE, SPACES, ONE_BLANK, BLANKS):
            return (SPACES if char == SPACE else BLANKS), 0
        return (ONE_SPACE if char == SPACE else ONE_BLANK), HERE
    kind = IN_WORD if letter else IN_NUMBER if char == NUMBER else IN_SYMBOLS
    if state == kind or state == ONE_SPACE:  # a single space belongs to what follows it
        return kind, 0
    if state == SPACES:
        return kind, BEFORE
    return (QUOTED if char == QUOTE else kind), HERE | (BEFORE if state == BLANKS else 0)


_MOVES = [_step(i & 15, i >> 4) if i & 15 < 11 and i >> 4 < 11 else (0, 0) for i in range(256)]
_NEXT, _OUT = (bytes(m[k] for m in _MOVES) for k in (0, 1))


def _moved(table: bytes, at: np.ndarray) -> np.ndarray:
    return np.frombuffer(at.tobytes().translate(table), np.uint8).reshape(at.shape)


def cuts(classes: np.ndarray) -> np.ndarray:
    """Where pieces begin in a row of character classes. Texts in it are ended by ``END``."""
    width = -(-len(classes) // CHUNK)
    chars = np.full(width * CHUNK, END, np.uint8)
    chars[: len(classes)] = classes
    chars = np.ascontiguousarray(chars.reshape(width, CHUNK).T) << 4  # a row for each place in the chunks
    maps = np.repeat(np.arange(11, dtype=np.uint8)[:, None], width, axis=1)
    for row in chars:
        maps = _moved(_NEXT, maps | row)
    reach = 1
    while reach < width:  # maps[:, i] then leads through the chunks i - 2 * reach + 1 .. i
        maps = np.concatenate([maps[:, :reach], np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)], axis=1)
        reach *= 2
    state = np.concatenate([[FRESH], maps[FRESH, :-1]]).astype(np.uint8)
    out = np.empty_like(chars)
    for i, row in enumerate(chars):
        at = state | row
        out[i] = at
        state = _moved(_NEXT, at)
    out = _moved(_OUT, out).T.ravel()[: len(classes)]
    begins = (out & HERE).astype(bool)
    begins[:-1] |= out[1:] >= BEFORE
    return np.flatnonzero(begins)


class TokenCounter:
    """Counts tokens as ``tokenizers`` does for a byte-level BPE definition."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        rules = json.loads(definition)
        cutter = rules.get("pre_tokenizer") or {}
        if rules.get("normalizer") or cutter.get("type") != "ByteLevel" or cutter.get("add_prefix_space") or not cutter.get("use_regex", True):
            raise ValueError("only byte-level BPE definitions without a normalizer can be compiled")
        self.library = Tokenizer.from_str(definition)
        self.merges = self.library.model
        self.special = [t["content"] for t in rules.get("added_tokens", [])]
        self.classes = np.full(0x110000, 255, np.uint8)
        for chars, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("e", E), ("l", L), ("rv", RV)):
            self.classes[[ord(c) for c in chars]] = kind
        self.known: dict[str, int] = {}

    def _classify(self, text: np.ndarray) -> np.ndarray:
        """Classes of characters. New ones are told apart by what the library joins them with."""
        found = self.classes[text]
        if (found == 255).any():
            for code in np.unique(text[found == 255]).tolist():
                joined = [len(self.library.pre_tokenizer.pre_tokenize_str(c + chr(code))) == 1 for c in "a1!\n"]
                self.classes[code] = (LETTER, NUMBER, SYMBOL, BLANK)[joined.index(True)]
            found = self.classes[text]
        return found

    def _emitted(self, piece: str) -> int:
        """Tokens that the merges leave of a piece. Printable ASCII stands for itself in them, but for the space."""
        if piece.isascii() and piece.isprintable():
            return len(self.merges.tokenize(piece.replace(" ", "\u0120")))
        return sum(len(self.merges.tokenize(part)) for part, _ in self.library.pre_tokenizer.pre_tokenize_str(piece))

    def _count_pieces(self, pieces: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > KNOWN:
            known.clear()
        known.update((piece, self._emitted(piece)) for piece in set(pieces).difference(known))
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        total = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if any(s in text for s in self.special):  # these cut a text before all other rules
                total[i] = len(self.library.encode(text, add_special_tokens=False))
        plain = ["" if n else t for t, n in zip(texts, total.tolist())]
        joined = "\0".join(plain) + "\0"
        ends = np.cumsum([len(t) + 1 for t in plain]) - 1
        classes = self._classify(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32))
        classes[ends] = END
        begins = cuts(classes)
        of = np.searchsorted(ends, begins)
        stops = np.minimum(np.append(begins[1:], len(joined)), ends[of])
        pieces = [joined[a:b] for a, b in zip(begins.tolist(), stops.tolist())]
        return total + np.bincount(of, self._count_pieces(pieces), len(texts)).astype(np.int64)


#: Counters of this process, so that a worker's next task finds the pieces compiled.
_COUNTERS: dict[str, TokenCounter] = {}


def text_groups(column: pa.Array, size: int = READ) -> Iterator[list[str]]:
    """The texts of a column, null as empty, in lists of about ``size`` characters."""
    held, n = [], 0
    for text in column:
        held.append(text.as_py() or "")
        n += len(held[-1])
        if n >= size:
            yield held
            held, n = [], 0
    if held:
        yield held


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of every whole text, as the tokenizers library counts them, without added ones.

    ``tokenizer`` is the path of a byte-level BPE definition (.json) on the driver. Returns
    ``doc_id``, ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and ``over_limit`` (more than 512), one
    row for each row of ``docs``. Null texts count as empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _COUNTERS.get(tokenizer) or _COUNTERS.setdefault(tokenizer, TokenCounter(definition.value))
        for batch in batches:
            n = [counter.count(texts) for texts in text_groups(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(np.concatenate(n) if n else [], pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return sized.mapInArrow(count, kind).withColumn("over_limit", F.col("n_tokens") > LIMIT)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the table ``documents`` with the byte-level BPE of 50,000 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
