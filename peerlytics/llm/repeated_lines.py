"""Removes lines that many documents share, with an index of levelled sorted runs of line hashes.

Menus, footers and licence headers stand in thousands of documents. The index knows, for every line, in
how many documents it was found and the largest doc_id among them. It grows batch by batch: the lines of a
new batch are merged against the stored runs, those that the runs have settled already fall away, and the
rest becomes a sorted run of its own. When a level holds a few runs, they are merged into one run of the
next level, so a line is rewritten only as often as there are levels.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.llm.common import BROADCAST_ROWS, bounded, read_table
from peerlytics.session import materialize

#: A line counts from this many characters on, and is repeated from this many documents on.
MIN_CHARS, MIN_DOCS = 20, 3
#: Runs that a level holds before they are merged, and batches that a table given at once is cut into.
FANOUT, BATCHES = 3, 4
BLANKS = " \t\n\v\f\r"
KEY = ["h1", "h2"]

#: Stored runs of an index, level by level. Each has ``h1``, ``h2``, ``n_docs`` and ``last_doc``.
Runs = list[list[DataFrame]]


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    line = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, ascii_uppercase, ascii_lowercase))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """The place and the 128-bit hash of every line that counts: ``doc_id``, ``version`` (hash of the
    whole text), ``place``, ``h1``, ``h2``."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keys = lines.select("doc_id", "version", "place", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= MIN_CHARS)
    return keys.select("doc_id", "version", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def _merged(runs: list[DataFrame]) -> DataFrame:
    every = reduce(lambda a, b: a.unionByName(b), runs)
    return every.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def _store(run: DataFrame) -> DataFrame:
    return materialize(run.sortWithinPartitions(*KEY), "line-run")


def add_batch(runs: Runs, lines: DataFrame) -> Runs:
    """The index with the lines (see :func:`hashed_lines`) of documents that it has not seen yet.

    A line is settled once a stored run has it in enough documents, one of them with a doc_id as large
    as any of the batch; then the batch has nothing to add about it.
    """
    found = lines.groupBy(*KEY).agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
    for run in (run for level in runs for run in level):
        settled = run.where(F.col("n_docs") >= MIN_DOCS).select(*KEY, F.col("last_doc").alias("known_last")).hint("merge")
        same = [found[k] == settled[k] for k in KEY]
        found = found.join(settled, [*same, found.last_doc <= settled.known_last], "left_anti")
    runs = [list(level) for level in runs] or [[]]
    runs[0].append(_store(found))
    for level in range(len(runs)):
        if len(runs[level]) == FANOUT:
            if level + 1 == len(runs):
                runs.append([])
            runs[level + 1].append(_store(_merged(runs[level])))
            runs[level] = []
    return runs


def repeated_lines(runs: Runs) -> DataFrame:
    """The lines of an index that enough documents hold: ``h1``, ``h2``, ``n_docs``, ``last_doc``."""
    return _merged([run for level in runs for run in level]).where(F.col("n_docs") >= MIN_DOCS)


def _without_places(text: Column, places: Column) -> Column:
    """The lines of ``text`` but those at ``places``. The outer transform splits the text only once."""
    def kept(lines: Column) -> Column:
        rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(rest, lambda i: F.get(lines, i)), "\n")

    return F.get(F.transform(F.array(F.split(text, "\n")), kept), F.lit(0))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated line left only in the document of the largest doc_id that holds it.

    Lines end at line feeds. They are equal if they differ only in white space at their ends and the case
    of A-Z. Lines of at least 20 characters that 3 or more documents hold are repeated. ``text`` becomes
    the lines that stay; ``n_lines`` (before) and ``n_dropped`` are added, or replace columns of that
    name. A null text becomes an empty one, which has one line. Rows with one doc_id are one document;
    rows without a doc_id lose no lines and do not count. An empty table gives an empty one.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    bounds = texts.agg(F.percentile_approx("doc_id", [i / BATCHES for i in range(1, BATCHES)])).first()[0] or []
    batch = reduce(lambda a, b: a + b, [(F.col("doc_id") > b).cast("int") for b in bounds], F.lit(0))
    lines = materialize(hashed_lines(texts).withColumn("batch", batch), "lines")
    runs: Runs = []
    for i in reversed(range(len(bounds) + 1)):  # the largest doc_ids first: they settle the most
        runs = add_batch(runs, lines.where(F.col("batch") == i))
    repeated = materialize(repeated_lines(runs), "repeated-lines")
    dropped = materialize(
        lines.join(bounded(repeated), KEY).where("doc_id < last_doc").select("doc_id", "version", "place"), "dropped-lines")
    places = dropped.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))
    if dropped.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.xxhash64("text").alias("version"))
    text = F.coalesce("row.text", F.lit(""))
    kept = F.when(F.col("places").isNull(), text).otherwise(_without_places(text, F.col("places")))
    columns = [kept.alias(c) if c.lower() == "text" else F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return row.join(places, ["doc_id", "version"], "left").select(
        *columns, (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("n_dropped"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the table ``documents``: its lines, how many of them are dropped as repeated, and
    the SHA-256 of the text that stays."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
