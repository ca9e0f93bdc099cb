"""Mixing document sources to target weights by Sainte-Laguë apportionment.

The words of the mix are dealt in equal blocks: first to the sources by their targets, then within
a source to shards of its documents by their words. Both times the blocks go to the highest
quotients ``claim / 1, claim / 3, claim / 5, ...``, so the quotas are whole numbers and none is
further from its share than rounding makes it. Within a shard the documents stand in a seeded order,
and the quota is a run of blocks from the start of that line, going round it again if it is longer.
Documents are taken whole: what the last of them leaves open of the quota is filled with the largest of the
shard's other documents that still fit in. Where even that leaves more than a block open, the beginning of one
document is repeated; if possible one that the mix also has as a whole, so that nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlytics.llm.common import bounded, read_table
from peerlytics.session import materialize

WEIGHTS = (5, 2, 1)
#: Words of the mix, and most words that it takes from a source, over the words that there are.
SHARE, MOST = 1.5, 2.0
BLOCK_WORDS = 64
SHARD_DOCUMENTS = 4096
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")), F.lit(0)).cast("long")


def targets(sources: DataFrame) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``, one row for each source.

    The weights repeat over the sources in code point order, null last. A target stops at twice the
    source's words, and what is over goes to the other sources by weight. That is one price per
    weight for all sources below their limit: the largest of the prices that result when the sources
    are filled up one after another, those with the lowest limit per weight first.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (nth % len(WEIGHTS) + 1).cast("int"))
    limit = MOST * F.col("source_size")
    everyone = Window.partitionBy()
    line = Window.orderBy(F.col("limit") / F.col("weight"), "nth")
    price = (SHARE * F.sum("source_size").over(everyone) - F.sum("limit").over(line) + F.col("limit")) / (
        F.sum("weight").over(everyone) - F.sum("weight").over(line) + F.col("weight"))
    return (
        sources.withColumn("nth", nth).withColumn("weight", weight).withColumn("limit", limit)
        .withColumn("price", price).withColumn("price", F.max("price").over(everyone))
        .withColumn("target", F.least("limit", F.col("price") * F.col("weight")))
        .drop("nth", "weight", "limit", "price"))


def apportion(claims: DataFrame, group: str, key: str, claim: str, seats: str) -> DataFrame:
    """Deals the ``seats`` of each group to its rows by the highest quotients of their ``claim``.

    Rounding ``claim / divisor`` gives all but a few seats; only the quotients next to the last seat
    are listed and ranked, about two for each row. Adds ``quota``.
    """
    all_of = Window.partitionBy(group)
    total, n = F.sum(claim).over(all_of), F.count("*").over(all_of)
    rounded = claims.withColumn("total", total).withColumn("near", F.when(
        F.col("total") > 0, F.ceil(F.col(claim) / F.col("total") * n / 2) + 1).otherwise(0))
    rounded = rounded.withColumn("base", F.when(
        F.col("total") > 0, F.floor(F.col(claim) / F.col("total") * F.col(seats) + 0.5)).otherwise(0).cast("long"))
    rounded = rounded.withColumn("open", F.col(seats) - F.sum("base").over(all_of))
    step = F.col("step")
    quotient = F.when(F.col("open") > 0, -F.col(claim) / (2 * (F.col("base") + step) + 1)).otherwise(
        F.col(claim) / (2 * (F.col("base") - step) - 1))
    changes = (
        rounded.where(f"open <> 0 and {claim} > 0").withColumn("step", F.explode(F.expr("sequence(0L, near)")))
        .where("open > 0 or base > step").withColumn("quotient", quotient)
        .withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy("quotient", key)))
        .where("rank <= abs(open)").groupBy(group, key).agg(F.sum(F.signum("open")).cast("long").alias("change")))
    return (
        rounded.join(changes, [group, key], "left")
        .withColumn("quota", F.col("base") + F.coalesce("change", F.lit(0)))
        .drop("total", "near", "base", "open", "change"))


def mix_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row for each doc_id: ``size`` (words), ``source_size``, ``target`` (of its source),
    ``copies`` (times that it is taken whole), ``part`` (words taken from the start of one more
    copy) and ``taken`` (words in all, at most twice its size). Null sources are a source, null and
    empty texts have no words. Rows that repeat a doc_id count as one document, and rows without one
    are left out. The same seed gives the same plan.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sizes = materialize(
        docs.where("doc_id is not null").select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .groupBy("doc_id").agg(F.min(F.struct("source", "size")).alias("row")).select("doc_id", "row.*")
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "sizes")
    sources = targets(sizes.groupBy("source", "key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")))
    sources = sources.withColumn("all", F.lit(0)).withColumn(
        "blocks", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS))
    sources = materialize(
        apportion(sources, "all", "key", "target", "blocks").select(
            "key", "source_size", "target", F.col("quota").alias("blocks"), F.ceil(F.col("n") / SHARD_DOCUMENTS).alias("shards")),
        "sources")
    dealt = sizes.drop("source").join(bounded(sources), "key").withColumn(
        "shard", F.expr(f"pmod(xxhash64(doc_id, {seed}L), shards)"))
    shards = dealt.groupBy("key", "shard", "blocks").agg(F.sum("size").alias("words"))
    quotas = materialize(apportion(shards, "key", "shard", "words", "blocks").select(
        "key", "shard", "words", F.least(F.col("quota") * BLOCK_WORDS, F.floor(MOST * F.col("words"))).alias("quota")), "quotas")
    line = Window.partitionBy("key", "shard").orderBy(F.expr(f"xxhash64({seed}L, doc_id)"), "doc_id")
    lined = materialize(
        dealt.join(bounded(quotas), ["key", "shard"]).withColumn("through", F.sum("size").over(line))
        .withColumn("copies", F.when(F.col("words") > 0, F.expr("quota div words")).otherwise(0))
        .withColumn("rest", F.expr("quota - copies * words"))
        .withColumn("fits", F.expr("size > 0 and through <= rest"))
        .select("doc_id", "size", "source_size", "target", "copies", "key", "shard", "rest", "fits"), "lined-up")
    filling = materialize(
        lined.groupBy("key", "shard").agg(
            (F.max("rest") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))), F.lit(0))).alias("gap"),
            F.max("copies").alias("rounds"),
            F.reverse(F.array_sort(F.collect_list(F.when(F.expr("size > 0 and rest > 0"), F.struct("size", "doc_id", "fits"))))).alias("all"))
        .withColumn("filled", F.expr(f"""aggregate(all, struct(gap, cast(array() as array<{kind}>) as ids),
            (a, d) -> if(not d.fits and d.size <= a.gap, struct(a.gap - d.size as gap, concat(a.ids, array(d.doc_id)) as ids), a))"""))
        .withColumn("open", F.expr("filter(all, d -> not d.fits and not array_contains(filled.ids, d.doc_id))"))
        .withColumn("once", F.expr("if(rounds = 1, open, filter(array_except(all, open), d -> d.size > filled.gap))"))
        .withColumn("cut", F.expr(f"if(filled.gap > {BLOCK_WORDS}, slice(if(size(once) > 0, once, open), -1, 1), array())"))
        .select(F.inline(F.expr("""concat(transform(filled.ids, i -> struct(i as doc_id, 1 as more, 0L as part)),
            transform(cut, d -> struct(d.doc_id as doc_id, 0 as more, filled.gap as part)))"""))), "filling")
    return (
        lined.join(bounded(filling), "doc_id", "left")
        .withColumn("copies", F.expr("copies + cast(fits as int) + coalesce(more, 0)"))
        .withColumn("part", F.coalesce("part", F.lit(0)))
        .select("doc_id", "size", "source_size", "target", "copies", "part", F.expr("copies * size + part").alias("taken")))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: a row for each copy that it takes.

    Where the plan takes a part of a document, that copy's text is cut after the part's last word,
    and ``n_chars``, if there is such a column, is that of the cut text.
    """
    plan = bounded(materialize(mix_plan(docs, seed).where("taken > 0").select("doc_id", "copies", "part"), "mix"))
    # The rows stay whole in a column of their own, so that no column of theirs can clash with the plan's.
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(plan, "doc_id")
    text = F.col("row.text")
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(words, 1, F.col("part").cast("int")), "")
    copies = F.array_repeat(text, F.col("copies").cast("int"))
    mixed = rows.withColumn("text", F.explode(F.when(F.col("part") > 0, F.concat(copies, F.array(cut))).otherwise(copies)))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("part") > 0, F.length("text"))}
    return mixed.select([
        F.coalesce(changed[c.lower()], F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) if c.lower() in changed
        else F.col(f"row.`{c}`") for c in docs.columns])


def run_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the table ``documents``."""
    return mix_plan(read_table(spark, folder, "documents"))
