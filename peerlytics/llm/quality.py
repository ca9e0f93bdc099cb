"""Quality rules whose thresholds are chosen with a bound on falsely rejected documents.

Fixed rules reject texts that are short or mostly repeat themselves. Further rules reject a document
when one of its ratios is high. Their cutoffs come from labelled documents, for each language by
itself: a cutoff may be used only if an exact binomial test shows that it rejects less than 1% of the
good documents there, at a level shared out over all cutoffs that are tried (Bonferroni), so with 95%
confidence every cutoff in use keeps the bound. Of these, the rule takes the one that rejects most bad
documents while hardly any good ones. Without enough labels there is no such cutoff, and nothing is
rejected by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlytics.llm.common import bounded, read_table, without
from peerlytics.llm.mixing import SPACE
from peerlytics.session import materialize

SHORTEST, MOST_REPEATED = 50, 0.5
FALSE_REJECTIONS, ERROR = 0.01, 0.05
#: Steps in which cutoffs are tried, and bad documents that outweigh one good document rejected.
STEPS, GOOD_WEIGHT = 50, 20


#: Ratios between 0 and 1, high for bad text: symbols for each word, lines and windows that repeat,
#: and the mean length of a word against 20 characters, both ways.
RULES = {
    "symbols": "least(1, n_symbols / greatest(n_words, 1))",
    "repeated_lines": "least(1, n_dup_lines / greatest(n_lines, 1))",
    "repeated_words": "least(1, n_repeat_words / greatest(n_words, 1))",
    "long_words": "least(1, word_chars / greatest(n_words, 1) / 20)",
    "short_words": "1 - least(1, word_chars / greatest(n_words, 1) / 20)",
}


def _step(rule: str) -> Column:
    return F.floor(F.expr(RULES[rule]) * STEPS)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each document, beside its ``doc_id`` and ``lang``."""
    words = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.array_remove(F.split("text", SPACE), ""))
    windows = F.expr("slice(transform(words, (w, i) -> struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) AS h, i AS i)), 1, greatest(size(words) - 2, 0))")
    lines = F.expr(r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')")
    counted = words.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"), F.sort_array(windows).alias("windows"))
    # Equal windows are neighbours after sorting; their places are then put in text order, and each
    # adds the words that the one before does not cover.
    found = F.expr("""array_sort(filter(transform(windows, (x, j) ->
        IF(x.h <=> get(windows, j - 1).h OR x.h <=> get(windows, j + 1).h, x.i, NULL)), i -> i IS NOT NULL))""")
    covered = F.aggregate(found, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                          lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
                          lambda a: a["n"])
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"))


def safe_cutoffs(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """For each language (``stratum``), the step from which each rule rejects; null where none is safe.

    The test is exact: the chance of at most as many rejected good documents as there are, if 1% of
    all were rejected, summed term by term.
    """
    good = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    steps = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), _step(n).alias("step")) for n in RULES]))
    tried = (
        measures.where(f"n_words >= {SHORTEST} and n_repeat_words <= {MOST_REPEATED} * n_words").join(good, "doc_id")
        .select(_stratum(), "good", steps.alias("at")).groupBy("stratum", "at.rule", "at.step")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")))
    group = Window.partitionBy("stratum", "rule")
    down = group.orderBy(F.desc("step"))
    tried = (
        tried.withColumn("n", F.sum("good").over(group)).withColumn("good", F.sum("good").over(down))
        .withColumn("bad", F.sum("bad").over(down)).withColumn("level", ERROR / F.count("*").over(Window.partitionBy())))
    chance = F.expr(f"""aggregate(sequence(0L, good), struct(n * ln(1 - {FALSE_REJECTIONS}D) AS t, 0D AS s),
        (a, k) -> struct(a.t + ln(greatest(n - k, 1) / (k + 1)) + ln({FALSE_REJECTIONS}D / (1 - {FALSE_REJECTIONS}D)) AS t, a.s + exp(a.t) AS s), a -> a.s)""")
    useful = tried.where(f"good < n * {FALSE_REJECTIONS} and bad > {GOOD_WEIGHT} * good").where(chance <= F.col("level"))
    best = useful.groupBy("stratum", "rule").agg(F.max_by("step", F.struct(F.col("bad") - GOOD_WEIGHT * F.col("good"), "step")).alias("step"))
    return best.groupBy("stratum").agg(*[F.min(F.when(F.col("rule") == n, F.col("step"))).alias(f"from_{n}") for n in RULES])


def _stratum() -> Column:
    return F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("stratum")


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (by the fixed rules) and ``kept``. A null text has no words and
    fails; a null language is a language of its own. ``labels`` has ``doc_id`` and ``quality`` (1 good,
    0 bad); null labels are ignored, and of several for one document the worst counts.
    """
    measures = materialize(text_measures(docs), "measures")
    cutoffs = materialize(safe_cutoffs(measures, labels), "cutoffs")
    failed = F.expr(f"n_words < {SHORTEST} or n_repeat_words > {MOST_REPEATED} * n_words")
    high = [F.coalesce(_step(n) >= F.col(f"from_{n}"), F.lit(False)) for n in RULES]
    rejected = high[0]
    for rule in high[1:]:
        rejected = rejected | rule
    return (
        measures.withColumn("stratum", _stratum()).join(bounded(cutoffs), "stratum", "left")
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                failed.alias("base_failed"), (~failed & ~rejected).alias("kept")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject."""
    return without(docs, materialize(quality_verdicts(docs, labels).where("not kept").select("doc_id"), "rejected"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on the table ``documents``, with cutoffs from the table ``labels``."""
    return quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
