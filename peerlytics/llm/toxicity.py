"""Toxicity by a weighted finite-state grammar over clauses.

A first transducer reads words and writes their roles: insult, threat, target, negation or reported
speech. Insults are common ones and word stems learned from labelled documents, each with a weight:
how surely a text that has it is toxic. Some stems also stand in harmless texts, but less often; these
are insults only in a text where they make up at least a learned share of the words. A second, weighted transducer reads the roles of a clause and
writes its score. An insult counts less after a negation or a verb of saying and more next to a person
who is addressed; a verb of violence counts only with such a target. So whole clauses are scored, not
words alone, and a document's score grows with each clause that matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from peerlytics.llm.common import read_table
from peerlytics.llm.words import WordHasher, mix, row_runs

THRESHOLD = 0.3
#: Labelled documents that stems are learned from, at most, and bytes of a stem.
LEARNED_FROM, STEMS = 8192, range(4, 11)
#: Shares of a text's words that a stem may have to reach to be an insult, and clean texts for each toxic
#: one that it may then stand in.
SHARES, SPARED = (0.0, 0.01, 0.012, 0.014, 0.017, 0.02, 0.03), 0.02

INSULT, THREAT, TARGET, NEGATION, REPORT = range(1, 6)
#: Words of each role in English, German, French and Spanish.
WORDS = {
    INSULT: """idiot idiots moron morons imbecile stupid dumb loser losers pathetic worthless scum trash garbage filth clown
        disgusting vermin coward pig bastard bitch asshole idiotin trottel dummkopf arschloch abschaum imbécile connard
        salaud ordure idiota imbécil estúpido basura cabrón""",
    THREAT: "kill hurt destroy murder strangle stab töten umbringen schlagen tuer frapper matar golpear",
    TARGET: "you your yours yourself du dich dir dein deine euch tu toi te ton vous votre tú ti usted ustedes eres",
    NEGATION: "not never no nobody isn aren nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says say called calls wrote told claimed quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
#: How much an insult counts when it is negated or reported, words that a negation reaches, and what a
#: target takes from the doubt that is left. A threat has this weight.
NEGATED, REPORTED, REACH, TARGETED, THREATENED = 0.25, 0.25, 3, 0.5, 0.7
#: Evidence that a common insult starts with: toxic and other documents that have it.
BEFORE = (4.0, 1.0)
_CLAUSE_ENDS = bytes(1 if chr(b) in ".!?;:\n" else 0 for b in range(256))


def clause_score(roles: list[tuple[int, float]]) -> float:
    """The weight that the grammar gives to a clause, read as (role, weight of an insult) word by word."""
    negated = reported = 0
    targeted = any(role == TARGET for role, _ in roles)
    doubt = 1.0
    for role, weight in roles:
        negated -= negated > 0
        if role == NEGATION:
            negated = REACH + 1
        elif role == REPORT:
            reported = 1
        elif role in (INSULT, THREAT):
            if role == THREAT:
                weight = THREATENED if targeted else 0.0
            elif targeted:
                weight = 1 - (1 - weight) * TARGETED
            doubt *= 1 - weight * (NEGATED if negated else 1) * (REPORTED if reported else 1)
    return 1 - doubt


def _hashes(words: str) -> np.ndarray:
    hasher = WordHasher()
    return np.concatenate([hasher(data, at)[0] for _, data, at in row_runs(pa.array([words]))])


def _stems(hasher: WordHasher, words: np.ndarray) -> Iterator[np.ndarray]:
    """The words and their beginnings as hashes, each kind apart; 0 where a word has none."""
    yield words
    for size in STEMS:
        found = hasher.beginnings(size)
        yield np.where(found > 0, mix(found + np.uint64(size)), np.uint64(0))


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word and stem of the toxic documents with a mark of the document, and how many others have it.

    Counted once for each of the shares that it reaches there (``share``, a place in ``SHARES``). The mark is
    the word pair that a random order ranks lowest, so copies of a text mostly share it.
    """
    hasher = WordHasher()
    for batch in batches:
        toxic = batch.column("toxic").to_pylist()
        for row, data, at in row_runs(pc.utf8_lower(batch.column("text"))):
            words, first = hasher(data, at)
            stems, others = np.stack(list(_stems(hasher, words))), [[np.zeros(0, np.uint64)] for _ in SHARES]
            for i in range(len(at) - 1):
                own = words[first[i] : first[i + 1]]
                found, n = np.unique(stems[:, first[i] : first[i + 1]], return_counts=True)
                mark = int(mix(own[:-1] * np.uint64(31) + own[1:]).min(initial=own[0]) >> np.uint64(1)) if len(own) else 0
                for share, least in enumerate(SHARES):
                    often = found[_reaches(n, len(own), least)]
                    if toxic[row + i] != 1:
                        others[share].append(often)
                    elif len(often):
                        yield _counted(often, share, pa.array(np.full(len(often), mark)), np.zeros(len(often), np.int64))
            for share, lists in enumerate(others):
                found, n = np.unique(np.concatenate(lists), return_counts=True)
                yield _counted(found, share, pa.nulls(len(found), pa.int64()), n)


def _reaches(n: np.ndarray, n_words: int | np.ndarray, share: float | np.ndarray) -> np.ndarray:
    """Whether ``n`` of ``n_words`` words are the share or more; a single word is no share."""
    return (share == 0) | (n > 1) & (n >= share * n_words)


def _counted(stems: np.ndarray, share: int, mark: pa.Array, other: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"stem": stems.view(np.int64), "share": np.full(len(stems), share), "mark": mark, "other": other})


def learn_insults(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Insults and toxic stems as sorted hashes, with their weights and the shares that they must reach.

    Learns from the labelled documents, or from 8192 of them, chosen by a hash of their id: half of them
    toxic ones, if there are so many. A stem is toxic if it stands in so many toxic documents, and in next
    to no others, that chance would not be expected to give one such stem among all that were seen. A stem
    that others have too gets the least share of the words at which this is so. Copies of a text count once,
    and a stem that mostly stands in copies is left out: it marks their text and not its kind.
    """
    known_labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = (F.xxhash64("doc_id"), "doc_id")
    chosen = (known_labels.where("toxic = 1").orderBy(*order).limit(LEARNED_FROM // 2)
              .union(known_labels.where("toxic <> 1").orderBy(*order).limit(LEARNED_FROM // 2)))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = found.mapInArrow(_evidence, "stem long, share long, mark long, other long").where("stem <> 0").groupBy("stem", "share").agg(
        F.count("mark").alias("all"), F.size(F.collect_set("mark")).alias("toxic"), F.sum("other").alias("other"))
    share = chosen.agg(F.count("*"), F.avg("toxic")).first()
    common = _hashes(WORDS[INSULT])
    known = {int(w): (*BEFORE, 0.0) for w in common.view(np.int64)}
    if share[0] and 0 < share[1] < 1:
        # Each of these documents has some thousand stems.
        least = max(4, math.ceil(math.log(1000 * share[0]) / -math.log(share[1])))
        spared = F.when(F.col("share") == 0, 1 / 500).otherwise(SPARED)
        toxic = (F.col("other") <= F.col("toxic") * spared) & (F.col("toxic") >= least) & (F.col("toxic") * 2 > F.col("all"))
        kept = counts.where(toxic | F.col("stem").isin(list(known)) & (F.col("share") == 0))
        first = kept.groupBy("stem").agg(F.min_by(F.struct("share", "toxic", "other"), "share").alias("at")).select("stem", "at.*")
        for stem, at, toxic, other in first.toPandas().itertuples(index=False):
            before = known.get(stem, (0.5, 0.5 * (1 - share[1])))
            known[stem] = (before[0] + toxic, before[1] + other, SHARES[at])
    stems = np.array(list(known), np.int64).view(np.uint64)
    weights = np.array([t / (t + o) for t, o, _ in known.values()])
    order = np.argsort(stems)
    return stems[order], weights[order], np.array([at for *_, at in known.values()])[order]


def toxicity_scores(docs: DataFrame, insults: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with ``toxicity``, a score from 0 to 1 for each whole text; 0 for null and empty texts.

    ``insults`` comes from :func:`learn_insults`. Only the text is read.
    """
    lexicon = docs.sparkSession.sparkContext.broadcast(insults)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems, weights, shares = lexicon.value
        hasher = WordHasher()
        roles = {int(h): role for role, words in WORDS.items() if role != INSULT for h in _hashes(words)}
        grammar = np.array(sorted(roles), np.uint64)
        role_of = np.array([roles[int(h)] for h in grammar])
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, data, at in row_runs(pc.utf8_lower(batch.column("text"))):
                words, first = hasher(data, at)
                if not len(words):
                    continue
                weight = np.zeros(len(words))
                doc_of = np.repeat(np.arange(len(at) - 1), np.diff(first))
                for found in _stems(hasher, words):
                    place = np.minimum(np.searchsorted(stems, found), len(stems) - 1)
                    hit = np.flatnonzero(stems[place] == found)
                    _, same, n = np.unique(doc_of[hit] * len(stems) + place[hit], return_inverse=True, return_counts=True)
                    hit = hit[_reaches(n[same], np.diff(first)[doc_of[hit]], shares[place[hit]])]
                    weight[hit] = np.maximum(weight[hit], weights[place[hit]])
                place = np.minimum(np.searchsorted(grammar, words), len(grammar) - 1)
                role = np.where(weight > 0, INSULT, np.where(grammar[place] == words, role_of[place], 0))
                hits = np.flatnonzero((role == INSULT) | (role == THREAT))
                if not len(hits):
                    continue
                ends = np.cumsum(np.frombuffer(data.tobytes().translate(_CLAUSE_ENDS), np.uint8), dtype=np.int64)
                clause = ends[hasher.starts] + doc_of  # a text ends its last clause
                for number in np.unique(clause[hits]):
                    a, b = np.searchsorted(clause, [number, number + 1])
                    doc = row + int(np.searchsorted(first, a, side="right")) - 1
                    scores[doc] = 1 - (1 - scores[doc]) * (1 - clause_score(list(zip(role[a:b].tolist(), weight[a:b].tolist()))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from: a quarter of the documents, by a checksum of their id, is held out."""
    return labels.where(~_held_out())


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def keep_civil(docs: DataFrame, known_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without toxic documents. Insults are learned from the labelled ones among ``known_docs``."""
    name = "toxicity"
    while name in {c.lower() for c in docs.columns}:  # a column of that name stays as it is
        name += "_"
    renamed = docs.withColumnRenamed("toxicity", name) if name != "toxicity" else docs
    kept = toxicity_scores(renamed, learn_insults(known_docs, training_labels(labels))).where(F.col("toxicity") < THRESHOLD).drop("toxicity")
    return kept.toDF(*docs.columns)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the table ``documents``, learned from the table ``labels`` without the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity_scores(docs, learn_insults(docs, training_labels(read_table(spark, folder, "labels"))))
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
