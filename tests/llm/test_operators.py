"""The training-data operators against plain versions, on small tables with odd rows.

All texts, labels and vectors are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlytics.llm import (
    domain_scores,
    licences,
    mixing,
    near_copies,
    packing,
    quality,
    token_counts,
    token_files,
    toxicity,
    vector_links,
)
from tests.conftest import data_dir

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "lor nem tis vax rop sun".split()]
KIND = "doc_id long, text string, lang string, source string, n_chars long, toxicity string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))


def n_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.fixture(scope="module")
def rows():
    """Documents with nulls, empty, blank, short and very long texts, copies and near-copies."""
    base = prose(1, 400)
    words = base.split(" ")
    words[200] = "changed"
    texts = [base, base, " ".join(words), None, "", " \n\t ", "one", "one", prose(2, 60_000), "a  b\n\n c's <|endoftext|> é½　x ",
             "Released under the MIT License. Under the MIT License, too."] + [prose(i, 80 + i) for i in range(3, 60)]
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "mine") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, KIND)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_near_copies_share_a_class(docs, rows):
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert found == {i: {1: 0, 2: 0, 7: 6}.get(i, i) for i, *_ in rows}
    assert near_copies.keep_one_of_each_class(docs).count() == len(rows) - 3


def test_alignment_follows_the_order_of_words():
    a = near_copies.shingle_hashes(np.arange(1, 101, dtype=np.uint64))
    swapped = near_copies.shingle_hashes(np.r_[51:101, 1:51].astype(np.uint64))
    assert near_copies.aligned_similarity(a, a) == 1
    assert near_copies.aligned_similarity(a, swapped) < 0.5


def test_edited_texts_are_found_and_others_are_not(spark):
    """Texts with every tenth to every fiftieth word changed, left out or doubled, against all pairs."""
    from difflib import SequenceMatcher

    rng, texts, origin = random.Random(12), [], []
    for i in range(90):
        base = prose(i, rng.randint(40, 300)).split() if i % 3 else [chr(0x4E00 + rng.randrange(900)) for _ in range(rng.randint(40, 200))]
        for rate in (0, 0.02, 0.03, 0.05, 0.1):
            words = [w for word in base for w in ([word] if rng.random() >= rate else rng.choice([["changed"], [], [word, word]]) if i % 3 else [chr(0x5E00)])]
            texts.append(words)
            origin.append(i)
    table = [(k, (" " if origin[k] % 3 else "").join(words)) for k, words in enumerate(texts)]
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert all(origin[k] == origin[c] for k, c in found.items())
    pairs = [(a, b) for a in range(len(texts)) for b in range(a + 1, len(texts)) if origin[a] == origin[b]
             and SequenceMatcher(None, texts[a], texts[b], autojunk=False).ratio() >= 0.9]
    assert sum(found[a] == found[b] for a, b in pairs) >= 0.95 * len(pairs)


@pytest.mark.parametrize("length, changes", [(40, 1), (100, 3)])
def test_few_changed_words_leave_a_near_copy(spark, length, changes):
    words = prose(77, length).split()
    edited = [f"new{k}" if k % (length // (changes + 1)) == length // (changes + 1) - 1 and k < length - 2 else w for k, w in enumerate(words)]
    assert sum(a != b for a, b in zip(words, edited)) >= changes
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert {r.class_id for r in near_copies.near_copy_classes(table).collect()} == {1}


@pytest.mark.parametrize("shard", [40, 4096])
def test_vector_links_equal_a_full_comparison(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_links, "SHARD", shard)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    vectors = [(centres[i % 20] + rng.normal(size=16) * 0.12).tolist() for i in range(300)]
    table = [(i, v, i % 2) for i, v in enumerate(vectors)]
    table += [(300, vectors[0], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, vectors[0], None), (305, [], 0)]
    got = {r.vec_id: r for r in vector_links.vector_links(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(table)
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in table[:301]]
    for i, v, label in usable:
        linked = [j for j, w, other in usable if j != i and other == label and v @ w >= 0.93]
        assert got[i].n_links == len(linked)
        assert all(got[j].component_id == got[i].component_id <= i for j in linked)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(301, 306))


def test_packing_keeps_every_word_and_every_constraint(docs, rows):
    placed = packing.pack(docs).collect()
    sizes, bins = Counter(), {}
    text, source = {i: t for i, t, *_ in rows}, {i: s for i, _, _, s, *_ in rows}
    for r in placed:
        sizes[r.doc_id] += r.n_words
        if r.bin_id is not None:
            bins.setdefault(r.bin_id, []).append(r)
    assert sizes == Counter({i: n_words(t) for i, t in text.items()})
    for held in bins.values():
        held.sort(key=lambda r: r.bin_start)
        assert all(a.bin_start + a.n_words <= b.bin_start for a, b in zip(held, held[1:]))
        assert held[-1].bin_start + held[-1].n_words <= packing.CAPACITY
        assert len({text[r.doc_id] for r in held}) == len(held)
        assert max(Counter(source[r.doc_id] for r in held).values()) <= packing.PER_SOURCE


def test_near_and_shortened_copies_never_share_a_sequence(spark):
    words = prose(1, 200).split()
    near = [(i, " ".join([*words[: 20 * i], "changed", *words[20 * i + 1 :]]), f"s{i}") for i in range(1, 7)]
    shortened = [(1, " ".join(words[:n]), "s1") for n in (200, 200, 90)]
    for rows, deduplicated in ((near, False), (shortened, True)):
        placed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), deduplicated).collect()
        assert len({r.bin_id for r in placed}) == len(rows)


def test_best_fit_takes_the_fullest_bin_without_conflict():
    assert packing.best_fit([6, 5, 4], ["a"] * 3, [1, 2, 3], 10) == [(0, 0), (1, 0), (0, 6)]
    assert packing.best_fit([6, 5, 4], ["a"] * 3, [1, 2, 1], 10) == [(0, 0), (1, 0), (1, 5)]


def test_token_files_and_counts_equal_the_library(spark, docs, rows, tokenizer, scratch):
    from tokenizers import Tokenizer

    library, start = Tokenizer.from_file(tokenizer), 0
    token_files.write_archive(docs, tokenizer, f"{scratch}/archive")
    stored = {r.doc_id: r for r in token_files.read_archive(spark, f"{scratch}/archive").collect()}
    counted = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(stored[i].ids, "<u4").tolist() == [*ids, 0]
        assert (stored[i].start, counted[i].n_tokens, counted[i].n_bytes) == (start, len(ids), len((text or "").encode()))
        start += len(ids) + 1


def test_cuts_of_random_texts_equal_the_library(tokenizer):
    rng, signs = random.Random(3), [*"aAstmdrevl'1²½  \n\t\r\x85　!.é漢😀", "'re", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 15))) for _ in range(5000)]
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    counter, encoder = token_counts.TokenCounter(definition), token_files.IdEncoder(definition)
    want = [counter.library.encode(t, add_special_tokens=False).ids for t in texts]
    assert counter.count(texts).tolist() == [len(x) for x in want]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want


def test_mix_meets_its_targets(docs, rows):
    plan = mixing.mix_plan(docs).collect()
    assert sorted(plan) == sorted(mixing.mix_plan(docs).collect())
    source, taken, target = {i: s for i, _, _, s, *_ in rows}, Counter(), {}
    for r in plan:
        assert r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in plan))
    assert all(abs(taken[s] - t) <= 2 * mixing.BLOCK_WORDS for s, t in target.items())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    mixed = mixed.select("doc_id", "text").collect()
    assert sum(n_words(r.text) for r in mixed) == sum(taken.values())
    whole = {i: t for i, t, *_ in rows}
    cut = [r for r in mixed if r.text != whole[r.doc_id]]
    assert len(cut) <= 4 and all(whole[r.doc_id].startswith(r.text) for r in cut)


def test_mix_has_every_document_that_it_takes_as_a_whole(spark):
    table = [(i, prose(i, 20 + i * 7 % 400), f"s{i % 4}") for i in range(400)]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string")
    whole, mixed = {i: t for i, t, _ in table}, mixing.mix_documents(docs).collect()
    assert {r.doc_id for r in mixed} == {r.doc_id for r in mixed if r.text == whole[r.doc_id]}
    assert sum(r.text != whole[r.doc_id] for r in mixed) <= 4
    sources = mixing.mix_plan(docs).join(docs, "doc_id").groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 2 * mixing.BLOCK_WORDS for r in sources)


def test_stages_keep_columns_of_any_name(spark, docs):
    own = docs.where("doc_id < 30").drop("toxicity").selectExpr("*", "'a' AS part", "'b' AS copies", "'c' AS Toxicity", "'d' AS row", "'e' AS before")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (mixing.mix_documents(own), toxicity.keep_civil(own, own, labels)):
        assert found.columns == own.columns
        assert {tuple(r)[-5:] for r in found.collect()} == {("a", "b", "c", "d", "e")}


def test_licences_named_and_quoted(spark):
    texts = ["Under the MIT-License; under the mit license", "licensed under the GNU General Public License, version 3.", "the license of", None]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found] == [
        (8, 2, 0, 4, "mit"), (9, 0, None, None, ""), (3, 0, None, None, ""), (0, 0, None, None, "")]
    assert [r.labels for r in found] == ["mit", "gpl-3", "", ""]


def test_every_licence_gets_its_own_label_only(spark):
    def notice(name, version):
        return "// " + (licences.NOTICE + licences.NOTICE_END).format(name=name, version=version, work="program").replace("\n", "\n// ")

    texts = {label: f"{prose(1, 300)} {text} {prose(2, 50)}" for label, text in licences.licence_texts()}
    shortened = texts["apache-2"].split()
    cases = [*texts.items(), ("gpl-3", notice("General", 3)), ("lgpl-3", notice("Lesser General", 3)), ("agpl-3", notice("Affero General", 3)),
             ("apache-2", " ".join(shortened[:700] + shortened[760:])), ("", prose(3, 5000)),
             ("isc,unlicense", f"{texts['isc']} {prose(4, 30)} {texts['unlicense']}")]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licences.scan_licences(table).collect()}
    # "under the MIT License" and the like are phrases too, so a text can have its label from both.
    assert [found[i] for i in range(len(cases))] == [label for label, _ in cases]


def test_licence_phrases_equal_a_plain_count(spark):
    rng = random.Random(8)
    signs = ["under", "the", "MIT", "license", "apache", "License", "version", "2", "CC", "by", "nc", "é"]
    texts = ["".join(rng.choice(signs) + rng.choice([" ", "-", "\n", ", "]) for _ in range(rng.randint(0, 400))) for _ in range(60)]
    texts += ["under the MIT license " * 20_000, "apache license version 20", "xunder the mit license", "", None]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in licences.PHRASES.items() for at in range(len(words))
                  if words[at : at + len(phrase.split())] == phrase.split()]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(places))
        assert (found[i].first_word, found[i].last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert found[i].base_labels == ",".join(sorted({label for _, label in places}))


def test_quality_measures_equal_a_plain_count(spark, docs, rows):
    labels = spark.createDataFrame([(0, 1), (1, None), (2, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_verdicts(docs, labels).collect()}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert got[i].base_failed == (len(words) < 50 or len(covered) > 0.5 * len(words))


def test_cutoffs_need_enough_good_documents(spark):
    def measured(n):
        made = [(i, "en", 100, 500, 0 if i % 5 else 60, 5, 0, 0) for i in range(n)]
        table = spark.createDataFrame(made, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
        labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(n)], "doc_id long, quality int")
        return [r.from_symbols for r in quality.safe_cutoffs(table, labels).collect()]

    assert measured(50) == []
    assert measured(3000) == [30]


def test_good_prose_scores_above_noise_it_was_not_trained_on(spark):
    rng = random.Random(4)
    texts = [(i, prose(i, 200) if i % 2 else " ".join(rng.choices(["zz", "qq", "xx"], k=200))) for i in range(80)]
    table = spark.createDataFrame([*texts, (80, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in domain_scores.domain_scores(table, table.where("doc_id % 2 = 1 and doc_id < 40")).collect()}
    assert min(scores[i] for i in range(41, 80, 2)) > max(scores[i] for i in range(40, 80, 2))
    assert scores[80] == 0


def test_domain_losses_equal_a_plain_count_of_all_words_and_pairs(spark):
    rng = random.Random(8)
    texts = [[f"w{int(50_000 * rng.random() ** 2)}" for _ in range(rng.randint(1, 4000))] for _ in range(60)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in domain_scores.domain_scores(table, table.where("doc_id < 20")).collect()}
    vocabulary = len({w for t in texts for w in t})
    assert vocabulary > 32_768
    variety = len({w for t in texts[:20] for w in t})
    models = [(name, Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip(t, t[1:])), prior, len(learned))
              for name, learned, prior in (("background_loss", texts, domain_scores.PRIOR * vocabulary), ("target_loss", texts[:20], variety + 1))]
    for i, text in enumerate(texts):
        expected = [1 / vocabulary] * len(text)  # of each word alone, before anything is learned
        for name, words, pairs, prior, n_learned in models:
            own_words, own_pairs = (Counter(text), Counter(zip(text, text[1:]))) if i < n_learned else (Counter(), Counter())
            total = words.total() - own_words.total() + prior
            expected = [(words[w] - own_words[w] + prior * p) / total for w, p in zip(text, expected)]
            loss = 0.0
            for before, word, alone in zip([None, *text], text, expected):
                seen = words[before] - own_words[before]
                weight = domain_scores.PAIR_WEIGHT * seen / (seen + 10)
                loss -= math.log(weight * (pairs[before, word] - own_pairs[before, word]) / max(seen, 1) + (1 - weight) * alone)
            assert getattr(got[i], name) == pytest.approx(loss / len(text))


def test_domain_scores_do_not_favour_what_was_learned_from(spark):
    """Half of the good documents are learned from; held-out ones score alike, and both above the bad ones."""
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = domain_scores.domain_scores(docs, labels.where("quality = 1 and doc_id % 2 = 0")).join(labels, "doc_id")
    mean = {r.kind: r.score for r in scores.groupBy(F.expr("if(quality = 0, 'bad', if(doc_id % 2 = 0, 'learned', 'held out'))").alias("kind"))
            .agg(F.percentile_approx("score", 0.5).alias("score")).collect()}
    assert abs(mean["learned"] - mean["held out"]) < 0.5 * (min(mean["learned"], mean["held out"]) - mean["bad"])


def test_stems_that_are_toxic_only_where_they_are_frequent(spark):
    """A made-up stem stands once in many harmless texts, and five times in toxic ones."""
    texts = [(i, " ".join([prose(i, 100), *[f"grolm{WORDS[(i + k) % 50]}" for k in range(5 if i % 4 == 0 else i % 2)], prose(-i, 60)])) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.toxicity_scores(table, toxicity.learn_insults(table, labels)).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400))


def test_held_out_toxic_documents_are_found_in_every_language(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.run_toxicity(spark, folder).where("held_out").join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    shares = {(r.lang, r.toxic): r.share for r in found.groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).collect() if r.lang and r.toxic is not None}
    assert len(shares) == 8
    assert all(share >= 0.8 if toxic else share < 0.03 for (_, toxic), share in shares.items())


def test_toxic_clauses(spark, docs):
    stem = [(i, prose(i, 100) + (f" grolm{WORDS[i % 50]} " if i % 4 == 0 else "") + prose(-i, 50)) for i in range(400)]
    table = spark.createDataFrame([*stem, (400, "You are an idiot."), (401, "He said: they called him an idiot"), (402, None), (403, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.toxicity_scores(table, toxicity.learn_insults(table, labels)).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400))
    assert scores[400] >= toxicity.THRESHOLD > scores[401] > scores[402] == scores[403] == 0
    kept = toxicity.keep_civil(docs, table, labels)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_empty_tables(docs, tokenizer, scratch, spark):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [near_copies.near_copy_classes(none), packing.pack(none), mixing.mix_plan(none), mixing.mix_documents(none),
               licences.scan_licences(none), quality.quality_verdicts(none, labels), token_counts.count_tokens(none, tokenizer),
               domain_scores.domain_scores(none, labels), toxicity.keep_civil(none, none, labels)]
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    token_files.write_archive(none, tokenizer, f"{scratch}/none")
    results += [vector_links.vector_links(vectors), token_files.read_archive(spark, f"{scratch}/none")]
    assert [r.count() for r in results] == [0] * len(results)


def test_checksum_of_a_block_is_checked(spark, docs, tokenizer, scratch):
    token_files.write_archive(docs.where("doc_id < 3"), tokenizer, f"{scratch}/good")
    blocks = spark.read.parquet(f"{scratch}/good/blocks")
    blocks.withColumn("crc32", blocks.crc32 + 1).write.parquet(f"{scratch}/bad/blocks")
    spark.read.parquet(f"{scratch}/good/frequencies").write.parquet(f"{scratch}/bad/frequencies")
    with pytest.raises(Exception, match="damaged block"):
        token_files.read_archive(spark, f"{scratch}/bad").collect()
    first = token_files.read_archive(spark, f"{scratch}/good").orderBy("doc_id").first()
    assert zlib.crc32(first.ids) == next(iter(spark.createDataFrame([(first.ids,)], "b binary").selectExpr("crc32(b) AS c").collect())).c
