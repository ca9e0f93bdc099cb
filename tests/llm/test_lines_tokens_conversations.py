"""Repeated lines, aligned tokens and conversation prefixes against plain versions.

All texts and chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from peerlytics.llm import conversation_tree, repeated_lines, token_alignment

BLANKS = " \t\n\v\f\r"
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def without_repeated_lines(rows):
    """(doc_id, text) rows -> {doc_id: (lines, dropped, kept text)}, line by line."""
    def key(line):
        return line.strip(BLANKS).translate(UPPER_TO_LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        found[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return found


def test_repeated_lines_stay_once(spark):
    rng = random.Random(6)
    shared = [f"Shared line number {i} of the site" for i in range(12)] + ["ÄÖ gemeinsame Zeile der Seite", "é" * 20, "short line", "x" * 19]
    texts = []
    for i in range(80):
        lines = [rng.choice([str.upper, str.lower, str, lambda s: f" \t{s}\v"])(rng.choice(shared)) if rng.random() < 0.5
                 else f"a line of document {i} {rng.random()}" for _ in range(rng.randint(1, 12))]
        texts.append("\n".join(lines))
    texts += [None, "", "\n\n", shared[0], "\n".join([shared[0]] * 3000 + ["end"]), shared[0], "a " + shared[1]]
    rows = [(i * 7 % len(texts), t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "mine", 5) for i, t in rows] + [(None, shared[0], "mine", 5)], "doc_id long, text string, place string, N_lines long")
    found = repeated_lines.drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "place", "n_lines", "n_dropped"]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found.collect()}
    assert got.pop(None) == (1, 0, shared[0])
    assert got == without_repeated_lines(rows)


def test_lines_of_repeated_rows_and_empty_tables(spark):
    line = "one line that everybody has"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line + "\nmore"), (2, line), (3, line), (3, line)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in repeated_lines.drop_repeated_lines(docs).collect()) == [
        (1, ""), (1, ""), (2, ""), (2, "more"), (3, line), (3, line)]
    assert repeated_lines.drop_repeated_lines(docs.where("doc_id < 3")).where("n_dropped > 0").count() == 0
    assert repeated_lines.drop_repeated_lines(docs.where("false")).count() == 0


def test_an_index_grows_batch_by_batch(spark):
    runs = []
    for batch in range(7):
        made = [(batch * 10 + i, f"everybody has this line\nonly batch {batch} has this line") for i in range(3)]
        runs = repeated_lines.add_batch(runs, repeated_lines.hashed_lines(spark.createDataFrame(made, "doc_id long, text string")))
    assert [len(level) for level in runs] == [1, 2]
    assert sorted(r.last_doc for r in repeated_lines.repeated_lines(runs).collect()) == [2, 12, 22, 32, 42, 52, 62, 62]


def tokens_of(library_a, library_b, text):
    """(id, bytes) of each token by A and by B, decoded one by one."""
    letters = byte_letters()
    found, ids = library_a.encode(" " + text, add_special_tokens=False), library_b.encode(text)
    pieces = [library_b.id_to_piece(i) for i in ids]
    b = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("\u2581", " ").encode() for p in pieces]
    return [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens)], list(zip(ids, b))


@cache
def byte_letters():
    """Which byte each character of a byte-level token stands for, asked from the library."""
    from tokenizers.pre_tokenizers import ByteLevel

    cut = ByteLevel(add_prefix_space=False, use_regex=False)
    table = {}
    for code in [*range(128), *range(0x80, 0x800), *range(0x800, 0x10000, 61), *range(0x10000, 0x110000, 997)]:
        if not 0xD800 <= code < 0xE000:
            for letter, byte in zip(cut.pre_tokenize_str(chr(code))[0][0], chr(code).encode()):
                table[letter] = byte
    return table


def test_aligned_tokens_equal_a_plain_merge(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    json, model = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    library_a, library_b = Tokenizer.from_file(json), SentencePieceProcessor(model_file=model)
    library_a.encode_special_tokens = True
    rng, signs = random.Random(2), ["word", "unaligned", "é½漢😀", " ", " ", " ", "  ", "\n", " \n", "\t", ".", "<|endoftext|>", "</s>", "ing", "0"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(150)]
    texts += [None, "", " ", "\n", "a\u2581b", "plain words here", "plain words here", " ".join(rng.choices(signs, k=20_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    want, links, holders = {}, {}, Counter()
    for i, text in enumerate(texts):
        a, b = tokens_of(library_a, library_b, text or "")
        raw = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != raw or b"".join(t for _, t in b) != raw:
            a, b = [], []
        groups, held, x, y, at_a, at_b = [], [[], []], 0, 0, 0, 0
        links[i] = Counter()
        while x < len(a):
            links[i][a[x][0], b[y][0]] += 1
            end_a, end_b = at_a + len(a[x][1]), at_b + len(b[y][1])
            if end_a <= end_b:
                held[0].append(str(a[x][0]))
                x, at_a = x + 1, end_a
            if end_b <= end_a:
                held[1].append(str(b[y][0]))
                y, at_b = y + 1, end_b
            if end_a == end_b:
                groups.append("|".join(map(",".join, held)))
                held = [[], []]
        holders.update(links[i].keys())
        want[i] = (len(a), len(b), len(groups), ";".join(groups))
    assert want[texts.index("a\u2581b")] == (0, 0, 0, "")
    most = Counter()
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    aligned = token_alignment.align_tokens(docs, json, model)
    for few in (100, 1_000_000):
        got = {r.doc_id: r for r in token_alignment.weigh_links(aligned, few).collect()}
        assert {i: (r.n_a, r.n_b, r.n_groups, r.groups) for i, r in got.items()} == want
        for i, r in got.items():
            assert {(x.a, x.b): x.n for x in r.links} == links[i]
            assert (r.n_links, r.count_sum) == (links[i].total(), sum(n * holders[p] for p, n in links[i].items()))
            assert r.n_best == sum(n for p, n in links[i].items() if holders[p] == most[p[0]])
    assert token_alignment.weigh_links(token_alignment.align_tokens(docs.where("false"), json, model)).count() == 0


@pytest.mark.parametrize("shard_turns", [30, 200_000])
def test_conversation_tree_equals_a_plain_tree(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_tree, "SHARD_TURNS", shard_turns)
    rng = random.Random(9)
    talks = {i: [(rng.choice(["user", None]), rng.choice(["hello", "é", "", None, "bye"])) for _ in range(rng.choice([1, 2, 3, 8]))] for i in range(150)}
    talks |= {i: [("system", "be kind"), ("user", "hello")] for i in range(150, 260)}  # one conversation many times
    talks |= {300: [("user", "more")] * 300, 301: [("user", "more")] * 299}
    rows = [(i, None if k == 0 else k, role, text, "x") for i, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, turns string")
    conversations = conversation_tree.collect_turns(table)
    silent = spark.createDataFrame([(7000, []), (7001, [])], conversations.schema)
    talks = {i: [(r or "", t or "") for r, t in turns] for i, turns in talks.items()} | {7000: [], 7001: []}
    members = defaultdict(list)
    for i in sorted(talks):
        for d in range(len(talks[i]) + 1):
            members[tuple(talks[i][:d])].append(i)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    want = Counter((
        ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node],
        hashlib.sha256(",".join(str(i) for i in ids if len(talks[i]) == len(node)).encode()).hexdigest()) for node, ids in members.items())
    assert Counter(map(tuple, conversation_tree.conversation_tree(conversations.unionByName(silent)).collect())) == want


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_tree.conversation_tree(conversation_tree.collect_turns(none)).count() == 0
