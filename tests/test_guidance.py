"""Shared-out reviewers and reputations against their definitions, and the way of newcomers by hand.

Names and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from peerlytics.operators import social, teaching
from peerlytics.sources.tables import load_tables
from tests.conftest import data_dir
from tests.helpers import rows, stored_steps, tables_from_rows


def day(month: int, n: int) -> dt.date:
    return dt.date(2024, month, n)


def plain_scores(db) -> dict[str, dict[str, int]]:
    """How many friends of each peer recommend each reviewer, pair by pair."""
    peers = {r.nickname for r in db.peers.collect()}
    friends, named = defaultdict(set), defaultdict(set)
    for r in db.friends.collect():
        a, b = r.first_peer_nickname, r.second_peer_nickname
        if a is not None and b is not None and a != b:
            friends[a].add(b)
            friends[b].add(a)
    for r in db.recommendations.collect():
        named[r.peer_nickname].add(r.recommended_peer_nickname)
    scores = {p: Counter(r for f in friends[p] for r in named[f] if r in peers and r != p) for p in peers}
    return {p: found for p, found in scores.items() if found}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_nobody_can_object_to_the_assigned_reviewers(spark, scale):
    db = load_tables(spark, data_dir(scale))
    assert_nobody_objects(db, social.assign_reviewers(db).collect())


def assert_nobody_objects(db, found) -> None:
    scores = plain_scores(db)
    assert sorted(r.peer for r in found) == sorted(scores)
    got = {r.peer: (r.reviewer, r.score) for r in found}
    taken = defaultdict(list)
    for peer, (reviewer, score) in got.items():
        assert score == (scores[peer][reviewer] if reviewer else None)
        if reviewer:
            taken[reviewer].append(score)
    assert max(map(len, taken.values())) <= social.CAPACITY
    for peer, candidates in scores.items():
        for reviewer, score in candidates.items():
            wants = score > (got[peer][1] or 0)
            takes = len(taken[reviewer]) < social.CAPACITY or min(taken[reviewer]) < score
            assert not (wants and takes), (peer, reviewer)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_reputation_solves_its_equation(spark, scale):
    db = load_tables(spark, data_dir(scale))
    names = sorted({r.nickname for r in db.peers.collect()})
    at = {name: i for i, name in enumerate(names)}
    pairs = {(at[a], at[b]) for _, a, b in db.recommendations.collect() if a in at and b in at and a != b}
    passes = np.zeros((len(names), len(names)))
    for giver, receiver in pairs:
        passes[receiver, giver] = 1
    passes[:, passes.sum(axis=0) == 0] = 1 / len(names)
    passes /= passes.sum(axis=0)
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * passes, np.full(len(names), 0.15))
    found = {r.peer: r for r in social.reviewer_reputation(db).collect()}
    assert sorted(found) == names
    assert np.allclose([found[n].reputation for n in names], want, rtol=1e-3, atol=0)
    named = Counter(receiver for _, receiver in pairs)
    assert all(found[n].recommended_by == named[i] for i, n in enumerate(names))


@pytest.fixture()
def school(spark):
    checks = [(1, "ann", "A1", day(1, 5)), (2, "ann", "A2", day(1, 4)), (3, "ann", "A2", day(1, 9)), (4, "ann", "A2", day(3, 1)),
              (5, "bob", "A1", day(1, 30)), (6, "bob", "A2", day(2, 1)), (7, "cid", "A1", day(2, 2)), (8, "cid", "A1", day(2, 3)), (9, None, "A1", day(4, 1))]
    passed = {1, 2, 4, 5, 6, 8, 9}
    p2p = [(10 * i + k, i, "eve", status, 100 + k) for i, *_ in checks for k, status in enumerate(["Start", "Success" if i in passed else "Failure"])]
    tasks = [("A1", None, 100), ("A2", "A1", 100), ("A3", "A2", 100), ("A4", "A9", 100)]
    return tables_from_rows(spark, checks=checks, p2p=p2p, tasks=tasks)


def test_curriculum_funnel_by_hand(school):
    # Ann passed A2 once before being ready for it; that counts for A3, not for A2.
    assert rows(teaching.curriculum_funnel(school)) == Counter([("A2", 3, 2, 2, (56 + 2) / 2), ("A3", 2, 0, 0, None), ("A4", 0, 0, 0, None)])


def test_cohort_progress_by_hand(school):
    assert rows(teaching.cohort_progress(school)) == Counter([
        (day(1, 1), day(1, 1), 2, 2, 3), (day(1, 1), day(2, 1), 2, 1, 4), (day(1, 1), day(3, 1), 2, 1, 4), (day(1, 1), day(4, 1), 2, 0, 4),
        (day(2, 1), day(2, 1), 1, 1, 1), (day(2, 1), day(3, 1), 1, 0, 1), (day(2, 1), day(4, 1), 1, 0, 1)])


def test_shared_lists_give_the_same_recommendations(spark):
    rng = random.Random(5)
    names = [f"p{i}" for i in range(40)]
    pairs = {t: [(i, rng.choice(names[:8] if i % 3 else names), rng.choice([*names, None])) for i in range(n)] for t, n in (("friends", 90), ("recommendations", 200))}
    db = tables_from_rows(spark, peers=[(p, None) for p in names[:35]], **pairs)
    for report in (social.recommended_reviewer, social.recommended_reviewer_as_coded):
        pair_by_pair = rows(report(db, many=10**6))
        assert pair_by_pair and rows(report(db, many=0)) == rows(report(db, many=8)) == pair_by_pair


def test_long_lists_are_not_copied_for_every_set_of_friends(spark):
    rng = random.Random(7)
    names = [f"p{i}" for i in range(300)]
    friends = [pair for name in names[12:] for pair in [(name, friend) for friend in ["p298", *rng.sample(names[:12], 5)]]]
    recs = [("p298", "p299")] + [(giver, name) for giver in names[:12] for name in ["p299", *rng.sample(names[12:299], 120)]]
    db = tables_from_rows(spark, peers=[(p, None) for p in names], friends=[(i, *pair) for i, pair in enumerate(friends)],
                          recommendations=[(i, *pair) for i, pair in enumerate(recs)])
    expected, found = rows(social.recommended_reviewer_as_coded(db, many=10**6)), Counter()
    assert stored_steps(spark, lambda: found.update(rows(social.recommended_reviewer_as_coded(db)))) < 20_000
    assert found == expected and found[("p12", "p299")] == 1


def test_reviewers_from_a_long_shared_list_are_assigned_without_all_pairs(spark):
    names = [f"p{i}" for i in range(300)]
    friends = [(i, "p0", name) for i, name in enumerate(names[1:200])] + [(1000 + i, names[i], names[i + 7]) for i in range(1, 60)]
    recs = [(i, "p0", name) for i, name in enumerate(names[1:])] + [(1000 + i, names[i], names[i % 9 + 1]) for i in range(10, 80)]
    db = tables_from_rows(spark, peers=[(p, None) for p in names], friends=friends, recommendations=recs)
    found = []
    assert stored_steps(spark, lambda: found.extend(social.assign_reviewers(db).collect())) < 199 * 298 / 4
    assert_nobody_objects(db, found)


def test_reputations_settle_in_few_steps(spark):
    draw, n = random.Random(5), 300
    db = tables_from_rows(
        spark, peers=[(f"p{i}", None) for i in range(n)],
        recommendations=[(i, f"p{i % n}", f"p{draw.randrange(n)}") for i in range(2 * n)])
    # The peers, two rows for each recommendation, and seven states at most.
    assert stored_steps(spark, lambda: social.reviewer_reputation(db)) <= n + 2 * 2 * n + 7 * n
