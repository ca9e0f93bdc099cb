"""Hand-derived cases on small invented tables: each pins one rule of an operator.

Names, dates and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from peerlytics.operators import attendance, outcomes, progress, social
from tests.helpers import rows, tables_from_rows

D1, D2, D3, D4, D5 = (dt.date(2024, 3, d) for d in (1, 2, 3, 4, 5))


def hms(h: int, m: int, s: int = 0) -> int:
    return h * 3600 + m * 60 + s


# --- review points -------------------------------------------------------------------------

LEDGER = [
    (1, "a", "b", 5), (2, "b", "a", 3), (3, "a", "b", 1),  # unequal two-way pair, repeated row
    (4, "c", "d", 2), (5, "d", "c", 2),  # balanced pair
    (6, "e", "f", 4),  # one-way pair
    (7, None, "a", 9),  # null reviewer
    (8, "g", "g", 1),  # same peer on both sides
]


# --- check outcomes ------------------------------------------------------------------------

OUTCOME_TABLES = dict(
    checks=[(i, "p", "C1_a", D1) for i in range(1, 8)],
    p2p=[
        (1, 1, "r", "Start", 50), (2, 1, "r", "Success", 60),
        (3, 2, "r", "Start", 70), (4, 2, "r", "Success", 80),
        (5, 3, "r", "Start", 90), (6, 3, "r", "Success", 95),
        (7, 4, "r", "Start", 40),
        (8, 5, "r", "Start", 30), (9, 5, "r", "Success", 31), (10, 5, "r", "Failure", 32),
        (11, 7, "r", "Start", 20), (12, 7, "r", "Start", 10), (13, 7, "r", "Success", 25),
        (14, 99, "r", "Failure", 1),  # names no check
    ],
    verter=[
        (1, 2, "Start", 85), (2, 2, "Failure", 86),
        (3, 3, "Start", 96),
        (4, 7, "START", 30),  # other status text is ignored
    ],
)


def test_check_outcomes(spark):
    db = tables_from_rows(spark, **OUTCOME_TABLES)
    got = {r.check_id: (r.start_time, r.outcome) for r in outcomes.check_outcomes(db).collect()}
    assert got == {
        1: (50, "success"),
        2: (70, "failure"),
        3: (90, "pending"),
        4: (40, "pending"),
        5: (30, "failure"),
        6: (None, "pending"),
        7: (10, "success"),
    }


# --- curriculum progress -------------------------------------------------------------------

BLOCK_TASKS = [
    ("C1_a", None, 100), ("C2_b", "C1_a", 200), ("C10_c", "C2_b", 300), ("CPP1_d", "C10_c", 400),
]


def _passed(check_id: int, with_verter: bool = False) -> list:
    return [(check_id * 10, check_id, "r", "Start", 100 + check_id), (check_id * 10 + 1, check_id, "r", "Success", 200 + check_id)]


def test_block_finishers_counts_two_digit_tasks(spark):
    checks = [
        (1, "x", "C1_a", D1), (2, "x", "C2_b", D2), (3, "x", "C10_c", D3), (4, "x", "C1_a", D5),
        (5, "y", "C10_c", D1),  # only the last task
        (6, "z", "C1_a", D1), (7, "z", "C2_b", D1), (8, "z", "C10_c", D4),  # the last one fails
    ]
    p2p = [row for c in (1, 2, 3, 4, 5, 6, 7) for row in _passed(c)] + [(80, 8, "r", "Start", 1), (81, 8, "r", "Failure", 2)]
    db = tables_from_rows(spark, tasks=BLOCK_TASKS, checks=checks, p2p=p2p, verter=[(1, 2, "Start", 5), (2, 2, "Success", 6)])
    assert [tuple(r) for r in progress.block_finishers(db, "C").collect()] == [("x", D3)]
    assert progress.block_finishers(db, "D").count() == 0
    # As coded, only the one-digit tasks are counted (2), so the target is C2_b with both stages.
    assert rows(progress.block_finishers_as_coded(db, "C")) == Counter({("x", D2): 1})


def test_block_participation_truncates(spark):
    db = tables_from_rows(
        spark,
        peers=[(n, None) for n in ("p1", "p2", "p3", "p4", "p5", "p6", "p7")],
        checks=[(1, "p1", "C1_a", D1), (2, "p2", "CPP1_d", D1), (3, "p3", "C1_a", D1), (4, "p3", "CPP2_e", D1)],
    )
    got = progress.block_participation(db, "C", "CPP").collect()[0]
    assert tuple(got) == (14, 14, 14, 57)
    coded = progress.block_participation_as_coded(db, "C[0-9]+_.*", "CPP[0-9]+_.*").collect()[0]
    assert tuple(coded) == (28, 28, 14, 57)


def test_block_participation_without_peers_is_null(spark):
    db = tables_from_rows(spark, peers=[], checks=[(1, "p1", "C1_a", D1)])
    assert tuple(progress.block_participation(db, "C", "CPP").collect()[0]) == (None, None, None, None)


def test_birthday_outcomes_round_half_up(spark):
    peers = [(f"p{i}", dt.date(2000, 3, 1)) for i in range(16)]
    checks = [(i + 1, f"p{i}", "C1_a", D1) for i in range(16)]
    p2p = [row for i in range(15) for row in _passed(i + 1)] + [(500, 16, "r", "Start", 1), (501, 16, "r", "Failure", 2)]
    db = tables_from_rows(spark, peers=peers, checks=checks, p2p=p2p)
    got = progress.birthday_outcomes(db).collect()[0]
    assert (got.successful_checks, got.unsuccessful_checks) == (Decimal("93.800"), Decimal("6.300"))


def test_passed_two_not_third(spark):
    db = tables_from_rows(
        spark,
        checks=[(1, "x", "C1_a", D1), (2, "x", "C2_b", D1), (3, "y", "C1_a", D1), (4, "y", "C2_b", D1), (5, "y", "C10_c", D1)],
        xp=[(1, 1, 100), (2, 2, 100), (3, 3, 100), (4, 4, 100), (5, 5, 100)],
    )
    assert rows(progress.passed_two_not_third(db, "C1_a", "C2_b", "C10_c")) == Counter({("x",): 1})
    assert rows(progress.passed_two_not_third_as_coded(db, "C1_a", "C2_b", "C10_c")) == Counter()
    assert rows(progress.passed_two_not_third_as_coded(db, "C1_a", "C2_b", "nope")) == Counter({("x",): 1, ("y",): 1})


def test_lucky_days_runs_in_start_order(spark):
    tasks = [("C1_a", None, 100)]
    checks = [(i, "p", "C1_a", D1) for i in range(1, 5)] + [(i, "p", "C1_a", D2) for i in range(5, 9)]
    p2p = []
    for check, start, verdict in [
        (1, 100, "Success"), (2, 200, "Failure"), (3, 300, "Success"), (4, 400, "Success"),
        (5, 100, "Success"), (6, 200, None), (7, 300, "Success"), (8, 50, "Success"),
    ]:
        p2p.append((check * 10, check, "r", "Start", start))
        if verdict:
            p2p.append((check * 10 + 1, check, "r", verdict, start + 5))
    # Day 1: good, failed, good, good. Day 2: 8 (79% of max_xp) first, then good, pending, good.
    xp = [(1, 1, 90), (3, 3, 80), (4, 4, 100), (5, 5, 80), (7, 7, 95), (8, 8, 79)]
    db = tables_from_rows(spark, tasks=tasks, checks=checks, p2p=p2p, xp=xp)
    assert rows(progress.lucky_days(db, 2)) == Counter({(D1,): 1, (D2,): 1})
    assert rows(progress.lucky_days(db, 3)) == Counter()


def test_top_task_per_day_keeps_ties_then_cuts(spark):
    db = tables_from_rows(
        spark,
        checks=[(1, "p", "C2_x", D1), (2, "p", "C2_y", D1), (3, "p", "C3_z", D1), (4, "p", "C3_z", D2), (5, "p", None, D2)],
    )
    got = [tuple(r) for r in progress.top_task_per_day(db).collect()]
    assert got[0][0] == D2 and sorted(got, key=str) == sorted([(D2, "C3"), (D2, None), (D1, "C2"), (D1, "C2"), (D1, "C3")], key=str)


def test_recommended_reviewer_counts_friends_not_rows(spark):
    db = tables_from_rows(
        spark,
        peers=[(n, None) for n in "pqrstu"],
        friends=[(1, "p", "q"), (2, "q", "p"), (3, "p", "r"), (4, None, "p")],
        recommendations=[(1, "q", "s"), (2, "q", "s"), (3, "r", "t"), (4, "r", "p"), (5, "q", "t"), (6, "p", "u")],
    )
    assert rows(social.recommended_reviewer(db)) == Counter({("p", "t"): 1, ("q", "u"): 1, ("r", "u"): 1})
    assert rows(social.recommended_reviewer_as_coded(db)) == Counter({("p", "s"): 1, ("q", "u"): 1, ("r", "u"): 1})


# --- task tree -----------------------------------------------------------------------------


# --- attendance ----------------------------------------------------------------------------


def test_time_away_worked_example_and_stays(spark):
    db = tables_from_rows(
        spark,
        time_tracking=[
            # The worked example: in 13:37, out 15:48, in 16:02, out 20:00 is 14 minutes away.
            (1, "ann", D1, hms(13, 37), 1), (2, "ann", D1, hms(15, 48), 2), (3, "ann", D1, hms(16, 2), 1),
            (4, "ann", D1, hms(20, 0), 2), (4, "ann", D1, hms(20, 0), 2),
            (5, "bob", D1, hms(9, 0), 1), (6, "bob", D1, hms(18, 0), 2),  # in and out once
            (7, "cid", D1, hms(9, 0), 1),  # never leaves
            (8, "dan", D1, hms(9, 0), 1), (9, "dan", D1, hms(10, 0), 2), (10, "dan", D1, hms(11, 0), 2),  # two exits
            (11, "eve", D1, hms(9, 0), 0), (12, None, D1, hms(9, 0), 1),  # ignored rows
        ],
    )
    assert rows(attendance.campus_absences(db)) == Counter(
        {("ann", D1, hms(15, 48), hms(16, 2)): 1, ("dan", D1, hms(10, 0), None): 1}
    )
    assert rows(attendance.time_away(db)) == Counter({("ann", D1, 840): 1})
    assert rows(attendance.stayed_on_campus(db, D1)) == Counter({("bob",): 1, ("cid",): 1})
    assert rows(attendance.stayed_on_campus_as_coded(db, D1)) == Counter({("cid",): 1})


def test_frequent_leavers_window_edges(spark):
    db = tables_from_rows(
        spark,
        time_tracking=[
            (1, "ann", D1, 100, 1), (2, "ann", D1, 200, 2), (3, "ann", D1, 300, 1), (4, "ann", D1, 400, 2),
            (5, "ann", D3, 100, 1), (6, "ann", D3, 200, 2), (7, "ann", D3, 300, 1), (8, "ann", D3, 400, 2),
            (9, "ann", D4, 100, 1), (10, "ann", D4, 200, 2), (11, "ann", D4, 300, 1), (12, "ann", D4, 400, 2),
        ],
    )
    # Days D2..D4: two absences (D3, D4), the days' last exits do not count.
    assert rows(attendance.frequent_leavers(db, 3, 1, D4)) == Counter({("ann",): 1})
    assert rows(attendance.frequent_leavers(db, 3, 2, D4)) == Counter()
    assert rows(attendance.frequent_leavers(db, 4, 2, D4)) == Counter({("ann",): 1})
    assert rows(attendance.frequent_leavers_as_coded(db, 3, 3, D4)) == Counter({("ann",): 1})


def test_early_arrivals_strict_and_as_coded(spark):
    db = tables_from_rows(
        spark,
        time_tracking=[(1, "ann", D1, hms(9, 0), 1), (2, "ann", D2, hms(8, 0), 1), (2, "ann", D2, hms(8, 0), 1)],
    )
    assert rows(attendance.early_arrivals(db, hms(9, 0), 2)) == Counter()
    assert rows(attendance.early_arrivals(db, hms(9, 0, 1), 2)) == Counter({("ann",): 1})
    assert rows(attendance.early_arrivals_as_coded(db, hms(9, 0), 3)) == Counter({("ann",): 1})


def test_early_entries_by_birth_month_rounds_half_to_even(spark):
    peers = [("jan", dt.date(2000, 1, 5)), ("feb", dt.date(2001, 2, 9)), ("nob", None)]
    entries = [("jan", hms(11, 0))] + [("jan", hms(12, 0))] * 7 + [("feb", hms(8, 0))] * 3 + [("feb", hms(13, 0))] * 5
    entries += [("nob", hms(8, 0))]
    db = tables_from_rows(
        spark, peers=peers, time_tracking=[(i, p, D1, t, 1) for i, (p, t) in enumerate(entries)]
    )
    got = [tuple(r) for r in attendance.early_entries_by_birth_month(db).collect()]
    assert [m for m, _ in got][:3] == ["January", "February", "March"] and len(got) == 12
    assert dict(got) == {**{m: 0 for m, _ in got}, "January": 12, "February": 38}


def test_peer_success_streaks_against_a_sequential_scan(spark):
    """Random outcomes for a few peers (one of them busy), compared with a plain Python scan."""
    import random

    rnd = random.Random(7)
    checks, p2p, verter = [], [], []
    expected_order: dict[str, list] = {}
    for check_id in range(1, 1201):
        peer = "busy" if check_id % 3 else rnd.choice(["ann", "bob", "cid"])
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(20))
        start = rnd.choice([None, rnd.randrange(86400)])
        verdict = rnd.choice(["Success", "Success", "Failure", None])
        checks.append((check_id, peer, "C1_a", day))
        if start is not None:
            p2p.append((check_id * 10, check_id, "r", "Start", start))
        if verdict:
            p2p.append((check_id * 10 + 1, check_id, "r", verdict, 0))
        if check_id % 17 == 0:
            verter.append((check_id, check_id, "Failure", 1))
        failed = verdict == "Failure" or check_id % 17 == 0
        decided = failed or (verdict == "Success" and start is not None) or verdict == "Success"
        if decided:
            expected_order.setdefault(peer, []).append((day, -1 if start is None else start, check_id, not failed))
    want = {}
    for peer, items in expected_order.items():
        best = run = 0
        for *_, good in sorted(items):
            run = run + 1 if good else 0
            best = max(best, run)
        want[peer] = best
    db = tables_from_rows(spark, checks=checks, p2p=p2p, verter=verter)
    got = {r.peer: r.longest_streak for r in progress.peer_success_streaks(db).collect()}
    assert got == want


def test_reviewer_load(spark):
    from peerlytics.operators.reports import reviewer_load

    march, april = dt.date(2024, 3, 5), dt.date(2024, 4, 2)
    db = tables_from_rows(
        spark,
        checks=[(1, "ann", "C1_a", march), (2, "ann", "C1_a", march), (3, "bob", "C1_a", april), (4, "bob", "C1_a", march)],
        p2p=[
            (1, 1, "rev", "Start", 1), (1, 1, "rev", "Start", 1), (2, 1, "rev", "Success", 2),
            (3, 2, "rev", "Start", 3),  # left open
            (4, 4, "tom", "Start", 4), (5, 4, "tom", "Failure", 5),
            (6, 3, "rev", "Start", 6), (7, 3, "tom", "Success", 7),  # closed by another reviewer
            (8, 9, "rev", "Start", 8),  # no such check
        ],
    )
    got = {(r.reviewer, r.month): (r.started, r.finished, r.left_open, r.share) for r in reviewer_load(db).collect()}
    assert got == {
        ("rev", dt.date(2024, 3, 1)): (2, 1, 1, 2 / 3),
        ("tom", dt.date(2024, 3, 1)): (1, 1, 0, 1 / 3),
        ("rev", dt.date(2024, 4, 1)): (1, 0, 0, 1.0),
        ("tom", dt.date(2024, 4, 1)): (0, 1, 0, 0.0),
    }
