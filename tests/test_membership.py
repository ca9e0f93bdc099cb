"""Erasing peers, merging schools, and points whose check arrives late. All names and rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from peerlytics.operators.membership import merge_schools
from peerlytics.operators.outcomes import check_outcomes
from peerlytics.plans.pipelines import erase_peers
from peerlytics.sources import snapshots
from tests.helpers import plan_of, rows, tables_from_rows

D = dt.date(2024, 3, 1)


def school(spark):
    return tables_from_rows(
        spark,
        peers=[("ann", D), ("bob", D), ("Bob", None), ("cat", D)],
        tasks=[("C1_a", None, 100)],
        checks=[(1, "ann", "C1_a", D), (2, "bob", "C1_a", D), (3, None, "C1_a", D)],
        p2p=[(1, 1, "bob", "Start", 5), (2, 1, "bob", "Success", 6), (2, 1, "bob", "Success", 6), (3, 2, "ann", "Start", 5), (4, None, None, "Start", 1)],
        verter=[(1, 1, "Start", 7), (2, 2, "Start", 7)],
        transferred_points=[(1, "bob", "ann", 1), (2, "ann", "bob", 1), (3, "bob", None, 1), (4, None, None, 2), (5, "bob", "bob", 1)],
        friends=[(1, "ann", "bob"), (2, "ann", "cat"), (3, None, "Bob")],
        recommendations=[(1, "cat", "bob"), (2, "cat", "ann")],
        xp=[(1, 1, 90), (2, 2, 50)],
        time_tracking=[(1, "bob", D, 1, 1), (2, "ann", D, 1, 1)],
    )


def test_erased_peers_leave_no_name_and_others_keep_their_results(spark, scratch):
    db = school(spark)
    commands = spark.createDataFrame([(1, "bob", "C1_a", 5), (2, "ann", "C1_a", 5)], "seq long, peer_nickname string, task_name string, num_xp int")
    found = erase_peers(spark, db, commands, spark.createDataFrame([("bob",), ("bob",), (None,)], "nickname string"), scratch)
    assert {r.table_name: tuple(r)[1:] for r in found.collect()} == {
        "peers": (1, 0, 3), "checks": (1, 0, 2), "p2p": (1, 3, 1), "verter": (1, 0, 1), "xp": (1, 0, 1),
        "transferred_points": (2, 2, 1), "friends": (1, 0, 2), "recommendations": (1, 0, 1), "time_tracking": (1, 0, 1), "xp_commands": (1, 0, 1)}
    left = snapshots.read_snapshot(spark, scratch)
    assert not any("bob" in r for _, df in left.items() for r in df.collect())
    assert rows(left.transferred_points) == {(1, None, "ann", 1): 1, (2, "ann", None, 1): 1, (4, None, None, 2): 1}
    assert rows(check_outcomes(left)) == rows(check_outcomes(db).where("check_id <> 2"))


def test_merged_schools_keep_their_references(spark):
    ours = school(spark)
    theirs = tables_from_rows(
        spark,
        peers=[("ann", None), ("dan", D)],
        tasks=[("C1_a", None, 999), ("C2_b", "C1_a", 5)],
        checks=[(7, "dan", "C1_a", D), (1, "ann", "C2_b", D), (1, "ann", "C2_b", D)],
        p2p=[(9, 7, "ann", "Start", 1), (10, 7, "ann", "Success", 2), (1, None, "dan", "Start", 3)],
        transferred_points=[(1, "bob", "ann", 4), (2, "dan", "ann", 1)],
        friends=[(1, "ann", "bob"), (2, "dan", "ann"), (3, None, "Bob")],
    )
    merged, ids = merge_schools(ours, theirs)
    assert "Join" not in plan_of(ids) + plan_of(merged.added["p2p"])  # references are looked up once, for both
    assert rows(ids) == {("checks", 1, 4, None): 1, ("checks", 7, 5, None): 1, ("p2p", 1, 5, None): 1, ("p2p", 9, 6, 5): 1, ("p2p", 10, 7, 5): 1}
    outcomes = {r.check_id: r.outcome for r in check_outcomes(merged).collect()}
    assert outcomes == {r.check_id: r.outcome for r in check_outcomes(ours).collect()} | {
        {1: 4, 7: 5}[r.check_id]: r.outcome for r in check_outcomes(theirs).collect()}
    assert rows(merged.peers) == rows(ours.peers) + rows(theirs.peers.where("nickname = 'dan'"))
    assert {tuple(r) for r in merged.tasks.collect()} == {("C1_a", None, 100), ("C2_b", "C1_a", 5)}
    assert rows(merged.friends) - rows(ours.friends) == {(4, "dan", "ann"): 1}
    assert rows(merged.transferred_points) - rows(ours.transferred_points) == {(1, "bob", "ann", 5): 1, (6, "dan", "ann", 1): 1}
