"""Checks enter through the prerequisite guard, and misspelled names find their peer or task.

Names are made up for the tests.
"""

from __future__ import annotations

from collections import Counter
from peerlytics.operators.names import broken_names, repair_names
from peerlytics.operators.outcomes import check_outcomes
from tests.helpers import rows, tables_from_rows


def _admitted(db) -> Counter:
    """Decides check by check, again and again, until no further check enters."""
    parent = {t.name: t.entry_condition for t in db.tasks.collect()}
    peers = {p.nickname for p in db.peers.collect()}
    passed = {c.check_id for c in check_outcomes(db).where("outcome = 'success'").collect()}
    checks, entered, passed_on = set(map(tuple, db.checks.collect())), set(), {}

    def rule(check):
        _, peer, task, day = check
        if peer is not None and peer not in peers:
            return "fk_peer_nickname"
        if task is not None and task not in parent:
            return "fk_task_name"
        need = parent.get(task)
        if peer is None or need is None or any(d <= day for d in passed_on.get((peer, need), ())):
            return None
        return "prerequisite_not_passed"

    while True:
        more = {c for c in checks - entered if rule(c) is None}
        if not more:
            return Counter((*c, None if c in entered else rule(c)) for c in checks)
        entered |= more
        for check_id, peer, task, day in more:
            if check_id in passed:
                passed_on.setdefault((peer, task), set()).add(day)


def test_names_are_repaired_only_when_one_parent_matches(spark):
    db = tables_from_rows(
        spark, peers=[("ann", None), ("Bob", None), ("bob", None), ("éva", None)], tasks=[("C1_a", None, 1)],
        checks=[(1, " ANN", "c1_A ", None), (2, "BOB", "C1_a", None), (3, None, "C9", None), (4, "ann", None, None), (4, "ann", None, None)],
        friends=[(1, "ann ", "Éva"), (1, "ann ", "Éva"), (2, "ann ", "bob")],
    )
    broken = broken_names(db)
    assert rows(broken) == Counter({
        ("checks", "peer_nickname", " ANN", "ann", 1): 1, ("checks", "peer_nickname", "BOB", None, 1): 1,
        ("checks", "task_name", "c1_A ", "C1_a", 1): 1, ("checks", "task_name", "C9", None, 1): 1,
        ("friends", "first_peer_nickname", "ann ", "ann", 2): 1, ("friends", "second_peer_nickname", "Éva", None, 1): 1,
    })
    fixed = repair_names(db, broken)
    assert rows(fixed.checks) == Counter({
        (1, "ann", "C1_a", None): 1, (2, "BOB", "C1_a", None): 1, (3, None, "C9", None): 1, (4, "ann", None, None): 2})
    assert broken_names(fixed).where("new_value is not null").count() == 0
