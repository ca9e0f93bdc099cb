"""Guarded inserts into any table, against a plain loop over rows. Names and dates are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from peerlytics.plans import pipelines
from peerlytics.schema import PRIMARY_KEYS, REFERENCES, REQUIRED_COLUMNS, SELF_REFERENCES, STAGE_KEYS, text_columns
from peerlytics.sources import snapshots
from peerlytics.sources.tables import load_tables
from tests.conftest import data_dir
from tests.helpers import rows

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)


def refill(tables):
    """Judges whole tables (lists of dicts without repeats) row by row. Returns the rejected rows' rules and the ledger."""
    bad, live = {}, {t: list(found) for t, found in tables.items()}

    def reject(table, rule, broken):
        for row in [r for r in live[table] if broken(r)]:
            bad[table, str(row[PRIMARY_KEYS[table]])] = rule
            live[table].remove(row)

    def broken_columns(table):
        left, right, _ = SELF_REFERENCES.get(table, (None, None, None))
        return lambda r: (
            any(r[c] is None for c in REQUIRED_COLUMNS[table]) or any(len(r[c] or "") > 50 for c in text_columns(table))
            or r.get("state", 1) not in (1, 2) or any(c.endswith("_status") and r[c] not in ("Start", "Success", "Failure") for c in r)
            or (left is not None and r[left] is not None and r[left] == r[right]))

    def shared(table, columns):
        seen = defaultdict(set)
        for r in live[table]:
            seen[tuple(r[c] for c in columns)].add(tuple(r.values()))
        return lambda r: len(seen[tuple(r[c] for c in columns)]) > 1 and all(r[c] is not None for c in columns)

    def missing(table):
        keys = [(c, {p[key] for p in live[parent]}) for child, c, parent, key in REFERENCES if child == table]
        return lambda r: any(r[c] is not None and r[c] not in known for c, known in keys)

    for table in live:
        reject(table, "validate_columns", broken_columns(table))
        clashes = [shared(table, [PRIMARY_KEYS[table]])] + ([shared(table, STAGE_KEYS[table])] if table in STAGE_KEYS else [])
        reject(table, "validate_keys", lambda r: any(c(r) for c in clashes))
    reject("checks", "validate_references", missing("checks"))
    peer_of = {c["id"]: c["peer_nickname"] for c in live["checks"]}

    def first_start(table, status):
        found = {}
        for r in live[table]:
            if r[status] == "Start" and r["check_id"] is not None:
                found[r["check_id"]] = min(r["id"], found.get(r["check_id"], r["id"]))
        return found

    def judge_stages():
        reject("p2p", "validate_references", missing("p2p"))
        reject("p2p", "self_review", lambda r: r["p2p_check_status"] == "Start" and r["checking_peer_nickname"] is not None
               and r["checking_peer_nickname"] == peer_of.get(r["check_id"]))
        starts = first_start("p2p", "p2p_check_status")
        reject("p2p", "validate_review_order", lambda r: r["p2p_check_status"] != "Start" and r["id"] <= starts.get(r["check_id"], 1 << 60))
        reject("verter", "validate_references", missing("verter"))
        passed = {r["check_id"] for r in live["p2p"] if r["p2p_check_status"] == "Success"} - {None}
        starts = first_start("verter", "verter_check_status")
        reject("verter", "validate_autotest_order", lambda r: r["check_id"] not in passed or (
            r["verter_check_status"] != "Start" and r["id"] <= starts.get(r["check_id"], 1 << 60)))

    before, judged = dict(bad), {t: list(live[t]) for t in ("p2p", "verter")}
    judge_stages()
    stages = {t: defaultdict(set) for t in judged}
    for t in judged:
        for r in live[t]:
            stages[t][r["check_id"]].add(r[f"{t}_check_status"])

    def success(c):
        p2p, verter = stages["p2p"][c["id"]], stages["verter"][c["id"]]
        return "Failure" not in p2p | verter and "Success" in p2p and (not verter or "Success" in verter)

    parent = {t["name"]: t["entry_condition"] for t in live["tasks"]}
    waiting, entered, days = list(live["checks"]), set(), defaultdict(list)
    while True:
        found = [c for c in waiting if c["peer_nickname"] is None or parent.get(c["task_name"]) is None
                 or any(d <= c["check_date"] for d in days[c["peer_nickname"], parent[c["task_name"]]])]
        if not found:
            break
        waiting = [c for c in waiting if c not in found]
        for c in found:
            entered.add(c["id"])
            if success(c):
                days[c["peer_nickname"], c["task_name"]].append(c["check_date"])
    bad = before
    live |= judged
    reject("checks", "validate_prerequisites", lambda c: c["id"] not in entered)
    judge_stages()
    reject("xp", "validate_references", missing("xp"))
    task_of = {c["id"]: c["task_name"] for c in live["checks"]}
    cap = {t["name"]: t["max_xp"] for t in live["tasks"]}
    reject("xp", "validate_xp_cap", lambda r: r["num_xp_received"] > cap.get(task_of.get(r["check_id"]), 1 << 40))
    flags = {t: defaultdict(set) for t in judged}
    for t in judged:
        for r in live[t]:
            flags[t][r["check_id"]].add(r[f"{t}_check_status"])
    reject("xp", "validate_xp_eligibility", lambda r: r["check_id"] is None or "Success" not in flags["p2p"][r["check_id"]] or (
        flags["verter"][r["check_id"]] and "Success" not in flags["verter"][r["check_id"]]))
    for table in ("friends", "recommendations", "time_tracking"):
        reject(table, "validate_references", missing(table))
    return bad, Counter((r["checking_peer_nickname"], peer_of[r["check_id"]]) for r in live["p2p"]
                        if r["p2p_check_status"] == "Start" and r["checking_peer_nickname"] and peer_of.get(r["check_id"]))


def test_refill_agrees_with_a_plain_loop(spark, scratch):
    folder = data_dir("odd")
    tables = {t: [r.asDict() for r in df.distinct().collect()] for t, df in load_tables(spark, folder).items() if t != "transferred_points"}
    want, ledger = refill(tables)
    got = pipelines.guarded_refill(spark, folder, f"{scratch}/new").collect()
    assert {(r.table_name, r.row_key): r.rule for r in got} == want
    db = snapshots.read_snapshot(spark, f"{scratch}/new")
    assert Counter({(r.checking_peer_nickname, r.peer_being_checked_nickname): r.num_transferred_points for r in db.transferred_points.collect()}) == ledger
    kept = {t: db.table(t).count() for t in ("checks", "p2p", "xp")}
    assert kept == {t: len(tables[t]) - sum(k[0] == t for k in want) for t in kept}
