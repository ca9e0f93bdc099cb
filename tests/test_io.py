"""CSV folders round-trip exactly; loading and the nightly refresh publish what they promise.

Names and values are made up for the tests, some of them deliberately awkward for CSV.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from peerlytics.operators import validation
from peerlytics.plans.pipelines import import_csv_folder, import_full_dump, load_school_tables, nightly_refresh
from peerlytics.schema import PRIMARY_KEYS, TABLES
from peerlytics.session import materialize
from peerlytics.sources import snapshots
from peerlytics.sources.tables import load_tables, read_files, write_tables
from tests.conftest import data_dir
from tests.helpers import rows, tables_from_rows

D1 = dt.date(2024, 3, 1)

AWKWARD = dict(
    peers=[("a,b", D1), ('q"uote', None), (" spaced ", D1), ("", D1), ("semi;colon", None), ("line\nbreak", D1)],
    tasks=[("C1_a", None, 100), ("C2_b", "C1_a", 200), ("C3_c", "", 300)],
    checks=[(1, "a,b", "C1_a", D1), (2, None, None, D1)],
    p2p=[(1, 1, " spaced ", "Start", 0), (2, 1, " spaced ", "Success", 86399), (2, 1, " spaced ", "Success", 86399)],
    verter=[(1, 1, "Start", 3661)],
    transferred_points=[(1, 'q"uote', "a,b", 3)],
    friends=[(1, "a,b", None)],
    recommendations=[(1, "", "semi;colon")],
    xp=[(1, 1, 90)],
    time_tracking=[(1, "a,b", D1, 45296, 1), (2, "a,b", D1, 45297, 2)],
)


STEMS = ("peers", "tasks", "checks", "p2p", "verter", "transferredpoints", "friends", "recommendations", "xp", "timetracking")


def _csv_folder(folder: str, **lines: str) -> str:
    for stem in STEMS:
        os.makedirs(f"{folder}/in/{stem}")
        with open(f"{folder}/in/{stem}/part-0.csv", "w") as out:
            out.write(lines.get(stem, ""))
    return f"{folder}/in"


def test_malformed_lines_are_kept_as_delivered(spark, scratch):
    source = _csv_folder(
        scratch,
        peers="ann,\nbob,\n",
        p2p="1,,ann,Start,10:00:00\n2,,ann,Success,25:00:00\n3,x,ann,Start,10:00:00\n4,,ann,Done,10:00:00\n",
        timetracking="1,ann,2024-03-01,09:00:00,1\n2,ann,2024-13-01,09:00:00,1\n3,ann,2024-03-01,9:00,1\n"
                     "4,ann,2024-03-01,09:00:00,1,more\n5,ann,2024-03-01\n",
        xp="7,1\n",
    )
    summary = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in import_csv_folder(spark, source, f"{scratch}/snap").collect()}
    assert summary["p2p"] == (1, 3) and summary["time_tracking"] == (1, 4) and summary["peers"] == (2, 0) and summary["xp"] == (0, 1)
    kept = {(r.table_name, r.row, tuple(r.rules)) for r in snapshots.read_quarantine(spark, f"{scratch}/snap").collect()}
    assert kept == {
        ("p2p", '{"id":"2","checking_peer_nickname":"ann","p2p_check_status":"Success","time":"25:00:00"}', ("malformed_time",)),
        ("p2p", '{"id":"3","check_id":"x","checking_peer_nickname":"ann","p2p_check_status":"Start","time":"10:00:00"}', ("malformed_check_id",)),
        ("p2p", '{"id":4,"checking_peer_nickname":"ann","p2p_check_status":"Done","time":36000}', ("bad_status",)),
        ("time_tracking", '{"id":"2","peer_nickname":"ann","date":"2024-13-01","time":"09:00:00","state":"1"}', ("malformed_date",)),
        ("time_tracking", '{"id":"3","peer_nickname":"ann","date":"2024-03-01","time":"9:00","state":"1"}', ("malformed_time",)),
        ("time_tracking", "4,ann,2024-03-01,09:00:00,1,more", ("field_count",)),
        ("time_tracking", "5,ann,2024-03-01", ("field_count",)),
        ("xp", "7,1", ("field_count",)),
    }


def _survivors(db, steps):
    """The rows that the validations leave, each applied until it reports nothing more."""
    for step in steps:
        while True:
            bad = materialize(step(db).select("table_name", F.col("row_key").alias("_key")).distinct())
            tables = {r.table_name for r in bad.select("table_name").distinct().collect()}
            if not tables:
                break
            db = db.with_tables(**{
                t: materialize(db.table(t).join(
                    bad.where(F.col("table_name") == t).select("_key"), F.col(PRIMARY_KEYS[t]).cast("string") == F.col("_key"), "left_anti"))
                for t in tables
            })
    return db


GUARDS = [
    validation.validate_references, validation.validate_review_order, validation.validate_autotest_order,
    validation.validate_xp_cap, validation.validate_xp_eligibility,
]


def test_refresh_keeps_what_the_validations_leave_and_runs_again(spark, scratch):
    source = data_dir("odd")
    load_school_tables(spark, source, f"{scratch}/loaded")
    want = _survivors(snapshots.read_snapshot(spark, f"{scratch}/loaded"), GUARDS)
    # A stopped run leaves files but publishes nothing; the next run with the same target is not disturbed.
    snapshots.write_table(want.peers, snapshots.new_attempt(f"{scratch}/snap"), "peers")
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in nightly_refresh(spark, source, f"{scratch}/snap").collect()}
        got = snapshots.read_snapshot(spark, f"{scratch}/snap")
        for table in TABLES:
            assert rows(got.table(table)) == rows(want.table(table)), table
            assert counts[table] == want.table(table).count()


def test_a_dump_adds_only_what_is_new(spark, scratch):
    checks = [(1, "ann", "C1_a", D1), (2, "bob", "C1_a", D1)]
    db = tables_from_rows(
        spark, peers=[("ann", None), ("bob", None)], tasks=[("C1_a", None, 100)], checks=checks[:1],
        p2p=[(1, 1, "bob", "Start", 0)], transferred_points=[(5, "bob", "ann", 1), (9, "ann", None, 2)])
    write_tables(db, f"{scratch}/stored")
    source = _csv_folder(
        scratch, peers="ann,\nbob,\n", tasks="C1_a,,100\n", checks="1,ann,C1_a,2024-03-01\n2,bob,C1_a,2024-03-01\n",
        # 3 reviews themselves, 5 takes a stored id, 6 the stage of event 1; 4 and 7 are new, and 7 comes twice.
        p2p="1,1,bob,Start,00:00:00\n2,1,bob,Success,00:10:00\n3,2,bob,Start,00:00:00\n4,2,ann,Start,00:00:00\n"
            "1,2,ann,Failure,00:00:00\n6,1,bob,Start,01:00:00\n7,2,ann,Success,01:00:00\n7,2,ann,Success,01:00:00\n",
        xp="1,1,50\n2,2,101\n")
    first = import_full_dump(spark, load_tables(spark, f"{scratch}/stored"), source, f"{scratch}/snap")
    assert {tuple(r) for r in first.collect()} == {
        ("peers", 2, 0, 0), ("tasks", 1, 0, 0), ("checks", 1, 1, 0), ("p2p", 1, 3, 3), ("verter", 0, 0, 0), ("xp", 0, 1, 1),
        ("friends", 0, 0, 0), ("recommendations", 0, 0, 0), ("time_tracking", 0, 0, 0), ("transferred_points", 0, 1, 0)}
    after = snapshots.read_snapshot(spark, f"{scratch}/snap")
    assert rows(after.transferred_points) == Counter({(5, "bob", "ann", 1): 1, (9, "ann", None, 2): 1, (10, "ann", "bob", 1): 1})
    # Stored files are named again, not copied.
    assert after.files["p2p"][0] == f"{scratch}/stored/p2p.parquet" and len(after.files["p2p"]) == 2
    again = import_full_dump(spark, after, source, f"{scratch}/snap")
    assert all(r.added == 0 for r in again.collect())


def test_load_school_tables_splits_every_distinct_row(spark):
    source = data_dir("odd")
    target = tempfile.mkdtemp(prefix="peerlytics-load-") + "/snap"
    summary = {r.table_name: r for r in load_school_tables(spark, source, target).collect()}
    raw = load_tables(spark, source)
    snap = snapshots.read_snapshot(spark, target)
    for table in TABLES:
        s = summary[table]
        assert s.rows_read == raw.table(table).distinct().count()
        assert s.rows_accepted + s.rows_rejected == s.rows_read
        assert snap.table(table).count() == s.rows_accepted
    quarantine = snapshots.read_quarantine(spark, target)
    assert quarantine.where("size(rules) = 0").count() == 0
    assert quarantine.count() == sum(s.rows_rejected for s in summary.values())


def test_load_rejects_every_row_sharing_a_key(spark):
    folder = tempfile.mkdtemp(prefix="peerlytics-raw-")
    db = tables_from_rows(spark, peers=[("ann", D1), ("ann", None), ("bob", None), ("bob", None), ("x" * 51, None)])
    for name, df in db.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    summary = {r.table_name: tuple(r)[1:] for r in load_school_tables(spark, folder, f"{folder}/snap").collect()}
    assert summary["peers"] == (4, 1, 3)
    rejected = {(r.row, tuple(r.rules)) for r in snapshots.read_quarantine(spark, f"{folder}/snap").collect()}
    assert ('{"nickname":"' + "x" * 51 + '"}', ("too_long",)) in rejected
    assert sum(1 for _, rules in rejected if rules == ("duplicate_key",)) == 2


def test_nightly_refresh_is_repeatable(spark):
    source = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="peerlytics-nightly-")
    first = rows(nightly_refresh(spark, source, f"{base}/one"))
    second = rows(nightly_refresh(spark, source, f"{base}/two"))
    assert first == second
    assert {r[0] for r in first} == set(TABLES) | {"check_outcomes"}
    one, two = snapshots.read_snapshot(spark, f"{base}/one"), snapshots.read_snapshot(spark, f"{base}/two")
    for table in TABLES:
        assert rows(one.table(table)) == rows(two.table(table))


def test_import_csv_folder_loads_parents_first(spark):
    folder = tempfile.mkdtemp(prefix="peerlytics-csv-")
    lines = {
        "peers": "ann,\nbob,2000-01-01\n",
        "tasks": "C1_a,,100\n",
        "checks": "1,ann,C1_a,2024-03-01\n2,zed,C1_a,2024-03-01\n",  # zed is no peer
        "p2p": "1,1,bob,Start,10:00:00\n2,2,bob,Start,10:00:00\n2,2,bob,Start,10:00:00\n",
        "timetracking": "1,bob,2024-03-01,09:00:00,1\n",
    }
    for stem in ("peers", "tasks", "checks", "p2p", "verter", "transferredpoints", "friends", "recommendations", "xp",
                 "timetracking"):
        os.makedirs(f"{folder}/in/{stem}")
        with open(f"{folder}/in/{stem}/part-0.csv", "w") as out:
            out.write(lines.get(stem, ""))
    summary = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in import_csv_folder(spark, f"{folder}/in", f"{folder}/snap").collect()}
    assert summary["checks"] == (1, 1)
    # Check 2 was not loaded, so both copies of its P2P line are rejected.
    assert summary["p2p"] == (1, 2)
    assert summary["time_tracking"] == (1, 0) and summary["verter"] == (0, 0)
    snap = snapshots.read_snapshot(spark, f"{folder}/snap")
    assert rows(snap.p2p) == Counter({(1, 1, "bob", "Start", 36000): 1})


def test_date_partitioned_snapshot_prunes_date_filters(spark):
    from peerlytics.operators import attendance
    from tests.test_plans import plan_text

    source = data_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="peerlytics-nightly-") + "/snap"
    nightly_refresh(spark, source, target, partition_dates=True)
    assert any("/date=" in name for name in snapshots.read_snapshot(spark, target).time_tracking.inputFiles())
    snap = snapshots.read_snapshot(spark, target)
    assert snap.time_tracking.columns == ["id", "peer_nickname", "date", "time", "state"]
    day = snap.time_tracking.agg({"date": "max"}).collect()[0][0]
    stayed = attendance.stayed_on_campus(snap, day)
    assert "PartitionFilters: [isnotnull(date" in plan_text(stayed)
    flat = tempfile.mkdtemp(prefix="peerlytics-nightly-") + "/snap"
    nightly_refresh(spark, source, flat, partition_dates=False)
    same = snapshots.read_snapshot(spark, flat)
    assert rows(stayed) == rows(attendance.stayed_on_campus(same, day))
    for table in TABLES:
        assert rows(snap.table(table)) == rows(same.table(table))


@pytest.mark.parametrize("dates", [True, False])
def test_a_written_table_reports_the_rows_that_it_stores(spark, scratch, dates):
    from peerlytics.sources import snapshots

    checks = spark.sql("SELECT id, 'a' AS peer_nickname, 't' AS task_name, date_add(DATE'2024-01-01', cast(id % 5 AS int)) AS check_date FROM range(1000)")
    assert snapshots.write_table(checks, scratch, "checks", dates) == 1000 == read_files(spark, "checks", [f"{scratch}/checks"]).count()


def test_a_null_time_stays_null(spark):
    from peerlytics.functions.columns import format_time

    times = spark.createDataFrame([(None,), (3661,)], "t int").select(format_time("t"))
    assert [r[0] for r in times.collect()] == [None, "01:01:01"]
