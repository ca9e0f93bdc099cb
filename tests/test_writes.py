"""Writes: ids, guarded appends and updates, and review and autotest commands.

Names, dates and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from peerlytics.schema import SCHEMAS
from tests.helpers import  tables_from_rows

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)


def _df(spark, table, data):
    return spark.createDataFrame(data, SCHEMAS[table])


def _school(spark, **extra):
    base = dict(
        peers=[("ann", None), ("bob", None), ("cid", None)],
        tasks=[("C1_a", None, 100), ("C2_b", "C1_a", 200)],
        checks=[(1, "ann", "C1_a", D1)],
    )
    base.update(extra)
    return tables_from_rows(spark, **base)


REVIEWS = "seq long, peer string, reviewer string, task string, status string, time int"


def test_waiting_xp_awards_match_a_plain_statement(spark):
    import duckdb

    from peerlytics.plans.pipelines import run_record_xp
    from tests.conftest import data_dir

    folder = data_dir("odd")
    con = duckdb.connect()
    for table in ("checks", "p2p", "verter", "xp", "tasks", "xp_commands"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = con.sql("""
        WITH passed AS (
          SELECT * FROM checks c WHERE id IN (SELECT check_id FROM p2p WHERE p2p_check_status = 'Success' AND check_id IS NOT NULL)
            AND id NOT IN (SELECT check_id FROM p2p WHERE p2p_check_status = 'Failure' AND check_id IS NOT NULL)
            AND id NOT IN (SELECT check_id FROM verter WHERE verter_check_status = 'Failure' AND check_id IS NOT NULL)
            AND (id IN (SELECT check_id FROM verter WHERE verter_check_status = 'Success' AND check_id IS NOT NULL)
                 OR id NOT IN (SELECT check_id FROM verter WHERE check_id IS NOT NULL))
        ), last AS (SELECT peer_nickname, task_name, arg_max(id, (check_date, id)) AS check_id FROM passed GROUP BY ALL),
        judged AS (
          SELECT seq, check_id, CASE WHEN check_id IS NULL THEN 'no_passed_check' WHEN num_xp > max_xp THEN 'xp_over_cap' END AS rule
          FROM xp_commands LEFT JOIN last USING (peer_nickname, task_name) LEFT JOIN tasks ON name = task_name)
        SELECT seq, rule IS NULL, rule, CASE WHEN rule IS NULL THEN check_id END,
          CASE WHEN rule IS NULL THEN (SELECT coalesce(max(id), 0) FROM xp) + row_number() OVER (PARTITION BY rule IS NULL ORDER BY seq) END
        FROM judged""").fetchall()
    got = run_record_xp(spark, folder)
    assert got.columns == ["seq", "accepted", "rule", "check_id", "xp_id"]
    assert sorted(map(tuple, got.collect())) == sorted(want)
