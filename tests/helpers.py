"""Helpers for comparing Spark results with DuckDB reference statements."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from peerlytics.schema import TABLES
from peerlytics.session import checkpoint_dir


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per school table of ``folder``."""
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def tables_from_rows(spark, **tables):
    """A table bundle from lists of tuples, one keyword per table, cast to the declared schemas."""
    from peerlytics.schema import SCHEMAS
    from peerlytics.sources.tables import create_tables

    return create_tables(spark, {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in tables.items()})


def plan_of(df) -> str:
    """The physical plan of ``df``, as planned before it runs."""
    return df._jdf.queryExecution().executedPlan().toString()


def stored_steps(spark, work) -> int:
    """How many rows the intermediate steps of ``work`` keep in the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/peerlytics/stages".removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    work()
    return sum(spark.read.parquet(f"{folder}/{name}").count() for name in set(os.listdir(folder)) - before)
