"""Repair of names that refer to a peer or task but are spelled with other letter case or outer spaces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlytics.schema import REFERENCES, SCHEMAS
from peerlytics.session import materialize
from peerlytics.sources.tables import SchoolTables

NAME_COLUMNS = [(table, column, parent) for table, column, parent, _ in REFERENCES if parent in ("peers", "tasks")]


def _plain(name: Column) -> Column:
    """The name without spaces at its ends and with A-Z in lower case; other characters stay."""
    return F.translate(F.trim(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def broken_names(db: SchoolTables) -> DataFrame:
    """Names that equal no parent exactly: (table_name, column_name, old_value, new_value, row_count).

    ``new_value`` is the one parent that the name matches when spelled plainly, null if there is none or
    more than one. ``row_count`` counts distinct rows. Only rows with a broken name are compared as a whole.
    """
    names = {
        "peers": db.peers.select(F.col("nickname").alias("name")).where("name is not null").distinct(),
        "tasks": db.tasks.select("name").where("name is not null").distinct(),
    }
    # The few broken values come first and small, so no table is shuffled by a name that a third of its rows hold.
    values = [
        db.table(t).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("name")).where(
            "name is not null").distinct().join(names[parent], "name", "left_anti")
        for t, c, parent in NAME_COLUMNS
    ]
    unknown = materialize(reduce(lambda a, b: a.unionByName(b), values), "unknown-names")
    found = []
    for table, column, parent in NAME_COLUMNS:
        bad = unknown.where((F.col("table_name") == table) & (F.col("column_name") == column)).select(F.col("name").alias(column))
        rows = db.table(table).join(bad, column, "left_semi").distinct()
        found.append(rows.groupBy(F.col(column).alias("old_value")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(parent).alias("parent"), "old_value", "row_count"))
    broken = reduce(lambda a, b: a.unionByName(b), found).withColumn("plain", _plain(F.col("old_value")))
    matches = reduce(lambda a, b: a.unionByName(b), [df.select(F.lit(p).alias("parent"), "name") for p, df in names.items()])
    matches = matches.groupBy("parent", _plain(F.col("name")).alias("plain")).agg(
        F.count(F.lit(1)).alias("parents"), F.min("name").alias("name")).where("parents = 1")
    return broken.join(matches, ["parent", "plain"], "left").select(
        "table_name", "column_name", "old_value", F.col("name").alias("new_value"), "row_count")


def repair_names(db: SchoolTables, broken: DataFrame) -> SchoolTables:
    """The tables with every ``new_value`` of :func:`broken_names` in place of its ``old_value``."""
    repaired = {}
    for table, column, _ in NAME_COLUMNS:
        new = broken.where((F.col("table_name") == table) & (F.col("column_name") == column) & F.col("new_value").isNotNull())
        rows = repaired.get(table, db.table(table)).join(new.select(F.col("old_value").alias(column), "new_value"), column, "left")
        repaired[table] = rows.withColumn(column, F.coalesce("new_value", column)).select(*SCHEMAS[table].fieldNames())
    return db.with_tables(**repaired)
