"""Snapshots: published versions of the school's tables, named by a manifest.

Every attempt of a job writes into a new folder of its own under the snapshot's folder, and then adds one
version to the manifest, in a single file: the row count and the folders of each table. Readers follow the
newest version only, so a job that stopped half way leaves nothing that they see, and can simply run again.
A version can name folders that an earlier snapshot wrote, so an unchanged table is not written again and
an append writes only its new rows. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peerlytics.schema import TABLES
from peerlytics.session import in_parallel
from peerlytics.sources.tables import SchoolTables, open_tables, read_files

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "version long, attempt string, table_name string, row_count long, folders array<string>"
QUARANTINE = "_quarantine"

# Date columns a snapshot can partition a table by, so that date filters skip whole folders.
DATE_PARTITIONS = {"time_tracking": "date", "checks": "check_date"}


def new_attempt(target: str) -> str:
    """A new folder under the snapshot ``target`` for the files of one attempt."""
    return f"{target.rstrip('/')}/attempt-{uuid.uuid4().hex}"


def write_table(df: DataFrame, attempt: str, table: str, partition_dates: bool = False) -> int:
    """Write one table of an attempt and return its row count, observed during the write.

    With ``partition_dates``, a table of :data:`DATE_PARTITIONS` is written in one folder per
    date. Rows are range-partitioned on (date, first column) first: each date's rows sit in a few
    files, and a busy date is spread over several tasks instead of one.
    """
    seen = Observation(f"rows_{table}")
    column = DATE_PARTITIONS.get(table) if partition_dates else None
    if column:
        df = df.repartitionByRange(F.col(column), F.col(df.columns[0]))
    # Counted behind the range partitioning, which reads its input once more to find the ranges.
    rows = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if column:
        rows.write.mode("errorifexists").partitionBy(column).parquet(f"{attempt}/{table}")
    else:
        rows.write.mode("errorifexists").parquet(f"{attempt}/{table}")
    return int(seen.get["rows"])


def _versions(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{target.rstrip('/')}/{MANIFEST}")


def _newest(spark: SparkSession, target: str) -> DataFrame:
    versions = _versions(spark, target)
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])


def publish(
    spark: SparkSession, target: str, attempt: str, counts: dict[str, int], files: dict[str, list[str]] | None = None
) -> DataFrame:
    """Make the tables of ``counts`` (name and row count) the newest version of ``target``. A table lies at
    ``files`` if named there, else in ``attempt``. Returns the manifest."""
    try:
        version = 1 + (_versions(spark, target).agg(F.max("version")).first()[0] or 0)
    except AnalysisException:  # nothing published yet
        version = 1
    files = {table: [f"{attempt}/{table}"] for table in counts} | (files or {})
    lines = [(version, attempt, table, rows, files[table]) for table, rows in sorted(counts.items())]
    spark.createDataFrame(lines, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/{MANIFEST}")
    return read_manifest(spark, target)


def publish_tables(spark: SparkSession, db: SchoolTables, target: str, rejected: DataFrame | None = None) -> DataFrame:
    """Publish a bundle at ``target``, with the rows or commands that its job rejected in the quarantine.

    Only new rows and replaced tables are written; everything else is named where it is stored already.
    Returns the manifest.
    """
    attempt = new_attempt(target)

    def place(table: str) -> tuple[int, list[str]]:
        if table not in db.files:
            return write_table(db.table(table), attempt, table), [f"{attempt}/{table}"]
        rows, files = read_files(spark, table, db.files[table]).count(), db.files[table]  # reads file footers only
        if table in db.added:
            return rows + write_table(db.added[table], attempt, table), [*files, f"{attempt}/{table}"]
        return rows, files

    placed = dict(zip(TABLES, in_parallel(place, TABLES)))
    if rejected is not None:
        rejected.write.mode("errorifexists").parquet(f"{attempt}/{QUARANTINE}")
    counts = {table: rows for table, (rows, _) in placed.items()}
    return publish(spark, target, attempt, counts, {table: files for table, (_, files) in placed.items()})


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    """(table_name, row_count) of the newest version."""
    return _newest(spark, target).select("table_name", "row_count")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Rows that the newest version's job rejected, with the rules they broke."""
    return spark.read.parquet(f"{_newest(spark, target).first().attempt}/{QUARANTINE}")


def read_snapshot(spark: SparkSession, target: str) -> SchoolTables:
    """The ten tables of a published snapshot (fails when nothing is published)."""
    return open_tables(spark, {row.table_name: row.folders for row in _newest(spark, target).collect()})
