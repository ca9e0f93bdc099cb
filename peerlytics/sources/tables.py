"""The table bundle and its Parquet source and sink."""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.schema import SCHEMAS, TABLES


@dataclass(frozen=True)
class SchoolTables:
    """The ten school tables as lazy DataFrames. Immutable: writes return a new bundle.

    ``files`` names where a table's rows are stored, as long as none of them changed, and ``added`` holds
    rows appended since, so that a bundle can be published by writing only what is new.
    """

    peers: DataFrame
    tasks: DataFrame
    checks: DataFrame
    p2p: DataFrame
    verter: DataFrame
    transferred_points: DataFrame
    friends: DataFrame
    recommendations: DataFrame
    xp: DataFrame
    time_tracking: DataFrame
    files: dict[str, list[str]] = field(default_factory=dict)
    added: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **changed: DataFrame) -> "SchoolTables":
        """The bundle with whole tables replaced."""
        files = {t: f for t, f in self.files.items() if t not in changed}
        added = {t: df for t, df in self.added.items() if t not in changed}
        return replace(self, files=files, added=added, **changed)

    def append(self, **rows: DataFrame) -> "SchoolTables":
        """The bundle with rows appended to tables."""
        added = {t: self.added[t].unionByName(df) if t in self.added else df for t, df in rows.items()}
        tables = {t: self.table(t).unionByName(df) for t, df in rows.items()}
        return replace(self, added=self.added | added, **tables)

    def replace_rows(self, table: str, rows: DataFrame) -> "SchoolTables":
        """The bundle with rows of ``table`` replaced by those of the same key (the first column).

        Only the stored files that hold such rows are read and, when the bundle is published, written
        again; all others stay where they are. ``rows`` must be a stored table, as it is read several times.
        """
        key = rows.columns[0]
        keys = rows.select(key)
        if table in self.files and table not in self.added:
            spark = rows.sparkSession
            stored = _relations(spark, table, self.files[table])
            held = [df.select(key, F.col("_metadata.file_path").alias("path")).join(keys, key, "left_semi").select("path") for df in stored]
            found = reduce(lambda a, b: a.unionByName(b), held).distinct().collect()  # one row for each file
            hit = {_plain(r.path): unquote(r.path) for r in found}
            rest = [unquote(path) for df in stored for path in df.inputFiles() if _plain(path) not in hit]
            if rest:
                again = rows
                if hit:
                    again = read_files(spark, table, sorted(hit.values())).join(keys, key, "left_anti").unionByName(rows)
                whole = read_files(spark, table, rest).unionByName(again)
                return replace(self, files=self.files | {table: rest}, added=self.added | {table: again}, **{table: whole})
        return self.with_tables(**{table: self.table(table).join(keys, key, "left_anti").unionByName(rows)})

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in TABLES]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a DataFrame to the declared schema of ``table``; missing columns are null."""
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """``table`` without rows. The limit tells the optimizer so, which then leaves out every join with it."""
    return spark.createDataFrame([], SCHEMAS[table]).limit(0)


def create_tables(spark: SparkSession, sources: dict[str, DataFrame]) -> SchoolTables:
    """Build a bundle from any DataFrames, cast to the declared schemas; absent tables are empty."""
    built = {
        name: conform(sources[name], name) if name in sources else empty_table(spark, name) for name in TABLES
    }
    return SchoolTables(**built)


def _plain(path: str) -> str:
    """A path as text to compare: Spark writes one file as file:/x or file:///x, escaped or not."""
    return re.sub(r"^(\w+):/+", r"\1:/", unquote(path))


def _relations(spark: SparkSession, table: str, paths: list[str]) -> list[DataFrame]:
    """The rows of ``table`` stored at ``paths``, a DataFrame for each folder that holds some of them. Files in
    date folders get their date from the folder's name."""
    folders: dict[tuple[str, bool], list[str]] = {}
    for path in paths:
        top, *dated = re.split(r"/[^/]+=", path, maxsplit=1)
        folders.setdefault((top if dated else path.rpartition("/")[0], bool(dated)), []).append(path)
    reader = spark.read.schema(SCHEMAS[table])
    return [spark.read.schema(SCHEMAS[table]).option("basePath", top).parquet(*some) if dated else reader.parquet(*some)
            for (top, dated), some in folders.items()]


def read_files(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    """The rows of ``table`` stored at ``paths``, in declared column order (a table stored in date folders
    is read with its date last)."""
    return reduce(lambda a, b: a.unionByName(b), [df.select(*SCHEMAS[table].fieldNames()) for df in _relations(spark, table, paths)])


def open_tables(spark: SparkSession, files: dict[str, list[str]]) -> SchoolTables:
    """The ten tables stored at ``files``. Nothing is read until used."""
    return SchoolTables(**{table: read_files(spark, table, files[table]) for table in TABLES}, files=dict(files))


def stored_files(folder: str) -> dict[str, list[str]]:
    """Where a folder of tables keeps each of them: ``<folder>/<table>.parquet``, a file or a folder."""
    return {table: [f"{folder.rstrip('/')}/{table}.parquet"] for table in TABLES}


def load_tables(spark: SparkSession, folder: str) -> SchoolTables:
    """Read the ten tables of a folder with their declared schemas."""
    return open_tables(spark, stored_files(folder))


def write_tables(db: SchoolTables, folder: str) -> None:
    """Write every table as ``<folder>/<table>.parquet``. The folder must be new."""
    for name, df in db.items():
        df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}.parquet")
