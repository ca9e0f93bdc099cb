"""Batch pipelines that publish snapshots: loading raw tables, CSV import and export, the nightly refresh,
and jobs that add to or repair stored tables.

Every pipeline publishes a new version of a snapshot (see :mod:`peerlytics.sources.snapshots`) and returns a
summary read back from what it wrote, so the summary never recomputes the pipeline. A job that stopped half
way can run again with the same target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peerlytics.operators.admission import accepted, admit, incoming, rejected, tag_at_once, with_repeats
from peerlytics.operators.curriculum import admit_checks
from peerlytics.operators.inserts import insert_rows, rejections
from peerlytics.operators.membership import BLANKED, REMOVED, UNCHANGED, erase_names, merge_schools
from peerlytics.operators.names import broken_names, repair_names
from peerlytics.operators.outcomes import check_outcomes
from peerlytics.operators.points import REVIEWED, REVIEWER, counted_starts, update_points_ledger
from peerlytics.operators.writes import award_xp, guarded_append, post_points, raise_on_rejection
from peerlytics.schema import SCHEMAS, TABLES
from peerlytics.session import in_parallel, materialize, work_folder
from peerlytics.sources import csv, snapshots
from peerlytics.sources.tables import SchoolTables, create_tables, load_tables


def _write_rejected(judged: DataFrame, table: str, attempt: str) -> int:
    return snapshots.write_table(rejected(judged, table), f"{attempt}/{snapshots.QUARANTINE}", f"table_name={table}")


def load_school_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the ten raw tables with their schemas, drop exact repeats, validate columns and keys,
    and publish the accepted rows as a snapshot at ``target`` with a quarantine of the rest.

    Returns (table_name, rows_read, rows_accepted, rows_rejected); references are not checked.
    """
    db = load_tables(spark, source)
    attempt = snapshots.new_attempt(target)

    def load(table: str) -> tuple[int, int]:
        judged = materialize(tag_at_once(incoming(db.table(table), table), table), table)
        rows = accepted(judged).select(*SCHEMAS[table].fieldNames())
        return snapshots.write_table(rows, attempt, table), _write_rejected(judged, table, attempt)

    counts = dict(zip(TABLES, in_parallel(load, TABLES)))
    snapshots.publish(spark, target, attempt, {table: good for table, (good, _) in counts.items()})
    summary = [(table, good + bad, good, bad) for table, (good, bad) in counts.items()]
    return spark.createDataFrame(summary, "table_name string, rows_read long, rows_accepted long, rows_rejected long")


def run_load_school_tables(spark: SparkSession, folder: str) -> DataFrame:
    return load_school_tables(spark, folder, work_folder(spark, "load_school_tables"))


def run_export_csv_folder(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Export the tables of ``folder`` as a headerless CSV folder in a new work folder."""
    return csv.export_csv(load_tables(spark, folder), work_folder(spark, "export_csv_folder"), sep)


def run_import_csv_folder(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Import the CSV folder ``folder`` (one sub-folder per table) into a new work folder."""
    return import_csv_folder(spark, folder, work_folder(spark, "import_csv_folder"), sep)


def import_csv_folder(spark: SparkSession, source: str, target: str, sep: str = ",") -> DataFrame:
    """Load a CSV folder and publish the accepted rows as a snapshot at ``target``; rejected lines
    go to its quarantine as delivered, with their reasons. Returns (table_name, rows_loaded, rows_rejected).

    A line is rejected when it does not parse, or by the steps of :mod:`peerlytics.operators.admission`.
    Equal lines share one decision, and every line counts.
    """
    lines = in_parallel(lambda t: materialize(incoming(csv.read_lines(spark, source, t, sep), t), f"lines-{t}"), TABLES)
    judged = admit(dict(zip(TABLES, lines)))
    attempt = snapshots.new_attempt(target)

    def write(table: str) -> tuple[str, int, int]:
        loaded = snapshots.write_table(with_repeats(accepted(judged[table]), table), attempt, table)
        _write_rejected(judged[table], table, attempt)
        lost = rejected(judged[table], table).agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
        return table, loaded, lost

    summary = in_parallel(write, TABLES)
    snapshots.publish(spark, target, attempt, {table: loaded for table, loaded, _ in summary})
    return spark.createDataFrame(summary, "table_name string, rows_loaded long, rows_rejected long")


def import_full_dump(spark: SparkSession, db: SchoolTables, source: str, target: str, sep: str = ",") -> DataFrame:
    """Add the new, valid rows of a full CSV dump to the stored tables ``db`` and publish both at ``target``.

    The dump holds every table but the points ledger, which follows the added reviews: each added P2P Start
    earns its reviewer one point from the checked peer. Stored rows are not judged again, and importing a
    dump twice adds nothing. Only new rows and the ledger are written. Returns (table_name, already_stored,
    added, rejected) in distinct rows; for the ledger, ``added`` counts new pairs.
    """
    delivered = [t for t in TABLES if t != "transferred_points"]
    lines = in_parallel(lambda t: materialize(incoming(csv.read_lines(spark, source, t, sep), t), f"lines-{t}"), delivered)
    judged = admit(
        {t: new.unionByName(incoming(db.table(t), t, stored=True)) for t, new in zip(delivered, lines)}, self_reviews=False)
    added = {t: accepted(judged[t]).where("not stored").select(*SCHEMAS[t].fieldNames()) for t in delivered}
    points = materialize(counted_starts(added["p2p"], accepted(judged["checks"])), "points")
    pairs = db.transferred_points.select(F.col(REVIEWER).alias("checking_peer"), F.col(REVIEWED).alias("checked_peer"))
    created = points.join(pairs, ["checking_peer", "checked_peer"], "left_anti").count()
    snapshots.publish_tables(
        spark, db.append(**added).with_tables(transferred_points=post_points(db.transferred_points, points)), target,
        reduce(lambda a, b: a.unionByName(b), [rejected(judged[t], t).select(F.lit(t).alias("table_name"), "*") for t in delivered]))

    ok = F.size("rules") == 0
    counts = [
        judged[t].agg(F.count_if(F.col("stored") & (F.col("copies") > 0)).alias("already_stored"),
                      F.count_if(~F.col("stored") & ok).alias("added"), F.count_if(~F.col("stored") & ~ok).alias("rejected"))
        .select(F.lit(t).alias("table_name"), "*") for t in delivered
    ]
    ledger = spark.createDataFrame([("transferred_points", 0, created, 0)], "table_name string, already_stored long, added long, rejected long")
    return reduce(lambda a, b: a.unionByName(b), counts, ledger)


def nightly_refresh(spark: SparkSession, source: str, target: str, partition_dates: bool = True) -> DataFrame:
    """Load, validate and quarantine the raw tables, derive check outcomes, and publish one new
    snapshot at ``target``. Returns (table_name, row_count) for every published table.

    With ``partition_dates`` (the default), the gate log and the checks are published in one
    folder per date, so reports filtered on a day or a date range read only those folders.
    """
    raw = load_tables(spark, source)
    judged = admit({t: incoming(raw.table(t), t) for t in TABLES}, tag_at_once)
    outputs = {t: accepted(judged[t]).select(*SCHEMAS[t].fieldNames()) for t in TABLES}
    outputs["check_outcomes"] = check_outcomes(SchoolTables(**outputs))
    attempt = snapshots.new_attempt(target)
    counts = in_parallel(lambda t: snapshots.write_table(outputs[t], attempt, t, partition_dates), outputs)
    in_parallel(lambda t: _write_rejected(judged[t], t, attempt), TABLES)
    return snapshots.publish(spark, target, attempt, dict(zip(outputs, counts)))


def run_nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return nightly_refresh(spark, folder, work_folder(spark, "nightly_refresh"))


def publish_decided(
    spark: SparkSession, db: SchoolTables, decisions: DataFrame, target: str, given: DataFrame | None = None
) -> DataFrame:
    """Publish the tables ``db`` that a write job returned, and return its ``decisions`` as stored.

    The quarantine gets the rejected decisions, with the commands or rows in ``given`` that they judge
    (matched on the columns that both have).
    """
    decisions = materialize(decisions, "decisions")
    bad = decisions.where(~F.col("accepted"))
    if given is not None:
        bad = bad.join(given, [c for c in given.columns if c in bad.columns], "left")
    snapshots.publish_tables(spark, db, target, bad)
    return decisions


def append_batch(
    spark: SparkSession,
    db: SchoolTables,
    p2p: DataFrame,
    verter: DataFrame,
    xp: DataFrame,
    target: str,
    on_error: str = "quarantine",
) -> DataFrame:
    """Guarded append of a batch, published as a new snapshot at ``target``. Only the new rows are written.

    ``on_error`` is ``"quarantine"`` (rejected rows are kept apart with their rule) or ``"raise"``
    (any rejection fails the job before anything is published). Returns the decisions.
    """
    if on_error not in ("quarantine", "raise"):
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    new_db, decisions = guarded_append(db, p2p, verter, xp)
    if on_error == "raise":
        decisions = materialize(decisions, "decisions")
        raise_on_rejection(decisions)
    rows = [
        df.distinct().select(F.lit(table).alias("table_name"), "id", F.to_json(F.struct(*df.columns)).alias("row"))
        for table, df in (("p2p", p2p), ("verter", verter), ("xp", xp))
    ]
    return publish_decided(spark, new_db, decisions, target, reduce(lambda a, b: a.unionByName(b), rows))


def insert_batch(
    spark: SparkSession, db: SchoolTables, batch: dict[str, DataFrame], target: str, prerequisites: bool = True, on_error: str = "quarantine"
) -> DataFrame:
    """Insert rows into any of the tables ``db`` through all guards and publish the result at ``target``.

    ``batch`` holds DataFrames by table name. See :func:`peerlytics.operators.inserts.insert_rows`. Rejected
    rows are kept in full in the quarantine; with ``on_error="raise"`` any of them fails the job before
    anything is published. Returns (table_name, row_key, rule) of the rejected rows.
    """
    if on_error not in ("quarantine", "raise"):
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    new_db, judged = insert_rows(db, batch, prerequisites)
    bad = rejections(judged)  # read from the judged rows, so that only the quarantine stores them once more
    if on_error == "raise":
        raise_on_rejection(bad.withColumn("accepted", F.lit(False)))
    snapshots.publish_tables(spark, new_db, target, bad)
    return bad.select("table_name", "row_key", "rule").distinct()


def guarded_refill(spark: SparkSession, source: str, target: str, prerequisites: bool = True, on_error: str = "quarantine") -> DataFrame:
    """Fill all tables anew from ``source`` through every guard, while the points ledger grows from the accepted
    reviews instead of being copied. Publishes at ``target`` and returns (table_name, row_key, rule) of the
    rejected rows."""
    db = load_tables(spark, source)
    batch = {t: df for t, df in db.items() if t != "transferred_points"}
    return insert_batch(spark, create_tables(spark, {}), batch, target, prerequisites, on_error)


def run_guarded_refill(spark: SparkSession, folder: str) -> DataFrame:
    return guarded_refill(spark, folder, work_folder(spark, "guarded_refill"))


def add_review_points(spark: SparkSession, db: SchoolTables, new_p2p: DataFrame, target: str) -> DataFrame:
    """Add one point per new P2P Start to the ledger and publish it, one row per ordered pair, with the
    other tables as stored. Returns (checking_peer, checked_peer, num_transferred_points)."""
    ledger = post_points(db.transferred_points, counted_starts(new_p2p, db.checks))
    snapshots.publish_tables(spark, db.with_tables(transferred_points=ledger), target)
    return update_points_ledger(snapshots.read_snapshot(spark, target).transferred_points, new_p2p.limit(0), db.checks)


def run_admit_checks(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Fill the checks table through the prerequisite guard and publish it with the other tables.

    ``on_error="raise"`` fails on a rejection instead of keeping it apart. Returns (check_id, accepted, rule).
    """
    db = load_tables(spark, folder)
    judged = materialize(admit_checks(db), "admitted-checks")
    decisions = judged.select(F.col("id").alias("check_id"), F.col("rule").isNull().alias("accepted"), "rule")
    if on_error == "raise":
        raise_on_rejection(decisions)
    kept = judged.where("rule is null").select(*SCHEMAS["checks"].fieldNames())
    snapshots.publish_tables(spark, db.with_tables(checks=kept), work_folder(spark, "admit_checks"), judged.where("rule is not null"))
    return decisions


def run_repair_name_references(spark: SparkSession, folder: str) -> DataFrame:
    """Repair names that miss their peer or task only by letter case or outer spaces, and publish all tables.

    Returns (table_name, column_name, old_value, new_value, row_count) per broken name; ``new_value`` is
    null where no single peer or task matches.
    """
    db = load_tables(spark, folder)
    broken = materialize(broken_names(db), "broken-names")
    snapshots.publish_tables(spark, repair_names(db, broken), work_folder(spark, "repair_name_references"))
    return broken


def run_record_xp(spark: SparkSession, folder: str) -> DataFrame:
    """Record the waiting XP awards of the table ``xp_commands``.

    Publishes the new XP rows beside the stored tables, with the rejected awards and their rules in the
    quarantine. Returns (seq, accepted, rule, check_id, xp_id).
    """
    db = load_tables(spark, folder)
    decided = materialize(award_xp(db, spark.read.parquet(f"{folder}/xp_commands.parquet")), "xp-awards")
    new = decided.where("accepted").select(
        F.col("xp_id").alias("id"), "check_id", F.col("num_xp").alias("num_xp_received"))
    snapshots.publish_tables(spark, db.append(xp=new), work_folder(spark, "record-xp"), decided.where("not accepted"))
    return decided.select("seq", "accepted", "rule", "check_id", "xp_id")


def erase_peers(spark: SparkSession, db: SchoolTables, commands: DataFrame, gone: DataFrame, target: str) -> DataFrame:
    """Erase the peers in ``gone`` (a column ``nickname``) from all tables and the waiting awards ``commands``,
    and publish what is left at ``target``.

    Nothing of an erased peer is named by the new snapshot; earlier snapshots and the raw tables still hold
    their names, and are for their owner to delete. Returns (table_name, rows_removed, rows_blanked,
    rows_unchanged) for each table that names peers or checks.
    """
    tables = {t: df for t, df in db.items() if t != "tasks"} | {"xp_commands": commands}
    judged = erase_names(tables, gone)
    attempt = snapshots.new_attempt(target)

    def write(table: str) -> tuple[str, int, int, int]:
        seen = Observation(f"fates_{table}")
        counted = judged[table].observe(seen, *[F.count_if(F.col("fate") == f).alias(f) for f in (REMOVED, BLANKED, UNCHANGED)])
        snapshots.write_table(counted.where(F.col("fate") != REMOVED).drop("fate"), attempt, table)
        return table, *[int(seen.get[f]) for f in (REMOVED, BLANKED, UNCHANGED)]

    fates = in_parallel(write, list(tables))
    counts = {table: blanked + unchanged for table, _, blanked, unchanged in fates}
    snapshots.publish(spark, target, attempt, counts | {"tasks": snapshots.write_table(db.tasks, attempt, "tasks")})
    return spark.createDataFrame(fates, "table_name string, rows_removed long, rows_blanked long, rows_unchanged long")


def publish_merged(spark: SparkSession, ours: SchoolTables, theirs: SchoolTables, target: str) -> DataFrame:
    """Merge another school's tables into ours and publish both at ``target``; our stored rows are not written again.

    Returns the new ids: see :func:`peerlytics.operators.membership.merge_schools`.
    """
    merged, ids = merge_schools(ours, theirs)
    snapshots.publish_tables(spark, merged, target)
    return ids
