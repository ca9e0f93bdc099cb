"""Peers and whole schools that leave or join: erasing former peers, and merging two schools' tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.operators.points import POINTS, REVIEWED, REVIEWER
from peerlytics.operators.writes import assign_ids, post_points
from peerlytics.schema import PRIMARY_KEYS
from peerlytics.session import in_parallel, materialize
from peerlytics.sources.tables import SchoolTables

#: Tables whose rows belong to the peers that they name, and go with them.
OWNED = {
    "peers": ["nickname"],
    "checks": ["peer_nickname"],
    "friends": ["first_peer_nickname", "second_peer_nickname"],
    "recommendations": ["peer_nickname", "recommended_peer_nickname"],
    "time_tracking": ["peer_nickname"],
    "xp_commands": ["peer_nickname"],
}
#: Tables whose rows also count for others, and only lose the name.
SHARED = {"p2p": ["checking_peer_nickname"], "transferred_points": [REVIEWER, REVIEWED], "verter": [], "xp": []}
REMOVED, BLANKED, UNCHANGED = "removed", "blanked", "unchanged"


def erase_names(tables: dict[str, DataFrame], gone: DataFrame) -> dict[str, DataFrame]:
    """What becomes of every row when the peers in ``gone`` (a column ``nickname``) are erased.

    Each table keeps its columns and gets one more, ``fate``: ``removed`` for rows that belong to an erased
    peer or to one of their checks, ``blanked`` for rows of others that named them, where the name is null
    now, and ``unchanged``. A ledger row that loses its last name is removed. Names compare exactly.
    """
    gone = materialize(gone.select("nickname").where("nickname is not null").distinct(), "erased")
    checks = tables["checks"].join(gone.withColumnRenamed("nickname", "peer_nickname"), "peer_nickname", "left_semi")
    lost = materialize(checks.select(F.col("id").alias("check_id"), F.lit(True).alias("_lost")).distinct(), "erased-checks")

    def judged(table: str, rows: DataFrame) -> DataFrame:
        columns, names = rows.columns, (OWNED | SHARED)[table]
        for i, name in enumerate(names):
            rows = rows.join(gone.select(F.col("nickname").alias(name), F.lit(True).alias(f"_gone{i}")), name, "left")
        named = reduce(lambda a, b: a | b, [F.col(f"_gone{i}").isNotNull() for i in range(len(names))], F.lit(False))
        remove = named if table in OWNED else F.lit(False)
        if "check_id" in columns:
            rows = rows.join(lost, "check_id", "left")
            remove = remove | F.col("_lost").isNotNull()
        kept = {name: F.when(F.col(f"_gone{i}").isNull(), F.col(name)) for i, name in enumerate(names)} if table in SHARED else {}
        if table == "transferred_points":
            remove = named & F.coalesce(*kept.values()).isNull()
        fate = F.when(remove, REMOVED).when(named, BLANKED).otherwise(UNCHANGED)
        return rows.select(*[kept.get(c, F.col(c)).alias(c) for c in columns], fate.alias("fate"))

    return {table: judged(table, rows) for table, rows in tables.items()}


def merge_schools(ours: SchoolTables, theirs: SchoolTables) -> tuple[SchoolTables, DataFrame]:
    """Both schools' rows in one bundle, and the new ids of ``theirs``.

    Our rows stay as they are. In each numbered table, the other school's distinct rows get the ids after our
    largest one, in the order of their old ids, and their reviews, autotests and awards follow their checks.
    Peers and tasks that both schools have are kept once, as ours; so are friendships and recommendations. The
    points of a pair that both ledgers hold are added.

    The ids come as (table_name, old_id, new_id, new_check_id), one row for each distinct row of ``checks``,
    ``p2p``, ``verter``, ``xp`` and ``time_tracking``.
    """

    def renumbered(table: str, checks: DataFrame | None = None) -> DataFrame:
        # Dealt by id, equal rows lie together and so do the rows and their new ids.
        rows = theirs.table(table).repartition("id").distinct()
        ids = assign_ids(ours.table(table).select("id"), theirs.table(table).select("id").where("id is not null").distinct(), ["id"])
        rows = rows.join(ids, "id", "left")
        rows = rows.withColumn("new_check_id", F.lit(None).cast("long")) if checks is None else rows.join(checks, "check_id", "left")
        return materialize(rows, f"renumbered-{table}")

    moved = dict(zip(["checks", "time_tracking"], in_parallel(renumbered, ["checks", "time_tracking"])))
    checks = moved["checks"].select(F.col("id").alias("check_id"), F.col("new_id").alias("new_check_id")).where("check_id is not null").distinct()
    events = ["p2p", "verter", "xp"]
    moved |= dict(zip(events, in_parallel(lambda table: renumbered(table, checks), events)))
    added, ids = {}, []
    for table, rows in moved.items():
        new = {"id": F.col("new_id"), "check_id": F.col("new_check_id")}
        added[table] = rows.select(*[new.get(c, F.col(c)).alias(c) for c in ours.table(table).columns])
        ids.append(rows.select(F.lit(table).alias("table_name"), F.col("id").alias("old_id"), "new_id", "new_check_id"))
    for table in ("peers", "tasks"):
        key = PRIMARY_KEYS[table]
        added[table] = theirs.table(table).distinct().join(ours.table(table).select(key), key, "left_anti").select(*ours.table(table).columns)
    for table in ("friends", "recommendations"):
        stored, pair = ours.table(table), OWNED[table]
        known = stored.select(*[F.col(c).alias(f"_{c}") for c in pair])
        new = theirs.table(table).select(*pair).distinct().join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in pair], "left_anti")
        added[table] = assign_ids(stored.select("id"), new, pair, "id").select(*stored.columns)
    points = theirs.transferred_points.select(
        F.col(REVIEWER).alias("checking_peer"), F.col(REVIEWED).alias("checked_peer"), F.col(POINTS).alias("num_transferred_points"))
    merged = ours.append(**added).with_tables(transferred_points=post_points(ours.transferred_points, points))
    return merged, reduce(lambda a, b: a.unionByName(b), ids)
