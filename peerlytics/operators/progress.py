"""Curriculum progress: XP awards, block completion, task popularity, birthdays and streaks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlytics.functions.columns import block_of, task_prefix
from peerlytics.operators.outcomes import FAILURE, PENDING, SUCCESS, check_outcomes, stage_flags
from peerlytics.operators.runs import days_with_run, longest_runs
from peerlytics.schema import STATUS_FAILURE, STATUS_SUCCESS
from peerlytics.sources.tables import SchoolTables


def xp_by_task(db: SchoolTables) -> DataFrame:
    """Every XP award with the peer and task of its check; repeated awards each give a row."""
    checks = db.checks.select(F.col("id").alias("check_id"), "peer_nickname", "task_name")
    return db.xp.join(checks, "check_id").select(
        F.col("peer_nickname").alias("peer"), F.col("task_name").alias("task"), F.col("num_xp_received").alias("xp")
    )


def top_task_per_day(db: SchoolTables) -> DataFrame:
    """For each day, the most checked task (all ties), cut to its prefix, newest day first.

    Counting per (day, task) is map-side combined; the rank then runs over at most the number of
    distinct task names of one day.
    """
    counts = db.checks.groupBy("check_date", "task_name").agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("check_date").orderBy(F.col("n").desc())
    return (
        counts.withColumn("r", F.rank().over(best))
        .where(F.col("r") == 1)
        .select(F.col("check_date").alias("day"), task_prefix("task_name").alias("task"))
        .orderBy(F.col("day").desc())
    )


def top_xp_peer(db: SchoolTables) -> DataFrame:
    """The peer with the largest total XP (one of them on a tie)."""
    totals = (
        xp_by_task(db)
        .where(F.col("peer").isNotNull())
        .groupBy("peer")
        .agg(F.sum(F.col("xp").cast("long")).alias("xp"))
    )
    return totals.orderBy(F.col("xp").desc(), F.col("peer")).limit(1)


def _successes(db: SchoolTables) -> DataFrame:
    return check_outcomes(db).where((F.col("outcome") == SUCCESS) & F.col("peer").isNotNull())


def block_finishers(db: SchoolTables, block: str) -> DataFrame:
    """Peers who passed every task of ``block``, with the day they finished, newest first.

    The finishing day is the latest of the peer's first success dates over the block's tasks.
    """
    block_tasks = db.tasks.where(block_of("name") == F.lit(block)).select(F.col("name").alias("task")).distinct()
    size = block_tasks.agg(F.count(F.lit(1)).alias("size"))
    firsts = (
        _successes(db)
        .join(block_tasks, "task", "left_semi")
        .groupBy("peer", "task")
        .agg(F.min("day").alias("first_day"))
    )
    per_peer = firsts.groupBy("peer").agg(
        F.count(F.lit(1)).alias("passed"), F.max("first_day").alias("day")
    )
    return (
        per_peer.crossJoin(F.broadcast(size))
        .where(F.col("passed") == F.col("size"))
        .select("peer", "day")
        .orderBy(F.col("day").desc(), F.col("peer"))
    )


def block_finishers_as_coded(db: SchoolTables, block: str) -> DataFrame:
    """Checks of the block's last task that passed both stages, as originally coded.

    ``n`` counts tasks named block, one digit, ``_``; the target task is block, ``n``, ``_``. Each
    combination of a P2P Success row and a Verter Success row gives one (peer, day) row, so the
    counts are multiplied per check instead of joining the rows pairwise.
    """
    quoted = re.escape(block)
    n = db.tasks.where(F.col("name").rlike(f"^{quoted}[0-9]_")).agg(F.count(F.lit(1)).alias("n"))
    targets = db.tasks.crossJoin(F.broadcast(n)).where(
        F.regexp_like(F.col("name"), F.concat(F.lit(f"^{quoted}"), F.col("n").cast("string"), F.lit("_")))
    )
    target = targets.agg(F.count(F.lit(1)).alias("matches"), F.max("name").alias("target"))
    target = target.select(
        F.when(F.col("matches") > 1, F.raise_error(F.lit(f"several tasks match the last task of block {block}")))
        .otherwise(F.col("target"))
        .alias("target")
    ).where(F.col("target").isNotNull())
    ev = db.p2p.select("check_id", F.col("p2p_check_status").alias("status"), F.lit("p2p").alias("stage")).unionByName(
        db.verter.select("check_id", F.col("verter_check_status").alias("status"), F.lit("verter").alias("stage"))
    )
    counts = (
        ev.where(F.col("status") == STATUS_SUCCESS)
        .groupBy("check_id")
        .agg(
            F.count(F.when(F.col("stage") == "p2p", 1)).alias("p"),
            F.count(F.when(F.col("stage") == "verter", 1)).alias("v"),
        )
        .where((F.col("p") > 0) & (F.col("v") > 0))
    )
    checks = db.checks.join(F.broadcast(target), F.col("task_name") == F.col("target")).select(
        F.col("id").alias("check_id"), "peer_nickname", "check_date"
    )
    return (
        checks.join(counts, "check_id")
        .select(
            F.col("peer_nickname").alias("peer"),
            F.col("check_date").alias("day"),
            F.explode(F.sequence(F.lit(1).cast("long"), F.col("p") * F.col("v"))).alias("copy"),
        )
        .select("peer", "day")
    )


def _participation(db: SchoolTables, in1, in2) -> DataFrame:
    """Percent columns over all peers from two per-check predicates on the task name."""
    flags = db.checks.groupBy(F.col("peer_nickname").alias("nickname")).agg(
        F.bool_or(in1).alias("b1"), F.bool_or(in2).alias("b2")
    )
    peers = db.peers.select("nickname").join(flags, "nickname", "left").select(
        F.coalesce("b1", F.lit(False)).alias("b1"), F.coalesce("b2", F.lit(False)).alias("b2")
    )
    return peers.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("b1") & ~F.col("b2")).alias("only1"),
        F.count_if(F.col("b2") & ~F.col("b1")).alias("only2"),
        F.count_if(F.col("b1")).alias("all1"),
        F.count_if(F.col("b2")).alias("all2"),
        F.count_if(F.col("b1") & F.col("b2")).alias("both"),
        F.count_if(~F.col("b1") & ~F.col("b2")).alias("neither"),
    )


def _percent(count: str) -> F.Column:
    """floor(100 * count / total) as a long, null when there are no peers."""
    return F.when(F.col("total") > 0, F.expr(f"(cast({count} as long) * 100) div total")).cast("long")


def block_participation(db: SchoolTables, block1: str, block2: str) -> DataFrame:
    """Truncated percent of peers who started only block 1, only block 2, both, or neither."""
    blk = block_of("task_name")
    totals = _participation(db, blk == F.lit(block1), blk == F.lit(block2))
    return totals.select(
        _percent("only1").alias("started_block1"),
        _percent("only2").alias("started_block2"),
        _percent("both").alias("started_both"),
        _percent("neither").alias("started_neither"),
    )


def block_participation_as_coded(db: SchoolTables, pattern1: str, pattern2: str) -> DataFrame:
    """As coded: the parameters are regular expressions over the whole task name, and the first
    two columns include peers who started both."""
    name = F.col("task_name")
    totals = _participation(db, name.rlike(f"^(?:{pattern1})$"), name.rlike(f"^(?:{pattern2})$"))
    return totals.select(
        _percent("all1").alias("started_block1"),
        _percent("all2").alias("started_block2"),
        _percent("both").alias("started_both"),
        _percent("neither").alias("started_neither"),
    )


def _birthday_shares(per_check: DataFrame, db: SchoolTables) -> DataFrame:
    """Shares of distinct peers with a passed / failed check on their birthday.

    ``per_check`` has check_id, passed and failed flags. Reduced per peer first, so the final
    global aggregate sees one row per peer.
    """
    peers = db.peers.where(F.col("birthday").isNotNull()).select(F.col("nickname").alias("peer_nickname"), "birthday")
    on_birthday = db.checks.join(peers, "peer_nickname").where(
        (F.month("check_date") == F.month("birthday")) & (F.dayofmonth("check_date") == F.dayofmonth("birthday"))
    )
    per_peer = (
        on_birthday.join(per_check, on_birthday["id"] == per_check["check_id"])
        .groupBy("peer_nickname")
        .agg(F.bool_or("passed").alias("s"), F.bool_or("failed").alias("f"))
    )
    sums = per_peer.agg(F.count_if("s").alias("s"), F.count_if("f").alias("f"))
    total = (F.col("s") + F.col("f")).cast("decimal(20,0)")

    def share(col: str) -> F.Column:
        ratio = F.round(F.col(col).cast("decimal(20,0)") / total, 3)
        return F.when(total > 0, (ratio * 100).cast("decimal(38,3)")).cast("decimal(38,3)")

    return sums.select(share("s").alias("successful_checks"), share("f").alias("unsuccessful_checks"))


def birthday_outcomes(db: SchoolTables) -> DataFrame:
    """Percent of birthday peers who passed versus failed a check, by the whole check outcome."""
    outcomes = check_outcomes(db).select(
        "check_id", (F.col("outcome") == SUCCESS).alias("passed"), (F.col("outcome") == FAILURE).alias("failed")
    )
    return _birthday_shares(outcomes, db)


def birthday_outcomes_as_coded(db: SchoolTables) -> DataFrame:
    """As coded: P2P verdicts alone decide, autotests are not read."""
    p2p = db.p2p.where(F.col("check_id").isNotNull()).groupBy("check_id").agg(
        F.bool_or(F.col("p2p_check_status") == STATUS_SUCCESS).alias("passed"),
        F.bool_or(F.col("p2p_check_status") == STATUS_FAILURE).alias("failed"),
    )
    return _birthday_shares(p2p, db)


def passed_two_not_third(db: SchoolTables, task1: str, task2: str, task3: str) -> DataFrame:
    """Distinct peers with XP for ``task1`` and ``task2`` but not for ``task3``."""
    task = F.col("task")
    return (
        xp_by_task(db)
        .where(F.col("peer").isNotNull())
        .groupBy("peer")
        .agg(
            F.bool_or(task == task1).alias("t1"),
            F.bool_or(task == task2).alias("t2"),
            F.bool_or(task == task3).alias("t3"),
        )
        .where(F.col("t1") & F.col("t2") & ~F.col("t3"))
        .select("peer")
    )


def passed_two_not_third_as_coded(db: SchoolTables, task1: str, task2: str, task3: str) -> DataFrame:
    """As coded: every peer with XP, if anyone has XP for tasks 1 and 2, nobody for task 3 and no
    award has a null task. The condition is one global row, broadcast to the peer list."""
    rows = xp_by_task(db)
    task = F.col("task")
    cond = rows.agg(
        F.coalesce(F.bool_or(task == task1), F.lit(False)).alias("t1"),
        F.coalesce(F.bool_or(task == task2), F.lit(False)).alias("t2"),
        F.coalesce(F.bool_or(task == task3), F.lit(False)).alias("t3"),
        F.coalesce(F.bool_or(task.isNull()), F.lit(False)).alias("tn"),
    ).where(F.col("t1") & F.col("t2") & ~F.col("t3") & ~F.col("tn"))
    return rows.select("peer").distinct().crossJoin(F.broadcast(cond.select(F.lit(1).alias("ok")))).select("peer")


def lucky_days(db: SchoolTables, n: int) -> DataFrame:
    """Days with at least ``n`` good checks in a row, ordered by P2P start time then check id.

    Pending checks are skipped; a check is good when it passed and its largest XP award is at
    least 80% of its task's max_xp. The run search is skew-safe (see :mod:`runs`).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    decided = check_outcomes(db).where(F.col("outcome") != PENDING)
    best_xp = db.xp.where(F.col("check_id").isNotNull()).groupBy("check_id").agg(
        F.max("num_xp_received").alias("best_xp")
    )
    tasks = db.tasks.select(F.col("name").alias("task"), "max_xp")
    rated = decided.join(best_xp, "check_id", "left").join(tasks, "task", "left")
    good = (
        (F.col("outcome") == SUCCESS)
        & F.coalesce(F.col("best_xp").cast("long") * 5 >= F.col("max_xp").cast("long") * 4, F.lit(False))
    )
    events = rated.select(F.col("day"), F.col("start_time"), F.col("check_id"), good.alias("good"))
    return days_with_run(events, "day", ["start_time", "check_id"], "good", n)


def peer_success_streaks(db: SchoolTables) -> DataFrame:
    """Each peer's longest run of consecutive successful checks: (peer, longest_streak).

    A peer's decided (non-pending) checks are taken in order of date, earliest P2P start time
    (checks without a Start first) and check id; a failure ends a run. Peers whose checks are all
    pending are absent; a peer who never passed has 0. Busy peers are not a problem: the run
    search spreads one peer's checks over many partitions (see :mod:`runs`).
    """
    decided = check_outcomes(db).where((F.col("outcome") != PENDING) & F.col("peer").isNotNull())
    events = decided.select("peer", "day", "start_time", "check_id", (F.col("outcome") == SUCCESS).alias("good"))
    return longest_runs(events, "peer", ["day", "start_time", "check_id"], "good").select(
        "peer", F.col("best_run").alias("longest_streak")
    )


def lucky_days_as_coded(db: SchoolTables, n: int) -> DataFrame:
    """As coded: days with at least ``n`` combinations of a check, a P2P Success row, a Verter
    Success row (or none when the check has no Verter row), its task and an XP row worth at least
    80% of max_xp. Combinations are counted per check as a product of row counts."""
    ev = db.p2p.select("check_id", F.col("p2p_check_status").alias("status"), F.lit(True).alias("is_p2p")).unionByName(
        db.verter.select("check_id", F.col("verter_check_status").alias("status"), F.lit(False).alias("is_p2p"))
    )
    stage_counts = ev.where(F.col("check_id").isNotNull()).groupBy("check_id").agg(
        F.count_if(F.col("is_p2p") & (F.col("status") == STATUS_SUCCESS)).alias("p"),
        F.count_if(~F.col("is_p2p")).alias("v_rows"),
        F.count_if(~F.col("is_p2p") & (F.col("status") == STATUS_SUCCESS)).alias("v"),
    )
    tasks = db.tasks.select(F.col("name").alias("task_name"), "max_xp")
    checks = db.checks.join(tasks, "task_name").select(F.col("id").alias("check_id"), "check_date", "max_xp")
    high_xp = (
        db.xp.join(checks, "check_id")
        .where(F.col("num_xp_received").cast("long") * 5 >= F.col("max_xp").cast("long") * 4)
        .groupBy("check_id", "check_date")
        .agg(F.count(F.lit(1)).alias("x"))
    )
    combos = high_xp.join(stage_counts, "check_id").select(
        "check_date",
        (F.col("x") * F.col("p") * F.when(F.col("v_rows") == 0, F.lit(1)).otherwise(F.col("v"))).alias("k"),
    )
    return (
        combos.groupBy("check_date")
        .agg(F.sum("k").alias("k"))
        .where(F.col("k") >= n)
        .select(F.col("check_date").alias("day"))
    )


__all__ = [
    "xp_by_task",
    "top_task_per_day",
    "top_xp_peer",
    "block_finishers",
    "block_finishers_as_coded",
    "block_participation",
    "block_participation_as_coded",
    "birthday_outcomes",
    "birthday_outcomes_as_coded",
    "passed_two_not_third",
    "passed_two_not_third_as_coded",
    "lucky_days",
    "lucky_days_as_coded",
    "peer_success_streaks",
    "stage_flags",
]
