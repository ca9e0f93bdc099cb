"""Reports for those who run the school: open tasks, hard tasks, where peers get stuck or leave, lenient reviewers, busy hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlytics.functions.columns import gate_rows
from peerlytics.operators.outcomes import FAILURE, SUCCESS, check_outcomes
from peerlytics.schema import STATE_ENTRY, STATUS_FAILURE, STATUS_SUCCESS
from peerlytics.sources.tables import SchoolTables


def open_tasks(db: SchoolTables) -> DataFrame:
    """Tasks that each peer may do now: peer, task, attempts (their checks of the task so far).

    A task is open if the peer has not passed it and has passed its direct prerequisite, or if it has
    none. A prerequisite that is no task is never passed.
    """
    checks = check_outcomes(db).where("peer is not null and task is not null").groupBy("peer", "task").agg(
        F.count("*").alias("attempts"), F.max(F.col("outcome") == SUCCESS).alias("passed"))
    peers = db.peers.select(F.col("nickname").alias("peer"))
    tasks = db.tasks.select(F.col("name").alias("task"), "entry_condition")
    passed = checks.where("passed").join(peers, "peer", "left_semi").select("peer", F.col("task").alias("entry_condition"))
    parents = tasks.select(F.col("task").alias("entry_condition"))
    followers = tasks.join(parents, "entry_condition", "left_semi")
    # The curriculum has a few root tasks, and every peer gets a row for each.
    candidates = peers.crossJoin(F.broadcast(tasks.where("entry_condition is null").select("task"))).unionByName(
        passed.join(followers, "entry_condition").select("peer", "task"))
    return candidates.join(checks, ["peer", "task"], "left").where("not coalesce(passed, false)").select(
        "peer", "task", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))


def task_difficulty(db: SchoolTables) -> DataFrame:
    """How hard each task is: tries (decided checks), peers who tried and passed it, passes at the
    first try, and the mean number of tries up to a peer's first pass (null if nobody passed)."""
    tries = check_outcomes(db).where(F.col("outcome").isin(SUCCESS, FAILURE) & F.col("peer").isNotNull())
    order = Window.partitionBy("task", "peer").orderBy("day", "check_id")
    by_peer = (
        tries.withColumn("nth", F.row_number().over(order)).groupBy("task", "peer")
        .agg(F.count("*").alias("tries"), F.min(F.when(F.col("outcome") == SUCCESS, F.col("nth"))).alias("passed_at")))
    by_task = by_peer.groupBy("task").agg(
        F.sum("tries").alias("tries"), F.count("*").alias("peers_tried"), F.count("passed_at").alias("peers_passed"),
        F.count_if(F.col("passed_at") == 1).alias("first_try_passes"), F.avg("passed_at").alias("mean_tries_to_pass"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tries", "peers_tried", "peers_passed", "first_try_passes")]
    return db.tasks.select(F.col("name").alias("task")).join(by_task, "task", "left").select("task", *counts, "mean_tries_to_pass")


def overturned_reviews(db: SchoolTables) -> DataFrame:
    """Per reviewer, the checks they passed, those of them that the autotest decided, those that it
    failed, and the share of these (null without a decision)."""
    passed = db.p2p.where(F.col("p2p_check_status") == STATUS_SUCCESS).select(
        F.col("checking_peer_nickname").alias("reviewer"), "check_id").dropna().distinct()
    decided = db.verter.where(F.col("verter_check_status").isin(STATUS_SUCCESS, STATUS_FAILURE)).groupBy("check_id").agg(
        F.max(F.col("verter_check_status") == STATUS_FAILURE).alias("failed"))
    return passed.join(decided, "check_id", "left").groupBy("reviewer").agg(
        F.count("*").alias("passed_checks"), F.count("failed").alias("autotested"), F.count_if("failed").alias("overturned")
    ).withColumn("overturned_share", F.expr("try_divide(overturned, autotested)"))


def campus_peak(db: SchoolTables) -> DataFrame:
    """Per day, the most peers on campus at once and the first second of it (null if nobody was in).

    A peer is in or out by the last gate row up to a second. Only changes count, so a repeated entry
    adds nobody. The changes are summed for each second before a day's seconds are put in order.
    """
    peer_day = Window.partitionBy("date", "peer_nickname").orderBy("time")
    inside = (
        gate_rows(db.time_tracking).groupBy("date", "peer_nickname", "time")
        .agg((F.max_by("state", "id") == STATE_ENTRY).cast("int").alias("inside")))
    changes = inside.withColumn("change", F.col("inside") - F.lag("inside", 1, 0).over(peer_day))
    seconds = changes.groupBy("date", "time").agg(F.sum("change").alias("change"))
    peers = seconds.withColumn("peers", F.sum("change").over(Window.partitionBy("date").orderBy("time")))
    return peers.groupBy(F.col("date").alias("day")).agg(
        F.max("peers").alias("peak_peers"), F.max_by("time", F.struct("peers", -F.col("time"))).alias("peak_time")
    ).withColumn("peak_time", F.when(F.col("peak_peers") > 0, F.col("peak_time")))


def curriculum_funnel(db: SchoolTables) -> DataFrame:
    """Where peers get stuck: per task with a prerequisite, how many peers were ready for it, tried it and
    passed it, and the median number of days from being ready to passing.

    A peer is ready from the day on which they first passed the prerequisite. Earlier checks of the task don't count.
    """
    checks = check_outcomes(db).where("peer is not null and task is not null")
    tasks = db.tasks.where("entry_condition is not null").select(F.col("name").alias("task"), "entry_condition").distinct()
    ready = (
        checks.where(F.col("outcome") == SUCCESS).groupBy("peer", F.col("task").alias("entry_condition")).agg(F.min("day").alias("ready"))
        .join(F.broadcast(tasks), "entry_condition").select("peer", "task", "ready"))  # the curriculum is small
    by_peer = (
        ready.join(checks.select("peer", "task", "day", "outcome"), ["peer", "task"], "left").groupBy("peer", "task", "ready")
        .agg(F.max(F.col("day") >= F.col("ready")).alias("tried"),
             F.min(F.when((F.col("day") >= F.col("ready")) & (F.col("outcome") == SUCCESS), F.col("day"))).alias("passed")))
    by_task = by_peer.groupBy("task").agg(
        F.count("*").alias("ready_peers"), F.count_if("tried").alias("tried_peers"), F.count("passed").alias("passed_peers"),
        F.median(F.datediff("passed", "ready")).alias("median_days"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("ready_peers", "tried_peers", "passed_peers")]
    return tasks.select("task").join(by_task, "task", "left").select("task", *counts, "median_days")


def cohort_progress(db: SchoolTables) -> DataFrame:
    """What becomes of each month's newcomers: for each later month, how many have a check in it, and how
    many tasks they have passed up to its end.

    A peer belongs to the month of their first check. Months without any check have rows too, up to the last check's.
    """
    def month(day: str):
        return F.trunc(day, "month")

    checks = db.checks.where("peer_nickname is not null").select(F.col("peer_nickname").alias("peer"), month("check_date").alias("month")).distinct()
    cohorts = checks.groupBy("peer").agg(F.min("month").alias("cohort_month"))
    active = checks.join(cohorts, "peer").groupBy("cohort_month", "month").agg(F.count("*").alias("active_peers"))
    passed = (
        check_outcomes(db).where((F.col("outcome") == SUCCESS) & F.col("peer").isNotNull() & F.col("task").isNotNull())
        .groupBy("peer", "task").agg(month(F.min("day")).alias("month"))
        .join(cohorts, "peer").groupBy("cohort_month", "month").agg(F.count("*").alias("newly_passed")))
    # One row per month of the school's life from here on.
    last = db.checks.agg(month(F.max("check_date")).alias("last"))
    months = (
        cohorts.groupBy("cohort_month").agg(F.count("*").alias("peers")).join(F.broadcast(last))
        .select("cohort_month", "peers", F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month")))
    so_far = Window.partitionBy("cohort_month").orderBy("month")
    return months.join(active, ["cohort_month", "month"], "left").join(passed, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "peers", F.coalesce("active_peers", F.lit(0)).cast("long").alias("active_peers"),
        F.sum(F.coalesce("newly_passed", F.lit(0))).over(so_far).cast("long").alias("passed_tasks"))
