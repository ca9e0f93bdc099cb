"""Friendship and recommendation graphs: whom do a peer's friends recommend as a reviewer, how can the
reviewers be shared out, and who is the most trusted?

Friendship is undirected and stored once per pair (sometimes reversed or repeated). Instead of a
join on ``first = p OR second = p`` - which Spark can only run as a nested loop - each edge is
mirrored into both directions with ``inline`` and the graph is then joined on an equality.
Duplicate edges are aggregated away (or counted) before the join, so the join input is one row per
distinct edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlytics.session import materialize
from peerlytics.sources.tables import SchoolTables

#: Peers that one reviewer can take.
CAPACITY = 3
#: A peer who recommends more others than this has their list copied only for those friends who need it.
MANY = 100
#: The most recommended peers, whose scores are added up first.
WELL_KNOWN = 10
#: Part of a peer's reputation that comes from recommendations, its largest relative error, and how many
#: steps are computed between two stored states.
FROM_OTHERS, TOLERANCE, STEPS = 0.85, 5e-4, 5


def _mirrored(friends: DataFrame) -> DataFrame:
    """(peer, friend) in both directions; a self-friendship row appears once."""
    a, b = F.col("first_peer_nickname"), F.col("second_peer_nickname")
    rows = friends.where(a.isNotNull() & b.isNotNull())
    both = F.array(F.struct(a.alias("peer"), b.alias("friend")), F.struct(b.alias("peer"), a.alias("friend")))
    one = F.array(F.struct(a.alias("peer"), b.alias("friend")))
    return rows.select(F.inline(F.when(a == b, one).otherwise(both)))


def _scores(friends: DataFrame, recs: DataFrame, many: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every candidate's score for every peer without all pairs of both, from friends (peer, friend, kf) and
    recommendations (friend, recommended_peer, kr), each pair once. A score is the sum of kf * kr over the friends
    who recommend the candidate.

    Returns near (peer, recommended_peer, score), members (peer, group) and shared (group, recommended_peer,
    score). A group are peers with the same friends who recommend more than ``many`` others. A pair's score is the
    one in near, or else that of the peer's group, which is lower. Nobody is their own candidate, but peers can be
    in their group's list.
    """
    busy = materialize(recs.groupBy("friend").agg(F.count("*").alias("n")).where(F.col("n") > many).select("friend"), "busy-friends")
    score, other = F.sum(F.col("kf") * F.col("kr")).alias("score"), F.col("recommended_peer") != F.col("peer")

    liked = friends.join(busy, "friend", "left_semi").groupBy("peer").agg(F.sort_array(F.collect_list(F.struct("friend", "kf"))).alias("liked"))
    groups = liked.groupBy("liked").agg(F.min("peer").alias("group"))
    members = materialize(liked.join(groups, "liked").select("peer", "group"), "members")
    shared = materialize(
        groups.select("group", F.inline("liked")).join(recs.join(busy, "friend", "left_semi"), "friend").groupBy("group", "recommended_peer").agg(score),
        "shared-scores")

    near = friends.join(recs.join(busy, "friend", "left_anti"), "friend").where(other).groupBy("peer", "recommended_peer").agg(score)
    near = near.join(members, "peer", "left").join(
        shared.withColumnRenamed("score", "more"), ["group", "recommended_peer"], "left").withColumn("score", F.col("score") + F.coalesce("more", F.lit(0)))
    return near.select("peer", "recommended_peer", "score"), members, shared


def _best_shared(members: DataFrame, shared: DataFrame) -> DataFrame:
    """Peer, group and the highest score in the group's list of anybody but the peer, with n candidates who have
    it. Who alone leads their group gets the next best of it."""
    levels = shared.groupBy("group", "score").agg(F.count("*").alias("n"), F.min("recommended_peer").alias("leader"))
    levels = levels.withColumn("level", F.row_number().over(Window.partitionBy("group").orderBy(F.col("score").desc()))).where("level <= 2")
    mine = members.join(levels, "group").where("not (n = 1 and leader = peer)")
    return mine.groupBy("peer", "group").agg(F.max(F.struct("score", "n")).alias("best")).select("peer", "group", "best.*")


def _top_candidates(friends: DataFrame, recs: DataFrame, peers: DataFrame, many: int) -> DataFrame:
    """Every candidate with the peer's highest score, from friends (peer, friend, kf) and recommendations (friend,
    recommended_peer, kr), each pair once. A score is the sum of kf * kr over the friends who recommend the candidate.

    Copying the list of a friend who recommends very many to each of their many friends would grow with the
    square of the school. So the scores of the few most recommended peers are added up first: the highest score
    that they reach is one which the best must reach too. A peer's longest lists stay closed as long as they
    could not reach it together, because nobody who stands in these alone can be among the best. Whoever stands in an open list is
    then looked up in the closed ones.
    """
    score, other = F.sum(F.col("kf") * F.col("kr")).alias("score"), F.col("recommended_peer") != F.col("peer")
    friends = materialize(friends.join(peers.select(F.col("nickname").alias("peer")), "peer", "left_semi"), "friends")
    recs = materialize(recs, "recommendations")

    known = recs.groupBy("recommended_peer").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "recommended_peer").limit(WELL_KNOWN)
    reached = (
        friends.join(recs.join(F.broadcast(known.select("recommended_peer")), "recommended_peer"), "friend").where(other)
        .groupBy("peer", "recommended_peer").agg(score).groupBy("peer").agg(F.max("score").alias("reached")))
    reached = materialize(reached, "reached-scores")

    # The entries of a list that count equally often are a list of their own.
    long = materialize(recs.groupBy("friend", "kr").agg(F.count("*").alias("n")).where(F.col("n") > many), "long-lists")
    longest = Window.partitionBy("peer").orderBy(F.desc("n"), "friend", "kr").rowsBetween(Window.unboundedPreceding, 0)
    lists = friends.join(long, "friend").join(reached, "peer", "left").withColumn(
        "closed", F.sum(F.col("kf") * F.col("kr")).over(longest) < F.coalesce("reached", F.lit(1)))
    lists = materialize(lists.select("peer", "friend", "kf", "kr", "closed"), "lists-of-peers")
    closed = lists.where("closed").drop("closed")

    short = friends.join(recs.join(long, ["friend", "kr"], "left_anti"), "friend").select("peer", "recommended_peer", "kf", "kr")
    opened = lists.where("not closed").join(recs, ["friend", "kr"]).select("peer", "recommended_peer", "kf", "kr")
    found = short.unionByName(opened).where(other).groupBy("peer", "recommended_peer").agg(score)
    hopeful = materialize(
        found.join(reached, "peer", "left").join(closed.groupBy("peer").agg(F.sum(F.col("kf") * F.col("kr")).alias("more")), "peer", "left")
        .where("score + coalesce(more, 0) >= coalesce(reached, 0)").select("peer", "recommended_peer", "score", "more"), "hopeful")
    looked_up = (
        hopeful.where("more is not null").select("peer", "recommended_peer").join(closed, "peer")
        .join(recs, ["friend", "kr", "recommended_peer"]).groupBy("peer", "recommended_peer").agg(score))
    best = Window.partitionBy("peer").orderBy(F.col("score").desc())
    return (
        hopeful.select("peer", "recommended_peer", "score").unionByName(looked_up).groupBy("peer", "recommended_peer").agg(F.sum("score").alias("score"))
        .withColumn("r", F.rank().over(best)).where("r = 1").select("peer", "recommended_peer"))


def _distinct_edges(db: SchoolTables) -> tuple[DataFrame, DataFrame]:
    """Friendships (peer, friend) in both directions and recommendations (friend, recommended_peer), each once."""
    friends = _mirrored(db.friends).where(F.col("peer") != F.col("friend")).distinct()
    recs = (
        db.recommendations.where(F.col("peer_nickname").isNotNull() & F.col("recommended_peer_nickname").isNotNull())
        .select(F.col("peer_nickname").alias("friend"), F.col("recommended_peer_nickname").alias("recommended_peer"))
        .distinct()
    )
    return friends, recs


def recommended_reviewer(db: SchoolTables, many: int = MANY) -> DataFrame:
    """For each peer, the reviewer recommended by the most distinct friends (all ties kept)."""
    friends, recs = _distinct_edges(db)
    return _top_candidates(friends.withColumn("kf", F.lit(1)), recs.withColumn("kr", F.lit(1)), db.peers, many)


def assign_reviewers(db: SchoolTables, capacity: int = CAPACITY, many: int = MANY) -> DataFrame:
    """One reviewer for each peer whose friends recommend any: peer, reviewer, score.

    No reviewer gets more than ``capacity`` peers, and no peer and reviewer would both rather have each
    other than what they got, where a higher score is better for both. Peers whose candidates are all
    full get null.

    In every round, each peer asks one of the best candidates left, drawn by a hash. A reviewer accepts those who
    ask, but keeps a place for every better peer who could still come, so no later choice could undo it. The
    long lists of friends who recommend very many are not copied for each peer: a group of peers with the same
    friends of that kind counts as so many peers, and its members draw from its one list.
    """
    peers = materialize(db.peers.select(F.col("nickname").alias("peer")).distinct(), "peers")
    friends, recs = _distinct_edges(db)
    recs = recs.join(peers.withColumnRenamed("peer", "recommended_peer"), "recommended_peer", "left_semi")
    near, members, shared = _scores(friends.join(peers, "peer", "left_semi").withColumn("kf", F.lit(1)), recs.withColumn("kr", F.lit(1)), many)
    free = F.lit(capacity).alias("free")
    pairs = materialize(near.select("peer", F.col("recommended_peer").alias("reviewer"), "score", free), "pairs")
    lists = materialize(shared.select("group", F.col("recommended_peer").alias("reviewer"), "score", free), "lists")
    everybody = pairs.select("peer").unionByName(_best_shared(members, shared).select("peer")).distinct()

    settled, turn = pairs.select("peer", "reviewer", "score").limit(0), 0
    while True:
        turn += 1
        listed = _best_shared(members, lists.withColumnRenamed("reviewer", "recommended_peer"))
        draw = F.xxhash64("peer", "reviewer", F.lit(turn))
        asked = pairs.groupBy("peer").agg(F.max(F.struct("score", draw.alias("draw"), "reviewer")).alias("near")).join(listed, "peer", "full")
        asked = materialize(asked.select(
            "peer", "group", "n", F.greatest("near.score", "score").alias("score"),
            F.when(F.col("score").isNull() | (F.col("near.score") >= F.col("score")), F.col("near.reviewer")).alias("reviewer")), "asked")
        if asked.isEmpty():
            break
        nth = F.row_number().over(Window.partitionBy("group", "score").orderBy("reviewer")) - 1
        drawn = asked.where("reviewer is null").drop("reviewer").withColumn("nth", F.pmod(F.xxhash64("peer", F.lit(turn)), F.col("n")))
        drawn = drawn.join(lists.select("group", "score", "reviewer", nth.cast("long").alias("nth")), ["group", "score", "nth"]).where("reviewer <> peer")
        asking = asked.where("reviewer is not null").select("peer", "reviewer", "score").unionByName(drawn.select("peer", "reviewer", "score"))

        # How many places a reviewer has at each score, after one for every possible peer with a higher score.
        own = members.select(F.col("peer").alias("reviewer"), "group", F.lit(1).alias("own"))
        sizes = members.groupBy("group").agg(F.count("*").alias("size"))
        possible = pairs.select("reviewer", "score", "free", F.lit(1).cast("long").alias("size")).unionByName(
            lists.join(sizes, "group").join(own, ["reviewer", "group"], "left").select(
                "reviewer", "score", "free", (F.col("size") - F.coalesce("own", F.lit(0))).cast("long").alias("size")))
        higher = Window.partitionBy("reviewer").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
        places = possible.groupBy("reviewer", "score").agg(F.sum("size").alias("size"), F.min("free").alias("free")).select(
            "reviewer", "score", (F.col("free") - F.coalesce(F.sum("size").over(higher), F.lit(0))).alias("places")).where("places > 0")
        first = F.row_number().over(Window.partitionBy("reviewer", "score").orderBy(draw, "peer"))
        new = materialize(asking.withColumn("nth", first).where(F.col("nth") <= capacity).join(places, ["reviewer", "score"]).where(
            "nth <= places").select("peer", "reviewer", "score"), "settled")
        settled = settled.unionByName(new)

        taken = new.groupBy("reviewer").agg(F.count("*").alias("taken"))
        left = (F.col("free") - F.coalesce("taken", F.lit(0))).cast("int")
        pairs = materialize(pairs.join(new.select("peer"), "peer", "left_anti").join(taken, "reviewer", "left").withColumn("free", left).where(
            "free > 0").select(pairs.columns), "pairs")
        lists = materialize(lists.join(taken, "reviewer", "left").withColumn("free", left).where("free > 0").select(lists.columns), "lists")
        members = materialize(members.join(new.select("peer"), "peer", "left_anti"), "members")
    return everybody.join(settled, "peer", "left")


def reviewer_reputation(db: SchoolTables) -> DataFrame:
    """Peer, recommended_by (how many others recommend them) and reputation, which is 1 on average.

    A peer passes 85% of their own reputation on, in equal parts, to those whom they recommend; what
    peers without recommendations would pass on, and the other 15%, is shared by all. So everybody gets
    the same base and a part of their recommenders' reputation. Only different peers in ``peers`` count, and each pair
    once.

    The base is set to 1 while reputations are passed on until they settle, and all are divided by their
    mean at the end. Between two stored states they are scaled so that their sum is right already, which leaves
    only its distribution to settle.

    What is still to come after a step is its change, passed on again and again. The base and the parts of it that a
    peer gets (``least``), passed on like this, add up to twice the reputation at most. So once no change exceeds
    a quarter of the tolerance times ``least``, every reputation and the mean are within half the tolerance, however
    many peers there are.
    """
    peers = materialize(db.peers.select(F.col("nickname").alias("peer")).distinct(), "peers")
    pairs = (
        db.recommendations.select(F.col("peer_nickname").alias("giver"), F.col("recommended_peer_nickname").alias("peer"))
        .where("giver <> peer").distinct().join(peers, "peer", "left_semi").join(peers.withColumnRenamed("peer", "giver"), "giver", "left_semi"))
    pairs = materialize(pairs, "recommendations")
    given = pairs.groupBy("giver").agg((FROM_OTHERS / F.count("*")).alias("part"))
    parts = materialize(pairs.join(given, "giver"), "recommendations")
    received = parts.groupBy("peer").agg(F.count("*").alias("recommended_by"), F.sum("part").alias("parts"))
    state = materialize(
        peers.join(received, "peer", "left").join(given.select(F.col("giver").alias("peer"), F.lit(FROM_OTHERS).alias("passes")), "peer", "left")
        .select("peer", F.coalesce("recommended_by", F.lit(0)).cast("long").alias("recommended_by"), F.coalesce("passes", F.lit(0.0)).alias("passes"),
                (1 + F.coalesce("parts", F.lit(0.0))).alias("least")).withColumns({"before": F.lit(None).cast("double"), "reputation": F.col("least")}), "reputation")
    kept = ["peer", "recommended_by", "passes", "least"]
    while True:
        change, mean, base = state.agg(
            F.max(F.abs(F.col("reputation") - F.col("before")) / F.col("least")), F.avg("reputation"), F.avg((1 - F.col("passes")) * F.col("reputation"))).first()
        if mean is None or (change is not None and change <= TOLERANCE / 4):
            break
        # What peers do not pass on adds up to the base of all, which is 1 on average.
        state = state.withColumn("reputation", F.col("reputation") / F.lit(base))
        for _ in range(STEPS):
            passed = (parts.join(state.select(F.col("peer").alias("giver"), "reputation"), "giver")
                      .groupBy("peer").agg(F.sum(F.col("part") * F.col("reputation")).alias("passed")))
            state = state.select(*kept, F.col("reputation").alias("before")).join(passed, "peer", "left").select(
                *kept, "before", (1 + F.coalesce("passed", F.lit(0.0))).alias("reputation"))
        state = materialize(state, "reputation")
    return state.select("peer", "recommended_by", (F.col("reputation") / F.lit(mean)).alias("reputation"))


def recommended_reviewer_as_coded(db: SchoolTables, many: int = MANY) -> DataFrame:
    """As coded: the score counts (friends row, recommendation row) combinations, so repeated
    edges vote again. Both sides are first counted per distinct edge, and the score is the sum of
    the products, which equals the number of combinations without forming them."""
    friends = _mirrored(db.friends).groupBy("peer", "friend").agg(F.count(F.lit(1)).alias("kf"))
    recs = (
        db.recommendations.where(F.col("peer_nickname").isNotNull() & F.col("recommended_peer_nickname").isNotNull())
        .groupBy(F.col("peer_nickname").alias("friend"), F.col("recommended_peer_nickname").alias("recommended_peer"))
        .agg(F.count(F.lit(1)).alias("kr"))
    )
    return _top_candidates(friends, recs, db.peers, many)
