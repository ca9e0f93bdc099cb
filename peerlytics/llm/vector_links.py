"""Near-equal embeddings, found with small-world graphs and verified by cosine.

The vectors of each label are dealt into shards, and each shard gets a hierarchical navigable
small-world graph (HNSW). Every vector then queries every shard of its label. Graphs and queries
travel as blocks of bounded size, so no task holds a whole label.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlytics.llm.common import bounded, connected_components, read_table
from peerlytics.session import materialize

COSINE = 0.93
#: Vectors in a shard, and so in a block of queries.
SHARD = 4096
#: Links of a vector in the graph, and the beam while the graph is built and first searched.
NEIGHBOURS, BEAM = 12, 32
#: Each graph must find its own vectors again from so many places just within the cosine; else its beam is
#: doubled. So many queries of each block are also answered by comparing with the whole shard, and the graph
#: must find this share of their links; else the beam is doubled and the block asked again.
AUDITED, RECALL = 32, 0.99


class SmallWorldGraph:
    """An HNSW graph over the rows of a matrix of unit vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.layers: list[dict[int, list[int]]] = []
        self.entry = 0
        levels = np.random.default_rng(len(vectors)).exponential(1 / math.log(NEIGHBOURS), len(vectors)).astype(int)
        for node, level in enumerate(levels.tolist()):
            self._insert(node, level)

    def search(self, query: np.ndarray, start: int, beam: int, layer: int) -> list[tuple[float, int]]:
        """The ``beam`` nearest nodes that a best-first walk finds, as (cosine, node), nearest first."""
        links, vectors = self.layers[layer], self.vectors
        near = float(vectors[start] @ query)
        seen, todo, best = {start}, [(-near, start)], [(near, start)]
        while todo:
            far, node = heapq.heappop(todo)
            if -far < best[0][0] and len(best) >= beam:
                break
            fresh = [x for x in links[node] if x not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for value, x in zip((vectors[fresh] @ query).tolist(), fresh):
                if len(best) < beam:
                    heapq.heappush(best, (value, x))
                elif value > best[0][0]:
                    heapq.heapreplace(best, (value, x))
                else:
                    continue
                heapq.heappush(todo, (-value, x))
        return sorted(best, reverse=True)

    def descend(self, query: np.ndarray, layer: int) -> int:
        """The node nearest to ``query`` on the layers above ``layer``: where to start on it."""
        start = self.entry
        for above in range(len(self.layers) - 1, layer, -1):
            start = self.search(query, start, 1, above)[0][1]
        return start

    def _spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Neighbours in different directions first (each nearer to the node than to those before
        it), then the nearest of the others."""
        nodes = [x for _, x in found]
        among = self.vectors[nodes] @ self.vectors[nodes].T
        taken: list[int] = []
        for i, (value, _) in enumerate(found):
            if len(taken) < most and (not taken or among[i, taken].max() < value):
                taken.append(i)
        chosen = set(taken)
        return [nodes[i] for i in (taken + [i for i in range(len(nodes)) if i not in chosen])[:most]]

    def _insert(self, node: int, level: int) -> None:
        query, top = self.vectors[node], len(self.layers) - 1
        if top >= 0:
            start = self.descend(query, min(level, top))
            for layer in range(min(level, top), -1, -1):
                links, most = self.layers[layer], NEIGHBOURS * (2 if layer == 0 else 1)
                found = self.search(query, start, BEAM, layer)
                start = found[0][1]
                links[node] = self._spread(found, NEIGHBOURS)
                for other in links[node]:
                    links[other].append(node)
                    if len(links[other]) > most:
                        near = self.vectors[links[other]] @ self.vectors[other]
                        links[other] = self._spread(sorted(zip(near.tolist(), links[other]), reverse=True), most)
        for _ in range(top + 1, level + 1):
            self.layers.append({node: []})
            self.entry = node

    def within(self, query: np.ndarray, least: float, beam: int) -> np.ndarray:
        """Nodes of cosine ``least`` or more. A beam full of them is widened, at last to the whole shard."""
        found = self.search(query, self.descend(query, 0), beam, 0)
        if len(found) == beam and found[-1][0] >= least:
            return np.flatnonzero(self.vectors @ query >= least)
        return np.array([x for value, x in found if value >= least], np.int64)


    def tried_beam(self) -> int:
        """A beam that finds the shard's vectors from places at a cosine of little more than the least."""
        nodes = np.arange(0, len(self.vectors), max(1, len(self.vectors) // AUDITED))
        known, near = self.vectors[nodes], COSINE + 0.01
        aside = np.random.default_rng(7).normal(size=known.shape)
        aside -= (aside * known).sum(axis=1)[:, None] * known
        queries = near * known + math.sqrt(1 - near**2) * aside / np.maximum(np.linalg.norm(aside, axis=1), 1e-300)[:, None]
        beam, reachable = BEAM, (queries * known).sum(axis=1) >= COSINE
        while beam < len(self.vectors):
            found = sum(node in self.within(q, COSINE, beam) for node, q in zip(nodes[reachable].tolist(), queries[reachable]))
            if found >= RECALL * reachable.sum():
                break
            beam *= 2
        return beam


_BLOCKS = "kind string, shard long, ids binary, copies binary, vectors binary, graph binary"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Builds the graph of each shard. A row holds one shard's members."""
    for batch in batches:
        for row in batch.to_pylist():
            vectors = np.array([m["embedding"] for m in row["members"]], np.float64)
            vectors /= np.linalg.norm(vectors, axis=1)[:, None]
            graph = SmallWorldGraph(vectors)
            ids, copies = (np.array([m[k] for m in row["members"]], np.int64).tobytes() for k in ("vec_id", "copies"))
            yield pa.RecordBatch.from_pylist([{
                "kind": row["kind"], "shard": row["shard"], "ids": ids, "copies": copies,
                "vectors": vectors.tobytes(), "graph": pickle.dumps((graph.layers, graph.entry, graph.tried_beam()))}])


def _answers(graph: SmallWorldGraph, queries: np.ndarray, beam: int) -> list[np.ndarray]:
    """What each query finds, with ``beam`` widened until the audited queries reach the recall."""
    audited = np.arange(0, len(queries), max(1, len(queries) // AUDITED))
    truth = (queries[audited] @ graph.vectors.T >= COSINE).sum()
    while beam < len(graph.vectors):
        if sum(len(graph.within(queries[i], COSINE, beam)) for i in audited) >= RECALL * truth:
            return [graph.within(q, COSINE, beam) for q in queries]
        beam *= 2
    return [np.flatnonzero(graph.vectors @ q >= COSINE) for q in queries]


def _joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same ids: each id with the smallest one that it reaches."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    low = np.arange(len(ids))
    while True:
        least = np.minimum(low[a], low[b])
        if (low[a] == least).all() and (low[b] == least).all():
            far = low != np.arange(len(ids))
            return ids[far], ids[low[far]]
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)


def _query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Asks one shard's graph for each vector of one block.

    Returns ``(vec_id, n)`` for each vector, with the number of links found, and ``(vec_id, link)``
    for links enough to connect what all links connect.
    """
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            ids, copies, asked = (np.frombuffer(row[k], np.int64) for k in ("ids", "copies", "q_ids"))
            graph = SmallWorldGraph.__new__(SmallWorldGraph)
            graph.vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            graph.layers, graph.entry, beam = pickle.loads(row["graph"])
            found = _answers(graph, np.frombuffer(row["q_vectors"]).reshape(len(asked), -1), beam)
            if np.array_equal(asked, ids):  # every vector is found at least by itself
                found = [np.union1d(x, [i]).astype(np.int64) for i, x in enumerate(found)]
            a, b = np.repeat(asked, [len(x) for x in found]), ids[np.concatenate(found).astype(np.int64)]
            n = [int(copies[x].sum()) for x in found]
            yield pa.RecordBatch.from_pydict({"vec_id": asked, "n": n, "link": pa.nulls(len(asked), pa.int64())})
            if len(a):
                node, link = _joined(a, b)
                yield pa.RecordBatch.from_pydict({"vec_id": node, "n": np.zeros(len(node), np.int64), "link": link})


def vector_links(vectors: DataFrame) -> DataFrame:
    """Links between embeddings of one label whose cosine, in double precision, is 0.93 or more.

    Takes ``vec_id``, ``embedding`` and ``label``; returns one row for each vec_id with ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest vec_id that links lead to, its
    own included) and ``kept`` (true for that vector). Null labels, and vectors that are null,
    empty or zero or hold a null or non-finite component, link with nothing; nor do vectors of
    different lengths. Of rows with the same vec_id the smallest counts. Rows without one are left out.

    Equal vectors of a label are indexed once and counted as often as they occur.
    """
    rows = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = materialize(rows.select("vec_id", "row.*").withColumn("kind", F.expr("""
        CASE WHEN label IS NOT NULL AND size(embedding) > 0
              AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity') AND NOT isnan(x))
              AND exists(embedding, x -> x <> 0) THEN concat_ws(':', size(embedding), label) END""")), "vectors")
    usable = rows.where("kind is not null")
    distinct = materialize(
        usable.groupBy("kind", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct")
    parts = materialize(distinct.groupBy("kind").agg(F.ceil(F.count("*") / SHARD).alias("parts")), "shards")
    n_shards = parts.agg(F.sum("parts")).first()[0] or 1
    blocks = materialize(
        distinct.join(bounded(parts), "kind").groupBy("kind", F.expr("pmod(xxhash64(vec_id), parts)").alias("shard"))
        .agg(F.collect_list(F.struct("vec_id", "copies", "embedding")).alias("members"))
        .repartition(n_shards).mapInArrow(_index, _BLOCKS), "graphs")
    queries = blocks.select("kind", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    found = materialize(
        blocks.join(queries, "kind").drop("kind", "shard").repartition(2 * n_shards)
        .mapInArrow(_query, "vec_id long, n long, link long"), "links")
    components = connected_components(found.where("link is not null").select("vec_id", "link"))
    answers = (
        found.groupBy("vec_id").agg(F.sum("n").alias("n"))
        .join(components.select(F.col("node").alias("vec_id"), "component"), "vec_id", "left")
        .select(F.col("vec_id").alias("first"), "n", F.coalesce("component", "vec_id").alias("component")))
    firsts = usable.join(distinct.select("kind", "embedding", F.col("vec_id").alias("first")), ["kind", "embedding"])
    linked = firsts.select("vec_id", "first").join(answers, "first")
    return (
        rows.select("vec_id").join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce(F.col("n") - 1, F.lit(0)).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def run_vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the table ``embeddings``."""
    return vector_links(read_table(spark, folder, "embeddings"))
