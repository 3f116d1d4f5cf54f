"""Approximate nearest neighbours by inner product: one navigable small-world graph per shard.

Vectors are spread over shards by id.  A shard's graph has layers, each with about a
sixteenth of the nodes below it; a layer is one flat array with the neighbours of every
node.  Searches enter at the top, walk to the best node of each layer and search the
lowest layer with a beam.  Every query visits every shard, and the best results of all
shards are merged.

Nodes are distinct vectors with the ids that have them, so repeated vectors cannot fill
a neighbourhood.  For the graph alone, vectors get one more component that makes them
equally long; the order by inner product is then that by distance.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.llm.tables import corpus_table, run_folder, stored

SHARD_ROWS = 16_384
QUERY_BLOCK = 1024         # vectors searched at once
QUERIES_A_COPY = 16_384    # queries that share one copy of a shard: about as much data as the shard itself
LINKS = 16       # links a new node makes; as many more come back from later nodes
BUILD_BEAM = 48
SEARCH_BEAM = 72
STEP = 4         # nodes of the beam that are followed at once
LAYER_RATIO = 16


def _best(sims: np.ndarray, nodes: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` best distinct nodes of each row, best first, and where they stood; node -1 is no node."""
    order = np.argsort(nodes, axis=1, kind="stable")
    ids = np.take_along_axis(nodes, order, 1)
    again = np.zeros_like(ids, dtype=bool)
    again[:, 1:] = ids[:, 1:] == ids[:, :-1]
    value = np.where(again | (ids < 0), -np.inf, np.take_along_axis(sims, order, 1))
    top = np.argsort(-value, axis=1, kind="stable")[:, :keep]
    value = np.take_along_axis(value, top, 1)
    return value, np.where(value == -np.inf, -1, np.take_along_axis(ids, top, 1)), np.take_along_axis(order, top, 1)


class Graph:
    """Layered graph over unit vectors; ``layers[0]`` holds all nodes, ``layers[-1]`` the fewest."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors
        self.layers = layers or []

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LAYER_RATIO:
            sizes.append(sizes[-1] // LAYER_RATIO)
        graph = cls(vectors, [np.full((n, 2 * LINKS), -1, dtype=np.int32) for n in sizes])
        for depth in reversed(range(len(sizes))):
            for start in range(0, sizes[depth], QUERY_BLOCK):
                graph._insert(depth, start, min(sizes[depth], start + QUERY_BLOCK))
        return graph

    def _insert(self, depth: int, start: int, stop: int) -> None:
        new, links = self.vectors[start:stop], self.layers[depth]
        sims = new @ new.T
        np.fill_diagonal(sims, -np.inf)
        near = np.argsort(-sims, axis=1)[:, :BUILD_BEAM]
        value, near = np.take_along_axis(sims, near, 1), near + start
        near = np.where(value == -np.inf, -1, near)
        if start:
            old_value, old = self.search(new, BUILD_BEAM, depth)
            value, near, _ = _best(np.hstack([old_value, value]), np.hstack([old, near]), BUILD_BEAM)
        chosen = self._diverse(value, near)
        links[start:stop, :LINKS] = chosen
        # Links back: each node keeps the nearest of those that chose it.
        source, target = np.repeat(np.arange(start, stop), LINKS), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        hit, place = np.unique(target, return_inverse=True)
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[source], self.vectors[target]), place))
        place, source = place[order], source[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        back = np.full((len(hit), LINKS), -1, dtype=np.int64)
        back[place[rank < LINKS], rank[rank < LINKS]] = source[rank < LINKS]
        both = np.hstack([links[hit, LINKS:], back])
        sims = np.einsum("ij,ikj->ik", self.vectors[hit], self.vectors[both])
        links[hit, LINKS:] = _best(sims, both, LINKS)[1]

    def _diverse(self, value: np.ndarray, near: np.ndarray) -> np.ndarray:
        """``LINKS`` candidates of each row: first those nearer to the node than to any chosen one, then the nearest."""
        points = self.vectors[near]
        between = points @ points.transpose(0, 2, 1)
        kept = np.zeros(near.shape, dtype=bool)
        for i in range(near.shape[1]):
            crowded = (kept & (between[:, i] > value[:, i, None])).any(axis=1)
            kept[:, i] = ~crowded & (near[:, i] >= 0) & (kept.sum(axis=1) < LINKS)
        order = np.argsort(~kept, axis=1, kind="stable")[:, :LINKS]
        out = np.full((len(near), LINKS), -1, dtype=np.int64)
        out[:, :order.shape[1]] = np.take_along_axis(near, order, 1)
        return out

    def search(self, queries: np.ndarray, beam: int, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Similarity and number of the best nodes of layer ``depth`` for each query, best first."""
        nodes = np.zeros((len(queries), 1), dtype=np.int64)
        for level in reversed(range(depth, len(self.layers))):
            width = beam if level == depth else 2 * STEP
            value, nodes = self._walk(queries, nodes, self.layers[level], width)
        return value, nodes

    def _walk(self, queries: np.ndarray, nodes: np.ndarray, links: np.ndarray, beam: int):
        value = np.einsum("ij,ikj->ik", queries, self.vectors[nodes])
        value = np.where(nodes < 0, -np.inf, value)
        seen = np.zeros(nodes.shape, dtype=bool)
        active = np.arange(len(queries))
        out_value = np.full((len(queries), beam), -np.inf)
        out_nodes = np.full((len(queries), beam), -1, dtype=np.int64)
        while len(active):
            todo = np.argsort(seen | (nodes < 0), axis=1, kind="stable")[:, :STEP]  # nodes are in order, best first
            ahead = np.where(np.take_along_axis(seen, todo, 1), -1, np.take_along_axis(nodes, todo, 1))
            np.put_along_axis(seen, todo, True, 1)
            more = np.where(ahead[:, :, None] < 0, -1, links[ahead]).reshape(len(active), -1)
            sims = np.einsum("ij,ikj->ik", queries[active], self.vectors[more])
            value, nodes, place = _best(np.hstack([value, sims]), np.hstack([nodes, more]), beam)
            seen = np.take_along_axis(np.hstack([seen, np.zeros(more.shape, dtype=bool)]), place, 1)
            done = (seen | (nodes < 0)).all(axis=1)
            out_value[active[done], :value.shape[1]] = value[done]
            out_nodes[active[done], :value.shape[1]] = nodes[done]
            active, value, nodes, seen = active[~done], value[~done], nodes[~done], seen[~done]
        return out_value, out_nodes


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 whose distances order as the inner products of ``vectors`` with any query."""
    norms = np.einsum("ij,ij->i", vectors, vectors)
    rest = np.sqrt(np.maximum(0, norms.max() - norms))
    return (np.hstack([vectors, rest[:, None]]) / np.sqrt(norms.max())).astype(np.float32)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector) that can be compared: no null, zero or non-finite vector, and the most common length."""
    vector = F.col(vector_col).cast("array<double>")
    rows = (table.select(F.col(id_col).alias("id"), vector.alias("vector"))
            .where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                   & F.exists("vector", lambda x: x != 0)))
    length = rows.agg(F.mode(F.size("vector")).alias("n")).first()["n"]
    return rows.where(F.size("vector") == (length or 0))


def build_index(rows: DataFrame, path: str, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """Graph of every shard as flat arrays, one row each, and the number of shards."""
    shards = max(1, -(-rows.count() // shard_rows))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        vectors, node = np.unique(np.stack(part["vector"]), axis=0, return_inverse=True)
        shuffled = np.random.default_rng(0).permutation(len(vectors))  # any order will do but a sorted one
        vectors, node = vectors[shuffled], np.argsort(shuffled)[node.ravel()]
        by_node = np.argsort(node, kind="stable")
        layers = Graph.build(_lifted(vectors)).layers
        return pd.DataFrame({"shard": [part["shard"].iloc[0]], "ids": [part["id"].to_numpy()[by_node]],
                             "counts": [np.bincount(node, minlength=len(vectors))], "vectors": [vectors.ravel()],
                             "sizes": [np.array([len(x) for x in layers])],
                             "links": [np.concatenate([x.ravel() for x in layers])]})

    sharded = rows.withColumn("shard", F.expr(f"pmod(xxhash64(id), {shards}L)"))
    index = sharded.groupBy("shard").applyInPandas(
        build, "shard long, ids array<long>, counts array<long>, vectors array<double>, sizes array<long>, "
               "links array<int>")
    return stored(index, path), shards


def nearest(table: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each query but its own row.

    Returns query_id, rank, id, score; ties go to the smaller id.  Vectors that are null, zero,
    of another length, or hold null or non-finite components take no part.
    """
    folder = run_folder(table.sparkSession, "neighbours")
    rows = usable_vectors(table, id_col, vector_col)
    index, shards = build_index(rows, os.path.join(folder, "index"), shard_rows)
    asked = usable_vectors(queries, id_col, vector_col)
    blocks = max(1, -(-asked.count() // QUERIES_A_COPY))

    def search(part: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if part.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        s = shard.iloc[0]
        vectors = s["vectors"].reshape(len(s["counts"]), -1)
        ends = np.cumsum(s["sizes"] * 2 * LINKS)
        layers = [x.reshape(-1, 2 * LINKS) for x in np.split(s["links"], ends[:-1])]
        starts = np.cumsum(s["counts"]) - s["counts"]
        q = np.stack(part["vector"])
        scaled = np.hstack([q / np.linalg.norm(q, axis=1, keepdims=True), np.zeros((len(q), 1))]).astype(np.float32)
        graph = Graph(_lifted(vectors), layers)
        nodes = np.concatenate([graph.search(scaled[i:i + QUERY_BLOCK], max(SEARCH_BEAM, 2 * k))[1]
                                for i in range(0, len(scaled), QUERY_BLOCK)])
        out = []
        for query_id, vector, found in zip(part["id"], q, nodes, strict=True):
            found = found[found >= 0]
            ids = [s["ids"][starts[i]:starts[i] + min(s["counts"][i], k + 1)] for i in found]
            scores = np.repeat((vectors[found] * vector).sum(axis=1), [len(x) for x in ids])
            ids = np.concatenate(ids)
            scores, ids = scores[ids != query_id], ids[ids != query_id]
            top = np.lexsort((ids, -scores))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "id": ids[top], "score": scores[top]}))
        return pd.concat(out)

    asked = (asked.withColumn("block", F.expr(f"pmod(xxhash64(id), {blocks}L)"))
             .withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)"))))
    index = index.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    found = (asked.groupBy("shard", "block").cogroup(index.groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = corpus_table(spark, data_dir, "embeddings")
    return nearest(table, table.where("vec_id % 20 = 0")).withColumnRenamed("id", "vec_id")
