"""Approximate nearest neighbours by inner product over learned partitions.

A neighbour graph of a bounded sample is cut into parts of equal size with few edges between them.
A small softmax classifier learns the parts and assigns every vector to one. A query visits the
parts that the classifier finds most probable; how many, the sample decides: as many as it takes to
find the wanted share of true neighbours there. Visited parts are searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.vectors import sample_rows, usable

NEIGHBOURS = 20
PARTS = 16
PART_ROWS = 1 << 16
SAMPLE_ROWS = 4096
SAMPLE_PER_PART = 32
RECALL = 0.97
BLOCK_ROWS = 4096
GRAPH_DEGREE = 10
SLACK = 1e-9


def balanced_parts(graph: np.ndarray, start: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """Parts of nearly equal size for the nodes of a neighbour graph (one row of neighbours each).

    Nodes move to the part of most of their neighbours as long as it has room, strongest gain first.
    """
    part, most = start.copy(), -(-len(start) * 105 // (100 * parts))
    for _ in range(rounds):
        votes = np.zeros((len(part), parts))
        np.add.at(votes, (np.repeat(np.arange(len(part)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        wish, size = votes.argmax(axis=1), np.bincount(part, minlength=parts)
        gain = votes.max(axis=1) - votes[np.arange(len(part)), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if size[wish[i]] < most:
                size[part[i]] -= 1
                size[wish[i]] += 1
                part[i], moved = wish[i], moved + 1
        if not moved:
            break
    return part


def _first_parts(v: np.ndarray, parts: int) -> np.ndarray:
    """Equal parts to begin with: halves along the widest direction, again and again."""
    part = np.zeros(len(v), int)
    width = 1
    while width < parts:
        for p in range(width):
            own = np.flatnonzero(part == p)
            if len(own) > 1:
                centred = v[own] - v[own].mean(axis=0)
                along = centred @ np.linalg.svd(centred, full_matrices=False)[2][0]
                part[own[np.argsort(along, kind="stable")[len(own) // 2:]]] += width
        width *= 2
    return part


def parts_for(rows: int, sample: int = SAMPLE_ROWS) -> int:
    """How many parts a table is cut into: twice as many whenever they would hold over ``PART_ROWS`` rows.

    No more than the sample can teach, with ``SAMPLE_PER_PART`` vectors for each; a larger table needs a larger sample.
    """
    parts = PARTS
    while parts * PART_ROWS < rows and 2 * parts * SAMPLE_PER_PART <= sample:
        parts *= 2
    return parts


class Router:
    """Softmax classifier of vectors into parts, and how many parts a query has to visit."""

    def __init__(self, sample: np.ndarray, parts: int = PARTS, k: int = NEIGHBOURS, recall: float = RECALL) -> None:
        self.scale = np.sqrt((sample ** 2).sum(axis=1).mean()) if len(sample) else 1.0
        self.weights, self.probes = np.zeros((sample.shape[1] + 1, parts)), parts
        if len(sample) < 4 * parts:
            return
        near = sample @ sample.T
        np.fill_diagonal(near, -np.inf)
        order = np.argpartition(-near, min(k, len(sample) - 2), axis=1)[:, :k]
        part = balanced_parts(order[:, :GRAPH_DEGREE], _first_parts(sample, parts), parts)
        x, wanted = self._input(sample), np.eye(parts)[part]
        train = np.arange(len(x)) % 4 != 0
        for step in range(300):
            error = self._softmax(x[train] @ self.weights) - wanted[train]
            self.weights -= 4.0 * (x[train].T @ error / train.sum() + 1e-5 * self.weights)
        own = self.route(sample, 1)[:, 0]
        held, routes = np.flatnonzero(~train), self.route(sample[~train], parts)
        place = np.argsort(routes, axis=1)  # the turn at which a query visits each part
        turns = np.take_along_axis(place, own[order[held]], axis=1)
        self.probes = int(np.quantile(turns, recall, method="higher")) + 1

    def _input(self, v: np.ndarray) -> np.ndarray:
        return np.hstack([v / self.scale, np.ones((len(v), 1))])

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def route(self, v: np.ndarray, probes: int | None = None) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        return np.argsort(-(self._input(v) @ self.weights), axis=1, kind="stable")[:, : probes or self.probes]


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """For each query its k rows of largest inner product, ties to smaller ids, without the query's own row."""
    found = []
    for at in range(0, len(queries), 256):
        scores = queries[at:at + 256] @ vectors.T
        scores[query_ids[at:at + 256, None] == ids[None, :]] = -np.inf
        bound = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        for i, (row, least) in enumerate(zip(scores, bound), at):
            near = np.flatnonzero((row >= least - SLACK * (1 + abs(least))) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
            # Summed alike for all rows, so equal vectors tie exactly.
            exact = (vectors[near] * queries[i]).sum(axis=1)
            top = np.lexsort((ids[near], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[near][top], "score": exact[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def search(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
           k: int = NEIGHBOURS, parts: int | None = None, sample: int = SAMPLE_ROWS, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest rows found, by largest inner product.

    Queries are the rows where ``is_query`` holds; candidates are all rows but the query's own.
    Vectors that are NULL, zero or hold NULL or non-finite components take no part, nor do rows
    without an id. All vectors must have one length. The classifier learns from at most ``sample``
    vectors; every vector is indexed. ``parts`` grows with the table unless given. Parts and their queries are met in blocks of bounded size,
    so a part that holds a third of all rows is searched by many tasks.
    """
    all_rows = usable(vectors, id_col, vector_col)
    router = Router(sample_rows(all_rows, sample), parts or parts_for(all_rows.count(), sample), k, recall)

    def routed(probes: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if len(rows):
                    routes = router.route(np.stack(rows["__v"]), probes)
                    yield rows.loc[rows.index.repeat(routes.shape[1])].assign(part=routes.ravel())
        return run

    schema = "__id long, __v array<double>, part int"
    index = all_rows.select("__id", "__v").mapInPandas(routed(1), schema)
    asked = all_rows.where(is_query).select("__id", "__v").mapInPandas(routed(router.probes), schema)
    # One row for each of a fixed number of parts.
    counts = index.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.lit(0).alias("asked")).union(
        asked.groupBy("part").agg(F.lit(0), F.count(F.lit(1)))).groupBy("part").agg(F.max("rows"), F.max("asked")).collect()
    blocks = {part: (max(1, -(-n // BLOCK_ROWS)), max(1, -(-q // BLOCK_ROWS))) for part, n, q in counts}
    if not blocks:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    many = lambda i: F.element_at(F.create_map(*[F.lit(x) for p, b in blocks.items() for x in (p, b[i])]), F.col("part"))
    block = lambda i: F.pmod(F.xxhash64("__id"), many(i)).cast("int")
    every = lambda i: F.explode(F.sequence(F.lit(0), many(i) - 1))
    left = index.withColumn("vb", block(0)).withColumn("qb", every(1)).groupBy("part", "vb", "qb")
    right = asked.withColumn("qb", block(1)).withColumn("vb", every(0)).groupBy("part", "vb", "qb")

    def compare(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(queries):
            return best(np.zeros(0, int), np.zeros((0, 1)), np.zeros(0, int), np.zeros((0, 1)), k)
        return best(queries["__id"].to_numpy(), np.stack(queries["__v"]), own["__id"].to_numpy(), np.stack(own["__v"]), k)

    found = left.cogroup(right).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
