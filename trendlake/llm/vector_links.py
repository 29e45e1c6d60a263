"""Near-duplicate embeddings by an exact metric range join.

Cosine similarity of at least c is a distance of at most r = sqrt(2 - 2c) between unit vectors.
Pivots cut the vectors into cells. By the triangle inequality a vector x can only link with a
vector y of another cell if d(x, pivot of y) <= d(x, own pivot) + 2r, so it is copied to the cells
where that holds and every cell is joined on its own. Vectors within r/2 of a dense pivot form a
ball: they all link with each other without any comparison, which keeps a large group of copies
cheap. The number of vectors compared still grows with the square of a cell where vectors are
spread evenly in many dimensions, as no bound can part those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.support import components, cut, join_roots
from trendlake.llm.vectors import sample_rows, unit, usable

COSINE = 0.93
BALLS = 256
REGIONS = 8
SAMPLE_ROWS = 2048
BLOCK_ROWS = 2048
ROUNDING = 1e-7


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Pivots far apart: each next one is the sample's vector farthest from those chosen."""
    chosen, far = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        far = np.minimum(far, 1 - sample @ sample[chosen[-1]])
        chosen.append(int(far.argmax()))
    return sample[chosen]


def _distances(v: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * v @ pivots.T))


def _assign(balls: np.ndarray, regions: np.ndarray, radius: float):
    """Rows (grp, cell, home, id, v): each vector in its own cell and copied to lower ones it may link into."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            v = unit(np.stack(rows["__v"]))
            to_ball, to_region = _distances(v, balls), _distances(v, regions)
            ball, region = to_ball.argmin(axis=1), to_region.argmin(axis=1)
            inside = to_ball.min(axis=1) <= radius / 2 - ROUNDING
            own = np.where(inside, ball, len(balls) + region)
            reach = np.hstack([to_ball <= 1.5 * radius + ROUNDING,
                               to_region <= to_region.min(axis=1, keepdims=True) + 2 * radius + ROUNDING])
            # Members of balls stay out of regions: the region's vectors come to the ball.
            reach &= np.arange(reach.shape[1])[None, :] < own[:, None]
            reach[np.arange(len(v)), own] = True
            row, cell = np.nonzero(reach)
            yield pd.DataFrame({"grp": rows["grp"].to_numpy()[row], "cell": cell, "home": cell == own[row],
                                "id": rows["__id"].to_numpy()[row], "v": [x.tobytes() for x in v[row]]})

    return run


def _join_blocks(cosine: float):
    """Links between two blocks of a cell: per vector their number and the smallest id it hangs on here."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        same = key[2] == key[3]
        rows = rows.sort_values("id", kind="stable")
        left = np.flatnonzero(rows["side"].to_numpy() == 0)
        right = left if same else np.flatnonzero(rows["side"].to_numpy() == 1)
        ids, links, roots = rows["id"].to_numpy(), np.zeros(len(rows), int), np.arange(len(rows))
        if len(left) and len(right):
            v = np.frombuffer(b"".join(rows["v"]), float).reshape(len(rows), -1)
            for at in range(0, len(left), 256):
                a, b = np.nonzero(v[left[at:at + 256]] @ v[right].T >= cosine)
                a, b = left[at + a], right[b]
                a, b = a[a != b], b[a != b]
                np.add.at(links, a, 1)
                if not same:
                    np.add.at(links, b, 1)
                join_roots(roots, a, b)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[roots[linked]]})

    return run


def near_duplicates(vectors: DataFrame, group_col: str = "label", id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link when their groups are equal and not NULL and their cosine is at least ``cosine``
    (over 0.5); n_links counts the others linked directly, component_id is the smallest vec_id
    reachable, kept marks it. Vectors that are NULL, zero or hold NULL or non-finite components
    link with nothing. vec_id names a vector; all vectors must have one length.
    """
    radius = float(np.sqrt(2 - 2 * cosine))
    rows = usable(vectors, id_col, vector_col).where(F.col(group_col).isNotNull()).select(
        "__id", "__v", F.col(group_col).cast("string").alias("grp"))
    every = vectors.select(F.col(id_col).cast("long").alias("vec_id"))
    sample = sample_rows(rows, SAMPLE_ROWS)
    if not len(sample):
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = unit(sample)
    balls, regions = sample[:BALLS], spread_pivots(sample, REGIONS)
    cells = rows.mapInPandas(_assign(balls, regions, radius), "grp string, cell int, home boolean, id long, v binary")
    # How many blocks a cell's own and copied vectors fill.
    fill = lambda home: F.ceil(F.count_if(F.col("home") == home) / BLOCK_ROWS).cast("int")
    blocks = cut(cells.groupBy("grp", "cell").agg(fill(True).alias("own"), fill(False).alias("copied")))
    placed = cells.join(blocks, ["grp", "cell"]).where("own > 0").withColumn("block", F.pmod(F.xxhash64("id"), F.when(
        F.col("home"), F.col("own")).otherwise(F.col("copied"))).cast("int"))
    # Blocks of copies are numbered after the cell's own. Side 0 is the lower block of a pair.
    pair = lambda a, b, side: F.struct(a.cast("int").alias("a"), b.cast("int").alias("b"), side.cast("int").alias("side"))
    own, total = F.col("own"), F.col("own") + F.col("copied")
    # A ball's own vectors all link, so its blocks only meet copied ones.
    others = F.filter(F.sequence(F.lit(0), total - 1), lambda t: (F.col("cell") >= len(balls)) | (t >= own))
    with_all = F.transform(others, lambda t: pair(
        F.least(t, F.col("block")), F.greatest(t, F.col("block")), F.when(t < F.col("block"), 1).otherwise(0)))
    with_own = F.transform(F.sequence(F.lit(0), own - 1), lambda t: pair(t, own + F.col("block"), F.lit(1)))
    pairs = placed.withColumn("p", F.explode(F.when(F.col("home"), with_all).otherwise(with_own))).select(
        "grp", "cell", "p.a", "p.b", "p.side", "id", "v")
    found = pairs.groupBy("grp", "cell", "a", "b").applyInPandas(_join_blocks(cosine), "id long, links long, root long")
    members = cells.where(F.col("home") & (F.col("cell") < len(balls))).select("grp", "cell", "id")
    sizes = cut(members.groupBy("grp", "cell").agg((F.count(F.lit(1)) - 1).alias("links"), F.min("id").alias("root")))
    linked = cut(found.union(members.join(sizes, ["grp", "cell"]).select("id", "links", "root")))
    counts = linked.groupBy(F.col("id").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    reached = components(linked.select("id", "root")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return every.join(counts, "vec_id", "left").join(reached, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
