"""Shared handling of embedding columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, v, ...) for vectors that are not NULL or zero and hold only finite components.

    Rows without an id are left out. Arrays of another length than most are the caller's concern.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.withColumns({"__id": F.col(id_col).cast("long"), "__v": F.col(vector_col).cast("array<double>")}).where(
        F.col("__id").isNotNull() & F.forall("__v", finite) & F.exists("__v", lambda x: x != 0))


def sample_rows(vectors: DataFrame, size: int) -> np.ndarray:
    """At most ``size`` vectors ``__v``, chosen by a hash of their ids, as a matrix."""
    rows = vectors.select("__id", "__v").orderBy(F.xxhash64("__id"), "__id").limit(size).collect()
    return np.array([r["__v"] for r in rows], float) if rows else np.zeros((0, 0))


def unit(v: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component is divided out first, so no square overflows."""
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)
