"""Keyed merges of repeated loads: keep-first, keep-last (upsert), whole-row distinct, union by name.

Every load of a file is appended as it came, so a table holds the same key many times: a video
trends on many days, a region is reported again with revised figures, and about one line in a
hundred is delivered twice verbatim. The functions here reduce such a stack of loads to one row
per key with one shuffle on the key.

Skew: one video may hold a tenth of all rows. ``row_number() == 1`` over the key lets Spark insert
a partial ``WindowGroupLimit`` before the exchange, so each map task sends at most one row per key
and a hot key costs no more than a cold one after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions import any_null, name_col
from trendlake.session import checkpoint_root

# Columns that record where a row was delivered: the load number and the row's position in its file.
POSITION_COLS = ("load_no", "row_no")


def _order(order_cols: Sequence[str], keep: str) -> list[Column]:
    if keep == "first":
        return [name_col(c).asc_nulls_last() for c in order_cols]
    if keep == "last":
        return [name_col(c).desc_nulls_last() for c in order_cols]
    raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")


def merge_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    keep: str = "first",
    null_keys: str = "distinct",
    order_cols: Sequence[str] = POSITION_COLS,
    position_cols: Sequence[str] | None = None,
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """One row per key, the earliest (``keep='first'``) or latest (``keep='last'``) by ``order_cols``.

    ``null_keys='distinct'``: a key with a NULL part matches nothing, so such rows are only
    collapsed with rows equal to them in every column except the position columns.
    ``null_keys='match'``: NULL equals NULL inside keys, so those rows group like any other key.

    Verbatim copies of a row always collapse to one. The result keeps every column unchanged and
    merging it again changes nothing; it does not depend on partitioning, since ties in
    ``order_cols`` are only possible between copies (or are broken by ``tie_cols``).
    """
    keys = list(keys)
    missing = [k for k in keys if k not in rows.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the table")
    if null_keys not in ("distinct", "match"):
        raise ValueError(f"null_keys must be 'distinct' or 'match', not {null_keys!r}")
    positions = list(position_cols if position_cols is not None else [c for c in order_cols if c in rows.columns])
    partition: list[Column] = [name_col(k) for k in keys]
    if null_keys == "distinct":
        others = [c for c in rows.columns if c not in positions and c not in keys]
        if others:
            partition.append(F.when(any_null(keys), F.struct(*[name_col(c) for c in others])))
    ordering = _order(list(order_cols) + list(tie_cols), keep)
    w = Window.partitionBy(*partition).orderBy(*ordering)
    return rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def _stored(per_key: DataFrame) -> DataFrame:
    """A per-key aggregate written to the checkpoint folder.

    Spark splits a hot key's partition in a join only if no aggregate of the same plan relies on its keys.
    """
    checkpoint_root(per_key.sparkSession)
    return per_key.checkpoint(eager=True)


def drop_if_earlier(rows: DataFrame, batch: DataFrame, keys: Sequence[str],
                    order_cols: Sequence[str] = POSITION_COLS) -> DataFrame:
    """Rows of ``rows`` for which ``batch`` holds no row with the same key at an earlier position.

    A correlated NOT EXISTS written as an anti join: the batch is first reduced to its earliest
    position per key (a partial aggregate, so a hot key costs one row per map task), then rows
    whose position is later than that are dropped. NULL key parts never match, and a row is not
    dropped by a copy of itself (same position), so verbatim copies survive together.
    """
    keys = list(keys)
    order_cols = list(order_cols)
    first = F.min(F.struct(*[name_col(c) for c in order_cols])).alias("__first")
    earliest = batch.where(~any_null(keys)).groupBy(*[name_col(k) for k in keys]).agg(first)
    earliest = _stored(earliest.select(*[name_col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__first"))
    cond = None
    for i, k in enumerate(keys):
        eq = rows[f"`{k}`"] == earliest[f"__k{i}"]
        cond = eq if cond is None else cond & eq
    later = F.struct(*[rows[f"`{c}`"] for c in order_cols]) > earliest["__first"]
    return rows.join(earliest, on=cond & later, how="left_anti")


def distinct_rows(rows: DataFrame, position_cols: Sequence[str] = POSITION_COLS) -> DataFrame:
    """Whole-row distinct ignoring the position columns, NULLs equal and doubles compared by value.

    Each group of copies keeps the smallest position pair. A hash aggregate with a map-side
    partial step, so a group of a billion copies shuffles one row per map task.
    """
    positions = list(position_cols)
    data = [c for c in rows.columns if c not in positions]
    first = F.min(F.struct(*[name_col(c) for c in positions])).alias("__first")
    out = rows.groupBy(*[name_col(c) for c in data]).agg(first)
    picked = out.select(*[F.col("__first").getField(c).alias(c) for c in positions], *[name_col(c) for c in data])
    return picked.select(*[name_col(c) for c in rows.columns])


def _common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.LongType()
    if isinstance(a, (T.FloatType, T.DoubleType, *numeric)) and isinstance(b, (T.FloatType, T.DoubleType, *numeric)):
        return T.DoubleType()
    return T.StringType()


def union_by_name(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stack two tables matching columns by name, keeping every row and repeat.

    Types are widened where the two sides disagree (integers with doubles give double, any
    other mix gives string), so a later load that inferred another type cannot fail the union
    at run time. A different column set is an error, raised before anything runs.
    """
    if set(stored.columns) != set(incoming.columns):
        raise ValueError(
            f"column sets differ: only stored {sorted(set(stored.columns) - set(incoming.columns))}, "
            f"only incoming {sorted(set(incoming.columns) - set(stored.columns))}"
        )
    st = {f.name: f.dataType for f in stored.schema.fields}
    it = {f.name: f.dataType for f in incoming.schema.fields}
    target = {c: _common_type(st[c], it[c]) for c in stored.columns}
    left = stored.select(*[name_col(c).cast(target[c]).alias(c) for c in stored.columns])
    right = incoming.select(*[name_col(c).cast(target[c]).alias(c) for c in stored.columns])
    return left.unionByName(right)


def superseded_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] = POSITION_COLS,
    row_id_cols: Sequence[str] = POSITION_COLS,
) -> DataFrame:
    """The rows a keep-first merge on ``keys`` drops, each with the position of the row kept.

    Rows with a NULL key part are never listed, and verbatim copies of a kept row are not
    listed either. The kept position per key comes from a partial-then-final aggregate, stored
    before it is joined back, so that a hot key's rows are split over tasks.
    """
    keys = list(keys)
    order_cols = list(order_cols)
    ids = list(dict.fromkeys(order_cols + list(row_id_cols)))
    keyed = rows.where(~any_null(keys)).select(*[name_col(c) for c in keys + ids])
    kept = keyed.groupBy(*[name_col(k) for k in keys]).agg(F.min(F.struct(*[name_col(c) for c in ids])).alias("__kept"))
    kept = _stored(kept.select(*[name_col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__kept"))
    cond = None
    for i, k in enumerate(keys):
        eq = keyed[f"`{k}`"] == kept[f"__k{i}"]
        cond = eq if cond is None else cond & eq
    joined = keyed.join(kept, on=cond, how="inner")
    is_kept = F.lit(True)
    for c in ids:
        is_kept = is_kept & (keyed[f"`{c}`"] == F.col("__kept").getField(c))
    out = joined.where(~is_kept).select(
        *[keyed[f"`{c}`"] for c in ids + keys], *[F.col("__kept").getField(c).alias(f"kept_{c}") for c in order_cols]
    )
    return out.dropDuplicates(ids)
