"""Box-plot statistics: exact quartiles by distributed rank, whiskers, outliers, and a sketch variant.

Quartiles follow the box-plot rule: over the n values of a group sorted ascending, q(p) is the
value at zero-based position ``p*n - 0.5``, clamped to [0, n-1], interpolated linearly between
neighbours. Fences lie 1.5 IQR beyond the box; whiskers are the most extreme values inside them.

Exact quantiles need every value's rank. Collecting a group's values into one task (what
``percentile`` does) fails when one group holds a third of the data. So equal values are counted
first, which makes a very frequent value one row, and the counted values are range-partitioned on
(group, value), so a hot group spreads over many tasks. How many values each partition holds tells
which partitions contain the wanted ranks; only those are looked at again. ``approx_box`` uses the
mergeable ``percentile_approx`` sketch instead, one pass with a map-side partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.session import checkpoint_root

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
WHISKER_IQR = 1.5
# A table of partitions or groups is broadcast up to this many rows, and joined by shuffle beyond.
BROADCAST_ROWS = 100_000

_G = "__grp"


def _with_group(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if groups:
        return df, list(groups)
    return df.withColumn(_G, F.lit(0)), [_G]


def rank_rows(df: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with ``__rank``, each row's 0-based place in its group by the columns ``order``, ascending.

    Rows equal in ``order`` get consecutive ranks in an unspecified order. The numbered rows are
    checkpointed (to the session's checkpoint folder) so that the per-partition counts and the rows
    they number come from one materialisation, whatever is recomputed later.
    """
    checkpoint_root(df.sparkSession)
    spread = df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    numbered = spread.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__idx", F.monotonically_increasing_id() - F.spark_partition_id().cast("bigint") * F.lit(1 << 33)
    ).checkpoint(eager=True)
    pieces = numbered.groupBy("__pid", *groups).agg(F.count(F.lit(1)).alias("__cnt"), F.min("__idx").alias("__first"))
    before = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("__offset", F.coalesce(F.sum("__cnt").over(before), F.lit(0).cast("bigint")))
    joined = numbered.join(offsets.select("__pid", *groups, "__offset", "__first"), on=["__pid", *groups])
    return joined.select(*df.columns, (F.col("__offset") + F.col("__idx") - F.col("__first")).alias("__rank"))


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def _positions(n: Column, p: float) -> tuple[Column, Column, Column]:
    pos = F.least(F.greatest(F.lit(p) * n - F.lit(0.5), F.lit(0.0)), (n - 1).cast("double"))
    lo = F.floor(pos).cast("bigint")
    hi = F.ceil(pos).cast("bigint")
    return lo, hi, pos - lo


def _quartiles(counted: DataFrame, gcols: Sequence[str]) -> DataFrame:
    """Per group: q1, median, q3 of range-partitioned values ``__v`` that occur ``__c`` times in partition ``__pid``."""
    pieces = counted.groupBy(*gcols, "__pid").agg(F.sum("__c").alias("__cnt"))
    group = Window.partitionBy(*gcols)
    before = group.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumns({"__n": F.sum("__cnt").over(group), "__before": F.coalesce(F.sum("__cnt").over(before), F.lit(0))})
    ranks = F.array_distinct(F.array(*[r for _, p in QUARTILES for r in _positions(F.col("__n"), p)[:2]]))
    here = F.filter(ranks, lambda r: (r >= F.col("__before")) & (r < F.col("__before") + F.col("__cnt")))
    wanted = placed.select(*gcols, "__pid", "__n", "__before", here.alias("__ranks")).where(F.size("__ranks") > 0)
    upto = F.col("__before") + F.sum("__c").over(Window.partitionBy(*gcols, "__pid").orderBy("__v"))
    values = counted.join(_broadcast_if_small(wanted), on=[*gcols, "__pid"]).withColumn("__upto", upto)
    picked = values.select(*gcols, "__n", "__v", F.explode(F.filter(
        "__ranks", lambda r: (r < F.col("__upto")) & (r >= F.col("__upto") - F.col("__c")))).alias("__rank"))
    quartiles = []
    for name, p in QUARTILES:
        lo, hi, frac = _positions(F.col("__n"), p)
        low, high = (F.max(F.when(F.col("__rank") == r, F.col("__v"))) for r in (lo, hi))
        quartiles.append((low + F.max(frac) * (high - low)).alias(name))
    return picked.groupBy(*gcols).agg(*quartiles)


def exact_box(df: DataFrame, value: str, groups: Sequence[str] = (), whisker_iqr: float = WHISKER_IQR) -> DataFrame:
    """Per group: n, q1, median, q3, lower_whisker, upper_whisker over the non-NULL ``value``s.

    One output row per group present in ``df`` (one row in all when there are no groups); a
    group without values gets n = 0 and NULL statistics. The counted values are checkpointed (to
    the session's checkpoint folder), so that all later steps see the same partitions.
    """
    src, gcols = _with_group(df, groups)
    if groups:
        stats = src.groupBy(*gcols).agg(F.count(F.col(value)).alias("n"))
    else:  # a global aggregate yields its one row even for an empty input
        stats = df.agg(F.count(F.col(value)).alias("n")).withColumn(_G, F.lit(0))
    checkpoint_root(df.sparkSession)
    counted = src.where(F.col(value).isNotNull()).groupBy(*gcols, F.col(value).cast("double").alias("__v")).agg(
        F.count(F.lit(1)).alias("__c")).repartitionByRange(*gcols, "__v").withColumn(
        "__pid", F.spark_partition_id()).checkpoint(eager=True)
    iqr = F.col("q3") - F.col("q1")
    box = _quartiles(counted, gcols).withColumns({
        "__lo_fence": F.col("q1") - F.lit(whisker_iqr) * iqr, "__hi_fence": F.col("q3") + F.lit(whisker_iqr) * iqr}).checkpoint(eager=True)
    whiskers = counted.join(_broadcast_if_small(box), on=gcols).groupBy(*gcols).agg(
        F.min(F.when(F.col("__v") >= F.col("__lo_fence"), F.col("__v"))).alias("lower_whisker"),
        F.max(F.when(F.col("__v") <= F.col("__hi_fence"), F.col("__v"))).alias("upper_whisker"),
    )
    out = stats.join(box, on=gcols, how="left").join(whiskers, on=gcols, how="left")
    return out.select(*groups, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def outliers(df: DataFrame, value: str, box: DataFrame, groups: Sequence[str] = (),
             whisker_iqr: float = WHISKER_IQR) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``value`` lies beyond the fences of their group's ``box``."""
    iqr = F.col("q3") - F.col("q1")
    src, gcols = _with_group(df, groups)
    fences = _with_group(box, groups)[0].select(
        *gcols, (F.col("q1") - F.lit(whisker_iqr) * iqr).alias("__lo_fence"),
        (F.col("q3") + F.lit(whisker_iqr) * iqr).alias("__hi_fence"))
    if not groups:
        fences = F.broadcast(fences)  # the box of an ungrouped input is exactly one row
    joined = src.join(fences, on=gcols)
    v = F.col(value)
    out = joined.where(v.isNotNull() & ((v < F.col("__lo_fence")) | (v > F.col("__hi_fence"))))
    return out.select(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns])


def approx_box(df: DataFrame, value: str, groups: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per group: exact n and sketch quartiles (q1, median, q3) with rank error at most n/accuracy.

    Every quartile is one of the group's values. One aggregation pass with partial aggregates.
    """
    pct = F.percentile_approx(F.col(value).cast("double"), [p for _, p in QUARTILES], accuracy)
    agg = df.groupBy(*groups).agg(F.count(F.col(value)).alias("n"), pct.alias("__q"))
    return agg.select(*groups, "n", *[F.col("__q")[i].alias(name) for i, (name, _) in enumerate(QUARTILES)])
