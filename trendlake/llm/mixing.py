"""Interleave sources so that every prefix follows their target weights.

Each source is cut into blocks of equal size. A source with share w must place its i-th block between
the release floor((i-1)/w) and the deadline ceil(i/w); giving each slot to the released block with
the earliest deadline keeps every source within one block of its share at all times. Both times come
from the exact share and the block's number in the whole run, so nothing adds up over a long one.
Only the blocks are put in order one by one, without their texts.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.support import cut

BLOCK_BYTES = 256 * 1024
CHUNK_BITS = 12


def proportional_weights(sizes: DataFrame, power: float = 1.0) -> DataFrame:
    """(source, weight) from (source, bytes): shares raised to ``power``; below 1 favours small sources."""
    return sizes.select("source", F.pow(F.greatest("bytes", F.lit(1)).cast("double"), F.lit(power)).alias("weight"))


def schedule(weights: list[float | None], blocks: list[int]) -> Iterator[tuple[int, int]]:
    """(source, block) slot by slot, by the sources' places in ``weights``; ``blocks`` is how many each has.

    Sources without a positive weight follow after the others. When a source has run out, its slots
    go to the next blocks in time.
    """
    exact = [Fraction(w) if w and 0 < w < math.inf else Fraction(0) for w in weights]
    unit = math.lcm(*[w.denominator for w in exact])
    parts = [int(w * unit) for w in exact]
    total, now = sum(parts), 0
    coming = [(0 if part else math.inf, i, 0) for i, part in enumerate(parts) if blocks[i]]
    heapq.heapify(coming)
    ready: list[tuple[float, int, int]] = []
    while coming or ready:
        if not ready:
            now = max(now, coming[0][0])
        while coming and coming[0][0] <= now:
            _, i, k = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(k + 1) * total // parts[i]) if parts[i] else math.inf, i, k))
        _, i, k = heapq.heappop(ready)
        yield i, k
        now += 1
        if k + 1 < blocks[i]:
            heapq.heappush(coming, ((k + 1) * total // parts[i] if parts[i] else math.inf, i, k + 1))


def block_slots(sources: DataFrame) -> DataFrame:
    """(__s, __block, __slot) for every block of the sources (__s, weight, blocks).

    The order is worked out on Spark's driver, which holds three numbers for each block.
    """
    numbered = cut(sources.withColumn("__i", F.row_number().over(Window.orderBy("__s")).cast("long") - 1))
    rows = numbered.orderBy("__i").select(F.col("weight").cast("double"), "blocks").collect()
    order = np.fromiter(chain.from_iterable(schedule([r[0] for r in rows], [r[1] for r in rows])), np.int64).reshape(-1, 2)
    slots = pa.table({"__i": order[:, 0], "__block": order[:, 1], "__slot": np.arange(len(order))})
    return sources.sparkSession.createDataFrame(slots).join(F.broadcast(numbered.select("__i", "__s")), "__i").drop("__i")


def mix_sources(docs: DataFrame, source: str, key: str, size: Column, weights: DataFrame | None = None,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row of ``docs`` with ``mix_slot`` and ``mix_rank``; ordered by both, the table is mixed.

    ``weights`` has (source, weight), by default the sources' shares of all bytes, so that all run
    out together. Rows are never dropped or repeated: when a source runs out, the others go on in
    their order, and sources without a weight come last. NULL sources form a source of their own, NULL sizes count
    as 0. Inside a source, rows follow a hash of ``key``; rows of equal keys have no fixed order.
    Columns of ``docs`` named like the two new ones are replaced.

    No source is gathered in one task: rows are numbered inside hash ranges of their source, and
    the ranges' sums give the bytes before each of them.
    """
    kept = docs.drop("mix_slot", "mix_rank", "__s", "__b", "__h", "__c")
    rows = kept.withColumns({
        "__s": F.struct(F.col(source).alias("source")), "__b": F.coalesce(size, F.lit(0)).cast("long"),
        "__h": F.xxhash64(F.col(key))}).withColumn("__c", F.shiftrightunsigned("__h", 64 - CHUNK_BITS))
    ranges = cut(rows.groupBy("__s", "__c").agg(F.sum("__b").alias("__sum")))
    before = Window.partitionBy("__s").orderBy("__c").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("__s", "__c", "__sum", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    sizes = ranges.groupBy("__s").agg(F.sum("__sum").alias("bytes"))
    if weights is None:
        weights = proportional_weights(sizes.select("__s.source", "bytes"))
    # A row of no bytes may stand where the next block would begin.
    sources = sizes.join(weights.select(F.struct("source").alias("__s"), "weight"), "__s", "left").select(
        "__s", "weight", (F.floor(F.col("bytes") / block_bytes) + 1).alias("blocks"))
    # Each range learns the slots of the blocks that it touches, so rows need no further shuffle.
    first, last = F.floor(F.col("__before") / block_bytes), F.floor((F.col("__before") + F.col("__sum")) / block_bytes)
    touched = offsets.select("__s", "__c", F.explode(F.sequence(first, last)).alias("__block"))
    slots = touched.join(block_slots(sources), ["__s", "__block"]).groupBy("__s", "__c").agg(
        F.sort_array(F.collect_list(F.struct("__block", "__slot"))).alias("__slots"))
    known = cut(offsets.join(slots, ["__s", "__c"]).select("__s", "__c", "__before", "__slots"))
    inside = Window.partitionBy("__s", "__c").orderBy("__h").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("__in", F.coalesce(F.sum("__b").over(inside), F.lit(0))).join(known, ["__s", "__c"])
    block = F.floor((F.col("__before") + F.col("__in")) / block_bytes) - F.floor(F.col("__before") / block_bytes)
    return placed.select(*[F.col(f"`{c}`") for c in kept.columns], F.get("__slots", block.cast("int"))["__slot"].alias("mix_slot"),
                         (F.col("__before") + F.col("__in")).alias("mix_rank"))
