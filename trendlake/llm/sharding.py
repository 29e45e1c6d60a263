"""Extendible hashing: cut a table into shards that each fit a byte limit.

A directory is indexed by the leading bits of a row's hash. A bucket that is too large splits on
its next bit, every other bucket stays whole, so shard names are bit prefixes of different length
and a growing table only splits the shards that overflow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.support import cut

SHARD_BYTES = 64 * 1024 * 1024
ADDRESS_BITS = 64
BITS_PER_ROUND = 12


def _prefix(address: Column, bits: int | Column) -> Column:
    """The first ``bits`` bits of an address of 64 characters 0 and 1."""
    return F.substring(address, 1, bits) if isinstance(bits, int) else address.substr(F.lit(1), bits)


def assign_shards(rows: DataFrame, keys: Sequence[str], size: Column, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The key columns of every row with ``n_bytes``, its ``shard`` and the shard's ``shard_bytes``.

    The first 32 bits of a row's address hash its key, the other 32 its key and position: rows of
    one key share a shard as long as they fit, and a key larger than a shard splits further.
    A row larger than the limit gets a shard of its own. NULL keys hash like any value, a NULL
    size counts as 0 bytes, an empty table gives an empty result; other columns are ignored.
    The empty prefix, printed as ``*``, is the shard of a table that fits whole.
    """
    found = rows.select(*[F.col(k) for k in keys], F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"),
                        F.monotonically_increasing_id().alias("__row"))
    half = lambda h: F.lpad(F.bin(F.shiftrightunsigned(h, 32)), 32, "0")
    # Row positions depend on how the input was read, so they are fixed before any use.
    pending = cut(found.select(*keys, "n_bytes", F.concat(
        half(F.xxhash64(*keys)), half(F.xxhash64(*keys, "__row"))).alias("__address")))
    placed = None
    for start in range(0, ADDRESS_BITS, BITS_PER_ROUND):
        end = min(start + BITS_PER_ROUND, ADDRESS_BITS)
        cells = pending.groupBy(_prefix(F.col("__address"), end).alias("__cell")).agg(
            F.sum("n_bytes").alias("b"), F.count(F.lit(1)).alias("n"))
        buckets = cells.select("__cell", "b", "n", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth")).groupBy(
            _prefix(F.col("__cell"), F.col("depth")).alias("shard"), "depth").agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("n"))
        fits = (F.col("shard_bytes") <= shard_bytes) | (F.col("n") == 1) | (F.col("depth") == ADDRESS_BITS)
        # A cell belongs to its shallowest bucket that fits; a cell without one goes to the next round.
        directory = cut(cells.select("__cell", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth")).withColumn(
            "shard", _prefix(F.col("__cell"), F.col("depth"))).join(buckets.where(fits), ["shard", "depth"]).groupBy("__cell").agg(
            F.min_by(F.struct("shard", "shard_bytes"), "depth").alias("s")))
        cell = _prefix(F.col("__address"), end)
        here = pending.withColumn("__cell", cell).join(directory, "__cell", "left")
        done = here.where("s IS NOT NULL").select(*keys, "n_bytes", F.when(F.col("s.shard") == "", "*").otherwise(
            F.col("s.shard")).alias("shard"), F.col("s.shard_bytes").alias("shard_bytes"))
        placed = done if placed is None else placed.unionByName(done)
        rest = here.where("s IS NULL").select(*keys, "n_bytes", "__address")
        if end == ADDRESS_BITS or rest.isEmpty():
            return placed
        pending = rest
    return placed


def write_shards(rows: DataFrame, assigned: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write ``rows`` as one folder ``shard=<prefix>`` per shard; ``keys`` must identify a row."""
    rows.join(assigned.select(*keys, "shard"), list(keys)).repartition("shard").write.partitionBy("shard").parquet(path)
