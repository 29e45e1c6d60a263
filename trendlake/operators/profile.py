"""Table profiling: exact row counts, unordered samples and per-column type and NULL counts.

Each profile is one aggregation pass over the table (all columns' NULL counts in one ``agg``)
followed by an ``explode`` that turns the single result row into one row per column, so nothing
but the final handful of rows ever leaves the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def type_name(dt: T.DataType) -> str:
    """Short SQL type name as reported by the profiles ('bigint', 'double', 'string', 'timestamp', ...)."""
    if isinstance(dt, T.TimestampNTZType):
        return "timestamp"
    return dt.simpleString()


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table: table_name and its exact row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    if not parts:
        raise ValueError("no tables to count")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_rows(table: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` rows of the table as stored, in no particular order (a limit, not a random sample)."""
    return table.limit(n)


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column: column_name, position (1-based), data_type, null_count over all rows."""
    fields = table.schema.fields
    if not fields:
        raise ValueError("the table has no columns")
    counts = table.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(type_name(f.dataType)).alias("data_type"), F.col(f"n{i}").alias("null_count"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.explode(rows).alias("c")).select("c.*")


def sample_column_profile(table: DataFrame, n: int = 5) -> DataFrame:
    """The column profile of an ``n``-row unordered sample, NULLs counted within the sample only."""
    return column_profile(sample_rows(table, n))


def table_profile(table: DataFrame) -> DataFrame:
    """``column_profile`` with row_count and distinct_count, each column's number of different values that are not NULL.

    Values are counted as text, one (column, value) a row, so that equal ones meet before the shuffle.
    """
    names = table.columns
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(f"`{n}`").cast("string").alias("value")) for i, n in enumerate(names)])
    values = table.select(F.explode(pairs).alias("p")).select("p.*").groupBy("position", "value").agg(F.count(F.lit(1)).alias("copies"))
    counts = values.groupBy("position").agg(F.sum("copies").alias("row_count"), F.count("value").alias("distinct_count"))
    nothing = F.lit(0).cast("bigint")
    return column_profile(table).join(counts, "position", "left").select(
        "column_name", "position", "data_type", F.coalesce("row_count", nothing).alias("row_count"), "null_count",
        F.coalesce("distinct_count", nothing).alias("distinct_count"))
