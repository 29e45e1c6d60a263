"""Profiles of the raw tables: exact row counts, samples and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.profile import column_profile, row_counts, sample_column_profile, sample_rows
from trendlake.sources.tables import RAW_TABLES, read_table


def query_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_counts({name: read_table(spark, data_dir, name) for name in RAW_TABLES})


def query_table_sample(spark, data_dir, table="region_reports", n=5):
    return sample_rows(read_table(spark, data_dir, table), n)


def query_column_profile(spark, data_dir, table="trend_rows"):
    return column_profile(read_table(spark, data_dir, table))


def query_column_profile_sample5(spark, data_dir, table="trend_rows"):
    return sample_column_profile(read_table(spark, data_dir, table), 5)


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in RAW_TABLES
)
