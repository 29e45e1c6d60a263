"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables every load appends to, in the order they are listed.
RAW_TABLES = ("trend_rows", "landing_files", "region_reports", "day_totals", "county_daily", "province_daily")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` (``<data_dir>/<name>.parquet``) as a DataFrame."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
