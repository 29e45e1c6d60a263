"""Streaming counts and upserts over rows that arrive load by load.

Rows arrive as Parquet files in a source folder (one or more files per load). Spark's file
source remembers which files it has read in the checkpoint, so a restart resumes where it
stopped. Late rows are never dropped: there is no watermark, the state is keyed by the report
keys (country and month, or report date), a space that grows with the calendar and not with the
row count.

Each micro-batch's updated rows are written by ``foreachBatch`` under a folder named after the
batch id, overwriting it when Spark retries that batch, so a retry changes nothing. Readers take,
per key, the row of the highest batch id: the table is merged on read, and ``compact`` folds the
updates into one current table when the log grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions import publish_month
from trendlake.plans.epidemic import daily_trends

BATCH_COL = "batch_id"
# Source files read per micro-batch; bounded so one batch never has to hold a whole backlog.
FILES_PER_BATCH = 64


def _write_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    batch.write.mode("overwrite").parquet(f"{out_dir}/{BATCH_COL}={batch_id}")


def _run(query_df: DataFrame, out_dir: str, checkpoint: str, mode: str = "update") -> None:
    q = (query_df.writeStream.outputMode(mode)
         .foreachBatch(lambda b, i: _write_batch(b, i, out_dir))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return updates.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r", BATCH_COL)


# ---------------------------------------------------------------- monthly trending counts

def monthly_counts(rows: DataFrame) -> DataFrame:
    """Streaming (or batch) count of rows with a video id per (country, publication month)."""
    return (rows.select("country", "video_id", publish_month("publish_time").alias("month"))
            .groupBy("country", "month").agg(F.count(F.col("video_id")).alias("video_count")))


def run_monthly_trend_stream(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str,
                             checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Consume every trend file available in ``source_dir`` and update the counts table."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    _run(monthly_counts(stream), out_dir, checkpoint)


def read_monthly_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counts: per (country, month) the total of its latest update."""
    return _latest_per_key(spark.read.parquet(out_dir), ["country", "month"]).select(
        "country", "month", "video_count")


# ---------------------------------------------------------------- daily totals upsert

def latest_day_rows(rows: DataFrame) -> DataFrame:
    """Per report date the latest delivered row by (load_no, row_no); NULL dates collapse only when equal."""
    data = [c for c in rows.columns if c not in ("load_no", "row_no")]
    others = [c for c in data if c != "report_date"]
    null_group = F.when(F.col("report_date").isNull(), F.struct(*[F.col(c) for c in others]))
    latest = F.max(F.struct("load_no", "row_no", *data)).alias("__latest")
    agg = rows.groupBy(F.col("report_date").alias("__key"), null_group.alias("__nullgroup")).agg(latest)
    return agg.select("__key", "__nullgroup", *[F.col(f"__latest.{c}").alias(c) for c in ["load_no", "row_no", *data]])


def run_daily_totals_stream(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str,
                            checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Consume every daily-totals file available and upsert the stored daily table."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    _run(latest_day_rows(stream), out_dir, checkpoint)


def read_daily_table(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """The stored daily table: per key, its row from the latest batch that updated it."""
    latest = _latest_per_key(spark.read.parquet(out_dir), ["__key", "__nullgroup"])
    return latest.select(*columns)


def read_daily_trends(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    return daily_trends(read_daily_table(spark, out_dir, columns))


def compact(spark: SparkSession, out_dir: str, keys: list[str], target: str) -> None:
    """Fold the update log of ``out_dir`` into one current table at ``target``."""
    _latest_per_key(spark.read.parquet(out_dir), keys).write.mode("overwrite").parquet(target)
