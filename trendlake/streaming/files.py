"""Landing folders as streams: each arriving file is checked, parsed and merged into its lake table.

The landing rows (one per file, bytes included) arrive as Parquet files in a source folder, read
with a declared schema, a bounded number of files per micro-batch, and progress saved in the
checkpoint. Each micro-batch is a refresh of its files, except that every merge keeps one row per
key, the earliest by (load, path, line), even for a table's first file. Files are applied once: a
retried batch finds them in the lake's file statuses or their rows in the tables. In load order a
batch only adds rows; a late file may win keys, and its table is then written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.plans.ingest import Run
from trendlake.plans.lake import Lake
from trendlake.sources import landing as L

FILES_PER_BATCH = 16


def apply_batch(lake: Lake, batch: DataFrame, folder: str, batch_id: int) -> None:
    """Merge the new files of one folder in ``batch``."""
    run = Run(lake.spark, lake, batch.where(F.col("folder") == folder), f"stream_{folder}_{batch_id}", keep_first_file=False)
    run.apply([folder])
    run.finish()


def run_landing_stream(spark: SparkSession, source_dir: str, schema: T.StructType, lake: Lake, folder: str,
                       checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Consume every landing file available in ``source_dir`` for one folder and merge it into the lake."""
    q = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
         .writeStream.foreachBatch(lambda batch, batch_id: apply_batch(lake, batch, folder, batch_id)).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def folder_tables(lake: Lake, folder: str) -> DataFrame:
    """table_name, row_count of the lake tables a landing folder feeds."""
    counts = lake.row_counts()
    is_video = F.col("table_name").startswith(L.VIDEO_TABLE_PREFIX)
    return counts.where(is_video if folder == L.VIDEO_FOLDER else ~is_video)
