"""Names of video categories from the mapping files that countries deliver beside their videos."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions import category_name
from trendlake.sources.landing import VIDEO_FOLDER, as_bigint, is_utf8
from trendlake.sources.tables import read_table

log = logging.getLogger(__name__)

MAPPING_SUFFIX = "_category_id.json"


def _text(item: Column, field: str) -> Column:
    """A field of a JSON object if it is text, else NULL."""
    is_text = F.schema_of_variant(F.try_variant_get(item, f"$.{field}", "variant")) == "STRING"
    return F.when(is_text, F.try_variant_get(item, f"$.{field}", "string"))


def delivered_names(files: DataFrame, countries: DataFrame) -> DataFrame:
    """(country, category_id, title) of each country's latest valid mapping file.

    A valid file is a UTF-8 JSON object with a list ``items``; of items with one id the first counts.
    Other mapping files are logged and passed over.
    """
    named = files.where((F.col("folder") == VIDEO_FOLDER) & F.col("file_name").endswith(MAPPING_SUFFIX)).select(
        F.expr(f"left(file_name, length(file_name) - {len(MAPPING_SUFFIX)})").alias("country"), "load_no", "path", "file_id",
        F.when(is_utf8(F.col("content")), F.try_parse_json(F.col("content").cast("string"))).alias("json"))
    read = named.join(countries, "country", "left_semi").withColumn("items", F.try_variant_get("json", "$.items", "array<variant>"))
    for row in read.where("items IS NULL").select("path").toLocalIterator():
        log.warning("skipped category mapping %s: not a JSON object with a list of items", row["path"])
    latest = Window.partitionBy("country").orderBy(F.desc("load_no"), F.desc("path"), F.desc("file_id"))
    chosen = read.where("items IS NOT NULL").withColumn("place", F.row_number().over(latest)).where("place = 1")
    items = chosen.select("country", F.posexplode("items").alias("at", "item"))
    pairs = items.select("country", "at", as_bigint(_text(F.col("item"), "id")).alias("category_id"), _text(F.col("item"), "title").alias("title"))
    return pairs.where("category_id IS NOT NULL AND title IS NOT NULL").groupBy("country", "category_id").agg(
        F.min_by("title", "at").alias("title"))


def category_mapping(trends: DataFrame, files: DataFrame) -> DataFrame:
    """Per country and category id its name, whether a delivered file gave it, and its trending rows."""
    counts = trends.groupBy("country", "category_id").agg(F.count("video_id").alias("video_count"))
    names = delivered_names(files, trends.select("country").distinct())
    return counts.join(names, ["country", "category_id"], "left").select(
        "country", "category_id", F.coalesce("title", category_name()).alias("category_name"),
        F.col("title").isNotNull().alias("from_file"), "video_count")


def query_video_category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_mapping(read_table(spark, data_dir, "trend_rows"), read_table(spark, data_dir, "landing_files"))
