"""How videos spread between countries, and the tags that they carry.

Both reports count a video once per country, however often it was delivered: rows are reduced to one per
(country, video) before anything is compared or split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import engagement_rate, sum_or_zero
from trendlake.operators.merge import merge_by_key
from trendlake.plans.videos import ENGAGEMENT_SQL_EXPR, TREND_TABLE, TRENDING_DAYS_SQL, VIDEO_KEY, trending_date
from trendlake.sources.tables import read_table

NO_TAGS = "[none]"


def country_spread(trends: DataFrame) -> DataFrame:
    """For every ordered pair of countries that share videos: how many trended first in ``from_country``, and by how many days.

    A video's countries are few, so its pairs are made from one small list per video.
    """
    named = trends.where(F.col("video_id").isNotNull() & F.col("country").isNotNull())
    first = named.groupBy("video_id", "country").agg(F.min(trending_date()).alias("day")).where(F.col("day").isNotNull())
    places = first.groupBy("video_id").agg(F.collect_list(F.struct("country", "day")).alias("c")).where(F.size("c") > 1)
    pairs = F.flatten(F.transform("c", lambda a: F.transform(F.filter("c", lambda b: b["country"] != a["country"]), lambda b: F.struct(
        a["country"].alias("from_country"), b["country"].alias("to_country"), F.date_diff(b["day"], a["day"]).alias("lead")))))
    return places.select(F.explode(pairs).alias("p")).select("p.*").groupBy("from_country", "to_country").agg(
        F.count(F.lit(1)).alias("shared_videos"), F.count_if(F.col("lead") > 0).alias("earlier_videos"),
        F.count_if(F.col("lead") == 0).alias("same_day_videos"), F.avg(F.when(F.col("lead") > 0, F.col("lead"))).alias("mean_lead_days"))


def tag_report(trends: DataFrame) -> DataFrame:
    """Per country and tag: the videos that carry it, their views and mean engagement, by each video's latest row.

    Tags stand between bars, mostly in quotes; each counts once per video, with case and blanks as written.
    """
    keyed = trends.where(F.col("video_id").isNotNull()).select(
        *VIDEO_KEY, "load_no", "row_no", "source_file", "tags", "views", engagement_rate().alias("rate"))
    latest = merge_by_key(keyed, VIDEO_KEY, keep="last", tie_cols=["source_file"]).where(F.col("tags") != NO_TAGS)
    bare = F.transform(F.split("tags", r"\|", -1), lambda t: F.regexp_replace(F.regexp_replace(t, r'\A"', ""), r'"\z', ""))
    tags = F.array_distinct(F.filter(bare, lambda t: t != ""))
    return latest.select("country", F.explode(tags).alias("tag"), "views", "rate").groupBy("country", "tag").agg(
        F.count(F.lit(1)).alias("video_count"), sum_or_zero("views").alias("total_views"), F.avg("rate").alias("avg_engagement"))


def query_video_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_spread(read_table(spark, data_dir, TREND_TABLE))


def query_video_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_report(read_table(spark, data_dir, TREND_TABLE))


COUNTRY_SPREAD_SQL = f"""
WITH first AS (SELECT country, video_id, first_trending_day AS day FROM ({TRENDING_DAYS_SQL})
               WHERE country IS NOT NULL AND first_trending_day IS NOT NULL)
SELECT a.country AS from_country, b.country AS to_country, COUNT(*) AS shared_videos,
       COUNT(*) FILTER (a.day < b.day) AS earlier_videos, COUNT(*) FILTER (a.day = b.day) AS same_day_videos,
       AVG(b.day - a.day) FILTER (a.day < b.day) AS mean_lead_days
FROM first a JOIN first b ON a.video_id = b.video_id AND a.country <> b.country GROUP BY ALL
"""

TAG_REPORT_SQL = f"""
WITH latest AS (
  SELECT * FROM trend_rows WHERE video_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY country, video_id ORDER BY load_no DESC, row_no DESC, source_file DESC) = 1),
parts AS (
  SELECT country, video_id, views, {ENGAGEMENT_SQL_EXPR} AS rate, UNNEST(string_split(tags, '|')) AS part
  FROM latest WHERE tags <> '{NO_TAGS}'),
carried AS (
  SELECT DISTINCT country, video_id, views, rate, regexp_replace(regexp_replace(part, '\\A"', ''), '"\\z', '') AS tag FROM parts)
SELECT country, tag, COUNT(*) AS video_count, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS total_views, AVG(rate) AS avg_engagement
FROM carried WHERE tag <> '' GROUP BY ALL
"""
