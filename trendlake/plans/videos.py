"""Video-trend analytics over the trending rows of the per-country files.

Each report is a function from a DataFrame of trending rows to a DataFrame. A "video" in these
reports is a trending row: a video that trends on ten days counts ten times, and a line
delivered twice counts twice, exactly as the rows were loaded. The ``*_by_country`` and
``*_per_country`` forms compute the same numbers for every country in one pass (one scan and a
shuffle of pre-aggregated groups) instead of one job per country.

The query functions at the bottom take ``(spark, data_dir)`` and read ``trend_rows`` from that
folder; the country filter is pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import CATEGORY_NAMES, category_name, engagement_rate, publish_month, sum_or_zero
from trendlake.operators.merge import merge_by_key
from trendlake.operators.quantiles import approx_box, exact_box, outliers
from trendlake.operators.topk import top_k, top_k_per_group
from trendlake.sources.tables import read_table

TREND_TABLE = "trend_rows"
DEFAULT_COUNTRY = "US"
# A delivered row is identified by its load, its file and its line position in that file.
ROW_ID = ["load_no", "source_file", "row_no"]
# Merge key of the per-country video tables.
VIDEO_KEY = ["country", "video_id"]
# Size of the distinct-count sketches (log2 of the number of buckets): about 0.8 % standard error.
SKETCH_BITS = 14


# ---------------------------------------------------------------- row-level helpers

def for_country(trends: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's trending rows (country codes compare exactly)."""
    return trends.where(F.col("country") == F.lit(country))


def with_category(rows: DataFrame) -> DataFrame:
    return rows.withColumn("category_name", category_name("category_id"))


def with_engagement(rows: DataFrame) -> DataFrame:
    return rows.withColumn("engagement_rate", engagement_rate())


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", publish_month("publish_time"))


# ---------------------------------------------------------------- single-country reports

def category_labels(rows: DataFrame) -> DataFrame:
    """One row per delivered position with its category id and label."""
    return with_category(rows).select(*ROW_ID, "category_id", "category_name").distinct()


def engagement_rates(rows: DataFrame) -> DataFrame:
    """One row per delivered position with its engagement rate."""
    return with_engagement(rows).select(*ROW_ID, "video_id", "engagement_rate").distinct()


def totals(rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Row count and sum of views (0 when there are none)."""
    return rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("total_videos"), sum_or_zero("views").alias("total_views"))


def _most_rows(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per group, the label with most rows; ties to the smallest label. Input: groups, category_name, n."""
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("category_name").alias("name"))).alias("__best")
    agg = counts.groupBy(*groups).agg(best)
    return agg.select(*groups, F.col("__best.name").alias("category_name"),
                      F.coalesce(-F.col("__best.neg"), F.lit(0).cast("bigint")).alias("video_count"))


def top_category(rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """The category label carried by most rows and its row count (NULL and 0 without rows)."""
    counts = with_category(rows).groupBy(*groups, "category_name").agg(F.count(F.lit(1)).alias("n"))
    return _most_rows(counts, groups)


def avg_engagement(rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Mean of the per-row engagement rates (not a ratio of sums) and how many rows had one."""
    rate = engagement_rate()
    return rows.groupBy(*groups).agg(F.avg(rate).alias("avg_engagement"), F.count(rate).alias("rated_rows"))


def _category_aggs():
    return [
        F.count(F.col("video_id")).alias("video_count"),
        F.avg(F.col("views").cast("double")).alias("avg_views"),
        F.avg(F.col("likes").cast("double")).alias("avg_likes"),
        F.avg(F.col("comment_count").cast("double")).alias("avg_comments"),
    ]


def category_stats(rows: DataFrame) -> DataFrame:
    """Per label: rows with a video id and mean views, likes and comments, most rows first."""
    stats = with_category(rows).groupBy("category_name").agg(*_category_aggs())
    return stats.orderBy(F.col("video_count").desc(), F.col("category_name").asc())


def _channel_totals(rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    named = rows.where(F.col("channel_title").isNotNull())
    return named.groupBy(*groups, "channel_title").agg(
        sum_or_zero("views").alias("total_views"), F.count(F.col("video_id")).alias("video_count"))


def top_channels(rows: DataFrame, k: int = 5) -> DataFrame:
    """The k channels with most total views; ties by channel name."""
    order = [F.col("total_views").desc(), F.col("channel_title").asc()]
    return top_k(_channel_totals(rows), order, k)


def monthly_trend(rows: DataFrame) -> DataFrame:
    """Rows with a video id per publication month; unreadable times form the 'NaT' group, last."""
    counts = with_month(rows).groupBy("month").agg(F.count(F.col("video_id")).alias("video_count"))
    return counts.orderBy("month")


def _by_position():
    return [F.col("load_no").asc(), F.col("row_no").asc(), F.col("source_file").asc()]


def top_by_views(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed rows; rows without views are not ranked; ties by delivery position."""
    ranked = rows.where(F.col("views").isNotNull()).select(*ROW_ID, "video_id", "title", "views")
    out = top_k(ranked, [F.col("views").desc(), *_by_position()], k)
    return out.select("rank", "load_no", "row_no", "video_id", "title", "views")


def top_by_engagement(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with highest engagement rate, NULL rates last; ties by delivery position."""
    ranked = with_engagement(rows).select(*ROW_ID, "video_id", "title", "engagement_rate")
    out = top_k(ranked, [F.col("engagement_rate").desc_nulls_last(), *_by_position()], k)
    return out.select("rank", "load_no", "row_no", "video_id", "title", "engagement_rate")


def engagement_box(rows: DataFrame) -> DataFrame:
    """Exact box statistics of the engagement rates of all rows (repeats included)."""
    return exact_box(with_engagement(rows), "engagement_rate")


def engagement_outliers(rows: DataFrame) -> DataFrame:
    """Delivered positions whose engagement rate lies beyond the box plot's fences."""
    rated = with_engagement(rows)
    box = exact_box(rated, "engagement_rate")
    out = outliers(rated.select(*ROW_ID, "video_id", "engagement_rate"), "engagement_rate", box)
    return out.distinct()


# ---------------------------------------------------------------- all countries in one pass

def country_summary(trends: DataFrame) -> DataFrame:
    """Per country: rows, views, most common label and mean engagement, from one scan.

    The scan is pre-aggregated per (country, label) and rolled up per country, so the shuffle
    carries one small row per label and country whatever the table size.
    """
    rate = engagement_rate()
    per_label = with_category(trends).groupBy("country", "category_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("views").alias("views"),
        F.sum(rate).alias("rate_sum"),
        F.count(rate).alias("rate_n"),
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("category_name").alias("name")))
    out = per_label.groupBy("country").agg(
        F.sum("n").alias("total_videos"),
        F.coalesce(F.sum("views"), F.lit(0).cast("bigint")).alias("total_views"),
        best.alias("__best"),
        (F.sum("rate_sum") / F.sum("rate_n")).alias("avg_engagement"),
    )
    return out.select("country", "total_videos", "total_views", F.col("__best.name").alias("top_category"),
                      "avg_engagement")


def category_stats_by_country(trends: DataFrame) -> DataFrame:
    return with_category(trends).groupBy("country", "category_name").agg(*_category_aggs())


def top_channels_per_country(trends: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("total_views").desc(), F.col("channel_title").asc()]
    return top_k_per_group(_channel_totals(trends, ["country"]), ["country"], order, k)


def monthly_trend_by_country(trends: DataFrame) -> DataFrame:
    return with_month(trends).groupBy("country", "month").agg(F.count(F.col("video_id")).alias("video_count"))


def top_by_views_per_country(trends: DataFrame, k: int = 10) -> DataFrame:
    ranked = trends.where(F.col("views").isNotNull()).select("country", *ROW_ID, "video_id", "title", "views")
    out = top_k_per_group(ranked, ["country"], [F.col("views").desc(), *_by_position()], k)
    return out.select("country", "rank", "load_no", "row_no", "video_id", "title", "views")


def engagement_box_by_country(trends: DataFrame) -> DataFrame:
    return exact_box(with_engagement(trends), "engagement_rate", ["country"])


def engagement_box_approx(trends: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch quartiles per country; rank error at most n/accuracy (1/10000 of n by default)."""
    return approx_box(with_engagement(trends), "engagement_rate", ["country"], accuracy)


def distinct_videos_approx(trends: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct non-NULL video ids per country, from one sketch per country and task."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("video_id", F.lit(sketch_bits)))
    return trends.groupBy("country").agg(F.coalesce(estimate, F.lit(0)).alias("approx_videos"))


def trending_date(text: str = "trending_date"):
    """The trending day written as 'yy.dd.mm' as a date; NULL when unreadable."""
    parts = F.split(F.col(text), r"\.", -1)
    iso = F.concat(F.lit("20"), parts[0], F.lit("-"), parts[2], F.lit("-"), parts[1])
    ok = F.col(text).rlike(r"\A\d{2}\.\d{2}\.\d{2}\z")
    return F.when(ok, iso.try_cast("date"))


def trending_days(trends: DataFrame) -> DataFrame:
    """Per (country, video id): distinct trending days, first and last trending day, peak views.

    A video trends on many days and each day may be delivered by several loads; days count once.
    One aggregation with map-side partial aggregates (a hot video costs one row per task).
    """
    keyed = trends.where(F.col("video_id").isNotNull()).withColumn("__day", trending_date())
    return keyed.groupBy("country", "video_id").agg(
        F.countDistinct("__day").alias("trending_days"),
        F.min("__day").alias("first_trending_day"),
        F.max("__day").alias("last_trending_day"),
        F.max("views").alias("peak_views"),
    )


def merge_video_rows(trends: DataFrame) -> DataFrame:
    """One row per (country, video id), the first delivered; NULL ids collapse only when equal."""
    return merge_by_key(trends, VIDEO_KEY, keep="first", tie_cols=["source_file"])


def latest_video_stats(trends: DataFrame) -> DataFrame:
    """Per (country, video id) the statistics of the most recently delivered row."""
    stats = ["country", "video_id", "load_no", "row_no", "trending_date", "views", "likes", "dislikes", "comment_count"]
    keyed = trends.where(F.col("video_id").isNotNull()).select(*stats, "source_file")
    return merge_by_key(keyed, VIDEO_KEY, keep="last", tie_cols=["source_file"]).select(*stats)


def category_stats_merged(trends: DataFrame) -> DataFrame:
    """Category statistics per country after merging, so each video counts once."""
    return category_stats_by_country(merge_video_rows(trends))


# ---------------------------------------------------------------- queries over a data folder

def _trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TREND_TABLE)


def query_videos_for_country(spark, data_dir, country=DEFAULT_COUNTRY):
    return for_country(_trends(spark, data_dir), country)


def query_video_category_label(spark, data_dir, country=DEFAULT_COUNTRY):
    return category_labels(for_country(_trends(spark, data_dir), country))


def query_video_totals(spark, data_dir, country=DEFAULT_COUNTRY):
    return totals(for_country(_trends(spark, data_dir), country))


def query_video_top_category(spark, data_dir, country=DEFAULT_COUNTRY):
    return top_category(for_country(_trends(spark, data_dir), country))


def query_video_engagement_rate(spark, data_dir, country=DEFAULT_COUNTRY):
    return engagement_rates(for_country(_trends(spark, data_dir), country))


def query_video_avg_engagement(spark, data_dir, country=DEFAULT_COUNTRY):
    return avg_engagement(for_country(_trends(spark, data_dir), country))


def query_video_category_stats(spark, data_dir, country=DEFAULT_COUNTRY):
    return category_stats(for_country(_trends(spark, data_dir), country))


def query_video_top_channels(spark, data_dir, country=DEFAULT_COUNTRY, k=5):
    return top_channels(for_country(_trends(spark, data_dir), country), k)


def query_video_monthly_trend(spark, data_dir, country=DEFAULT_COUNTRY):
    return monthly_trend(for_country(_trends(spark, data_dir), country))


def query_video_top_by_views(spark, data_dir, country=DEFAULT_COUNTRY, k=10):
    return top_by_views(for_country(_trends(spark, data_dir), country), k)


def query_video_top_by_engagement(spark, data_dir, country=DEFAULT_COUNTRY, k=10):
    return top_by_engagement(for_country(_trends(spark, data_dir), country), k)


def query_video_engagement_box(spark, data_dir, country=DEFAULT_COUNTRY):
    return engagement_box(for_country(_trends(spark, data_dir), country))


def query_video_engagement_outliers(spark, data_dir, country=DEFAULT_COUNTRY):
    return engagement_outliers(for_country(_trends(spark, data_dir), country))


def query_video_country_summary(spark, data_dir):
    return country_summary(_trends(spark, data_dir))


def query_video_category_stats_by_country(spark, data_dir):
    return category_stats_by_country(_trends(spark, data_dir))


def query_video_top_channels_per_country(spark, data_dir, k=5):
    return top_channels_per_country(_trends(spark, data_dir), k)


def query_video_monthly_trend_by_country(spark, data_dir):
    return monthly_trend_by_country(_trends(spark, data_dir))


def query_video_top_by_views_per_country(spark, data_dir, k=10):
    return top_by_views_per_country(_trends(spark, data_dir), k)


def query_video_engagement_box_by_country(spark, data_dir):
    return engagement_box_by_country(_trends(spark, data_dir))


def query_video_engagement_box_approx(spark, data_dir):
    return engagement_box_approx(_trends(spark, data_dir))


def query_video_distinct_videos_approx(spark, data_dir):
    return distinct_videos_approx(_trends(spark, data_dir))


def query_video_latest_stats(spark, data_dir):
    return latest_video_stats(_trends(spark, data_dir))


def query_video_category_stats_merged(spark, data_dir):
    return category_stats_merged(_trends(spark, data_dir))


def video_table_name(country: str) -> str:
    """Lake table of one country's merged trending rows, e.g. ``youtube_usvideos``."""
    return f"youtube_{country.lower()}videos"


def publish_video_tables(lake, merged: DataFrame) -> DataFrame:
    """Write the merged rows as one lake table per country; return their union as read back."""
    names = lake.replace_per_value(merged, "country", video_table_name)
    if not names:
        return merged.limit(0)
    out = lake.read(names[0])
    for n in names[1:]:
        out = out.unionByName(lake.read(n))
    nulls = merged.where(F.col("country").isNull())
    return out.unionByName(nulls)


def query_video_trending_days(spark, data_dir):
    return trending_days(_trends(spark, data_dir))


def query_merge_video_loads(spark, data_dir):
    from trendlake.plans.lake import Lake

    return publish_video_tables(Lake.fresh(spark, "videolake"), merge_video_rows(_trends(spark, data_dir)))


# ---------------------------------------------------------------- DuckDB statements of the results, used by the tests

_LABELS_VALUES = ", ".join(f"({k}, '{v}')" for k, v in CATEGORY_NAMES.items())
CATEGORY_LABEL_SQL_EXPR = (
    "COALESCE((SELECT name FROM (VALUES " + _LABELS_VALUES + ") AS lookup(id, name) "
    "WHERE lookup.id = category_id), CAST(category_id AS VARCHAR), 'unknown')"
)
ENGAGEMENT_SQL_EXPR = (
    "CASE WHEN views = 0 THEN NULL ELSE CAST(likes + comment_count AS DOUBLE) / CAST(views AS DOUBLE) * 100.0 END"
)
MONTH_SQL_EXPR = (
    "CASE WHEN regexp_full_match(publish_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z?') "
    "AND try_strptime(substr(publish_time, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL "
    "THEN substr(publish_time, 1, 7) ELSE 'NaT' END"
)

US_ROWS_SQL = "SELECT * FROM trend_rows WHERE country = 'US'"

VIDEOS_FOR_COUNTRY_SQL = US_ROWS_SQL

CATEGORY_LABEL_SQL = (
    f"SELECT DISTINCT load_no, source_file, row_no, category_id, {CATEGORY_LABEL_SQL_EXPR} AS category_name "
    f"FROM ({US_ROWS_SQL})"
)

VIDEO_TOTALS_SQL = (
    f"SELECT COUNT(*) AS total_videos, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS total_views FROM ({US_ROWS_SQL})"
)

TOP_CATEGORY_SQL = f"""
WITH c AS (SELECT {CATEGORY_LABEL_SQL_EXPR} AS category_name FROM ({US_ROWS_SQL})),
n AS (SELECT category_name, COUNT(*) AS video_count FROM c GROUP BY category_name)
SELECT b.category_name, COALESCE(b.video_count, 0) AS video_count
FROM (SELECT 1) one LEFT JOIN (SELECT * FROM n ORDER BY video_count DESC, category_name LIMIT 1) b ON TRUE
"""

ENGAGEMENT_RATE_SQL = (
    f"SELECT DISTINCT load_no, source_file, row_no, video_id, {ENGAGEMENT_SQL_EXPR} AS engagement_rate "
    f"FROM ({US_ROWS_SQL})"
)

AVG_ENGAGEMENT_SQL = (
    f"SELECT AVG({ENGAGEMENT_SQL_EXPR}) AS avg_engagement, COUNT({ENGAGEMENT_SQL_EXPR}) AS rated_rows "
    f"FROM ({US_ROWS_SQL})"
)

_CATEGORY_AGGS_SQL = (
    "COUNT(video_id) AS video_count, AVG(CAST(views AS DOUBLE)) AS avg_views, "
    "AVG(CAST(likes AS DOUBLE)) AS avg_likes, AVG(CAST(comment_count AS DOUBLE)) AS avg_comments"
)

CATEGORY_STATS_SQL = f"""
SELECT category_name, {_CATEGORY_AGGS_SQL}
FROM (SELECT *, {CATEGORY_LABEL_SQL_EXPR} AS category_name FROM ({US_ROWS_SQL}))
GROUP BY category_name ORDER BY video_count DESC, category_name
"""

TOP_CHANNELS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_views DESC, channel_title) AS INTEGER) AS rank, *
FROM (SELECT channel_title, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS total_views, COUNT(video_id) AS video_count
      FROM ({US_ROWS_SQL}) WHERE channel_title IS NOT NULL GROUP BY channel_title)
ORDER BY rank LIMIT 5
"""

MONTHLY_TREND_SQL = f"""
SELECT {MONTH_SQL_EXPR} AS month, COUNT(video_id) AS video_count FROM ({US_ROWS_SQL}) GROUP BY 1 ORDER BY 1
"""

TOP_BY_VIEWS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY views DESC, load_no, row_no, source_file) AS INTEGER) AS rank,
       load_no, row_no, video_id, title, views
FROM ({US_ROWS_SQL}) WHERE views IS NOT NULL ORDER BY rank LIMIT 10
"""

TOP_BY_ENGAGEMENT_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY engagement_rate DESC NULLS LAST, load_no, row_no, source_file) AS INTEGER)
       AS rank, load_no, row_no, video_id, title, engagement_rate
FROM (SELECT *, {ENGAGEMENT_SQL_EXPR} AS engagement_rate FROM ({US_ROWS_SQL})) ORDER BY rank LIMIT 10
"""


def _box_sql(source: str, group: str | None) -> str:
    """Box statistics with the box-plot positions, written with ROW_NUMBER; ``group`` may be None."""
    g = group or "0"
    pos = {i: f"LEAST(GREATEST({p} * n - 0.5, 0.0), n - 1)" for i, p in ((1, 0.25), (2, 0.5), (3, 0.75))}
    picks = ", ".join(
        f"MAX(CASE WHEN v.r = FLOOR(p.p{i}) THEN v.x END) AS a{i}, MAX(CASE WHEN v.r = CEIL(p.p{i}) THEN v.x END) AS b{i}, "
        f"ANY_VALUE(p.p{i} - FLOOR(p.p{i})) AS f{i}" for i in (1, 2, 3))
    out_group = "f.g AS " + group + ", " if group else ""
    return f"""
WITH src AS (SELECT {g} AS g, engagement_rate FROM ({source})),
v AS (SELECT g, engagement_rate AS x, ROW_NUMBER() OVER (PARTITION BY g ORDER BY engagement_rate) - 1 AS r
      FROM src WHERE engagement_rate IS NOT NULL),
s AS (SELECT g, COUNT(engagement_rate) AS n FROM src GROUP BY g),
p AS (SELECT g, n, {pos[1]} AS p1, {pos[2]} AS p2, {pos[3]} AS p3 FROM s),
b AS (SELECT p.g, p.n, {picks} FROM p LEFT JOIN v ON v.g = p.g GROUP BY p.g, p.n),
q AS (SELECT g, n, a1 + f1 * (b1 - a1) AS q1, a2 + f2 * (b2 - a2) AS median, a3 + f3 * (b3 - a3) AS q3 FROM b),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT {out_group}f.n, f.q1, f.median, f.q3,
       (SELECT MIN(x) FROM v WHERE v.g = f.g AND x >= f.lf) AS lower_whisker,
       (SELECT MAX(x) FROM v WHERE v.g = f.g AND x <= f.uf) AS upper_whisker
FROM f
"""


ENGAGEMENT_BOX_SQL = _box_sql(f"SELECT *, {ENGAGEMENT_SQL_EXPR} AS engagement_rate FROM ({US_ROWS_SQL})", None)

ENGAGEMENT_BOX_BY_COUNTRY_SQL = _box_sql(f"SELECT *, {ENGAGEMENT_SQL_EXPR} AS engagement_rate FROM trend_rows",
                                         "country")

ENGAGEMENT_OUTLIERS_SQL = f"""
WITH box AS ({ENGAGEMENT_BOX_SQL}),
r AS (SELECT *, {ENGAGEMENT_SQL_EXPR} AS engagement_rate FROM ({US_ROWS_SQL}))
SELECT DISTINCT r.load_no, r.source_file, r.row_no, r.video_id, r.engagement_rate
FROM r, box
WHERE r.engagement_rate < box.q1 - 1.5 * (box.q3 - box.q1) OR r.engagement_rate > box.q3 + 1.5 * (box.q3 - box.q1)
"""

COUNTRY_SUMMARY_SQL = f"""
WITH r AS (SELECT *, {CATEGORY_LABEL_SQL_EXPR} AS category_name, {ENGAGEMENT_SQL_EXPR} AS engagement_rate
           FROM trend_rows),
t AS (SELECT country, COUNT(*) AS total_videos, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS total_views,
             AVG(engagement_rate) AS avg_engagement FROM r GROUP BY country),
c AS (SELECT country, category_name, COUNT(*) AS n FROM r GROUP BY country, category_name),
top AS (SELECT country, category_name FROM
          (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY n DESC, category_name) AS k FROM c) WHERE k = 1)
SELECT t.country, t.total_videos, t.total_views, top.category_name AS top_category, t.avg_engagement
FROM t JOIN top USING (country)
"""

CATEGORY_STATS_BY_COUNTRY_SQL = f"""
SELECT country, category_name, {_CATEGORY_AGGS_SQL}
FROM (SELECT *, {CATEGORY_LABEL_SQL_EXPR} AS category_name FROM trend_rows) GROUP BY country, category_name
"""

TOP_CHANNELS_PER_COUNTRY_SQL = """
SELECT * FROM (
  SELECT country,
         CAST(ROW_NUMBER() OVER (PARTITION BY country ORDER BY total_views DESC, channel_title) AS INTEGER) AS rank,
         channel_title, total_views, video_count
  FROM (SELECT country, channel_title, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS total_views,
               COUNT(video_id) AS video_count
        FROM trend_rows WHERE channel_title IS NOT NULL GROUP BY country, channel_title))
WHERE rank <= 5
"""

MONTHLY_TREND_BY_COUNTRY_SQL = f"""
SELECT country, {MONTH_SQL_EXPR} AS month, COUNT(video_id) AS video_count FROM trend_rows GROUP BY 1, 2
"""

TOP_BY_VIEWS_PER_COUNTRY_SQL = """
SELECT * FROM (
  SELECT country,
         CAST(ROW_NUMBER() OVER (PARTITION BY country ORDER BY views DESC, load_no, row_no, source_file) AS INTEGER)
         AS rank, load_no, row_no, video_id, title, views
  FROM trend_rows WHERE views IS NOT NULL)
WHERE rank <= 10
"""

_MERGE_VIDEO_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (
     PARTITION BY country, video_id,
       CASE WHEN country IS NULL OR video_id IS NULL THEN
         {trending_date: trending_date, title: title, channel_title: channel_title, category_id: category_id,
          publish_time: publish_time, tags: tags, views: views, likes: likes, dislikes: dislikes,
          comment_count: comment_count, thumbnail_link: thumbnail_link, comments_disabled: comments_disabled,
          ratings_disabled: ratings_disabled, video_error_or_removed: video_error_or_removed,
          description: description, source_file: source_file} END
     ORDER BY load_no, row_no, source_file) AS rn
  FROM trend_rows)
WHERE rn = 1
"""

MERGE_VIDEO_LOADS_SQL = _MERGE_VIDEO_SQL

LATEST_VIDEO_STATS_SQL = """
SELECT country, video_id, load_no, row_no, trending_date, views, likes, dislikes, comment_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country, video_id ORDER BY load_no DESC, row_no DESC, source_file DESC)
         AS rn
  FROM trend_rows WHERE video_id IS NOT NULL)
WHERE rn = 1
"""

CATEGORY_STATS_MERGED_SQL = f"""
SELECT country, category_name, {_CATEGORY_AGGS_SQL}
FROM (SELECT *, {CATEGORY_LABEL_SQL_EXPR} AS category_name FROM ({_MERGE_VIDEO_SQL})) GROUP BY country, category_name
"""

TRENDING_DAYS_SQL = """
SELECT country, video_id, COUNT(DISTINCT d) AS trending_days, MIN(d) AS first_trending_day,
       MAX(d) AS last_trending_day, MAX(views) AS peak_views
FROM (SELECT *, CASE WHEN regexp_full_match(trending_date, '\\d{2}\\.\\d{2}\\.\\d{2}')
                     THEN TRY_CAST('20' || split_part(trending_date, '.', 1) || '-' || split_part(trending_date, '.', 3)
                                   || '-' || split_part(trending_date, '.', 2) AS DATE) END AS d
      FROM trend_rows WHERE video_id IS NOT NULL)
GROUP BY country, video_id
"""


# ---------------------------------------------------------------- videos that countries share

def country_overlap(trends: DataFrame) -> DataFrame:
    """For every pair of countries their distinct videos, the shared ones and the Jaccard share.

    Each video is reduced to the set of its countries first, so a pair costs one row per video and
    not one per delivered row.
    """
    sets = trends.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(F.array_sort(F.collect_set("country")).alias("c"))
    both = F.flatten(F.transform("c", lambda a: F.transform(F.filter("c", lambda b: b >= a), lambda b: F.struct(
        a.alias("country_a"), b.alias("country_b")))))
    counts = sets.select(F.explode(both).alias("p")).groupBy("p.country_a", "p.country_b").agg(F.count(F.lit(1)).alias("n"))
    own = counts.where("country_a = country_b")
    a = own.select("country_a", F.col("n").alias("videos_a"))
    b = own.select("country_b", F.col("n").alias("videos_b"))
    pairs = a.join(b, F.col("country_a") < F.col("country_b"))  # one row for each country on either side
    shared = F.coalesce("n", F.lit(0))
    return pairs.join(counts, ["country_a", "country_b"], "left").select(
        "country_a", "country_b", "videos_a", "videos_b", shared.alias("shared_videos"),
        (shared / (F.col("videos_a") + F.col("videos_b") - shared)).alias("jaccard"))


COUNTRY_OVERLAP_SQL = """
WITH v AS (SELECT DISTINCT country, video_id FROM trend_rows WHERE video_id IS NOT NULL),
n AS (SELECT country, count(*) AS videos FROM v GROUP BY 1),
s AS (SELECT a.country AS x, b.country AS y, count(*) AS shared FROM v a JOIN v b USING (video_id) WHERE a.country < b.country GROUP BY 1, 2)
SELECT a.country AS country_a, b.country AS country_b, a.videos AS videos_a, b.videos AS videos_b, coalesce(shared, 0) AS shared_videos,
       coalesce(shared, 0) / (a.videos + b.videos - coalesce(shared, 0)) AS jaccard
FROM n a JOIN n b ON a.country < b.country LEFT JOIN s ON x = a.country AND y = b.country"""


def query_video_country_overlap(spark, data_dir):
    return country_overlap(read_table(spark, data_dir, TREND_TABLE))
