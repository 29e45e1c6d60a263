"""The analytics pages over the tables that refreshes have loaded into a lake.

Each page is one long table: report, position of a result row in it, label, measure and value. The
reports are those of ``videos`` and ``epidemic``; every stored row counts, and where equal rows are
told apart by their place of delivery, that is the load, path and line kept in the lake.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions import name_col
from trendlake.operators.quantiles import exact_box, outliers, rank_rows
from trendlake.operators.topk import top_k_per_group
from trendlake.plans import epidemic, videos
from trendlake.plans.ingest import refreshed_lake
from trendlake.plans.lake import BOOKKEEPING, Lake
from trendlake.sources.landing import VIDEO_TABLE_PREFIX, as_double

COUNTRIES = ("CA", "DE", "FR", "GB", "IN", "JP", "KR", "MX", "RU", "US")

COUNTRY_TABLE = "worldometer_data"
COUNTRY_MEASURES = {"TotalCases": "total_cases", "TotalDeaths": "total_deaths", "TotalRecovered": "total_recovered",
                    "ActiveCases": "active_cases", "Population": "population"}
DAY_TABLE = "day_wise"
DAY_MEASURES = {"New cases": "new_cases", "New deaths": "new_deaths", "New recovered": "new_recovered"}

PAGE = "report string, position bigint, label string, measure string, value double"


def _long(rows: DataFrame, report: str, measures: Sequence[str], label: str | None = None,
          position: Column | str = "rank", groups: Sequence[str] = ()) -> DataFrame:
    """One row per row of a report and measure."""
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    placed = rows.withColumn("position", (F.col(position) if isinstance(position, str) else position).cast("bigint"))
    return placed.select(*groups, F.lit(report).alias("report"), "position",
                         (F.col(label) if label else F.lit(None)).cast("string").alias("label"), F.inline(values))


# ---------------------------------------------------------------- videos

def _video_rows(lake: Lake, countries: Sequence[str]) -> DataFrame:
    columns = ["video_id", "title", "channel_title", "category_id", "publish_time", "views", "likes", "comment_count"]
    parts = [lake.stored(_video_table(c)).select(F.lit(c).alias("country"), *BOOKKEEPING, *columns) for c in countries]
    return reduce(DataFrame.unionByName, parts)


def _video_table(country: str) -> str:
    return f"{VIDEO_TABLE_PREFIX}{country.lower()}videos"


def video_page(lake: Lake, countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """All video reports of every country whose table exists, each worked out for all of them at once."""
    present = [c for c in countries if lake.exists(_video_table(c))]
    if not present:
        return lake.spark.createDataFrame([], f"country string, {PAGE}")
    by = ["country"]
    rows = videos.with_engagement(_video_rows(lake, present))
    named = lake.spark.createDataFrame([(c,) for c in present], "country string")

    def one_row(found: DataFrame, *counts: str) -> DataFrame:
        """``found`` with a row for countries whose table is empty, too."""
        return named.join(found, by, "left").fillna(0, list(counts))

    def long(found: DataFrame, report: str, measures: Sequence[str], label: str | None = None, position: Column | str = "rank"):
        return _long(found, report, measures, label, position, by)

    in_country = lambda *order: F.row_number().over(Window.partitionBy("country").orderBy(*order))
    box = exact_box(rows, "engagement_rate", by)
    beyond = outliers(rows.select(*by, *BOOKKEEPING, "video_id", "engagement_rate"), "engagement_rate", box, by)
    viewed = top_k_per_group(rows.where("views IS NOT NULL"), by, [F.desc("views"), *BOOKKEEPING], 10)
    engaging = top_k_per_group(rows, by, [F.desc_nulls_last("engagement_rate"), *BOOKKEEPING], 10)
    reports = [
        long(one_row(videos.totals(rows, by), "total_videos", "total_views"), "video_totals", ["total_videos", "total_views"], None, F.lit(1)),
        long(one_row(videos.top_category(rows, by), "video_count"), "video_top_category", ["video_count"], "category_name", F.lit(1)),
        long(one_row(videos.avg_engagement(rows, by), "rated_rows"), "video_avg_engagement", ["avg_engagement", "rated_rows"], None, F.lit(1)),
        long(videos.category_stats_by_country(rows), "video_category_stats", ["video_count", "avg_views", "avg_likes", "avg_comments"],
             "category_name", in_country(F.desc("video_count"), "category_name")),
        long(videos.top_channels_per_country(rows), "video_top_channels", ["total_views", "video_count"], "channel_title"),
        long(videos.monthly_trend_by_country(rows), "video_monthly_trend", ["video_count"], "month", in_country("month")),
        long(viewed, "video_top_by_views", ["views"], "title"),
        long(engaging, "video_top_by_engagement", ["engagement_rate"], "title"),
        long(one_row(box, "n"), "video_engagement_box", ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker"], None, F.lit(1)),
        long(rank_rows(beyond, by, ["engagement_rate", *BOOKKEEPING]), "video_engagement_outliers", ["engagement_rate"], "video_id",
             F.col("__rank") + 1),
    ]
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- epidemic

def _renamed(lake: Lake, table: str, label: tuple[str, str], measures: dict[str, str]) -> DataFrame:
    """A stored table under the reports' column names; absent columns and values that are no numbers are NULL."""
    stored = lake.stored(table)
    types = dict(stored.dtypes)

    def number(name: str) -> Column:
        if types.get(name) in ("bigint", "double"):
            return name_col(name)
        return as_double(name_col(name)) if types.get(name) == "string" else F.lit(None).cast("double")

    text = name_col(label[0]) if label[0] in types else F.lit(None)
    return stored.select(*BOOKKEEPING, text.cast("string").alias(label[1]), *[number(c).alias(n) for c, n in measures.items()])


def covid_page(lake: Lake) -> DataFrame:
    """Totals, top countries, outcome rates and daily trends of the stored epidemic tables."""
    reports = [lake.spark.createDataFrame([], PAGE)]
    if lake.exists(COUNTRY_TABLE):
        countries = _renamed(lake, COUNTRY_TABLE, ("Country/Region", "country_region"), COUNTRY_MEASURES)
        sums = list(COUNTRY_MEASURES.values())
        reports += [
            _long(epidemic.global_totals(countries), "covid_global_totals", sums[:-1], None, F.lit(1)),
            _long(epidemic.top_countries(countries, ties=BOOKKEEPING), "covid_top_countries", [*sums, "cases_per_population"], "country_region"),
            _long(epidemic.outcome_rates(countries, ties=BOOKKEEPING), "covid_outcome_rates", ["recovery_rate", "death_rate"], "country_region"),
        ]
    if lake.exists(DAY_TABLE):
        days = epidemic.daily_trends(_renamed(lake, DAY_TABLE, ("Date", "report_date"), DAY_MEASURES))
        reports.append(_long(days, "covid_daily_trends", list(DAY_MEASURES.values()), "date",
                             F.row_number().over(Window.orderBy(F.asc_nulls_last("date")))))  # one row per date
    return reduce(DataFrame.unionByName, reports)


def query_lake_video_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_page(refreshed_lake(spark, data_dir)[0])


def query_lake_covid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return covid_page(refreshed_lake(spark, data_dir)[0])
