"""Every report with a SQL statement of its result is compared with DuckDB over the same tables."""

import duckdb
import pytest

from tests.conftest import duck_rows, spark_rows
from trendlake.plans import epidemic, loads, profiling, spread, videos

RAW = ["trend_rows", "landing_files", "region_reports", "day_totals", "county_daily", "province_daily"]

CASES = [
    (videos.query_video_country_overlap, videos.COUNTRY_OVERLAP_SQL),
    (epidemic.query_covid_country_daily, epidemic.COUNTRY_DAILY_SQL),
    (videos.query_videos_for_country, videos.VIDEOS_FOR_COUNTRY_SQL),
    (videos.query_video_category_label, videos.CATEGORY_LABEL_SQL),
    (videos.query_video_totals, videos.VIDEO_TOTALS_SQL),
    (videos.query_video_top_category, videos.TOP_CATEGORY_SQL),
    (videos.query_video_engagement_rate, videos.ENGAGEMENT_RATE_SQL),
    (videos.query_video_avg_engagement, videos.AVG_ENGAGEMENT_SQL),
    (videos.query_video_category_stats, videos.CATEGORY_STATS_SQL),
    (videos.query_video_top_channels, videos.TOP_CHANNELS_SQL),
    (videos.query_video_monthly_trend, videos.MONTHLY_TREND_SQL),
    (videos.query_video_top_by_views, videos.TOP_BY_VIEWS_SQL),
    (videos.query_video_top_by_engagement, videos.TOP_BY_ENGAGEMENT_SQL),
    (videos.query_video_engagement_box, videos.ENGAGEMENT_BOX_SQL),
    (videos.query_video_engagement_outliers, videos.ENGAGEMENT_OUTLIERS_SQL),
    (videos.query_video_country_summary, videos.COUNTRY_SUMMARY_SQL),
    (videos.query_video_category_stats_by_country, videos.CATEGORY_STATS_BY_COUNTRY_SQL),
    (videos.query_video_top_channels_per_country, videos.TOP_CHANNELS_PER_COUNTRY_SQL),
    (videos.query_video_monthly_trend_by_country, videos.MONTHLY_TREND_BY_COUNTRY_SQL),
    (videos.query_video_top_by_views_per_country, videos.TOP_BY_VIEWS_PER_COUNTRY_SQL),
    (videos.query_video_engagement_box_by_country, videos.ENGAGEMENT_BOX_BY_COUNTRY_SQL),
    (videos.query_video_latest_stats, videos.LATEST_VIDEO_STATS_SQL),
    (videos.query_video_category_stats_merged, videos.CATEGORY_STATS_MERGED_SQL),
    (videos.query_merge_video_loads, videos.MERGE_VIDEO_LOADS_SQL),
    (loads.query_merge_region_reports, loads.MERGE_REGION_REPORTS_SQL),
    (loads.query_merge_day_totals, loads.MERGE_DAY_TOTALS_SQL),
    (loads.query_merge_county_daily, loads.MERGE_COUNTY_DAILY_SQL),
    (loads.query_merge_province_daily, loads.MERGE_PROVINCE_DAILY_SQL),
    (loads.query_merge_province_daily_null_match, loads.MERGE_PROVINCE_DAILY_NULL_MATCH_SQL),
    (loads.query_upsert_region_reports_latest, loads.UPSERT_REGION_REPORTS_SQL),
    (loads.query_upsert_day_totals_latest, loads.UPSERT_DAY_TOTALS_SQL),
    (loads.query_union_loads, loads.UNION_LOADS_SQL),
    (loads.query_distinct_rows, loads.DISTINCT_DAY_TOTALS_SQL),
    (loads.query_anti_join_earlier, loads.ANTI_JOIN_EARLIER_SQL),
    (loads.query_superseded_rows, loads.SUPERSEDED_ROWS_SQL),
    (epidemic.query_covid_global_totals, epidemic.GLOBAL_TOTALS_SQL),
    (epidemic.query_covid_global_totals_latest, epidemic.GLOBAL_TOTALS_LATEST_SQL),
    (epidemic.query_covid_daily_trends, epidemic.DAILY_TRENDS_SQL),
    (epidemic.query_covid_top_countries, epidemic.TOP_COUNTRIES_SQL),
    (epidemic.query_covid_top_countries_latest, epidemic.TOP_COUNTRIES_LATEST_SQL),
    (epidemic.query_covid_outcome_rates, epidemic.OUTCOME_RATES_SQL),
    (epidemic.query_covid_country_report, epidemic.COUNTRY_REPORT_SQL),
    (profiling.query_table_row_counts, profiling.TABLE_ROW_COUNTS_SQL),
    (videos.query_video_trending_days, videos.TRENDING_DAYS_SQL),
    (epidemic.query_covid_continent_totals, epidemic.CONTINENT_TOTALS_SQL),
    (spread.query_video_country_spread, spread.COUNTRY_SPREAD_SQL),
    (spread.query_video_tag_report, spread.TAG_REPORT_SQL),
]


def _duck(folder: str):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__.removeprefix("query_") for c in CASES])
def test_report_matches_sql(spark, folder, query, sql):
    con = _duck(folder)
    assert spark_rows(query(spark, folder)) == duck_rows(con, sql)
