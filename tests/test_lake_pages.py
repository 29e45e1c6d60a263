"""Analytics pages over loaded tables, loads taken back, and delivered category names.

All file contents here are made up for the tests.
"""

import pytest

from tests.conftest import spark_rows
from tests.test_landing_files import VIDEO_HEADER, landing, video_line
from trendlake.operators.merge import superseded_rows
from trendlake.plans import ingest as I
from trendlake.plans.categories import category_mapping
from trendlake.plans.lake import STATUS_TABLE, Lake
from trendlake.plans.lake_reports import covid_page, video_page


def videos_file(*lines):
    return "\n".join([VIDEO_HEADER, *lines, ""]).encode()


def test_pages_after_a_refresh(spark):
    countries = b"Country/Region,TotalCases,TotalDeaths,Population\nWorld,3000,30,\nA,2000,20,4000\nB,500,NA,1000\n"
    days = b"Date,New cases,New deaths\n2020-01-02,5,x\n2020-01-01,3,1\n"
    files = landing(spark, [
        (1, "corona", "worldometer_data.csv", 1, countries), (2, "corona", "day_wise.csv", 1, days),
        (3, "youtube", "USvideos.csv", 1, videos_file(video_line("a", "A", "10"), video_line("b", "B", "40"), video_line("c", "C", "NA"))),
        (4, "youtube", "GBvideos.csv", 1, videos_file())])
    lake = Lake.fresh(spark)
    I.refresh(spark, files, lake)
    got = {(r.report, r.position, r.label, r.measure): r.value for r in covid_page(lake).collect()}
    assert got["covid_global_totals", 1, None, "total_cases"] == 5500 and got["covid_global_totals", 1, None, "active_cases"] is None
    assert got["covid_top_countries", 1, "A", "cases_per_population"] == 50 and got["covid_top_countries", 2, "B", "total_deaths"] is None
    assert got["covid_outcome_rates", 1, "World", "death_rate"] == 1 and ("covid_outcome_rates", 3, "B", "death_rate") not in got
    assert got["covid_daily_trends", 1, "2020-01-01", "new_deaths"] == 1 and got["covid_daily_trends", 2, "2020-01-02", "new_deaths"] is None
    page = {(r.country, r.report, r.position, r.label, r.measure): r.value for r in video_page(lake).collect()}
    assert page["US", "video_totals", 1, None, "total_videos"] == 3 and page["US", "video_totals", 1, None, "total_views"] == 50
    assert page["US", "video_top_by_views", 1, "B", "views"] == 40 and ("US", "video_top_by_views", 3, "C", "views") not in page
    assert page["US", "video_top_by_engagement", 1, "A", "engagement_rate"] == 20
    assert page["US", "video_engagement_box", 1, None, "median"] == 12.5
    assert {k[1:]: v for k, v in page.items() if k[0] == "GB"} == {
        ("video_totals", 1, None, "total_videos"): 0, ("video_totals", 1, None, "total_views"): 0,
        ("video_top_category", 1, None, "video_count"): 0, ("video_avg_engagement", 1, None, "avg_engagement"): None,
        ("video_avg_engagement", 1, None, "rated_rows"): 0, ("video_engagement_box", 1, None, "n"): 0,
        **{("video_engagement_box", 1, None, m): None for m in ("q1", "median", "q3", "lower_whisker", "upper_whisker")}}
    assert covid_page(Lake.fresh(spark)).count() == video_page(Lake.fresh(spark)).count() == 0


def contents(lake):
    return {name: (sorted(lake.stored(name).columns), spark_rows(lake.stored(name))) for name in lake.names()}


def test_a_withdrawn_load_leaves_what_the_other_loads_give(spark):
    from pyspark.sql import functions as F

    files = landing(spark, [
        (1, "youtube", "USvideos.csv", 1, videos_file(video_line("a", "first"), video_line("b"))),
        (2, "youtube", "USvideos.csv", 2, videos_file(video_line("a", "second"), video_line("c"))),
        (3, "youtube", "USvideos.csv", 3, videos_file(video_line("a", "third"))),
        (4, "corona", "day_wise.csv", 1, b"Date,x\n2020-01-01,1\n"), (5, "corona", "day_wise.csv", 2, b"Date,y\n2020-01-01,2\n"),
        (6, "corona", "only.csv", 1, b"Date,Country/Region\n2020-01-01,A\n"), (7, "corona", "day_wise.csv", 4, b"no key\n1\n")])
    lake, expected = Lake.fresh(spark), Lake.fresh(spark)
    I.refresh(spark, files, lake)
    I.refresh(spark, files.where("load_no != 1"), expected)
    I.withdraw_load(spark, files, lake)
    assert contents(lake) == contents(expected) and "only" not in lake.names()
    summary = lambda of: spark_rows(I.lake_summary(of, of.stored(STATUS_TABLE)))
    assert summary(lake) == summary(expected)
    for again in (lambda: I.withdraw_load(spark, files, lake, 1), lambda: I.refresh(spark, files, lake),
                  lambda: I.withdraw_load(spark, files, lake, 4)):
        again()
        assert contents(lake) == contents(expected)
    assert lake.stored(STATUS_TABLE).where(F.col("load_no") == 1).select("status").distinct().first()[0] == I.WITHDRAWN


@pytest.mark.parametrize("latest,name", [(b'{"items": [{"id": "1", "title": "New"}, {"id": "1", "title": "Twice"}, {"id": "2"}, 5]}', "New"),
                                         (b'{"items": 3}', "Old"), (b"{", "Old"), (b'{"items": [], "x": "\xff"}', "Old"),
                                         (b'{"items": []}', "Film & Animation")])
def test_category_names_of_the_latest_valid_file(spark, latest, name):
    files = landing(spark, [(1, "youtube", "US_category_id.json", 1, b'{"items": [{"id": "1", "title": "Old"}]}'),
                            (2, "youtube", "US_category_id.json", 2, latest), (3, "youtube", "us_category_id.json", 3, b'{"items": []}')])
    trends = spark.createDataFrame([("US", 1, "a"), ("US", 1, "a"), ("US", 2, None), ("US", None, "b")],
                                   "country string, category_id bigint, video_id string")
    got = {r.category_id: (r.category_name, r.from_file, r.video_count) for r in category_mapping(trends, files).collect()}
    assert got == {1: (name, name in ("New", "Old"), 2), 2: ("Autos & Vehicles", False, 0), None: ("unknown", False, 1)}


def test_a_hot_key_is_split_when_it_is_joined_back(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 60000, 1, 8).selectExpr("id AS load_no", "id AS row_no", "IF(id % 2 = 0, 0, id) AS k")
        found = superseded_rows(rows, ["k"]).where("row_no >= 0")
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
