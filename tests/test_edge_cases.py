"""Hand-built rows with the awkward cases of each report."""

import pytest
from pyspark.sql import functions as F

from trendlake.operators.merge import distinct_rows, merge_by_key, union_by_name
from trendlake.operators.quantiles import exact_box, outliers
from trendlake.plans import epidemic, videos

TREND_SCHEMA = ("load_no bigint, source_file string, row_no bigint, country string, video_id string, "
                "title string, channel_title string, category_id bigint, publish_time string, views bigint, "
                "likes bigint, comment_count bigint")


def trends(spark, rows):
    return spark.createDataFrame(rows, TREND_SCHEMA)


def test_engagement_rate_nulls_and_zero_views(spark):
    rows = [(1, "USvideos.csv", i, "US", f"v{i}", "t", "c", 1, "2018-01-01T00:00:00.000Z", v, lk, cm)
            for i, (lk, cm, v) in enumerate([(1, 1, 10), (0, 0, 0), (5, 0, 0), (30, 10, 1000), (None, 1, 5)])]
    df = trends(spark, rows)
    rates = {r.row_no: r.engagement_rate for r in videos.engagement_rates(df).collect()}
    assert rates == {0: 20.0, 1: None, 2: None, 3: 4.0, 4: None}
    avg = videos.avg_engagement(df).first()
    assert avg.avg_engagement == pytest.approx(12.0) and avg.rated_rows == 2


def test_category_labels_share_and_fallbacks(spark):
    rows = [(1, "f", i, "US", f"v{i}", "t", "c", cid, "x", 1, 1, 1) for i, cid in enumerate([23, 34, 99, None])]
    stats = {r.category_name: r.video_count for r in videos.category_stats(trends(spark, rows)).collect()}
    assert stats == {"Comedy": 2, "99": 1, "unknown": 1}
    top = videos.top_category(trends(spark, rows)).first()
    assert (top.category_name, top.video_count) == ("Comedy", 2)


def test_top_category_of_no_rows(spark):
    top = videos.top_category(trends(spark, [])).collect()
    assert [(r.category_name, r.video_count) for r in top] == [(None, 0)]


def test_months_as_written_and_unreadable(spark):
    times = ["2017-11-30T23:13:01.000Z", "junk", None, "", "2018-02-30T10:00:00.000Z", "2018-13-01T00:00:00Z",
             "30/11/2017", "2018-01-05T10:00:00"]
    rows = [(1, "f", i, "US", f"v{i}", "t", "c", 1, t, 1, 1, 1) for i, t in enumerate(times)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.month: r.video_count for r in videos.monthly_trend(trends(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {"2017-11": 1, "2018-01": 1, "NaT": 6}


def test_box_plot_example(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 100]] + [(None,)], "v double")
    b = exact_box(df, "v").first()
    assert (b.n, b.q1, b.median, b.q3, b.lower_whisker, b.upper_whisker) == (8, 2.5, 4.5, 6.5, 1.0, 7.0)
    out = [r.v for r in outliers(df, "v", exact_box(df, "v")).collect()]
    assert out == [100.0]


def test_box_of_one_and_of_none(spark):
    one = exact_box(spark.createDataFrame([(3.0,)], "v double"), "v").first()
    assert (one.n, one.q1, one.median, one.q3, one.lower_whisker, one.upper_whisker) == (1, 3.0, 3.0, 3.0, 3.0, 3.0)
    none = exact_box(spark.createDataFrame([(None,)], "v double"), "v").collect()
    assert [(r.n, r.q1, r.upper_whisker) for r in none] == [(0, None, None)]


def test_box_groups_spread_over_many_partitions(spark):
    rows = [("a", float(i)) for i in range(1000)] + [("b", float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(13)
    got = {r.g: (r.n, r.q1, r.median, r.q3) for r in exact_box(df, "v", ["g"]).collect()}
    assert got["a"] == (1000, 249.5 - 0.0, 499.5, 749.5)
    assert got["b"] == (7, 1.25, 3.0, 4.75)


COUNTRY_SCHEMA = ("load_no bigint, row_no bigint, country_region string, population bigint, total_cases bigint, "
                  "total_deaths bigint, total_recovered bigint, active_cases bigint")


def test_country_reports_thresholds_world_and_zero_population(spark):
    rows = [(1, 0, "World", 0, 5000, 50, 4000, 950), (1, 1, "A", 0, 1000, 10, 500, 490),
            (1, 2, "B", 1000, 1001, None, 1, 1000), (1, 3, None, 10, 2000, 1, 1, 1), (1, 4, "World ", 100, 10, 0, 0, 0)]
    df = spark.createDataFrame(rows, COUNTRY_SCHEMA)
    top = {r.country_region: r.cases_per_population for r in epidemic.top_countries(df).collect()}
    assert top == {"A": None, "B": pytest.approx(100.1), "World ": 10.0}
    rates = [(r.rank, r.country_region, r.death_rate) for r in epidemic.outcome_rates(df).collect()]
    assert [x[1] for x in sorted(rates)] == ["World", None, "B"]
    assert sorted(rates)[2][2] is None
    tot = epidemic.global_totals(df).first()
    assert tot.total_cases == 9011 and tot.total_deaths == 61


def test_merge_examples(spark):
    stored = [(0, 0, "a", 1), (0, 1, "b", 2), (0, 2, None, 7)]
    incoming = [(1, 0, "b", 20), (1, 1, "c", 3), (1, 2, "c", 30), (1, 3, None, 7), (1, 4, None, 8)]
    df = spark.createDataFrame(stored + incoming, "load_no bigint, row_no bigint, k string, v bigint")

    def kv(out):
        return sorted(((r.k or ""), r.v) for r in out.collect())

    assert kv(merge_by_key(df, ["k"])) == [("", 7), ("", 8), ("a", 1), ("b", 2), ("c", 3)]
    assert kv(merge_by_key(df, ["k"], keep="last")) == [("", 7), ("", 8), ("a", 1), ("b", 20), ("c", 30)]
    assert kv(merge_by_key(df, ["k"], null_keys="match")) == [("", 7), ("a", 1), ("b", 2), ("c", 3)]


def test_distinct_rows_keeps_smallest_position(spark):
    rows = [(2, 5, "x", None), (1, 9, "x", None), (1, 3, "y", 1.0), (3, 0, "y", 1.0), (4, 4, "y", 2.0)]
    df = spark.createDataFrame(rows, "load_no bigint, row_no bigint, d string, m double")
    got = sorted((r.load_no, r.row_no, r.d, r.m) for r in distinct_rows(df).collect())
    assert got == [(1, 3, "y", 1.0), (1, 9, "x", None), (4, 4, "y", 2.0)]


def test_union_by_name_widens_and_checks_columns(spark):
    a = spark.createDataFrame([(1, "x")], "n bigint, s string")
    b = spark.createDataFrame([("y", 2.5)], "s string, n double")
    out = union_by_name(a, b)
    assert dict(out.dtypes)["n"] == "double" and out.count() == 2
    with pytest.raises(ValueError):
        union_by_name(a, spark.createDataFrame([(1,)], "n bigint"))


def test_top_channels_ties_and_null_channel(spark):
    rows = [(1, "f", i, "US", f"v{i}", "t", ch, 1, "x", v, 1, 1)
            for i, (ch, v) in enumerate([("b", 10), ("a", 10), (None, 100), ("c", None), ("a ", 5)])]
    got = [(r.rank, r.channel_title, r.total_views) for r in videos.top_channels(trends(spark, rows), 3).collect()]
    assert got == [(1, "a", 10), (2, "b", 10), (3, "a ", 5)]


def test_top_by_views_ties_by_position_and_repeats(spark):
    rows = [(2, "f", 1, "US", "v1", "t", "c", 1, "x", 50, 1, 1), (1, "f", 7, "US", "v2", "t", "c", 1, "x", 50, 1, 1),
            (1, "f", 7, "US", "v2", "t", "c", 1, "x", 50, 1, 1), (1, "f", 8, "US", "v3", "t", "c", 1, "x", None, 1, 1)]
    got = [(r.rank, r.load_no, r.row_no) for r in videos.top_by_views(trends(spark, rows), 10).collect()]
    assert got == [(1, 1, 7), (2, 1, 7), (3, 2, 1)]


def test_distinct_videos_small_counts_are_exact(spark):
    rows = [(1, "f", i, "US" if i % 2 else "CA", f"v{i % 37}", "t", "c", 1, "x", 1, 1, 1) for i in range(500)]
    got = {r.country: r.approx_videos for r in videos.distinct_videos_approx(trends(spark, rows)).collect()}
    df = trends(spark, rows)
    exact = {r.country: r.n for r in df.groupBy("country").agg(F.countDistinct("video_id").alias("n")).collect()}
    assert got == exact
