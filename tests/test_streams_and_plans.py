"""Stream jobs against their batch reports, restarts, and the physical plans of the hot queries."""

from pyspark.sql import functions as F

from tests.conftest import spark_rows
from trendlake.plans import epidemic, loads, videos
from trendlake.streaming import trends as S


def _by_load(spark, df, dest):
    df.repartition("load_no").write.partitionBy("load_no").parquet(dest)
    return spark.read.parquet(dest).schema


def test_monthly_stream_equals_batch_and_survives_restart(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/trend_rows.parquet")
    loads_present = sorted(r[0] for r in rows.select("load_no").distinct().collect())
    cut = loads_present[len(loads_present) // 2]
    src = str(tmp_path / "src")
    schema = _by_load(spark, rows.where(F.col("load_no") <= cut), src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    S.run_monthly_trend_stream(spark, src, schema, out, ckpt, files_per_batch=3)
    rows.where(F.col("load_no") > cut).repartition("load_no").write.mode("append").partitionBy("load_no").parquet(src)
    S.run_monthly_trend_stream(spark, src, schema, out, ckpt, files_per_batch=5)
    S.run_monthly_trend_stream(spark, src, schema, out, ckpt, files_per_batch=5)
    assert spark_rows(S.read_monthly_trend(spark, out)) == spark_rows(videos.monthly_trend_by_country(rows))
    target = str(tmp_path / "compacted")
    S.compact(spark, out, ["country", "month"], target)
    assert spark_rows(spark.read.parquet(target)) == spark_rows(videos.monthly_trend_by_country(rows))


def test_daily_stream_equals_upsert_report(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/day_totals.parquet")
    src = str(tmp_path / "src")
    schema = _by_load(spark, rows, src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    S.run_daily_totals_stream(spark, src, schema, out, ckpt, files_per_batch=4)
    expected = epidemic.daily_trends(loads.merge_day_totals(rows, keep="last"))
    assert spark_rows(S.read_daily_trends(spark, out, rows.columns)) == spark_rows(expected)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_and_columns_reach_the_scan(spark, sf001):
    df = videos.query_video_totals(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,US)]" in plan
    assert "ReadSchema: struct<country:string,views:bigint>" in plan


def test_top_k_without_full_sort_and_no_python(spark, sf001):
    plan = videos.query_video_top_by_views(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan
    for q in (videos.query_video_engagement_box_by_country, videos.query_merge_video_loads,
              videos.query_video_country_summary):
        text = q(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_csv_parsing_stays_in_the_jvm(spark, sf001):
    from trendlake.plans import ingest as I

    for q in (I.query_parse_video_files, I.query_parse_corona_cells, I.query_infer_csv_column_types):
        text = q(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_keyed_merge_limits_before_the_shuffle(spark, sf001):
    plan = videos.query_merge_video_loads(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_merge_laws(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/county_daily.parquet")
    once = loads.merge_county_daily(rows)
    assert spark_rows(loads.merge_county_daily(once)) == spark_rows(once)
    assert spark_rows(loads.merge_county_daily(rows.repartition(7, "deaths"))) == spark_rows(once)
    keyed = once.where(F.col("admin2").isNotNull() & F.col("province_state").isNotNull()
                       & F.col("report_date").isNotNull())
    key = ["admin2", "province_state", "report_date"]
    assert keyed.count() == keyed.select(*key).distinct().count()
    every_key = rows.dropna(subset=key).select(*key).distinct()
    assert spark_rows(keyed.select(*key)) == spark_rows(every_key)


def test_superseded_plus_kept_cover_all_positions(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/trend_rows.parquet")
    sup = loads.query_superseded_rows(spark, sf001).select("load_no", "source_file", "row_no")
    kept = videos.merge_video_rows(rows).where(F.col("video_id").isNotNull()).select("load_no", "source_file", "row_no")
    allpos = rows.where(F.col("video_id").isNotNull()).select("load_no", "source_file", "row_no").distinct()
    assert spark_rows(sup.unionByName(kept)) == spark_rows(allpos)


def test_landing_stream_restart_gives_same_tables(spark, sf0001, tmp_path):
    from trendlake.plans.lake import Lake
    from trendlake.streaming import files as SF

    files = spark.read.parquet(f"{sf0001}/landing_files.parquet")
    loads_present = sorted(r[0] for r in files.select("load_no").distinct().collect())
    cut = loads_present[len(loads_present) // 2]
    src = str(tmp_path / "src")
    schema = _by_load(spark, files.where(F.col("load_no") <= cut), src)
    lake = Lake(spark, "t_stream_restart", str(tmp_path / "lake"))
    ckpt = str(tmp_path / "ckpt")
    SF.run_landing_stream(spark, src, schema, lake, "youtube", ckpt, files_per_batch=2)
    files.where(F.col("load_no") > cut).repartition("load_no").write.mode("append").partitionBy("load_no").parquet(src)
    SF.run_landing_stream(spark, src, schema, lake, "youtube", ckpt, files_per_batch=3)
    once = Lake(spark, "t_stream_once", str(tmp_path / "once"))
    src2 = str(tmp_path / "src2")
    _by_load(spark, files, src2)
    SF.run_landing_stream(spark, src2, schema, once, "youtube", str(tmp_path / "ckpt2"), files_per_batch=50)
    assert spark_rows(SF.folder_tables(lake, "youtube")) == spark_rows(SF.folder_tables(once, "youtube"))
    for name in once.names():
        assert spark_rows(lake.read(name)) == spark_rows(once.read(name))


def test_covid_stream_judges_files_of_existing_tables_by_stored_columns(spark, tmp_path):
    import datetime as dt

    from trendlake.plans.lake import Lake
    from trendlake.streaming import files as SF

    schema = ("file_id bigint, site string, folder string, file_name string, path string, load_no bigint, "
              "modified_at timestamp, requested_table string, size_bytes bigint, content binary")

    def row(fid, load, content):  # made-up epidemic files for the test
        path = f"/landing/s/corona/load-{load:03d}/day_wise.csv"
        return (fid, "s", "corona", "day_wise.csv", path, load, dt.datetime(2020, 1, 1), None, len(content),
                bytearray(content))

    first = [row(1, 1, b"Date,New cases\n2020-01-01,1\n")]
    later = [row(2, 2, b"Date,Deaths\n2020-01-02,5\n"), row(3, 2, b"New cases,Date\n7,2020-01-03\n")]
    src = str(tmp_path / "src")
    spark.createDataFrame(first, schema).write.partitionBy("load_no").parquet(src)
    read_schema = spark.read.parquet(src).schema
    lake = Lake(spark, "t_stream_judge", str(tmp_path / "lake"))
    ckpt = str(tmp_path / "ckpt")
    SF.run_landing_stream(spark, src, read_schema, lake, "corona", ckpt)
    spark.createDataFrame(later, schema).write.mode("append").partitionBy("load_no").parquet(src)
    SF.run_landing_stream(spark, src, read_schema, lake, "corona", ckpt)
    got = sorted((r["Date"], r["New cases"]) for r in lake.read("day_wise").collect())
    assert got == [("2020-01-01", 1), ("2020-01-03", 7)]
