"""Landing files built in the test: naming, decoding, CSV parsing, checks and loading into a lake.

All file contents here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlake.plans import ingest as I
from trendlake.plans.lake import STATUS_TABLE, Internal, Lake
from trendlake.sources import landing as L

SCHEMA = ("file_id bigint, site string, folder string, file_name string, path string, load_no bigint, "
          "modified_at timestamp, requested_table string, size_bytes bigint, content binary")

VIDEO_HEADER = ("video_id,trending_date,title,channel_title,category_id,publish_time,tags,views,likes,dislikes,"
                "comment_count,thumbnail_link,comments_disabled,ratings_disabled,video_error_or_removed,description")


def landing(spark, files):
    """files: (file_id, folder, file_name, load_no, content bytes[, requested_table])."""
    rows = []
    for f in files:
        fid, folder, name, load, content = f[:5]
        req = f[5] if len(f) > 5 else None
        rows.append((fid, "site-t", folder, name, f"/landing/site-t/{folder}/load-{load:03d}/{name}", load,
                     dt.datetime(2020, 1, 1), req, len(content), bytearray(content)))
    return spark.createDataFrame(rows, SCHEMA)


def video_line(vid, title="T", views="10", desc="d"):
    return f'{vid},18.01.01,{title},Chan,24,2018-01-01T00:00:00.000Z,[none],{views},1,0,1,u,False,False,False,{desc}'


def test_listing_rules(spark):
    files = landing(spark, [
        (1, "youtube", "USvideos.csv", 1, b"x"), (2, "youtube", "US_category_id.json", 1, b"{}"),
        (3, "youtube", "X.CSV", 1, b"x"), (4, "youtube", "_RUvideos.csv", 1, b"x"), (5, "youtube", "GBvideos.csv", 1, b""),
        (6, "corona", "Day_Wise.csv", 1, b"x"), (7, "upload", "u.csv", 1, b"x", "My_Table"),
        (8, "upload", "v.csv", 1, b"x", "bad name;"), (9, "upload", "w.csv", 1, b"x", ""),
    ])
    got = {r.file_id: r.table_name for r in L.list_files(files).collect()}
    assert got == {1: "youtube_usvideos", 2: None, 3: None, 4: None, 5: None, 6: "day_wise", 7: "my_table",
                   8: None, 9: None}


def test_headers_are_read_without_the_contents(spark, tmp_path):
    table = str(tmp_path / "landing")
    landing(spark, [(1, "youtube", "USvideos.csv", 1, b"a,b\n1,2\n"), (2, "corona", "day_wise.csv", 1, b"Date\n\xe9\n")]).write.parquet(table)
    parsed = I.Refresh(spark.read.parquet(table))
    for found, header in ((parsed.video_parsed, ["a", "b"]), (parsed.covid_parsed, ["Date"])):
        assert [r["header"] for r in found.heads.collect()] == [header]
        assert not any(table in file for file in found.heads.inputFiles())
    assert parsed.covid_parsed.heads.first()["encoding"] is None


def test_quoted_fields_encodings_and_missing_tokens(spark):
    utf8 = (VIDEO_HEADER + "\n" + video_line("a1", title='"He said ""hi"", then\nleft \\"', views="NA") + "\n"
            + video_line("a2", views="null", desc="") + "\n").encode("utf-8")
    latin = (VIDEO_HEADER + "\n" + video_line("b1", title="café") + "\n").encode("latin-1")
    files = landing(spark, [(1, "youtube", "USvideos.csv", 1, utf8), (2, "youtube", "FRvideos.csv", 1, latin)])
    enc = {r.file_id: (r.valid_utf8, r.encoding) for r in L.file_encodings(files).collect()}
    assert enc == {1: (True, "UTF-8"), 2: (False, "ISO-8859-1")}
    parsed = I.parsed_candidates(files, L.VIDEO_FOLDER)
    rows = {r.video_id: r for r in I.video_rows(parsed.lines).collect()}
    assert rows["a1"].title == 'He said "hi", then\nleft \\'
    assert rows["a1"].views is None and rows["a2"].views is None and rows["a2"].description is None
    assert rows["b1"].title == "café" and rows["b1"].views == 10 and rows["b1"].comments_disabled is False


def test_field_count_and_header_only(spark):
    bad = (VIDEO_HEADER + "\n" + video_line("a") + ",extra\n").encode()
    latin_bad = (VIDEO_HEADER + "\n" + video_line("b", title="é") + ",extra\n").encode("latin-1")
    header_only = (VIDEO_HEADER + "\n").encode()
    files = landing(spark, [(1, "youtube", "USvideos.csv", 1, bad), (2, "youtube", "FRvideos.csv", 1, latin_bad),
                            (3, "youtube", "DEvideos.csv", 1, header_only)])
    st = {r.file_id: (r.status, r.row_count) for r in I.video_statuses(I.parsed_candidates(files, "youtube")).collect()}
    assert st == {1: ("failed", 0), 2: ("skipped", 0), 3: ("loaded", 0)}


def test_type_inference(spark):
    content = b"a,b,c,d,e,f\n1,1.5,True,x,NA,1d\n-2,3,false,5, , 5\n"
    files = landing(spark, [(1, "corona", "t.csv", 1, content)])
    types = {r.column_name: (r.non_null, r.data_type)
             for r in I.file_column_types(I.parsed_candidates(files, "corona")).collect()}
    assert types == {"a": (2, "bigint"), "b": (2, "double"), "c": (2, "boolean"), "d": (2, "string"),
                     "e": (1, "string"), "f": (2, "string")}
    assert L.widen(["bigint", "double"]) == "double" and L.widen(["bigint", "boolean"]) == "string"
    assert L.widen([]) == "string"


def test_covid_checks_and_merge(spark, tmp_path):
    first = b"Date,Country/Region,New cases\n2020-01-01,A,1\n2020-01-01,A,1\n2020-01-02,,5\n"
    reordered = b"New cases,Country/Region,Date\n7,A,2020-01-01\n9,B,2020-01-01\n"
    no_key = b"Date,New cases\n2020-01-01,3\n"
    other_cols = b"Date,Country/Region,Deaths\n2020-01-01,C,1\n"
    invalid = b"Date,Country/Region,New cases\n2020-01-01,caf\xe9,1\n"
    files = landing(spark, [
        (1, "corona", "full_grouped.csv", 1, first), (2, "corona", "full_grouped.csv", 2, reordered),
        (3, "corona", "full_grouped.csv", 3, no_key), (4, "corona", "full_grouped.csv", 4, other_cols),
        (5, "corona", "full_grouped.csv", 5, invalid),
    ])
    check = {r.file_id: (r.status, list(r.missing_keys)) for r in
             I.header_check(I.parsed_candidates(files, "corona")).collect()}
    assert check == {1: ("first", []), 2: ("reordered", []), 3: ("missing_key", ["Country/Region"]),
                     4: ("different", []), 5: ("same", [])}
    lake = Lake(spark, "t_covid_lake", str(tmp_path / "lake"))
    status = {r.file_id: r.status for r in I.refresh(spark, files, lake).collect()}
    assert status == {1: "loaded", 2: "loaded", 3: "rejected", 4: "rejected", 5: "failed"}
    got = sorted(tuple(r) for r in lake.read("full_grouped").collect())
    assert got == [("2020-01-01", "A", 1), ("2020-01-01", "B", 9), ("2020-01-02", None, 5)]


def test_first_load_keeps_repeats_and_reload_merges(spark, tmp_path):
    content = (VIDEO_HEADER + "\n" + video_line("a") + "\n" + video_line("a") + "\n" + video_line("b") + "\n").encode()
    files = landing(spark, [(1, "youtube", "USvideos.csv", 1, content)])
    lake = Lake(spark, "t_video_lake", str(tmp_path / "lake"))
    I.refresh(spark, files, lake)
    assert lake.read("youtube_usvideos").count() == 3
    again = landing(spark, [(1, "youtube", "USvideos.csv", 1, content), (2, "youtube", "USvideos.csv", 2, content)])
    I.refresh(spark, again, lake)
    assert sorted(r.video_id for r in lake.read("youtube_usvideos").collect()) == ["a", "b"]


def test_refresh_resume_equals_single_pass(spark, sf0001, tmp_path):
    files = spark.read.parquet(f"{sf0001}/landing_files.parquet")
    whole = Lake(spark, "t_whole", str(tmp_path / "whole"))
    I.refresh(spark, files, whole)
    parts = Lake(spark, "t_parts", str(tmp_path / "parts"))
    loads = sorted(r[0] for r in files.select("load_no").distinct().collect())
    I.refresh(spark, files, parts, until_load=loads[len(loads) // 2])
    I.refresh(spark, files, parts)
    I.refresh(spark, files, parts)

    def state(lake):
        return {n: sorted(map(repr, lake.read(n).collect())) for n in lake.names()}

    assert state(whole) == state(parts)


def test_import_and_drop(spark, tmp_path):
    files = landing(spark, [
        (1, "upload", "a.csv", 1, b"x,y\n1,a\n2,b\n", "Tbl"), (2, "upload", "b.csv", 2, b"x,y\n3,c\n", "tbl"),
        (3, "upload", "c.csv", 3, b"x,y\n3,c,9\n", "other"), (4, "upload", "d.csv", 4, b"x\n1\n", "no-good"),
    ])
    lake = Lake(spark, "t_upload_lake", str(tmp_path / "lake"))
    st = {r.file_id: (r.table_name, r.status, r.row_count) for r in I.import_uploads(spark, files, lake).collect()}
    assert st == {1: ("tbl", "created", 2), 2: ("tbl", "created", 1), 3: ("other", "failed", 0),
                  4: (None, "invalid_name", 0)}
    assert [tuple(r) for r in lake.read("tbl").collect()] == [(3, "c")]
    assert lake.names() == ["tbl"]
    with pytest.raises(ValueError):
        lake.drop("tbl; DROP")
    assert lake.drop("TBL") and lake.names() == []
    with pytest.raises(ValueError):
        lake.drop("tbl", if_exists=False)


def test_recover_drops_what_was_never_published(spark, tmp_path):
    lake = Lake(spark, "t_recover", str(tmp_path / "lake"))
    lake.replace("a", spark.createDataFrame([(1,)], "x int"))
    # stopped before the new rows were shown
    spark.createDataFrame([(2,)], "x int").write.saveAsTable(lake.ident(Internal(lake.new_data("a"))))
    assert [r.x for r in lake.read("a").collect()] == [1]
    lake.recover()
    assert lake.names() == ["a"] and [r.x for r in lake.read("a").collect()] == [1]
    assert spark.sql("SHOW TABLES IN t_recover").count() == 2  # the view and its data


def test_append_path_with_many_loads_nulls_and_copies(spark, tmp_path):
    covid = [
        b"Date,Country/Region,New cases\n2020-01-01,A,1\n2020-01-01,A,1\n,B,2\n,B,2\n",
        b"Date,Country/Region,New cases\n2020-01-01,A,9\n2020-01-02,A,3\n,B,2\n,B,7\n",
        b"New cases,Country/Region,Date\n4,C,2020-01-01\n5,A,2020-01-02\n7,B,\n8,,2020-01-03\n8,,2020-01-03\n",
        b"Date,Country/Region,New cases\n2020-01-03,,8\n2020-01-04,D,NA\n",
    ]
    video = [
        (VIDEO_HEADER + "\n" + video_line("a") + "\n" + video_line("a") + "\n").encode(),
        (VIDEO_HEADER + "\n" + video_line("a", views="99") + "\n" + video_line("b") + "\n").encode(),
        (VIDEO_HEADER + "\n" + video_line("", views="1") + "\n" + video_line("", views="1") + "\n"
         + video_line("c") + "\n").encode(),
    ]
    rows = [(i + 1, "corona", "full_grouped.csv", i + 1, c) for i, c in enumerate(covid)]
    rows += [(10 + i, "youtube", "USvideos.csv", i + 1, c) for i, c in enumerate(video)]
    files = landing(spark, rows)
    stepwise = Lake(spark, "t_many_stepwise", str(tmp_path / "s"))
    for load in (1, 2, 3, 4):
        I.refresh(spark, files, stepwise, until_load=load)
    at_once = Lake(spark, "t_many_once", str(tmp_path / "o"))
    I.refresh(spark, files, at_once)
    for name in ("full_grouped", "youtube_usvideos"):
        assert sorted(map(repr, stepwise.read(name).collect())) == sorted(map(repr, at_once.read(name).collect()))
    got = sorted((r["Date"] or "", r["Country/Region"] or "", r["New cases"]) for r in stepwise.read("full_grouped").collect())
    assert got == [("", "B", 2), ("", "B", 7), ("2020-01-01", "A", 1), ("2020-01-01", "C", 4),
                   ("2020-01-02", "A", 3), ("2020-01-03", "", 8), ("2020-01-04", "D", None)]
    assert sorted((r.video_id or "", r.views) for r in stepwise.read("youtube_usvideos").collect()) == [
        ("", 1), ("a", 10), ("b", 10), ("c", 10)]


def test_headers_with_slashes_spaces_and_dots_survive_load_merge_and_append(spark, tmp_path):
    loads = [b"Date,Country/Region,New cases,Tot.x\n2020-01-01,A,1,0.5\n2020-01-01,A,1,0.5\n",
             b"Date,Country/Region,New cases,Tot.x\n2020-01-01,A,2,1.5\n2020-01-02,B,3,2.5\n",
             b"Tot.x,Country/Region,New cases,Date\n9.5,C,4,2020-01-03\n1.5,A,9,2020-01-02\n"]
    files = landing(spark, [(i + 1, "corona", "full_grouped.csv", i + 1, c) for i, c in enumerate(loads)])
    lake = Lake(spark, "t_odd_names", str(tmp_path / "lake"))
    I.refresh(spark, files, lake)
    df = lake.read("full_grouped")
    assert df.columns == ["Date", "Country/Region", "New cases", "Tot.x"]
    assert sorted(tuple(r) for r in df.collect()) == [("2020-01-01", "A", 1, 0.5), ("2020-01-02", "A", 9, 1.5),
                                                       ("2020-01-02", "B", 3, 2.5), ("2020-01-03", "C", 4, 9.5)]
    over = {r.column_name: r.data_type for r in lake.overview().collect()}
    assert over == {"Date": "string", "Country/Region": "string", "New cases": "bigint", "Tot.x": "double"}


def test_byte_order_mark_is_not_part_of_the_first_header(spark):
    content = "\ufeff".encode() + (VIDEO_HEADER + "\n" + video_line("a") + "\n").encode()
    files = landing(spark, [(1, "youtube", "USvideos.csv", 1, content)])
    parsed = I.parsed_candidates(files, L.VIDEO_FOLDER)
    assert [r.video_id for r in I.video_rows(parsed.lines).collect()] == ["a"]
    assert L.file_encodings(files).first().chars == len(content.decode("utf-8"))


def test_ingest_one_load_of_one_folder(spark, tmp_path):
    files = landing(spark, [
        (1, "corona", "day_wise.csv", 1, b"Date,New cases\n2020-01-01,1\n2020-01-01,1\n"),
        (2, "corona", "day_wise.csv", 2, b"Date,New cases\n2020-01-01,5\n2020-01-02,2\n"),
        (3, "corona", "other.csv", 2, b"Date,New cases\n2020-01-01,5\n"),
        (4, "youtube", "USvideos.csv", 2, (VIDEO_HEADER + "\n" + video_line("a") + "\n").encode()),
    ])
    lake = Lake(spark, "t_one_load", str(tmp_path / "lake"))
    got = {r.file_id: (r.table_name, r.status, r.row_count) for r in
           I.ingest_folder(spark, files, "corona", 2, lake).collect()}
    assert got == {2: ("day_wise", "loaded", 2), 3: ("other", "rejected", 0)}
    assert sorted(tuple(r) for r in lake.read("day_wise").collect()) == [("2020-01-01", 1), ("2020-01-02", 2)]
    assert lake.names() == ["day_wise"]


def test_latest_load_with_a_candidate_is_merged_into_earlier_ones(spark, tmp_path):
    day = lambda n: f"Date,New cases\n2020-01-0{n},{n}\n2020-01-0{n + 1},9\n".encode()
    video = lambda *ids: "\n".join([VIDEO_HEADER, *map(video_line, ids), ""]).encode()
    files = landing(spark, [
        (1, "youtube", "USvideos.csv", 1, b""), (2, "corona", "day_wise.csv", 2, day(1)), (3, "youtube", "USvideos.csv", 2, video("a")),
        (4, "corona", "day_wise.csv", 3, day(2)), (5, "youtube", "USvideos.csv", 4, video("a", "b")),
        (6, "corona", "day_wise.csv", 5, b""), (7, "youtube", "notes.txt", 6, b"x"),
    ])
    for folder, file_id, table, rows in (("corona", 4, "day_wise", 3), ("youtube", 5, "youtube_usvideos", 2)):
        lake = Lake(spark, f"t_latest_{folder}", str(tmp_path / folder))
        got = I.ingest_folder(spark, files, folder, lake=lake).collect()
        assert [(r.file_id, r.status, r.row_count) for r in got] == [(file_id, "loaded", 2)]
        assert lake.read(table).count() == rows


def test_folders_of_one_load_may_come_in_separate_runs(spark, tmp_path):
    lake = Lake(spark, "t_two_folders", str(tmp_path / "lake"))
    I.refresh(spark, landing(spark, [(1, "corona", "day_wise.csv", 7, b"Date,New cases\n2020-01-01,1.5\n")]), lake)
    I.refresh(spark, landing(spark, [(2, "youtube", "USvideos.csv", 7, (VIDEO_HEADER + "\n" + video_line("a") + "\n").encode())]), lake)
    assert lake.names() == ["day_wise", "youtube_usvideos"]
    # Whole numbers that arrive later leave the stored fractions alone; other columns are rejected.
    status = I.refresh(spark, landing(spark, [
        (3, "corona", "day_wise.csv", 8, b"Date,New cases\n2020-01-02,2\n"),
        (4, "corona", "day_wise.csv", 9, b"Date,New cases,Extra\n2020-01-03,3,1\n")]), lake)
    assert {r.file_id: r.status for r in status.collect()} == {3: "loaded", 4: "rejected"}
    assert sorted(tuple(r) for r in lake.read("day_wise").collect()) == [("2020-01-01", 1.5), ("2020-01-02", 2.0)]
    # An earlier load that arrives late wins its keys.
    I.refresh(spark, landing(spark, [(5, "corona", "day_wise.csv", 6, b"Date,New cases\n2020-01-02,9\n")]), lake)
    assert sorted(tuple(r) for r in lake.read("day_wise").collect()) == [("2020-01-01", 1.5), ("2020-01-02", 9.0)]


def test_a_run_without_new_files_parses_nothing(spark, tmp_path, monkeypatch):
    files = landing(spark, [(1, "corona", "day_wise.csv", 1, b"Date,New cases\n2020-01-01,1\n")])
    lake = Lake(spark, "t_nothing_new", str(tmp_path / "lake"))
    I.refresh(spark, files, lake)
    monkeypatch.setattr(I, "Refresh", None)
    assert I.refresh(spark, files, lake).collect() == []


def test_a_run_may_stop_at_any_step(spark, tmp_path, monkeypatch):
    """After every stop the table is as some load left it, and the next run ends as if nothing had happened."""
    files = landing(spark, [(i, "corona", "day_wise.csv", i, f"Date,New cases\n2020-01-0{i},{i}\n2020-01-0{i},{i}\n".encode()) for i in (1, 2, 3)])
    versions = [[], [1, 1], [1, 2], [1, 2, 3]]
    seen = lambda lake: sorted(r["New cases"] for r in lake.read("day_wise").collect()) if lake.exists("day_wise") else []
    steps = ["write_parts", "publish", "append"]
    stops = 0
    while True:
        lake, left = Lake(spark, f"t_stopped_{stops}", str(tmp_path / f"lake{stops}")), [stops]
        with monkeypatch.context() as patch:
            for step in steps:
                def counted(self, *args, do=getattr(Lake, step)):
                    if not left[0]:
                        raise RuntimeError("stopped for the test")
                    left[0] -= 1
                    return do(self, *args)
                patch.setattr(Lake, step, counted)
            try:
                I.refresh(spark, files, lake)
                break
            except RuntimeError:
                pass
        assert seen(lake) in versions
        I.refresh(spark, files, lake)
        assert seen(lake) == versions[-1]
        assert sorted(r.file_id for r in lake.stored(STATUS_TABLE).collect()) == [1, 2, 3]
        stops += 1
    assert stops >= 6


def test_delivered_text_is_kept_however_loads_are_split(spark, tmp_path):
    """A column that held numbers until a word came keeps its keys and values as they were written."""
    from trendlake.streaming.files import apply_batch

    contents = [b"Date,Country/Region,New cases\n2020,01,1.50\n2020,02,2\n", b"Date,Country/Region,New cases\n2020,01,7\n2020,last,none\n"]
    files = landing(spark, [(i + 1, "corona", "full_grouped.csv", i + 1, c) for i, c in enumerate(contents)])
    once, twice, stream = (Lake(spark, f"t_text_{n}", str(tmp_path / n)) for n in ("once", "twice", "stream"))
    I.refresh(spark, files, once)
    I.refresh(spark, files, twice, until_load=1)
    assert {r["New cases"] for r in twice.read("full_grouped").collect()} == {1.5, 2.0}
    I.refresh(spark, files, twice)
    for load in (1, 2):
        apply_batch(stream, files.where(F.col("load_no") == load), "corona", load)
    for lake in (once, twice, stream):
        assert sorted(tuple(r)[1:] for r in lake.read("full_grouped").collect()) == [("01", "1.50"), ("02", "2"), ("last", "none")]


def test_earlier_versions_stay_readable_and_can_return(spark, tmp_path):
    day = lambda *days: ("Date,New cases\n" + "".join(f"2020-01-0{d},{d}\n" for d in days)).encode()
    files = landing(spark, [(i + 1, "corona", "day_wise.csv", i + 1, c) for i, c in enumerate([day(1, 1, 2), day(2, 3), day(1), day(4)])])
    lake = Lake(spark, "t_versions", str(tmp_path / "lake"))
    statuses = I.refresh(spark, files, lake)
    got = sorted(tuple(r)[1:] for r in I.table_versions(lake, statuses).collect())
    assert got == [(1, 3, 3, False), (2, 3, 1, False), (3, 3, 0, False), (4, 4, 1, True)]
    seen = lambda rows: sorted(r["New cases"] for r in rows.collect())
    assert [seen(lake.as_of("day_wise", n)) for n in (1, 2, 3, 4)] == [[1, 1, 2], [1, 2, 3], [1, 2, 3], [1, 2, 3, 4]]
    for load, kept, then in ((2, [1, 2, 3], [1, 2, 3, 5]), (1, [1, 1, 2], [1, 2, 6])):
        lake.restore("day_wise", load)
        assert seen(lake.read("day_wise")) == kept
        I.refresh(spark, files, lake)
        assert seen(lake.read("day_wise")) == kept
        I.refresh(spark, landing(spark, [(9 - load, "corona", "day_wise.csv", 9 - load, day(1, then[-1]))]), lake)
        assert seen(lake.read("day_wise")) == then


def test_many_loads_take_one_part_and_few_views(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(I, "TURNS", 2)
    files = landing(spark, [(i, "corona", "day_wise.csv", i, f"Date,New cases\n2020-01-0{i},{i}\n".encode()) for i in range(1, 7)])
    lake, seen, publish = Lake(spark, "t_turns", str(tmp_path / "lake")), [], Lake.publish

    def counted(self, name, *args):
        publish(self, name, *args)
        if name == "day_wise":
            seen.append(sorted(r["New cases"] for r in lake.read(name).collect()))

    monkeypatch.setattr(Lake, "publish", counted)
    statuses = I.refresh(spark, files, lake)
    assert seen == [[1, 2, 3], [1, 2, 3, 4, 5, 6]]
    assert {r[0] for r in lake.data(lake.state("day_wise")).select("_part").distinct().collect()} == {0, 1}
    assert sorted(tuple(r)[1:4] for r in I.table_versions(lake, statuses).collect()) == [(n, n, 1) for n in range(1, 7)]


def test_a_small_load_does_not_shuffle_the_stored_keys(spark, tmp_path):
    rows = spark.range(100_000).select(F.lit(1).cast("long").alias("_load_no"), F.lit("p").alias("_path"), F.col("id").alias("_line"),
                                       F.col("id").cast("string").alias("k"), F.lit("v").alias("v"))
    rows.write.parquet(str(tmp_path / "stored"))
    rows.limit(10).write.parquet(str(tmp_path / "new"))
    stored, new = (spark.read.parquet(str(tmp_path / n)) for n in ("stored", "new"))
    found = I.new_rows(stored, new, ["k"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    for part in plan.split("stored]")[:-1]:  # what stands above each scan of the stored table, up to its join
        above = part[part.rindex("LeftSemi"):]
        assert "BroadcastHashJoin" in part[:part.rindex("LeftSemi")].splitlines()[-1] and "Exchange hashpartitioning" not in above
    assert found.count() == 0


def test_any_file_or_table_name_is_safe(spark, tmp_path):
    content = b"Date,Country/Region,New cases\n2020-01-01,A,1\n"
    names = ["covid-19 extra.csv", "sales__old.csv", "a_x_staging.csv", "_lake.csv", "ΟΔΟΣ.csv"]
    files = landing(spark, [(i, "corona", n, 1, content) for i, n in enumerate(names)])
    lake = Lake(spark, "t_any_name", str(tmp_path / "lake"))
    I.refresh(spark, files, lake)
    lake.recover()
    assert lake.names() == ["a_x_staging", "covid-19 extra", "sales__old", "οδοσ"]
    with pytest.raises(ValueError):
        lake.drop("sales__old\n")


def test_streamed_files_may_arrive_in_any_order(spark, tmp_path):
    from trendlake.streaming.files import apply_batch

    content = lambda *ids: (VIDEO_HEADER + "\n" + "\n".join(map(video_line, ids)) + "\n").encode()
    late, early = (2, "youtube", "USvideos.csv", 2, content("a", "b")), (1, "youtube", "USvideos.csv", 1, content("a", "c"))
    lake = Lake(spark, "t_any_order", str(tmp_path / "lake"))
    apply_batch(lake, landing(spark, [late]), "youtube", 0)
    apply_batch(lake, landing(spark, [early]), "youtube", 1)
    assert sorted((r.video_id, r._load_no) for r in lake.stored("youtube_usvideos").collect()) == [("a", 1), ("b", 2), ("c", 1)]


def test_an_uploaded_file_is_imported_from_the_command_line(spark, tmp_path, capsys):
    from trendlake.__main__ import main

    (tmp_path / "sales.csv").write_text("day,amount\n2020-01-01,2\n2020-01-02,3\n")
    args = ["folder", "--path", str(tmp_path / "sales.csv"), "--folder", "upload", "--database", "t_upload_command", "--location", str(tmp_path / "lake")]
    assert main([*args, "--table", "My_Sales"]) == 0
    lake = Lake(spark, "t_upload_command")
    assert lake.names() == ["my_sales"] and sorted(r.amount for r in lake.read("my_sales").collect()) == [2, 3]
    assert main([*args, "--table", "no good"]) == 1
    with pytest.raises(SystemExit):
        main(args)


def test_a_refresh_splits_files_once(spark):
    files = landing(spark, [(1, "corona", "day_wise.csv", 1, b"Date,Confirmed\n01,1\n02,2\n"),
                            (2, "youtube", "USvideos.csv", 1, f"{VIDEO_HEADER}\n{video_line('a')}\n".encode())])
    kept = []

    def store(records):
        kept.append(spark.createDataFrame(records.collect(), records.schema))
        return kept[0]

    statuses = I.Refresh(files, store=store).statuses
    assert "regexp_extract_all" not in statuses._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.file_id, r.status, r.row_count) for r in statuses.collect()} == {(1, "loaded", 2), (2, "loaded", 1)}


@pytest.mark.parametrize("text", ["a,b\nc", "a,b", "\n\na\nb", '"a\nb",c\nd', '"a""b",c\r\nd', "\r\na\n", "", '"a\n', 'x"y\nz",1\n2', "a\rb\nc"])
def test_the_first_record_is_that_of_the_whole_text(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(L.first_record(F.col("t")), F.regexp_extract("t", L.RECORD_PATTERN, 0)).first()
    assert row[0] == row[1]
