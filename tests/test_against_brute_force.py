"""Jobs without a SQL statement of their result, checked against brute force, bounds or round trips."""

import csv
import datetime as dt
import io
from bisect import bisect_right

import pyarrow.parquet as pq

from trendlake.operators.profile import column_profile
from trendlake.plans import ingest as I
from trendlake.plans import videos
from trendlake.sources import landing as L


def _rates(sf):
    t = pq.read_table(f"{sf}/trend_rows.parquet", columns=["country", "likes", "comment_count", "views"]).to_pylist()
    out = {}
    for r in t:
        if None in (r["likes"], r["comment_count"], r["views"]) or r["views"] == 0:
            continue
        out.setdefault(r["country"], []).append((r["likes"] + r["comment_count"]) / r["views"] * 100)
    return out


def test_sketch_quartiles_within_rank_bound(spark, sf001):
    rates = _rates(sf001)
    got = videos.query_video_engagement_box_approx(spark, sf001).collect()
    assert {r.country for r in got} == set(rates)
    for r in got:
        vals = sorted(rates[r.country])
        n = len(vals)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in vals
            assert abs(bisect_right(vals, q) - p * n) <= 0.01 * n + 1


def test_distinct_videos_within_five_percent(spark, sf001):
    rows = pq.read_table(f"{sf001}/trend_rows.parquet", columns=["country", "video_id"]).to_pylist()
    exact = {}
    for r in rows:
        if r["video_id"] is not None:
            exact.setdefault(r["country"], set()).add(r["video_id"])
    got = {r.country: r.approx_videos for r in videos.query_video_distinct_videos_approx(spark, sf001).collect()}
    for country, ids in exact.items():
        n = len(ids)
        assert got[country] == n if n < 100 else abs(got[country] - n) <= 0.05 * n


def test_column_profile_counts_every_null(spark, sf001):
    table = pq.read_table(f"{sf001}/trend_rows.parquet")
    got = {r.column_name: (r.position, r.null_count) for r in
           column_profile(spark.read.parquet(f"{sf001}/trend_rows.parquet")).collect()}
    for i, name in enumerate(table.column_names):
        assert got[name] == (i + 1, table.column(name).null_count)


def test_encodings_and_character_counts(spark, sf001):
    files = pq.read_table(f"{sf001}/landing_files.parquet").to_pylist()
    got = {r.file_id: (r.valid_utf8, r.encoding, r.chars) for r in
           L.file_encodings(spark.read.parquet(f"{sf001}/landing_files.parquet")).collect()}
    for f in files:
        name = f["file_name"]
        if not (f["folder"] == "youtube" and name.endswith(".csv") and name[0] not in "_." and f["size_bytes"] > 0):
            assert f["file_id"] not in got
            continue
        try:
            text, ok = f["content"].decode("utf-8"), True
        except UnicodeDecodeError:
            text, ok = f["content"].decode("latin-1"), False
        assert got[f["file_id"]] == (ok, "UTF-8" if ok else "ISO-8859-1", len(text))


def _landing_row(content: bytes, name="USvideos.csv", folder="youtube"):
    return (1, "site-t", folder, name, f"/landing/site-t/{folder}/load-001/{name}", 1, dt.datetime(2020, 1, 1), None,
            len(content), bytearray(content))


LANDING_SCHEMA = ("file_id bigint, site string, folder string, file_name string, path string, load_no bigint, "
                  "modified_at timestamp, requested_table string, size_bytes bigint, content binary")


def test_trend_rows_round_trip_through_csv(spark, sf001):
    cols = [n for n, _ in I.VIDEO_COLUMNS]
    rows = pq.read_table(f"{sf001}/trend_rows.parquet", columns=cols).to_pylist()
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(cols)
    for r in rows:
        w.writerow(["" if r[c] is None else (str(r[c]) if not isinstance(r[c], bool) else ("True" if r[c] else "False"))
                    for c in cols])
    files = spark.createDataFrame([_landing_row(buf.getvalue().encode("utf-8"))], LANDING_SCHEMA)
    parsed = I.parsed_candidates(files, "youtube")
    got = I.video_rows(parsed.readable_lines()).orderBy("line_no").select(*cols).collect()
    assert len(got) == len(rows)
    missing = {"", "NA", "null"}
    for g, r in zip(got, rows):
        want = tuple(None if isinstance(r[c], str) and r[c] in missing else r[c] for c in cols)
        assert tuple(g) == want


def test_corona_cells_match_python_csv(spark, sf001):
    files = pq.read_table(f"{sf001}/landing_files.parquet").to_pylist()
    got = {}
    for r in I.query_parse_corona_cells(spark, sf001).collect():
        got[(r.file_id, r.line_no, r.position)] = (r.column_name, r.value)
    expected = {}
    for f in files:
        name = f["file_name"]
        if not (f["folder"] == "corona" and name.endswith(".csv") and name[0] not in "_." and f["size_bytes"] > 0):
            continue
        try:
            text = f["content"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        lines = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        header, body = lines[0], lines[1:]
        if any(len(row) != len(header) for row in body):
            continue
        for i, row in enumerate(body, start=1):
            for j, (h, v) in enumerate(zip(header, row), start=1):
                expected[(f["file_id"], i, j)] = (h, None if v in ("", "NA", "null") else v)
    assert got == expected
