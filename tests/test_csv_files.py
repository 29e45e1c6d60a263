"""CSV files read from real folders; all file contents are made up for the tests."""

import csv
import io
import os
import random

import pytest

from trendlake.__main__ import main
from trendlake.plans import ingest
from trendlake.plans.ingest import VIDEO_COLUMNS, refresh, watch_folders
from trendlake.plans.lake import Lake
from trendlake.sources import csv_files


def csv_text(rows, **dialect) -> str:
    out = io.StringIO(newline="")
    csv.writer(out, **{"lineterminator": "\n"} | dialect).writerows(rows)
    return out.getvalue()


def video_file(*rows: tuple[str, str, int]) -> str:
    """A trending file with the given (video_id, title, views)."""
    names = [n for n, _ in VIDEO_COLUMNS]
    return csv_text([names, *[[{"video_id": v, "title": t, "views": n}.get(c, "") for c in names] for v, t, n in rows]])


def test_watched_folders_merge_new_and_replaced_files_once(spark, tmp_path):
    lake = Lake.fresh(spark, "watched")
    folders = {"corona": str(tmp_path / "corona"), "youtube": str(tmp_path / "youtube")}
    for path in folders.values():
        os.mkdir(path)
    look = lambda: sorted((r["table_name"], r["status"], r["load_no"]) for r in watch_folders(spark, lake, folders).collect())
    day, us = tmp_path / "corona" / "day_wise.csv", tmp_path / "youtube" / "USvideos.csv"
    assert look() == []
    day.write_text("Date,Confirmed\n01,1\n")
    us.write_text(video_file(("a", "x", 1)))
    assert look() == [("day_wise", "loaded", 1), ("youtube_usvideos", "loaded", 1)]
    assert look() == []
    before = day.stat()
    day.write_text("Date,Confirmed\n02,1\n")
    os.utime(day, ns=(before.st_atime_ns, before.st_mtime_ns + 10_000_000))
    assert look() == [("day_wise", "loaded", 2)]
    os.utime(us, ns=(before.st_atime_ns, us.stat().st_mtime_ns + 10_000_000))  # the same content, delivered again
    assert look() == [("youtube_usvideos", "loaded", 3)]
    assert look() == []
    assert [tuple(r) for r in lake.read("day_wise").orderBy("Date").collect()] == [(1, 1), (2, 1)]
    assert lake.read("youtube_usvideos").count() == 1


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_small_watched_files_are_read_whole(spark, tmp_path, monkeypatch, limit):
    (tmp_path / "day_wise.csv").write_text("Date,Confirmed\n01,1\n02,5\n")
    streamed = []
    parse = csv_files.parse_files
    monkeypatch.setattr(csv_files, "parse_files", lambda *args: (streamed.append(1), parse(*args))[1])
    monkeypatch.setattr(ingest, "SMALL_FILE_BYTES", limit)
    lake = Lake.fresh(spark, "small")
    watch_folders(spark, lake, {"corona": str(tmp_path)})
    assert bool(streamed) == (limit == 0)
    assert [tuple(r) for r in lake.read("day_wise").orderBy("Date").collect()] == [(1, 1), (2, 5)]


def test_a_file_is_imported_from_the_command_line(spark, tmp_path):
    file, database = tmp_path / "figures.csv", f"import_{os.getpid()}"
    command = ["folder", "--path", str(file), "--folder", "upload", "--database", database, "--location", str(tmp_path / "lake"), "--table"]
    file.write_text('name,n,share,note\n"a,b",1,0.5,\n"two\nlines",2,1.0,\n')
    assert main([*command, "My_Table"]) == 0
    lake = Lake(spark, database)
    assert lake.read("my_table").dtypes == [("name", "string"), ("n", "bigint"), ("share", "double"), ("note", "double")]
    assert lake.read("my_table").count() == 2
    file.write_text("name,n\na\n")
    assert main([*command, "my_table"]) == 1
    assert main([*command, "no good"]) == 1
    assert lake.names() == ["my_table"] and lake.read("my_table").count() == 2
    lake.remove()
