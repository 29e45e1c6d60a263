"""Loading landing files into the lake: per-file checks, typed rows, keyed merges and the refresh.

A load is the set of files one hourly pass found. For each load in order, epidemic files are
merged first, then video files:

- a candidate file (``.csv``, not hidden, not empty) is decoded (video files fall back from
  UTF-8 to Latin-1), parsed, and checked: every line must have the header's field count;
- an epidemic file must hold its table's key columns and, once its table exists, the table's
  column-name set; its cells are kept as delivered and shown with the type that all values share;
- the table's first loaded file is stored as it came, repeats included; every later file is
  merged by the table's key, keeping the earliest row by (load, path, line); rows with a NULL key
  part only collapse with rows equal in every column.

A run writes what its files add to each table in one job and one part for all loads, and then shows
that part load by load, or in ``TURNS`` turns if there are more loads. Earlier loads win every key, so later ones only add rows: no stored
row is written again, unless a file of an earlier load arrives late.

All checks are vectorised over the landing table; only names, statuses and column lists of new files
reach Spark's driver. Progress is kept by file: the lake's status table names every file applied, and
a run parses only files that it does not name. What else a merge must know of a table is stored with
its view. A file whose rows a stopped run had already published is found by its path.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions import any_null, name_col
from trendlake.operators.merge import merge_by_key
from trendlake.plans.lake import BOOKKEEPING, LINES_PREFIX, PART, STATUS_TABLE, WITHDRAWN_TABLE, Internal, Lake, State
from trendlake.sources import csv_files
from trendlake.sources import landing as L
from trendlake.sources.folders import landing_from_folder
from trendlake.sources.tables import read_table

log = logging.getLogger(__name__)

LANDING_TABLE = "landing_files"

# Stored columns of the per-country video tables, in file order, with their types.
VIDEO_COLUMNS = [
    ("video_id", "string"), ("trending_date", "string"), ("title", "string"), ("channel_title", "string"),
    ("category_id", "bigint"), ("publish_time", "string"), ("tags", "string"), ("views", "bigint"),
    ("likes", "bigint"), ("dislikes", "bigint"), ("comment_count", "bigint"), ("thumbnail_link", "string"),
    ("comments_disabled", "boolean"), ("ratings_disabled", "boolean"), ("video_error_or_removed", "boolean"),
    ("description", "string"),
]
VIDEO_KEYS = ["video_id"]
# What tells where a line was delivered.
PLACE = ["file_id", "load_no", "path", "line_no"]

# Merge keys of the epidemic tables by file name; any other file uses the default.
COVID_KEYS = {
    "day_wise": ["Date"],
    "country_wise_latest": ["Country/Region"],
    "worldometer_data": ["Country/Region"],
    "usa_county_wise": ["County", "State", "Date"],
    "full_grouped": ["Date", "Country/Region"],
    "covid_19_clean_complete": ["Date", "Country/Region", "Province/State"],
}
DEFAULT_COVID_KEYS = ["Date", "Country/Region"]

LOADED, SKIPPED, FAILED, REJECTED = "loaded", "skipped", "failed", "rejected"
WITHDRAWN = "withdrawn"
# A run shows its loads one by one up to this many, else several at a time: each view costs the catalog some milliseconds.
TURNS = 100
# Watched files up to this size are read whole, by the task that finds them.
SMALL_FILE_BYTES = 16 << 20
STATUS_COLUMNS = ["file_id", "path", "table_name", "encoding", "status", "row_count"]


def covid_keys(table_name: str) -> list[str]:
    return COVID_KEYS.get(table_name, DEFAULT_COVID_KEYS)


def covid_keys_column(table_name: Column) -> Column:
    """The key column names of an epidemic table, as an array column."""
    expr = F.array(*[F.lit(k) for k in DEFAULT_COVID_KEYS])
    for name, keys in reversed(list(COVID_KEYS.items())):
        expr = F.when(table_name == name, F.array(*[F.lit(k) for k in keys])).otherwise(expr)
    return expr


# ---------------------------------------------------------------- candidates and parsing

def candidates(files: DataFrame, *folders: str) -> DataFrame:
    """Candidate files of the given landing folders, with their target table name."""
    cand = files.where(F.col("folder").isin(*folders) & L.is_candidate(F.col("file_name"), F.col("size_bytes")))
    return cand.withColumn("table_name", L.target_table(F.col("folder"), F.col("file_name"), F.col("size_bytes"),
                                                         F.col("requested_table")))


def parse(files: DataFrame, fallback: bool | Column) -> L.ParsedFiles:
    """Parse landing rows, from their content or, where they only name a file, from the file itself."""
    return (L if "content" in files.columns else csv_files).parse_files(files, fallback)


def parsed_candidates(files: DataFrame, folder: str) -> L.ParsedFiles:
    """Candidates of a folder parsed: video files fall back to Latin-1, others are UTF-8 only."""
    return parse(candidates(files, folder), fallback=(folder == L.VIDEO_FOLDER))


# ---------------------------------------------------------------- per-file statuses

def video_statuses(parsed: L.ParsedFiles) -> DataFrame:
    """Status of each video file: loaded, skipped (unreadable Latin-1) or failed (unreadable UTF-8)."""
    status = (F.when(F.col("readable"), F.lit(LOADED))
              .when(F.col("encoding") == L.LATIN1, F.lit(SKIPPED))
              .otherwise(F.lit(FAILED)))
    return parsed.files.select(
        "file_id", "load_no", "path", "table_name", "encoding", status.alias("status"),
        F.when(status == LOADED, F.col("line_count")).otherwise(0).cast("bigint").alias("row_count"),
        F.lit(L.VIDEO_FOLDER).alias("folder"), "header",
    )


def covid_statuses(parsed: L.ParsedFiles, stored: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Status of each epidemic file, given the columns of the tables ``stored`` before them.

    failed: invalid UTF-8 or a line of the wrong field count. rejected: a key column missing, or
    the table already exists (an earlier file of it loaded) with another column-name set.
    A table that is not stored yet gets the column set of its first loaded file, found with a window
    over the table's files in (load, path) order: one small row per file, no file contents.
    """
    keys = covid_keys_column(F.col("table_name"))
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.filter(keys, lambda k: ~F.array_contains(header, k))
    colset = F.array_sort(F.array_distinct(header))
    meta = parsed.files.select("file_id", "load_no", "path", "table_name", "readable",
                               F.col("line_count").alias("__lines"), missing.alias("missing_keys"),
                               colset.alias("__colset"), header.alias("header"))
    ok = F.col("readable") & (F.size("missing_keys") == 0)
    w = (Window.partitionBy("table_name").orderBy("load_no", "path")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first(F.when(ok, F.col("__colset")), ignorenulls=True).over(w)
    if stored:
        sets = F.create_map(*[x for t, cols in stored.items() for x in (
            F.lit(t), F.array_sort(F.array(*[F.lit(c) for c in cols]).cast("array<string>")))])
        first = F.coalesce(F.try_element_at(sets, F.col("table_name")), first)
    meta = meta.withColumn("__ref", first)
    status = (F.when(~F.col("readable"), F.lit(FAILED))
              .when(F.size("missing_keys") > 0, F.lit(REJECTED))
              .when(F.col("__ref") != F.col("__colset"), F.lit(REJECTED))
              .otherwise(F.lit(LOADED)))
    return meta.select(
        "file_id", "load_no", "path", "table_name", F.lit(L.UTF8).alias("encoding"), status.alias("status"),
        F.when(status == LOADED, F.col("__lines")).otherwise(0).cast("bigint").alias("row_count"),
        F.lit(L.COVID_FOLDER).alias("folder"), "header",
    )


def header_check(parsed: L.ParsedFiles) -> DataFrame:
    """Each epidemic file's header against the earliest header of its table, before any write.

    status: first (the table's earliest file), same (equal names in order), reordered (equal as
    a set), missing_key (a key column absent), else different; missing_keys in key order.
    """
    keys = covid_keys_column(F.col("table_name"))
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    w = Window.partitionBy("table_name").orderBy("load_no", "path")
    meta = parsed.files.select("file_id", "load_no", "path", "table_name", header.alias("header"),
                               F.filter(keys, lambda k: ~F.array_contains(header, k)).alias("missing_keys"))
    meta = meta.withColumn("__rank", F.row_number().over(w)).withColumn(
        "__ref", F.first("header").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    same_set = F.array_sort(F.array_distinct("header")) == F.array_sort(F.array_distinct("__ref"))
    status = (F.when(F.col("__rank") == 1, F.lit("first"))
              .when(F.col("header") == F.col("__ref"), F.lit("same"))
              .when(same_set & (F.size("header") == F.size("__ref")), F.lit("reordered"))
              .when(F.size("missing_keys") > 0, F.lit("missing_key"))
              .otherwise(F.lit("different")))
    return meta.select("file_id", "table_name", status.alias("status"), "missing_keys")


# ---------------------------------------------------------------- typing

def file_column_types(parsed: L.ParsedFiles) -> DataFrame:
    """Per readable file and header column: non_null and inferred data_type (see ``landing.infer_types``)."""
    cell_rows = L.cells(parsed.readable_lines(), ["file_id"])
    return L.infer_types(cell_rows, L.header_columns(parsed.files.where(F.col("readable"))))


def value_types(lines: DataFrame) -> DataFrame:
    """Per (table_name, column_name) with a value in ``lines``, the narrowest type that holds every value."""
    found = L.cells(lines, ["table_name"]).where(F.col("value").isNotNull()).groupBy("table_name", "column_name").agg(
        *L.type_evidence(F.col("value")))
    return found.select("table_name", "column_name", L.narrowest_type().alias("data_type"))


# ---------------------------------------------------------------- typed rows

def video_rows(lines: DataFrame) -> DataFrame:
    """One typed row per data line of video files, columns matched to the header by name."""
    texts = L.named_values(lines, PLACE, [name for name, _ in VIDEO_COLUMNS])
    return texts.select(*PLACE, *[L.cast_text(F.col(name), dtype).alias(name) for name, dtype in VIDEO_COLUMNS])


def covid_rows(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of epidemic files as delivered, missing values as NULL; ``columns`` are the table's."""
    return L.named_values(lines, PLACE, columns)


def _with_bookkeeping(rows: DataFrame, data_cols: Sequence[Column]) -> DataFrame:
    return rows.select(F.col("load_no").alias("_load_no"), F.col("path").alias("_path"), F.col("line_no").alias("_line"), *data_cols)


# ---------------------------------------------------------------- merging

Files = Sequence[tuple[int, str]]


def merge_files(lake: Lake, table: str, incoming: DataFrame, keys: Sequence[str], files: Files,
                types: Mapping[str, str] | None = None, keep_first_file: bool = True) -> list[tuple[int, State]]:
    """Write what ``files`` (load, path) with the rows ``incoming`` add to a table, where no reader looks yet.

    Returns the table's state after each load; publishing them in order shows the merge load by load.
    With ``keep_first_file`` a table's only file is shown as it came, until a second one is merged.
    """
    files, types, state = sorted(files), dict(types or {}), lake.state(table)
    merged = lambda rows: merge_by_key(rows, keys, order_cols=BOOKKEEPING, position_cols=BOOKKEEPING)
    if state and (not state.files or state.where or files[0] <= state.latest or not lake.data(state).where(F.col(PART) > state.last).isEmpty()):
        # A file older than stored ones can win their keys; so can nothing that a stopped run left behind.
        rows = merged(lake.shown(state).select(*[name_col(c) for c in incoming.columns]).unionByName(incoming))
        data = lake.new_data(table)
        lake.write_parts(data, rows.withColumn(PART, F.lit(1)))
        latest = max(files[-1], state.latest or files[-1])
        return [(files[-1][0], State(data, 1, 1, max(state.files, 1) + len(files), latest, state.second or latest[0], types))]
    count, second = (state.files, state.second) if state else (0, None)
    data = state.data if state else lake.new_data(table)
    loads = sorted({n for n, _ in files})
    as_delivered = keep_first_file and not state and sum(n == loads[0] for n, _ in files) == 1
    if as_delivered:
        lake.write_parts(data, incoming.where(F.col("_load_no") == loads[0]).withColumn(PART, F.lit(0)))
    if state and state.first == 0:  # the first file has not been merged yet
        incoming = lake.shown(state).unionByName(incoming)
    part = state.last + 1 if state else 1
    if count + len(files) > 1 or not as_delivered:
        rows = new_rows(lake.shown(state), incoming, keys) if state and state.first else merged(incoming)
        lake.write_parts(data, rows.withColumn(PART, F.lit(part)))
    states = []
    for load, own in groupby(files, key=lambda f: f[0]):
        own = list(own)
        count += len(own)
        if second is None and count > 1:
            second = load
        if as_delivered and count == 1:
            states.append((load, State(data, 0, 0, count, own[-1], second, types)))
        else:
            until = None if load == loads[-1] else f"_load_no <= {load}"
            states.append((load, State(data, 1, part, count, own[-1], second, types, until)))
    return states


def new_rows(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows a keep-first merge would add to a stored table that holds one row per key.

    Incoming rows are first reduced to one per key (earliest). Of these, keyed rows whose key is
    stored and NULL-keyed rows equal to a stored row (NULLs equal) are dropped. The stored keys are
    looked up among the incoming ones first, so a small load is sent to them and they are not shuffled.
    """
    keys = list(keys)
    data = [c for c in incoming.columns if c not in BOOKKEEPING]
    firsts = merge_by_key(incoming, keys, order_cols=BOOKKEEPING, position_cols=BOOKKEEPING)

    def without(rows: DataFrame, known: DataFrame, columns: Sequence[str], null_safe: bool) -> DataFrame:
        names = [f"__k{i}" for i in range(len(columns))]
        asked = incoming.where(any_null(keys) if null_safe else ~any_null(keys)).select(
            *[name_col(c).alias(f"__a{i}") for i, c in enumerate(columns)])
        known = known.select(*[name_col(c).alias(n) for c, n in zip(columns, names)])

        def equal(prefix: str, other: Sequence[Column]) -> Column:
            pairs = [(F.col(f"{prefix}{i}"), c) for i, c in enumerate(other)]
            return reduce(Column.__and__, [a.eqNullSafe(b) if null_safe else a == b for a, b in pairs])

        found = known.join(asked, equal("__a", [F.col(n) for n in names]), "left_semi")
        return rows.join(found, equal("__k", [name_col(c) for c in columns]), "left_anti")

    return without(firsts.where(~any_null(keys)), stored.where(~any_null(keys)), keys, False).unionByName(
        without(firsts.where(any_null(keys)), stored.where(any_null(keys)), data, True))


class Refresh:
    """The parsed files of both folders and their statuses (one small row per file).

    ``store`` may write the records of all files somewhere and return them: the statuses are then
    judged by what was written, and the files are split only once.
    """

    def __init__(self, files: DataFrame, stored: Mapping[str, Sequence[str]] | None = None,
                 store: Callable[[DataFrame], DataFrame] | None = None):
        parsed = parse(candidates(files, L.COVID_FOLDER, L.VIDEO_FOLDER), fallback=F.col("folder") == L.VIDEO_FOLDER)
        records = parsed.records
        if store:
            records = store(records.select(*PLACE, "folder", "table_name", "header", "values", "__ok"))
        self.video_parsed, self.covid_parsed = (
            L.ParsedFiles(parsed.heads.where(F.col("folder") == f), records.where(F.col("folder") == f)) for f in (L.VIDEO_FOLDER, L.COVID_FOLDER))
        self.video = video_statuses(self.video_parsed)
        self.covid = covid_statuses(self.covid_parsed, stored)
        self.statuses = self.covid.unionByName(self.video)

    def loaded_file_types(self) -> DataFrame:
        """Per loaded file and column, its inferred type, both folders."""
        ftypes = file_column_types(self.covid_parsed).unionByName(file_column_types(self.video_parsed))
        loaded = self.statuses.where(F.col("status") == LOADED).select("file_id", "table_name")
        return ftypes.join(loaded, on="file_id")


_STATUS_SCHEMA = ("file_id bigint, path string, table_name string, encoding string, status string, row_count bigint, "
                  "load_no bigint, folder string")


class Run:
    """The new files of a landing table, staged for one run, and the small metadata its steps go by."""

    def __init__(self, spark: SparkSession, lake: Lake, files: DataFrame, run_id: str, keep_first_file: bool = True):
        self.lake, self.run_id, self.keep_first_file = lake, run_id, keep_first_file
        self.statuses, self.loaded, self.applied = None, [], []
        if lake.exists(WITHDRAWN_TABLE):
            files = files.join(lake.stored(WITHDRAWN_TABLE), on="load_no", how="left_anti").select(files.columns)
        if lake.exists(STATUS_TABLE):
            files = files.join(lake.stored(STATUS_TABLE).select("path"), on="path", how="left_anti").select(files.columns)
        new = candidates(files, L.COVID_FOLDER, L.VIDEO_FOLDER)
        targets = [r[0] for r in new.select("table_name").distinct().collect()]
        if not targets:
            return
        self.states = {t: s for t in targets if (s := lake.state(t))}
        self.columns = {t: [c for c in lake.data(s).columns if c not in (*BOOKKEEPING, PART)] for t, s in self.states.items()}
        self.status_table, self.lines_table = Internal(f"{LINES_PREFIX}{run_id}_status"), Internal(f"{LINES_PREFIX}{run_id}")

        def store(records: DataFrame) -> DataFrame:
            # Partitioned by table, so that each merge reads only its own lines.
            lake.create_partitioned(self.lines_table, records, "table_name")
            return spark.table(lake.ident(self.lines_table))

        Refresh(files, self.columns, store).statuses.write.format("parquet").saveAsTable(lake.ident(self.status_table))
        self.statuses = spark.table(lake.ident(self.status_table))
        self.lines = spark.table(lake.ident(self.lines_table))
        judged = self.statuses.select("load_no", "path", "folder", "table_name", "status").collect()
        self.loaded = sorted(tuple(r)[:4] for r in judged if r["status"] == LOADED)
        loaded = self.statuses.where(F.col("status") == LOADED)
        if len(self.loaded) < len(judged):
            self.lines = self.lines.join(F.broadcast(loaded.select("file_id")), "file_id", "left_semi")
        if {table for _, _, _, table in self.loaded} - set(self.columns):
            first = loaded.groupBy("table_name").agg(F.min_by("header", F.struct("load_no", "path")).alias("header"))
            self.columns = {r[0]: list(dict.fromkeys(r[1])) for r in first.collect()} | self.columns
        self.types: dict[str, dict[str, str]] = {t: dict(s.types) for t, s in self.states.items()}
        covid = sorted({table for _, _, folder, table in self.loaded if folder == L.COVID_FOLDER})
        for table, column, found in value_types(self.lines.where(F.col("table_name").isin(covid))).collect() if covid else []:
            known = self.types.setdefault(table, {})
            known[column] = L.widen([found, known.get(column, found)])

    def _unpublished(self, table: str, files: list[tuple[int, str]]) -> list[tuple[int, str]]:
        """``files`` without those that a stopped run had already published; only old ones can be."""
        state = self.states.get(table)
        old = {n for n, path in files if state and state.latest and (n, path) <= state.latest}
        if not old:
            return files
        rows = self.lake.shown(state).where(F.col("_load_no").isin(sorted(old))).select("_load_no", "_path").distinct()
        published = {state.latest, *map(tuple, rows.collect())}
        return [f for f in files if f not in published]

    def stage(self, folder: str, table: str, files: list[tuple[int, str]]) -> list[tuple[int, State]]:
        """Write what the given files add to their table; see ``merge_files``."""
        wanted = self._unpublished(table, files)
        if not wanted:
            return []
        lines = self.lines.where(F.col("table_name") == table)
        if len(wanted) < len(files):
            lines = lines.where(F.col("path").isin([path for _, path in wanted]))
        if folder == L.VIDEO_FOLDER:
            keys, columns, rows = VIDEO_KEYS, [n for n, _ in VIDEO_COLUMNS], video_rows(lines)
        else:
            keys, columns = covid_keys(table), self.columns[table]
            rows = covid_rows(lines, columns)
        return merge_files(self.lake, table, _with_bookkeeping(rows, [name_col(c) for c in columns]), keys, wanted, self.types.get(table), self.keep_first_file)

    def apply(self, folders: Sequence[str] = (L.COVID_FOLDER, L.VIDEO_FOLDER), parallel: int = 4) -> None:
        """Merge the loaded files: written table by table, then shown load by load, epidemic tables first."""
        tables: dict[tuple[str, str], list[tuple[int, str]]] = {}
        for load_no, path, folder, table in self.loaded:
            if folder in folders:
                tables.setdefault((folder, table), []).append((load_no, path))
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            staged = list(pool.map(lambda item: self.stage(*item[0], item[1]), sorted(tables.items())))
        steps = [(load_no, folders.index(folder), table, state) for (folder, table), states in zip(sorted(tables), staged) for load_no, state in states]
        loads = sorted({step[0] for step in steps})
        turn = {load_no: i * TURNS // max(len(loads), TURNS) for i, load_no in enumerate(loads)}
        # Of the loads of one turn, a table shows the last.
        shown = {(turn[load_no], place, table): state for load_no, place, table, state in sorted(steps, key=lambda x: x[:3])}
        columns: dict[str, list[str]] = {}
        for (_, _, table), state in sorted(shown.items(), key=lambda x: x[0]):
            if table not in columns:
                columns[table] = [c for c in self.lake.data(state).columns if c != PART]
            self.lake.publish(table, state, columns[table])
        self.applied = list(folders)

    def finish(self) -> DataFrame:
        """Store the statuses of the files applied, drop what was staged, and return those statuses."""
        if self.statuses is None:
            return self.lake.spark.createDataFrame([], _STATUS_SCHEMA)
        if self.applied:
            applied = self.statuses.where(F.col("folder").isin(self.applied))
            for r in applied.where(F.col("status") != LOADED).select("status", "path").toLocalIterator():
                log.warning("%s: %s", r["status"], r["path"])
            self.lake.append(STATUS_TABLE, applied.select(*STATUS_COLUMNS, "load_no", "folder", F.lit(self.run_id).alias("run_id")))
        self.lake.drop_unused([self.status_table, self.lines_table, *[s.data for s in self.states.values()]])
        if not self.applied:
            return self.lake.spark.createDataFrame([], _STATUS_SCHEMA)
        return self.lake.stored(STATUS_TABLE).where(F.col("run_id") == self.run_id).drop("run_id")


def refresh(spark: SparkSession, files: DataFrame, lake: Lake, run_id: str | None = None,
            until_load: int | None = None, parallel_tables: int = 4) -> DataFrame:
    """Apply every new file in load order, epidemic files before video files; return their statuses.

    ``files`` may be the whole landing table or only part of it: files the lake has applied are
    passed over unparsed. ``until_load`` stops after that load. A run that stops early leaves every
    table as it was after some load, and the next run goes on from there.
    """
    lake.recover()
    if until_load is not None:
        files = files.where(F.col("load_no") <= until_load)
    run = Run(spark, lake, files, run_id or uuid.uuid4().hex[:12])
    run.apply(parallel=parallel_tables)
    return run.finish()


def lake_summary(lake: Lake, statuses: DataFrame) -> DataFrame:
    """table_name, row_count and the number of loads that merged files into each table."""
    loads = (statuses.where(F.col("status") == LOADED).groupBy("table_name")
             .agg(F.countDistinct("load_no").alias("loads")))
    return lake.row_counts().join(loads, on="table_name", how="left").select(
        "table_name", "row_count", F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"))


def table_versions(lake: Lake, statuses: DataFrame) -> DataFrame:
    """table_name, load_no, row_count, new_rows and is_current of every version that ``Lake.as_of`` can read.

    Each load that merged a file into a table made one. new_rows are those of its rows that the load delivered.
    """
    versions = statuses.where(F.col("status") == LOADED).select("table_name", "load_no").distinct()
    held = []
    for name in lake.names():
        state = lake.state(name)
        if state.first is not None:
            alone = (F.col(PART) == 0).alias("alone")
            held.append(lake.versions(state).groupBy(F.col("_load_no").alias("load_no"), alone).count().select(
                F.lit(name).alias("table_name"), "load_no", "alone", "count", F.lit(state.second).cast("bigint").alias("second")))
    if not held:
        return lake.spark.createDataFrame([], "table_name string, load_no bigint, row_count bigint, new_rows bigint, is_current boolean")
    counts = reduce(DataFrame.unionByName, held).groupBy("table_name", "load_no").agg(
        F.sum(F.when(~F.col("alone"), F.col("count"))).alias("merged"), F.sum(F.when(F.col("alone"), F.col("count"))).alias("whole"),
        F.max("second").alias("second"))
    upto = Window.partitionBy("table_name").orderBy("load_no")  # one row per load of a table
    whole = F.when(F.col("second").isNull() | (F.col("load_no") < F.col("second")), F.col("whole"))
    return versions.join(counts, ["table_name", "load_no"], "left").select(
        "table_name", "load_no", F.coalesce(whole, F.sum("merged").over(upto), F.lit(0)).alias("row_count"),
        F.coalesce(whole, "merged", F.lit(0)).alias("new_rows"), F.lead("load_no").over(upto).isNull().alias("is_current"))


# ---------------------------------------------------------------- real folders

def watch_folders(spark: SparkSession, lake: Lake, folders: Mapping[str, str]) -> DataFrame:
    """Look at real folders (landing folder name to path) once and merge every file that is new or was replaced.

    A replaced file counts by its time of change, even if its content is the same. Each look is a load of
    its own. What was seen is kept with the lake's file statuses, so the next look goes on from there, also
    after a stop. Files should be moved into the folders whole. Returns the statuses of the files found.
    """
    last = lake.stored(STATUS_TABLE).agg(F.max("load_no")).first()[0] if lake.exists(STATUS_TABLE) else None

    def found(with_content: bool) -> DataFrame:
        return reduce(DataFrame.unionByName, [landing_from_folder(
            spark, path, folder, (last or 0) + 1, by_change=True, with_content=with_content) for folder, path in folders.items()])

    largest = found(False).agg(F.max("size_bytes")).first()[0] or 0
    return refresh(spark, found(largest <= SMALL_FILE_BYTES), lake)


def stored_videos(lake: Lake) -> DataFrame:
    """country, load_no, line_no and the video columns of every stored row of ``<country>videos.csv`` files."""
    country = F.regexp_extract("_path", r"([^/]+)videos\.csv(#[0-9]+)?\z", 1)
    columns = [country.alias("country"), F.col("_load_no").alias("load_no"), F.col("_line").alias("line_no"), *[n for n, _ in VIDEO_COLUMNS]]
    tables = [lake.stored(n).select(*columns) for n in lake.names() if n.startswith(L.VIDEO_TABLE_PREFIX)]
    if not tables:
        fields = ", ".join(f"{n} {t}" for n, t in VIDEO_COLUMNS)
        return lake.spark.createDataFrame([], f"country string, load_no bigint, line_no bigint, {fields}")
    return reduce(DataFrame.unionByName, tables)


# ---------------------------------------------------------------- taking a load back

def withdraw_load(spark: SparkSession, files: DataFrame, lake: Lake, load_no: int | None = None) -> None:
    """Take load ``load_no`` (the first one that loaded a file) back out of the lake for good.

    Its rows may have kept out later ones, so the tables it loaded into are built again from the
    landed ``files`` of the other loads, in a lake of their own, and then published one by one. The
    load is recorded as withdrawn first and its files' statuses change last: a stopped run leaves
    every table readable, and withdrawing again completes it.
    """
    lake.recover()
    known = lake.stored(STATUS_TABLE) if lake.exists(STATUS_TABLE) else None
    if load_no is None and known is not None:
        load_no = known.where(F.col("status") == LOADED).agg(F.min("load_no")).first()[0]
    if load_no is None:
        return
    of_load = F.col("load_no") == load_no
    if not lake.exists(WITHDRAWN_TABLE) or lake.stored(WITHDRAWN_TABLE).where(of_load).isEmpty():
        lake.append(WITHDRAWN_TABLE, spark.createDataFrame([(load_no,)], "load_no bigint"))
    if known is None:
        return
    tables = [r[0] for r in known.where(of_load & (F.col("status") == LOADED)).select("table_name").distinct().collect()]
    others = known.where(~of_load & ~F.col("table_name").isin(tables))
    taken = known.where(of_load).withColumns({"status": F.lit(WITHDRAWN), "row_count": F.lit(0).cast("bigint")})
    statuses = others.unionByName(taken)
    rebuilt = Lake.fresh(spark, "rebuilt")
    again = known.where(F.col("table_name").isin(tables)).join(lake.stored(WITHDRAWN_TABLE), "load_no", "left_anti").select("path")
    refresh(spark, files.join(again, "path", "left_semi").select(files.columns), rebuilt)
    for table in tables:
        if rebuilt.exists(table):
            lake.adopt(table, rebuilt)
        elif lake.exists(table):
            lake.discard(table)
    if rebuilt.exists(STATUS_TABLE):
        statuses = statuses.unionByName(rebuilt.stored(STATUS_TABLE))
    lake.replace(STATUS_TABLE, statuses)
    rebuilt.remove()


# ---------------------------------------------------------------- single-folder ingestion

def _latest_load(files: DataFrame, folder: str) -> int | None:
    """The last load that delivered a candidate file to the folder."""
    return candidates(files, folder).agg(F.max("load_no")).first()[0]


def ingest_folder(spark: SparkSession, files: DataFrame, folder: str, load_no: int | None = None,
                  lake: Lake | None = None) -> DataFrame:
    """Load one load's files (by default the latest's) of one folder into the lake left by the earlier loads.

    The lake is brought up to the load before (both folders, in order), then this folder's files
    of the load are merged. Returns one status row per candidate file of the load and folder.
    """
    if load_no is None:
        load_no = _latest_load(files, folder)
    lake = lake or Lake.fresh(spark, "lake")
    if load_no is None:
        return spark.createDataFrame([], "file_id bigint, path string, table_name string, encoding string, "
                                         "status string, row_count bigint")
    refresh(spark, files, lake, until_load=load_no - 1)
    run = Run(spark, lake, files.where((F.col("load_no") == load_no) & (F.col("folder") == folder)), uuid.uuid4().hex[:12])
    run.apply([folder])
    return run.finish().select(*STATUS_COLUMNS)


# ---------------------------------------------------------------- uploads

def import_uploads(spark: SparkSession, files: DataFrame, lake: Lake, preview_rows: int = 5) -> DataFrame:
    """Import uploaded CSV files as lake tables under their checked names, later uploads replacing earlier.

    Each upload is invalid_name (never read), failed (invalid UTF-8 or a line of the wrong field count; its
    table stays as it was) or created. Files are parsed once; only the last created upload of each name
    is written as a table, its cells typed by ``landing.infer_types``. Returns one status row per upload.
    """
    uploads = files.where(F.col("folder") == L.UPLOAD_FOLDER)
    named = L.valid_table_name(F.col("requested_table"))
    parsed = parse(uploads.where(named), fallback=False)
    created = F.col("readable")
    judged = parsed.files.select(
        "file_id", "requested_table", F.lower("requested_table").alias("table_name"),
        F.when(created, "created").otherwise("failed").alias("status"),
        F.when(created, F.col("line_count")).otherwise(0).cast("bigint").alias("row_count"), "load_no", "path", "header")
    nothing = lambda kind: F.lit(None).cast(kind)
    refused = uploads.where(~named).select(
        "file_id", "requested_table", nothing("string").alias("table_name"), F.lit("invalid_name").alias("status"),
        F.lit(0).cast("bigint").alias("row_count"), "load_no", "path", nothing("array<string>").alias("header"))
    run = uuid.uuid4().hex[:12]
    status_table, lines_table = Internal(f"{LINES_PREFIX}{run}_status"), Internal(f"{LINES_PREFIX}{run}")
    judged.unionByName(refused).write.format("parquet").saveAsTable(lake.ident(status_table))
    statuses = spark.table(lake.ident(status_table))  # dropped by the next ``recover``

    latest = Window.partitionBy("table_name").orderBy(F.col("load_no").desc(), F.col("path").desc())
    chosen = statuses.where(F.col("status") == "created").withColumn("__r", F.row_number().over(latest)).where("__r = 1").drop("__r")
    lines = parsed.lines.select("file_id", "load_no", "path", "line_no", "values").join(chosen.select("file_id", "table_name", "header"), "file_id")
    lake.create_partitioned(lines_table, lines, "table_name")
    lines = spark.table(lake.ident(lines_table))
    found = L.infer_types(L.cells(lines, ["file_id"]), L.header_columns(chosen.withColumnRenamed("row_count", "line_count")))
    types: dict[str, list[tuple[int, str, str]]] = {}
    for row in found.join(chosen.select("file_id", "table_name"), "file_id").collect():
        types.setdefault(row["table_name"], []).append((row["position"], row["column_name"], row["data_type"]))
    for table, columns in sorted(types.items()):
        values = [L.cast_text(L.missing_to_null(F.element_at("values", position)), kind).alias(name) for position, name, kind in sorted(columns)]
        lake.replace(table, _with_bookkeeping(lines.where(F.col("table_name") == table), values))
        print(table)
        lake.preview(table, preview_rows).show(preview_rows)
    lake.drop_unused([lines_table])
    return statuses.select("file_id", "requested_table", "table_name", "status", "row_count")


# ---------------------------------------------------------------- queries over a data folder

def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_TABLE)


def query_csv_folder_listing(spark, data_dir):
    return L.list_files(_landing(spark, data_dir))


def query_csv_file_encoding(spark, data_dir):
    return L.file_encodings(_landing(spark, data_dir))


def query_parse_video_files(spark, data_dir):
    parsed = parsed_candidates(_landing(spark, data_dir), L.VIDEO_FOLDER)
    return video_rows(parsed.readable_lines()).drop("load_no", "path")


def query_parse_corona_cells(spark, data_dir):
    parsed = parsed_candidates(_landing(spark, data_dir), L.COVID_FOLDER)
    return L.cells(parsed.readable_lines(), ["file_id"])


def query_infer_csv_column_types(spark, data_dir):
    files = _landing(spark, data_dir)
    both = file_column_types(parsed_candidates(files, L.COVID_FOLDER)).unionByName(
        file_column_types(parsed_candidates(files, L.VIDEO_FOLDER)))
    return both.select("file_id", "column_name", "non_null", "data_type")


def query_check_load_schema(spark, data_dir):
    return header_check(parsed_candidates(_landing(spark, data_dir), L.COVID_FOLDER))


def query_widen_load_types(spark, data_dir):
    typed = Refresh(_landing(spark, data_dir)).loaded_file_types()
    cols = typed.select("table_name", "column_name", F.when(F.col("non_null") > 0, F.col("data_type")).alias("t"))
    return cols.groupBy("table_name", "column_name").agg(L.widen_column(F.collect_set("t")).alias("data_type"))


def query_ingest_video_folder(spark, data_dir, load_no=None):
    return ingest_folder(spark, _landing(spark, data_dir), L.VIDEO_FOLDER, load_no)


def query_ingest_covid_folder(spark, data_dir, load_no=None):
    return ingest_folder(spark, _landing(spark, data_dir), L.COVID_FOLDER, load_no)


def refreshed_lake(spark: SparkSession, data_dir: str) -> tuple[Lake, DataFrame]:
    lake = Lake.fresh(spark, "lake")
    statuses = refresh(spark, _landing(spark, data_dir), lake)
    return lake, statuses


def query_refresh_lake(spark, data_dir):
    lake, statuses = refreshed_lake(spark, data_dir)
    return lake_summary(lake, statuses)


def query_lake_table_versions(spark, data_dir):
    return table_versions(*refreshed_lake(spark, data_dir))


def query_csv_import_table(spark, data_dir):
    lake = Lake.fresh(spark, "lake")
    return import_uploads(spark, _landing(spark, data_dir), lake)


def query_drop_lake_table(spark, data_dir, name="youtube_usvideos", if_exists=True):
    lake, _ = refreshed_lake(spark, data_dir)
    lake.drop(name, if_exists=if_exists)
    return lake.row_counts()


def query_lake_overview(spark, data_dir):
    lake, _ = refreshed_lake(spark, data_dir)
    lake.show_samples(5)
    return lake.overview()


def query_lake_file_status_history(spark, data_dir):
    lake, _ = refreshed_lake(spark, data_dir)
    return lake.stored(STATUS_TABLE).select("file_id", "load_no", "folder", "path", "run_id", "table_name", "encoding", "status", "row_count")


def query_withdraw_load(spark, data_dir, load_no=None):
    lake, _ = refreshed_lake(spark, data_dir)
    withdraw_load(spark, _landing(spark, data_dir), lake, load_no)
    return lake_summary(lake, lake.stored(STATUS_TABLE))
