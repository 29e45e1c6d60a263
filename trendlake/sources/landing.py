"""Landing files: which files load into which table, how their bytes decode, and CSV parsing.

The landing table holds one row per file found in a landing folder, with the file's bytes in
``content``. Parsing uses SQL built-ins only, so it runs in the JVM with no Python: a file is
decoded and cut into records by one regular expression, records are exploded into rows, and
each row's fields are parsed by Spark's own CSV parser (``from_csv``). Field counts are checked
by counting commas outside quoted chunks, and per-file results are a partial aggregate.

CSV dialect: a header row, commas, ``"`` quoting with ``""`` for a literal quote, quoted fields
may hold commas, newlines and a final backslash (which escapes nothing), ``\\n`` line ends.
``NA``, ``null`` and empty fields are missing values. Blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions import name_col
from trendlake.session import scratch_path

# Folder names in the landing area and the table-name prefix of each.
VIDEO_FOLDER = "youtube"
COVID_FOLDER = "corona"
UPLOAD_FOLDER = "upload"
VIDEO_TABLE_PREFIX = "youtube_"

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# Field texts that mean a missing value.
NULL_TOKENS = ("NA", "null", "")

# A valid user-typed table name: ASCII letters, digits and underscores.
TABLE_NAME_PATTERN = r"\A[A-Za-z0-9_]+\z"

# Inferred column types, and the patterns that decide them.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# ---------------------------------------------------------------- file listing

def is_candidate(file_name: Column, size_bytes: Column) -> Column:
    """A loadable file: name ends in '.csv' exactly, starts with neither '_' nor '.', and is not empty."""
    return (file_name.endswith(".csv") & ~file_name.startswith("_") & ~file_name.startswith(".")
            & (size_bytes > 0))


def valid_table_name(name: Column) -> Column:
    return name.isNotNull() & name.rlike(TABLE_NAME_PATTERN)


def target_table(folder: Column, file_name: Column, size_bytes: Column, requested: Column) -> Column:
    """Table a landing file loads into, following its folder's naming rule; NULL when it loads nowhere."""
    # Character by character: lower() alone turns a final capital sigma into another letter.
    stem = F.lower(F.replace(F.regexp_replace(file_name, r"\.csv\z", ""), F.lit("Σ"), F.lit("σ")))
    name = (F.when(folder == VIDEO_FOLDER, F.concat(F.lit(VIDEO_TABLE_PREFIX), stem))
            .when(folder == COVID_FOLDER, stem)
            .when((folder == UPLOAD_FOLDER) & valid_table_name(requested), F.lower(requested)))
    return F.when(is_candidate(file_name, size_bytes), name)


def list_files(files: DataFrame) -> DataFrame:
    """file_id, folder, file_name, table_name for every landing file (table_name NULL if none)."""
    return files.select(
        "file_id", "folder", "file_name",
        target_table(F.col("folder"), F.col("file_name"), F.col("size_bytes"), F.col("requested_table"))
        .alias("table_name"),
    )


# ---------------------------------------------------------------- decoding

def is_utf8(content: Column) -> Column:
    """True when the bytes are valid UTF-8 (empty content is)."""
    return F.is_valid_utf8(content.cast("string"))


def decode_text(content: Column, fallback: bool | Column = True) -> Column:
    """The file's text: UTF-8 when valid, else Latin-1 (``fallback``).

    Without the fallback, invalid bytes are kept as they are, so the header can still be read;
    such a file is never readable (its ``encoding`` is NULL).
    """
    return F.when(~F.lit(fallback) | is_utf8(content), content.cast("string")).otherwise(F.decode(content, LATIN1))


def encoding_of(content: Column, fallback: bool | Column = True) -> Column:
    return F.when(is_utf8(content), F.lit(UTF8)).when(F.lit(fallback), F.lit(LATIN1))


def file_encodings(files: DataFrame) -> DataFrame:
    """Per video candidate file: file_id, valid_utf8, encoding, and the character count of its text."""
    cand = files.where((F.col("folder") == VIDEO_FOLDER) & is_candidate(F.col("file_name"), F.col("size_bytes")))
    return cand.select(
        "file_id",
        is_utf8(F.col("content")).alias("valid_utf8"),
        encoding_of(F.col("content")).alias("encoding"),
        F.length(decode_text(F.col("content"))).cast("bigint").alias("chars"),
    )


# ---------------------------------------------------------------- CSV splitting

# One record: a run of quoted chunks and unquoted text up to a line end outside quotes. The
# possessive quantifiers keep the regex linear and its recursion shallow on long fields.
RECORD_PATTERN = '(?:"[^"]*+"|[^"\\r\\n]++)++'
# A quoted chunk; a doubled quote inside a field splits it into adjacent chunks, which is harmless.
# Everything else that is no separator goes as well, so that only the separating commas remain.
NO_SEPARATOR_PATTERN = '"[^"]*+"|[^",]++|"'
# Options of the field parser: '"' quotes and escapes itself; a backslash is an ordinary character.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def records(text: Column) -> Column:
    """The text's records in order: line ends inside quotes stay in their record; blank lines vanish."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def field_count(record: Column) -> Column:
    """Number of fields of a record: one more than its commas outside quoted chunks."""
    return F.length(F.regexp_replace(record, NO_SEPARATOR_PATTERN, "")) + F.lit(1)


def _csv_schema(width: int) -> str:
    return ", ".join(f"c{i} STRING" for i in range(max(width, 1)))


def fields(record: Column, width: int, count: Column) -> Column:
    """The record's first ``count`` field texts, unquoted, parsed by Spark's CSV parser.

    Unquoted empty fields come back as NULL; quoted empty ones as ''. ``width`` must be at least
    ``count``; fields beyond ``width`` are ignored (such a record fails the field-count check).
    """
    parsed = F.from_csv(record, F.lit(_csv_schema(width)), CSV_OPTIONS)
    values = F.array(*[parsed.getField(f"c{i}") for i in range(max(width, 1))])
    return F.slice(values, 1, F.least(count, F.lit(max(width, 1))))


def missing_to_null(value: Column) -> Column:
    """NULL for the missing-value tokens (and for NULL)."""
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def first_record(text: Column) -> Column:
    """The text's first record. The whole text is searched only if its first line is blank or ends inside quotes."""
    line = F.substring_index(text, "\n", 1)
    closed = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 0
    found = F.regexp_extract(line, RECORD_PATTERN, 0)
    return F.when(closed & (found != ""), found).otherwise(F.regexp_extract(text, RECORD_PATTERN, 0))


class ParsedFiles:
    """Landing files split into records and fields, as two DataFrames.

    ``files``: one row per file with ``keep`` columns, ``encoding``, ``header`` (array of names),
    ``line_count``, ``well_formed`` (every data line has the header's field count) and
    ``readable`` (decodable and well formed). ``lines``: one row per data line of every file
    with ``keep``, ``line_no`` (1-based), ``header`` and ``values`` (field texts as written,
    missing tokens not yet turned to NULL).

    They are made from ``heads`` (the files with ``encoding`` and ``header`` only) and ``records``
    (the lines, each with ``__ok``: whether it has the header's field count). A job that stores the
    records builds a new ``ParsedFiles`` on them, so that no later step splits the files again.
    """

    def __init__(self, heads: DataFrame, records: DataFrame):
        self.heads, self.records = heads, records
        checks = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("line_count"), F.bool_and("__ok").alias("__all_ok"))
        info = heads.join(checks, on="file_id", how="left").withColumns({
            "line_count": F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint"),
            "well_formed": F.col("header").isNotNull() & F.coalesce(F.col("__all_ok"), F.lit(True))}).drop("__all_ok")
        self.files = info.withColumn("readable", F.col("encoding").isNotNull() & F.col("well_formed"))
        self.lines = records.drop("__ok")

    def only(self, file_ids: list[int]) -> "ParsedFiles":
        keep = F.col("file_id").isin(file_ids)
        return ParsedFiles(self.heads.where(keep), self.records.where(keep))

    def readable_lines(self) -> DataFrame:
        ok = self.files.where(F.col("readable")).select("file_id")
        return self.lines.join(ok, on="file_id", how="left_semi")


def parse_files(files: DataFrame, fallback: bool | Column, keep: list[str] | None = None,
                partitions: int | None = None) -> ParsedFiles:
    """Decode and split landing files; see ``ParsedFiles``.

    Files are first spread over ``partitions`` tasks by id (a landing table may be a single
    Parquet row group); each file is decoded where it lands and its records are exploded into
    rows, so a large file's lines are parsed as rows, not as one nested value. The header is
    the first record (a first-match search, not a full split). One pass over the contents stores
    every file's header; the widest one sizes the field parser's schema, and later steps that ask
    for headers or encodings read no content again. Line counts and field-count checks are a
    partial aggregate of the exploded lines. ``fallback`` may differ by file.
    """
    keep = list(keep or files.columns)
    keep = [c for c in keep if c != "content"]
    n = partitions or int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.repartition(n, "file_id")
    text = decode_text(F.col("content"), fallback)
    decoded = spread.select(*keep, encoding_of(F.col("content"), fallback).alias("encoding"), text.alias("__text"))
    # A leading byte order mark belongs to no field (it still counts as a character of the file);
    # it can only open the header, so only the header record is stripped of it.
    head = F.regexp_replace(first_record(F.col("__text")), "^\ufeff", "")
    with_head = decoded.withColumn("__head", F.when(head != "", head)).withColumn(
        "__hcount", F.when(F.col("__head").isNotNull(), field_count(F.col("__head"))))
    stored = scratch_path(files.sparkSession, "csv-heads")
    with_head.drop("__text").write.parquet(stored)
    heads = files.sparkSession.read.parquet(stored)
    width = heads.agg(F.max("__hcount")).first()[0] or 1
    header = F.when(F.col("__head").isNotNull(), fields(F.col("__head"), width, F.col("__hcount")))
    with_header = with_head.withColumn("header", header)
    exploded = with_header.select(*keep, "header", "__hcount",
                                  F.posexplode(records(F.col("__text"))).alias("__pos", "__rec")).where(F.col("__pos") > 0)
    lines = exploded.select(
        *keep, F.col("__pos").cast("bigint").alias("line_no"), "header",
        fields(F.col("__rec"), width, F.col("__hcount")).alias("values"),
        (field_count(F.col("__rec")) == F.col("__hcount")).alias("__ok"),
    )
    return ParsedFiles(heads.withColumn("header", header).select(*keep, "encoding", "header"), lines)


def cells(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per data line and header column: ``keep``, line_no, column_name, position, value."""
    z = F.arrays_zip(F.col("header").alias("name"), F.col("values").alias("value"))
    out = lines.select(*keep, "line_no", F.posexplode(z).alias("__i", "__c"))
    return out.select(*keep, "line_no", F.col("__c.name").alias("column_name"),
                      (F.col("__i") + 1).cast("int").alias("position"),
                      missing_to_null(F.col("__c.value")).alias("value"))


def named_values(lines: DataFrame, keep: list[str], columns: Sequence[str]) -> DataFrame:
    """``keep`` and one text column per name: the line's value under that header, NULL when missing or not in the header.

    Each value is looked up in a step of its own, so that later steps, which test it several times, do not repeat the search.
    """
    found = [F.get("values", (F.array_position("header", F.lit(c)) - 1).cast("int")).alias(c) for c in columns]
    return lines.select(*keep, *found).select(*keep, *[missing_to_null(name_col(c)).alias(c) for c in columns])


# ---------------------------------------------------------------- typing cells

def as_bigint(value: Column) -> Column:
    """Integer text (optional sign, digits) within 64 bits as bigint, else NULL."""
    return F.when(value.rlike(INT_PATTERN), value.try_cast("bigint"))


def as_double(value: Column) -> Column:
    return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))


def as_boolean(value: Column) -> Column:
    low = F.lower(value)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def cast_text(value: Column, data_type: str) -> Column:
    """A cell's text in the stored type chosen for its column."""
    if data_type == "bigint":
        return as_bigint(value)
    if data_type == "double":
        return as_double(value)
    if data_type == "boolean":
        return as_boolean(value)
    return value


def type_evidence(value: Column) -> list[Column]:
    """Aggregates that tell which types hold every non-NULL value of a group."""
    return [F.count(value).alias("non_null"),
            F.bool_and(value.rlike(INT_PATTERN) & value.try_cast("bigint").isNotNull()).alias("__int"),
            F.bool_and(value.rlike(DECIMAL_PATTERN)).alias("__dec"),
            F.bool_and(F.lower(value).isin("true", "false")).alias("__bool")]


def narrowest_type() -> Column:
    """The narrowest type that the evidence allows: bigint, else double, else boolean (any case), else string."""
    return (F.when(F.col("__int"), F.lit("bigint")).when(F.col("__dec"), F.lit("double"))
            .when(F.col("__bool"), F.lit("boolean")).otherwise(F.lit("string")))


def infer_types(cell_rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Per (file_id, column): non_null and the narrowest type that holds every value.

    ``columns`` lists every (file_id, position, column_name, has_lines) of the files, so columns of
    header-only files appear too. A column without values is double when the file has data lines,
    string otherwise.
    """
    per_col = cell_rows.where(F.col("value").isNotNull()).groupBy("file_id", "position").agg(*type_evidence(F.col("value")))
    joined = columns.join(per_col, on=["file_id", "position"], how="left")
    dtype = F.when(F.coalesce(F.col("non_null"), F.lit(0)) == 0,
                   F.when(F.col("has_lines"), F.lit("double")).otherwise(F.lit("string"))).otherwise(narrowest_type())
    return joined.select("file_id", "column_name", "position",
                         F.coalesce(F.col("non_null"), F.lit(0).cast("bigint")).alias("non_null"),
                         dtype.alias("data_type"))


def header_columns(files: DataFrame) -> DataFrame:
    """(file_id, position, column_name, has_lines) for every header column of parsed files."""
    return files.select("file_id", (F.col("line_count") > 0).alias("has_lines"),
                        F.posexplode("header").alias("__i", "column_name")).select(
        "file_id", (F.col("__i") + 1).cast("int").alias("position"), "column_name", "has_lines")


def widen(types: list[str]) -> str:
    """Common type of several loads' types: equal stays, bigint with double is double, else string."""
    present = set(types)
    if not present:
        return "string"
    if len(present) == 1:
        return present.pop()
    if present == {"bigint", "double"}:
        return "double"
    return "string"


def widen_column(types: Column) -> Column:
    """``widen`` over an array column of type names (NULL entries ignored)."""
    distinct = F.array_distinct(F.filter(types, lambda t: t.isNotNull()))
    return (F.when(F.size(distinct) == 0, F.lit("string"))
            .when(F.size(distinct) == 1, F.element_at(distinct, 1))
            .when((F.size(distinct) == 2) & F.array_contains(distinct, "bigint") & F.array_contains(distinct, "double"),
                  F.lit("double"))
            .otherwise(F.lit("string")))
