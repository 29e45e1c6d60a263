"""CSV files read where they lie, whatever their size and encoding, each by many tasks.

Quoted fields may hold line breaks, so a stretch of a file does not tell by itself where its records begin:
that depends on whether the quotes before it are closed. Each stretch therefore numbers its lines for both
cases, one small row a stretch settles which case holds, and lines of one record are then put together.
The records are written once in the shared scratch folder, and every later step reads them from there.

Text comes back as it was written, with one exception: in a file whose records end in ``\\r\\n``, such line
breaks inside quotes come back as ``\\n``.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.session import scratch_path
from trendlake.sources import landing as L

# A line with the character that ends it; both "\n" and "\r" do.
_LINE_PATTERN = r"[^\r]*+\r|[^\r]++"


def _exactly(location: str) -> str:
    """A path that stands for one file, though its name holds characters of a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", location)


def _numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines of each stretch (path, start) with ``open``, the quotes before them there, and how many records began so far.

    ``closed_no`` counts them if no quote was open at the stretch's start, ``open_no`` if one was.
    """
    upto = Window.partitionBy("path", "start").orderBy("place", "piece")
    begins = lambda parity: F.sum(F.when((F.col("open") % 2 == parity) & ~F.col("blank"), 1).otherwise(0)).over(upto)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    return (lines.withColumns({"quotes": quotes, "blank": F.col("line").isin("\r", "\n")})
            .withColumn("open", F.sum("quotes").over(upto) - F.col("quotes"))
            .withColumns({"closed_no": begins(0), "open_no": begins(1)}))


def _stretches(lines: DataFrame) -> DataFrame:
    """One row per stretch: whether it starts inside quotes, and how many records began before it."""
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    found = lines.groupBy("path", "start").agg(F.sum("quotes").alias("quotes"), F.max("closed_no").alias("closed"), F.max("open_no").alias("opened"))
    found = found.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    began = F.when(F.col("inside") == 0, F.col("closed")).otherwise(F.col("opened"))
    return found.select("path", "start", "inside", F.coalesce(F.sum(began).over(before), F.lit(0)).alias("earlier"))


def read_records(files: DataFrame) -> DataFrame:
    """path, record_no (from 1), text and valid_utf8 of every record of the files; the text's characters are the file's bytes, line end included."""
    spark = files.sparkSession
    # Bytes are kept as characters of Latin-1 until the whole file is known to be UTF-8 or not.
    pieces = F.regexp_extract_all(F.concat(F.decode(F.col("value").cast("binary"), L.LATIN1), F.lit("\n")), F.lit(_LINE_PATTERN), 0)
    lines = [spark.read.text(_exactly(r["location"]), lineSep="\n").select(
        F.lit(r["path"]).alias("path"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"),
        F.is_valid_utf8("value").alias("valid"), F.posexplode(pieces).alias("piece", "line"))
        for r in files.select("path", "location").collect()]
    if not lines:
        return spark.createDataFrame([], "path string, record_no bigint, text string, valid_utf8 boolean")
    folder = scratch_path(spark, "csv-lines")
    _numbered_lines(reduce(DataFrame.union, lines)).write.parquet(folder)
    lines = spark.read.parquet(folder)
    number = F.col("earlier") + F.when(F.col("inside") == 0, F.col("closed_no")).otherwise(F.col("open_no"))
    between = F.col("blank") & ((F.col("inside") + F.col("open")) % 2 == 0)
    placed = lines.join(F.broadcast(_stretches(lines)), ["path", "start"]).where(~between).withColumn("record_no", number)
    parts = F.array_sort(F.collect_list(F.struct("start", "place", "piece", "line")))
    return placed.groupBy("path", "record_no").agg(parts.alias("parts"), F.bool_and("valid").alias("valid_utf8")).select(
        "path", "record_no", F.array_join("parts.line", "").alias("text"), "valid_utf8")


def parse_files(files: DataFrame, fallback: bool | Column) -> L.ParsedFiles:
    """Like ``landing.parse_files``, for rows that name a file's ``location`` instead of holding its content.

    Each file adds a branch to the plan: meant for folders of up to some hundred files of any size,
    not for a landing table of many small ones.
    """
    spark = files.sparkSession
    folder = scratch_path(spark, "csv-records")
    read_records(files).write.parquet(folder)
    records = spark.read.parquet(folder)
    found = records.groupBy("path").agg(F.bool_and("valid_utf8").alias("utf8"), F.max(F.when(F.col("record_no") == 1, F.col("text"))).alias("head"))
    utf8 = F.coalesce("utf8", F.lit(True))

    def as_text(record: Column) -> Column:
        text = F.regexp_replace(record, r"[\r\n]\z", "")
        text = F.when(F.endswith("head", F.lit("\r")), F.replace(text, F.lit("\r\n"), F.lit("\n"))).otherwise(text)
        return F.when(utf8 | ~F.lit(fallback), F.encode(text, L.LATIN1).cast("string")).otherwise(text)

    heads = files.join(found, "path", "left").withColumns({
        "encoding": F.when(utf8, L.UTF8).when(F.lit(fallback), L.LATIN1), "__head": as_text(F.col("head")),
        "__hcount": L.field_count(as_text(F.col("head")))})
    stored = scratch_path(spark, "csv-heads")
    heads.write.parquet(stored)
    heads = spark.read.parquet(stored)
    width = heads.agg(F.max("__hcount")).first()[0] or 1
    known = heads.withColumn("header", L.fields(F.col("__head"), width, F.col("__hcount")))
    lines = records.where("record_no > 1").drop("valid_utf8").join(F.broadcast(known), "path").withColumn("text", as_text(F.col("text")))
    kept = [c for c in files.columns if c != "path"]
    return L.ParsedFiles(known.select("path", *kept, "encoding", "header"), lines.select(
        "path", (F.col("record_no") - 1).alias("line_no"), L.fields(F.col("text"), width, F.col("__hcount")).alias("values"),
        (L.field_count(F.col("text")) == F.col("__hcount")).alias("__ok"), *kept, "header"))
