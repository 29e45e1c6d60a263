"""Drop lines that many documents share: menus, notices and other boilerplate.

Lines are compared by a 128-bit hash of their stripped, lower-cased form, so only short rows are
shuffled and a line that a third of all documents hold costs no more than others. What leaves the
search are the places of dropped lines; each text meets them once and is put together from the
stretches between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.support import cut

MIN_DOCS = 2
MIN_CHARS = 10
WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at the ends is stripped, and A-Z are lower-cased."""
    bare = F.btrim(line, F.lit(WHITE))
    # ``lower`` is much faster than ``translate``, but also changes letters beyond A-Z.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _both_hashes(*values: Column) -> list[Column]:
    """Two independent 64-bit hashes; together they tell any number of texts apart."""
    return [F.xxhash64(*values), F.xxhash64(F.lit(1), *reversed(values))]


def _stretches(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted places ``dropped``."""
    def between(k: Column) -> Column:
        start = F.when(k > 0, F.get(dropped, k - 1) + 1).otherwise(0)
        return F.slice(lines, start + 1, F.coalesce(F.get(dropped, k), F.size(lines)) - start)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), between))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS,
                      min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every row, without the lines that other documents hold.

    A line of at least ``min_chars`` characters that stands in ``min_docs`` documents or more stays
    only in the one of smallest id, there as often as it was. A NULL or empty text is one empty
    line and comes back as an empty text. Rows of one id count as one document; so do all rows
    without an id, which come after every other one. Repeated rows stay. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    row = [h.alias(name) for h, name in zip(_both_hashes(F.col("doc_id"), F.col("text")), ("row_a", "row_b"))]
    split = named.select("doc_id", *row, F.split("text", "\n").alias("lines"))
    keys = split.select("doc_id", "row_a", "row_b", F.posexplode("lines").alias("at", "line")).select(
        "doc_id", "row_a", "row_b", "at", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    hashed = keys.select("doc_id", "row_a", "row_b", "at", *[
        h.alias(name) for h, name in zip(_both_hashes(F.col("key")), ("key_a", "key_b"))])
    holders = F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))
    # Written out first, so that the join below can split the rows of a very common line over tasks.
    shared = cut(hashed.groupBy("key_a", "key_b").agg(holders.alias("docs"), F.min("doc_id").alias("first")).where(
        F.col("docs") >= min_docs).select("key_a", "key_b", "first"))
    dropped = hashed.join(shared, ["key_a", "key_b"]).where(~F.col("doc_id").eqNullSafe(F.col("first"))).groupBy(
        "row_a", "row_b").agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    met = split.join(dropped, ["row_a", "row_b"], "left")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(_stretches(F.col("lines"), F.col("dropped")))
    return met.select("doc_id", F.array_join(kept, "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                      F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
