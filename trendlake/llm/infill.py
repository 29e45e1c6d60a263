"""Fill-in-the-middle training texts: a text is cut in three, and the middle moves to the end.

Cuts are drawn in lines or characters but made in UTF-8 bytes. An index of the multibyte
characters alone, with how many bytes each has in excess of one, converts between the two; a text
without any needs nothing but arithmetic. All texts of an Arrow batch are cut together. Python only says
where to cut; Spark puts the pieces together, as whole texts sent back by Python can block its workers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
SEED = 7


class CharIndex:
    """Converts places between bytes and characters of UTF-8 ``data`` by its multibyte characters."""

    def __init__(self, data: np.ndarray) -> None:
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.chars = self.bytes - self.excess[:-1]

    def to_chars(self, at: np.ndarray) -> np.ndarray:
        return at - self.excess[np.searchsorted(self.bytes, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        return at + self.excess[np.searchsorted(self.chars, at)]


def _line_ends(data: np.ndarray, start: np.ndarray, end: np.ndarray):
    """How many lines each text has, and a function from line counts to the byte where so many end."""
    breaks = np.flatnonzero(data == 10)
    first, past = np.searchsorted(breaks, start), np.searchsorted(breaks, end)
    padded = np.append(breaks, 0)
    ended = np.where(past > first, padded[past - 1] + 1, start)

    def end_of(count: np.ndarray) -> np.ndarray:
        inside = padded[np.minimum(first + np.maximum(count, 1) - 1, len(breaks))] + 1
        return np.where(count == 0, start, np.where(count <= past - first, inside, end))

    return past - first + (ended < end), end_of


def draws(seed: int, keys: list[int | None]) -> np.ndarray:
    """Four numbers below 2**32 for each key, the same in every run."""
    digests = [hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).digest()[:16] for k in keys]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line", percent: int = 100,
                   spm_percent: int = 50, seed: int = SEED) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, text) for every row; ``text`` is the rearranged text.

    A text of ``n`` units (lines with their breaks, or characters: ``unit`` "line" or "char") is cut
    after two numbers of them, drawn from 0 to n by ``seed`` and id. ``percent`` of the texts are
    rearranged, ``spm_percent`` of these with the suffix first (form "spm"), the others with the
    prefix first ("psm"). Empty texts and those that hold a mark stay as they are ("plain", without
    prefix_chars and middle_chars). A NULL text is an empty one. Rows of one id share their draws;
    a NULL id is an id of its own. Other columns are ignored.
    """
    if unit not in ("line", "char"):
        raise ValueError(f"unit must be 'line' or 'char', not {unit!r}")

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:bounds[-1]]
            start, end, index = bounds[:-1], bounds[1:], CharIndex(data)
            first_char = index.to_chars(start)
            if unit == "line":
                n, end_of = _line_ends(data, start, end)
            else:
                n, end_of = index.to_chars(end) - first_char, lambda count: index.to_bytes(first_char + count)
            drawn = draws(seed, ids.to_pylist())
            cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
            left, right = end_of(cuts[:, 0]), end_of(cuts[:, 1])
            chars = [index.to_chars(left) - first_char, index.to_chars(right) - index.to_chars(left)]
            columns = [n, *chars, (left - start).astype(np.int32), (right - start).astype(np.int32), drawn[:, 2] % 100 >= percent, drawn[:, 3] % 100 < spm_percent]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "prefix", "middle", "left", "right", "whole", "spm"])

    places = F.arrow_udf(run, "struct<n: long, prefix: long, middle: long, left: int, right: int, whole: boolean, spm: boolean>",
                         F.ArrowUDFType.SCALAR_ITER)
    text, data = F.col("text"), F.col("text").cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("cut", places("doc_id", data))
    marked = reduce(Column.__or__, [text.contains(m) for m in (PREFIX, SUFFIX, MIDDLE)])
    rows = rows.withColumn("form", F.when((text == "") | F.col("cut.whole") | marked, PLAIN).when(F.col("cut.spm"), SPM).otherwise(PSM))
    left, right, form = F.col("cut.left"), F.col("cut.right"), F.col("form")
    prefix = F.concat(F.lit(PREFIX).cast("binary"), F.substring(data, F.lit(1), left))
    middle = F.concat(F.lit(MIDDLE).cast("binary"), F.substring(data, left + 1, right - left))
    suffix = F.concat(F.lit(SUFFIX).cast("binary"), F.substring(data, right + 1, F.octet_length(text)))
    made = F.when(form == SPM, F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    return rows.select(
        "doc_id", "cut.n", "form", F.when(form != PLAIN, F.col("cut.prefix")).alias("prefix_chars"),
        F.when(form != PLAIN, F.col("cut.middle")).alias("middle_chars"),
        F.when(form == PLAIN, text).otherwise(made.cast("string")).alias("text"))


def restored(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, exactly as it was.

    A rearranged text holds each mark once, so plain searches find the parts.
    """
    after = lambda mark: F.substring_index(text, mark, -1)
    between = lambda first, second: F.substring_index(F.substring_index(text, second, 1), first, -1)
    return F.when(form == PSM, F.concat(between(PREFIX, SUFFIX), after(MIDDLE), between(SUFFIX, MIDDLE))).when(
        form == SPM, F.concat(between(PREFIX, MIDDLE), after(MIDDLE), between(SUFFIX, PREFIX))).otherwise(text)
