"""Find stretches in which a text repeats the same few words again and again, and collapse them.

A run is a maximal stretch of words with a smallest period that fits into it four times or more.
Periods of a few words are found by comparing the text with itself, shifted. Longer ones are
looked for at scales of 8, 16, 32 ... words. At each scale a hash selects positions that depend
only on the words after them, so that a selected position comes again one period later; two
neighbouring positions with equal words after them propose their distance as a period, which is then
checked word by word. Stretches of much smaller periods, in which no position would stand out,
select none: their runs are known from the scales before.

Every run is found. In a run of period q, at the scale s with s <= q < 2s, some position among the
first s is selected, and what selects it (the next 2s words) stands one period later in the run too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6
FIRST_SCALE = 8
WORDS_AT_ONCE = 1 << 20
NOTHING = np.uint64(2 ** 64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _shifted_runs(words: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches that equal themselves ``period`` words on, four periods long at least."""
    same = np.concatenate([[False], words[:-period] == words[period:], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    for start, end in edges[edges[:, 1] - edges[:, 0] >= (MIN_REPEATS - 1) * period].tolist():
        yield start, end + period


def _selected(ids: np.ndarray, scale: int, runs: dict[tuple[int, int], int]) -> np.ndarray:
    """Positions whose hash, or the one ``scale`` further on, is the least between both."""
    highly_periodic = np.zeros(len(ids) + 1, np.int32)
    for (start, end), period in runs.items():
        if MIN_REPEATS * period <= scale <= end - start and start < len(ids):
            highly_periodic[start] += 1
            highly_periodic[min(end - scale + 1, len(ids))] -= 1
    ids = np.where(np.cumsum(highly_periodic[:-1]) > 0, NOTHING, ids)
    least, width = ids, 1
    while 2 * width <= scale + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = scale + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    return np.flatnonzero((least != NOTHING) & ((least == ids[:-scale]) | (least == ids[scale:])))


def _extent(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""
    start, end, step = at, at, 4 * period
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    last, step = len(words) - period, 4 * period
    while end < last:
        high = min(last, end + step)
        differ = np.flatnonzero(words[end:high] != words[end + period:high + period])
        if len(differ):
            end += int(differ[0])
            break
        end, step = high, 2 * step
    return start, end + period


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """For each text, given as numbers of its words: (start, length, period) of every run, in this order."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))  # long texts first: later scales need only these
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    if not lengths.any():
        return [[] for _ in texts]
    words = np.empty(starts[-1], np.int64)
    words[starts[1:] - 1] = -1 - np.arange(len(texts))  # a word of its own after each text ends every run
    for i, at in zip(order, starts.tolist()):
        words[at:at + len(texts[i])] = texts[i]
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, min(FIRST_SCALE, len(words))):
        for run in _shifted_runs(words, period):
            runs.setdefault(run, period)  # also found at multiples of its smallest period
    ids, scale = _mixed(words.view(np.uint64)), 1
    while (texts_left := int(np.searchsorted(-lengths, -MIN_REPEATS * scale, "right"))) > 0:
        ids = ids[:starts[texts_left]]
        following = _mixed(ids[:-scale] + (ids[scale:] << np.uint64(1) | ids[scale:] >> np.uint64(63)))
        if scale >= FIRST_SCALE:
            places = _selected(ids, scale, runs)
            places = places[places < len(following)]
            contexts = following[places]
            by_context = np.argsort(contexts, kind="stable")
            here, there = places[by_context[:-1]], places[by_context[1:]]
            equal = (contexts[by_context[:-1]] == contexts[by_context[1:]]) & (there - here >= scale) & (there - here < 2 * scale)
            ends: dict[int, int] = {}
            for at, period in sorted(zip(here[equal].tolist(), (there - here)[equal].tolist())):
                if at + period >= ends.get(period, 0):
                    start, end = _extent(words, at, period)
                    ends[period] = end
                    if end - start >= MIN_REPEATS * period:
                        runs.setdefault((start, end), period)
        ids, scale = following, 2 * scale
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, end), period in runs.items():
        text = int(np.searchsorted(starts, start, "right")) - 1
        if end - start >= MIN_WORDS:
            found[order[text]].append((start - int(starts[text]), end - start, period))
    return [sorted(f, key=lambda r: (r[0], r[2])) for f in found]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, text) for every row: its runs and its words without what they repeat.

    Words are parted by ASCII white space and compared exactly. ``runs`` has (start, length, period)
    of every run of at least four periods and six words, counted in words from 0, by start and
    period. ``text`` keeps each run's first period and all other words, joined by one space. A NULL or
    empty text has no runs and comes back empty. Repeated rows stay; other columns are ignored.
    """

    def collapsed(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
        codes = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
        runs = find_runs(np.split(codes, np.cumsum([len(t) for t in texts])[:-1]))
        out = []
        for text, own in zip(texts, runs):
            if own:
                keep = np.ones(len(text), bool)
                for start, length, period in own:
                    keep[start + period:start + length] = False
                text = [text[i] for i in np.flatnonzero(keep)]
            out.append(b" ".join(text))
        rows = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in runs]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, kind), pa.array(out, pa.binary())], names=["doc_id", "runs", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE:
                    yield collapsed(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield collapsed(ids, texts)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text binary")
    return rows.withColumn("text", F.col("text").cast("string"))
