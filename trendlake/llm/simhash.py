"""SimHash near-duplicates: fingerprints that differ in a few bits, found by a range join on bit counts.

A fingerprint is cut into segments of two bits, and each segment is replaced by how many of its
bits are set. Two fingerprints differ in at least as many bits as their counts differ in sum
(Manhattan distance), so the counts are coordinates of a grid in which near fingerprints lie near.
The segments are split into parts; if at most ``max_bits`` bits differ, some part's counts differ
by at most one step. Every fingerprint stands in its own cell of each part and looks into the
cells one step up, and what meets in a cell is verified on the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.support import components, cut, join_roots

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
LOW_BITS = np.uint64(0x5555555555555555)
HASHES_AT_ONCE = 65536
LINKS_AT_ONCE = 1 << 21


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of UTF-8 ``text`` over shingles of ``words`` words, as an unsigned integer.

    Words are lower-cased in A-Z and separated by ASCII white space. A text with fewer words is one
    shingle; one without words, or NULL, has fingerprint 0. Repeated shingles count each time.
    """
    found = text.lower().split() if text else []
    if not found:
        return 0
    shingles = [b" ".join(found)] if len(found) <= words else list(map(b" ".join, zip(*(found[i:] for i in range(words)))))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(shingles), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles[at:at + HASHES_AT_ONCE]], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of every row's whole text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("t")).mapInArrow(
        run, "doc_id long, fp long")


def _parts(max_bits: int) -> list[int]:
    """Masks over the 32 segments: parts few enough to be selective, so many that one is within a step."""
    edges = np.linspace(0, 32, (max_bits + 2) // 2 + 1 if max_bits else 2).astype(int)
    return [sum(3 << 2 * s for s in range(a, b)) for a, b in zip(edges, edges[1:])]


def _cells(max_bits: int):
    """Spread (rep, fp) over grid cells; ``home`` marks a fingerprint in its own cell."""
    masks = [np.uint64(m) for m in _parts(max_bits)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rep, fp = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            counts = fp - ((fp >> np.uint64(1)) & LOW_BITS)
            for mask in masks:
                # Bits outside the part are all set, which no count gives, so parts keep apart.
                own = (counts & mask) | ~mask
                yield _cell_rows(own, fp, rep, True)
                for s in range(32):
                    unit = np.uint64(1 << 2 * s)
                    if unit & mask:
                        up = (counts >> np.uint64(2 * s)) & np.uint64(3) < 2
                        yield _cell_rows(own[up] + unit, fp[up], rep[up], False)

    return run


def _cell_rows(cell: np.ndarray, fp: np.ndarray, rep: np.ndarray, home: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(cell.view(np.int64)), pa.array(np.full(len(cell), home)), pa.array(fp.view(np.int64)), pa.array(rep)],
        names=["cell", "home", "fp", "rep"])


def _links(max_bits: int):
    """From rows sorted by cell, home ones first: a spanning forest of the links inside each cell."""

    def forest(rows: list[np.ndarray]) -> pa.RecordBatch:
        cell, home, fp, rep = rows
        roots, at, step, held = np.arange(len(cell)), np.flatnonzero(home), 1, []
        while len(at):
            at = at[at + step < len(cell)]
            at = at[cell[at + step] == cell[at]]
            near = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= max_bits]
            held.append((near, near + step))
            step += 1
            if not len(at) or sum(len(a) for a, _ in held) > LINKS_AT_ONCE:
                join_roots(roots, *map(np.concatenate, zip(*held)))
                held = []
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.RecordBatch.from_arrays([pa.array(rep[linked]), pa.array(rep[roots[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            starts = np.flatnonzero(rows[0] != rows[0][-1])
            last = starts[-1] + 1 if len(starts) else 0  # where the last cell, which may go on, begins
            if last or (open_rows and open_rows[-1][0][-1] != rows[0][0]):
                yield forest([np.concatenate(c) for c in zip(*open_rows, [r[:last] for r in rows])])
                open_rows = []
            open_rows.append([r[last:] for r in rows])
        if open_rows:
            yield forest([np.concatenate(c) for c in zip(*open_rows)])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; component_id
    is the smallest doc_id reachable over links. Equal fingerprints are reduced to one before the
    search, and a cell reports a spanning forest, never its pairs. NULL and empty texts have
    fingerprint 0 and link like any other; rows without a doc_id take no part in links and get
    their class's component, if it has one; rows that repeat a doc_id are all returned.
    """
    prints = cut(fingerprints(docs, id_col, text_col, words))
    classes = cut(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")))
    cells = classes.where("rep IS NOT NULL").select("rep", "fp").mapInArrow(
        _cells(max_bits), "cell long, home boolean, fp long, rep long")
    links = cells.repartition("cell").sortWithinPartitions("cell", F.desc("home")).mapInArrow(_links(max_bits), "a long, b long")
    found = components(links)
    named = cut(classes.join(found, F.col("rep") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id")))
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
