"""Pack tokenized documents into fixed-length training sequences with balanced attention cost.

A piece of n tokens costs n + n^2 / QUADRATIC_TOKENS: a linear part for the layers and a quadratic
one for attention. Documents are taken in descending length and each goes to the cheapest sequence
that still has room; one that fits nowhere whole fills the roomiest sequences piece by piece.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
QUADRATIC_TOKENS = 2048
TOKENS_AT_ONCE = 1 << 22
WORDS_KEPT = 350_000

# Words in which lower-casing and splitting work alike here and in the tokenizer: printable ASCII and
# composed Latin letters. All others go through the whole tokenizer.
PLAIN_WORD = re.compile(r"(?:[!-;=-~¡-įı-ɏ]|<(?!\|))+")


class WordTokenizer:
    """Token ids of a text, looked up word by word.

    The tokenizer never joins characters across a blank, so a text's ids are those of its words in
    order. Frequent words are kept; the rest are cut here and given to the tokenizer's model alone.
    """

    def __init__(self, tokenizer_json: str) -> None:
        import regex
        from tokenizers import Tokenizer, normalizers

        self.whole = Tokenizer.from_str(tokenizer_json)
        self.model = self.whole.model
        self.as_bytes = normalizers.ByteLevel().normalize_str
        self.pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
        self.words: dict[str, bytes] = {"": b""}
        self.cores: dict[str, bytes] = {}

    def _core(self, piece: str) -> bytes:
        found = self.cores.get(piece)
        if found is None:
            plain = piece if piece.isascii() else self.as_bytes(piece)
            found = np.array([t.id for t in self.model.tokenize(plain)], "<u4").tobytes()
            if len(self.cores) < WORDS_KEPT:
                self.cores[piece] = found
        return found

    def _word(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word):
            found = b"".join(map(self._core, self.pieces(word.lower())))
        else:
            found = np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) < WORDS_KEPT:
            self.words[word] = found
        return found

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        get, make = self.words.get, self._word
        return b"".join([found if (found := get(w)) is not None else make(w) for w in text.replace("\n", " ").split(" ")])


_LOADED: dict[int, WordTokenizer] = {}


def _tokenizer(tokenizer_json: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordTokenizer(tokenizer_json)
    return _LOADED[key]


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) for every piece of documents with these lengths.

    Uses as few sequences as the tokens need; only free room of less than one sequence is left.
    """
    total = sum(lengths)
    pieces, rest, sequences = [], [], 0
    for doc, n in enumerate(lengths):
        full = n // capacity
        pieces += [(doc, i * capacity, capacity, sequences + i, 0) for i in range(full)]
        sequences += full
        if n % capacity:
            rest.append((n % capacity, doc, full * capacity))
    room = np.full(-(-total // capacity) - sequences, capacity)
    cost = np.zeros(len(room))
    for n, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while n:
            fits = room >= n
            seq = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
            take = min(n, int(room[seq]))
            pieces.append((doc, start, take, sequences + seq, capacity - int(room[seq])))
            room[seq] -= take
            cost[seq] += take + take * take / QUADRATIC_TOKENS
            n, start = n - take, start + take
    return pieces


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT, with_ids: bool = False) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    Every document is its token ids and ``end_id``; a NULL or empty text is ``end_id`` alone. Each
    task packs its documents in groups of a few million tokens, so memory stays bounded and a group
    leaves less than one sequence empty. ``with_ids`` adds the pieces' token ids themselves.
    ``tokenizer_dir`` holds the tokenizer file and defaults to TOKENIZER_DIR; it is read here once.
    """
    tokenizer_json = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()
    end = np.array([end_id], "<u4").tobytes()

    def packed(group: list[tuple[int | None, bytes]], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = sorted(pack([len(ids) // 4 for _, ids in group], capacity), key=lambda p: (p[3], p[4]))
        cuts = [group[d][1][4 * start:4 * (start + n)] for d, start, n, _, _ in pieces]
        columns = [pa.array([group[p[0]][0] for p in pieces], pa.int64()), pa.array([p[1] for p in pieces], pa.int64()),
                   pa.array([p[2] for p in pieces], pa.int64()), pa.array([zlib.crc32(c) for c in cuts], pa.int64()),
                   pa.array([len(group[p[0]][1]) // 4 for p in pieces], pa.int64()),
                   pa.array([first + p[3] for p in pieces], pa.int64()), pa.array([p[4] for p in pieces], pa.int64())]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        if with_ids:
            columns.append(pa.array([np.frombuffer(c, "<u4").astype(np.int64) for c in cuts], pa.list_(pa.int64())))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names=names), first + pieces[-1][3] + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, group, held = _tokenizer(tokenizer_json), [], 0
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                group.append((doc_id.as_py(), tokenizer.ids(text.as_py() or "") + end))
                held += len(group[-1][1]) // 4
                if held >= TOKENS_AT_ONCE:
                    out, first = packed(group, first)
                    group, held = [], 0
                    yield out
        if group:
            yield packed(group, first)[0]

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, schema + (", ids array<long>" if with_ids else ""))
