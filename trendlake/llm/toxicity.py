"""Toxicity scores from a subsequence string kernel and a support vector machine over labelled texts.

Two texts are alike as far as their words share subsequences of four letters. A letter may be
passed over inside one, so an insult with an inserted or missing character still shares most of its
subsequences with the plain one. Each subsequence weighs as much as the labels tell apart the texts
that hold it. Landmark texts turn the kernel into a few features (Nystroem), on which the machine is
trained. As both are linear in the subsequences, the trained machine folds into one weight for each,
and a text's margin is the sum over its different words. A long text is also judged by each of its
passages, so that insults anywhere in it count however much clean text stands around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.support import cut

SAMPLE_TOXIC = 1500
SAMPLE_CLEAN = 4500
LANDMARKS = 400
MARKS_AT_ONCE = 100
RIDGE = 1e-4
TABLE_BITS = 18
LONGEST_WORD = 64
WORDS_KEPT = 200_000
DOCS_AT_ONCE = 500
# Characters of a passage, and how many of them the next one repeats, so that no usual word or phrase is cut in both.
PASSAGE = 4000
REPEATED = 200

NOT_LETTERS = re.compile(r"[\W_]+")
SPACED_OUT = re.compile(r"(?<!\S)(?:\S\s+){3,}\S(?!\S)")
# Which letters from some place on make a subsequence, and its weight: passing one over lowers it.
SUBSEQUENCES = [((0, 1, 2, 3), 1.0), ((0, 2, 3, 4), 0.4), ((0, 1, 3, 4), 0.4), ((0, 1, 2, 4), 0.4)]
# Letters that the pieces of a long word share, so that each subsequence lies whole in one of them.
SHARED = max(steps[-1] for steps, _ in SUBSEQUENCES)


def units(text: str | None) -> list[str]:
    """The different words of a text, bare of all but letters and digits; runs of single characters are a word too.

    A word of more than ``LONGEST_WORD`` letters, such as a sentence written without blanks, comes in pieces.
    """
    if not text:
        return []
    text = text.lower()
    words = text.split() + ["".join(m[0].split()) for m in SPACED_OUT.finditer(text)]
    bare = {NOT_LETTERS.sub("", w) for w in words} - {""}
    return sorted({w[at:at + LONGEST_WORD] for w in bare for at in range(0, max(len(w) - SHARED, 1), LONGEST_WORD - SHARED)})


def passages(text: str | None) -> list[str | None]:
    """The whole text and, if it is longer than one passage, all of its passages; the last one reaches back to full length."""
    if not text or len(text) <= PASSAGE:
        return [text]
    last = len(text) - PASSAGE
    return [text, *(text[at:at + PASSAGE] for at in [*range(0, last, PASSAGE - REPEATED), last])]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, place in the table, weight) of every subsequence of ``words``, marks at both ends of a word included."""
    marked = [f"\x01{w}\x02" for w in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(m) for m in marked])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for steps, weight in SUBSEQUENCES:
        n = len(letters) - steps[-1]
        if n > 0:
            inside = word[:n] == word[steps[-1]:]
            code = np.zeros(inside.sum(), np.uint64)
            for step in steps:
                code = (code ^ letters[step:step + n][inside]) * np.uint64(0x9E3779B97F4A7C15)
                code ^= code >> np.uint64(29)
            found.append((word[:n][inside], (code >> np.uint64(64 - TABLE_BITS)).astype(np.int64), np.full(len(code), weight)))
    return tuple(np.concatenate(column) for column in zip(*found))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The table places of a text's subsequences, and how much each weighs over all its words."""
    _, place, weight = subsequences(units(text))
    places, which = np.unique(place, return_inverse=True)
    return places, np.bincount(which, weight, len(places))


@dataclass
class Model:
    """One weight per subsequence, an offset, and how a text's margin becomes a probability."""

    table: np.ndarray
    offset: float
    slope: float
    base: float

    def evidence(self, words: list[str]) -> np.ndarray:
        """What each word adds to the margin of a text."""
        word, place, weight = subsequences(words)
        return np.bincount(word, self.table[place] * weight, len(words))

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * margin + self.base)))


class Scorer:
    """Margins of texts by their most toxic passage, keeping the evidence of words seen before."""

    def __init__(self, model: Model) -> None:
        self.model, self.known = model, {}

    def margins(self, texts: list[str | None]) -> np.ndarray:
        out = []
        for at in range(0, len(texts), DOCS_AT_ONCE):
            docs = [[units(p) for p in passages(t)] for t in texts[at:at + DOCS_AT_ONCE]]
            found = set().union(*(words for parts in docs for words in parts))
            new = list(found.difference(self.known))
            if len(self.known) + len(new) > WORDS_KEPT:
                self.known = {}
                new = list(found)
            self.known.update(zip(new, self.model.evidence(new).tolist()))
            out += [max(sum(map(self.known.__getitem__, words)) for words in parts) + self.model.offset for parts in docs]
        return np.array(out)


def fit_machine(z: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    x, w = np.hstack([z, np.ones((len(z), 1))]), np.zeros(z.shape[1] + 1)
    inside = np.ones(len(x), bool)
    for _ in range(30):
        s = x[inside] * weight[inside, None]
        w = np.linalg.solve(s.T @ x[inside] + ridge * np.eye(x.shape[1]), s.T @ y[inside])
        now = y * (x @ w) < 1
        if np.array_equal(now, inside):
            break
        inside = now
    return w


Features = list[tuple[np.ndarray, np.ndarray]]


def log_odds(texts: Features, toxic: np.ndarray) -> np.ndarray:
    """For each subsequence, how far toxic texts hold it oftener than clean ones; 0 where just one text does."""
    held = np.zeros((2, 1 << TABLE_BITS))
    for (places, _), label in zip(texts, toxic):
        held[int(label), places] += 1
    share = (held + 0.5) / (np.array([[np.sum(~toxic)], [np.sum(toxic)]]) + 1)
    return np.where(held.sum(axis=0) > 1, np.log(share[1] / share[0]), 0.0)


def kernel(texts: Features, marks: Features, odds: np.ndarray) -> np.ndarray:
    """The kernel of every text with every mark: the subsequences they share, by their squared odds."""
    out = np.zeros((len(texts), len(marks)), np.float32)
    for at in range(0, len(marks), MARKS_AT_ONCE):
        some = marks[at:at + MARKS_AT_ONCE]
        used = np.unique(np.concatenate([places for places, _ in some]))
        row = np.full(1 << TABLE_BITS, len(used), np.int32)
        row[used] = np.arange(len(used))
        table = np.zeros((len(used) + 1, len(some)), np.float32)
        for column, (places, weight) in enumerate(some):
            table[row[places], column] = weight * odds[places] ** 2
        for i, (places, weight) in enumerate(texts):
            out[i, at:at + len(some)] = weight.astype(np.float32) @ table[row[places]]
    return out.astype(float)


def fit_texts(texts: Features, toxic: np.ndarray) -> Model:
    """The machine that parts toxic texts from clean ones, folded into one weight per subsequence."""
    odds = log_odds(texts, toxic)
    spread = lambda rows, n: rows[np.linspace(0, len(rows) - 1, min(len(rows), n)).astype(int)]
    first = spread(np.flatnonzero(toxic), LANDMARKS // 2)
    marks = np.concatenate([first, spread(np.flatnonzero(~toxic), LANDMARKS - len(first))])
    shared = kernel(texts, [texts[i] for i in marks], odds)
    scale = np.trace(shared[marks]) / len(marks)
    if not scale:
        return Model(np.zeros(1 << TABLE_BITS), -1.0, 1.0, 0.0)
    values, vectors = np.linalg.eigh((shared[marks] + shared[marks].T) / 2 / scale)
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept]) / scale
    w = fit_machine(shared @ whiten, np.where(toxic, 1.0, -1.0), np.sqrt(_label_weights(toxic)), RIDGE * len(texts))
    table = np.zeros(1 << TABLE_BITS)
    for i, alpha in zip(marks, whiten @ w[:-1]):
        table[texts[i][0]] += alpha * texts[i][1] * odds[texts[i][0]] ** 2
    return Model(table, float(w[-1]), 1.0, 0.0)


def _margins(model: Model, texts: Features) -> np.ndarray:
    return np.array([model.table[places] @ weight for places, weight in texts]) + model.offset


def _label_weights(toxic: np.ndarray) -> np.ndarray:
    """Toxic texts are few, so each weighs more; both together would weigh the same with the square of it."""
    return np.where(toxic, np.sqrt(np.sum(~toxic) / np.sum(toxic)), 1.0)


def _fit_probability(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and base of the logistic curve from margins to labels."""
    weight = _label_weights(toxic)
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        h = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w += np.linalg.solve(h, x.T @ (weight * (toxic - p)) - 1e-2 * w)
    return float(w[0]), float(w[1])


def fit(texts: Features, toxic: np.ndarray) -> Model:
    """A model of labelled texts; its probabilities come from texts that the machine had not seen.

    Without two texts of each label, every text gets the share of toxic ones as its score.
    """
    if min(np.sum(toxic), np.sum(~toxic)) < 2:
        share = (np.sum(toxic) + 0.01) / (len(texts) + 1)
        return Model(np.zeros(1 << TABLE_BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    half = np.zeros(len(texts), bool)
    for label in (toxic, ~toxic):
        half[np.flatnonzero(label)[::2]] = True
    unseen = np.zeros(len(texts))
    for part in (half, ~half):
        model = fit_texts([t for t, p in zip(texts, part) if p], toxic[part])
        unseen[~part] = _margins(model, [t for t, p in zip(texts, part) if not p])
    model = fit_texts(texts, toxic)
    model.slope, model.base = _fit_probability(np.clip(unseen, -2, 2), toxic)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_toxic: int = SAMPLE_TOXIC, max_clean: int = SAMPLE_CLEAN) -> Model:
    """A model from at most ``max_toxic`` and ``max_clean`` labelled texts, chosen by a hash of their ids.

    Rows with a NULL label or id are left out, and repeated texts count once. What reaches Spark's
    driver is the subsequences of these texts.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("__id"), (F.col(label_col) > 0).alias("toxic"))
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("__id"), "__id").limit(most) for c, most in ((False, max_clean), (True, max_toxic))]
    picked = F.broadcast(chosen[0].union(chosen[1]))  # at most max_toxic + max_clean rows
    sample = cut(docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text")).join(picked, "__id").dropDuplicates(["text", "toxic"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in found], pa.list_(pa.int32())), pa.array([w for _, w in found], pa.list_(pa.float32())),
                 batch.column(2)], names=["id", "places", "weights", "toxic"])

    rows = sample.select(F.xxhash64("__id").alias("id"), "text", "toxic").mapInArrow(
        run, "id long, places array<int>, weights array<float>, toxic boolean").orderBy("id", F.size("places")).toArrow()
    texts = [(p.values.to_numpy(), w.values.to_numpy()) for p, w in zip(rows["places"], rows["weights"])]
    return fit(texts, np.array(rows["toxic"].to_pylist(), bool))


def text_margin(model: Model, text: Column) -> Column:
    scorer: list[Scorer] = []

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not scorer:
            scorer.append(Scorer(model))
        for texts in batches:
            yield pa.array(scorer[0].margins(texts.to_pylist()), pa.float64())

    return F.arrow_udf(run, "double", F.ArrowUDFType.SCALAR_ITER)(text)


def toxicity(model: Model, text: Column) -> Column:
    """How likely ``text`` is toxic, from 0 to 1; the whole text counts, NULL is an empty text."""
    return 1 / (1 + F.exp(-(F.lit(model.slope) * text_margin(model, text) + F.lit(model.base))))
