"""Shared lines, fill-in-the-middle and repetitive runs against plain versions of themselves."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlake.llm import infill, line_dedup, repeats

DOCS = "doc_id long, text string, source string, lines string, runs int, form double"
ASCII_WHITE = " \t\n\x0b\x0c\r"


def docs(spark, texts, ids=None):
    """Documents with further columns named like results and working columns."""
    return spark.createDataFrame([(i, t, "a", "b", 1, 0.5) for i, t in zip(ids or range(len(texts)), texts)], DOCS)


def plain_lines(rows, min_docs=2, min_chars=10):
    """Which (row, line) are dropped, straight from the definition; a NULL id comes after all others."""
    order = lambda i: (i is None, i or 0)
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(ASCII_WHITE))
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or min(holders[key(x)], key=order) == doc]
        out.append((doc, "\n".join(keep), len(lines), len(lines) - len(keep)))
    return sorted(out, key=lambda r: (order(r[0]), r[1:]))


def test_shared_lines_equal_the_definition(spark):
    rng = random.Random(1)
    pool = ["All rights reserved", "  ALL rights reserved\r", "all rightS reserved\t", "Été à la plage ÀÉ", "été à la plage àé", "ÉTÉ à la PLAGE ÀÉ",
            "short", "123456789", "1234567890", "", " " * 12, "日本語" * 4, "a" * 50_000]
    texts = ["\n".join(rng.choices(pool + [f"own line {i}"] * 6, k=rng.randint(0, 9))) for i in range(150)]
    texts += [None, "", "\n", "\n\n", "All rights reserved", "x\n" * 3000 + "all rights reserved\n" * 500]
    ids = list(range(len(texts)))
    texts, ids = texts + texts[3:6] + texts[7:9] + ["All rights reserved\nof nobody"], ids + [3, 4, 77, None, None, None]
    df = docs(spark, texts, ids).repartition(5)
    for limits in ((2, 10), (3, 1)):
        got = [tuple(r) for r in line_dedup.drop_shared_lines(df, min_docs=limits[0], min_chars=limits[1]).collect()]
        assert sorted(got, key=lambda r: (r[0] is None, r[0] or 0, r[1:])) == plain_lines(list(zip(ids, texts)), *limits)
    assert line_dedup.drop_shared_lines(df.limit(0)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="ab\né日𝄞", max_size=40))
def test_places_convert_between_characters_and_bytes(text):
    index = infill.CharIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    byte = np.array([len(text[:i].encode()) for i in chars])
    assert (index.to_bytes(chars) == byte).all() and (index.to_chars(byte) == chars).all()


@pytest.mark.parametrize("unit", ["line", "char"])
def test_infilling_cuts_at_units_and_restores_texts(spark, unit):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abc é日𝄞\n\r<>PSM$\\", k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n", "a", "no <S> here", "<P", ">", "x" * 200_000 + "\né\n" * 1000, "same", "same"]
    made = infill.fill_in_middle(docs(spark, texts), unit=unit).withColumn("back", infill.restored(F.col("text"), F.col("form")))
    rows = {r.doc_id: r for r in made.collect()}
    for i, text in enumerate(texts):
        r, text = rows[i], text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
        assert r.back == text and r.n == len(units)
        if not text or re.search("<[PSM]>", text):
            assert (r.form, r.text, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
            continue
        h = infill.draws(infill.SEED, [i])[0]
        a, b = sorted(int(x) % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        assert r.text == (f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs(spark, [None, "a"], [None, None]), percent=0).select("text", "form").collect() == [("", "plain"), ("a", "plain")]
    assert infill.fill_in_middle(docs(spark, ["a"]).limit(0)).count() == 0


def test_python_returns_places_for_infilling_and_no_texts(spark):
    """Workers that send whole texts back were seen to wait for ever on large tables."""
    plan = infill.fill_in_middle(docs(spark, ["a\nb"]))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan


def plain_runs(words):
    """Every maximal stretch of smallest period q that is at least 4 q and 6 words long, by trying all periods."""
    known = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= 4 * q and j > i:
                known.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted(((s, e - s, q) for (s, e), q in known.items() if e - s >= 6), key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    """Made-up words, some of them in loops of loops."""
    few = rng.choice([1, 2, 3, 50])
    words = [rng.randrange(few) for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 3)):
        period = rng.choice([1, 2, 3, 5, 8, 9, 13, 16, 21, 33, 50])
        loop = [0] * (period - 1) + [1] if rng.random() < 0.4 else [rng.randrange(few) for _ in range(period)]
        words += (loop * 7)[:rng.randint(2 * period, 6 * period)] + [rng.randrange(few) for _ in range(rng.randint(0, 20))]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(3)
    for _ in range(400):
        texts = [repetitive_words(rng) for _ in range(rng.randint(0, 4))]
        assert repeats.find_runs([np.array(t, np.int32) for t in texts]) == list(map(plain_runs, texts))


def test_repeated_words_collapse(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{i}" for i in repetitive_words(rng)) for _ in range(60)]
    texts += [None, "", " \n ", "a " * 5, "a " * 6, "A a A a A a A a", "é b " * 9, "x\x1fy " * 7, "same " * 8, "same " * 8, "long loop of five words " * 20_000]
    rows = {r.doc_id: r for r in repeats.collapse_runs(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 5)]
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == want
        assert rows[i].text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repeats.collapse_runs(docs(spark, ["a"]).limit(0)).count() == 0
