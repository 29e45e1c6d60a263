"""One key holding a third of all rows: merges, superseded rows and quartiles against brute force."""

import random

from trendlake.operators.merge import distinct_rows, merge_by_key, superseded_rows
from trendlake.operators.quantiles import exact_box


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rnd.randrange(400)}")
        out.append((rnd.randrange(1, 40), i, key, rnd.randrange(5)))
    out += out[:50]  # lines delivered twice verbatim
    return out


def test_keep_first_and_last_with_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "load_no bigint, row_no bigint, k string, v bigint").repartition(9)
    for keep in ("first", "last"):
        best = {}
        nulls = {}
        for r in rows:
            if r[2] is None:
                cur = nulls.get(r[2:])
                if cur is None or (r[:2] < cur[:2]) == (keep == "first"):
                    nulls[r[2:]] = r
                continue
            cur = best.get(r[2])
            if cur is None or ((r[:2] < cur[:2]) if keep == "first" else (r[:2] > cur[:2])):
                best[r[2]] = r
        expected = sorted(list(best.values()) + list(nulls.values()), key=repr)
        got = sorted((tuple(x) for x in merge_by_key(df, ["k"], keep=keep).collect()), key=repr)
        assert got == expected


def test_distinct_and_superseded_with_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "load_no bigint, row_no bigint, k string, v bigint").repartition(5)
    groups = {}
    for r in rows:
        groups[r[2:]] = min(groups.get(r[2:], r[:2]), r[:2])
    assert sorted(tuple(x) for x in distinct_rows(df).collect()) == sorted(
        (p[0], p[1], *d) for d, p in groups.items())
    kept = {}
    for r in rows:
        if r[2] is not None:
            kept[r[2]] = min(kept.get(r[2], r[:2]), r[:2])
    expected = {(r[0], r[1], r[2], *kept[r[2]]) for r in rows if r[2] is not None and r[:2] != kept[r[2]]}
    got = {tuple(x) for x in superseded_rows(df, ["k"]).select("load_no", "row_no", "k", "kept_load_no",
                                                                 "kept_row_no").collect()}
    assert got == expected


def test_quartiles_of_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.random() * 100) for _ in range(4000)] + [(f"g{i % 7}", float(i)) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(11)

    def hazen(vals, p):
        vals = sorted(vals)
        n = len(vals)
        pos = min(max(p * n - 0.5, 0.0), n - 1)
        lo = int(pos // 1)
        hi = min(lo + 1, n - 1) if pos > lo else lo
        return vals[lo] + (pos - lo) * (vals[hi] - vals[lo])

    got = {r.g: (r.n, r.q1, r.median, r.q3) for r in exact_box(df, "v", ["g"]).collect()}
    by = {}
    for g, v in rows:
        by.setdefault(g, []).append(v)
    for g, vals in by.items():
        n, q1, med, q3 = got[g]
        assert n == len(vals)
        assert abs(q1 - hazen(vals, 0.25)) < 1e-9 and abs(med - hazen(vals, 0.5)) < 1e-9
        assert abs(q3 - hazen(vals, 0.75)) < 1e-9


def test_drop_if_earlier_against_brute_force(spark):
    from trendlake.operators.merge import drop_if_earlier

    rows = _rows(1200)
    df = spark.createDataFrame(rows, "load_no bigint, row_no bigint, k string, v bigint").repartition(6)
    expected = sorted(r for r in rows
                      if r[2] is None or not any(b[2] == r[2] and b[:2] < r[:2] for b in rows))
    got = sorted(tuple(x) for x in drop_if_earlier(df, df, ["k"]).collect())
    assert got == expected
