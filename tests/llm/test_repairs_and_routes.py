"""Chat repairs against every possible one, and how many parts a neighbour search visits."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlake.llm import chat, neighbours


def is_legal(messages):
    """An optional system message, then user and assistant in turn, the user first."""
    talk = messages[1:] if messages[:1] == ["system"] else messages
    return "system" not in talk and all(role == ("user", "assistant")[i % 2] for i, role in enumerate(talk))


def least_cost(given):
    """The cheapest of all ways to join, relabel or precede turns by an empty message that end in a legal chat."""
    best = float("inf")
    steps = list(product(["system", "user", "assistant"], ["merge", "open", "insert user", "insert assistant"]))
    for way in product(steps, repeat=len(given)):
        messages, cost, possible = [], 0.0, True
        for role, (new, how) in zip(given, way):
            cost += 0 if role == new else chat.RELABEL if role else chat.NAME
            if how == "merge":
                cost += chat.MERGE
                possible &= messages[-1:] == [new]
            else:
                cost += 0 if how == "open" else chat.INSERT
                messages += [*how.split()[1:], new]
        if possible and cost < best and is_legal(messages):
            best = cost
    return best


@pytest.mark.parametrize("turns", [1, 2, 3])
def test_no_repair_is_cheaper(turns):
    for given in product(range(4), repeat=turns):
        assert chat.stretch_costs(list(given))[0].min() == least_cost([chat.ROLES[g] for g in given])


def test_cut_repairs_cost_no_more_than_whole_ones():
    rng = random.Random(3)
    for _ in range(50):
        given = rng.choices(range(4), k=40)
        whole, cut = chat.stretch_costs(given), chat.stretch_costs(given[:13])
        assert np.array_equal((cut[:, :, None] + chat.stretch_costs(given[13:])[None]).min(axis=1), whole)
        states, before, cost = chat.cheapest_states(given, 0, None), 0, 0.0
        for role, state in zip(given, states):
            cost, before = cost + chat.COST[role, before, state], state
        assert cost == whole[0].min()


def test_many_long_chats_are_joined_without_a_broadcast(spark, monkeypatch):
    # Made-up turns: two long conversations, one of them without an id, and short ones.
    rows = [(c, i, ("user", "assistant", "bot")[i % 3], f"t{i}") for c, n in [(1, 1200), (None, 700), (2, 3), (3, 1)] for i in range(n)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    by_broadcast = sorted(map(repr, chat.format_chats(turns).collect()))
    monkeypatch.setattr(chat, "BROADCAST_IDS", 0)
    assert sorted(map(repr, chat.format_chats(turns).collect())) == by_broadcast and len(by_broadcast) == len(rows)


def test_few_parts_of_clustered_vectors_are_visited(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(64, 24))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    v = centres[rng.integers(0, 64, 6000)] + rng.normal(size=(6000, 24)) * 0.05
    router = neighbours.Router(v[:4096])
    sizes = np.bincount(router.route(v, 1)[:, 0], minlength=neighbours.PARTS)
    compared = sizes[router.route(v[::20])].sum(axis=1).mean() / len(v)
    assert compared < 0.25
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.search(df, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = v[::20] @ v.T
    scores[np.arange(300), np.arange(300) * 20] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(got[q * 20] & set(row.tolist())) / 20 for q, row in enumerate(true)]) >= 0.9


def test_parts_grow_with_the_table():
    assert [neighbours.parts_for(n) for n in (0, 10 ** 6, 3 * 10 ** 6, 10 ** 9)] == [16, 16, 64, 128]
    assert neighbours.parts_for(10 ** 9, sample=1 << 14) == 512
