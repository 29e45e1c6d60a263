"""Repair the roles of conversations at least cost and render them for training.

Legal conversations have at most one system message, first, and then user and assistant in turn,
beginning with the user. Every delivered turn either opens a message of its role or of another one
(a relabel), joins the message before it (a merge), or has an empty message put before it. Dynamic
programming over the role that was last open finds the cheapest way for the whole conversation.

The costs of a stretch of turns form a small table from the role before it to the role after it,
and tables add up like distances. So a long conversation is cut into stretches of equally many turns,
however these are numbered, that are worked on apart: first their tables, then the roles at the
cuts, then the turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.support import cut
from trendlake.operators.quantiles import rank_rows

ROLES = ("", "system", "user", "assistant")  # state 0: nothing said yet
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 1.5  # NAME: give a role to a turn without a known one
STRETCH_TURNS = 512
# Ids of long conversations are sent to all tasks up to this many (8 bytes each); more are joined by shuffle.
BROADCAST_IDS = 1_000_000
CLOSE = "<|end|>\n"


def _opens(state: int, role: int) -> bool:
    return (state, role) in {(0, 1), (0, 2), (1, 2), (3, 2), (2, 3)}


def _moves() -> tuple[np.ndarray, dict[tuple[int, int, int], tuple[str, int]]]:
    """Costs by (delivered role, state before, state after), and how: (action, inserted role)."""
    cost, how = np.full((4, 4, 4), np.inf), {}
    for given in range(4):
        for before in range(4):
            for after in range(1, 4):
                named = 0.0 if given == after else RELABEL if given else NAME
                ways = [(MERGE, "merge", 0)] if before == after else []
                ways += [(0.0, "open", 0)] if _opens(before, after) else []
                ways += [(INSERT, "insert", r) for r in (2, 3) if _opens(before, r) and _opens(r, after)]
                if ways:
                    price, action, inserted = min(ways)
                    cost[given, before, after] = named + price
                    how[given, before, after] = (action, inserted)
    return cost, how


COST, HOW = _moves()


def stretch_costs(given: list[int]) -> np.ndarray:
    """The least cost from each state before these turns to each state after them."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in given:
        total = (total[:, :, None] + COST[role][None]).min(axis=1)
    return total


def cheapest_states(given: list[int], before: int, after: int | None) -> list[int]:
    """The state after each turn on the cheapest way; ties go to the earlier role of ROLES."""
    costs, back = np.full(4, np.inf), []
    costs[before] = 0
    for role in given:
        ways = costs[:, None] + COST[role]
        back.append(ways.argmin(axis=0))
        costs = ways.min(axis=0)
    state, states = int(costs.argmin()) if after is None else after, []
    for came in reversed(back):
        states.append(state)
        state = int(came[state])
    return states[::-1]


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Stretches one by one from sorted rows."""
    held = None
    for rows in batches:
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        if len(rows):
            groups = [g for _, g in rows.groupby(keys, sort=False, dropna=False)]
            yield from groups[:-1]
            held = groups[-1]
    if held is not None:
        yield held


def _costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for g in _groups(batches, ["conv", "stretch"]):
        yield pd.DataFrame({"conv": [g["conv"].iat[0]], "stretch": [g["stretch"].iat[0]], "costs": [stretch_costs(g["given"].tolist()).ravel()]})


def _borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The states at the cuts of conversations with several stretches."""
    for rows in batches:
        for conv, parts in zip(rows["conv"], rows["parts"]):
            parts = sorted(parts, key=lambda p: p["stretch"])
            costs, back = np.array([0.0, np.inf, np.inf, np.inf]), []
            for p in parts:
                ways = costs[:, None] + np.reshape(p["costs"], (4, 4))
                back.append(ways.argmin(axis=0))
                costs = ways.min(axis=0)
            after, out = int(costs.argmin()), []
            for p, came in zip(reversed(parts), reversed(back)):
                out.append((conv, p["stretch"], int(came[after]), after, not out))
                after = int(came[after])
            yield pd.DataFrame(out, columns=["conv", "stretch", "before", "after", "last"])


def _render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for g in _groups(batches, ["conv", "stretch"]):
        given, before = g["given"].tolist(), int(g["before"].iat[0])
        states = cheapest_states(given, before, None if g["after"].iat[0] < 0 else int(g["after"].iat[0]))
        actions, pieces = [], []
        for role, state, text in zip(given, states, g["text"]):
            action, inserted = HOW[role, before, state]
            head = "\n"
            if action != "merge":
                head = CLOSE if before else ""
                head += f"<|{ROLES[inserted]}|>\n{CLOSE}" if inserted else ""
                head += f"<|{ROLES[state]}|>\n"
            actions.append(action if role == state else f"{action}, relabel")
            # Marks inside a text are broken up, so that it cannot open or close a message.
            pieces.append(head + (text or "").replace("<|", "< |"))
            before = state
        if g["last"].iat[0]:
            pieces[-1] += CLOSE
        yield pd.DataFrame({"conv_id": g["conv"], "stretch": g["stretch"], "place": np.arange(len(g)), "turn": g["turn"],
                            "role": [ROLES[s] for s in states], "action": actions, "piece": pieces})


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """(conv_id, stretch, place, turn, role, action, piece) for every delivered turn.

    The pieces of a conversation, joined by stretch and place, are its rendered form. ``role`` is
    the repaired role and ``action`` what was done: open, merge or insert (an empty message before
    it), with relabel where the role changed. Turns follow their number; NULL numbers come first,
    equal ones by role and text. Role names count without case and outer blanks; NULL and other
    roles are given one. NULL and empty texts are kept as empty turns, repeated rows as turns of
    their own; rows without a conversation id form one conversation.
    """
    role = F.lower(F.trim(F.col(role_col)))
    given = F.coalesce(*[F.when(role == name, i) for i, name in enumerate(ROLES) if name], F.lit(0))
    # A number of its own for each row lets equal rows be spread over tasks.
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"), given.alias("given"),
        F.col(text_col).alias("text"), F.xxhash64(text_col).alias("h"), F.monotonically_increasing_id().alias("row"))
    arranged = lambda df: df.repartition("conv", "stretch").sortWithinPartitions("conv", "stretch", "rank", "turn", "given", "h")
    # Far fewer than the rows: each of these conversations has more than a stretch of them.
    long = cut(turns.groupBy(F.col(conv_col).cast("long").alias("c")).count().where(F.col("count") > STRETCH_TURNS).select("c"))
    n_long, same = long.count(), F.equal_null("conv", "c")
    long = F.broadcast(long) if n_long <= BROADCAST_IDS else long
    planned = rows.join(long, same, "left_anti").select(
        "conv", F.lit(0).cast("long").alias("stretch"), F.lit(0).cast("long").alias("rank"), "turn", "given", "text", "h",
        F.lit(0).alias("before"), F.lit(-1).alias("after"), F.lit(True).alias("last"))
    if n_long:
        keyed = rows.join(long, same, "left_semi").withColumns({"unnamed": F.col("conv").isNull(), "key": F.coalesce("conv", F.lit(0))})
        ranked = rank_rows(keyed, ["unnamed", "key"], ["turn", "given", "h", "row"]).withColumnRenamed("__rank", "rank").withColumn(
            "stretch", F.floor(F.col("rank") / STRETCH_TURNS))
        costs = arranged(ranked.select("conv", "stretch", "rank", "turn", "given", "h")).mapInPandas(
            _costs, "conv long, stretch long, costs array<double>")
        borders = costs.groupBy("conv").agg(F.collect_list(F.struct("stretch", "costs")).alias("parts")).mapInPandas(
            _borders, "conv long, stretch long, before int, after int, last boolean").withColumnsRenamed({"conv": "c", "stretch": "s"})
        planned = planned.union(ranked.join(borders, same & (F.col("stretch") == F.col("s"))).select(planned.columns))
    return arranged(planned).mapInPandas(
        _render, "conv_id long, stretch long, place int, turn long, role string, action string, piece string")
