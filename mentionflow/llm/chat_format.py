"""Repairs the roles of conversations at least cost and renders them as chat text.

A legal conversation may open with a system message and then alternates between user and
assistant. Where one breaks that order, dynamic programming over the automaton of legal turns
finds the cheapest mix of merging a turn into the one before, inserting an empty message and
changing a role.

Turns are sorted over all tasks, so a conversation may spread over several of them. What a stretch
of turns costs between any two states is a small matrix; these matrices, two per task, are
chained on the driver to find the states at the borders, and each task then repairs its own turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.tables import table
from mentionflow.session import checkpoint_dir

ROLES = ("system", "user", "assistant")
START = 3  # the state before the first message; others are places in ROLES
#: The states that may follow each state.
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
#: Cost of a merge of equal roles, an inserted empty message, a merge of different roles, a changed role.
MERGE, INSERT, MERGE_OTHER, RELABEL = 1, 2, 5, 3
FAR = 1 << 40


def moves_for(role: int | None) -> list[tuple[int, int, int, str, int]]:
    """What can be done with a turn of a role: ``state before, state after, cost, action, inserted role``.

    Unknown roles take any legal role for the price of an insertion.
    """
    moves = []
    for state, follow in NEXT.items():
        moves += [(state, to, 0, "keep", -1) for to in follow if to == role]
        if state != START:
            moves.append((state, state, MERGE if state == role else MERGE_OTHER, "merge", -1))
        moves += [(state, role, INSERT, "insert", between) for between in follow if role in NEXT[between]]
        moves += [(state, to, INSERT if role is None else RELABEL, "relabel", -1) for to in follow if to != role]
    return moves


MOVES = {role: moves_for(role) for role in (0, 1, 2, None)}


def role_number(role: str | None) -> int | None:
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES else None


def steps(roles: list[int | None], before: list[int]) -> tuple[list[list], list[int]]:
    """For each turn the best move into each state, and the final costs, from the costs before."""
    chosen = []
    for role in roles:
        after, best = [FAR] * 4, [None] * 4
        for move in MOVES[role]:
            if before[move[0]] + move[2] < after[move[1]]:
                after[move[1]], best[move[1]] = before[move[0]] + move[2], move
        chosen.append(best)
        before = after
    return chosen, before


def from_state(state: int) -> list[int]:
    return [0 if i == state else FAR for i in range(4)]


def repair(roles: list[int | None], start: int = START, end: int | None = None) -> list[tuple]:
    """The cheapest moves for consecutive turns, from a state to another or to the cheapest one."""
    chosen, costs = steps(roles, from_state(start))
    state = int(np.argmin(costs)) if end is None else end
    path = []
    for best in reversed(chosen):
        path.append(best[state])
        state = best[state][0]
    return path[::-1]


def borders(stretches: list[dict]) -> dict[tuple, tuple]:
    """For each stretch of a conversation cut by task borders: ``state before, state after, turns before, goes on``."""
    found = {}
    for _, parts in groupby(sorted(stretches, key=lambda x: (x["conv"] is not None, x["conv"] or "", x["part"])), itemgetter("conv")):
        parts, costs, back = list(parts), from_state(START), []
        for x in parts:
            through = np.array(costs)[:, None] + np.array(x["costs"]).reshape(4, 4)
            back.append(through.argmin(axis=0).tolist())
            costs = np.minimum(through.min(axis=0), FAR).tolist()
        after, turns = int(np.argmin(costs)), sum(x["turns"] for x in parts)
        for i in reversed(range(len(parts))):
            before, turns = back[i][after], turns - parts[i]["turns"]
            found[parts[i]["part"], parts[i]["conv"]] = before, after, turns, i + 1 < len(parts)
            after = before
    return found


def conversations_in(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, list[tuple]]]:
    """Consecutive turns of one conversation, from sorted batches."""
    turns = (row for batch in batches for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None))
    for conv, rows in groupby(turns, itemgetter(0)):
        yield conv, list(rows)


def render_conversations(turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per turn: ``conv_col, place, turn_col, role, action, rendered``.

    ``role`` is the repaired role and ``action`` one of keep, merge, insert (an empty message was
    put before this turn) and relabel. The ``rendered`` parts of a conversation, joined in the
    order of ``place``, are its chat text. Equal turn numbers are ordered by role and text; null
    numbers come first, null texts are empty, and turns without a conversation id form one
    conversation. Other columns are not read.
    """
    checkpoint_dir(turns.sparkSession)
    rows = turns.select(F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).cast("string").alias("turn"),
                        F.col(role_col).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    kinds = [turns.schema[c].dataType.simpleString() for c in (conv_col, turn_col)]
    order = ["conv", F.col("turn").cast(kinds[1]), F.coalesce("role", F.lit("")), F.xxhash64("text")]
    # Both passes below must see the same turns in the same task.
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first, last = TaskContext.get().partitionId(), None, None
        for conv, found in conversations_in(batches):
            last = conv, [role_number(x[2]) for x in found]
            first = first or last
        for conv, roles in [first, last][:1 + (first is not last)] if first else []:
            costs = [steps(roles, from_state(state))[1] for state in range(4)]
            yield pd.DataFrame({"part": [part], "conv": [conv], "turns": [len(roles)], "costs": [sum(costs, [])]})

    cut = ordered.select("conv", "turn", "role").mapInPandas(measure, "part int, conv string, turns long, costs array<long>")
    shared = turns.sparkSession.sparkContext.broadcast(borders([x.asDict() for x in cut.collect()]))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, out = TaskContext.get().partitionId(), []
        for conv, found in conversations_in(batches):
            before, after, place, goes_on = shared.value.get((part, conv), (START, None, 0, False))
            moves = repair([role_number(x[2]) for x in found], before, after)
            for i, ((_, turn, _, text), (state, to, _, action, between)) in enumerate(zip(found, moves)):
                if action == "merge":
                    rendered = f"\n{text}"
                else:
                    empty = f"<|im_start|>{ROLES[between]}\n<|im_end|>\n" if action == "insert" else ""
                    close = "" if state == START else "<|im_end|>\n"
                    rendered = f"{close}{empty}<|im_start|>{ROLES[to]}\n{text}"
                if i + 1 == len(found) and not goes_on:
                    rendered += "<|im_end|>\n"
                out.append((conv, place + i, turn, ROLES[to], action, rendered))
                if len(out) == 5000:
                    yield pd.DataFrame(out, columns=COLUMNS)
                    out = []
        yield pd.DataFrame(out, columns=COLUMNS)

    result = ordered.mapInPandas(render, "conv string, place long, turn string, role string, action string, rendered string")
    return result.select(F.col("conv").cast(kinds[0]).alias(conv_col), "place", F.col("turn").cast(kinds[1]).alias(turn_col),
                         "role", "action", "rendered")


COLUMNS = ["conv", "place", "turn", "role", "action", "rendered"]


def chat_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations with legal roles, rendered as chat text turn by turn."""
    return render_conversations(table(spark, tables_dir, "conversations"))
