"""The prefix tree of conversations against a dictionary of all beginnings, on small made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mentionflow.llm.prefix_tree import closing_places, gather_turns, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def all_beginnings(rows):
    """The result of :func:`prefix_tree` from every beginning of every conversation."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, own in turns.items():
        own = tuple(x[2:] for x in sorted(own))
        for d in range(len(own) + 1):
            members[own[:d]].append(conv)
            if d:
                children[own[:d - 1]].add(own[:d])
        ends[own].append(conv)
    leaves, saved, out = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[x] for x in children[path]) or 1
        saved[path] = sum(saved[x] for x in children[path]) + ((len(members[path]) - 1) * len(path[-1][1].split()) if path else 0)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        out.append((min(members[path]), len(path), min(members[path[:-1]]) if path else -1, len(members[path]), len(children[path]), leaves[path], saved[path], digest))
    return sorted(out)


def made_up(seed=0):
    """Invented turns with many shared beginnings, equal conversations, a long one and nulls."""
    rng = random.Random(seed)
    rows = [(conv, turn, rng.choice(["user", None]), rng.choice(["hello there", "hello  there you", "", None, "é x"]))
            for conv in range(150) for turn in range(rng.randrange(1, 6))]
    rows += [(conv, 0, "user", "a common start") for conv in range(1000, 1200)]
    rows += [(5000, turn, "user", f"turn {turn}") for turn in range(300)]
    return rows + [(None, 0, "user", "no id"), (6000, None, "user", "no place"), (6000, 0, "user", "first"), (-7, 1, "user", "hello there")]


@pytest.mark.parametrize("shard_turns", [1, 40, 200_000])
def test_equals_all_beginnings(spark, shard_turns):
    rows = made_up()
    df = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumns({c: F.lit("mine") for c in ("place", "code", "turns", "shard")})
    found = prefix_tree(gather_turns(df), shard_turns=shard_turns).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(tuple(x) for x in found) == all_beginnings(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    one = gather_turns(spark.createDataFrame([(3, 0, "user", "two words")], SCHEMA))
    df = one.unionByName(one.select((F.col("conv_id") - 1).alias("conv_id"), F.lit(None).cast(one.schema["turns"].dataType).alias("turns")))
    found = {x.depth: x for x in prefix_tree(df).collect()}
    assert (found[0].conv_id, found[0].n_convs, found[0].n_leaves, found[0].ends_sha256) == (2, 2, 1, hashlib.sha256(b"2").hexdigest())
    assert prefix_tree(one.limit(0)).count() == 0


def test_closing_places():
    rng = random.Random(5)
    for _ in range(200):
        text, depth = "(", 1
        while depth and len(text) < 60:
            text += rng.choice("()")
            depth += 1 if text[-1] == "(" else -1
        text += ")" * depth
        stack, want = [], {}
        for i, x in enumerate(text):
            if x == "(":
                stack.append(i)
            else:
                want[stack.pop()] = i
        assert closing_places(np.array([x == "(" for x in text])).tolist() == [want[i] for i in sorted(want)]
