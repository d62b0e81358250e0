"""The tree of common beginnings of conversations, and what sharing them saves.

Conversations are sorted by their turns and cut into shards. Each shard writes its tree as balanced
parentheses, a pair for each node, in which everything below a node stands between its two. A tree
of range minima over the excess of opened parentheses finds the closing one; ranks and cumulative
sums then give all counts below a node. Two shards can only share what their outermost conversations
begin with. These few paths are merged in a tree of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.session import materialize

#: Conversation ids of one block are joined before sorting, so that many equal conversations are few rows.
BLOCK_IDS = 4096
NO_ID = np.iinfo(np.int64).max


def turn_code(role_col: str = "role", text_col: str = "text") -> Column:
    """What the tree needs of a turn: a hash of its role and text, and its number of words.

    Null roles and texts are empty. Words are runs without ASCII white space.
    """
    text = F.coalesce(text_col, F.lit(""))
    return F.struct(F.xxhash64(F.coalesce(role_col, F.lit("")), text).alias("code"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))


def gather_turns(turns: DataFrame, *, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """``id_col, turns``: the codes of each conversation's turns in order.

    Null places come first, equal ones are ordered by their code. Texts aren't shuffled; a
    conversation takes 12 bytes a turn. Rows without an id belong to no conversation and are left out.
    """
    coded = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias(id_col), F.struct(F.col(order_col).alias("place"), turn_code(role_col, text_col).alias("turn")).alias("x"))
    return coded.groupBy(id_col).agg(F.transform(F.sort_array(F.collect_list("x")), lambda x: x["turn"]).alias("turns"))


def closing_places(opens: np.ndarray) -> np.ndarray:
    """Where each opening parenthesis (True) is closed; everything opened must be closed.

    Level by level, a range holds the least excess of its two halves. From an opening parenthesis the
    search goes up to the first later range that falls below its excess, and down to the place there.
    """
    excess = np.cumsum(np.where(opens, 1, -1))
    size = 1 << max(1, int(len(opens) - 1).bit_length())
    least = np.full(2 * size, len(opens) + 1)
    least[size:size + len(opens)] = excess
    width = size
    while width > 1:
        least[width // 2:width] = least[width:2 * width].reshape(-1, 2).min(axis=1)
        width //= 2
    at = np.flatnonzero(opens) + size
    wanted = least[at]
    rising = np.arange(len(at))
    while len(rising):
        here = at[rising]
        turn = (here % 2 == 0) & (least[here + 1 - here % 2] < wanted[rising])
        at[rising] = np.where(turn, here + 1, here // 2)
        rising = rising[~turn]
    while at[0] < size or (at < size).any():
        inner = at < size
        left = np.where(inner, 2 * at, at)
        at = np.where(inner & (least[left] >= wanted), left + 1, left)
    return at - size


class Tree:
    """The prefix tree of distinct sequences in ascending order; nodes are numbered from the root 0 in the order they open."""

    def __init__(self, paths: list[np.ndarray]):
        shared, parents, line, nodes = [], [], [0], 1
        for before, path in zip([np.empty(0, np.int64), *paths], paths):
            n = min(len(before), len(path))
            apart = np.flatnonzero(before[:n] != path[:n])
            shared.append(int(apart[0]) if len(apart) else n)
            parents.append(line[shared[-1]])
            del line[shared[-1] + 1:]
            line += range(nodes, nodes + len(path) - shared[-1])
            nodes += len(path) - shared[-1]
        self.shared, sizes = np.array(shared), np.array([len(x) for x in paths])
        new = sizes - self.shared
        self.end = np.where(sizes == 0, 0, np.cumsum(new))
        self.parent = np.arange(-1, nodes - 1)
        self.parent[(self.end - new + 1)[new > 0]] = np.array(parents)[new > 0]
        self.depth = np.concatenate([[0], np.arange(1, nodes) - np.repeat(self.end - sizes, new)])
        runs = np.empty(2 * len(paths) + 1, np.int64)
        runs[0], runs[1:-1:2], runs[2::2] = 1, new, np.append(sizes[:-1] - self.shared[1:], sizes[-1] + 1)
        opens = np.repeat(np.append(True, np.tile([True, False], len(paths))), runs)
        opened, closed = np.flatnonzero(opens), closing_places(opens)
        self.stop = np.cumsum(opens)[closed]  # nodes opened up to there
        pairs = np.cumsum(opens & ~np.append(opens[1:], False))
        self.leaves = pairs[closed] - pairs[opened] + (opened + 1 == closed)
        self.children = np.bincount(self.parent[1:], minlength=nodes)

    def line(self, path: int) -> np.ndarray:
        """The nodes from the root to the end of a sequence."""
        node = int(self.end[path])
        found = [node]
        while node:
            node = int(self.parent[node])
            found.append(node)
        return np.array(found[::-1])

    def total(self, values: np.ndarray) -> np.ndarray:
        """For each node the sum over itself and all below."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.stop] - sums[:-1]

    def smallest(self, values: np.ndarray) -> np.ndarray:
        """For each node the least value of itself and all below."""
        found, first = values.copy(), np.arange(len(values))
        level, width, size = values, 1, self.stop - first
        while width <= size[0]:
            fits = (size >= width) & (size < 2 * width)
            found[fits] = np.minimum(level[first[fits]], level[self.stop[fits] - width])
            level = np.minimum(level[:-width], level[width:]) if len(level) > width else level
            width *= 2
        return found


NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, shard string, edge int, parent_depth int")
EDGES = ("codes array<long>, start int, convs array<long>, ids array<long>, children array<long>, leaves array<long>, "
         "saved array<long>, words array<long>, ends array<string>")


def _with_nulls(rows: pd.DataFrame, schema: str) -> pd.DataFrame:
    """``rows`` with all columns of ``schema``."""
    return rows.assign(**{x.split()[0]: None for x in schema.split(", ") if x.split()[0] not in rows})


def _shard(name: str, paths: list, words: list, convs: list, ids: list, digests: list) -> Iterator[pd.DataFrame]:
    """The nodes within a shard; those that other shards may share come as the sums of what hangs from them."""
    tree = Tree(paths)
    nodes = len(tree.parent)
    ending, own, ends = np.zeros(nodes, np.int64), np.full(nodes, NO_ID), np.full(nodes, None, object)
    ending[tree.end], own[tree.end], ends[tree.end] = convs, ids, digests
    said = np.concatenate([[0], *(w[s:] for w, s in zip(words, tree.shared))]).astype(np.int64)
    lines = [tree.line(0), tree.line(len(paths) - 1)]
    inner = np.ones(nodes, bool)
    inner[np.concatenate(lines)] = False
    n, smallest = tree.total(ending), tree.smallest(own)
    saved = tree.total(np.where(inner, (n - 1) * said, 0))

    parent = np.maximum(tree.parent, 0)
    hanging = np.flatnonzero(inner & ~inner[parent])
    edge = np.full(nodes, 1)
    edge[lines[0]] = 0
    at = np.flatnonzero(inner)
    below = ~inner[parent[at]]
    rows = pd.DataFrame({
        "conv_id": smallest[at], "depth": tree.depth[at], "parent_conv_id": pd.array(smallest[parent[at]], "Int64"), "n_convs": n[at],
        "n_children": tree.children[at], "n_leaves": tree.leaves[at], "saved_tokens": saved[at], "ends_sha256": ends[at], "shard": name,
        "edge": pd.array(edge[parent[at]], "Int32"), "parent_depth": pd.array(tree.depth[parent[at]], "Int32")})
    rows.loc[below, "parent_conv_id"] = pd.NA
    rows.loc[~below, ["edge", "parent_depth"]] = pd.NA
    yield _with_nulls(rows, EDGES)

    sums = {"convs": ending.copy(), "children": np.zeros(nodes, np.int64), "leaves": np.zeros(nodes, np.int64), "saved": np.zeros(nodes, np.int64)}
    for column, values in (("convs", n), ("children", np.ones(nodes, np.int64)), ("leaves", tree.leaves), ("saved", saved)):
        np.add.at(sums[column], parent[hanging], values[hanging])
    np.minimum.at(own, parent[hanging], smallest[hanging])
    outer = []
    for side, (line, path) in enumerate(zip(lines, (paths[0], paths[-1]))):
        start = int((edge[line] == 0).sum()) if side else 0
        if start < len(line):
            line = line[start:]
            outer.append({"shard": name, "edge": side, "codes": path, "start": start, "ids": own[line], "words": said[line], "ends": ends[line],
                          **{k: v[line] for k, v in sums.items()}})
    yield _with_nulls(pd.DataFrame(outer), NODES)


def _merge_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes that shards share, and for each shard the conversation ids of those it has."""
    rows = [row for batch in batches for row in batch.itertuples(index=False)]
    if not rows:
        return
    keys = [row.codes.tobytes() for row in rows]
    number = list(accumulate((int(a != b) for a, b in zip(keys[1:], keys)), initial=0))
    tree = Tree([row.codes for i, row in enumerate(rows) if not i or number[i] != number[i - 1]])
    nodes = len(tree.parent)
    sums = {k: np.zeros(nodes, np.int64) for k in ("convs", "children", "leaves", "saved")}
    own, said, ends, places = np.full(nodes, NO_ID), np.zeros(nodes, np.int64), np.full(nodes, None, object), []
    for path, row in zip(number, rows):
        line = tree.line(path)[row.start:]
        places.append(line)
        for k, v in sums.items():
            v[line] += getattr(row, k)
        own[line], said[line] = np.minimum(own[line], row.ids), row.words
        ends[line] = np.where(pd.isna(row.ends), ends[line], row.ends)
    n, smallest, children = tree.total(sums["convs"]), tree.smallest(own), tree.children + sums["children"]
    parents = pd.array(smallest[np.maximum(tree.parent, 0)], "Int64")
    parents[0] = pd.NA
    yield _with_nulls(pd.DataFrame({
        "conv_id": smallest, "depth": tree.depth, "parent_conv_id": parents, "n_convs": n, "n_children": children,
        "n_leaves": tree.total(sums["leaves"] + (children == 0)), "saved_tokens": tree.total(sums["saved"] + (n - 1) * said), "ends_sha256": ends}), NODES)
    for row, line in zip(rows, places):
        yield _with_nulls(pd.DataFrame({"conv_id": smallest[line], "shard": row.shard, "edge": row.edge, "parent_depth": tree.depth[line]}), NODES)


def prefix_tree(conversations: DataFrame, *, id_col: str = "conv_id", turns_col: str = "turns", shard_turns: int = 200_000) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one of depth 0.

    ``conversations`` has distinct ids and the turn codes of :func:`gather_turns`; a conversation may
    have no turns, null counts as none. Columns: ``conv_id``, the smallest member; ``depth``;
    ``parent_conv_id``; ``n_convs``, members; ``n_children``; ``n_leaves``, nodes at or below without
    children; ``saved_tokens``, the words of shared turns at or below that a store of distinct beginnings
    writes once instead of for every member; ``ends_sha256``, of the comma-joined ascending ids of those
    that end here. Without conversations there is no row. Turns are told apart by 64-bit hashes.
    """
    rows = conversations.select(F.col(id_col).cast("long").alias("id"), F.coalesce(turns_col, F.expr("array()").cast(conversations.schema[turns_col].dataType)).alias("turns"))
    equal = (rows.groupBy("turns", F.floor(F.col("id") / BLOCK_IDS).alias("block"))
             .agg(F.min("id").alias("id"), F.count("*").alias("n"), F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids")))
    ordered = (equal.repartitionByRange("turns").sortWithinPartitions("turns", "block")
               .select(F.transform("turns", lambda x: x["code"]).alias("codes"), F.transform("turns", lambda x: x["words"]).alias("words"), "id", "n", "ids"))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, count = TaskContext.get().partitionId(), 0
        paths, words, convs, ids, digests, size = [], [], [], [], [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if paths and np.array_equal(paths[-1], row.codes):
                    digests[-1].update(b"," + row.ids.encode())
                    convs[-1], ids[-1] = convs[-1] + row.n, min(ids[-1], row.id)
                    continue
                if size >= shard_turns:
                    yield from _shard(f"{part}-{count}", paths, words, convs, ids, [x.hexdigest() for x in digests])
                    count, size = count + 1, 0
                    paths, words, convs, ids, digests = [], [], [], [], []
                paths.append(np.asarray(row.codes, np.int64))
                words.append(row.words)
                convs.append(row.n)
                ids.append(row.id)
                digests.append(hashlib.sha256(row.ids.encode()))
                size += len(row.codes) + 1
        if paths:
            yield from _shard(f"{part}-{count}", paths, words, convs, ids, [x.hexdigest() for x in digests])

    found = materialize(ordered.mapInPandas(shards, f"{NODES}, {EDGES}"), "tree-shards")
    # Two rows of each shard at most.
    edges = found.where("codes is not null").repartition(1).sortWithinPartitions("codes")
    merged = materialize(edges.mapInPandas(_merge_edges, NODES), "tree-edges")
    names = [x.split()[0] for x in NODES.split(", ")]
    inner = found.where("codes is null").select(names)
    ids = merged.where("shard is not null").select("shard", "edge", "parent_depth", F.col("conv_id").alias("edge_id"))
    whole = (inner.where("edge is null").unionByName(merged.where("shard is null"))
             .unionByName(inner.where("edge is not null").join(ids, ["shard", "edge", "parent_depth"])
                          .withColumn("parent_conv_id", F.col("edge_id")).select(names)))
    return whole.select(*names[:7], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
