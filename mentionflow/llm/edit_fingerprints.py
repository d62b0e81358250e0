"""Fingerprints that keep near copies close: edit distance becomes the number of differing bits.

A walk over a text looks at each character for one or more steps; shared random bits decide, by the
character and the time, when it moves on. After an edit, the walks over two versions soon stand on
the same character at the same time and stay together from there on. What the walks see at shared
random times is the fingerprint. These times are spread over the whole text whatever its length, and
those of two texts of similar length are mostly the same.

Near copies are found without comparing all pairs: texts that agree on all bits of a random sample are
candidates, and the edit distance of their whole texts decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from mentionflow.llm.components import connected_components
from mentionflow.llm.shingles import STEP, mix
from mentionflow.llm.tables import free_name
from mentionflow.session import materialize

#: Independent walks over each text; a single one can take long to recover from an edit.
WALKS = 4
#: Bits of a fingerprint; each is what one walk sees at one time.
BITS = 1024
#: Kinds of characters that the walks tell apart, and steps after which their random bits repeat.
KINDS, PERIOD = 4, 256
#: Characters that a walk passes with one look into a table.
STRIDE = 4


def _random(seed: int, size: int) -> np.ndarray:
    return mix((np.arange(1, size + 1, dtype=np.uint64) + np.uint64(seed << 32)) * STEP)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """Steps that each walk stays on a character; its next phase after several; the times that bits may be seen at; the bits' salt.

    With the times, in a row for each further one, comes the least of each row.

    Steps depend on the kind of character and the phase, which is the time modulo ``PERIOD``, at which
    the walk gets there.
    """
    phase = np.arange(PERIOD)
    moves = (_random(1, WALKS * KINDS * PERIOD) & np.uint64(1)).astype(bool).reshape(WALKS, KINDS, PERIOD)
    moves[:, :, 31::32] = True  # so that a stride takes less than a period
    following = np.minimum.accumulate(np.where(moves, phase, PERIOD)[:, :, ::-1], axis=2)[:, :, ::-1]
    stays = following - phase + 1
    groups = np.indices((KINDS,) * STRIDE).reshape(STRIDE, -1, 1)
    after = []
    for own in stays:
        now = phase
        for kind in groups:
            now = now + own[kind, now % PERIOD]
        after.append([x.tobytes() for x in (now % PERIOD).astype(np.uint8)])
    # A time is uniform among all times of a text, and changes rarely as the text goes on.
    times = [np.zeros(BITS, np.int64)]
    for i in range(60):
        share = (_random(100 + i, BITS) >> np.uint64(11)).astype(float) / (1 << 53) + 2.0 ** -54
        times.append(np.minimum(np.floor((times[-1] + 1) / share), 2.0 ** 60).astype(np.int64))
    return stays, after, np.stack(times), np.stack(times).min(axis=1), _random(2, BITS)


def fingerprint(text: str | None) -> np.ndarray:
    """The fingerprint of a text as signed 64-bit integers; null and empty texts have only zeros."""
    if not text:
        return np.zeros(BITS // 64, np.int64)
    stays, after, times, least, salt = _tables()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    kinds = np.zeros((len(codes) + STRIDE - 1) // STRIDE * STRIDE, np.int64)
    kinds[:len(codes)] = mix(codes) % np.uint64(KINDS)
    kinds = kinds.reshape(-1, STRIDE)
    strides = (kinds @ KINDS ** np.arange(STRIDE - 1, -1, -1)).astype(np.uint8).tobytes()

    # The times at which each walk begins its strides, and the end of its last character.
    begun, walks = np.zeros((WALKS, len(kinds) + 1), np.int64), np.arange(WALKS)
    for walk, table in enumerate(after):
        phase = 0
        phases = bytes([phase := steps[phase] for steps in map(table.__getitem__, strides)])
        begun[walk, 1:] = np.frombuffer(phases, np.uint8)
    begun = np.concatenate([begun[:, :1], np.cumsum(np.diff(begun) % PERIOD, axis=1)], axis=1)
    end = begun[:, -2]
    for kind in kinds[-1, :(len(codes) - 1) % STRIDE + 1]:
        end = end + stays[walks, kind, end % PERIOD]

    # Bits are dealt out to the walks in turn.
    walk = np.arange(BITS) % WALKS
    possible = times[:np.searchsorted(least, end.max())]
    at = possible[(possible < end[walk]).sum(axis=0) - 1, np.arange(BITS)]
    row = np.empty(BITS, np.int64)
    for i in walks:
        row[i::WALKS] = np.searchsorted(begun[i], at[i::WALKS], side="right") - 1
    now, step = begun[walk, row], np.zeros(BITS, np.int64)
    for _ in range(STRIDE - 1):
        later = now + stays[walk, kinds[row, step], now % PERIOD]
        now, step = np.where(at >= later, later, now), step + (at >= later)
    seen = codes[row * STRIDE + step]
    return np.packbits((mix(seen * STEP + salt) & np.uint64(1)).astype(np.uint8)).view(np.int64)


def fingerprint_texts(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint for each text column that ``columns`` names, in a new column of the given name.

    Equal texts have equal fingerprints, null ones that of the empty text. A text that repeats among
    neighbouring rows, in whichever column, is walked over once.
    """
    @F.pandas_udf("array<array<bigint>>")
    def prints(*texts: pd.Series) -> pd.Series:
        known = {text: fingerprint(text) for text in set().union(*texts)}
        return pd.Series([[known[x] for x in row] for row in zip(*texts)])

    every = free_name(docs, "prints")
    found = docs.withColumn(every, prints(*(F.coalesce(c, F.lit("")) for c in columns)))
    return found.withColumns({name: F.col(every)[i] for i, name in enumerate(columns.values())}).drop(every)


def likeness(one: str, two: str) -> Column:
    """How alike two fingerprint columns are: 1 for equal ones, near 0 for those of unrelated texts."""
    return F.expr(f"greatest(0D, 1 - aggregate(zip_with(`{one}`, `{two}`, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x) / {BITS / 2})")


def as_hex(name: str) -> Column:
    """A fingerprint column as a string of hexadecimal digits."""
    return F.expr(f"lower(array_join(transform(`{name}`, x -> lpad(hex(x), 16, '0')), ''))")


def edit_distance(one: str, two: str) -> int:
    """The least number of characters to insert, delete or replace, by Myers' bit-vector method."""
    start = 0
    while start < min(len(one), len(two)) and one[start] == two[start]:
        start += 1
    end = 0
    while end < min(len(one), len(two)) - start and one[-1 - end] == two[-1 - end]:
        end += 1
    one, two = one[start:len(one) - end], two[start:len(two) - end]
    if not one or not two:
        return len(one) + len(two)
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(one):
        places[char] |= 1 << i
    every, last, distance = (1 << len(one)) - 1, 1 << len(one) - 1, len(one)
    up, down = every, 0  # rows where the distance grows or falls by one
    for char in two:
        equal = places.get(char, 0)
        same = (((equal & up) + up) ^ up) | equal | down
        right, left = down | (every & ~(same | up)), up & same
        distance += bool(right & last) - bool(left & last)
        right = right << 1 | 1
        up, down = (left << 1 | ~(same | right)) & every, right & same & every
    return distance


@F.pandas_udf(DoubleType())
def edit_likeness(one: pd.Series, two: pd.Series) -> pd.Series:
    """One minus the edit distance as a share of the longer text."""
    return pd.Series([1 - edit_distance(a, b) / max(len(a), len(b), 1) for a, b in zip(one, two)])


def similar_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8, bands: int = 64,
                  band_bits: int = 32) -> DataFrame:
    """For every row ``id_col, group_id``: the smallest id that its links lead to.

    Two texts link when their edit distance is at most ``1 - least`` of the longer one and their
    fingerprints agree on one of ``bands`` samples of ``band_bits`` bits. Texts whose fingerprints are
    0.9 alike share one with a chance above 0.99, those 0.8 alike with 0.89; more bands find more. A walk may need some hundred characters to recover from an edit, so of
    short texts changed near their beginning some are missed. Null and
    empty texts link with nothing but belong to no other id than their own. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("node"))
    members = rows.where("text <> ''").select("id", "node")
    texts = materialize(rows.where("text <> ''").select("node", "text").dropDuplicates(["node"]), "texts")
    sample = np.argsort(_random(3, bands * BITS).reshape(bands, BITS), axis=1)[:, :band_bits]

    def banded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                bits = np.unpackbits(np.stack([fingerprint(t) for t in part["text"]]).view(np.uint8), axis=1)
                keys = np.packbits(bits[:, sample], axis=2)
                yield pd.DataFrame({"node": np.repeat(part["node"].to_numpy(), bands),
                                    "band": [bytes([i >> 8, i & 255]) + k.tobytes() for own in keys for i, k in enumerate(own)]})

    keys = materialize(texts.mapInPandas(banded, "node long, band binary"), "bands")

    def verified(pairs: DataFrame) -> DataFrame:
        near = (materialize(pairs.distinct(), "pairs").join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
        apart = F.abs(F.length("text_a") - F.length("text_b")) <= (1 - least) * F.greatest(F.length("text_a"), F.length("text_b"))
        return materialize(near.where(apart).where(edit_likeness("text_a", "text_b") >= least - 1e-12).select("a", "b"), "links")

    # In a large group all are held against one member first; then only those still apart are compared.
    leaders = keys.groupBy("band").agg(F.max("node").alias("b"), F.count("*").alias("size")).where("size > 1")
    links = verified(keys.join(leaders, "band").where("node <> b").select(F.col("node").alias("a"), "b"))
    labels = connected_components(links)
    grouped = materialize(keys.join(leaders.select("band"), "band").join(labels, "node", "left")
                          .withColumn("label", F.coalesce("label", "node")), "labelled-bands")
    sizes = grouped.groupBy("band", "label").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("band").agg(F.max(F.struct("size", "label")).alias("x"), F.count("*").alias("labels")).where("labels > 1")
    minor = (grouped.join(mixed.select("band", F.col("x.label").alias("largest")), "band").where("label <> largest")
             .select("band", F.col("node").alias("a"), F.col("label").alias("label_a"), "largest"))
    others = grouped.select("band", F.col("node").alias("b"), F.col("label").alias("label_b"))
    labels = connected_components(links.union(verified(
        minor.join(others, "band").where("label_a <> label_b and (label_b = largest or a < b)").select("a", "b"))))

    named = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = materialize(named.groupBy("label").agg(F.min("id").alias("group_id")), "groups")
    linked = named.join(groups, "label").select(F.col("id").alias(id_col), "group_id")
    return linked.unionByName(rows.where("text is null or text = ''").select(F.col("id").alias(id_col), F.col("id").alias("group_id")))
