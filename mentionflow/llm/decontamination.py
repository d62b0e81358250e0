"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

A short item hardly changes the MinHash of a long document. Items are therefore grouped by size,
and each document is seen as overlapping windows not much longer than the items of a group: an
item that a window contains makes up most of it, so that at least one of a few minima agrees.
Where that could fail, with the shortest items, some of the item's own shingles are looked up
instead: so many that a document without any of them can't hold enough of the rest.
Every item found is then verified by the exact share of its shingles in the whole document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.shingles import Shingler
from mentionflow.llm.tables import free_name, map_small_frames, table
from mentionflow.session import materialize

#: Windows start every STRIDE shingles.
STRIDE = 8
#: Slots of the table that sorts out most values before they are looked up.
FILTER = 1 << 17
#: Minima must miss fewer items than this share of them; others are searched for by their shingles.
NEGLIGIBLE = 1e-6
#: Letters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ecd\u0edc-\u0edf\u0f40-\u0fbc\u1000-\u103f\u1050-\u109f\u1780-\u17d3\u3005-\u3007\u3041-\u309f"
            "\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
WORD = re.compile(r"\w+")
WORD_OR_LETTER = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+")


def words_of(text: str | None) -> list[str]:
    """Lower-case letters, digits and underscores between anything else; in scripts without spaces, each letter."""
    text = (text or "").lower()
    return (WORD if text.isascii() else WORD_OR_LETTER).findall(text)


class Owners:
    """Finds the items that have any of some values."""

    def __init__(self, values: np.ndarray, items: np.ndarray):
        order = np.argsort(values, kind="stable")
        self.values, self.items, self.seen = values[order], items[order], np.zeros(FILTER, bool)
        self.seen[values & np.uint64(FILTER - 1)] = True

    def of(self, values: np.ndarray) -> set[int]:
        found: set[int] = set()
        values = values[self.seen[values & np.uint64(FILTER - 1)]]
        if len(values):
            values = np.unique(values)
            left, right = np.searchsorted(self.values, values), np.searchsorted(self.values, values, "right")
            for a, b in zip(left.tolist(), right.tolist()):
                found.update(self.items[a:b].tolist())
        return found


class ItemSearch:
    """Benchmark items by size, with their MinHash values or, for the shortest, some of their shingles."""

    def __init__(self, items: list[tuple], size: int, hashes: int, threshold: float):
        self.size, self.threshold = size, threshold
        rng = np.random.default_rng(1)
        self.factors = rng.integers(1, 2 ** 63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)
        # Of each item its name, the words in one of its shingles, and the shingles.
        self.shinglers, self.items = {size: Shingler(size)}, []
        for name, text in items:
            if words := words_of(text):
                length = min(size, len(words))
                if length not in self.shinglers:
                    self.shinglers[length] = Shingler(length)
                self.items.append((name, length, self.shinglers[length].distinct(words)))
        groups: dict[int, list[int]] = {}
        short: dict[int, list[int]] = {}
        for i, (_, length, shingles) in enumerate(self.items):
            if length < size or self.missed(len(shingles)) > NEGLIGIBLE:
                short.setdefault(length, []).append(i)
            else:
                groups.setdefault(self.width(len(shingles)), []).append(i)
        self.groups = [(width, Owners(np.concatenate([self.scrambled(self.items[i][2]).min(axis=1) for i in members]), np.repeat(members, hashes)))
                       for width, members in sorted(groups.items())]
        self.short = {length: self.rarest(members) for length, members in short.items()}

    def least(self, n: int) -> int:
        """How many of n shingles a document must have."""
        return max(1, math.ceil(self.threshold * n - 1e-9))

    def missed(self, n: int) -> float:
        """The chance that no minimum agrees although a window has just enough of an item's n shingles."""
        least, window = self.least(n), (self.width(n) + 1) * STRIDE
        return (1 - least / (window + n - least)) ** len(self.factors)

    def rarest(self, members: list[int]) -> Owners:
        """Of each item the shingles that fewest others have, one more than a document may lack."""
        every, counts = np.unique(np.concatenate([self.items[i][2] for i in members]), return_counts=True)
        chosen = []
        for i in members:
            shingles = self.items[i][2]
            order = np.argsort(counts[np.searchsorted(every, shingles)], kind="stable")
            chosen.append(shingles[order[:len(shingles) - self.least(len(shingles)) + 1]])
        return Owners(np.concatenate(chosen), np.repeat(members, [len(x) for x in chosen]))

    @staticmethod
    def width(n: int) -> int:
        """Strides that hold n shingles, rounded up to steps of about a quarter."""
        width = 1
        while width * STRIDE < n:
            width += max(1, width // 4)
        return width

    def scrambled(self, shingles: np.ndarray) -> np.ndarray:
        """One row of hash values for each hash function."""
        x = shingles * self.factors[:, None]
        return x ^ (x >> np.uint64(32))

    def find(self, text: str | None) -> list[tuple]:
        """Items of which at least the threshold share of shingles is in the text, with that share."""
        if not (words := words_of(text)):
            return []
        sequences = {length: shingler.sequence(words) for length, shingler in self.shinglers.items()}
        candidates = set().union(*(owners.of(sequences[length]) for length, owners in self.short.items()))
        if self.groups:
            sequence = sequences[self.size]
            low = np.minimum.reduceat(self.scrambled(sequence), np.arange(0, len(sequence), STRIDE), axis=1)
            reach = 1  # low: minima of windows of so many strides
            for width, owners in self.groups:
                while reach < width + 1 and low.shape[1] > 1:  # a window that starts anywhere in its first stride
                    more = min(reach, width + 1 - reach, low.shape[1] - 1)
                    low = np.minimum(low[:, :-more], low[:, more:])
                    reach += more
                candidates |= owners.of(low)
        if not candidates:
            return []
        inside = {length: np.unique(sequence) for length, sequence in sequences.items()}
        found = []
        for i in sorted(candidates):
            name, length, shingles = self.items[i]
            at = np.minimum(np.searchsorted(inside[length], shingles), len(inside[length]) - 1)
            share = float((inside[length][at] == shingles).mean())
            if share >= self.threshold:
                found.append((name, share))
        return found


def contained_items(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                    threshold: float = 0.8, hashes: int = 24, items_at_once: int = 20_000) -> DataFrame:
    """Pairs of a document and an item it contains: ``id_col, item_col, containment``.

    Containment is the share of the item's distinct word shingles that the document has; letter
    case, punctuation and white space don't count, and in scripts without spaces each letter is a
    word. An item with fewer than ``shingle_words`` words is one shingle of all of them, so that a
    single word is found wherever it occurs. Null texts and those without a word match nothing. Repeated items or rows give repeated pairs; null ids stay
    null. Items are searched for in blocks of ``items_at_once``, so that what a task holds of
    them is bounded; all documents are read for each block.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col)).toLocalIterator()
    found = spark.createDataFrame([], "id string, item string, containment double")
    for block in batched((tuple(x) for x in items), items_at_once):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = ItemSearch(shared.value, shingle_words, hashes, threshold)
            for batch in batches:
                hits = [(doc, *hit) for doc, text in zip(batch["id"], batch["text"]) for hit in index.find(text)]
                yield pd.DataFrame(hits, columns=["id", "item", "containment"])

        found = found.unionByName(map_small_frames(rows, search, "id string, item string, containment double"))
    return found.select(F.col("id").cast(kinds[0]).alias(id_col), F.col("item").cast(kinds[1]).alias(item_col), "containment")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns.

    Rows with a null id stay. ``options`` are those of :func:`contained_items`.
    """
    name = free_name(docs, "contaminated_id")
    found = contained_items(docs, benchmark, id_col=id_col, **options).select(F.col(id_col).alias(name)).where(F.col(name).isNotNull()).distinct()
    return docs.join(materialize(found, "contaminated"), F.col(id_col) == F.col(name), "left_anti")


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it they hold."""
    return contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
