"""Phrases whose words occur together far more often than their parts do apart.

Most word sequences of a large corpus are rare, and counting all of them exactly would keep all of
them. The first pass therefore keeps Misra-Gries summaries of hashed word sequences, one for each
range of hashes. A summary with more counters than its occurrences divided by the least wanted
frequency can't lose a sequence that reaches this frequency. The second pass counts exactly what
survived.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.llm.shingles import STEP, WordHashes, mix
from mentionflow.llm.tables import small_batches, table
from mentionflow.session import default_partitions, materialize

#: Lower-cases A-Z and turns all that ends a piece into a line feed.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
#: Stands between pieces; no UTF-8 text holds this byte.
BREAK = b"\xff"
BREAK_HASH = np.uint64(xxhash.xxh3_64_intdigest(BREAK))
#: Summaries know a sequence by the upper 48 bits of its hash; two that share them only cause extra counting.
DROPPED_BITS, KEY_BITS = np.uint64(16), 48
#: The filter of surviving sequences takes at most so many bits, 64 MB; a fuller one lets more sequences be counted.
MAX_FILTER_BITS = 1 << 29


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case, with a mark after each piece."""
    return (text or "").encode().translate(LETTERS).replace(b"\n", b" \xff ").split() + [BREAK]


class Block:
    """Words of several documents and the hashes of the sequences they form."""

    def __init__(self, words: list[bytes], sizes: list[int], langs: list[str], known: WordHashes):
        self.words, self.langs = words, langs
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        self.seeds = np.array([xxhash.xxh3_64_intdigest(x, 1) for x in langs], np.uint64)[self.doc]

    def sequences(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the sequences of ``size`` words within pieces begin, and their hashes."""
        n = max(0, len(self.words) - size + 1)
        total, whole = self.seeds[:n] + np.uint64(size), np.ones(n, bool)
        for i in range(size):
            part = self.hashes[i:i + n]
            total, whole = total * STEP + part, whole & (part != BREAK_HASH)
        starts = np.flatnonzero(whole)
        return starts, mix(total[starts])


def blocks(batches: Iterator[pd.DataFrame], block_words: int = 1_000_000) -> Iterator[Block]:
    """The documents of a task in blocks of at least ``block_words`` words."""
    known, words, sizes, langs = WordHashes(), [], [], []
    for batch in small_batches(batches):
        for text, lang in zip(batch["text"], batch["lang"]):
            found = words_of(text)
            words += found
            sizes.append(len(found))
            langs.append(lang)
            if len(words) >= block_words:
                yield Block(words, sizes, langs, known)
                words, sizes, langs = [], [], []
                if len(known) > 1_000_000:
                    known.clear()
    if words:
        yield Block(words, sizes, langs, known)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part, from 0, that each key belongs to; parts are ranges of keys."""
    half = np.uint64(KEY_BITS // 2)
    return (keys >> half) * np.uint64(parts) >> half


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers as compressed byte planes."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").reshape(-1).astype(np.uint64)


def counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Summary:
    """A Misra-Gries summary: at most ``capacity`` keys with lower bounds of their counts.

    No count is too low by more than ``lost``, which is less than the mass of all counts divided by
    ``capacity``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Take in the counts of another summary that lost nothing."""
        self.waiting.append((keys, counts))
        self.held += len(keys)
        if self.held >= max(self.capacity, 1 << 16):
            self.merge()

    def merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self.waiting)
        self.waiting, self.held = [], 0
        self.keys, self.counts = counted(np.concatenate(keys), np.concatenate(counts))
        if (excess := len(self.keys) - self.capacity) > 0:
            cut = np.partition(self.counts, excess - 1)[excess - 1]
            stay = self.counts > cut
            self.lost += int(cut)
            self.keys, self.counts = self.keys[stay], self.counts[stay] - cut

    def frequent(self, least: int) -> np.ndarray:
        """All keys that may have occurred ``least`` times."""
        self.merge()
        return self.keys[self.counts + self.lost >= least]


def filter_slots(keys: np.ndarray, bits) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each key among ``bits`` places."""
    bits, half = np.asarray(bits, np.uint64), np.uint64(32)
    spread = mix(keys)
    return (spread >> half) * bits >> half, (spread & np.uint64(0xFFFFFFFF)) * bits >> half


class Survivors:
    """Tells which sequences may be frequent, from one small filter for each part."""

    def __init__(self, filters: dict[int, bytes], parts: int):
        self.parts = parts
        sizes = np.array([len(filters.get(p, b"\0")) for p in range(parts)], np.uint64)
        self.bits, self.first = sizes * np.uint64(8), (np.cumsum(sizes) - sizes) * np.uint64(8)
        self.filled = np.frombuffer(b"".join(filters.get(p, b"\0") for p in range(parts)), np.uint8)

    def test(self, hashes: np.ndarray) -> np.ndarray:
        keys = hashes >> DROPPED_BITS
        part = part_of(keys, self.parts)
        found = np.ones(len(keys), bool)
        for slot in filter_slots(keys, self.bits[part]):
            slot = slot + self.first[part]
            found &= (self.filled[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1) == 1
        return found


def surviving_sequences(texts: DataFrame, least: int, longest: int) -> Survivors:
    """A filter that passes every sequence of up to ``longest`` words found ``least`` times; few others pass."""
    parts = default_partitions(texts.sparkSession)
    most_bytes = max(1, MAX_FILTER_BITS // 8 // parts)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            keys = np.sort(np.concatenate([block.sequences(n)[1] for n in range(1, longest + 1)]) >> DROPPED_BITS)
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
            keys, counts = keys[first], np.diff(np.append(first, len(keys)))
            ends = np.searchsorted(part_of(keys, parts), np.arange(parts + 1))
            out = []
            for part, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                if a < b:
                    # The mass comes on a row of its own, which the merging task reads before all summaries.
                    out.append((part, int(counts[a:b].sum()), None, None))
                    out.append((part, None, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b])))
            yield pd.DataFrame(out, columns=["part", "mass", "keys", "counts"]).astype({"mass": "Int64"})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, mass, summary = None, 0, None

        def kept() -> pd.DataFrame:
            found = summary.frequent(least)
            size = min(most_bytes, 2 * len(found) + 1)
            filled = np.zeros(size * 8, np.uint8)
            for slot in filter_slots(found, size * 8):
                filled[slot] = 1
            return pd.DataFrame({"part": [part], "filter": [np.packbits(filled, bitorder="little").tobytes()]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.part != part:
                    if summary:
                        yield kept()
                    part, mass, summary = row.part, 0, None
                if row.keys is None:
                    mass += int(row.mass)
                    continue
                summary = summary or Summary(mass // least + 1)
                summary.add(np.cumsum(unpack(row.keys), dtype=np.uint64), unpack(row.counts).astype(np.int64))
        if summary:
            yield kept()

    summaries = texts.mapInPandas(summarise, "part int, mass long, keys binary, counts binary")
    merged = (summaries.repartition(parts, "part").sortWithinPartitions("part", F.col("mass").isNull())
              .mapInPandas(merge, "part int, filter binary"))
    return Survivors({x["part"]: bytes(x["filter"]) for x in merged.toLocalIterator()}, parts)


def frequent_phrases(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = 30, longest: int = 4) -> DataFrame:
    """Every sequence of up to ``longest`` words with at least ``least`` occurrences in a language: ``lang, phrase, words, n``.

    A-Z count as lower case. Texts are cut into pieces at ``.,;:!?`` and line ends, pieces into words
    at spaces and tabs; sequences don't reach over pieces. Null texts are empty, null languages
    ``und``. The phrase without words stands for all word occurrences of a language, however few.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    shared = texts.sparkSession.sparkContext.broadcast(surviving_sequences(texts, least, longest))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            spoken = block.doc[block.hashes != BREAK_HASH]
            totals = np.bincount(spoken, minlength=len(block.langs))
            yield pd.DataFrame({"lang": block.langs, "phrase": "", "words": 0, "n": totals}).groupby(["lang", "phrase", "words"], as_index=False).sum()
            for size in range(1, longest + 1):
                starts, hashes = block.sequences(size)
                passed = shared.value.test(hashes)
                _, first, counts = np.unique(hashes[passed], return_index=True, return_counts=True)
                starts = starts[passed][first]
                yield pd.DataFrame({"lang": [block.langs[d] for d in block.doc[starts]],
                                    "phrase": [b" ".join(block.words[i:i + size]).decode() for i in starts.tolist()],
                                    "words": size, "n": counts})

    found = texts.mapInPandas(count, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("words") == 0) | (F.col("n") >= least))


def collocations(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = 30, longest: int = 4,
                 inside_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words with ``a >= least`` occurrences is cut in two where this
    scores lowest: ``l`` and ``r`` are the occurrences of its parts and the score is
    ``2000000 * a / (l + r)``, rounded down. The first of equal cuts counts. A phrase is left out if
    a longer one that holds it has at least ``inside_percent`` of its occurrences. ``n`` counts all words of
    the language. Equal scores are ranked by ``a``, then by the phrase's bytes.
    """
    found = materialize(frequent_phrases(docs, text_col=text_col, lang_col=lang_col, least=least, longest=longest), "phrases")
    phrases = found.where("words > 1").withColumnRenamed("n", "a")
    parts = found.where(F.col("words").between(1, longest - 1))

    def piece(start: str, length: str) -> F.Column:
        return F.expr(f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')")

    cuts = (phrases.select("lang", "phrase", "words", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .withColumns({"left": piece("1", "k"), "right": piece("k + 1", "words - k")}))
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    longer = (phrases.where("words > 2").select("lang", "words", "phrase", "a", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
              .select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, words - size + 1)")).alias("start"))
              .select("lang", piece("start", "size").alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    stay = scored.join(longer, ["lang", "phrase"], "left").where(
        F.expr(f"around is null or cast(around as decimal(20)) * 100 < cast(a as decimal(20)) * {inside_percent}"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = stay.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = found.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(table(spark, tables_dir, "documents"))
