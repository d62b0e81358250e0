"""Bloom filters of 64-bit hashes, of bounded size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The filter never takes more than 2 ** 28 bits, 32 MB, however many rows there are.
MAX_BITS = 28


def slots(hashed: Column, bits: int) -> list[Column]:
    """The two places of a 64-bit hash in a filter of ``2 ** bits`` bits."""
    mask = F.lit((1 << bits) - 1)
    return [hashed.bitwiseAND(mask), F.shiftrightunsigned(hashed, 64 - bits).bitwiseAND(mask)]


class HashFilter:
    """Tells which 64-bit hashes may be among those it was built from."""

    def __init__(self, words: np.ndarray, bits: int, spark: SparkSession):
        self.bits, self.shared = bits, spark.sparkContext.broadcast(words)

    def __getstate__(self) -> dict:
        return {"bits": self.bits, "shared": self.shared}

    def test(self, hashes: np.ndarray) -> np.ndarray:
        """A boolean for each signed 64-bit hash."""
        words, mask = self.shared.value, np.int64((1 << self.bits) - 1)
        found = np.ones(len(hashes), bool)
        for slot in hashes & mask, (hashes.view(np.uint64) >> np.uint64(64 - self.bits)).view(np.int64):
            found &= (words[slot >> 5] >> (slot & 31).astype(np.uint32) & 1) == 1
        return found

    def column(self, hashed: Column) -> Column:
        """The test as a boolean column."""
        @F.pandas_udf("boolean")
        def hit(hashes: pd.Series) -> pd.Series:
            return pd.Series(self.test(hashes.to_numpy(np.int64)))

        return hit(hashed)


def hash_filter(hashes: DataFrame, column: str, rows: int, least: int = 1) -> HashFilter:
    """A filter of the hashes in ``column``; with ``least=2`` of those that may occur more than once.

    A hash that qualifies always passes; another one passes when both its slots are filled by
    others. ``rows`` sets the size of the filter, about 16 bits a row up to 2 ** 28 bits; more rows
    than that only let more hashes pass. Slots are counted with partial aggregation, so a very
    common hash costs no more than a rare one.
    """
    bits = min(MAX_BITS, max(10, int(rows).bit_length() + 4))
    hits = (hashes.select(F.explode(F.array(*slots(F.col(column), bits))).alias("slot"))
            .groupBy("slot").count().where(F.col("count") >= least))
    words = (hits.groupBy(F.shiftright("slot", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toPandas())
    filled = np.zeros((1 << bits) // 32, np.uint32)
    filled[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return HashFilter(filled, bits, hashes.sparkSession)
