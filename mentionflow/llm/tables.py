"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name where ``df`` already has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


_caches: list = []


def worker_cache(make: Callable) -> Callable:
    """Keeps what ``make`` returned for its last arguments, from task to task of a Python worker."""
    _caches.append(lru_cache(maxsize=1)(make))
    return _caches[-1]


def release_memory(keep: Callable | None = None) -> None:
    """Drop what other stages kept in this Python worker, and give back to the system what was freed.

    Workers live on from task to task and stage to stage. What they hold of an earlier stage would add
    to what the next one needs. ``keep`` is the cache that this stage uses itself.
    """
    for cache in _caches:
        if cache is not keep:
            cache.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not in every C library
        trim(0)


def small_batches(batches: Iterable[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller pieces, so that what is made from them takes less memory at a time."""
    release_memory()
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def map_small_frames(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str, rows: int = 500,
                     keep: Callable | None = None) -> DataFrame:
    """Like ``DataFrame.mapInPandas``, but only ``rows`` rows at a time become Python objects.

    Spark hands over thousands of rows at once; as Arrow data they take a fraction of the memory. A worker that
    waits for its next task holds no more than the cache ``keep``.
    """
    names = to_arrow_schema(StructType.fromDDL(schema))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield batch.slice(start, rows).to_pandas()

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory(keep)
        for frame in function(frames(batches)):
            yield pa.RecordBatch.from_pandas(frame, schema=names, preserve_index=False)
        release_memory(keep)

    return df.mapInArrow(mapped, schema)
