"""Projecting a DataFrame onto an output schema at a storage boundary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename columns, then select and cast them to ``schema`` (extra columns are dropped,
    missing ones are an error)."""
    out = df.withColumnsRenamed(renames) if renames else df
    return out.to(schema)
