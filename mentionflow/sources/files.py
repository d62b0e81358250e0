"""File readers with fixed schemas: CSV exports and Parquet tables that may not exist yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False) -> DataFrame:
    """A headed CSV file with quoted multi-line fields, read with ``schema``.

    With ``missing_ok`` a missing path gives an empty frame with that schema.
    """
    try:
        return spark.read.csv(path, schema=schema, header=True, multiLine=True, escape='"')
    except AnalysisException as err:
        if missing_ok and is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table read with ``schema``, or an empty frame with it when the path is absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else ""
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(err)
