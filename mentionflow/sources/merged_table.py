"""A Parquet table that new rows are merged into by key, without rewriting the rest.

Rows lie in buckets by a hash of their key. A merge writes the buckets it changes to a new folder and
then adds one small file to the table's log that says so. Until that file is there, readers see the
table as it was; a merge that is stopped before leaves files that nobody reads. Old versions of a bucket
stay for those who still read them. One merge may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from mentionflow.session import materialize
from mentionflow.sources.files import read_parquet_or_empty

LOG = StructType([StructField("version", LongType()), StructField("merge_id", StringType()), StructField("bucket", IntegerType())])


class MergedTable:
    """The table at ``path``, which holds at most one row for each value of ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str = "instance_id", buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets

    def _log(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.path}/log", LOG)

    def merges(self) -> DataFrame:
        """The merges that the table has taken in: ``merge_id, version``."""
        return self._log().select("merge_id", "version").distinct()

    def _rows(self, only: list[int] | None = None) -> DataFrame:
        latest = self._log().groupBy("bucket").agg(F.max_by("merge_id", "version").alias("merge_id"))
        paths = [f"{self.path}/data/{x['merge_id']}/bucket={x['bucket']}" for x in latest.collect() if only is None or x["bucket"] in only]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All rows as of now. Later merges don't change what a frame returns."""
        return self._rows()

    def merge(self, rows: DataFrame, before_switch: Callable[[str, DataFrame, DataFrame], None] | None = None) -> str | None:
        """Put ``rows`` in place of those with equal keys; returns the id of the merge, None if there are no rows.

        Keys of ``rows`` must be distinct. ``before_switch(merge_id, replaced, rows)`` may store what must change together
        with the table; whoever reads it counts only what belongs to a merge in :meth:`merges`.
        """
        names = self.schema.names
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        new = materialize(rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]).withColumn("bucket", bucket), "merged-rows")
        touched = [x["bucket"] for x in new.select("bucket").distinct().collect()]
        if not touched:
            return None
        merge_id, old = uuid.uuid4().hex, self._rows(touched)
        if before_switch:
            before_switch(merge_id, old.join(new.select(self.key), self.key, "left_semi").select(names), new.select(names))
        kept = old.join(new.select(self.key), self.key, "left_anti").withColumn("bucket", bucket)
        (kept.select(*names, "bucket").unionByName(new).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/data/{merge_id}"))
        version = (self._log().agg(F.max("version")).first()[0] or 0) + 1
        self.spark.createDataFrame([(version, merge_id, b) for b in touched], LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return merge_id
