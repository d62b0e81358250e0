"""Exact de-duplication that shuffles only rows whose text may occur more than once.

A first pass over the text hashes fills a Bloom filter with those that seem to repeat. In the
second pass every row is held against it: rows that fail are single and pass straight through;
only the others are grouped by their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.hash_filter import hash_filter
from mentionflow.llm.tables import free_name, table
from mentionflow.session import materialize


def mark_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row the document that stays for its text: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical; null counts as empty. The largest id of a text stays; null
    ids stay only where the text has no other. Rows that repeat both id and text are all marked
    as kept. Other columns are not read.
    """
    rows = materialize(docs.select(F.col(id_col).alias("id"),
                                   F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("text_hash")), "text-hashes")
    hashed = F.xxhash64("text_hash")
    may_repeat = hash_filter(rows.select(hashed.alias("h")), "h", rows.count(), least=2)
    marked = materialize(rows.withColumn("may_repeat", may_repeat.column(hashed)), "marked-hashes")
    single = marked.where(~F.col("may_repeat")).select("id", "text_hash", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    several = marked.where("may_repeat").drop("may_repeat")
    # Stored, so that the join below reads both sides through shuffles and Spark can split a hot text.
    groups = materialize(several.groupBy("text_hash").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    return single.unionByName(several.join(groups, "text_hash")).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_hash")).alias("text_sha256"))


def drop_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without copies: of equal texts the row with the largest id stays.

    All columns are kept. Only rows whose text may repeat are shuffled. Of rows that repeat both
    id and text, one stays.
    """
    name = free_name(docs, "text_hash")
    digest = F.sha2(F.coalesce(text_col, F.lit("")), 256)
    may_repeat = hash_filter(docs.select(F.xxhash64(digest).alias("h")), "h", docs.count(), least=2)
    flag = free_name(docs, "may_repeat")
    rows = docs.withColumn(name, digest).withColumn(flag, may_repeat.column(F.xxhash64(name)))
    several = rows.where(F.col(flag))
    keep = several.groupBy(F.col(name).alias("kept_hash")).agg(F.max(id_col).alias("kept_id"))
    stays = several.join(keep, (F.col(name) == F.col("kept_hash")) & F.col(id_col).eqNullSafe(F.col("kept_id")), "left_semi")
    return rows.where(~F.col(flag)).unionByName(stays.dropDuplicates([name])).drop(name, flag)


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical documents, and which document of each group stays."""
    return mark_copies(table(spark, tables_dir, "documents"))
