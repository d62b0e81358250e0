"""Explicit schemas at the storage boundaries."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INSTANCE_ANNOTATION = StructType([
    StructField("instance_id", StringType()),
    StructField("annotator", StringType()),
    StructField("annotated_prediction", StringType()),
    StructField("affirmed", IntegerType()),
    StructField("comment", StringType()),
])

SUBJECT_ANNOTATION = StructType([
    StructField("subject_id", StringType()),
    StructField("instance_id", StringType()),
    StructField("verdict", StringType()),
    StructField("prediction", StringType()),
    StructField("comment", StringType()),
])

LEDGER = StructType([
    StructField("doc_id", LongType()),
    StructField("subject_id", LongType()),
    StructField("local_subject_id", LongType()),
    StructField("site", StringType()),
    StructField("loaded_at", TimestampType()),
    StructField("batch_id", StringType()),
])

SCORED_MENTION = StructType([
    StructField("instance_id", StringType()),
    StructField("doc_id", LongType()),
    StructField("matched_term", StringType()),
    StructField("norm_term", StringType()),
    StructField("span_start", IntegerType()),
    StructField("span_end", IntegerType()),
    StructField("excluded_term", StringType()),
    StructField("excluded_category", StringType()),
    StructField("marker_context", StringType()),
    StructField("category1", StringType()),
    StructField("category2", StringType()),
    StructField("partial", IntegerType()),
    StructField("prediction", StringType()),
    StructField("probability", DoubleType()),
])

QUARANTINE = StructType([
    StructField("doc_id", LongType()),
    StructField("reason", StringType()),
])

REPORT = StructType([
    StructField("label", StringType()),
    StructField("precision", DoubleType()),
    StructField("recall", DoubleType()),
    StructField("f1", DoubleType()),
    StructField("support", LongType()),
])
