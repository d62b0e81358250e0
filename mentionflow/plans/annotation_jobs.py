"""Annotation and review-table jobs over a folder of tables.

Writes go below the shared checkpoint folder; each job returns what it reads back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from mentionflow.session import scratch_path
from mentionflow.sources import annotations as an
from mentionflow.sources.catalog import ensure_annotation_tables, load_tables
from mentionflow.sources.tables import read_table

log = logging.getLogger(__name__)

REVIEW_NAMESPACE = "review"


def read_stored_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored mention annotations read by path with their fixed schema."""
    return an.read_stored_annotations(spark, f"{tables_dir.rstrip('/')}/instance_annotations.parquet")


def save_subject_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject verdicts saved into an empty subject annotation table; the stored rows.

    Refused rows are stored in a table of their own, which the log names.
    """
    target, refused = scratch_path(spark, "subject-annotations"), scratch_path(spark, "refused-subject-annotations")
    an.save_subject_annotations(read_table(spark, tables_dir, "subject_annotations"), target).write.parquet(refused)
    log.info("refused subject verdicts are in %s", refused)
    return an.read_subject_annotations(spark, target)


def review_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review sheets stored as named tables (replacing old copies); annotation tables created
    only when absent. Returns the stored row count of each loaded table."""
    location = scratch_path(spark, "review-tables")
    sources = {
        name: read_table(spark, tables_dir, name)
        for name in ("review_mentions", "subjects", "structured_summary")
    }
    counts = load_tables(spark, sources, REVIEW_NAMESPACE, location)
    ensure_annotation_tables(spark, REVIEW_NAMESPACE, location)
    return counts
