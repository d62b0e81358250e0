"""Mapping normalised terms to the category dimension."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.operators.joins import bounded_broadcast

log = logging.getLogger(__name__)

MISSING_CATEGORY = "None"


def repeated_dimension_keys(term_categories: DataFrame) -> DataFrame:
    """norm_term values listed more than once in the dimension (they multiply mentions)."""
    return (
        term_categories.groupBy("norm_term")
        .agg(F.count(F.lit(1)).alias("n_dim_rows"))
        .where(F.col("n_dim_rows") > 1)
    )


def report_repeated_keys(term_categories: DataFrame) -> list[str]:
    """Log and return all repeated dimension keys."""
    keys = [r["norm_term"] for r in repeated_dimension_keys(term_categories).collect()]
    if keys:
        log.warning("term_categories repeats norm_term values: %s", keys)
    return keys


MENTION_FIELDS = (
    "instance_id", "doc_id", "matched_term", "norm_term", "span_start", "span_end",
    "marker_context", "context",
)


def map_categories(mentions: DataFrame, term_categories: DataFrame) -> DataFrame:
    """Left join mentions to the dimension on the exact norm_term.

    Mentions with any null field are dropped first. A repeated dimension key yields one row per
    dimension row; an unknown term keeps one row with null category1 and partial. A null
    category2 becomes the string 'None'.
    """
    dim = term_categories.select("norm_term", "category1", "category2", "partial")
    fields = [c for c in MENTION_FIELDS if c in mentions.columns]
    joined = mentions.dropna(how="any", subset=fields).join(bounded_broadcast(dim), "norm_term", "left")
    return joined.withColumn("category2", F.coalesce(F.col("category2"), F.lit(MISSING_CATEGORY)))
