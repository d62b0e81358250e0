"""Context of each mention: the sentences around it, marked and plain.

The sentences within the radius travel with each sentence row (computed by the same window that
numbers sentences), so a mention's context needs no join: it is assembled from its own row, in
sentence order, with whitespace runs collapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import (
    collapse_whitespace,
    count_occurrences,
    mark_all,
    mark_span,
    normalize_term,
)


def context_windows(mentions: DataFrame) -> DataFrame:
    """One row per mention and sentence of its window, with the offset from its own sentence."""
    return mentions.select("instance_id", "doc_id", F.explode("window").alias("w")).select(
        "instance_id", "doc_id",
        F.col("w.sent_num").alias("sent_num"),
        F.col("w.offset").alias("offset"),
        F.col("w.sentence").alias("sentence"),
    )


def with_contexts(mentions: DataFrame) -> DataFrame:
    """Add context (plain, space-joined), marker_context ('\\n'-joined, own sentence marked) and
    norm_term to mentions that carry a ``window``."""
    term = F.col("matched_term")
    plain = F.transform("window", lambda w: collapse_whitespace(w["sentence"]))
    marked = F.transform(
        "window",
        lambda w: F.when(
            w["offset"] == 0, mark_all(collapse_whitespace(w["sentence"]), term)
        ).otherwise(collapse_whitespace(w["sentence"])),
    )
    return mentions.select(
        "*",
        normalize_term(term).alias("norm_term"),
        F.array_join(marked, "\n").alias("marker_context"),
        F.array_join(plain, " ").alias("context"),
    )


def mention_contexts(mentions: DataFrame) -> DataFrame:
    return with_contexts(mentions).select(
        "instance_id", "doc_id", "matched_term", "norm_term", "span_start", "span_end",
        "marker_context", "context",
    )


def mark_mentions(mentions: DataFrame) -> DataFrame:
    """The mention marked at its exact span, and at every literal occurrence of its term."""
    collapsed = collapse_whitespace("sentence")
    rel_start = F.col("span_start") - F.col("sent_start")
    rel_end = F.col("span_end") - F.col("sent_start")
    return mentions.select(
        "instance_id",
        mark_span("sentence", rel_start, rel_end).alias("marked_span"),
        mark_all(collapsed, "matched_term").alias("marked_all"),
        count_occurrences(collapsed, "matched_term").alias("n_marked"),
    )


def normalize_terms(mentions: DataFrame) -> DataFrame:
    """Distinct matched terms with their normalised form and mention count."""
    return (
        mentions.groupBy("matched_term")
        .agg(F.count(F.lit(1)).alias("n_mentions"))
        .select("matched_term", normalize_term("matched_term").alias("norm_term"), "n_mentions")
    )
