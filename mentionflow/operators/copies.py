"""Mentions that were copied forward from an earlier note of the same subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import collapse_whitespace
from mentionflow.operators.ordering import grouped_positions
from mentionflow.session import materialize


def copied_mentions(mentions: DataFrame, notes: DataFrame) -> DataFrame:
    """Mentions whose term and sentence an earlier note of the same subject holds as well.

    Columns: ``instance_id, subject_id, doc_id, source_doc_id, n_earlier``: the first note with the
    statement, and how many notes before this one have it. Case and kinds of white space don't matter.
    Notes of a subject are ordered by ``entered_at``, then ``doc_id``; repeats within a note are no copies.
    """
    meta = notes.where("subject_id is not null").select("doc_id", "subject_id", "entered_at").dropDuplicates(["doc_id"])
    # No line break is left in either part, so one between them keeps statements apart.
    statement = F.sha2(F.concat_ws("\n", *[collapse_whitespace(F.lower(c)) for c in ("matched_term", "sentence")]), 256)
    made = materialize(mentions.select("instance_id", "doc_id", statement.alias("statement")).join(meta, "doc_id"), "statements")

    once = made.select("subject_id", "statement", "entered_at", "doc_id").distinct()
    repeated = (once.groupBy("subject_id", "statement").agg(F.count("*").alias("n_notes"), F.min(F.struct("entered_at", "doc_id")).alias("first"))
                .where("n_notes > 1").select("subject_id", "statement", F.col("first.doc_id").alias("source_doc_id")))
    # One subject may hold much of the data under one statement; its notes are numbered in ranges.
    placed = grouped_positions(once.join(repeated, ["subject_id", "statement"]), ["subject_id", "statement"], ["entered_at", "doc_id"])
    copies = placed.where("pos > 1").select("doc_id", "statement", "source_doc_id", (F.col("pos") - 1).alias("n_earlier"))
    return made.join(copies, ["doc_id", "statement"]).select("instance_id", "subject_id", "doc_id", "source_doc_id", "n_earlier")
