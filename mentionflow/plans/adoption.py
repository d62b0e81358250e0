"""Adopting a revised rule list for the notes that earlier runs have processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.plans.extraction import MentionExtraction, invalid_mention_rules
from mentionflow.plans.incremental import (
    OUTPUT_COLUMNS, RunInputs, RunPaths, Scorer, committed_output, read_ledger, replace_output,
)
from mentionflow.plans.seen_notes import rows_of
from mentionflow.session import materialize


def adopt_rules(spark: SparkSession, inputs: RunInputs, paths: RunPaths, scorer: Scorer) -> DataFrame:
    """Make the stored mentions of all notes in the ledger those that ``inputs.rule_lines`` find.

    Returns the mentions as stored now, with ``batch_id`` and ``origin``: 'kept' if the mention was stored
    before, else 'added'. Kept mentions keep their prediction; only added ones are scored. A note with
    an added mention that can't be scored stays as it was. The ledger and notes outside it are not
    touched. Batches are replaced one by one; an adoption that was stopped is completed by repeating it.
    """
    stored = materialize(committed_output(spark, paths), "stored-mentions")
    holders = stored.select("doc_id", "batch_id").distinct().withColumn("holds", F.lit(0))
    # A note may be in the ledger under several batches: its mentions stay where they are, or go to the first.
    ledger = read_ledger(spark, paths.ledger).select("doc_id", "batch_id").join(holders, ["doc_id", "batch_id"], "left")
    place = F.min(F.struct(F.coalesce("holds", F.lit(1)).alias("holds"), "batch_id")).alias("place")
    places = materialize(ledger.groupBy("doc_id").agg(place).select("doc_id", "place.batch_id"), "note-batches")

    invalid = inputs.invalid_rules
    if invalid is None:
        invalid = invalid_mention_rules(inputs.notes, inputs.rule_lines)
    extraction = MentionExtraction(rows_of(inputs.notes, places), inputs.rule_lines, invalid_rules=invalid)
    found = materialize(extraction.extract(inputs.term_categories).join(places, "doc_id"), "revised-mentions")

    known = stored.groupBy("instance_id").agg(F.max(F.struct("prediction", "probability")).alias("known"))
    kept = found.join(known, "instance_id").select(*found.columns, "known.*", F.lit("kept").alias("origin"))
    added = scorer(found.join(known, "instance_id", "left_anti")).withColumn("origin", F.lit("added"))
    columns = [*OUTPUT_COLUMNS, "batch_id", "origin"]
    scored = materialize(kept.select(columns).unionByName(added.select(columns)), "scored-mentions")
    failed = scored.where("prediction is null").select("doc_id").distinct()
    unchanged = stored.join(failed, "doc_id", "left_semi").withColumn("origin", F.lit("kept")).select(columns)
    updated = materialize(scored.join(failed, "doc_id", "left_anti").unionByName(unchanged), "updated-mentions")

    # A batch that has lost all its mentions is replaced by a row without a note, which no reader sees.
    emptied = stored.select("batch_id").distinct().join(updated.select("batch_id"), "batch_id", "left_anti")
    replace_output(updated.drop("origin").unionByName(emptied, allowMissingColumns=True), paths)
    return updated
