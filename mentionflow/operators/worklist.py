"""Work lists of an incremental run: pending notes, dense numbering, batches and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import NON_WS
from mentionflow.operators.joins import bounded_broadcast
from mentionflow.operators.ordering import dense_rank_positions

METADATA_COLUMNS = ("doc_id", "subject_id", "local_subject_id", "site", "loaded_at")
BATCH_SIZE = 10_000


def note_metadata(notes: DataFrame) -> DataFrame:
    """One metadata row per doc_id (repeated note rows are copies)."""
    return notes.select(*METADATA_COLUMNS).dropDuplicates(["doc_id"])


def pending_notes(hits: DataFrame, notes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Search hits that no ledger row names, with the metadata the ledger needs."""
    wanted = hits.select("doc_id").join(ledger.select("doc_id"), "doc_id", "left_anti")
    return note_metadata(notes.select(*METADATA_COLUMNS).join(wanted, "doc_id", "left_semi"))


def number_work_items(pending: DataFrame, notes: DataFrame) -> DataFrame:
    """rn = 1..N in ascending doc_id order (distributed, no global window), plus the text."""
    numbered = dense_rank_positions(pending.select(*METADATA_COLUMNS), ["doc_id"], "rn")
    # Only pending notes' text is shuffled: the notes are filtered by the (broadcast when small
    # enough) pending keys first.
    keys = bounded_broadcast(numbered.select("doc_id"))
    text = notes.select("doc_id", "text").join(keys, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return numbered.join(text, "doc_id", "left").select("rn", *METADATA_COLUMNS, "text")


def number_work_keys(pending: DataFrame, texts: DataFrame) -> DataFrame:
    """Like ``number_work_items`` but without the text: rn, metadata and ``has_text``, which ``texts``
    states for each doc_id.

    An incremental run stores this once; the text of pending notes is fetched when they are
    processed, so the stored work list never copies note text.
    """
    numbered = dense_rank_positions(pending.select(*METADATA_COLUMNS), ["doc_id"], "rn")
    present = (
        texts.join(bounded_broadcast(numbered.select("doc_id")), "doc_id", "left_semi")
        .groupBy("doc_id").agg(F.max("has_text").alias("has_text"))
    )
    return numbered.join(present, "doc_id", "left").select(
        "rn", *METADATA_COLUMNS, F.coalesce("has_text", F.lit(False)).alias("has_text")
    )


def attach_text(items: DataFrame, notes: DataFrame) -> DataFrame:
    """Work items with their note text (left join on doc_id; repeated note rows count once)."""
    keys = bounded_broadcast(items.select("doc_id"))
    text = notes.select("doc_id", "text").join(keys, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return items.join(text, "doc_id", "left")


def batch_no(rn="rn", size: int = BATCH_SIZE):
    col = F.col(rn) if isinstance(rn, str) else rn
    return F.floor((col - 1) / size).cast("long")


def assign_batches(work: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Half-open rn ranges [first_rn, end_rn) of ``size`` items, with their item counts."""
    return (
        work.groupBy(batch_no("rn", size).alias("batch_no"))
        .agg(F.count(F.lit(1)).alias("n_items"))
        .select(
            "batch_no",
            (F.col("batch_no") * size + 1).alias("first_rn"),
            (F.col("batch_no") * size + 1 + size).alias("end_rn"),
            "n_items",
        )
    )


# Checks of delivered notes, in report order.
NOTE_CHECKS = ("null_text", "blank_text", "missing_subject", "repeated_row")


def validate_notes(notes: DataFrame) -> DataFrame:
    """One row per doc_id and failed check, with the number of rows of that doc_id."""
    per_doc = notes.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("text").isNull()).alias("null_text"),
        # Blank: no non-whitespace character (rlike stops at the first one, so this is cheap).
        F.max(F.col("text").isNotNull() & ~F.col("text").rlike(NON_WS)).alias("blank_text"),
        F.max(F.col("subject_id").isNull()).alias("missing_subject"),
    ).withColumn("repeated_row", F.col("n_rows") > 1)
    checks = F.array(*[F.when(F.col(c), F.lit(c)) for c in NOTE_CHECKS])
    return per_doc.select(
        "doc_id", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check"), "n_rows"
    )


def quarantine(work: DataFrame) -> DataFrame:
    """Work items that cannot be processed, with the reason (null text). Accepts a work list
    with ``text`` or with the ``has_text`` flag."""
    no_text = ~F.col("has_text") if "has_text" in work.columns else F.col("text").isNull()
    return work.where(no_text).select("doc_id", F.lit("null_text").alias("reason"))
