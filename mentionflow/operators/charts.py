"""A subject's notes as one chart: in order of time, in full, with every mention highlighted in place."""

from __future__ import annotations

import html
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mentionflow.functions.html import HIGHLIGHT_CLOSE, HIGHLIGHT_OPEN
from mentionflow.operators.ordering import grouped_positions

NOTES_AT_ONCE = 100


def highlighted_runs(mentions: DataFrame) -> DataFrame:
    """For each note its mentions' number and the longest runs of characters that they cover.

    Columns: ``doc_id, n_mentions, starts, ends``, with ends inclusive. Spans that overlap or touch make
    one run. A note's spans are sorted in one task; there are no more of them than its text has room for.
    """
    order = Window.partitionBy("doc_id").orderBy("span_start", "span_end")
    reach = F.max("span_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("span_start") > reach + 1), 1).otherwise(0)
    spans = mentions.select("doc_id", "span_start", "span_end").withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
    runs = spans.groupBy("doc_id", "run").agg(F.min("span_start").alias("start"), F.max("span_end").alias("end"), F.count("*").alias("n"))
    found = F.sort_array(F.collect_list(F.struct("start", "end")))
    return runs.groupBy("doc_id").agg(F.sum("n").alias("n_mentions"), found.alias("found")).select(
        "doc_id", "n_mentions", F.col("found.start").alias("starts"), F.col("found.end").alias("ends"))


def highlight(text: str, starts, ends) -> str:
    """``text`` as HTML that shows it unchanged, with the given runs highlighted."""
    parts, at = [], 0
    for start, end in zip(starts, ends):
        parts += [html.escape(text[at:start], quote=False), HIGHLIGHT_OPEN, html.escape(text[start:end + 1], quote=False), HIGHLIGHT_CLOSE]
        at = end + 1
    return f"<pre>{''.join(parts)}{html.escape(text[at:], quote=False)}</pre>"


def with_highlights(notes: DataFrame) -> DataFrame:
    """``notes`` with ``html`` in place of ``text, starts, ends``.

    Spark hands over thousands of notes at once. Only a few at a time become Python texts, and their HTML goes back at once.
    """
    # SQL's substring walks a text from its start each time, which is too slow for long notes with many runs.
    kept = [c for c in notes.columns if c not in ("text", "starts", "ends")]

    def highlighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, NOTES_AT_ONCE):
                part = batch.slice(at, NOTES_AT_ONCE)
                rows = zip(*(part[c].to_pylist() for c in ("text", "starts", "ends")))
                made = pa.array([None if t is None else highlight(t, s or (), e or ()) for t, s, e in rows], pa.string())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), made], names=[*kept, "html"])

    return notes.mapInArrow(highlighted, StructType([*notes.select(kept).schema, StructField("html", StringType())]))


def subject_charts(notes: DataFrame, mentions: DataFrame) -> DataFrame:
    """All notes of every subject with a mention in some note, numbered in order of time.

    Columns: ``subject_id, note_no, doc_id, note_title, entered_at, n_mentions, html``. Notes without a
    subject are left out, repeated rows of a note count once, and a note without text has null html.
    """
    runs = highlighted_runs(mentions)
    known = notes.where("subject_id is not null")
    subjects = known.select("doc_id", "subject_id").join(mentions.select("doc_id").distinct(), "doc_id", "left_semi").select("subject_id").distinct()
    charted = known.join(subjects, "subject_id", "left_semi")
    numbered = grouped_positions(charted.select("subject_id", "entered_at", "doc_id").dropDuplicates(["doc_id"]), ["subject_id"],
                                 ["entered_at", "doc_id"], "note_no")
    texts = charted.select("doc_id", "note_title", "text").dropDuplicates(["doc_id"])
    return with_highlights(texts.join(numbered, "doc_id").join(runs, "doc_id", "left").select(
        "subject_id", F.col("note_no").cast("int").alias("note_no"), "doc_id", "note_title", "entered_at",
        F.coalesce("n_mentions", F.lit(0)).alias("n_mentions"), "text", "starts", "ends"))
