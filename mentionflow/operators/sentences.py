"""Sentence splitting with exact code-point offsets into the raw note.

A note is cut in two levels, both with Java regular expressions evaluated JVM-side:

1. *Breaks*: a whitespace run ends a sentence when it contains one of the blank-line blocks, or
   when it follows '.', '!' or '?' that does not end a listed abbreviation. ``split`` returns the
   pieces between breaks and ``regexp_extract_all`` the breaks themselves, so the two interleave
   and tile the note exactly.
2. *Length cap*: each piece is tiled into chunks of at most ``max_len`` characters, each cut at
   the last whitespace that fits, else after exactly ``max_len`` characters.

Offsets are running sums of the tile lengths, computed with one window per note. Notes are hash
partitioned by ``doc_id`` once (this also removes repeated note rows), and every later window or
aggregate keyed by ``doc_id`` reuses that partitioning, so no further shuffle of the text occurs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.text import NON_WS, WS, lstrip_whitespace, rstrip_whitespace
from mentionflow.session import default_partitions

# Whitespace blocks that always end a sentence (checked as substrings of a whitespace run).
BLANK_LINE_BLOCKS = ("\r\n \r\n", "\r\n\r\n\r\n", "\r\n\r\n", "\n\n\n", "\n\n")
# Abbreviations whose final '.' does not end a sentence (compared case-insensitively).
ABBREVIATIONS = ("Dr.", "Mr.", "Mrs.", "Ms.", "e.g.", "i.e.")
MAX_SENTENCE_LEN = 200


def _java_literal(s: str) -> str:
    return "".join({"\r": r"\r", "\n": r"\n", " ": " ", "\t": r"\t"}.get(ch, re.escape(ch)) for ch in s)


def break_pattern(blocks=BLANK_LINE_BLOCKS, abbreviations=ABBREVIATIONS) -> str:
    """Regex for a whole whitespace run that ends a sentence."""
    block = "|".join(_java_literal(b) for b in blocks)
    abbr = "|".join(re.escape(a[:-1]) for a in abbreviations)
    # Only the start of a whitespace run is tried, so long runs take linear time.
    return f"(?<!{WS})(?={WS})(?:{WS}*(?:{block}){WS}*|(?<=[.!?])(?<!(?i:\\b(?:{abbr}))\\.){WS}+)"


def chunk_pattern(max_len: int = MAX_SENTENCE_LEN, cut_after_limit: bool = False) -> str:
    """Regex tiling a piece into (leading whitespace, chunk) pairs of at most ``max_len``.

    A long piece is cut at the last whitespace among its first ``max_len`` characters; with
    ``cut_after_limit`` the whitespace right after them (index ``max_len``) may be used too.
    """
    longest_before_cut = max_len - 1 if cut_after_limit else max_len - 2
    return (
        f"(?s)({WS}*)("
        f"{NON_WS}.{{0,{max_len - 1}}}(?={WS}*\\z)"  # the rest fits
        f"|{NON_WS}.{{0,{longest_before_cut}}}(?={WS})"  # cut at the last whitespace that fits
        f"|{NON_WS}{{{max_len}}})"  # no whitespace: cut after max_len characters
    )


def distinct_notes(notes: DataFrame, partitions: int | None = None) -> DataFrame:
    """(doc_id, text) of notes with text, once per doc_id, hash partitioned by doc_id.

    Repeated note rows are copies, so any one of them stands for the note. The explicit
    partition count keeps adaptive execution from coalescing the CPU-heavy regex stages into a
    few tasks; the de-duplication reuses this partitioning.
    """
    n = partitions or default_partitions(notes.sparkSession)
    return (
        notes.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .repartition(n, "doc_id")
        .dropDuplicates(["doc_id"])
    )


def sentence_frame(
    notes: DataFrame, max_len: int = MAX_SENTENCE_LEN, radius: int = 0, cut_after_limit: bool = False
) -> DataFrame:
    """Sentences of every note: doc_id, sent_num, sent_start, sent_end, sentence.

    ``notes`` must hold one row per doc_id (see ``distinct_notes``). With ``radius`` > 0 the
    column ``window`` holds the sentences within ``radius`` of each one, as an array of
    (offset, sent_num, sentence) in order; unused columns are pruned by Catalyst.
    """
    brk = break_pattern()
    pieces = F.zip_with(
        F.split("text", brk, -1),
        F.concat(F.array(F.lit("")), F.regexp_extract_all("text", F.lit(brk), 0)),
        lambda piece, sep: F.struct(piece.alias("piece"), F.length(sep).alias("sep_len")),
    )
    chunk = chunk_pattern(max_len, cut_after_limit)
    by_piece = notes.select("doc_id", F.posexplode(pieces).alias("piece_no", "p"))
    piece = F.col("p.piece")
    # Only the first piece can start with whitespace (breaks absorb whole whitespace runs), and
    # most pieces fit in one sentence: those skip the chunking regex.
    body = F.when(F.col("piece_no") == 0, lstrip_whitespace(piece)).otherwise(piece)
    single = F.array(F.struct((F.length(piece) - F.length(body)).alias("gap_len"), body.alias("body")))
    tiled = F.zip_with(
        F.regexp_extract_all(piece, F.lit(chunk), 1),
        F.regexp_extract_all(piece, F.lit(chunk), 2),
        lambda gap, b: F.struct(F.length(gap).alias("gap_len"), b.alias("body")),
    )
    chunks = (
        F.when(F.length(body) == 0, F.array().cast("array<struct<gap_len:int,body:string>>"))
        .when(F.length(body) <= max_len, single)
        .otherwise(tiled)
    )
    by_chunk = by_piece.select(
        "doc_id", "piece_no", F.col("p.sep_len").alias("sep_len"),
        F.posexplode(chunks).alias("chunk_no", "c"),
    )
    order = Window.partitionBy("doc_id").orderBy("piece_no", "chunk_no")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lead_in = F.when(F.col("chunk_no") == 0, F.col("sep_len")).otherwise(F.lit(0)) + F.col("c.gap_len")
    raw_len = F.length("c.body")
    sentence = rstrip_whitespace("c.body")
    tiled = by_chunk.select(
        "doc_id",
        (F.row_number().over(order) - 1).cast("int").alias("sent_num"),
        (F.sum(lead_in + raw_len).over(running) - raw_len).cast("int").alias("sent_start"),
        sentence.alias("sentence"),
        *[F.lag(sentence, k).over(order).alias(f"_prev{k}") for k in range(1, radius + 1)],
        *[F.lead(sentence, k).over(order).alias(f"_next{k}") for k in range(1, radius + 1)],
    )
    out = tiled.withColumn("sent_end", (F.col("sent_start") + F.length("sentence") - 1).cast("int"))
    cols = ["doc_id", "sent_num", "sent_start", "sent_end", "sentence"]
    if radius:
        parts = (
            [(-k, F.col(f"_prev{k}")) for k in range(radius, 0, -1)]
            + [(0, F.col("sentence"))]
            + [(k, F.col(f"_next{k}")) for k in range(1, radius + 1)]
        )
        window = F.filter(
            F.array(*[
                F.struct(
                    F.lit(off).alias("offset"),
                    (F.col("sent_num") + off).cast("int").alias("sent_num"),
                    s.alias("sentence"),
                )
                for off, s in parts
            ]),
            lambda x: x["sentence"].isNotNull(),
        )
        out = out.withColumn("window", window)
        cols.append("window")
    return out.select(*cols)


def split_sentences(
    notes: DataFrame, max_len: int = MAX_SENTENCE_LEN, cut_after_limit: bool = False
) -> DataFrame:
    """Numbered sentences of every note with non-null text, once per doc_id."""
    return sentence_frame(distinct_notes(notes), max_len=max_len, cut_after_limit=cut_after_limit)

