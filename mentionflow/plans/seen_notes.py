"""What earlier runs found out about notes, so that a run reads the text of new notes only.

Notes are only ever added, and a note's text never changes. One table for each search list holds the
notes searched with it and whether it found them. One for each rule list holds the notes judged with
it, and another the mention rules found to match empty text. Lists are known by a digest of their
lines: a changed list starts anew. Tables are only appended to; a run that is stopped part-way leaves
nothing that a repeated one would get wrong.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from mentionflow.operators import search
from mentionflow.operators.joins import bounded_broadcast
from mentionflow.plans.extraction import invalid_mention_rules
from mentionflow.session import materialize
from mentionflow.sources.files import read_parquet_or_empty
from mentionflow.sources.lists import parse_search_terms

SEARCHED = StructType([StructField("doc_id", LongType()), StructField("has_text", BooleanType()), StructField("found", BooleanType())])
JUDGED = StructType([StructField("doc_id", LongType())])
INVALID = StructType([StructField("rule_id", IntegerType())])

#: Notes in more files than this are looked for in all files.
MAX_FILES = 10_000


def list_digest(lines: DataFrame) -> str:
    """A short name for a search or rule list: equal lists have equal names, whatever the order of their rows."""
    return hashlib.sha256("\n".join(sorted(map(repr, map(tuple, lines.collect())))).encode()).hexdigest()[:16]


def rows_of(notes: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``notes`` with a ``doc_id`` of ``ids``.

    Where the notes are stored in files, a first scan of the ids alone finds the files that hold these
    notes, and only those are opened for the other columns.
    """
    wanted = bounded_broadcast(ids.select("doc_id").distinct())
    try:
        placed = notes.select("doc_id", F.col("_metadata.file_path").alias("file"))
    except AnalysisException:  # not read from files
        return notes.join(wanted, "doc_id", "left_semi")
    files = [x["file"] for x in placed.join(wanted, "doc_id", "left_semi").select("file").distinct().limit(MAX_FILES + 1).collect()]
    if len(files) <= MAX_FILES:
        notes = notes.where(F.col("_metadata.file_path").isin(files))
    return notes.join(wanted, "doc_id", "left_semi")


def _new_notes(notes: DataFrame, known: DataFrame) -> DataFrame | None:
    ids = materialize(notes.select("doc_id").distinct().join(known, "doc_id", "left_anti"), "new-notes")
    return None if ids.isEmpty() else rows_of(notes, ids)


def searched_notes(notes: DataFrame, search_terms: DataFrame, path: str) -> DataFrame:
    """For each of ``notes`` whether it has text and whether the search list finds it: ``doc_id, has_text, found``.

    Only notes that the tables below ``path`` don't know yet are searched; they are added there.
    """
    spark = notes.sparkSession
    folder = f"{path.rstrip('/')}/searched-{list_digest(search_terms.select('phrase'))}"
    new = _new_notes(notes, read_parquet_or_empty(spark, folder, SEARCHED).select("doc_id"))
    if new is not None:
        found = search.search_documents(new.select("doc_id", "text"), parse_search_terms(search_terms)).select("doc_id", F.lit(True).alias("found"))
        texts = new.groupBy("doc_id").agg(F.max(F.col("text").isNotNull()).alias("has_text"))
        (texts.join(found, "doc_id", "left").select("doc_id", "has_text", F.coalesce("found", F.lit(False)).alias("found"))
         .write.mode("append").parquet(folder))
    known = read_parquet_or_empty(spark, folder, SEARCHED).dropDuplicates(["doc_id"])
    return known.join(notes.select("doc_id"), "doc_id", "left_semi")


def rules_invalid_so_far(notes: DataFrame, rule_lines: DataFrame, path: str) -> set[int]:
    """Ids of mention rules that match empty text in any of ``notes`` or of the notes judged before.

    Only notes that the tables below ``path`` don't know yet are judged; they are added there.
    """
    spark = notes.sparkSession
    folder = f"{path.rstrip('/')}/judged-{list_digest(rule_lines.select('rule_set', 'line_no', 'line'))}"
    new = _new_notes(notes, read_parquet_or_empty(spark, f"{folder}/notes", JUDGED))
    if new is not None:
        found = [(rule,) for rule in sorted(invalid_mention_rules(new, rule_lines))]
        # The rules come first: a note may be judged twice, but no verdict is lost.
        spark.createDataFrame(found, INVALID).coalesce(1).write.mode("append").parquet(f"{folder}/rules")
        new.select("doc_id").distinct().write.mode("append").parquet(f"{folder}/notes")
    return {x["rule_id"] for x in read_parquet_or_empty(spark, f"{folder}/rules", INVALID).distinct().collect()}
