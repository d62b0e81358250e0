"""Reviewer annotation tables: saving verdicts once per mention, and subject verdicts.

Tables are Parquet folders addressed by path. Writes are appends; the decision about which
submissions to refuse is materialised before anything is written, because the decision reads
the very table the write changes. That holds for one writer at a time.

Where several reviewers save at once, ``SharedAnnotations`` decides on reading instead: every save only adds
its submissions, and one fixed rule says which of them counts, whoever was first to write.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from mentionflow.operators.review import canonical_verdict
from mentionflow.schemas import INSTANCE_ANNOTATION, SUBJECT_ANNOTATION
from mentionflow.session import materialize
from mentionflow.sources.files import read_parquet_or_empty

log = logging.getLogger(__name__)

ANNOTATION_COLUMNS = [f.name for f in INSTANCE_ANNOTATION.fields]
SUBMISSION = StructType([StructField("submitted_at", TimestampType()), *INSTANCE_ANNOTATION.fields, StructField("saver", StringType()),
                         StructField("row", LongType()), StructField("save_id", StringType())])


def read_stored_annotations(spark: SparkSession, path: str) -> DataFrame:
    """Stored mention annotations, or an empty table with their schema when none exist yet."""
    return read_parquet_or_empty(spark, path, INSTANCE_ANNOTATION)


def save_instance_annotations(submissions: DataFrame, target_path: str) -> DataFrame:
    """Append the first submission of each mention not yet stored; return the refused ones.

    Submissions are taken in submitted_at order, ties by annotator then annotated_prediction.
    A refused row carries ``reason``: 'already_stored' when the mention was stored before this
    batch, else 'repeat_in_batch'. Resaving a batch refuses all of it.
    """
    spark = submissions.sparkSession
    stored = read_stored_annotations(spark, target_path).select("instance_id").distinct()
    stored = stored.withColumn("_stored", F.lit(True))
    order = Window.partitionBy("instance_id").orderBy("submitted_at", "annotator", "annotated_prediction")
    ranked = submissions.withColumn("_rank", F.row_number().over(order))
    decided = ranked.join(stored, "instance_id", "left").withColumn(
        "reason",
        F.when(F.col("_stored"), F.lit("already_stored"))
        .when(F.col("_rank") > 1, F.lit("repeat_in_batch")),
    )
    decided = materialize(
        decided.select(*ANNOTATION_COLUMNS, "submitted_at", "reason"), "annotation-decisions"
    )
    accepted = decided.where(F.col("reason").isNull()).select(
        *[F.col(f.name).cast(f.dataType) for f in INSTANCE_ANNOTATION.fields]
    )
    accepted.write.mode("append").parquet(target_path)
    return decided.where(F.col("reason").isNotNull())


def save_subject_annotations(batch: DataFrame, target_path: str) -> DataFrame:
    """Append subject verdicts with an allowed verdict (stored in its canonical spelling).

    Rows with another or a null verdict are refused and returned; repeats are kept.
    """
    checked = batch.withColumn("_verdict", canonical_verdict("verdict"))
    checked = materialize(checked, "subject-verdicts")
    refused = checked.where(F.col("_verdict").isNull()).drop("_verdict")
    n_refused = refused.count()
    if n_refused:
        log.warning("refused %d subject verdicts with an unknown verdict", n_refused)
    accepted = checked.where(F.col("_verdict").isNotNull()).select(
        F.col("subject_id").cast("string").alias("subject_id"),
        "instance_id",
        F.col("_verdict").alias("verdict"),
        "prediction",
        "comment",
    )
    accepted.write.mode("append").parquet(target_path)
    return refused


def read_subject_annotations(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_or_empty(spark, path, SUBJECT_ANNOTATION)


class SharedAnnotations:
    """Mention verdicts below ``path`` that several reviewers save at the same time.

    ``stored`` holds the verdicts from before, which never change. For every other mention the submission
    with the lowest ``submitted_at`` counts, then by annotator, annotated_prediction, affirmed and comment, nulls
    first. Saving the same submissions again changes no verdict.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @property
    def stored(self) -> str:
        return f"{self.path}/stored"

    def save(self, submissions: DataFrame, saver: str) -> str:
        """Add the submissions of one saver; returns the id of this save. Saves don't wait for each other."""
        save_id = uuid.uuid4().hex
        columns = [F.col(f.name).cast(f.dataType) for f in SUBMISSION if f.name in submissions.columns and f.name not in ("saver", "row", "save_id")]
        (submissions.select(*columns, F.lit(saver).alias("saver"), F.monotonically_increasing_id().alias("row"))
         .write.parquet(f"{self.path}/submitted/save_id={save_id}"))
        return save_id

    def _decided(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The stored verdicts, all submissions, and of each submitted mention the one that came first."""
        sent = read_parquet_or_empty(self.spark, f"{self.path}/submitted", SUBMISSION)
        order = ["submitted_at", *ANNOTATION_COLUMNS[1:], "save_id", "row"]
        first = sent.groupBy("instance_id").agg(F.min(F.struct(*order)).alias("first"), F.count("*").alias("n_sent"))
        return read_stored_annotations(self.spark, self.stored), sent, first

    def verdicts(self) -> DataFrame:
        """The one verdict of every mention, and how many submissions it refused: the annotation columns and ``n_refused``."""
        stored, _, first = self._decided()
        kept = stored.join(first, "instance_id", "left").select(*ANNOTATION_COLUMNS, F.coalesce("n_sent", F.lit(0)).alias("n_refused"))
        added = first.join(stored.select("instance_id"), "instance_id", "left_anti")
        return kept.unionByName(added.select("instance_id", *[f"first.{c}" for c in ANNOTATION_COLUMNS[1:]], (F.col("n_sent") - 1).alias("n_refused")))

    def refused(self, saver: str) -> DataFrame:
        """The submissions of a saver that don't count, with the ``reason``: 'already_stored' or 'later_than_another'."""
        stored, sent, first = self._decided()
        own = sent.where(F.col("saver") == saver).join(first.select("instance_id", "first"), "instance_id")
        known = stored.select("instance_id", F.lit(True).alias("known")).distinct()
        counts = (F.col("save_id") == F.col("first.save_id")) & (F.col("row") == F.col("first.row"))
        return (own.join(known, "instance_id", "left").where(F.col("known") | ~counts)
                .select(*ANNOTATION_COLUMNS, "submitted_at", F.when(F.col("known"), "already_stored").otherwise("later_than_another").alias("reason")))
