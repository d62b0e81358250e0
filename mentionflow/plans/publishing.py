"""Publishing scored mentions to reviewers: a durable merge, and a subject summary kept up to date with it.

The summary is stored as changes: each merge adds, per subject and category, how many mentions came
and how many went. It thus never reads the mentions that a merge leaves alone, and earlier states can
be told as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mentionflow.operators.review import REVIEW_COLUMNS, canonical_verdict, parsed_subject_id
from mentionflow.schemas import SCORED_MENTION
from mentionflow.sources.files import read_parquet_or_empty
from mentionflow.sources.merged_table import MergedTable

#: A published mention: what a run gives, and the subject of its note.
PUBLISHED = StructType([*SCORED_MENTION.fields, StructField("subject_id", LongType())])
CHANGES = StructType([StructField(x, t) for x, t in (("subject_id", LongType()), ("category1", StringType()), ("n", LongType()), ("merge_id", StringType()))])


def to_publish(scored: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per mention; of several category rows that with the lowest ``category1``.

    A mention without a subject gets that of its note.
    """
    given = F.col("subject_id") if "subject_id" in scored.columns else F.lit(None).cast("long")
    others = [c for c in SCORED_MENTION.names if c not in ("instance_id", "category1")]
    lowest = F.min(F.struct(F.col("category1").isNull().alias("none"), "category1", *others, given.alias("given"))).alias("x")
    one = scored.groupBy("instance_id").agg(lowest).select("instance_id", "x.*").drop("none")
    wanted = one.where("given is null").select("doc_id")
    subjects = notes.where("subject_id is not null").select("doc_id", "subject_id").join(wanted, "doc_id", "left_semi")
    return (one.join(subjects.dropDuplicates(["doc_id"]), "doc_id", "left").withColumn("subject_id", F.coalesce("given", "subject_id"))
            .select(PUBLISHED.names))


class PublishedMentions:
    """The mentions that reviewers see, in a folder of their own."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path = spark, path.rstrip("/")
        self.table = MergedTable(spark, f"{self.path}/mentions", PUBLISHED, buckets=buckets)

    def read(self) -> DataFrame:
        """The published mentions, as every review operator takes them."""
        return self.table.read()

    def publish(self, mentions: DataFrame) -> str | None:
        """Merge distinct ``mentions`` into the published ones and bring the summary up to date; returns the id of the merge."""
        def store_changes(merge_id: str, replaced: DataFrame, new: DataFrame) -> None:
            both = new.select("subject_id", "category1", F.lit(1).alias("n")).unionByName(replaced.select("subject_id", "category1", F.lit(-1).alias("n")))
            changed = both.where("subject_id is not null").groupBy("subject_id", "category1").agg(F.sum("n").alias("n")).where("n <> 0")
            changed.write.parquet(f"{self.path}/summary/merge_id={merge_id}")

        return self.table.merge(mentions, store_changes)

    def subject_summary(self, before: str | None = None) -> DataFrame:
        """Mentions per subject and category, ``subject_id, category1, n_mentions``; with ``before``, as they were before that merge."""
        merges = self.table.merges()
        if before:
            merges = merges.join(merges.where(F.col("merge_id") == before).select(F.col("version").alias("end")), F.col("version") < F.col("end"))
        changes = read_parquet_or_empty(self.spark, f"{self.path}/summary", CHANGES)
        return (changes.join(merges.select("merge_id"), "merge_id").groupBy("subject_id", "category1")
                .agg(F.sum("n").alias("n_mentions")).where("n_mentions <> 0"))


def published_rows(published: PublishedMentions, run: DataFrame, annotations: DataFrame) -> DataFrame:
    """Review rows of all published mentions.

    ``origin`` is 'run' for those that ``run`` holds, else 'stored'; ``reviewed`` says whether a reviewer's verdict is stored.
    """
    rows = published.read().withColumnRenamed("marker_context", "snippet").select(*REVIEW_COLUMNS)
    mine = run.select("instance_id", F.lit("run").alias("origin")).distinct()
    verdicts = annotations.select("instance_id", F.lit(True).alias("reviewed")).distinct()
    return (rows.join(mine, "instance_id", "left").join(verdicts, "instance_id", "left")
            .select(*REVIEW_COLUMNS, F.coalesce("origin", F.lit("stored")).alias("origin"), F.coalesce("reviewed", F.lit(False)).alias("reviewed")))


def new_evidence(published: PublishedMentions, merge_id: str | None, new: DataFrame, subject_annotations: DataFrame) -> DataFrame:
    """Subjects and categories with mentions that a merge brought for the first time, and the subject's verdicts so far.

    ``new`` holds these mentions. Columns: ``subject_id, category1, n_new, n_before, n_after, verdicts``.
    """
    def count(summary: DataFrame, name: str) -> DataFrame:
        return summary.select(F.col("subject_id").alias("s"), F.col("category1").alias("c"), F.col("n_mentions").alias(name))

    found = new.where("subject_id is not null").groupBy("subject_id", "category1").agg(F.count("*").alias("n_new"))
    for summary, name in ((published.subject_summary(before=merge_id), "n_before"), (published.subject_summary(), "n_after")):
        found = found.join(count(summary, name), (F.col("subject_id") == F.col("s")) & F.col("category1").eqNullSafe(F.col("c")), "left").drop("s", "c")
    verdicts = (subject_annotations.select(parsed_subject_id().alias("subject_id"), canonical_verdict().alias("v"))
                .groupBy("subject_id").agg(F.sort_array(F.collect_set("v")).alias("verdicts")))
    return found.join(verdicts, "subject_id", "left").select(
        "subject_id", "category1", "n_new", F.coalesce("n_before", F.lit(0)).alias("n_before"), F.coalesce("n_after", F.lit(0)).alias("n_after"),
        F.coalesce("verdicts", F.array().cast("array<string>")).alias("verdicts"))
