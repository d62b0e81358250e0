"""Incremental extraction: search, skip ledgered notes, extract, score, write output and ledger.

Exactly-once without transactions:

* The run's work list (rn, doc_id, batch) is stored once under the run folder before anything
  else is written; a restarted run reads it back, so batch membership never changes.
* Output and ledger are Parquet tables partitioned by ``batch_id`` and written with dynamic
  partition overwrite: rewriting a batch replaces it instead of adding copies.
* Per wave of batches the output is written first and the ledger last. A batch is done when it
  is in the ledger; readers use ``committed_output`` and never see unledgered notes.
* Notes with null text, and notes with a mention that the scorer could not score, are quarantined
  with a reason and kept out of the ledger, so a later run retries them.
* What a run finds out about notes, whether the search list finds them and which rules they make
  invalid, is kept for later runs. Of notes seen before only the ids are read again, unless they are
  still pending. The text of pending notes is read once for all waves.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from mentionflow.operators import worklist as wl
from mentionflow.plans.extraction import EXTRACT_COLUMNS, MentionExtraction
from mentionflow.plans.seen_notes import rows_of, rules_invalid_so_far, searched_notes
from mentionflow.schemas import LEDGER, QUARANTINE, SCORED_MENTION
from mentionflow.session import default_partitions, materialize, scratch_path
from mentionflow.sources.files import read_parquet_or_empty

log = logging.getLogger(__name__)

#: Adds ``prediction`` and ``probability``; a null prediction says that a mention could not be scored.
Scorer = Callable[[DataFrame], DataFrame]
OUTPUT_COLUMNS = [f.name for f in SCORED_MENTION.fields]
STORED_MENTION = StructType([*SCORED_MENTION.fields, StructField("batch_id", StringType())])
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
WORK_SUMMARY = StructType([StructField("search_hits", LongType()), StructField("invalid_rules", ArrayType(IntegerType()))])
FAILURE = StructType([StructField("doc_id", LongType()), StructField("batch_id", StringType())])
#: Folders for the mentions of packed batches.
PACKS = 64


@dataclass
class RunPaths:
    """Where a run keeps its tables: output and ledger are shared across runs; ``run_dir`` is
    private to one run id and holds its work list and quarantine table. ``seen``, shared as well, keeps
    what is known of notes; without it every run searches and judges all its notes."""

    output: str
    ledger: str
    run_dir: str
    seen: str | None = None

    @property
    def work_list(self) -> str:
        return f"{self.run_dir.rstrip('/')}/work_list"

    @property
    def work_summary(self) -> str:
        return f"{self.run_dir.rstrip('/')}/work_summary"

    @property
    def failures(self) -> str:
        return f"{self.run_dir.rstrip('/')}/scoring_failures"

    @property
    def quarantine(self) -> str:
        return f"{self.run_dir.rstrip('/')}/quarantine"


@dataclass
class RunInputs:
    """What a run reads. ``invalid_rules`` are mention rules to leave out; when None, the run finds
    those that match empty text anywhere in ``notes``."""

    notes: DataFrame
    search_terms: DataFrame
    rule_lines: DataFrame
    term_categories: DataFrame
    invalid_rules: frozenset[int] | None = None


@dataclass
class RunReport:
    search_hits: int = 0
    pending_notes: int = 0
    quarantined: int = 0
    scoring_failed: int = 0
    matched_notes: int = 0
    mentions: int = 0
    scored_rows: int = 0
    batches: list[int] = field(default_factory=list)


def batch_id(run_id: str, batch: int) -> str:
    return f"{run_id}-{batch:04d}"


def _packed(path: str) -> str:
    return f"{path.rstrip('/')}-packed"


def _with_packed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    own, packed = (read_parquet_or_empty(spark, x, schema).select(schema.names) for x in (path, _packed(path)))
    return own.unionByName(packed)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return _with_packed(spark, path, LEDGER)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    return _with_packed(spark, path, STORED_MENTION)


def take_over_ledger(ledger: DataFrame, path: str) -> None:
    """Make the rows of an existing ledger part of the one at ``path``, which has none taken over yet."""
    ledger.select(*LEDGER_COLUMNS).write.parquet(_packed(path))


def replace_output(mentions: DataFrame, paths: RunPaths) -> None:
    """Replace the stored mentions of every batch in ``mentions``, which holds all batches that have any stored."""
    spark = mentions.sparkSession
    own = read_parquet_or_empty(spark, paths.ledger, LEDGER).select("batch_id")
    packed = read_parquet_or_empty(spark, _packed(paths.ledger), LEDGER).select("batch_id").join(own, "batch_id", "left_anti").distinct()
    write_batches(mentions.join(packed, "batch_id", "left_anti"), paths.output)
    pack = F.pmod(F.xxhash64("batch_id"), F.lit(PACKS)).cast("int")
    _replace_folders(mentions.join(packed, "batch_id", "left_semi").withColumn("pack", pack), "pack", _packed(paths.output))


def committed_output(spark: SparkSession, paths: RunPaths) -> DataFrame:
    """Output rows of notes already recorded in the ledger by their batch (what readers should see)."""
    ledgered = read_ledger(spark, paths.ledger).select("batch_id", "doc_id")
    return read_output(spark, paths.output).join(ledgered, ["batch_id", "doc_id"], "left_semi")


def write_batches(df: DataFrame, path: str) -> None:
    """Replace exactly the ``batch_id`` partitions present in ``df`` (dynamic overwrite).

    A batch has a fixed number of notes, so one task can write it, into one file.
    """
    _replace_folders(df, "batch_id", path)


def _replace_folders(df: DataFrame, key: str, path: str) -> None:
    df.repartition(key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)


def work_list(
    spark: SparkSession, inputs: RunInputs, paths: RunPaths, batch_size: int
) -> tuple[DataFrame, RunReport, list[int]]:
    """The run's numbered work list and invalid rules, computed and stored once, or read back on a restart.

    The summary beside it is written last: without one the list may be incomplete, and as no
    batch starts before, it is built again.
    """
    report = RunReport()
    summary = read_parquet_or_empty(spark, paths.work_summary, WORK_SUMMARY).first()
    if summary:
        log.info("resuming from stored work list %s", paths.work_list)
        report.search_hits = summary["search_hits"]
        return spark.read.parquet(paths.work_list), report, summary["invalid_rules"]
    seen = paths.seen or scratch_path(spark, "seen-notes")
    searched = materialize(searched_notes(inputs.notes, inputs.search_terms, seen), "searched-notes")
    hits = searched.where("found").select("doc_id")
    pending = wl.pending_notes(hits, inputs.notes, read_ledger(spark, paths.ledger))
    work = wl.number_work_keys(pending, searched).withColumn("batch_no", wl.batch_no("rn", batch_size))
    work.write.mode("overwrite").parquet(paths.work_list)
    stored = spark.read.parquet(paths.work_list)
    report.search_hits = hits.count()
    invalid = inputs.invalid_rules
    if invalid is None:
        invalid = rules_invalid_so_far(inputs.notes, inputs.rule_lines, seen)
    summary = [(report.search_hits, sorted(invalid))]
    spark.createDataFrame(summary, WORK_SUMMARY).coalesce(1).write.mode("overwrite").parquet(paths.work_summary)
    return stored, report, sorted(invalid)


def run_incremental(
    spark: SparkSession,
    inputs: RunInputs,
    paths: RunPaths,
    run_id: str,
    scorer: Scorer,
    batch_size: int = wl.BATCH_SIZE,
    batches_per_job: int = 100,
    on_stage: Callable[[str, list[int]], None] | None = None,
) -> RunReport:
    """Process every pending note once; safe to call again after a failure at any point.

    ``on_stage(stage, batches)`` is called after 'output' and after 'ledger' of each wave.
    """
    work, report, invalid = work_list(spark, inputs, paths, batch_size)
    report.pending_notes = work.count()

    # Stored, because the waves below add to the ledger.
    done = materialize(read_ledger(spark, paths.ledger).select("batch_id").distinct(), "done-batches")
    ids = work.select("batch_no").distinct().withColumn("batch_id", _batch_id_col(run_id))
    todo = sorted(r["batch_no"] for r in ids.join(done, "batch_id", "left_anti").collect())
    report.batches = todo
    if todo:
        items = work.where(F.col("has_text")).withColumn("batch_id", _batch_id_col(run_id)).join(done, "batch_id", "left_anti")
        extracted = _by_wave(extract_work_items(items, inputs, invalid), batches_per_job)
    for number, batches in groupby(todo, lambda batch: batch // batches_per_job):
        wave = list(batches)
        in_wave = F.col("batch_no").isin(wave)
        scored = materialize(scorer(extracted.where(F.col("wave") == number).drop("wave")).withColumn("batch_id", _batch_id_col(run_id)), "scored-mentions")
        failed = scored.where(F.col("prediction").isNull()).select("doc_id", "batch_id").distinct()
        write_batches(failed, paths.failures)
        good = scored.join(failed, ["doc_id", "batch_id"], "left_anti")
        write_batches(good.select(*OUTPUT_COLUMNS, "batch_id"), paths.output)
        if on_stage:
            on_stage("output", wave)
        ledger_rows = items.where(in_wave).join(failed.select("doc_id"), "doc_id", "left_anti")
        write_batches(ledger_rows.select(*LEDGER_COLUMNS), paths.ledger)
        if on_stage:
            on_stage("ledger", wave)

    _write_quarantine(spark, work, paths, report)
    mine = committed_output(spark, paths).where(F.col("batch_id").startswith(f"{run_id}-"))
    report.scored_rows = mine.count()
    report.mentions = mine.select("instance_id").distinct().count()
    report.matched_notes = mine.select("doc_id").distinct().count()
    log.info("run %s: %s", run_id, report)
    return report


def _by_wave(mentions: DataFrame, batches_per_job: int) -> DataFrame:
    """``mentions`` stored in a folder for each wave of batches, so that a wave reads its own only.

    A wave's mentions are dealt over many files, as each file is scored in one task.
    """
    spark, path = mentions.sparkSession, scratch_path(mentions.sparkSession, "extracted-mentions")
    placed = mentions.withColumn("wave", F.floor(F.col("batch_no") / batches_per_job).cast("long"))
    placed.repartition(default_partitions(spark), "doc_id").write.partitionBy("wave").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def _write_quarantine(spark: SparkSession, work: DataFrame, paths: RunPaths, report: RunReport) -> None:
    """Store the notes that the run set aside, with the reason, and count them."""
    failed = read_parquet_or_empty(spark, paths.failures, FAILURE).select("doc_id").distinct()
    # A batch may have failed before a stop and succeeded after it.
    failed = failed.join(read_ledger(spark, paths.ledger).select("doc_id"), "doc_id", "left_anti")
    aside = wl.quarantine(work).unionByName(failed.withColumn("reason", F.lit("scoring_failed")))
    aside.write.mode("overwrite").parquet(paths.quarantine)
    stored = spark.read.schema(QUARANTINE).parquet(paths.quarantine)
    reasons = {r["reason"]: r["count"] for r in stored.groupBy("reason").count().collect()}
    report.quarantined, report.scoring_failed = sum(reasons.values()), reasons.get("scoring_failed", 0)


def _batch_id_col(run_id: str):
    return F.format_string("%s-%04d", F.lit(run_id), F.col("batch_no"))


def extract_work_items(items: DataFrame, inputs: RunInputs, invalid_rules: list[int]) -> DataFrame:
    """Categorised mentions of the given work items, with ``batch_no``."""
    notes = wl.attach_text(items.select("doc_id"), rows_of(inputs.notes, items))
    extraction = MentionExtraction(notes, inputs.rule_lines, invalid_rules=invalid_rules)
    extracted = extraction.extract(inputs.term_categories).select(*EXTRACT_COLUMNS)
    return extracted.join(items.select("doc_id", "batch_no"), "doc_id")


def batch_metrics(work: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per batch: items, quarantined items, items with mentions and their mentions."""
    per_doc = mentions.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_mentions"))
    no_text = ~F.col("has_text") if "has_text" in work.columns else F.col("text").isNull()
    joined = work.select("doc_id", "batch_no", no_text.alias("no_text")).join(per_doc, "doc_id", "left")
    return joined.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(F.col("no_text"), F.lit(1))).alias("n_quarantined"),
        F.count(F.when(F.col("n_mentions") > 0, F.lit(1))).alias("n_matched_notes"),
        F.coalesce(F.sum("n_mentions"), F.lit(0)).cast("long").alias("n_mentions"),
    )
