"""Work-list jobs of an incremental run over a folder of tables (read-only inputs).

``processed_notes`` is the ledger of earlier runs. Jobs that write (quarantine, staging) write
below the shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import model as md
from mentionflow.operators import search
from mentionflow.operators import worklist as wl
from mentionflow.plans.incremental import RunInputs, Scorer, batch_metrics
from mentionflow.plans.extraction import MentionExtraction, invalid_mention_rules
from mentionflow.plans.model_jobs import split
from mentionflow.plans.search_jobs import PHRASES_CTE
from mentionflow.schemas import QUARANTINE
from mentionflow.session import materialize, scratch_path
from mentionflow.sources.lists import parse_search_terms
from mentionflow.sources.tables import read_table

SCORER_ROUNDS = 20


def run_inputs(spark: SparkSession, tables_dir: str) -> RunInputs:
    return RunInputs(
        notes=read_table(spark, tables_dir, "notes"),
        search_terms=read_table(spark, tables_dir, "search_terms"),
        rule_lines=read_table(spark, tables_dir, "rule_lines"),
        term_categories=read_table(spark, tables_dir, "term_categories"),
    )


def trained_scorer(spark: SparkSession, tables_dir: str) -> Scorer:
    """A deterministic scorer: the classifier trained on the train split of labelled examples."""
    train = split(spark, tables_dir).where(F.col("split") == "train").select("text", "label")
    model = md.train_classifier(train, md.CONFIG_B, rounds=SCORER_ROUNDS)
    return lambda df: md.classify(model, df, "marker_context")


def hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    phrases = parse_search_terms(read_table(spark, tables_dir, "search_terms"))
    return search.search_documents(read_table(spark, tables_dir, "notes").select("doc_id", "text"), phrases)


def pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.pending_notes(
        hits(spark, tables_dir), read_table(spark, tables_dir, "notes"),
        read_table(spark, tables_dir, "processed_notes"),
    )


def work(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.number_work_items(pending(spark, tables_dir), read_table(spark, tables_dir, "notes"))


def pending_notes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits that no earlier run processed, with their metadata."""
    return pending(spark, tables_dir)


def number_work_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending notes numbered 1..N by doc_id, with their text."""
    return work(spark, tables_dir)


def assign_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work list cut into half-open batches of 10000 items."""
    return wl.assign_batches(work(spark, tables_dir))


def validate_notes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable or suspicious delivered notes, one row per note and failed check."""
    return wl.validate_notes(read_table(spark, tables_dir, "notes"))


def quarantine_notes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending notes with null text, written to a quarantine table (they stay out of the ledger)."""
    path = scratch_path(spark, "quarantine")
    wl.quarantine(work(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema(QUARANTINE).parquet(path)


def batch_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work batch: items, quarantined, matched notes and mentions."""
    notes = read_table(spark, tables_dir, "notes")
    keys = wl.number_work_keys(pending(spark, tables_dir), notes.select("doc_id", F.col("text").isNotNull().alias("has_text")))
    items = materialize(keys.withColumn("batch_no", wl.batch_no("rn")), "work-list")
    with_text = wl.attach_text(items.where(F.col("has_text")), notes)
    rules = read_table(spark, tables_dir, "rule_lines")
    mentions = MentionExtraction(
        with_text.where(F.col("text").isNotNull()).select("doc_id", "text"), rules,
        invalid_rules=invalid_mention_rules(notes, rules),
    ).mentions.select("doc_id", "instance_id")
    return batch_metrics(items, mentions)


def search_hits_staging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits written twice, in overwrite mode, to a named staging table, and read back."""
    import logging

    from mentionflow.sources.catalog import ensure_namespace

    location = scratch_path(spark, "staging")
    ensure_namespace(spark, "staging", location)
    current = materialize(hits(spark, tables_dir), "search-hits")
    for _ in range(2):
        current.write.mode("overwrite").option("path", f"{location}/search_hits").saveAsTable(
            "staging.search_hits"
        )
    stored = spark.table("staging.search_hits")
    logging.getLogger(__name__).info("staged %d search hits", stored.count())
    return stored


# Reference SQL (DuckDB) for the work-list jobs, over the tables as views.
WORK_LIST_CTE = PHRASES_CTE + """
, meta AS (
    SELECT doc_id, any_value(subject_id) AS subject_id, any_value(local_subject_id) AS local_subject_id,
           any_value(site) AS site, any_value(loaded_at) AS loaded_at, any_value(text) AS text
    FROM notes GROUP BY doc_id
), pending AS (
    SELECT doc_id, subject_id, local_subject_id, site, loaded_at FROM meta
    WHERE doc_id IN (SELECT doc_id FROM hits) AND doc_id NOT IN (SELECT doc_id FROM processed_notes WHERE doc_id IS NOT NULL)
), work AS (
    SELECT row_number() OVER (ORDER BY p.doc_id) AS rn, p.*, m.text FROM pending p JOIN meta m USING (doc_id)
)
"""
PENDING_NOTES_SQL = WORK_LIST_CTE + "SELECT * FROM pending"
NUMBER_WORK_ITEMS_SQL = WORK_LIST_CTE + "SELECT * FROM work"
ASSIGN_BATCHES_SQL = WORK_LIST_CTE + """
SELECT floor((rn - 1) / 10000)::BIGINT AS batch_no, batch_no * 10000 + 1 AS first_rn,
       batch_no * 10000 + 10001 AS end_rn, count(*) AS n_items
FROM work GROUP BY 1
"""
QUARANTINE_NOTES_SQL = WORK_LIST_CTE + "SELECT doc_id, 'null_text' AS reason FROM work WHERE text IS NULL"
VALIDATE_NOTES_SQL = """
WITH d AS (
    SELECT doc_id, count(*) AS n_rows, bool_or(text IS NULL) AS null_text,
           bool_or(text IS NOT NULL AND regexp_matches(text, '^[\\s\\x{a0}]*$')) AS blank_text,
           bool_or(subject_id IS NULL) AS missing_subject
    FROM notes GROUP BY doc_id
)
SELECT doc_id, 'null_text' AS "check", n_rows FROM d WHERE null_text
UNION ALL SELECT doc_id, 'blank_text', n_rows FROM d WHERE blank_text
UNION ALL SELECT doc_id, 'missing_subject', n_rows FROM d WHERE missing_subject
UNION ALL SELECT doc_id, 'repeated_row', n_rows FROM d WHERE n_rows > 1
"""


LATE_AFTER_DAYS = 30


def late_notes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes that reached the warehouse more than 30 days after they were written, with the delay
    and whether the ledger has processed them: the backlog a run picks up late."""
    notes = read_table(spark, tables_dir, "notes").select("doc_id", "site", "entered_at", "loaded_at")
    late = notes.dropDuplicates(["doc_id"]).withColumn(
        "days_late", F.datediff(F.col("loaded_at"), F.col("entered_at"))
    ).where(F.col("days_late") > LATE_AFTER_DAYS)
    done = read_table(spark, tables_dir, "processed_notes").select("doc_id").distinct()
    done = done.withColumn("processed", F.lit(True))
    return late.join(done, "doc_id", "left").select(
        "doc_id", "site", "entered_at", "loaded_at", F.col("days_late").cast("int").alias("days_late"),
        F.coalesce("processed", F.lit(False)).alias("processed"),
    )


LATE_NOTES_SQL = """
SELECT doc_id, site, entered_at, loaded_at, days_late,
       doc_id IN (SELECT doc_id FROM processed_notes WHERE doc_id IS NOT NULL) AS processed
FROM (SELECT doc_id, any_value(site) AS site, any_value(entered_at) AS entered_at,
             any_value(loaded_at) AS loaded_at,
             datediff('day', any_value(entered_at)::DATE, any_value(loaded_at)::DATE)::INT AS days_late
      FROM notes GROUP BY doc_id)
WHERE days_late > 30
"""
