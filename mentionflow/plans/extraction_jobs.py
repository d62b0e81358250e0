"""Extraction jobs over a folder of tables (notes, rule_lines, term_categories, ...).

Each function takes a SparkSession and the folder holding the Parquet tables and returns a
DataFrame; nothing is collected except rule lists (configuration) and tiny observed metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import context as ctx
from mentionflow.operators.categories import repeated_dimension_keys, report_repeated_keys
from mentionflow.operators.charts import subject_charts
from mentionflow.operators.copies import copied_mentions
from mentionflow.operators.ordering import dense_rank_positions
from mentionflow.operators.sentences import split_sentences
from mentionflow.plans.extraction import MentionExtraction
from mentionflow.sources.tables import read_table


def extraction(spark: SparkSession, tables_dir: str) -> MentionExtraction:
    return MentionExtraction(
        read_table(spark, tables_dir, "notes"), read_table(spark, tables_dir, "rule_lines")
    )


def sentences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every note split into numbered sentences with exact offsets."""
    return split_sentences(read_table(spark, tables_dir, "notes"))


def parse_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered mention and exclusion rules, with rules that give empty matches marked invalid."""
    return extraction(spark, tables_dir).parsed_rules()


def rule_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match of every valid mention rule in every sentence."""
    return extraction(spark, tables_dir).rule_matches()


_SPAN_COLUMNS = (
    "instance_id", "doc_id", "sent_num", "span_start", "span_end", "matched_term", "rule_id", "tag",
)


def dedupe_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mention per note and exact span, lowest rule first."""
    return extraction(spark, tables_dir).mentions.select(*_SPAN_COLUMNS)


def context_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentences within two of each mention's sentence."""
    return ctx.context_windows(extraction(spark, tables_dir).mentions)


def mention_contexts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marked and plain context text of each mention, with its normalised term."""
    return ctx.mention_contexts(extraction(spark, tables_dir).mentions)


def mark_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mention marked at its span and at every occurrence of its term."""
    return ctx.mark_mentions(extraction(spark, tables_dir).mentions)


def normalize_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct matched terms, normalised for the category lookup."""
    return ctx.normalize_terms(extraction(spark, tables_dir).mentions)


def flag_exclusions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusion flags of each mention's context."""
    return extraction(spark, tables_dir).flagged().select(
        "instance_id", "excluded_term", "excluded_category"
    )


def map_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories of each mention through its normalised term (left join)."""
    from mentionflow.operators.categories import map_categories

    dim = read_table(spark, tables_dir, "term_categories")
    report_repeated_keys(dim)
    mentions = ctx.mention_contexts(extraction(spark, tables_dir).mentions)
    return map_categories(mentions, dim).select(
        "instance_id", "norm_term", "category1", "category2", "partial"
    )


def extract_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes to categorised mentions with context and exclusion flags, over every note."""
    dim = read_table(spark, tables_dir, "term_categories")
    return extraction(spark, tables_dir).extract(dim)


def ordered_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions numbered 1..N by instance id compared as text."""
    mentions = extraction(spark, tables_dir).mentions.select("instance_id", "doc_id", "sent_num")
    return dense_rank_positions(mentions, ["instance_id"], "pos").select(
        "pos", "instance_id", "doc_id", "sent_num"
    )


def rule_yield_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mention rule: matches, surviving mentions and notes, to tune the rule list."""
    ex = extraction(spark, tables_dir)
    rules = ex.parsed_rules().where(F.col("rule_set") == "mention")
    matches = ex.rule_matches().groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_matches"), F.countDistinct("doc_id").alias("n_notes")
    )
    kept = ex.mentions.groupBy("rule_id").agg(F.count(F.lit(1)).alias("n_mentions"))
    zero = F.lit(0).cast("long")
    return (
        rules.join(matches, "rule_id", "left")
        .join(kept, "rule_id", "left")
        .select(
            "rule_id", "tag", "valid",
            F.coalesce("n_matches", zero).alias("n_matches"),
            F.coalesce("n_mentions", zero).alias("n_mentions"),
            F.coalesce("n_notes", zero).alias("n_notes"),
        )
    )


def exclusion_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many mentions (and notes) each exclusion category and term flags."""
    flagged = extraction(spark, tables_dir).flagged()
    return flagged.groupBy("excluded_category", "excluded_term").agg(
        F.count(F.lit(1)).alias("n_mentions"), F.countDistinct("doc_id").alias("n_notes")
    )


def dimension_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised terms the rules find that the dimension lacks or lists twice."""
    dim = read_table(spark, tables_dir, "term_categories")
    terms = ctx.mention_contexts(extraction(spark, tables_dir).mentions).groupBy("norm_term").agg(
        F.count(F.lit(1)).alias("n_mentions")
    )
    dim_counts = dim.groupBy("norm_term").agg(F.count(F.lit(1)).alias("n_dim_rows"))
    joined = terms.join(dim_counts, "norm_term", "left").select(
        "norm_term", F.coalesce("n_dim_rows", F.lit(0).cast("long")).alias("n_dim_rows"), "n_mentions"
    )
    problem = F.when(F.col("n_dim_rows") == 0, F.lit("missing")).when(
        F.col("n_dim_rows") > 1, F.lit("repeated")
    )
    return joined.select("norm_term", problem.alias("problem"), "n_dim_rows", "n_mentions").where(
        F.col("problem").isNotNull()
    )


def subject_evidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject: notes with mentions, mentions, unflagged mentions, categories, date range."""
    from mentionflow.operators.categories import MENTION_FIELDS, map_categories

    notes = read_table(spark, tables_dir, "notes")
    dim = read_table(spark, tables_dir, "term_categories")
    ex = extraction(spark, tables_dir)
    # One row per mention (before the category join can repeat it), with the same null rule.
    flagged = ex.flagged()
    mentions = flagged.dropna(how="any", subset=[c for c in MENTION_FIELDS if c in flagged.columns])
    meta = (
        notes.select("doc_id", "subject_id", "entered_at")
        .where(F.col("subject_id").isNotNull())
        .dropDuplicates(["doc_id"])
    )
    # Pre-aggregate per note first: the join and the per-subject aggregates then see one row per
    # note (or per note and category), so a subject that owns a large share of the notes is
    # combined map-side and never gathered into one task.
    per_note = mentions.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count(F.when(F.col("excluded_term") == "None", F.lit(1))).alias("n_unflagged"),
    )
    noted = per_note.join(meta, "doc_id")
    counts = noted.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.sum("n_ids").alias("n_mentions"),
        F.sum("n_unflagged").alias("n_unflagged"),
        F.min("entered_at").alias("first_entered_at"),
        F.max("entered_at").alias("last_entered_at"),
    )
    categorised = map_categories(mentions.select("doc_id", "norm_term"), dim)
    note_categories = (
        categorised.where(F.col("category1").isNotNull()).select("doc_id", "category1").distinct()
    )
    categories = (
        note_categories.join(meta.select("doc_id", "subject_id"), "doc_id")
        .groupBy("subject_id")
        .agg(F.array_sort(F.collect_set("category1")).alias("categories"))
    )
    empty = F.array().cast("array<string>")
    return counts.join(categories, "subject_id", "left").select(
        "subject_id", "n_notes", "n_mentions", "n_unflagged",
        F.coalesce("categories", empty).alias("categories"),
        "first_entered_at", "last_entered_at",
    )


__all__ = [name for name in dir() if name.endswith("_job")] + ["repeated_dimension_keys"]


def site_yield_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: notes with text, notes with mentions, mentions and flagged mentions, to spot
    sites whose notes the rules miss or whose contexts are mostly false positives."""
    notes = read_table(spark, tables_dir, "notes")
    mentions = extraction(spark, tables_dir).flagged().select("doc_id", "instance_id", "excluded_term")
    per_note = mentions.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.count(F.when(F.col("excluded_term") != "None", F.lit(1))).alias("n_flagged"),
    )
    sites = notes.where(F.col("text").isNotNull()).select("doc_id", "site").dropDuplicates(["doc_id"])
    joined = sites.join(per_note, "doc_id", "left")
    return joined.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.count("n_mentions").alias("n_notes_with_mentions"),
        F.coalesce(F.sum("n_mentions"), F.lit(0)).cast("long").alias("n_mentions"),
        F.coalesce(F.sum("n_flagged"), F.lit(0)).cast("long").alias("n_flagged"),
    )


#: The revision that the impact job tries: the mention rule to leave out, and one to put before all others.
RETIRED_RULE, NEW_RULE = 5, r"(?i)\b(ondaic|interpreter)\b@language"


def rule_changes(current: DataFrame, revised: DataFrame) -> DataFrame:
    """Mentions that two extractions of the same notes don't share, or tag differently."""
    old = current.select("instance_id", "doc_id", "matched_term", F.col("tag").alias("old_tag"))
    new = revised.select("instance_id", F.col("doc_id").alias("new_doc"), F.col("matched_term").alias("new_term"), F.col("tag").alias("new_tag"))
    change = (F.when(F.col("new_doc").isNull(), "removed").when(F.col("doc_id").isNull(), "added")
              .when(~F.col("old_tag").eqNullSafe(F.col("new_tag")), "retagged"))
    return old.join(new, "instance_id", "full").withColumn("change", change).where("change is not null").select(
        "instance_id", F.coalesce("doc_id", "new_doc").alias("doc_id"), F.coalesce("matched_term", "new_term").alias("matched_term"),
        "change", "old_tag", "new_tag")


def revised_rules(lines: DataFrame) -> DataFrame:
    """The rule list with the revision that the impact job tries."""
    before_all = lines.agg((F.least(F.min("line_no"), F.lit(1)) - 1).cast("int").alias("line_no"))
    return lines.where(f"rule_set <> 'mention' or line_no <> {RETIRED_RULE}").select("rule_set", "line_no", "line").unionByName(
        before_all.select(F.lit("mention").alias("rule_set"), "line_no", F.lit(NEW_RULE).alias("line")))


def rule_change_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mention gained, lost or tagged differently under a revised rule list, before it is adopted."""
    notes, lines = read_table(spark, tables_dir, "notes"), read_table(spark, tables_dir, "rule_lines")
    return rule_changes(extraction(spark, tables_dir).mentions, MentionExtraction(notes, revised_rules(lines)).mentions)


def copied_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions that only repeat what an earlier note of the same subject says in the same words."""
    return copied_mentions(extraction(spark, tables_dir).mentions, read_table(spark, tables_dir, "notes"))


def subject_chart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every note of the subjects with mentions, in order of time, with its mentions highlighted."""
    return subject_charts(read_table(spark, tables_dir, "notes"), extraction(spark, tables_dir).mentions)
