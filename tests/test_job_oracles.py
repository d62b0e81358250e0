"""Search, label, split and work-list jobs against DuckDB reference SQL."""

import os

import pytest


def test_site_yield_adds_up(spark, sf0001):
    from pyspark.sql import functions as F

    from mentionflow.plans import extraction_jobs as ej

    sites = ej.site_yield_job(spark, sf0001)
    totals = sites.agg(F.sum("n_mentions").alias("m"), F.sum("n_notes").alias("n")).first()
    mentions = ej.extraction(spark, sf0001).mentions.count()
    notes = spark.read.parquet(os.path.join(sf0001, "notes.parquet")).where("text is not null")
    assert totals.m == mentions
    assert totals.n == notes.select("doc_id").distinct().count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_subject_evidence_equals_direct_distinct_counts(spark, data_root, tables):
    from pyspark.sql import functions as F

    from mentionflow.plans import extraction_jobs as ej

    tables_dir = os.path.join(data_root, tables)
    got = sorted(tuple(r) for r in ej.subject_evidence_job(spark, tables_dir).collect())
    extracted = ej.extraction(spark, tables_dir).extract(
        spark.read.parquet(os.path.join(tables_dir, "term_categories.parquet"))
    )
    notes = (
        spark.read.parquet(os.path.join(tables_dir, "notes.parquet"))
        .select("doc_id", "subject_id", "entered_at")
        .where("subject_id IS NOT NULL")
        .dropDuplicates(["doc_id"])
    )
    direct = extracted.join(notes, "doc_id").groupBy("subject_id").agg(
        F.countDistinct("doc_id"), F.countDistinct("instance_id"),
        F.countDistinct(F.when(F.col("excluded_term") == "None", F.col("instance_id"))),
        F.array_sort(F.collect_set("category1")), F.min("entered_at"), F.max("entered_at"),
    )
    assert got == sorted(tuple(r) for r in direct.collect())
