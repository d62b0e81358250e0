"""Invariants the jobs promise, checked on the given tables."""

import os

import pytest
from pyspark.sql import functions as F

from mentionflow.plans import extraction_jobs as ej
from mentionflow.plans import incremental_jobs as ij
from mentionflow.plans import model_jobs as mj
from mentionflow.plans import review_jobs as rj

TABLES = ["sf0.01", "odd"]


@pytest.fixture(params=TABLES)
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_positions_are_dense(spark, tables_dir):
    pos = [r.pos for r in ej.ordered_mentions_job(spark, tables_dir).collect()]
    assert sorted(pos) == list(range(1, len(pos) + 1))
    rn = [r.rn for r in ij.number_work_items_job(spark, tables_dir).collect()]
    assert sorted(rn) == list(range(1, len(rn) + 1))


def test_pages_partition_each_cell(spark, tables_dir):
    rows = rj.paginate_snippets_job(spark, tables_dir).collect()
    cells = {}
    for r in rows:
        cells.setdefault((r.subject_id, r.category1, r.prediction), []).append(r)
    for members in cells.values():
        n = len(members)
        assert sorted(m.pos for m in members) == list(range(1, n + 1))
        pages = {}
        for m in members:
            assert m.total_pages == -(-n // 10)
            pages.setdefault(m.page, 0)
            pages[m.page] += 1
        assert all(size == 10 for page, size in pages.items() if page < max(pages))


def test_pivot_cells_sum_to_counts(spark, tables_dir):
    counts = rj.subject_counts_job(spark, tables_dir)
    listed = counts.where(F.col("subject_id").isNotNull()).where(
        F.col("category1").isNull() | F.col("category1").isin(list(rj.rv.CATEGORIES))
    ).groupBy("subject_id", "prediction").agg(F.sum("n").alias("n"))
    cols = [c.lower() for c in rj.rv.CATEGORIES] + ["uncategorized"]
    pivot = rj.category_pivot_job(spark, tables_dir).select(
        "subject_id", "prediction", sum(F.col(c) for c in cols).alias("n")
    )
    got = {(r.subject_id, r.prediction): r.n for r in pivot.collect() if r.n}
    want = {(r.subject_id, r.prediction): r.n for r in listed.collect()}
    assert got == want
    total = rj.review_table_job(spark, tables_dir).count()
    assert counts.agg(F.sum("n")).first()[0] == total


def test_rule_and_exclusion_counts_add_up(spark, tables_dir):
    mentions = ej.dedupe_spans_job(spark, tables_dir).count()
    assert ej.rule_yield_job(spark, tables_dir).agg(F.sum("n_mentions")).first()[0] == mentions
    assert ej.exclusion_summary_job(spark, tables_dir).agg(F.sum("n_mentions")).first()[0] == mentions
    contexts = ej.context_windows_job(spark, tables_dir)
    per = contexts.groupBy("instance_id").count().collect()
    assert len(per) == mentions and all(1 <= r["count"] <= 5 for r in per)


def test_splits_cover_labelled_examples_once(spark, tables_dir):
    split = mj.split_examples_job(spark, tables_dir).collect()
    labelled = mj.encode_labels_job(spark, tables_dir).where(F.col("label").isNotNull()).count()
    assert len(split) == labelled == len({r.example_id for r in split})
    sizes = mj.split_sizes_job(spark, tables_dir).agg(F.sum("n")).first()[0] or 0
    assert sizes == labelled


def test_confusion_sums_to_pairs(spark, tables_dir):
    pairs = mj.reviewed_pairs(spark, tables_dir).count()
    assert (mj.confusion_counts_job(spark, tables_dir).agg(F.sum("n")).first()[0] or 0) == pairs
