"""Jobs over small made-up tables, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mentionflow.plans import annotation_jobs as aj
from mentionflow.plans import extraction_jobs as ej
from mentionflow.plans import incremental_jobs as ij
from mentionflow.sources.catalog import ensure_annotation_tables, load_tables
from tests.helpers import dim_df, rule_lines_df
from tests.test_incremental import NOTES

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    # made-up clinical-style notes for the test
    folder = tmp_path_factory.mktemp("tables")
    texts = {1: "Oak and elm here. Elm again.", 2: "Only an elm and an ash.", 3: "oak", 4: "An oak without a record.",
             5: "Nothing at all.", 6: None, 7: "An oak was processed before."}
    tables = {
        "notes": spark.createDataFrame([(i, i, i, "501", T0, t) for i, t in texts.items()], NOTES),
        "search_terms": spark.createDataFrame([(1, "Oak "), (2, "")], "line_no int, phrase string"),
        "rule_lines": rule_lines_df(spark, (r"(?i)\b(elm|ash)\b@tree", r"(?i)\brecord\b@word")),
        "term_categories": dim_df(spark, [("elm", "Tree", "Big", 0), ("elm", "Tree", "Tall", 0), ("record", "Word", None, 0)]),
        "processed_notes": spark.createDataFrame([(7, 7, 7, "501", T0, "old-0000")], NOTES.replace("text", "batch_id")),
        "review_mentions": spark.range(4),
        "subjects": spark.range(2),
        "structured_summary": spark.range(0),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_terms_that_the_dimension_lacks_or_repeats(spark, tables_dir):
    found = sorted(map(tuple, ej.dimension_gaps_job(spark, tables_dir).collect()))
    assert found == [("ash", "missing", 0, 1), ("elm", "repeated", 2, 3)]


def test_metrics_of_a_batch(spark, tables_dir):
    # The work list holds notes 1, 3 and 4; the first has two mentions, the last has one.
    assert [tuple(r) for r in ij.batch_metrics_job(spark, tables_dir).collect()] == [(0, 3, 0, 2, 3)]


def test_staged_search_hits_are_stored_once(spark, tables_dir):
    stored = ij.search_hits_staging_job(spark, tables_dir)
    assert sorted(r.doc_id for r in stored.collect()) == [1, 3, 4, 7]


def test_review_sheets_are_loaded_whole(spark, tables_dir):
    counts = {r.table_name: r.row_count for r in aj.review_load_job(spark, tables_dir).collect()}
    assert counts == {"review_mentions": 4, "subjects": 2, "structured_summary": 0}


def test_loading_replaces_tables_but_keeps_annotations(spark, tmp_path):
    where = ("kept_reviews", str(tmp_path))
    for rows in (5, 3):
        load_tables(spark, {"sheet": spark.range(rows)}, *where)
        ensure_annotation_tables(spark, *where)
        verdict = [("s1", "i1", "Documented", "Patient", None)]
        spark.createDataFrame(verdict, spark.table("kept_reviews.subject_annotations").schema).write.insertInto("kept_reviews.subject_annotations")
    assert spark.table("kept_reviews.sheet").count() == 3
    assert spark.table("kept_reviews.subject_annotations").where(F.col("verdict") == "Documented").count() == 2
    assert spark.table("kept_reviews.instance_annotations").count() == 0
