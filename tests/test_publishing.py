"""Durable merges of published mentions and shared verdicts, on made-up rows."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from mentionflow.operators.review import subject_counts, review_rows
from mentionflow.plans.publishing import PUBLISHED, PublishedMentions, new_evidence, published_rows, to_publish
from mentionflow.sources.annotations import SharedAnnotations

NOTES = "doc_id long, subject_id long"


def mentions(spark, rows):
    """Rows of (id, subject, category, prediction); the other columns don't matter here."""
    df = spark.createDataFrame(rows, "instance_id string, subject_id long, category1 string, prediction string").withColumn("doc_id", F.lit(1))
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PUBLISHED])


def rows_of(df):
    return sorted(((r.instance_id, r.subject_id, r.category1, r.prediction) for r in df.collect()), key=str)


def recount(df):
    return sorted(map(tuple, df.where("subject_id is not null").groupBy("subject_id", "category1").count().collect()), key=str)


def test_merge_replaces_adds_and_keeps_the_summary(spark, tmp_path):
    published = PublishedMentions(spark, str(tmp_path / "p"), buckets=4)
    old = [(f"m{i}", i % 3, "Atoll" if i % 2 else None, "Other") for i in range(20)] + [("x", None, "Atoll", "Other")]
    published.publish(mentions(spark, old))
    seen_before = published.read()
    new = [("m1", 1, "Coastal", "Patient"), ("m2", 2, None, "Patient"), ("n1", 7, "Atoll", "Patient"), ("n2", None, "Atoll", "Patient")]
    merge = published.publish(mentions(spark, new))
    want = sorted({x[0]: x for x in old + new}.values(), key=str)
    assert rows_of(published.read()) == want and rows_of(seen_before) == sorted(old, key=str)
    assert sorted(map(tuple, published.subject_summary().collect()), key=str) == recount(published.read())
    assert sorted(map(tuple, published.subject_summary(before=merge).collect()), key=str) == recount(mentions(spark, old))
    assert published.publish(mentions(spark, new)) != merge and rows_of(published.read()) == want
    assert sorted(map(tuple, published.subject_summary().collect()), key=str) == recount(published.read())
    assert published.publish(mentions(spark, [])) is None
    assert subject_counts(review_rows(published.read(), spark.createDataFrame([(1, 5)], NOTES))).count() > 0

    verdicts = spark.createDataFrame([(" 7", "documented"), ("7", "Unclear"), ("7", "Maybe")], "subject_id string, verdict string")
    found = new_evidence(published, merge, mentions(spark, new).where("instance_id like 'n%'"), verdicts).collect()
    assert [tuple(r) for r in found] == [(7, "Atoll", 1, 0, 1, ["Documented", "Unclear"])]


def test_stopped_merge_leaves_the_table_whole(spark, tmp_path, monkeypatch):
    published = PublishedMentions(spark, str(tmp_path / "p"), buckets=2)
    old = [("a", 1, "Atoll", "Other"), ("b", 1, "Atoll", "Other")]
    published.publish(mentions(spark, old))

    class Stop(RuntimeError):
        pass

    def stop(self):
        raise Stop()

    with monkeypatch.context() as patched, pytest.raises(Stop):
        merge = published.table.merge

        def merge_until_switch(rows, hook):
            def then_stop(*args):
                hook(*args)
                patched.setattr(type(published.table), "_log", stop)
            return merge(rows, then_stop)

        patched.setattr(published.table, "merge", merge_until_switch)
        published.publish(mentions(spark, [("a", 2, "Coastal", "Patient")]))
    assert rows_of(published.read()) == old
    assert [tuple(r) for r in published.subject_summary().collect()] == [(1, "Atoll", 2)]


def test_overlapping_saves_leave_one_verdict_and_report_the_others(spark, tmp_path):
    shared = SharedAnnotations(spark, str(tmp_path / "a"))
    columns = "instance_id string, annotator string, annotated_prediction string, affirmed int, comment string"
    spark.createDataFrame([("old", "eve", "Other", 1, None)], columns).write.parquet(shared.stored)
    day = [dt.datetime(2025, 1, d) for d in range(1, 5)]
    sent = {
        "ann": [("m", "ann", "Name", 1, "late", day[2]), ("old", "ann", "Name", 1, None, day[0]), ("n", "ann", "Name", None, None, day[1])],
        "bob": [("m", "bob", "Patient", 0, "early", day[1]), ("m", "bob", "Patient", 0, "early", day[1])],
        "cat": [("n", "cat", "Name", 0, None, day[1]), ("o", "cat", None, None, None, None)],
    }
    frames = {k: spark.createDataFrame(v, f"{columns}, submitted_at timestamp") for k, v in sent.items()}
    for _ in range(2):
        with ThreadPoolExecutor() as pool:
            list(pool.map(lambda k: shared.save(frames[k], k), frames))
        found = {r.instance_id: (r.annotator, r.annotated_prediction, r.comment) for r in shared.verdicts().collect()}
        assert found == {"old": ("eve", "Other", None), "m": ("bob", "Patient", "early"), "n": ("ann", "Name", None), "o": ("cat", None, None)}
        if not _:
            assert {r.instance_id: r.n_refused for r in shared.verdicts().collect()} == {"old": 1, "m": 2, "n": 1, "o": 0}
            assert {k: sorted((r.instance_id, r.reason) for r in shared.refused(k).collect()) for k in sent} == {
                "ann": [("m", "later_than_another"), ("old", "already_stored")], "bob": [("m", "later_than_another")], "cat": [("n", "later_than_another")]}


def test_published_mentions_replace_stored_ones(spark, tmp_path):
    def scored(rows):
        df = spark.createDataFrame(rows, "instance_id string, doc_id long, subject_id long, norm_term string, category1 string, prediction string, probability double")
        return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PUBLISHED])

    run = scored([("1_0_2", 1, None, "oak", c, "Patient", 0.9) for c in ("Mixed", None, "Atoll")] + [("2_0_2", 2, None, "elm", None, "Other", 0.5)]).drop("subject_id")
    stored = scored([("1_0_2", 1, 7, "old", "Atoll", "Other", 0.4), ("3_0_2", 3, 8, "ash", "Atoll", "Other", 0.4)] * 2 + [("4_0_2", 4, None, "fir", None, "Other", 0.4)])
    notes = spark.createDataFrame([(1, 10), (1, 10), (2, None), (3, 11), (4, 12)], NOTES)
    published = PublishedMentions(spark, str(tmp_path / "p"))
    published.publish(to_publish(stored, notes))
    published.publish(to_publish(run, notes))
    verdicts = spark.createDataFrame([("3_0_2",), ("3_0_2",)], "instance_id string")
    found = sorted((r.instance_id, r.subject_id, r.norm_term, r.category1, r.origin, r.reviewed) for r in published_rows(published, run, verdicts).collect())
    assert found == [("1_0_2", 10, "oak", "Atoll", "run", False), ("2_0_2", None, "elm", None, "run", False),
                     ("3_0_2", 8, "ash", "Atoll", "stored", True), ("4_0_2", 12, "fir", None, "stored", False)]
