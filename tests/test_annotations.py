import datetime as dt
import os

from mentionflow.sources import annotations as an
from mentionflow.sources.files import read_parquet_or_empty
from mentionflow.schemas import INSTANCE_ANNOTATION

SUB = "instance_id string, annotator string, annotated_prediction string, affirmed int, comment string, submitted_at timestamp"


def test_first_submission_wins_and_resave_refuses_all(spark, tmp_path):
    target = os.path.join(str(tmp_path), "ann")
    t0 = dt.datetime(2025, 1, 1)
    # made-up reviewer submissions for the test
    subs = spark.createDataFrame([
        ("m1", "rev1", "Patient", 1, "ok", t0),
        ("m1", "rev2", "Other", 0, "no", t0 + dt.timedelta(hours=1)),
        ("m2", "rev1", "Patient", None, '<b>"quoted"</b>\nline', t0),
    ], SUB)
    refused = {(r.instance_id, r.annotator, r.reason) for r in an.save_instance_annotations(subs, target).collect()}
    assert refused == {("m1", "rev2", "repeat_in_batch")}
    stored = an.read_stored_annotations(spark, target).collect()
    assert sorted((r.instance_id, r.annotator) for r in stored) == [("m1", "rev1"), ("m2", "rev1")]
    assert [r.comment for r in stored if r.instance_id == "m2"] == ['<b>"quoted"</b>\nline']
    again = an.save_instance_annotations(subs, target).collect()
    assert {r.reason for r in again} == {"already_stored"} and len(again) == 3
    assert an.read_stored_annotations(spark, target).count() == 2


def test_missing_annotation_table_reads_empty(spark, tmp_path):
    df = an.read_stored_annotations(spark, os.path.join(str(tmp_path), "nothing-here"))
    assert df.count() == 0 and df.schema == INSTANCE_ANNOTATION
    assert read_parquet_or_empty(spark, os.path.join(str(tmp_path), "none"), INSTANCE_ANNOTATION).count() == 0


def test_subject_verdicts_are_canonical_and_repeats_kept(spark, tmp_path):
    target = os.path.join(str(tmp_path), "subj")
    batch = spark.createDataFrame([
        (" 17", "m1", " documented ", "p", None), (" 17", "m1", " documented ", "p", None),
        ("18", "m2", "Maybe", "p", "x"), ("19", "m3", None, None, None),
    ], "subject_id string, instance_id string, verdict string, prediction string, comment string")
    refused = an.save_subject_annotations(batch, target)
    assert refused.count() == 2
    stored = an.read_subject_annotations(spark, target).collect()
    assert [r.verdict for r in stored] == ["Documented", "Documented"]
