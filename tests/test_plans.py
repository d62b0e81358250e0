"""Physical-plan properties that keep the jobs scalable."""

from mentionflow.operators.matching import candidate_sentences, zero_length_suspects
from mentionflow.plans.extraction import MentionExtraction
from mentionflow.plans import review_jobs as rj
from tests.helpers import notes_df, rule_lines_df

BAD = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidate_stage_shuffles_the_text_once(spark):
    ex = MentionExtraction(
        notes_df(spark, ["An oak. Two oaks.", "Pine."]),
        rule_lines_df(spark, (r"(?i)\boak\b@t", r"(?i)\b(x)?\b@broken")),
    )
    suspects = zero_length_suspects(spark, ex.book.mention)
    assert suspects == {2}
    cand, _ = candidate_sentences(ex.sentences, ex.book.mention, suspects)
    plan = plan_of(cand)
    assert plan.count("Exchange hashpartitioning(doc_id") == 1
    assert "Exchange" not in plan.replace("Exchange hashpartitioning(doc_id", "")
    assert "SinglePartition" not in plan
    for bad in BAD:
        assert bad not in plan


def test_review_queue_has_no_global_window(spark, sf0001):
    plan = plan_of(rj.review_queue_job(spark, sf0001))
    assert "SinglePartition" not in plan
    for bad in BAD:
        assert bad not in plan


def test_subject_rollups_aggregate_partially(spark, sf0001):
    plan = plan_of(rj.subject_side_by_side_job(spark, sf0001))
    assert "partial_count" in plan
