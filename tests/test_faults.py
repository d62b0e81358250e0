"""Cases in which runs or rules once went wrong."""

import os
import time

import numpy as np
from pyspark.sql import functions as F

from mentionflow.operators import matching
from mentionflow.operators.categories import report_repeated_keys
from mentionflow.operators.model import predict_batch_scorer
from mentionflow.operators.sentences import break_pattern
from mentionflow.plans import incremental as inc
from mentionflow.plans.extraction_jobs import rule_changes
from mentionflow.sources.lists import Rule
from tests.helpers import rule_lines_df
from tests.test_extraction import extraction, spans
from tests.test_incremental import _inputs, _paths, _scorer


def test_batch_ids_are_not_cut(spark):
    rows = spark.createDataFrame([(7,), (1000,), (10000,), (10009,)], "batch_no long")
    ids = [r[0] for r in rows.select(inc._batch_id_col("r")).collect()]
    assert ids == [inc.batch_id("r", n) for n in (7, 1000, 10000, 10009)] and len(set(ids)) == 4


def test_an_incomplete_work_list_is_built_again(spark, tmp_path):
    paths = _paths(tmp_path, spark)
    os.makedirs(f"{paths.work_list}/_temporary/0")
    first = inc.run_incremental(spark, _inputs(spark), paths, "r1", _scorer, batch_size=2)
    again = inc.run_incremental(spark, _inputs(spark), paths, "r1", _scorer, batch_size=2)
    assert first.mentions == 5
    assert (again.search_hits, again.mentions, again.pending_notes) == (first.search_hits, 5, first.pending_notes)
    assert first.search_hits > 0


def test_all_repeated_category_keys_are_reported(spark):
    rows = spark.createDataFrame([(f"term {i // 2}",) for i in range(62)], "norm_term string")
    assert len(report_repeated_keys(rows)) == 31


def test_rules_keep_their_group_numbers(spark):
    found = extraction(spark, ["go the the oak now now"], mention=(r"\b(\w+) \1\b@twice",))
    assert spans(found) == [(1, 3, 9), (1, 15, 21)]


def test_equal_group_names_are_not_joined():
    assert matching.any_rule_pattern((Rule(1, "(?<x>a)", "t"), Rule(2, "(?<x>b)", "t"))) is None


def test_long_whitespace_runs_split_in_linear_time(spark):
    text = spark.createDataFrame([("One." + " " * 80_000 + "Two." + " " * 80_000 + "x",)], "s string")
    began = time.time()
    assert text.select(F.size(F.split("s", break_pattern()))).first()[0] == 3
    assert time.time() - began < 20


def _failing_on(word):
    def make():
        def predict(texts):
            if any(word in t for t in texts):
                raise ValueError(word)
            return np.tile([0.2, 0.8, 0, 0, 0, 0, 0, 0], (len(texts), 1))

        return predict

    return predict_batch_scorer(make)


def test_notes_that_cannot_be_scored_are_set_aside_and_retried(spark, tmp_path):
    paths, inputs = _paths(tmp_path, spark), _inputs(spark)
    first = inc.run_incremental(spark, inputs, paths, "r1", _failing_on("birth"), batch_size=2)
    assert (first.scoring_failed, first.quarantined, first.mentions) == (1, 1, 4)
    assert [tuple(r) for r in spark.read.parquet(paths.quarantine).collect()] == [(1, "scoring_failed")]
    assert {r.prediction for r in inc.committed_output(spark, paths).collect()} == {"Patient"}
    again = inc.RunPaths(paths.output, paths.ledger, os.path.join(str(tmp_path), "again"))
    second = inc.run_incremental(spark, inputs, again, "r2", _scorer, batch_size=2)
    assert (second.pending_notes, second.mentions, second.quarantined) == (1, 1, 0)
    assert inc.committed_output(spark, paths).count() == 5


def test_rules_are_judged_on_all_notes_whatever_the_batches(spark, tmp_path):
    inputs = _inputs(spark)
    # Matches nothing but the empty text before "elm", which only note 4 has.
    inputs.rule_lines = rule_lines_df(spark, (r"(?i)\boak\b|(?=elm)@tree",))
    for size in (1, 10):
        report = inc.run_incremental(spark, inputs, _paths(tmp_path / str(size), spark), "r", _scorer, batch_size=size, batches_per_job=1)
        assert (report.pending_notes, report.mentions) == (4, 0)


def test_rule_changes(spark):
    texts = ["oak and elm", "an ash"]
    old = extraction(spark, texts, mention=("oak@tree", "elm@tree")).mentions
    new = extraction(spark, texts, mention=("oak@plant", "ash@tree")).mentions
    found = sorted((r.matched_term, r.change, r.old_tag, r.new_tag) for r in rule_changes(old, new).collect())
    assert found == [("ash", "added", None, "tree"), ("elm", "removed", "tree", None), ("oak", "retagged", "tree", "plant")]
    assert rule_changes(old, old).count() == 0
