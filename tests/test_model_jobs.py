"""Classifier jobs over the smallest tables; each configuration is trained once for all tests."""

from functools import cache

import pytest

from mentionflow.operators import model as md
from mentionflow.plans import extraction_jobs as ej
from mentionflow.plans import model_jobs as mj


@pytest.fixture(scope="module", autouse=True)
def trained_once(spark, data_root):
    with pytest.MonkeyPatch.context() as patch:
        train = mj.fit
        runs = cache(lambda tables_dir, name: train(spark, tables_dir, {"A": md.CONFIG_A, "B": md.CONFIG_B}[name]))
        patch.setattr(mj, "fit", lambda _, tables_dir, config=md.CONFIG_B: runs(tables_dir, "A" if config is md.CONFIG_A else "B"))
        yield


def test_the_test_split_is_scored_and_reported(spark, sf0001):
    scored = mj.train_classifier_job(spark, sf0001).collect()
    held_out = mj.split(spark, sf0001).where("split = 'test'").select("example_id", "label")
    assert sorted((r.example_id, r.label) for r in scored) == sorted(map(tuple, held_out.collect()))
    assert all(0 < r.probability <= 1 for r in scored)
    names = {r.label: r.class_name for r in mj.encode_labels_job(spark, sf0001).collect()}
    right = sum(names[r.label] == r.prediction for r in scored)
    report = {r.label: r for r in mj.classifier_training_job(spark, sf0001).collect()}
    assert report["accuracy"].support == len(scored)
    assert report["accuracy"].precision == pytest.approx(right / len(scored))


def test_a_loaded_model_scores_every_example_alike(spark, sf0001):
    rows = mj.model_round_trip_job(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/labelled_examples.parquet").count() > 0
    assert all(r.same for r in rows)


def test_every_mention_is_classified(spark, sf0001):
    rows = mj.classify_mentions_job(spark, sf0001).select("instance_id", "prediction").collect()
    mentions = ej.extraction(spark, sf0001).mentions.select("instance_id").distinct().collect()
    assert sorted(r.instance_id for r in rows) == sorted(r.instance_id for r in mentions)
    assert all(r.prediction for r in rows)


def test_the_configuration_with_the_lowest_loss_is_selected(spark, sf0001):
    rows = mj.model_selection_job(spark, sf0001).collect()
    (chosen,) = [r for r in rows if r.selected]
    assert chosen == min(rows, key=lambda r: (r.val_log_loss, r.config, r.round))
    for config, patience in (("A", 3), ("B", 5)):
        losses = [r.val_log_loss for r in sorted(rows, key=lambda r: r.round) if r.config == config]
        assert sorted(r.round for r in rows if r.config == config) == list(range(1, len(losses) + 1))
        assert len(losses) == 50 or len(losses) - (losses.index(min(losses)) + 1) == patience
