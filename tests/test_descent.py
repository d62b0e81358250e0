"""The losses followed during training are those of MLlib models with as many iterations. Texts are made up for the test."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from mentionflow.operators import model as md
from mentionflow.operators.descent import held_out_losses

TREES = "oak elm ash yew fir box bay fig".split()


def test_losses_equal_those_of_separate_fits(spark):
    config = md.TrainingConfig("T", (1, 6, 6, 6, 4, 2, 2, 2), patience=5)
    rows = [(f"{TREES[i % 8]} {TREES[i * i % 7]} grew {TREES[i % 5]} {i % 11}", i * i % 3 if i % 4 else i % 8) for i in range(120)]
    train, valid = (spark.createDataFrame(x, "text string, label int").repartition(3) for x in (rows[:80], rows[80:]))
    features = Pipeline(stages=md._feature_stages(config.num_features)).fit(train)
    train_f = md._weighted(features.transform(train), config.class_weights).cache()
    valid_f = features.transform(valid).select("features", md.nominal_label()).cache()
    path = held_out_losses(train_f, valid_f, 8, config.reg_param)
    found = [next(path) for _ in range(12)]
    path.close()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", probabilityCol="probability", metricName="logLoss")
    for rounds in (1, 2, 5, 12):
        separate = evaluator.evaluate(md._classifier(config, rounds).fit(train_f).transform(valid_f))
        assert found[rounds - 1] == pytest.approx(separate, rel=1e-6)
