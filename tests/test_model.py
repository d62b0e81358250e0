import os

from pyspark.sql import functions as F

from mentionflow.operators import model as md


def test_encode_labels_case_and_padding(spark):
    # made-up adjudication labels for the test
    rows = [("a", "t", " patient "), ("b", "t", "PATIENT_NEGATED"), ("c", "t", "Unsure"), ("d", "t", None),
            ("e", "t", "Family member speaks")]
    df = spark.createDataFrame(rows, "example_id string, text string, adjudication string")
    got = {r.example_id: (r.label, r.class_name) for r in md.encode_labels(df).collect()}
    assert got == {"a": (1, "Patient"), "b": (5, "Patient_negated"), "c": (None, None),
                   "d": (None, None), "e": (0, "Other")}


def test_split_is_a_function_of_the_key(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("example_id"), F.lit(1).alias("label"))
    a = {r.example_id: r.split for r in md.split_examples(df).collect()}
    b = {r.example_id: r.split for r in md.split_examples(df.repartition(11)).collect()}
    assert a == b
    shares = {s: sum(1 for v in a.values() if v == s) / len(a) for s in ("train", "valid", "test")}
    assert 0.55 < shares["train"] < 0.65 and 0.15 < shares["valid"] < 0.25


def test_report_when_a_class_is_never_predicted(spark):
    pairs = spark.createDataFrame([("Other", "Other"), ("Patient", "Other")], "label string, prediction string")
    rows = {r.label: r for r in md.classification_report(pairs).collect()}
    assert (rows["Patient"].precision, rows["Patient"].recall, rows["Patient"].f1) == (0.0, 0.0, 0.0)
    assert rows["accuracy"].precision == 0.5 and rows["accuracy"].support == 2
    assert rows["Other"].precision == 0.5 and rows["Other"].recall == 1.0


def _toy(spark, n=60):
    # made-up marked contexts for the test, separable by wording
    rows = []
    for i in range(n):
        if i % 2:
            rows.append((f"p{i}", f"Patient is [TERM] oak [/TERM] by birth {i}", 1))
        else:
            rows.append((f"o{i}", f"Street named [TERM] oak [/TERM] avenue {i}", 0))
    return spark.createDataFrame(rows, "example_id string, text string, label int")


def test_separable_toy_set_and_round_trip(spark, tmp_path):
    data = _toy(spark)
    model = md.train_classifier(data, md.CONFIG_B, rounds=30)
    scored = md.classify(model, data.select("example_id", "text")).join(data.select("example_id", "label"), "example_id")
    names = dict(enumerate(md.CLASS_NAMES))
    rows = scored.collect()
    assert all(names[r.label] == r.prediction for r in rows)
    assert all(1 / 8 <= r.probability <= 1 for r in rows)
    path = os.path.join(str(tmp_path), "model")
    md.save_model(model, path)
    again = md.classify(md.load_model(path), data.select("example_id", "text")).collect()
    first = {r.example_id: (r.prediction, r.probability) for r in rows}
    for r in again:
        p, q = first[r.example_id]
        assert r.prediction == p and abs(r.probability - q) <= 1e-9


def test_early_stopping_keeps_the_best_round(spark):
    data = _toy(spark, 80)
    parts = md.split_examples(data.withColumn("adjudication", F.lit(None)))
    train = parts.where(F.col("split") == "train")
    valid = parts.where(F.col("split") != "train")
    cfg = md.TrainingConfig("T", (1, 1, 1, 1, 1, 1, 1, 1), patience=2, max_rounds=12)
    run = md.train_with_early_stopping(train, valid, cfg)
    assert 1 <= run.best_round <= len(run.losses) <= 12
    assert run.losses[run.best_round - 1] == min(run.losses)
    if len(run.losses) < 12:
        assert len(run.losses) - run.best_round == cfg.patience


def test_early_stopping_fits_no_round_after_the_last(spark, monkeypatch):
    parts = md.split_examples(_toy(spark, 80).withColumn("adjudication", F.lit(None)))
    # Validation labels made wrong for the test: the better the fit, the higher the loss.
    train, valid = parts.where("split = 'train'"), parts.where("split <> 'train'").withColumn("label", 1 - F.col("label"))
    fitted, classifier = [], md._classifier
    monkeypatch.setattr(md, "_classifier", lambda config, rounds: fitted.append(rounds) or classifier(config, rounds))
    run = md.train_with_early_stopping(train, valid, md.TrainingConfig("T", (1,) * 8, patience=2, max_rounds=12))
    assert len(run.losses) == 3
    assert fitted == [run.best_round] == [1]


def test_decode_label_and_conform(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    from mentionflow.functions.text import decode_label
    from mentionflow.sources.conform import conform

    df = spark.createDataFrame([("LABEL_1",), ("LABEL_7",), ("LABEL_9",), ("x",)], "raw string")
    got = [r.name for r in df.select(decode_label("raw", md.CLASS_NAMES).alias("name")).collect()]
    assert got == ["Patient", "Patient speaks", None, None]
    out = conform(df, StructType([StructField("label", StringType())]), {"raw": "label"})
    assert out.columns == ["label"]


def test_batch_inference_scorer(spark):
    import numpy as np

    def make_predict_fn():
        def predict(texts):
            out = np.full((len(texts), 8), 0.02)
            for i, t in enumerate(texts):
                out[i, 1 if "Patient" in t else 0] = 0.86
            return out
        return predict

    score = md.predict_batch_scorer(make_predict_fn, batch_size=4)
    df = spark.createDataFrame([("a", "Patient is [TERM] oak [/TERM]"), ("b", "Street [TERM] oak [/TERM]")],
                               "instance_id string, marker_context string")
    got = {r.instance_id: (r.prediction, round(r.probability, 2)) for r in score(df).collect()}
    assert got == {"a": ("Patient", 0.86), "b": ("Other", 0.86)}


def test_first_or_default(spark):
    from mentionflow.functions.text import first_or_default

    df = spark.createDataFrame(
        [([("oak clinic", "facility")],), ([],), (None,)],
        "hits array<struct<text:string,tag:string>>",
    )
    got = [r.t for r in df.select(first_or_default("hits", "text").alias("t")).collect()]
    assert got == ["oak clinic", "None", "None"]


def test_rescoring_changes_predictions_only_and_ignores_the_case_of_markers(spark):
    # made-up contexts for the test
    examples = spark.createDataFrame([("a [TERM] oak [/TERM] born", 1), ("an [TERM] elm [/TERM] street", 0)] * 5, "text string, label int")
    model = md.train_classifier(examples, rounds=5)
    rows = [("m1", "a [term] oak [/Term] born", "Other", 0.4, 7), ("m2", "a [TERM] oak [/TERM] born", "Patient", 0.9, 8), ("m3", None, "Other", 0.5, 9)]
    mentions = spark.createDataFrame(rows + rows[:1], "instance_id string, marker_context string, prediction string, probability double, subject_id long")
    found = {r.instance_id: r for r in md.rescored(mentions, model).collect()}
    assert {i: (r.marker_context, r.old_prediction, r.subject_id) for i, r in found.items()} == {r[0]: (r[1], r[2], r[4]) for r in rows}
    assert found["m1"].prediction == found["m2"].prediction == "Patient" and found["m1"].probability == found["m2"].probability
    assert all(1 / 8 <= r.probability <= 1 for r in found.values())
    again = md.rescored(md.rescored(mentions, model).drop("old_prediction"), model)
    assert again.where("prediction <> old_prediction").count() == 0
