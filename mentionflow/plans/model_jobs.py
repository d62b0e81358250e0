"""Classifier jobs over a folder of tables (labelled_examples, review_mentions, ...).

Trained models are written below the shared checkpoint folder, never to a machine-local path.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import context as ctx
from mentionflow.operators import model as md
from mentionflow.operators.review import review_cutoffs
from mentionflow.plans.extraction_jobs import extraction
from mentionflow.session import materialize, scratch_path
from mentionflow.sources.tables import read_table

log = logging.getLogger(__name__)


def encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.encode_labels(read_table(spark, tables_dir, "labelled_examples"))


def split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.split_examples(encoded(spark, tables_dir))


def encode_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 adjudication labels mapped to the 8 class ids and names."""
    out = encoded(spark, tables_dir)
    unknown = out.where(F.col("label").isNull()).count()
    log.info("labelled examples with a null or unknown label: %d", unknown)
    return out.select("example_id", "label", "class_name")


def split_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 60/20/20 hash split of the labelled examples."""
    return split(spark, tables_dir).select("example_id", "label", "split")


def split_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples per split and class."""
    return md.split_sizes(split(spark, tables_dir))


def fit(spark: SparkSession, tables_dir: str, config: md.TrainingConfig = md.CONFIG_B) -> md.TrainingRun:
    """Train with class weights and early stopping on the validation split."""
    unlabelled = encoded(spark, tables_dir).where(F.col("label").isNull()).count()
    log.info("left out %d examples without a known label", unlabelled)
    parts = split(spark, tables_dir).select("example_id", "text", "label", "split")
    train = parts.where(F.col("split") == "train")
    valid = parts.where(F.col("split") == "valid")
    return md.train_with_early_stopping(train, valid, config)


def saved_model(spark: SparkSession, tables_dir: str, config: md.TrainingConfig = md.CONFIG_B):
    run = fit(spark, tables_dir, config)
    path = scratch_path(spark, "model")
    md.save_model(run.model, path)
    log.info("saved model (config %s, round %d) to %s", config.name, run.best_round, path)
    return run, path


def test_predictions(spark: SparkSession, tables_dir: str, model) -> DataFrame:
    test = split(spark, tables_dir).where(F.col("split") == "test").select("example_id", "text", "label")
    return md.classify(model, test)


def train_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted classifier trained on the train split, scored on the test split."""
    run, _ = saved_model(spark, tables_dir)
    return test_predictions(spark, tables_dir, run.model).select(
        "example_id", "label", "prediction", "probability"
    )


def model_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a trained model, load it in another session and compare scores on every example."""
    run, path = saved_model(spark, tables_dir)
    examples = read_table(spark, tables_dir, "labelled_examples").select("example_id", "text")
    before = md.classify(run.model, examples).select(
        "example_id", F.col("prediction").alias("p0"), F.col("probability").alias("q0")
    )
    other = spark.newSession()
    loaded = md.load_model(path, other)
    examples2 = read_table(other, tables_dir, "labelled_examples").select("example_id", "text")
    after = md.classify(loaded, examples2).select("example_id", "prediction", "probability")
    joined = after.join(before, "example_id")
    same = (F.col("prediction") == F.col("p0")) & (F.abs(F.col("probability") - F.col("q0")) <= 1e-9)
    return joined.select("example_id", "prediction", "probability", same.alias("same"))


def classify_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted mention's marked context scored by the trained classifier."""
    run, _ = saved_model(spark, tables_dir)
    contexts = ctx.mention_contexts(extraction(spark, tables_dir).mentions).select(
        "instance_id", "marker_context"
    )
    return md.classify(run.model, contexts, "marker_context").select(
        "instance_id", "prediction", "probability"
    )


def reviewed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, prediction) class names: reviewer verdict against the model's prediction."""
    notes = read_table(spark, tables_dir, "review_mentions").select("instance_id", "prediction")
    predictions = notes.dropDuplicates(["instance_id"])
    verdicts = read_table(spark, tables_dir, "instance_annotations").select(
        "instance_id", md.reviewer_label("annotated_prediction").alias("label_id")
    ).where(F.col("label_id").isNotNull())
    return verdicts.join(predictions, "instance_id").select(
        md.class_name("label_id").alias("label"), "prediction"
    )


def confusion_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer-verdict class against model-predicted class."""
    return md.confusion_counts(reviewed_pairs(spark, tables_dir))


def classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the model against reviewer verdicts."""
    return md.classification_report(reviewed_pairs(spark, tables_dir))


def classifier_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train with early stopping, save, and report held-out quality on the test split."""
    run, _ = saved_model(spark, tables_dir)
    predicted = test_predictions(spark, tables_dir, run.model)
    pairs = predicted.select(md.class_name("label").alias("label"), "prediction")
    return md.classification_report(pairs)


def retrain_with_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier with and without reviewers' verdicts among its training examples, per class on the same test split."""
    parts = split(spark, tables_dir).select("text", "label", "split")
    train, valid = (parts.where(F.col("split") == x).select("text", "label") for x in ("train", "valid"))
    held = parts.where("split <> 'train'").select("text").distinct()
    reviewed = md.reviewed_examples(read_table(spark, tables_dir, "review_mentions"), read_table(spark, tables_dir, "instance_annotations"))
    reviewed = materialize(reviewed.join(held, "text", "left_anti"), "reviewed-examples")
    classes = spark.createDataFrame(list(enumerate(md.CLASS_NAMES)), "id int, class_name string")
    reports = []
    for name, examples in (("before", train), ("after", train.unionByName(reviewed))):
        model = md.train_with_early_stopping(examples, valid, md.CONFIG_B).model
        path = scratch_path(spark, f"model-{name}")
        md.save_model(model, path)
        log.info("saved the model of %s to %s", name, path)
        report = md.classification_report(test_predictions(spark, tables_dir, model).select(md.class_name("label").alias("label"), "prediction"))
        sizes = examples.groupBy(md.class_name("label").alias("class_name")).agg(F.count("*").alias("n_train"))
        reports.append(classes.join(sizes, "class_name", "left").join(report.withColumnRenamed("label", "class_name"), "class_name", "left")
                       .fillna(0).select(F.lit(name).alias("model"), "class_name", "n_train", "support", "precision", "recall", "f1"))
    return reports[0].unionByName(reports[1])


def review_cutoffs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far reviewers agree with each predicted class, by probability, and what is still open there."""
    mentions = read_table(spark, tables_dir, "review_mentions").select("instance_id", "prediction", "probability").dropDuplicates(["instance_id"])
    verdicts = read_table(spark, tables_dir, "instance_annotations")
    labels = verdicts.select("instance_id", md.class_name(md.reviewer_label("annotated_prediction")).alias("label")).where("label is not null")
    return review_cutoffs(labels.join(mentions, "instance_id"), mentions.join(verdicts.select("instance_id"), "instance_id", "left_anti"))


def rescore_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored review mentions scored with a newly trained classifier, and which of them change class."""
    _, path = saved_model(spark, tables_dir)
    scored = materialize(md.rescored(read_table(spark, tables_dir, "review_mentions"), md.load_model(path, spark)), "rescored-mentions")
    verdicts = read_table(spark, tables_dir, "instance_annotations").select(
        "instance_id", md.class_name(md.reviewer_label("annotated_prediction")).alias("verdict"))
    return scored.join(verdicts, "instance_id", "left").select(
        "instance_id", "old_prediction", "prediction", "probability", (~F.col("prediction").eqNullSafe(F.col("old_prediction"))).alias("changed"), "verdict")


def model_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both training configurations by validation log-loss per round; the best is saved."""
    runs = [fit(spark, tables_dir, cfg) for cfg in (md.CONFIG_A, md.CONFIG_B)]
    rows = [(run.config.name, r + 1, float(loss)) for run in runs for r, loss in enumerate(run.losses)]
    best = min(rows, key=lambda x: (x[2], x[0], x[1]))
    winner = next(run for run in runs if run.config.name == best[0])
    path = scratch_path(spark, "selected-model")
    md.save_model(winner.model, path)
    log.info("selected config %s round %d, saved to %s", best[0], best[1], path)
    table = [(c, r, loss, (c, r) == (best[0], best[1])) for c, r, loss in rows]
    return spark.createDataFrame(table, "config string, round int, val_log_loss double, selected boolean")


# Reference SQL (DuckDB) for the label and split jobs, over the tables as views.
LABELS_CTE = """
WITH labels(key, label) AS (VALUES
    ('all other language', 0), ('other person', 0), ('patient', 1), ('direct ancestor', 2),
    ('other(deployment/travel/etc.)', 0), ('other irrelevant', 0),
    ('cannot attribute race/ethnicity', 0), ('patient native speaker', 3), ('name', 0),
    ('patient lived or lives', 4), ('patient_negated', 5), ('patient was born/from', 6),
    ('patient speaks', 7), ('family member speaks', 0)
), names(label, class_name) AS (VALUES
    (0, 'Other'), (1, 'Patient'), (2, 'Direct ancestor'), (3, 'Patient native speaker'),
    (4, 'Patient lived or lives'), (5, 'Patient_negated'), (6, 'Patient was born/from'),
    (7, 'Patient speaks')
), encoded AS (
    SELECT e.example_id, l.label::INT AS label, n.class_name
    FROM labelled_examples e
    LEFT JOIN labels l ON l.key = lower(regexp_replace(e.adjudication, '^\\s+|\\s+$', '', 'g'))
    LEFT JOIN names n ON n.label = l.label
), split AS (
    SELECT example_id, label,
        CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'valid' ELSE 'test' END AS split
    FROM (SELECT *, ('0x' || substr(md5('1234:' || example_id), 1, 8))::UBIGINT / 4294967296.0 AS u
          FROM encoded WHERE label IS NOT NULL)
), review_labels(key, label) AS (
    SELECT key, label FROM labels
    UNION ALL VALUES ('other location (deployment/travel/etc)', 0), ('other', 0)
), pairs AS (
    SELECT n.class_name AS label, p.prediction
    FROM instance_annotations a
    JOIN review_labels r ON r.key = lower(trim(a.annotated_prediction))
    JOIN names n ON n.label = r.label
    JOIN (SELECT DISTINCT instance_id, prediction FROM review_mentions) p USING (instance_id)
)
"""
ENCODE_LABELS_SQL = LABELS_CTE + "SELECT example_id, label, class_name FROM encoded"
SPLIT_EXAMPLES_SQL = LABELS_CTE + "SELECT example_id, label, split FROM split"
SPLIT_SIZES_SQL = LABELS_CTE + """
SELECT split, s.label, n.class_name, count(*) AS n FROM split s JOIN names n USING (label)
GROUP BY split, s.label, n.class_name
"""
CONFUSION_COUNTS_SQL = LABELS_CTE + "SELECT label, prediction, count(*) AS n FROM pairs GROUP BY ALL"
REVIEW_CUTOFFS_SQL = LABELS_CTE + """
, mentions AS (SELECT DISTINCT instance_id, prediction, probability FROM review_mentions)
, judged AS (
    SELECT m.prediction, m.probability, (n.class_name = m.prediction)::INT AS agrees
    FROM instance_annotations a JOIN review_labels r ON r.key = lower(trim(a.annotated_prediction))
    JOIN names n ON n.label = r.label JOIN mentions m USING (instance_id)
), unjudged AS (SELECT * FROM mentions WHERE instance_id NOT IN (SELECT instance_id FROM instance_annotations))
SELECT c.prediction, c.cutoff, count(*) AS n_reviewed, sum(agrees)::BIGINT AS n_agree, avg(agrees) AS agreement,
    (SELECT count(*) FROM unjudged u WHERE u.prediction = c.prediction AND u.probability >= c.cutoff) AS n_open
FROM (SELECT DISTINCT prediction, probability AS cutoff FROM judged) c
JOIN judged j ON j.prediction = c.prediction AND j.probability >= c.cutoff GROUP BY c.prediction, c.cutoff
"""
CLASSIFICATION_REPORT_SQL = LABELS_CTE + """
, classes AS (SELECT label AS c FROM pairs UNION SELECT prediction FROM pairs)
, per AS (
    SELECT c AS label,
        (SELECT count(*) FROM pairs WHERE label = c AND prediction = c) AS tp,
        (SELECT count(*) FROM pairs WHERE prediction = c) AS predicted,
        (SELECT count(*) FROM pairs WHERE label = c) AS support
    FROM classes
), scored AS (
    SELECT label, support,
        CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
        CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, tp
    FROM per
), f AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                   ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM scored
)
SELECT label, precision, recall, f1, support FROM f
UNION ALL
SELECT 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support), sum(support) FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM f
"""
