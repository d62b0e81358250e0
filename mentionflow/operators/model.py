"""The 8-class mention classifier: labels, reproducible split, training, scoring and reports.

The classifier is an MLlib pipeline (token features hashed into a sparse vector, TF-IDF, and a
class-weighted multinomial logistic regression) that trains and scores on the executors. Class
names are stored inside the saved pipeline, so a loaded model decodes its own predictions.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.functions.text import WS_CHARS, strip_whitespace
from mentionflow.operators.descent import held_out_losses
from mentionflow.session import materialize

log = logging.getLogger(__name__)

# Names of the classes 0 to 7.
CLASS_NAMES = (
    "Other", "Patient", "Direct ancestor", "Patient native speaker", "Patient lived or lives",
    "Patient_negated", "Patient was born/from", "Patient speaks",
)
# The adjudication labels of the training examples and their class ids.
ADJUDICATION_CLASSES = {
    "All other language": 0,
    "Other person": 0,
    "Patient": 1,
    "Direct ancestor": 2,
    "Other(Deployment/Travel/etc.)": 0,
    "Other irrelevant": 0,
    "Cannot attribute Race/Ethnicity": 0,
    "Patient native speaker": 3,
    "Name": 0,
    "Patient lived or lives": 4,
    "Patient_negated": 5,
    "Patient was born/from": 6,
    "Patient speaks": 7,
    "Family member speaks": 0,
}
# Reviewer labels that are not adjudication labels but also mean class 0.
REVIEWER_EXTRA_CLASSES = {"Other Location (Deployment/Travel/etc)": 0, "Other": 0}

SPLIT_SEED = 1234
SPLIT_WEIGHTS = (0.6, 0.2, 0.2)
MAX_TOKENS = 256
# Tokens: the two markers whole, runs of letters or digits, and single other characters.
MODEL_TOKEN_PATTERN = rf"\[/?TERM\]|[\p{{L}}\p{{Nd}}]+|[^{WS_CHARS}\p{{L}}\p{{Nd}}]"


def label_of(c, mapping: dict[str, int] = ADJUDICATION_CLASSES) -> Column:
    """Class id of a label, stripped and compared case-insensitively; null when unknown."""
    key = F.lower(strip_whitespace(c))
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k.lower()), F.lit(v))])
    return F.try_element_at(lookup, key).cast("int")


def class_name(label) -> Column:
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    lab = F.col(label) if isinstance(label, str) else label
    return F.when(lab.isNotNull(), F.element_at(names, lab + 1))


def encode_labels(examples: DataFrame) -> DataFrame:
    """example_id, label and class_name (null for null or unknown labels)."""
    labelled = examples.select("example_id", "text", label_of("adjudication").alias("label"))
    return labelled.withColumn("class_name", class_name("label"))


def split_of(key, seed: int = SPLIT_SEED, weights=SPLIT_WEIGHTS) -> Column:
    """'train', 'valid' or 'test' from a hash of the key: the same key always lands in the same
    split, whatever the partitioning. u = first 8 hex digits of md5('<seed>:<key>') / 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key) if isinstance(key, str) else key))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2**32)
    a = weights[0]
    b = weights[0] + weights[1]
    return F.when(u < a, F.lit("train")).when(u < b, F.lit("valid")).otherwise(F.lit("test"))


def split_examples(encoded: DataFrame) -> DataFrame:
    """Labelled examples with their split; unlabelled ones are dropped."""
    return encoded.where(F.col("label").isNotNull()).withColumn("split", split_of("example_id"))


def split_sizes(split: DataFrame) -> DataFrame:
    return split.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n")).select(
        "split", "label", class_name("label").alias("class_name"), "n"
    )


@dataclass(frozen=True)
class TrainingConfig:
    name: str
    class_weights: tuple[float, ...]
    patience: int
    max_rounds: int = 50
    reg_param: float = 0.05
    num_features: int = 1 << 16


CONFIG_A = TrainingConfig("A", (1, 6, 4, 4, 4, 3, 4, 3), patience=3)
CONFIG_B = TrainingConfig("B", (1, 6, 6, 6, 4, 2, 2, 2), patience=5)


def _feature_stages(num_features: int) -> list:
    return [
        RegexTokenizer(
            inputCol="text", outputCol="_tokens", pattern=MODEL_TOKEN_PATTERN, gaps=False,
            toLowercase=False, minTokenLength=1,
        ),
        SQLTransformer(statement=f"SELECT *, slice(_tokens, 1, {MAX_TOKENS}) AS _head FROM __THIS__"),
        NGram(n=2, inputCol="_head", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_head, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        # A term that is alike in all training texts gets no weight, but would take room in every gradient.
        VarianceThresholdSelector(featuresCol="_tfidf", outputCol="_telling"),
        # The classifier needs at least one feature, also where all texts are alike.
        SQLTransformer(statement="SELECT *, 1.0D AS _one FROM __THIS__"),
        VectorAssembler(inputCols=["_telling", "_one"], outputCol="features"),
    ]


def _decoder() -> SQLTransformer:
    names = ", ".join("'" + n.replace("'", "''") + "'" for n in CLASS_NAMES)
    return SQLTransformer(
        statement=f"SELECT *, element_at(array({names}), int(prediction) + 1) AS class_name FROM __THIS__"
    )


def nominal_label(c="label") -> Column:
    """The label as a double carrying ML metadata for all classes, so every class exists for
    the model even when a split lacks some of them."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": len(CLASS_NAMES)}}
    lab = F.col(c) if isinstance(c, str) else c
    return lab.cast("double").alias("label", metadata=meta)


def _weighted(df: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    w = F.array(*[F.lit(float(x)) for x in weights])
    return df.withColumn("weight", F.element_at(w, F.col("label") + 1)).withColumn(
        "label", nominal_label()
    )


def _classifier(config: TrainingConfig, rounds: int) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", family="multinomial",
        maxIter=rounds, regParam=config.reg_param, elasticNetParam=0.0, tol=0.0,
        standardization=True,
    )


@dataclass
class TrainingRun:
    config: TrainingConfig
    losses: list[float]
    best_round: int
    model: PipelineModel


def train_with_early_stopping(train: DataFrame, valid: DataFrame, config: TrainingConfig) -> TrainingRun:
    """Follow the optimizer round by round (a round is one iteration), scoring validation log-loss after
    each; stop after ``patience`` rounds without a new lowest loss or at ``max_rounds``.

    The classifier is then fitted once, for the best round's number of iterations. Each round thus costs
    one more gradient, however many came before.
    """
    features = Pipeline(stages=_feature_stages(config.num_features)).fit(train)
    train_f = _weighted(features.transform(train), config.class_weights).select(
        "features", "label", "weight"
    ).cache()
    valid_f = features.transform(valid).select("features", nominal_label()).cache()
    losses: list[float] = []
    best, best_round = float("inf"), 0
    path = held_out_losses(train_f, valid_f, len(CLASS_NAMES), config.reg_param)
    for rnd, loss in enumerate(islice(path, config.max_rounds), 1):
        losses.append(loss)
        log.info("config %s round %d validation log-loss %.6f", config.name, rnd, loss)
        if loss < best:
            best, best_round = loss, rnd
        elif rnd - best_round >= config.patience:
            break
    path.close()
    best_lr = _classifier(config, best_round).fit(train_f)
    train_f.unpersist()
    valid_f.unpersist()
    model = PipelineModel(stages=[*features.stages, best_lr, _decoder()])
    return TrainingRun(config, losses, best_round, model)


def train_classifier(train: DataFrame, config: TrainingConfig = CONFIG_B, rounds: int = 50) -> PipelineModel:
    """Fit the pipeline for a fixed number of rounds, without a validation set."""
    pipeline = Pipeline(stages=[*_feature_stages(config.num_features), _classifier(config, rounds)])
    fitted = pipeline.fit(_weighted(train, config.class_weights))
    return PipelineModel(stages=[*fitted.stages, _decoder()])


def classify(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Score ``text_col`` of ``df``: adds ``prediction`` (class name; ties go to the lower class
    id) and ``probability`` (that class's probability). The model runs on the executors."""
    keep = [c for c in df.columns if c != text_col]
    scored = model.transform(df.select(*keep, F.col(text_col).alias("text")))
    return scored.select(
        *keep,
        F.col("text").alias(text_col),
        F.col("class_name").alias("prediction"),
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
    )


def tolerant(predict, attempts: int = 2):
    """``predict`` for arrays of texts, with a row of NaN for each text it fails on.

    A failing array is tried again, then in halves, so that only the texts at fault are lost.
    """
    def tried(texts):
        for _ in range(attempts):
            try:
                return np.asarray(predict(texts), float)
            except Exception as error:  # whatever a user's model raises
                log.warning("scoring %d texts failed: %s", len(texts), error)
        if len(texts) == 1:
            return np.full((1, len(CLASS_NAMES)), np.nan)
        half = len(texts) // 2
        return np.concatenate([tried(texts[:half]), tried(texts[half:])])

    return tried


def predict_batch_scorer(make_predict_fn, batch_size: int = 256, text_col: str = "marker_context"):
    """A scorer for a user's own model (for example an ONNX session): ``make_predict_fn`` is run
    once per executor process and returns a function from a NumPy array of texts to a
    (n, 8) array of class probabilities. Inference runs in Arrow batches on the executors. Texts on
    which the model keeps failing get a null prediction and probability."""
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import ArrayType, DoubleType

    predict = predict_batch_udf(lambda: tolerant(make_predict_fn()), return_type=ArrayType(DoubleType()), batch_size=batch_size)

    def score(df: DataFrame) -> DataFrame:
        probs = predict(F.col(text_col))
        failed = F.exists("_p", lambda p: p.isNull() | F.isnan(p))
        names = F.array(*[F.lit(n) for n in CLASS_NAMES])
        return df.withColumn("_p", probs).select(
            "*",
            F.when(~failed, F.element_at(names, F.array_position(F.col("_p"), F.array_max("_p")).cast("int"))).alias("prediction"),
            F.when(~failed, F.array_max("_p")).alias("probability"),
        ).drop("_p")

    return score


def save_model(model: PipelineModel, path: str) -> None:
    """Save the pipeline, class names included (they live in its decoding stage)."""
    model.write().overwrite().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """A saved model, in the given session or the current one."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)


def reviewer_label(c) -> Column:
    """Class id of a reviewer's label: adjudication labels plus the reviewer-only ones."""
    return label_of(c, {**ADJUDICATION_CLASSES, **REVIEWER_EXTRA_CLASSES})


def upper_case_markers(c) -> Column:
    """Marked text with its markers as the classifier knows them, whatever their case."""
    return F.regexp_replace(c, r"(?i)\[(/?)term\]", "[$1TERM]")


def rescored(mentions: DataFrame, model: PipelineModel) -> DataFrame:
    """``mentions`` once per ``instance_id``, with the model's prediction and probability in place of the stored ones.

    All other columns are unchanged; ``old_prediction`` is added.
    """
    one = mentions.dropDuplicates(["instance_id"]).withColumnRenamed("prediction", "old_prediction").drop("probability")
    marked = one.withColumn("marked", upper_case_markers(F.coalesce("marker_context", F.lit(""))))
    return classify(model, marked, "marked").select(*mentions.columns, "old_prediction")


def reviewed_examples(mentions: DataFrame, annotations: DataFrame) -> DataFrame:
    """Training examples from reviewers' verdicts: ``text, label`` of every verdict that names a class.

    The text is the mention's marked context with its markers in upper case.
    """
    contexts = mentions.dropDuplicates(["instance_id"]).select("instance_id", upper_case_markers("marker_context").alias("text"))
    labels = annotations.select("instance_id", reviewer_label("annotated_prediction").alias("label")).where("label is not null")
    return labels.join(contexts, "instance_id").select("text", "label")


def confusion_counts(pairs: DataFrame) -> DataFrame:
    """(label, prediction, n) over pairs of class names."""
    return pairs.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def classification_report(pairs: DataFrame) -> DataFrame:
    """Per class precision, recall, F1 and support; then accuracy, macro and weighted averages.

    Works on the confusion counts (at most classes x classes rows), so the pairs table is
    aggregated once and everything after is tiny. An undefined ratio is 0.
    """
    cm = materialize(confusion_counts(pairs), "confusion-counts")
    zero = F.lit(0.0)
    support = cm.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("support"))
    predicted = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("predicted"))
    correct = cm.where(F.col("label") == F.col("prediction")).select(
        F.col("label").alias("c"), F.col("n").alias("tp")
    )
    classes = support.select("c").union(predicted.select("c")).distinct()
    per = (
        classes.join(support, "c", "left").join(predicted, "c", "left").join(correct, "c", "left")
        .fillna(0, ["support", "predicted", "tp"])
    )
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), zero)
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), zero)
    per = per.select(
        F.col("c").alias("label"), precision.alias("precision"), recall.alias("recall"),
        F.col("support").cast("long").alias("support"), F.col("tp"),
    )
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), zero
    )
    per = materialize(per.withColumn("f1", f1), "per-class")
    totals = per.agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("total"), F.count(F.lit(1)).alias("k"),
        F.sum("precision").alias("sp"), F.sum("recall").alias("sr"), F.sum("f1").alias("sf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("total")), zero)
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    summary = totals.select(
        F.inline(F.array(
            F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), total.alias("support")),
            F.struct(
                F.lit("macro avg").alias("label"),
                F.coalesce(F.try_divide("sp", "k"), zero).alias("precision"),
                F.coalesce(F.try_divide("sr", "k"), zero).alias("recall"),
                F.coalesce(F.try_divide("sf", "k"), zero).alias("f1"),
                total.alias("support"),
            ),
            F.struct(
                F.lit("weighted avg").alias("label"),
                F.coalesce(F.try_divide("wp", "total"), zero).alias("precision"),
                F.coalesce(F.try_divide("wr", "total"), zero).alias("recall"),
                F.coalesce(F.try_divide("wf", "total"), zero).alias("f1"),
                total.alias("support"),
            ),
        ))
    )
    return per.select("label", "precision", "recall", "f1", "support").unionByName(summary)
