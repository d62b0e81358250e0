"""Language identification in two steps: the language family, then the language within it.

Closely related languages share most of their letter sequences, so a classifier for all
languages spends its weights on telling families apart. Here a linear support vector machine per
pair of families decides on the family, and others, trained only on texts of two languages of one
family, decide between those. Features are hashed byte trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from mentionflow.llm.sampling import held_out, sample_per_label
from mentionflow.llm.tables import free_name, release_memory, table
from mentionflow.session import materialize

#: Families of common languages by ISO 639-1 code; a code that isn't listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fy is lb nl no nb nn sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Indic": "as bn gu hi mr ne or pa si ur",
    "Turkic": "az kk ky tr tk tt ug uz",
    "Uralic": "et fi hu",
    "Semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNDETERMINED = "und"
SLOTS = 1 << 11


def trigram_features(text: str) -> np.ndarray:
    """Square roots of the byte trigram shares of a lower-cased text, hashed to SLOTS places."""
    octets = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    codes = (octets[:-2] << 16 | octets[1:-1] << 8 | octets[2:]) * np.uint32(2654435761) >> np.uint32(21)
    counts = np.sqrt(np.bincount(codes, minlength=SLOTS).astype(np.float32))
    return counts / np.linalg.norm(counts)


@F.pandas_udf(ArrayType(FloatType()))
def features_of(texts: pd.Series) -> pd.Series:
    release_memory()
    return texts.map(trigram_features)


def _fit(examples: DataFrame, column: str, classes: list[str], rounds: int) -> dict:
    """A support vector machine for each pair of classes: weights and intercept; positive means the second."""
    machines = {}
    for first, second in combinations(classes, 2):
        pair = examples.where(F.col(column).isin(first, second)).select(
            "features", (F.col(column) == second).cast("double").alias("label"))
        model = LinearSVC(maxIter=rounds, regParam=1e-4, standardization=False, aggregationDepth=2).fit(pair)
        machines[first, second] = model.coefficients.toArray().astype(np.float32), float(model.intercept)
    return machines


def train_language_model(labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
                         texts_per_language: int = 1000, rounds: int = 12) -> dict:
    """Learn families and languages from texts with a language code.

    Of each language about ``texts_per_language`` distinct texts are used, chosen by a hash of the
    text; rows without text or code are left out. Returns a model for :func:`predict_languages`.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text rlike '\\\\p{L}' and lang is not null")
    chosen, counts = sample_per_label(rows, rows.select(F.xxhash64("text").alias("text_hash"), F.col("lang").alias("label")), texts_per_language)
    langs = sorted(counts)
    if not langs:
        return {"families": {}, "machines": {}}
    family = F.create_map(*(F.lit(x) for lang in langs for x in (lang, FAMILY_OF.get(lang, lang))))
    examples = materialize(chosen.select(F.col("label").alias("lang"), family[F.col("label")].alias("family"), features_of("text").alias("features")), "language-examples")
    examples = examples.withColumn("features", array_to_vector("features")).coalesce(4).cache()
    families: dict[str, list[str]] = {}
    for lang in langs:
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    machines = {"": _fit(examples, "family", sorted(families), rounds)}
    for name, members in families.items():
        machines[name] = _fit(examples, "lang", members, rounds)
    examples.unpersist()
    return {"families": families, "machines": machines}


def _vote(features: np.ndarray, classes: list[str], machines: dict) -> tuple[np.ndarray, np.ndarray]:
    """The class with most won pairs for each row, by margin where they tie, and how sure that is."""
    votes, sure = np.zeros((len(features), len(classes))), np.ones((len(features), len(classes)))
    for (first, second), (weights, intercept) in machines.items():
        p = 1 / (1 + np.exp(-np.clip(4 * (features @ weights + intercept), -30, 30)))
        for name, won in ((first, 1 - p), (second, p)):
            i = classes.index(name)
            votes[:, i] += (won >= 0.5) + won / 1000
            sure[:, i] = np.minimum(sure[:, i], won)
    best = votes.argmax(axis=1)
    return best, sure[np.arange(len(features)), best]


def _classify(features: np.ndarray, families: dict, machines: dict) -> tuple[np.ndarray, np.ndarray]:
    """The language of each row, by family first, and how sure both steps are."""
    names = sorted(families)
    family, sure = _vote(features, names, machines[""])
    found = np.full(len(features), "", object)
    for i, name in enumerate(names):
        if (rows := family == i).any():
            best, inner = _vote(features[rows], families[name], machines[name])
            found[rows] = np.array(families[name], object)[best]
            sure[rows] *= inner
    return found, sure


def predict_languages(docs: DataFrame, model: dict, *, text_col: str = "text", out_col: str = "lang_pred",
                      score_col: str = "score") -> DataFrame:
    """``docs`` with a language and a score from 0 to 1.

    Null texts and texts without a letter get ``und`` and score 0, as does everything under a
    model without languages. All other columns stay, except those named like the new ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"{out_col} string, {score_col} double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        release_memory()
        families, machines = shared.value["families"], shared.value["machines"]
        lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        known = np.array([bool(families) and t is not None and any(map(str.isalpha, t)) for t in texts], bool)
        for start in range(0, int(known.sum()), 500):  # features take more memory than texts
            at = np.flatnonzero(known)[start:start + 500]
            lang[at], score[at] = _classify(np.stack([trigram_features(t) for t in texts.iloc[at]]), families, machines)
        return pd.DataFrame({out_col: lang, score_col: score})

    result = free_name(docs, "language")
    return (docs.drop(out_col, score_col).withColumn(result, predict(text_col))
            .select("*", f"{result}.*").drop(result))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out("doc_id", 3, 1).alias("held_out"))
    model = train_language_model(docs.where("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
