"""Prepares a document table for language-model training in five stages.

Each stage reads what its predecessor kept, as Parquet, and returns the documents that go on; the
last one returns their token ids.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm import byte_bpe, decontamination, exact_dedup, language_id, ngram_join
from mentionflow.llm.tables import free_name, table
from mentionflow.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the language of the corpus that their text is most like; texts without a letter go.

    The predicted language replaces the one that the source stated, also where the text is in a
    language that the corpus doesn't label.
    """
    model = language_id.train_language_model(docs)
    found, score = free_name(docs, "found_lang"), free_name(docs, "lang_score")
    kept = language_id.predict_languages(docs, model, out_col=found, score_col=score).where(F.col(found) != language_id.UNDETERMINED)
    return kept.withColumn("lang", F.col(found)).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.drop_copies(docs)


def without_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.drop_similar(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(docs, ranks).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_similar),
    ("benchmark items", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; each result is stored before the next stage."""
    return reduce(lambda docs, stage: materialize(stage[1](spark, docs, sf_dir), "pipeline"), STAGES, table(spark, sf_dir, "documents"))
