"""Parsers for the search list and the rule files.

Both inputs are configuration: a few hundred lines at most. They are parsed with DataFrame
operations so that the same code reads a table or a text file, and rule lists are collected to the
driver (behind a size check) only to be compiled into literal regular expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.functions.text import WS, strip_whitespace

RULE_DELIMITER = "@"


def parse_search_terms(search_terms: DataFrame) -> DataFrame:
    """Raw search lines (line_no, phrase) to distinct phrases with their words.

    Each line is stripped, split on whitespace runs and lower-cased; blank lines vanish. Lines
    with equal word lists become one row that keeps the smallest line number.
    """
    words = F.split(F.lower(strip_whitespace("phrase")), f"{WS}+", -1)
    parsed = (
        search_terms.select("line_no", words.alias("words"))
        .where(F.size("words") > 0)
        .where(F.element_at("words", 1) != F.lit(""))
        .withColumn("phrase", F.array_join("words", " "))
    )
    return (
        parsed.groupBy("phrase")
        .agg(F.min_by(F.struct("line_no", "words"), "line_no").alias("first"))
        .select(
            F.col("first.line_no").cast("int").alias("line_no"),
            "phrase",
            F.col("first.words").alias("words"),
            F.size("first.words").cast("int").alias("n_words"),
        )
    )


def read_search_terms(spark: SparkSession, path: str) -> DataFrame:
    """A search list file, one phrase per line, as (line_no, phrase) rows in file order."""
    return _numbered_lines(spark, path).withColumnRenamed("line", "phrase")


def split_rule_lines(rule_lines: DataFrame) -> DataFrame:
    """Raw rule lines (rule_set, line_no, line) to (rule_set, rule_id, pattern, tag).

    A line is split at its last '@': the pattern is everything before it and is never trimmed,
    the tag everything after it. Lines without '@' (including empty lines) are dropped. The rule
    id is the line number, so ids follow file order within a rule set.
    """
    tag = F.substring_index("line", RULE_DELIMITER, -1)
    pattern = F.expr("substring(line, 1, length(line) - length(substring_index(line, '@', -1)) - 1)")
    return (
        rule_lines.where(F.instr("line", RULE_DELIMITER) > 0)
        .select(
            "rule_set",
            F.col("line_no").cast("int").alias("rule_id"),
            pattern.alias("pattern"),
            tag.alias("tag"),
        )
        .dropDuplicates(["rule_set", "rule_id"])
    )


def read_rule_lines(spark: SparkSession, path: str, rule_set: str) -> DataFrame:
    """A rule file of 'pattern@tag' lines as (rule_set, line_no, line) rows in file order."""
    return _numbered_lines(spark, path).select(F.lit(rule_set).alias("rule_set"), "line_no", "line")


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    # One small file: read it whole so that line numbers follow the file, then number lines.
    lines = F.split("value", "\r?\n", -1)
    exploded = spark.read.text(path, wholetext=True).select(
        F.posexplode(lines).alias("pos", "line"), F.size(lines).alias("n")
    )
    # A trailing newline leaves one empty last element that is not a line of the file.
    return exploded.where(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == ""))).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


@dataclass(frozen=True)
class Rule:
    rule_id: int
    pattern: str
    tag: str


@dataclass(frozen=True)
class RuleBook:
    """Mention and exclusion rules in rule-id order, ready to be compiled into expressions."""

    mention: tuple[Rule, ...]
    exclusion: tuple[Rule, ...]


def load_rule_book(rules: DataFrame) -> RuleBook:
    """Collect the parsed rules (configuration) into a ``RuleBook``."""
    rows = rules.select("rule_set", "rule_id", "pattern", "tag").collect()
    by_set: dict[str, list[Rule]] = {"mention": [], "exclusion": []}
    for r in rows:
        by_set.setdefault(r["rule_set"], []).append(Rule(int(r["rule_id"]), r["pattern"], r["tag"]))
    return RuleBook(
        mention=tuple(sorted(by_set["mention"], key=lambda r: r.rule_id)),
        exclusion=tuple(sorted(by_set["exclusion"], key=lambda r: r.rule_id)),
    )
