"""Which rules match empty text, and texts that need no closer look. Patterns and notes are made up for the test."""

from pyspark.sql import functions as F

from mentionflow.operators import matching
from mentionflow.operators.matching import RuleGuards, rules_with_empty_match
from mentionflow.operators.rule_words import may_match_empty
from mentionflow.plans.extraction import MentionExtraction
from mentionflow.sources.lists import Rule
from tests.helpers import notes_df, rule_lines_df


def test_patterns_that_allow_an_empty_match():
    cases = {
        r"(?i)\boaks?\b": False, r"(?i)\b(oak)?\b": True, r"(?=oak)": True, r"(?<!dr\.\s)\boak": False, r"oak|\b": True,
        r"(a?)\1": True, r"\p{L}": True, r"\b{g}": True, r"(oak){0,2}": True, r"": True, r"[oO]ak+": False,
    }
    assert {p: may_match_empty(p) for p in cases} == cases


def test_only_rules_that_allow_an_empty_match_are_tried(spark, monkeypatch):
    tried = []
    plain = matching._has_empty_match
    monkeypatch.setattr(matching, "_has_empty_match", lambda s, r: tried.append(r.rule_id) or plain(s, r))
    rules = tuple(Rule(i, p, "t") for i, p in enumerate((r"\boak\b", r"(?=elm)|oak", r"(?=fir)|oak", r"\b(oak)?\b"), 1))
    sentences = spark.createDataFrame([("An oak.",), ("An elm.",)], "sentence string")
    assert rules_with_empty_match(sentences, rules) == {2, 4}
    assert 1 not in tried


def test_notes_without_a_needed_word_are_left_out_early(spark):
    notes = notes_df(spark, ["An OAK grew.", "A pine. Then an elm.", "Nothing here.", None])
    rules = (Rule(1, r"(?i)\boak\b", "t"), Rule(2, r"elm\b", "t"))
    kept = notes.where(RuleGuards(rules).any_in_note(F.col("text")))
    assert {x.doc_id for x in kept.collect()} == {1, 2}
    free = RuleGuards((*rules, Rule(3, r"^[A-Z]", "t")))
    assert notes.where(free.any_in_note(F.col("text"))).count() == 4
    found = MentionExtraction(notes, rule_lines_df(spark, (r"(?i)\boak\b@t", r"elm\b@t", r"\b(x)?\b@broken")))
    assert {(x.doc_id, x.sent_num, x.matched_term) for x in found.mentions.collect()} == {(1, 0, "OAK"), (2, 1, "elm")}
    assert found.invalid_rules == {3}
