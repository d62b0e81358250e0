"""The extraction transform: notes to categorised mentions with context and exclusion flags.

Stages (all lazy DataFrame plans):

    notes -> those that hold a word some rule needs      (one search of the text)
          -> one row per doc_id (hash partitioned by doc_id)
          -> sentences with their context window        (one window per note, no shuffle)
          -> sentences where some rule matches           (checkpointed: small, reused)
          -> valid rules (no zero-length match anywhere) (tiny aggregate of the checkpoint)
          -> mentions, one per note and span             (array ops inside the sentence row)
          -> context, marker context, normalised term
          -> exclusion flags                             (first matching exclusion rule)
          -> categories                                  (broadcast dimension, size-checked)

The only shuffle of note text is the first one. The checkpoint holds only sentences with
matches, so it is a small fraction of the text, and it cuts the lineage for the later stages.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.operators import context as ctx
from mentionflow.operators.categories import map_categories
from mentionflow.operators.exclusions import flag_exclusions
from mentionflow.operators.matching import (
    RuleGuards,
    candidate_sentences,
    dedupe_spans,
    invalid_rule_ids,
    rule_matches,
    rules_with_empty_match,
    uncompilable_rules,
    zero_length_suspects,
)
from mentionflow.operators.rule_words import may_match_empty
from mentionflow.operators.sentences import MAX_SENTENCE_LEN, distinct_notes, sentence_frame
from mentionflow.session import materialize
from mentionflow.sources.lists import RuleBook, load_rule_book, split_rule_lines

CONTEXT_RADIUS = 2

EXTRACT_COLUMNS = (
    "instance_id", "doc_id", "matched_term", "norm_term", "span_start", "span_end",
    "excluded_term", "excluded_category", "marker_context", "category1", "category2", "partial",
)


def invalid_mention_rules(notes: DataFrame, rule_lines: DataFrame) -> set[int]:
    """Ids of mention rules that match empty text in any sentence of any note.

    Reads texts only for rules whose pattern allows an empty match, and shuffles none. Jobs that extract
    from parts of the notes decide this first, so that every part is matched with the same rules.
    """
    spark = notes.sparkSession
    rules = load_rule_book(split_rule_lines(rule_lines)).mention
    broken = uncompilable_rules(spark, rules)
    sentences = sentence_frame(notes.select("doc_id", "text").where(F.col("text").isNotNull())).select("sentence")
    return rules_with_empty_match(sentences, tuple(r for r in rules if r.rule_id not in broken))


class MentionExtraction:
    """Builds and shares the stages of one extraction over a notes DataFrame.

    ``notes`` needs doc_id and text; repeated rows of a doc_id must be copies. ``rule_lines``
    holds raw rule lines (rule_set, line_no, line). Which mention rules are invalid is decided on
    these notes, unless ``invalid_rules`` names them.
    """

    def __init__(
        self,
        notes: DataFrame,
        rule_lines: DataFrame,
        max_len: int = MAX_SENTENCE_LEN,
        radius: int = CONTEXT_RADIUS,
        partitions: int | None = None,
        invalid_rules: Collection[int] | None = None,
    ):
        self.notes = notes
        self.rules = split_rule_lines(rule_lines)
        book = load_rule_book(self.rules)
        spark = notes.sparkSession
        self.broken = {
            "mention": uncompilable_rules(spark, book.mention),
            "exclusion": uncompilable_rules(spark, book.exclusion),
        }
        self.decided = None if invalid_rules is None else set(invalid_rules)
        unused = self.broken["mention"] | (self.decided or set())
        self.book = RuleBook(
            mention=tuple(r for r in book.mention if r.rule_id not in unused),
            exclusion=tuple(r for r in book.exclusion if r.rule_id not in self.broken["exclusion"]),
        )
        self.max_len = max_len
        self.radius = radius
        self.partitions = partitions

    @cached_property
    def sentences(self) -> DataFrame:
        return self._sentences(self.notes)

    def _sentences(self, notes: DataFrame) -> DataFrame:
        return sentence_frame(distinct_notes(notes, self.partitions), max_len=self.max_len, radius=self.radius)

    @cached_property
    def _materialized(self) -> tuple[DataFrame, set[int]]:
        rules, invalid = self.book.mention, self.decided or set()
        suspects = zero_length_suspects(self.notes.sparkSession, rules)
        if self.decided is None and suspects:
            # Mostly the first sentence settles it; then these rules need not be tried on all others.
            texts = sentence_frame(self.notes.select("doc_id", "text").where(F.col("text").isNotNull()), max_len=self.max_len)
            invalid = rules_with_empty_match(texts.select("sentence"), tuple(r for r in rules if r.rule_id in suspects))
        rules, suspects = tuple(r for r in rules if r.rule_id not in invalid), suspects - invalid
        notes = self.notes if suspects else self.notes.where(RuleGuards(rules).any_in_note(F.col("text")))
        cand, observation = candidate_sentences(self._sentences(notes), rules, suspects)
        stored = materialize(
            cand.select("doc_id", "sent_num", "sent_start", "sentence", "window", "rule_hits"),
            "candidate-sentences",
        )
        if self.decided is None and any(may_match_empty(r.pattern) for r in rules):
            invalid = invalid | invalid_rule_ids(observation)
        return stored, invalid

    @property
    def candidates(self) -> DataFrame:
        """Sentences with located matches (stored once in the shared checkpoint folder)."""
        return self._materialized[0]

    @property
    def invalid_rules(self) -> set[int]:
        """Mention rules with a zero-length match somewhere: as given, or observed while storing candidates."""
        return self._materialized[1]

    def parsed_rules(self) -> DataFrame:
        """Rules with ``valid``: false for a mention rule with a zero-length match, and for any
        rule whose pattern does not compile."""
        bad = sorted(self.invalid_rules | self.broken["mention"])
        broken = sorted(self.broken["exclusion"])
        invalid = F.lit(False)
        if bad:
            invalid = invalid | ((F.col("rule_set") == "mention") & F.col("rule_id").isin(bad))
        if broken:
            invalid = invalid | ((F.col("rule_set") == "exclusion") & F.col("rule_id").isin(broken))
        return self.rules.select("rule_set", "rule_id", "pattern", "tag", (~invalid).alias("valid"))

    def rule_matches(self) -> DataFrame:
        return rule_matches(self.candidates, self.invalid_rules)

    @cached_property
    def mentions(self) -> DataFrame:
        """dedupe_spans columns plus sent_start, sentence and window."""
        return dedupe_spans(self.candidates, self.invalid_rules)

    def contexts(self) -> DataFrame:
        return ctx.with_contexts(self.mentions)

    def flagged(self) -> DataFrame:
        return flag_exclusions(self.contexts(), self.book.exclusion)

    def extract(self, term_categories: DataFrame) -> DataFrame:
        """Categorised mentions with context and exclusion flags (no scoring)."""
        mentions = self.flagged().select(
            "instance_id", "doc_id", "matched_term", "norm_term", "span_start", "span_end",
            "marker_context", "context", "excluded_term", "excluded_category",
        )
        return map_categories(mentions, term_categories).select(*EXTRACT_COLUMNS)
