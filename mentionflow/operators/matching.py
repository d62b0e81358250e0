"""Rule matching inside sentences, and de-duplication of equal spans.

Every mention rule is a Java regular expression applied on its own to each sentence (one
alternation would lose overlapping matches). Patterns are literals in one projection, so each
compiles once per task. Cheap guards avoid the expensive calls. One search for the words that rules
can't match without says which rules are possible in a sentence (``rule_words``); each of these is tried
with ``rlike``, and only then ``regexp_extract_all`` gives positions. Rules that need no word share one
combined ``rlike``.

Positions come from matching ``((?s:.*?))(?:rule)``: group 1 is the text skipped before each
match, so the running sum of the match lengths gives every match's offset, also for repeated,
adjacent and lookbehind-guarded matches. A rule that yields a zero-length match anywhere is
invalid; its matches are recognisable in the same pass, so validity costs no second scan.
"""

from __future__ import annotations

import logging
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mentionflow.functions.text import collapse_whitespace, instance_id
from mentionflow.operators.rule_words import any_word, may_match_empty, required_words, rules_by_word
from mentionflow.sources.lists import Rule

log = logging.getLogger(__name__)

_HIT = "struct<start:int,end:int,text:string>"


def _positions(full: Column, skipped: Column) -> Column:
    """Matches with sentence offsets from the (skipped + match, skipped) pairs of one rule."""
    pieces = F.zip_with(
        full, skipped,
        lambda f, s: F.struct(F.length(s).alias("skip"), F.length(f).alias("len"), f.alias("full")),
    )
    init = F.struct(F.lit(0).alias("pos"), F.array().cast(f"array<{_HIT}>").alias("out"))
    return F.aggregate(
        pieces,
        init,
        lambda acc, p: F.struct(
            (acc["pos"] + p["len"]).alias("pos"),
            F.array_append(
                acc["out"],
                F.struct(
                    (acc["pos"] + p["skip"]).cast("int").alias("start"),
                    (acc["pos"] + p["len"] - 1).cast("int").alias("end"),
                    F.substring(p["full"], p["skip"] + 1, p["len"]).alias("text"),
                ),
            ).alias("out"),
        ),
        lambda acc: acc["out"],
    )


def _has_backreference(pattern: str) -> bool:
    return re.search(r"\\[1-9]|\\k<", pattern) is not None


def any_rule_pattern(rules: tuple[Rule, ...]) -> str | None:
    """One alternation of all rules, usable as a pre-filter; None when it would be unsafe.

    Numbered references would mean other groups in it, and group names might repeat.
    """
    if not rules or any(_has_backreference(r.pattern) or re.search(r"\(\?<[A-Za-z]", r.pattern) for r in rules):
        return None
    return "|".join(f"(?:{r.pattern})" for r in rules)


# Short strings on which a rule is tried before a run: a rule with a zero-length match here would
# let nearly every sentence through the combined pre-filter, so it is evaluated on its own.
ZERO_LENGTH_PROBES = ("", "a", "a b", "ab. Cd", "1 2")

_RULE_HITS = f"array<struct<rule_id:int,tag:string,has_empty:boolean,hits:array<{_HIT}>>>"


def uncompilable_rules(spark, rules: tuple[Rule, ...]) -> set[int]:
    """Ids of rules whose pattern Java cannot compile (one tiny query; per rule only on error)."""
    def compiles(group) -> bool:
        try:
            spark.range(1).select(*[F.lit("").rlike(r.pattern) for r in group]).collect()
            return True
        except (PySparkException, Py4JJavaError) as err:
            log.debug("pattern check failed: %s", err)
            return False

    if not rules or compiles(rules):
        return set()
    bad = {r.rule_id for r in rules if not compiles((r,))}
    if bad:
        log.warning("ignoring rules that do not compile: %s", sorted(bad))
    return bad


def zero_length_suspects(spark, rules: tuple[Rule, ...]) -> set[int]:
    """Ids of rules that yield a zero-length match on the probe strings (one tiny query)."""
    if not rules:
        return set()
    probes = F.array(*[F.lit(p) for p in ZERO_LENGTH_PROBES])
    exprs = [
        F.exists(probes, _probe_has_empty(r.pattern)).alias(str(r.rule_id)) for r in rules
    ]
    row = spark.range(1).select(*exprs).first().asDict()
    return {int(k) for k, v in row.items() if v}


def _probe_has_empty(pattern: str):
    return lambda x: F.array_contains(F.regexp_extract_all(x, F.lit(pattern), 0), F.lit(""))


def _pieces(sentence: Column, rule: Rule) -> Column:
    """(rule_id, tag, full, skipped) of one rule in a sentence it matches: each match with the text skipped before it."""
    if _has_backreference(rule.pattern):  # the rule's groups must keep their numbers
        texts = F.regexp_extract_all(sentence, F.lit(rule.pattern), 0)
        skipped = F.slice(F.split(sentence, rule.pattern, -1), F.lit(1), F.size(texts))
        full = F.zip_with(skipped, texts, lambda gap, hit: F.concat(gap, hit))
    else:
        wrapped = "((?s:.*?))(?:" + rule.pattern + ")"
        full = F.regexp_extract_all(sentence, F.lit(wrapped), 0)
        skipped = F.regexp_extract_all(sentence, F.lit(wrapped), 1)
    return F.struct(
        F.lit(rule.rule_id).cast("int").alias("rule_id"),
        F.lit(rule.tag).alias("tag"),
        full.alias("full"),
        skipped.alias("skipped"),
    )


def _located(pieces: Column) -> Column:
    """(rule_id, tag, has_empty, hits) from the pieces of a rule."""
    full, skipped = pieces["full"], pieces["skipped"]
    has_empty = F.exists(
        F.zip_with(full, skipped, lambda f, s: F.length(f) == F.length(s)), lambda e: e
    )
    return F.struct(
        pieces["rule_id"].alias("rule_id"),
        pieces["tag"].alias("tag"),
        has_empty.alias("has_empty"),
        F.when(has_empty, F.array().cast(f"array<{_HIT}>"))
        .otherwise(_positions(full, skipped))
        .alias("hits"),
    )


def _suspect(sentence: Column, rule: Rule) -> Column:
    """Like ``_located`` for a rule that may match the empty string. When its first match is
    already empty (the common case for such a rule) one search settles the sentence; otherwise
    a linear find-all decides before any positions are computed."""
    matched = sentence.rlike(rule.pattern)
    first = F.regexp_extract(sentence, rule.pattern, 0)
    texts = F.regexp_extract_all(sentence, F.lit(rule.pattern), 0)
    empty_hit = F.struct(
        F.lit(rule.rule_id).cast("int").alias("rule_id"),
        F.lit(rule.tag).alias("tag"),
        F.lit(True).alias("has_empty"),
        F.array().cast(f"array<{_HIT}>").alias("hits"),
    )
    return (
        F.when(matched & (first == ""), empty_hit)
        .when(matched & F.array_contains(texts, F.lit("")), empty_hit)
        .when(matched, _located(_pieces(sentence, rule)))
    )


def possible_rules(sentence: Column, required: dict[int, set[str]]) -> Column:
    """Ids of the rules of which ``sentence`` holds a required word."""
    by_word = rules_by_word(required)
    tree = any_word(set(by_word))
    ids = F.create_map(*(x for word, rules in by_word.items() for x in (F.lit(word), F.array(*map(F.lit, rules)))))
    words = F.array_distinct(F.regexp_extract_all(F.lower(sentence), F.lit(f"(?=({tree}))"), 1))
    found = F.flatten(F.transform(words, lambda word: F.element_at(ids, word)))
    return F.when(F.lower(sentence).rlike(tree), found).otherwise(F.array().cast("array<int>"))


class RuleGuards:
    """Tells from a sentence, cheaply, which of ``rules`` may match it.

    ``possible`` is a column to be computed once for each sentence; the other methods refer to it
    by ``name``.
    """

    def __init__(self, rules: tuple[Rule, ...], name: str = "_possible"):
        words = {r.rule_id: required_words(r.pattern) for r in rules}
        self.required = {rule: own for rule, own in words.items() if own}
        self.free = tuple(r for r in rules if r.rule_id not in self.required)
        self.combined, self.name = any_rule_pattern(self.free), name

    def possible(self, sentence: Column) -> Column:
        return possible_rules(sentence, self.required) if self.required else F.array().cast("array<int>")

    def any_in_note(self, text: Column) -> Column:
        """False only where no sentence of ``text`` has a match. A rule that needs no word may match in any note."""
        return F.lit(True) if self.free or not self.required else F.lower(text).rlike(any_word(set(rules_by_word(self.required))))

    def any_rule(self, sentence: Column) -> Column:
        """False only where no rule matches."""
        free = F.lit(False) if not self.free else F.lit(True) if self.combined is None else sentence.rlike(self.combined)
        return (F.size(self.name) > 0) | free

    def matches(self, sentence: Column, rule: Rule) -> Column:
        matched = sentence.rlike(rule.pattern)
        return F.array_contains(self.name, F.lit(rule.rule_id)) & matched if rule.rule_id in self.required else matched


def rule_hits(sentence: Column, rules: tuple[Rule, ...], guards: RuleGuards, suspects: set[int] = frozenset()) -> Column:
    """Array of (rule_id, tag, has_empty, hits) for the rules that match ``sentence``.

    ``has_empty`` marks a zero-length match in this sentence; such a rule is invalid everywhere,
    so its hits are not located (which would cost one entry per word boundary). Regular rules sit
    behind ``guards``; ``suspects`` are tried on every sentence.
    """
    regular = tuple(r for r in rules if r.rule_id not in suspects)
    odd = tuple(r for r in rules if r.rule_id in suspects)
    empty = F.array().cast(_RULE_HITS)
    parts = []
    if regular:
        found = F.filter(F.array(*[F.when(guards.matches(sentence, r), _pieces(sentence, r)) for r in regular]), lambda x: x.isNotNull())
        parts.append(F.when(guards.any_rule(sentence), F.transform(found, _located)).otherwise(empty))
    if odd:
        parts.append(F.filter(F.array(*[_suspect(sentence, r) for r in odd]), lambda x: x.isNotNull()))
    if not parts:
        return empty
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def candidate_sentences(
    sentences: DataFrame, rules: tuple[Rule, ...], suspects: set[int] = frozenset()
) -> tuple[DataFrame, Observation]:
    """Sentences with at least one located match, and an observation of rules with empty matches.

    The observation is filled by the first action on the returned frame, over every sentence
    that any rule matches; ``invalid_rule_ids`` reads it. Without suspect rules, sentences that
    no rule can match are dropped before anything else is computed.
    """
    sentence = F.col("sentence")
    guards = RuleGuards(tuple(r for r in rules if r.rule_id not in suspects))
    out = sentences.withColumn(guards.name, guards.possible(sentence))
    if not suspects:
        out = out.where(guards.any_rule(sentence))
    out = out.withColumn("rule_hits", rule_hits(sentence, rules, guards, suspects)).drop(guards.name)
    # Ids of rules with an empty match in this sentence; the per-rule flags below are then plain
    # (code-generated) array lookups rather than one lambda per rule.
    out = out.withColumn(
        "_empty_ids",
        F.transform(F.filter("rule_hits", lambda x: x["has_empty"]), lambda x: x["rule_id"]),
    )
    observation = Observation("zero_length_rules")
    flags = [
        F.max(F.array_contains("_empty_ids", F.lit(r.rule_id))).alias(str(r.rule_id)) for r in rules
    ] or [F.count(F.lit(1)).alias("rows")]
    out = out.observe(observation, *flags).drop("_empty_ids")
    located = F.exists("rule_hits", lambda x: F.size(x["hits"]) > 0)
    return out.where(located), observation


def invalid_rule_ids(observation: Observation) -> set[int]:
    """Rules that yielded a zero-length match in some sentence, from the observed flags."""
    return {int(k) for k, v in observation.get.items() if k.isdigit() and v}


def rules_with_empty_match(sentences: DataFrame, rules: tuple[Rule, ...]) -> set[int]:
    """Ids of rules with a zero-length match in any ``sentence``.

    Only rules whose pattern allows an empty match are tried, and each only until a sentence shows one.
    Sentences are all gone through only if such a rule has no empty match in any of them.
    """
    sentence, found = F.col("sentence"), set()
    while rest := [r for r in rules if r.rule_id not in found and may_match_empty(r.pattern)]:
        empty = F.array(*[F.when(_has_empty_match(sentence, r), F.lit(r.rule_id)) for r in rest])
        shown = sentences.select(F.array_compact(empty).alias("ids")).where(F.size("ids") > 0).first()
        if shown is None:
            break
        found.update(shown["ids"])
    return found


def _has_empty_match(sentence: Column, rule: Rule) -> Column:
    first = F.regexp_extract(sentence, rule.pattern, 0)
    every = F.regexp_extract_all(sentence, F.lit(rule.pattern), 0)
    return sentence.rlike(rule.pattern) & ((first == "") | F.array_contains(every, F.lit("")))


def _valid(rule_hits_col: Column, invalid: set[int]) -> Column:
    if not invalid:
        return rule_hits_col
    bad = F.array(*[F.lit(i) for i in sorted(invalid)])
    return F.filter(rule_hits_col, lambda r: ~F.array_contains(bad, r["rule_id"]))


def rule_matches(candidates: DataFrame, invalid: set[int]) -> DataFrame:
    """One row per valid rule and match: doc_id, sent_num, rule_id, tag, span, matched_text."""
    per_rule = candidates.select(
        "doc_id", "sent_num", "sent_start",
        F.explode(_valid(F.col("rule_hits"), invalid)).alias("r"),
    )
    return per_rule.select(
        "doc_id", "sent_num",
        F.col("r.rule_id").alias("rule_id"),
        F.col("r.tag").alias("tag"),
        F.explode("r.hits").alias("h"),
        "sent_start",
    ).select(
        "doc_id", "sent_num", "rule_id", "tag",
        (F.col("sent_start") + F.col("h.start")).cast("int").alias("span_start"),
        (F.col("sent_start") + F.col("h.end")).cast("int").alias("span_end"),
        F.col("h.text").alias("matched_text"),
    )


def _distinct_spans(rule_hits_col: Column) -> Column:
    flat = F.flatten(
        F.transform(
            rule_hits_col,
            lambda r: F.transform(
                r["hits"],
                lambda h: F.struct(
                    h["start"].alias("start"), h["end"].alias("end"),
                    r["rule_id"].alias("rule_id"), r["tag"].alias("tag"), h["text"].alias("text"),
                ),
            ),
        )
    )
    ordered = F.array_sort(flat)  # by start, end, then lowest rule_id first
    return F.filter(
        ordered,
        lambda x, i: F.when(i == 0, F.lit(True)).otherwise(
            (F.element_at(ordered, i)["start"] != x["start"])
            | (F.element_at(ordered, i)["end"] != x["end"])
        ),
    )


def dedupe_spans(candidates: DataFrame, invalid: set[int]) -> DataFrame:
    """One mention per note and exact span, carrying the lowest rule id and its tag.

    Matches never cross sentences, so equal spans always meet in one sentence row: the
    de-duplication is an array operation on that row and needs no shuffle. Extra columns of
    ``candidates`` (such as the context ``window``) are carried along.
    """
    extra = [c for c in candidates.columns if c not in ("rule_hits",)]
    spans = candidates.select(*extra, F.explode(_distinct_spans(_valid(F.col("rule_hits"), invalid))).alias("m"))
    span_start = (F.col("sent_start") + F.col("m.start")).cast("int")
    span_end = (F.col("sent_start") + F.col("m.end")).cast("int")
    return spans.select(
        instance_id("doc_id", span_start, span_end).alias("instance_id"),
        "doc_id", "sent_num",
        span_start.alias("span_start"), span_end.alias("span_end"),
        collapse_whitespace("m.text", trim=True).alias("matched_term"),
        F.col("m.rule_id").alias("rule_id"), F.col("m.tag").alias("tag"),
        *[c for c in extra if c not in ("doc_id", "sent_num")],
    )
