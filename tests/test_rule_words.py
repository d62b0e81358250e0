"""Words that rules need: no match may be lost by them. Patterns and sentences are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from mentionflow.operators.matching import RuleGuards
from mentionflow.operators.rule_words import any_word, letter_tree, required_words, rules_by_word
from mentionflow.sources.lists import Rule


def test_required_words_of_given_shapes():
    cases = {
        r"(?i)\bOakland\s+trees?\b": {"oakland"}, r"(?i)\b(oaks|elms)\b": {"oaks", "elms"}, r"(oaks|e)\b": None, r"(oak)?\b": None,
        r"(?:oak){2} tall birch": {" tall birch"}, r"half[- ](maple|cedar)": {"maple", "cedar"}, r"[a-z&&[^b]]oak": None, r"(?<name>oak)": None,
        r"\Qoak.\E": None, r"(?iu)oaks": None, r"ép+inette": {"inette"}, r"(?!oak)elm": {"elm"}, r"": None, r"oa|k(": None,
    }
    assert {p: required_words(p) for p in cases} == cases


def test_every_match_holds_a_required_word():
    rng = random.Random(0)

    def pattern(depth=0):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            kind = rng.randrange(7 if depth < 3 else 3)
            part = ("".join(rng.choices("abAB", k=rng.randrange(1, 5))), "[ab]", r"\b", f"({pattern(depth + 1)})?" if kind > 2 else "",
                    f"(?:{pattern(depth + 1)}|{pattern(depth + 1)})" if kind > 2 else "", f"({pattern(depth + 1)})+" if kind > 2 else "",
                    f"(?<!{rng.choice('ab')})")[kind]
            parts.append(part)
        return "".join(parts)

    told = 0
    for _ in range(3000):
        rule = rng.choice(["", "(?i)"]) + pattern()
        words = required_words(rule)
        told += words is not None
        for match in re.finditer(rule, "".join(rng.choices("abAB ", k=60))):
            assert words is None or any(w in match[0].lower() for w in words), rule
    assert told > 300


def test_letter_tree_finds_the_longest_word():
    words = {"oak", "oaks", "oakland", "elm", "a.b", "a"}
    found = re.compile(f"(?=({letter_tree(words)}))")
    assert [m[1] for m in found.finditer("oaklands oaks oa elms a.b axb")] == ["oakland", "a", "a", "oaks", "a", "a", "elm", "a.b", "a"]
    assert rules_by_word({1: {"oak"}, 2: {"oakland", "elm"}}) == {"elm": [2], "oak": [1], "oakland": [1, 2]}


def test_guards_let_every_match_through(spark):
    patterns = [r"(?i)\boak(s|land)?\b", r"(?i)oakland", r"elm|ash tree", r"[xyz]{2}", r"(?i)land\b", r"(\w)\1"]
    rules = tuple(Rule(i, p, "tag") for i, p in enumerate(patterns))
    texts = ["Oakland", "an OAK.", "elm", "Ash tree", "ash tree", "xy", "book", "", "land of oaks", "none", "İoakland"]
    guards = RuleGuards(rules)
    df = spark.createDataFrame([(t,) for t in texts], "sentence string").withColumn(guards.name, guards.possible(F.col("sentence")))
    flags = [guards.matches(F.col("sentence"), r).alias(f"with_{r.rule_id}") for r in rules]
    plain = [F.col("sentence").rlike(r.pattern).alias(f"plain_{r.rule_id}") for r in rules]
    for row in df.select("sentence", guards.any_rule(F.col("sentence")).alias("any_rule"), *flags, *plain).collect():
        want = [row[f"plain_{r.rule_id}"] for r in rules]
        assert [row[f"with_{r.rule_id}"] for r in rules] == want, row.sentence
        assert row.any_rule or not any(want)


def test_any_word_tells_places_by_their_first_characters(spark):
    words = {"oak", "oa-k", "el]m", "^sh\\", "a&&b", "é\U0001F600n"}
    texts = ["an oak", "oa-k", "xel]m", "^sh\\", "a&&b", "é\U0001F600n", "oa k elm", "", "sh"]
    pattern = any_word(words)
    assert pattern.startswith("(?=[") and any_word({"a", "oak"}).startswith("(?=[ao])") and any_word({""}) == any_word(set()) == "(?!)"
    found = spark.createDataFrame([(t,) for t in texts], "t string").where(F.col("t").rlike(pattern)).collect()
    assert {r.t for r in found} == {t for t in texts if any(w in t for w in words)}
