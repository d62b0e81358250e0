"""Phrase collocations against exact counting, on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mentionflow.llm.collocations import Summary, collocations

SCHEMA = "doc_id long, text string, lang string"


def counted_plainly(rows, least, longest, top, percent=80):
    """The result of :func:`collocations` from exact counts of all word sequences."""
    found, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found.update((lang, tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    phrases = {x: a for x, a in found.items() if a >= least and len(x[1]) > 1}
    ranked = []
    for (lang, words), a in phrases.items():
        inside = [b for (other, longer), b in phrases.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= percent * a for b in inside):
            continue
        sides = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(sides))
        ranked.append((lang, -score, -a, " ".join(words).encode(), left, right))
    places, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(ranked):
        places[lang] += 1
        if places[lang] <= top:
            out.append((lang, places[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def made_up(n, seed=0):
    rng = random.Random(seed)
    words = ["The", "the", "cat", "sat", "on", "a", "mat", "É", "é", "日本", "x\x1cy", "\xa0", "new york", "new\tyork city", "end.", "so,", "why?\n", "b\x0bc"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 30))), rng.choice(["en", "de", None, ""])) for i in range(n)]
    return rows + [(None, None, None), (1, "", "en"), (1, "...", "xx"), (2, "same " * 500, "de")] + [(9, "copied text of five words", "en")] * 40


@pytest.mark.parametrize("least,top", [(3, 2000), (5, 7)])
def test_equals_exact_counts(spark, least, top):
    rows = made_up(300)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumns({c: F.lit("mine") for c in ("phrase", "words", "n", "part", "score")})
    found = collocations(df, least=least, top=top).orderBy("lang", "rank").collect()
    assert [tuple(x) for x in found] == sorted(counted_plainly(rows, least, 4, top))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(0)
    keys = np.concatenate([np.repeat(np.arange(50), 30), rng.integers(100, 40_000, 20_000), np.full(9_000, 99_999)]).astype(np.uint64)
    rng.shuffle(keys)
    summary = Summary(len(keys) // 30 + 1)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
    assert summary.lost < 30 and len(summary.keys) <= summary.capacity
    assert set(range(50)) | {99_999} <= set(summary.frequent(30).tolist())
