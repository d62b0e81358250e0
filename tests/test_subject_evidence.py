"""Charts, copied mentions, search variants and adopted rules, against plain statements of what they return."""

import datetime as dt
import html
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from mentionflow.operators.charts import NOTES_AT_ONCE, highlight, subject_charts, with_highlights
from mentionflow.operators.copies import copied_mentions
from mentionflow.operators.search import search_documents, search_variants
from mentionflow.plans import incremental as inc
from mentionflow.plans.adoption import adopt_rules
from mentionflow.plans.extraction import MentionExtraction
from mentionflow.sources.lists import parse_search_terms
from tests.helpers import notes_df, rule_lines_df
from tests.test_incremental import _inputs, _paths, _scorer

DAY = dt.datetime(2024, 1, 1)
NOTES = "doc_id long, subject_id long, note_title string, entered_at timestamp, text string"


@pytest.fixture(scope="module")
def notes(spark):
    # made-up clinical-style notes for the test
    rows = [
        (1, 7, "A", DAY + dt.timedelta(2), "Born near an oak.  Likes <b> & ash-oak \U0001F600 elm."),
        (2, 7, "B", DAY, "BORN near\nan oak. Born near an oak."),
        (3, 7, "C", DAY + dt.timedelta(2), "No tree. Born  near an Oak. An elm [TERM] here"),
        (3, 7, "C", DAY + dt.timedelta(2), "No tree. Born  near an Oak. An elm [TERM] here"),
        (4, 7, "D", DAY + dt.timedelta(1), None),
        (5, 8, "E", DAY, "Born near an oak."),
        (6, 9, "F", DAY, "Nothing."),
        (7, None, "G", DAY, "Born near an oak."),
    ]
    return spark.createDataFrame(rows, NOTES)


@pytest.fixture(scope="module")
def mentions(spark, notes):
    lines = rule_lines_df(spark, (r"(?i)\b(oak|elm)\b@tree", r"(?i)ash-@wood", r"(?i)sh-oak@wood"))
    return MentionExtraction(notes, lines).mentions


def test_charts_show_all_notes_of_subjects_with_mentions(notes, mentions):
    found = {r.doc_id: r for r in subject_charts(notes, mentions).collect()}
    assert {d: (r.subject_id, r.note_no, r.n_mentions) for d, r in found.items()} == {
        2: (7, 1, 2), 4: (7, 2, 0), 1: (7, 3, 5), 3: (7, 4, 2), 5: (8, 1, 1)}
    term = '<span class="term">{}</span>'.format
    assert found[1].html == f"<pre>Born near an {term('oak')}.  Likes &lt;b&gt; &amp; {term('ash-oak')} \U0001F600 {term('elm')}.</pre>"
    assert found[4].html is None
    texts = {r.doc_id: r.text for r in notes.collect()}
    for d, r in found.items():
        if r.html:
            assert html.unescape(re.sub("<[^>]*>", "", r.html)) == texts[d]


def test_few_notes_at_a_time_become_html(spark):
    # made-up notes for the test, more than are turned into Python texts at once
    day = F.lit(DAY)
    rows = spark.range(0, 3 * NOTES_AT_ONCE + 1, numPartitions=1).select(
        "id", day.alias("entered_at"), F.when(F.col("id") % 7 > 0, F.format_string("<%d> oak", "id")).alias("text"),
        F.when(F.col("id") % 2 > 0, F.array(F.lit(0))).alias("starts"), F.when(F.col("id") % 2 > 0, F.array(F.lit(0))).alias("ends"))
    assert list(with_highlights(rows).columns) == ["id", "entered_at", "html"]
    found = {r.id: (r.entered_at, r.html) for r in with_highlights(rows).collect()}
    assert found == {i: (DAY, highlight(f"<{i}> oak", [0] * (i % 2), [0] * (i % 2)) if i % 7 else None) for i in range(3 * NOTES_AT_ONCE + 1)}


def test_copied_mentions_name_their_first_note(notes, mentions):
    found = sorted((r.doc_id, r.subject_id, r.source_doc_id, r.n_earlier) for r in copied_mentions(mentions, notes).collect())
    assert found == [(1, 7, 2, 1), (3, 7, 2, 2)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_search_variants_equal_a_comparison_of_all_tokens(spark):
    texts = ["Ondaic speaker, ONDIAC and Ondaics", "ondaic", "ondaïc ondaic\U00020000", "ondaicabc oak oaks", None, "", "ndai tamaric tamarisk", "Ondaics oddaiics", "odnaci river bank"]
    notes = notes_df(spark, texts).union(notes_df(spark, texts[:1]))
    lines = ["Ondaic ", "oak", "tamarisk", "ondaics river", "river bank", ""]
    terms = spark.createDataFrame(list(enumerate(lines, 1)), "line_no int, phrase string")
    found = {(r.variant, r.search_word): (r.distance, r.n_notes, r.n_missed) for r in search_variants(notes, parse_search_terms(terms)).collect()}

    tokens = {i: set(re.findall(r"[^\W_]+", (t or "").lower())) for i, t in enumerate(texts, 1)}
    hits = {r.doc_id for r in search_documents(notes, parse_search_terms(terms)).collect()}
    want = {}
    for v in set().union(*tokens.values()) - {"ondaic", "oak", "tamarisk"}:
        for word in ("ondaic", "tamarisk"):
            if edits(v, word) <= 2:
                held = {i for i, t in tokens.items() if v in t}
                want[v, word] = (edits(v, word), len(held), len(held - hits))
    assert found == want and {"ondaïc", "ndai", "tamaric", "ondaic\U00020000"} <= {v for v, _ in want}


def test_adopted_rules_replace_the_stored_mentions_of_ledgered_notes(spark, tmp_path):
    paths, inputs = _paths(tmp_path, spark), _inputs(spark)
    inc.run_incremental(spark, inputs, paths, "r1", _scorer, batch_size=1)
    ledger = sorted(map(str, inc.read_ledger(spark, paths.ledger).collect()))
    revised = replace(inputs, rule_lines=rule_lines_df(spark, (r"(?i)\b(elm|match)\b@word", r"(?i)\boak twice@tree")))

    def other(df):
        return df.withColumns({"prediction": F.lit("Other"), "probability": F.lit(0.5)})

    def stored():
        return sorted((r.doc_id, r.matched_term, r.prediction) for r in inc.committed_output(spark, paths).collect())

    # Note 5 was processed by an earlier run, under two batches; the batches of notes 1 and 6 lose all mentions.
    now = adopt_rules(spark, revised, paths, other)
    assert stored() == [(2, "Oak twice", "Other"), (4, "elm", "Other"), (5, "match", "Other")]
    assert {r.origin for r in now.collect()} == {"added"}
    again = adopt_rules(spark, revised, paths, _scorer)
    assert stored() == [(2, "Oak twice", "Other"), (4, "elm", "Other"), (5, "match", "Other")]
    assert {r.origin for r in again.collect()} == {"kept"}
    assert sorted(map(str, inc.read_ledger(spark, paths.ledger).collect())) == ledger


def test_notes_with_a_mention_that_cannot_be_scored_stay_as_they_were(spark, tmp_path):
    paths, inputs = _paths(tmp_path, spark), _inputs(spark)
    inc.run_incremental(spark, inputs, paths, "r1", _scorer)
    before = sorted((r.doc_id, r.matched_term) for r in inc.committed_output(spark, paths).collect())
    revised = replace(inputs, rule_lines=rule_lines_df(spark, (r"(?i)\belm\b@tree",)))
    adopt_rules(spark, revised, paths, lambda df: df.withColumns({"prediction": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")}))
    after = sorted((r.doc_id, r.matched_term) for r in inc.committed_output(spark, paths).collect())
    assert after == [x for x in before if x[0] == 4]


def test_many_small_batches_taken_over_make_few_folders(spark, tmp_path):
    paths, inputs = _paths(tmp_path, spark, with_ledger=False), _inputs(spark)
    rows = [(doc, 12, 500, "503", DAY, f"old-{doc:04d}") for doc in [5, *range(1000, 1300)]]
    inc.take_over_ledger(spark.createDataFrame(rows, inc.LEDGER), paths.ledger)
    inc.run_incremental(spark, inputs, paths, "r1", _scorer)
    ledger = sorted((r.doc_id, r.batch_id) for r in inc.read_ledger(spark, paths.ledger).collect())
    assert ledger == sorted([(r[0], r[5]) for r in rows] + [(doc, "r1-0000") for doc in (1, 2, 4, 6)])

    def stored():
        return sorted((r.doc_id, r.matched_term, r.batch_id) for r in inc.committed_output(spark, paths).collect())

    adopt_rules(spark, replace(inputs, rule_lines=rule_lines_df(spark, (r"(?i)\b(elm|match)\b@word",))), paths, _scorer)
    assert stored() == [(4, "elm", "r1-0000"), (5, "match", "old-0005")]
    adopt_rules(spark, replace(inputs, rule_lines=rule_lines_df(spark, (r"(?i)\belm\b@word",))), paths, _scorer)
    assert stored() == [(4, "elm", "r1-0000")]
    assert len({f.parent for f in tmp_path.rglob("*.parquet") if "run" not in f.parts}) < 10
