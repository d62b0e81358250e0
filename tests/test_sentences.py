import os
import random

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from mentionflow.operators.sentences import split_sentences
from tests import brute
from tests.helpers import notes_df


def sentences(spark, texts):
    rows = split_sentences(notes_df(spark, texts)).collect()
    out = {}
    for r in rows:
        out.setdefault(r.doc_id, []).append((r.sent_num, r.sent_start, r.sent_end, r.sentence))
    return {k: sorted(v) for k, v in out.items()}


def expected(texts):
    return {
        i + 1: [(n, a, b, s) for n, (a, b, s) in enumerate(brute.split_sentences(t))]
        for i, t in enumerate(texts)
        if brute.split_sentences(t)
    }


def test_blank_line_blocks_and_single_line_breaks(spark):
    got = sentences(spark, ["a\n\nb\r\n \r\nc\nd"])[1]
    assert [s for *_, s in got] == ["a", "b", "c\nd"]


def test_forced_split_without_whitespace(spark):
    got = sentences(spark, ["x" * 450])[1]
    assert [len(s) for *_, s in got] == [200, 200, 50]
    assert [(a, b) for _, a, b, _ in got] == [(0, 199), (200, 399), (400, 449)]


def test_forced_split_at_last_whitespace_within_limit(spark):
    text = "a" * 150 + " " + "b" * 100
    got = sentences(spark, [text])[1]
    assert [s for *_, s in got] == ["a" * 150, "b" * 100]


def test_abbreviations_do_not_end_sentences(spark):
    got = sentences(spark, ["Dr. Oak saw MRS. Ash, e.g. here. Items. Next one!"])[1]
    assert [s for *_, s in got] == ["Dr. Oak saw MRS. Ash, e.g. here.", "Items.", "Next one!"]


def test_code_point_offsets_and_no_break_spaces(spark):
    text = "😀 An oak. \xa0 Second one."
    got = sentences(spark, [text])[1]
    assert got == [(0, 0, 8, "😀 An oak."), (1, 12, 22, "Second one.")]
    assert [text[a:b + 1] for _, a, b, _ in got] == ["😀 An oak.", "Second one."]


def test_null_empty_and_blank_notes_have_no_sentences(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " \n\t ")], "doc_id bigint, text string")
    assert split_sentences(df).count() == 0


def test_repeated_note_rows_count_once(spark):
    df = spark.createDataFrame([(7, "One. Two."), (7, "One. Two.")], "doc_id bigint, text string")
    assert split_sentences(df).count() == 2


ALPHABET = ["a", "b", "Dr", "e.g", " ", "  ", "\n", "\r\n", "\t", "\xa0", ".", "!", "?", "😀", "x" * 120]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=80).map("".join), min_size=20, max_size=40))
def test_matches_plain_statement_of_the_rules(spark, texts):
    assert sentences(spark, texts) == expected(texts)


def test_laws_on_delivered_notes(spark, sf001):
    path = os.path.join(sf001, "notes.parquet")
    table = pq.read_table(path, columns=["doc_id", "text"]).to_pandas().drop_duplicates("doc_id")
    sample = random.Random(7).sample(list(table.itertuples(index=False)), 60)
    texts = {d: t for d, t in sample}
    df = notes_df(spark, [t for t in texts.values()], 0)
    ids = list(texts)
    rows = split_sentences(df).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    for idx, text in enumerate(texts.values()):
        got = sorted(by_doc.get(idx, []), key=lambda r: r.sent_num)
        assert [(r.sent_start, r.sent_end, r.sentence) for r in got] == brute.split_sentences(text or ""), ids[idx]
        for prev, cur in zip(got, got[1:]):
            assert prev.sent_end < cur.sent_start
        assert all(len(r.sentence) <= 200 for r in got)
        covered = "".join(r.sentence for r in got)
        assert sorted(c for c in covered if not c.isspace()) == sorted(c for c in (text or "") if not c.isspace())


def test_cut_may_use_the_whitespace_after_the_limit(spark):
    text = "a" * 200 + " " + "b" * 10
    literal = [s for *_, s in sentences(spark, [text])[1]]
    assert literal == ["a" * 200, "b" * 10]
    text = "a" * 150 + " " + "c" * 49 + " " + "b" * 10
    df = notes_df(spark, [text])
    inclusive = [r.sentence for r in split_sentences(df, cut_after_limit=True).orderBy("sent_num").collect()]
    assert inclusive == ["a" * 150 + " " + "c" * 49, "b" * 10]
    assert [s for *_, s in sentences(spark, [text])[1]] == ["a" * 150, "c" * 49 + " " + "b" * 10]
    assert [s for *_, s in brute.split_sentences(text, cut_after_limit=True)] == inclusive
