import os
import re

import pyarrow.parquet as pq
import pytest

from mentionflow.plans.extraction import MentionExtraction
from mentionflow.schemas import INSTANCE_ANNOTATION
from mentionflow.sources.files import read_csv
from mentionflow.sources.lists import parse_search_terms, read_rule_lines, read_search_terms, split_rule_lines
from tests import brute


def test_search_list_and_rule_files(spark, tmp_path):
    terms = tmp_path / "terms.txt"
    terms.write_text("Veloran\n\n  tashik   Islands\t\nveloran\n")
    parsed = parse_search_terms(read_search_terms(spark, str(terms))).collect()
    assert sorted((r.line_no, r.phrase) for r in parsed) == [(1, "veloran"), (3, "tashik islands")]
    rules = tmp_path / "rules.txt"
    rules.write_text("(?i)\\boak\\b@tree\n\noak clinic @facility name\nno delimiter\n")
    split = split_rule_lines(read_rule_lines(spark, str(rules), "mention")).collect()
    assert sorted((r.rule_id, r.pattern, r.tag) for r in split) == [
        (1, "(?i)\\boak\\b", "tree"), (3, "oak clinic ", "facility name")
    ]


def test_csv_with_quotes_and_newlines_and_missing_file(spark, tmp_path):
    path = tmp_path / "ann.csv"
    # made-up annotation export for the test
    path.write_text('instance_id,annotator,annotated_prediction,affirmed,comment\n'
                    'a_1_2,rev,Patient,1,"multi\nline, ""quoted"""\n')
    rows = read_csv(spark, str(path), INSTANCE_ANNOTATION).collect()
    assert rows[0].comment == 'multi\nline, "quoted"'
    empty = read_csv(spark, str(tmp_path / "missing.csv"), INSTANCE_ANNOTATION, missing_ok=True)
    assert empty.count() == 0 and empty.schema == INSTANCE_ANNOTATION


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rule_matches_equal_a_plain_find_all(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    notes = spark.read.parquet(os.path.join(tables_dir, "notes.parquet"))
    lines = spark.read.parquet(os.path.join(tables_dir, "rule_lines.parquet"))
    ex = MentionExtraction(notes, lines)
    got = {(r.doc_id, r.rule_id, r.span_start, r.span_end, r.matched_text) for r in ex.rule_matches().collect()}
    table = pq.read_table(os.path.join(tables_dir, "notes.parquet"), columns=["doc_id", "text"]).to_pandas()
    texts = dict(zip(table.doc_id, table.text))
    rules = [r for r in ex.book.mention if r.rule_id not in ex.invalid_rules]
    want = set()
    for doc, text in texts.items():
        if text is None:
            continue
        for a, _, sentence in brute.split_sentences(text):
            for r in rules:
                for m in re.finditer(r.pattern, sentence):
                    want.add((doc, r.rule_id, a + m.start(), a + m.end() - 1, m.group()))
    assert got == want
    for doc, _, s, e, t in got:
        assert texts[doc][s:e + 1] == t
