import re

from pyspark.sql import functions as F

from mentionflow.operators import context as ctx
from mentionflow.plans.extraction import MentionExtraction
from tests.helpers import dim_df, notes_df, rule_lines_df

OAK = r"(?i)\boak\b@tree"


def extraction(spark, texts, mention=(OAK,), exclusion=()):
    return MentionExtraction(notes_df(spark, texts), rule_lines_df(spark, mention, exclusion))


def spans(ex):
    return sorted((r.doc_id, r.span_start, r.span_end) for r in ex.mentions.collect())


def test_basic_mention_span_id_and_marker(spark):
    ex = extraction(spark, ["An oak grew."])
    row = ctx.mention_contexts(ex.mentions).collect()[0]
    assert (row.instance_id, row.span_start, row.span_end) == ("1_3_5", 3, 5)
    assert row.marker_context == "An  [TERM] oak [/TERM]  grew."
    assert row.norm_term == "oak"


def test_repeats_marked_everywhere_or_at_the_span(spark):
    ex = extraction(spark, ["oak and oaks and oak"])
    assert spans(ex) == [(1, 0, 2), (1, 17, 19)]
    marks = {r.instance_id: r for r in ctx.mark_mentions(ex.mentions).collect()}
    first = marks["1_0_2"]
    assert first.n_marked == 3
    assert first.marked_all.count("[TERM]") == 3
    assert first.marked_span == " [TERM] oak [/TERM]  and oaks and oak"
    assert marks["1_17_19"].marked_span == "oak and oaks and  [TERM] oak [/TERM] "


def test_overlapping_spans_survive_and_equal_spans_collapse(spark):
    ex = extraction(spark, ["red oak"], mention=(OAK, r"(?i)\bred\s+oak\b@tree", OAK))
    rows = sorted((r.span_start, r.span_end, r.rule_id) for r in ex.mentions.collect())
    assert rows == [(0, 6, 2), (4, 6, 1)]
    assert ex.rule_matches().count() == 3


def test_lookbehind_sees_only_the_sentence(spark):
    ex = extraction(spark, ["Dr. Oak saw an oak."], mention=(r"(?i)(?<!dr\.\s)\boak\b@tree",))
    assert spans(ex) == [(1, 15, 17)]


def test_swallowed_space_keeps_the_span_but_trims_the_term(spark):
    ex = extraction(spark, ["an oak tree"], mention=(r"oak\s*@tree",))
    row = ex.mentions.collect()[0]
    assert (row.span_start, row.span_end, row.matched_term) == (3, 6, "oak")


def test_code_point_offsets(spark):
    ex = extraction(spark, ["😀 oak"])
    assert spans(ex) == [(1, 2, 4)]


def test_context_windows_are_clipped(spark):
    text = " ".join(f"S{i} {'oak' if i in (0, 3, 6) else 'elm'}." for i in range(7))
    ex = extraction(spark, [text])
    windows = {}
    for r in ctx.context_windows(ex.mentions).collect():
        windows.setdefault(r.instance_id, []).append(r.sent_num)
    assert sorted(tuple(sorted(v)) for v in windows.values()) == [
        (0, 1, 2), (1, 2, 3, 4, 5), (4, 5, 6)
    ]


def test_exclusions_flag_without_removing(spark):
    ex = extraction(spark, ["An oak. Go to Oak Clinic."], exclusion=(r"(?i)oak clinic@facility name",))
    rows = ex.flagged().select("instance_id", "excluded_term", "excluded_category").collect()
    assert len(rows) == 2
    assert {(r.excluded_term, r.excluded_category) for r in rows} == {("Oak Clinic", "facility name")}


def test_unflagged_mentions_say_none(spark):
    ex = extraction(spark, ["An oak."], exclusion=(r"(?i)pine@x",))
    row = ex.flagged().collect()[0]
    assert (row.excluded_term, row.excluded_category) == ("None", "None")


def test_normalising_terms(spark):
    ex = extraction(spark, ["Red-Oak, grew. Then a - b came."], mention=(r"Red-Oak,@t", r"a - b@t"))
    norms = {r.matched_term: r.norm_term for r in ctx.normalize_terms(ex.mentions).collect()}
    assert norms == {"Red-Oak,": "red oak", "a - b": "a   b"}


def test_categories_left_join_repeats_and_unknown_terms(spark):
    ex = extraction(spark, ["An oak and a pine."], mention=(OAK, r"(?i)\bpine\b@tree"))
    dim = dim_df(spark, [("oak", "Tree", None, 0), ("oak", "Tree", "Quercus", 0)])
    rows = sorted(
        (r.norm_term, r.category1 or "", r.category2, r.partial)
        for r in ex.extract(dim).collect()
    )
    assert rows == [("oak", "Tree", "None", 0), ("oak", "Tree", "Quercus", 0), ("pine", "", "None", None)]


def test_no_match_and_empty_notes_give_no_mentions(spark):
    ex = extraction(spark, ["Nothing here.", ""])
    assert ex.mentions.count() == 0


def test_rules_with_zero_length_matches_are_invalid(spark):
    ex = extraction(spark, ["An oak grew."], mention=(OAK, r"(?i)\b(oak)?\b@broken", ""))
    rules = {(r.rule_set, r.rule_id): r.valid for r in ex.parsed_rules().collect()}
    assert rules == {("mention", 1): True, ("mention", 2): False}
    assert {r.rule_id for r in ex.rule_matches().collect()} == {1}


def test_rule_line_split_at_last_at_sign_keeps_trailing_space(spark):
    ex = extraction(spark, ["x"], mention=("a@b @tag with space",), exclusion=("oak clinic @facility",))
    rules = {(r.rule_set, r.rule_id): (r.pattern, r.tag) for r in ex.parsed_rules().collect()}
    assert rules == {("mention", 1): ("a@b ", "tag with space"), ("exclusion", 1): ("oak clinic ", "facility")}


def test_matches_slice_back_and_equal_plain_find_all(spark):
    texts = [
        "An oak, two oaks; OAK-tree and oakwood. Oak\noak!",
        "Pine? pine pine. Red oak, red  oak.",
        "😀 oak 😀 oak e.g. oak. Dr. Oak.",
    ]
    rules = (OAK, r"(?i)\bpine\b@p", r"(?i)red\s+oak@ro", r"(?<!Dr\. )Oak@cap")
    ex = extraction(spark, texts, mention=rules)
    got = sorted((r.doc_id, r.rule_id, r.span_start, r.span_end, r.matched_text) for r in ex.rule_matches().collect())
    from tests.brute import split_sentences

    want = []
    for doc, text in enumerate(texts, start=1):
        for a, _, sentence in split_sentences(text):
            for rid, line in enumerate(rules, start=1):
                pattern = line.rsplit("@", 1)[0]
                for m in re.finditer(pattern, sentence):
                    want.append((doc, rid, a + m.start(), a + m.end() - 1, m.group()))
    assert got == sorted(want)
    for doc, _, s, e, t in got:
        assert texts[doc - 1][s:e + 1] == t


def test_extract_plan_has_no_python_udf_or_cartesian_product(spark):
    ex = extraction(spark, ["An oak."])
    plan = ex.extract(dim_df(spark, [("oak", "Tree", None, 0)]))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "SinglePartition" not in plan


def test_results_ignore_partitioning(spark):
    texts = [f"Doc {i}: an oak. Another oak here." for i in range(40)]
    a = MentionExtraction(notes_df(spark, texts), rule_lines_df(spark, (OAK,)), partitions=1)
    b = MentionExtraction(notes_df(spark, texts).repartition(7), rule_lines_df(spark, (OAK,)), partitions=13)
    cols = ["instance_id", "span_start", "span_end", "matched_term"]
    assert sorted(a.mentions.select(*cols).collect()) == sorted(b.mentions.select(*cols).collect())
    assert a.mentions.where(F.col("instance_id").isNull()).count() == 0


def test_rules_that_do_not_compile_are_invalid_not_fatal(spark):
    ex = extraction(spark, ["An oak grew."], mention=(OAK, r"(?i)\b(oak@broken"), exclusion=(r"[z@bad",))
    rules = {(r.rule_set, r.rule_id): r.valid for r in ex.parsed_rules().collect()}
    assert rules == {("mention", 1): True, ("mention", 2): False, ("exclusion", 1): False}
    assert [r.matched_term for r in ex.mentions.collect()] == ["oak"]
    assert ex.flagged().collect()[0].excluded_term == "None"
