import pytest
from pyspark.sql import functions as F

from mentionflow.operators.ordering import dense_rank_positions, grouped_positions
from mentionflow.operators.search import keyword_search, phrase_hits, proximity_search
from mentionflow.sources.lists import parse_search_terms
from tests.helpers import notes_df


def test_dense_positions_span_partitions(spark):
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("key"))
    out = dense_rank_positions(df.repartition(9), ["key"], "pos", partitions=6).collect()
    ordered = sorted(out, key=lambda r: r.pos)
    assert [r.pos for r in ordered] == list(range(1, 5001))
    assert [r.key for r in ordered] == sorted(r.key for r in out)


def test_grouped_positions_with_a_hot_group_and_null_keys(spark):
    rows = [("hot", f"i{i:04d}") for i in range(900)] + [(None, "b"), (None, "a"), ("cold", "z")]
    df = spark.createDataFrame(rows, "g string, item string")
    out = grouped_positions(df, ["g"], ["item"], "pos", "n").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.pos, r.item, r.n))
    assert sorted(by_group[None]) == [(1, "a", 2), (2, "b", 2)]
    assert sorted(by_group["hot"])[-1] == (900, "i0899", 900)
    assert by_group["cold"] == [(1, "z", 1)]


@pytest.mark.parametrize("partitions", [1, 3, 7, 40])
def test_groups_that_cross_ranges_are_numbered_without_a_gap(spark, partitions):
    sizes = {None: 3, "a": 1, "b": 160, "c": 2, "d": 45, "e": 1}
    rows = [(g, i) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "g string, item int").repartition(5)
    out = grouped_positions(df, ["g"], ["item"], "pos", "n", partitions=partitions)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(((g, i, i + 1, sizes[g]) for g, i in rows), key=str)


def test_grouped_positions_of_an_empty_table(spark):
    df = spark.createDataFrame([], "g string, item int")
    out = grouped_positions(df, ["g"], ["item"], "pos", "n")
    assert out.columns == ["g", "item", "pos", "n"] and out.count() == 0


def _phrases(spark, lines):
    rows = [(i + 1, p) for i, p in enumerate(lines)]
    return parse_search_terms(spark.createDataFrame(rows, "line_no int, phrase string"))


def test_parse_search_terms_collapses_case_and_whitespace(spark):
    # made-up search list lines for the test
    got = _phrases(spark, ["Veloran", "  veloran ", "tashik\t Islands", "", "   ", "TASHIK islands"]).collect()
    assert sorted((r.line_no, r.phrase, r.words, r.n_words) for r in got) == [
        (1, "veloran", ["veloran"], 1), (3, "tashik islands", ["tashik", "islands"], 2)
    ]


def test_keyword_search_whole_tokens_without_stemming(spark):
    notes = notes_df(spark, ["A Veloran-Tashiki family.", "Tashikiville", "velorans here", None, ""])
    hits = keyword_search(notes, _phrases(spark, ["veloran", "tashiki"])).collect()
    assert sorted(r.doc_id for r in hits) == [1]


def test_proximity_any_order_and_within_distance(spark):
    notes = notes_df(spark, [
        "islands near the old tashik coast",
        "tashik a b c d e f g islands",
        "islands tashik",
    ])
    phrases = _phrases(spark, ["tashik islands"])
    anywhere = sorted(r.doc_id for r in proximity_search(notes, phrases).collect())
    near = sorted(r.doc_id for r in proximity_search(notes, phrases, max_distance=5).collect())
    assert anywhere == [1, 2, 3]
    assert near == [1, 3]
    assert set(near) <= set(anywhere)


def test_repeated_words_need_only_be_present(spark):
    notes = notes_df(spark, ["oak tree"])
    assert phrase_hits(notes, _phrases(spark, ["oak oak tree"])).count() == 1
