"""Search words among the tokens of notes. Notes are made up for the test."""

from mentionflow.operators import search
from tests.helpers import notes_df


def test_search_words_are_found_as_whole_tokens_only(spark):
    notes = notes_df(spark, ["Oak-tree, oaks", "oakwood élan", "ÉLAN oak2", "oak"])
    tokens = search.note_tokens(notes, search.tokens_among({"oak", "oaks", "élan"}))
    assert {(x.doc_id, x.token) for x in tokens.collect()} == {(1, "oak"), (1, "oaks"), (2, "élan"), (3, "élan"), (4, "oak")}
    assert search.note_tokens(notes, search.tokens_among(set())).count() == 0
