"""Keyword and proximity search over note tokens.

Tokens are maximal runs of Unicode letters or digits, lower-cased; there is no stemming. A note
gives its distinct tokens that are search words (or all token positions, for a distance search), which are
joined to the search words. These are configuration and broadcast behind a size check. Only token rows
that equal a search word survive the join, so later shuffles carry matches, not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.operators.joins import bounded_broadcast
from mentionflow.operators.rule_words import any_word
from mentionflow.session import materialize, spread

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


#: Longer lists than this are compared with every token of the notes.
MOST_WORDS = 5_000


def note_tokens(notes: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """(doc_id, token): distinct lower-cased tokens of each note (null text gives none)."""
    tokens = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(pattern), 0))
    return spread(notes, "doc_id").select("doc_id", F.explode(tokens).alias("token"))


def note_token_positions(notes: DataFrame) -> DataFrame:
    """(doc_id, pos, token) for every token of each note, numbered from 0."""
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)
    return spread(notes, "doc_id").select("doc_id", F.posexplode(tokens).alias("pos", "token"))


def tokens_among(words: set[str]) -> str:
    """A Java pattern for whole tokens that are one of ``words``."""
    return any_word(words, r"(?<![\p{L}\p{Nd}])") + r"(?![\p{L}\p{Nd}])"


def phrase_words(phrases: DataFrame) -> DataFrame:
    """(phrase, word, n_distinct) for each distinct word of each phrase."""
    distinct = F.array_distinct("words")
    return phrases.select(
        "phrase", F.size(distinct).alias("n_distinct"), F.explode(distinct).alias("word")
    )


def phrase_hits(notes: DataFrame, phrases: DataFrame, max_distance: int | None = None) -> DataFrame:
    """(doc_id, phrase) for every phrase all of whose distinct words occur in the note.

    With ``max_distance`` = d the words must all occur among some d + 1 consecutive tokens.
    Word order never matters.
    """
    words = bounded_broadcast(phrase_words(phrases))
    if max_distance is None:
        listed = {x["word"] for x in words.select("word").distinct().limit(MOST_WORDS + 1).collect()}
        pattern = TOKEN_PATTERN if len(listed) > MOST_WORDS else tokens_among(listed)
        found = note_tokens(notes, pattern).join(words, F.col("token") == F.col("word")).select(
            "doc_id", "phrase", "word", "n_distinct"
        ).distinct()
        return (
            found.groupBy("doc_id", "phrase", "n_distinct")
            .agg(F.count(F.lit(1)).alias("n_found"))
            .where(F.col("n_found") == F.col("n_distinct"))
            .select("doc_id", "phrase")
        )
    occurrences = note_token_positions(notes).join(words, F.col("token") == F.col("word")).select(
        "doc_id", "phrase", "word", "pos", "n_distinct"
    ).distinct()
    # For each occurrence, the distinct phrase words in the next d + 1 token positions. A group
    # is one note and phrase, so its size is bounded by the length of the note.
    ahead = Window.partitionBy("doc_id", "phrase").orderBy("pos").rangeBetween(0, max_distance)
    covered = occurrences.withColumn("seen", F.size(F.collect_set("word").over(ahead)))
    return (
        covered.where(F.col("seen") == F.col("n_distinct")).select("doc_id", "phrase").distinct()
    )


def keyword_search(notes: DataFrame, phrases: DataFrame) -> DataFrame:
    """Distinct doc_id of notes containing any one-word phrase as a whole token."""
    one_word = phrases.where(F.col("n_words") == 1)
    return phrase_hits(notes, one_word).select("doc_id").distinct()


def proximity_search(
    notes: DataFrame, phrases: DataFrame, max_distance: int | None = None
) -> DataFrame:
    """(doc_id, phrase) of notes containing every word of a multi-word phrase."""
    multi = phrases.where(F.col("n_words") > 1)
    return phrase_hits(notes, multi, max_distance)


def search_documents(notes: DataFrame, phrases: DataFrame) -> DataFrame:
    """Distinct doc_id found by any keyword or (distance-free) proximity search: one scan."""
    return phrase_hits(notes, phrases).select("doc_id").distinct()


def search_term_yield(notes: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per phrase: notes it finds, and how many of those no other phrase finds."""
    hits = phrase_hits(notes, phrases)
    per_note = hits.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_phrases"))
    scored = hits.join(per_note, "doc_id").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.count(F.when(F.col("n_phrases") == 1, F.lit(1))).alias("only_hits"),
    )
    zero = F.lit(0).cast("long")
    return phrases.select("phrase", "n_words").join(scored, "phrase", "left").select(
        "phrase", "n_words",
        F.coalesce("n_notes", zero).alias("n_notes"),
        F.coalesce("only_hits", zero).alias("only_hits"),
    )


def search_misses(mentions: DataFrame, hits: DataFrame) -> DataFrame:
    """Notes with mentions that the search does not find, with their mention count and terms."""
    missed = mentions.join(hits, "doc_id", "left_anti")
    return missed.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.array_sort(F.collect_set("matched_term")).alias("terms"),
    )


def search_variants(notes: DataFrame, phrases: DataFrame, max_edits: int = 2, min_length: int = 5) -> DataFrame:
    """Tokens of the notes that are nearly a search word but are not searched for.

    Columns: ``variant, search_word, distance, n_notes, n_missed``, where distance counts inserted, deleted
    and replaced characters, and ``n_missed`` the notes with the variant that no phrase finds. Search words
    are the phrases of one word; only those of at least ``min_length`` characters have variants.

    Each distinct token is held against the search words of nearly its length, and the notes are gone
    through again for the few tokens that are variants.
    """
    words = phrases.where("n_words = 1").select(F.col("phrase").alias("search_word"))
    near = F.sequence(F.length("search_word") - max_edits, F.length("search_word") + max_edits)
    long = words.where(F.length("search_word") >= min_length).select("search_word", F.explode(near).alias("length"))
    tokens = note_tokens(notes)
    unknown = tokens.select("token").distinct().join(bounded_broadcast(words), F.col("token") == F.col("search_word"), "left_anti")
    distance = F.levenshtein("token", "search_word", max_edits)
    variants = materialize(unknown.join(bounded_broadcast(long), F.length("token") == F.col("length")).withColumn("distance", distance)
                           .where("distance >= 0").select(F.col("token").alias("variant"), "search_word", "distance"), "variants")
    listed = bounded_broadcast(variants.select("variant").distinct())
    held = materialize(tokens.join(listed, F.col("token") == F.col("variant")).select("doc_id", "variant").distinct(), "variant-notes")
    found = search_documents(notes, phrases).select("doc_id", F.lit(1).alias("found"))
    counts = held.join(found, "doc_id", "left").groupBy("variant").agg(
        F.count("*").alias("n_notes"), F.count(F.when(F.col("found").isNull(), 1)).alias("n_missed"))
    return variants.join(counts, "variant").select("variant", "search_word", "distance", "n_notes", "n_missed")
