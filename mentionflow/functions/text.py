"""Text helpers on Columns, built only from Spark SQL built-ins (JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as understood throughout the library: the Unicode White_Space characters plus the
# ASCII separators 0x1C-0x1F (the same set as Python's str.isspace). The property class is a
# single table lookup, about twice as fast in Java regex as the equivalent list of ranges.
WS_CHARS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"
WS = f"[{WS_CHARS}]"
NON_WS = f"[^{WS_CHARS}]"

# Markers that surround a mention inside its context sentence.
TERM_OPEN = " [TERM] "
TERM_CLOSE = " [/TERM] "


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c, trim: bool = False) -> Column:
    """Replace every whitespace run by one space; optionally strip the ends as well."""
    out = F.regexp_replace(col_(c), F.lit(f"{WS}+"), F.lit(" "))
    return strip_whitespace(out) if trim else out


def strip_whitespace(c) -> Column:
    """Remove leading and trailing whitespace (Unicode aware, unlike ``trim``)."""
    return F.regexp_replace(col_(c), F.lit(f"^{WS}+|{WS}+\\z"), F.lit(""))


def lstrip_whitespace(c) -> Column:
    return F.regexp_replace(col_(c), F.lit(f"^{WS}+"), F.lit(""))


def rstrip_whitespace(c) -> Column:
    return F.regexp_replace(col_(c), F.lit(f"{WS}+\\z"), F.lit(""))


def normalize_term(c) -> Column:
    """Lower-case, delete commas, turn '/' and '-' into spaces, then strip the ends.

    Spaces are not collapsed again, so 'a - b' keeps three spaces between the letters.
    """
    return strip_whitespace(F.translate(F.lower(col_(c)), "/-,", "  "))


def instance_id(doc_id, span_start, span_end) -> Column:
    """'<doc>_<start>_<end>'; null when any part is null (``concat`` propagates nulls)."""
    return F.concat(
        col_(doc_id).cast("string"), F.lit("_"),
        col_(span_start).cast("string"), F.lit("_"),
        col_(span_end).cast("string"),
    )


def mark_all(sentence, term) -> Column:
    """Wrap every case-sensitive literal occurrence of ``term`` in the term markers."""
    t = col_(term)
    return F.replace(col_(sentence), t, F.concat(F.lit(TERM_OPEN), t, F.lit(TERM_CLOSE)))


def count_occurrences(text, term) -> Column:
    """Non-overlapping literal occurrences of ``term`` in ``text`` (0 for an empty term)."""
    t, s = col_(term), col_(text)
    removed = F.length(s) - F.length(F.replace(s, t, F.lit("")))
    return F.when(F.length(t) > 0, (removed / F.length(t)).cast("int")).otherwise(F.lit(0))


def mark_span(sentence, start, end) -> Column:
    """Insert the markers around characters ``start``..``end`` (0-based, inclusive)."""
    s, a, b = col_(sentence), col_(start), col_(end)
    return F.concat(
        F.substring(s, F.lit(1), a),
        F.lit(TERM_OPEN),
        F.substring(s, a + 1, b - a + 1),
        F.lit(TERM_CLOSE),
        F.substring(s, b + 2, F.greatest(F.length(s) - b - 1, F.lit(0))),
    )


def first_or_default(array, field: str, default: str = "None") -> Column:
    """Field of the first array element, or ``default`` for a null or empty array."""
    return F.coalesce(F.try_element_at(col_(array), F.lit(1)).getField(field), F.lit(default))


def decode_label(c, names) -> Column:
    """'LABEL_<n>' (or a bare integer) to the n-th class name; null when unknown."""
    idx = F.regexp_replace(col_(c), F.lit("^LABEL_"), F.lit("")).try_cast("int")
    lookup = F.array(*[F.lit(n) for n in names])
    return F.when(idx.between(0, len(names) - 1), F.element_at(lookup, idx + 1))
