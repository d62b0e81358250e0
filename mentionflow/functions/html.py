"""HTML rendering of marked snippets, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mentionflow.functions.text import col_

HIGHLIGHT_OPEN = '<span class="term">'
HIGHLIGHT_CLOSE = "</span>"


def escape_html(c) -> Column:
    """Escape '&' first, then '<' and '>'."""
    out = F.replace(col_(c), F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def render_snippet(c) -> Column:
    """'<pre>' + escaped snippet with [TERM]/[/TERM] (any case) as a highlight span + '</pre>'."""
    out = F.regexp_replace(escape_html(c), F.lit(r"(?i)\[TERM\]"), F.lit(HIGHLIGHT_OPEN))
    out = F.regexp_replace(out, F.lit(r"(?i)\[/TERM\]"), F.lit(HIGHLIGHT_CLOSE))
    return F.concat(F.lit("<pre>"), out, F.lit("</pre>"))
