"""Join helpers: broadcast only behind a proven size bound."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Dimension and key tables at most this many rows are broadcast; larger ones are shuffled.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a large table; beyond
    the bound the join stays a shuffle join (and adaptive execution may still pick a broadcast
    from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.info("not broadcasting a side with more than %d rows", max_rows)
    return df
