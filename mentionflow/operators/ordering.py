"""Dense positions in a total order without a global (single-task) window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead rows are
range-partitioned on the order keys (Spark samples the keys to balance the ranges), sorted within
each range, and numbered locally; the position is the local number plus the number of rows in all
earlier ranges. The ranged rows are stored once in the shared checkpoint folder, so the range
assignment cannot change between counting and numbering. Only one count per range (bounded by the
partition count) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.session import default_partitions, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id: partition id above, row index in the low 33 bits


def _ranged(df: DataFrame, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` stored in sorted ranges, with each row's range and its place there from 0."""
    return materialize(
        df.repartitionByRange(partitions or default_partitions(df.sparkSession), *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), _LOCAL_BITS),
        ),
        "ranged",
    )


def dense_rank_positions(
    df: DataFrame, order_cols: list[str], pos_col: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Add ``pos`` = 1..N in ascending order of ``order_cols`` (ties are broken arbitrarily;
    pass unique keys for a total order). Nulls sort first."""
    stored = _ranged(df, order_cols, partitions)
    counts = stored.groupBy("_range").agg((F.max("_local") + 1).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_range"]):
        offsets.append((int(row["_range"]), running))
        running += int(row["_n"])
    if not offsets:
        return stored.drop("_range", "_local").withColumn(pos_col, F.lit(None).cast("long"))
    offset_df = df.sparkSession.createDataFrame(offsets, "_range int, _offset long")
    return (
        stored.join(F.broadcast(offset_df), "_range")
        .withColumn(pos_col, F.col("_offset") + F.col("_local") + 1)
        .drop("_range", "_local", "_offset")
    )


def grouped_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    pos_col: str = "pos",
    count_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``pos`` = 1..n within each group (null keys form their own group), in order of
    ``order_cols``; optionally the group size as ``count_col``.

    A group may hold a large share of all rows, so groups are never gathered into one task: rows
    are numbered per group and range. Only a range's first and last group can reach into other
    ranges; what they hold there is worked out from one small row per range.
    """
    part = Window.partitionBy("_range", *group_cols)
    numbered = _ranged(df, group_cols + order_cols, partitions).withColumns(
        {"_first": F.min("_local").over(part), "_n": F.count(F.lit(1)).over(part)}
    )
    numbered = materialize(numbered, "numbered")
    piece = F.struct(F.struct(*group_cols).alias("group"), F.col("_n").alias("n"))
    edges = numbered.groupBy("_range").agg(
        F.min_by(piece, "_local").alias("head"), F.max_by(piece, "_local").alias("tail"),
        F.max("_first").alias("last_first"),
    ).collect()
    edges.sort(key=lambda r: r["_range"])
    carried = zip(edges, _held_before(edges, "head", "tail"), _held_before(edges[::-1], "tail", "head")[::-1])
    carried_df = df.sparkSession.createDataFrame(
        [(r["_range"], r["last_first"], before, after) for r, before, after in carried],
        "_range int, _last_first long, _before long, _after long",
    )
    before = F.when(F.col("_first") == 0, F.col("_before")).otherwise(0)
    after = F.when(F.col("_first") == F.col("_last_first"), F.col("_after")).otherwise(0)
    out = numbered.join(F.broadcast(carried_df), "_range").withColumn(
        pos_col, F.col("_local") - F.col("_first") + 1 + before
    )
    if count_col:
        out = out.withColumn(count_col, F.col("_n") + before + after)
    return out.drop("_range", "_local", "_first", "_n", "_last_first", "_before", "_after")


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Replace each of ``value_cols`` by its sum over the row and all earlier ones of its group.

    Keys of ``group_cols`` and ``order_cols`` together must be distinct. As a group may hold a large share of all rows,
    sums run within ranges; what earlier ranges hold of the group comes from one small row per range and group.
    """
    stored = _ranged(df, group_cols + order_cols)
    local = Window.partitionBy("_range", *group_cols).orderBy("_local")
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = stored.groupBy("_range", *group_cols).agg(*[F.sum(c).alias(c) for c in value_cols])
    before = per_range.select(F.col("_range").alias("_r"), *[F.col(c).alias(f"_g_{c}") for c in group_cols],
                              *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in value_cols])
    same = F.col("_range") == F.col("_r")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    summed = stored.withColumns({f"_sum_{c}": F.sum(c).over(local) for c in value_cols}).join(before, same)
    return summed.withColumns({c: F.col(f"_sum_{c}") + F.col(f"_before_{c}") for c in value_cols}).select(df.columns)


def _held_before(edges: list, near: str, far: str) -> list[int]:
    """For each range, how many rows of its ``near`` group the ranges before it in the list hold."""
    held, group, rows = [], None, 0
    for edge in edges:
        held.append(rows if edge[near]["group"] == group else 0)
        one_group = edge["last_first"] == 0
        rows = edge[far]["n"] + (held[-1] if one_group else 0)
        group = edge[far]["group"]
    return held
