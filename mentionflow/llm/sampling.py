"""Fixed splits and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.session import materialize


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of a fixed split by the checksum of its id; never for null ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def sample_per_label(texts: DataFrame, labelled: DataFrame, size: int) -> tuple[DataFrame, dict]:
    """About ``size`` distinct texts of each label as ``text, label``, and all labels with their number of rows.

    ``texts`` has a column ``text``; ``labelled`` has the label of each row as ``label`` and its text's
    xxhash64 as ``text_hash``. The sample is made of hashes, so that only chosen texts move. Copies of a text
    count once, with the greatest of their labels; a label with at most ``size`` texts gives all of them.
    """
    known = materialize(labelled.where("label is not null").groupBy("text_hash").agg(F.max("label").alias("label"), F.count("*").alias("rows")), "labelled-texts")
    found = known.groupBy("label").agg(F.count("*").alias("texts"), F.sum("rows").alias("rows")).collect()
    if not found:
        return texts.select("text", F.lit(None).alias("label")).limit(0), {}
    share = F.create_map(*(F.lit(x) for label, n, _ in found for x in (label, min(1.0, size / n))))
    chosen = known.where(F.pmod("text_hash", F.lit(1 << 20)) < share[F.col("label")] * (1 << 20))
    # As many rows as the sample has texts.
    sample = texts.select("text", F.xxhash64("text").alias("text_hash")).join(F.broadcast(chosen), "text_hash").dropDuplicates(["text_hash"])
    return sample.select("text", "label"), {x["label"]: x["rows"] for x in found}
