"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, label``.

    ``links`` has columns ``a`` and ``b``. Every round each node takes the smallest label among its
    neighbours and then the label of that label, so that long chains shrink by half. Labels are
    stored each round; they stay on the executors.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        stepped = materialize(labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next")), "labels")
        jump = stepped.select(F.col("node").alias("next"), F.col("next").alias("further"))
        moved = materialize(stepped.join(jump, "next", "left").select("node", "label", F.coalesce("further", "next").alias("next")), "labels")
        labels = moved.select("node", F.col("next").alias("label"))
        if moved.where("label <> next").isEmpty():
            return labels
