"""Links documents whose word shingles have a high Jaccard similarity, without comparing all pairs.

Two sets that are similar enough must share a shingle among the first few under any order of all
shingles. Two such orders are used. In the order of the shingles' hashes, most documents find too few of
their first shingles anywhere else and are done. Those left are paired by an order in which rare
shingles come first, so that passages which many documents share bring nobody together. Pairs that also
share enough first shingles in the order of hashes are verified on their whole sets.

Documents with equal sets are one node. Within a large group of similar documents, each is first
held against one leader; only documents that are still in different groups are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.components import connected_components
from mentionflow.llm.hash_filter import HashFilter, hash_filter
from mentionflow.llm.shingles import Shingler
from mentionflow.llm.tables import free_name, map_small_frames, table
from mentionflow.session import materialize


def least_shared(n, percent: int):
    """Shingles that a set of n must share with any set it links to."""
    return (n * percent + 99) // 100


def first_shingles(n, percent: int):
    """How many first shingles of a set of n take part: enough to share one, and an eighth of n more."""
    return n - least_shared(n, percent) + 1 + n // 8


def shared_first(n, percent: int):
    """How many of these a linked set must have among its own; it may be smaller, but not by much."""
    return 1 + least_shared(n, percent) // 8


def shingle_sets(texts: pd.Series, shingler: Shingler) -> Iterator[tuple[int, np.ndarray]]:
    """A fingerprint of each text's shingle set, and the set in ascending order."""
    for text in texts:
        found = shingler.distinct((text or "").encode().lower().split())
        yield int((found * (found | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)), found


def linked_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                     shingle_words: int = 5) -> DataFrame:
    """For every row ``id_col, n_shingles, component_id``: the smallest id its links lead to.

    Words are runs without ASCII white space, with A-Z in lower case. Two documents link when
    their common shingles are at least ``percent`` of all their shingles. A text with fewer than
    ``shingle_words`` words has one shingle of all of them; texts without a word, and null ones,
    have none and link with nothing. Null ids count for no component but get the id of theirs, if
    another member has one. Other columns are not read. Sets are told apart by 64-bit fingerprints.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(shingle_words)
        for batch in batches:
            nodes, sets = zip(*shingle_sets(batch["text"], shingler))
            yield pd.DataFrame({"id": batch["id"], "node": nodes, "n": [len(x) for x in sets],
                                "first": [x[:first_shingles(len(x), percent)].view(np.int64) if len(x) else x.view(np.int64) for x in sets]})

    members = materialize(map_small_frames(rows, first, "id string, node long, n long, first array<long>"), "shingle-sets")
    labels = _components(rows, members.where("n > 0"), percent, shingle_words)
    nodes = members.where("n > 0").groupBy("node").agg(F.min(F.col("id").cast(kind)).alias("smallest"))
    nodes = materialize(nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "nodes")
    smallest = materialize(nodes.groupBy("label").agg(F.min("smallest").alias("component_id")), "components")
    known = materialize(nodes.join(smallest, "label").select("node", "component_id"), "node-components")
    own = F.col("id").cast(kind)
    linked = members.where("n > 0").select("id", "node", "n").join(known, "node").select(own.alias(id_col), F.col("n").alias("n_shingles"), "component_id")
    return linked.unionByName(members.where("n = 0").select(own.alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id")))


def _components(rows: DataFrame, members: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Nodes with links and the label of their component."""
    # First order: by hash. A shingle that only one node has among its first ones can't be shared.
    alone = (members.select("node", F.explode("first").alias("shingle")).groupBy("shingle")
             .agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other").groupBy("node").agg(F.count("*").alias("alone")))
    sizes = members.groupBy("node").agg(F.first("n").alias("n"))
    left = materialize(sizes.join(alone, "node", "left").where(
        first_shingles_sql(percent) - F.coalesce("alone", F.lit(0)) >= shared_first_sql(percent)).select("node"), "candidates")
    sets = materialize(_whole_sets(rows, hash_filter(left, "node", left.count()), shingle_words).join(left, "node", "left_semi")
                       .dropDuplicates(["node"]), "candidate-sets")

    # Second order: rare shingles first, over the whole sets of those left.
    every = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    common = materialize(every.groupBy("shingle").agg(F.count("*").alias("nodes")).where("nodes > 1"), "common-shingles")
    rarest = (every.join(common, "shingle").groupBy("node", "n")
              .agg(F.sort_array(F.collect_list(F.struct("nodes", "shingle"))).alias("found"), F.sum("nodes").alias("nodes"))
              .withColumn("take", F.size("found") - least_shared_sql(percent) + 1).where("take > 0"))
    keys = materialize(rarest.select("node", "n", F.size("found").alias("known"), (F.col("nodes") / F.col("n")).alias("typical"),
                                     F.posexplode(F.slice("found", F.lit(1), F.col("take").cast("int"))).alias("place", "x"))
                       .select("node", "n", (F.col("known") - F.col("place")).alias("rest"), "typical", "x.shingle"), "candidate-keys")

    # One leader for each document. Copies differ less from their original than from each other, and
    # the original's shingles are the most widespread; it leads all that share a rare shingle with it.
    leaders = materialize(keys.groupBy("shingle").agg(F.max(F.struct("typical", "node", "n")).alias("leader")), "leaders")
    pairs = (keys.join(leaders, "shingle").where("node <> leader.node").groupBy("node", "n").agg(F.max("leader").alias("leader"))
             .select(F.col("node").alias("a"), F.col("n").alias("size_a"), F.col("leader.node").alias("b"), F.col("leader.n").alias("size_b")))
    links = materialize(_verified(pairs, sets, percent), "leader-links")
    labels = connected_components(links)

    # Whatever shares a rare shingle and is not in the same group yet.
    grouped = materialize(keys.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "labelled-keys")
    per_label = grouped.groupBy("shingle", "label").agg(F.count("*").alias("size"))
    largest = materialize(per_label.groupBy("shingle").agg(F.count("*").alias("labels"), F.max(F.struct("size", "label")).alias("x"))
                          .where("labels > 1").select("shingle", F.col("x.label").alias("largest")), "mixed-shingles")
    mixed = materialize(grouped.join(largest, "shingle"), "mixed-keys")
    minor = mixed.where("label <> largest").select("shingle", F.col("node").alias("a"), F.col("n").alias("size_a"), F.col("rest").alias("rest_a"), F.col("label").alias("label_a"))
    others = mixed.select("shingle", F.col("node").alias("b"), F.col("n").alias("size_b"), F.col("rest").alias("rest_b"), F.col("label").alias("label_b"), "largest")
    pairs = (minor.join(fitting_kinds(mixed, percent), ["shingle", "size_a", "rest_a"]).join(others, ["shingle", "size_b", "rest_b"])
             .where("label_a <> label_b and (label_b = largest or a < b)").select("a", "size_a", "b", "size_b").distinct())
    return connected_components(links.union(_verified(pairs, sets, percent)))


def fitting_kinds(keys: DataFrame, percent: int) -> DataFrame:
    """Which kinds of ``keys`` can belong to linked sets: ``shingle, size_a, rest_a, size_b, rest_b``.

    A kind is a shingle, a set's size and what the set still shares with any other from that shingle on.
    From their first common shingle on, two sets have no more in common than either's rest. Texts made from
    one template have few kinds, so those that can't link are told apart here without pairing them.
    """
    kinds = keys.select("shingle", "n", "rest").distinct()
    one, two = (kinds.select("shingle", F.col("n").alias(f"size_{x}"), F.col("rest").alias(f"rest_{x}")) for x in "ab")
    return one.join(two, "shingle").where(F.least("rest_a", "rest_b") * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent)


def least_shared_sql(percent: int):
    return F.expr(f"(n * {percent} + 99) div 100")


def first_shingles_sql(percent: int):
    return F.expr(f"n - (n * {percent} + 99) div 100 + 1 + n div 8")


def shared_first_sql(percent: int):
    return F.expr(f"1 + ((n * {percent} + 99) div 100) div 8")


def _whole_sets(rows: DataFrame, wanted: HashFilter, shingle_words: int) -> DataFrame:
    """The shingle sets of the nodes that pass a filter; each task gives a node once."""
    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, given = Shingler(shingle_words), set()
        for batch in batches:
            out = []
            for node, found in shingle_sets(batch["text"], shingler):
                if len(found) and node not in given and wanted.test(np.array([node]))[0]:
                    given.add(node)
                    out.append((node, len(found), found.view(np.int64)))
            yield pd.DataFrame(out, columns=["node", "n", "shingles"])

    return map_small_frames(rows.select("text"), whole, "node long, n long, shingles array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough.

    Pairs come from the rare-first order. Those that don't share enough first shingles in the order of hashes as
    well are dropped before whole sets are compared: of the common shingles, the first ones of either set hold
    more than an eighth of its size.
    """
    pairs = materialize(pairs, "pairs")
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    first = [F.slice(f"set_{x}", F.lit(1), F.expr(f"int(size_{x} - (size_{x} * {percent} + 99) div 100 + 1 + size_{x} div 8)")) for x in "ab"]
    in_both_orders = F.size(F.array_intersect(*first)) > F.expr("least(size_a, size_b) div 8")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(one, "a").join(two, "b").where(in_both_orders).where(both * 100 >= (F.col("size_a") + F.col("size_b") - both) * percent).select("a", "b")


def drop_similar(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document for each group of linked ones: that of the smallest id.

    All columns are kept, and so are rows with a null id or without words.
    """
    found = linked_documents(docs, id_col=id_col, text_col=text_col, percent=percent)
    name = free_name(docs, "dropped_id")
    gone = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(name)).distinct()
    return docs.join(materialize(gone, "similar-documents"), F.col(id_col) == F.col(name), "left_anti")


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return linked_documents(table(spark, tables_dir, "documents"))
