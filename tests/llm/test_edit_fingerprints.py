"""Edit fingerprints and the near copies they find, on small made-up texts."""

import random

from pyspark.sql import functions as F

from mentionflow.llm.edit_fingerprints import as_hex, edit_distance, fingerprint_texts, likeness, similar_texts

LETTERS = "abcdefghijklmnopqrstuvwxyz      "


def plain_distance(one, two):
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_edit_distance_equals_the_table_of_all_prefixes():
    rng = random.Random(1)
    for _ in range(3000):
        one, two = ("".join(rng.choices("ab🙂", k=rng.randrange(0, 10))) for _ in range(2))
        assert edit_distance(one, two) == plain_distance(one, two)


def test_likeness_falls_with_edits(spark):
    rng = random.Random(2)
    one = "".join(rng.choices(LETTERS, k=4000))
    rows = [("same", one, one), ("replaced", one, one[:2000] + "#" + one[2001:]), ("inserted", one, one[:3000] + "#" + one[3000:]),
            ("half", one, one[:2000] + "".join(rng.choices(LETTERS, k=2000))), ("other", one, "".join(rng.choices(LETTERS, k=4000))),
            ("short", one, one[:40]), ("empty", "", None), ("nothing", one, ""), ("odd", "é🙂\x00", "é🙂\x00")]
    df = spark.createDataFrame(rows, "name string, one string, two string").withColumn("prints", F.lit("mine"))
    found = fingerprint_texts(df, {"one": "a", "two": "b"}).select("name", "prints", likeness("a", "b").alias("near"), as_hex("a").alias("hex")).collect()
    near = {x.name: x.near for x in found}
    assert near["same"] == near["empty"] == near["odd"] == 1
    assert near["replaced"] > 0.7 and near["inserted"] > 0.7
    assert 0.4 < near["half"] < 0.65 and near["other"] < 0.25 and near["short"] < 0.25 and near["nothing"] < 0.25
    assert {x.prints for x in found} == {"mine"} and {len(x.hex) for x in found} == {256}


def test_similar_texts_groups_edited_copies_only(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices(LETTERS, k=rng.choice((60, 500, 3000)))) for _ in range(40)]
    rows, want = [(None, None), (7001, None), (7002, ""), (7003, "")], {7001: 7001, 7002: 7002, 7003: 7003}
    for i, text in enumerate(base):
        for copy in range(5):
            spot = rng.randrange(len(text))
            rows.append((100 * i + copy, text if copy < 2 else text[:spot] + "#" + text[spot + 1:]))
            want[100 * i + copy] = 100 * i
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("mine"))
    found = similar_texts(df.repartition(3)).collect()
    assert len(found) == len(rows)
    groups = {x.doc_id: x.group_id for x in found if x.doc_id is not None}
    missed = [i for i in want if groups[i] != want[i]]
    assert all(groups[i] // 100 == i // 100 for i in missed)  # never put together with another text
    assert len(missed) <= 0.05 * len(want)


def test_empty_table(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
