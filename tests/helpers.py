"""Small DataFrames built by tests."""


def notes_df(spark, texts, start_id=1):
    rows = [(start_id + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def rule_lines_df(spark, mention=(), exclusion=()):
    rows = [("mention", i + 1, line) for i, line in enumerate(mention)]
    rows += [("exclusion", i + 1, line) for i, line in enumerate(exclusion)]
    return spark.createDataFrame(rows, "rule_set string, line_no int, line string")


def dim_df(spark, rows):
    return spark.createDataFrame(
        rows, "norm_term string, category1 string, category2 string, partial int"
    )
