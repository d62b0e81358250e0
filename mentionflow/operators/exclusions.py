"""False-positive contexts: exclusion rules flag mentions, they never remove them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.sources.lists import Rule

NOT_FLAGGED = "None"


def exclusion_flag(context: Column, rules: tuple[Rule, ...]) -> Column:
    """(term, category) of the first rule, in rule-id order, that matches ``context``.

    The term is that rule's leftmost match; without any match both fields are 'None'.
    """
    candidates = [
        F.when(
            context.rlike(r.pattern),
            F.struct(
                F.regexp_extract(context, r.pattern, 0).alias("excluded_term"),
                F.lit(r.tag).alias("excluded_category"),
            ),
        )
        for r in rules
    ]
    default = F.struct(
        F.lit(NOT_FLAGGED).alias("excluded_term"), F.lit(NOT_FLAGGED).alias("excluded_category")
    )
    return F.coalesce(*candidates, default)


def flag_exclusions(contexts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add excluded_term and excluded_category to rows that carry a ``context`` column."""
    flag = exclusion_flag(F.col("context"), rules)
    return contexts.withColumn("_flag", flag).select(
        "*", F.col("_flag.excluded_term").alias("excluded_term"),
        F.col("_flag.excluded_category").alias("excluded_category"),
    ).drop("_flag")
