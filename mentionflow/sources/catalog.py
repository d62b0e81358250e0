"""Review tables in the session catalog: loading named copies and creating annotation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INSTANCE_ANNOTATIONS_DDL = (
    "instance_id STRING, annotator STRING, annotated_prediction STRING, affirmed INT, comment STRING"
)
SUBJECT_ANNOTATIONS_DDL = (
    "subject_id STRING, instance_id STRING, verdict STRING, prediction STRING, comment STRING"
)


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quoted(namespace)}{loc}")


def ensure_annotation_tables(spark: SparkSession, namespace: str, location: str) -> None:
    """Create both annotation tables when absent; existing rows are never touched."""
    ensure_namespace(spark, namespace, location)
    for name, ddl in (
        ("instance_annotations", INSTANCE_ANNOTATIONS_DDL),
        ("subject_annotations", SUBJECT_ANNOTATIONS_DDL),
    ):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quoted(namespace + '.' + name)} ({ddl}) "
            f"USING parquet LOCATION '{location.rstrip('/')}/{name}'"
        )


def load_tables(
    spark: SparkSession, sources: dict[str, DataFrame], namespace: str, location: str
) -> DataFrame:
    """Store each source under its own name in ``namespace``, replacing an earlier copy.

    Returns (table_name, row_count) of the stored tables.
    """
    ensure_namespace(spark, namespace, location)
    counts = []
    for name, df in sources.items():
        full = f"{namespace}.{name}"
        df.write.mode("overwrite").option("path", f"{location.rstrip('/')}/{name}").saveAsTable(
            _quoted(full)
        )
        counts.append((name, spark.table(_quoted(full)).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
