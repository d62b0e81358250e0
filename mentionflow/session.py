"""Session-level helpers: the shared scratch folder and lineage cuts.

Long jobs materialise intermediate results with ``DataFrame.checkpoint`` into the folder the
cluster names in ``spark.checkpoint.dir``. The library never invents a folder on a cluster: when
no checkpoint folder is configured it only creates a temporary one for a local-mode session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it from ``spark.checkpoint.dir``.

    In local mode without any setting a fresh temporary folder is used; on a cluster a missing
    setting is an error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mentionflow-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared checkpoint folder for tables a job writes itself."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/mentionflow-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage: write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The plan runs once (a reliable RDD checkpoint would run it twice unless cached), the copy
    survives executor loss, and later readers get column pruning on it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def default_partitions(spark: SparkSession) -> int:
    """Partition count for text-heavy stages: the session's shuffle partition setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` by ``key`` only when it has fewer partitions than the target.

    Large inputs already arrive in many splits and are left as they are (no shuffle); a few
    large files with big row groups would otherwise leave CPU-heavy text work to a few tasks.
    """
    n = partitions or default_partitions(df.sparkSession)
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n, key)
    return df
