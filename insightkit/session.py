"""Session helpers: shared folders for checkpoints and job output."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.insightkit.outputDir"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for published tables: ``spark.insightkit.outputDir``, else a folder under the checkpoint root."""
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder before publishing tables"
        )
    return root.rstrip("/") + "/insightkit-output"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the configured checkpoint folder so ``DataFrame.checkpoint`` works."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; reliable checkpoints need a shared folder")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder; survives executor loss.

    The input is cached while it is checkpointed: an eager checkpoint runs one job to compute the rows and a
    second to write them, and without the cache the second job would compute them again. The cache is released
    once the checkpoint files exist.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist(blocking=False)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the output root for intermediate tables."""
    return f"{output_root(spark)}/_scratch/{name}-{uuid.uuid4().hex[:12]}"
