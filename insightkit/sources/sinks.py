"""Sinks: dated report publication and key-partitioned tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from insightkit.session import output_root


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def job_output_path(spark: SparkSession, data_dir: str, job: str) -> str:
    return f"{output_root(spark)}/{dataset_tag(data_dir)}/{job}"


def fresh_output_path(spark: SparkSession, data_dir: str, job: str) -> str:
    """A folder of its own for each full rebuild, so that no row of an earlier input can stay behind.

    Earlier rebuilds remain readable until their owner removes them.
    """
    return f"{job_output_path(spark, data_dir, job)}/rebuild-{uuid.uuid4().hex}"


def write_partitioned(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet",
                      cluster_by: list[str] | None = None) -> None:
    """Writes ``df`` partitioned by ``keys`` with dynamic partition overwrite: partitions present in ``df``
    are replaced, other partitions stay.

    With ``cluster_by``, rows are first range-partitioned on (keys, cluster_by): each task then holds a few
    contiguous partition values, so the file count stays near the task count, and a very large partition value
    is split over several tasks instead of landing in one.
    """
    if cluster_by:
        df = df.repartitionByRange(*keys, *cluster_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*keys).format(fmt).save(path))


def write_dated(df: DataFrame, path: str, run_date: dt.date | str) -> None:
    """Publishes one table under ``run_date=<date>``; a rerun replaces exactly that date, also by an empty table."""
    df.drop("run_date").write.mode("overwrite").parquet(f"{path}/run_date={run_date}")


def read_dated(spark: SparkSession, path: str, run_date: dt.date | str) -> DataFrame:
    """The table published for one date, with its ``run_date``."""
    return spark.read.parquet(f"{path}/run_date={run_date}").withColumn("run_date", F.to_date(F.lit(str(run_date))))


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                   run_date: dt.date | str) -> DataFrame:
    """Publishes each named table under ``root/<name>/run_date=<date>`` and returns a manifest of
    (run_date, table_name, n_rows).

    All tables are first computed into a folder of their own, which also counts their rows. Only when the last one is
    complete do they replace the published ones, so a run that fails midway leaves the old report as it was.
    """
    staged, counts = f"{root}/.staged-{uuid.uuid4().hex}", []
    for name, df in tables.items():
        seen = Observation()
        df.coalesce(1).observe(seen, F.count(F.lit(1)).alias("n_rows")).write.parquet(f"{staged}/{name}")
        counts.append((name, seen.get["n_rows"]))
    for name, df in tables.items():
        write_dated(spark.read.schema(df.schema).parquet(f"{staged}/{name}"), f"{root}/{name}", run_date)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return spark.createDataFrame(counts, "table_name string, n_rows bigint").select(
        F.to_date(F.lit(str(run_date))).alias("run_date"), "table_name", "n_rows")
