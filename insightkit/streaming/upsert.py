"""Keyed upsert of streaming aggregates into a Parquet table, one micro-batch at a time.

Streaming aggregations in update mode emit the complete new value of every key a batch touched, so writing
them is idempotent: replaying a batch after a failure rewrites the same rows. The table is partitioned by
columns that follow how data arrives (a community's export, a retailer and brand's crawl), or else by hash
buckets, and a batch rewrites only the partitions it touched, with dynamic partition overwrite. The merged
partitions are checkpointed before the overwrite, because the files being replaced are also being read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightkit.session import cut_lineage
from insightkit.sources.sinks import write_partitioned
from insightkit.sources.tables import path_exists

BUCKET = "_bucket"


def bucket_of(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def upsert_batch(batch: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] | None = None,
                 buckets: int = 64) -> None:
    """Replaces the rows of ``path`` whose keys occur in ``batch`` and adds the new keys."""
    spark = batch.sparkSession
    if partition_by:
        rows, parts = batch, list(partition_by)
    else:
        rows, parts = batch.withColumn(BUCKET, bucket_of(keys, buckets)), [BUCKET]
    touched = rows.select(*[F.col(p).alias(f"_{p}") for p in parts]).distinct()
    if touched.isEmpty():
        return
    if path_exists(spark, path):
        old = spark.read.parquet(path)
        same = reduce(lambda a, b: a & b, [old[p].eqNullSafe(touched[f"_{p}"]) for p in parts])
        old = old.join(touched, same, "left_semi")
        merged = old.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows.select(*old.columns))
        clustered = cut_lineage(merged.repartitionByRange(*parts, *keys))
    else:
        clustered = rows.repartitionByRange(*parts, *keys)
    write_partitioned(clustered, path, parts)


def read_upserted(spark, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.drop(BUCKET) if BUCKET in df.columns else df
