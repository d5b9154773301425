"""Experiment analysis: how error and run time vary with data size and cluster size, as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightkit.operators.relational import min_max_scale

# Cluster labels of the run log and the column each one gets in the scaling table.
CLUSTER_COLUMNS = {"Local": "local", "Node2": "node2", "Node4": "node4", "Node6": "node6"}
RUN_KEYS = ["segment", "dataset_size", "model", "cluster"]


def normalized_error(runs: DataFrame) -> DataFrame:
    """Min-max RMSE over all runs and within (model, segment); null when max equals min."""
    scaled = min_max_scale(runs, "rmse", (), "norm_all")
    scaled = min_max_scale(scaled, "rmse", ("model", "segment"), "norm_group")
    return scaled.select(*RUN_KEYS, "rmse", "norm_all", "norm_group")


def mean_error(runs: DataFrame, segment: str = "Rest", sizes: tuple[str, ...] = ("25%", "50%")) -> DataFrame:
    subset = runs.filter((F.col("segment") == segment) & F.col("dataset_size").isin(list(sizes)))
    return subset.groupBy("model").agg(F.avg("rmse").alias("mean_rmse"), F.count(F.lit(1)).alias("n_runs"))


def size_pct(c: str = "dataset_size") -> F.Column:
    return F.regexp_replace(F.col(c), "%", "").try_cast("int")


def scaling_table(runs: DataFrame) -> DataFrame:
    """Metric by sample size with one column per cluster (mean when a run repeats)."""
    long = runs.select("model", "segment", "dataset_size", "cluster", F.explode(F.array(
        F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
        F.struct(F.lit("seconds").alias("metric"), F.col("seconds").alias("value")),
    )).alias("m")).select("model", "segment", "dataset_size", "cluster", "m.metric", "m.value")
    wide = long.groupBy("metric", "model", "segment", "dataset_size").pivot("cluster", list(CLUSTER_COLUMNS)).agg(
        F.avg("value"))
    return wide.select("metric", "model", "segment", "dataset_size", size_pct().alias("size_pct"),
                       *[F.col(k).alias(v) for k, v in CLUSTER_COLUMNS.items()])


def speedup_by_cluster(runs: DataFrame, base: str = "Local") -> DataFrame:
    """Local seconds over each cluster's seconds, and RMSE ratio to the local run."""
    local = runs.filter(F.col("cluster") == base).select(
        "segment", "dataset_size", "model", F.col("seconds").alias("base_seconds"), F.col("rmse").alias("base_rmse"))
    others = runs.filter(F.col("cluster") != base)
    return others.join(local, ["segment", "dataset_size", "model"]).select(
        "segment", "dataset_size", "model", "cluster",
        F.try_divide(F.col("base_seconds"), F.col("seconds")).alias("speedup"),
        F.try_divide(F.col("rmse"), F.col("base_rmse")).alias("rmse_ratio"))
