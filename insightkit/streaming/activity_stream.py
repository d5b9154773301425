"""Per-community author post counts maintained from a stream of exported post lines.

No watermark is set, so lines collected months late still count: the aggregation state holds one entry per
(community, author), the size of the activity table itself. The query checkpoints its progress and state in
the shared checkpoint folder, so a restart resumes after the last committed batch without losing or double
counting lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.plans.community import DEFAULT_CUTOFF, classify_posts
from insightkit.sources.sinks import fresh_output_path
from insightkit.sources.tables import read_stream
from insightkit.streaming.upsert import read_upserted, upsert_batch

KEYS = ["community", "author"]


def activity_counts(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Kept lines counted per (community, author), with the latest collection time; works on streams."""
    kept = classify_posts(lines, cutoff).filter(F.col("drop_reason").isNull())
    return kept.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_posts"),
                                   F.max("retrieved_on").alias("last_retrieved"))


def start_activity_stream(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    lines = read_stream(spark, data_dir, "forum_posts", max_files_per_trigger)
    writer = (activity_counts(lines).writeStream.outputMode("update")
              .foreachBatch(lambda batch, _: upsert_batch(batch, table_path, KEYS, partition_by=["community"]))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_activity_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processes every available export line through the stream, then returns the activity table.

    Each call starts from an empty state, since a stream ignores changes in files that it has read before. To go on from
    an earlier state, start the stream with its table and checkpoint."""
    root = fresh_output_path(spark, data_dir, "activity_stream")
    query = start_activity_stream(spark, data_dir, f"{root}/table", f"{root}/_checkpoint")
    query.awaitTermination()
    return read_upserted(spark, f"{root}/table").select("community", "author", "n_posts", "last_retrieved")
