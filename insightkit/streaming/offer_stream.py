"""Current price and stock status per tracked model, kept up to date as stored pages stream in.

Tiles are parsed per page as in the batch extraction, matched to the tracked catalogue (a static,
size-checked broadcast), and reduced per model with a ``max(struct)`` whose first field is the crawl time, so a
page that arrives late with an older crawl time never replaces a newer sighting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.plans.price_monitor import all_offers, tracked_models
from insightkit.sources.sinks import fresh_output_path
from insightkit.sources.tables import read_stream, read_table
from insightkit.streaming.upsert import read_upserted, upsert_batch

KEYS = ["channel", "brand", "model"]


def latest_offers(offers: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Latest tracked sighting per model (greatest crawl time, then lowest page, tile and page id)."""
    tracked = tracked_models(catalogue).select(*KEYS)
    matched = offers.join(tracked, KEYS, "left_semi")
    latest = F.max(F.struct(
        F.col("crawled_at").alias("crawled_at"), (-F.col("page_no")).alias("np"), (-F.col("tile_no")).alias("nt"),
        (-F.col("page_id")).alias("ni"), "price", "status", "clearance"))
    return matched.groupBy(*KEYS).agg(latest.alias("l"), F.count(F.lit(1)).alias("n_sightings"))


def flatten(latest: DataFrame) -> DataFrame:
    return latest.select(*KEYS, F.col("l.crawled_at").alias("crawled_at"), F.col("l.price").alias("price"),
                         F.col("l.status").alias("status"), F.col("l.clearance").alias("clearance"), "n_sightings")


def start_offer_stream(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    pages = read_stream(spark, data_dir, "listing_pages", max_files_per_trigger)
    catalogue = read_table(spark, data_dir, "tracked_models")
    writer = (flatten(latest_offers(all_offers(pages), catalogue)).writeStream.outputMode("update")
              .foreachBatch(lambda batch, _: upsert_batch(batch, table_path, KEYS, partition_by=["channel", "brand"]))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_latest_offer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams every stored page, then returns the current price-and-status table.

    Each call starts from an empty state, since a stream ignores changes in files that it has read before. To go on from
    an earlier state, start the stream with its table and checkpoint."""
    root = fresh_output_path(spark, data_dir, "latest_offer_stream")
    query = start_offer_stream(spark, data_dir, f"{root}/table", f"{root}/_checkpoint")
    query.awaitTermination()
    return read_upserted(spark, f"{root}/table").select(*KEYS, "crawled_at", "price", "status", "clearance",
                                                        "n_sightings")
