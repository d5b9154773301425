"""Jobs over stored listing pages, product returns, price-paid records and the experiment log.

Each ``run_*`` function takes a SparkSession and the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.plans import experiments as ex
from insightkit.plans import price_monitor as pm
from insightkit.plans import property as pr
from insightkit.plans import returns as rt
from insightkit.session import cut_lineage
from insightkit.sources.sinks import fresh_output_path, job_output_path, read_dated, write_dated, write_partitioned
from insightkit.sources.tables import path_exists, read_table


def _pages(spark, data_dir):
    return read_table(spark, data_dir, "listing_pages")


def _catalogue(spark, data_dir):
    return read_table(spark, data_dir, "tracked_models")


def run_extract_tile_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm.extract_tile_offers(_pages(spark, data_dir))


def run_extract_title_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm.extract_title_offers(_pages(spark, data_dir))


def run_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm.crawl_coverage(_pages(spark, data_dir))


def run_reconcile_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm.reconcile_offers(_pages(spark, data_dir), _catalogue(spark, data_dir))


def run_daily_price_report(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Report of one crawl date (default: the latest), written under run_date with the coverage check.

    A date without a crawl gives no rows, and its earlier report is replaced by an empty one."""
    pages, catalogue = _pages(spark, data_dir), _catalogue(spark, data_dir)
    day = dt.date.fromisoformat(str(run_date)) if run_date else pm.latest_crawl_date(pages) or dt.date(1970, 1, 1)
    crawled = pm.pages_of_day(pages, day)
    date = F.lit(str(day)).cast("date")
    report = pm.daily_price_report(cut_lineage(pm.reconcile_offers(crawled, catalogue)), catalogue, date)
    root = job_output_path(spark, data_dir, "daily_price_report")
    write_dated(report.coalesce(1), f"{root}/report", day)
    write_dated(pm.crawl_coverage(crawled).coalesce(1), f"{root}/coverage", day)
    return read_dated(spark, f"{root}/report", day).select(
        "run_date", "iso_week", "division", "channel", "brand", "model", "category", "model_year", "series",
        "size_inch", "found", "price", "status", "clearance", "report_rank")


def run_offer_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm.offer_price_history(pm.reconcile_offers(_pages(spark, data_dir), _catalogue(spark, data_dir)))


def run_price_drop_alerts(spark: SparkSession, data_dir: str, min_drop: float | str = 0.1) -> DataFrame:
    return pm.price_drop_alerts(pm.reconcile_offers(_pages(spark, data_dir), _catalogue(spark, data_dir)), min_drop)


def run_competitor_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history is stored first: it is small, and the comparison reads it several times."""
    return pm.competitor_price_gap(cut_lineage(run_offer_price_history(spark, data_dir)), _catalogue(spark, data_dir))


def run_stock_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm.stock_status_summary(pm.reconcile_offers(_pages(spark, data_dir), _catalogue(spark, data_dir)))


def run_catalogue_model_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm.catalogue_model_lists(_catalogue(spark, data_dir))


def run_unseen_catalogue_models(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, catalogue = _pages(spark, data_dir), _catalogue(spark, data_dir)
    return pm.unseen_catalogue_models(pm.reconcile_offers(pages, catalogue), catalogue, pages)


def _returns(spark, data_dir):
    return read_table(spark, data_dir, "product_returns")


def run_return_cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.cohort_rates(_returns(spark, data_dir), rt.support_cohort())


def run_return_rate_test(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    return rt.two_proportion_test(rt.cohort_rates(_returns(spark, data_dir), rt.support_cohort()), alpha)


def run_return_threshold_test(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    rates = rt.cohort_rates(_returns(spark, data_dir), rt.threshold_cohort(), by_brand=False)
    return rt.overall_test(rates, alpha)


def run_return_rate_alerts(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    return rt.rate_alerts(_returns(spark, data_dir), limit)


def _records(spark, data_dir):
    return read_table(spark, data_dir, "property_sales")


def run_transactions_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened rows, written partitioned by segment; returns the written rows."""
    path = fresh_output_path(spark, data_dir, "transactions_screen")
    write_partitioned(pr.screen_transactions(_records(spark, data_dir)), path, ["segment"])
    return spark.read.parquet(path).select(*pr.SCREEN_COLUMNS)


def run_transaction_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks written one folder per chunk_no; returns the written rows."""
    chunks = pr.transaction_chunks(pr.screen_transactions(_records(spark, data_dir)))
    path = fresh_output_path(spark, data_dir, "transaction_chunks")
    write_partitioned(chunks, path, ["chunk_no"])
    return spark.read.parquet(path).select("transaction_id", "transfer_date", "record_status", "price",
                                           F.col("chunk_no").cast("int"))


def run_current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the records into the current table keyed by transaction_id (built from scratch the first time):
    deletes remove rows for good, changes replace them, and a rerun with the same input changes nothing. The ids of all
    deletes are kept beside the table, so that later records can't bring a transaction back. Both tables are
    checkpointed before they replace the files they were read from."""
    records = pr.with_table_order(_records(spark, data_dir))
    root = job_output_path(spark, data_dir, "current_records")
    path, deletes = f"{root}/current", f"{root}/deleted"
    deleted = records.filter(F.col("record_status") == "D").select(F.col("transaction_id").alias("deleted_id"))
    if path_exists(spark, deletes):
        deleted = deleted.unionByName(spark.read.parquet(deletes))
    deleted = cut_lineage(deleted.distinct())
    current = pr.merge_current(spark.read.parquet(path), records) if path_exists(spark, path) else pr.apply_changes(records)
    current = cut_lineage(current.join(deleted, F.col("transaction_id").eqNullSafe(F.col("deleted_id")), "left_anti"))
    deleted.write.mode("overwrite").parquet(deletes)
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_location_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.location_frequency(pr.screen_transactions(_records(spark, data_dir)))


def _features(spark, data_dir):
    return pr.property_features(pr.screen_transactions(_records(spark, data_dir)))


def run_property_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows, persisted as a table partitioned by segment for reuse by later runs."""
    path = fresh_output_path(spark, data_dir, "property_features")
    write_partitioned(_features(spark, data_dir), path, ["segment"])
    return spark.read.parquet(path).select(*pr.FEATURE_COLUMNS)


def run_nested_samples(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    return pr.nested_samples(_features(spark, data_dir), seed)


def run_train_test_split(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    return pr.train_test_split(_features(spark, data_dir), seed)


def run_price_baseline_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.price_baseline_by_segment(_features(spark, data_dir))


def run_approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.approx_price_quantiles(_records(spark, data_dir))


def run_town_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.town_inventory(_records(spark, data_dir))


def run_lasso_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.PriceExperiment.from_dir(spark, data_dir).fit_model("Lasso Regression")


def run_forest_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.PriceExperiment.from_dir(spark, data_dir).fit_model("Random Forest")


def run_boosted_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.PriceExperiment.from_dir(spark, data_dir).fit_model("Gradient Boosted Trees")


def run_price_model_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 24 runs. Each run's row is written as soon as it ends and replaces the same run's earlier row."""
    path = job_output_path(spark, data_dir, "price_model_runs")
    for run_no, row in pr.PriceExperiment.from_dir(spark, data_dir).run_grid():
        result = spark.createDataFrame([row], pr.RUN_SCHEMA).coalesce(1)
        write_partitioned(result.withColumn("run_no", F.lit(run_no)), path, ["run_no"])
    return spark.read.parquet(path).drop("run_no")


def run_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.price_forecast(run_property_features(spark, data_dir))


def _runs(spark, data_dir):
    return read_table(spark, data_dir, "experiment_runs")


def run_normalized_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.normalized_error(_runs(spark, data_dir))


def run_mean_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.mean_error(_runs(spark, data_dir))


def run_scaling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.scaling_table(_runs(spark, data_dir))


def run_speedup_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.speedup_by_cluster(_runs(spark, data_dir))


def run_return_rate_by_model(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    return rt.model_rate_test(_returns(spark, data_dir), alpha)
