"""Jobs over the weekly sales export: ingest, market-share tables, weekly brief and their publication.

Each ``run_*`` function takes a SparkSession and the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.plans import market_share as ms
from insightkit.plans import weekly_brief as wb
from insightkit.plans.report_sheet import value_map_sheet
from insightkit.session import cut_lineage
from insightkit.sources.brief_export import parse_exports, snapshot_from_export
from insightkit.sources.sales_export import clean_sales, sales_rejects, write_clean_sales, write_rejects
from insightkit.sources.sinks import fresh_output_path, job_output_path, publish_tables, read_dated, write_dated
from insightkit.sources.tables import read_table


def run_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the export, writes the typed table partitioned by week_end and the quarantined lines, and
    returns the written typed table."""
    raw = read_table(spark, data_dir, "retail_sales")
    root = fresh_output_path(spark, data_dir, "sales")
    write_clean_sales(clean_sales(raw), f"{root}/clean")
    write_rejects(sales_rejects(raw), f"{root}/rejects")
    written = spark.read.parquet(f"{root}/clean")
    return written.select(
        "line_no", "week_end", "period", "size_band", "price_band", "quantum_dot", "series", "brand", "outlet",
        "platform", "dollars", "units")


def run_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_rejects(read_table(spark, data_dir, "retail_sales"))


def _report(spark, data_dir) -> ms.SalesReport:
    return ms.SalesReport.from_dir(spark, data_dir)


def run_week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).calendar


def run_reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).periods


def run_industry_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.industry_size_mix(_report(spark, data_dir))


def run_brand_share_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.brand_share_by_size(_report(spark, data_dir))


def run_outlet_unit_share(spark: SparkSession, data_dir: str, outlet: str = ms.DEFAULT_OUTLET) -> DataFrame:
    return ms.outlet_unit_share(_report(spark, data_dir), outlet)


def run_price_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.price_band_share(_report(spark, data_dir))


def run_brand_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.brand_price_index(_report(spark, data_dir))


def run_volume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.volume_table(_report(spark, data_dir))


def run_average_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.average_selling_price(_report(spark, data_dir))


def run_weekly_brand_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.weekly_brand_share_series(_report(spark, data_dir))


def run_outlet_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.outlet_share_series(_report(spark, data_dir))


def run_weekly_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of all stored brief exports, one row per file and entity."""
    return snapshot_from_export(parse_exports(read_table(spark, data_dir, "brief_exports")))


def run_outlet_rollup(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Outlet roll-up, also written under the run date (default: today)."""
    out = ms.outlet_rollup(ms.load_clean_sales(spark, data_dir))
    run_date, path = run_date or dt.date.today(), job_output_path(spark, data_dir, "outlet_rollup")
    write_dated(out.coalesce(1), path, run_date)
    return read_dated(spark, path, run_date).drop("run_date")


def value_map_tables(report: ms.SalesReport) -> dict[str, DataFrame]:
    """The seven market-share tables of one run, sharing the period cube."""
    shares = cut_lineage(ms.brand_share_by_size(report))
    volumes = cut_lineage(ms.volume_table(report))
    return {
        "industry_size_mix": ms.industry_size_mix(report),
        "brand_share_by_size": shares,
        "outlet_unit_share": ms.outlet_unit_share(report),
        "price_band_share": ms.price_band_share(report),
        "brand_price_index": ms.brand_price_index(report, shares),
        "volume_table": volumes,
        "average_selling_price": ms.average_selling_price(report, volumes),
    }


def run_value_map_report(spark: SparkSession, data_dir: str, run_date: dt.date | str = "2024-11-18",
                         wide: bool = False) -> DataFrame:
    """Publishes the seven market-share tables under ``run_date`` and returns the manifest.

    The seven tables share one materialised period cube instead of rescanning the export seven times. With
    ``wide``, each table is also published in report layout (periods across, formatted text) as ``<name>_wide``.
    """
    report = ms.SalesReport(ms.load_clean_sales(spark, data_dir))
    root = job_output_path(spark, data_dir, "value_map")
    tables = value_map_tables(report)
    if wide:
        periods = [r.period for r in ms.period_order(report.periods).orderBy("period_ord").collect()]
        tables.update({f"{n}_wide": ms.wide_layout(t, n, periods) for n, t in list(tables.items())})
    return publish_tables(spark, tables, root, run_date)


def run_value_map_sheet(spark: SparkSession, data_dir: str, run_date: dt.date | str = "2024-11-18") -> DataFrame:
    """Lays the seven tables out as the report sheet, publishes it under ``run_date`` and returns what was written."""
    report = ms.SalesReport(ms.load_clean_sales(spark, data_dir))
    path = job_output_path(spark, data_dir, "value_map_sheet")
    write_dated(value_map_sheet(value_map_tables(report), report.period_labels).coalesce(1), path, run_date)
    return read_dated(spark, path, run_date).drop("run_date")


def _brief(spark, data_dir, report_week=None) -> wb.WeeklyBrief:
    return wb.WeeklyBrief.from_dir(spark, data_dir, report_week)


def run_weekly_snapshot(spark: SparkSession, data_dir: str, report_week=None) -> DataFrame:
    return wb.weekly_snapshot(_brief(spark, data_dir, report_week))


def run_sales_growth(spark: SparkSession, data_dir: str, report_week=None) -> DataFrame:
    return wb.sales_growth(wb.weekly_snapshot(_brief(spark, data_dir, report_week)))


def run_share_change(spark: SparkSession, data_dir: str, report_week=None) -> DataFrame:
    return wb.share_change(wb.weekly_snapshot(_brief(spark, data_dir, report_week)))


def run_premium_share_change(spark: SparkSession, data_dir: str, report_week=None) -> DataFrame:
    return wb.premium_share_change(_brief(spark, data_dir, report_week))


def run_price_index_trend(spark: SparkSession, data_dir: str, report_week=None) -> DataFrame:
    return wb.price_index_trend(wb.weekly_snapshot(_brief(spark, data_dir, report_week)))


def run_price_index_scorecard(spark: SparkSession, data_dir: str, report_week=None) -> DataFrame:
    brief = _brief(spark, data_dir, report_week)
    return wb.price_index_scorecard(brief, read_table(spark, data_dir, "brand_targets"))


def run_weekly_brief_narrative(spark: SparkSession, data_dir: str, report_week=None) -> DataFrame:
    return wb.weekly_brief_narrative(_brief(spark, data_dir, report_week))


def weekly_brief_tables(brief: wb.WeeklyBrief, targets: DataFrame) -> dict[str, DataFrame]:
    snapshot = wb.weekly_snapshot(brief)
    return {
        "weekly_snapshot": snapshot,
        "sales_growth": wb.sales_growth(snapshot),
        "share_change": wb.share_change(snapshot),
        "premium_share_change": wb.premium_share_change(brief),
        "price_index_trend": wb.price_index_trend(snapshot),
        "price_index_scorecard": wb.price_index_scorecard(brief, targets, snapshot),
    }


def run_weekly_brief_report(spark: SparkSession, data_dir: str, run_date: dt.date | str = "2024-11-18",
                            report_week=None) -> DataFrame:
    """Publishes the six weekly brief tables under ``run_date`` and returns the manifest."""
    brief = wb.WeeklyBrief(ms.SalesReport(ms.load_clean_sales(spark, data_dir)), report_week)
    tables = weekly_brief_tables(brief, read_table(spark, data_dir, "brand_targets"))
    return publish_tables(spark, tables, job_output_path(spark, data_dir, "weekly_brief"), run_date)


def run_weekly_price_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.weekly_price_index_series(_report(spark, data_dir))
