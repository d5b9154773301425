"""The report sheet's cells against worked values; all figures are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from insightkit.plans.report_sheet import place_blocks, value_map_sheet
from insightkit.sources.sinks import publish_tables

PERIODS = ["2024-01-06", "2024-01-13", "YTD"]


def test_blocks_keep_order_gaps_and_listed_cells_only(spark):
    cells = spark.createDataFrame([("b", "X", "w1", "1"), ("a", "X", "w1", None), ("z", "X", "w1", "9"), ("a", "Y", "w1", "9"), ("b", "X", "w9", "9")],
                                  "band string, entity string, slot string, text string")
    rows = place_blocks([(cells, ["b", "a"]), (cells.limit(0), ["k"])], [("X", "w1"), ("X", "w2")]).orderBy("block", "row_no")
    assert rows.columns == ["block", "row_no", "band", "x_w1", "x_w2"]
    assert [tuple(r) for r in rows.collect()] == [(1, 1, "b", "1", None), (1, 2, "a", None, None), (2, 1, "k", None, None)]


def test_sheet_formats_each_block(spark):
    make = lambda rows, names: spark.createDataFrame(rows, names)
    week, ytd = PERIODS[1], "YTD"
    tables = {
        "industry_size_mix": make([(ytd, "dollars", "Total", 100.0), (week, "units", "77+", 7.25)], "period string, measure string, size_band string, mix_pct double"),
        "brand_share_by_size": make([(week, "dollars", "Vantor", "65", 12.5), (PERIODS[0], "units", "Kelso", "32", 0.0)],
                                    "period string, measure string, brand string, size_band string, share_pct double"),
        "outlet_unit_share": make([(ytd, "Aurex", "Total", 3.04)], "period string, brand string, size_band string, share_pct double"),
        "brand_price_index": make([(ytd, "Aurex", "Total", 1234)], "period string, brand string, size_band string, bpi long"),
        "price_band_share": make([(ytd, "Industry", "500$+", 88.1), (ytd, "Myrra", "2000$+", None)], "period string, entity string, price_band string, share_pct double"),
        "volume_table": make([(week, "Industry", "Total", 0.5, 12345678.0)], "period string, entity string, size_band string, dollars double, units double"),
        "average_selling_price": make([(week, "Tessaro", "32", -5), (ytd, "Industry", "Total", 499)], "period string, entity string, size_band string, asp long"),
    }
    rows = value_map_sheet(tables, PERIODS).collect()
    found = {(r["block"], r["band"], c): v for r in rows for c, v in r.asDict().items() if c not in ("block", "row_no", "band") and v is not None}
    assert found == {
        (1, "Total", "industry_ytd"): "100.0%", (2, "77+", "industry_w1"): "7.25%", (1, "65", "vantor_w1"): "12.5%",
        (2, "32", "kelso_w2"): "0.0%", (3, "Total", "aurex_ytd"): "3.04%", (4, "Total", "aurex_ytd"): "1234",
        (5, "500$+", "industry_ytd"): "88.1%", (6, "Total", "industry_w1"): "12345678", (7, "32", "tessaro_w1"): "$-5", (7, "Total", "industry_ytd"): "$499"}
    order = {b: [r["band"] for r in sorted(rows, key=lambda r: r["row_no"]) if r["block"] == b] for b in range(1, 8)}
    assert order[5] == ["2000$+", "1500$-2000$", "1000$-1500$", "800$-1000$", "700$-800$", "500$-700$", "<500$", "500$+"]
    assert all(order[b] == ["Total", "77+", "75", "70", "65", "55-58", "50", "43", "40", "32"] for b in (1, 2, 3, 4, 6, 7))


def test_a_failed_run_leaves_the_old_report(spark, scratch_dir):
    old = {"a": spark.range(3), "b": spark.range(2), "none": spark.range(5).filter("id > 9")}
    manifest = publish_tables(spark, old, scratch_dir, "2024-01-06")
    assert {r["table_name"]: r["n_rows"] for r in manifest.collect()} == {"a": 3, "b": 2, "none": 0}
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, {"a": spark.range(9), "b": spark.range(2).select(F.raise_error(F.lit("stopped")).alias("id"))}, scratch_dir, "2024-01-06")
    assert spark.read.parquet(f"{scratch_dir}/a/run_date=2024-01-06").count() == 3
