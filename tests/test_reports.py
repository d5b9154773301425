import pyarrow.parquet as pq
from pyspark.sql import functions as F

from insightkit.operators.relational import group_mean, min_max_scale, preview
from insightkit.plans import monitor_jobs, sales_jobs
from tests.conftest import data_dir


def test_approx_quantiles_are_group_prices_near_exact_rank(spark):
    d = data_dir("sf0.01")
    got = {(r.town_city, r.year): r for r in monitor_jobs.run_approx_price_quantiles(spark, d).collect()}
    df = pq.read_table(f"{d}/property_sales.parquet").to_pandas()
    df["year"] = df["transfer_date"].dt.year
    for (town, year), g in df.groupby(["town_city", "year"]):
        r = got[(town, year)]
        prices = sorted(g["price"].tolist())
        n = len(prices)
        assert r.n_rows == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in prices
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_weekly_brief_report_manifest_counts_tables(spark, scratch_dir):
    spark.conf.set("spark.insightkit.outputDir", scratch_dir)
    d = data_dir("sf0.01")
    manifest = {r.table_name: r.n_rows for r in sales_jobs.run_weekly_brief_report(spark, d, "2024-11-18").collect()}
    assert manifest == {"weekly_snapshot": 7, "sales_growth": 7, "share_change": 6, "premium_share_change": 12,
                        "price_index_trend": 6, "price_index_scorecard": 10}
    again = {r.table_name: r.n_rows for r in sales_jobs.run_weekly_brief_report(spark, d, "2024-11-18").collect()}
    assert again == manifest


def test_narrative_has_both_languages_and_numbers(spark):
    rows = sales_jobs.run_weekly_brief_narrative(spark, data_dir("sf0.01")).collect()
    assert {r.lang for r in rows} == {"en", "zh"}
    assert len(rows) == 2 * (7 + 6 + 6)
    growth = {r.entity: r.sentence for r in rows if r.topic == "growth" and r.lang == "en"}
    figures = {r.entity: r for r in sales_jobs.run_sales_growth(spark, data_dir("sf0.01")).collect()}
    for entity, sentence in growth.items():
        wow = figures[entity].signed_dollars_wow
        assert (wow or "n/a") in sentence


def test_experiment_grid_runs_every_cell(spark, scratch_dir):
    spark.conf.set("spark.insightkit.outputDir", scratch_dir)
    rows = monitor_jobs.run_price_model_experiments(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 24 and len({(r.segment, r.dataset_size, r.model) for r in rows}) == 24
    for seg in ("Capital", "Rest"):
        for model in ("Lasso Regression", "Random Forest", "Gradient Boosted Trees"):
            sizes = {r.dataset_size: r.n_train + r.n_test for r in rows if r.segment == seg and r.model == model}
            assert sizes["10%"] <= sizes["25%"] <= sizes["50%"] <= sizes["100%"]
    assert all(r.seconds > 0 and r.rmse > 0 for r in rows)


def test_small_operators(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 5.0)], "k string, v double")
    means = {(r.k, r.v): r.group_mean for r in group_mean(df, ["k"], "v").collect()}
    assert means[("a", 1.0)] == 2.0 and means[("b", 5.0)] == 5.0
    scaled = {r.v: r.scaled for r in min_max_scale(df, "v").collect()}
    assert scaled[1.0] == 0.0 and scaled[5.0] == 1.0 and scaled[3.0] == 0.5
    assert [r.v for r in preview(df, ["v"], 2).collect()] == [1.0, 3.0]
    same = spark.createDataFrame([("a", 2.0), ("a", 2.0)], "k string, v double")
    assert all(r.scaled is None for r in min_max_scale(same, "v", ["k"]).collect())
