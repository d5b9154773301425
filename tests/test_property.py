import datetime as dt
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from insightkit.plans import monitor_jobs as jobs
from insightkit.plans import property as pr
from insightkit.sources.tables import SCHEMAS
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_current_transactions_brute_force(spark, sf):
    df = pq.read_table(f"{data_dir(sf)}/property_sales.parquet").to_pandas()
    df = df.drop_duplicates(keep="first").reset_index(drop=True)
    want = []
    for tid, g in df.groupby("transaction_id", sort=False, dropna=False):
        if (g["record_status"] == "D").any():
            continue
        changes = g[g["record_status"] == "C"]
        adds = g[g["record_status"] == "A"]
        if len(changes):
            want.append(changes.iloc[-1])
        elif len(adds):
            want.append(adds.iloc[0])
    cols = list(df.columns)
    norm = lambda r: tuple(None if (isinstance(v, float) and pd.isna(v)) or v is pd.NaT or v is None else
                           (v.to_pydatetime() if hasattr(v, "to_pydatetime") else v) for v in r)
    want_set = sorted((norm([r[c] for c in cols]) for r in want), key=str)
    got = jobs.run_current_transactions(spark, data_dir(sf))
    got_set = sorted((tuple(r[c] for c in cols) for r in got.collect()), key=str)
    assert got_set == want_set


def test_merge_current_is_idempotent(spark):
    records = pr.with_table_order(spark.read.schema(SCHEMAS["property_sales"])
                                  .parquet(f"{data_dir('sf0.01')}/property_sales.parquet"))
    full = pr.apply_changes(records)
    half = records.filter(F.col("_ord.r") < 5000)
    current = pr.apply_changes(half)
    merged = pr.merge_current(current, records.filter(F.col("_ord.r") >= 5000))
    again = pr.merge_current(merged, records.filter(F.col("_ord.r") >= 5000))
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_merge_keeps_last_differing_change_on_rerun(spark):
    # Made-up records: one transaction added and changed twice, one added then deleted, one only added.
    base = ("x", None, None, None, None, "T", "D", "A", "A", "A")
    rows = [
        ("{T1}", 100, dt.datetime(2020, 1, 1), "AB1 1AA", "T", "N", "F", "1", None, None, None, "KINGSMERE", *base[5:8], "A"),
        ("{T1}", 110, dt.datetime(2020, 1, 1), "AB1 1AA", "T", "N", "F", "1", None, None, None, "KINGSMERE", *base[5:8], "C"),
        ("{T1}", 120, dt.datetime(2020, 1, 1), "AB1 1AA", "T", "N", "F", "1", None, None, None, "KINGSMERE", *base[5:8], "C"),
        ("{T2}", 200, dt.datetime(2020, 2, 1), "AB1 1AB", "S", "N", "F", "2", None, None, None, "KINGSMERE", *base[5:8], "A"),
        ("{T2}", 200, dt.datetime(2020, 2, 1), "AB1 1AB", "S", "N", "F", "2", None, None, None, "KINGSMERE", *base[5:8], "D"),
        ("{T3}", 300, dt.datetime(2020, 3, 1), "AB1 1AC", "D", "Y", "L", "3", None, None, None, "DUNHOLT", *base[5:8], "A"),
    ]
    records = spark.createDataFrame(rows, SCHEMAS["property_sales"]).withColumn(
        "_ord", F.struct(F.lit("f").alias("f"), F.monotonically_increasing_id().alias("r")))
    records = records.coalesce(1)
    first = pr.apply_changes(records)
    assert {(r.transaction_id, r.price) for r in first.collect()} == {("{T1}", 120), ("{T3}", 300)}
    again = pr.merge_current(first, records)
    assert {(r.transaction_id, r.price) for r in again.collect()} == {("{T1}", 120), ("{T3}", 300)}


def test_current_transactions_rerun_changes_nothing(spark, scratch_dir):
    spark.conf.set("spark.insightkit.outputDir", scratch_dir)
    first = sorted(map(tuple, jobs.run_current_transactions(spark, data_dir("sf0.01")).collect()), key=str)
    second = sorted(map(tuple, jobs.run_current_transactions(spark, data_dir("sf0.01")).collect()), key=str)
    assert first == second


def test_samples_and_splits_laws(spark):
    feats = jobs.run_property_features(spark, data_dir("sf0.1"))
    s = pr.nested_samples(feats).join(pr.train_test_split(feats), ["transaction_id", "segment"])
    assert s.filter((F.col("in_10") & ~F.col("in_25")) | (F.col("in_25") & ~F.col("in_50"))).count() == 0
    shares = s.groupBy("segment").agg(F.count("*").alias("n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in
                                                               ("in_10", "in_25", "in_50", "train_80", "train_70")])
    for r in shares.collect():
        if r.n >= 10000:
            assert abs(r.in_10 - 0.10) < 0.01 and abs(r.in_25 - 0.25) < 0.01 and abs(r.in_50 - 0.5) < 0.01
            assert abs(r.train_80 - 0.8) < 0.01 and abs(r.train_70 - 0.7) < 0.01
    again = pr.nested_samples(feats.repartition(3))
    assert again.exceptAll(pr.nested_samples(feats)).count() == 0


def _planted_records(spark, n=4000):
    # Made-up price-paid rows whose price depends on city, type, tenure and year, plus noise.
    rnd = random.Random(5)
    cities = pr.STUDY_CITIES
    city_level = dict(zip(cities, [400000, 150000, 180000, 210000, 120000]))
    type_mult = {"D": 1.6, "S": 1.2, "T": 1.0, "F": 0.8}
    rows = []
    for i in range(n):
        city = rnd.choice(cities)
        ptype = rnd.choice(list(type_mult))
        year = rnd.randint(1995, 2024)
        district = rnd.randint(1, 6)
        price = city_level[city] * type_mult[ptype] * (1 + (year - 1995) * 0.05) * (1 + district * 0.05)
        price *= rnd.uniform(0.9, 1.1)
        rows.append((f"{{T{i:06d}}}", int(price), dt.datetime(year, rnd.randint(1, 12), 1), f"{city[:2]}{district} 1AA",
                     ptype, rnd.choice("YN"), rnd.choice("FL"), "1", None, None, None, city, "D", "C", "A", "A"))
    return spark.createDataFrame(rows, SCHEMAS["property_sales"])


def test_models_beat_mean_predictor_on_planted_signal(spark):
    exp = pr.PriceExperiment(_planted_records(spark))
    for model in pr.MODELS:
        result = {r.segment: r for r in exp.fit_model(model).collect()}
        for segment in pr.SEGMENTS:
            vec = exp.vectors(segment)
            split = pr.MODELS[model][0]
            mean = vec.filter(F.col(split)).agg(F.avg("label")).first()[0]
            base = vec.filter(~F.col(split)).agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]
            assert result[segment].rmse < base, (model, segment, result[segment].rmse, base)


def test_forecast_uses_earlier_years_only(spark):
    features = pr.property_features(pr.screen_transactions(_planted_records(spark))).checkpoint()
    got = pr.price_forecast(features).toPandas().set_index("transaction_id")
    dearer = features.withColumn("label", F.when(F.col("year") == 2024, F.col("label") * 9).otherwise(F.col("label")))
    again = pr.price_forecast(dearer).toPandas().set_index("transaction_id")
    assert set(got.year) == {2024} and len(got) == features.filter("year = 2024").count()
    assert (got.forecast - again.forecast.loc[got.index]).abs().max() < 1e-6
    median = {r.segment: r.m for r in features.filter("year = 2023").groupBy("segment").agg(
        F.median("label").alias("m")).collect()}
    assert (got.forecast - got.price).abs().median() < (got.segment.map(median) - got.price).abs().median()


def test_median_error_is_the_exact_median(spark):
    for labels in ([5.0], [1.0, 9.0], [4.0, 1.0, 30.0], [8.0, 2.0, 2.0, 7.0]):
        rows = spark.createDataFrame([(v,) for v in labels], "label double")
        assert rows.agg(pr.median_error(F.lit(0.0), len(labels))).first()[0] == pd.Series(labels).median()


def test_deleted_transactions_stay_deleted(spark, scratch_dir):
    # Made-up batches: the second one changes a transaction that the first one deleted.
    rest = (dt.datetime(2020, 1, 1), "AB1 1AA", "T", "N", "F", "1", None, None, None, "KINGSMERE", "D", "C", "A")
    batches = [[("{T1}", 100, *rest, "A"), ("{T1}", 100, *rest, "D"), ("{T2}", 200, *rest, "A")],
               [("{T1}", 150, *rest, "C"), ("{T2}", 250, *rest, "C")], [("{T1}", 160, *rest, "C")]]
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS["property_sales"]).coalesce(1).write.mode("overwrite").parquet(
            f"{scratch_dir}/property_sales.parquet")
        current = jobs.run_current_transactions(spark, scratch_dir)
    assert [(r.transaction_id, r.price) for r in current.collect()] == [("{T2}", 250)]


def test_runs_side_by_side_equal_runs_in_turn(spark, monkeypatch):
    monkeypatch.setattr(pr, "MODELS", {"Lasso Regression": pr.MODELS["Lasso Regression"]})
    experiment = pr.PriceExperiment(_planted_records(spark))
    together, in_turn = (sorted(experiment.run_grid(n)) for n in (4, 1))
    assert [n for n, _ in together] == list(range(1, 9)) and all(row[-1] > 0 for _, row in together)
    for (_, a), (_, b) in zip(together, in_turn):
        assert a[:5] == b[:5] and a[5:8] == pytest.approx(b[5:8], rel=1e-6)
