"""Property-price regression: screening, features, repeatable samples and MLlib models.

Plan: the price-paid records are screened in one projection. Category indexes and location frequencies are
small aggregates (one row per category value or location) joined back by broadcast behind a size check. Samples
and splits come from hashes of each row's own values and a seed, so membership is repeatable, independent of
partitioning, and needs no shuffle. Features are computed once and checkpointed for all experiment runs.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightkit.operators.relational import contiguous_chunks
from insightkit.session import cut_lineage
from insightkit.sources.tables import read_table

# The five study cities, as written in the records; the first is the capital.
STUDY_CITIES = ["KINGSMERE", "ASHBOROUGH", "DUNHOLT", "MERRIDGE", "CALDERFORD"]
CAPITAL = "KINGSMERE"
SEGMENTS = ["Capital", "Rest"]
SCREEN_COLUMNS = ["transaction_id", "price", "transfer_date", "month", "location", "property_type", "old_new",
                  "duration", "town_city", "record_status", "segment"]
# Categorical features and the name of their index column.
CATEGORIES = {"property_type": "type_idx", "old_new": "old_new_idx", "duration": "duration_idx",
              "town_city": "city_idx"}
FEATURE_COLUMNS = ["transaction_id", "segment", "label", "loc_count", "month_no", "year", "type_idx", "old_new_idx",
                   "duration_idx", "city_idx"]
# Nested sample sizes of the experiments, as fractions.
SAMPLE_FRACTIONS = {"10%": 0.10, "25%": 0.25, "50%": 0.50, "100%": 1.0}
CHUNKS = 25


def screen_transactions(records: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Rows of the study cities (as written) with segment, month, postcode district and price as double."""
    cities = STUDY_CITIES if cities is None else cities
    kept = records.filter(F.col("town_city").isin(cities))
    location = F.when(F.instr(F.col("postcode"), " ") > 0, F.substring_index(F.col("postcode"), " ", 1))
    return kept.select(
        "transaction_id", F.col("price").cast("double").alias("price"), "transfer_date",
        F.trunc(F.to_date("transfer_date"), "month").alias("month"), location.alias("location"),
        "property_type", "old_new", "duration", "town_city", "record_status",
        F.when(F.col("town_city") == CAPITAL, "Capital").otherwise("Rest").alias("segment"),
    )


def transaction_chunks(screened: DataFrame, n_chunks: int = CHUNKS) -> DataFrame:
    """Contiguous chunks in (transfer_date, transaction_id, record_status, price) order."""
    rows = screened.select("transaction_id", "transfer_date", "record_status", "price")
    return contiguous_chunks(rows, ["transfer_date", "transaction_id", "record_status", "price"], n_chunks)


def with_table_order(records: DataFrame) -> DataFrame:
    """Adds ``_ord``: the row's position in the table (file, then row within the file)."""
    return records.withColumn("_ord", F.struct(F.col("_metadata.file_path").alias("f"),
                                               F.col("_metadata.row_index").alias("r")))


def apply_changes(records: DataFrame, order: str = "_ord") -> DataFrame:
    """One current row per transaction: removed when any delete exists, else the last differing change row,
    else the first add row. Exact repeats count once. Aggregation only, so a transaction's rows combine map-side."""
    cols = [c for c in records.columns if c != order]
    distinct = records.groupBy(*cols).agg(F.min(order).alias(order))
    status = F.col("record_status")
    payload = F.struct(F.col(order).alias("o"), *[F.col(c) for c in cols])
    per_id = distinct.groupBy("transaction_id").agg(
        F.max((status == "D").cast("int")).alias("has_delete"),
        F.max(F.when(status == "C", payload)).alias("last_change"),
        F.min(F.when(status == "A", payload)).alias("first_add"),
    )
    chosen = per_id.filter(F.col("has_delete") == 0).select(F.coalesce("last_change", "first_add").alias("row"))
    return chosen.filter(F.col("row").isNotNull()).select(*[F.col(f"row.{c}").alias(c) for c in cols])


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merges a batch of records into a current table keyed by transaction_id.

    For the transactions the batch touches, current rows that the batch repeats exactly are dropped (the batch
    copy carries the position), the remaining current rows come before the batch, and the same rules apply.
    Merging the same batch again therefore changes nothing.
    """
    cols = list(current.columns)
    new = batch if "_ord" in batch.columns else with_table_order(batch)
    new = new.select(*cols, F.struct(F.lit(1).alias("b"), F.col("_ord.f").alias("f"), F.col("_ord.r").alias("r"))
                     .alias("_ord"))
    touched = new.select("transaction_id").distinct()
    untouched = current.join(touched, "transaction_id", "left_anti")
    seen = new.select(*[F.col(c).alias(f"_n_{c}") for c in cols]).distinct()
    same = F.col("transaction_id") == F.col("_n_transaction_id")
    for c in cols[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"_n_{c}"))
    kept_old = (current.join(touched, "transaction_id", "left_semi").join(seen, same, "left_anti")
                .select(*cols, F.struct(F.lit(0).alias("b"), F.lit("").alias("f"), F.lit(0).cast("long").alias("r"))
                        .alias("_ord")))
    merged = apply_changes(kept_old.unionByName(new))
    return untouched.unionByName(merged.select(*cols))


def location_frequency(screened: DataFrame) -> DataFrame:
    return (screened.filter(F.col("location").isNotNull()).groupBy("segment", "location")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def feature_counts(screened: DataFrame) -> DataFrame:
    """Rows per (segment, feature, value) for every categorical feature and for location, from one scan:
    each row is stacked into (feature, value) pairs and counted in a single aggregate."""
    pairs = [F.struct(F.lit(col).alias("feature"), F.col(col).alias("value")) for col in CATEGORIES]
    pairs.append(F.struct(F.lit("location").alias("feature"), F.col("location").alias("value")))
    stacked = screened.select("segment", F.explode(F.array(*pairs)).alias("p")).select(
        "segment", "p.feature", "p.value")
    keep = ((F.col("feature") != "town_city") | (F.col("segment") == "Rest")) & (
        (F.col("feature") != "location") | F.col("value").isNotNull())
    return stacked.filter(keep).groupBy("segment", "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def category_indexes(counts: DataFrame) -> DataFrame:
    """(segment, feature, value, idx): values numbered from 0 by row count descending, ties by value."""
    cats = counts.filter(F.col("feature") != "location")
    w = Window.partitionBy("segment", "feature").orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return cats.withColumn("idx", (F.row_number().over(w) - 1).cast("int")).drop("n")


def property_features(screened: DataFrame) -> DataFrame:
    """Feature rows: label, location frequency, month, year and category indexes.

    The counts behind the frequency and the indexes are one aggregate with one row per category value or
    location, materialised once and joined back by broadcast after a size check."""
    counts = cut_lineage(feature_counts(screened))
    freq = counts.filter(F.col("feature") == "location").select(
        "segment", F.col("value").alias("location"), F.col("n").alias("loc_count"))
    idx = category_indexes(counts)
    rows = screened.filter(F.col("location").isNotNull()).join(freq, ["segment", "location"])
    for col, name in CATEGORIES.items():
        lookup = idx.filter(F.col("feature") == col).select("segment", F.col("value").alias(col),
                                                            F.col("idx").alias(name))
        rows = rows.join(lookup, ["segment", col], "left")
    return rows.select(
        "transaction_id", "segment", F.col("price").alias("label"), F.col("loc_count").cast("bigint"),
        F.month("transfer_date").cast("int").alias("month_no"), F.year("transfer_date").cast("int").alias("year"),
        "type_idx", "old_new_idx", "duration_idx",
        F.when(F.col("segment") == "Rest", F.col("city_idx")).cast("int").alias("city_idx"),
    )


def row_uniform(seed: int, cols: list[str]) -> Column:
    """A repeatable uniform number in [0, 1) from the row's values and a seed (top 53 bits of xxhash64)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def nested_samples(features: DataFrame, seed: int = 7) -> DataFrame:
    """Nested 10/25/50% membership from one uniform number per row, so smaller samples lie inside larger."""
    u = row_uniform(seed, FEATURE_COLUMNS)
    return features.select("transaction_id", "segment", (u < 0.10).alias("in_10"), (u < 0.25).alias("in_25"),
                           (u < 0.50).alias("in_50"))


def train_test_split(features: DataFrame, seed: int = 7) -> DataFrame:
    """Training membership for the 80/20 and 70/30 splits, from a hash independent of the samples'."""
    v = row_uniform(seed * 7919 + 104729, FEATURE_COLUMNS)
    return features.select("transaction_id", "segment", (v < 0.80).alias("train_80"), (v < 0.70).alias("train_70"))


def price_baseline_by_segment(features: DataFrame) -> DataFrame:
    return features.groupBy("segment").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("label").alias("mean_price"),
                                           F.stddev_pop("label").alias("baseline_rmse"))


def approx_price_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of price per (town, year); values are prices of the group."""
    g = records.groupBy("town_city", F.year("transfer_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return g.select("town_city", "year", "n_rows", F.col("q")[0].cast("bigint").alias("p25"),
                    F.col("q")[1].cast("bigint").alias("p50"), F.col("q")[2].cast("bigint").alias("p75"))


def town_inventory(records: DataFrame) -> DataFrame:
    status = F.col("record_status")
    return records.groupBy("town_city").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("transaction_id").alias("n_ids"),
        F.min("transfer_date").alias("first_date"), F.max("transfer_date").alias("last_date"),
        F.count(F.when(status == "C", 1)).alias("n_changes"), F.count(F.when(status == "D", 1)).alias("n_deletes"))


# Model settings of the experiments and the training split each one uses.
MODELS = {
    "Lasso Regression": ("train_70", lambda: LinearRegression(featuresCol="features", labelCol="label",
                                                              elasticNetParam=1.0, regParam=0.1, maxIter=100)),
    "Random Forest": ("train_80", lambda: RandomForestRegressor(featuresCol="features", labelCol="label",
                                                                numTrees=100, maxDepth=5, maxBins=32, seed=11)),
    "Gradient Boosted Trees": ("train_80", lambda: GBTRegressor(featuresCol="features", labelCol="label",
                                                                maxIter=10, maxDepth=5, stepSize=0.1, seed=11)),
}


def assemble(features: DataFrame, segment: str) -> DataFrame:
    """Feature vectors in model order: city indicators (Rest only), loc_count, month_no, year, then type,
    old/new and tenure indicators, each indicator set dropping its last index."""
    cats = (["city_idx"] if segment == "Rest" else []) + ["type_idx", "old_new_idx", "duration_idx"]
    seg = features.filter(F.col("segment") == segment)
    encoder = OneHotEncoder(inputCols=cats, outputCols=[f"{c}_vec" for c in cats], dropLast=True)
    order = (["city_idx_vec"] if segment == "Rest" else []) + ["loc_count", "month_no", "year",
                                                               "type_idx_vec", "old_new_idx_vec", "duration_idx_vec"]
    assembler = VectorAssembler(inputCols=order, outputCol="features")
    model = Pipeline(stages=[encoder, assembler]).fit(seg)
    return model.transform(seg)


def rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg((prediction - F.col("label")) ** 2))


def median_error(prediction: Column, n_rows: int) -> Column:
    """Median distance between prediction and label over ``n_rows`` rows: the mean of the two middle ones. Memory is
    bounded; ranks are exact for some hundred thousand rows and within a millionth of the rows beyond."""
    n = max(n_rows, 1)
    middle = [((n + 1) // 2 - 0.25) / n, (n // 2 + 0.75) / n]
    ranks = F.percentile_approx(F.abs(prediction - F.col("label")), middle, 1_000_000)
    return (ranks[0] + ranks[1]) / 2


def fit_and_score(vectors: DataFrame, model_name: str, score_training: bool = False) -> dict:
    """Fits one model on the training rows and scores the others, and on request the training rows too. Errors named
    ``mean_`` are those of predicting the mean training label everywhere. ``seconds`` is the wall time of this fit,
    its prediction and its scoring of the test rows."""
    split, make = MODELS[model_name]
    train, test = vectors.filter(F.col(split)), vectors.filter(~F.col(split))
    known = F.when(F.col(split), F.col("label"))
    sizes = vectors.agg(F.count_if(F.col(split)).alias("n_train"), F.count_if(~F.col(split)).alias("n_test"),
                        F.avg(known).alias("mean"), F.stddev_pop(known).alias("spread")).first()
    prediction, mean = F.col("prediction"), F.lit(sizes["mean"])
    start = time.perf_counter()
    fitted = make().fit(train)
    errors = fitted.transform(test).agg(
        rmse(prediction).alias("rmse"), median_error(prediction, sizes["n_test"]).alias("median_error"),
        median_error(mean, sizes["n_test"]).alias("mean_median_error")).first().asDict()
    result = {"n_train": sizes["n_train"], "n_test": sizes["n_test"], **errors, "seconds": time.perf_counter() - start}
    if score_training:
        result |= {"train_rmse": fitted.transform(train).agg(rmse(prediction)).first()[0], "mean_train_rmse": sizes["spread"]}
    return result


MODEL_COLUMNS = ["n_train", "n_test", "rmse", "median_error", "mean_median_error"]
LASSO_COLUMNS = ["n_train", "n_test", "rmse", "train_rmse", "mean_train_rmse", "median_error", "mean_median_error"]
RUN_SCHEMA = ("segment string, dataset_size string, model string, n_train bigint, n_test bigint, rmse double, "
              "median_error double, mean_median_error double, seconds double")


def price_forecast(features: DataFrame) -> DataFrame:
    """Prices of each segment's latest year, forecast from earlier years alone.

    Boosted trees predict the logarithm of the price, where a few absurd prices weigh little. A segment with a single year has nothing to learn from and gives no rows.
    """
    parts = []
    for segment in SEGMENTS:
        last = features.filter(F.col("segment") == segment).agg(F.max("year"), F.min("year")).first()
        if last[0] == last[1]:
            continue
        vectors = assemble(features, segment)
        train = vectors.filter((F.col("year") < last[0]) & (F.col("label") > 0)).withColumn("log_price", F.log("label"))
        model = GBTRegressor(labelCol="log_price", maxIter=20, maxDepth=5, seed=11).fit(train)
        parts.append(model.transform(vectors.filter(F.col("year") == last[0])).select(
            "transaction_id", "segment", "year", F.col("label").alias("price"), F.exp("prediction").alias("forecast")))
    if not parts:
        return features.limit(0).select("transaction_id", "segment", "year", F.col("label").alias("price"),
                                        F.col("label").alias("forecast"))
    return reduce(DataFrame.unionByName, parts)


class PriceExperiment:
    """Screened rows, features and split assignments of one run, features checkpointed for reuse."""

    def __init__(self, records: DataFrame, seed: int = 7):
        self.spark = records.sparkSession
        self.screened = screen_transactions(records)
        self.features = cut_lineage(property_features(self.screened))
        self.seed = seed
        u = row_uniform(seed, FEATURE_COLUMNS)
        v = row_uniform(seed * 7919 + 104729, FEATURE_COLUMNS)
        self.assigned = self.features.select(
            "*", (u < 0.10).alias("in_10"), (u < 0.25).alias("in_25"), (u < 0.50).alias("in_50"),
            F.lit(True).alias("in_100"), (v < 0.80).alias("train_80"), (v < 0.70).alias("train_70"))

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, seed: int = 7) -> "PriceExperiment":
        return cls(read_table(spark, data_dir, "property_sales"), seed)

    def vectors(self, segment: str) -> DataFrame:
        return assemble(self.assigned, segment)

    def fit_model(self, model_name: str) -> DataFrame:
        """One model per segment on the full sample."""
        columns = LASSO_COLUMNS if model_name == "Lasso Regression" else MODEL_COLUMNS
        rows = []
        for segment in SEGMENTS:
            vec = self.vectors(segment).persist()
            r = fit_and_score(vec, model_name, score_training="train_rmse" in columns)
            vec.unpersist()
            rows.append((segment, *[r[c] for c in columns]))
        types = ", ".join(f"{c} {'bigint' if c.startswith('n_') else 'double'}" for c in columns)
        return self.spark.createDataFrame(rows, f"segment string, {types}")

    def run_grid(self, parallelism: int = 6) -> Iterator[tuple[int, tuple]]:
        """Every (segment, sample size, model) run as it ends, with its number in the grid: counts, errors and wall time.

        Up to ``parallelism`` runs share the cluster, each in a scheduler pool of its own, since a single fit is a chain of
        short jobs that leaves most cores idle. Each run's clock starts with its own fit; with ``parallelism=1`` no other
        run slows it. The vectors are cached before the first run starts, so that no run is charged for them."""
        context = self.spark.sparkContext
        vectors = {segment: self.vectors(segment).persist() for segment in SEGMENTS}
        for vec in vectors.values():
            vec.count()

        @inheritable_thread_target(self.spark)
        def run(number: int, segment: str, size: str, model_name: str) -> tuple[int, tuple]:
            context.setLocalProperty("spark.scheduler.pool", f"price-model-{number}")
            sample = vectors[segment].filter(F.col(f"in_{size.rstrip('%')}"))
            r = fit_and_score(sample, model_name)
            return number, (segment, size, model_name, *[r[c] for c in MODEL_COLUMNS], r["seconds"])

        pool = ThreadPoolExecutor(parallelism)
        try:
            runs = [pool.submit(run, number, *settings)
                    for number, settings in enumerate(product(SEGMENTS, SAMPLE_FRACTIONS, MODELS), 1)]
            for ended in as_completed(runs):
                yield ended.result()
        finally:
            pool.shutdown(cancel_futures=True)
            for vec in vectors.values():
                vec.unpersist()
