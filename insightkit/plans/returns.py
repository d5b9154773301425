"""Return-rate test: do two cohorts have different return rates?

Cohort sums are one conditional aggregate per group (overall and per brand, as grouping sets), and the
two-proportion z-test is column arithmetic on that tiny result, with the normal tail from a closed-form
approximation instead of a statistics library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightkit.functions.stats import two_proportion_columns

ALL = "ALL"
# Cohorts of the installation-support flag.
SUPPORT_COHORTS = {"Y": 1, "N": 2}
# Threshold rule on the stored (negative) return count: above is cohort 1, below cohort 2, equal in neither.
RETURNS_THRESHOLD = -50


def support_cohort() -> Column:
    c = F.col("install_support")
    out = None
    for value, cohort in SUPPORT_COHORTS.items():
        out = F.when(c == value, cohort) if out is None else out.when(c == value, cohort)
    return out


def threshold_cohort(threshold: int = RETURNS_THRESHOLD) -> Column:
    return F.when(F.col("returns") > threshold, 1).when(F.col("returns") < threshold, 2)


def cohort_rates(returns: DataFrame, cohort: Column, by_brand: bool = True) -> DataFrame:
    """Events (minus summed returns), trials (summed sales) and rate per (grp, cohort); grp is ALL or a brand."""
    rows = (returns.filter(F.col("returns").isNotNull() & F.col("unit_sales").isNotNull())
            .withColumn("cohort", cohort).filter(F.col("cohort").isNotNull()))
    per_brand = rows.groupBy(F.col("brand").alias("grp"), "cohort").agg(
        F.sum("returns").alias("r"), F.sum("unit_sales").alias("n"))
    overall = per_brand.groupBy("cohort").agg(F.sum("r").alias("r"), F.sum("n").alias("n")).withColumn(
        "grp", F.lit(ALL))
    parts = overall.unionByName(per_brand) if by_brand else overall
    return parts.select("grp", F.col("cohort").cast("int").alias("cohort"), (-F.col("r")).cast("bigint").alias("events"),
                        F.col("n").cast("bigint").alias("trials"),
                        F.try_divide(-F.col("r").cast("double"), F.col("n").cast("double")).alias("rate"))


def two_proportion_test(rates: DataFrame, alpha: float = 0.05, by: tuple[str, ...] = ("grp",)) -> DataFrame:
    """Pooled two-proportion z-test per group; an absent cohort counts as 0 events in 0 trials."""
    wide = rates.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("cohort") == 1, F.col("trials"))), F.lit(0)).cast("bigint").alias("n1"),
        F.coalesce(F.sum(F.when(F.col("cohort") == 1, F.col("events"))), F.lit(0)).cast("bigint").alias("x1"),
        F.coalesce(F.sum(F.when(F.col("cohort") == 2, F.col("trials"))), F.lit(0)).cast("bigint").alias("n2"),
        F.coalesce(F.sum(F.when(F.col("cohort") == 2, F.col("events"))), F.lit(0)).cast("bigint").alias("x2"),
    )
    cols = two_proportion_columns("x1", "n1", "x2", "n2", alpha)
    return wide.select(*by, "n1", "x1", "n2", "x2", *[c.alias(n) for n, c in cols.items()])


def overall_test(rates: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The test over all rows of ``rates`` as one group: always one row, also when both cohorts are empty."""
    absent = rates.sparkSession.createDataFrame([(ALL, 1, 0, 0), (ALL, 2, 0, 0)], "grp string, cohort int, events bigint, trials bigint")
    return two_proportion_test(rates.select("grp", "cohort", "events", "trials").unionByName(absent), alpha)


def model_rate_test(returns: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The installation-support test per (brand, model): which models' return rates differ by cohort."""
    rows = (returns.filter(F.col("returns").isNotNull() & F.col("unit_sales").isNotNull())
            .withColumn("cohort", support_cohort()).filter(F.col("cohort").isNotNull()))
    rates = rows.groupBy("brand", "model", "cohort").agg(
        (-F.sum("returns")).cast("bigint").alias("events"), F.sum("unit_sales").cast("bigint").alias("trials"))
    return two_proportion_test(rates, alpha, by=("brand", "model"))


def rate_alerts(returns: DataFrame, limit: float = 3.0) -> DataFrame:
    """Weekly return rate per model against the model's own earlier weeks: an alert is a rate more than ``limit``
    standard errors above the earlier rate. Lines are summed per week before the window orders them."""
    weekly = (returns.filter(F.col("returns").isNotNull() & F.col("unit_sales").isNotNull())
              .groupBy("brand", "model", "week_end")
              .agg((-F.sum("returns")).alias("events"), F.sum("unit_sales").alias("trials")))
    earlier = Window.partitionBy("brand", "model").orderBy("week_end").rowsBetween(Window.unboundedPreceding, -1)
    dated = lambda c: F.sum(F.when(F.col("week_end").isNotNull(), F.col(c))).over(earlier)
    rated = weekly.select("*", F.try_divide("events", "trials").alias("rate"),
                          F.try_divide(dated("events"), dated("trials")).alias("base_rate"))
    base = F.col("base_rate")
    z = F.when((base > 0) & (base < 1) & (F.col("trials") > 0),
               (F.col("rate") - base) / F.sqrt(base * (1 - base) / F.col("trials")))
    return rated.withColumn("z", z).withColumn("alert", F.coalesce(F.col("z") > limit, F.lit(False)))
