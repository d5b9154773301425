"""Mixing sources to target weights by Poisson replication, with built-in functions only.

A document of source s is repeated k times, where k is Poisson distributed with the mean that brings s to its target
share. A hash of the document's text, id and the seed stands for the random number, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.llm.shared import bind, read_table, stored, unused

#: Without given weights, a source's share grows as its size to this power, which lifts small sources.
SMOOTHING = 0.7
SEED = 17
#: A Poisson count of a larger mean is the sum of several counts of equal means up to this one.
LARGEST_MEAN = 8.0
#: Counts above this have a probability under 1e-16 at the largest mean.
LARGEST_COUNT = 48


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) from the upper 52 bits of a hash."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def cumulative(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2 ... ``LARGEST_COUNT`` events for a Poisson mean of up to ``LARGEST_MEAN``."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_COUNT)), start, add, lambda acc: acc["sums"])


def source_means(docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0,
                 source_column: str = "source", text_column: str = "text") -> DataFrame:
    """One row per source: its characters, target share, mean count and the tables that turn a hash into a count.

    ``size`` is the mix's length in multiples of the input's. Sources absent from given ``weights`` get none; a null
    source is a source of its own and never has a given weight. Texts without characters add nothing to a source.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(
        F.coalesce(F.sum(F.length(text_column)), F.lit(0)).cast("double").alias("chars"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("chars", F.lit(SMOOTHING)))
    else:
        listed = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        weighted = sizes.join(listed, "source", "left").fillna(0.0, "weight")
    found = stored(weighted, "mix-sources")
    total = found.filter("chars > 0").agg(F.sum("chars").alias("c"), F.sum("weight").alias("w")).first()
    share = F.when(F.col("chars") > 0, F.col("weight")).otherwise(0.0) / F.lit(total["w"] or 1.0)
    parts = F.greatest(F.lit(1), F.ceil(F.col("mean") / LARGEST_MEAN)).cast("int")
    return stored(
        found.withColumn("share", share)
        .withColumn("mean", F.when(F.col("chars") > 0, F.col("share") * F.lit((total["c"] or 0.0) * size) / F.col("chars")).otherwise(0.0))
        .withColumn("parts", parts).withColumn("table", bind(F.col("mean") / F.col("parts"), cumulative)), "mix-means")


def copies(means_table: Column, parts: Column, *identity: Column) -> Column:
    """The Poisson count of a document: for each part, how many cumulative probabilities its random number exceeds."""
    def count(part: Column) -> Column:
        return bind(_uniform(F.lit(SEED), part, *identity), lambda u: F.size(F.filter(means_table, lambda p: p < u)))

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda n, part: n + count(part))


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0, id_column: str = "doc_id",
        source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The mixed corpus in random order: each document's columns, once per copy, and ``copy`` counting from 1.

    Sources meet their target shares of all characters in expectation. Repeated rows get the same count. An input
    column named ``copy`` keeps its place, and the count is then called ``mix_copy``.
    """
    means = source_means(docs, weights, size, source_column, text_column)
    number = "mix_copy" if "copy" in docs.columns else "copy"
    times, place = unused(docs, "times"), unused(docs, "place")
    identity = (docs[id_column], docs[text_column])
    counted = docs.join(means, docs[source_column].eqNullSafe(means["source"])).select(
        *[docs[c] for c in docs.columns], copies(means["table"], means["parts"], *identity).alias(times)).filter(F.col(times) > 0)
    repeated = counted.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(times))).alias(number))
    hashed = repeated.withColumn(place, F.xxhash64(F.lit(SEED + 1), F.col(id_column), F.col(number), F.col(text_column)))
    return hashed.repartition(place).sortWithinPartitions(place).drop(place)


def run_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix(read_table(spark, data_dir, "documents"))
