"""Generic relational operators used by several jobs.

All of them are compositions of built-in DataFrame operations, so Catalyst keeps pruning, pushdown and
whole-stage codegen. Windows are only applied to data that was aggregated first, so no window ever holds
an unbounded group of fact rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insightkit.session import cut_lineage


def literal_table(spark: SparkSession, column: str, values: Sequence, dtype: str = "string",
                  order_column: str | None = None) -> DataFrame:
    """A small table of listed values, optionally with their 1-based list position."""
    rows = [(v, i + 1) for i, v in enumerate(values)]
    schema = T.StructType([
        T.StructField(column, T._parse_datatype_string(dtype), True),
        T.StructField(order_column or "_pos", T.IntegerType(), False),
    ])
    df = spark.createDataFrame(rows, schema)
    return df if order_column else df.drop("_pos")


def value_grid(spark: SparkSession, columns: dict[str, Sequence], types: dict[str, str] | None = None) -> DataFrame:
    """Every combination of the listed values, built on the driver from the lists themselves (small by
    construction: listed brands, bands, measures and periods), as one single-partition broadcast table."""
    types = types or {}
    schema = ", ".join(f"{name} {types.get(name, 'string')}" for name in columns)
    rows = list(itertools.product(*columns.values()))
    return F.broadcast(spark.createDataFrame(rows, schema).coalesce(1))


def literal_values(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """One-column table of listed text values in a single partition, marked for broadcast, so cross joins
    with it are broadcast nested-loop joins instead of cartesian products over many partitions."""
    return F.broadcast(spark.createDataFrame([(v,) for v in values], f"{column} string").coalesce(1))


def densify(df: DataFrame, domain: DataFrame, keys: Sequence[str], fill: dict[str, object]) -> DataFrame:
    """Exactly one row per row of ``domain`` (a small cross product of listed keys).

    Rows of ``df`` outside the domain vanish; missing cells take ``fill``. The domain is broadcast, its size
    being the product of listed values, not a function of the data.
    """
    joined = F.broadcast(domain).join(df, list(keys), "left")
    return joined.select(
        *[F.col(k) for k in domain.columns],
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) if v is not None else F.col(c)
          for c, v in fill.items()],
    )


def keep_max_ties(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Every row equal to its group's maximum of ``value``. Apply to aggregated rows only."""
    w = Window.partitionBy(*by)
    return df.withColumn("_max", F.max(value).over(w)).filter(F.col(value) == F.col("_max")).drop("_max")


def first_by_order(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                   payload: Sequence[str]) -> DataFrame:
    """For each group, the payload of the row with the lowest ``order`` tuple.

    Expressed as ``min(struct(order..., payload...))``, an aggregate with a map-side partial step, so a hot
    group is combined on every map task instead of being gathered into one window partition.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    names = [f"_o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)], *[F.col(p) for p in payload])
    return df.groupBy(*by).agg(F.min(packed).alias("_first")).select(
        *by, *[F.col(f"_first.{p}").alias(p) for p in payload]
    )


def ratio_to_total(value: Column | str, by: Sequence[str], scale: float = 100.0) -> Column:
    """``scale * value / sum(value) over (partition by ...)``; null when the total is 0."""
    v = F.col(value) if isinstance(value, str) else value
    total = F.sum(v).over(Window.partitionBy(*by))
    return F.lit(scale) * F.try_divide(v.cast("double"), total.cast("double"))


def min_max_scale(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "scaled") -> DataFrame:
    """``(x - min) / (max - min)`` over the whole table or per group; null when max equals min.

    The global form reads the two bounds once as literals instead of using an unpartitioned window.
    """
    if by:
        w = Window.partitionBy(*by)
        lo, hi = F.min(value).over(w), F.max(value).over(w)
        return df.withColumn(out, F.when(hi != lo, (F.col(value) - lo) / (hi - lo)))
    bounds = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = F.lit(bounds["lo"]).cast("double"), F.lit(bounds["hi"]).cast("double")
    return df.withColumn(out, F.when(hi != lo, (F.col(value) - lo) / (hi - lo)))


def flag_repeated(df: DataFrame, key: Sequence[str], out: str = "is_repeated") -> DataFrame:
    """Marks every row whose key occurs more than once. Apply to aggregated rows only."""
    return df.withColumn(out, F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1)


def global_ordinal(df: DataFrame, order: Sequence[str], out: str = "ordinal") -> DataFrame:
    """0-based position of each row in the total order of ``order`` (ties broken arbitrarily).

    Range-partitions on the order, sorts within partitions, and adds per-partition offsets from a small
    count table, instead of a window without partitioning, which would put every row in one task. The tagged
    rows are checkpointed so the ids the offsets refer to cannot change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut_lineage(sorted_df.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(out, F.col("_offset") + F.col("_idx"))
                  .drop("_mid", "_pid", "_idx", "_offset"))


def contiguous_chunks(df: DataFrame, order: Sequence[str], n_chunks: int = 25, out: str = "chunk_no") -> DataFrame:
    """Cuts rows into ``n_chunks`` contiguous runs of ``N // n_chunks`` rows in ``order``; the last chunk
    takes the remainder (unlike ``ntile``, which spreads it)."""
    numbered = global_ordinal(df, order, "_ord")
    size = numbered.count() // n_chunks
    if size == 0:
        chunk = F.col("_ord")
    else:
        chunk = F.least(F.floor(F.col("_ord") / F.lit(size)), F.lit(n_chunks - 1))
    return numbered.withColumn(out, chunk.cast("int")).drop("_ord")


def group_mean(df: DataFrame, by: Sequence[str], value: str, out: str = "group_mean") -> DataFrame:
    """Puts the mean of ``value`` within each group on every row. Apply to aggregated rows only."""
    return df.withColumn(out, F.avg(value).over(Window.partitionBy(*by)))


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, so only ``n`` rows per task travel)."""
    return df.orderBy(*order).limit(n)
