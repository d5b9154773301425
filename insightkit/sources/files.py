"""Sheet-style CSV files: line numbers within each file, header lines below a preamble, blank rows and columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_file_ordinal(df: DataFrame, out: str = "ord") -> DataFrame:
    """0-based line position within each source file of a CSV or text scan.

    Spark reads a large file as many splits. Each task numbers the lines of its own splits, and a small table of counts
    per split says how many lines stand before it, so that no task ever holds a whole file.
    """
    tagged = df.withColumns({"_file": F.col("_metadata.file_path"), "_block": F.col("_metadata.file_block_start"),
                             "_at": F.monotonically_increasing_id()})
    splits = tagged.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).drop("_first", "_lines")
    return tagged.join(starts, ["_file", "_block"]).withColumn(out, F.col("_before") + F.col("_at")).drop("_block", "_at", "_before")


def promote_header(raw: DataFrame, header_ordinal: int, ord_col: str = "ord") -> DataFrame:
    """Drops the preamble lines before ``header_ordinal`` and names the columns from that line.

    Only the header line reaches the driver."""
    header = raw.filter(F.col(ord_col) == header_ordinal).drop(ord_col, "_file").first()
    names = [str(v).strip() if v is not None else f"_c{i}" for i, v in enumerate(header)]
    body = raw.filter(F.col(ord_col) > header_ordinal)
    data_cols = [c for c in raw.columns if c not in (ord_col, "_file")]
    return body.select(*[F.col(c).alias(n) for c, n in zip(data_cols, names)], ord_col)


def drop_blank(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Removes rows whose every column is null and columns that are null on every row (one aggregate)."""
    cols = [c for c in df.columns if c not in keep]
    rows = df.na.drop(how="all", subset=cols)
    counts = rows.agg(*[F.count(F.col(c)).alias(c) for c in cols]).first().asDict()
    return rows.select(*keep, *[c for c in cols if counts[c] > 0])
