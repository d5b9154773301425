"""Clean-up of the raw weekly sales export.

Every export line is classified in one projection: valid lines become the typed sales table, the others
are quarantined with the first reason that applies. Nothing is dropped silently: kept plus rejected lines
are exactly the export's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightkit.functions.dates import week_end_from_label
from insightkit.functions.numbers import MONEY_TYPE, parse_accounting, parse_integer

TEXT_FIELDS = ["period", "size_band", "quantum_dot", "series", "brand", "outlet", "price_band", "platform",
               "dollars", "units"]

# Size-band recodes of the report: 55 and 58 merge, the open top band is renamed.
SIZE_BAND_RECODE = {"55": "55-58", "58": "55-58", ">75": "77+"}
# Price-band recodes: three low bands merge into <500$, two high bands into 2000$+.
PRICE_BAND_RECODE = {"<300$": "<500$", "300$-400$": "<500$", "400$-500$": "<500$",
                     "2000$-3000$": "2000$+", "3000$+": "2000$+"}

CLEAN_COLUMNS = ["line_no", "week_end", "period", "size_band", "price_band", "quantum_dot", "series", "brand",
                 "outlet", "platform", "dollars", "units"]


def recode(c: str, mapping: dict[str, str]):
    """Whole-cell replacement; unmapped values pass through."""
    expr = F.col(c)
    out = None
    for src, dst in mapping.items():
        out = (F.when(expr == src, dst) if out is None else out.when(expr == src, dst))
    return out.otherwise(expr) if out is not None else expr


def classify_sales_lines(raw: DataFrame) -> DataFrame:
    """Parses every line once; ``reason`` is null for valid lines."""
    missing = F.lit(False)
    for c in TEXT_FIELDS:
        missing = missing | F.col(c).isNull()
    parsed = raw.select(
        "line_no", *TEXT_FIELDS,
        week_end_from_label("period").alias("_week_end"),
        parse_accounting("dollars").alias("_dollars"),
        parse_integer("units").alias("_units"),
    )
    reason = (F.when(missing, "missing field")
               .when(F.col("_week_end").isNull(), "bad week")
               .when(F.col("_dollars").isNull(), "bad dollars")
               .when(F.col("_units").isNull(), "bad units"))
    return parsed.withColumn("reason", reason)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Typed sales lines: week_end, recoded bands, dollars as decimal(18,2), units as double."""
    lines = classify_sales_lines(raw).filter(F.col("reason").isNull())
    return lines.select(
        "line_no",
        F.col("_week_end").alias("week_end"),
        "period",
        recode("size_band", SIZE_BAND_RECODE).alias("size_band"),
        recode("price_band", PRICE_BAND_RECODE).alias("price_band"),
        "quantum_dot", "series", "brand", "outlet", "platform",
        F.col("_dollars").cast(MONEY_TYPE).alias("dollars"),
        F.col("_units").cast("double").alias("units"),
    )


def sales_rejects(raw: DataFrame) -> DataFrame:
    """Lines the clean-up rejects, with the first reason that applies and the raw text."""
    return (classify_sales_lines(raw).filter(F.col("reason").isNotNull())
            .select("line_no", "reason", "period", "dollars", "units"))


def write_clean_sales(clean: DataFrame, path: str) -> None:
    """Writes the typed table partitioned by week_end. Dynamic partition overwrite: a rerun of the same
    export replaces its weeks and leaves other weeks alone.

    Range partitioning on (week_end, line_no) keeps each task to a few weeks, so the file count stays near
    the task count, and splits a busy week over several tasks instead of one.
    """
    (clean.repartitionByRange("week_end", "line_no")
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("week_end").parquet(path))


def write_rejects(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("overwrite").parquet(path)
