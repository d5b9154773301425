"""Reader for the pre-aggregated weekly brief exports.

An export is a CSV file with preamble lines, a label line, one line per entity and a source line. After the entity come
four blocks of six numbers for dollars, units, dollar share and unit share. Within a block, offset 1 is last year, 2 last
week, 3 the current week and 5 year to date; offsets 0 and 4 are not used. The first entity is the market total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightkit.functions.numbers import MONEY_TYPE

BLOCKS = ["dollars", "units", "dollar_share", "unit_share"]
BLOCK_WIDTH = 6
# Offset of each comparison period within a block.
PERIOD_OFFSETS = {"ly": 1, "lw": 2, "cur": 3, "ytd": 5}
MARKET_TOTAL_LABELS = {"Grand Total": "Industry"}
# First cell of the label line, whose other cells date their columns as "Nov 05 2023 - Nov 11 2023".
ENTITY_LABEL = "Brand"


def export_columns(entity: str = "brand") -> list[str]:
    """Positional column names of the export: entity, then ``<block>_<offset>``."""
    return [entity] + [f"{b}_{i}" for b in BLOCKS for i in range(BLOCK_WIDTH)]


def parse_exports(lines: DataFrame) -> DataFrame:
    """Entity lines of many exports, given as (file_name, line_id, line), with named text cells and the week's end.

    Lines up to the label line and lines with a single cell, such as the source line, hold no figures. Files that break off
    before their label line give no rows.
    """
    names = export_columns()
    cells = F.from_csv("line", F.lit(", ".join(f"{n} string" for n in names)))
    parsed = lines.filter(F.col("line").contains(",")).select("file_name", "line_id", cells.alias("c"))
    week = F.substring_index(F.col(f"c.dollars_{PERIOD_OFFSETS['cur']}"), " - ", -1)
    labels = (parsed.filter(F.col("c.brand") == ENTITY_LABEL).groupBy("file_name")
              .agg(F.min(F.struct("line_id", F.try_to_timestamp(week, F.lit("MMM dd yyyy")).cast("date").alias("week_end")))
                   .alias("label")))
    filled = F.coalesce(*[F.col(f"c.{n}") for n in names[1:]]).isNotNull()
    return (parsed.join(labels, "file_name").filter((F.col("line_id") > F.col("label.line_id")) & filled)
            .select("file_name", F.col("label.week_end").alias("week_end"), "c.*"))


def _number(cell: Column, dtype: str) -> Column:
    """The number in a cell such as ``$1,234``; null for an empty cell or text such as ``n/a``."""
    return F.regexp_replace(cell, "[$,]", "").try_cast(dtype)


def snapshot_from_export(export: DataFrame, entity: str = "brand") -> DataFrame:
    """Weekly snapshot form (entity, dollars_*, units_*, dollar_share_*, unit_share_*) of parsed exports; the market total
    is renamed to Industry."""
    label = F.col(entity)
    for src, dst in MARKET_TOTAL_LABELS.items():
        label = F.when(F.col(entity) == src, dst).otherwise(label)
    figures = [_number(F.col(f"{block}_{offset}"), MONEY_TYPE if block == "dollars" else "double").alias(f"{block}_{period}")
               for block in BLOCKS for period, offset in PERIOD_OFFSETS.items()]
    return export.select("file_name", "week_end", label.alias("entity"), *figures)
