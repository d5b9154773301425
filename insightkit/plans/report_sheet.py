"""The market-share tables laid out as one report sheet: blocks below each other, entities and periods across, figures as text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightkit.functions.formatting import as_dollars, as_percent
from insightkit.plans.market_share import INDUSTRY, LISTED_PRICE_BANDS, LISTED_SIZE_BANDS, PREMIUM_ROLLUP, TOTAL, TRACKED_BRANDS, YTD

SIZE_ROWS = [TOTAL, *reversed(LISTED_SIZE_BANDS)]
PRICE_ROWS = [*reversed(LISTED_PRICE_BANDS), PREMIUM_ROLLUP]
#: Columns of the sheet per entity: year to date, then the latest weeks, the oldest first.
SLOTS = ["ytd", "w4", "w3", "w2", "w1"]


def place_blocks(blocks: Sequence[tuple[DataFrame, Sequence[str]]], across: Sequence[tuple[str, str]]) -> DataFrame:
    """Places tables below each other: one row per block and listed band, one text column per (entity, slot).

    Each block is a table of cells (band, entity, slot, text) with the bands of its rows from the top. Cells outside the
    listed bands or columns vanish, and a cell that a table lacks is null. ``block`` and ``row_no`` count from 1.
    """
    spark, parts = blocks[0][0].sparkSession, []
    for number, (cells, bands) in enumerate(blocks, 1):
        rows = spark.createDataFrame([(band, None, None, None) for band in bands], "band string, entity string, slot string, text string")
        parts.append(cells.select("band", "entity", "slot", "text").unionByName(rows).select(
            F.lit(number).alias("block"), F.array_position(F.lit(list(bands)), F.col("band")).cast("int").alias("row_no"), "*"))
    cells = parts[0]
    for part in parts[1:]:
        cells = cells.unionByName(part)
    column = lambda entity, slot: F.max(F.when((F.col("entity") == entity) & (F.col("slot") == slot), F.col("text"))).alias(f"{entity.lower()}_{slot}")
    return cells.filter("row_no > 0").groupBy("block", "row_no", "band").agg(*[column(*c) for c in across])


def slots_of(periods: Sequence[str]) -> dict[str, str]:
    """The sheet's slot for each reporting period, given in order of time; the latest week is ``w1``."""
    weeks = [p for p in periods if p != YTD]
    return {YTD: "ytd"} | {week: f"w{i}" for i, week in enumerate(reversed(weeks), 1)}


def value_map_sheet(tables: Mapping[str, DataFrame], periods: Sequence[str]) -> DataFrame:
    """The published sheet: seven blocks from the seven market-share tables.

    1 dollar share, 2 unit share, 3 share within one outlet, 4 price index, 5 share by price band, 6 units, 7 selling price.
    """
    slots = slots_of(periods)
    slot = F.create_map(*[F.lit(x) for pair in slots.items() for x in pair])[F.col("period")]

    def cells(table: DataFrame, text: Column, entity: str = "brand", band: str = "size_band") -> DataFrame:
        return table.select(F.col(band).alias("band"), (F.lit(INDUSTRY) if entity == INDUSTRY else F.col(entity)).alias("entity"),
                            slot.alias("slot"), text.alias("text"))

    def share(measure: str) -> DataFrame:
        of = F.col("measure") == measure
        return cells(tables["industry_size_mix"].filter(of), as_percent("mix_pct"), INDUSTRY).unionByName(
            cells(tables["brand_share_by_size"].filter(of), as_percent("share_pct")))

    whole = lambda name: F.col(name).cast("bigint").cast("string")
    return place_blocks([
        (share("dollars"), SIZE_ROWS), (share("units"), SIZE_ROWS),
        (cells(tables["outlet_unit_share"], as_percent("share_pct")), SIZE_ROWS),
        (cells(tables["brand_price_index"], whole("bpi")), SIZE_ROWS),
        (cells(tables["price_band_share"], as_percent("share_pct"), "entity", "price_band"), PRICE_ROWS),
        (cells(tables["volume_table"], whole("units"), "entity"), SIZE_ROWS),
        (cells(tables["average_selling_price"], as_dollars("asp"), "entity"), SIZE_ROWS),
    ], [(entity, slot) for entity in [INDUSTRY, *TRACKED_BRANDS] for slot in SLOTS])
