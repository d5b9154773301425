"""Market-share reporting over the weekly sales export.

Plan: the export is scanned once and cleaned in one projection, then aggregated to a weekly cube keyed by
(week_end, brand, size_band, price_band, outlet). The cube's size is bounded by the number of weeks and
listed dimension values, not by the number of sales lines, so every report table below (calendar, period
bridge, shares, indexes, volumes) works on a small table and broadcasts only the period bridge, whose size is
at most four weeks plus one 52-week block.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightkit.functions.dates import iso_week, report_week
from insightkit.functions.numbers import MONEY_TYPE, clamp_min, round_even, round_to_long
from insightkit.operators.relational import densify, literal_values, value_grid
from insightkit.session import cut_lineage
from insightkit.sources.sales_export import clean_sales
from insightkit.sources.tables import read_table

# Brands the reports track, in report order (exact, case-sensitive).
TRACKED_BRANDS = ["Vantor", "Kelso", "Aurex", "Myrra", "Delphin", "Tessaro"]
# Size bands listed in the reports, after recoding; band 24 is sold but not listed.
LISTED_SIZE_BANDS = ["32", "40", "43", "50", "55-58", "65", "70", "75", "77+"]
# Price bands listed in the reports, after recoding.
LISTED_PRICE_BANDS = ["<500$", "500$-700$", "700$-800$", "800$-1000$", "1000$-1500$", "1500$-2000$", "2000$+"]
# The overlapping roll-up row of the price-band table: every listed band except <500$.
PREMIUM_ROLLUP = "500$+"
INDUSTRY = "Industry"
TOTAL = "Total"
YTD = "YTD"
BLOCK_WEEKS = 52
LATEST_WEEKS = 4
DEFAULT_OUTLET = "Warehouse Club"

CUBE_KEYS = ["week_end", "brand", "size_band", "price_band", "outlet"]


def load_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(read_table(spark, data_dir, "retail_sales"))


def weekly_cube(clean: DataFrame) -> DataFrame:
    """Dollars and units per (week, brand, size band, price band, outlet), with partial aggregation."""
    return clean.groupBy(*CUBE_KEYS).agg(
        F.sum("dollars").alias("dollars"),
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def week_calendar(weeks: DataFrame) -> DataFrame:
    """Weeks numbered in date order and cut into 52-week blocks. ``weeks`` holds one column ``week_end``;
    its distinct values are few (one per week), so the ordering window runs on a tiny table."""
    distinct_weeks = weeks.select("week_end").distinct()
    numbered = distinct_weeks.withColumn("week_no", F.row_number().over(Window.orderBy("week_end")).cast("int"))
    block = (F.floor((F.col("week_no") - 1) / BLOCK_WEEKS) + 1).cast("int")
    return (numbered.withColumn("block_no", block)
            .withColumn("week_in_block", (F.col("week_no") - F.lit(BLOCK_WEEKS) * (F.col("block_no") - 1)).cast("int"))
            .withColumn("is_last_block", F.col("block_no") == F.max("block_no").over(Window.partitionBy()))
            .withColumn("report_week", report_week("week_end"))
            .withColumn("iso_week", iso_week("week_end"))
            .select("week_end", "week_no", "block_no", "week_in_block", "is_last_block", "report_week", "iso_week"))


def reporting_periods(calendar: DataFrame) -> DataFrame:
    """(period, week_end) bridge: each of the four latest weeks alone, labelled yyyy-MM-dd, and YTD = the
    weeks of the last block."""
    max_week = F.max("week_no").over(Window.partitionBy())
    latest = (calendar.withColumn("_max", max_week)
              .filter(F.col("week_no") > F.col("_max") - LATEST_WEEKS)
              .select(F.date_format("week_end", "yyyy-MM-dd").alias("period"), "week_end"))
    ytd = calendar.filter("is_last_block").select(F.lit(YTD).alias("period"), "week_end")
    return latest.unionByName(ytd)


def period_order(periods: DataFrame) -> DataFrame:
    """Report column order: the four weeks oldest first, then YTD."""
    return periods.select("period").distinct().withColumn(
        "period_ord", F.when(F.col("period") == YTD, 99).otherwise(F.dense_rank().over(Window.orderBy("period")))
    )


def period_cube(cube: DataFrame, periods: DataFrame) -> DataFrame:
    """The weekly cube summed per reporting period; the period bridge is broadcast (at most 56 rows)."""
    return (cube.join(F.broadcast(periods), "week_end")
            .groupBy("period", "brand", "size_band", "price_band", "outlet")
            .agg(F.sum("dollars").alias("dollars"), F.sum("units").alias("units")))


class SalesReport:
    """Shared intermediate tables of one market-share run: cleaned lines, weekly cube, calendar and bridge.

    The weekly cube (bounded by weeks x listed dimension values) and the period cube are each materialised
    once, on first use, with a reliable checkpoint, so the report tables built on them never rescan the export.
    The calendar and period bridge are tiny tables derived from the stored cube and are not stored again.
    """

    def __init__(self, clean: DataFrame, materialize: bool = True):
        self.spark = clean.sparkSession
        self.clean = clean
        self._keep = cut_lineage if materialize else (lambda df: df)

    @cached_property
    def cube(self) -> DataFrame:
        return self._keep(weekly_cube(self.clean))

    @cached_property
    def calendar(self) -> DataFrame:
        return week_calendar(self.cube)

    @cached_property
    def periods(self) -> DataFrame:
        return reporting_periods(self.calendar)

    @cached_property
    def by_period(self) -> DataFrame:
        return self._keep(period_cube(self.cube, self.periods))

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "SalesReport":
        return cls(load_clean_sales(spark, data_dir))

    def period_list(self) -> DataFrame:
        return self.periods.select("period").distinct()

    @cached_property
    def period_labels(self) -> list[str]:
        """The reporting period labels (at most five), read once as metadata."""
        return sorted(r.period for r in self.period_list().collect())

    @cached_property
    def week_list(self) -> list:
        """Every calendar week (one value per week of the export), read once as metadata."""
        return [r.week_end for r in self.calendar.select("week_end").orderBy("week_end").collect()]

    def grid(self, **columns) -> DataFrame:
        """Every period combined with the listed values."""
        return value_grid(self.spark, {"period": self.period_labels, **columns})

    def week_grid(self, **columns) -> DataFrame:
        """Every calendar week combined with the listed values."""
        return value_grid(self.spark, {"week_end": self.week_list, **columns}, {"week_end": "date"})

    def values(self, column: str, values: list[str]) -> DataFrame:
        return literal_values(self.spark, column, values)


# Exact type of stacked measure values: units are whole numbers, so both measures sum exactly as decimals
# and only the final ratio is computed in floating point, independent of summation order.
EXACT = "decimal(38,2)"


def _measure_long(df: DataFrame, keys: list[str]) -> DataFrame:
    """Stacks dollars and units into (measure, value) rows, values as exact decimals."""
    return df.select(*keys, F.explode(F.array(
        F.struct(F.lit("dollars").alias("measure"), F.col("dollars").cast(EXACT).alias("value")),
        F.struct(F.lit("units").alias("measure"), F.col("units").cast(EXACT).alias("value")),
    )).alias("m")).select(*keys, "m.measure", "m.value")


def _share(num, den):
    """Report share: 100 * num / den, rounded to 2 decimals half to even, negatives clamped to 0."""
    return clamp_min(round_even(F.lit(100.0) * F.try_divide(num.cast("double"), den.cast("double")), 2))


def industry_size_mix(report: SalesReport) -> DataFrame:
    """Share of each listed size band in all-band industry dollars and units, per period."""
    band = report.by_period.groupBy("period", "size_band").agg(F.sum("dollars").alias("dollars"),
                                                               F.sum("units").alias("units"))
    band_long = _measure_long(band, ["period", "size_band"])
    totals = band_long.groupBy("period", "measure").agg(F.sum("value").alias("den"))
    total_rows = totals.select("period", "measure", F.lit(TOTAL).alias("size_band"), F.col("den").alias("num"))
    listed = band_long.select("period", "measure", "size_band", F.col("value").alias("num"))
    domain = report.grid(measure=["dollars", "units"], size_band=LISTED_SIZE_BANDS + [TOTAL])
    cells = densify(listed.unionByName(total_rows), domain, ["period", "measure", "size_band"], {"num": 0})
    return (cells.join(F.broadcast(totals), ["period", "measure"], "left")
            .select("period", "measure", "size_band",
                    _share(F.col("num"), F.col("den")).alias("mix_pct")))


def _brand_band_cells(by_period: DataFrame, measure_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Brand sums per (period, band, measure) and all-brand sums per (period, band, measure), including a
    Total band over all bands."""
    band = by_period.groupBy("period", "brand", "size_band").agg(*[F.sum(m).alias(m) for m in measure_cols])
    with_total = band.unionByName(
        by_period.groupBy("period", "brand").agg(*[F.sum(m).alias(m) for m in measure_cols])
        .withColumn("size_band", F.lit(TOTAL))
    )
    long = with_total.select("period", "brand", "size_band", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast(EXACT).alias("value")) for m in measure_cols
    ])).alias("m")).select("period", "brand", "size_band", "m.measure", "m.value")
    market = long.groupBy("period", "size_band", "measure").agg(F.sum("value").alias("den"))
    return long, market


def brand_share(report: SalesReport, by_period: DataFrame, measures: list[str]) -> DataFrame:
    """Share of each tracked brand within each listed band, and over all bands for Total. Untracked brands
    count in every denominator; brands are filtered last."""
    long, market = _brand_band_cells(by_period, measures)
    tracked = long.filter(F.col("brand").isin(TRACKED_BRANDS)).select(
        "period", "brand", "size_band", "measure", F.col("value").alias("num"))
    domain = report.grid(measure=measures, brand=TRACKED_BRANDS, size_band=LISTED_SIZE_BANDS + [TOTAL])
    cells = densify(tracked, domain, ["period", "measure", "brand", "size_band"], {"num": 0})
    return (cells.join(market, ["period", "size_band", "measure"], "left")
            .select("period", "measure", "brand", "size_band", _share(F.col("num"), F.col("den")).alias("share_pct")))


def brand_share_by_size(report: SalesReport) -> DataFrame:
    return brand_share(report, report.by_period, ["dollars", "units"])


def outlet_unit_share(report: SalesReport, outlet: str = DEFAULT_OUTLET) -> DataFrame:
    """Unit share by band with numerator and denominator limited to one outlet; periods of the whole table."""
    shares = brand_share(report, report.by_period.filter(F.col("outlet") == outlet), ["units"])
    return shares.select("period", "brand", "size_band", "share_pct")


def price_band_share(report: SalesReport) -> DataFrame:
    """Dollar share by price band for Industry and each tracked brand, plus the overlapping 500$+ row."""
    listed = report.by_period.filter(F.col("price_band").isin(LISTED_PRICE_BANDS))
    band = listed.groupBy("period", "brand", "price_band").agg(F.sum("dollars").alias("dollars"))
    premium = (band.filter(F.col("price_band") != LISTED_PRICE_BANDS[0])
               .groupBy("period", "brand").agg(F.sum("dollars").alias("dollars"))
               .withColumn("price_band", F.lit(PREMIUM_ROLLUP)))
    cells = band.unionByName(premium)
    market = cells.groupBy("period", "price_band").agg(F.sum("dollars").alias("den"))
    seven = band.groupBy("period").agg(F.sum("dollars").alias("den"))
    industry = (market.withColumnRenamed("den", "num").withColumn("entity", F.lit(INDUSTRY))
                .join(seven, "period", "left"))
    brands = (cells.filter(F.col("brand").isin(TRACKED_BRANDS))
              .select("period", F.col("brand").alias("entity"), "price_band", F.col("dollars").alias("num")))
    entities = [INDUSTRY] + TRACKED_BRANDS
    domain = report.grid(entity=entities, price_band=LISTED_PRICE_BANDS + [PREMIUM_ROLLUP])
    brand_cells = (densify(brands, domain.filter(F.col("entity") != INDUSTRY), ["period", "entity", "price_band"],
                           {"num": 0})
                   .join(market, ["period", "price_band"], "left"))
    industry_cells = densify(industry.select("period", "entity", "price_band", "num"),
                             domain.filter(F.col("entity") == INDUSTRY), ["period", "entity", "price_band"],
                             {"num": 0}).join(seven, "period", "left")
    return (brand_cells.unionByName(industry_cells)
            .select("period", "entity", "price_band", _share(F.col("num"), F.col("den")).alias("share_pct")))


def price_index(dollar_share, unit_share):
    """Brand price index from two shares: dollar / unit * 100 rounded half to even; 0 when undefined."""
    raw = F.try_divide(dollar_share, unit_share) * F.lit(100.0)
    return F.coalesce(F.when(unit_share != 0, round_to_long(raw)), F.lit(0).cast("bigint"))


def brand_price_index(report: SalesReport, shares: DataFrame | None = None) -> DataFrame:
    """BPI per (period, brand, band) from the rounded and clamped brand shares."""
    shares = shares if shares is not None else brand_share_by_size(report)
    wide = shares.groupBy("period", "brand", "size_band").agg(
        F.max(F.when(F.col("measure") == "dollars", F.col("share_pct"))).alias("ds"),
        F.max(F.when(F.col("measure") == "units", F.col("share_pct"))).alias("us"),
    )
    return wide.select("period", "brand", "size_band", price_index(F.col("ds"), F.col("us")).alias("bpi"))


def volume_table(report: SalesReport) -> DataFrame:
    """Raw dollars and units per (period, entity, band); Total sums the listed bands only."""
    listed = report.by_period.filter(F.col("size_band").isin(LISTED_SIZE_BANDS))
    band = listed.groupBy("period", "brand", "size_band").agg(F.sum("dollars").alias("dollars"),
                                                              F.sum("units").alias("units"))
    industry = band.groupBy("period", "size_band").agg(F.sum("dollars").alias("dollars"),
                                                       F.sum("units").alias("units")).withColumn("entity", F.lit(INDUSTRY))
    brands = band.filter(F.col("brand").isin(TRACKED_BRANDS)).withColumnRenamed("brand", "entity")
    cells = brands.unionByName(industry)
    totals = cells.groupBy("period", "entity").agg(F.sum("dollars").alias("dollars"), F.sum("units").alias("units")) \
        .withColumn("size_band", F.lit(TOTAL))
    domain = report.grid(entity=[INDUSTRY] + TRACKED_BRANDS, size_band=LISTED_SIZE_BANDS + [TOTAL])
    dense = densify(cells.unionByName(totals), domain, ["period", "entity", "size_band"],
                    {"dollars": 0, "units": 0.0})
    return dense.select("period", "entity", "size_band", F.col("dollars").cast(MONEY_TYPE).alias("dollars"),
                        F.col("units").cast("double").alias("units"))


def average_selling_price(report: SalesReport, volumes: DataFrame | None = None) -> DataFrame:
    """Dollars over units in whole dollars, half to even; 0 when units is 0; not clamped."""
    volumes = volumes if volumes is not None else volume_table(report)
    asp = F.when(F.col("units") != 0, round_to_long(F.col("dollars").cast("double") / F.col("units")))
    return volumes.select("period", "entity", "size_band", F.coalesce(asp, F.lit(0).cast("bigint")).alias("asp"))


def weekly_brand_share_series(report: SalesReport) -> DataFrame:
    """Unrounded weekly dollar and unit share of every tracked brand across the whole calendar."""
    week_brand = report.cube.groupBy("week_end", "brand").agg(F.sum("dollars").alias("dollars"),
                                                               F.sum("units").alias("units"))
    market = week_brand.groupBy("week_end").agg(F.sum("dollars").alias("all_dollars"),
                                                F.sum("units").alias("all_units"))
    domain = report.week_grid(brand=TRACKED_BRANDS)
    cells = densify(week_brand.filter(F.col("brand").isin(TRACKED_BRANDS)), domain, ["week_end", "brand"],
                    {"dollars": 0, "units": 0.0})
    share = lambda n, d: F.lit(100.0) * F.try_divide(F.col(n).cast("double"), F.col(d).cast("double"))
    return (cells.join(market, "week_end", "left")
            .select("week_end", "brand", share("dollars", "all_dollars").alias("dollar_share"),
                    share("units", "all_units").alias("unit_share")))


def outlet_share_series(report: SalesReport) -> DataFrame:
    """Weekly unit share of every tracked brand in every outlet; weeks without lines have 0 units and no share."""
    keys = ["week_end", "outlet", "brand"]
    weeks = F.array(*[F.lit(w) for w in report.week_list]).cast("array<date>")
    grid = (report.cube.select("outlet").distinct().withColumn("week_end", F.explode(weeks))
            .withColumn("brand", F.explode(F.lit(TRACKED_BRANDS))).withColumn("units", F.lit(0.0)))
    sums = report.cube.select(*keys, "units").unionByName(grid).groupBy(*keys).agg(F.sum("units").alias("units"))
    outlet_units = F.sum("units").over(Window.partitionBy("week_end", "outlet"))
    return (sums.withColumn("unit_share", F.try_divide(100 * F.col("units"), outlet_units))
            .filter(F.col("brand").isin(TRACKED_BRANDS)))


# Outlet aliases merged before the outlet roll-up.
OUTLET_ALIASES = {"Mass Merchant Online": "Mass Merchant"}


def outlet_rollup(clean: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Units per (week, outlet) after merging outlet aliases, with the brand and platform of the group's
    lowest line and the mean line position, numbered by mean position."""
    aliases = OUTLET_ALIASES if aliases is None else aliases
    outlet = F.col("outlet")
    for src, dst in aliases.items():
        outlet = F.when(F.col("outlet") == src, dst).otherwise(outlet)
    grouped = (clean.withColumn("outlet", outlet).groupBy("week_end", "outlet").agg(
        F.sum("units").alias("units"),
        F.min(F.struct("line_no", "brand", "platform")).alias("_first"),
        F.avg("line_no").alias("mean_line"),
    ))
    rank = F.row_number().over(Window.orderBy("mean_line", "week_end", "outlet")).cast("bigint")
    return grouped.select("week_end", "outlet", "units", F.col("_first.brand").alias("first_brand"),
                          F.col("_first.platform").alias("first_platform"), "mean_line",
                          rank.alias("order_rank"))


# Text format of each value-map table's cells in the wide layout.
WIDE_FORMATS = {"industry_size_mix": "percent", "brand_share_by_size": "percent", "outlet_unit_share": "percent",
                "price_band_share": "percent", "brand_price_index": "number", "volume_table": "number",
                "average_selling_price": "dollars"}


def _cell_text(c: F.Column, kind: str) -> F.Column:
    from insightkit.functions.formatting import as_dollars, as_percent
    if kind == "percent":
        return as_percent(c)
    if kind == "dollars":
        return as_dollars(c)
    return c.cast("string")


def wide_layout(table: DataFrame, name: str, periods: list[str]) -> DataFrame:
    """Report layout of one long value-map table: one row per entity (and measure) and band, one text column per
    period in report order, and a ``row_order`` with Total first and bands from the largest down."""
    value = {"industry_size_mix": "mix_pct", "brand_share_by_size": "share_pct", "outlet_unit_share": "share_pct",
             "price_band_share": "share_pct", "brand_price_index": "bpi", "average_selling_price": "asp"}.get(name)
    band = "price_band" if "price_band" in table.columns else "size_band"
    keys = [c for c in table.columns if c not in ("period", band, value, "dollars", "units")]
    if name == "volume_table":
        table = table.select("period", *keys, band, F.explode(F.array(
            F.struct(F.lit("dollars").alias("measure"), F.col("dollars").cast("string").alias("v")),
            F.struct(F.lit("units").alias("measure"), F.col("units").cast("bigint").cast("string").alias("v")),
        )).alias("m")).select("period", *keys, band, "m.measure", F.col("m.v").alias("text"))
        keys = keys + ["measure"]
    else:
        table = table.withColumn("text", _cell_text(F.col(value), WIDE_FORMATS[name]))
    wide = table.groupBy(*keys, band).pivot("period", periods).agg(F.first("text"))
    bands = LISTED_PRICE_BANDS + [PREMIUM_ROLLUP] if band == "price_band" else LISTED_SIZE_BANDS
    order = F.when(F.col(band) == TOTAL, 0)
    for i, b in enumerate(reversed(bands), start=1):
        order = order.when(F.col(band) == b, i)
    return wide.withColumn("row_order", order.otherwise(len(bands) + 1))


def weekly_price_index_series(report: SalesReport) -> DataFrame:
    """Weekly brand price index of every tracked brand per listed size band and overall, across the whole
    calendar: unrounded dollar share over unit share times 100, rounded half to even; null when undefined."""
    band = report.cube.groupBy("week_end", "brand", "size_band").agg(F.sum("dollars").alias("d"),
                                                                     F.sum("units").alias("u"))
    total = report.cube.groupBy("week_end", "brand").agg(F.sum("dollars").alias("d"), F.sum("units").alias("u")) \
        .withColumn("size_band", F.lit(TOTAL))
    cells = band.unionByName(total)
    market = cells.groupBy("week_end", "size_band").agg(F.sum("d").alias("md"), F.sum("u").alias("mu"))
    domain = report.week_grid(brand=TRACKED_BRANDS, size_band=LISTED_SIZE_BANDS + [TOTAL])
    dense = densify(cells.filter(F.col("brand").isin(TRACKED_BRANDS)), domain, ["week_end", "brand", "size_band"],
                    {"d": 0, "u": 0.0}).join(market, ["week_end", "size_band"], "left")
    ds = F.lit(100.0) * F.try_divide(F.col("d").cast("double"), F.col("md").cast("double"))
    us = F.lit(100.0) * F.try_divide(F.col("u").cast("double"), F.col("mu").cast("double"))
    bpi = F.when(us != 0, round_to_long(F.try_divide(ds, us) * F.lit(100.0)))
    return dense.select("week_end", "brand", "size_band", ds.alias("dollar_share"), us.alias("unit_share"),
                        bpi.alias("bpi"))
