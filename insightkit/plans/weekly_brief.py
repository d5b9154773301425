"""Weekly brief: how sales, share and price index moved against last week and last year.

Comparison periods are derived from the sales fact by date: last week is the report week minus 7 days and
last year minus 364 days, so gaps in the export never shift a comparison. All metrics come from one
aggregate of the weekly cube keyed by (brand, size band, price band) with a conditional sum per period, so
the fact is scanned once and everything after it is a table of a few hundred rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.functions.formatting import fixed, signed
from insightkit.functions.numbers import MONEY_TYPE, pct_change, round_even, round_to_long
from insightkit.operators.relational import densify, literal_values, value_grid
from insightkit.session import cut_lineage
from insightkit.plans.market_share import INDUSTRY, LISTED_PRICE_BANDS, TRACKED_BRANDS, TOTAL, SalesReport

PERIODS = ["cur", "lw", "ly", "ytd"]
# Premium price tiers: 500+ is every listed band but <500$; 1000+ the three bands from 1000$.
PRICE_TIERS = {
    "500+": [b for b in LISTED_PRICE_BANDS if b != "<500$"],
    "1000+": ["1000$-1500$", "1500$-2000$", "2000$+"],
}
# The two lead brands and the display sizes of the price-index scorecard.
SCORECARD_BRANDS = ["Vantor", "Kelso"]
SCORECARD_SIZES = [TOTAL, "50", "55-58", "65", "75"]
# Target-table size labels that differ from the report's band labels.
TARGET_SIZE_ALIASES = {"55": "55-58"}


class WeeklyBrief:
    """Period sums of one brief: cur, lw, ly and ytd per brand, size band and price band."""

    def __init__(self, report: SalesReport, report_week: dt.date | str | None = None):
        self.report = report
        self.spark = report.spark
        cal = report.calendar
        if report_week is None:
            cur = cal.agg(F.max("week_end").alias("cur"))
        else:
            cur = self.spark.range(1).coalesce(1).select(F.to_date(F.lit(str(report_week))).alias("cur"))
        self.cur = cur
        lagged = cur.select(
            F.explode(F.array(
                F.struct(F.lit("cur").alias("period"), F.col("cur").alias("week_end")),
                F.struct(F.lit("lw").alias("period"), F.date_sub("cur", 7).alias("week_end")),
                F.struct(F.lit("ly").alias("period"), F.date_sub("cur", 364).alias("week_end")),
            )).alias("p")).select("p.period", "p.week_end")
        ytd = cal.filter("is_last_block").select(F.lit("ytd").alias("period"), "week_end")
        self.bridge = lagged.unionByName(ytd)
        joined = report.cube.join(F.broadcast(self.bridge), "week_end")
        self.by_period = cut_lineage(joined.groupBy("brand", "size_band", "price_band").agg(*[
            F.sum(F.when(F.col("period") == p, F.col(m))).alias(f"{m}_{p}")
            for m in ("dollars", "units") for p in PERIODS
        ]))

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, report_week=None) -> "WeeklyBrief":
        return cls(SalesReport.from_dir(spark, data_dir), report_week)

    def values(self, column: str, values: list[str]) -> DataFrame:
        return literal_values(self.spark, column, values)


def _sum_cols():
    return [F.sum(f"{m}_{p}").alias(f"{m}_{p}") for m in ("dollars", "units") for p in PERIODS]


def _entity_sums(frame: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Industry (all brands) and per-brand sums over ``frame`` grouped by ``extra_keys``."""
    brands = frame.groupBy("brand", *extra_keys).agg(*_sum_cols()).withColumnRenamed("brand", "entity")
    industry = frame.groupBy(*extra_keys).agg(*_sum_cols()).withColumn("entity", F.lit(INDUSTRY))
    return brands.unionByName(industry)


def weekly_snapshot(brief: WeeklyBrief) -> DataFrame:
    """Current, last-week, last-year and YTD dollars and units for Industry and each tracked brand."""
    sums = _entity_sums(brief.by_period, [])
    domain = brief.values("entity", [INDUSTRY] + TRACKED_BRANDS)
    fill = {f"{m}_{p}": 0 for m in ("dollars", "units") for p in PERIODS}
    dense = densify(sums.filter(F.col("entity").isin([INDUSTRY] + TRACKED_BRANDS)), domain, ["entity"], fill)
    return dense.select(
        "entity",
        *[F.col(f"dollars_{p}").cast(MONEY_TYPE).alias(f"dollars_{p}") for p in PERIODS],
        *[F.col(f"units_{p}").cast("double").alias(f"units_{p}") for p in PERIODS],
    )


def sales_growth(snapshot: DataFrame) -> DataFrame:
    """Week-over-week and year-over-year percentage change, 1 decimal half to even, with signed text."""
    out = snapshot.select(
        "entity",
        pct_change("dollars_cur", "dollars_lw").alias("dollars_wow_pct"),
        pct_change("dollars_cur", "dollars_ly").alias("dollars_yoy_pct"),
        pct_change("units_cur", "units_lw").alias("units_wow_pct"),
        pct_change("units_cur", "units_ly").alias("units_yoy_pct"),
    )
    return out.select(
        "*",
        signed("dollars_wow_pct").alias("signed_dollars_wow"),
        signed("dollars_yoy_pct").alias("signed_dollars_yoy"),
        signed("units_wow_pct").alias("signed_units_wow"),
        signed("units_yoy_pct").alias("signed_units_yoy"),
    )


def _shares(snapshot: DataFrame) -> DataFrame:
    """Unrounded brand shares of Industry per period and measure; the one Industry row is read as literals."""
    ind = snapshot.filter(F.col("entity") == INDUSTRY).first()
    brands = snapshot.filter(F.col("entity").isin(TRACKED_BRANDS))
    share = lambda m, p: (F.lit(100.0) * F.try_divide(F.col(f"{m}_{p}").cast("double"),
                                                      F.lit(ind[f"{m}_{p}"]).cast("double")))
    return brands.select(
        F.col("entity").alias("brand"),
        *[share(m, p).alias(f"{m[0]}s_{p}") for m in ("dollars", "units") for p in PERIODS],
    )


def share_change(snapshot: DataFrame) -> DataFrame:
    """Current dollar and unit share (1 decimal) with point changes computed unrounded, then rounded."""
    s = _shares(snapshot)
    r1 = lambda c: round_even(c, 1)
    return s.select(
        "brand",
        r1(F.col("ds_cur")).alias("dollar_share"),
        r1(F.col("ds_cur") - F.col("ds_lw")).alias("dollar_chg_lw"),
        r1(F.col("ds_cur") - F.col("ds_ly")).alias("dollar_chg_ly"),
        r1(F.col("us_cur")).alias("unit_share"),
        r1(F.col("us_cur") - F.col("us_lw")).alias("unit_chg_lw"),
        r1(F.col("us_cur") - F.col("us_ly")).alias("unit_chg_ly"),
    )


def premium_share_change(brief: WeeklyBrief) -> DataFrame:
    """Tracked brands' dollar share inside the 500+ and 1000+ tiers, now and as point changes."""
    bridge = F.broadcast(brief.spark.createDataFrame(
        [(tier, band) for tier, bands in PRICE_TIERS.items() for band in bands], "tier string, price_band string")
        .coalesce(1))
    tiered = brief.by_period.join(F.broadcast(bridge), "price_band")
    cols = [F.sum(f"dollars_{p}").alias(f"d_{p}") for p in ("cur", "lw", "ly")]
    brand = tiered.groupBy("tier", "brand").agg(*cols)
    market = tiered.groupBy("tier").agg(*[F.sum(f"dollars_{p}").alias(f"m_{p}") for p in ("cur", "lw", "ly")])
    domain = value_grid(brief.spark, {"tier": list(PRICE_TIERS), "brand": TRACKED_BRANDS})
    cells = densify(brand.filter(F.col("brand").isin(TRACKED_BRANDS)), domain, ["tier", "brand"],
                    {"d_cur": 0, "d_lw": 0, "d_ly": 0}).join(market, "tier", "left")
    frac = lambda p: F.try_divide(F.col(f"d_{p}").cast("double"), F.col(f"m_{p}").cast("double"))
    return cells.select(
        "tier", "brand",
        round_even(F.lit(100.0) * frac("cur"), 1).alias("share_cur"),
        round_even(F.lit(100.0) * (frac("cur") - frac("lw")), 1).alias("chg_lw"),
        round_even(F.lit(100.0) * (frac("cur") - frac("ly")), 1).alias("chg_ly"),
    )


def _raw_index(ds, us):
    """Unrounded index dollar share / unit share * 100; null when a share is null or the unit share is 0."""
    return F.when(us != 0, F.try_divide(ds, us) * F.lit(100.0))


def _index_columns(ds_cur, us_cur, s):
    raw_cur = _raw_index(ds_cur, us_cur)
    raw_lw = _raw_index(s["ds_lw"], s["us_lw"])
    raw_ly = _raw_index(s["ds_ly"], s["us_ly"])
    raw_ytd = _raw_index(s["ds_ytd"], s["us_ytd"])
    return [
        round_to_long(raw_cur).alias("bpi_cur"),
        round_to_long(raw_cur - raw_lw).alias("chg_lw"),
        round_to_long(raw_cur - raw_ly).alias("chg_ly"),
        round_to_long(raw_ytd).alias("bpi_ytd"),
    ]


def price_index_trend(snapshot: DataFrame) -> DataFrame:
    """BPI now (from current shares rounded to 1 decimal), its changes and YTD value per tracked brand."""
    s = _shares(snapshot)
    cols = {c: F.col(c) for c in s.columns}
    return s.select("brand", *_index_columns(round_even(cols["ds_cur"], 1), round_even(cols["us_cur"], 1), cols))


def price_index_scorecard(brief: WeeklyBrief, targets: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """BPI trend of the lead brands overall and at four sizes, beside the annual targets."""
    snapshot = snapshot if snapshot is not None else weekly_snapshot(brief)
    total_rows = (price_index_trend(snapshot).filter(F.col("brand").isin(SCORECARD_BRANDS))
                  .withColumn("size_band", F.lit(TOTAL)))
    sizes = [s for s in SCORECARD_SIZES if s != TOTAL]
    in_band = brief.by_period.filter(F.col("size_band").isin(sizes))
    brand = in_band.groupBy("brand", "size_band").agg(*_sum_cols())
    market = in_band.groupBy("size_band").agg(*[F.sum(f"{m}_{p}").alias(f"m_{m}_{p}")
                                                for m in ("dollars", "units") for p in PERIODS])
    domain = value_grid(brief.spark, {"brand": SCORECARD_BRANDS, "size_band": sizes})
    fill = {f"{m}_{p}": 0 for m in ("dollars", "units") for p in PERIODS}
    cells = densify(brand.filter(F.col("brand").isin(SCORECARD_BRANDS)), domain, ["brand", "size_band"], fill) \
        .join(market, "size_band", "left")
    share = {f"{m[0]}s_{p}": F.lit(100.0) * F.try_divide(F.col(f"{m}_{p}").cast("double"),
                                                         F.col(f"m_{m}_{p}").cast("double"))
             for m in ("dollars", "units") for p in PERIODS}
    size_rows = cells.select("brand", "size_band", *_index_columns(share["ds_cur"], share["us_cur"], share))
    rows = total_rows.select("brand", "size_band", "bpi_cur", "chg_lw", "chg_ly", "bpi_ytd").unionByName(size_rows)
    size_label = F.col("display_size")
    for src, dst in TARGET_SIZE_ALIASES.items():
        size_label = F.when(F.col("display_size") == src, dst).otherwise(size_label)
    target = (targets.select("brand", size_label.alias("size_band"), "target_index")
              .groupBy("brand", "size_band").agg(F.min("target_index").alias("target_index")))
    return rows.join(F.broadcast(target), ["brand", "size_band"], "left").select(
        "brand", "size_band", "bpi_cur", "chg_lw", "chg_ly", "bpi_ytd", F.col("target_index").cast("int"))


# Sentence templates of the brief, per topic and language. Placeholders: entity, two numbers as text.
NARRATIVE_TEMPLATES = {
    ("growth", "en"): "{entity} dollar sales changed {wow}% week over week and {yoy}% year over year.",
    ("growth", "zh"): "{entity}销售额环比变化{wow}%，同比变化{yoy}%。",
    ("share", "en"): "{entity} holds {share}% dollar share, {chg} points against last week.",
    ("share", "zh"): "{entity}金额份额为{share}%，较上周变化{chg}个百分点。",
    ("premium", "en"): "{entity} holds {share}% of 500+ dollars, {chg} points against last year.",
    ("premium", "zh"): "{entity}在500美元以上价位段的金额份额为{share}%，较去年同期变化{chg}个百分点。",
}


def _fill(template: str, **cols) -> F.Column:
    """Fills a ``{name}`` template with columns using ``format_string``."""
    fmt = template.replace("%", "%%")
    order = []
    for name in ("entity", "wow", "yoy", "share", "chg"):
        token = "{" + name + "}"
        if token in fmt:
            order.append((fmt.index(token), name))
            fmt = fmt.replace(token, "%s")
    order.sort()
    return F.format_string(fmt, *[F.coalesce(cols[n], F.lit("n/a")) for _, n in order])


def weekly_brief_narrative(brief: WeeklyBrief, snapshot: DataFrame | None = None) -> DataFrame:
    """Sentences in English and Chinese on growth (Industry and brands), share and premium share (brands)."""
    snapshot = snapshot if snapshot is not None else weekly_snapshot(brief)
    growth = sales_growth(snapshot)
    shares = share_change(snapshot)
    premium = premium_share_change(brief).filter(F.col("tier") == "500+")
    parts = []
    for lang in ("en", "zh"):
        parts.append(growth.select(
            F.col("entity"), F.lit("growth").alias("topic"), F.lit(lang).alias("lang"),
            _fill(NARRATIVE_TEMPLATES[("growth", lang)], entity=F.col("entity"),
                  wow=F.col("signed_dollars_wow"), yoy=F.col("signed_dollars_yoy")).alias("sentence")))
        parts.append(shares.select(
            F.col("brand").alias("entity"), F.lit("share").alias("topic"), F.lit(lang).alias("lang"),
            _fill(NARRATIVE_TEMPLATES[("share", lang)], entity=F.col("brand"),
                  share=fixed("dollar_share"), chg=signed("dollar_chg_lw")).alias("sentence")))
        parts.append(premium.select(
            F.col("brand").alias("entity"), F.lit("premium").alias("topic"), F.lit(lang).alias("lang"),
            _fill(NARRATIVE_TEMPLATES[("premium", lang)], entity=F.col("brand"),
                  share=fixed("share_cur"), chg=signed("chg_ly")).alias("sentence")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
