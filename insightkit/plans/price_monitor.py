"""Price monitoring over stored retailer listing pages.

Each page is cut into product tiles with a zero-width regex split on the tile's opening tag, and the tile
fields are read with native regex extraction, so parsing is a per-row projection inside whole-stage codegen
with no Python in the path. Offers are matched to the tracked catalogue (a small, size-checked broadcast) and
reduced to the first sighting per crawl run with a ``min(struct)`` aggregate, which combines map-side.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightkit.functions.dates import iso_week
from insightkit.functions.numbers import MONEY_TYPE
from insightkit.functions.text import (class_attr_pattern, decode_entities, element_text, encoded_text, first_number,
                                       has_element, let, model_from_title, own_element, strip_ws)
from insightkit.operators.relational import first_by_order

TILE_LAYOUT = "Bluebox"
TITLE_LAYOUT = "Warehouse Club"
# Report order of the retail channels.
CHANNEL_ORDER = [TILE_LAYOUT, TITLE_LAYOUT]
# Tiles per result page of each layout, for the crawl-coverage check.
TILES_PER_PAGE = {TILE_LAYOUT: 18, TITLE_LAYOUT: 24}
# Stock texts the tile layout reports; any other fulfilment text means available.
TILE_STATUSES = ["Unavailable nearby", "Sold Out"]
OUT_OF_STOCK = "Out of Stock"
DIVISION = "TV"

OFFER_COLUMNS = ["page_id", "tile_no", "channel", "brand", "page_no", "crawled_at", "model", "price", "status",
                 "clearance"]


def split_tiles(html: Column, tag: str, css_class: str) -> Column:
    """Array of tile fragments: each starts at an opening ``tag`` whose class list holds ``css_class`` and runs
    to the next such tag. Text before the first tile is dropped."""
    start = class_attr_pattern(tag, css_class)
    pieces = F.split(html, "(?s)(?=" + start + ")")
    return F.filter(pieces, lambda p: p.rlike("(?s)^" + start))


def _tile_texts(tile: Column) -> Column:
    """Model, price and stock text of a Bluebox tile, and whether it has a sale message."""
    return F.array(
        encoded_text(tile, "span", "sku-value"), encoded_text(tile, "span", "sr-only"),
        encoded_text(tile, "div", "fulfillment-fulfillment-summary"),
        has_element(tile, r"\w+", "pricing-price__sale-message").cast("string"))


def _title_texts(tile: Column) -> Column:
    """Title, price and stock text of a Warehouse Club tile, which never has a sale message."""
    return F.array(encoded_text(tile, "span", "description"), encoded_text(tile, "div", "price"),
                   encoded_text(tile, "p", "stock_status_msg"), F.lit("false"))


def page_offers(pages: DataFrame) -> DataFrame:
    """One offer per product tile that names a model, for pages of both layouts in one scan.

    Each tile is cut at its own closing tag and parsed once.
    """
    bluebox = F.col("channel") == TILE_LAYOUT
    tiles = F.when(bluebox, split_tiles(F.col("html"), "li", "sku-item")).when(
        F.col("channel") == TITLE_LAYOUT, split_tiles(F.col("html"), "div", "product"))
    texts = F.when(bluebox, let(own_element(F.col("tile"), "li"), _tile_texts)).otherwise(
        let(own_element(F.col("tile"), "div"), _title_texts))
    keys = ["page_id", "channel", "brand", "page_no", "crawled_at"]
    # As an array of one, the texts are computed once and not anew for each field.
    rows = (pages.select(*keys, F.posexplode(tiles).alias("pos", "tile"))
            .select(*keys, (F.col("pos") + 1).cast("int").alias("tile_no"), F.explode(F.array(F.transform(texts, decode_entities))).alias("texts")))
    name, price, stock = (F.get("texts", F.lit(i)) for i in range(3))
    named = rows.select(
        "page_id", "tile_no", *keys[1:], F.when(~bluebox, strip_ws(name)).alias("title"),
        F.when(bluebox, strip_ws(name)).otherwise(model_from_title(strip_ws(name))).alias("model"), "texts")
    tile_status = F.when(strip_ws(stock).isin(TILE_STATUSES), strip_ws(stock)).otherwise(F.lit(""))
    title_status = F.when(F.substring(strip_ws(stock), 10, 1 << 30) == "Available", F.lit("")).otherwise(F.lit(OUT_OF_STOCK))
    return named.filter(F.col("model").isNotNull()).select(
        "page_id", "tile_no", *keys[1:], "title", "model",
        F.when(bluebox, first_number(price)).otherwise(strip_ws(F.translate(price, "$,", "")).try_cast(MONEY_TYPE)).alias("price"),
        F.when(bluebox, tile_status).otherwise(title_status).alias("status"), (F.get("texts", F.lit(3)) == "true").alias("clearance"))


def extract_tile_offers(pages: DataFrame) -> DataFrame:
    """Bluebox layout: one offer per ``li.sku-item`` holding a ``span.sku-value``."""
    return page_offers(pages.filter(F.col("channel") == TILE_LAYOUT)).drop("title")


def extract_title_offers(pages: DataFrame) -> DataFrame:
    """Warehouse Club layout: one offer per ``div.product`` whose title yields a model id."""
    return page_offers(pages.filter(F.col("channel") == TITLE_LAYOUT))


def all_offers(pages: DataFrame) -> DataFrame:
    """Offers of both layouts with their crawl date."""
    return page_offers(pages).drop("title").withColumn("crawl_date", F.to_date("crawled_at"))


def banner_items(html: Column, channel: Column) -> Column:
    """Result count of the page banner: third token of the Bluebox banner, last token of Warehouse Club's."""
    bluebox = F.split(strip_ws(element_text(html, "div", "left-side")), r"\s+")
    club = F.split(strip_ws(element_text(html, "div", "results")), r"\s+")
    token = F.when(channel == TILE_LAYOUT, F.try_element_at(bluebox, F.lit(3))).otherwise(
        F.try_element_at(club, F.lit(-1)))
    return F.when(token.rlike("^[0-9]+$"), token.try_cast("bigint"))


def crawl_coverage(pages: DataFrame) -> DataFrame:
    """Pages expected from the banner against distinct pages stored, per crawl run."""
    per_page = pages.select("channel", "brand", F.to_date("crawled_at").alias("crawl_date"), "page_no",
                            banner_items(F.col("html"), F.col("channel")).alias("n_items"))
    runs = per_page.groupBy("channel", "brand", "crawl_date").agg(
        F.max("n_items").alias("n_items"), F.count_distinct("page_no").alias("pages_seen"))
    per_page_size = F.when(F.col("channel") == TILE_LAYOUT, TILES_PER_PAGE[TILE_LAYOUT]).otherwise(
        TILES_PER_PAGE[TITLE_LAYOUT])
    expected = F.ceil(F.col("n_items") / per_page_size).cast("bigint")
    return runs.select("channel", "brand", "crawl_date", "n_items", expected.alias("expected_pages"), "pages_seen",
                       F.when(expected.isNotNull(), F.col("pages_seen") >= expected).alias("complete"))


def tracked_models(catalogue: DataFrame) -> DataFrame:
    """Distinct tracked (channel, brand, model) with the lowest catalogue position and its attributes."""
    return first_by_order(catalogue, ["channel", "brand", "model"], ["list_ord"],
                          ["list_ord", "category", "series", "size_inch", "model_year"])


def crawl_runs(pages: DataFrame) -> DataFrame:
    return pages.select("channel", "brand", F.to_date("crawled_at").alias("crawl_date")).distinct()


def reconcile_offers(pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per crawl run, one row per tracked model of its channel and brand: the first sighting or not found."""
    tracked = tracked_models(catalogue).select("channel", "brand", "model")
    offers = all_offers(pages).join(tracked, ["channel", "brand", "model"], "left_semi")
    first = first_by_order(offers, ["channel", "brand", "crawl_date", "model"],
                           ["crawled_at", "page_no", "tile_no", "page_id"], ["price", "status", "clearance"])
    expected = crawl_runs(pages).join(tracked, ["channel", "brand"])
    return (expected.join(first.withColumn("found", F.lit(True)), ["channel", "brand", "crawl_date", "model"], "left")
            .select("channel", "brand", "crawl_date", "model", F.coalesce("found", F.lit(False)).alias("found"),
                    "price", "status", "clearance"))


def daily_price_report(reconciled: DataFrame, catalogue: DataFrame, run_date: Column) -> DataFrame:
    """Report rows of one crawl date with catalogue attributes, ISO week and report order."""
    attrs = tracked_models(catalogue)
    day = reconciled.filter(F.col("crawl_date") == run_date)
    channel_rank = F.when(F.col("channel") == CHANNEL_ORDER[0], 0).when(F.col("channel") == CHANNEL_ORDER[1], 1) \
        .otherwise(2)
    rows = day.join(attrs, ["channel", "brand", "model"], "left")
    rank = F.row_number().over(Window.orderBy(channel_rank, F.col("list_ord"), "channel", "brand", "model"))
    return rows.select(
        run_date.alias("run_date"), iso_week(run_date).alias("iso_week"), F.lit(DIVISION).alias("division"),
        "channel", "brand", "model", "category", F.coalesce("model_year", F.lit(0)).cast("int").alias("model_year"),
        "series", "size_inch", "found", "price", "status", "clearance", rank.cast("bigint").alias("report_rank"))


def offer_price_history(reconciled: DataFrame, *extra: str) -> DataFrame:
    """Price per found model and crawl date with the previous found price and the change, then ``extra`` columns."""
    found = reconciled.filter(F.col("found") & F.col("price").isNotNull())
    w = Window.partitionBy("channel", "brand", "model").orderBy("crawl_date")
    return found.select(
        "channel", "brand", "model", "crawl_date", "price",
        F.lag("crawl_date").over(w).alias("prev_date"), F.lag("price").over(w).alias("prev_price"), *extra,
    ).withColumn("price_change", (F.col("price") - F.col("prev_price")).cast(MONEY_TYPE))


def price_drop_alerts(reconciled: DataFrame, min_drop: float | str = 0.1) -> DataFrame:
    """Found prices more than ``min_drop`` (a share) below the previous found price, compared as exact decimals."""
    kept_share = F.lit(1 - Decimal(str(min_drop)))
    fell_by = (F.col("prev_price") - F.col("price")).cast("double")
    return (offer_price_history(reconciled, "clearance").filter(F.col("price") < F.col("prev_price") * kept_share)
            .select("channel", "brand", "model", "crawl_date", "price", "prev_date", "prev_price",
                    F.try_divide(100 * fell_by, F.col("prev_price").cast("double")).alias("drop_pct"), "clearance"))


def competitor_price_gap(history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every found price against the cheapest other brand's model of the same size and channel, at the latest price
    known on that day.

    Each channel and size has a row per crawl date that lists its models' latest prices. The list is as long as the
    catalogue at most, however many crawls there are.
    """
    sizes = tracked_models(catalogue).select("channel", "brand", "model", "size_inch")
    prices = history.select("channel", "brand", "model", "crawl_date", "price").join(
        sizes, ["channel", "brand", "model"])
    shelf = ["channel", "size_inch"]
    days = prices.select(*shelf, "crawl_date").distinct()
    models = prices.select(*shelf, "brand", "model").distinct()
    so_far = Window.partitionBy(*shelf, "brand", "model").orderBy("crawl_date")
    known = (days.join(models, shelf)
             .join(prices, [*shelf, "brand", "model", "crawl_date"], "left")
             .withColumn("price", F.last("price", ignorenulls=True).over(so_far)).filter(F.col("price").isNotNull())
             .groupBy(*shelf, "crawl_date").agg(F.collect_list(F.struct("price", "brand", "model")).alias("offers")))
    rivals = F.filter(F.coalesce("offers", F.array()), lambda offer: offer["brand"] != F.col("brand"))
    best = F.array_min("rivals")
    gap = F.col("price") - F.col("rival_price")
    return (prices.join(known, [*shelf, "crawl_date"], "left").withColumn("rivals", rivals)
            .select("channel", "brand", "model", "crawl_date", "size_inch", "price",
                    F.size("rivals").cast("bigint").alias("n_rivals"), best["brand"].alias("rival_brand"),
                    best["model"].alias("rival_model"), best["price"].alias("rival_price"))
            .withColumn("gap", gap.cast(MONEY_TYPE))
            .withColumn("gap_pct", F.try_divide(100 * gap.cast("double"), F.col("rival_price").cast("double"))))


def stock_status_summary(reconciled: DataFrame) -> DataFrame:
    found = F.col("found")
    n = lambda cond: F.count(F.when(cond, F.lit(1))).alias
    return reconciled.groupBy("channel", "brand", "crawl_date").agg(
        F.count(F.lit(1)).alias("n_tracked"), n(found)("n_found"), n(~found)("n_missing"),
        n(found & (F.col("status") != ""))("n_unavailable"), n(found & F.col("clearance"))("n_clearance"),
        n(found & F.col("price").isNull())("n_no_price"))


def catalogue_model_lists(catalogue: DataFrame) -> DataFrame:
    """Distinct models per (channel, brand) in catalogue order of their first line."""
    firsts = catalogue.groupBy("channel", "brand", "model").agg(F.min("list_ord").alias("list_ord"))
    lists = firsts.groupBy("channel", "brand").agg(F.array_sort(F.collect_list(F.struct("list_ord", "model"))).alias("l"))
    return lists.select("channel", "brand", F.transform("l", lambda s: s["model"]).alias("models"),
                        F.size("l").cast("int").alias("n_models"))


def unseen_catalogue_models(reconciled: DataFrame, catalogue: DataFrame, pages: DataFrame) -> DataFrame:
    """Tracked models never found in any run of their channel and brand, with that run count."""
    tracked = tracked_models(catalogue).select("channel", "brand", "model")
    runs = crawl_runs(pages).groupBy("channel", "brand").agg(F.count(F.lit(1)).alias("n_runs"))
    ever_found = reconciled.filter("found").select("channel", "brand", "model").distinct()
    return (tracked.join(ever_found, ["channel", "brand", "model"], "left_anti")
            .join(runs, ["channel", "brand"], "left")
            .select("channel", "brand", "model", F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs")))


def latest_crawl_date(pages: DataFrame) -> dt.date | None:
    return pages.agg(F.max(F.to_date("crawled_at"))).first()[0]


def pages_of_day(pages: DataFrame, day: dt.date) -> DataFrame:
    """Pages crawled on one date. The bounds reach the Parquet scan, so other days' pages are not parsed."""
    bound = lambda d: F.lit(f"{d} 00:00:00").cast("timestamp_ntz")
    return pages.filter((F.col("crawled_at") >= bound(day)) & (F.col("crawled_at") < bound(day + dt.timedelta(days=1))))
