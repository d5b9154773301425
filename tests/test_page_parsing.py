"""Hand-worked pages, posts and returns; all values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from insightkit.functions.text import decode_entities, model_from_title
from insightkit.plans import monitor_jobs, price_monitor, returns
from insightkit.plans.community import parse_post_time
from insightkit.sources.tables import SCHEMAS


def _one(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize("title, model", [
    ('Acme 65" Class QN85B TV', "65QN85B"),
    ('Acme 55" Class - U7 Series', "55U7"),
    ("Acme U7 and XR65A", "XR65A"),
    ('Acme 55" TV', None),
])
def test_model_ids_keep_all_capitals_of_a_code(spark, title, model):
    assert _one(spark, model_from_title(F.lit(title))) == model


@pytest.mark.parametrize("text, decoded", [
    ("a&trade; caf&eacute; &#8221;x&#x201D;", "a™ café ”x”"),
    ("&amp;quot; &amp;amp;", "&quot; &amp;"),
    ("AT&T & co &unknown; &#128512;", "AT&T & co &unknown; 😀"),
    ("&#150;&#xD800;&#0;", "–��"),
    ("", ""), (None, None),
])
def test_entities_are_decoded_once(spark, text, decoded):
    assert _one(spark, decode_entities(F.lit(text).cast("string"))) == decoded


def _page(html, day=1):
    at = dt.datetime(2024, 3, day, 9)
    return (day, "Bluebox", "Acme", 1, at, "http://shop.example/p", html)


TILE = ('<ul><li class="sku-item"><ul><li>4K</li><li>HDR</li></ul><span class="sku-value">M1</span>'
        '<span class="sr-only">Your price for this item is $1,299.99</span></li></ul>'
        '<div class="fulfillment-fulfillment-summary">Sold Out</div>')


def test_tile_ends_at_its_own_closing_tag(spark):
    pages = spark.createDataFrame([_page(TILE)], SCHEMAS["listing_pages"])
    row = price_monitor.extract_tile_offers(pages).first()
    assert (row["model"], float(row["price"]), row["status"]) == ("M1", 1299.99, "")


CLUB = ("<DIV id=a class='card product x' data-note=\"a > b\"><div><span CLASS=description>Acme 65&quot; <b>Class</b> - <span>U7</span> Series</span></div>"
        "{price}<p class='stock_status_msg'>Shipping Available</p></DIV><div class='price'>$5.00</div><div data-class='product'>no</div>")


@pytest.mark.parametrize("markup, price", [
    ("", None), ("<div class='price'>$1,299.50</div>", 1299.5), ("<div class=price><div>$</div><div>7</div></div>", 7.0),
    ("<div class='old price'>$8.00</div>", 8.0), ("<div class='price-tag'>$9</div>", None),
])
def test_title_tiles_with_any_quotes_and_nested_elements(spark, markup, price):
    row = (1, "Warehouse Club", "Acme", 1, dt.datetime(2024, 3, 1), "http://shop.example/p", CLUB.format(price=markup))
    found = price_monitor.extract_title_offers(spark.createDataFrame([row], SCHEMAS["listing_pages"])).collect()
    assert [(r["tile_no"], r["title"], r["model"], r["price"] and float(r["price"]), r["status"]) for r in found] == [
        (1, 'Acme 65" Class - U7 Series', "65U7", price, "")]


def test_model_tiles_with_single_quotes(spark):
    pages = spark.createDataFrame([_page(TILE.replace('"', "'"))], SCHEMAS["listing_pages"])
    row = price_monitor.extract_tile_offers(pages).first()
    assert (row["model"], float(row["price"]), row["status"]) == ("M1", 1299.99, "")


def test_report_of_a_date_without_a_crawl_is_empty(spark, scratch_dir):
    spark.createDataFrame([_page(TILE, 1), _page(TILE, 2)], SCHEMAS["listing_pages"]).write.parquet(f"{scratch_dir}/listing_pages.parquet")
    models = spark.createDataFrame([("M1", "Bluebox", "Acme", "TV", 2023, "S", 55, 1)], SCHEMAS["tracked_models"])
    models.write.parquet(f"{scratch_dir}/tracked_models.parquet")
    assert monitor_jobs.run_daily_price_report(spark, scratch_dir, "2024-02-01").collect() == []
    found = monitor_jobs.run_daily_price_report(spark, scratch_dir, "2024-03-01").collect()
    assert [(r["run_date"], r["model"], r["found"]) for r in found] == [(dt.date(2024, 3, 1), "M1", True)]


def test_only_real_seconds_are_valid(spark):
    assert _one(spark, parse_post_time(F.lit("2020-01-01 10:10:60"))) is None
    assert _one(spark, parse_post_time(F.lit("2020-01-01 10:10:59"))) == dt.datetime(2020, 1, 1, 10, 10, 59)


def test_overall_test_of_empty_cohorts_has_one_row(spark):
    rows = returns.overall_test(returns.cohort_rates(
        spark.createDataFrame([], SCHEMAS["product_returns"]), returns.threshold_cohort(), by_brand=False)).collect()
    assert [(r["grp"], r["n1"], r["n2"]) for r in rows] == [("ALL", 0, 0)]


def test_rebuilds_forget_removed_rows(spark, scratch_dir):
    row = ("1", "comment", "town_comments.csv", "ann", "t2_a", "town", "t5_1", "t3_x", "hello", 1, "2020-01-01 10:00:00",
           True, dt.datetime(2020, 1, 2))
    other = ("2", "comment", "city_comments.csv", "bob", "t2_b", "city", "t5_2", "t3_x", "hello", 1, "2020-01-01 10:00:00",
             True, dt.datetime(2020, 1, 2))
    from insightkit.plans import community_jobs
    path = f"{scratch_dir}/forum_posts.parquet"
    spark.createDataFrame([row, other], SCHEMAS["forum_posts"]).write.parquet(path)
    assert community_jobs.run_posts_ingest(spark, scratch_dir).count() == 2
    spark.createDataFrame([row], SCHEMAS["forum_posts"]).write.mode("overwrite").parquet(path)
    assert [r["post_id"] for r in community_jobs.run_posts_ingest(spark, scratch_dir).collect()] == ["1"]
