"""Small hand-made inputs with values worked out by hand. All rows here are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from insightkit.functions import dates, formatting, numbers, text
from insightkit.plans import community as cm
from insightkit.plans import market_share as ms
from insightkit.plans import price_monitor as pm
from insightkit.plans import returns as rt
from insightkit.sources.sales_export import clean_sales
from insightkit.sources.tables import SCHEMAS


def _raw_sales(spark, rows):
    full = [(i + 1, "1 Week Ending 07-08-23", size, "No", "S1", brand, "Mass Merchant", "500$-700$", "Smart",
             dollars, units) for i, (brand, size, dollars, units) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["retail_sales"])


def test_market_share_worked_case(spark):
    # Vantor plays brand A and Kelso brand B of the worked case.
    raw = _raw_sales(spark, [
        ("Vantor", "55", "$1,000.00", "2"), ("Vantor", "58", "$500.00", "1"), ("Kelso", "55", "$1,500.00", "2"),
        ("Kelso", "65", "$2,000.00", "2"), ("Vantor", "65", "($100.00)", "-1"), ("Kelso", "24", "$100.00", "2"),
    ])
    report = ms.SalesReport(clean_sales(raw))
    period = "2023-07-08"

    def pick(df, **eq):
        cond = F.lit(True)
        for k, v in eq.items():
            cond = cond & (F.col(k) == v)
        return df.filter(cond & (F.col("period") == period)).collect()

    mix = {(r.measure, r.size_band): r.mix_pct for r in pick(ms.industry_size_mix(report))}
    assert mix[("dollars", "32")] == 0.0 and mix[("dollars", "55-58")] == 60.0
    assert mix[("dollars", "65")] == 38.0 and mix[("dollars", "Total")] == 100.0
    shares = {(r.measure, r.size_band): r.share_pct for r in pick(ms.brand_share_by_size(report), brand="Vantor")}
    assert shares[("dollars", "32")] is None
    assert shares[("dollars", "55-58")] == 50.0 and shares[("dollars", "65")] == 0.0
    assert shares[("dollars", "Total")] == 28.0
    assert shares[("units", "55-58")] == 60.0 and shares[("units", "65")] == 0.0 and shares[("units", "Total")] == 25.0
    bpi = {r.size_band: r.bpi for r in pick(ms.brand_price_index(report), brand="Vantor")}
    assert bpi["32"] == 0 and bpi["55-58"] == 83 and bpi["65"] == 0 and bpi["Total"] == 112
    vol = {r.size_band: r.units for r in pick(ms.volume_table(report), entity="Industry")}
    assert vol["32"] == 0 and vol["55-58"] == 5 and vol["65"] == 1 and vol["Total"] == 6
    asp = {r.size_band: r.asp for r in pick(ms.average_selling_price(report), entity="Industry")}
    assert asp["32"] == 0 and asp["55-58"] == 600 and asp["65"] == 1900 and asp["Total"] == 817


def test_return_test_worked_case(spark):
    rows = [(1, dt.date(2023, 1, 7), "c", "b", "m", "Y", -45, 1000), (2, dt.date(2023, 1, 7), "c", "b", "m", "N", -55, 1000),
            (3, dt.date(2023, 1, 7), "c", "b", "m", "N", -50, 1000)]
    df = spark.createDataFrame(rows, SCHEMAS["product_returns"])
    r = rt.two_proportion_test(rt.cohort_rates(df, rt.threshold_cohort(), by_brand=False)).first()
    assert (r.n1, r.x1, r.n2, r.x2) == (1000, 45, 1000, 55)
    assert r.p1 == pytest.approx(0.045) and r.p2 == pytest.approx(0.055) and r.p_pooled == pytest.approx(0.05)
    assert round(r.se, 4) == 0.0097 and round(r.z, 4) == -1.0260 and round(r.p_value, 4) == 0.3049
    assert r.reject is False


def test_home_location_worked_case(spark):
    # Places p1 and p3 lie in state S1, p2 in S2; s1 and s2 are the state-level communities.
    places = [("p1", "p1", "S1", "1", "0", "0", 1), ("p2", "p2", "S2", "1", "0", "0", 2),
              ("p3", "p3", "S1", "0", "1", "0", 3), ("s1", "s1", "S1", "0", "0", "1", 4),
              ("s2", "s2", "S2", "0", "0", "1.0", 5)]
    counts = {"a1": {"p1": 5, "p2": 3}, "a2": {"p1": 4, "p3": 4}, "a3": {"p1": 2, "p2": 2, "s1": 1, "s2": 7},
              "a4": {"p1": 2, "p2": 2}, "a5": {"p1": 1, "p2": 1, "p3": 1, "s2": 9},
              "a6": {"p1": 2, "p2": 2, "s1": 3, "s2": 3}}
    posts, n = [], 0
    for author, per in counts.items():
        for community, k in per.items():
            for _ in range(k):
                n += 1
                posts.append((f"x{n}", "comment", f"{community}_comments.csv", author, None, community, "t5_" + community,
                              None, "text", 1, None, False, dt.datetime(2020, 1, 1)))
    home = cm.HomeLocation(spark.createDataFrame(posts, SCHEMAS["forum_posts"]),
                           spark.createDataFrame(places, SCHEMAS["place_gazetteer"]))
    got = {r.author: (r.tie_class, r.status, r.place_name, r.n_posts) for r in home.report.collect()}
    assert got == {
        "a1": ("unique", "resolved", "p1", 5),
        "a2": ("intra-state", "unresolved", None, None),
        "a3": ("out-of-state", "resolved", "p2", 2),
        "a4": ("out-of-state", "unresolved", None, None),
        "a5": ("intra-state", "unresolved", None, None),
        "a6": ("out-of-state", "resolved", "p1", 2),
    }
    counts_out = {(r.tie_class, r.status): r.n_authors for r in cm.home_location_counts(home.report).collect()}
    assert counts_out[("ALL", "ALL")] == 6


def _tile(model, price=None):
    model_html = f'<span class="sku-value">{model}</span>' if model else ""
    price_html = f'<span class="sr-only">Your price for this item is ${price}</span>' if price else ""
    return (f'<li class="sku-item"><div>{model_html}{price_html}'
            f'<div class="fulfillment-fulfillment-summary"><p>Pick up today</p></div></div></li>')


def test_offers_worked_case(spark):
    page1 = "<ol>" + _tile("m1", "499.99") + _tile("m9", "10.00") + "</ol>"
    page2 = "<ol>" + _tile("m1", "479.99") + _tile("m2") + "</ol>"
    t = dt.datetime(2024, 5, 1, 8, 0)
    pages = spark.createDataFrame([(1, "Bluebox", "Acme", 1, t, "u1", page1),
                                   (2, "Bluebox", "Acme", 2, t + dt.timedelta(minutes=1), "u2", page2)],
                                  SCHEMAS["listing_pages"])
    catalogue = spark.createDataFrame([(m, "Bluebox", "Acme", "TV", 2024, "S", 55, i) for i, m in
                                       enumerate(["m1", "m2", "m3"], 1)], SCHEMAS["tracked_models"])
    got = {r.model: (r.found, r.price) for r in pm.reconcile_offers(pages, catalogue).collect()}
    assert got == {"m1": (True, Decimal("499.99")), "m2": (True, None), "m3": (False, None)}


@pytest.mark.parametrize("func,value,expected", [
    (lambda c: numbers.parse_accounting(c), "($1,234.50)", Decimal("-1234.50")),
    (lambda c: numbers.parse_accounting(c), "$1,234.50", Decimal("1234.50")),
    (lambda c: numbers.parse_accounting(c), "n/a", None),
    (lambda c: text.url_domain(c), "http://WWW.a.example:80/x", "WWW.a.example:80"),
    (lambda c: text.first_number(c), "Your price is $1,299.99", Decimal("1299.99")),
    (lambda c: text.model_from_title(c), 'Acme 65" Class - U75K Series', "65U75K"),
    (lambda c: text.model_from_title(c), "Acme wall mount", None),
    (lambda c: dates.report_week_from_range(c), "Jul 02 2023 - Jul 08 2023", 27),
    (lambda c: dates.report_week_from_range(c, F.lit("Week (Dec 2023")), "Jul 02 2023 - Jul 08 2023", 28),
])
def test_scalar_cases(spark, func, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(func(F.col("v")).alias("o")).first().o == expected


@pytest.mark.parametrize("value,expected", [
    ("see (https://a.example/x), ok", ["https://a.example/x,"]),
    ("https://a.example/p#top", ["https://a.example/p"]),
    ("[http://a.example](http://a.example)", ["http://a.examplehttp://a.example"]),
    (None, []),
])
def test_extract_urls(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(text.extract_urls("v").alias("o")).first().o == expected


def test_rounding_and_signs(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (0.545,)], "x double")
    assert [r.o for r in df.select(numbers.round_even("x", 2).alias("o")).collect()] == [1.01, 0.12, 0.55]
    df = spark.createDataFrame([(1.5,), (0.0,), (-2.0,), (None,)], "x double")
    assert [r.o for r in df.select(formatting.signed("x").alias("o")).collect()] == ["+1.5", "0.0", "-2.0", None]
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0)], "c double, p double")
    assert [r.o for r in df.select(numbers.pct_change("c", "p").alias("o")).collect()] == [10.0, None]
    df = spark.createDataFrame([(-5.0,), (None,), (3.0,)], "x double")
    assert [r.o for r in df.select(numbers.clamp_min("x").alias("o")).collect()] == [0.0, None, 3.0]
