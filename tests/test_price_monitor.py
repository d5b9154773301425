import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from insightkit.plans import monitor_jobs as jobs
from tests import html_tiles
from tests.conftest import data_dir


def _pages(sf):
    return pq.read_table(f"{data_dir(sf)}/listing_pages.parquet").to_pylist()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_tile_offers_match_html_parser(spark, sf):
    want = set()
    for p in _pages(sf):
        if p["channel"] == "Bluebox":
            for tile_no, model, price, status, clearance in html_tiles.tile_offers(p["html"]):
                want.add((p["page_id"], tile_no, model, price, status, clearance))
    got = {(r.page_id, r.tile_no, r.model, r.price, r.status, r.clearance)
           for r in jobs.run_extract_tile_offers(spark, data_dir(sf)).collect()}
    assert want and got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_title_offers_match_html_parser(spark, sf):
    want = set()
    for p in _pages(sf):
        if p["channel"] == "Warehouse Club":
            for tile_no, title, model, price, status in html_tiles.title_offers(p["html"]):
                want.add((p["page_id"], tile_no, title, model, price, status, False))
    got = {(r.page_id, r.tile_no, r.title, r.model, r.price, r.status, r.clearance)
           for r in jobs.run_extract_title_offers(spark, data_dir(sf)).collect()}
    assert want and got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_crawl_coverage_matches_html_parser(spark, sf):
    runs = defaultdict(lambda: {"items": [], "pages": set()})
    for p in _pages(sf):
        key = (p["channel"], p["brand"], p["crawled_at"].date())
        runs[key]["items"].append(html_tiles.banner_items(p["html"], p["channel"]))
        runs[key]["pages"].add(p["page_no"])
    want = set()
    for (channel, brand, day), v in runs.items():
        items = [i for i in v["items"] if i is not None]
        n = max(items) if items else None
        per = 18 if channel == "Bluebox" else 24
        expected = math.ceil(n / per) if n is not None else None
        seen = len(v["pages"])
        want.add((channel, brand, day, n, expected, seen, None if expected is None else seen >= expected))
    got = {tuple(r) for r in jobs.run_crawl_coverage(spark, data_dir(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reconcile_first_sighting_brute_force(spark, sf):
    import pyarrow.parquet as pq
    catalogue = pq.read_table(f"{data_dir(sf)}/tracked_models.parquet").to_pylist()
    tracked = {(c["channel"], c["brand"], c["model"]) for c in catalogue}
    offers = defaultdict(list)
    runs = set()
    for p in _pages(sf):
        day = p["crawled_at"].date()
        runs.add((p["channel"], p["brand"], day))
        if p["channel"] == "Bluebox":
            found = [(t, m, pr, s, c) for t, m, pr, s, c in html_tiles.tile_offers(p["html"])]
        else:
            found = [(t, m, pr, s, False) for t, _, m, pr, s in html_tiles.title_offers(p["html"])]
        for tile_no, model, price, status, clearance in found:
            if (p["channel"], p["brand"], model) in tracked:
                offers[(p["channel"], p["brand"], day, model)].append(
                    ((p["crawled_at"], p["page_no"], tile_no, p["page_id"]), price, status, clearance))
    want = set()
    for channel, brand, day in runs:
        for (c, b, m) in tracked:
            if (c, b) != (channel, brand):
                continue
            sightings = offers.get((channel, brand, day, m))
            if sightings:
                _, price, status, clearance = min(sightings, key=lambda s: s[0])
                want.add((channel, brand, day, m, True, price, status, clearance))
            else:
                want.add((channel, brand, day, m, False, None, None, None))
    got = {tuple(r) for r in jobs.run_reconcile_offers(spark, data_dir(sf)).collect()}
    assert got == want
