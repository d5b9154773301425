import pytest

from insightkit.plans import monitor_jobs as jobs
from insightkit.plans import monitor_sql as sql
from insightkit.streaming import offer_stream
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    ("extract_tile_offers", jobs.run_extract_tile_offers, sql.EXTRACT_TILE_OFFERS_SQL),
    ("extract_title_offers", jobs.run_extract_title_offers, sql.EXTRACT_TITLE_OFFERS_SQL),
    ("crawl_coverage", jobs.run_crawl_coverage, sql.CRAWL_COVERAGE_SQL),
    ("reconcile_offers", jobs.run_reconcile_offers, sql.RECONCILE_OFFERS_SQL),
    ("stock_status_summary", jobs.run_stock_status_summary, sql.STOCK_STATUS_SUMMARY_SQL),
    ("offer_price_history", jobs.run_offer_price_history, sql.OFFER_PRICE_HISTORY_SQL),
    ("unseen_catalogue_models", jobs.run_unseen_catalogue_models, sql.UNSEEN_CATALOGUE_MODELS_SQL),
    ("latest_offer_stream", offer_stream.run_latest_offer_stream, sql.LATEST_OFFER_STREAM_SQL),
    ("price_drop_alerts", jobs.run_price_drop_alerts, sql.PRICE_DROP_ALERTS_SQL),
    ("competitor_price_gap", jobs.run_competitor_price_gap, sql.COMPETITOR_PRICE_GAP_SQL),
    ("daily_price_report", jobs.run_daily_price_report, sql.DAILY_PRICE_REPORT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_price_monitor_job_matches_sql(spark, sf, name, job, query):
    d = data_dir(sf)
    assert_matches(job(spark, d), d, query)
