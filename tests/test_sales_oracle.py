import pytest

from insightkit.plans import sales_jobs as jobs
from insightkit.plans import sales_sql as sql
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    ("sales_ingest", jobs.run_sales_ingest, sql.SALES_INGEST_SQL),
    ("sales_rejects", jobs.run_sales_rejects, sql.SALES_REJECTS_SQL),
    ("week_calendar", jobs.run_week_calendar, sql.WEEK_CALENDAR_SQL),
    ("reporting_periods", jobs.run_reporting_periods, sql.REPORTING_PERIODS_SQL),
    ("industry_size_mix", jobs.run_industry_size_mix, sql.INDUSTRY_SIZE_MIX_SQL),
    ("brand_share_by_size", jobs.run_brand_share_by_size, sql.BRAND_SHARE_BY_SIZE_SQL),
    ("outlet_unit_share", jobs.run_outlet_unit_share, sql.OUTLET_UNIT_SHARE_SQL),
    ("price_band_share", jobs.run_price_band_share, sql.PRICE_BAND_SHARE_SQL),
    ("brand_price_index", jobs.run_brand_price_index, sql.BRAND_PRICE_INDEX_SQL),
    ("volume_table", jobs.run_volume_table, sql.VOLUME_TABLE_SQL),
    ("average_selling_price", jobs.run_average_selling_price, sql.AVERAGE_SELLING_PRICE_SQL),
    ("weekly_brand_share_series", jobs.run_weekly_brand_share_series, sql.WEEKLY_BRAND_SHARE_SERIES_SQL),
    ("weekly_price_index_series", jobs.run_weekly_price_index_series, sql.WEEKLY_PRICE_INDEX_SERIES_SQL),
    ("outlet_rollup", jobs.run_outlet_rollup, sql.OUTLET_ROLLUP_SQL),
    ("value_map_sheet", jobs.run_value_map_sheet, sql.VALUE_MAP_SHEET_SQL),
    ("outlet_share_series", jobs.run_outlet_share_series, sql.OUTLET_SHARE_SERIES_SQL),
    ("weekly_snapshot", jobs.run_weekly_snapshot, sql.WEEKLY_SNAPSHOT_SQL),
    ("sales_growth", jobs.run_sales_growth, sql.SALES_GROWTH_SQL),
    ("share_change", jobs.run_share_change, sql.SHARE_CHANGE_SQL),
    ("premium_share_change", jobs.run_premium_share_change, sql.PREMIUM_SHARE_CHANGE_SQL),
    ("price_index_trend", jobs.run_price_index_trend, sql.PRICE_INDEX_TREND_SQL),
    ("price_index_scorecard", jobs.run_price_index_scorecard, sql.PRICE_INDEX_SCORECARD_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_sales_job_matches_sql(spark, sf, name, job, query):
    d = data_dir(sf)
    assert_matches(job(spark, d), d, query)
