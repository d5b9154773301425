import pytest

from insightkit.plans import monitor_jobs as jobs
from insightkit.plans import monitor_sql as sql
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    ("catalogue_model_lists", jobs.run_catalogue_model_lists, sql.CATALOGUE_MODEL_LISTS_SQL),
    ("return_cohort_rates", jobs.run_return_cohort_rates, sql.RETURN_COHORT_RATES_SQL),
    ("return_rate_test", jobs.run_return_rate_test, sql.RETURN_RATE_TEST_SQL),
    ("return_threshold_test", jobs.run_return_threshold_test, sql.RETURN_THRESHOLD_TEST_SQL),
    ("return_rate_by_model", jobs.run_return_rate_by_model, sql.RETURN_RATE_BY_MODEL_SQL),
    ("return_rate_alerts", jobs.run_return_rate_alerts, sql.RETURN_RATE_ALERTS_SQL),
    ("transactions_screen", jobs.run_transactions_screen, sql.TRANSACTIONS_SCREEN_SQL),
    ("transaction_chunks", jobs.run_transaction_chunks, sql.TRANSACTION_CHUNKS_SQL),
    ("location_frequency", jobs.run_location_frequency, sql.LOCATION_FREQUENCY_SQL),
    ("property_features", jobs.run_property_features, sql.PROPERTY_FEATURES_SQL),
    ("price_baseline_by_segment", jobs.run_price_baseline_by_segment, sql.PRICE_BASELINE_BY_SEGMENT_SQL),
    ("town_inventory", jobs.run_town_inventory, sql.TOWN_INVENTORY_SQL),
    ("normalized_error", jobs.run_normalized_error, sql.NORMALIZED_ERROR_SQL),
    ("mean_error", jobs.run_mean_error, sql.MEAN_ERROR_SQL),
    ("scaling_table", jobs.run_scaling_table, sql.SCALING_TABLE_SQL),
    ("speedup_by_cluster", jobs.run_speedup_by_cluster, sql.SPEEDUP_BY_CLUSTER_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_monitor_job_matches_sql(spark, sf, name, job, query):
    d = data_dir(sf)
    assert_matches(job(spark, d), d, query)
