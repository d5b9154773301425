import pytest

from insightkit.plans import community_jobs as jobs
from insightkit.plans import community_sql as sql
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    ("posts_ingest", jobs.run_posts_ingest, sql.POSTS_INGEST_SQL),
    ("posts_drop_summary", jobs.run_posts_drop_summary, sql.POSTS_DROP_SUMMARY_SQL),
    ("author_activity", jobs.run_author_activity, sql.AUTHOR_ACTIVITY_SQL),
    ("author_top_communities", jobs.run_author_top_communities, sql.AUTHOR_TOP_COMMUNITIES_SQL),
    ("gazetteer_split", jobs.run_gazetteer_split, sql.GAZETTEER_SPLIT_SQL),
    ("top_places", jobs.run_top_places, sql.TOP_PLACES_SQL),
    ("classify_ties", jobs.run_classify_ties, sql.CLASSIFY_TIES_SQL),
    ("resolve_home", jobs.run_resolve_home, sql.RESOLVE_HOME_SQL),
    ("home_location_report", jobs.run_home_location_report, sql.HOME_LOCATION_REPORT_SQL),
    ("home_location_counts", jobs.run_home_location_counts, sql.HOME_LOCATION_COUNTS_SQL),
    ("duplicate_post_lines", jobs.run_duplicate_post_lines, sql.DUPLICATE_POST_LINES_SQL),
    ("community_monthly_activity", jobs.run_community_monthly_activity, sql.COMMUNITY_MONTHLY_ACTIVITY_SQL),
    ("state_activity_share", jobs.run_state_activity_share, sql.STATE_ACTIVITY_SHARE_SQL),
    ("link_mentions", jobs.run_link_mentions, sql.LINK_MENTIONS_SQL),
    ("site_mention_counts", jobs.run_site_mention_counts, sql.SITE_MENTION_COUNTS_SQL),
    ("url_domain_counts", jobs.run_url_domain_counts, sql.URL_DOMAIN_COUNTS_SQL),
    ("site_mentions_by_home", jobs.run_site_mentions_by_home, sql.SITE_MENTIONS_BY_HOME_SQL),
    ("news_lean_study", jobs.run_news_lean_study, sql.NEWS_LEAN_STUDY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_community_job_matches_sql(spark, sf, name, job, query):
    d = data_dir(sf)
    assert_matches(job(spark, d), d, query)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_authors_within_five_percent(spark, sf):
    from insightkit.plans import community as cm
    from insightkit.sources.tables import read_table
    clean = cm.clean_posts(read_table(spark, data_dir(sf), "forum_posts"))
    approx = {r["community"]: (r["approx_authors"], r["n_lines"]) for r in cm.approx_community_authors(clean).collect()}
    exact = {r["community"]: (r["n"], r["l"]) for r in clean.groupBy("community").agg(
        __import__("pyspark.sql.functions", fromlist=["x"]).count_distinct("author").alias("n"),
        __import__("pyspark.sql.functions", fromlist=["x"]).count("*").alias("l")).collect()}
    assert approx.keys() == exact.keys()
    for k, (a, lines) in approx.items():
        n, l = exact[k]
        assert lines == l
        assert abs(a - n) <= 0.05 * n
