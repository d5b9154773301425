"""Jobs over the community exports: ingest, activity, home location and links.

Each ``run_*`` function takes a SparkSession and the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.plans import community as cm
from insightkit.plans import links as ln
from insightkit.sources.sinks import fresh_output_path, job_output_path, write_partitioned
from insightkit.sources.tables import read_table


def _posts(spark, data_dir):
    return read_table(spark, data_dir, "forum_posts")


def _places(spark, data_dir):
    return read_table(spark, data_dir, "place_gazetteer")


def _sites(spark, data_dir):
    return read_table(spark, data_dir, "news_sites")


def run_posts_ingest(spark: SparkSession, data_dir: str, cutoff: str = cm.DEFAULT_CUTOFF) -> DataFrame:
    """Cleans all export lines, quarantines dropped lines with their reason, writes kept posts partitioned
    by community, and returns the written posts."""
    posts = _posts(spark, data_dir)
    root = fresh_output_path(spark, data_dir, "posts")
    write_partitioned(cm.clean_posts(posts, cutoff), f"{root}/kept", ["community"], cluster_by=["post_id"])
    write_partitioned(cm.dropped_posts(posts, cutoff), f"{root}/dropped", ["drop_reason"], cluster_by=["post_id"])
    return spark.read.parquet(f"{root}/kept").select(*cm.POST_COLUMNS)


def run_posts_drop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.posts_drop_summary(_posts(spark, data_dir))


def run_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per (community, author), also written partitioned by community."""
    activity = cm.author_activity(cm.clean_posts(_posts(spark, data_dir)))
    path = fresh_output_path(spark, data_dir, "author_activity")
    write_partitioned(activity, path, ["community"], cluster_by=["author"])
    return spark.read.parquet(path).select("community", "author", "n_posts", "modal_subreddit",
                                           "modal_subreddit_id")


def run_author_top_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.author_top_communities(cm.author_activity(cm.clean_posts(_posts(spark, data_dir))))


def run_gazetteer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.gazetteer_split(_places(spark, data_dir))


def _home(spark, data_dir) -> cm.HomeLocation:
    return cm.HomeLocation(_posts(spark, data_dir), _places(spark, data_dir))


def run_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return _home(spark, data_dir).candidates


def run_classify_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return _home(spark, data_dir).ties


def run_resolve_home(spark: SparkSession, data_dir: str) -> DataFrame:
    return _home(spark, data_dir).resolved


def run_home_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home locations; writes resolved authors, unresolved authors with tie labels, and author counts."""
    home = _home(spark, data_dir)
    root = job_output_path(spark, data_dir, "home_location")
    report = home.report
    report.filter(F.col("status") == "resolved").write.mode("overwrite").parquet(f"{root}/resolved")
    report.filter(F.col("status") == "unresolved").select("author", "tie_class") \
        .write.mode("overwrite").parquet(f"{root}/unresolved")
    cm.home_location_counts(report).write.mode("overwrite").parquet(f"{root}/counts")
    return spark.read.parquet(f"{root}/resolved").unionByName(
        spark.read.parquet(f"{root}/unresolved").select(
            "author", "tie_class", F.lit("unresolved").alias("status"),
            F.lit(None).cast("string").alias("place_name"), F.lit(None).cast("string").alias("state_name"),
            F.lit(None).cast("bigint").alias("n_posts")))


def run_home_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.home_location_counts(_home(spark, data_dir).report)


def run_duplicate_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.duplicate_post_lines(_posts(spark, data_dir))


def run_community_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.community_monthly_activity(cm.clean_posts(_posts(spark, data_dir)))


def run_approx_community_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.approx_community_authors(cm.clean_posts(_posts(spark, data_dir)))


def run_state_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.state_activity_share(cm.author_activity(cm.clean_posts(_posts(spark, data_dir))),
                                   cm.gazetteer_split(_places(spark, data_dir)))


def run_link_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of listed news sites; also written as the mentions table."""
    mentions = ln.link_mentions(_posts(spark, data_dir), _sites(spark, data_dir))
    path = job_output_path(spark, data_dir, "link_mentions")
    mentions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_site_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.site_mention_counts(_posts(spark, data_dir), _sites(spark, data_dir))


def run_url_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.url_domain_counts(_posts(spark, data_dir), _sites(spark, data_dir))


def run_news_lean_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lean of linked news by home state; writes the author table and, computed from it, the state table."""
    root = fresh_output_path(spark, data_dir, "news_lean_study")
    ln.author_leans(_posts(spark, data_dir), _sites(spark, data_dir), _home(spark, data_dir).report) \
        .write.parquet(f"{root}/authors")
    ln.lean_by_state(spark.read.parquet(f"{root}/authors")).write.parquet(f"{root}/states")
    return spark.read.parquet(f"{root}/states")


def run_site_mentions_by_home(spark: SparkSession, data_dir: str) -> DataFrame:
    home = _home(spark, data_dir)
    return ln.site_mentions_by_home(_posts(spark, data_dir), _sites(spark, data_dir), home.report)
