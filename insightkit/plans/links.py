"""Which news sites do community posts link to.

URLs are pulled out of post bodies with one native ``regexp_extract_all`` per line and exploded with their
position, so the work is a per-row projection that runs where the lines are. The listed-site table is a
small dimension joined by broadcast behind a size check. Counts by author are pre-aggregated per
(author, domain) before the join to home locations, so the bot author's many lines shrink to one row per
domain before any shuffle on author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insightkit.functions.text import extract_urls, url_domain

MENTION_POST_FIELDS = ["post_id", "author", "subreddit", "subreddit_id", "parent_id", "score"]
SITE_FIELDS = ["site_name", "country", "scope", "lean"]
# Lean of a domain that no listing rates, and the row that covers all states together.
UNRATED = "unrated"
ALL_STATES = "ALL"


def post_urls(posts: DataFrame) -> DataFrame:
    """One row per URL occurrence in non-null bodies, with its 1-based position and domain."""
    with_body = posts.filter(F.col("body").isNotNull())
    exploded = with_body.select(*MENTION_POST_FIELDS, F.posexplode(extract_urls("body")).alias("pos", "url"))
    return exploded.select("post_id", (F.col("pos") + 1).cast("int").alias("url_no"), "url",
                           url_domain("url").alias("domain"), *MENTION_POST_FIELDS[1:])


def listed_urls(posts: DataFrame, sites: DataFrame) -> DataFrame:
    """URL occurrences on a listed domain, each counted once even when the domain is listed twice."""
    domains = sites.select("domain").distinct()
    return post_urls(posts).join(domains, "domain", "left_semi")


def link_mentions(posts: DataFrame, sites: DataFrame) -> DataFrame:
    """Every URL on a listed domain with post fields and site attributes; a twice-listed domain fans out."""
    urls = post_urls(posts)
    joined = urls.join(sites.select("domain", *SITE_FIELDS), "domain")
    return joined.select("post_id", "url_no", "url", "domain", "author", "subreddit", "subreddit_id", "parent_id",
                         "score", *SITE_FIELDS)


def site_mention_counts(posts: DataFrame, sites: DataFrame) -> DataFrame:
    """Mentions, distinct posts and distinct (non-deleted) authors per (domain, community)."""
    urls = listed_urls(posts, sites).withColumn("community", F.lower("subreddit"))
    return urls.groupBy("domain", "community").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.count_distinct("post_id").alias("n_posts"),
        F.count_distinct(F.when(F.col("author") != "[deleted]", F.col("author"))).alias("n_authors"),
    )


def url_domain_counts(posts: DataFrame, sites: DataFrame) -> DataFrame:
    """Every linked host as written, listed or not, with URL and distinct post counts."""
    counts = post_urls(posts).groupBy("domain").agg(F.count(F.lit(1)).alias("n_urls"),
                                                   F.count_distinct("post_id").alias("n_posts"))
    listed = sites.select("domain").distinct().withColumn("listed", F.lit(True))
    return counts.join(listed, "domain", "left").select(
        "domain", "n_urls", "n_posts", F.coalesce("listed", F.lit(False)).alias("listed"))


def site_mentions_by_home(posts: DataFrame, sites: DataFrame, home_report: DataFrame) -> DataFrame:
    """Mentions by resolved authors per (domain, home state), with distinct authors and home places."""
    per_author = listed_urls(posts, sites).groupBy("author", "domain").agg(F.count(F.lit(1)).alias("n"))
    homes = home_report.filter(F.col("status") == "resolved").select("author", "state_name", "place_name")
    joined = per_author.join(homes, "author")
    return joined.groupBy("domain", "state_name").agg(
        F.sum("n").cast("bigint").alias("n_mentions"),
        F.count_distinct("author").alias("n_authors"),
        F.count_distinct("place_name").alias("n_places"),
    )


def author_leans(posts: DataFrame, sites: DataFrame, home_report: DataFrame) -> DataFrame:
    """Mentions per resolved author and lean, with the author's home. A domain listed under several leans counts once
    under each; one without any counts as unrated."""
    per_author = listed_urls(posts, sites).groupBy("author", "domain").agg(F.count(F.lit(1)).alias("n"))
    leans = sites.groupBy("domain").agg(F.collect_set("lean").alias("leans")).select(
        "domain", F.explode(F.when(F.size("leans") > 0, F.col("leans")).otherwise(F.array(F.lit(UNRATED)))).alias("lean"))
    homes = home_report.filter(F.col("status") == "resolved").select("author", "place_name", "state_name")
    return (per_author.join(leans, "domain").groupBy("author", "lean").agg(F.sum("n").alias("n_mentions"))
            .join(homes, "author").select("author", "place_name", "state_name", "lean", "n_mentions"))


def lean_by_state(authors: DataFrame) -> DataFrame:
    """Share of each lean in a state's mentions, and its distance in points from the share over all states."""
    counts = (authors.withColumn("state_name", F.explode(F.array("state_name", F.lit(ALL_STATES))))
              .groupBy("state_name", "lean")
              .agg(F.sum("n_mentions").alias("n_mentions"), F.count_distinct("author").alias("n_authors")))
    share = 100 * F.col("n_mentions") / F.sum("n_mentions").over(Window.partitionBy("state_name"))
    overall = F.max(F.when(F.col("state_name") == ALL_STATES, F.col("share_pct"))).over(Window.partitionBy("lean"))
    return counts.withColumn("share_pct", share).withColumn("diff_pts", F.col("share_pct") - overall)
