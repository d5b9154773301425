"""Community research: who posts where, and where do they live.

Plan: the exported post lines are cleaned in one projection (community from the file name, deleted authors,
foreign communities and late or invalid times dropped with a reason). Lines are aggregated once to
(community, author) with a map-side partial step, which also tames the one bot author that writes in every
community. Everything after that works on the activity table: the gazetteer is a small dimension joined by
broadcast behind a size check, and windows run per author over at most one row per community.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insightkit.functions.text import strip_ws
from insightkit.session import cut_lineage
from insightkit.sources.exports import MALFORMED, read_exports
from insightkit.sources.tables import SCHEMAS, read_table

DEFAULT_CUTOFF = "2020-11-04 00:00:00"
DELETED_AUTHOR = "[deleted]"
# Time text of the exports.
TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"

POST_COLUMNS = ["community", "kind", "post_id", "author", "subreddit", "subreddit_id", "ts", "has_ts"]


def community_of(source_file) -> F.Column:
    """Lower-case file name text before its last ``_`` (community names may contain ``_``)."""
    f = F.col(source_file) if isinstance(source_file, str) else source_file
    head = F.regexp_extract(f, r"^(.*)_[^_]*$", 1)
    return F.lower(F.when(F.instr(f, "_") > 0, head).otherwise(f))


#: Columns of the export files, which say the rest by their names. Older files lack the time.
TIME_COLUMN = "utc_datetime_str"
EXPORT_COLUMNS = ["post_id", "author", "author_fullname", "subreddit", "subreddit_id", "parent_id", "body", "score", TIME_COLUMN]


def load_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of all export files below ``folder``, of either layout and encoding, with all values as exported.

    Community and kind come from the file's name. ``malformed`` holds a line that doesn't fit its file's header, else null.
    """
    schema = SCHEMAS["forum_posts"]
    lines = read_exports(spark, folder, T.StructType([schema[c] for c in EXPORT_COLUMNS]))
    kind = F.when(F.col("file_name").endswith("_submissions.csv"), "submission").otherwise("comment")
    return lines.select(
        F.col("file_name").alias("source_file"), community_of("file_name").alias("community"), kind.alias("kind"),
        F.array_contains("titles", TIME_COLUMN).alias("has_ts"), *EXPORT_COLUMNS, MALFORMED)


def parse_post_time(c) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss`` to timestamp_ntz; anything else, including impossible dates, to null."""
    c = F.col(c) if isinstance(c, str) else c
    part = lambda i: F.regexp_extract(c, TIME_PATTERN, i).cast("int")
    valid = c.rlike(TIME_PATTERN)
    return F.when(valid, F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                                  part(6).cast("decimal(8,6)")))


def classify_posts(posts: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Adds community, parsed ts and the first drop reason (null for kept lines)."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    df = posts.withColumn("community", community_of("source_file")).withColumn(
        "_ts", parse_post_time("utc_datetime_str"))
    reason = (F.when(F.col("author") == DELETED_AUTHOR, "deleted author")
               .when(~F.lower(F.col("subreddit")).eqNullSafe(F.col("community")), "other community")
               .when(F.col("has_ts") & F.col("_ts").isNull(), "bad time")
               .when(F.col("has_ts") & (F.col("_ts") >= cut), "after cutoff"))
    return df.withColumn("drop_reason", reason)


def clean_posts(posts: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Kept post lines, repeats included, with lower-case subreddit and the parsed time."""
    kept = classify_posts(posts, cutoff).filter(F.col("drop_reason").isNull())
    return kept.select(
        "community", "kind", "post_id", "author", F.lower("subreddit").alias("subreddit"), "subreddit_id",
        F.when(F.col("has_ts"), F.col("_ts")).alias("ts"), "has_ts",
    )


def dropped_posts(posts: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return classify_posts(posts, cutoff).filter(F.col("drop_reason").isNotNull()).drop("_ts")


def posts_drop_summary(posts: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return (dropped_posts(posts, cutoff).groupBy("community", F.col("drop_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


def author_activity(clean: DataFrame) -> DataFrame:
    """Posts per (community, author) with the most frequent subreddit name and id (lowest on ties)."""
    return clean.groupBy("community", "author").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.mode("subreddit", True).alias("modal_subreddit"),
        F.mode("subreddit_id", True).alias("modal_subreddit_id"),
    )


def author_top_communities(activity: DataFrame) -> DataFrame:
    """Every community tied for the author's highest post count, sorted, without repeats."""
    top = activity.groupBy("author").agg(F.max("n_posts").alias("max_posts"))
    tied = activity.join(top, "author").filter(F.col("n_posts") == F.col("max_posts"))
    return tied.groupBy("author", "max_posts").agg(F.array_sort(F.collect_set("community")).alias("communities")) \
        .withColumn("n_tied", F.size("communities").cast("int"))


def _flag(c: str) -> F.Column:
    """1 when the stripped text parses as the number 1 (``1``, ``1.0``), else 0."""
    return F.when(strip_ws(F.col(c)).try_cast("double") == 1.0, 1).otherwise(0)


def _present(c: F.Column) -> F.Column:
    return c.isNotNull() & (F.lower(c) != "null")


def gazetteer_split(places: DataFrame) -> DataFrame:
    """Normalised gazetteer, one row per community: level 'state' or 'local', first row_ord wins."""
    norm = places.select(
        F.lower(strip_ws("subreddit")).alias("subreddit"),
        F.lower(strip_ws("place_name")).alias("place_name"),
        strip_ws("state_name").alias("state_name"),
        _flag("is_city").alias("is_city"), _flag("is_district").alias("is_district"),
        _flag("is_state").alias("is_state"), "row_ord",
    )
    level = F.when(F.col("is_state") == 1, "state").when((F.col("is_city") == 1) | (F.col("is_district") == 1), "local")
    valid = (norm.filter(_present(F.col("subreddit")) & _present(F.col("place_name")) & _present(F.col("state_name")))
             .withColumn("level", level).filter(F.col("level").isNotNull()))
    first = valid.groupBy("subreddit").agg(F.min(F.struct("row_ord", "level", "place_name", "state_name")).alias("f"))
    return first.select("subreddit", F.col("f.level").alias("level"), F.col("f.place_name").alias("place_name"),
                        F.col("f.state_name").alias("state_name"), F.col("f.row_ord").alias("row_ord"))


def top_places(activity: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per author, every local (place, state) with the author's largest post sum; all ties kept."""
    local = gazetteer.filter(F.col("level") == "local").select(F.col("subreddit").alias("community"),
                                                               "place_name", "state_name")
    sums = (activity.join(local, "community")
            .groupBy("author", "place_name", "state_name").agg(F.sum("n_posts").alias("n_posts")))
    w = Window.partitionBy("author")
    return (sums.withColumn("_max", F.max("n_posts").over(w))
            .filter(F.col("n_posts") == F.col("_max"))
            .withColumn("n_candidates", F.count(F.lit(1)).over(w))
            .select("author", "place_name", "state_name", "n_posts", "n_candidates"))


def classify_ties(candidates: DataFrame) -> DataFrame:
    """unique, intra-state (any two candidates share a state) or out-of-state."""
    g = candidates.groupBy("author").agg(F.count(F.lit(1)).alias("n_candidates"),
                                         F.count_distinct("state_name").alias("n_states"))
    tie = (F.when(F.col("n_candidates") == 1, "unique")
            .when(F.col("n_states") < F.col("n_candidates"), "intra-state").otherwise("out-of-state"))
    return g.select("author", "n_candidates", "n_states", tie.alias("tie_class"))


def resolve_home(candidates: DataFrame, ties: DataFrame, activity: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Out-of-state ties: the candidate whose state-level community holds most of the author's posts wins
    (lowest place, state on equal counts); with no such posts the author stays unresolved."""
    state_level = gazetteer.filter(F.col("level") == "state").select(F.col("subreddit").alias("community"),
                                                                     "state_name")
    out_authors = ties.filter(F.col("tie_class") == "out-of-state").select("author")
    cands = candidates.join(out_authors, "author", "left_semi")
    state_posts = (activity.join(out_authors, "author", "left_semi")
                   .join(state_level, "community")
                   .groupBy("author", "state_name").agg(F.sum("n_posts").alias("state_posts")))
    scored = cands.join(state_posts, ["author", "state_name"], "left").withColumn(
        "state_posts", F.coalesce("state_posts", F.lit(0)).cast("bigint"))
    best = scored.groupBy("author").agg(
        F.min(F.struct((-F.col("state_posts")).alias("neg"), "place_name", "state_name", "n_posts",
                       "state_posts")).alias("b"))
    resolved = F.col("b.state_posts") > 0
    keep = lambda c: F.when(resolved, F.col(f"b.{c}"))
    return best.select("author", resolved.alias("resolved"), keep("place_name").alias("place_name"),
                       keep("state_name").alias("state_name"), keep("n_posts").alias("n_posts"),
                       keep("state_posts").alias("state_posts"))


def home_location_report(candidates: DataFrame, ties: DataFrame, resolved: DataFrame) -> DataFrame:
    """One row per author with a candidate: tie class, status and the chosen place (null when unresolved)."""
    unique = (candidates.join(ties.filter(F.col("tie_class") == "unique").select("author", "tie_class"), "author")
              .select("author", "tie_class", F.lit("resolved").alias("status"), "place_name", "state_name",
                      "n_posts"))
    out = (ties.filter(F.col("tie_class") == "out-of-state").select("author", "tie_class")
           .join(resolved, "author", "left")
           .select("author", "tie_class",
                   F.when(F.col("resolved"), "resolved").otherwise("unresolved").alias("status"),
                   "place_name", "state_name", "n_posts"))
    intra = ties.filter(F.col("tie_class") == "intra-state").select(
        "author", "tie_class", F.lit("unresolved").alias("status"), F.lit(None).cast("string").alias("place_name"),
        F.lit(None).cast("string").alias("state_name"), F.lit(None).cast("bigint").alias("n_posts"))
    return unique.unionByName(out).unionByName(intra)


def home_location_counts(report: DataFrame) -> DataFrame:
    """Distinct authors per (tie_class, status) and overall."""
    per = report.groupBy("tie_class", "status").agg(F.count_distinct("author").alias("n_authors"))
    overall = report.agg(F.count_distinct("author").alias("n_authors")).select(
        F.lit("ALL").alias("tie_class"), F.lit("ALL").alias("status"), "n_authors")
    return per.unionByName(overall)


def duplicate_post_lines(posts: DataFrame) -> DataFrame:
    """Post ids on more than one line; identical when all copies agree in every column (null equals null).

    The least and greatest whole-row struct of each id are equal exactly when all its rows are, which needs
    two values of state per id instead of a set of rows.
    """
    row = F.struct(*[F.col(c) for c in posts.columns])
    g = posts.groupBy("post_id").agg(F.count(F.lit(1)).alias("n_lines"), F.min(row).alias("lo"),
                                     F.max(row).alias("hi"))
    return g.filter(F.col("n_lines") > 1).select("post_id", "n_lines", F.col("lo").eqNullSafe(F.col("hi"))
                                                 .alias("identical"))


def community_monthly_activity(clean: DataFrame) -> DataFrame:
    timed = clean.filter(F.col("ts").isNotNull())
    return timed.groupBy("community", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("author").alias("n_authors"))


def approx_community_authors(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per community. rsd 0.01 keeps estimates well inside 5%."""
    return clean.groupBy("community").agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("approx_authors"),
        F.count(F.lit(1)).alias("n_lines"))


def state_activity_share(activity: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per state, posts and authors in local communities against the state-level community."""
    joined = activity.join(gazetteer.select(F.col("subreddit").alias("community"), "level",
                                                            "state_name"), "community")
    is_local, is_state = F.col("level") == "local", F.col("level") == "state"
    g = joined.groupBy("state_name").agg(
        F.coalesce(F.sum(F.when(is_local, F.col("n_posts"))), F.lit(0)).cast("bigint").alias("local_posts"),
        F.coalesce(F.sum(F.when(is_state, F.col("n_posts"))), F.lit(0)).cast("bigint").alias("state_posts"),
        F.count_distinct(F.when(is_local, F.col("author"))).alias("local_authors"),
        F.count_distinct(F.when(is_state, F.col("author"))).alias("state_authors"),
    )
    return g.withColumn("state_share", F.try_divide(F.col("state_posts").cast("double"),
                                                    (F.col("local_posts") + F.col("state_posts")).cast("double")))


class HomeLocation:
    """The home-location pipeline over one set of exports and one gazetteer.

    Activity and candidates are each read by several later steps, so each is materialised once, on first use,
    with a reliable checkpoint instead of being recomputed from the exports per branch; the gazetteer and the
    tie labels are small tables derived from stored or small inputs.
    """

    def __init__(self, posts: DataFrame, places: DataFrame, cutoff: str = DEFAULT_CUTOFF, materialize: bool = True):
        self._keep = cut_lineage if materialize else (lambda df: df)
        self.clean = clean_posts(posts, cutoff)
        self.places = places

    @cached_property
    def activity(self) -> DataFrame:
        return self._keep(author_activity(self.clean))

    @cached_property
    def gazetteer(self) -> DataFrame:
        return gazetteer_split(self.places)

    @cached_property
    def candidates(self) -> DataFrame:
        return self._keep(top_places(self.activity, self.gazetteer))

    @cached_property
    def ties(self) -> DataFrame:
        return classify_ties(self.candidates)

    @cached_property
    def resolved(self) -> DataFrame:
        return resolve_home(self.candidates, self.ties, self.activity, self.gazetteer)

    @cached_property
    def report(self) -> DataFrame:
        return home_location_report(self.candidates, self.ties, self.resolved)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> "HomeLocation":
        return cls(read_table(spark, data_dir, "forum_posts"), read_table(spark, data_dir, "place_gazetteer"), cutoff)
