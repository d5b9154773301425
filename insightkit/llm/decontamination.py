"""Benchmark decontamination with built-in functions only: finds documents that hold a benchmark item's text.

1. Anchors: a window as similar to an item as asked for shares long unbroken runs of shingles with it. Hashing every
   ``STRIDE``-th shingle of a text therefore meets each such window, and tells where it starts.
2. Every item-sized window at those places gets a SimHash. The 64 bits are cut into ``RADIUS + 1`` blocks: two
   fingerprints within the radius agree in at least one, so a join on the blocks loses none of them.
3. The weighted Jaccard similarity of the shingles, each weighted by how often it occurs, decides.

Two texts at similarity 0.8 differ in about 10 of 64 bits; more than ``RADIUS`` happens once in some 10,000 cases at
that limit, and practically never for closer texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.llm.shared import bind, read_table, stored

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 20
STRIDE = 4


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def _shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(SHINGLE)])


def _shingles(words: Column, stride: Column) -> Column:
    """Array of (at, hash) for every ``stride``-th shingle; empty for texts shorter than one."""
    places = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(0), F.size(words) - SHINGLE, stride)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.struct(at.alias("at"), _shingle(words, at).alias("hash")))


def _weighted(words: Column) -> Column:
    """The shingles' hashes, the k-th occurrence of each hashed anew, so that set operations respect repeats.

    Sorted, equal hashes form runs, and numbering those takes time in proportion to the text.
    """

    def numbered(hashes: Column) -> Column:
        first = F.transform(hashes, lambda h, i: F.when((i == 0) | (F.get(hashes, i - 1) != h), i))

        def runs(starts: Column) -> Column:
            end = lambda i: F.coalesce(F.get(starts, i + 1), F.size(hashes))
            return F.flatten(F.transform(starts, lambda at, i: F.transform(
                F.sequence(F.lit(1), end(i) - at), lambda k: F.xxhash64(F.get(hashes, at), k))))

        return bind(F.array_compact(first), runs)

    return bind(F.sort_array(F.transform(_shingles(words, F.lit(1)), lambda s: s["hash"])), numbered)


def _simhash(hashes: Column) -> Column:
    def bit(acc: Column, b: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1))
        return F.when(2 * ones > F.size(hashes), acc.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def _blocks(fingerprint: Column) -> Column:
    edges = [round(64 * i / (RADIUS + 1)) for i in range(RADIUS + 2)]
    return F.array(*[F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1).cast("long"))
                     for a, b in zip(edges, edges[1:])])


def _fingerprinted(df: DataFrame) -> DataFrame:
    """Adds ``hashes``, ``fp`` and ``blocks`` for the word array ``words``, which goes."""
    hashed = df.withColumn("hashes", _weighted(F.col("words"))).drop("words")
    return hashed.withColumn("fp", bind(F.col("hashes"), _simhash)).withColumn("blocks", bind(F.col("fp"), _blocks))


def _overlaps(docs: DataFrame, benchmark: DataFrame, text_column: str, item_column: str, item_text: str) -> DataFrame:
    """Rows (key, item_id, start_word, hamming, similarity); ``key`` hashes a whole text, so equal texts share rows."""
    key = F.xxhash64(F.col(text_column))
    items = stored(benchmark.select(F.col(item_column).alias("item_id"), _words(F.col(item_text)).alias("words"))
                   .withColumn("item", F.xxhash64("words")).withColumn("n", F.size("words"))
                   .filter(F.col("n") >= SHINGLE), "benchmark-items")
    texts = items.dropDuplicates(["item"]).drop("item_id")
    shortest = texts.agg(F.min("n")).first()[0]
    if shortest is None:
        shortest = SHINGLE
    stride = max(1, min(STRIDE, shortest - SHINGLE + 1))
    anchors = stored(texts.select("item", "n", F.explode(_shingles(F.col("words"), F.lit(1))).alias("s"))
                     .select("item", "n", F.col("s.at").alias("offset"), F.col("s.hash").alias("hash")), "benchmark-anchors")

    sampled = docs.select(key.alias("key"), F.explode(bind(_words(F.col(text_column)), lambda w: _shingles(w, F.lit(stride)))).alias("s"))
    # An inserted or dropped run of words costs its length plus four shingles, which bounds how far a window shifts.
    slack = F.greatest(F.lit(0), F.floor(F.col("n") * (1 - SIMILARITY) / (1 + SIMILARITY)).cast("int") - (SHINGLE - 1))
    starts = (sampled.select("key", F.col("s.at").alias("at"), F.col("s.hash").alias("hash")).join(anchors, "hash")
              .select("key", "item", "n", (F.col("at") - F.col("offset")).alias("start"), slack.alias("slack")).distinct()
              .select("key", "item", "n", F.explode(F.sequence(F.col("start") - F.col("slack"), F.col("start") + F.col("slack"))).alias("start"))
              .select("key", F.struct("item", "n", F.greatest(F.lit(0), "start").alias("start")).alias("window")))
    wanted = stored(starts.groupBy("key").agg(F.collect_set("window").alias("wanted")), "benchmark-places")

    cut = lambda words: lambda w: F.struct(
        w["item"].alias("item"), w["start"].alias("start"), F.slice(words, w["start"] + 1, w["n"]).alias("words"))
    found = (docs.select(key.alias("key"), F.col(text_column).alias("text")).join(wanted, "key")
             .select("key", F.explode(bind(_words(F.col("text")), lambda words: F.transform("wanted", cut(words)))).alias("w"))
             .select("key", "w.*"))
    windows = _fingerprinted(found).select("key", "item", "start", "hashes", "fp", "blocks", F.posexplode("blocks").alias("block", "bits"))
    known = _fingerprinted(texts.select("item", "words")).select(
        "item", F.col("hashes").alias("item_hashes"), F.col("fp").alias("item_fp"), F.col("blocks").alias("item_blocks"),
        F.posexplode("blocks").alias("block", "bits"))
    first_equal = F.array_position(F.zip_with("blocks", "item_blocks", lambda a, b: a == b), True) - 1
    common = F.size(F.array_intersect("hashes", "item_hashes"))
    pairs = (windows.join(known, ["item", "block", "bits"]).filter(F.col("block") == first_equal)
             .withColumn("hamming", F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp")))).filter(F.col("hamming") <= RADIUS)
             .withColumn("similarity", common / (F.size("hashes") + F.size("item_hashes") - common))
             .filter(F.col("similarity") >= SIMILARITY))
    best = pairs.groupBy("key", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("start"), "hamming")).alias("best"))
    return stored(best.join(items.select("item", "item_id").distinct(), "item").select(
        "key", "item_id", (-F.col("best.start")).alias("start_word"), F.col("best.hamming").alias("hamming"),
        F.col("best.similarity").alias("similarity")), "benchmark-overlaps")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document row and benchmark item that it holds: where the closest window starts and how close it is.

    Null and short texts hold nothing, and items of fewer than five words can't be told from chance and are left out.
    Repeated document rows are each reported; repeated rows of an item count once.
    """
    found = _overlaps(docs, benchmark, text_column, item_column, item_text)
    keyed = docs.select(F.col(id_column), F.xxhash64(F.col(text_column)).alias("key"))
    return keyed.join(found, "key").select(id_column, "item_id", "start_word", "hamming", "similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they were."""
    gone = _overlaps(docs, benchmark, text_column, "item_id", "text").select("key").distinct()
    return docs.join(gone, F.xxhash64(docs[text_column]) == gone["key"], "left_anti")


def run_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
