"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other link their documents.

Two fingerprints that differ in at most ``radius`` bits agree in at least ``BLOCKS - radius`` of ``BLOCKS`` bit blocks.
Fingerprints are therefore dealt out by every combination of that many blocks; each shard's fingerprints form a BK-tree,
whose children are keyed by their Hamming distance to the parent, and each fingerprint follows only the edges that the
radius allows. Links end in connected components, found by joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.llm.components import DisjointSets, smallest_reachable
from insightkit.llm.shared import read_table, stored

SHINGLE = 3
RADIUS = 3
BLOCKS = 6
#: Most fingerprints in one BK-tree; a larger group of equal blocks is split over several trees.
TREE_SIZE = 2048
HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if over half of the shingles' hashes have it set.

    A-Z count as lower case. Repeated shingles count each time; a text of fewer words is one shingle, and a null text
    or one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())),
        np.uint64, len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """Column of SimHash fingerprints, as signed 64-bit numbers."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).astype(np.int64))

    return of(text)


class BKTree:
    """Fingerprints under a root; a node's child under key ``d`` roots those at Hamming distance ``d`` from it."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def near(self, value: int, radius: int) -> list[int]:
        found, todo = [], [self.root] if self.root else []
        while todo:
            node, children = todo.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            if children:
                if len(children) <= 2 * radius + 1:
                    todo.extend(child for key, child in children.items() if distance - radius <= key <= distance + radius)
                else:
                    todo.extend(children[key] for key in range(distance - radius, distance + radius + 1) if key in children)
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]


def _block_keys(fp: Column, radius: int) -> Column:
    """One key for each way to choose the blocks that must agree, made of their bits and the choice's number."""
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"the radius must lie between 0 and {BLOCKS - 1} bits")
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    masks = []
    for chosen in combinations(range(BLOCKS), BLOCKS - radius):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return F.array(*[F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(mask).cast("long"))) for i, mask in enumerate(masks)])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _links_of(radius: int):
    """Finds links in rows sorted by cell, each cell's tree members first."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, tree, groups = None, BKTree(), DisjointSets()
        for batch in batches:
            out = []
            columns = (batch[c].tolist() for c in ("key", "low", "high", "member", "fp"))
            for key, low, high, member, value in zip(*columns):
                if (key, low, high) != at:
                    at, tree, groups = (key, low, high), BKTree(), DisjointSets()
                value &= 0xFFFFFFFFFFFFFFFF
                if low == high or not member:
                    out += [(_signed(value), _signed(other)) for other in tree.near(value, radius)
                            if groups.join(value, other)]
                if member:
                    tree.add(value)
            yield pd.DataFrame(np.array(out, np.int64).reshape(-1, 2), columns=["a", "b"])

    return find


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs (a, b) that connect exactly the distinct fingerprints ``fp`` which chains of close ones connect.

    A group of equal blocks with more than ``TREE_SIZE`` fingerprints is split over several trees. Each cell (low, high)
    holds the tree of one part and the queries of another, so that no task gets a whole large group.
    """
    keyed = distinct.select("fp", F.explode(_block_keys(F.col("fp"), radius)).alias("key"))
    groups = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "simhash-groups")
    parts = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    dealt = (keyed.join(groups, "key").withColumn("own", F.pmod(F.xxhash64("fp"), parts).cast("int"))
             .select("key", "fp", "own", F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
             .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     (F.col("own") <= F.col("other")).alias("member"), "fp"))
    ordered = dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", F.desc("member"))
    return ordered.mapInPandas(_links_of(radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable.

    Rows without an id get a component like any other, but never name one; a component without any id has null.
    """
    marked = stored(docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle).alias("fp")),
                    "simhash-fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first"))
    roots = smallest_reachable(links(distinct, radius))
    rooted = stored(distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                    .select("fp", "first", F.coalesce("root", "fp").alias("root")), "simhash-components")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(firsts, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """The documents without their near-duplicates: of each component, the one with the smallest id stays.

    Repeated rows of one id count as one document; of such rows that are equal in all columns, one stays. Rows
    without an id stay, as no result could name them.
    """
    found = near_duplicates(docs, shingle, radius, id_column, text_column).filter(F.col(id_column).isNotNull())
    judged = stored(found.groupBy(F.col(id_column).alias("id")).agg(
        F.min(F.col("component_id") == F.col(id_column)).alias("first"), F.count("*").alias("n")), "simhash-judged")
    # Ids are sorted out before any text moves. Stored by themselves, few ids reach the tasks without a shuffle of the texts.
    gone = stored(judged.filter(~F.col("first") | (F.col("n") > 1)).select("id"), "simhash-gone")
    kept = docs.join(gone, docs[id_column] == gone["id"], "left_anti")
    repeated = stored(judged.filter(F.col("first") & (F.col("n") > 1)).select("id"), "simhash-repeated")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, docs[id_column] == repeated["id"], "left_semi").dropDuplicates())


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(read_table(spark, data_dir, "documents"))
