"""A Merkle tree over a table's records, to prove that a record belongs to a dataset and was not altered.

Every record is a leaf: the SHA-256 of its columns. Per branch (such as a language), leaves stand in order of their id, and
every ``FAN`` consecutive nodes become one until a single one is left, the branch's subroot. Subroots become the root likewise.

A parent keeps a copy of its hash state before each child. To try another value for a child, the state at its place resumes
with the new value and the siblings to its right; what stands to the left is never hashed again. States can't leave their
process, so tasks work on subtrees of ``FAN ** depth`` nodes: once upwards for their tops, once downwards for the siblings
between each subtree and the root, and once over the leaves. No task ever holds a whole branch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightkit.llm.shared import stored

FAN = 8
#: Levels of the subtree that one call works on.
DEPTH = 4
#: Characters of a digest.
WIDTH = 64


def record_digest(*columns: Column) -> Column:
    """SHA-256 of values one after another: ``-`` for null, else the UTF-8 length, a colon and the value as text."""
    parts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(c.isNull(), "-").otherwise(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c)) for c in parts]), 256)


class Parent:
    """A node made of up to ``FAN`` children, with a copy of the hash state before each of them."""

    def __init__(self, children: Sequence[bytes]) -> None:
        self.children = b"".join(children)
        self.states = []
        state = sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def left(self, place: int) -> bytes:
        return self.children[: WIDTH * place]

    def right(self, place: int) -> bytes:
        return self.children[WIDTH * (place + 1) :]

    def fold(self, place: int, replacement: bytes) -> bytes:
        """The node's digest if the child at ``place`` were ``replacement``."""
        state = self.states[place].copy()
        state.update(replacement + self.right(place))
        return state.hexdigest().encode()


def grow(nodes: Sequence[bytes], size: int, depth: int) -> list[list[Parent]]:
    """Up to ``depth`` levels over a subtree's nodes, where ``size`` nodes stand beside each other in the whole branch."""
    levels = []
    while size > 1 and len(levels) < depth:
        levels.append([Parent(nodes[at : at + FAN]) for at in range(0, len(nodes), FAN)])
        nodes, size = [parent.digest for parent in levels[-1]], -(-size // FAN)
    return levels


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each node's ``place`` within its ``branch`` and the branch's ``size``; no branch is ever gathered in one task."""
    spread = nodes.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order)
    ordered = stored(spread.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("at", 33)
    runs = ordered.groupBy("branch", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("branch")
    before = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored(runs.select("branch", "task", "first", before.alias("before"), F.sum("n").over(whole).alias("size")), "manifest-starts")
    return ordered.withColumn("task", task).join(starts, ["branch", "task"]).withColumn(
        "place", F.col("before") + F.col("at") - F.col("first")).drop("at", "task", "first", "before")


def _chunked(nodes: DataFrame, depth: int) -> DataFrame:
    return nodes.withColumn("chunk", F.floor(F.col("place") / FAN**depth))


def _grown(nodes: pd.DataFrame, depth: int) -> tuple[pd.DataFrame, list[list[Parent]]]:
    nodes = nodes.sort_values("place")
    return nodes, grow([d.encode() for d in nodes["digest"]], int(nodes["size"].iloc[0]), depth)


def _tops(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """The nodes themselves, then the tops of their subtrees, and so on until every branch has one node."""

    def top(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        members, levels = _grown(members, depth)
        digest = levels[-1][0].digest.decode() if levels else members["digest"].iloc[0]
        return pd.DataFrame({"branch": [key[0]], "place": [key[1]], "size": [-(-int(members["size"].iloc[0]) // FAN**depth)], "digest": [digest]})

    passes = [nodes]
    while (passes[-1].agg(F.max("size")).first()[0] or 0) > 1:
        tops = _chunked(passes[-1].select("branch", "place", "size", "digest"), depth).groupBy("branch", "chunk").applyInPandas(
            top, "branch string, place long, size long, digest string")
        passes.append(stored(tops, "manifest-tops"))
    return passes


def _met(nodes: DataFrame, above: DataFrame, depth: int, work: Callable, schema: str) -> DataFrame:
    """Calls ``work`` with each subtree's nodes, its levels and the path from its top to the root."""

    def meet(key: tuple, members: pd.DataFrame, path: pd.DataFrame) -> pd.DataFrame:
        return work(*_grown(members, depth), path.iloc[0])

    tops = above.withColumnRenamed("place", "chunk")
    return _chunked(nodes, depth).groupBy("branch", "chunk").cogroup(tops.groupBy("branch", "chunk")).applyInPandas(meet, schema)


def _paths(nodes: pd.DataFrame, levels: list[list[Parent]], path: pd.Series) -> pd.DataFrame:
    """For each node, what stands to the left and right of it and of its parents, level by level up to the root."""
    lefts, rights = [], []
    for at in range(len(nodes)):
        left, right = [], []
        for level in levels:
            at, place = divmod(at, FAN)
            left.append(level[at].left(place).decode())
            right.append(level[at].right(place).decode())
        lefts.append(left + list(path["lefts"]))
        rights.append(right + list(path["rights"]))
    return nodes[["branch", "place"]].assign(lefts=lefts, rights=rights, subroot=path["subroot"], root=path["root"])


def _fold(leaves: pd.DataFrame, levels: list[list[Parent]], path: pd.Series) -> pd.DataFrame:
    """For each leaf, the digest of all siblings up to the root, and the root that the received record leads to."""
    upper = [(sha256(left.encode()), right.encode()) for left, right in zip(path["lefts"], path["rights"])]
    upper_siblings = "".join(left + right for left, right in zip(path["lefts"], path["rights"])).encode()
    proofs, folded = [], []
    for at, received in enumerate(leaves["received"]):
        digest, proof = received.encode(), sha256()
        for level in levels:
            at, place = divmod(at, FAN)
            proof.update(level[at].left(place) + level[at].right(place))
            digest = level[at].fold(place, digest)
        for before, right in upper:
            state = before.copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
        proof.update(upper_siblings)
        proofs.append(proof.hexdigest())
        folded.append(digest.decode())
    return leaves[["id", "digest"]].rename(columns={"digest": "leaf"}).assign(
        subroot=path["subroot"], root=path["root"], proof_sha256=proofs, folded_root=folded)


PATHS = "branch string, place long, lefts array<string>, rights array<string>, subroot string, root string"


def verify_records(docs: DataFrame, columns: Sequence[str], received: Mapping[str, str], id_column: str = "doc_id",
                   branch_column: str = "lang", depth: int = DEPTH) -> DataFrame:
    """Lists all records in a manifest and tries the values received for them: one row per input row.

    ``columns`` make up a record; ``received`` names, for some of them, the column that holds the value received. The
    result has the id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all siblings up to the root), ``folded_root``
    (from the received record and the listed siblings) and ``verified``.

    Null ids come first in their branch, and a null branch is a branch of its own before all others. Records of one id
    stand in the order of their digests. An empty table gives an empty result.
    """
    listed, got = [docs[c] for c in columns], [docs[received.get(c, c)] for c in columns]
    same = [docs[c].eqNullSafe(docs[r]) for c, r in received.items()]
    unchanged = F.lit(True)
    for equal in same:
        unchanged = unchanged & equal
    leaves = stored(docs.select(
        docs[id_column].alias("id"), F.coalesce(F.concat(F.lit("="), docs[branch_column].cast("string")), F.lit("")).alias("branch"),
        record_digest(*listed).alias("digest"), F.when(~unchanged, record_digest(*got)).alias("received")), "manifest-leaves")
    leaves = leaves.withColumn("received", F.coalesce("received", "digest"))
    passes = _tops(_numbered(leaves, ["id", "digest", "received"]), depth)
    subroots = passes[-1].select(F.lit("").alias("branch"), F.col("branch").alias("of"), "digest")
    upper = _tops(_numbered(subroots, ["of"]), depth)
    above = upper[-1].select("branch", "place", F.array().cast("array<string>").alias("lefts"), F.array().cast("array<string>").alias("rights"),
                             F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        above = stored(_met(nodes.select("branch", "place", "size", "digest"), above, depth, _paths, PATHS), "manifest-paths")
    named = upper[0].select("place", F.col("of"), F.col("digest").alias("top"))
    above = above.join(named, "place").select(F.col("of").alias("branch"), F.lit(0).cast("long").alias("place"), "lefts", "rights",
                                              F.col("top").alias("subroot"), "root")
    for nodes in reversed(passes[1:-1]):
        above = stored(_met(nodes, above, depth, _paths, PATHS), "manifest-paths")
    # As text, ids pass pandas unchanged also where some are null.
    found = _met(passes[0].withColumn("id", F.col("id").cast("string")), above, depth, _fold,
                 "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return found.select(F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "leaf", "subroot", "root", "proof_sha256",
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
