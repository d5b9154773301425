"""Manifests against a tree built in full; all records are made up for the tests."""

import random
from hashlib import sha256

import pytest

from insightkit.llm import merkle_manifest

SCHEMA = "doc_id long, lang string, text string, received string, branch int"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _record(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _rise(nodes):
    """The top of a list of nodes, and for each of them its siblings as (left, right) on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 8 * 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        nodes, at = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


def _expected(rows):
    branches = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, _record(*r[:3]))):
        branches.setdefault(r[1], []).append(r)
    tops = {lang: _rise([_record(*r[:3]) for r in members]) for lang, members in branches.items()}
    root, upper = _rise([top for top, _ in tops.values()])
    found = []
    for (lang, members), above in zip(branches.items(), upper):
        for r, path in zip(members, tops[lang][1]):
            folded = _record(r[0], r[1], r[3])
            for left, right in path + above:
                folded = _hash(left, folded, right)
            proof = _hash(*[side for step in path + above for side in step])
            found.append((r[0], _record(*r[:3]), tops[lang][0], root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("depth", [2, 4])
def test_manifest_matches_a_tree_built_in_full(spark, depth):
    rng = random.Random(6)
    sizes = {None: 1, "": 9, "é": 64, "z": 65} | {f"l{i}": 2 for i in range(7)} | {"en": 600}
    rows = [(2**60 + i, lang, rng.choice(["text", "Ünïcode", "", None, "x" * 50]) , None, 0) for lang, n in sizes.items() for i in range(n)]
    rows = [(*r[:3], "other" if rng.random() < 0.3 else r[2], 0) for r in rows]
    rows += [rows[100], rows[100], (None, "en", "no id", "no id", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle_manifest.verify_records(docs, ["doc_id", "lang", "text"], {"text": "received"}, depth=depth).collect()
    key = lambda r: (r[0] or 0, *r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(_expected(rows), key=key)


def test_one_record_and_none(spark):
    docs = spark.createDataFrame([(1, None, "a", "a", 0)], SCHEMA)
    row = merkle_manifest.verify_records(docs, ["doc_id", "text"], {"text": "received"}).first()
    assert row["root"] == row["subroot"] == row["leaf"] == _record(1, "a") and row["verified"] and row["proof_sha256"] == _hash()
    assert merkle_manifest.verify_records(docs.limit(0), ["doc_id", "text"], {"text": "received"}).count() == 0
