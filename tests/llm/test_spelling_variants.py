"""Spelling variants against a brute-force version; all words are made up for the tests."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from insightkit.llm import spelling_variants


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts):
    near = {w: [o for o in counts if _one_apart(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]]))
    return rows


def test_node_pairs_do_not_depend_on_the_batch(monkeypatch):
    words = [pd.DataFrame({"id": range(50), "word": [chr(97 + i % 9) * (i % 7 + 1) for i in range(50)]})]
    whole = pd.concat(spelling_variants._node_pairs(iter(words)), ignore_index=True)
    monkeypatch.setattr(spelling_variants, "BATCH", 10)
    parts = [*spelling_variants._node_pairs(iter(words))]
    assert len(parts) > 10 and pd.concat(parts, ignore_index=True).equals(whole)


def test_variants_match_brute_force(spark):
    rng = random.Random(3)
    counts = {"aaaaa": 3, "aaaaaa": 7, "aaaaaaa": 20, "ßàbcdé": 9, "àbcdé": 4, "àbcdéé": 4, "x" * 30_000: 3, "x" * 29_999 + "y": 6}
    while len(counts) < 120:
        word = [*rng.choice(list(counts))] if rng.random() < 0.8 else rng.choices("abcé", k=6)
        if len(word) < 20:
            at = rng.randrange(len(word))
            word[at : at + rng.randrange(2)] = rng.choices("abcé", k=rng.randrange(2))
            if len(word) >= 5:
                counts["".join(word)] = rng.randrange(3, 40)
    words = [w for w, n in counts.items() for _ in range(n)] + ["rareword"] * 2 + ["four"] * 9
    rng.shuffle(words)
    texts = [None, "", "12 -"] + [rng.choice([" ", "1", ", ", "Ā"]).join(words[i : i + 9]) for i in range(0, len(words), 9)]
    docs = spark.createDataFrame([(t.replace("a", "A") if t and i % 2 else t, i) for i, t in enumerate(texts)], "text string, word int")
    found = spelling_variants.group_variants(docs).collect()
    assert len(found) == len(counts) and {tuple(r) for r in found} == _expected(Counter(counts))


def test_odd_input(spark):
    docs = spark.createDataFrame([("word", 1)], "text string, id int")
    assert spelling_variants.group_variants(docs.limit(0)).count() == 0
    assert spelling_variants.group_variants(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0
    with pytest.raises(ValueError):
        spelling_variants.group_variants(docs, ratio=1)
