"""License scans against a brute-force version; all texts are made up for the tests."""

import random
import re
from math import ceil

from pyspark.sql import functions as F

from insightkit.llm import license_scan

PROSE = "the of under version a permission to any file river stone cloud mit license 2 free".split()


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _places(words):
    return {(label, i) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()}


def _notices(words):
    found = {}
    for label, texts in license_scan.TEMPLATES.items():
        for tokens in map(_words, texts):
            span, wanted = 8, set(tokens)
            while span < len(tokens):
                span *= 2
            for at in range(0, max(1, len(words) - span), span):
                common = len(wanted & set(words[at : at + 2 * span]))
                if common >= ceil(license_scan.CONTAINMENT * len(wanted) - 1e-9):
                    key = (label, at, 2 * span)
                    found[key] = max(found.get(key, 0), common / len(wanted))
    return found


def test_scan_matches_brute_force(spark):
    rng, notices = random.Random(5), [t for texts in license_scan.TEMPLATES.values() for t in texts]
    texts = [None, "", " \n", "CC-BY cc by cc by", "All Rights\nReserved.", "KK general PUBLIC license", "cc", "all rights", "é" * 20_000]
    for i in range(80):
        parts = [rng.choice(PROSE) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            notice = rng.choice(notices).split()
            if rng.random() < 0.5:
                notice[rng.randrange(len(notice))] = "changed"
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = notice
        texts.append(" ".join(parts))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    rows = license_scan.scan_licenses(docs.withColumn("n_words", F.lit("x"))).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert sum(bool(r["notices"]) for r in rows) > 30
    for r in rows:
        words = _words(texts[r["doc_id"]])
        expected = _notices(words)
        assert r["n_words"] == len(words)
        assert {(p["label"], p["start"]) for p in r["places"]} == _places(words)
        assert {(b["label"], b["start"], b["span"]): b["containment"] for b in r["notices"]} == expected
        assert r["score"] == (1.0 if _places(words) else max(expected.values(), default=0.0))


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.scan_licenses(docs).count() == 0
