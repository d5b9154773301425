"""Filters against brute-force versions on small texts; all texts, labels and words are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from insightkit.llm import decontamination, quality_neighbours, quality_rules, toxicity

DOCS = "doc_id long, text string, source string"
WORDS = "river stone cloud maple table green quiet march paper light north window silver garden bridge apple".split()


def _text(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def _measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_brute_force(spark):
    texts = [None, "", " \t\n", "a", "a b c d e a b c d e f a b c d e", "x " * 30, "é# |\nb\nb\n\nb c", _text(1, 60) + "\n" + _text(1, 20),
             "a b c d", "a b c d e", "one word \x0b two", _text(2, 300) + " " + _text(2, 300)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    rows = quality_rules.score_documents(docs).collect()
    for row in rows:
        expected = _measure(texts[row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
    assert quality_rules.keep_good(docs.limit(0)).columns == ["doc_id", "text", "source"]


def test_rules_reject_symbols_and_keep_prose(spark):
    prose = "The house by the river was quiet and the light of the morning fell on an old table in the garden."
    docs = spark.createDataFrame([(1, prose, "s"), (2, prose.replace(" ", "%%% "), "s"), (3, prose.upper().replace(" ", "!! "), "s")], DOCS)
    assert [r["doc_id"] for r in quality_rules.keep_good(docs.withColumn("v", F.lit(1))).collect()] == [1]


def test_stop_words_count_in_any_case_and_beside_punctuation(spark):
    names = " ".join(f"Name{i}" for i in range(30))
    texts = [f"{names} (The) {names}", f"{names} on, {names}", names, " ".join(names.split()[:12])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    broken = {r["doc_id"]: r["broken"] for r in quality_rules.score_documents(docs).collect()}
    assert broken == {0: [], 1: [], 2: ["stop_words"], 3: []}


def test_stop_words_are_asked_of_covered_languages_only(spark):
    names = " ".join(f"Name{i}" for i in range(30))
    docs = spark.createDataFrame(list(enumerate(["en", "en-GB", "EN", "it", None, ""])), "doc_id long, lang string").withColumn("text", F.lit(names))
    broken = {r["doc_id"]: r["broken"] for r in quality_rules.score_documents(docs).collect()}
    assert broken == {i: ["stop_words"] if i < 3 else [] for i in range(6)}
    assert quality_rules.keep_good(docs).count() == 3 and quality_rules.keep_good(docs.drop("lang")).count() == 0


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_lexicon_matches_edit_distance():
    entries = ["moron", "pathetic", "worthless", "scum"]
    lexicon, rng = toxicity.FuzzyLexicon(entries), random.Random(3)
    allowed = {"moron": 1, "pathetic": 1, "worthless": 2, "scum": 0}
    for _ in range(3000):
        word = list(rng.choice(entries))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choice(["", "o", "m", "x"])
        word = "".join(word)
        expected = min(((d, e) for e in entries if (d := _distance(word, e)) <= allowed[e]), default=None)
        assert lexicon.find(word) == (expected and (expected[1], expected[0])), word
    assert toxicity.FuzzyLexicon(["clow*"]).find("clowning") == ("clow*", 0)
    assert toxicity.FuzzyLexicon([]).find("word") is None
    assert toxicity.FuzzyLexicon(["x" * 5000]).find("x" * 4999) == ("x" * 5000, 1)


def test_every_supported_word_enters_the_lexicon():
    rows = [{"entry": f"{i:05d}", "toxic": 30} for i in range(5000)]
    assert len(toxicity._choose(rows)) == 5000


def test_toxicity_scores_survive_forgetting(monkeypatch):
    texts = [f"you {w} {_text(i, 5)}" for i, w in enumerate(["dolt", "oafish", "friend", "oafihs"] * 5)]
    make = lambda: toxicity.ToxicityScorer(["dolt", "oafish"], {("dolt", 0): 0.95, ("oafish", 0): 0.9})
    expected = [make().score(t) for t in texts]
    monkeypatch.setattr(toxicity, "REMEMBERED_BYTES", 300)
    monkeypatch.setattr(toxicity, "REMEMBERED_STATES", 3)
    scorer = make()
    assert [scorer.score(t) for t in texts] == expected


def test_repeated_shingles_are_numbered(spark):
    texts = ["a b c d e a b c d e a b c d e", "x " * 200, _text(3, 40), "a b c", ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = docs.select("i", decontamination._weighted(decontamination._words(F.col("text"))).alias("h")).collect()
    for row in found:
        windows = max(0, len(texts[row["i"]].split()) - 4)
        assert len(row["h"]) == len(set(row["h"])) == windows  # each occurrence is told from the others
    first, again = spark.createDataFrame([("p q r s t p q r s t",), ("p q r s t",)], "t string").select(
        decontamination._weighted(decontamination._words(F.col("t")))).collect()
    assert set(again[0]) < set(first[0])


def test_toxicity_is_learned_and_quotes_count_less(spark):
    rude = ["dolt", "oafish"]  # stand-ins for insults
    rows = [(i, f"{_text(i, 20)} {rude[i % 2] + ' ' if i % 3 == 0 else ''}{_text(i + 999, 20)}", "s") for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, "s"), (901, "", "s"), (None, "x", None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_documents(docs, labels).collect()}
    assert len(found) == 603 and found[900]["predicted"] == found[901]["predicted"] == 0
    held = [r for i, r in found.items() if i is not None and i < 600 and r["held_out"]]
    assert len(held) > 50 and all(r["predicted"] == (r["doc_id"] % 3 == 0) for r in held)
    scorer = toxicity.ToxicityScorer(["dolt"], {("dolt", 0): 0.95})
    assert scorer.score("you dolt go") > 0.9 and scorer.score('he wrote "you dolt" to me') < 0.5


def test_quality_neighbours_learn_held_out_labels(spark):
    rows = [(i, _text(i, 40) if i % 4 else _text(i, 40).replace(" ", "!! ").upper(), "s") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, "s"), (901, "", "s")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality_neighbours.score_documents(docs, labels).collect()}
    assert all(found[i]["predicted"] == int(i % 4 > 0) for i in range(400)) and found[900]["score"] == 0
    assert quality_neighbours.score_documents(docs, labels.limit(0)).filter("score = 0.5").count() == 400


def test_benchmark_windows_match_brute_force(spark):
    items = {i: _text(5000 + i, 40 + i) for i in range(4)}
    edited = items[1].split()
    edited[20] = "changed"
    texts = [_text(1, 50), items[0], f"{_text(2, 33)} {items[1].upper()} {_text(3, 20)}", f"{_text(4, 9)}\n{' '.join(edited)} {_text(5, 60)}",
             " ".join(items[2].split()[:20]) + " " + _text(6, 40), None, "", items[0]]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([*items.items(), (8, None), (9, "too short")], "item_id long, text string")

    def holds(text, item):
        words, wanted = (text or "").lower().split(), item.lower().split()
        shingles = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
        best = 0.0
        for at in range(max(1, len(words) - len(wanted) + 1)):
            a, b = shingles(words[at : at + len(wanted)]), shingles(wanted)
            best = max(best, len(a & b) / len(a | b))
        return best >= 0.8

    expected = {(d, i) for d, t in enumerate(texts) for i, item in items.items() if holds(t, item)}
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, benchmark).collect()} == expected
    assert (0, 0) not in expected and (1, 0) in expected and (2, 1) in expected
    kept = decontamination.drop_contaminated(docs.withColumn("key", F.lit(1)), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == set(range(8)) - {d for d, _ in expected}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0
