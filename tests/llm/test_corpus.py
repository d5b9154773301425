"""Deduplication, mixing, archives, text and tokens, language model; all rows are made up for the tests."""

import os
import random
import time
from collections import Counter
from math import exp, factorial, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from insightkit.llm import decontamination, html_text, language_model, simhash_dedup, source_mixing, token_counts, warc_archive
from insightkit.llm.gated_network import HIDDEN, Layout, Network, blocks, start_weights, train

DOCS = "doc_id long, text string, source string"


def test_bk_tree_finds_all_within_radius():
    rng = random.Random(1)
    values = [rng.getrandbits(10) for _ in range(400)]
    tree = simhash_dedup.BKTree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        assert set(tree.near(v, 3)) == {o for o in values if (o ^ v).bit_count() <= 3}


@pytest.mark.parametrize("tree_size", [3, 2048])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash_dedup, "TREE_SIZE", tree_size)
    rng = random.Random(2)
    values = {0, -1}
    while len(values) < 60:
        base = rng.choice([*values]) if rng.random() < 0.7 else rng.getrandbits(63)
        values.add(base ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    roots = simhash_dedup.smallest_reachable(simhash_dedup.links(spark.createDataFrame([(v,) for v in values], "fp long")))
    found = {r["node"]: r["root"] for r in roots.collect()}
    expected = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                    expected[a] = min(expected[a], expected[b])
    assert {v: found.get(v, v) for v in values} == expected


def test_near_duplicates_keep_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, "s"), (3, text + " end", "s"), (3, text + " end", "s"), (9, "other words here", "s"), (1, None, "s"), (2, "", "s"), (None, "x", None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = simhash_dedup.near_duplicates(docs).collect()
    assert len(found) == 7 and {r["component_id"] for r in found if r["doc_id"] in (3, 5)} == {3}
    assert {r["fingerprint"] for r in found if r["doc_id"] in (1, 2)} == {"0" * 16}
    kept = simhash_dedup.keep_first(docs.withColumn("first", F.lit(0))).collect()
    assert sorted((r["doc_id"] or -1) for r in kept) == [-1, 1, 3, 9]
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_mix_meets_target_weights_and_repeats_itself(spark):
    docs = spark.createDataFrame([(i, "x" * 10, "big" if i % 10 else "small") for i in range(20000)] + [(None, None, None), (1, "", "none")], DOCS)
    mixed = source_mixing.mix(docs.withColumn("copy", F.lit(7)), {"big": 1, "small": 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 10000) < 500 and abs(counts["small"] - 10000) < 500 and set(counts) == {"big", "small"}
    assert mixed.select("doc_id", "mix_copy").exceptAll(source_mixing.mix(docs.withColumn("copy", F.lit(7)), {"big": 1, "small": 1}).select("doc_id", "mix_copy")).count() == 0
    assert source_mixing.mix(docs.limit(0)).count() == 0
    sums = spark.range(1).select(source_mixing.cumulative(F.lit(2.5))).first()[0]
    assert np.allclose(sums[:6], np.cumsum([exp(-2.5) * 2.5**k / factorial(k) for k in range(6)])) and abs(sums[-1] - 1) < 1e-12


def test_archives_give_pages_back(spark, scratch_dir):
    rows = [(4, "http://a/x", "<p>ä</p>"), (2, "http://a/y", "<p>ä</p>"), (7, None, None), (8, "u", ""), (9, "v", "z" * 50000), (9, "v", "z" * 50000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc_archive.write_archives(pages, f"file://{scratch_dir}/warc", file_bytes=200, shard_bytes=100)
    assert archives.count() > 2
    found = warc_archive.read_archives(archives, with_payload=True).collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found if r["refers_to"]) == [
        (4, 9, "revisit", 2), (8, 0, "revisit", 7)]
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in found if r["record_type"] == "response"} == {2: "<p>ä</p>", 7: "", 9: "z" * 50000}
    again = warc_archive.write_archives(pages, f"file://{scratch_dir}/again", file_bytes=200, shard_bytes=100)
    assert {r["sha256"] for r in archives.collect()} == {r["sha256"] for r in again.collect()}


def test_reading_tasks_grow_with_the_archives(spark, scratch_dir, monkeypatch):
    rows = [(i, f"http://a/{i}", random.Random(i).randbytes(400).hex()) for i in range(200)]
    archives = warc_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{scratch_dir}/warc",
                                           file_bytes=4000, shard_bytes=20_000)
    monkeypatch.setattr(warc_archive, "READ_BYTES", 10_000)
    found = warc_archive.read_archives(archives)
    assert found.count() == 200 and found.rdd.getNumPartitions() > 5


def test_archives_keep_each_payload_of_a_repeated_id(spark, scratch_dir):
    rows = [(3, "u", "X"), (4, "u", "Z"), (5, "u", "X"), (5, "u", "Y"), (5, "u", "Z")]
    archives = warc_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{scratch_dir}/warc")
    found = warc_archive.read_archives(archives, with_payload=True).collect()
    assert sorted((r["page_id"], r["refers_to"] or 0, bytes(r["payload"] or b"").decode()) for r in found) == [
        (3, 0, "X"), (4, 0, "Z"), (5, 0, "Y"), (5, 3, ""), (5, 4, "")]


def test_clashing_column_names_pass_through(spark):
    names = ["_id", "id", "_key", "key", "_n", "_source", "_table", "table", "parts", "_place", "place", "times", "n"]
    docs = spark.createDataFrame([(i, f"text number {i} " + "word " * i, "s") for i in range(20)], DOCS).withColumns(
        {c: F.lit(c) for c in names})
    benchmark = spark.createDataFrame([(1, "an item of more than five words")], "item_id long, text string")
    for kept in (source_mixing.mix(docs, size=3), simhash_dedup.keep_first(docs), decontamination.drop_contaminated(docs, benchmark)):
        row = kept.first().asDict()
        assert set(docs.columns) <= set(row) and all(row[c] == c for c in names)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>two", "one\n\ntwo"), ("<div>a</div><div>b<br>c</div>", "a\nb\nc"),
    ("<ul><li>x<li>y<ol start=3><li>n</ol></ul>", "- x\n- y\n  3. n"),
    ("<table><tr><td>a<td>long<tr><td>bbb<td>c</table>", "a    long\nbbb  c"),
    ("a<script>if (1<2) {'</p>'}</script><b hidden>no</b><i style='display: none'>no</i> b", "a b"),
    ("<html><head><title>T</title><p>Hello", "Hello"), ("<head><meta charset=utf-8>\n<style>b {}</style> Hello <b>you</b>", "Hello you"),
    ("<head><noscript><img src=x>no</noscript><title>T</title></head>Hello", "Hello"),
    ('<a title="a hidden gem">x</a> <b data-title="The hidden cost">y</b> <i class="card hidden md:flex">z</i>', "x y z"),
    ("a<b class=x HIDDEN>no</b><i hidden=''>no</i><u style='color: red; Display:none !important'>no</u><s style=visibility:hidden>no</s>", "a"),
    ('<b title="style=\'display:none\'">x</b> <b style="display:none; display:inline">y</b>', "x y"),
    ("a <math><mi>x</mi> <mo>=</mo> <mn>2</mn><annotation>x=2</annotation></math> b", "a x=2 b"),
    ("<svg><title>no</title><defs><text>no</text></defs><path d='M0'/><text>Jan</text><text>F<tspan>eb</tspan></text></svg>", "Jan Feb"),
    ('<body><svg class="i"/>after<p>more <svg><title/><style/><use href="#a"/></svg>text', "after\n\nmore text"),
    ("<p>a<svg><foreignObject><div>b</div></foreignObject></svg>c<svg><defs><p>d", "a\nb\nc\n\nd"),
    ("<pre>k\n  l</pre>", "k\n  l"), ("a < b <unclosed", "a < b <unclosed"), ("<div>" * 3000 + "deep", "deep"),
    ("<ul><li><p>a</p><p>b</p><li>c</ul>", "- a\n\nb\n\n- c"), ("<ol><li>a<li value=7>b<li>c</ol>", "1. a\n7. b\n8. c"),
    ("<table><tr><td colspan=2>head<td>x<tr><td>aaaa<td>b<td>c</table>", "head     x\naaaa  b  c"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c</table>", "a  b\n   c"),
    (f"<table><tr><td>{'w' * 60}<td>x<tr><td>a<td>y</table>", f"{'w' * 60}  x\na{' ' * 61}y"),
    ("a<div style='visibility:hidden'>no<p style='visibility:visible'>yes</p>no</div>b", "a\n\nyes\n\nb"),
    ("<p don't>Hello, it's</p>", "Hello, it's"), ('<a href="x>link</a><p>rest', "link\n\nrest"),
])
def test_visible_text(html, text):
    assert html_text.render(html) == text


@pytest.mark.parametrize("part", ["<div>", "<p>", "<a ", '<a =">" ', "<a =' =\"", "<!", "</script ", "<ul><li>", "<table><td>x", "<pre>x",
                                  "<td rowspan=65534 colspan=1000>", "<table><tr><td rowspan=9999>x<td>y<tr>"])
def test_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    html_text.render("<script>" * (part == "</script ") + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 30  # quadratic work would take many minutes


def test_page_text_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "<p>a", 5), (1, "<p>a", 5), (2, None, 5), (None, "", 5)], "page_id long, html string, text int")
    assert sorted(map(tuple, html_text.extract_text(pages).collect()), key=str) == [(1, "a"), (1, "a"), (2, ""), (None, "")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_token_counts_match_the_library():
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    counter, library = token_counts.TokenCounter(definition, token_counts.whole_tokens(definition)), Tokenizer.from_str(definition)
    for text in ["", "Hello  world\n\n it's", "a<|endoftext|>b", "日本 \U0001f600\x1c x", "Zwölf Boxkämpfer" * 50, " \t", "don'T 123abc"]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_network_gradients_match_differences():
    layout, rng = Layout(2, 3, 9), np.random.default_rng(0)
    weights = {k: v + rng.normal(0, 0.3, v.shape) for k, v in start_weights(layout, np.arange(9) + 1).items()}
    network, symbols = Network(layout, weights), rng.integers(0, 9, (5, 4))
    begins, real, state = np.zeros((5, 4), bool), np.ones((5, 4), bool), np.zeros((4, HIDDEN))
    begins[0], begins[2, 1], real[4, 3] = True, True, False
    gradients = network.gradients(symbols, begins, real, state)[0]
    for name, values in weights.items():
        at = tuple(rng.integers(0, n) for n in values.shape)
        losses = []
        for step in (0.01, -0.01):
            values[at] += step
            losses.append(network.gradients(symbols, begins, real, state)[2])
            values[at] -= step
        assert abs((losses[0] - losses[1]) / 0.02 - gradients[name][at]) < 1e-2


def test_lanes_hold_every_text_once_and_end_together():
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, 9, n).astype(np.uint16) for n in [900, *rng.integers(1, 200, 400)]]
    read, steps = [[] for _ in texts], 0
    for symbols, begins, numbers in blocks(texts, 16):
        steps += 1
        for lane in range(symbols.shape[1]):
            for symbol, begin, number in zip(symbols[:, lane], begins[:, lane], numbers[:, lane]):
                if number >= 0:
                    assert begin == (not read[number])
                    read[number].append(symbol)
    assert all(np.array_equal(a, b) for a, b in zip(texts, read))
    assert steps <= sum(map(len, texts)) / (16 * 24) + 2
    assert not list(blocks([], 16))


def test_last_long_text_does_not_undo_what_others_taught():
    layout, rng = Layout(2, 3, 9), np.random.default_rng(6)
    cycle = [((np.arange(100) + i) % 8).astype(np.uint16) for i in range(600)]
    network = Network(layout, start_weights(layout, np.ones(9)))
    train(network, [[*cycle, np.full(6000, 8, np.uint16)]], 64)
    (symbols, begins, numbers), *_ = blocks(cycle[:8], 8)
    before = network.states(symbols, begins, np.zeros((8, HIDDEN), np.float32))[0]
    assert network.log_probabilities(before, symbols, numbers >= 0)[1].mean() > -1


def test_words_split_at_ascii_space_only():
    import pyarrow as pa
    texts = ["", None, " \t", "A  b\x0bC\n", "\u00c9A\u00a0b\x1cc \x85 END"]
    found = [words for _, part in language_model._words(pa.array(texts)) for words in part.to_pylist()]
    assert found == [[w.decode() for w in (t or "").encode().lower().split()] + [language_model.END] for t in texts]


def test_language_model_counts_and_probabilities(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("aa bb cc dd ee".split() if i % 2 else "vv ww xx yy zz".split()) for _ in range(60)) for i in range(300)]
    texts[5:8] = [None, "", "never seen WORDS"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    rows = language_model.score_documents(docs).collect()
    words = lambda t: (t or "").lower().split() + ["\n"]
    counts = Counter(w for r in rows if not r["held_out"] for w in words(texts[r["doc_id"]]))
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == 300
    for r in rows:
        own = words(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), n)
        assert abs(r["base_score"] - sum(log10((counts[w] + 1) / (n + v + 1)) for w in own)) < 1e-6
        assert r["score"] < 0


def test_language_model_learns_word_order_from_all_documents(spark):
    cycle = [f"w{i}" for i in range(12)]
    docs = spark.createDataFrame([(i, " ".join(cycle[(i + k) % 12] for k in range(200)), "s") for i in range(600)], DOCS)
    rows = [r for r in language_model.score_documents(docs).collect() if r["held_out"]]
    assert sum(language_model.ROUNDS) == 1
    assert len(rows) > 50 and sum(r["score"] for r in rows) > 0.5 * sum(r["base_score"] for r in rows)
