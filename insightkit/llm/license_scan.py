"""License notices in texts, found with built-in functions only: exact phrases, and an exact set-similarity join with notice templates.

A text is cut into blocks of twice a template's length, one template length apart, so that a notice always lies within one
block. A block matches a template if it holds at least ``CONTAINMENT`` of the template's distinct words. Candidates come
from a join, which loses no match:

* all words are ordered by how many texts of the corpus hold them, rarest first;
* prefix filter: a block that holds ``needed`` of a template's words holds one of its first ``size - needed + 1``;
* length filter: the block has at least ``needed`` words of the templates;
* positional filter: behind the shared word, both must have enough words left.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.llm.shared import bind, read_table, stored

#: Phrases that name a license wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual wording of license notices.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        "released under the BSD license",
        "licensed under the BSD license",
    ],
    "cc-by": ["licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc0": ["CC0 1.0 Universal Public Domain Dedication"],
    "gpl-3.0": [
        "licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "released under the MIT license",
        "licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
#: Share of a template's distinct words that a block must hold. Templates of up to ten words must be there in full.
CONTAINMENT = 0.9
#: Least length of a template's blocks, in words.
SHORTEST_SPAN = 8

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What separates words once A-Z are lower case: ASCII other than digits and a-z.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """A text's words in order, A-Z in lower case; a null text has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), BETWEEN), "")


def _tokens(text: str) -> list[str]:
    lower = text.translate(str.maketrans(UPPER, UPPER.lower()))
    return [w for w in re.split(BETWEEN, lower) if w]


def phrase_places(words: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """Array of (label, start) for every place where a phrase's words stand consecutively."""
    found = []
    for phrase, label in phrases.items():
        tokens = _tokens(phrase)
        here = lambda i: reduce(Column.__and__, [F.get(words, i + k) == t for k, t in enumerate(tokens)])
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - len(tokens)), here)
        possible = reduce(Column.__and__, [F.array_contains(words, t) for t in tokens], F.size(words) >= len(tokens))
        placed = F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.alias("start")))
        found.append(F.when(possible, placed).otherwise(F.array().cast("array<struct<label:string,start:int>>")))
    return F.concat(*found)


def _vocabulary(templates: Mapping[str, Sequence[str]]) -> list[str]:
    return sorted({w for texts in templates.values() for text in texts for w in _tokens(text)})


def matching_blocks(docs: DataFrame, order: Sequence[str], templates: Mapping[str, Sequence[str]] = TEMPLATES,
                    containment: float = CONTAINMENT, text_column: str = "text") -> DataFrame:
    """Rows (key, n_words, label, start, span, containment), one for each block and label that match.

    ``order`` lists the templates' words, rarest first. ``key`` is the text's XXH64; equal texts may repeat their rows.
    ``start`` and ``span`` are the block's first word and length.
    """
    listed = [(label, _tokens(text)) for label, texts in templates.items() for text in texts]
    rank = {w: i for i, w in enumerate(order)}
    index, spans, first = [], set(), set()
    for label, tokens in listed:
        ordered = sorted(set(tokens), key=rank.__getitem__)
        needed = max(1, ceil(containment * len(ordered) - 1e-9))
        span = max(SHORTEST_SPAN, 1 << (len(tokens) - 1).bit_length())
        spans.add(span)
        for place, word in enumerate(ordered[: len(ordered) - needed + 1]):
            first.add(word)
            index.append((word, span, place, needed, label, ordered))
    prefixes = docs.sparkSession.createDataFrame(
        index, "word string, span int, place int, needed int, label string, template_words array<string>")

    # Searching for the rarest words by pattern is far cheaper than cutting every text into words.
    maybe = docs.filter(F.col(text_column).rlike("(?i)(?<![0-9A-Za-z])(?:" + "|".join(sorted(first)) + ")(?![0-9A-Za-z])"))
    texts = maybe.select(F.xxhash64(text_column).alias("key"), words_of(F.col(text_column)).alias("words"))
    known = F.array(*map(F.lit, order))

    def blocks(words: Column, span: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - span - 1), F.lit(span))
        return F.transform(starts, lambda at: F.struct(
            F.lit(span).alias("span"), at.alias("start"), F.array_intersect(known, F.slice(words, at + 1, 2 * span)).alias("held")))

    cut = texts.select("key", F.explode(bind(F.col("words"), lambda words: F.transform(
        F.concat(*[blocks(words, span) for span in sorted(spans)]), lambda b: F.struct(F.size(words).cast("long").alias("n_words"), b.alias("b"))))
    ).alias("cut")).select("key", "cut.n_words", "cut.b.*")
    placed = cut.select("key", "n_words", "span", "start", "held", F.posexplode("held").alias("at", "word"))
    left = F.least(F.size("template_words") - F.col("place"), F.size("held") - F.col("at"))
    # The given templates alone bound the size of the broadcast table.
    candidates = placed.join(F.broadcast(prefixes), ["word", "span"]).filter((F.size("held") >= F.col("needed")) & (left >= F.col("needed")))
    common = F.size(F.array_intersect("template_words", "held"))
    return (candidates.withColumn("common", common).filter(F.col("common") >= F.col("needed"))
            .groupBy("key", "n_words", "label", "start", (2 * F.col("span")).alias("span"))
            .agg(F.max(F.col("common") / F.size("template_words")).alias("containment")))


def scan_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES,
                  containment: float = CONTAINMENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words``, ``places`` (label and first word of each phrase), ``notices`` and ``score``.

    ``notices`` lists label, start, span and containment of the matching blocks. ``score`` is 1 where a phrase stands,
    else the largest containment, else 0. Null and empty texts have no words, places or notices. Repeated rows, also
    those without an id, each get their row. Only the templates' words and their counts reach Spark's driver.
    """
    vocabulary = _vocabulary(templates)
    measured = bind(words_of(F.col(text_column)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), phrase_places(w, phrases).alias("places"),
        F.array_intersect(w, F.array(*map(F.lit, vocabulary))).alias("held")))
    described = stored(docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("key"), measured.alias("found")),
                       "license-words").select("id", "key", "found.*")
    counts = {r["word"]: r["count"] for r in described.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), -len(w), w))
    found = stored(matching_blocks(docs, order, templates, containment, text_column).groupBy("key", "n_words").agg(
        F.sort_array(F.collect_set(F.struct("label", "start", "span", "containment"))).alias("notices")), "license-notices")
    notices = F.coalesce("notices", F.array().cast(found.schema["notices"].dataType))
    best = F.coalesce(F.array_max(F.transform("notices", lambda b: b["containment"])), F.lit(0.0))
    return described.join(found, ["key", "n_words"], "left").select(
        F.col("id").alias(id_column), "n_words", "places", notices.alias("notices"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the places of license phrases, and the labels of phrases and of all notices."""
    starts = F.transform("places", lambda p: p["start"].cast("long"))
    base = F.transform("places", lambda p: p["label"])
    listed = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(base).alias("base_labels"),
        listed(F.concat(base, F.transform("notices", lambda b: b["label"]))).alias("labels"), "score")
