"""Spelling variants grouped under their usual form, by pairs of trie nodes.

Every word is a path in a trie of words and in one of reversed words. A node's number is the hash of its path, so each task
numbers the nodes of its own words, and equal beginnings and endings have equal numbers everywhere. A word gives

* for each letter, the pair (node before it, reversed node behind it): the word with this letter skipped;
* for each gap, the pair (node before it, reversed node behind it): the word with room for an inserted letter.

Two words share a skipped pair if one letter is replaced, and a skipped and a gap pair if one letter is missing. At most one
word per letter of the alphabet shares a pair, so no key of the join is ever large. The words themselves decide at the end,
as different paths may have one number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightkit.llm.shared import stored

SHORTEST = 5
FEWEST = 3
#: A variant's form is at least this many times as frequent.
RATIO = 2
#: Rows that a task hands over at a time.
BATCH = 100_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What separates words once A-Z are lower case: all but a-z and the letters of Latin-1.
BETWEEN = r"[^a-zÀ-ÿ]+"


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, text_column: str = "text") -> DataFrame:
    """Rows (id, word, n): all words of at least ``shortest`` letters and ``fewest`` occurrences in all texts together."""
    words = F.split(F.translate(F.col(text_column), UPPER, UPPER.lower()), BETWEEN)
    counted = docs.select(F.explode(words).alias("word")).filter(F.char_length("word") >= shortest).groupBy("word").agg(
        F.count("*").alias("n")).filter(F.col("n") >= fewest)
    return stored(counted.withColumn("id", F.monotonically_increasing_id()), "spelling-words").select("id", "word", "n")


def path_numbers(word: str) -> list[int]:
    """The numbers of the trie nodes on a word's path, from the root on."""
    path = xxhash.xxh64()
    numbers = [path.intdigest()]
    for letter in word:
        path.update(letter.encode("utf-8", "surrogatepass"))
        numbers.append(path.intdigest())
    return numbers


def _node_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    before, behind, ids, letters = [], [], [], []

    def table() -> pd.DataFrame:
        sizes = np.array(letters, np.int64)
        gaps = np.tile([False, True], len(sizes)).repeat(np.column_stack((sizes, sizes + 1)).ravel())
        signed = lambda numbers: np.array(numbers, np.uint64).astype(np.int64)
        return pd.DataFrame({"before": signed(before), "behind": signed(behind), "id": np.repeat(ids, 2 * sizes + 1), "gap": gaps})

    for batch in batches:
        for number, word in zip(batch["id"].tolist(), batch["word"]):
            forward, back = path_numbers(word), path_numbers(word[::-1])[::-1]
            before += forward[:-1] + forward
            behind += back[1:] + back
            ids.append(number)
            letters.append(len(word))
            if len(before) > BATCH:
                yield table()
                for held in (before, behind, ids, letters):
                    held.clear()
    if ids:
        yield table()


def near_words(words: DataFrame) -> DataFrame:
    """Rows (id, word, n, near_id, near_word, near_n), both ways, for words that differ by one letter replaced, inserted or deleted."""
    pairs = words.select("id", "word").mapInPandas(_node_pairs, "before long, behind long, id long, gap boolean")
    sharing = pairs.groupBy("before", "behind").agg(F.collect_list(F.struct("id", "gap")).alias("words")).filter(F.size("words") > 1)
    one = sharing.select("words", F.explode("words").alias("one"))
    shared = one.select("one", F.explode("words").alias("other")).filter(
        (F.col("one.id") != F.col("other.id")) & ~(F.col("one.gap") & F.col("other.gap"))).select(
        F.col("one.id").alias("id"), F.col("other.id").alias("near_id")).distinct()
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    return shared.join(words, "id").join(near, "near_id").filter(F.levenshtein("word", "near_word", 1) == 1).select(
        "id", "word", "n", "near_id", "near_word", "near_n")


def _last_of(forms: DataFrame) -> DataFrame:
    """Rows (id, last) for (id, form_id): where following forms ends. Each pass doubles the steps that a row has gone."""
    ways = stored(forms.select("id", F.col("form_id").alias("last")), "spelling-ways")
    while True:
        further = ways.select(F.col("id").alias("last"), F.col("last").alias("next"))
        ways = stored(ways.join(further, "last", "left").select(
            "id", F.coalesce("next", "last").alias("last"), F.col("next").isNotNull().alias("moved")), "spelling-ways")
        if ways.filter("moved").isEmpty():
            return ways.select("id", "last")
        ways = ways.select("id", "last")


def group_variants(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, ratio: float = RATIO,
                   text_column: str = "text") -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent near word (of equal ones the first in code-point order) if it is at least ``ratio``
    times as frequent as the word, else null; ``root`` is where following forms ends. The ratio must exceed 1, so that
    forms never lead back. Null and empty texts have no words; repeated rows count each time.
    """
    if ratio <= 1:
        raise ValueError("the ratio must exceed 1")
    words = word_counts(docs, shortest, fewest, text_column)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("form"), F.col("near_id").alias("form_id")))
    judged = stored(near_words(words).groupBy("id", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
                    .select("id", "n_near", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")).alias("best")), "spelling-forms")
    formed = judged.filter("best is not null").select("id", "best.form_id")
    roots = _last_of(formed).join(words.select(F.col("id").alias("last"), F.col("word").alias("root")), "last").select("id", "root")
    return words.join(judged, "id", "left").join(roots, "id", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("best.less")).alias("form_n"))
