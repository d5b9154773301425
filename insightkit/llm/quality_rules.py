"""Rule-based document quality: one table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.llm.shared import WORD, bind, read_table

#: Frequent function words of the languages that the corpus is expected to hold.
STOP_WORDS = {
    "en": "the of and a in to is was for that on with as by it from be are this an or not".split(),
    "de": "der die das und in zu den ist mit von für auf als im dem ein eine des nicht sich".split(),
    "fr": "de la le les et des du un une est en que qui dans pour par sur au pas ne".split(),
    "es": "de la el los las y en que del un una es por con para se no su al lo".split(),
}
#: May stand on both sides of a stop word.
PUNCTUATION = string.punctuation + "„“”‚‘’«»‹›…–—¿¡"


@dataclass(frozen=True)
class Rule:
    """Keeps documents whose ``metric`` lies within [``low``, ``high``], both included; None leaves a side open.

    Documents with fewer than ``min_words`` words are too short for the metric to tell, and aren't asked. Rules with
    ``languages`` are asked of documents in one of these only.
    """

    name: str
    metric: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0
    languages: frozenset[str] | None = None


RULES = (
    Rule("word_length", "mean_word_length", 1.5, 25.0),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("exclamation", "exclamations_per_word", high=0.25),
    # A fifth or more of the words in prose are stop words.
    Rule("stop_words", "stop_words_per_word", low=0.01, min_words=20, languages=frozenset(STOP_WORDS)),
    Rule("repeated_lines", "repeated_line_ratio", high=0.3),
    Rule("bullet_lines", "bullet_line_ratio", high=0.9),
    Rule("ellipsis_lines", "ellipsis_line_ratio", high=0.3),
)

#: Documents with fewer words, or with more repeated words in per cent of all, fail before any rule is asked.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5


def repeated_window_words(words: Column, size: int = WINDOW) -> Column:
    """Number of words that lie in a ``size``-word window found at least twice in the text, its first place included.

    Windows are compared by a 64-bit hash and sorted with their positions, so the work is n log n for a text of n
    words, whatever repeats in it.
    """

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))

        def repeats(rows: Column) -> Column:
            def place(row: Column, i: Column) -> Column:
                same = (F.get(rows, i - 1)["key"] == row["key"]) | (F.get(rows, i + 1)["key"] == row["key"])
                return F.when(same, row["at"])

            return F.sort_array(F.filter(F.transform(rows, place), lambda at: at.isNotNull()))

        def total(places: Column) -> Column:
            start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n"))
            step = lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(size), at - acc["last"])).alias("n"))
            return F.aggregate(places, start, step, lambda acc: acc["n"])

        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(
            bind(bind(placed, repeats), total))

    shifted = F.arrays_zip(words, *[F.slice(words, F.lit(k), F.size(words)) for k in range(2, size + 1)])
    windows = F.transform(F.slice(shifted, F.lit(1), F.size(words) - (size - 1)), lambda window: F.xxhash64(window))
    return F.when(F.size(words) < size, F.lit(0)).otherwise(bind(windows, covered)).cast("long")


def measures(text: Column) -> Column:
    """All counts that the rules draw on, as one struct; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))

    every_stop_word = "|".join(sorted({word for words in STOP_WORDS.values() for word in words}))
    beside = "".join(rf"\x{{{ord(c):x}}}" for c in PUNCTUATION)
    stop_word = rf"(?<![^\x20\x09-\x0D])[{beside}]*+(?:{every_stop_word})[{beside}]*+(?![^\x20\x09-\x0D])"

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_window_words(words).alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•]"))).cast("long").alias("n_bullet_lines"),
            F.size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).cast("long").alias("n_ellipsis_lines"),
        )

    return F.struct(
        bind(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), of_words).alias("words"),
        bind(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)), of_lines).alias("lines"),
        F.regexp_count(F.lower(text), F.lit(stop_word)).cast("long").alias("n_stop_words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    )


def metrics(found: Column) -> dict[str, Column]:
    """The ratios that a rule may name, from the struct of ``measures``; null where there is nothing to divide by."""
    words = F.nullif(found["words"]["n_words"], F.lit(0))
    lines = F.nullif(found["lines"]["n_lines"], F.lit(0))
    return {
        "mean_word_length": found["words"]["word_chars"] / words,
        "symbols_per_word": found["n_symbols"] / words,
        "exclamations_per_word": found["n_exclamations"] / words,
        "stop_words_per_word": found["n_stop_words"] / words,
        "repeated_line_ratio": found["lines"]["n_dup_lines"] / lines,
        "bullet_line_ratio": found["lines"]["n_bullet_lines"] / lines,
        "ellipsis_line_ratio": found["lines"]["n_ellipsis_lines"] / lines,
    }


def broken_rules(found: Column, rules: Sequence[Rule], lang: Column | None = None) -> Column:
    """Names of the rules that a document breaks, in the table's order; without ``lang``, every language is covered."""
    ratios = metrics(found)

    def broken(rule: Rule) -> Column:
        value, out = ratios[rule.metric], F.lit(False)
        if rule.low is not None:
            out = out | (value < rule.low)
        if rule.high is not None:
            out = out | (value > rule.high)
        if rule.min_words:
            out = out & (found["words"]["n_words"] >= rule.min_words)
        if rule.languages is not None and lang is not None:
            out = out & F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0)).isin(sorted(rule.languages))
        return F.when(out, F.lit(rule.name))

    return F.array_compact(F.array(*[broken(rule) for rule in rules]))


def judge(text: Column, rules: Sequence[Rule] = RULES, lang: Column | None = None) -> Column:
    """Struct of the counts, ``base_failed``, the ``broken`` rules and the verdict ``kept`` for a text column.

    ``lang`` holds language codes such as ``en`` or ``en-GB``. Rules for certain languages leave texts of others, and of
    unknown language, alone.
    """

    def verdict(found: Column) -> Column:
        words = found["words"]
        failed = (words["n_words"] < MIN_WORDS) | (
            100 * words["n_repeat_words"] > MAX_REPEAT_PERCENT * words["n_words"])
        broken = broken_rules(found, rules, lang)
        return F.struct(
            words["n_words"].alias("n_words"), words["word_chars"].alias("word_chars"),
            found["n_symbols"].alias("n_symbols"), found["lines"]["n_dup_lines"].alias("n_dup_lines"),
            words["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
            (~failed & (F.size(broken) == 0)).alias("kept"), broken.alias("broken"),
        )

    return bind(measures(text), verdict)


def _language(docs: DataFrame, lang_column: str) -> Column | None:
    return F.col(lang_column) if lang_column in docs.columns else None


def score_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "doc_id",
                    text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """One row per input row: its id, the counts, ``base_failed``, ``kept`` and the names of ``broken`` rules.

    Tables without the language column are taken to hold covered languages only. Null and empty texts have no words and fail. Repeated rows and rows without an id are judged like any other.
    """
    return docs.select(F.col(id_column), judge(F.col(text_column), rules, _language(docs, lang_column)).alias("v")).select(id_column, "v.*")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The rows whose text passes, with their columns as they were. Null and empty texts go; repeated rows are judged alike."""
    return docs.filter(judge(F.col(text_column), rules, _language(docs, lang_column))["kept"])


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_documents(read_table(spark, data_dir, "documents"))
