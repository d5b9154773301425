"""Toxicity scores from a lexicon that is learned from labelled documents and found despite misspellings.

Lexicon entries are words, or stems that any ending may follow. They form a trie. The automaton that accepts every word
within an entry's edit distance is run over the trie: its states are sets of (trie node, edits so far), and each is
worked out once and kept. A hit counts by how reliably its entry and distance marked toxic training documents, and
counts less where quotation marks around it show that somebody else's words are reported.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.llm.shared import held_out, read_table, stored

#: The lexicon is learned from at most about this many labelled documents of each class.
TRAINING_DOCUMENTS = 8_000
STEM_LENGTHS = (4, 5, 6, 7)
MIN_PRECISION = 0.9
#: A hit this close in words to quotation marks on both sides counts as quoted, and counts this much.
CONTEXT = 6
QUOTED = 0.4
#: Score of a text without hits, and the weight of misspellings that no training document holds.
CLEAN = 0.01
UNSEEN = 0.8
#: Bytes that remembered words may take, about, and states that the automaton keeps, before both begin anew.
REMEMBERED_BYTES = 200 << 20
REMEMBERED_STATES = 200_000
_PUNCTUATION = ".,;:!?\"'()[]{}<>«»„“”‚‘’…*_~`"
_QUOTES = frozenset("\"«»„“”")


def _edits(entry: str) -> int:
    """Edits allowed: none for short entries, where they would turn ordinary words into hits."""
    length = len(entry.rstrip("*")) - entry.endswith("*")
    return 0 if length < 5 else 1 if length < 9 else 2


@dataclass
class _Node:
    children: dict[str, int] = field(default_factory=dict)
    word: str | None = None
    stem: str | None = None


class FuzzyLexicon:
    """Finds the entry closest to a word; an entry that ends in ``*`` is a stem."""

    def __init__(self, entries: Iterable[str]) -> None:
        self.nodes = [_Node()]
        self.most = 0
        for entry in entries:
            at = 0
            for letter in entry.rstrip("*"):
                if letter not in self.nodes[at].children:
                    self.nodes[at].children[letter] = len(self.nodes)
                    self.nodes.append(_Node())
                at = self.nodes[at].children[letter]
            setattr(self.nodes[at], "stem" if entry.endswith("*") else "word", entry)
            self.most = max(self.most, _edits(entry))
        # Most edits that any entry at or below a node allows; children come after their parents.
        self.reach = [0] * len(self.nodes)
        for at in reversed(range(len(self.nodes))):
            node = self.nodes[at]
            self.reach[at] = max([*(_edits(e) for e in (node.word, node.stem) if e), *(self.reach[c] for c in node.children.values())],
                                 default=0)
        self.forget()

    def forget(self) -> None:
        """Drops the states worked out so far."""
        self.states: dict[frozenset, int] = {}
        self.sets: list[dict[int, int]] = []
        self.steps: list[dict[str, int]] = []
        self.stems: list[tuple[int, str] | None] = []
        self.first = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """Number of the state that holds these nodes and those that skipped letters of an entry lead to."""
        todo = list(reached)
        while todo:
            at = todo.pop()
            for child in self.nodes[at].children.values():
                if reached[at] + 1 <= self.reach[child] and reached[at] + 1 < reached.get(child, 99):
                    reached[child] = reached[at] + 1
                    todo.append(child)
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(reached)
            self.steps.append({})
            stems = [(n, self.nodes[at].stem) for at, n in reached.items() if self.nodes[at].stem]
            self.stems.append(min((s for s in stems if s[0] <= _edits(s[1])), default=None))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for at, edits in self.sets[state].items():
            if edits + 1 <= self.reach[at]:
                reached[at] = min(edits + 1, reached.get(at, 99))
            for other, child in self.nodes[at].children.items():
                n = edits + (other != letter)
                if n <= self.reach[child]:
                    reached[child] = min(n, reached.get(child, 99))
        new = self.steps[state][letter] = self._state(reached)
        return new

    def find(self, word: str) -> tuple[str, int] | None:
        """The closest entry and its distance, or None."""
        state, best = self.first, self.stems[self.first]
        for letter in word:
            step = self.steps[state].get(letter)
            state = self._step(state, letter) if step is None else step
            if not self.sets[state]:
                break
            if (stem := self.stems[state]) and (best is None or stem < best):
                best = stem
        else:
            ends = ((n, self.nodes[at].word) for at, n in self.sets[state].items() if self.nodes[at].word)
            best = min([*(e for e in ends if e[0] <= _edits(e[1])), *([best] if best else [])], default=None)
        return (best[1], best[0]) if best else None


class ToxicityScorer:
    """Scores texts; ``weights`` gives each (entry, distance) the chance that a text with it is toxic."""

    def __init__(self, entries: Iterable[str], weights: dict[tuple[str, int], float]) -> None:
        self.lexicon = FuzzyLexicon(entries)
        self.weights = weights
        self.clean: set[str] = set()
        self.found: dict[str, tuple[str, int]] = {}
        self.held = 0

    def hits(self, text: str) -> list[tuple[int, tuple[str, int], list[str]]]:
        """Each hit's word number and entry, with the list of all words."""
        words = text.lower().split()
        new = set(words).difference(self.clean)
        if not new:
            return []
        if self.held > REMEMBERED_BYTES:
            self.clean.clear()
            self.found.clear()
            self.held, new = 0, set(words)
        if len(self.lexicon.sets) > REMEMBERED_STATES:
            self.lexicon.forget()
        known = False
        for word in new:
            if word not in self.found:
                self.held += 100 + len(word)
                hit = self.lexicon.find(word.strip(_PUNCTUATION))
                if hit is None:
                    self.clean.add(word)
                    continue
                self.found[word] = hit
            known = True
        return [(i, self.found[w], words) for i, w in enumerate(words) if w in self.found] if known else []

    def score(self, text: str | None) -> float:
        """1 - the chance that no hit tells of toxicity; of quoted hits, only the strongest counts."""
        clear, quoted = 1.0, 0.0
        for at, hit, words in self.hits(text or ""):
            weight = self.weights.get(hit, UNSEEN if hit[1] else 0.0)
            if weight < 0.5:
                continue
            before = "".join(words[max(0, at - CONTEXT) : at]) + words[at][:1]
            after = words[at][-1:] + "".join(words[at + 1 : at + 1 + CONTEXT])
            if _QUOTES.intersection(before) and _QUOTES.intersection(after):
                quoted = max(quoted, weight * QUOTED)
            else:
                clear *= 1 - weight
        return max(CLEAN, 1 - clear * (1 - quoted))


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts of each class hold each word and stem."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = {w.strip(_PUNCTUATION) for w in text.lower().split()} - {""}
            stems = {w[:n] + "*" for n in STEM_LENGTHS for w in words if len(w) > n}
            counts[toxic].update(words)
            counts[toxic].update(stems)
        entries = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"entry": entries, "clean": [counts[0][e] for e in entries], "toxic": [counts[1][e] for e in entries]})


def _choose(rows: list) -> list[str]:
    """Of each chain of entries that begin alike, the longest that still has nearly all of the support."""
    chosen: dict[str, int] = {}
    for row in sorted(rows, key=lambda r: (len(r["entry"].rstrip("*")), not r["entry"].endswith("*"))):
        entry = row["entry"]
        above = next((p for n in range(1, len(entry) + 1) if (p := entry[:n].rstrip("*") + "*") in chosen), None)
        if above and row["toxic"] < 0.9 * chosen[above]:
            continue
        if above:
            del chosen[above]
        chosen[entry] = row["toxic"]
    return sorted(chosen, key=chosen.get, reverse=True)


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic") -> tuple[list[str], dict[tuple[str, int], float]]:
    """Lexicon entries and the weights of their hits, from labelled documents.

    An entry must mark toxic documents by ``MIN_PRECISION``, with support that chance would not give to any of all the
    words tried. Rows without a label, an id or a text are left out; without toxic documents the lexicon is empty.
    """
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).filter(
        "id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, TRAINING_DOCUMENTS / max(1, sizes.get(1, 0))).otherwise(
        TRAINING_DOCUMENTS / max(1, sizes.get(0, 0)))
    chosen = marked.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = stored(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("text is not null")
                   .join(F.broadcast(chosen), "id"), "toxicity-training")
    totals = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    toxic, clean = totals["toxic"], totals["n"] - totals["toxic"]
    if not toxic:
        return [], {}
    counted = stored(texts.select("text", "toxic").mapInPandas(_candidates, "entry string, clean long, toxic long")
                     .groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                     .filter("toxic >= 3"), "toxicity-words")
    tried = counted.count()
    # The sample of labelled documents bounds how many entries can have such support.
    # Twice the log-likelihood ratio would be chi-squared distributed for an entry without meaning.
    surprise = F.col("toxic") * F.log(F.col("toxic") / (F.col("toxic") + F.col("clean")) * ((toxic + clean) / toxic))
    rows = counted.filter(F.col("toxic") >= MIN_PRECISION * (F.col("toxic") + F.col("clean"))).filter(
        surprise > math.log(max(tried, 1)) + 2).orderBy(F.desc("toxic"), "entry").collect()
    entries = _choose(rows)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = ToxicityScorer(entries, {})
        for batch in batches:
            rows = {(hit[0], words[at - 1] if at else "") for text in batch["text"]
                    for at, hit, words in scorer.hits(text) if not hit[1]}
            yield pd.DataFrame(list(rows), columns=["entry", "before"])

    # Copied passages repeat a word with its neighbours. Insults stand in new places each time.
    support = texts.filter("toxic = 1").select("text").mapInPandas(places, "entry string, before string").groupBy("entry").agg(
        F.count_distinct("before").alias("places")).collect()
    needed = (math.log(max(tried, 1)) + 2) / math.log((toxic + clean) / toxic) if clean else 1
    placed = {r["entry"]: r["places"] for r in support}
    entries = [e for e in entries if placed.get(e, 0) >= needed]

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = ToxicityScorer(entries, {})
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                hits = {hit for _, hit, _ in scorer.hits(text)}
                exact = {hit for hit in hits if not hit[1]}  # beside one of these, a misspelling proves nothing
                rows += [(*hit, toxic) for hit in exact or hits]
            yield pd.DataFrame(rows, columns=["entry", "edits", "toxic"])

    hits = texts.select("text", "toxic").mapInPandas(found, "entry string, edits int, toxic int").groupBy("entry", "edits").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()
    return entries, {(r["entry"], r["edits"]): (r["toxic"] + (UNSEEN if r["edits"] else 0.5)) / (r["n"] + 1)
                     if r["edits"] or r["toxic"] >= MIN_PRECISION * r["n"] else 0.0 for r in hits}


def toxicity(text: Column, model: Broadcast) -> Column:
    """Column of scores from 0 to 1; ``model`` is a broadcast of what ``learn`` returns."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ToxicityScorer(*model.value)
        for texts in batches:
            yield pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return scores(text)


def score_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``held_out``, ``score`` and ``predicted``. Held-out labels are never looked at.

    Null and empty texts score as clean.
    """
    apart = held_out(F.col(id_column), 5, 0)
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels.filter(~apart), id_column, text_column))
    return docs.select(F.col(id_column), apart.alias("held_out"), toxicity(F.col(text_column), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that score below 0.5, with their columns as they were. Null and empty texts stay; repeated rows score alike."""
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels.filter(~held_out(F.col("doc_id"), 5, 0)), "doc_id", text_column))
    return docs.filter(toxicity(F.col(text_column), model) < 0.5)


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
