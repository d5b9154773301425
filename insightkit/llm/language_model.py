"""Log-likelihood of whole documents under a gated recurrent language model learned from the corpus.

Words are counted over all training documents. The commonest are predicted one by one, the next commonest by classes of
like topic and frequency, and all others by one class; within a class, counts tell words apart. The network reads
documents side by side and carries its state through each to its end. Every task trains a copy on its part of the training
documents, and the copies are averaged; each training document is read once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.llm.gated_network import HIDDEN, Layout, Network, blocks, start_weights, train
from insightkit.llm.shared import held_out, read_table, stored

#: Words sent to every task with their counts; a join looks up the others.
COMMON_WORDS = 1 << 17
#: Words seen less often in training aren't common, however few words there are: they stand for the unseen ones.
COMMON_COUNT = 5
WORD_CLASSES = CLASS_SIZE = 32
#: Documents of like common words form a topic; each topic has this many frequency classes.
TOPICS, FREQUENCIES = 6, 4
TOPIC_WORDS = 256
#: Documents among which the topics' starting points are sought; all documents then settle the topics, in so many passes at most.
TOPIC_STARTS, TOPIC_PASSES = 2_000, 12
#: Shares of the training documents in each round, all of them together. Copies that start from better weights stay closer
#: to each other, so later rounds can have more of them.
ROUNDS = (1 / 64, 3 / 64, 12 / 64, 48 / 64)
#: Tokens for one of the copies that train side by side.
TRAINER_TOKENS = 4_000_000
#: Texts that a copy reads side by side: one for so many of its tokens, within these limits. More take less time for a
#: token, fewer give small corpora more updates.
LANE_TOKENS, TRAINER_LANES = 16_384, (64, 256)
LANES = 256
#: Bytes of text that are split into words at a time.
PIECE_BYTES = 1 << 24
#: Ends every document; no word can be equal to it, since words are in lower case.
END = "END"


def _words(texts: pa.Array) -> Iterator[tuple[int, pa.ListArray]]:
    """Lower-case words of each text and its end, for some texts at a time, with the number of the first of them.

    Arrow's ASCII functions know only ASCII's letters and white space, as the definition of a word does.
    """
    piece = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // PIECE_BYTES
    starts = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        lower = pc.ascii_trim_whitespace(pc.ascii_lower(texts.slice(start, end - start).cast(pa.string())))
        lower = pc.if_else(pc.equal(lower, ""), None, lower)
        yield start, pc.ascii_split_whitespace(pc.binary_join_element_wise(lower, END, " ", null_handling="skip"))


def count_words(docs: DataFrame) -> DataFrame:
    """Rows (word, n) for all words of all texts and the document end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _words(batch.column(0)):
                yield pa.RecordBatch.from_arrays(pc.value_counts(words.flatten()).flatten(), ["word", "n"])

    return stored(docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def _numbered(rows: DataFrame, words: list[str]) -> DataFrame:
    """The rows with each text's words as numbers, their places in ``words``; ``rare`` has the words that aren't there."""
    shared = rows.sparkSession.sparkContext.broadcast(words)
    kept = [c for c in rows.columns if c != "text"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.string())
        for batch in batches:
            for start, found in _words(batch.column("text")):
                flat, ends = found.flatten(), found.offsets.to_numpy()
                numbers = pc.fill_null(pc.index_in(flat, value_set=known), len(known)).to_numpy()
                missing = numbers == len(known)
                rare_ends = np.append(0, np.cumsum(missing, dtype=np.int32))[ends]
                columns = [batch.column(c).slice(start, len(found)) for c in kept]
                columns.append(pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends * np.int32(4)), pa.py_buffer(numbers)]))
                columns.append(pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), flat.filter(pa.array(missing))))
                yield pa.RecordBatch.from_arrays(columns, [*kept, "numbers", "rare"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return stored(rows.mapInArrow(number, schema + ", numbers binary, rare array<string>"), "text-numbers")


def _flat(column: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of all texts in a row, and how many each text has (one at least, its end)."""
    texts = list(column)
    return np.frombuffer(b"".join(texts), np.int32), np.array([len(t) // 4 for t in texts], np.int64)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _vectors(flat: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Square roots of how often each text has each of the first ``width`` words."""
    text, used = np.repeat(np.arange(len(sizes)), sizes), flat < width
    counts = np.bincount(text[used] * width + flat[used], minlength=len(sizes) * width)
    return np.sqrt(counts.reshape(len(sizes), width).astype(np.float32))


def _topics(docs: DataFrame, width: int) -> np.ndarray:
    """Centres of groups of all documents by their first ``width`` words (spherical k-means)."""

    def to_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"vector": [v.tobytes() for v in _vectors(*_flat(batch["numbers"]), width)]})

    vectors = stored(docs.select("numbers").mapInPandas(to_vectors, "vector binary"), "text-vectors")
    read = lambda column: _unit(np.frombuffer(b"".join(column), np.float32).reshape(-1, width))
    starts = read(r[0] for r in vectors.distinct().orderBy(F.xxhash64("vector"), "vector").limit(TOPIC_STARTS).collect())
    centres = starts[:1]
    while len(centres) < min(TOPICS, len(starts)):  # each next centre is the document farthest from those so far
        centres = np.vstack((centres, starts[(starts @ centres.T).max(axis=1).argmin()]))
    for _ in range(TOPIC_PASSES):
        shared = docs.sparkSession.sparkContext.broadcast(centres)

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros(shared.value.shape)
            for batch in batches:
                if len(batch):
                    found = read(batch["vector"])
                    sums += np.eye(len(sums), dtype=np.float32)[(found @ shared.value.T).argmax(axis=1)].T @ found
            topic, word = np.nonzero(sums)
            yield pd.DataFrame({"topic": topic, "word": word, "total": sums[topic, word]})

        totals = vectors.mapInPandas(add, "topic int, word int, total double").groupBy("topic", "word").agg(F.sum("total").alias("total")).toPandas()
        sums = np.zeros(centres.shape)
        sums[totals["topic"], totals["word"]] = totals["total"]
        before, centres = centres, np.where(sums.any(axis=1, keepdims=True), _unit(sums), centres).astype(np.float32)
        if np.abs(centres - before).max() < 1e-3:
            break
    return centres


def _word_topics(docs: DataFrame, words: int) -> np.ndarray:
    """For each of so many words, the topic whose documents hold it most often."""
    found = np.zeros(words, int)
    if not words:
        return found
    shared = docs.sparkSession.sparkContext.broadcast(_topics(docs, min(words, TOPIC_WORDS)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres, sums = shared.value, np.zeros((words + 1) * TOPICS, np.int64)
        for batch in batches:
            flat, sizes = _flat(batch["numbers"])
            topics = (_vectors(flat, sizes, centres.shape[1]) @ centres.T).argmax(axis=1)
            sums += np.bincount(flat * TOPICS + np.repeat(topics, sizes), minlength=len(sums))
        sums = sums.reshape(-1, TOPICS)[:words]
        seen = np.flatnonzero(sums.any(axis=1))
        yield pd.DataFrame({"word": seen} | {f"n{k}": sums[seen, k] for k in range(TOPICS)})

    names = [f"n{k}" for k in range(TOPICS)]
    rows = docs.select("numbers").mapInPandas(count, "word int, " + ", ".join(f"{n} long" for n in names)).groupBy("word").agg(
        *[F.sum(n).alias(n) for n in names]).toPandas()
    found[rows["word"]] = rows[names].to_numpy().argmax(axis=1)
    return found


@dataclass
class Vocabulary:
    """Counts of the common words, commonest first, and the symbol that stands for each; ``tokens`` and ``types`` are totals."""

    counts: np.ndarray
    symbols: np.ndarray
    tokens: int
    types: int

    @property
    def layout(self) -> Layout:
        return Layout(WORD_CLASSES, CLASS_SIZE, WORD_CLASSES * CLASS_SIZE + TOPICS * FREQUENCIES + 1)

    @property
    def number_symbols(self) -> np.ndarray:
        """The symbol of each common word and, at the end, that of all others."""
        return np.append(self.symbols, self.layout.symbols - 1).astype(np.uint16)

    @property
    def other_log(self) -> float:
        """Log10 of what the counts of uncommon words, each plus one, are divided by."""
        return float(np.log10(self.tokens - self.counts.sum() + self.types - len(self.counts) + 1))

    def symbol_counts(self) -> np.ndarray:
        found = np.bincount(self.symbols, self.counts, self.layout.symbols)
        found[-1] = self.tokens - self.counts.sum()
        return found

    @classmethod
    def of(cls, docs: DataFrame, counts: np.ndarray, tokens: int, types: int) -> Vocabulary:
        single, rank = WORD_CLASSES * CLASS_SIZE, np.arange(len(counts))
        band = np.minimum(np.log2(np.maximum(rank, single) / single) * FREQUENCIES / np.log2(COMMON_WORDS / single), FREQUENCIES - 1).astype(int)
        return cls(counts, np.where(rank < single, rank, single + _word_topics(docs, len(counts)) * FREQUENCIES + band), tokens, types)


def _texts(column: Iterable[bytes], symbols: np.ndarray) -> list[np.ndarray]:
    flat, sizes = _flat(column)
    return np.split(symbols[flat], np.cumsum(sizes)[:-1]) if len(sizes) else []


def _trained(docs: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """The network's weights after every round of training in parallel and averaging."""
    layout = vocabulary.layout
    weights = start_weights(layout, vocabulary.symbol_counts())
    context, low = docs.sparkSession.sparkContext, 0.0
    place = F.pmod(F.xxhash64(F.lit(3), "place"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    for share in ROUNDS:
        shared = context.broadcast((vocabulary.number_symbols, weights))
        trainers = int(vocabulary.tokens * share / TRAINER_TOKENS) + 1
        lanes = int(np.clip(vocabulary.tokens * share / trainers / LANE_TOKENS, *TRAINER_LANES))

        def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            symbols, start = shared.value
            network = Network(layout, {k: v.copy() for k, v in start.items()})
            if seen := train(network, (_texts(batch["numbers"], symbols) for batch in batches), lanes):
                yield pd.DataFrame({"seen": [seen], "weights": [np.concatenate([v.ravel() for v in network.weights.values()]).tobytes()]})

        def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, seen = 0.0, 0
            for batch in batches:
                for n, vector in zip(batch["seen"], batch["weights"]):
                    total, seen = total + n * np.frombuffer(vector, np.float32).astype(np.float64), seen + n
            if seen:
                yield pd.DataFrame({"seen": [seen], "weights": [(total / seen).astype(np.float32).tobytes()]})

        schema = "seen long, weights binary"
        parts = (docs.filter((place >= low) & (place < low + share)).repartition(trainers, "place").select("numbers").mapInPandas(fit, schema)
                 .repartition(8).mapInPandas(average, schema).toPandas())
        if len(parts):
            vectors = np.stack([np.frombuffer(v, np.float32) for v in parts["weights"]])
            flat, at = np.average(vectors, axis=0, weights=parts["seen"]).astype(np.float32), 0
            for name, old in weights.items():
                weights[name], at = flat[at : at + old.size].reshape(old.shape), at + old.size
        low += share
    return weights


def score_documents(docs: DataFrame, folds: int = 7, fold: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row with the log10 probability of its text: ``score`` by the network, ``base_score`` by counts.

    Texts outside the held-out fold are learned from. ``n_tokens`` has the document's end as a token, ``n_known`` those
    that a training document holds, ``train_tokens`` all tokens learned from. Null texts are empty ones: just an end.
    """
    text = F.col(text_column)
    rows = docs.select(
        F.monotonically_increasing_id().alias("key"), F.col(id_column).alias("id"), held_out(F.col(id_column), folds, fold).alias("apart"),
        F.xxhash64(id_column, text_column).alias("place"), text.alias("text"))
    counted = count_words(rows.filter(~F.col("apart")))
    totals = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counted.filter(F.col("n") >= COMMON_COUNT).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    numbered = _numbered(rows, common["word"].tolist())
    learned = numbered.filter(~F.col("apart"))
    vocabulary = Vocabulary.of(learned, common["n"].to_numpy(np.int64), *totals)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, _trained(learned, vocabulary)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        network, symbols = Network(known.layout, weights), known.number_symbols
        count_logs = np.append(np.log10(known.counts + 1.0), 0.0)
        inner = np.append(np.log10(np.maximum(known.counts, 1) / np.maximum(known.symbol_counts()[known.symbols], 1)), 0.0)
        inner[: min(WORD_CLASSES * CLASS_SIZE, len(known.counts))] = 0.0
        for batch in batches:
            if not len(batch):
                continue
            column = batch.column("numbers").to_pylist()
            flat, sizes = _flat(column)
            starts, logs, state = np.cumsum(sizes) - sizes, np.zeros(len(sizes)), np.zeros((LANES, HIDDEN), np.float32)
            for block, begins, numbers in blocks(_texts(column, symbols), LANES):
                before, state, _ = network.states(block, begins, state[: block.shape[1]])
                places, found = network.log_probabilities(before, block, numbers >= 0)
                logs += np.bincount(np.take(numbers, places), found, len(logs))
            found = [sizes, np.add.reduceat(flat < len(known.counts), starts, dtype=np.int64), np.add.reduceat(count_logs[flat], starts),
                     logs / np.log(10) + np.add.reduceat(inner[flat], starts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, found)],
                                             ["key", "id", "apart", "n_tokens", "n_common", "count_log", "model_log"])

    schema = f"key long, id {rows.schema['id'].dataType.simpleString()}, apart boolean, n_tokens long, n_common long, count_log double, model_log double"
    read = stored(numbered.select("key", "id", "apart", "numbers").mapInArrow(score, schema), "text-scores")
    rare = numbered.select("key", F.explode("rare").alias("word"))
    looked_up = rare.join(counted, "word", "left").groupBy("key").agg(
        F.count("*").alias("n_rare"), F.count("n").alias("n_seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_log"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    base = F.lit(float(np.log10(vocabulary.tokens + vocabulary.types + 1)))
    return read.join(looked_up, "key", "left").select(
        F.col("id").alias(id_column), F.col("apart").alias("held_out"), "n_tokens",
        (F.col("n_common") + zero("n_seen")).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("count_log") + zero("rare_log") - F.col("n_tokens") * base).alias("base_score"),
        (F.col("model_log") + zero("rare_log") - zero("n_rare") * F.lit(vocabulary.other_log)).alias("score"))


def run_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_documents(read_table(spark, data_dir, "documents"))
