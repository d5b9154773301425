"""Token counts of a byte-level BPE vocabulary, without encoding what is a token already.

A pre-token that the vocabulary holds, and that was shown beforehand to encode alone as one token, counts as one by a
look-up. Only other pre-tokens go through the merges, each distinct one once for each task's memory.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.llm.shared import read_table

#: How byte-level BPE cuts a text before it merges; white space is Unicode's.
PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
              r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Bytes that remembered pre-tokens may take, about.
REMEMBERED_BYTES = 200 << 20
LIMIT = 512


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary's strings that are one pre-token and encode alone as exactly one token."""
    import regex
    from tokenizers import Tokenizer

    spec = json.loads(definition)
    cut = spec.get("pre_tokenizer") or {}
    if spec["model"]["type"] != "BPE" or cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or cut.get(
            "add_prefix_space") or spec.get("normalizer"):
        raise ValueError("only byte-level BPE with the usual pre-tokens and without a normalizer is supported")
    letters, special = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
    texts = []
    for token in spec["model"]["vocab"]:
        if token not in special:
            try:
                texts.append(bytes(letters[c] for c in token).decode())
            except UnicodeDecodeError:  # part of a character: never a pre-token
                continue
    one = regex.compile(PRE_TOKENS)
    texts = [t for t in texts if one.fullmatch(t)]
    encoded = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens as the tokenizer of ``definition`` gives them, without added ones."""

    def __init__(self, definition: str, whole: frozenset[str]) -> None:
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.merge = self.tokenizer.model.tokenize
        self.letters = {byte: letter for letter, byte in _byte_letters().items()}
        self.cut = regex.compile(PRE_TOKENS).findall
        self.known: dict[str, int] = dict.fromkeys(whole, 1)
        self.whole = whole
        self.held = 0

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):  # such a string is one token and cuts the text
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        pieces = self.cut(text)
        new = set(pieces).difference(self.known)
        if new:
            if self.held > REMEMBERED_BYTES:
                self.known, self.held = dict.fromkeys(self.whole, 1), 0
                new = set(pieces).difference(self.known)
            for piece in new:
                self.held += 100 + len(piece)
                self.known[piece] = len(self.merge(piece.encode().decode("latin-1").translate(self.letters)))
        return sum(map(self.known.__getitem__, pieces))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``n_bytes`` in UTF-8, ``n_tokens`` and whether they exceed ``limit``.

    Null and empty texts have no bytes and no tokens. The file is read where the job starts and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    n_bytes = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(F.col(id_column), n_bytes, tokens(F.col(text_column)).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for every document with the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return count_tokens(read_table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
