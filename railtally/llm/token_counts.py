"""Token counts of documents, without producing their token ids.

A subword vocabulary never joins pieces across the start of a space-separated
word, so the number of tokens of a text is the sum over its words of each
word's own number of pieces.  Each task counts pieces once per distinct word it
meets, joins those counts to the word frequencies of every document and sums.
The join stays inside the task: shuffling one row per document and distinct
word would move more bytes than the texts themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.common import broadcast_file, documents, tokenizer_path
from railtally.util import ship_package

MAX_CACHED_WORDS = 400_000
"""Distinct words whose piece counts a task keeps; beyond it the table starts anew."""

WORD = re.compile(" +[^ ]*")


class PieceCounter:
    """Counts the pieces a SentencePiece model gives for whole texts."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # Words are independent only if no piece continues after a space mark.
        self.separable = not any("▁" in p.lstrip("▁") for p in pieces)
        self.counts: dict[str, int] = {}

    def _pieces(self, words: list[str]) -> list[int]:
        # The model puts one space before each text it is given: leave out the word's own.
        found = map(len, self.model.encode([w[1:] for w in words], num_threads=1))
        return [1 if w == " " else n for w, n in zip(words, found)]

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.separable:
            return len(self.model.encode(text))
        frequencies = Counter(WORD.findall(" " + text.replace("▁", " ")))
        new = [w for w in frequencies if w not in self.counts]
        if new:
            if len(self.counts) > MAX_CACHED_WORDS:
                self.counts.clear()
                new = list(frequencies)
            self.counts.update(zip(new, self._pieces(new)))
        counts = self.counts
        return sum(counts[w] * n for w, n in frequencies.items())


def with_token_counts(docs: DataFrame, model_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with a long column ``name``: the tokens of each whole text.

    Counts equal those of the SentencePiece library without begin or end tokens.
    A null text counts as empty (0 tokens).  An existing column ``name`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = broadcast_file(spark, model_path)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(model.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(name, count(F.coalesce(F.col(text), F.lit(""))))


def token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_path("piece_bpe_32k.model"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
