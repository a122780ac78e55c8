"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

A linear classifier over words and word beginnings is trained in numpy with the
non-negative positive-unlabelled risk: unlabelled text counts as harmless, minus
the share of that loss which the toxic documents hidden in it explain, and the
difference is never allowed below zero.  Clean labels are not used, only their
share, which estimates how much of the text is toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.common import documents, hashed_sample, held_out
from railtally.sources.tables import read_table
from railtally.util import materialize, scratch_path, ship_package

SAMPLE_TOXIC = 1500
SAMPLE_UNLABELLED = 4000
"""Documents the classifier is fitted on, at most; every document is scored."""

MAX_FEATURES = 500
MIN_SURPRISE = 7.0
"""Evidence (negative log of a Poisson tail) a feature needs to be used."""

MAX_CACHED_WORDS = 150_000
MAX_COUNTERS = 500_000
_LETTERS = re.compile(r"[^\W\d_]+")
_PREFIXES = range(3, 9)


def word_features(chunk: str) -> tuple[str, ...]:
    """The words of a white-space separated piece of text, and their beginnings."""
    found = []
    for word in _LETTERS.findall(chunk):
        found.append(word + "$")
        found += [word[:n] for n in _PREFIXES if n <= len(word)]
    return tuple(found)


def text_features(text: str) -> set[str]:
    return {f for chunk in set(text.lower().split()) for f in word_features(chunk)}


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function scoring one text, 0 to 1; it remembers what each word contributes."""
        known: dict[str, tuple[str, ...]] = {}

        def score(text: str) -> float:
            hits: set[str] = set()
            for chunk in set(text.lower().split()):
                found = known.get(chunk)
                if found is None:
                    if len(known) > MAX_CACHED_WORDS:
                        known.clear()
                    found = known[chunk] = tuple(f for f in word_features(chunk) if f in self.weights)
                if found:
                    hits.update(found)
            return float(_sigmoid(self.bias + sum(self.weights[f] for f in sorted(hits))))

        return score


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_positive_unlabelled(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400) -> np.ndarray:
    """Weights (last: bias) minimising the non-negative positive-unlabelled risk.

    Rows are 0/1 features.  ``prior`` is the share of toxic rows among the unlabelled.
    """
    p = np.hstack([toxic, np.ones((len(toxic), 1))]).astype("float32")
    u = np.hstack([unlabelled, np.ones((len(unlabelled), 1))]).astype("float32")
    w = np.zeros(p.shape[1], "float32")
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        # Logistic loss; its slope is sigmoid(z) for label 0 and sigmoid(z) - 1 for label 1.
        harmless = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        slope = u.T @ _sigmoid(zu) / len(u) - prior * (p.T @ _sigmoid(zp)) / len(p)
        if harmless >= 0:
            slope = slope + prior * (p.T @ (_sigmoid(zp) - 1)) / len(p)
        else:
            slope = -slope
        slope = slope + 1e-4 * np.append(w[:-1], 0)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        w = w - 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.999**t)) + 1e-8)
    return w


HARMLESS = ToxicityModel({}, -30.0)
"""What is used where nothing can be learned: every text scores as harmless."""


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Bounded samples of texts: ``toxic`` true for marked ones, false for unlabelled ones.

    Of rows that share a doc_id the smallest text counts.
    """
    marked = hashed_sample(labels.where("toxic = 1").select("doc_id").distinct(), "doc_id", SAMPLE_TOXIC)
    others = hashed_sample(docs.where(~held_out()).select("doc_id"), "doc_id", SAMPLE_UNLABELLED).distinct()
    chosen = marked.withColumn("toxic", F.lit(True)).union(others.withColumn("toxic", F.lit(False)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    return texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def feature_counts(sample: DataFrame) -> DataFrame:
    """How many toxic and how many unlabelled texts hold each feature."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def rows() -> Iterator[pd.DataFrame]:
            for toxic, counter in found.items():
                yield pd.DataFrame({"feature": list(counter), "toxic": toxic, "n": list(counter.values())})
                counter.clear()

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update(text_features(text))
                if len(found[toxic]) > MAX_COUNTERS:
                    yield from rows()
        yield from rows()

    parts = sample.select("text", "toxic").mapInPandas(count, "feature string, toxic boolean, n long")
    return parts.groupBy("feature").agg(
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("seen"),
        F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("n"))).alias("others"),
    )


def telling_features(sample: DataFrame, n_toxic: int, n_others: int, prior: float) -> list[str]:
    """At most MAX_FEATURES features mostly found in toxic text, and too often there to be chance."""
    usual = (F.col("others") + 1) / n_others
    expected = usual * n_toxic
    surprise = F.col("seen") * F.log(F.col("seen") / expected) - F.col("seen") + expected
    telling = feature_counts(sample).where(
        (F.col("seen") >= 3) & (prior * F.col("seen") / n_toxic > 0.5 * usual) & (surprise > MIN_SURPRISE)
    )
    return [r.feature for r in telling.orderBy(F.desc("seen"), "feature").limit(MAX_FEATURES).collect()]


def train_from_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on bounded samples of ``docs``, with the toxic labels outside the held-out fifth.

    Texts are read and their features counted in tasks; only the chosen features and
    which of them each sampled text holds reach the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = float(known.agg(F.avg("toxic")).first()[0] or 0.0)
    sample = materialize(training_sample(docs, known), scratch_path(spark, "toxicity-sample"))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2 or prior <= 0:
        return HARMLESS
    names = telling_features(sample, sizes[True], sizes[False], prior)
    column = {f: i for i, f in enumerate(names)}

    @F.pandas_udf("array<int>")
    def columns(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(column[f] for f in text_features(t) if f in column) for t in texts])

    held = sample.select("doc_id", "toxic", columns("text").alias("columns")).orderBy("toxic", "doc_id").collect()

    def matrix(toxic: bool) -> np.ndarray:
        rows = [r.columns for r in held if r.toxic == toxic]
        x = np.zeros((len(rows), len(names)), "float32")
        for i, row in enumerate(rows):
            x[i, row] = 1
        return x

    w = fit_positive_unlabelled(matrix(True), matrix(False), prior)
    return ToxicityModel(dict(zip(names, map(float, w))), float(w[-1]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with a double column ``name``: how likely each whole text is toxic.

    A null text scores as an empty one.  An existing column ``name`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rate = model.scorer()
        for texts in batches:
            yield pd.Series([rate(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(F.coalesce("text", F.lit(""))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored document; labels of the held-out fifth are never read for training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = train_from_tables(docs, read_table(spark, data_dir, "labels"))
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
