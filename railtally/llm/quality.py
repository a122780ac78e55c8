"""Quality scores by co-training two views of a document.

One classifier sees how the text is written (its characters and words), the other
only page metadata (source, language, length and line layout).  Starting from the
labelled documents, each round both are fitted anew and hand the other the
unlabelled documents they are surest about.  Their outputs are then calibrated on
labelled documents kept aside and combined into one score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.common import documents, hashed_sample, held_out
from railtally.sources.tables import read_table
from railtally.util import ship_package

SAMPLE_LABELLED = 4000
SAMPLE_UNLABELLED = 4000
"""Documents the classifiers are fitted on, at most; every document is scored."""

ROUNDS = 5
SHARE_PER_ROUND = 0.05
"""Part of the unlabelled sample that each view labels for the other per round."""

BUCKETS = 32

_CLASSES = np.zeros((256, 6))
for _i, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:'\"!?()-")):
    _CLASSES[list(_chars), _i] = 1
_CLASSES[128:, 0] = 1
_CLASSES[_CLASSES.sum(1) == 0, 5] = 1  # other symbols
_CLASSES[10] = 0


def content_features(text: str) -> list[float]:
    """How a text is written: kinds of characters, word length, variety and repetition."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return [0.0] * 10
    shares = np.bincount(data, minlength=256) @ _CLASSES / len(data)
    words = text.split()
    n = max(len(words), 1)
    repeated = sum(map(eq, words, words[1:])) / n
    marks = text.count("!") / n
    return [*shares.tolist(), len(data) / n / 10, len(set(words)) / n, repeated, marks]


def metadata_features(text: str, source: str | None, lang: str | None) -> list[float]:
    """What is known about a page besides its words: origin, language, size and layout."""
    buckets = [0.0] * (2 * BUCKETS)
    buckets[zlib.crc32((source or "").encode()) % BUCKETS] = 1.0
    buckets[BUCKETS + zlib.crc32((lang or "").encode()) % BUCKETS] = 1.0
    lines = text.count("\n") + 1
    return [np.log1p(len(text)) / 10, np.log1p(lines) / 5, np.log1p(len(text) / lines) / 10, *buckets]


@dataclass
class View:
    """A logistic classifier with standardised inputs and a calibrated output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.centre) / self.scale
        raw = z @ self.weights[:-1] + self.weights[-1]
        return np.clip(self.slope * raw + self.offset, -30, 30)


def _sigmoid(z):
    return 1 / (1 + np.exp(-z))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (last: intercept) of a ridge logistic regression, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(np.clip(x @ w, -30, 30))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (p - y) + ridge @ w)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_view(x: np.ndarray, y: np.ndarray) -> View:
    centre, scale = x.mean(0), x.std(0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    return View(centre, scale, fit_logistic((x - centre) / scale, y))


@dataclass
class QualityModel:
    content: View
    metadata: View
    combine: np.ndarray

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Columns: combined score, content view, metadata view; each 0 to 1."""
        margins = np.column_stack([self.content.margin(content), self.metadata.margin(metadata)])
        return np.column_stack([_sigmoid(np.clip(margins @ self.combine[:2] + self.combine[2], -30, 30)), _sigmoid(margins)])


def co_train(labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, pool: tuple[np.ndarray, np.ndarray]) -> QualityModel | None:
    """Fit both views on labelled rows and a pool of unlabelled ones, given as (content, metadata).

    Every fourth labelled row is kept aside for calibration.  None if the labels
    do not hold both classes.
    """
    aside = np.arange(len(y)) % 4 == 3
    if len(np.unique(y[~aside])) < 2 or len(np.unique(y[aside])) < 2:
        return None
    known = [x[~aside] for x in labelled]
    extra: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, int), np.empty(0)) for _ in known]
    good = y[~aside].mean()
    for turn in range(ROUNDS + 1):
        views = [
            fit_view(np.vstack([x, pool[v][rows]]), np.concatenate([y[~aside], marks]))
            for v, (x, (rows, marks)) in enumerate(zip(known, extra))
        ]
        if turn == ROUNDS:
            break
        for giver, taker in ((0, 1), (1, 0)):
            rows, marks = extra[taker]
            free = np.setdiff1d(np.arange(len(pool[giver])), rows)
            sure = free[np.argsort(views[giver].margin(pool[giver][free]), kind="stable")]
            count = SHARE_PER_ROUND * len(pool[giver])
            worst, best = sure[: round(count * (1 - good))], sure[len(sure) - round(count * good) :]
            # Only what the giver is sure of: its estimate must be far on the label's side.
            worst = worst[_sigmoid(views[giver].margin(pool[giver][worst])) < 0.1]
            best = best[_sigmoid(views[giver].margin(pool[giver][best])) > 0.9]
            extra[taker] = (
                np.concatenate([rows, worst, best]), np.concatenate([marks, np.zeros(len(worst)), np.ones(len(best))])
            )
    for view, x in zip(views, labelled):
        view.slope, view.offset = fit_logistic(view.margin(x[aside])[:, None], y[aside], 0.01)
    margins = np.column_stack([view.margin(x[aside]) for view, x in zip(views, labelled)])
    return QualityModel(views[0], views[1], fit_logistic(margins, y[aside], 0.1))


def _features(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    texts = rows["text"].fillna("")
    source, lang = (rows[c].where(rows[c].notna(), None) for c in ("source", "lang"))
    content = np.array([content_features(t) for t in texts]).reshape(len(rows), -1)
    return content, np.array([metadata_features(*r) for r in zip(texts, source, lang)]).reshape(len(rows), -1)


def train_from_tables(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on bounded samples of ``docs``, with the quality labels outside the held-out fifth."""
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    marked = hashed_sample(known, "doc_id", SAMPLE_LABELLED)
    docs = docs.select("doc_id", "text", "source", "lang")
    labelled = docs.join(F.broadcast(marked), "doc_id").orderBy("doc_id").toPandas()
    pool = hashed_sample(docs.join(labels.select("doc_id"), "doc_id", "left_anti"), "doc_id", SAMPLE_UNLABELLED).toPandas()
    if not len(labelled) or not len(pool):
        return None
    return co_train(_features(labelled), labelled["quality"].to_numpy(float), _features(pool))


def with_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``score``, ``content_score`` and ``metadata_score``, each 0 (bad) to 1 (good).

    Nulls in text, source or lang count as empty.  Without a model (no labels of
    both classes) all scores are null.  Existing columns of these names are replaced.
    """
    names = ["score", "content_score", "metadata_score"]
    if model is None:
        return docs.withColumns({n: F.lit(None).cast("double") for n in names})
    ship_package(docs.sparkSession)

    @F.pandas_udf("score double, content_score double, metadata_score double")
    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame(model.scores(*_features(rows)), columns=names)

    rated = docs.withColumn("_rated", rate(F.struct("text", "source", "lang")))
    return rated.withColumns({n: F.col("_rated")[n] for n in names}).drop("_rated")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored document; labels of the held-out fifth are never read for training."""
    docs = documents(spark, data_dir)
    scored = with_quality(docs, train_from_tables(docs, read_table(spark, data_dir, "labels")))
    good = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", good, "content_score", "metadata_score")
