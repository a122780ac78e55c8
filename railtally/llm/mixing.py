"""Mix sources to target weights by balanced sampling (the cube method).

Each source is given a target number of words.  The ratio of target to size says
how often its documents are taken on average: the whole part for all of them,
the rest by a sample.  The sample is balanced: inclusion probabilities move only
in directions that keep both the expected number of documents and the expected
number of words, until at most two of a group remain undecided.  Groups are
bounded parts of a source; what they leave undecided is pooled and balanced
again, level by level, until two documents per source are left to round.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.common import documents
from railtally.util import materialize, ship_package

GROUP_DOCUMENTS = 5000
"""Expected documents balanced together in one task; larger sources are split."""

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"
_EPSILON = 1e-9
_STATE = "doc_id long, source string, salt long, size long, share double"


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words to take from each source: all words shared out by weight, within the repeat limit.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ...  A target stops at
    three times its source's size and the excess goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), list(names)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > MAX_REPEATS * sizes[s]]
        for s in full or free:
            targets[s] = float(MAX_REPEATS * sizes[s]) if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        free = [s for s in free if s not in full] if full else []
    return targets


def balance(share: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Move ``share`` (0..1) towards 0 or 1, keeping its sum and the sum of ``share * size``.

    At most two values stay between 0 and 1.
    """
    rng = np.random.default_rng(seed)
    p, x = share.tolist(), size.tolist()
    waiting = iter([i for i, v in enumerate(p) if _EPSILON < v < 1 - _EPSILON])
    active: list[int] = []
    while True:
        active = [i for i in active if 0 < p[i] < 1]
        for i in waiting:
            active.append(i)
            if len(active) == 3:
                break
        if len(active) == 3:
            a, b, c = (x[i] for i in active)
            move = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        elif len(active) == 2 and x[active[0]] == x[active[1]]:
            move = (1, -1)
        else:
            return np.array(p)
        up = min((1 - p[i]) / m if m > 0 else p[i] / -m for i, m in zip(active, move) if m)
        down = min(p[i] / m if m > 0 else (1 - p[i]) / -m for i, m in zip(active, move) if m)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(active, move):
            v = p[i] + step * m
            p[i] = 0.0 if v < _EPSILON else 1.0 if v > 1 - _EPSILON else v


def round_large(share: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Decide documents that hold over a hundredth of the words left, largest first.

    Left to the end, one of them could move the total far off.  What each
    decision adds or removes is spread over the inclusion of the smaller ones.
    """
    rng = np.random.default_rng(seed)
    share = share.copy()
    order = np.argsort(-size, kind="stable")
    for k, i in enumerate(order[:-1]):
        rest = order[k + 1 :]
        if size[i] * 100 <= size[rest].sum():
            break
        if 0 < share[i] < 1:
            taken = float(rng.random() < share[i])
            change = (share[i] - taken) * size[i] / max(size[rest].sum(), 1)
            share[i] = taken
            share[rest] = np.clip(share[rest] + change, 0, 1)
    return share


def land(share: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last undecided values so that the words taken stay nearest to their expectation."""
    undecided = np.flatnonzero((share > 0) & (share < 1))
    expected = float(share[undecided] @ size[undecided])
    choices = product((0.0, 1.0), repeat=len(undecided))
    share = share.copy()
    share[undecided] = min(choices, key=lambda c: abs(float(np.array(c) @ size[undecided]) - expected))
    return share


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often to take each row of ``docs`` (doc_id, text, source) to meet the source targets.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target and repeats (0 to 3).  A null text has no words.  Ids may repeat or be
    null.  One row per source is gathered on the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sized = materialize(docs.select(
        "doc_id",
        "source",
        F.xxhash64("doc_id", "text").alias("salt"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    targets = source_targets({r.source: r.size for r in totals})
    plan = spark.createDataFrame(
        [(r.source, r.size, targets[r.source], targets[r.source] / r.size if r.size else 0.0, r.n) for r in totals],
        "source string, source_size long, target double, ratio double, n long",
    )
    plan = F.broadcast(plan)

    def matched(df: DataFrame) -> DataFrame:
        return df.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    state = matched(sized).select("doc_id", "source", "salt", "size", (F.col("ratio") - F.floor("ratio")).alias("share"))
    decided = []
    largest = max((r.n for r in totals), default=0)
    while True:
        groups = max(1, ceil(largest / GROUP_DOCUMENTS))
        state = materialize(_balance_groups(matched(state), largest))
        if groups == 1:
            decided.append(state)
            break
        undecided = (F.col("share") > 0) & (F.col("share") < 1)
        decided.append(state.where(~undecided))
        state, largest = state.where(undecided), 2 * groups
    result = matched(reduce(DataFrame.unionAll, decided))
    repeats = (F.floor("ratio") + F.col("share")).cast("int")
    return result.select("doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"))


def _balance_groups(state: DataFrame, largest: int) -> DataFrame:
    """One level: balance each source's rows in groups of about GROUP_DOCUMENTS.

    A source that fits in one group is decided completely.
    """

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["salt", "size"], kind="stable")
        size, share = rows["size"].to_numpy(), rows["share"].to_numpy()
        seed = int(rows["salt"].iloc[0]) & 0xFFFFFFFF
        if rows["parts"].iloc[0] == 1:
            share = land(balance(round_large(share, size, seed), size, seed), size)
        else:
            share = balance(share, size, seed)
        return rows.assign(share=share)[["doc_id", "source", "salt", "size", "share"]]

    parts = F.ceil(F.least(F.col("n"), F.lit(largest)) / GROUP_DOCUMENTS)
    dealt = state.select("doc_id", "source", "salt", "size", "share", parts.alias("parts"))
    return dealt.groupBy("source", F.pmod("salt", "parts")).applyInPandas(settle, _STATE)


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all stored documents: words taken from each, repeats counted."""
    mixed = mix_sources(documents(spark, data_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source"
    )
