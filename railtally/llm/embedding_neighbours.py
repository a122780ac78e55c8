"""Near-duplicate embeddings, found by comparing all vectors of a label.

Every label is cut into bounded blocks that meet pair by pair, and in each pair of
blocks all cosines are computed as matrix products, so no link is missed.  The work
grows with the square of a label's distinct vectors.  Equal vectors are handled
once, with their number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.components import connected_components, in_block_pairs, with_blocks
from railtally.sources.tables import read_table
from railtally.util import materialize, ship_package

BLOCK_VECTORS = 30_000
"""Vectors of up to 64 numbers in a block; of longer ones it holds fewer."""

TILE = 1000
"""Vectors on each side of one matrix product."""

SAME_VECTOR = ["label", "embedding"]


def unit_rows(vectors: list[np.ndarray]) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps very small and large ones in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_neighbours(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (vec_id, embedding, label).

    Two vectors with equal labels are linked when their cosine, in double
    precision, is at least ``threshold``.  ``n_links`` counts a vector's direct
    links, ``component_id`` is the smallest vec_id reachable over links and
    ``kept`` marks the vector that has it.  Vectors with a null label, of zero
    length, of zeros only, or with null or non-finite components are linked with
    nothing, nor are vectors of different dimensions.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = vectors.where(usable)
    distinct = materialize(valid.groupBy(*SAME_VECTOR).agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))

    linked = _linked_vectors(distinct, threshold)
    groups = connected_components(linked, "first_id", "head").withColumnRenamed("node", "first_id")
    counts = linked.groupBy("first_id").agg(F.sum("links").alias("links"))
    named = distinct.join(groups, "first_id", "left").join(counts, "first_id", "left")
    described = named.select(
        *SAME_VECTOR,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    together = valid.join(described, SAME_VECTOR).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return together.unionAll(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _linked_vectors(distinct: DataFrame, threshold: float) -> DataFrame:
    """``first_id, links, head`` for each vector that has links in a pair of blocks.

    ``links`` counts the vectors, copies included, that it links with there, and
    ``head`` is the same for all vectors that hang together there.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", ignore_index=True)
        i, j = rows["i"].iloc[0], rows["j"].iloc[0]
        across = int((rows["block"] == i).sum()) if i != j else None
        links, group = link_all(unit_rows(list(rows["embedding"])), rows["copies"].to_numpy(), threshold, across)
        ids, some = rows["first_id"].to_numpy(), links > 0
        return pd.DataFrame({"first_id": ids[some], "links": links[some], "head": ids[group[some]]})

    sized = distinct.withColumn("size", F.size("embedding"))
    blocks = with_blocks(sized, ["label", "size"], "first_id", F.greatest(F.col("size") / 64, F.lit(1)), BLOCK_VECTORS)
    pairs = in_block_pairs(blocks).groupBy("label", "size", "i", "j")
    return materialize(pairs.applyInPandas(compare, "first_id long, links long, head long"))


def link_all(units: np.ndarray, copies: np.ndarray, threshold: float, across: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number of links, and a row that stands for all those it hangs together with.

    With ``across``, only the rows before that position are compared with the others.
    """
    links, group = np.zeros(len(units), np.int64), np.arange(len(units))
    end = len(units) if across is None else across
    rough = units.astype(np.float32)
    # More than single precision can be off; what may reach the threshold is computed again.
    slack = (units.shape[1] + 4) * float(np.finfo(np.float32).eps)
    for a in range(0, end, TILE):
        own = slice(a, min(a + TILE, end))
        for b in range(a if across is None else across, len(units), TILE):
            other = slice(b, b + TILE)
            if (rough[own] @ rough[other].T).max() < threshold - slack:
                continue
            near = units[own] @ units[other].T >= threshold
            if a == b:  # a tile of vectors with themselves
                near = np.triu(near, 1)
            links[own] += near @ copies[other]
            links[other] += copies[own] @ near
            x, y = np.nonzero(near)
            join_groups(group, x + a, y + b)
    return links, group


def join_groups(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Let the groups of each ``x`` and its ``y`` be one, named by its first row."""
    while True:
        a, b = group[x], group[y]
        apart = a != b
        if not apart.any():
            return
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group[:] = group[group]


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all stored embeddings."""
    return near_neighbours(read_table(spark, data_dir, "embeddings"))
