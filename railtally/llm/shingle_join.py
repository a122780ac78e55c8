"""Near-duplicate documents: an exact Jaccard join on five-word shingles with prefix trees.

Every document's distinct shingles are put in one global order, rare ones first.
Two sets that are similar enough must share a known number of shingles among the
first of each, so only those are shuffled to find candidates; a passage that
documents have in common is not enough.  Documents with equal sets count as one.  Candidates that hang
together are joined in a prefix tree: sets with the same beginning share one path,
its overlap with a probed set is counted once for all of them, and a path is left as
soon as what remains of it or of the probe is too short to reach the similarity.  A
set is probed only with those it first meets early enough in both.  Large groups are
split into blocks that are joined pair by pair, so no task holds a whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.llm.common import documents
from railtally.llm.components import connected_components, in_block_pairs, with_blocks
from railtally.llm.shingles import shingle_hashes, text_slices
from railtally.util import materialize, scratch_path, ship_package

SIMILARITY_PERCENT = 80
SLOTS = 1 << 20
"""Counters of the frequency sketch; its size does not depend on the data."""

_PIECES = 64
_LEVELS = 16
_ORDER_BITS = 59
BLOCK_SHINGLES = 2_000_000
"""Shingles of a group that one block holds; a task joins two blocks at most."""

STEP = 64
"""Shingles matched at once along a path of the prefix tree; a shorter set weighs as much in a block."""

FEW = 32
"""So many sets are probed at once without looking up where they meet."""


def frequency_levels(docs: DataFrame) -> np.ndarray:
    """For each sketch slot, how much more often than usual its shingles occur (0 to 15).

    Counts all shingles of all texts.  The levels only order shingles, so two
    that share a slot cost time, not correctness.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                hashes, _ = shingle_hashes(data, offsets)
                totals += np.bincount((hashes & np.uint64(SLOTS - 1)).view(np.int64), minlength=SLOTS)
        yield _pieces(totals)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_pydict({
            "piece": pa.array(list(sums), pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary()),
        })

    schema = "piece int, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema)
    totals = np.zeros(SLOTS, np.int64)
    for row in summed.collect():
        totals.reshape(_PIECES, -1)[row.piece] = np.frombuffer(row.counts, np.int64)
    usual = max(1.0, totals.sum() / SLOTS)
    # In units of what chance alone adds to a slot; up to one unit is nothing unusual.
    excess = (totals - usual) / (3 * np.sqrt(usual))
    return np.clip(np.ceil(2 * np.log2(np.maximum(excess, 1))), 0, _LEVELS - 1).astype(np.uint8)


def _pieces(totals: np.ndarray) -> pa.RecordBatch:
    parts = totals.reshape(_PIECES, -1)
    return pa.RecordBatch.from_pydict({
        "piece": pa.array(range(_PIECES), pa.int32()), "counts": pa.array([p.tobytes() for p in parts], pa.binary()),
    })


def ordered_sets(texts: pa.Array, levels: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as int64 keys in the global order, rare ones first."""
    for _, data, offsets in text_slices(texts):
        hashes, bounds = shingle_hashes(data, offsets)
        level = levels[(hashes & np.uint64(SLOTS - 1)).view(np.int64)].astype(np.uint64)
        keys = ((level << np.uint64(_ORDER_BITS)) | (hashes >> np.uint64(64 - _ORDER_BITS))).view(np.int64)
        for start, end in zip(bounds[:-1], bounds[1:]):
            one = np.sort(keys[start:end])
            yield one[np.concatenate([[True], one[1:] != one[:-1]])] if len(one) else one


def leading_shingles(n: int) -> int:
    """How many of a set's ``n`` shingles are compared to find candidates.

    A similar set shares at least four fifths of them, so it cannot miss all of the
    first fifth and one more.  Of a tenth more than that it must share a tenth of
    the smaller set: see :func:`least_shared`.
    """
    return n + SIMILARITY_PERCENT * -n // 100 + max(1, n // 10)


def least_shared(n: Column) -> Column:
    """Fewest leading shingles that a set of ``n`` shares with a similar one, which may be a fifth smaller."""
    return F.greatest(F.floor(F.ceil(n * SIMILARITY_PERCENT / 100) / 10), F.lit(1))


def least_overlap(a, b):
    """Fewest common shingles with which sets of ``a`` and ``b`` shingles are similar enough."""
    return -(-SIMILARITY_PERCENT * (a + b) // (100 + SIMILARITY_PERCENT))


class PrefixTree:
    """Sets in lexicographic order, cut into steps that sets with the same beginning share."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.size = np.array([len(s) for s in self.sets])
        common = np.zeros(len(sets), np.int64)
        for i in range(1, len(sets)):
            n = min(self.size[i - 1], self.size[i])
            differ = self.sets[i - 1][:n] != self.sets[i][:n]
            common[i] = differ.argmax() if differ.any() else n
        # For each step: which node a set passes, and the shingles of every node.
        self.node: list[np.ndarray] = []
        self.shingles: list[np.ndarray] = []
        for at in range(0, int(self.size.max(initial=0)), STEP):
            reach = self.size > at
            new = reach & (common < at + STEP)
            self.node.append(np.cumsum(new) - 1)
            rows = np.full((int(new.sum()), min(STEP, int(self.size.max()) - at)), -1, np.int64)
            for k, i in enumerate(np.flatnonzero(new)):
                part = self.sets[i][at : at + STEP]
                rows[k, : len(part)] = part
            self.shingles.append(rows)

    def similar(self, probe: int, wanted: np.ndarray) -> np.ndarray:
        """Positions among ``wanted`` whose sets are similar enough to that at ``probe``."""
        own = self.sets[probe]
        need = least_overlap(len(own), self.size[wanted])
        fits = np.minimum(len(own), self.size[wanted]) >= need
        wanted, need = wanted[fits], need[fits]
        overlap = np.zeros(len(wanted), np.int64)
        found = []
        for step, (node, shingles) in enumerate(zip(self.node, self.shingles)):
            if not len(wanted):
                break
            passed, back = np.unique(node[wanted], return_inverse=True)
            rows = shingles[passed]
            place = np.searchsorted(own, rows)
            shared = (own[np.minimum(place, len(own) - 1)] == rows).sum(axis=1)
            overlap = overlap + shared[back]
            ended = self.size[wanted] <= (step + 1) * STEP
            found.append(wanted[ended & (overlap >= need)])
            left = np.minimum(self.size[wanted] - (step + 1) * STEP, (len(own) - place[:, -1])[back])
            go_on = ~ended & (overlap + left >= need)
            wanted, need, overlap = wanted[go_on], need[go_on], overlap[go_on]
        return np.concatenate(found) if found else wanted


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    n = end - start
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


class Meetings:
    """Where sets first meet: for each shingle, the sets that hold it, by size and by what is left of them.

    Sets whose first common shingle comes at some position share no more than what is
    left of either from there.  All sets with the same size and position are ruled out
    together, so many short texts that differ in one word cost no comparison each.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.size = np.array([len(s) for s in sets])
        early = self.size - -(-SIMILARITY_PERCENT * self.size // 100) + 1
        self.begin = np.concatenate([[0], np.cumsum(early)])
        row = np.repeat(np.arange(len(sets)), early)
        self.left = self.size[row] - _ranges(np.zeros_like(early), early)
        _, self.shingle = np.unique(np.concatenate([s[:n] for s, n in zip(sets, early)]), return_inverse=True)
        order = np.lexsort((self.left, self.size[row], self.shingle))
        self.row = row[order]
        alike = np.stack([self.shingle[order], self.size[self.row], self.left[order]])
        starts = np.flatnonzero(np.concatenate([[True], (alike[:, 1:] != alike[:, :-1]).any(axis=0)]))
        self.kind_begin = np.append(starts, len(row))
        shingle, self.kind_size, self.kind_left = alike[:, starts]
        self.kinds = np.searchsorted(shingle, np.arange(shingle[-1] + 2))

    def of(self, probe: int) -> np.ndarray:
        """Positions of the sets that may be similar to that at ``probe``, itself included."""
        own = slice(self.begin[probe], self.begin[probe + 1])
        first, end = self.kinds[self.shingle[own]], self.kinds[self.shingle[own] + 1]
        kind = _ranges(first, end)
        left = np.minimum(np.repeat(self.left[own], end - first), self.kind_left[kind])
        kind = kind[left >= least_overlap(self.size[probe], self.kind_size[kind])]
        return np.unique(self.row[_ranges(self.kind_begin[kind], self.kind_begin[kind + 1])])


def joining_links(ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar sets; pairs already connected are not compared again.

    With sets of two blocks, only pairs across them are compared.
    """
    tree = PrefixTree(sets)
    meetings = Meetings(tree.sets)
    ids, blocks = ids[tree.order], blocks[tree.order]
    across = len(np.unique(blocks)) > 1
    group = np.arange(len(ids))
    links = []
    for i in range(len(ids) - 1):
        others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        if len(others) > FEW:
            others = meetings.of(i)
            others = others[(others > i) & (group[others] != group[i])]
        if across:
            others = others[blocks[others] != blocks[i]]
        for j in tree.similar(i, others):
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets have a Jaccard similarity of 0.8
    or more; ``component_id`` is the smallest doc_id reachable over links.  A text
    of one to four words is one shingle.  Null texts and texts without words have
    no shingles and are linked with nothing.  Rows without a doc_id link nothing
    but take part in the component of rows with an equal text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    levels = spark.sparkContext.broadcast(frequency_levels(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes | None] = {None}
        for batch in batches:
            sizes, keys, prefixes = [], [], []
            for one, named in zip(ordered_sets(batch.column(1), levels.value), batch.column(0).is_valid().to_pylist()):
                n = len(one)
                key = hashlib.blake2b(one, digest_size=16).digest() if n else None
                sizes.append(n)
                keys.append(key)
                # Of equal sets in this task one with a doc_id is enough to find candidates.
                leads = named and key not in seen
                prefixes.append(one[: leading_shingles(n)] if leads else one[:0])
                if leads:
                    seen.add(key)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "prefix"],
            )

    described = docs.mapInArrow(describe, "doc_id long, n_shingles long, set_key binary, prefix array<long>")
    described = materialize(described, scratch_path(spark, "shingle-sets"))
    filled = described.where("n_shingles > 0")
    firsts = filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    standing = materialize(filled.select("doc_id", "n_shingles", "set_key").join(firsts, "set_key"))

    candidates = _candidate_groups(filled.select("doc_id", "n_shingles", "prefix"), standing)
    links = _join_groups(docs, candidates, levels)
    labels = connected_components(links, "a", "b").withColumnRenamed("node", "first_id")
    joined = standing.join(labels, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    empty = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return joined.unionAll(empty)


def _candidate_groups(leading: DataFrame, standing: DataFrame) -> DataFrame:
    """``doc_id, group, part, blocks, block`` of documents that share enough leading shingles with others.

    One document, the first, stands for all with an equal set.
    """
    each = leading.select("doc_id", "n_shingles", F.explode("prefix").alias("shingle"))
    same = Window.partitionBy("shingle")
    ends = each.select(
        "*",
        F.min("doc_id").over(same).alias("low"),
        F.max("doc_id").over(same).alias("high"),
        F.count(F.lit(1)).over(same).alias("documents"),
    )
    shared = ends.where("low < high").select("doc_id", "n_shingles", "shingle", "documents")
    # Similar sets still meet if each leaves out fewer than half of what they must share.
    # The most frequent go: they tend to come from passages that tie unrelated documents.
    own = Window.partitionBy("doc_id")
    ranked = shared.select(
        "*",
        F.count(F.lit(1)).over(own).alias("n"),
        F.row_number().over(own.orderBy(F.desc("documents"), "shingle")).alias("rank"),
    )
    least = least_shared(F.col("n_shingles"))
    telling = ranked.where((F.col("n") >= least) & (F.col("rank") > F.floor((least - 1) / 2)))
    first = standing.select("doc_id", "first_id").distinct()
    left = materialize(telling.select("doc_id", "shingle").join(first, "doc_id"))
    heads = left.select("first_id", F.min("first_id").over(same).alias("head")).where("first_id != head").distinct()
    groups = connected_components(heads, "first_id", "head").select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    sized = materialize(groups.join(standing.where("doc_id = first_id").select("doc_id", "n_shingles").distinct(), "doc_id"))
    # Similar sets differ by a quarter in size at most: in a large group, neighbouring size
    # classes are joined two by two; a small group is joined as a whole.
    weight = F.greatest("n_shingles", F.lit(STEP))
    total = sized.groupBy("group").agg(F.sum(weight).alias("total"))
    size_class = F.floor(F.log(F.col("n_shingles")) / log(100 / SIMILARITY_PERCENT) + 1e-9).cast("int")
    parts = F.when(F.col("total") > BLOCK_SHINGLES, F.array(size_class - 1, size_class)).otherwise(F.array(F.lit(-2)))
    dealt = sized.join(total, "group").withColumn("part", F.explode(parts))
    return with_blocks(dealt, ["group", "part"], "doc_id", weight, BLOCK_SHINGLES)


def _join_groups(docs: DataFrame, candidates: DataFrame, levels) -> DataFrame:
    """Links ``a, b`` that connect the similar documents of each group."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(list(ordered_sets(batch.column(5), levels.value)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], found], names=[*batch.schema.names[:5], "shingles"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        links = joining_links(rows["doc_id"].to_numpy(), rows["block"].to_numpy(), list(rows["shingles"]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    # At most SLOTS numbers, so that only texts with a candidate's number are shuffled.
    number = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("number")
    numbers = F.broadcast(candidates.select(number).distinct())
    near = docs.select("*", number).join(numbers, "number", "left_semi").drop("number")
    texts = near.join(candidates, "doc_id").select("doc_id", "group", "part", "blocks", "block", "text")
    found = texts.mapInArrow(sets, "doc_id long, group long, part int, blocks int, block int, shingles array<long>")
    return materialize(in_block_pairs(found).groupBy("group", "part", "i", "j").applyInPandas(join, "a long, b long"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all stored documents."""
    return near_duplicates(documents(spark, data_dir))
