"""Nearest names by edit distance, without comparing all names with all others.

Two names at most ``limit`` insertions, deletions and replacements apart share a text
that is left when at most ``limit`` characters are deleted from each.  Names are
joined on hashes of those shorter texts, and only the pairs that meet there are
measured.  A name of n characters has about n ** limit / limit! of them, so this suits
names, not long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(name: str, limit: int) -> set[str]:
    """``name`` with up to ``limit`` characters deleted, in every way."""
    found = {name}
    for n in range(1, min(limit, len(name)) + 1):
        for kept in combinations(name, len(name) - n):
            found.add("".join(kept))
    return found


def shortened_hashes(limit: int, name: Column) -> Column:
    """64-bit hashes of the shortened forms of a name."""

    @F.pandas_udf("array<long>")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for names in batches:
            yield names.map(
                lambda n: [
                    int.from_bytes(blake2b(s.encode(), digest_size=8).digest(), "little", signed=True)
                    for s in shortened(n, limit)
                ]
            )

    return hashes(name)


def near_pairs(names: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Pairs (name, candidate, distance) at most ``limit`` edits apart.

    ``names`` has a column ``name``, ``candidates`` a column ``candidate``; both distinct and not null.
    """
    left = names.select("name", F.explode(shortened_hashes(limit, F.col("name"))).alias("_h"))
    right = candidates.select("candidate", F.explode(shortened_hashes(limit, F.col("candidate"))).alias("_h"))
    met = left.join(right, "_h").select("name", "candidate").distinct()
    return met.withColumn("distance", F.levenshtein("name", "candidate")).where(F.col("distance") <= limit)
