"""What each quality filter removes, alone and after others, in every order.

Five filters can be applied in 120 orders.  Nothing is filtered 120 times: each
document becomes one 32-bit word whose bit S tells whether it survives the set S
of filters, and the words are counted bit by bit.  The survivors of the 32 sets,
per language and label, give every figure of every order.

A document fails

* ``A`` with fewer than 100 words,
* ``B`` when fewer than 80 % of its words are distinct,
* ``C`` when over 10 % of its characters are A to Z,
* ``D`` when it holds one of ``#$%&*|``,
* ``E`` when a document with a smaller doc_id has the same text.

A null text reads as empty, a null language as ''.  A document without a doc_id is
no copy, has no label and makes no other a copy.  Of several labels of a doc_id
any that is 1 counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.common import documents
from railtally.sources.tables import read_table
from railtally.util import ship_package

FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
MIN_WORDS = 100
MIN_DISTINCT = 80
MAX_CAPITALS = 10

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"
_LATER_BYTES = bytes(range(0x80, 0xC0))
"""Bytes of a UTF-8 text that continue a character."""
_IS_COPY = 1 << FILTERS.index("E")


def failed_by_text(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, one bit each."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _LATER_BYTES))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT * len(words),
        100 * capitals > MAX_CAPITALS * characters,
        len(text.translate(None, _SYMBOLS)) < len(text),
    )
    return sum(f << i for i, f in enumerate(failed))


def survival_words() -> np.ndarray:
    """For each set of failed filters the word of the filter sets that the document survives."""
    return np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], "uint32")


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Three words are added bitwise into a sum and a carry of double weight, until at
    most two words of each weight are left.
    """
    counts = np.zeros(32, "int64")
    weight = 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            either = a ^ b
            carries.append((a & b) | (either & c))
            words = np.concatenate([either ^ c, words[3 * third :]])
        for word in words:
            counts += weight * ((int(word) >> np.arange(32)) & 1)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def failures(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, part and ``failed``, one bit for each filter it fails."""

    @F.pandas_udf("failed int, text_hash binary")
    def checked(texts: pd.Series) -> pd.DataFrame:
        hashes = [blake2b(t, digest_size=16).digest() for t in texts]
        return pd.DataFrame({"failed": [failed_by_text(t) for t in texts], "text_hash": hashes})

    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), checked(text).alias("_c")).select(
        "doc_id", "part", "_c.*"
    )
    # Copies are joined by their own doc_id, never by text, so a text with many copies stays spread out.
    first = rows.where("doc_id is not null").groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"))
    first = first.withColumn("_first", F.lit(True))
    copy = F.col("_first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["doc_id", "text_hash"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, _IS_COPY).otherwise(0)).alias("failed")
    )


def subset_survivors(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part and filter set: surviving documents, and those labelled good and toxic."""
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    no = F.lit(False)
    rows = failed.join(known, "doc_id", "left").select(
        "part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_of = survival_words()
        for batch in batches:
            for part, group in batch.groupby("part"):
                words = word_of[group["failed"].to_numpy()]
                good, toxic = group["good"].to_numpy(bool), group["toxic"].to_numpy(bool)
                yield pd.DataFrame(
                    {
                        "part": part,
                        "filters": np.arange(SETS),
                        "n": bit_counts(words),
                        "good": bit_counts(words[good]),
                        "toxic": bit_counts(words[toxic]),
                    }
                )

    schema = "part string, filters int, n long, good long, toxic long"
    counted = rows.mapInPandas(count, schema)
    return counted.groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def order_figures(n: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> pd.DataFrame:
    """The figures of all steps of all orders from the survivors of the 32 filter sets."""
    size = len(FILTERS)
    everything = SETS - 1
    shapley = [
        sum(
            factorial(bin(s).count("1")) * factorial(size - 1 - bin(s).count("1")) * int(n[s] - n[s | 1 << f])
            for s in range(SETS)
            if not s >> f & 1
        )
        for f in range(size)
    ]
    rows = []
    for order in permutations(range(size)):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed = n[before] - n[after]
            rows.append(
                {
                    "filter_order": "".join(FILTERS[i] for i in order),
                    "step": step,
                    "kept": n[after],
                    "removed": removed,
                    "redundant": n[0] - n[1 << f] - removed,
                    "unique_fails": n[everything ^ 1 << f] - n[everything],
                    "good_lost": good[before] - good[after],
                    "toxic_lost": toxic[before] - toxic[after],
                    "shapley": shapley[f],
                }
            )
            before = after
    return pd.DataFrame(rows)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, zeros included."""

    def figures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                by_set = sorted((c["filters"], c["n"], c["good"], c["toxic"]) for c in counts)
                found = order_figures(*np.array(by_set, "int64").T[1:])
                found.insert(0, "part", part)
                yield found

    counts = F.collect_list(F.struct("filters", "n", "good", "toxic")).alias("counts")
    per_part = subset_survivors(failures(docs), labels).groupBy("part").agg(counts)
    return per_part.mapInPandas(
        figures,
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long",
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit over all stored documents and their labels."""
    return filter_interactions(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


FILTER_AUDIT_SQL = r"""
WITH RECURSIVE w AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         coalesce((SELECT bool_or(quality = 1) FROM labels l WHERE l.doc_id = d.doc_id), false) AS good,
         coalesce((SELECT bool_or(toxic = 1) FROM labels l WHERE l.doc_id = d.doc_id), false) AS toxic
  FROM documents d),
f AS (
  SELECT part, good, toxic, {'A': len(words) < 100,
    'B': 100 * len(list_distinct(words)) < 80 * len(words),
    'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
    'D': regexp_matches(text, '[#$%&*|]'),
    'E': coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)} AS fails
  FROM w),
m AS (
  SELECT part, good, toxic, concat(CASE WHEN fails.A THEN 'A' ELSE '' END, CASE WHEN fails.B THEN 'B' ELSE '' END,
         CASE WHEN fails.C THEN 'C' ELSE '' END, CASE WHEN fails.D THEN 'D' ELSE '' END,
         CASE WHEN fails.E THEN 'E' ELSE '' END) AS failed FROM f),
g AS (SELECT part, failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
      FROM m GROUP BY part, failed),
orders(o) AS (
  SELECT '' UNION ALL
  SELECT o || letter FROM orders, (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter) WHERE NOT contains(o, letter)),
steps AS (
  SELECT o AS filter_order, step, substr(o, step, 1) AS letter, substr(o, 1, step - 1) AS before
  FROM orders, range(1, 6) r(step) WHERE length(o) = 5),
s AS (
  SELECT part, filter_order, step, letter,
    contains(failed, letter) AS fails,
    failed <> '' AND translate(failed, before, '') <> failed AS gone, failed = letter AS only_this, n, good, toxic
  FROM g, steps),
t AS (
  SELECT part, filter_order, CAST(step AS INTEGER) AS step, letter,
    sum(CASE WHEN NOT gone AND NOT fails THEN n ELSE 0 END) AS kept,
    sum(CASE WHEN NOT gone AND fails THEN n ELSE 0 END) AS removed,
    sum(CASE WHEN gone AND fails THEN n ELSE 0 END) AS redundant,
    sum(CASE WHEN only_this THEN n ELSE 0 END) AS unique_fails,
    sum(CASE WHEN NOT gone AND fails THEN good ELSE 0 END) AS good_lost,
    sum(CASE WHEN NOT gone AND fails THEN toxic ELSE 0 END) AS toxic_lost
  FROM s GROUP BY part, filter_order, step, letter)
SELECT part, filter_order, step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
  CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails,
  CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
  CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM t
"""
