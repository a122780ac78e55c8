"""Totals per key.

``groupBy().agg(sum)`` plans a partial aggregate before the shuffle, so a hub
station holding a large share of the rows is combined map-side and moves as one
row per task, not as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    """Bigint sum of ``measure`` per ``key``; null when every value is null, null key a group."""
    return df.groupBy(F.col(key).alias(key)).agg(F.sum(measure).cast("bigint").alias(name))


def sum_by_station(
    valid: DataFrame, key: str = "STATION", measure: str = "NB_VALD", name: str = "NBRE_VALIDATION"
) -> DataFrame:
    """Validations per station over all days and ticket categories."""
    return sum_by_key(valid, key, measure, name)


def rename_total(totals: DataFrame, generated: str, name: str) -> DataFrame:
    """Give a generated aggregate column its output name."""
    return totals.withColumnRenamed(generated, name)


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One-row table holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))
