"""Station keys cut into request batches for the lookup service, all on executors.

The keys are never collected: they are numbered in sorted (binary) order by
:func:`railtally.operators.ordering.with_positions`, the batch of a key is its
zero-based position divided by the batch size, and each batch is gathered by a
grouped ``collect_list`` whose size is bounded by the batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.operators.ordering import with_positions

REQUEST_KEY = "request"


def station_keys(totals: DataFrame, key: str = "station") -> DataFrame:
    """Distinct non-null keys; the null key is left out since it can never match."""
    return totals.where(F.col(key).isNotNull()).select(F.col(key).alias(key)).distinct()


def numbered_keys(keys: DataFrame, key: str = "station", batch_size: int = 10) -> DataFrame:
    """Each key with its zero-based position in ascending order and its batch id."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    numbered = with_positions(keys.select(key), [F.col(key).asc()], name="_rt_pos")
    return numbered.select(
        F.col(key),
        ((F.col("_rt_pos") - 1) / F.lit(batch_size)).cast("bigint").alias("batch_id"),
    )


def batch_keys(keys: DataFrame, key: str = "station", batch_size: int = 10) -> DataFrame:
    """One row per batch: ``batch_id`` and its names in ascending order."""
    numbered = numbered_keys(keys, key, batch_size)
    return numbered.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(key)).alias(REQUEST_KEY)
    )


def request_bodies(batches: DataFrame) -> DataFrame:
    """Each batch as the compact JSON body ``{"request":[...]}`` the service expects."""
    return batches.select(
        "batch_id", F.to_json(F.struct(F.col(REQUEST_KEY).alias(REQUEST_KEY))).alias("body")
    )
