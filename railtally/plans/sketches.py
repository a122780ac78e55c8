"""Answers with bounded memory: distinct counts, quantiles, heavy hitters.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
mergeable quantile summary) keep a fixed-size sketch per group, merged across
tasks, whatever the number of rows.  Heavy hitters are found through a fixed
number of hash buckets, then summed exactly for the few candidate stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.validity import is_int_text, parse_int
from railtally.plans import common as C
from railtally.sources import tables
from railtally.util import materialize

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_BUCKETS = 4096


def approx_distinct_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct stations with validations each day (1% relative error)."""
    days = C.daily_totals(C.valid_fact(spark, data_dir)).where(F.col("station").isNotNull())
    return days.groupBy("day").agg(
        F.approx_count_distinct("station", rsd=DISTINCT_RSD).cast("double").alias("approx_stations")
    )


def approx_daily_quantiles_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of station-day totals per network."""
    days = C.daily_totals(C.valid_fact(spark, data_dir)).where(
        F.col("station").isNotNull() & F.col("total").isNotNull()
    )
    paired = days.join(C.networks(spark, data_dir), "station")
    q = F.percentile_approx("total", [0.5, 0.9], QUANTILE_ACCURACY)
    out = paired.groupBy("reseau").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return out.select(
        "reseau", "n", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")
    )


def heavy_hitter_stations(
    spark: SparkSession, data_dir: str, share: float = 0.01, buckets: int = HEAVY_HITTER_BUCKETS
) -> DataFrame:
    """Stations carrying at least ``share`` of all validations, with bounded memory.

    Stations are hashed into ``buckets`` buckets and summed per bucket, so the
    first pass keeps at most ``buckets`` running sums per task whatever the
    number of stations.  Measures are non-negative, so a station holding
    ``share`` of the total lies in a bucket holding at least that much; there
    are at most ``1 / share`` such buckets.  Only the stations of those buckets
    are summed in the second pass, which makes the reported totals exact.
    """
    rows = (
        tables.validation_rows(spark, data_dir)
        .where(is_int_text("nb_vald") & F.col("station").isNotNull())
        .select("station", parse_int("nb_vald").alias("nb"))
        .where(F.col("nb") >= 0)
        .withColumn("_bucket", F.pmod(F.xxhash64("station"), F.lit(buckets)))
    )
    per_bucket = materialize(rows.groupBy("_bucket").agg(F.sum("nb").alias("_sum")))
    grand = per_bucket.agg(F.sum("_sum")).first()[0] or 0
    threshold = share * grand
    # At most 1 / share buckets can reach the threshold: a bounded broadcast.
    heavy = per_bucket.where(F.col("_sum") >= F.lit(threshold)).select("_bucket")
    candidates = rows.join(F.broadcast(heavy), "_bucket", "left_semi")
    totals = candidates.groupBy("station").agg(F.sum("nb").cast("double").alias("approx_total"))
    return totals.where(F.col("approx_total") >= F.lit(threshold))


HEAVY_HITTER_STATIONS_SQL = """
WITH v AS (
  SELECT station, TRY_CAST(nb_vald AS INTEGER) AS nb FROM validation_rows
  WHERE station IS NOT NULL AND regexp_full_match(nb_vald, '[+-]?[0-9]+') AND TRY_CAST(nb_vald AS INTEGER) IS NOT NULL),
t AS (SELECT station, CAST(sum(nb) AS DOUBLE) AS approx_total FROM v WHERE nb >= 0 GROUP BY station)
SELECT station, approx_total FROM t WHERE approx_total >= 0.01 * (SELECT sum(approx_total) FROM t)
"""
