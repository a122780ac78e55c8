"""How far a station's total may be off because of measures that are no plain integers.

The report drops such rows.  Many of them can still be read: numbers with stray white
space or a decimal part of zeros, and small counts given only as an upper limit (``<5``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.validity import malformed, measure
from railtally.sources import tables

READABLE = r"^(<?)([+-]?[0-9]+)(\.0+)?$"


def total_bounds(rows: DataFrame) -> DataFrame:
    """Per exact station, the reported total and the least and greatest it can be with the dropped rows.

    ``rows`` holds ``station`` and ``nb_vald``.  ``<N`` stands for any whole number
    from 0 to N-1.  ``unreadable_rows`` counts what no bound covers.  Sums over no
    rows are null.
    """
    text = F.regexp_replace("nb_vald", r"\p{IsWhite_Space}", "")
    number = F.regexp_extract(text, READABLE, 2).try_cast("int")
    limit = text.startswith("<")
    read = rows.select("station", "nb_vald", malformed("nb_vald").alias("dropped")).select(
        "station",
        "dropped",
        F.when(~F.col("dropped"), measure("nb_vald")).alias("reported"),
        F.when(F.col("dropped") & (~limit | (number >= 1)), number).alias("number"),
        (F.col("dropped") & limit).alias("limit"),
    )
    lowest = F.coalesce("reported", F.when(F.col("limit") & F.col("number").isNotNull(), 0).otherwise(F.col("number")))
    highest = F.coalesce("reported", F.when(F.col("limit"), F.col("number") - 1).otherwise(F.col("number")))
    return read.groupBy("station").agg(
        F.sum("reported").alias("reported_total"),
        F.count_if("dropped").alias("dropped_rows"),
        F.count_if(F.col("dropped") & F.col("number").isNull()).alias("unreadable_rows"),
        F.sum(lowest).alias("lowest"),
        F.sum(highest).alias("highest"),
    )


def report_total_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of every station's total over all validation rows."""
    return total_bounds(tables.validation_rows(spark, data_dir))


REPORT_TOTAL_BOUNDS_SQL = r"""
WITH t AS (
  SELECT station, nb_vald, regexp_replace(nb_vald, '[\s\x0B\x{85}\p{Z}]', '', 'g') AS text,
         CASE WHEN regexp_full_match(nb_vald, '[+-]?[0-9]+') THEN TRY_CAST(nb_vald AS INTEGER) END AS nb
  FROM validation_rows),
n AS (
  SELECT *, nb_vald IS NOT NULL AND nb IS NULL AS dropped,
         TRY_CAST(nullif(regexp_extract(text, '^<?([+-]?[0-9]+)(\.0+)?$', 1), '') AS INTEGER) AS value
  FROM t),
b AS (
  SELECT station, nb, dropped,
         CASE WHEN NOT dropped THEN nb WHEN text NOT LIKE '<%' THEN value WHEN value >= 1 THEN 0 END AS low,
         CASE WHEN NOT dropped THEN nb WHEN text NOT LIKE '<%' THEN value WHEN value >= 1 THEN value - 1 END AS high
  FROM n)
SELECT station, CAST(sum(nb) AS BIGINT) AS reported_total, count(*) FILTER (dropped) AS dropped_rows,
       count(*) FILTER (dropped AND low IS NULL) AS unreadable_rows,
       CAST(sum(low) AS BIGINT) AS lowest, CAST(sum(high) AS BIGINT) AS highest
FROM b GROUP BY station
"""
