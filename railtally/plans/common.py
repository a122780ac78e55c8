"""Building blocks shared by the analytic queries over the stored tables.

Every query starts from the raw text rows and applies the same rules: a
validation row counts when its measure is empty or a 32-bit integer; a traffic
row pairs a station with its network, town or district when its district is
empty or a 32-bit integer.  Row-level work is aggregated per station (or per
station and day) before any join, so the hub station that holds a large share
of the rows is combined map-side and joins as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.validity import int_valid, measure, parse_day
from railtally.sources import tables

# DuckDB fragments that restate the same rules, used by the DuckDB statements of
# the queries (each statement is self-contained).
SQL_INT_VALID = "({c} IS NULL OR (regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS INTEGER) IS NOT NULL))"
SQL_BIGINT_VALID = "({c} IS NULL OR (regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL))"
SQL_DAY = (
    "(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) "
    "WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN TRY_CAST(TRY_STRPTIME({c}, '%d/%m/%Y') AS DATE) END)"
)
SQL_VALID_FACT = (
    "valid AS (SELECT *, TRY_CAST(nb_vald AS INTEGER) AS nb FROM validation_rows WHERE "
    + SQL_INT_VALID.format(c="nb_vald")
    + ")"
)
SQL_DATED_FACT = (
    "dated AS (SELECT *, " + SQL_DAY.format(c="jour") + " AS day FROM valid)"
)
SQL_NETWORKS = (
    "networks AS (SELECT DISTINCT station, reseau FROM station_traffic WHERE "
    + SQL_INT_VALID.format(c="arrondissement")
    + ")"
)
SQL_STATION_TOTALS = (
    "totals AS (SELECT station, CAST(sum(nb) AS BIGINT) AS total FROM valid GROUP BY station)"
)


def valid_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows whose measure is valid, with the typed measure as ``nb``."""
    rows = tables.validation_rows(spark, data_dir)
    return rows.where(int_valid("nb_vald")).withColumn("nb", measure("nb_vald"))


def dated(df: DataFrame) -> DataFrame:
    """Rows whose ``jour`` names a real date, with that date as ``day``."""
    return df.withColumn("day", parse_day("jour")).where(F.col("day").isNotNull())


def traffic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.station_traffic(spark, data_dir)


def paired_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic rows whose district is empty or a 32-bit integer."""
    return traffic_rows(spark, data_dir).where(int_valid("arrondissement"))


def networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (station, reseau) pairs of the usable traffic rows."""
    return paired_traffic(spark, data_dir).select("station", "reseau").distinct()


def station_totals(valid: DataFrame, name: str = "total") -> DataFrame:
    """Bigint total per exact station (null a group), null when all measures are null."""
    return valid.groupBy("station").agg(F.sum("nb").cast("bigint").alias(name))


def daily_totals(valid: DataFrame) -> DataFrame:
    """Bigint total and row count per (station, day) over dated rows.

    Rows are first totalled per (station, raw day text), a cheap hash key
    combined map-side; days are parsed on those groups, and groups naming the
    same day in either format are added up.
    """
    per_text = valid.groupBy("station", "jour").agg(
        F.sum("nb").cast("bigint").alias("_t"), F.count(F.lit(1)).alias("_n")
    )
    return dated(per_text).groupBy("station", "day").agg(
        F.sum("_t").cast("bigint").alias("total"), F.sum("_n").cast("bigint").alias("rows")
    )


def station_lines(traffic: DataFrame) -> DataFrame:
    """Distinct (station, line) pairs from the five line columns, nulls left out."""
    lines = F.explode(
        F.array(*[F.col("correspondance{}".format(i)) for i in range(1, 6)])
    ).alias("line")
    return traffic.select("station", lines).where(F.col("line").isNotNull()).distinct()
