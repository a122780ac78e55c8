"""Match station names across files whose spellings differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.text import station_name_key
from railtally.operators.similar import near_pairs
from railtally.sources import tables
from railtally.util import ship_package

MAX_DISTANCE = 2


def match_names(stations: DataFrame, known: DataFrame, limit: int = MAX_DISTANCE) -> DataFrame:
    """For each distinct non-null ``station`` the ``known`` station meant by it.

    ``match`` says how it was found: ``exact``, ``spelling`` (equal but for case, accents
    and spaces), ``near`` (at most ``limit`` edits apart after that) or ``none``.  Of
    equally near stations the smallest name is taken.
    """
    ship_package(stations.sparkSession)
    wanted = stations.where("station is not null").select("station").distinct()
    targets = known.where("station is not null").select(F.col("station").alias("target")).distinct()
    by_name = targets.withColumn("norm", station_name_key(F.col("target")))
    per_norm = by_name.groupBy("norm").agg(F.min("target").alias("target"))
    keyed = wanted.withColumn("norm", station_name_key(F.col("station")))
    spelled = keyed.select(F.col("norm").alias("name")).distinct()
    norms = per_norm.select(F.col("norm").alias("candidate"))
    # Only names that no known station equals in spelling need the search.
    unknown = spelled.join(norms, F.col("name") == F.col("candidate"), "left_anti")
    same = per_norm.select("norm", F.lit(0).alias("distance"), "target")
    near = (
        near_pairs(unknown, norms, limit)
        .join(per_norm, F.col("candidate") == F.col("norm"))
        .groupBy("name")
        .agg(F.min(F.struct("distance", "target")).alias("_b"))
        .select(F.col("name").alias("norm"), "_b.distance", "_b.target")
    )
    exact = targets.withColumnRenamed("target", "station").withColumn("_exact", F.lit(True))
    found = keyed.join(same.unionByName(near), "norm", "left").join(exact, "station", "left")
    match = (
        F.when(F.col("_exact"), F.lit("exact"))
        .when(F.col("distance") == 0, F.lit("spelling"))
        .when(F.col("distance").isNotNull(), F.lit("near"))
        .otherwise(F.lit("none"))
    )
    matched = F.when(F.col("_exact"), F.col("station")).otherwise(F.col("target"))
    return found.select("station", matched.alias("matched_station"), match.alias("match"), F.col("distance").cast("int"))


def match_station_names(spark: SparkSession, data_dir: str, limit: int = MAX_DISTANCE) -> DataFrame:
    """Every station name of the validation files with the traffic file's station it means."""
    return match_names(tables.validation_rows(spark, data_dir), tables.station_traffic(spark, data_dir), limit)


MATCH_STATION_NAMES_SQL = """
WITH f AS (SELECT DISTINCT station FROM validation_rows WHERE station IS NOT NULL),
t AS (SELECT DISTINCT station AS target FROM station_traffic WHERE station IS NOT NULL),
fk AS (SELECT station, upper(trim(regexp_replace(strip_accents(station), '\\s+', ' ', 'g'))) AS norm FROM f),
tk AS (SELECT target, upper(trim(regexp_replace(strip_accents(target), '\\s+', ' ', 'g'))) AS norm FROM t),
best AS (
  SELECT station, arg_min(target, (distance, target)) AS target, min(distance) AS distance
  FROM (SELECT station, target, levenshtein(fk.norm, tk.norm) AS distance FROM fk, tk) WHERE distance <= 2 GROUP BY station)
SELECT f.station, CASE WHEN t.target IS NOT NULL THEN f.station ELSE b.target END AS matched_station,
  CASE WHEN t.target IS NOT NULL THEN 'exact' WHEN b.distance = 0 THEN 'spelling'
       WHEN b.distance IS NOT NULL THEN 'near' ELSE 'none' END AS match,
  CAST(b.distance AS INTEGER) AS distance
FROM f LEFT JOIN t ON f.station = t.target LEFT JOIN best b ON b.station = f.station
"""
