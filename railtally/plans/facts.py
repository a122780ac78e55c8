"""One clean table of daily totals, loaded from the delivered files as they are.

Repeated and replaced lines are dropped, malformed rows set aside with their reason,
and spellings of a station that differ in case, accents or spaces become one name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.text import station_name_key
from railtally.functions.validity import int_valid, measure, out_of_range, parse_day
from railtally.plans.common import SQL_DAY, SQL_INT_VALID
from railtally.plans.quality import latest_versions
from railtally.sources import tables
from railtally.util import attempt_name, commit_attempt, committed_attempts, materialize, scratch_path, ship_package


def rejected(rows: DataFrame) -> DataFrame:
    """Rows with an unreadable measure or day, and why."""
    reason = (
        F.when(~int_valid("nb_vald"), F.when(out_of_range("nb_vald"), F.lit("out_of_range")).otherwise(F.lit("not_integer")))
        .when(parse_day("jour").isNull(), F.lit("no_day"))
    )
    return rows.withColumn("reason", reason).where("reason is not null").select(
        "src_file", "line_no", "jour", "station", "categorie_titre", "nb_vald", "reason"
    )


def daily_facts(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Totals per (day, station, category) of clean rows; nulls are groups of their own.

    A station gets the smallest name of equal spelling in ``stations``, else its own
    spelling without accents, in upper case.
    """
    ship_package(rows.sparkSession)
    per_text = rows.where(int_valid("nb_vald")).groupBy("jour", "station", "categorie_titre").agg(
        F.sum(measure("nb_vald")).alias("n")
    )
    per_text = per_text.withColumn("day", parse_day("jour")).where("day is not null")
    spelled = per_text.select("station").distinct().withColumn("norm", station_name_key(F.col("station")))
    known = stations.select("station").distinct().withColumn("norm", station_name_key(F.col("station")))
    names = known.groupBy("norm").agg(F.min("station").alias("name"))
    named = spelled.join(names, "norm", "left").select("station", F.coalesce("name", "norm").alias("name"))
    category = F.upper(F.trim("categorie_titre"))
    return (
        per_text.join(named, "station", "left")
        .groupBy("day", F.col("name").alias("station"), category.alias("category"))
        .agg(F.sum("n").cast("bigint").alias("total"))
    )


def load_facts(rows: DataFrame, stations: DataFrame, store: str) -> DataFrame:
    """Write the clean table and the quarantine as a new version under ``store``; return the clean table.

    A run with the files of the last version writes nothing.
    """
    spark = rows.sparkSession
    files = rows.groupBy("src_file").agg(F.max("file_time").alias("file_time"))
    versions = committed_attempts(spark, store, "v")
    if versions:
        last = versions[max(versions)]
        known = spark.read.parquet(last + "/files")
        if files.count() == known.count() == files.intersect(known).count():
            return spark.read.parquet(last + "/facts")
    name = attempt_name("v", max(versions, default=0) + 1)
    base = "{}/{}".format(store.rstrip("/"), name)
    used = rows.select("src_file", "line_no", "file_time", "jour", "station", "categorie_titre", "nb_vald")
    lines = materialize(latest_versions(used).drop("file_time"), scratch_path(spark, "delivered-lines"))
    materialize(rejected(lines), base + "/rejected")
    facts = materialize(daily_facts(lines, stations), base + "/facts")
    materialize(files, base + "/files")
    commit_attempt(spark, store, name)
    return facts


def clean_daily_facts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The clean daily table of all delivered validation files."""
    rows, stations = tables.validation_rows(spark, data_dir), tables.station_traffic(spark, data_dir)
    return load_facts(rows, stations, store or scratch_path(spark, "daily-facts"))


CLEAN_DAILY_FACTS_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM validation_rows),
f AS (SELECT src_file, max(file_time) AS t, regexp_replace(src_file, '_v2(\\.csv)$', '\\1') AS base
      FROM u GROUP BY src_file),
w AS (SELECT arg_max(src_file, (t, src_file <> base)) AS src_file FROM f GROUP BY base),
v AS (
  SELECT {SQL_DAY.format(c="jour")} AS day, station, upper(trim(categorie_titre)) AS category,
         TRY_CAST(nb_vald AS INTEGER) AS nb, upper(trim(regexp_replace(strip_accents(station), '\\s+', ' ', 'g'))) AS norm
  FROM u SEMI JOIN w USING (src_file) WHERE {SQL_INT_VALID.format(c="nb_vald")}),
k AS (SELECT upper(trim(regexp_replace(strip_accents(station), '\\s+', ' ', 'g'))) AS norm, min(station) AS name
      FROM station_traffic GROUP BY norm)
SELECT day, coalesce(k.name, v.norm) AS station, category, CAST(sum(nb) AS BIGINT) AS total
FROM v LEFT JOIN k ON k.norm = v.norm WHERE day IS NOT NULL GROUP BY ALL
"""
