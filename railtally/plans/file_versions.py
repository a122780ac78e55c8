"""Station totals per delivered file, where a corrected file replaces the one it corrects.

The stored table is a series of parts, one per load, each holding the files it put
in force and their totals per station.  A load writes only those files; readers take
each file name's version in force, so what it replaced, stations included, is gone.
Since the choice depends on the files alone, the order of loads does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.validity import int_valid, parse_int
from railtally.plans import common
from railtally.plans.quality import base_file_name
from railtally.sources import tables
from railtally.util import attempt_name, commit_attempt, committed_attempts, materialize, scratch_path

FILES = "base_file string, version struct<file_time: timestamp_ntz, reissued: boolean, src_file: string>"
TOTALS = "src_file string, station string, NBRE_VALIDATION bigint"


def _in_force(files: DataFrame) -> DataFrame:
    """Per base file the version that arrived last; of equal arrivals the re-issued one."""
    return files.groupBy("base_file").agg(F.max("version").alias("version"))


def _delivered(rows: DataFrame) -> DataFrame:
    files = rows.groupBy("src_file").agg(F.max("file_time").alias("file_time"))
    named = files.withColumn("base_file", base_file_name(F.col("src_file")))
    version = F.struct("file_time", (F.col("src_file") != F.col("base_file")).alias("reissued"), "src_file")
    return named.select("base_file", version.alias("version"))


def _parts(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    paths = ["{}/{}".format(p, name) for p in committed_attempts(spark, store, "load").values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_file_totals(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: base_file, station, src_file (the version in force), NBRE_VALIDATION."""
    files = _in_force(_parts(spark, store, "files", FILES)).select("base_file", "version.src_file")
    totals = _parts(spark, store, "totals", TOTALS)
    return totals.join(files, "src_file").select("base_file", "station", "src_file", "NBRE_VALIDATION")


def load_files(rows: DataFrame, store: str) -> DataFrame:
    """Add delivered files (whole ones, raw validation rows) to the table and return it.

    Files that are stored already, or older than the version in force, change nothing.
    One load may run at a time.
    """
    spark = rows.sparkSession
    current = _in_force(_parts(spark, store, "files", FILES)).withColumnRenamed("version", "_stored")
    offered = _in_force(_delivered(rows)).join(current, "base_file", "left")
    newer = offered.where(F.col("_stored").isNull() | (F.col("version") > F.col("_stored"))).drop("_stored")
    loads = committed_attempts(spark, store, "load")
    name = attempt_name("load", max(loads, default=0) + 1)
    part = "{}/{}".format(store.rstrip("/"), name)
    files = materialize(newer, part + "/files")
    if files.isEmpty():
        return read_file_totals(spark, store)
    # Copies go before the join, so that a large file's lines stay spread over tasks.
    lines = rows.where(int_valid("nb_vald")).select("src_file", "line_no", "station", "nb_vald").distinct()
    kept = lines.join(files.select("version.src_file"), "src_file", "left_semi")
    totals = kept.groupBy("src_file", "station").agg(F.sum(parse_int("nb_vald")).alias("NBRE_VALIDATION"))
    totals.write.parquet(part + "/totals")
    commit_attempt(spark, store, name)
    return read_file_totals(spark, store)


def stored_file_versions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Totals per file and station after loading all first deliveries, then the corrections."""
    target = store or scratch_path(spark, "file-totals")
    rows = tables.validation_rows(spark, data_dir)
    corrected = F.col("src_file") != base_file_name(F.col("src_file"))
    load_files(rows.where(~corrected), target)
    return load_files(rows.where(corrected), target)


STORED_FILE_VERSIONS_SQL = f"""
WITH f AS (SELECT DISTINCT src_file, file_time, regexp_replace(src_file, '_v2(\\.csv)$', '\\1') AS base_file
           FROM validation_rows),
w AS (SELECT base_file, arg_max(src_file, (file_time, src_file <> base_file)) AS src_file FROM f GROUP BY base_file),
u AS (SELECT DISTINCT src_file, line_no, station, nb_vald FROM validation_rows
      WHERE {common.SQL_INT_VALID.format(c='nb_vald')})
SELECT base_file, station, src_file, CAST(sum(TRY_CAST(nb_vald AS INTEGER)) AS BIGINT) AS NBRE_VALIDATION
FROM u JOIN w USING (src_file) GROUP BY ALL
"""
