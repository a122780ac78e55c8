"""Readers for the stored tables of the validation feed and lookup service.

``validation_rows`` and ``station_traffic`` keep the CSV fields as raw text,
one column per field in file order, plus delivery metadata for the fact rows.
``station_records`` is what the lookup service holds and ``lookup_replies`` the
log of raw HTTP replies.  Reading Parquet lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally import schemas

VALIDATION_ROWS = "validation_rows"
STATION_TRAFFIC = "station_traffic"
STATION_RECORDS = "station_records"
LOOKUP_REPLIES = "lookup_replies"


def table_path(data_dir: str, name: str) -> str:
    return "{}/{}.parquet".format(data_dir.rstrip("/"), name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fact rows: src_file, line_no, file_time and the eight text fields."""
    return read_table(spark, data_dir, VALIDATION_ROWS)


def station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yearly traffic rows: the eleven text fields in file order."""
    return read_table(spark, data_dir, STATION_TRAFFIC)


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATION_RECORDS)


def lookup_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOOKUP_REPLIES)


def validations_as_file(rows: DataFrame) -> DataFrame:
    """The eight fact fields under their file-schema names (positional binding)."""
    raw = [c for c in rows.columns if c not in ("src_file", "line_no", "file_time")]
    return rows.select([F.col(src).alias(dst) for src, dst in zip(raw, schemas.VALIDATION_COLUMNS)])


def stations_as_file(rows: DataFrame) -> DataFrame:
    """The eleven dimension fields under their file-schema names (positional binding)."""
    return rows.select([F.col(src).alias(dst) for src, dst in zip(rows.columns, schemas.STATION_COLUMNS)])
