"""The three report jobs and the report built from a stored registry.

Each job answers one question: how many tickets were validated at each station,
and what else is known about that station.  They differ only in where station
details come from:

* :func:`run_file_job` joins the yearly traffic-per-station file;
* :func:`run_lookup_job` asks the station lookup service, ten names per request,
  for flat record lists or for records wrapped in an envelope;
* :func:`registry_report` joins a stored copy of the service's records.

A job takes one directory holding its input files and receiving its outputs,
computes the report once (materialized), and publishes it in the layout chosen
by the directory (see :func:`railtally.sinks.csv.publish_outputs`).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from railtally import schemas
from railtally.operators import batching, cleaning, enrich, nested
from railtally.operators.aggregates import sum_by_station
from railtally.sinks.csv import publish_outputs
from railtally.sources import csv_files, lookup, tables
from railtally.operators.aggregates import row_count
from railtally.util import materialize

log = logging.getLogger(__name__)


def _log_count(what: str, df: DataFrame) -> None:
    """Log the number of rows of ``df``; the count runs only when INFO logging is on."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %d rows", what, row_count(df).first()[0])


def file_order() -> list[Column]:
    """Report order: station (binary, nulls first), ties broken on the other columns."""
    return [
        F.col(c).asc_nulls_first()
        for c in ("STATION", "RESEAU", "VILLE", "ARRONDISSEMENT", "NBRE_VALIDATION")
    ]


def lookup_order(record: StructType = schemas.RECORD) -> list[Column]:
    """Report order: station, then network and id where the records have them."""
    columns = [c for c in ("station", "reseau", "id") if c in record.names]
    return [F.col(c).asc_nulls_first() for c in (*columns, "nbreValidation")]


def station_totals(validations: DataFrame, key: str = "STATION", name: str = "NBRE_VALIDATION") -> DataFrame:
    """Totals per exact station over the rows kept by malformed-row removal."""
    totals = sum_by_station(cleaning.drop_malformed(validations, "NB_VALD"), "STATION", "NB_VALD", name)
    return totals.withColumnRenamed("STATION", key) if key != "STATION" else totals


def file_report(validations: DataFrame, stations: DataFrame) -> DataFrame:
    """Totals per station with network, town and district from the traffic file (unsorted).

    ``validations`` and ``stations`` carry the file-schema columns as text.
    """
    totals = station_totals(validations)
    attributes = cleaning.station_attributes(stations)
    return enrich.join_station_file(totals, attributes).select(schemas.FILE_REPORT_COLUMNS)


def sorted_file_report(validations: DataFrame, stations: DataFrame) -> DataFrame:
    return file_report(validations, stations).orderBy(*file_order())


def lookup_report(totals: DataFrame, records: DataFrame, record: StructType = schemas.RECORD) -> DataFrame:
    """Totals left-joined to service records, lists (such as lines) turned into JSON text.

    The columns are station, nbreValidation and the other fields of ``record``, in its order.
    """
    report = enrich.join_station_lookup(totals, records.select(record.names))
    for field in record.fields:
        if isinstance(field.dataType, ArrayType):
            report = enrich.correspondence_json(report, field.name)
    return report


def _input(directory: str, name: str) -> str:
    return "{}/{}".format(directory.rstrip("/"), name)


def run_file_job(spark: SparkSession, directory: str, layout: str | None = None) -> DataFrame:
    """Whole file job: read both files in ``directory``, report, publish, return the report."""
    validations = csv_files.read_validations_text(spark, _input(directory, schemas.VALIDATIONS_FILE))
    stations = csv_files.read_stations_text(spark, _input(directory, schemas.STATIONS_FILE))
    _log_count("station rows kept", cleaning.station_attributes(stations))
    report = materialize(sorted_file_report(validations, stations))
    publish_outputs(report, directory, file_order(), layout, materialized=True)
    return report


def lookup_requests(totals: DataFrame, batch_size: int = 10) -> DataFrame:
    """Request bodies for every non-null key of the totals, ``batch_size`` names each."""
    keys = batching.station_keys(totals, "station")
    return batching.request_bodies(batching.batch_keys(keys, "station", batch_size))


def fetched_records(fetched: DataFrame, envelope: bool, record: StructType = schemas.RECORD) -> DataFrame:
    """Typed records of live replies; fails on a reply that is not well-formed."""
    if envelope:
        return nested.flatten_lists(nested.envelope_lists_or_fail(fetched, record=record))
    return nested.flat_records_or_fail(fetched, record=record)


def run_lookup_job(
    spark: SparkSession,
    directory: str,
    url: str,
    *,
    envelope: bool = False,
    record: StructType = schemas.RECORD,
    token: str | None = None,
    headers: dict | None = None,
    transport: lookup.Transport | None = None,
    batch_size: int = 10,
    concurrency: int = 8,
    timeout: float = 10.0,
    max_attempts: int = 4,
    backoff: float = 0.5,
    layout: str | None = None,
) -> DataFrame:
    """Whole lookup job: totals from the validation file, details from the service.

    ``record`` names the fields of the service's records, ``station`` among them; the
    report carries them all.  The service is asked once per batch of names (null never sent) and a failed
    batch fails the job.  The totals and the replies are materialized so that
    the join, the two writes and the returned report never repeat a call.
    """
    if not url:
        raise ValueError("a lookup service URL is required")
    if "station" not in record.names:
        raise ValueError("the service's records need a field named station")
    validations = csv_files.read_validations_text(spark, _input(directory, schemas.VALIDATIONS_FILE))
    totals = materialize(station_totals(validations, "station", "nbreValidation"))
    fetched = lookup.fetch_replies(
        lookup_requests(totals, batch_size),
        url,
        token=token,
        headers=headers,
        transport=transport,
        concurrency=concurrency,
        timeout=timeout,
        max_attempts=max_attempts,
        backoff=backoff,
    )
    records = fetched_records(fetched, envelope, record)
    _log_count("station records fetched", records)
    report = materialize(lookup_report(totals, records, record).orderBy(*lookup_order(record)))
    publish_outputs(report, directory, lookup_order(record), layout, materialized=True)
    return report


def registry_report(validations: DataFrame, records: DataFrame) -> DataFrame:
    """The lookup report built from a stored copy of the service's records."""
    totals = station_totals(validations, "station", "nbreValidation")
    registry = records.withColumnRenamed("list_correspondance", "listCorrespondance")
    return lookup_report(totals, registry).orderBy(*lookup_order())


# Queries over the stored tables of a data folder.


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored validation rows under the fact file's column names."""
    return tables.validations_as_file(tables.validation_rows(spark, data_dir))


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored traffic rows under the dimension file's column names."""
    return tables.stations_as_file(tables.station_traffic(spark, data_dir))


def report_from_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup report built from the stored copy of the service's records."""
    return registry_report(fact(spark, data_dir), tables.station_records(spark, data_dir))


def file_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted file report computed from the stored tables."""
    return sorted_file_report(fact(spark, data_dir), dimension(spark, data_dir))


# DuckDB statements of the reports over the stored tables (views named as the tables).
_IV = "({c} IS NULL OR (regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS INTEGER) IS NOT NULL))"

FILE_REPORT_SQL = f"""
WITH t AS (SELECT station, CAST(sum(TRY_CAST(nb_vald AS INTEGER)) AS BIGINT) AS total
           FROM validation_rows WHERE {_IV.format(c='nb_vald')} GROUP BY station),
a AS (SELECT reseau, station, ville, TRY_CAST(arrondissement AS INTEGER) AS arrondissement
      FROM station_traffic WHERE {_IV.format(c='arrondissement')})
SELECT t.station AS STATION, t.total AS NBRE_VALIDATION, a.reseau AS RESEAU, a.ville AS VILLE,
       a.arrondissement AS ARRONDISSEMENT
FROM t LEFT JOIN a ON t.station = a.station
"""

REPORT_FROM_FILES_SQL = FILE_REPORT_SQL

LOOKUP_REPORT_SQL = """
WITH valid AS (SELECT * FROM validation_rows WHERE nb_vald IS NULL OR
  (regexp_full_match(nb_vald, '[+-]?[0-9]+') AND TRY_CAST(nb_vald AS INTEGER) IS NOT NULL)),
totals AS (SELECT station, CAST(sum(TRY_CAST(nb_vald AS INTEGER)) AS BIGINT) AS nbreValidation
           FROM valid GROUP BY station)
SELECT t.station, t.nbreValidation, r.arrondissement, r.id,
       CASE WHEN r.list_correspondance IS NULL THEN '{}'
            ELSE '{"listCorrespondance":' || CAST(to_json(r.list_correspondance) AS VARCHAR) || '}' END
         AS listCorrespondance,
       r.reseau, r.traffic, r.ville
FROM totals t LEFT JOIN station_records r ON t.station = r.station
"""

REPORT_FROM_REGISTRY_SQL = LOOKUP_REPORT_SQL
REPORT_FROM_FLAT_LOOKUP_SQL = LOOKUP_REPORT_SQL
REPORT_FROM_ENVELOPE_LOOKUP_SQL = LOOKUP_REPORT_SQL
