"""Lookup steps as queries over a data folder, and the positional scans.

The lookup functions take the service URL, token, headers, transport and the
fields of the service's records as parameters; the totals come from the stored validation rows of ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtally import schemas
from railtally.operators import cleaning, enrich, nested
from railtally.plans import reports
from railtally.sources import csv_files, lookup
from railtally.util import materialize


def scan_validations_files(spark: SparkSession, directory: str) -> DataFrame:
    """The fact file of ``directory`` typed by its declared schema, malformed rows dropped."""
    path = "{}/{}".format(directory.rstrip("/"), schemas.VALIDATIONS_FILE)
    return cleaning.typed_validations(csv_files.read_validations_text(spark, path))


def scan_stations_files(spark: SparkSession, directory: str) -> DataFrame:
    """The traffic file of ``directory`` typed by its declared schema, malformed rows dropped."""
    path = "{}/{}".format(directory.rstrip("/"), schemas.STATIONS_FILE)
    return cleaning.typed_stations(csv_files.read_stations_text(spark, path))


def _lookup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(reports.station_totals(reports.fact(spark, data_dir), "station", "nbreValidation"))


def _fetch(spark, data_dir, url, totals, batch_size, options) -> DataFrame:
    return lookup.fetch_replies(reports.lookup_requests(totals, batch_size), url, **options)


def lookup_flat(
    spark: SparkSession, data_dir: str, url: str, *, batch_size: int = 10, record: StructType = schemas.RECORD, **options
) -> DataFrame:
    """One row per record the flat endpoint returns for the batched station keys."""
    totals = _lookup_totals(spark, data_dir)
    fetched = _fetch(spark, data_dir, url, totals, batch_size, options)
    return nested.flat_records_or_fail(fetched, record=record)


def lookup_envelope(
    spark: SparkSession, data_dir: str, url: str, *, batch_size: int = 10, record: StructType = schemas.RECORD, **options
) -> DataFrame:
    """One row per request: ``batch_id`` and the envelope's typed record list."""
    totals = _lookup_totals(spark, data_dir)
    fetched = _fetch(spark, data_dir, url, totals, batch_size, options)
    return nested.envelope_lists_or_fail(fetched, record=record)


def join_station_lookup(
    spark: SparkSession, data_dir: str, url: str, *, batch_size: int = 10, record: StructType = schemas.RECORD, **options
) -> DataFrame:
    """Totals left-joined to the records fetched for those same stations (lists kept as arrays)."""
    totals = _lookup_totals(spark, data_dir)
    fetched = _fetch(spark, data_dir, url, totals, batch_size, options)
    return enrich.join_station_lookup(totals, nested.flat_records_or_fail(fetched, record=record))


_INT = "(regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS {t}) IS NOT NULL)"


def _valid(c: str, t: str = "INTEGER") -> str:
    return "({c} IS NULL OR {check})".format(c=c, check=_INT.format(c=c, t=t))


SCAN_VALIDATIONS_SQL = (
    "SELECT jour AS JOUR, TRY_CAST(code_stif_trns AS INTEGER) AS CODE_STIF_TRNS, "
    "TRY_CAST(code_stif_res AS INTEGER) AS CODE_STIF_RES, TRY_CAST(code_stif_arret AS INTEGER) AS CODE_STIF_ARRET, "
    "station AS STATION, TRY_CAST(id_refa_lda AS INTEGER) AS ID_REFA_LDA, categorie_titre AS CATEGORIE_TITRE, "
    "TRY_CAST(nb_vald AS INTEGER) AS NB_VALD FROM validation_rows WHERE "
    + " AND ".join(_valid(c) for c in ["code_stif_trns", "code_stif_res", "code_stif_arret", "id_refa_lda", "nb_vald"])
)

SCAN_STATIONS_SQL = (
    "SELECT TRY_CAST(rang AS INTEGER) AS RANG, reseau AS RESEAU, station AS STATION, "
    "TRY_CAST(traffic AS BIGINT) AS TRAFFIC, correspondance1 AS CORRESPONDANCE1, correspondance2 AS CORRESPONDANCE2, "
    "correspondance3 AS CORRESPONDANCE3, correspondance4 AS CORRESPONDANCE4, correspondance5 AS CORRESPONDANCE5, "
    "ville AS VILLE, TRY_CAST(arrondissement AS INTEGER) AS ARRONDISSEMENT FROM station_traffic WHERE "
    + " AND ".join([_valid("rang"), _valid("traffic", "BIGINT"), _valid("arrondissement")])
)

_SQL_TOTALS = (
    "WITH valid AS (SELECT * FROM validation_rows WHERE " + _valid("nb_vald") + "), "
    "totals AS (SELECT station, CAST(sum(TRY_CAST(nb_vald AS INTEGER)) AS BIGINT) AS nbreValidation "
    "FROM valid GROUP BY station), "
    "keys AS (SELECT station, CAST((row_number() OVER (ORDER BY station) - 1) // 10 AS BIGINT) AS batch_id "
    "FROM totals WHERE station IS NOT NULL)"
)

LOOKUP_FLAT_SQL = (
    _SQL_TOTALS
    + " SELECT r.arrondissement, r.id, r.list_correspondance AS listCorrespondance, r.reseau, r.station, "
    "r.traffic, r.ville FROM station_records r JOIN keys k ON r.station = k.station"
)

LOOKUP_ENVELOPE_SQL = (
    _SQL_TOTALS
    + " SELECT k.batch_id, list_filter(list({'arrondissement': r.arrondissement, 'id': r.id, "
    "'listCorrespondance': r.list_correspondance, 'reseau': r.reseau, 'station': r.station, "
    "'traffic': r.traffic, 'ville': r.ville} ORDER BY r.id), lambda x: x.id IS NOT NULL) AS trafficsStationBean "
    "FROM keys k LEFT JOIN station_records r ON r.station = k.station GROUP BY k.batch_id"
)

JOIN_STATION_LOOKUP_SQL = (
    _SQL_TOTALS
    + " SELECT t.station, t.nbreValidation, r.arrondissement, r.id, r.list_correspondance AS listCorrespondance, "
    "r.reseau, r.traffic, r.ville FROM totals t LEFT JOIN station_records r ON t.station = r.station"
)
