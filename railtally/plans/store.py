"""Jobs that keep results in stored tables and update them in place.

* :func:`refresh_file_report` adds only newly arrived validation files to
  stored station totals and re-enriches the report;
* :func:`merge_registry` upserts the lookup service's latest records into a
  station dimension keyed by station and network;
* :func:`upsert_station_records` keeps the latest returned version of every
  station record by id.

Every update writes a new version folder (see :mod:`railtally.sinks.store`);
a version only counts once its last part is written, so an interrupted run
leaves the previous state intact, a rerun with nothing new changes nothing, and
no folder is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.validity import int_valid, parse_int
from railtally.operators import cleaning, enrich, nested
from railtally.plans import replies, reports
from railtally.sinks.store import VersionedTable
from railtally.sources import tables
from railtally.util import attempt_name, commit_attempt, committed_attempts, scratch_path


def add_totals(current: DataFrame, increment: DataFrame, key: str, value: str) -> DataFrame:
    """Merge two per-key totals; null keys match each other and null plus n is n."""
    a = current.select(F.col(key).alias("_k"), F.col(value).alias("_a"))
    b = increment.select(F.col(key).alias("_k2"), F.col(value).alias("_b"))
    joined = a.join(b, a["_k"].eqNullSafe(b["_k2"]), "full")
    total = F.when(F.col("_a").isNull() & F.col("_b").isNull(), F.lit(None)).otherwise(
        F.coalesce("_a", F.lit(0)) + F.coalesce("_b", F.lit(0))
    )
    return joined.select(F.coalesce("_k", "_k2").alias(key), total.cast("bigint").alias(value))


def refresh_file_report(
    spark: SparkSession,
    rows: DataFrame,
    stations: DataFrame,
    store: str,
    until=None,
) -> DataFrame:
    """One refresh run: add files that arrived after the last run, then re-enrich.

    ``rows`` are raw validation rows with their arrival time ``file_time``;
    ``stations`` the traffic file's text columns.  Files with ``file_time`` after
    the recorded one (and not after ``until``, when given) are added.  The
    version holds the totals, the report and the newest processed arrival time,
    written in that order; it counts once all are written and committed.
    """
    root = store.rstrip("/")
    versions = committed_attempts(spark, root, "v")
    last_version = max(versions) if versions else 0
    # Arrival times stay timestamp_ntz and cross the driver as text, so no time
    # zone ever applies to them.
    last_time = None
    if last_version:
        progress = spark.read.parquet(versions[last_version] + "/progress")
        last_time = progress.select(F.col("last_file_time").cast("string")).first()[0]
    new = rows
    if last_time is not None:
        new = new.where(F.col("file_time") > F.lit(last_time).cast("timestamp_ntz"))
    if until is not None:
        new = new.where(F.col("file_time") <= F.lit(str(until)).cast("timestamp_ntz"))
    newest = new.agg(F.max("file_time").cast("string")).first()[0]
    if newest is None:
        if not last_version:
            return spark.createDataFrame([], ", ".join(
                "{} {}".format(c, t) for c, t in zip(schemas.FILE_REPORT_COLUMNS, ["string", "bigint", "string", "string", "int"])
            ))
        return spark.read.parquet(versions[last_version] + "/report")
    increment = reports.station_totals(tables.validations_as_file(new))
    if last_version:
        current = spark.read.parquet(versions[last_version] + "/totals")
        totals = add_totals(current, increment, "STATION", "NBRE_VALIDATION")
    else:
        totals = increment
    name = attempt_name("v", last_version + 1)
    base = "{}/{}".format(root, name)
    totals.write.mode("errorifexists").parquet(base + "/totals")
    stored = spark.read.parquet(base + "/totals")
    report = enrich.join_station_file(stored, cleaning.station_attributes(stations)).select(
        schemas.FILE_REPORT_COLUMNS
    )
    report.write.mode("errorifexists").parquet(base + "/report")
    progress = spark.createDataFrame([(newest,)], "last_file_time string")
    progress.select(F.col("last_file_time").cast("timestamp_ntz")).write.mode("errorifexists").parquet(
        base + "/progress"
    )
    commit_attempt(spark, root, name)
    return spark.read.parquet(base + "/report")


def dimension_base(traffic: DataFrame) -> DataFrame:
    """Distinct typed (station, reseau, ville, arrondissement, traffic) of usable traffic rows."""
    usable = traffic.where(int_valid("arrondissement") & int_valid("traffic", 64))
    return usable.select(
        "station",
        "reseau",
        "ville",
        parse_int("arrondissement").alias("arrondissement"),
        parse_int("traffic", 64).alias("traffic"),
        F.lit(None).cast("bigint").alias("source_id"),
    ).distinct()


def latest_registry(records: DataFrame) -> DataFrame:
    """Per exact (station, reseau) the record with the greatest updated_at, then id."""
    fields = ["id", "ville", "arrondissement", "traffic"]
    latest = records.groupBy("station", "reseau").agg(
        F.max_by(F.struct(*fields), F.struct("updated_at", "id")).alias("_r")
    )
    return latest.select("station", "reseau", *[F.col("_r." + f).alias(f) for f in fields])


def merge_into_dimension(dimension: DataFrame, source: DataFrame) -> DataFrame:
    """MERGE: matched rows take the source's details, new sources are inserted, others stay."""
    keys = ["station", "reseau"]
    src = source.select(
        *keys,
        F.col("ville").alias("_s_ville"),
        F.col("arrondissement").cast("int").alias("_s_arr"),
        F.col("traffic").cast("bigint").alias("_s_traffic"),
        F.col("id").alias("_s_id"),
    )
    matched = dimension.join(src, keys).select(
        *keys,
        F.col("_s_ville").alias("ville"),
        F.col("_s_arr").alias("arrondissement"),
        F.col("_s_traffic").alias("traffic"),
        F.col("_s_id").alias("source_id"),
    )
    kept = dimension.join(src.select(*keys), keys, "left_anti")
    inserted = src.join(dimension.select(*keys), keys, "left_anti").select(
        *keys,
        F.col("_s_ville").alias("ville"),
        F.col("_s_arr").alias("arrondissement"),
        F.col("_s_traffic").alias("traffic"),
        F.col("_s_id").alias("source_id"),
    )
    return matched.unionByName(kept).unionByName(inserted)


def merge_registry(spark: SparkSession, store: str, traffic: DataFrame, records: DataFrame) -> DataFrame:
    """Merge the latest registry records into the stored dimension (created from the traffic rows)."""
    table = VersionedTable(spark, store)
    current = table.read()
    if current is None:
        current = table.commit(dimension_base(traffic))
    return table.commit(merge_into_dimension(current, latest_registry(records)))


def merge_registry_into_dimension(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The station dimension after merging the service's latest records into it."""
    target = store or scratch_path(spark, "dimension")
    return merge_registry(
        spark, target, tables.station_traffic(spark, data_dir), tables.station_records(spark, data_dir)
    )


RECORD_COLUMNS = ["id", "station", "reseau", "ville", "arrondissement", "traffic", "listCorrespondance", "received_at"]


def newest_records(records: DataFrame) -> DataFrame:
    """One row per non-null id: the record from the latest reply (received_at, then reply_id)."""
    values = [c for c in RECORD_COLUMNS if c != "id"] + ["reply_id"]
    latest = records.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*values), F.struct("received_at", "reply_id")).alias("_r")
    )
    return latest.select("id", *[F.col("_r." + v).alias(v) for v in values])


def upsert_station_records(spark: SparkSession, store: str, records: DataFrame) -> DataFrame:
    """Upsert records (with ``received_at`` and ``reply_id``) by id into the stored registry."""
    table = VersionedTable(spark, store)
    current = table.read()
    combined = records.select(*RECORD_COLUMNS, "reply_id")
    if current is not None:
        combined = current.unionByName(combined)
    return table.commit(newest_records(combined))


def latest_station_records(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The registry built from recorded replies, upserted by id into a stored table."""
    replies = tables.lookup_replies(spark, data_dir)
    records = nested.reply_records(replies, ["reply_id", "received_at"])
    stored = upsert_station_records(spark, store or scratch_path(spark, "registry"), records)
    return stored.select(*RECORD_COLUMNS)


LATEST_REGISTRY_COLUMNS = RECORD_COLUMNS


MERGE_REGISTRY_INTO_DIMENSION_SQL = """
WITH base AS (
  SELECT DISTINCT station, reseau, ville, TRY_CAST(arrondissement AS INTEGER) AS arrondissement,
         TRY_CAST(traffic AS BIGINT) AS traffic
  FROM station_traffic
  WHERE (arrondissement IS NULL OR (regexp_full_match(arrondissement, '[+-]?[0-9]+')
                                    AND TRY_CAST(arrondissement AS INTEGER) IS NOT NULL))
    AND (traffic IS NULL OR (regexp_full_match(traffic, '[+-]?[0-9]+') AND TRY_CAST(traffic AS BIGINT) IS NOT NULL))),
src AS (
  SELECT station, reseau, arg_max(id, (updated_at, id)) AS id FROM station_records GROUP BY station, reseau),
s AS (SELECT r.station, r.reseau, r.ville, CAST(r.arrondissement AS INTEGER) AS arrondissement, r.traffic, r.id
      FROM station_records r JOIN src USING (id))
SELECT b.station, b.reseau, s.ville, s.arrondissement, s.traffic, s.id AS source_id
FROM base b JOIN s ON b.station = s.station AND b.reseau = s.reseau
UNION ALL
SELECT b.station, b.reseau, b.ville, b.arrondissement, b.traffic, CAST(NULL AS BIGINT)
FROM base b WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.station = b.station AND s.reseau = b.reseau)
UNION ALL
SELECT s.station, s.reseau, s.ville, s.arrondissement, s.traffic, s.id
FROM s WHERE NOT EXISTS (SELECT 1 FROM base b WHERE s.station = b.station AND s.reseau = b.reseau)
"""


LATEST_STATION_RECORDS_SQL = replies.SQL_REPLY_PRELUDE + """
, latest AS (
  SELECT id, arg_max({'station': station, 'reseau': reseau, 'ville': ville, 'arrondissement': arrondissement,
                      'traffic': traffic, 'listCorrespondance': listCorrespondance, 'received_at': received_at},
                     (received_at, reply_id)) AS r
  FROM records WHERE id IS NOT NULL GROUP BY id)
SELECT id, r.station, r.reseau, r.ville, r.arrondissement, r.traffic, r.listCorrespondance, r.received_at FROM latest
"""

INCREMENTAL_REPORT_REFRESH_SQL = reports.FILE_REPORT_SQL


def report_changes(spark: SparkSession, store: str) -> DataFrame:
    """Stations whose total changed between the two newest versions of a refreshed report.

    Compares the stored per-station totals of the latest refresh with those of
    the one before it (null station its own group, nulls matching); a station
    new in the latest version has a null ``previous_total``.
    """
    versions = committed_attempts(spark, store.rstrip("/"), "v")
    schema = "STATION string, previous_total bigint, total bigint, change bigint"
    if not versions:
        return spark.createDataFrame([], schema)
    newest = sorted(versions)[-1]
    now = spark.read.parquet(versions[newest] + "/totals").select(
        F.col("STATION").alias("_k"), F.col("NBRE_VALIDATION").alias("total")
    )
    if len(versions) == 1:
        before = spark.createDataFrame([], "_k2 string, previous_total bigint")
    else:
        before = spark.read.parquet(versions[sorted(versions)[-2]] + "/totals").select(
            F.col("STATION").alias("_k2"), F.col("NBRE_VALIDATION").alias("previous_total")
        )
    joined = now.join(before, now["_k"].eqNullSafe(before["_k2"]), "full")
    changed = joined.where(~F.col("total").eqNullSafe(F.col("previous_total")))
    change = F.when(
        F.col("total").isNotNull() | F.col("previous_total").isNotNull(),
        F.coalesce("total", F.lit(0)) - F.coalesce("previous_total", F.lit(0)),
    )
    return changed.select(
        F.coalesce("_k", "_k2").alias("STATION"), "previous_total", "total", change.cast("bigint").alias("change")
    )
