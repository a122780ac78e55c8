"""Data-quality checks: malformed, repeated, late and mismatched rows.

They make visible what the report silently does: which rows it drops, which
station names never match, which files were loaded twice or re-issued, and
where the traffic file and the lookup service disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.functions.text import station_name_key, town_name_key
from railtally.functions.validity import int_valid, parse_day, parse_int
from railtally.operators import cleaning
from railtally.operators.batching import numbered_keys, station_keys
from railtally.plans import common as C
from railtally.plans import reports
from railtally.sources import tables
from railtally.util import materialize, scratch_path, ship_package

_V = C.SQL_VALID_FACT
_IV = C.SQL_INT_VALID


def _written(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write ``df`` as its own Parquet table (a new folder) and return the stored rows."""
    target = path or scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose measure is empty or a 32-bit integer, the measure typed."""
    rows = tables.validation_rows(spark, data_dir)
    kept = cleaning.drop_malformed(rows, "nb_vald")
    return kept.select("src_file", "line_no", "station", "jour", "categorie_titre", "nb_vald")


DROP_MALFORMED_SQL = f"""
SELECT src_file, line_no, station, jour, categorie_titre, TRY_CAST(nb_vald AS INTEGER) AS nb_vald
FROM validation_rows WHERE {_IV.format(c='nb_vald')}
"""


def malformed_row_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The fact rows the report drops, with the reason, written to their own table."""
    rows = tables.validation_rows(spark, data_dir)
    bad = cleaning.malformed_rows(rows, "nb_vald").select("src_file", "line_no", "station", "nb_vald", "reason")
    return _written(bad, path, "quarantine")


MALFORMED_ROW_QUARANTINE_SQL = f"""
SELECT src_file, line_no, station, nb_vald,
       CASE WHEN regexp_full_match(nb_vald, '[+-]?[0-9]+') THEN 'out_of_range' ELSE 'not_integer' END AS reason
FROM validation_rows WHERE NOT {_IV.format(c='nb_vald')}
"""


def malformed_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows read, rows with a malformed measure, rows with none."""
    rows = tables.validation_rows(spark, data_dir)
    return rows.groupBy("src_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_read"),
        F.sum((~int_valid("nb_vald")).cast("int")).cast("bigint").alias("malformed_rows"),
        F.sum(F.col("nb_vald").isNull().cast("int")).cast("bigint").alias("null_rows"),
        F.min("file_time").alias("first_arrival"),
    )


MALFORMED_SUMMARY_BY_FILE_SQL = f"""
SELECT src_file, count(*) AS rows_read,
       CAST(sum(CASE WHEN NOT {_IV.format(c='nb_vald')} THEN 1 ELSE 0 END) AS BIGINT) AS malformed_rows,
       CAST(sum(CASE WHEN nb_vald IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_rows,
       min(file_time) AS first_arrival
FROM validation_rows GROUP BY src_file
"""


def dimension_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic rows rejected by the declared schema, naming the fields that fail."""
    traffic = tables.station_traffic(spark, data_dir)
    bad = cleaning.failing_fields(traffic, {"rang": 32, "traffic": 64, "arrondissement": 32})
    return bad.select("rang", "station", "traffic", "arrondissement", "failed")


DIMENSION_QUARANTINE_SQL = f"""
SELECT rang, station, traffic, arrondissement, failed FROM (
  SELECT *, concat_ws(',',
      CASE WHEN NOT {_IV.format(c='rang')} THEN 'rang' END,
      CASE WHEN NOT {C.SQL_BIGINT_VALID.format(c='traffic')} THEN 'traffic' END,
      CASE WHEN NOT {_IV.format(c='arrondissement')} THEN 'arrondissement' END) AS failed
  FROM station_traffic) WHERE failed <> ''
"""


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names on more than one traffic row, each extra row multiplying report rows."""
    traffic = tables.station_traffic(spark, data_dir)
    full_rows = traffic.groupBy(*traffic.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_station = full_rows.groupBy("station").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.countDistinct("reseau").cast("bigint").alias("n_networks"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
    )
    return per_station.where(F.col("n_rows") >= 2).select(
        "station", "n_rows", "n_networks", (F.col("n_rows") - F.col("_distinct")).alias("exact_repeats")
    )


DUPLICATE_DIMENSION_KEYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM station_traffic)
SELECT s.station, s.n_rows, s.n_networks, s.n_rows - c.n_distinct AS exact_repeats
FROM (SELECT station, count(*) AS n_rows, count(DISTINCT reseau) AS n_networks
      FROM station_traffic GROUP BY station) s
JOIN (SELECT station, count(*) AS n_distinct FROM d GROUP BY station) c
  ON s.station IS NOT DISTINCT FROM c.station
WHERE s.n_rows >= 2
"""


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station spellings that differ only by case, spacing or accents."""
    ship_package(spark)
    fact_names = (
        tables.validation_rows(spark, data_dir).where(F.col("station").isNotNull()).select("station").distinct()
    )
    traffic_names = (
        tables.station_traffic(spark, data_dir).where(F.col("station").isNotNull()).select("station").distinct()
    )
    names = fact_names.withColumn("in_fact", F.lit(True)).join(
        traffic_names.withColumn("in_traffic", F.lit(True)), "station", "full"
    )
    keyed = names.select(
        station_name_key(F.col("station")).alias("norm_name"),
        "station",
        F.coalesce("in_fact", F.lit(False)).alias("in_fact"),
        F.coalesce("in_traffic", F.lit(False)).alias("in_traffic"),
    )
    group_size = F.count(F.lit(1)).over(Window.partitionBy("norm_name"))
    return keyed.withColumn("_n", group_size).where(F.col("_n") >= 2).drop("_n")


def town_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Town spellings of the traffic file that differ only in form, with their row counts."""
    ship_package(spark)
    towns = (
        tables.station_traffic(spark, data_dir)
        .where(F.col("ville").isNotNull())
        .groupBy("ville")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )
    keyed = towns.select(town_name_key(F.col("ville")).alias("norm_ville"), "ville", "n_rows")
    group_size = F.count(F.lit(1)).over(Window.partitionBy("norm_ville"))
    return keyed.withColumn("_n", group_size).where(F.col("_n") >= 2).drop("_n")


def files_with_copies(rows: DataFrame) -> DataFrame:
    """The names (``_file``) of the files in which some line occurs more than once, stored as a table.

    The lines of a file are marked in the bits of one number per 64 lines, so a task
    holds and sends a small part of what a group per line would take.
    """
    line = F.expr("shiftleft(1L, cast(line_no & 63 AS int))")
    blocks = rows.groupBy("src_file", F.shiftright("line_no", 6)).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_count(F.bit_or(line)).alias("_lines")
    )
    # A line without a number is not marked: its file is looked at closely as well.
    found = blocks.where(F.col("_rows") > F.coalesce("_lines", F.lit(0))).select(F.col("src_file").alias("_file"))
    return materialize(found.distinct(), scratch_path(rows.sparkSession, "files-with-copies"))


def reloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files in which some line was loaded more than once."""
    rows = tables.validation_rows(spark, data_dir).select("src_file", "line_no")
    again = rows.join(files_with_copies(rows), F.col("src_file").eqNullSafe(F.col("_file")), "left_semi")
    lines = again.groupBy("src_file", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = lines.groupBy("src_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
        F.sum("_copies").cast("bigint").alias("total_rows"),
        F.max("_copies").cast("bigint").alias("max_copies"),
    )
    return per_file.where(F.col("max_copies") > 1)


RELOADED_FILES_SQL = """
WITH l AS (SELECT src_file, line_no, count(*) AS c FROM validation_rows GROUP BY 1, 2)
SELECT src_file, count(*) AS distinct_lines, CAST(sum(c) AS BIGINT) AS total_rows, max(c) AS max_copies
FROM l GROUP BY src_file HAVING max(c) > 1
"""


def deduplicated_rows(rows: DataFrame) -> DataFrame:
    """Each (src_file, line_no) once.

    Rows equal in (src_file, line_no) are copies, equal in every column, so a
    plain ``distinct`` keeps exactly one row per line; it plans as a hash
    aggregate with a map-side step, where keeping the first row per key would
    need a sort-based aggregate for the text columns.  Only files that hold
    copies go through it; the rows of all others stay where they are.
    """
    copied = F.col("src_file").eqNullSafe(F.col("_file"))
    files = files_with_copies(rows)
    return rows.join(files, copied, "left_anti").unionByName(rows.join(files, copied, "left_semi").distinct())


def dedupe_validation_rows(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Repeated loads removed, written as the deduplicated table."""
    return _written(deduplicated_rows(tables.validation_rows(spark, data_dir)), path, "deduplicated")


DEDUPE_VALIDATION_ROWS_SQL = "SELECT DISTINCT * FROM validation_rows"


def base_file_name(src_file):
    """The file name with a trailing ``_v2`` before ``.csv`` removed."""
    return F.regexp_replace(src_file, r"_v2(\.csv)$", "$1")


def latest_versions(rows: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Deduplicated rows of the latest version of each delivered file.

    The version of a base name with the greatest arrival time wins, a re-issued
    ``_v2`` file winning ties; its rows replace those of the file it corrects.
    Winners are chosen from one row per file of ``rows`` (repeated loads do
    not change a file's arrival time); the rows returned are those of ``kept``
    (by default ``rows``, else a filtered projection of them) in winning files,
    so they are filtered before the deduplicating shuffle.
    """
    files = rows.groupBy("src_file").agg(F.max("file_time").alias("_t"))
    ranked = files.withColumn("_base", base_file_name(F.col("src_file"))).withColumn(
        "_is_v2", (F.col("src_file") != F.col("_base")).cast("int")
    )
    w = Window.partitionBy("_base").orderBy(F.col("_t").desc(), F.col("_is_v2").desc(), F.col("src_file").desc())
    chosen = ranked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("src_file")
    # Stored as files, so Spark knows its real size when it picks the join.
    winners = materialize(chosen, scratch_path(rows.sparkSession, "file-versions"))
    if kept is None:
        return deduplicated_rows(rows).join(winners, "src_file", "left_semi")
    # Copies of a line are equal in every column.  Dropping them before the join keeps a
    # large file's rows spread over tasks.
    return kept.distinct().join(winners, "src_file", "left_semi")


def latest_version_totals(rows: DataFrame) -> DataFrame:
    """Per-station totals over the latest versions, repeated loads counted once."""
    kept = rows.where(int_valid("nb_vald")).select("src_file", "line_no", "station", "nb_vald")
    unique = latest_versions(rows, kept).withColumn("nb", parse_int("nb_vald"))
    return unique.groupBy(F.col("station").alias("STATION")).agg(
        F.sum("nb").cast("bigint").alias("NBRE_VALIDATION")
    )


def latest_file_version_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station totals after applying re-issued files and dropping repeated loads."""
    return latest_version_totals(tables.validation_rows(spark, data_dir))


LATEST_FILE_VERSION_TOTALS_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM validation_rows),
f AS (SELECT src_file, max(file_time) AS t, regexp_replace(src_file, '_v2(\\.csv)$', '\\1') AS base
      FROM u GROUP BY src_file),
w AS (SELECT src_file FROM (
        SELECT src_file, row_number() OVER (PARTITION BY base ORDER BY t DESC,
               CASE WHEN src_file <> base THEN 1 ELSE 0 END DESC, src_file DESC) AS r FROM f) WHERE r = 1)
SELECT station AS STATION, CAST(sum(TRY_CAST(nb_vald AS INTEGER)) AS BIGINT) AS NBRE_VALIDATION
FROM u WHERE src_file IN (SELECT src_file FROM w) AND {_IV.format(c='nb_vald')}
GROUP BY station
"""


def late_validation_rows(spark: SparkSession, data_dir: str, threshold: int = 2) -> DataFrame:
    """Validation lines that arrived more than ``threshold`` days after their day."""
    rows = tables.validation_rows(spark, data_dir).withColumn("day", parse_day("jour"))
    late = rows.where(F.col("day").isNotNull()).select(
        "src_file",
        "line_no",
        "station",
        "day",
        F.to_date("file_time").alias("arrival_date"),
    ).withColumn("days_late", F.datediff("arrival_date", "day").cast("int"))
    return late.where(F.col("days_late") > threshold).distinct()


LATE_VALIDATION_ROWS_SQL = f"""
SELECT DISTINCT src_file, line_no, station, day, arrival_date, days_late FROM (
  SELECT src_file, line_no, station, {C.SQL_DAY.format(c='jour')} AS day, CAST(file_time AS DATE) AS arrival_date,
         CAST(date_diff('day', {C.SQL_DAY.format(c='jour')}, CAST(file_time AS DATE)) AS INTEGER) AS days_late
  FROM validation_rows) WHERE day IS NOT NULL AND days_late > 2
"""


def feed_lateness_summary(spark: SparkSession, data_dir: str, threshold: int = 2) -> DataFrame:
    """Per delivery feed: valid lines, those over ``threshold`` days late, median and greatest delay.

    The feed is the part of a file's name before its delivery date.  A line loaded
    several times counts once.
    """
    rows = tables.validation_rows(spark, data_dir)
    files = files_with_copies(rows)
    valid = rows.where(int_valid("nb_vald")).withColumn("day", parse_day("jour")).where(F.col("day").isNotNull())
    delay = F.datediff(F.to_date("file_time"), "day").alias("delay")
    # Rows are counted per file and delay; only in files that hold copies each line is a group.
    line = F.when(F.col("_copied"), F.struct("line_no")).alias("line")
    marked = valid.join(files.withColumn("_copied", F.lit(True)), F.col("src_file").eqNullSafe(F.col("_file")), "left")
    per_delay = marked.groupBy("src_file", delay, line).agg(F.count(F.lit(1)).alias("n"))
    per_delay = per_delay.withColumn("n", F.when(F.col("line").isNull(), F.col("n")).otherwise(1))
    feed = F.regexp_replace("src_file", r"(?s)^(.*)_[0-9]{8}.*$", "$1")
    return per_delay.groupBy(feed.alias("feed")).agg(
        F.sum("n").cast("bigint").alias("valid_rows"),
        F.sum(F.when(F.col("delay") > threshold, F.col("n")).otherwise(0)).cast("bigint").alias("late_rows"),
        F.percentile("delay", F.lit(0.5), F.col("n")).cast("double").alias("median_delay"),
        F.max("delay").cast("int").alias("max_delay"),
    )


FEED_LATENESS_SUMMARY_SQL = f"""
WITH u AS (
  SELECT DISTINCT src_file, line_no, date_diff('day', {C.SQL_DAY.format(c='jour')}, CAST(file_time AS DATE)) AS delay
  FROM validation_rows WHERE {_IV.format(c='nb_vald')} AND {C.SQL_DAY.format(c='jour')} IS NOT NULL)
SELECT regexp_replace(src_file, '^(.*)_[0-9]{{8}}.*$', '\\1') AS feed, count(*) AS valid_rows,
       count(*) FILTER (delay > 2) AS late_rows, CAST(median(delay) AS DOUBLE) AS median_delay,
       CAST(max(delay) AS INTEGER) AS max_delay
FROM u GROUP BY 1
"""


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row checking the file report's totals against the valid fact rows.

    One aggregation over the station totals, each carrying how many traffic
    rows match it, gives every figure; no one-row tables are joined.
    """
    totals = reports.station_totals(reports.fact(spark, data_dir))
    attrs = cleaning.station_attributes(reports.dimension(spark, data_dir))
    matches = attrs.groupBy("STATION").agg(F.count(F.lit(1)).alias("_m"))
    joined = totals.join(matches, "STATION", "left").withColumn("_m", F.coalesce("_m", F.lit(0)))
    fan_out = F.greatest(F.col("_m"), F.lit(1))
    return joined.agg(
        F.sum("NBRE_VALIDATION").cast("bigint").alias("fact_total"),
        F.count(F.lit(1)).cast("bigint").alias("stations"),
        F.sum(fan_out).cast("bigint").alias("report_rows"),
        F.sum(F.col("NBRE_VALIDATION") * fan_out).cast("bigint").alias("report_total"),
        F.sum((F.col("_m") == 0).cast("int")).cast("bigint").alias("unmatched"),
        F.sum(F.col("NBRE_VALIDATION").isNull().cast("int")).cast("bigint").alias("null_totals"),
    )


REPORT_RECONCILIATION_SQL = f"""
WITH {_V}, {C.SQL_STATION_TOTALS},
a AS (SELECT station FROM station_traffic WHERE {_IV.format(c='arrondissement')}),
r AS (SELECT t.station, t.total, a.station AS matched FROM totals t LEFT JOIN a ON t.station = a.station)
SELECT (SELECT CAST(sum(nb) AS BIGINT) FROM valid) AS fact_total,
       (SELECT count(*) FROM totals) AS stations,
       (SELECT count(*) FROM r) AS report_rows,
       (SELECT CAST(sum(total) AS BIGINT) FROM r) AS report_total,
       (SELECT count(*) FROM totals t WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.station = t.station)) AS unmatched,
       (SELECT count(*) FROM totals WHERE total IS NULL) AS null_totals
"""


def unmatched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station totals that find no traffic row, the ones left without details."""
    totals = reports.station_totals(reports.fact(spark, data_dir))
    attrs = cleaning.station_attributes(reports.dimension(spark, data_dir)).select("STATION")
    return totals.join(attrs, "STATION", "left_anti")


UNMATCHED_STATIONS_SQL = f"""
WITH {_V}, {C.SQL_STATION_TOTALS}
SELECT station AS STATION, total AS NBRE_VALIDATION FROM totals t
WHERE NOT EXISTS (SELECT 1 FROM station_traffic s WHERE s.station = t.station AND {_IV.format(c='s.arrondissement')})
"""


def unvalidated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic-file stations for which no valid validation row exists."""
    candidates = C.networks(spark, data_dir)
    validated = C.valid_fact(spark, data_dir).select("station").distinct()
    return candidates.join(validated, "station", "left_anti")


UNVALIDATED_STATIONS_SQL = f"""
WITH {_V}, {C.SQL_NETWORKS}
SELECT station, reseau FROM networks n WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.station = n.station)
"""


def missing_registry_keys(spark: SparkSession, data_dir: str, batch_size: int = 10) -> DataFrame:
    """Station keys the stored registry lacks, numbered into request batches."""
    totals = reports.station_totals(reports.fact(spark, data_dir), "station", "nbreValidation")
    keys = station_keys(totals, "station")
    known = tables.station_records(spark, data_dir).select("station")
    missing = keys.join(known, "station", "left_anti")
    return numbered_keys(missing, "station", batch_size)


MISSING_REGISTRY_KEYS_SQL = f"""
WITH {_V}, k AS (SELECT DISTINCT station FROM valid WHERE station IS NOT NULL),
m AS (SELECT station FROM k WHERE station NOT IN (SELECT station FROM station_records WHERE station IS NOT NULL))
SELECT station, CAST((row_number() OVER (ORDER BY station) - 1) // 10 AS BIGINT) AS batch_id FROM m
"""


def duplicate_registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, network) pairs with several records in the lookup service."""
    records = tables.station_records(spark, data_dir)
    grouped = records.groupBy("station", "reseau").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.max_by("id", F.struct("updated_at", "id")).alias("latest_id"),
    )
    return grouped.where(F.col("n_records") >= 2)


DUPLICATE_REGISTRY_RECORDS_SQL = """
SELECT station, reseau, count(*) AS n_records, list_sort(list(id)) AS ids,
       arg_max(id, (updated_at, id)) AS latest_id
FROM station_records GROUP BY station, reseau HAVING count(*) >= 2
"""


def registry_vs_file_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-by-field differences between service records and traffic-file rows."""
    traffic = tables.station_traffic(spark, data_dir).where(
        int_valid("rang") & int_valid("arrondissement") & int_valid("traffic", 64)
    )
    file_side = traffic.select(
        "station",
        "reseau",
        F.col("ville").alias("f_ville"),
        parse_int("arrondissement").cast("string").alias("f_arr"),
        parse_int("traffic", 64).cast("string").alias("f_traffic"),
        F.concat_ws(",", *[F.col("correspondance{}".format(i)) for i in range(1, 6)]).alias("f_lines"),
    ).distinct()
    records = tables.station_records(spark, data_dir).select(
        "station",
        "reseau",
        F.col("ville").alias("r_ville"),
        F.col("arrondissement").cast("string").alias("r_arr"),
        F.col("traffic").cast("string").alias("r_traffic"),
        F.when(F.col("list_correspondance").isNotNull(), F.concat_ws(",", "list_correspondance")).alias("r_lines"),
    )
    pairs = file_side.join(records, ["station", "reseau"])
    fields = F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.col(f).alias("file_value"), F.col(r).alias("record_value"))
            for name, f, r in [
                ("ville", "f_ville", "r_ville"),
                ("arrondissement", "f_arr", "r_arr"),
                ("traffic", "f_traffic", "r_traffic"),
                ("lines", "f_lines", "r_lines"),
            ]
        ]
    )
    compared = pairs.select("station", "reseau", F.inline(fields))
    return compared.where(~F.col("file_value").eqNullSafe(F.col("record_value"))).distinct()


REGISTRY_VS_FILE_DIFFERENCES_SQL = f"""
WITH f AS (
  SELECT DISTINCT station, reseau, ville AS f_ville,
         CAST(TRY_CAST(arrondissement AS INTEGER) AS VARCHAR) AS f_arr,
         CAST(TRY_CAST(traffic AS BIGINT) AS VARCHAR) AS f_traffic,
         concat_ws(',', correspondance1, correspondance2, correspondance3, correspondance4, correspondance5) AS f_lines
  FROM station_traffic
  WHERE {_IV.format(c='rang')} AND {_IV.format(c='arrondissement')} AND {C.SQL_BIGINT_VALID.format(c='traffic')}),
r AS (
  SELECT station, reseau, ville AS r_ville, CAST(arrondissement AS VARCHAR) AS r_arr,
         CAST(traffic AS VARCHAR) AS r_traffic,
         CASE WHEN list_correspondance IS NOT NULL THEN array_to_string(list_correspondance, ',') END AS r_lines
  FROM station_records),
p AS (SELECT * FROM f JOIN r USING (station, reseau)),
c AS (
  SELECT station, reseau, 'ville' AS field, f_ville AS file_value, r_ville AS record_value FROM p
  UNION ALL SELECT station, reseau, 'arrondissement', f_arr, r_arr FROM p
  UNION ALL SELECT station, reseau, 'traffic', f_traffic, r_traffic FROM p
  UNION ALL SELECT station, reseau, 'lines', f_lines, r_lines FROM p)
SELECT DISTINCT * FROM c WHERE file_value IS DISTINCT FROM record_value
"""


STATION_NAME_VARIANTS_SQL = """
WITH f AS (SELECT DISTINCT station FROM validation_rows WHERE station IS NOT NULL),
t AS (SELECT DISTINCT station FROM station_traffic WHERE station IS NOT NULL),
n AS (SELECT coalesce(f.station, t.station) AS station, f.station IS NOT NULL AS in_fact, t.station IS NOT NULL AS in_traffic
      FROM f FULL OUTER JOIN t ON f.station = t.station),
k AS (SELECT upper(trim(regexp_replace(strip_accents(station), '\\s+', ' ', 'g'))) AS norm_name, station, in_fact, in_traffic FROM n)
SELECT norm_name, station, in_fact, in_traffic FROM k
WHERE norm_name IN (SELECT norm_name FROM k GROUP BY norm_name HAVING count(*) >= 2)
"""

TOWN_SPELLING_VARIANTS_SQL = """
WITH v AS (SELECT ville, count(*) AS n_rows FROM station_traffic WHERE ville IS NOT NULL GROUP BY ville),
k AS (SELECT lower(trim(regexp_replace(regexp_replace(replace(strip_accents(ville), '’', ''''), '[-‐‑]', ' ', 'g'),
                                       '\\s+', ' ', 'g'))) AS norm_ville, ville, n_rows FROM v)
SELECT norm_ville, ville, n_rows FROM k
WHERE norm_ville IN (SELECT norm_ville FROM k GROUP BY norm_ville HAVING count(*) >= 2)
"""
