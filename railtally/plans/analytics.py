"""Validation totals sliced by day, network, month, category, town, district and line.

Each function takes the session and a data folder and returns a DataFrame; the
``*_SQL`` constant beside it states the same result in DuckDB SQL over the
tables registered as views, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally import schemas
from railtally.functions.validity import int_valid, is_int_text, parse_int
from railtally.operators.ordering import first_rows, with_group_positions
from railtally.plans import common as C
from railtally.sources import tables

_V = C.SQL_VALID_FACT
_D = C.SQL_DATED_FACT
_N = C.SQL_NETWORKS
_IV = C.SQL_INT_VALID


def daily_station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total validations per station and calendar day."""
    return C.daily_totals(C.valid_fact(spark, data_dir))


DAILY_STATION_TOTALS_SQL = f"""
WITH {_V}, {_D}
SELECT station, day, CAST(sum(nb) AS BIGINT) AS total, count(*) AS rows
FROM dated WHERE day IS NOT NULL GROUP BY station, day
"""


def _network_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (station, day) totals paired with every network of the station, else null."""
    per_day = C.daily_totals(C.valid_fact(spark, data_dir))
    return per_day.join(C.networks(spark, data_dir), "station", "left")


def network_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total validations per network and day, the network taken from the traffic file."""
    return _network_daily(spark, data_dir).groupBy("reseau", "day").agg(
        F.sum("total").cast("bigint").alias("total")
    )


NETWORK_DAILY_TOTALS_SQL = f"""
WITH {_V}, {_D}, {_N}
SELECT n.reseau, d.day, CAST(sum(d.nb) AS BIGINT) AS total
FROM dated d LEFT JOIN networks n ON d.station = n.station
WHERE d.day IS NOT NULL GROUP BY n.reseau, d.day
"""


def monthly_totals_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total validations and distinct stations per network and month (YYYY-MM)."""
    days = C.daily_totals(C.valid_fact(spark, data_dir)).withColumn("month", F.date_format("day", "yyyy-MM"))
    per_month = days.groupBy("station", "month").agg(F.sum("total").cast("bigint").alias("total"))
    paired = per_month.join(C.networks(spark, data_dir), "station", "left")
    return paired.groupBy("reseau", "month").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.countDistinct("station").cast("bigint").alias("stations"),
    )


MONTHLY_TOTALS_BY_NETWORK_SQL = f"""
WITH {_V}, {_D}, {_N}
SELECT n.reseau, strftime(d.day, '%Y-%m') AS month, CAST(sum(d.nb) AS BIGINT) AS total,
       count(DISTINCT d.station) AS stations
FROM dated d LEFT JOIN networks n ON d.station = n.station
WHERE d.day IS NOT NULL GROUP BY 1, 2
"""


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total validations and rows per exact ticket category (null a group)."""
    return C.valid_fact(spark, data_dir).groupBy("categorie_titre").agg(
        F.sum("nb").cast("bigint").alias("total"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )


CATEGORY_TOTALS_SQL = f"""
WITH {_V}
SELECT categorie_titre, CAST(sum(nb) AS BIGINT) AS total, count(*) AS rows
FROM valid GROUP BY categorie_titre
"""


def _pivot_name(category: str) -> str:
    return category.lower().replace(" ", "_")


def station_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station with its total in each ticket category as a column.

    Conditional sums keep it one aggregation with a map-side partial step; the
    last column takes every other spelling, null included.
    """
    cat = F.col("categorie_titre")
    known = [F.sum(F.when(cat == c, F.col("nb"))).cast("bigint").alias(_pivot_name(c)) for c in schemas.TICKET_CATEGORIES]
    other = F.sum(
        F.when(cat.isNull() | ~cat.isin(*schemas.TICKET_CATEGORIES), F.col("nb"))
    ).cast("bigint").alias("other_category")
    return C.valid_fact(spark, data_dir).groupBy("station").agg(*known, other)


STATION_CATEGORY_PIVOT_SQL = (
    f"WITH {_V} SELECT station, "
    + ", ".join(
        f"CAST(sum(CASE WHEN categorie_titre = '{c}' THEN nb END) AS BIGINT) AS {_pivot_name(c)}"
        for c in schemas.TICKET_CATEGORIES
    )
    + ", CAST(sum(CASE WHEN categorie_titre IS NULL OR categorie_titre NOT IN ("
    + ", ".join(f"'{c}'" for c in schemas.TICKET_CATEGORIES)
    + ") THEN nb END) AS BIGINT) AS other_category FROM valid GROUP BY station"
)


def category_share_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each ticket category in each station's validations."""
    per_cat = C.valid_fact(spark, data_dir).groupBy("station", "categorie_titre").agg(
        F.sum("nb").cast("bigint").alias("total")
    )
    station_sum = F.sum("total").over(Window.partitionBy("station"))
    share = F.when(station_sum != 0, F.col("total") / station_sum)
    return per_cat.select("station", "categorie_titre", "total", share.cast("double").alias("share"))


CATEGORY_SHARE_BY_STATION_SQL = f"""
WITH {_V}, c AS (
  SELECT station, categorie_titre, CAST(sum(nb) AS BIGINT) AS total FROM valid GROUP BY 1, 2)
SELECT station, categorie_titre, total,
       CASE WHEN sum(total) OVER (PARTITION BY station) <> 0
            THEN total / sum(total) OVER (PARTITION BY station) END AS share
FROM c
"""


def weekday_profile_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily total per station and weekday (1 = Monday .. 7 = Sunday)."""
    days = C.daily_totals(C.valid_fact(spark, data_dir)).where(F.col("total").isNotNull())
    return (
        days.withColumn("weekday", (F.weekday("day") + 1).cast("int"))
        .groupBy("station", "weekday")
        .agg(F.count(F.lit(1)).cast("bigint").alias("days"), F.avg("total").alias("avg_total"))
    )


WEEKDAY_PROFILE_BY_STATION_SQL = f"""
WITH {_V}, {_D}, d AS (
  SELECT station, day, sum(nb) AS total FROM dated WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT station, CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS days, avg(total) AS avg_total
FROM d WHERE total IS NOT NULL GROUP BY 1, 2
"""


def _named_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = C.station_totals(C.valid_fact(spark, data_dir))
    return totals.where(F.col("station").isNotNull())


def top_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most validations, ranked 1..k."""
    totals = _named_totals(spark, data_dir).where(F.col("total").isNotNull())
    ranked = first_rows(totals, [F.col("total").desc(), F.col("station").asc()], k, name="rank")
    return ranked.select(F.col("rank").cast("int"), "station", "total")


TOP_STATIONS_SQL = f"""
WITH {_V}, {C.SQL_STATION_TOTALS}
SELECT CAST(row_number() OVER (ORDER BY total DESC, station) AS INTEGER) AS rank, station, total
FROM totals WHERE station IS NOT NULL AND total IS NOT NULL
ORDER BY total DESC, station LIMIT 10
"""


def top_stations_per_network(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest stations of each network.

    ``row_number() <= k`` over a window lets Spark plan a per-task group limit
    before the shuffle, so each network moves at most ``k`` rows per task.
    """
    totals = _named_totals(spark, data_dir).where(F.col("total").isNotNull())
    paired = totals.join(C.networks(spark, data_dir), "station")
    w = Window.partitionBy("reseau").orderBy(F.col("total").desc(), F.col("station").asc())
    ranked = paired.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("reseau", F.col("rank").cast("int"), "station", "total")


TOP_STATIONS_PER_NETWORK_SQL = f"""
WITH {_V}, {C.SQL_STATION_TOTALS}, {_N}, r AS (
  SELECT n.reseau, t.station, t.total,
         row_number() OVER (PARTITION BY n.reseau ORDER BY t.total DESC, t.station) AS rank
  FROM totals t JOIN networks n ON t.station = n.station
  WHERE t.station IS NOT NULL AND t.total IS NOT NULL)
SELECT reseau, CAST(rank AS INTEGER) AS rank, station, total FROM r WHERE rank <= 5
"""


def _totals_by_pair(spark: SparkSession, data_dir: str, pairs: DataFrame, key: str) -> DataFrame:
    joined = _named_totals(spark, data_dir).join(pairs, "station")
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("stations"), F.sum("total").cast("bigint").alias("total")
    )


def town_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total validations per town (exact spelling) of the traffic file."""
    towns = C.paired_traffic(spark, data_dir).select("station", "ville").distinct()
    return _totals_by_pair(spark, data_dir, towns, "ville").select("ville", "stations", "total")


TOWN_TOTALS_SQL = f"""
WITH {_V}, {C.SQL_STATION_TOTALS}, towns AS (
  SELECT DISTINCT station, ville FROM station_traffic WHERE {_IV.format(c='arrondissement')})
SELECT w.ville, count(*) AS stations, CAST(sum(t.total) AS BIGINT) AS total
FROM totals t JOIN towns w ON t.station = w.station
WHERE t.station IS NOT NULL GROUP BY w.ville
"""


def district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total validations per district of the central town."""
    traffic = C.traffic_rows(spark, data_dir).where(is_int_text("arrondissement"))
    districts = traffic.select("station", parse_int("arrondissement").alias("arrondissement")).distinct()
    return _totals_by_pair(spark, data_dir, districts, "arrondissement").select(
        "arrondissement", "stations", "total"
    )


DISTRICT_TOTALS_SQL = f"""
WITH {_V}, {C.SQL_STATION_TOTALS}, districts AS (
  SELECT DISTINCT station, TRY_CAST(arrondissement AS INTEGER) AS arrondissement FROM station_traffic
  WHERE arrondissement IS NOT NULL AND {_IV.format(c='arrondissement')})
SELECT d.arrondissement, count(*) AS stations, CAST(sum(t.total) AS BIGINT) AS total
FROM totals t JOIN districts d ON t.station = d.station
WHERE t.station IS NOT NULL GROUP BY d.arrondissement
"""

_SQL_LINES = (
    "lines AS (SELECT DISTINCT station, line FROM (SELECT station, unnest([correspondance1, correspondance2, "
    "correspondance3, correspondance4, correspondance5]) AS line FROM station_traffic WHERE "
    + _IV.format(c="arrondissement")
    + ") WHERE line IS NOT NULL)"
)


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validations and stations per line, each station's total credited to every line serving it."""
    lines = C.station_lines(C.paired_traffic(spark, data_dir))
    joined = lines.join(_named_totals(spark, data_dir), "station", "left")
    return joined.groupBy("line").agg(
        F.count(F.lit(1)).cast("bigint").alias("stations"), F.sum("total").cast("bigint").alias("total")
    )


LINE_TOTALS_SQL = f"""
WITH {_V}, {C.SQL_STATION_TOTALS}, {_SQL_LINES}
SELECT l.line, count(*) AS stations, CAST(sum(t.total) AS BIGINT) AS total
FROM lines l LEFT JOIN totals t ON l.station = t.station GROUP BY l.line
"""


def interchange_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations served by two or more lines, with their sorted lines and totals."""
    lines = C.station_lines(C.paired_traffic(spark, data_dir))
    per_station = lines.groupBy("station").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    many = per_station.where(F.size("lines") >= 2)
    joined = many.join(_named_totals(spark, data_dir), "station", "left")
    return joined.select("station", F.size("lines").cast("int").alias("n_lines"), "lines", "total")


INTERCHANGE_STATIONS_SQL = f"""
WITH {_V}, {C.SQL_STATION_TOTALS}, {_SQL_LINES}, s AS (
  SELECT station, list_sort(list(line)) AS lines FROM lines GROUP BY station HAVING count(*) >= 2)
SELECT s.station, CAST(len(s.lines) AS INTEGER) AS n_lines, s.lines, t.total
FROM s LEFT JOIN totals t ON s.station = t.station
"""


def validations_per_annual_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's half-year validations against its yearly traffic figure."""
    traffic = C.traffic_rows(spark, data_dir).where(
        is_int_text("traffic", 64) & int_valid("arrondissement")
    )
    pairs = traffic.select("station", "reseau", parse_int("traffic", 64).alias("traffic")).distinct()
    annual = pairs.groupBy("station").agg(F.sum("traffic").cast("bigint").alias("annual_traffic"))
    totals = _named_totals(spark, data_dir).where(F.col("total").isNotNull())
    joined = totals.join(annual, "station")
    ratio = F.when(F.col("annual_traffic") != 0, F.col("total") / F.col("annual_traffic"))
    return joined.select("station", "total", "annual_traffic", ratio.cast("double").alias("ratio"))


VALIDATIONS_PER_ANNUAL_TRAFFIC_SQL = f"""
WITH {_V}, {C.SQL_STATION_TOTALS}, p AS (
  SELECT DISTINCT station, reseau, TRY_CAST(traffic AS BIGINT) AS traffic FROM station_traffic
  WHERE traffic IS NOT NULL AND {C.SQL_BIGINT_VALID.format(c='traffic')} AND {_IV.format(c='arrondissement')}),
a AS (SELECT station, CAST(sum(traffic) AS BIGINT) AS annual_traffic FROM p GROUP BY station)
SELECT t.station, t.total, a.annual_traffic,
       CASE WHEN a.annual_traffic <> 0 THEN t.total / a.annual_traffic END AS ratio
FROM totals t JOIN a ON t.station = a.station
WHERE t.station IS NOT NULL AND t.total IS NOT NULL
"""


def rolling_7day_station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, validations over the seven calendar days ending that day.

    The window is partitioned by station over per-day totals, so a partition
    holds one row per reported day of one station.
    """
    days = C.daily_totals(C.valid_fact(spark, data_dir))
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01"))
    w = Window.partitionBy("station").orderBy(day_number).rangeBetween(-6, 0)
    return days.select(
        "station",
        "day",
        F.sum("total").over(w).cast("bigint").alias("total_7d"),
        F.count("total").over(w).cast("int").alias("days_7d"),
    )


ROLLING_7DAY_STATION_TOTALS_SQL = f"""
WITH {_V}, {_D}, d AS (
  SELECT station, day, CAST(sum(nb) AS BIGINT) AS total FROM dated WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT a.station, a.day, CAST(sum(b.total) AS BIGINT) AS total_7d, CAST(count(b.total) AS INTEGER) AS days_7d
FROM d a JOIN d b ON a.station IS NOT DISTINCT FROM b.station
  AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.station, a.day
"""


def day_over_day_change_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each network's daily total against the previous calendar day."""
    daily = network_daily_totals(spark, data_dir)
    own = Window.partitionBy("reseau").orderBy("day")
    follows = F.lag("day").over(own) == F.date_sub("day", 1)
    changes = daily.withColumn("prev_total", F.when(follows, F.lag("total").over(own)))
    return changes.select(
        "reseau", "day", "total", "prev_total", (F.col("total") - F.col("prev_total")).alias("change")
    )


DAY_OVER_DAY_CHANGE_NETWORK_SQL = f"""
WITH {_V}, {_D}, {_N}, t AS (
  SELECT n.reseau, d.day, CAST(sum(d.nb) AS BIGINT) AS total
  FROM dated d LEFT JOIN networks n ON d.station = n.station
  WHERE d.day IS NOT NULL GROUP BY n.reseau, d.day)
SELECT a.reseau, a.day, a.total, b.total AS prev_total, a.total - b.total AS change
FROM t a LEFT JOIN t b ON a.reseau IS NOT DISTINCT FROM b.reseau AND b.day = a.day - INTERVAL 1 DAY
"""


def missing_days_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reported day of each station and the days missing in between."""
    days = C.daily_totals(C.valid_fact(spark, data_dir)).where(F.col("station").isNotNull()).select("station", "day")
    span = days.groupBy("station").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("bigint").alias("days_present"),
    )
    missing = F.datediff("last_day", "first_day") + 1 - F.col("days_present")
    return span.withColumn("missing_days", missing.cast("bigint"))


MISSING_DAYS_PER_STATION_SQL = f"""
WITH {_V}, {_D}
SELECT station, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_present,
       CAST(date_diff('day', min(day), max(day)) + 1 - count(DISTINCT day) AS BIGINT) AS missing_days
FROM dated WHERE day IS NOT NULL AND station IS NOT NULL GROUP BY station
"""


def daily_outliers(spark: SparkSession, data_dir: str, factor: float = 3.0, min_days: int = 7) -> DataFrame:
    """Station-days above ``factor`` times the station's median daily total.

    The exact median is computed per station over its daily totals, a group
    bounded by the number of calendar days.
    """
    days = (
        C.daily_totals(C.valid_fact(spark, data_dir))
        .where(F.col("station").isNotNull() & F.col("total").isNotNull())
        .select("station", "day", "total")
    )
    medians = (
        days.groupBy("station")
        .agg(F.count(F.lit(1)).alias("_n"), F.median("total").cast("double").alias("median"))
        .where(F.col("_n") >= min_days)
        .drop("_n")
    )
    joined = days.join(medians, "station")
    return joined.where(F.col("total") > F.lit(factor) * F.col("median")).select(
        "station", "day", "total", "median"
    )


DAILY_OUTLIERS_SQL = f"""
WITH {_V}, {_D}, d AS (
  SELECT station, day, CAST(sum(nb) AS BIGINT) AS total FROM dated
  WHERE day IS NOT NULL AND station IS NOT NULL GROUP BY 1, 2),
n AS (SELECT station, CAST(median(total) AS DOUBLE) AS median FROM d WHERE total IS NOT NULL
      GROUP BY station HAVING count(*) >= 7)
SELECT d.station, d.day, d.total, n.median FROM d JOIN n ON d.station = n.station
WHERE d.total > 3 * n.median
"""


def carrier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total validations and rows per carrier and network code."""
    fact = C.valid_fact(spark, data_dir).where(int_valid("code_stif_trns") & int_valid("code_stif_res"))
    return fact.groupBy(
        parse_int("code_stif_trns").alias("code_stif_trns"), parse_int("code_stif_res").alias("code_stif_res")
    ).agg(F.sum("nb").cast("bigint").alias("total"), F.count(F.lit(1)).cast("bigint").alias("rows"))


CARRIER_TOTALS_SQL = f"""
WITH {_V}
SELECT TRY_CAST(code_stif_trns AS INTEGER) AS code_stif_trns, TRY_CAST(code_stif_res AS INTEGER) AS code_stif_res,
       CAST(sum(nb) AS BIGINT) AS total, count(*) AS rows
FROM valid WHERE {_IV.format(c='code_stif_trns')} AND {_IV.format(c='code_stif_res')}
GROUP BY 1, 2
"""


def stop_place_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total validations per stop-place id, with the station names seen under it."""
    fact = C.valid_fact(spark, data_dir).where(int_valid("id_refa_lda"))
    # Totals per id and name first: names are then collected from a few groups, not from all rows.
    named = fact.groupBy(parse_int("id_refa_lda").alias("id_refa_lda"), "station").agg(
        F.sum("nb").alias("_total"), F.count(F.lit(1)).alias("_rows")
    )
    return named.groupBy("id_refa_lda").agg(
        F.sum("_total").cast("bigint").alias("total"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sort_array(F.collect_set("station")).alias("stations"),
    )


STOP_PLACE_TOTALS_SQL = f"""
WITH {_V}
SELECT TRY_CAST(id_refa_lda AS INTEGER) AS id_refa_lda, CAST(sum(nb) AS BIGINT) AS total, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT station) FILTER (WHERE station IS NOT NULL)), []) AS stations
FROM valid WHERE {_IV.format(c='id_refa_lda')} GROUP BY 1
"""


def stop_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network and stop codes that appear with more than one station name."""
    fact = tables.validation_rows(spark, data_dir).where(
        is_int_text("code_stif_res") & is_int_text("code_stif_arret") & F.col("station").isNotNull()
    )
    codes = fact.select(
        parse_int("code_stif_res").alias("code_stif_res"),
        parse_int("code_stif_arret").alias("code_stif_arret"),
        "station",
    ).distinct()
    grouped = codes.groupBy("code_stif_res", "code_stif_arret").agg(
        F.sort_array(F.collect_list("station")).alias("stations")
    )
    return grouped.where(F.size("stations") >= 2).select(
        "code_stif_res", "code_stif_arret", F.size("stations").cast("bigint").alias("n_stations"), "stations"
    )


STOP_CODE_CONFLICTS_SQL = """
WITH s AS (
  SELECT DISTINCT TRY_CAST(code_stif_res AS INTEGER) AS code_stif_res,
         TRY_CAST(code_stif_arret AS INTEGER) AS code_stif_arret, station
  FROM validation_rows
  WHERE regexp_full_match(code_stif_res, '[+-]?[0-9]+') AND TRY_CAST(code_stif_res AS INTEGER) IS NOT NULL
    AND regexp_full_match(code_stif_arret, '[+-]?[0-9]+') AND TRY_CAST(code_stif_arret AS INTEGER) IS NOT NULL
    AND station IS NOT NULL)
SELECT code_stif_res, code_stif_arret, count(*) AS n_stations, list_sort(list(station)) AS stations
FROM s GROUP BY 1, 2 HAVING count(*) >= 2
"""


def network_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by network and ticket category, with per-network subtotals and a grand total.

    Rows are first totalled per (station, category), then paired with networks
    and rolled up, so the rollup sees one row per station, category and network.
    """
    per_cat = C.valid_fact(spark, data_dir).groupBy("station", "categorie_titre").agg(
        F.sum("nb").cast("bigint").alias("total")
    )
    paired = per_cat.join(C.networks(spark, data_dir), "station", "left")
    rolled = paired.rollup("reseau", "categorie_titre").agg(
        F.sum("total").cast("bigint").alias("total"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "reseau", "categorie_titre", "total")


NETWORK_CATEGORY_ROLLUP_SQL = f"""
WITH {_V}, {_N}, p AS (
  SELECT n.reseau, v.categorie_titre, v.nb FROM valid v LEFT JOIN networks n ON v.station = n.station)
SELECT 2 AS level, reseau, categorie_titre, CAST(sum(nb) AS BIGINT) AS total FROM p GROUP BY 2, 3
UNION ALL
SELECT 1, reseau, NULL, CAST(sum(nb) AS BIGINT) FROM p GROUP BY 2
UNION ALL
SELECT 0, NULL, NULL, CAST(sum(nb) AS BIGINT) FROM p
"""


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validations per ticket category and month, with the change against the previous month.

    Rows are totalled per (category, raw day text) before days are parsed, then
    per (category, month); each month then looks at the row before it in its
    category, the null category being a series of its own.
    """
    per_text = C.valid_fact(spark, data_dir).groupBy("categorie_titre", "jour").agg(
        F.sum("nb").cast("bigint").alias("_t")
    )
    monthly = (
        C.dated(per_text)
        .withColumn("month", F.date_format("day", "yyyy-MM"))
        .groupBy("categorie_titre", "month")
        .agg(F.sum("_t").cast("bigint").alias("total"))
    )
    own = Window.partitionBy("categorie_titre").orderBy("month")
    next_month = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    follows = F.lag(next_month).over(own) == F.col("month")
    changes = monthly.withColumn("prev_total", F.when(follows, F.lag("total").over(own)))
    return changes.select(
        "categorie_titre", "month", "total", "prev_total", (F.col("total") - F.col("prev_total")).alias("change")
    )


CATEGORY_MONTHLY_TREND_SQL = f"""
WITH {_V}, {_D}, m AS (
  SELECT categorie_titre, strftime(day, '%Y-%m') AS month, CAST(sum(nb) AS BIGINT) AS total
  FROM dated WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT a.categorie_titre, a.month, a.total, b.total AS prev_total, a.total - b.total AS change
FROM m a LEFT JOIN m b ON a.categorie_titre IS NOT DISTINCT FROM b.categorie_titre
  AND strftime(CAST(b.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = a.month
"""


def weekend_ratio_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily validations on weekends against weekdays, per station.

    Over days with a non-null total, per named station: the number of weekdays
    (Monday to Friday) and weekend days with a total, their mean totals, and
    the weekend mean divided by the weekday mean (null when the latter is
    missing or zero).
    """
    days = C.daily_totals(C.valid_fact(spark, data_dir)).where(
        F.col("station").isNotNull() & F.col("total").isNotNull()
    )
    weekend = F.weekday("day") >= 5
    per_station = days.groupBy("station").agg(
        F.count(F.when(~weekend, F.lit(1))).cast("bigint").alias("weekday_days"),
        F.avg(F.when(~weekend, F.col("total"))).alias("weekday_avg"),
        F.count(F.when(weekend, F.lit(1))).cast("bigint").alias("weekend_days"),
        F.avg(F.when(weekend, F.col("total"))).alias("weekend_avg"),
    )
    ratio = F.when(F.col("weekday_avg") != 0, F.col("weekend_avg") / F.col("weekday_avg"))
    return per_station.withColumn("weekend_ratio", ratio.cast("double"))


WEEKEND_RATIO_BY_STATION_SQL = f"""
WITH {_V}, {_D}, d AS (
  SELECT station, day, sum(nb) AS total FROM dated WHERE day IS NOT NULL AND station IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT station,
         count(*) FILTER (WHERE isodow(day) <= 5) AS weekday_days,
         avg(total) FILTER (WHERE isodow(day) <= 5) AS weekday_avg,
         count(*) FILTER (WHERE isodow(day) >= 6) AS weekend_days,
         avg(total) FILTER (WHERE isodow(day) >= 6) AS weekend_avg
  FROM d WHERE total IS NOT NULL GROUP BY station)
SELECT station, weekday_days, weekday_avg, weekend_days, weekend_avg,
       CASE WHEN weekday_avg <> 0 THEN weekend_avg / weekday_avg END AS weekend_ratio
FROM s
"""


def monthly_station_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's rank by validations per month, and its change against the previous month.

    Rank 1 is the busiest station of the month (ties by station name in binary
    order); stations with a null total are not ranked.  ``rank_change`` is the
    previous month's rank minus this month's, so a positive value means the
    station moved up; null when it was not ranked the month before.  Ranks are
    exact positions computed without gathering a month in one task.
    """
    monthly = (
        C.daily_totals(C.valid_fact(spark, data_dir))
        .where(F.col("station").isNotNull())
        .withColumn("month", F.date_format("day", "yyyy-MM"))
        .groupBy("station", "month")
        .agg(F.sum("total").cast("bigint").alias("total"))
        .where(F.col("total").isNotNull())
    )
    ranked = with_group_positions(
        monthly, ["month"], [F.col("total").desc(), F.col("station").asc()], name="rank"
    )
    prev = ranked.select(
        "station",
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("rank").alias("prev_rank"),
    )
    joined = ranked.join(prev, ["station", "month"], "left")
    return joined.select(
        "month", "station", "total", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rank_change")
    )


MONTHLY_STATION_RANK_CHANGES_SQL = f"""
WITH {_V}, {_D}, m AS (
  SELECT station, strftime(day, '%Y-%m') AS month, CAST(sum(nb) AS BIGINT) AS total
  FROM dated WHERE day IS NOT NULL AND station IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT station, month, total,
         CAST(row_number() OVER (PARTITION BY month ORDER BY total DESC, station) AS BIGINT) AS rank
  FROM m WHERE total IS NOT NULL)
SELECT a.month, a.station, a.total, a.rank, b.rank AS prev_rank, b.rank - a.rank AS rank_change
FROM r a LEFT JOIN r b ON a.station = b.station
  AND strftime(CAST(b.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = a.month
"""
