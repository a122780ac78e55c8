"""The line-transfer graph: lines linked by stations where one can change.

Both queries iterate joins over small edge tables until nothing changes; the
loop on the driver only decides when to stop (one count per round), the data
stays distributed, and each round's result is checkpointed so the plan does
not grow with the number of rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.plans import common as C
from railtally.sources import tables
from railtally.util import materialize


def station_line_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (station, line) over all traffic rows, unchecked, null lines left out."""
    return C.station_lines(tables.station_traffic(spark, data_dir))


def reachable_labels(pairs: DataFrame, network: list[str]) -> DataFrame:
    """Each line with the smallest line code it can reach, as ``label``.

    Labels propagate over the station-line graph (line -> its stations -> their
    lines), taking the minimum, until no label changes; no pairs of lines are
    ever formed.  Networks told apart by the columns ``network`` are labelled at once.
    """
    line, station = [*network, "line"], [*network, "station"]
    labels = materialize(pairs.select(line).distinct().withColumn("label", F.col("line")))
    while True:
        per_station = pairs.join(labels, line).groupBy(station).agg(F.min("label").alias("s_label"))
        proposed = pairs.join(per_station, station).groupBy(line).agg(F.min("s_label").alias("proposed"))
        updated = materialize(
            labels.join(proposed, line, "left").select(
                *line, F.least("label", F.coalesce("proposed", "label")).alias("label")
            )
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), line).where(
            F.col("label") != F.col("old")
        ).count()
        labels = updated
        if changed == 0:
            return labels


def line_components(pairs: DataFrame) -> DataFrame:
    """Connected components of lines: each line labelled with the smallest reachable line code."""
    labels = reachable_labels(pairs, [])
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labels.join(sizes, "label").select("line", F.col("label").alias("component"), "size")


def line_transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines grouped into networks of lines reachable by changing at shared stations."""
    return line_components(station_line_pairs(spark, data_dir))


def line_links(pairs: DataFrame) -> DataFrame:
    """Distinct ordered pairs of different lines serving a common station.

    A station is served by a handful of lines, so the pairs per station are few.
    """
    a = pairs.select("station", F.col("line").alias("from_line"))
    b = pairs.select("station", F.col("line").alias("to_line"))
    return a.join(b, "station").where(F.col("from_line") != F.col("to_line")).select("from_line", "to_line").distinct()


def transfer_distances(pairs: DataFrame) -> DataFrame:
    """Fewest links between every pair of connected lines, by breadth-first rounds."""
    links = materialize(line_links(pairs))
    reached = materialize(links.withColumn("transfers", F.lit(1)))
    frontier = reached
    for step in count(2):
        nxt = (
            frontier.select("from_line", F.col("to_line").alias("via"))
            .join(links.withColumnRenamed("from_line", "via"), "via")
            .where(F.col("to_line") != F.col("from_line"))
            .select("from_line", "to_line")
            .distinct()
            .join(reached.select("from_line", "to_line"), ["from_line", "to_line"], "left_anti")
            .withColumn("transfers", F.lit(step))
        )
        frontier = materialize(nxt)
        if frontier.count() == 0:
            break
        reached = materialize(reached.unionByName(frontier))
    return reached.select("from_line", "to_line", F.col("transfers").cast("int"))


def line_transfer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest changes needed from each line to every other reachable line."""
    return transfer_distances(station_line_pairs(spark, data_dir))


def split_pairs(pairs: DataFrame) -> DataFrame:
    """Per line, how many pairs of other lines are connected only through it (``split_pairs``).

    Every line is closed in a copy of its own component, and what is left of all
    copies is labelled at once.  The copies hold lines times station-line pairs, which
    suits rail networks: a component has at most hundreds of lines.
    """
    components = materialize(line_components(pairs))
    of_line = components.select("line", "component")
    closed = components.select(F.col("line").alias("closed"), "component")
    left = pairs.join(of_line, "line").join(closed, "component").where(F.col("line") != F.col("closed"))
    labels = reachable_labels(materialize(left.select("closed", "station", "line")), ["closed"])
    parts = labels.groupBy("closed", "label").agg(F.count(F.lit(1)).alias("n"))
    still = parts.groupBy("closed").agg(F.sum(F.expr("n * (n - 1) div 2")).alias("still"))
    joined = components.join(still.withColumnRenamed("closed", "line"), "line", "left")
    before = F.expr("(size - 1) * (size - 2) div 2")
    return joined.select("line", (before - F.coalesce("still", F.lit(0))).cast("bigint").alias("split_pairs"))


def closure_impact(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """What each line's closure would cost: stations cut off, their ``total``, and lines parted.

    ``pairs`` are distinct (station, line), ``totals`` one ``total`` per station.
    """
    only = pairs.groupBy("station").agg(F.count(F.lit(1)).alias("_n"), F.min("line").alias("line")).where("_n = 1")
    cut_off = only.join(totals, "station", "left").groupBy("line").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("total").alias("total")
    )
    none = F.lit(0)
    return split_pairs(pairs).join(cut_off, "line", "left").select(
        "line",
        F.coalesce("stations", none).cast("bigint").alias("cut_off_stations"),
        F.coalesce("total", none).cast("bigint").alias("cut_off_total"),
        "split_pairs",
    )


def line_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each line, the stations and riders its closure would cut off and the lines it would part."""
    return closure_impact(station_line_pairs(spark, data_dir), C.station_totals(C.valid_fact(spark, data_dir)))


_SQL_LINKS = """
WITH RECURSIVE sl AS (
  SELECT DISTINCT station, line FROM (
    SELECT station, unnest([correspondance1, correspondance2, correspondance3, correspondance4, correspondance5]) AS line
    FROM station_traffic) WHERE line IS NOT NULL),
e AS (SELECT DISTINCT a.line AS x, b.line AS y FROM sl a JOIN sl b ON a.station = b.station AND a.line <> b.line),
r(src, dst, d) AS (
  SELECT x, y, 1 FROM e
  UNION
  SELECT r.src, e.y, r.d + 1 FROM r JOIN e ON r.dst = e.x WHERE r.d < (SELECT count(DISTINCT line) FROM sl)),
dist AS (SELECT src, dst, min(d) AS d FROM r WHERE src <> dst GROUP BY src, dst)
"""

LINE_TRANSFER_DISTANCE_SQL = _SQL_LINKS + (
    "SELECT src AS from_line, dst AS to_line, CAST(d AS INTEGER) AS transfers FROM dist"
)

LINE_TRANSFER_COMPONENTS_SQL = _SQL_LINKS + """
, lines AS (SELECT DISTINCT line FROM sl)
SELECT l.line, least(l.line, coalesce(min(dist.dst), l.line)) AS component, 1 + count(dist.dst) AS size
FROM lines l LEFT JOIN dist ON dist.src = l.line GROUP BY l.line
"""

LINE_CLOSURE_IMPACT_SQL = """
WITH RECURSIVE sl AS (
  SELECT DISTINCT station, line FROM (
    SELECT station, unnest([correspondance1, correspondance2, correspondance3, correspondance4, correspondance5]) AS line
    FROM station_traffic) WHERE line IS NOT NULL),
lines AS (SELECT DISTINCT line FROM sl),
e AS (SELECT DISTINCT a.line AS x, b.line AS y FROM sl a JOIN sl b ON a.station = b.station AND a.line <> b.line),
closures AS (SELECT line AS c FROM lines UNION ALL SELECT NULL),
r(c, x, y) AS (
  SELECT c, x, y FROM closures JOIN e ON x IS DISTINCT FROM c AND y IS DISTINCT FROM c
  UNION
  SELECT r.c, r.x, e.y FROM r JOIN e ON r.y = e.x AND e.y IS DISTINCT FROM r.c),
p AS (SELECT c, count(*) AS n FROM r WHERE x < y AND c IS NOT NULL GROUP BY c),
b AS (SELECT line AS c, count(*) AS n FROM lines, r WHERE r.c IS NULL AND x < y AND x <> line AND y <> line GROUP BY line),
alone AS (SELECT station, min(line) AS line FROM sl GROUP BY station HAVING count(*) = 1),
t AS (
  SELECT station, sum(TRY_CAST(nb_vald AS INTEGER)) AS total FROM validation_rows
  WHERE regexp_full_match(nb_vald, '[+-]?[0-9]+') GROUP BY station),
o AS (SELECT line, count(*) AS n, sum(total) AS total FROM alone LEFT JOIN t USING (station) GROUP BY line)
SELECT l.line, coalesce(o.n, 0) AS cut_off_stations, CAST(coalesce(o.total, 0) AS BIGINT) AS cut_off_total,
       coalesce(b.n, 0) - coalesce(p.n, 0) AS split_pairs
FROM lines l LEFT JOIN o ON o.line = l.line LEFT JOIN b ON b.c = l.line LEFT JOIN p ON p.c = l.line
"""
