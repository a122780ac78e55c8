"""Groups of stations that are used alike over the week and by ticket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.validity import parse_day
from railtally.plans import common as C
from railtally.util import materialize

GROUPS = 6
SCALE = 1_000_000_000
"""Profile shares are whole billionths, so sums do not depend on the order of rows."""


def station_profiles(valid: DataFrame) -> DataFrame:
    """Per station its positive ``total`` and its ``profile``: shares per weekday, then per ticket category.

    ``valid`` has station, jour, categorie_titre and the measure ``nb``.
    """
    per_text = valid.where("station is not null and nb is not null").groupBy("station", "jour", "categorie_titre").agg(
        F.sum("nb").alias("n")
    )
    category = F.upper(F.trim("categorie_titre"))
    dated = per_text.withColumn("day", parse_day("jour")).where("day is not null")
    cells = materialize(
        dated.groupBy("station", F.weekday("day").alias("weekday"), category.alias("category")).agg(F.sum("n").alias("n"))
    )
    # The ticket categories are a short list, whatever the number of rows.
    categories = [r.category for r in cells.select("category").distinct().orderBy("category").collect()]
    matches = [F.col("weekday") == d for d in range(7)] + [F.col("category").eqNullSafe(F.lit(c)) for c in categories]
    sums = [F.sum(F.when(m, F.col("n")).otherwise(0)) for m in matches]
    totals = cells.groupBy("station").agg(F.sum("n").alias("total"), F.array(*sums).alias("sums")).where("total > 0")
    share = F.transform("sums", lambda s: F.round(s * F.lit(float(SCALE)) / F.col("total")).cast("long"))
    return totals.select("station", "total", share.alias("profile"))


def _distance2(profile: Column, centre: list[float]) -> Column:
    return sum((F.get(profile, F.lit(i)) - F.lit(float(c))) ** 2 for i, c in enumerate(centre))


def _assigned(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Each station with its nearest centre as ``_near``: squared distance and number; ties take the first."""
    options = [F.struct(_distance2(F.col("profile"), c).alias("d2"), F.lit(i).alias("group_id")) for i, c in enumerate(centres)]
    return profiles.withColumn("_near", F.array_min(F.array(*options)))


def _farthest(assigned: DataFrame):
    """The station farthest from its centre; of several the smallest name."""
    return assigned.orderBy(F.desc("_near.d2"), "station").select("profile", "_near.d2").first()


def usage_groups(profiles: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Split stations into groups around their mean profiles: station, group_id, distance.

    Only the group means are held on the driver.  The busiest station starts the first
    group, the one farthest from all starts the next; stations with a total below the
    median only start groups when the others are used up, as a few validations make odd
    profiles.  Then stations move to the nearest mean until none moves.  A group that
    loses all its stations is started anew by the farthest one, so none stays empty.
    """
    profiles = materialize(profiles)
    first = profiles.orderBy(F.desc("total"), "station").first()
    if first is None:
        return profiles.sparkSession.createDataFrame([], "station string, group_id int, distance double")
    centres = [list(map(float, first.profile))]
    middle = profiles.agg(F.percentile_approx("total", 0.5)).first()[0]
    for starters in (profiles.where(F.col("total") >= middle), profiles):
        while len(centres) < groups and (far := _farthest(_assigned(starters, centres))).d2 > 0:
            centres.append(list(map(float, far.profile)))
    size = len(centres[0])
    while True:
        assigned = _assigned(profiles, centres)
        sums = [F.sum(F.get("profile", F.lit(i))) for i in range(size)]
        rows = assigned.groupBy("_near.group_id").agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums")).collect()
        means = {r.group_id: [s / r.n for s in r.sums] for r in rows}
        empty = [g for g in range(len(centres)) if g not in means]
        if empty:
            means[empty[0]] = list(map(float, _farthest(assigned).profile))
        moved = [means.get(g, c) for g, c in enumerate(centres)]
        if moved == centres:
            return assigned.select("station", "_near.group_id", (F.sqrt("_near.d2") / SCALE).alias("distance"))
        centres = moved


def station_usage_groups(spark: SparkSession, data_dir: str, groups: int = GROUPS) -> DataFrame:
    """Stations grouped by their use over the week and by ticket category."""
    return usage_groups(station_profiles(C.valid_fact(spark, data_dir)), groups)
