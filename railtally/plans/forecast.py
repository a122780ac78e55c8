"""Daily validation forecasts per station for the weeks after the data ends.

A seasonal-mean forecast: the expected total of a future day is the station's
mean daily total on the same weekday over the ``history_weeks`` weeks up to the
station's own last day, so a station that stopped reporting early has one too;
when that weekday has no history, the station's mean over all its recent days.
Rows are aggregated per station and day first, so the hub station becomes a
few hundred rows before anything else happens.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.plans import common as C
from railtally.util import materialize, scratch_path

log = logging.getLogger(__name__)

TEST_DAYS = 28
RECENT_WEEKS = 16


def weekday_of(day) -> F.Column:
    return (F.weekday(day) + 1).cast("int")


def seasonal_forecast(
    days: DataFrame, end: dt.date, horizon_days: int = 28, history_weeks: int = 8
) -> DataFrame:
    """Forecast (station, day, weekday, forecast, history_days) for ``end`` + 1 .. + horizon.

    ``days`` holds non-null daily totals per (station, day) up to ``end``.
    """
    known = days.where(F.col("day") <= F.lit(end))
    last = known.groupBy("station").agg(F.max("day").alias("last"))
    recent = known.join(last, "station").where(F.col("day") > F.date_sub("last", 7 * history_weeks)).drop("last")
    recent = recent.withColumn("weekday", weekday_of(F.col("day")))
    by_weekday = recent.groupBy("station", "weekday").agg(
        F.avg("total").alias("weekday_mean"), F.count(F.lit(1)).alias("weekday_days")
    )
    overall = recent.groupBy("station").agg(F.avg("total").alias("mean"), F.count(F.lit(1)).alias("history_days"))
    future_days = F.sequence(F.lit(end + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=horizon_days)))
    future = overall.select("station", "mean", "history_days", F.explode(future_days).alias("day"))
    future = future.withColumn("weekday", weekday_of(F.col("day")))
    joined = future.join(by_weekday, ["station", "weekday"], "left")
    return joined.select(
        "station",
        "day",
        "weekday",
        F.coalesce("weekday_mean", "mean").cast("double").alias("forecast"),
        F.col("history_days").cast("bigint"),
    )


def known_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals (station, day, total) of named stations."""
    return (
        C.daily_totals(C.valid_fact(spark, data_dir))
        .where(F.col("station").isNotNull() & F.col("total").isNotNull())
        .select("station", "day", "total")
    )


def station_daily_forecast(
    spark: SparkSession, data_dir: str, horizon_days: int = 28, history_weeks: int = 8
) -> DataFrame:
    """Forecast each station's daily validations for ``horizon_days`` after the last day."""
    days = known_days(spark, data_dir)
    end = days.agg(F.max("day")).first()[0]
    if end is None:
        return spark.createDataFrame(
            [], "station string, day date, weekday int, forecast double, history_days bigint"
        )
    return seasonal_forecast(days, end, horizon_days, history_weeks)


def backtest(days: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Each daily total of the last ``test_days`` days beside its forecast from the days before them.

    The forecast lies midway between the station's mean on that weekday, which is steady,
    and the median of its recent weeks, which follows changes but no single odd day.
    Stations without earlier days are left out.
    """
    first = F.date_sub(F.max("day"), test_days - 1)
    start = days.agg(first).first()[0]
    if start is None:
        return days.sparkSession.createDataFrame([], "station string, day date, actual bigint, predicted double")
    earlier = days.where(F.col("day") < F.lit(start)).withColumn("weekday", weekday_of(F.col("day")))
    recent = F.when(F.col("day") >= F.lit(start - dt.timedelta(weeks=RECENT_WEEKS)), F.col("total"))
    steady = F.avg("total")
    by_weekday = earlier.groupBy("station", "weekday").agg(
        ((steady + F.coalesce(F.median(recent), steady)) / 2).alias("weekday_forecast")
    )
    overall = earlier.groupBy("station").agg(steady.alias("mean"))
    tested = days.where(F.col("day") >= F.lit(start)).withColumn("weekday", weekday_of(F.col("day")))
    joined = tested.join(overall, "station").join(by_weekday, ["station", "weekday"], "left")
    predicted = F.coalesce("weekday_forecast", "mean").cast("double")
    return joined.select("station", "day", F.col("total").alias("actual"), predicted.alias("predicted"))


def backtest_errors(tested: DataFrame) -> DataFrame:
    """Mean absolute error per station; the row with ``overall`` true covers all of them."""
    errors = tested.withColumn("error", F.abs(F.col("actual") - F.col("predicted"))).rollup("station").agg(
        F.avg("error").alias("mean_absolute_error"), F.count(F.lit(1)).alias("days"), F.grouping("station").alias("overall")
    )
    return errors.withColumn("overall", F.col("overall") == 1)


def forecast_backtest(spark: SparkSession, data_dir: str, errors: str | None = None) -> DataFrame:
    """Forecasts of the last four weeks beside what happened; their errors are stored at ``errors``."""
    tested = materialize(backtest(known_days(spark, data_dir)))
    stored = materialize(backtest_errors(tested), errors or scratch_path(spark, "forecast-errors"))
    for row in stored.where("overall").collect():
        log.info("forecast backtest: mean absolute error %s over %d days", row.mean_absolute_error, row.days)
    return tested
