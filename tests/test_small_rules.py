"""Rules of single queries on a few made-up rows with results worked out by hand."""

import datetime as dt
import os

import pytest

from railtally.functions.validity import int_valid, parse_day
from railtally.plans import analytics, forecast, quality

FACT = (
    "src_file string, line_no int, file_time timestamp_ntz, jour string, code_stif_trns string, code_stif_res string, "
    "code_stif_arret string, station string, id_refa_lda string, categorie_titre string, nb_vald string"
)


def fact(file, line, arrived, day, station, amount, category="PASS"):
    return (file, line, arrived, day, "1", "2", "3", station, "4", category, amount)


@pytest.fixture()
def folder(spark, workdir):
    first, late = dt.datetime(2015, 3, 3, 6), dt.datetime(2015, 3, 20, 6)
    rows = [
        fact("north_20150303.csv", 2, first, "2015-03-01", "A", "10"),
        fact("north_20150303.csv", 2, first, "2015-03-01", "A", "10"),  # loaded twice
        fact("north_20150303.csv", 3, first, "02/03/2015", "B", "7"),
        fact("north_20150320.csv", 2, late, "2015-03-02", "A", "5"),
        fact("north_20150320.csv", 3, late, "2015-03-02\n", "A", "5"),  # no day: line break
        fact("south_20150303_v2.csv", 2, first, "2015-03-03", "A", "4\n"),  # no number: line break
        fact("south_20150303_v2.csv", 3, first, "2015-01-03", "C", None),
    ]
    spark.createDataFrame(rows, FACT).write.parquet(os.path.join(workdir, "validation_rows.parquet"))
    return workdir


def test_a_final_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("17",), ("17\n",), ("17\r\n",), ("2015-01-05",), ("2015-01-05\n",), ("05/01/2015\n",)], "v string")
    got = rows.select(int_valid("v").alias("number"), parse_day("v").alias("day")).collect()
    assert [r.number for r in got] == [True, False, False, False, False, False]
    assert [r.day for r in got] == [None] * 3 + [dt.date(2015, 1, 5), None, None]


def test_feed_lateness(spark, folder):
    got = {r.feed: tuple(r)[1:] for r in quality.feed_lateness_summary(spark, folder).collect()}
    assert got == {"north": (3, 1, 2.0, 18), "south": (1, 1, 59.0, 59)}


def test_monthly_trend_skips_missing_months(spark, folder):
    got = {r.month: (r.total, r.prev_total) for r in analytics.category_monthly_trend(spark, folder).collect()}
    assert got == {"2015-01": (None, None), "2015-03": (32, None)}


def test_forecast_of_a_station_that_stopped_early(spark):
    end = dt.date(2015, 6, 30)
    rows = [("open", end - dt.timedelta(days=i), 10) for i in range(60)] + [("closed", dt.date(2015, 1, 5), 4)]
    days = spark.createDataFrame(rows, "station string, day date, total bigint")
    got = forecast.seasonal_forecast(days, end, horizon_days=3).collect()
    assert sorted((r.station, r.forecast, r.history_days) for r in got) == [("closed", 4.0, 1)] * 3 + [("open", 10.0, 56)] * 3
