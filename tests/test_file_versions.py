"""Stored totals per file: corrections, order of loads and repeated loads, on made-up rows."""

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from railtally.functions.text import station_key
from railtally.plans import facts
from railtally.plans.file_versions import load_files
from railtally.sources import tables

ROWS = "src_file string, line_no int, file_time timestamp_ntz, station string, nb_vald string"
MONDAY, TUESDAY = dt.datetime(2015, 3, 2), dt.datetime(2015, 3, 3)

FILES = [
    [("a.csv", 2, MONDAY, "X", "10"), ("a.csv", 2, MONDAY, "X", "10"), ("a.csv", 3, MONDAY, "GONE", "1")],
    [("a_v2.csv", 2, TUESDAY, "X", "12"), ("a_v2.csv", 3, TUESDAY, None, None), ("a_v2.csv", 4, TUESDAY, "X", "n/a")],
    [("b.csv", 2, MONDAY, "X", "5")],
    [("b_v2.csv", 2, MONDAY, "X", "n/a")],  # wins the tie and has no valid line
]
IN_FORCE = {("a.csv", "X", "a_v2.csv", 12), ("a.csv", None, "a_v2.csv", None)}


def test_any_order_of_loads_gives_the_same_table(spark, workdir):
    def load(store, *files):
        rows = spark.createDataFrame(list(itertools.chain(*files)), ROWS)
        return [tuple(r) for r in load_files(rows, "{}/{}".format(workdir, store)).collect()]

    assert sorted(load("one", FILES[0], FILES[2])) == [("a.csv", "GONE", "a.csv", 1), ("a.csv", "X", "a.csv", 10), ("b.csv", "X", "b.csv", 5)]
    for name, order in {"one": FILES, "back": FILES[::-1]}.items():
        for file in order:
            result = load(name, file)
        assert len(result) == 2 and set(result) == IN_FORCE
    assert set(load("at-once", *FILES)) == IN_FORCE
    assert set(load("at-once", *FILES)) == IN_FORCE


def test_clean_facts_are_stored_once_per_set_of_files(spark, sf0001, workdir):
    rows, stations = tables.validation_rows(spark, sf0001), tables.station_traffic(spark, sf0001)
    early = rows.where(F.col("file_time") < F.lit("2015-03-01").cast("timestamp_ntz"))
    store = workdir + "/facts"
    facts.load_facts(early, stations, store)
    whole = facts.load_facts(rows, stations, store)
    written = sorted(os.listdir(store))
    again = facts.load_facts(rows, stations, store)
    assert sorted(os.listdir(store)) == written
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    spellings = {station_key(r.station) for r in again.select("station").distinct().collect()}
    assert len(spellings) == again.select("station").distinct().count()
