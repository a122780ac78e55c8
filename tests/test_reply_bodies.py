"""Reading lookup replies: complete JSON, shape and field types. All bodies are made up for the test."""

import pytest
from pyspark.sql import functions as F

from railtally.functions import replies as R

BODIES = [
    ("flat", '[{"station":"A","id":1}]', None),
    ("flat", '{"station":"A"}', None),
    ("flat", "[]", None),
    ("flat", '[{"station":"A","station":"B"}]', None),
    ("flat", ' \n[{"station":"A"}] ', None),
    ("flat", '[{"station":"A"}] oops', "not_json"),
    ("flat", '[{"station":"A"}],[1]', "not_json"),
    ("flat", "[{'station':'A'}]", "not_json"),
    ("flat", '[{"station":"A"', "not_json"),
    ("flat", "oops", "not_json"),
    ("flat", "", "not_json"),
    ("flat", "NaN", "not_json"),
    ("flat", None, "not_json"),
    ("flat", "{}", "wrong_shape"),
    ("flat", "[1]", "wrong_shape"),
    ("flat", '[{"station":"A"},null]', "wrong_shape"),
    ("flat", '[{"station":"A"},"{x"]', "wrong_shape"),
    ("flat", '"text"', "wrong_shape"),
    ("envelope", '{"trafficsStationBean":[]}', None),
    ("envelope", '{"a":1,"a":2,"trafficsStationBean":[{"id":1}]}', None),
    ("envelope", '{"trafficsStationBean":null}', "wrong_shape"),
    ("envelope", '{"trafficsStationBean":"[1]"}', "wrong_shape"),
    ("envelope", '{"trafficsStationBean":{}}', "wrong_shape"),
    ("envelope", '[{"trafficsStationBean":[]}]', "wrong_shape"),
    ("envelope", '{"trafficsStationBean":[]} {}', "not_json"),
]


def test_errors_of_bodies(spark):
    rows = [(i, e, b) for i, (e, b, _) in enumerate(BODIES)]
    df = spark.createDataFrame(rows, "i int, endpoint string, body string")
    found = df.select("i", R.parse_error(F.col("body"), F.col("endpoint")).alias("error")).collect()
    assert {BODIES[r.i][:2]: r.error for r in found} == {b[:2]: b[2] for b in BODIES}


RECORDS = (
    '[{"station":5,"reseau":true,"ville":{"a":1,"a":2},"traffic":"7","arrondissement":3,"id":1,'
    '"listCorrespondance":["1",2,null,"3bis"],"zz":0},{"id":2,"station":"17","listCorrespondance":"4"}]'
)


@pytest.fixture()
def log(spark):
    envelope = '{"trafficsStationBean":' + RECORDS + "}"
    rows = [(1, "envelope", "{}", 200, envelope)]
    df = spark.createDataFrame(rows, "reply_id long, endpoint string, request string, status int, body string")
    return df.withColumn("received_at", F.lit("2015-01-01").cast("timestamp_ntz"))
