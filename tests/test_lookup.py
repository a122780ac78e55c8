"""Batching, request bodies, the lookup call and reply binding, with an in-process service."""

import json
import os
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import types as T

from railtally import schemas
from railtally.operators import batching, enrich
from railtally.plans import reports
from railtally.sources import lookup
from tests import helpers

cloudpickle.register_pickle_by_value(helpers)

# Station records are made up for the test.
RECORDS = [
    {"arrondissement": 4, "id": 1, "listCorrespondance": ["1", "3bis"], "reseau": "Métro", "station": "ALPHA",
     "traffic": 900, "ville": "Centre"},
    {"arrondissement": None, "id": 2, "listCorrespondance": ["A"], "reseau": "RER", "station": "ECHO",
     "traffic": 800, "ville": "Vallée"},
    {"arrondissement": 9, "id": 3, "listCorrespondance": None, "reseau": "Métro", "station": "ECHO",
     "traffic": 700, "ville": "Centre"},
]


def _keys(spark, n):
    return spark.createDataFrame([("K{:04d}".format(i),) for i in range(n)], "station string")


@pytest.mark.parametrize("n,batches", [(0, 0), (1, 1), (10, 1), (11, 2), (369, 37)])
def test_batch_counts(spark, n, batches):
    out = batching.batch_keys(_keys(spark, n), "station").collect()
    assert len(out) == batches
    names = sorted(x for r in out for x in r.request)
    assert names == sorted("K{:04d}".format(i) for i in range(n))
    assert all(len(r.request) == 10 for r in out if r.batch_id < batches - 1)


def test_batches_do_not_depend_on_partitioning(spark):
    keys = _keys(spark, 1003)
    a = {r.batch_id: list(r.request) for r in batching.batch_keys(keys.repartition(7), "station").collect()}
    b = {r.batch_id: list(r.request) for r in batching.batch_keys(keys.coalesce(1), "station").collect()}
    assert a == b
    assert a[0] == ["K{:04d}".format(i) for i in range(10)]


def test_request_body_encoding(spark):
    keys = spark.createDataFrame([("A",), ("B",), ('Q"uote\\',), ("Éé",)], "station string")
    bodies = batching.request_bodies(batching.batch_keys(keys, "station", 10)).collect()
    assert len(bodies) == 1
    body = bodies[0].body
    assert json.loads(body) == {"request": ["A", "B", 'Q"uote\\', "Éé"]}
    assert " " not in body.replace("Q\\\"uote", "") and "Éé" in body
    ab = spark.createDataFrame([("A",), ("B",)], "station string")
    assert batching.request_bodies(batching.batch_keys(ab, "station")).first().body == '{"request":["A","B"]}'


def _service(script):
    return helpers.RecordingService(RECORDS, tempfile.mkdtemp(), script=script)


def test_retries_then_success_and_failures():
    waits = []
    body = '{"request":["ALPHA"]}'
    status, text, attempts = lookup.call_with_retries(
        _service({}), "u", body, {}, 1.0, 4, 0.01, sleep=waits.append
    )
    assert (status, attempts) == (200, 1) and json.loads(text)[0]["id"] == 1
    flaky = _service({body: [(429, "slow down"), None, (503, "busy")]})
    status, _, attempts = lookup.call_with_retries(flaky, "u", body, {}, 1.0, 4, 0.01, sleep=waits.append)
    assert (status, attempts) == (200, 4)
    assert waits == [0.01, 0.02, 0.04]
    with pytest.raises(lookup.LookupFailed, match="after 2 attempts"):
        lookup.call_with_retries(_service({body: [(500, ""), (500, "")]}), "u", body, {}, 1.0, 2, 0.0,
                                 sleep=waits.append)
    polite = []
    limited = _service({body: [(429, '{"error":"too many requests","retryAfter":60}'), (429, "busy")]})
    lookup.call_with_retries(limited, "u", body, {}, 1.0, 4, 0.01, sleep=polite.append, max_wait=1.5)
    assert polite == [60, 0.02]
    with pytest.raises(lookup.LookupFailed, match="HTTP 400"):
        lookup.call_with_retries(_service({body: [(400, "bad")]}), "u", body, {}, 1.0, 4, 0.0, sleep=waits.append)


def test_default_transport_posts_json(monkeypatch):
    seen = {}

    class Reply:
        status = 200

        def read(self):
            return b"[]"

        def __enter__(self):
            return self

        def __exit__(self, *a):
            return False

    def fake_urlopen(request, timeout):
        seen.update(url=request.full_url, body=request.data, method=request.get_method(), timeout=timeout,
                    headers=dict(request.header_items()))
        return Reply()

    monkeypatch.setattr(lookup.urllib.request, "urlopen", fake_urlopen)
    # The token is made up for the test.
    headers = lookup.request_headers(token="T0KEN-made-up")
    assert lookup.http_transport("http://service/flat", '{"request":["A"]}', headers, 3.0) == (200, "[]")
    assert seen["method"] == "POST" and seen["timeout"] == 3.0 and seen["body"] == b'{"request":["A"]}'
    assert seen["headers"]["Authorization"] == "T0KEN-made-up"


def _fetch(spark, keys, envelope=False, script=None):
    log = tempfile.mkdtemp()
    service = helpers.RecordingService(RECORDS, log, envelope=envelope, script=script)
    totals = spark.createDataFrame([(k, 1) for k in keys], "station string, nbreValidation bigint")
    fetched = lookup.fetch_replies(
        reports.lookup_requests(totals), "http://stand-in/x", transport=service, backoff=0.0, concurrency=3
    )
    return totals, fetched, log


def test_one_call_per_batch_and_reuse(spark):
    keys = ["ALPHA", "ECHO", "NOPE"] + ["Z{:02d}".format(i) for i in range(20)]
    totals, fetched, log = _fetch(spark, keys)
    records = reports.fetched_records(fetched, envelope=False)
    report = reports.lookup_report(totals, records)
    report.count()
    report.collect()
    fetched.count()
    assert len(helpers.calls(log)) == 3
    rows = {(r.station, r.id) for r in report.collect()}
    assert ("ECHO", 2) in rows and ("ECHO", 3) in rows and ("NOPE", None) in rows
    by_id = {r.id: r.listCorrespondance for r in report.collect()}
    assert by_id[1] == '{"listCorrespondance":["1","3bis"]}'
    assert by_id[3] == "{}" and by_id[None] == "{}"


def test_envelope_equals_flat(spark):
    keys = ["ALPHA", "ECHO", "NOPE"]
    totals, flat, _ = _fetch(spark, keys)
    _, env, _ = _fetch(spark, keys, envelope=True)
    a = reports.lookup_report(totals, reports.fetched_records(flat, False)).collect()
    b = reports.lookup_report(totals, reports.fetched_records(env, True)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_failed_batch_fails_the_job(spark):
    body = '{"request":["ALPHA"]}'
    with pytest.raises(Exception, match="failed after"):
        _fetch(spark, ["ALPHA"], script={body: [(500, "")] * 5})


def _replies(spark, rows):
    return spark.createDataFrame(rows, "batch_id bigint, status int, reply string, attempts int")


def test_correspondence_json(spark):
    df = spark.createDataFrame([(["1", "3bis"],), ([],), (None,)], "listCorrespondance array<string>")
    got = [r[0] for r in enrich.correspondence_json(df).collect()]
    assert got == ['{"listCorrespondance":["1","3bis"]}', '{"listCorrespondance":[]}', "{}"]


def test_report_carries_the_fields_the_service_has(spark, workdir):
    records = [
        {"station": "ALPHA", "id": 1, "updatedOn": "2015-01-02", "lines": ["1", "A"]},
        {"station": "ECHO", "id": 2, "updatedOn": 7},
    ]
    names = ";".join(schemas.VALIDATION_COLUMNS)
    helpers.write_text(
        os.path.join(workdir, schemas.VALIDATIONS_FILE),
        names + "\n2015-01-01;1;2;3;ALPHA;4;PASS;10\n2015-01-01;1;2;3;ECHO;4;PASS;5\n2015-01-01;1;2;3;NOPE;4;PASS;1\n",
    )
    record = T.StructType().add("station", "string").add("updatedOn", "string").add("lines", T.ArrayType(T.StringType()))
    service = helpers.RecordingService(records, tempfile.mkdtemp())
    report = reports.run_lookup_job(spark, workdir, "http://stand-in/x", record=record, transport=service, layout="local")
    assert report.columns == ["station", "nbreValidation", "updatedOn", "lines"]
    assert [tuple(r) for r in report.collect()] == [
        ("ALPHA", 10, "2015-01-02", '{"lines":["1","A"]}'),
        ("ECHO", 5, None, "{}"),
        ("NOPE", 1, None, "{}"),
    ]
    written = spark.read.text(os.path.join(workdir, schemas.OUTPUT_PARTS)).collect()
    assert "station;nbreValidation;updatedOn;lines" in {r.value for r in written}
