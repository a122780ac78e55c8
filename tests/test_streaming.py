"""Streaming jobs on small arriving files: totals, restart, late rows, reply ingest."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from railtally.plans import store
from railtally.streaming import replies as reply_streams
from tests.helpers import write_text

HEADER = "JOUR;TRNS;RES;ARRET;STATION;REFA;CAT;NB\n"


def _arrive(folder, name, lines, when):
    """Write one delivered file with its arrival time as modification time (rows made up)."""
    path = os.path.join(folder, name)
    write_text(path, HEADER + "".join(line + "\n" for line in lines))
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def _files(folder):
    t0 = dt.datetime(2015, 1, 10, 3, 0, 0)
    _arrive(folder, "a.csv", ["2015-01-09;1;1;1;ALPHA;1;X;10", "2015-01-09;1;1;1;BRAVO;1;X;n/a"], t0)
    _arrive(folder, "b.csv", ["2015-01-20;1;1;1;ALPHA;1;X;5", "2015-01-20;1;1;1;;1;X;3"], t0 + dt.timedelta(days=11))
    # Arrives later but counts an old day: 2015-01-12 is 8 days behind 2015-01-20.
    _arrive(folder, "c.csv", ["2015-01-12;1;1;1;ALPHA;1;X;100", "2015-01-13;1;1;1;ALPHA;1;X;7",
                              "13/01/2015;1;1;1;CHARLIE;1;X;"], t0 + dt.timedelta(days=12))
    _arrive(folder, "d.csv", ["2015-01-21;1;1;1;ALPHA;1;X;1", "bad-day;1;1;1;ALPHA;1;X;1"], t0 + dt.timedelta(days=13))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


def test_reply_ingest_equals_batch_registry(spark, sf0001, workdir):
    from railtally.sources import tables

    replies = tables.lookup_replies(spark, sf0001)
    src = os.path.join(workdir, "replies")
    replies.repartitionByRange(3, "received_at", "reply_id").write.parquet(src)
    reply_streams.ingest_replies(spark, src, workdir + "/ck", workdir + "/reg", files_per_trigger=1, stop_after_batches=1)
    registry, errors = reply_streams.ingest_replies(spark, src, workdir + "/ck", workdir + "/reg", files_per_trigger=1)
    batch = store.latest_station_records(spark, sf0001, workdir + "/batch-reg")
    assert _rows(registry) == _rows(batch)
    assert errors.where(F.col("status") == 200).count() == replies.where(F.col("status") == 200).count() - replies.where(
        F.col("status") == 200
    ).join(errors.select("reply_id"), "reply_id", "left_anti").count()


def test_merge_registry_twice_changes_nothing(spark, sf001, workdir):
    from railtally.sources import tables

    traffic = tables.station_traffic(spark, sf001)
    records = tables.station_records(spark, sf001)
    first = store.merge_registry(spark, workdir + "/dim", traffic, records)
    second = store.merge_registry(spark, workdir + "/dim", traffic, records)
    assert _rows(first) == _rows(second)
    latest = store.latest_registry(records)
    assert first.where(F.col("source_id").isNotNull()).select("source_id").distinct().count() == latest.count()


def test_report_changes_between_refreshes(spark, sf0001):
    from railtally.plans.reports import station_totals
    from railtally.sources import tables

    rows = tables.validation_rows(spark, sf0001)
    stations = tables.stations_as_file(tables.station_traffic(spark, sf0001))
    root = tempfile.mkdtemp()
    cut = dt.datetime(2015, 4, 1)
    store.refresh_file_report(spark, rows, stations, root, until=cut)
    store.refresh_file_report(spark, rows, stations, root)
    got = {r.STATION: (r.previous_total, r.total, r.change) for r in store.report_changes(spark, root).collect()}
    early = rows.where(F.col("file_time") <= F.lit(cut))
    before = dict(map(tuple, station_totals(tables.validations_as_file(early)).collect()))
    after = dict(map(tuple, station_totals(tables.validations_as_file(rows)).collect()))
    expected = {}
    for key in set(before) | set(after):
        b, a = before.get(key), after.get(key)
        if a != b:
            expected[key] = (b, a, None if a is None and b is None else (a or 0) - (b or 0))
    assert got == expected and got
