"""Queries without a SQL statement: checked against brute force or held-out data."""

import collections
import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from railtally.functions.text import station_key, town_key
from railtally.plans import common as C
from railtally.plans import forecast, lines, quality, sketches
from railtally.sources import tables


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {r.day: r.approx_stations for r in sketches.approx_distinct_stations_per_day(spark, sf001).collect()}
    rows = C.dated(C.valid_fact(spark, sf001)).where(F.col("station").isNotNull())
    exact = {r.day: r.n for r in rows.groupBy("day").agg(F.countDistinct("station").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _exact_quantile(values, q):
    values = sorted(values)
    for v in values:
        if sum(1 for x in values if x <= v) >= q * len(values):
            return v


def test_quantiles_within_five_percent(spark, sf001):
    got = {r.reseau: r for r in sketches.approx_daily_quantiles_by_network(spark, sf001).collect()}
    days = C.daily_totals(C.valid_fact(spark, sf001)).where(F.col("station").isNotNull() & F.col("total").isNotNull())
    paired = days.join(C.networks(spark, sf001), "station").select("reseau", "total").collect()
    by_net = collections.defaultdict(list)
    for r in paired:
        by_net[r.reseau].append(r.total)
    assert got.keys() == by_net.keys()
    for net, values in by_net.items():
        assert got[net].n == len(values)
        for q, est in ((0.5, got[net].p50), (0.9, got[net].p90)):
            exact = _exact_quantile(values, q)
            assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitters(spark, sf001):
    got = {r.station: r.approx_total for r in sketches.heavy_hitter_stations(spark, sf001).collect()}
    rows = tables.validation_rows(spark, sf001).select("station", "nb_vald").collect()
    sums = collections.Counter()
    for r in rows:
        v = r.nb_vald
        if r.station is not None and v is not None and v.lstrip("+-").isdigit() and v.strip() == v:
            n = int(v)
            if -(2**31) <= n < 2**31 and n >= 0:
                sums[r.station] += n
    grand = sum(sums.values())
    for station, total in sums.items():
        if total >= 0.01 * grand:
            assert abs(got[station] - total) <= 0.01 * total
        if total < 0.009 * grand:
            assert station not in got


def _bfs(adj, start):
    dist, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for a in frontier:
            for b in adj[a]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    nxt.append(b)
        frontier = nxt
    return dist


def test_line_graph_against_bfs(spark):
    # A made-up network: two connected groups of lines and one isolated line.
    rows = [
        ("S1", "1", "2", None), ("S2", "2", "3", None), ("S3", "3", "3bis", "4"), ("S3", "A", None, None),
        ("S4", "B", "C", None), ("S5", "Z", None, None), ("S6", None, None, None),
    ]
    df = spark.createDataFrame(rows, "station string, a string, b string, c string")
    pairs = df.select("station", F.explode(F.array("a", "b", "c")).alias("line")).where(F.col("line").isNotNull()).distinct()
    adj = collections.defaultdict(set)
    by_station = collections.defaultdict(set)
    for r in pairs.collect():
        by_station[r.station].add(r.line)
    for ls in by_station.values():
        for x in ls:
            adj[x] |= ls - {x}
    dist = {(a, b): d for a in adj for b, d in _bfs(adj, a).items() if a != b}
    got = {(r.from_line, r.to_line): r.transfers for r in lines.transfer_distances(pairs).collect()}
    assert got == dist
    comps = {r.line: (r.component, r.size) for r in lines.line_components(pairs).collect()}
    for a in adj:
        reach = set(_bfs(adj, a))
        assert comps[a] == (min(reach), len(reach))


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, sf001):
    days = (
        C.daily_totals(C.valid_fact(spark, sf001))
        .where(F.col("station").isNotNull() & F.col("total").isNotNull())
        .select("station", "day", "total")
    )
    cut = dt.date(2015, 6, 2)
    train = days.where(F.col("day") <= F.lit(cut))
    actual = days.where((F.col("day") > F.lit(cut)) & (F.col("day") <= F.lit(cut + dt.timedelta(days=28))))
    fc = forecast.seasonal_forecast(train, cut, horizon_days=28)
    flat = train.where(F.col("day") > F.lit(cut - dt.timedelta(days=56))).groupBy("station").agg(F.avg("total").alias("flat"))
    joined = actual.join(fc, ["station", "day"]).join(flat, "station")
    errors = joined.agg(
        F.avg(F.abs(F.col("total") - F.col("forecast"))).alias("ours"),
        F.avg(F.abs(F.col("total") - F.col("flat"))).alias("flat"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert errors.n > 100
    assert errors.ours <= errors.flat


def test_spelling_keys_and_variants(spark, sf001):
    # Spellings are made up for the test.
    assert station_key("  gare   du Nord\t") == "GARE DU NORD"
    assert station_key(unicodedata.normalize("NFD", "Élysée")) == "ELYSEE"
    assert town_key("Saint-Ouen l’Aumône ") == "saint ouen l'aumone"
    got = {r.station: r.norm_name for r in quality.station_name_variants(spark, sf001).collect()}
    names = set(r[0] for r in tables.validation_rows(spark, sf001).select("station").distinct().collect() if r[0])
    names |= set(r[0] for r in tables.station_traffic(spark, sf001).select("station").distinct().collect() if r[0])
    groups = collections.defaultdict(set)
    for n in names:
        groups[station_key(n)].add(n)
    expected = {n: k for k, ns in groups.items() if len(ns) > 1 for n in ns}
    assert got == expected
    towns = {r.ville: r.n_rows for r in quality.town_spelling_variants(spark, sf001).collect()}
    counts = collections.Counter(r[0] for r in tables.station_traffic(spark, sf001).select("ville").collect() if r[0])
    tgroups = collections.defaultdict(set)
    for v in counts:
        tgroups[town_key(v)].add(v)
    assert towns == {v: counts[v] for ks in tgroups.values() if len(ks) > 1 for v in ks}


def test_heavy_hitters_do_not_depend_on_the_bucket_count(spark, sf001):
    wide = sorted(map(tuple, sketches.heavy_hitter_stations(spark, sf001).collect()))
    for buckets in (1, 7, 100000):
        assert sorted(map(tuple, sketches.heavy_hitter_stations(spark, sf001, buckets=buckets).collect())) == wide
