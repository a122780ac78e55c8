"""Properties of the report on generated rows: totals preserved, batches partition the keys."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from railtally import schemas
from railtally.operators import batching, cleaning, enrich
from railtally.plans import reports

STATIONS = ["ALPHA", "alpha", "BRAVO", " BRAVO", "ÉCHO", None]
MEASURES = ["0", "17", "+5", "-3", "007", " 17", "17.0", "n/a", "<5", "2147483647", "2147483648", None]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(STATIONS), st.sampled_from(MEASURES)), min_size=0, max_size=40
)


def _fact(spark, rows):
    data = [("2015-01-0{}".format(i % 9 + 1), "100", "110", "1", s, "1", "X", m) for i, (s, m) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.VALIDATIONS_TEXT)


def _valid_sum(rows):
    total, seen = 0, False
    for _s, m in rows:
        if m is not None and m.strip() == m and m.lstrip("+-").isdigit() and m.count("+") + m.count("-") <= 1:
            v = int(m)
            if -(2**31) <= v < 2**31:
                total, seen = total + v, True
    return total if seen else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_unique_dimension_keys_preserve_the_grand_total(spark, rows):
    fact = _fact(spark, rows)
    dim = spark.createDataFrame(
        [("1", "RER", "ALPHA", "5", "A", None, None, None, None, "Centre", "1"),
         ("2", "Métro", "ÉCHO", "5", "1", None, None, None, None, "Centre", None)],
        schemas.STATIONS_TEXT,
    )
    report = reports.file_report(fact, dim)
    got = report.groupBy().sum("NBRE_VALIDATION").first()[0]
    assert got == _valid_sum(rows)
    assert report.count() == reports.station_totals(fact).count()


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=st.sets(st.text(min_size=1, max_size=6), max_size=60), size=st.integers(1, 12), parts=st.integers(1, 6))
def test_batches_partition_the_keys(spark, names, size, parts):
    keys = spark.createDataFrame([(n,) for n in names], "station string").repartition(parts)
    batches = batching.batch_keys(keys, "station", size).collect()
    flat = [n for b in batches for n in b.request]
    assert len(flat) == len(set(flat)) == len(names) and set(flat) == set(names)
    ordered = sorted(names, key=lambda s: s.encode("utf-8"))
    by_id = {b.batch_id: list(b.request) for b in batches}
    assert [n for i in sorted(by_id) for n in by_id[i]] == ordered
    assert all(len(by_id[i]) == size for i in sorted(by_id)[:-1])


def test_padded_measures_are_dropped_whatever_is_selected(spark):
    fact = _fact(spark, [("ALPHA", " 17"), ("ALPHA", "3"), ("BRAVO", "17.0")])
    kept = cleaning.drop_malformed(fact)
    assert kept.count() == 1
    assert [r.STATION for r in kept.select("STATION").collect()] == ["ALPHA"]
    assert enrich.join_station_file(reports.station_totals(fact), fact.select("STATION").limit(0)).count() == 1
