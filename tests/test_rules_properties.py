"""The integer and day rules against a plain-Python statement of them, on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from railtally.functions.validity import int_valid, parse_day, parse_int

DIGITS = re.compile(r"[+-]?[0-9]+")


def python_int(text, bits=32):
    """None when not valid, else the value; the empty field is valid and has no value."""
    if text is None:
        return True, None
    if not DIGITS.fullmatch(text):
        return False, None
    value = int(text)
    low, high = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    return (True, value) if low <= value <= high else (False, None)


def python_day(text):
    if text is None:
        return None
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y")):
        if re.fullmatch(pattern, text):
            try:
                day = dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
            return day
    return None


numbers = st.one_of(
    st.integers(-(2**40), 2**40).map(str),
    st.integers(0, 99999).map(lambda n: "+" + str(n)),
    st.integers(0, 999).map(lambda n: "00" + str(n)),
    st.sampled_from([" 17", "17 ", "17.0", "1 204", "n/a", "<5", "", "-", "+", "٣", "2147483648", "-2147483649"]),
    st.text(alphabet="0123456789+- .x", max_size=12),
    st.none(),
)

# Year 0000 is the proleptic ISO year 0, a date for Spark (and DuckDB) but not for
# Python's date type, so generated years start at 1.
days = st.one_of(
    st.dates(dt.date(1000, 1, 1), dt.date(2999, 12, 31)).map(lambda d: d.strftime("%Y-%m-%d")),
    st.dates(dt.date(1000, 1, 1), dt.date(2999, 12, 31)).map(lambda d: d.strftime("%d/%m/%Y")),
    st.tuples(st.integers(1, 9999), st.integers(0, 19), st.integers(0, 39)).map(lambda t: "%04d-%02d-%02d" % t),
    st.tuples(st.integers(0, 39), st.integers(0, 19), st.integers(1, 9999)).map(lambda t: "%02d/%02d/%04d" % t),
    st.sampled_from(["2015-1-5", " 2015-01-05", "2015-01-05x", "2015/01/05", "", "x"]),
    st.none(),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(numbers, min_size=1, max_size=200))
def test_integer_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (r.ok, r.n) for r in df.select("i", int_valid("v").alias("ok"), parse_int("v").alias("n")).collect()}
    for i, v in enumerate(values):
        ok, n = python_int(v)
        assert got[i][0] == ok, v
        if ok:
            assert got[i][1] == n, v


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(days, min_size=1, max_size=200))
def test_day_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.d for r in df.select("i", parse_day("v").alias("d")).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_day(v), v
