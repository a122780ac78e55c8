"""Bounds of station totals with measures that are no plain integers."""

import os

from railtally.plans import bounds
from tests.sqlcheck import diff, duck


def test_dropped_measures(spark):
    texts = {
        "plain": ["3", "-1", None],
        "spaced": ["10", " 7", "1 000", "17.0", "+2.00"],
        "limits": ["< 5", "<1", "<5"],
        "unreadable": ["<0", "<-3", "1.5", "4.", "", "x", "<", "9999999999", "<9999999999", "٣"],
        "empty": [None],
        None: ["1", "<3"],
    }
    rows = spark.createDataFrame([(s, t) for s, ts in texts.items() for t in ts], "station string, nb_vald string")
    got = {r[0]: tuple(r)[1:] for r in bounds.total_bounds(rows).collect()}
    assert got == {
        "plain": (2, 0, 0, 2, 2),
        "spaced": (10, 4, 0, 1036, 1036),
        "limits": (None, 3, 0, 0, 8),
        "unreadable": (None, 10, 10, None, None),
        "empty": (None, 0, 0, None, None),
        None: (1, 1, 0, 1, 3),
    }


def test_stored_rows_equal_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert diff(bounds.report_total_bounds(spark, folder), duck(folder), bounds.REPORT_TOTAL_BOUNDS_SQL) is None
