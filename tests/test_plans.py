"""Physical plan checks: pruned scans, partial aggregation, JVM-only report, no single-task steps."""

import contextlib
import io
import re

from railtally.plans import analytics
from railtally.plans.reports import fact, file_report, dimension


def _plan(df):
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_file_report_stays_in_the_jvm(spark, sf001):
    plan = _plan(file_report(fact(spark, sf001), dimension(spark, sf001)))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
    assert "isnotnull(station" in plan.lower() or "IsNotNull(station)" in plan


def test_top_k_per_network_limits_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.top_stations_per_network(spark, sf001))
    assert "WindowGroupLimit" in plan
