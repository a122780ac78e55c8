"""Usage groups, level shifts and the forecast backtest on made-up series and on the stored tables."""

import datetime as dt
import math
import random
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtally.plans import common as C
from railtally.plans import forecast, levels, usage


def check_groups(profiles, rows, groups):
    """No group is empty, none is nearer than a station's own, and distances are to the own mean."""
    members = {}
    for station, group, _ in rows:
        members.setdefault(group, []).append(profiles[station])
    assert sorted(members) == list(range(min(groups, len(set(profiles.values())))))
    means = {g: np.mean(m, axis=0) for g, m in members.items()}
    for station, group, distance in rows:
        apart = {g: float(np.linalg.norm(np.array(profiles[station]) - m)) for g, m in means.items()}
        assert apart[group] <= min(apart.values()) + 1e-6
        assert distance == pytest.approx(apart[group], abs=1e-6)


def test_usage_groups_of_the_stored_stations(spark, sf001):
    profiles = usage.station_profiles(C.valid_fact(spark, sf001))
    shares = {r.station: tuple(v / usage.SCALE for v in r.profile) for r in profiles.collect()}
    assert all(sum(s) == pytest.approx(2, abs=1e-6) for s in shares.values())
    rows = sorted(map(tuple, usage.station_usage_groups(spark, sf001).collect()))
    assert [r[0] for r in rows] == sorted(shares)
    check_groups(shares, rows, usage.GROUPS)
    assert sorted(map(tuple, usage.station_usage_groups(spark, sf001).collect())) == rows


@pytest.mark.parametrize("seed", range(3))
def test_usage_groups_are_never_empty(spark, seed):
    rng = random.Random(seed)
    # Few different profiles, many equal ones.
    kinds = [tuple(rng.randint(0, 9) * usage.SCALE // 10 for _ in range(3)) for _ in range(rng.choice([2, 7, 12]))]
    whole = {"s{:02d}".format(i): rng.choice(kinds) for i in range(40)}
    df = spark.createDataFrame([(s, rng.randint(1, 9), list(p)) for s, p in whole.items()], "station string, total long, profile array<long>")
    rows = list(map(tuple, usage.usage_groups(df, 5).collect()))
    check_groups({s: tuple(v / usage.SCALE for v in p) for s, p in whole.items()}, rows, 5)
    assert usage.usage_groups(df.limit(0)).count() == 0


def cheapest_split(x, least):
    """The least price of all splits into levels, by trying them."""
    price = np.mean(np.diff(x) ** 2) * math.log(len(x))

    @lru_cache(maxsize=None)
    def best(start):
        whole = (float(((x[start:] - x[start:].mean()) ** 2).sum()) + price, 1)
        parts = [whole]
        for end in range(start + least, len(x) - least + 1):
            rest = best(end)
            parts.append((float(((x[start:end] - x[start:end].mean()) ** 2).sum()) + price + rest[0], rest[1] + 1))
        return min(parts)

    return best(0)


@pytest.mark.parametrize("seed", range(12))
def test_levels_cost_least(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(6, 60))
    x = rng.normal(1, 0.1, n) + np.repeat(rng.normal(0, 0.3, 6), 10)[:n]
    starts = levels.level_starts(x, 3)
    ends = [*starts[1:], n]
    assert min(b - a for a, b in zip(starts, ends)) >= 3
    price = np.mean(np.diff(x) ** 2) * math.log(n)
    cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + price for a, b in zip(starts, ends))
    expected, count = cheapest_split(x, 3)
    assert cost == pytest.approx(expected) and len(starts) == count


def series(spark, totals):
    start = dt.date(2015, 1, 1)
    rows = [(s, start + dt.timedelta(days=i), t) for s, ts in totals.items() for i, t in enumerate(ts)]
    return spark.createDataFrame(rows, "station string, day date, total bigint")


def test_planted_shifts_are_found_and_weekly_patterns_are_not(spark):
    rng = random.Random(1)
    week = [100, 120, 130, 110, 90, 40, 20]
    plain = [week[i % 7] * 10 for i in range(180)]
    noisy = [int(t * rng.uniform(0.95, 1.05)) for t in plain]
    raised = [int(t * (1.5 if i >= 90 else 1)) for i, t in enumerate(noisy)]
    found = levels.level_shifts(series(spark, {"plain": plain, "noisy": noisy, "raised": raised, "short": [5] * 20, None: plain}))
    rows = {(r.station, r.level): r for r in found.collect()}
    assert set(rows) == {("plain", 1), ("noisy", 1), ("raised", 1), ("raised", 2), ("short", 1)}
    assert rows["raised", 2].first_day == dt.date(2015, 4, 1)
    assert rows["raised", 2].change == pytest.approx(0.5, abs=0.05)
    assert rows["raised", 1].change is None


def test_backtest_only_knows_earlier_days(spark, sf001):
    days = forecast.known_days(spark, sf001)
    rows = {(r.station, r.day): (r.actual, r.predicted) for r in forecast.backtest(days).collect()}
    last = max(day for _, day in rows)
    start = last - dt.timedelta(days=27)
    changed = days.withColumn("total", F.when(F.col("day") >= F.lit(start), 7 * F.col("total") + 1).otherwise(F.col("total")))
    again = {(r.station, r.day): r.predicted for r in forecast.backtest(changed).collect()}
    assert again == {k: p for k, (_, p) in rows.items()}
    plain = {}
    for r in days.where(F.col("day") < F.lit(start)).collect():
        plain.setdefault((r.station, r.day.weekday()), []).append(r.total)
        plain.setdefault(r.station, []).append(r.total)
    known = {r.station for r in days.where(F.col("day") < F.lit(start)).collect()}
    assert set(rows) == {(r.station, r.day) for r in days.where(F.col("day") >= F.lit(start)).collect() if r.station in known}
    usual = [abs(a - np.mean(plain.get((s, d.weekday()), plain[s]))) for (s, d), (a, _) in rows.items()]
    assert np.mean([abs(a - p) for a, p in rows.values()]) <= 1.05 * np.mean(usual)


def test_backtest_errors(spark):
    tested = spark.createDataFrame([("A", 10, 12.0), ("A", 10, 6.0), ("B", 1, 1.0)], "station string, actual bigint, predicted double")
    errors = {(r.station, r.overall): (r.mean_absolute_error, r.days) for r in forecast.backtest_errors(tested).collect()}
    assert errors == {("A", False): (3.0, 2), ("B", False): (0.0, 1), (None, True): (2.0, 3)}
