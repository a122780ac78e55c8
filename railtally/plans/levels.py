"""Days from which a station's validations stay higher or lower than before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.plans import common as C
from railtally.util import ship_package

MIN_DAYS = 14
_TIE = 1e-9


def level_starts(x: np.ndarray, min_days: int = MIN_DAYS) -> list[int]:
    """Where the levels of a series start, so that squared distances plus a price per level are least.

    The price grows with the noise, taken from successive differences, and with the
    logarithm of the length.  Of equally good splits the one with fewest levels is taken.
    """
    n = len(x)
    if n < 2 * min_days:
        return [0]
    price = np.mean(np.diff(x) ** 2) * np.log(n)
    centred = x - x.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (centred, centred**2))
    cost, levels, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(min_days, n + 1):
        s = np.arange(0, end - min_days + 1)
        within = squares[end] - squares[s] - (sums[end] - sums[s]) ** 2 / (end - s)
        total = cost[s] + np.maximum(within, 0) + price
        good = np.flatnonzero(total <= total.min() + _TIE)
        best = good[np.argmin(levels[good])]
        cost[end], levels[end], start[end] = total[best], levels[best] + 1, best
    found = [int(start[n])]
    while found[-1]:
        found.append(int(start[found[-1]]))
    return found[::-1]


def level_shifts(days: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Levels of each station's daily totals (station, day, total), apart from the weekly pattern.

    A station's series is one row per day, so it always fits into a task.
    """
    ship_package(days.sparkSession)
    same_weekday = Window.partitionBy("station", F.weekday("day"))
    series = days.where("station is not null and total >= 1").select(
        "station", "day", (F.col("total") / F.avg("total").over(same_weekday)).alias("x")
    )

    def levels(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        x = rows["x"].to_numpy()
        starts = level_starts(x, min_days)
        ends = [*starts[1:], len(x)]
        means = np.array([x[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame(
            {
                "station": key[0],
                "level": range(1, len(starts) + 1),
                "first_day": rows["day"].to_numpy()[starts],
                "last_day": rows["day"].to_numpy()[[b - 1 for b in ends]],
                "change": [None, *(means[1:] / means[:-1] - 1)],
            }
        )

    return series.groupBy("station").applyInPandas(
        levels, "station string, level int, first_day date, last_day date, change double"
    )


def station_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's levels of daily validations, with the change from level to level."""
    return level_shifts(C.daily_totals(C.valid_fact(spark, data_dir)))
