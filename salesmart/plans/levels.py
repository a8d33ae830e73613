"""Find the months in which an album's monthly revenue moved to another level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_LEVEL = 6
SERIES_AT_ONCE = 1_000


def level_starts(series: np.ndarray, shortest: int = SHORTEST_LEVEL) -> list[list[int]]:
    """For each row of ``series``: where the levels of its cheapest division start, 0 first.

    A division costs the squared distances from each level's mean and, per break,
    3 v ln(n), where v is half the mean squared step between neighbours.  Of equally
    cheap ones that with the fewest breaks wins.  All rows are solved side by side.
    """
    count, n = series.shape
    if n < 2 * shortest:
        return [[0]] * count
    moved = series - series[:, :1]  # leaves equal values exactly zero
    sums, squares = (np.concatenate([np.zeros((count, 1)), np.cumsum(x, axis=1)], axis=1) for x in (moved, moved**2))
    penalty = 1.5 * (np.diff(moved, axis=1) ** 2).mean(axis=1) * np.log(n)
    equal = 1e-11 * squares[:, -1:]
    best, breaks = np.full((count, n + 1), np.inf), np.zeros((count, n + 1), np.int64)
    start = np.zeros((count, n + 1), np.int64)
    best[:, 0] = -penalty  # the first level starts without a break
    breaks[:, 0] = -1
    rows = np.arange(count)
    for end in range(shortest, n + 1):
        first = np.r_[0, shortest : end - shortest + 1]
        inside = squares[:, [end]] - squares[:, first] - (sums[:, [end]] - sums[:, first]) ** 2 / (end - first)
        cost = best[:, first] + penalty[:, None] + inside
        cheap = cost <= cost.min(axis=1, keepdims=True) + equal
        chosen = np.where(cheap, breaks[:, first], n).argmin(axis=1)
        best[:, end], start[:, end] = cost[rows, chosen], first[chosen]
        breaks[:, end] = breaks[rows, first[chosen]] + 1
    found = []
    for row in range(count):
        starts = [int(start[row, n])]
        while starts[-1]:
            starts.append(int(start[row, starts[-1]]))
        found.append(starts[::-1])
    return found


def album_revenue_breaks(monthly: DataFrame, monthly_by_album: DataFrame) -> DataFrame:
    """Per album title and break: the first month of the new level, and both levels' mean revenue.

    ``monthly`` has the store's months, of which the first and last bound every
    series; ``monthly_by_album`` has the albums' revenue.  Months without revenue
    count as 0 and rows without a year are left out.  A series has one number a
    month, so whole series fit a task however much an album sells.
    """
    number = (F.col("Year") * 12 + F.col("Month") - 1).alias("month")
    first, last = monthly.where("Year IS NOT NULL").agg(F.min(number), F.max(number)).first()
    revenue = F.struct(number, F.coalesce(F.col("TotalRevenue").cast("double"), F.lit(0.0)).alias("revenue"))
    series = monthly_by_album.where("Year IS NOT NULL").groupBy("AlbumName").agg(F.collect_list(revenue).alias("months"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SERIES_AT_ONCE):
                some = batch.iloc[at : at + SERIES_AT_ONCE]
                values = np.zeros((len(some), last - first + 1))
                for row, months in enumerate(some["months"]):
                    for m in months:
                        values[row, m["month"] - first] += m["revenue"]
                rows = []
                for name, value, starts in zip(some["AlbumName"], values, level_starts(values), strict=True):
                    means = [float(level.mean()) for level in np.split(value, starts[1:])]
                    for start, before, after in zip(starts[1:], means, means[1:], strict=False):
                        rows.append((name, (first + start) // 12, (first + start) % 12 + 1, before, after))
                yield pd.DataFrame(rows, columns=["AlbumName", "Year", "Month", "LevelBefore", "LevelAfter"])

    return series.mapInPandas(run, "AlbumName string, Year int, Month int, LevelBefore double, LevelAfter double")
