"""Days on which a title's daily listening moved to a lastingly higher or lower level."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse import schema as S
from bookpulse.operators.marts import MartBuilder

DAY = "session_date"
SHORTEST_RUN = 7
# Costs closer than this part of the series' squares are rounding, so they count as equal.
ROUNDING = 1e-12


def cheapest_cuts(series: np.ndarray, shortest: int = SHORTEST_RUN) -> tuple[int, ...]:
    """Where to cut a series into runs of at least `shortest` values.

    A cutting costs the squared deviations from each run's mean, and per cut three times
    the noise (half the mean squared step between neighbours) times the log of the length.
    Of equally cheap cuttings the one with fewer, then earlier cuts is taken.
    """
    length = len(series)
    if length < 2 * shortest:
        return ()
    near = ROUNDING * float((series**2).sum())
    price = 3 * float((np.diff(series) ** 2).mean()) / 2 * np.log(length)
    values = series - series.mean()
    sums, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values**2)]
    cost, cuts = np.full(length + 1, np.inf), [()] * (length + 1)
    cost[0] = -price  # the first run needs no cut
    for end in range(shortest, length + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + price + np.maximum(spread, 0)
        equal = np.flatnonzero(total <= total.min() + near)
        found = [(*cuts[i], int(i)) if i else () for i in equal]
        best = min(range(len(found)), key=lambda k: (len(found[k]), found[k]))
        cost[end], cuts[end] = total[equal[best]], found[best]
    return cuts[length]


SHIFTS = T.ArrayType(
    T.StructType(
        [
            T.StructField("shift_date", T.DateType()),
            T.StructField("hours_before", T.DoubleType()),
            T.StructField("hours_after", T.DoubleType()),
        ]
    )
)


@F.pandas_udf(SHIFTS)
def level_shifts(hours: pd.Series, days: pd.Series, first: pd.Series, length: pd.Series) -> pd.Series:
    """The shifts of each series, given as its days with hours and the span it covers."""
    found = []
    for values, dates, start, count in zip(hours, days, first, length):
        series = np.zeros(count)
        series[[(day - start).days for day in dates]] = values
        bounds = [0, *cheapest_cuts(series), count]
        means = [series[a:b].mean() for a, b in zip(bounds, bounds[1:])]
        found.append(
            [
                {"shift_date": start + timedelta(days=cut), "hours_before": before, "hours_after": after}
                for cut, before, after in zip(bounds[1:-1], means, means[1:])
            ]
        )
    return pd.Series(found, dtype=object)


def demand_shifts(marts: MartBuilder) -> DataFrame:
    """Lasting shifts of each title's daily hours: main_content_id, shift_date, hours_before and hours_after.

    A series runs from the first to the last dated session of all titles, with 0 hours on
    days without sessions, so one title's series is as long as the period and no longer.
    """
    daily = (
        marts.activity.where(F.col(DAY).isNotNull())
        .groupBy(S.TITLE, DAY)
        .agg(F.sum("hours").alias("hours"))
        .join(marts.profile.select(S.TITLE, "copies"), S.TITLE)
        .select(S.TITLE, DAY, (F.col("hours") * F.col("copies")).alias("hours"))
    )
    first = daily.agg(F.min(DAY)).scalar()
    length = daily.agg(F.datediff(F.max(DAY), F.min(DAY)) + 1).scalar()
    series = daily.groupBy(S.TITLE).agg(F.collect_list(F.struct(DAY, "hours")).alias("days"))
    shifts = level_shifts(F.col("days.hours"), F.col(f"days.{DAY}"), first, length)
    return series.select(S.TITLE, F.inline(shifts))
