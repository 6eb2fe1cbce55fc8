"""Dates on which an airline's delay rate moves to another level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.measures import flights

#: Costs closer than this are equal, so that rounding does not decide between cuts.
TOLERANCE = 1e-9


def best_levels(counts: np.ndarray, delayed: np.ndarray, penalty: float) -> list[int]:
    """First days of the levels that daily counts are best cut into.

    A level costs twice the negative log likelihood of its days at one rate,
    and ``penalty`` for each level after the first. Equal costs go to fewer
    levels, then to earlier starts. The best cut of the days up to each one is
    built from those before it.
    """
    total, late = (np.concatenate([[0], np.cumsum(values)]).astype(float) for values in (counts, delayed))
    log = lambda part, whole: part * np.log(np.where(part > 0, part, 1) / whole)
    best, levels, last = np.zeros(len(total)), np.zeros(len(total), np.int64), np.zeros(len(total), np.int64)
    best[0] = -penalty
    for day in range(1, len(total)):
        n, d = total[day] - total[:day], late[day] - late[:day]
        cost = best[:day] + penalty - 2 * (log(d, n) + log(n - d, n))
        equal = np.flatnonzero(cost <= cost.min() + TOLERANCE * max(1.0, abs(cost.min())))
        start = equal[levels[equal].argmin()]
        best[day], levels[day], last[day] = cost[start], levels[start] + 1, start
    starts, day = [], len(total) - 1
    while day > 0:
        day = int(last[day])
        starts.append(day)
    return starts[::-1]


def delay_level_shifts(enriched: DataFrame, penalty: float | None = None) -> DataFrame:
    """Per airline the runs of days with one delay rate: first and last day, flights, delayed flights and the rate.

    ``penalty`` is what another level has to gain in likelihood, by default
    twice the log of the airline's days. Flights are summed up by day in Spark
    first, so an airline's task holds a row for each day of its history.
    """
    known = enriched.where("Reporting_Airline is not null and FlightDateParsed is not null")
    daily = known.groupBy("Reporting_Airline", F.col("FlightDateParsed").alias("day")).agg(flights().alias("flights"), F.count_if("IsDelayed").alias("delayed"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = best_levels(days["flights"].to_numpy(), days["delayed"].to_numpy(), 2 * math.log(len(days)) if penalty is None else penalty)
        level = np.searchsorted(starts, np.arange(len(days)), side="right")
        return days.groupby(level).agg(
            Reporting_Airline=("Reporting_Airline", "first"), level_start=("day", "first"), level_end=("day", "last"), flights=("flights", "sum"), delayed_flights=("delayed", "sum")
        )

    levels = daily.groupBy("Reporting_Airline").applyInPandas(cut, "Reporting_Airline string, level_start date, level_end date, flights long, delayed_flights long")
    return levels.withColumn("delay_rate_pct", F.round(F.col("delayed_flights") / F.col("flights") * 100, 2))
