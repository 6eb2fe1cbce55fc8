"""Derived flight columns: calendar parts, delay flags, route and delay cause."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.functions.parsing import strict_date
from flightdeck.schemas import DELAY_CAUSES

# Arrival delay (minutes) from which a flight counts as delayed.
DELAY_THRESHOLD_MINUTES = 15

# Upper bounds of the delay categories, in minutes: OnTime < 15 <= Minor < 60 <= Major < 180 <= Severe.
CATEGORY_BOUNDS = [(15, "OnTime"), (60, "Minor"), (180, "Major")]


def flight_date(text: Column) -> Column:
    """``FlightDateParsed``: strict ``yyyy-MM-dd`` date, else NULL."""
    return strict_date(text)


def calendar_parts(date: Column) -> dict[str, Column]:
    """``Year``, ``Month`` and ``DayOfWeek`` (1 = Sunday .. 7 = Saturday) of a date."""
    return {
        "Year": F.year(date),
        "Month": F.month(date),
        "DayOfWeek": F.dayofweek(date),
    }


def is_weekend(day_of_week: Column) -> Column:
    """Saturday or Sunday; an unknown day is not a weekend."""
    return F.coalesce(day_of_week.isin(1, 7), F.lit(False))


def season(month: Column) -> Column:
    """Meteorological season; any other value, NULL included, is ``Fall``."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def is_delayed(arr_delay_minutes: Column) -> Column:
    """Arrived 15 or more minutes late; an unknown delay is not delayed."""
    return F.coalesce(arr_delay_minutes >= DELAY_THRESHOLD_MINUTES, F.lit(False))


def delay_category(cancelled: Column, arr_delay_minutes: Column) -> Column:
    """Delay bucket; the first matching rule wins and cancellation comes first."""
    expr = F.when(cancelled == 1, "Cancelled").when(arr_delay_minutes.isNull(), "Unknown")
    for bound, label in CATEGORY_BOUNDS:
        expr = expr.when(arr_delay_minutes < bound, label)
    return expr.otherwise("Severe")


def route_id(origin: Column, dest: Column) -> Column:
    """Directional route ``ORIGIN-DEST``."""
    return F.concat_ws("-", origin, dest)


def _cause_values() -> list[tuple[Column, str]]:
    return [(F.coalesce(F.col(c), F.lit(0.0)), label) for c, label in DELAY_CAUSES]


def primary_delay_reason(mode: str = "argmax") -> Column:
    """Label of the delay cause with the most minutes.

    Causes are read with NULL as 0. ``'None'`` when the largest is 0.
    ``mode="argmax"`` names the largest cause, ties going to the earlier of
    Carrier, Weather, NAS, Security, LateAircraft. ``mode="as_written"``
    reproduces the legacy expression used by earlier mart runs, which names ``Carrier``
    when Carrier is (or ties for) the largest and gives NULL otherwise.
    """
    causes = _cause_values()
    largest = F.greatest(*[v for v, _ in causes])
    expr = F.when(largest == 0, "None")
    if mode == "argmax":
        for value, label in causes:
            expr = expr.when(value == largest, label)
        return expr
    if mode == "as_written":
        value, label = causes[0]
        return expr.when(value == largest, label)
    raise ValueError(f"unknown primary delay reason mode: {mode!r}")


def primary_delay_minutes(reason: Column) -> Column:
    """Minutes in the cause column that ``reason`` names (NULL as 0.0); 0.0 otherwise."""
    expr = None
    for cause, label in DELAY_CAUSES:
        expr = (F.when if expr is None else expr.when)(reason == label, F.coalesce(F.col(cause), F.lit(0.0)))
    return expr.otherwise(0.0)
