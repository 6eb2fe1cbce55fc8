"""Shared mart measures: counts, rounded averages and safe percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_pct(num: Column, den: Column) -> Column:
    """``num / den * 100`` rounded half-up to 2 places; 0.0 unless ``den`` > 0."""
    return F.round(F.when(den > 0, num / den * 100).otherwise(F.lit(0.0)), 2)


def avg2(value: Column) -> Column:
    """Mean of the non-NULL values rounded half-up to 2 places; NULL when there are none."""
    return F.round(F.avg(value), 2)


def flights() -> Column:
    """Row count of the group."""
    return F.count(F.lit(1))


def delayed() -> Column:
    """Flights flagged ``IsDelayed``."""
    return F.count_if(F.col("IsDelayed"))


def cancelled() -> Column:
    """Flights with ``Cancelled`` = 1."""
    return F.count_if(F.col("Cancelled") == 1)
