"""Enrichment: ten derived calendar, delay and route columns on cleaned flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import derived
from flightdeck.schemas import ENRICHED_COLUMNS, FLIGHT_KEY


def enrich_flights(cleaned: DataFrame, reason_mode: str = "argmax", carry: tuple[str, ...] = ()) -> DataFrame:
    """Add FlightDateParsed, Year, Month, DayOfWeek, IsWeekend, Season, IsDelayed,
    DelayCategory, RouteID and PrimaryDelayReason; one output row per input row.

    Built as two batched projections (no shuffle) so Catalyst collapses them
    into one whole-stage-codegen span. Columns named in ``carry`` are passed through at the end.
    """
    parsed = cleaned.withColumn("FlightDateParsed", derived.flight_date(F.col("FlightDate")))
    parts = derived.calendar_parts(F.col("FlightDateParsed"))
    with_calendar = parsed.withColumns(parts)
    enriched = with_calendar.withColumns(
        {
            "IsWeekend": derived.is_weekend(F.col("DayOfWeek")),
            "Season": derived.season(F.col("Month")),
            "IsDelayed": derived.is_delayed(F.col("ArrDelayMinutes")),
            "DelayCategory": derived.delay_category(F.col("Cancelled"), F.col("ArrDelayMinutes")),
            "RouteID": derived.route_id(F.col("Origin"), F.col("Dest")),
            "PrimaryDelayReason": derived.primary_delay_reason(reason_mode),
        }
    )
    return enriched.select(*ENRICHED_COLUMNS, *carry)


def attributed_delays(enriched: DataFrame) -> DataFrame:
    """Flights with a primary delay cause (neither NULL nor ``'None'``), plus ``PrimaryDelayMinutes``."""
    reason = F.col("PrimaryDelayReason")
    return enriched.filter(reason.isNotNull() & (reason != "None")).withColumn(
        "PrimaryDelayMinutes", derived.primary_delay_minutes(reason)
    )


def primary_delay_reason(enriched: DataFrame) -> DataFrame:
    """Per flight: the key, the primary delay cause and the minutes it carries (0.0 for ``'None'``)."""
    return enriched.select(
        *FLIGHT_KEY,
        "PrimaryDelayReason",
        derived.primary_delay_minutes(F.col("PrimaryDelayReason")).alias("PrimaryDelayMinutes"),
    )


def delay_classification(enriched: DataFrame) -> DataFrame:
    """Per flight: the key, Cancelled, ArrDelayMinutes, IsDelayed and DelayCategory."""
    return enriched.select(*FLIGHT_KEY, "Cancelled", "ArrDelayMinutes", "IsDelayed", "DelayCategory")


def flight_calendar(enriched: DataFrame) -> DataFrame:
    """Per flight: the key, parsed date, calendar parts, weekend flag and season."""
    return enriched.select(
        *FLIGHT_KEY, "FlightDateParsed", "Year", "Month", "DayOfWeek", "IsWeekend", "Season"
    )
