"""Flight reports built together from the stored enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import flight_analytics
from flightdeck.plans.batch import ENRICHED_PATH, MissingStageOutputError
from flightdeck.sources import tables

REPORTS_PATH = "processed/reports"

REPORTS = {
    "airline_month_delay_matrix": flight_analytics.airline_month_delay_matrix,
    "route_delay_rank_per_origin": flight_analytics.route_delay_rank_per_origin,
    "cause_minutes_by_airline": flight_analytics.cause_minutes_by_airline,
    "cancellation_code_breakdown": flight_analytics.cancellation_code_breakdown,
    "diverted_flights_by_route": flight_analytics.diverted_flights_by_route,
    "weekday_delay_profile": flight_analytics.weekday_delay_profile,
    "delay_category_distribution": flight_analytics.delay_category_distribution,
    "airline_yoy_delay_change": flight_analytics.airline_yoy_delay_change,
    "city_name_variants": flight_analytics.city_name_variants,
    "route_distance_conflicts": flight_analytics.route_distance_conflicts,
    "airline_origin_rollup": flight_analytics.airline_origin_rollup,
    "tail_daily_utilization": flight_analytics.tail_daily_utilization,
    "airport_busiest_day": flight_analytics.airport_busiest_day,
    "airline_cumulative_flights": flight_analytics.airline_cumulative_flights,
    "hourly_departure_delay": flight_analytics.hourly_departure_delay,
    "airline_hub_concentration": flight_analytics.airline_hub_concentration,
}


def refresh_reports(spark: SparkSession, out_root: str) -> DataFrame:
    """Replace every report under the output root from the enriched table stored there; each report's name and rows.

    Raw rows are not read: each report scans only its own columns of the
    stored table. Fails when there is none.
    """
    root = out_root.rstrip("/")
    stored = f"{root}/{ENRICHED_PATH}"
    if not tables.table_exists(spark, stored):
        raise MissingStageOutputError(f"the reports need {stored}, which the enrich stage writes")
    counts = []
    for name, report in REPORTS.items():
        path = f"{root}/{REPORTS_PATH}/{name}"
        tables.write_table(report(tables.read_table(spark, stored)), path)
        counts.append((name, tables.read_table(spark, path).count()))
    return spark.createDataFrame(counts, "report string, row_count long")
