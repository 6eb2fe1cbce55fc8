"""Analytic reports over enriched flights against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from flightdeck.plans import flight_queries as q
from flightdeck.plans import flight_sql as sql

CASES = [
    ("airline_month_delay_matrix", q.airline_month_delay_matrix, sql.AIRLINE_MONTH_DELAY_MATRIX_SQL),
    ("route_delay_rank_per_origin", q.route_delay_rank_per_origin, sql.ROUTE_DELAY_RANK_PER_ORIGIN_SQL),
    ("cause_minutes_by_airline", q.cause_minutes_by_airline, sql.CAUSE_MINUTES_BY_AIRLINE_SQL),
    ("cancellation_code_breakdown", q.cancellation_code_breakdown, sql.CANCELLATION_CODE_BREAKDOWN_SQL),
    ("diverted_flights_by_route", q.diverted_flights_by_route, sql.DIVERTED_FLIGHTS_BY_ROUTE_SQL),
    ("weekday_delay_profile", q.weekday_delay_profile, sql.WEEKDAY_DELAY_PROFILE_SQL),
    ("delay_category_distribution", q.delay_category_distribution, sql.DELAY_CATEGORY_DISTRIBUTION_SQL),
    ("airline_yoy_delay_change", q.airline_yoy_delay_change, sql.AIRLINE_YOY_DELAY_CHANGE_SQL),
    ("city_name_variants", q.city_name_variants, sql.CITY_NAME_VARIANTS_SQL),
    ("route_distance_conflicts", q.route_distance_conflicts, sql.ROUTE_DISTANCE_CONFLICTS_SQL),
    ("airline_origin_rollup", q.airline_origin_rollup, sql.AIRLINE_ORIGIN_ROLLUP_SQL),
    ("tail_daily_utilization", q.tail_daily_utilization, sql.TAIL_DAILY_UTILIZATION_SQL),
    ("aircraft_delay_chain", q.aircraft_delay_chain, sql.AIRCRAFT_DELAY_CHAIN_SQL),
    ("tail_turnaround_minutes", q.tail_turnaround_minutes, sql.TAIL_TURNAROUND_MINUTES_SQL),
    ("delay_propagation_by_airline", q.delay_propagation_by_airline, sql.DELAY_PROPAGATION_BY_AIRLINE_SQL),
    ("route_on_time_streaks", q.route_on_time_streaks, sql.ROUTE_ON_TIME_STREAKS_SQL),
    ("airport_busiest_day", q.airport_busiest_day, sql.AIRPORT_BUSIEST_DAY_SQL),
    ("airline_cumulative_flights", q.airline_cumulative_flights, sql.AIRLINE_CUMULATIVE_FLIGHTS_SQL),
    ("hourly_departure_delay", q.hourly_departure_delay, sql.HOURLY_DEPARTURE_DELAY_SQL),
    ("airline_hub_concentration", q.airline_hub_concentration, sql.AIRLINE_HUB_CONCENTRATION_SQL),
    ("airline_delay_index", q.airline_delay_index, sql.AIRLINE_DELAY_INDEX_SQL),
    ("airport_disruption_days", q.airport_disruption_days, sql.AIRPORT_DISRUPTION_DAYS_SQL),
    ("missed_connection_risk", q.missed_connection_risk, sql.MISSED_CONNECTION_RISK_SQL),
    ("numeric_parse_failures", q.numeric_parse_failures, sql.NUMERIC_PARSE_FAILURES_SQL),
    ("file_quality_report", q.file_quality_report, sql.FILE_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, reference):
    assert_same(query(spark, sf001), reference, sf001)


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, query, reference):
    assert_same(query(spark, odd_dir), reference, odd_dir)
