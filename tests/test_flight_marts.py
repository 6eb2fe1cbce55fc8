"""Cleaning, enrichment and the five marts against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from flightdeck.plans import flight_queries as q
from flightdeck.plans import flight_sql as sql

CASES = [
    ("clean_flights", q.clean_flights, sql.CLEAN_FLIGHTS_SQL),
    ("quarantine_rejected_flights", q.quarantine_rejected_flights, sql.QUARANTINE_REJECTED_FLIGHTS_SQL),
    ("row_count_audit", q.row_count_audit, sql.ROW_COUNT_AUDIT_SQL),
    ("enrich_flights", q.enrich_flights, sql.ENRICH_FLIGHTS_SQL),
    ("enriched_month_read", q.enriched_month_read, sql.ENRICHED_MONTH_READ_SQL),
    ("airline_performance", q.airline_performance, sql.AIRLINE_PERFORMANCE_SQL),
    ("route_performance", q.route_performance, sql.ROUTE_PERFORMANCE_SQL),
    ("departure_stats", q.departure_stats, sql.DEPARTURE_STATS_SQL),
    ("arrival_stats", q.arrival_stats, sql.ARRIVAL_STATS_SQL),
    ("airport_performance", q.airport_performance, sql.AIRPORT_PERFORMANCE_SQL),
    ("monthly_trends", q.monthly_trends, sql.MONTHLY_TRENDS_SQL),
    ("delay_reasons", q.delay_reasons, sql.DELAY_REASONS_SQL),
    ("delay_reasons_as_written", q.delay_reasons_as_written, sql.DELAY_REASONS_AS_WRITTEN_SQL),
    ("attributed_delays", q.attributed_delays, sql.ATTRIBUTED_DELAYS_SQL),
    ("primary_delay_reason", q.primary_delay_reason, sql.PRIMARY_DELAY_REASON_SQL),
    ("delay_classification", q.delay_classification, sql.DELAY_CLASSIFICATION_SQL),
    ("flight_calendar", q.flight_calendar, sql.FLIGHT_CALENDAR_SQL),
    ("build_marts", q.build_marts, sql.BUILD_MARTS_SQL),
    ("duplicate_flight_groups", q.duplicate_flight_groups, sql.DUPLICATE_FLIGHT_GROUPS_SQL),
]


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, reference):
    assert_same(query(spark, sf001), reference, sf001)


@pytest.mark.parametrize("name,query,reference", CASES[:4] + CASES[5:7], ids=[c[0] for c in CASES[:4] + CASES[5:7]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, query, reference):
    assert_same(query(spark, odd_dir), reference, odd_dir)
