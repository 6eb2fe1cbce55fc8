"""Physical-plan checks: no Python evaluation, pushed-down filters, partition pruning, bounded top-k."""

from __future__ import annotations

import re

import pytest

from flightdeck.plans import event_queries as e
from flightdeck.plans import flight_queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        q.airline_performance,
        q.airport_performance,
        q.delay_reasons,
        q.airline_month_delay_matrix,
        q.aircraft_delay_chain,
        q.approx_arrival_delay_percentiles,
        e.decode_flight_events,
        e.malformed_message_report,
        e.deduplicated_flight_events,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_validity_filters_reach_the_scan(spark, sf0001):
    text = plan_text(q.cleaned_input(spark, sf0001))
    assert "PushedFilters: [IsNotNull(Origin), Not(EqualTo(Origin,))" in text


def test_month_read_prunes_partitions(spark, sf0001):
    text = plan_text(q.enriched_month_read(spark, sf0001))
    assert "PartitionFilters: [isnotnull(Year" in text and "(Month#" in text


def test_feed_is_a_bounded_top_k(spark, sf0001):
    assert "TakeOrderedAndProject(limit=100" in plan_text(e.live_flight_feed(spark, sf0001))
    assert "TakeOrderedAndProject(limit=10" in plan_text(e.busiest_routes(spark, sf0001))


def test_dedup_aggregates_partially_before_the_shuffle(spark, sf0001):
    text = plan_text(q.cleaned_input(spark, sf0001))
    assert "partial_min" in text


def test_dedup_shuffles_one_flat_struct(spark, sf0001):
    aggregated = q.cleaned_input(spark, sf0001)._jdf.queryExecution().optimizedPlan().children().head().schema().simpleString()
    assert "_first:struct<" in aggregated and aggregated.count("struct<") == 2  # the row and _first


def test_connections_are_shuffled_by_airport_pair_alone(spark, sf0001):
    text = plan_text(q.missed_connection_risk(spark, sf0001))
    assert re.search(r"hashpartitioning\(airport#\d+, other#\d+, \d+\)", text)
    assert not re.search(r"hashpartitioning\(airport#\d+, other#\d+, minute", text)


def test_schedules_are_shuffled_by_route_alone(spark, sf0001):
    text = plan_text(e.event_schedule_match(spark, sf0001))
    assert re.search(r"hashpartitioning\(origin#\d+, destination#\d+, \d+\)", text)
    assert not re.search(r"hashpartitioning\(origin#\d+, destination#\d+, minute", text)
