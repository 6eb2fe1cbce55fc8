"""Invariants between queries: counts that must add up and modes that must agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import marts
from flightdeck.plans import event_queries as e
from flightdeck.plans import flight_queries as q


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    return q.enriched_input(spark, sf001).checkpoint()


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_flight_totals_add_up(enriched):
    n = enriched.count()
    assert total(marts.airline_performance(enriched), "total_flights") == n
    assert total(marts.route_performance(enriched), "total_flights") == n
    assert total(marts.monthly_trends(enriched), "total_flights") == n
    assert total(marts.airport_performance(enriched), "total_flights") == 2 * n


def test_audit_and_duplicate_groups_agree(spark, sf001):
    audit = q.row_count_audit(spark, sf001).first()
    assert audit["raw_rows"] == audit["valid_rows"] + audit["rejected_rows"] + audit["duplicate_rows"]
    groups = q.duplicate_flight_groups(spark, sf001)
    assert total(groups, "row_count") - groups.count() == audit["duplicate_rows"]
    assert q.quarantine_rejected_flights(spark, sf001).count() == audit["rejected_rows"]


def test_as_written_mart_is_the_carrier_slice(spark, sf001):
    argmax = q.delay_reasons(spark, sf001).filter(F.col("PrimaryDelayReason") == "Carrier")
    as_written = q.delay_reasons_as_written(spark, sf001)
    assert sorted(map(tuple, argmax.collect()), key=str) == sorted(map(tuple, as_written.collect()), key=str)


def test_delay_reasons_are_ordered(spark, sf001):
    rows = q.delay_reasons(spark, sf001).collect()
    keys = [(-1 if r["Year"] is None else r["Year"], -r["incident_count"], r["PrimaryDelayReason"]) for r in rows]
    assert keys == sorted(keys)


def test_month_reads_cover_every_enriched_row(spark, sf001, enriched):
    months = [tuple(r) for r in enriched.select("Year", "Month").distinct().collect() if r[0] is not None]
    counted = sum(q.enriched_month_read(spark, sf001, year=y, month=m).count() for y, m in months[:3])
    expected = enriched.filter(F.struct("Year", "Month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in months[:3]])).count()
    assert counted == expected


def test_event_counts_add_up(spark, sf001):
    messages = e.messages(spark, sf001).count()
    assert total(e.status_breakdown(spark, sf001), "event_count") == messages
    assert total(e.airline_avg_delay(spark, sf001), "event_count") == messages
    deliveries = total(e.deduplicated_flight_events(spark, sf001), "deliveries")
    assert deliveries == e.messages(spark, sf001).filter(F.col("value").isNotNull()).count()
