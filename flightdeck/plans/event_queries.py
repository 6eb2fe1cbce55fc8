"""Event queries over a folder holding the ``flight_messages`` table.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import events, schedules
from flightdeck.plans.flight_queries import enriched_input
from flightdeck.sources.tables import read_table

MESSAGES_TABLE = "flight_messages"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message records as a message-queue source delivers them."""
    return read_table(spark, f"{data_dir.rstrip('/')}/{MESSAGES_TABLE}.parquet")


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into the seven event columns."""
    return events.decode_events(messages(spark, data_dir))


def decode_flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven typed event columns per message; malformed messages as NULL rows."""
    return decoded(spark, data_dir)


def encode_flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events serialised back to the producer's JSON."""
    return events.encode_events(decoded(spark, data_dir))


def live_flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest events."""
    return events.live_flight_feed(decoded(spark, data_dir))


def airline_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delay per airline."""
    return events.airline_avg_delay(decoded(spark, data_dir))


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest event routes."""
    return events.busiest_routes(decoded(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count and share per status."""
    return events.status_breakdown(decoded(spark, data_dir))


def route_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed and cancelled events per route."""
    return events.route_status_mix(decoded(spark, data_dir))


def malformed_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not one JSON object."""
    return events.malformed_message_report(messages(spark, data_dir))


def deduplicated_flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct message payloads, decoded, with delivery counts."""
    return events.deduplicated_flight_events(messages(spark, data_dir))


def event_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline: how late events reach the topic."""
    return events.event_lag_profile(messages(spark, data_dir))


def late_event_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: events that a watermark of ten minutes would drop."""
    return events.late_event_drop_report(messages(spark, data_dir))


def live_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every flight and day: the latest event of each."""
    return events.live_status_board(messages(spark, data_dir))


def event_schedule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the last flight scheduled on its route by the same weekday and time a year before."""
    return schedules.event_schedule_match(messages(spark, data_dir), enriched_input(spark, data_dir))
