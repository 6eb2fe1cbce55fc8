"""Event messages: exactly one JSON object each, and event times that no session zone changes."""

from __future__ import annotations

import datetime as dt

import pytest
from flightdeck.operators.events import decode_events, encode_events, live_status_board, malformed_message_report

#: Made-up events for the tests.
GOOD = '{"flight_id":"F1","airline":"AA","origin":"JFK","destination":"LAX","status":"On Time","delay_minutes":3,"event_time":"2025-03-09T02:30:00"}'


def test_only_one_whole_object_is_an_event(spark):
    values = [GOOD, f" {GOOD}\n", GOOD + GOOD, f"{GOOD},{GOOD}", GOOD + " junk}", "{", "[]", None, ""]
    rows = [("t", 0, i, dt.datetime(2025, 1, 1), None if v is None else bytearray(v.encode())) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    assert [r.flight_id for r in decode_events(messages).collect()] == ["F1", "F1"] + [None] * 7
    problems = {r.offset: r.problem for r in malformed_message_report(messages).collect()}
    assert problems == {2: "not_json", 3: "not_json", 4: "not_json", 5: "not_json", 6: "not_json", 7: "null_value", 8: "empty_value"}


def test_wrongly_typed_delay_leaves_the_other_fields(spark):
    value = GOOD.replace(":3,", ':"3",')
    (row,) = decode_events(spark.createDataFrame([(bytearray(value.encode()),)], "value binary")).collect()
    assert (row.flight_id, row.delay_minutes, row.status) == ("F1", None, "On Time")


def test_event_time_survives_a_zone_with_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        messages = spark.createDataFrame([(bytearray(GOOD.encode()),)], "value binary")
        assert encode_events(decode_events(messages)).first().value == GOOD
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_status_board_takes_one_whole_latest_event(spark):
    """Ties go to the greater offset, nulls of the latest event stay, and another day is another row."""
    event = lambda status, delay, time: GOOD.replace("On Time", status).replace(":3,", f":{delay},").replace("2025-03-09T02:30:00", time)
    values = [event("A", 1, "2025-03-09T10:00:00"), event("B", 2, "2025-03-09T12:00:00"), event("C", "null", "2025-03-09T12:00:00"), event("D", 4, "2025-03-10T00:00:00")]
    rows = [("t", 0, i, bytearray(v.encode())) for i, v in enumerate(values)]
    board = live_status_board(spark.createDataFrame(rows, "topic string, partition int, offset long, value binary"))
    found = {(str(r.event_date), r.status, r.delay_minutes) for r in board.collect()}
    assert found == {("2025-03-09", "C", None), ("2025-03-10", "D", 4)}
