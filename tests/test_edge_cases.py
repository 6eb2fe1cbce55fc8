"""Hand-written edge cases for cleaning, enrichment, marts and message decoding.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from flightdeck.operators import data_quality, enrichment, events, marts
from flightdeck.schemas import FLIGHT_COLUMNS, MESSAGE_SCHEMA


def raw_rows(spark, rows):
    """Raw text rows: each dict fills some flight columns, the rest are NULL."""
    base = {
        "FlightDate": "2024-01-08",
        "Reporting_Airline": "ZZ",
        "Flight_Number_Reporting_Airline": "1",
        "Origin": "AAA",
        "Dest": "BBB",
        "CRSDepTime": "0900",
        "Distance": "100.00",
    }
    data = [tuple({**base, **r}.get(c) for c in FLIGHT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in FLIGHT_COLUMNS))


def test_safe_pct_and_half_up_rounding(spark):
    from flightdeck.functions.measures import avg2, safe_pct

    df = spark.createDataFrame([(1, 0), (1, None), (1, 8000), (23, 160)], "n long, d long")
    got = [r[0] for r in df.select(safe_pct(F.col("n"), F.col("d"))).collect()]
    assert got == [0.0, 0.0, 0.01, 14.37]
    below = spark.createDataFrame([(1.0,)] * 200 + [(2.0,)], "x double").agg(avg2(F.col("x"))).first()[0]
    assert below == 1.0  # 202 / 201 = 1.00497...
    half = spark.createDataFrame([(1.0,)] * 199 + [(2.0,)], "x double").agg(avg2(F.col("x"))).first()[0]
    assert half == 1.01  # 201 / 200 = 1.005, half-up


def found(result):
    return {tuple(row) for row in result.collect()}


def test_file_report_counts_late_and_unreadable_rows(spark):
    dates = ["2024-02-01", "2024-01-31", "2023-12-01", "2024-03-01", "soon", None]
    raw = raw_rows(spark, [{"FlightDate": d} for d in dates]).withColumn("source_file", F.lit("ontime_2024_02_b001.csv"))
    assert found(data_quality.file_quality_report(raw)) == {("ontime_2024_02_b001.csv", 6, 1, 1, 2)}


def messages(spark, values):
    rows = [
        (None, v if v is None else v.encode("utf-8"), "flight-events", 0, i, datetime.datetime(2025, 3, 3, 0, 0, 0), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decoding_of_bad_and_odd_messages(spark):
    # Messages made up for the test.
    values = [
        '{"flight_id": "FL1", "airline": "Caf\\u00e9 Air", "origin": "AAA", "destination": "BBB", "status": "DELAYED", "delay_minutes": 30, "event_time": "2025-03-03T10:15:00"}',
        "not json",
        '{"flight_id": "FL2", "airl',
        "",
        None,
        '{"flight_id": "FL3", "delay_minutes": "30", "gate": "B2", "event_time": "junk"}',
        '{"flight_id": "FL4", "delay_minutes": 12.5, "event_time": "2025-03-03 10:15:00.250"}',
        '{"flight_id": "FL5", "delay_minutes": 3000000000}',
        "[1, 2]",
        '{"flight_id": "FL6"} trailing',
        "{'flight_id': 'FL7'}",
    ]
    rows = events.decode_events(messages(spark, values)).collect()
    assert len(rows) == len(values)
    assert rows[0]["airline"] == "Café Air" and rows[0]["delay_minutes"] == 30
    assert rows[0]["event_time"] == datetime.datetime(2025, 3, 3, 10, 15)
    for i in (1, 2, 3, 4, 8, 9, 10):
        assert all(v is None for v in rows[i]), (i, rows[i])
    assert rows[5]["flight_id"] == "FL3" and rows[5]["delay_minutes"] is None and rows[5]["event_time"] is None
    assert rows[6]["delay_minutes"] is None and rows[6]["event_time"] == datetime.datetime(2025, 3, 3, 10, 15, 0, 250000)
    assert rows[7]["flight_id"] == "FL5" and rows[7]["delay_minutes"] is None
    problems = {r["offset"]: r["problem"] for r in events.malformed_message_report(messages(spark, values)).collect()}
    assert problems == {1: "not_json", 2: "not_json", 3: "empty_value", 4: "null_value", 8: "not_json", 9: "not_json", 10: "not_json"}


def test_encode_then_decode_round_trip(spark):
    # Messages made up for the test.
    values = [
        '{"flight_id": "FL1", "airline": "Île Aérienne", "origin": "AAA", "destination": "BBB", "status": "ON_TIME", "delay_minutes": 0, "event_time": "2025-03-03T10:15:00"}',
        '{"flight_id": null, "airline": "X", "origin": "AAA", "destination": "BBB", "status": "DELAYED", "delay_minutes": 45, "event_time": "2025-03-03T10:15:09.750"}',
        "not json",
    ]
    decoded = events.decode_events(messages(spark, values))
    encoded = events.encode_events(decoded)
    first = encoded.first()["value"]
    assert first == (
        '{"flight_id":"FL1","airline":"Île Aérienne","origin":"AAA","destination":"BBB",'
        '"status":"ON_TIME","delay_minutes":0,"event_time":"2025-03-03T10:15:00"}'
    )
    again = events.decode_events(encoded.select(F.col("value").cast("binary").alias("value")))
    truncated = decoded.withColumn("event_time", F.date_trunc("second", "event_time"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, truncated.collect()), key=str)


def test_parse_event_time_column(spark):
    df = spark.createDataFrame([("2025-03-03T10:15:00",), ("2025-03-03 10:15:00.5",), ("junk",), ("",), (None,), ("2025-3-3T10:15:00",)], "event_time string")
    got = [r[0] for r in events.parse_event_time(df).collect()]
    assert got == [
        datetime.datetime(2025, 3, 3, 10, 15),
        datetime.datetime(2025, 3, 3, 10, 15, 0, 500000),
        None,
        None,
        None,
        None,
    ]
