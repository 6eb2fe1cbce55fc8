"""Column lists, types and keys shared by the batch and stream jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 flight columns the batch jobs keep, in output order.
FLIGHT_COLUMNS = [
    "FlightDate",
    "Reporting_Airline",
    "Tail_Number",
    "Flight_Number_Reporting_Airline",
    "Origin",
    "OriginCityName",
    "OriginState",
    "Dest",
    "DestCityName",
    "DestState",
    "CRSDepTime",
    "DepTime",
    "DepDelay",
    "DepDelayMinutes",
    "CRSArrTime",
    "ArrTime",
    "ArrDelay",
    "ArrDelayMinutes",
    "CRSElapsedTime",
    "ActualElapsedTime",
    "AirTime",
    "Distance",
    "Cancelled",
    "CancellationCode",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# The flight columns that are typed as double after cleaning; all others stay text.
NUMERIC_COLUMNS = [
    "DepDelay",
    "DepDelayMinutes",
    "ArrDelay",
    "ArrDelayMinutes",
    "CRSElapsedTime",
    "ActualElapsedTime",
    "AirTime",
    "Distance",
    "Cancelled",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# A flight is identified by these six columns; cleaning keeps one row per key.
FLIGHT_KEY = [
    "FlightDate",
    "Reporting_Airline",
    "Flight_Number_Reporting_Airline",
    "Origin",
    "Dest",
    "CRSDepTime",
]

# Non-key columns in schema order: they decide which duplicate survives.
PAYLOAD_COLUMNS = [c for c in FLIGHT_COLUMNS if c not in FLIGHT_KEY]

# Delay cause columns and their labels, in tie-break order.
DELAY_CAUSES = [
    ("CarrierDelay", "Carrier"),
    ("WeatherDelay", "Weather"),
    ("NASDelay", "NAS"),
    ("SecurityDelay", "Security"),
    ("LateAircraftDelay", "LateAircraft"),
]

# Columns added by enrichment, in output order.
DERIVED_COLUMNS = [
    "FlightDateParsed",
    "Year",
    "Month",
    "DayOfWeek",
    "IsWeekend",
    "Season",
    "IsDelayed",
    "DelayCategory",
    "RouteID",
    "PrimaryDelayReason",
]

ENRICHED_COLUMNS = FLIGHT_COLUMNS + DERIVED_COLUMNS

# The five summary marts, in build order.
MART_NAMES = [
    "airline_performance",
    "route_performance",
    "airport_performance",
    "monthly_trends",
    "delay_reasons",
]

# Message-queue topic the event producer publishes to.
EVENT_TOPIC = "flight-events"

# Decoded flight event, as the live status table stores it.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("delay_minutes", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Record layout of a message-queue source (the Kafka source schema).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def text_schema(columns: list[str]) -> T.StructType:
    """All-text schema in the given column order, as a CSV header declares it."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])
