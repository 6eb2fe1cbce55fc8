"""Flight event messages: decoding, encoding, dashboard views and message diagnostics.

Every function here works on batch and streaming DataFrames alike, except
the ones that sort and cut (``live_flight_feed``, ``busiest_routes``), which
are dashboard reads of a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.measures import avg2
from flightdeck.functions.parsing import utc_datetime
from flightdeck.schemas import EVENT_COLUMNS

# Strict JSON: reject the lenient spellings Spark's parser accepts by default.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fields as they travel on the wire; event_time stays text until parsed.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("delay_minutes", T.IntegerType()),
        T.StructField("event_time", T.StringType()),
    ]
)

# Parse-only schema: every field is ignored, so a record is flagged only for bad syntax.
_SYNTAX_PROBE = T.StructType([T.StructField("_corrupt_record", T.StringType())])

_VALUE_PROBE = T.StructType([T.StructField("value", T.StringType())])

# Text shaped like one JSON object: optional white space, braces at both ends.
_OBJECT_SHAPE = r"^\s*\{[\s\S]*\}\s*$"


def message_text(value: Column) -> Column:
    """Message bytes read as UTF-8 text."""
    return value.cast("string")


def _objects(text: Column, schema: T.StructType) -> Column:
    """The objects that the text holds when read as the inside of a JSON array; NULL if it is no such text."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)


def _one_object(text: Column, objects: Column) -> Column:
    """Whether the text is exactly one JSON object, with nothing before or after it.

    A bracket in the text could end the array of ``objects`` early, and a brace
    the value of a field, with the rest unread. No text does both.
    """
    value = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), _VALUE_PROBE, JSON_OPTIONS)["value"]
    return F.coalesce(F.is_valid_utf8(text) & text.rlike(_OBJECT_SHAPE) & (F.size(objects) == 1) & value.isNotNull(), F.lit(False))


def decode_events(messages: DataFrame) -> DataFrame:
    """One event row per message: seven typed columns, all NULL for a NULL, empty or malformed value.

    Strings keep their exact decoded text. ``delay_minutes`` is NULL unless
    the field is a JSON integer that fits 32 bits (quoted or fractional
    numbers give NULL while the other fields survive). ``event_time`` is the
    zone-less ``yyyy-MM-dd[T ]HH:mm:ss[.f]`` text read as UTC, else NULL.
    """
    return decode_with_metadata(messages, keep=())


def decode_with_metadata(messages: DataFrame, keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Decoded events with message columns (for example the broker timestamp) carried in front."""
    text = message_text(F.col("value"))
    parsed = _objects(text, WIRE_SCHEMA)
    return messages.select(*keep, F.get(parsed, F.lit(0)).alias("_e"), _one_object(text, parsed).alias("_ok")).select(
        *keep,
        *[F.when(F.col("_ok"), F.col(f"_e.{c}")).alias(c) for c in EVENT_COLUMNS[:-1]],
        F.when(F.col("_ok"), utc_datetime(F.col("_e.event_time"))).alias("event_time"),
    )


def parse_event_time(events: DataFrame, column: str = "event_time") -> DataFrame:
    """Replace a zone-less event-time text column with its instant, read as UTC (bad text gives NULL)."""
    return events.withColumn(column, utc_datetime(F.col(column)))


def message_problem(value: Column) -> Column:
    """``null_value``, ``empty_value`` or ``not_json`` (first that applies), else NULL for a JSON object."""
    text = message_text(value)
    return (
        F.when(value.isNull(), "null_value")
        .when(text.rlike(r"^\s*$"), "empty_value")
        .when(~_one_object(text, _objects(text, _SYNTAX_PROBE)), "not_json")
    )


def malformed_message_report(messages: DataFrame) -> DataFrame:
    """Messages whose value is NULL, blank or not exactly one JSON object, with the problem found.

    Objects with missing, extra or wrongly typed fields are well-formed and
    not reported.
    """
    return (
        messages.select("topic", "partition", "offset", "timestamp", message_problem(F.col("value")).alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Events serialised as the producer's compact JSON: seven keys in order, NULLs kept, time to the second in UTC."""
    # Counted from the epoch without a zone, so that no hour is skipped or doubled by the session's zone.
    since_epoch = F.make_dt_interval(secs=F.unix_seconds("event_time"))
    wall_clock = F.translate((F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch).cast("string"), " ", "T")
    payload = F.struct(
        *[F.col(c) for c in EVENT_COLUMNS[:-1]],
        wall_clock.alias("event_time"),
    )
    return events.select(F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def live_flight_feed(events: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` events by event time (NULL times last), ties broken by the other columns."""
    order = [F.desc_nulls_last("event_time")] + [F.asc_nulls_last(c) for c in EVENT_COLUMNS[:-1]]
    return events.orderBy(*order).limit(n)


def airline_avg_delay(events: DataFrame) -> DataFrame:
    """Per airline (exact text, NULL a group): average delay minutes (zeros included) and event count."""
    return events.groupBy("airline").agg(
        avg2(F.col("delay_minutes")).alias("avg_delay_minutes"), F.count(F.lit(1)).alias("event_count")
    )


def busiest_routes(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (origin, destination) pairs with the most events; ties by origin, then destination."""
    counts = events.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("event_count"))
    return counts.orderBy(F.desc("event_count"), F.asc_nulls_last("origin"), F.asc_nulls_last("destination")).limit(n)


def status_breakdown(events: DataFrame) -> DataFrame:
    """Per exact status value: event count and share of all events.

    The total is a window over the few aggregated rows, not a second scan.
    """
    counts = events.groupBy("status").agg(F.count(F.lit(1)).alias("event_count"))
    total = F.sum("event_count").over(Window.partitionBy())
    return counts.withColumn("share_pct", F.round(F.col("event_count") / total * 100, 2))


def route_status_mix(events: DataFrame) -> DataFrame:
    """Per event route: events, delayed and cancelled events, and the delayed share."""
    counts = events.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == "DELAYED").alias("delayed_events"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled_events"),
    )
    return counts.withColumn("delayed_share_pct", F.round(F.col("delayed_events") / F.col("events") * 100, 2))


def event_lag_profile(messages: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per airline: events, late events (broker time more than ``late_after_seconds`` after event time), max and min lag."""
    decoded = decode_with_metadata(messages).filter(F.col("event_time").isNotNull())
    lag = F.floor((F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000)).cast("long")
    return (
        decoded.withColumn("lag", lag)
        .groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("lag") > late_after_seconds).alias("late_events"),
            F.max("lag").alias("max_lag_seconds"),
            F.min("lag").alias("min_lag_seconds"),
        )
    )


def late_event_drop_report(messages: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Per hourly window: its events, and those that a watermark ``delay_seconds`` behind the newest event would drop.

    Events arrive by broker time, then topic, partition and offset; each meets
    the watermark of all that arrived before it, and is dropped if its window
    has closed by then. The newest event time so far comes from a running
    maximum over the minutes of arrival, and one within the minute, so no task
    sorts more than a minute's events.
    """
    timed = decode_with_metadata(messages, keep=("timestamp", "topic", "partition", "offset")).where("event_time is not null")
    arrived = timed.select("timestamp", "topic", "partition", "offset", "event_time", F.date_trunc("minute", "timestamp").alias("_minute"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    minutes = (
        arrived.groupBy("_minute").agg(F.max("event_time").alias("_newest"))
        .select("_minute", F.max("_newest").over(before(Window.orderBy("_minute"))).alias("_earlier"))
    )
    in_minute = F.max("event_time").over(before(Window.partitionBy("_minute").orderBy("timestamp", "topic", "partition", "offset")))
    met = arrived.withColumn("_seen", in_minute).join(minutes, "_minute").select("event_time", F.greatest("_seen", "_earlier").alias("_newest"))
    hours = met.select(F.window("event_time", "1 hour").alias("w"), "_newest")
    closed = F.unix_micros("w.end") <= F.unix_micros("_newest") - delay_seconds * 1_000_000
    return hours.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(closed).alias("dropped_events")
    )


def deduplicated_flight_events(messages: DataFrame) -> DataFrame:
    """One decoded event per distinct message value (byte-exact), with its delivery count.

    Retries are collapsed by grouping on the raw bytes, with partial
    aggregation, before anything is decoded, so each distinct payload is
    parsed once.
    """
    deliveries = (
        messages.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    return decode_with_metadata(deliveries, keep=("deliveries",)).select(*EVENT_COLUMNS, "deliveries")


def live_status_board(messages: DataFrame) -> DataFrame:
    """The latest event of every flight id and UTC event date, as one whole event.

    Equal event times go to the greatest offset, then partition, then topic.
    Messages without a flight id or event time are left out.
    """
    events = decode_with_metadata(messages, keep=("topic", "partition", "offset")).where("flight_id is not null and event_time is not null")
    event_date = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    fields = ["airline", "origin", "destination", "status", "delay_minutes", "event_time"]
    return (
        events.groupBy("flight_id", event_date.alias("event_date"))
        .agg(F.max_by(F.struct(*fields), F.struct("event_time", "offset", "partition", "topic")).alias("latest"))
        .select("flight_id", "event_date", "latest.*")
    )
