"""Reference SQL for the event queries, written for DuckDB over ``flight_messages``.

Each constant states the result of the Spark query of the same name; the
test suite runs both and compares them. Timestamps are produced as
``TIMESTAMP WITH TIME ZONE`` from zone-less text read as UTC.
"""

from __future__ import annotations

from flightdeck.plans.flight_sql import ENRICHED, _avg

_STRING_FIELDS = ["flight_id", "airline", "origin", "destination", "status"]
_EVENT_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"


def _field(name: str) -> str:
    return f"CASE WHEN ok AND json_type(txt, '$.{name}') = 'VARCHAR' THEN json_extract_string(txt, '$.{name}') END"


DECODED = f"""WITH m AS (
  SELECT *, TRY(decode(value)) AS txt FROM flight_messages
), p AS (
  SELECT *, coalesce(txt IS NOT NULL AND regexp_full_match(txt, '\\s*\\{{[\\s\\S]*\\}}\\s*') AND json_valid(txt), false) AS ok FROM m
), d AS (
  SELECT *,
    {", ".join(f"{_field(f)} AS {f}" for f in _STRING_FIELDS)},
    CASE WHEN ok AND json_type(txt, '$.delay_minutes') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(txt, '$.delay_minutes') AS INTEGER) END AS delay_minutes,
    {_field("event_time")} AS et_text
  FROM p
), events AS (
  SELECT *,
    CASE WHEN regexp_full_match(et_text, '{_EVENT_TIME}') THEN TRY_CAST(replace(et_text, 'T', ' ') AS TIMESTAMP) END AS et_naive
  FROM d
), decoded AS (
  SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp"), et_naive AS event_time FROM events
)
"""

_SEVEN = "flight_id, airline, origin, destination, status, delay_minutes, event_time"

DECODE_FLIGHT_EVENTS_SQL = DECODED + f"SELECT {_SEVEN} FROM decoded"

STREAM_FLIGHT_INGEST_SQL = DECODE_FLIGHT_EVENTS_SQL

ENCODE_FLIGHT_EVENTS_SQL = DECODED + """SELECT CAST(json_object(
  'flight_id', flight_id, 'airline', airline, 'origin', origin, 'destination', destination,
  'status', status, 'delay_minutes', delay_minutes, 'event_time', strftime(et_naive, '%Y-%m-%dT%H:%M:%S')) AS VARCHAR) AS value
FROM decoded"""

LIVE_FLIGHT_FEED_SQL = DECODED + f"""SELECT {_SEVEN} FROM decoded
ORDER BY event_time DESC NULLS LAST, flight_id ASC NULLS LAST, airline ASC NULLS LAST, origin ASC NULLS LAST,
  destination ASC NULLS LAST, status ASC NULLS LAST, delay_minutes ASC NULLS LAST
LIMIT 100"""

AIRLINE_AVG_DELAY_SQL = DECODED + f"""SELECT airline, {_avg("delay_minutes")} AS avg_delay_minutes, CAST(count(*) AS BIGINT) AS event_count
FROM decoded GROUP BY airline"""

BUSIEST_ROUTES_SQL = DECODED + """SELECT origin, destination, CAST(count(*) AS BIGINT) AS event_count
FROM decoded GROUP BY origin, destination
ORDER BY event_count DESC, origin ASC NULLS LAST, destination ASC NULLS LAST LIMIT 10"""

STATUS_BREAKDOWN_SQL = DECODED + """SELECT status, CAST(count(*) AS BIGINT) AS event_count,
  CAST(round(CAST(CAST(count(*) / (SELECT count(*) FROM decoded) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct
FROM decoded GROUP BY status"""

ROUTE_STATUS_MIX_SQL = DECODED + """SELECT origin, destination, CAST(count(*) AS BIGINT) AS events,
  CAST(sum(CASE WHEN status = 'DELAYED' THEN 1 ELSE 0 END) AS BIGINT) AS delayed_events,
  CAST(sum(CASE WHEN status = 'CANCELLED' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_events,
  CAST(round(CAST(CAST(sum(CASE WHEN status = 'DELAYED' THEN 1 ELSE 0 END) / count(*) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS delayed_share_pct
FROM decoded GROUP BY origin, destination"""

MALFORMED_MESSAGE_REPORT_SQL = DECODED + """SELECT topic, "partition", "offset", "timestamp",
  CASE WHEN value IS NULL THEN 'null_value' WHEN regexp_full_match(coalesce(txt, 'x'), '\\s*') THEN 'empty_value' ELSE 'not_json' END AS problem
FROM decoded WHERE NOT ok"""

DEDUPLICATED_FLIGHT_EVENTS_SQL = DECODED + f"""SELECT {_SEVEN}, CAST(count(*) AS BIGINT) AS deliveries
FROM decoded WHERE value IS NOT NULL GROUP BY value, {_SEVEN}"""

EVENT_LAG_PROFILE_SQL = DECODED + """, lagged AS (
  SELECT airline, CAST(floor((epoch_us("timestamp") - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag
  FROM decoded WHERE event_time IS NOT NULL)
SELECT airline, CAST(count(*) AS BIGINT) AS events, CAST(sum(CASE WHEN lag > 600 THEN 1 ELSE 0 END) AS BIGINT) AS late_events,
  max(lag) AS max_lag_seconds, min(lag) AS min_lag_seconds
FROM lagged GROUP BY airline"""

WINDOWED_STATUS_COUNTS_SQL = DECODED + """SELECT date_trunc('hour', et_naive) AS window_start,
  date_trunc('hour', et_naive) + INTERVAL 1 HOUR AS window_end, status, CAST(count(*) AS BIGINT) AS event_count
FROM decoded WHERE et_naive IS NOT NULL GROUP BY date_trunc('hour', et_naive), status"""

HOURLY_AIRLINE_DELAY_STREAM_SQL = DECODED + f"""SELECT date_trunc('hour', et_naive) AS window_start, airline,
  CAST(count(*) AS BIGINT) AS events, {_avg("delay_minutes")} AS avg_delay_minutes
FROM decoded WHERE et_naive IS NOT NULL GROUP BY date_trunc('hour', et_naive), airline"""

LATE_EVENT_DROP_REPORT_SQL = DECODED + """, met AS (
  SELECT time_bucket(INTERVAL 1 HOUR, et_naive) AS hour,
    max(et_naive) OVER (ORDER BY "timestamp", topic, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM decoded WHERE et_naive IS NOT NULL
)
SELECT hour AS window_start, hour + INTERVAL 1 HOUR AS window_end, count(*) AS events,
  count(*) FILTER (WHERE hour + INTERVAL 1 HOUR <= newest - INTERVAL 10 MINUTE) AS dropped_events
FROM met GROUP BY hour"""

UNUSUAL_DELAY_ALERTS_SQL = ENRICHED + DECODED.replace("WITH m AS", ", m AS", 1) + f""", ranked AS (
  SELECT Origin, Dest, ArrDelayMinutes, cume_dist() OVER (PARTITION BY Origin, Dest ORDER BY ArrDelayMinutes) AS part,
    count(*) OVER (PARTITION BY Origin, Dest) AS past_flights
  FROM enriched WHERE ArrDelayMinutes IS NOT NULL
), limits AS (
  SELECT Origin AS route_from, Dest AS route_to, past_flights, min(ArrDelayMinutes) AS p90_delay_minutes FROM ranked WHERE part >= 0.9 GROUP BY ALL
)
SELECT topic, "partition", "offset", {_SEVEN}, past_flights, p90_delay_minutes
FROM decoded JOIN limits ON origin = route_from AND destination = route_to
WHERE delay_minutes > p90_delay_minutes"""
