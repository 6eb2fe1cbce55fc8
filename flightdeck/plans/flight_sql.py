"""Reference SQL for the flight queries, written for DuckDB over the raw tables.

Each constant is a complete query over the views ``raw_flights`` and
``raw_flights_legacy`` that states the same result as the Spark query of the
same name; the test suite runs both and compares them. The SQL is a
specification, not an execution path: the library never runs it.

Rounding: Spark rounds a double half-up on its shortest decimal text
(``round(1.005, 2)`` is 1.01), so the SQL rounds the text form of the
double as a decimal. Averages are written as ``sum / count`` to get the same
double Spark's ``avg`` produces.
"""

from __future__ import annotations

from flightdeck.schemas import FLIGHT_COLUMNS, FLIGHT_KEY, NUMERIC_COLUMNS, PAYLOAD_COLUMNS

_DECIMAL = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _r2(expr: str) -> str:
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


def _avg(col: str) -> str:
    return _r2(f"sum({col}) / count({col})")


def _pct(num: str, den: str) -> str:
    return _r2(f"CASE WHEN ({den}) > 0 THEN ({num}) / ({den}) * 100 ELSE 0.0 END")


def _typed_select() -> str:
    cols = []
    for c in FLIGHT_COLUMNS:
        if c in NUMERIC_COLUMNS:
            cols.append(f"CASE WHEN regexp_full_match({c}, '{_DECIMAL}') THEN TRY_CAST({c} AS DOUBLE) END AS {c}")
        else:
            cols.append(c)
    return ",\n    ".join(cols)


_VALID = (
    "Origin IS NOT NULL AND Origin <> '' AND Dest IS NOT NULL AND Dest <> '' "
    "AND FlightDate IS NOT NULL AND (Distance IS NULL OR Distance > 0)"
)

_REASON = """CASE
      WHEN g = 0 THEN 'None'
      WHEN c0 = g THEN 'Carrier' WHEN c1 = g THEN 'Weather' WHEN c2 = g THEN 'NAS'
      WHEN c3 = g THEN 'Security' WHEN c4 = g THEN 'LateAircraft' END"""

_REASON_AS_WRITTEN = """CASE WHEN g = 0 THEN 'None' WHEN c0 = g THEN 'Carrier' END"""

_MINUTES = """CASE PrimaryDelayReason
      WHEN 'Carrier' THEN coalesce(CarrierDelay, 0.0) WHEN 'Weather' THEN coalesce(WeatherDelay, 0.0)
      WHEN 'NAS' THEN coalesce(NASDelay, 0.0) WHEN 'Security' THEN coalesce(SecurityDelay, 0.0)
      WHEN 'LateAircraft' THEN coalesce(LateAircraftDelay, 0.0) ELSE 0.0 END"""


def _enriched_ctes(reason: str = _REASON) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in PAYLOAD_COLUMNS)
    keys = ", ".join(FLIGHT_KEY)
    return f"""WITH raw AS (
  SELECT * FROM raw_flights UNION ALL BY NAME SELECT * FROM raw_flights_legacy
), typed AS (
  SELECT
    {_typed_select()}
  FROM raw
), valid AS (
  SELECT * FROM typed WHERE {_VALID}
), rejected AS (
  SELECT * FROM typed WHERE NOT ({_VALID})
), cleaned AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1
), dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(FlightDate AS DATE) END AS FlightDateParsed,
    coalesce(CarrierDelay, 0.0) AS c0, coalesce(WeatherDelay, 0.0) AS c1, coalesce(NASDelay, 0.0) AS c2,
    coalesce(SecurityDelay, 0.0) AS c3, coalesce(LateAircraftDelay, 0.0) AS c4
  FROM cleaned
), scored AS (
  SELECT *, greatest(c0, c1, c2, c3, c4) AS g,
    CAST(year(FlightDateParsed) AS INT) AS Year,
    CAST(month(FlightDateParsed) AS INT) AS Month,
    CAST(dayofweek(FlightDateParsed) + 1 AS INT) AS DayOfWeek
  FROM dated
), enriched AS (
  SELECT {", ".join(FLIGHT_COLUMNS)}, FlightDateParsed, Year, Month, DayOfWeek,
    coalesce(DayOfWeek IN (1, 7), false) AS IsWeekend,
    CASE WHEN Month IN (12, 1, 2) THEN 'Winter' WHEN Month IN (3, 4, 5) THEN 'Spring'
         WHEN Month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS Season,
    coalesce(ArrDelayMinutes >= 15, false) AS IsDelayed,
    CASE WHEN Cancelled = 1 THEN 'Cancelled' WHEN ArrDelayMinutes IS NULL THEN 'Unknown'
         WHEN ArrDelayMinutes < 15 THEN 'OnTime' WHEN ArrDelayMinutes < 60 THEN 'Minor'
         WHEN ArrDelayMinutes < 180 THEN 'Major' ELSE 'Severe' END AS DelayCategory,
    concat_ws('-', Origin, Dest) AS RouteID,
    {reason} AS PrimaryDelayReason
  FROM scored
)
"""


ENRICHED = _enriched_ctes()

CLEAN_FLIGHTS_SQL = ENRICHED + "SELECT * FROM cleaned"

QUARANTINE_REJECTED_FLIGHTS_SQL = ENRICHED + "SELECT * FROM rejected"

ROW_COUNT_AUDIT_SQL = ENRICHED + """SELECT
  (SELECT count(*) FROM typed) AS raw_rows,
  (SELECT count(*) FROM cleaned) AS valid_rows,
  (SELECT count(*) FROM rejected) AS rejected_rows,
  (SELECT count(*) FROM valid) - (SELECT count(*) FROM cleaned) AS duplicate_rows"""

ENRICH_FLIGHTS_SQL = ENRICHED + "SELECT * FROM enriched"

ENRICHED_MONTH_READ_SQL = ENRICHED + f"""SELECT {", ".join(c for c in FLIGHT_COLUMNS)}, FlightDateParsed, DayOfWeek,
  IsWeekend, Season, IsDelayed, DelayCategory, RouteID, PrimaryDelayReason, Year, Month
FROM enriched WHERE Year = 2023 AND Month = 7"""

AIRLINE_PERFORMANCE_SQL = ENRICHED + f"""SELECT Reporting_Airline,
  CAST(count(*) AS BIGINT) AS total_flights,
  CAST(sum(CASE WHEN IsDelayed THEN 1 ELSE 0 END) AS BIGINT) AS delayed_flights,
  CAST(sum(CASE WHEN Cancelled = 1 THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_flights,
  {_avg("ArrDelayMinutes")} AS avg_arr_delay_min,
  {_avg("DepDelayMinutes")} AS avg_dep_delay_min,
  {_pct("sum(CASE WHEN IsDelayed THEN 1 ELSE 0 END)", "count(*)")} AS delay_rate_pct,
  {_pct("sum(CASE WHEN Cancelled = 1 THEN 1 ELSE 0 END)", "count(*)")} AS cancellation_rate_pct
FROM enriched GROUP BY Reporting_Airline"""

ROUTE_PERFORMANCE_SQL = ENRICHED + f"""SELECT RouteID, Origin, OriginCityName, Dest, DestCityName,
  CAST(count(*) AS BIGINT) AS total_flights,
  CAST(sum(CASE WHEN IsDelayed THEN 1 ELSE 0 END) AS BIGINT) AS delayed_flights,
  {_avg("ArrDelayMinutes")} AS avg_arr_delay_min,
  {_avg("DepDelayMinutes")} AS avg_dep_delay_min,
  {_avg("Distance")} AS avg_distance_miles
FROM enriched GROUP BY RouteID, Origin, OriginCityName, Dest, DestCityName"""

_DEPARTURES = f"""SELECT Origin AS AirportCode,
  CAST(count(*) AS BIGINT) AS dep_total_flights,
  CAST(sum(CASE WHEN IsDelayed THEN 1 ELSE 0 END) AS BIGINT) AS dep_delayed_flights,
  CAST(sum(CASE WHEN Cancelled = 1 THEN 1 ELSE 0 END) AS BIGINT) AS dep_cancelled_flights,
  {_avg("DepDelayMinutes")} AS avg_dep_delay_min
FROM enriched GROUP BY Origin"""

_ARRIVALS = f"""SELECT Dest AS AirportCode,
  CAST(count(*) AS BIGINT) AS arr_total_flights,
  CAST(sum(CASE WHEN IsDelayed THEN 1 ELSE 0 END) AS BIGINT) AS arr_delayed_flights,
  {_avg("ArrDelayMinutes")} AS avg_arr_delay_min
FROM enriched GROUP BY Dest"""

DEPARTURE_STATS_SQL = ENRICHED + _DEPARTURES

ARRIVAL_STATS_SQL = ENRICHED + _ARRIVALS

AIRPORT_PERFORMANCE_SQL = ENRICHED + f""", dep AS ({_DEPARTURES}), arr AS ({_ARRIVALS})
SELECT coalesce(dep.AirportCode, arr.AirportCode) AS AirportCode,
  dep_total_flights, dep_delayed_flights, dep_cancelled_flights, avg_dep_delay_min,
  arr_total_flights, arr_delayed_flights, avg_arr_delay_min,
  CAST(coalesce(dep_total_flights, 0) + coalesce(arr_total_flights, 0) AS BIGINT) AS total_flights,
  CAST(coalesce(dep_delayed_flights, 0) + coalesce(arr_delayed_flights, 0) AS BIGINT) AS total_delayed_flights,
  {_pct("coalesce(dep_delayed_flights, 0) + coalesce(arr_delayed_flights, 0)",
        "coalesce(dep_total_flights, 0) + coalesce(arr_total_flights, 0)")} AS overall_delay_rate_pct
FROM dep FULL OUTER JOIN arr ON dep.AirportCode = arr.AirportCode"""

MONTHLY_TRENDS_SQL = ENRICHED + f"""SELECT Year, Month, Season,
  CAST(count(*) AS BIGINT) AS total_flights,
  CAST(sum(CASE WHEN IsDelayed THEN 1 ELSE 0 END) AS BIGINT) AS total_delayed,
  CAST(sum(CASE WHEN Cancelled = 1 THEN 1 ELSE 0 END) AS BIGINT) AS total_cancelled,
  {_avg("ArrDelayMinutes")} AS avg_arr_delay_min,
  {_avg("DepDelayMinutes")} AS avg_dep_delay_min,
  {_pct("sum(CASE WHEN IsDelayed THEN 1 ELSE 0 END)", "count(*)")} AS delay_rate_pct
FROM enriched GROUP BY Year, Month, Season"""


def _delay_reasons(ctes: str) -> str:
    return ctes + f"""SELECT PrimaryDelayReason, Year,
  CAST(count(*) AS BIGINT) AS incident_count,
  {_r2("sum(" + _MINUTES + ")")} AS total_delay_minutes
FROM enriched WHERE PrimaryDelayReason IS NOT NULL AND PrimaryDelayReason <> 'None'
GROUP BY PrimaryDelayReason, Year
ORDER BY Year ASC NULLS FIRST, incident_count DESC, PrimaryDelayReason ASC"""


DELAY_REASONS_SQL = _delay_reasons(ENRICHED)

DELAY_REASONS_AS_WRITTEN_SQL = _delay_reasons(_enriched_ctes(_REASON_AS_WRITTEN))

ATTRIBUTED_DELAYS_SQL = ENRICHED + f"""SELECT *, {_MINUTES} AS PrimaryDelayMinutes
FROM enriched WHERE PrimaryDelayReason IS NOT NULL AND PrimaryDelayReason <> 'None'"""

PRIMARY_DELAY_REASON_SQL = ENRICHED + f"""SELECT {", ".join(FLIGHT_KEY)}, PrimaryDelayReason,
  {_MINUTES} AS PrimaryDelayMinutes
FROM enriched"""

DELAY_CLASSIFICATION_SQL = ENRICHED + f"""SELECT {", ".join(FLIGHT_KEY)}, Cancelled, ArrDelayMinutes, IsDelayed, DelayCategory
FROM enriched"""

FLIGHT_CALENDAR_SQL = ENRICHED + f"""SELECT {", ".join(FLIGHT_KEY)}, FlightDateParsed, Year, Month, DayOfWeek, IsWeekend, Season
FROM enriched"""

BUILD_MARTS_SQL = ENRICHED + f"""SELECT 'airline_performance' AS mart, CAST(count(DISTINCT Reporting_Airline) + max(CASE WHEN Reporting_Airline IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count FROM enriched
UNION ALL SELECT 'route_performance', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT RouteID, Origin, OriginCityName, Dest, DestCityName FROM enriched)
UNION ALL SELECT 'airport_performance', CAST(count(*) AS BIGINT) FROM (SELECT Origin FROM enriched UNION SELECT Dest FROM enriched)
UNION ALL SELECT 'monthly_trends', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT Year, Month, Season FROM enriched)
UNION ALL SELECT 'delay_reasons', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT PrimaryDelayReason, Year FROM enriched WHERE PrimaryDelayReason <> 'None')"""

DUPLICATE_FLIGHT_GROUPS_SQL = ENRICHED + f"""SELECT {", ".join(FLIGHT_KEY)},
  CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT ({", ".join(PAYLOAD_COLUMNS)})) AS BIGINT) AS distinct_rows
FROM valid GROUP BY {", ".join(FLIGHT_KEY)} HAVING count(*) >= 2"""

_DELAYED = "sum(CASE WHEN IsDelayed THEN 1 ELSE 0 END)"

AIRLINE_MONTH_DELAY_MATRIX_SQL = ENRICHED + "SELECT Reporting_Airline,\n  " + ",\n  ".join(
    f"CASE WHEN sum(CASE WHEN Month = {m} THEN 1 ELSE 0 END) > 0 THEN "
    + _pct(f"sum(CASE WHEN Month = {m} AND IsDelayed THEN 1 ELSE 0 END)", f"sum(CASE WHEN Month = {m} THEN 1 ELSE 0 END)")
    + f" END AS m{m:02d}"
    for m in range(1, 13)
) + "\nFROM enriched WHERE Month IS NOT NULL GROUP BY Reporting_Airline"

ROUTE_DELAY_RANK_PER_ORIGIN_SQL = ENRICHED + f""", pairs AS (
  SELECT Origin, Dest, CAST(count(*) AS BIGINT) AS flights, {_avg("ArrDelayMinutes")} AS avg_arr_delay_min
  FROM enriched GROUP BY Origin, Dest
), kept AS (SELECT * FROM pairs WHERE flights >= 20 AND avg_arr_delay_min IS NOT NULL)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY Origin ORDER BY avg_arr_delay_min DESC, Dest ASC NULLS LAST) AS INT) AS rank_in_origin
  FROM kept) WHERE rank_in_origin <= 3"""

CAUSE_MINUTES_BY_AIRLINE_SQL = ENRICHED + """SELECT Reporting_Airline,
  sum(coalesce(CarrierDelay, 0.0)) AS carrier_min, sum(coalesce(WeatherDelay, 0.0)) AS weather_min,
  sum(coalesce(NASDelay, 0.0)) AS nas_min, sum(coalesce(SecurityDelay, 0.0)) AS security_min,
  sum(coalesce(LateAircraftDelay, 0.0)) AS late_aircraft_min,
  CAST(sum(CASE WHEN coalesce(CarrierDelay, 0) > 0 OR coalesce(WeatherDelay, 0) > 0 OR coalesce(NASDelay, 0) > 0
    OR coalesce(SecurityDelay, 0) > 0 OR coalesce(LateAircraftDelay, 0) > 0 THEN 1 ELSE 0 END) AS BIGINT) AS attributed_flights
FROM enriched GROUP BY Reporting_Airline"""

CANCELLATION_CODE_BREAKDOWN_SQL = ENRICHED + f""", c AS (
  SELECT Reporting_Airline, CancellationCode, CAST(count(*) AS BIGINT) AS cancelled_flights
  FROM enriched WHERE Cancelled = 1 GROUP BY Reporting_Airline, CancellationCode)
SELECT *, {_pct("cancelled_flights", "sum(cancelled_flights) OVER (PARTITION BY Reporting_Airline)")} AS share_pct FROM c"""

DIVERTED_FLIGHTS_BY_ROUTE_SQL = ENRICHED + f"""SELECT RouteID, CAST(count(*) AS BIGINT) AS flights,
  CAST(sum(CASE WHEN Diverted = 1 THEN 1 ELSE 0 END) AS BIGINT) AS diverted_flights,
  {_pct("sum(CASE WHEN Diverted = 1 THEN 1 ELSE 0 END)", "count(*)")} AS diversion_rate_pct
FROM enriched GROUP BY RouteID HAVING sum(CASE WHEN Diverted = 1 THEN 1 ELSE 0 END) > 0"""

WEEKDAY_DELAY_PROFILE_SQL = ENRICHED + f"""SELECT DayOfWeek, CAST(count(*) AS BIGINT) AS flights,
  CAST({_DELAYED} AS BIGINT) AS delayed_flights, {_pct(_DELAYED, "count(*)")} AS delay_rate_pct,
  {_avg("ArrDelayMinutes")} AS avg_arr_delay_min, bool_or(IsWeekend) AS is_weekend
FROM enriched GROUP BY DayOfWeek"""

DELAY_CATEGORY_DISTRIBUTION_SQL = ENRICHED + f""", c AS (
  SELECT Reporting_Airline, DelayCategory, CAST(count(*) AS BIGINT) AS flights FROM enriched GROUP BY Reporting_Airline, DelayCategory)
SELECT *, {_pct("flights", "sum(flights) OVER (PARTITION BY Reporting_Airline)")} AS share_pct FROM c"""

AIRLINE_YOY_DELAY_CHANGE_SQL = ENRICHED + f""", y AS (
  SELECT Reporting_Airline, Year, CAST(count(*) AS BIGINT) AS flights, {_pct(_DELAYED, "count(*)")} AS delay_rate_pct
  FROM enriched WHERE Year IS NOT NULL GROUP BY Reporting_Airline, Year)
SELECT y.Reporting_Airline, y.Year, y.flights, y.delay_rate_pct, p.delay_rate_pct AS prev_delay_rate_pct,
  {_r2("y.delay_rate_pct - p.delay_rate_pct")} AS change_pts
FROM y LEFT JOIN y AS p ON y.Reporting_Airline IS NOT DISTINCT FROM p.Reporting_Airline AND p.Year = y.Year - 1"""

CITY_NAME_VARIANTS_SQL = ENRICHED + """, pairs AS (
  SELECT Origin AS code, OriginCityName AS name FROM enriched UNION ALL SELECT Dest, DestCityName FROM enriched)
SELECT code AS AirportCode, CAST(count(DISTINCT name) AS BIGINT) AS spellings, CAST(count(name) AS BIGINT) AS flights_seen
FROM pairs WHERE name IS NOT NULL GROUP BY code HAVING count(DISTINCT name) >= 2"""

ROUTE_DISTANCE_CONFLICTS_SQL = ENRICHED + """SELECT Origin, Dest, CAST(count(DISTINCT Distance) AS BIGINT) AS distinct_distances,
  min(Distance) AS min_distance, max(Distance) AS max_distance
FROM enriched WHERE Distance IS NOT NULL GROUP BY Origin, Dest HAVING count(DISTINCT Distance) >= 2"""

AIRLINE_ORIGIN_ROLLUP_SQL = ENRICHED + f"""SELECT 'airline_origin' AS level, Reporting_Airline, Origin, CAST(count(*) AS BIGINT) AS flights, CAST({_DELAYED} AS BIGINT) AS delayed_flights
FROM enriched GROUP BY Reporting_Airline, Origin
UNION ALL SELECT 'airline', Reporting_Airline, NULL, CAST(count(*) AS BIGINT), CAST({_DELAYED} AS BIGINT) FROM enriched GROUP BY Reporting_Airline
UNION ALL SELECT 'all', NULL, NULL, CAST(count(*) AS BIGINT), CAST({_DELAYED} AS BIGINT) FROM enriched"""

TAIL_DAILY_UTILIZATION_SQL = ENRICHED + """SELECT Tail_Number, FlightDateParsed, CAST(count(*) AS BIGINT) AS legs,
  min(CRSDepTime) AS first_crs_dep, sum(ActualElapsedTime) AS elapsed_minutes
FROM enriched WHERE Tail_Number IS NOT NULL AND FlightDateParsed IS NOT NULL AND NOT coalesce(Cancelled = 1, false)
GROUP BY Tail_Number, FlightDateParsed"""

AIRCRAFT_DELAY_CHAIN_SQL = ENRICHED + f"""SELECT {", ".join(FLIGHT_KEY)}, Tail_Number,
  CAST(row_number() OVER w AS INT) AS leg_no, lag(ArrDelayMinutes) OVER w AS prev_arr_delay_min,
  LateAircraftDelay AS late_aircraft_min
FROM enriched WHERE Tail_Number IS NOT NULL AND FlightDateParsed IS NOT NULL
WINDOW w AS (PARTITION BY Tail_Number, FlightDateParsed ORDER BY CRSDepTime ASC NULLS LAST, Origin ASC NULLS LAST,
  Dest ASC NULLS LAST, Flight_Number_Reporting_Airline ASC NULLS LAST, Reporting_Airline ASC NULLS LAST)"""

_CLOCK = "CASE WHEN regexp_full_match({c}, '[0-9]{{1,4}}') THEN CAST(CAST({c} AS INT) // 100 * 60 + CAST({c} AS INT) % 100 AS INT) END"

TAIL_TURNAROUND_MINUTES_SQL = ENRICHED + f"""SELECT * FROM (
  SELECT {", ".join(FLIGHT_KEY)}, Tail_Number,
    CAST(row_number() OVER w AS INT) AS leg_no,
    CAST({_CLOCK.format(c="CRSDepTime")} - lag({_CLOCK.format(c="CRSArrTime")}) OVER w AS INT) AS turnaround_min,
    Origin = lag(Dest) OVER w AS same_airport
  FROM enriched WHERE Tail_Number IS NOT NULL AND FlightDateParsed IS NOT NULL
  WINDOW w AS (PARTITION BY Tail_Number, FlightDateParsed ORDER BY CRSDepTime ASC NULLS LAST, Origin ASC NULLS LAST,
    Dest ASC NULLS LAST, Flight_Number_Reporting_Airline ASC NULLS LAST, Reporting_Airline ASC NULLS LAST))
WHERE leg_no > 1"""

DELAY_PROPAGATION_BY_AIRLINE_SQL = ENRICHED + f""", chain AS (
  SELECT Reporting_Airline, row_number() OVER w AS leg_no, lag(ArrDelayMinutes) OVER w AS prev_arr, LateAircraftDelay AS late_aircraft
  FROM enriched WHERE Tail_Number IS NOT NULL AND FlightDateParsed IS NOT NULL
  WINDOW w AS (PARTITION BY Tail_Number, FlightDateParsed ORDER BY CRSDepTime ASC NULLS LAST, Origin ASC NULLS LAST,
    Dest ASC NULLS LAST, Flight_Number_Reporting_Airline ASC NULLS LAST, Reporting_Airline ASC NULLS LAST)
), legs AS (
  SELECT *, coalesce(prev_arr >= 15, false) AS late_in FROM chain WHERE leg_no > 1)
SELECT Reporting_Airline, CAST(count(*) AS BIGINT) AS legs,
  CAST(sum(CASE WHEN late_in THEN 1 ELSE 0 END) AS BIGINT) AS late_inbound_legs,
  CAST(sum(CASE WHEN late_in AND coalesce(late_aircraft > 0, false) THEN 1 ELSE 0 END) AS BIGINT) AS propagated_legs,
  {_pct("sum(CASE WHEN late_in AND coalesce(late_aircraft > 0, false) THEN 1 ELSE 0 END)", "sum(CASE WHEN late_in THEN 1 ELSE 0 END)")} AS propagation_rate_pct,
  {_avg("CASE WHEN late_in THEN late_aircraft END")} AS avg_late_aircraft_min
FROM legs GROUP BY Reporting_Airline"""

ROUTE_ON_TIME_STREAKS_SQL = ENRICHED + """, f AS (
  SELECT Origin, Dest, DelayCategory = 'OnTime' AS on_time,
    row_number() OVER (PARTITION BY Origin, Dest ORDER BY FlightDateParsed ASC NULLS LAST, CRSDepTime ASC NULLS LAST,
      Reporting_Airline ASC NULLS LAST, Flight_Number_Reporting_Airline ASC NULLS LAST, FlightDate ASC NULLS LAST) AS p_all,
    row_number() OVER (PARTITION BY Origin, Dest, DelayCategory = 'OnTime' ORDER BY FlightDateParsed ASC NULLS LAST,
      CRSDepTime ASC NULLS LAST, Reporting_Airline ASC NULLS LAST, Flight_Number_Reporting_Airline ASC NULLS LAST,
      FlightDate ASC NULLS LAST) AS p_same
  FROM enriched
), runs AS (
  SELECT Origin, Dest, count(*) AS len FROM f WHERE on_time GROUP BY Origin, Dest, p_all - p_same
), longest AS (SELECT Origin, Dest, max(len) AS streak FROM runs GROUP BY Origin, Dest)
SELECT t.Origin, t.Dest, t.flights, t.on_time_flights, CAST(coalesce(l.streak, 0) AS BIGINT) AS longest_on_time_streak
FROM (SELECT Origin, Dest, CAST(count(*) AS BIGINT) AS flights,
        CAST(sum(CASE WHEN DelayCategory = 'OnTime' THEN 1 ELSE 0 END) AS BIGINT) AS on_time_flights
      FROM enriched GROUP BY Origin, Dest) t
LEFT JOIN longest l ON t.Origin = l.Origin AND t.Dest = l.Dest"""

AIRPORT_BUSIEST_DAY_SQL = ENRICHED + """, d AS (
  SELECT Origin, FlightDateParsed, count(*) AS n FROM enriched WHERE FlightDateParsed IS NOT NULL GROUP BY Origin, FlightDateParsed)
SELECT Origin, arg_max(FlightDateParsed, (n, -epoch(FlightDateParsed))) AS busiest_date, CAST(max(n) AS BIGINT) AS departures,
  CAST(count(*) AS BIGINT) AS days_active
FROM d GROUP BY Origin"""

AIRLINE_CUMULATIVE_FLIGHTS_SQL = ENRICHED + """, m AS (
  SELECT Reporting_Airline, Year, Month, CAST(count(*) AS BIGINT) AS flights FROM enriched
  WHERE Year IS NOT NULL AND Month IS NOT NULL GROUP BY Reporting_Airline, Year, Month)
SELECT *, CAST(sum(flights) OVER (PARTITION BY Reporting_Airline ORDER BY Year, Month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_flights FROM m"""

HOURLY_DEPARTURE_DELAY_SQL = ENRICHED + f""", h AS (
  SELECT *, CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{{1,4}}') THEN CAST(CAST(CRSDepTime AS INT) // 100 AS INT) END AS crs_hour FROM enriched)
SELECT crs_hour, CAST(count(*) AS BIGINT) AS flights, CAST({_DELAYED} AS BIGINT) AS delayed_flights,
  {_pct(_DELAYED, "count(*)")} AS delay_rate_pct, {_avg("DepDelayMinutes")} AS avg_dep_delay_min
FROM h GROUP BY crs_hour"""

AIRLINE_DELAY_INDEX_SQL = ENRICHED + f""", f AS (
  SELECT Reporting_Airline AS airline, Origin, Month, IsDelayed,
    CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{{1,4}}') THEN CAST(CAST(CRSDepTime AS INT) // 100 AS INT) END AS crs_hour
  FROM enriched WHERE Reporting_Airline IS NOT NULL AND ArrDelayMinutes IS NOT NULL
), g AS (
  SELECT airline, Origin, Month, crs_hour, count(*) AS n, {_DELAYED} AS d FROM f GROUP BY ALL
), o AS (
  SELECT a.airline, a.Origin, a.Month, a.crs_hour, any_value(a.n) AS n, any_value(a.d) AS d, sum(b.d) / sum(b.n) AS share
  FROM g a JOIN g b ON a.airline <> b.airline AND a.Origin IS NOT DISTINCT FROM b.Origin
    AND a.Month IS NOT DISTINCT FROM b.Month AND a.crs_hour IS NOT DISTINCT FROM b.crs_hour
  GROUP BY ALL
)
SELECT airline AS Reporting_Airline, CAST(sum(n) AS BIGINT) AS compared_flights, CAST(sum(d) AS BIGINT) AS delayed_flights,
  sum(n * share) AS expected_delayed_flights, sum(d) / nullif(sum(n * share), 0) AS delay_index
FROM o GROUP BY airline"""

AIRLINE_HUB_CONCENTRATION_SQL = ENRICHED + f""", o AS (
  SELECT Reporting_Airline, Origin, count(*) AS n FROM enriched GROUP BY Reporting_Airline, Origin
), r AS (
  SELECT *, row_number() OVER (PARTITION BY Reporting_Airline ORDER BY n DESC, Origin ASC NULLS LAST) AS rn,
    sum(n) OVER (PARTITION BY Reporting_Airline) AS total FROM o)
SELECT Reporting_Airline, Origin AS top_origin, CAST(n AS BIGINT) AS top_origin_flights, CAST(total AS BIGINT) AS flights,
  {_pct("n", "total")} AS top_share_pct
FROM r WHERE rn = 1"""

NUMERIC_PARSE_FAILURES_SQL = "WITH raw AS (SELECT * FROM raw_flights UNION ALL BY NAME SELECT * FROM raw_flights_legacy)\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  CAST(sum(CASE WHEN {c} IS NOT NULL AND trim({c}) <> '' THEN 1 ELSE 0 END) AS BIGINT) AS present_rows,
  CAST(sum(CASE WHEN {c} IS NOT NULL AND trim({c}) <> '' AND NOT regexp_full_match({c}, '{_DECIMAL}') THEN 1 ELSE 0 END) AS BIGINT) AS failed_rows
FROM raw"""
    for c in NUMERIC_COLUMNS
)

FILE_QUALITY_REPORT_SQL = f"""WITH raw AS (SELECT * FROM raw_flights UNION ALL BY NAME SELECT * FROM raw_flights_legacy),
t AS (
  SELECT source_file, Origin, Dest, FlightDate,
    CASE WHEN regexp_full_match(Distance, '{_DECIMAL}') THEN TRY_CAST(Distance AS DOUBLE) END AS Distance,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(FlightDate AS DATE) END AS d,
    TRY_CAST(regexp_extract(source_file, '_([0-9]{{4}})_([0-9]{{2}})_', 1) AS INT) * 100
      + TRY_CAST(regexp_extract(source_file, '_([0-9]{{4}})_([0-9]{{2}})_', 2) AS INT) AS file_month
  FROM raw)
SELECT source_file, CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(sum(CASE WHEN {_VALID} THEN 0 ELSE 1 END) AS BIGINT) AS rejected_rows,
  CAST(sum(CASE WHEN ({_VALID}) AND d IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_date_rows,
  CAST(sum(CASE WHEN year(d) * 100 + month(d) < file_month THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
FROM t GROUP BY source_file"""

INCREMENTAL_FLIGHT_MERGE_SQL = CLEAN_FLIGHTS_SQL

AIRPORT_DISRUPTION_DAYS_SQL = ENRICHED + """, daily AS (
  SELECT Origin AS AirportCode, FlightDateParsed AS flight_date, count(*) AS flights,
    count(*) FILTER (WHERE coalesce(Cancelled = 1, false) OR coalesce(Diverted = 1, false) OR IsDelayed) AS disrupted_flights
  FROM enriched WHERE FlightDateParsed IS NOT NULL GROUP BY ALL
), past AS (
  SELECT d.AirportCode, d.flight_date, d.flights, d.disrupted_flights,
    CAST(coalesce(sum(p.flights), 0) AS BIGINT) AS past_flights, CAST(coalesce(sum(p.disrupted_flights), 0) AS BIGINT) AS past_disrupted
  FROM daily d LEFT JOIN daily p ON p.AirportCode = d.AirportCode AND p.flight_date < d.flight_date AND p.flight_date >= d.flight_date - 28
  GROUP BY ALL
)
SELECT *, CASE WHEN past_disrupted > 0 AND past_disrupted < past_flights THEN CAST(round(CAST(CAST(
    (disrupted_flights - flights * (past_disrupted / past_flights))
    / sqrt(flights * (past_disrupted / past_flights) * (1 - past_disrupted / past_flights)) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) END AS disruption_score
FROM past"""

_CLOCK = "CASE WHEN regexp_full_match({0}, '([01][0-9]|2[0-3])[0-5][0-9]|2400') THEN CAST({0}[1:2] AS INT) * 60 + CAST({0}[3:4] AS INT) END"

MISSED_CONNECTION_RISK_SQL = ENRICHED + f""", clocks AS (
  SELECT *, {_CLOCK.format("CRSDepTime")} AS dep, {_CLOCK.format("CRSArrTime")} AS arr, FlightDateParsed - DATE '1970-01-01' AS day
  FROM enriched WHERE FlightDateParsed IS NOT NULL
), timed AS (
  SELECT *, day * 1440 + dep AS departure, day * 1440 + arr + CASE WHEN arr < dep THEN 1440 ELSE 0 END AS arrival
  FROM clocks WHERE dep IS NOT NULL AND arr IS NOT NULL
), pairs AS (
  SELECT i.Dest AS AirportCode, i.ArrDelayMinutes > o.departure - i.arrival AS missed
  FROM timed i JOIN timed o ON o.Origin = i.Dest AND o.Dest <> i.Origin AND o.departure - i.arrival BETWEEN 30 AND 180
  WHERE i.ArrDelayMinutes IS NOT NULL AND o.Cancelled IS DISTINCT FROM 1
)
SELECT AirportCode, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed_connections,
  {_r2("count(*) FILTER (WHERE missed) / count(*) * 100")} AS missed_pct
FROM pairs GROUP BY AirportCode"""
