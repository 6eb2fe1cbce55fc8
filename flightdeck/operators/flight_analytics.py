"""Analytic reports over enriched flights.

All reports aggregate first and only then apply windows, so every window
runs over a small aggregated table (one row per group), never over raw
flights; the exceptions are the aircraft-day chains, which use the
skew-balanced :func:`flightdeck.operators.sequences.ordered_chain`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.measures import avg2, delayed, flights, safe_pct
from flightdeck.functions.parsing import clock_hour, clock_minutes
from flightdeck.operators.sequences import ordered_chain
from flightdeck.schemas import FLIGHT_KEY

MONTHS = list(range(1, 13))

# An aircraft-day, and the order of its legs.
AIRCRAFT_DAY = ["Tail_Number", "FlightDateParsed"]
LEG_ORDER = ["CRSDepTime", "Origin", "Dest", "Flight_Number_Reporting_Airline", "Reporting_Airline"]


def airline_month_delay_matrix(enriched: DataFrame) -> DataFrame:
    """Delay rate per airline (rows) and calendar month over all years (columns m01..m12).

    A pivot written as conditional aggregation in a single ``groupBy``: one
    shuffle, partial aggregation, and no extra pass to discover the pivot
    values (they are the fixed calendar months).
    """
    dated = enriched.filter(F.col("Month").isNotNull())
    aggs = []
    for m in MONTHS:
        in_month = F.col("Month") == m
        aggs.append(F.count_if(in_month).alias(f"_n{m}"))
        aggs.append(F.count_if(in_month & F.col("IsDelayed")).alias(f"_d{m}"))
    counts = dated.groupBy("Reporting_Airline").agg(*aggs)
    return counts.select(
        "Reporting_Airline",
        *[
            F.when(F.col(f"_n{m}") > 0, safe_pct(F.col(f"_d{m}"), F.col(f"_n{m}"))).alias(f"m{m:02d}")
            for m in MONTHS
        ],
    )


def route_delay_rank_per_origin(enriched: DataFrame, min_flights: int = 20, top: int = 3) -> DataFrame:
    """Per origin, the ``top`` destinations with the worst average arrival delay (pairs with >= ``min_flights``)."""
    pairs = (
        enriched.groupBy("Origin", "Dest")
        .agg(flights().alias("flights"), avg2(F.col("ArrDelayMinutes")).alias("avg_arr_delay_min"))
        .filter((F.col("flights") >= min_flights) & F.col("avg_arr_delay_min").isNotNull())
    )
    ranking = Window.partitionBy("Origin").orderBy(F.desc("avg_arr_delay_min"), F.asc_nulls_last("Dest"))
    ranked = pairs.withColumn("rank_in_origin", F.row_number().over(ranking).cast("int"))
    return ranked.filter(F.col("rank_in_origin") <= top)


def cause_minutes_by_airline(enriched: DataFrame) -> DataFrame:
    """Per airline, total minutes under each of the five causes and flights with any cause > 0."""
    causes = [
        ("CarrierDelay", "carrier_min"),
        ("WeatherDelay", "weather_min"),
        ("NASDelay", "nas_min"),
        ("SecurityDelay", "security_min"),
        ("LateAircraftDelay", "late_aircraft_min"),
    ]
    any_cause = None
    for c, _ in causes:
        positive = F.coalesce(F.col(c), F.lit(0.0)) > 0
        any_cause = positive if any_cause is None else (any_cause | positive)
    return enriched.groupBy("Reporting_Airline").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(name) for c, name in causes],
        F.count_if(any_cause).alias("attributed_flights"),
    )


def cancellation_code_breakdown(enriched: DataFrame) -> DataFrame:
    """Per (airline, cancellation code), cancelled flights and the share of the airline's cancellations."""
    counts = (
        enriched.filter(F.col("Cancelled") == 1)
        .groupBy("Reporting_Airline", "CancellationCode")
        .agg(flights().alias("cancelled_flights"))
    )
    per_airline = F.sum("cancelled_flights").over(Window.partitionBy("Reporting_Airline"))
    return counts.withColumn("share_pct", safe_pct(F.col("cancelled_flights"), per_airline))


def diverted_flights_by_route(enriched: DataFrame) -> DataFrame:
    """Routes with at least one diverted flight: all flights, diversions and diversion rate."""
    counts = enriched.groupBy("RouteID").agg(
        flights().alias("flights"), F.count_if(F.col("Diverted") == 1).alias("diverted_flights")
    )
    return counts.filter(F.col("diverted_flights") > 0).withColumn(
        "diversion_rate_pct", safe_pct(F.col("diverted_flights"), F.col("flights"))
    )


def weekday_delay_profile(enriched: DataFrame) -> DataFrame:
    """Per day of week (NULL for unparsable dates): flights, delays, rate, average arrival delay, weekend flag."""
    counts = enriched.groupBy("DayOfWeek").agg(
        flights().alias("flights"),
        delayed().alias("delayed_flights"),
        avg2(F.col("ArrDelayMinutes")).alias("avg_arr_delay_min"),
        F.bool_or("IsWeekend").alias("is_weekend"),
    )
    return counts.select(
        "DayOfWeek",
        "flights",
        "delayed_flights",
        safe_pct(F.col("delayed_flights"), F.col("flights")).alias("delay_rate_pct"),
        "avg_arr_delay_min",
        "is_weekend",
    )


def delay_category_distribution(enriched: DataFrame) -> DataFrame:
    """Per (airline, delay category), flights and the category's share of the airline's flights."""
    counts = enriched.groupBy("Reporting_Airline", "DelayCategory").agg(flights().alias("flights"))
    per_airline = F.sum("flights").over(Window.partitionBy("Reporting_Airline"))
    return counts.withColumn("share_pct", safe_pct(F.col("flights"), per_airline))


def airline_yoy_delay_change(enriched: DataFrame) -> DataFrame:
    """Per (airline, year): delay rate, the previous calendar year's rate and the change in points."""
    yearly = (
        enriched.filter(F.col("Year").isNotNull())
        .groupBy("Reporting_Airline", "Year")
        .agg(flights().alias("flights"), delayed().alias("_delayed"))
        .withColumn("delay_rate_pct", safe_pct(F.col("_delayed"), F.col("flights")))
    )
    by_year = Window.partitionBy("Reporting_Airline").orderBy("Year")
    prev = F.when(F.lag("Year").over(by_year) == F.col("Year") - 1, F.lag("delay_rate_pct").over(by_year))
    return yearly.select(
        "Reporting_Airline",
        "Year",
        "flights",
        "delay_rate_pct",
        prev.alias("prev_delay_rate_pct"),
    ).withColumn("change_pts", F.round(F.col("delay_rate_pct") - F.col("prev_delay_rate_pct"), 2))


def _airport_names(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        F.explode(
            F.array(
                F.struct(F.col("Origin").alias("code"), F.col("OriginCityName").alias("name")),
                F.struct(F.col("Dest").alias("code"), F.col("DestCityName").alias("name")),
            )
        ).alias("p")
    ).select("p.code", "p.name")


def city_name_variants(enriched: DataFrame) -> DataFrame:
    """Airport codes seen with two or more exact city-name spellings, and how often a name was seen.

    Distinct names are counted in two aggregation steps (per code and name,
    then per code) so a hub's millions of rows are pre-aggregated per task.
    """
    per_name = (
        _airport_names(enriched)
        .filter(F.col("name").isNotNull())
        .groupBy("code", "name")
        .agg(F.count(F.lit(1)).alias("_seen"))
    )
    per_code = per_name.groupBy(F.col("code").alias("AirportCode")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_seen").alias("flights_seen")
    )
    return per_code.filter(F.col("spellings") >= 2)


def route_distance_conflicts(enriched: DataFrame) -> DataFrame:
    """Directional routes whose flights report two or more distinct distances."""
    per_distance = (
        enriched.filter(F.col("Distance").isNotNull())
        .groupBy("Origin", "Dest", "Distance")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_route = per_distance.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("distinct_distances"),
        F.min("Distance").alias("min_distance"),
        F.max("Distance").alias("max_distance"),
    )
    return per_route.filter(F.col("distinct_distances") >= 2)


def airline_origin_rollup(enriched: DataFrame) -> DataFrame:
    """Flights and delays per (airline, origin), per airline and overall, with a level column."""
    rolled = enriched.rollup("Reporting_Airline", "Origin").agg(
        F.grouping_id().alias("_gid"), flights().alias("flights"), delayed().alias("delayed_flights")
    )
    level = F.when(F.col("_gid") == 0, "airline_origin").when(F.col("_gid") == 1, "airline").otherwise("all")
    return rolled.select(level.alias("level"), "Reporting_Airline", "Origin", "flights", "delayed_flights")


def tail_daily_utilization(enriched: DataFrame) -> DataFrame:
    """Per (aircraft, day) of flown legs: legs, first scheduled departure and total elapsed minutes."""
    flown = enriched.filter(
        F.col("Tail_Number").isNotNull()
        & F.col("FlightDateParsed").isNotNull()
        & ~F.coalesce(F.col("Cancelled") == 1, F.lit(False))
    )
    return flown.groupBy("Tail_Number", "FlightDateParsed").agg(
        flights().alias("legs"),
        F.min("CRSDepTime").alias("first_crs_dep"),
        F.sum("ActualElapsedTime").alias("elapsed_minutes"),
    )


def aircraft_delay_chain(enriched: DataFrame) -> DataFrame:
    """Per leg of an aircraft-day: leg number, previous leg's arrival delay and this leg's late-aircraft delay.

    Legs are chained per (Tail_Number, FlightDateParsed) with
    :func:`flightdeck.operators.sequences.ordered_chain`: a plain window for
    ordinary aircraft-days, range-partitioned slices for any abnormally
    large group (for example a placeholder tail number).
    """
    legs = enriched.filter(F.col("Tail_Number").isNotNull() & F.col("FlightDateParsed").isNotNull()).select(
        *FLIGHT_KEY, "Tail_Number", "FlightDateParsed", "ArrDelayMinutes", "LateAircraftDelay"
    )
    chained = ordered_chain(
        legs,
        AIRCRAFT_DAY,
        LEG_ORDER,
        {"prev_arr_delay_min": F.col("ArrDelayMinutes")},
        position="leg_no",
    )
    return chained.select(
        *FLIGHT_KEY,
        "Tail_Number",
        "leg_no",
        "prev_arr_delay_min",
        F.col("LateAircraftDelay").alias("late_aircraft_min"),
    )


def delay_propagation_by_airline(enriched: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per airline: how often a late inbound aircraft carries its delay into the next leg.

    Over legs after an aircraft's first of the day (see
    :func:`aircraft_delay_chain`): legs; late_inbound_legs whose previous leg
    arrived ``late_minutes`` or more late; propagated_legs among those that
    report late-aircraft delay minutes; propagation_rate_pct =
    propagated / late inbound; avg_late_aircraft_min over late-inbound legs
    (NULL minutes skipped).
    """
    chain = aircraft_delay_chain(enriched).filter(F.col("leg_no") > 1)
    late_inbound = F.coalesce(F.col("prev_arr_delay_min") >= late_minutes, F.lit(False))
    propagated = late_inbound & F.coalesce(F.col("late_aircraft_min") > 0, F.lit(False))
    counts = chain.groupBy("Reporting_Airline").agg(
        flights().alias("legs"),
        F.count_if(late_inbound).alias("late_inbound_legs"),
        F.count_if(propagated).alias("propagated_legs"),
        avg2(F.when(late_inbound, F.col("late_aircraft_min"))).alias("avg_late_aircraft_min"),
    )
    return counts.select(
        "Reporting_Airline",
        "legs",
        "late_inbound_legs",
        "propagated_legs",
        safe_pct(F.col("propagated_legs"), F.col("late_inbound_legs")).alias("propagation_rate_pct"),
        "avg_late_aircraft_min",
    )


def tail_turnaround_minutes(enriched: DataFrame) -> DataFrame:
    """Per leg after an aircraft's first of the day: scheduled ground minutes since the previous leg's arrival.

    Legs of one (Tail_Number, FlightDateParsed) are ordered as in
    :func:`aircraft_delay_chain`. turnaround_min = this leg's CRSDepTime minus
    the previous leg's CRSArrTime, both as minutes after midnight (NULL when
    either is not a 1-4 digit clock; negative when the previous arrival is
    scheduled after midnight). same_airport tells whether this leg departs
    where the previous one arrived.
    """
    legs = enriched.filter(F.col("Tail_Number").isNotNull() & F.col("FlightDateParsed").isNotNull()).select(
        *FLIGHT_KEY, "Tail_Number", "FlightDateParsed", "CRSArrTime"
    )
    chained = ordered_chain(
        legs,
        AIRCRAFT_DAY,
        LEG_ORDER,
        {"_prev_arr_min": clock_minutes(F.col("CRSArrTime")), "_prev_dest": F.col("Dest")},
        position="leg_no",
    )
    return chained.filter(F.col("leg_no") > 1).select(
        *FLIGHT_KEY,
        "Tail_Number",
        "leg_no",
        (clock_minutes(F.col("CRSDepTime")) - F.col("_prev_arr_min")).alias("turnaround_min"),
        (F.col("Origin") == F.col("_prev_dest")).alias("same_airport"),
    )


# Order of a route's flights: date, scheduled departure, then the rest of the flight key.
ROUTE_ORDER = ["FlightDateParsed", "CRSDepTime", "Reporting_Airline", "Flight_Number_Reporting_Airline", "FlightDate"]


def route_on_time_streaks(enriched: DataFrame) -> DataFrame:
    """Per directional route (Origin, Dest): flights, on-time flights and the longest run of consecutive on-time flights.

    On time means DelayCategory 'OnTime' (flown, arrival known, under 15
    minutes late). Flights are ordered by date (unparsable dates last),
    scheduled departure, airline, flight number and date text. Gaps and
    islands: a flight's position among all the route's flights minus its
    position among the route's on-time flights is constant along a run, so
    runs are groups of that difference. Both positions come from
    :func:`flightdeck.operators.sequences.ordered_chain`, so a route holding
    a large share of all flights is still spread over many tasks.
    """
    route = ["Origin", "Dest"]
    flights_ = enriched.select(*route, *ROUTE_ORDER, (F.col("DelayCategory") == "OnTime").alias("on_time"))
    everyone = ordered_chain(flights_, route, ROUTE_ORDER, {}, position="_all")
    on_time = ordered_chain(
        everyone.filter(F.col("on_time")), route, ROUTE_ORDER, {}, position="_on"
    )
    runs = on_time.groupBy(*route, (F.col("_all") - F.col("_on")).alias("_run")).agg(F.count(F.lit(1)).alias("_len"))
    longest = runs.groupBy(*route).agg(F.max("_len").alias("longest_on_time_streak"))
    # Counted from the stored slices, so that flights are cleaned once.
    totals = everyone.groupBy(*route).agg(flights().alias("flights"), F.count_if(F.col("on_time")).alias("on_time_flights"))
    return totals.join(longest, route, "left").select(
        *route,
        "flights",
        "on_time_flights",
        F.coalesce(F.col("longest_on_time_streak"), F.lit(0)).alias("longest_on_time_streak"),
    )


def airport_busiest_day(enriched: DataFrame) -> DataFrame:
    """Per origin: the date with the most departures (earliest on ties), that count and active days."""
    daily = (
        enriched.filter(F.col("FlightDateParsed").isNotNull())
        .groupBy("Origin", "FlightDateParsed")
        .agg(flights().alias("departures"))
    )
    per_origin = daily.groupBy("Origin").agg(
        F.max_by(
            F.struct(F.col("FlightDateParsed").alias("busiest_date"), F.col("departures")),
            F.struct(F.col("departures"), F.negative(F.unix_date("FlightDateParsed"))),
        ).alias("best"),
        F.count(F.lit(1)).alias("days_active"),
    )
    return per_origin.select("Origin", "best.busiest_date", "best.departures", "days_active")


def airline_cumulative_flights(enriched: DataFrame) -> DataFrame:
    """Per (airline, year, month): monthly flights and the running total since the airline's first month."""
    monthly = (
        enriched.filter(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Reporting_Airline", "Year", "Month")
        .agg(flights().alias("flights"))
    )
    running = (
        Window.partitionBy("Reporting_Airline")
        .orderBy("Year", "Month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("cumulative_flights", F.sum("flights").over(running))


def hourly_departure_delay(enriched: DataFrame) -> DataFrame:
    """Per scheduled departure hour (NULL when CRSDepTime is not 1-4 digits): flights, delays, rate, avg departure delay."""
    counts = enriched.groupBy(clock_hour(F.col("CRSDepTime")).alias("crs_hour")).agg(
        flights().alias("flights"),
        delayed().alias("delayed_flights"),
        avg2(F.col("DepDelayMinutes")).alias("avg_dep_delay_min"),
    )
    return counts.select(
        "crs_hour",
        "flights",
        "delayed_flights",
        safe_pct(F.col("delayed_flights"), F.col("flights")).alias("delay_rate_pct"),
        "avg_dep_delay_min",
    )


def airline_hub_concentration(enriched: DataFrame) -> DataFrame:
    """Per airline: its busiest origin (smaller code on ties), that origin's flights, all flights and the share.

    Both windows partition the small (airline, origin) count table the same
    way, so they share one shuffle and need no join back to the totals.
    """
    per_origin = enriched.groupBy("Reporting_Airline", "Origin").agg(flights().alias("n"))
    airline = Window.partitionBy("Reporting_Airline")
    ranked = per_origin.select(
        "Reporting_Airline",
        F.col("Origin").alias("top_origin"),
        F.col("n").alias("top_origin_flights"),
        F.sum("n").over(airline).alias("flights"),
        F.row_number().over(airline.orderBy(F.desc("n"), F.asc_nulls_last("Origin"))).alias("_r"),
    )
    return ranked.filter(F.col("_r") == 1).select(
        "Reporting_Airline",
        "top_origin",
        "top_origin_flights",
        "flights",
        safe_pct(F.col("top_origin_flights"), F.col("flights")).alias("top_share_pct"),
    )


def airline_delay_index(enriched: DataFrame) -> DataFrame:
    """Per airline: its delayed flights against what other airlines had at the same origin, month and departure hour.

    Each flight expects the share of delayed flights that the others had in its
    group; groups with one airline alone are left out. Counts per airline and
    group come first, so the window sees one row an airline and group.
    """
    group = ["Origin", "Month", "crs_hour"]
    counts = (
        enriched.filter(F.col("Reporting_Airline").isNotNull() & F.col("ArrDelayMinutes").isNotNull())
        .groupBy("Reporting_Airline", "Origin", "Month", clock_hour(F.col("CRSDepTime")).alias("crs_hour"))
        .agg(flights().alias("own"), delayed().alias("own_delayed"))
    )
    everyone = Window.partitionBy(*group)
    compared = counts.select(
        "Reporting_Airline",
        "own",
        "own_delayed",
        (F.sum("own").over(everyone) - F.col("own")).alias("others"),
        (F.sum("own_delayed").over(everyone) - F.col("own_delayed")).alias("others_delayed"),
    ).filter("others > 0")
    return (
        compared.groupBy("Reporting_Airline")
        .agg(
            F.sum("own").alias("compared_flights"),
            F.sum("own_delayed").alias("delayed_flights"),
            F.sum(F.col("own") * F.col("others_delayed") / F.col("others")).alias("expected_delayed_flights"),
        )
        .withColumn("delay_index", F.try_divide("delayed_flights", "expected_delayed_flights"))
    )
