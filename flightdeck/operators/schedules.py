"""Flight schedules looked up by time: the last departure before an event, and the earliest way to every airport."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.parsing import clock_minutes
from flightdeck.operators.events import decode_with_metadata
from flightdeck.operators.flight_risk import scheduled_flights
from flightdeck.operators.network import busiest_origin, route_edges
from flightdeck.session import checkpoint_dir


def _departures(enriched: DataFrame) -> DataFrame:
    """Per route and day the flights scheduled to depart, one for each minute, as an array; and the last before that day."""
    minute = F.unix_date("FlightDateParsed").cast("long") * 1440 + clock_minutes(F.col("CRSDepTime"))
    names = ("FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline")
    order = F.struct(*(part for name in names for part in (F.col(name).isNull().alias(f"no_{name}"), name)), "ArrDelayMinutes")
    per_minute = (
        enriched.select(F.col("Origin").alias("origin"), F.col("Dest").alias("destination"), minute.alias("minute"), order.alias("flight"))
        .where("minute is not null")
        .repartition("origin", "destination")  # serves both aggregations
        .groupBy("origin", "destination", "minute")
        .agg(F.min("flight").alias("flight"))
    )
    departure = F.struct("minute", F.col("flight.Reporting_Airline"), F.col("flight.Flight_Number_Reporting_Airline"), F.col("flight.ArrDelayMinutes"))
    return per_minute.groupBy("origin", "destination", F.floor(F.col("minute") / 1440).alias("day")).agg(F.collect_list(departure).alias("departures"))


def event_schedule_match(messages: DataFrame, enriched: DataFrame, shift_days: int = 364) -> DataFrame:
    """For each event the last flight scheduled on its route at or before the event's time ``shift_days`` earlier.

    364 days keep the weekday. Of flights at the same minute the one with the
    smallest date text, airline and number counts, nulls last. Events on a
    route without an earlier departure keep null flight columns.

    The schedule is reduced to one flight for each route and minute, and a
    day's flights to one array, so events are joined by route and day and
    never sorted. Only the route's days, not its events, are put in order to
    find the last flight of an earlier day.
    """
    route = ["origin", "destination"]
    events = decode_with_metadata(messages, keep=("topic", "partition", "offset")).where("origin is not null and destination is not null and event_time is not null")
    # Microseconds, since a departure on the minute still counts for an event at that instant.
    minute = F.floor(F.unix_micros("event_time") / 60_000_000) - shift_days * 1440
    timed = events.select("topic", "partition", "offset", *route, "event_time", "delay_minutes", minute.alias("minute"), F.floor(minute / 1440).alias("day"))
    days = _departures(enriched)
    # Shuffled by route once, for the days and for the window over them.
    every_day = days.unionByName(timed.select(*route, "day").distinct(), allowMissingColumns=True).repartition(*route).groupBy(*route, "day").agg(F.first("departures", ignorenulls=True).alias("departures"))
    earlier = Window.partitionBy(*route).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = every_day.withColumn("before", F.last(F.array_max("departures"), ignorenulls=True).over(earlier))
    found = F.coalesce(F.array_max(F.filter("departures", lambda d: d["minute"] <= F.col("minute"))), F.col("before"))
    matched = timed.join(known, [*route, "day"], "left").withColumn("match", found)
    departed = F.timestamp_seconds(F.col("match.minute") * 60).alias("scheduled_departure")
    return matched.select("topic", "partition", "offset", *route, "event_time", "delay_minutes", "match.Reporting_Airline", "match.Flight_Number_Reporting_Airline", departed, "match.ArrDelayMinutes")


def earliest_arrivals(enriched: DataFrame, day: datetime.date = datetime.date(2024, 7, 1), shortest: int = 30, source: str | None = None) -> DataFrame:
    """Earliest scheduled arrival at every airport for a traveller who sets out from ``source`` on ``day``, and the fewest flights that make it.

    ``source`` defaults to the busiest origin. A change of flight takes
    ``shortest`` minutes at least. In round n every airport gets its earliest
    arrival with at most n flights, from the airports that the round before
    improved; it ends when nothing improves. Only one row per airport is
    carried from round to round.
    """
    spark = enriched.sparkSession
    checkpoint_dir(spark)
    source = busiest_origin(route_edges(enriched)) if source is None else source
    legs = (
        scheduled_flights(enriched.where((F.col("FlightDateParsed") >= F.lit(day)) & ~F.col("Cancelled").eqNullSafe(1.0)))
        .where(~F.col("Dest").eqNullSafe(source))
        .groupBy("Origin", "Dest", "departure").agg(F.min("arrival").alias("arrival"))
        .checkpoint()
    )
    reached = spark.createDataFrame([], "AirportCode string, arrival long, legs int")
    latest = spark.createDataFrame([(source, None, 0)], reached.schema)
    flights = 0
    while not latest.isEmpty():
        flights += 1
        ready = F.col("latest.arrival").isNull() | (F.col("departure") >= F.col("latest.arrival") + shortest)
        arrivals = legs.join(latest.alias("latest"), F.col("Origin") == F.col("latest.AirportCode")).where(ready).groupBy("Dest").agg(F.min(legs["arrival"]).alias("found"))
        improved = arrivals.join(reached, F.col("Dest") == F.col("AirportCode"), "left").where("arrival is null or found < arrival")
        latest = improved.select(F.col("Dest").alias("AirportCode"), F.col("found").alias("arrival"), F.lit(flights).alias("legs")).checkpoint()
        reached = reached.join(latest, "AirportCode", "left_anti").union(latest).checkpoint()
    return reached.select("AirportCode", F.timestamp_seconds(F.col("arrival") * 60).alias("earliest_arrival"), "legs")
