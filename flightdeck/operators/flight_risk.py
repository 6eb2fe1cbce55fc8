"""Risk reports over enriched flights: disrupted airport days, missed connections, expected delay rates and route delay limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.measures import flights
from flightdeck.functions.parsing import clock_minutes


def airport_disruption_days(enriched: DataFrame, days: int = 28) -> DataFrame:
    """Per origin and day: how far disrupted departures exceed what the ``days`` days before suggest.

    A flight is disrupted if it is cancelled, diverted or delayed. With the
    share p of disrupted flights over the days before, ``disruption_score`` is
    the day's excess over n * p in standard deviations; it is NULL where those
    days had no flights, or none or only disrupted ones. Windows run over one
    row per airport and day.
    """
    disrupted = F.coalesce(F.col("Cancelled") == 1, F.lit(False)) | F.coalesce(F.col("Diverted") == 1, F.lit(False)) | F.coalesce("IsDelayed", F.lit(False))
    daily = (
        enriched.where(F.col("FlightDateParsed").isNotNull())
        .groupBy(F.col("Origin").alias("AirportCode"), F.col("FlightDateParsed").alias("flight_date"))
        .agg(flights().alias("flights"), F.count_if(disrupted).alias("disrupted_flights"))
    )
    before = Window.partitionBy("AirportCode").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    past = daily.withColumns(
        {
            "past_flights": F.coalesce(F.sum("flights").over(before), F.lit(0)),
            "past_disrupted": F.coalesce(F.sum("disrupted_flights").over(before), F.lit(0)),
        }
    )
    n, share = F.col("flights"), F.col("past_disrupted") / F.col("past_flights")
    score = (F.col("disrupted_flights") - n * share) / F.sqrt(n * share * (1 - share))
    known = (F.col("past_disrupted") > 0) & (F.col("past_disrupted") < F.col("past_flights"))
    return past.withColumn("disruption_score", F.when(known, F.round(score, 4)))


def airports_disrupted_together(disruption_days: DataFrame, min_score: float = 2.0) -> DataFrame:
    """Pairs of airports with a disruption day in common, and ``lift``: how much more often than chance their days coincide.

    Takes the rows of ``airport_disruption_days``. An airport is disrupted on
    days with a score of ``min_score`` or more. Flights are already summed up,
    so the join by day grows with the airports, not with the traffic.
    """
    disrupted = disruption_days.where(F.col("disruption_score") >= min_score).select("AirportCode", "flight_date")
    days = disrupted.groupBy("AirportCode").agg(F.count(F.lit(1)).alias("days"))
    first, second = (disrupted.select(F.col("AirportCode").alias(side), "flight_date") for side in ("airport_a", "airport_b"))
    common = first.join(second, "flight_date").where("airport_a < airport_b").groupBy("airport_a", "airport_b").agg(F.count(F.lit(1)).alias("common_days"))
    all_days = disruption_days.agg(F.count_distinct("flight_date")).first()[0]
    return (
        common.join(days.select(F.col("AirportCode").alias("airport_a"), F.col("days").alias("days_a")), "airport_a")
        .join(days.select(F.col("AirportCode").alias("airport_b"), F.col("days").alias("days_b")), "airport_b")
        .select("airport_a", "airport_b", "common_days", "days_a", "days_b", (F.col("common_days") * all_days / (F.col("days_a") * F.col("days_b"))).alias("lift"))
    )


def scheduled_flights(enriched: DataFrame) -> DataFrame:
    """Flights with a parsed date and valid clock times, with scheduled ``departure`` and ``arrival`` in minutes since 1970.

    An arrival earlier in the day than the departure is on the next day.
    """
    date, departs, arrives = F.unix_date("FlightDateParsed").cast("long") * 1440, clock_minutes(F.col("CRSDepTime")), clock_minutes(F.col("CRSArrTime"))
    times = {"departure": date + departs, "arrival": date + arrives + F.when(arrives < departs, 1440).otherwise(0)}
    return enriched.withColumns(times).where("departure is not null and arrival is not null")


def missed_connection_risk(enriched: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per airport: scheduled connections with a layover of ``shortest`` to ``longest`` minutes, and those a late arrival broke.

    A connection leads from an arrived flight to one that was not cancelled
    and does not go back to where the first came from. It is missed if the
    arrival delay exceeds the layover.

    Connections are counted, never listed: the departures within a span of
    minutes are the difference of two running totals. Flights are first summed
    per airport and minute, so a window over the busiest airport grows with the
    length of the period, not with its flights. Connections back to the
    first airport are counted the same way per airport pair, and taken off.
    """
    timed = scheduled_flights(enriched)
    onward = timed.where("not Cancelled <=> 1").select(F.col("Origin").alias("airport"), F.col("Dest").alias("other"), F.col("departure").alias("at"), F.lit(None).cast("long").alias("broken"))
    # The longest layover that the delay exceeds; never null for an arrived flight.
    broken = F.least(F.lit(longest), F.ceil("ArrDelayMinutes") - 1).cast("long")
    inbound = timed.where("ArrDelayMinutes is not null").select(F.col("Dest").alias("airport"), F.col("Origin").alias("other"), F.col("arrival").alias("at"), broken.alias("broken"))

    def point(after, departures, made, missed) -> Column:
        counts = {"departures": departures, "made": made, "missed": missed}
        return F.struct((F.col("at") + after).alias("minute"), *((F.lit(n) if isinstance(n, int) else n).cast("long").alias(name) for name, n in counts.items()))

    breaks = F.when(F.col("broken") >= shortest, 1).otherwise(0)
    arrives = F.array(point(longest, 0, 1, 0), point(F.greatest("broken", F.lit(shortest)), 0, 0, breaks), point(shortest - 1, 0, -1, -breaks))
    # One shuffle by airport pair, before flights become several points, serves the sums and the totals of each pair.
    flown = onward.union(inbound).repartition("airport", "other")
    points = flown.select("airport", "other", F.inline(F.when(F.col("broken").isNull(), F.array(point(0, 1, 0, 0))).otherwise(arrives)))
    sums = [F.sum(c).alias(c) for c in ("departures", "made", "missed")]
    per_pair = points.groupBy("airport", "other", "minute").agg(*sums)
    per_airport = per_pair.groupBy("airport", "minute").agg(*sums)

    def counted(points: DataFrame, keys: list[str], sign: int) -> DataFrame:
        so_far = F.sum("departures").over(Window.partitionBy(*keys).orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return points.withColumn("_so_far", so_far).select("airport", *((sign * F.col(c) * F.col("_so_far")).alias(c) for c in ("made", "missed")))

    totals = counted(per_airport, ["airport"], 1).union(counted(per_pair, ["airport", "other"], -1))
    return (
        totals.groupBy(F.col("airport").alias("AirportCode"))
        .agg(F.sum("made").alias("connections"), F.sum("missed").alias("missed_connections"))
        .where("connections > 0")
        .withColumn("missed_pct", F.round(F.col("missed_connections") / F.col("connections") * 100, 2))
    )


def monthly_delay_forecast(enriched: DataFrame, year: int = 2024, weight: int = 300) -> DataFrame:
    """Per airline and month of ``year``: the delay rate forecast from earlier years, beside the actual one.

    The expected rate is the airline's usual rate times how the month compares
    with others for all airlines. The airline's own record in that month moves
    it, the more flights it has: ``weight`` is the number of flights at which
    record and expectation count the same. Rates of airlines and months with
    few earlier flights are drawn to the overall rate in the same way, so a new
    airline gets the month's usual rate.
    """
    past = F.col("Year") < year
    monthly = (
        enriched.where(F.col("Reporting_Airline").isNotNull() & (F.col("Year") <= year))
        .groupBy("Reporting_Airline", "Month")
        .agg(
            F.count_if(~past).alias("flights"), F.count_if(~past & F.col("IsDelayed")).alias("_late"),
            F.count_if(past).alias("_n"), F.count_if(past & F.col("IsDelayed")).alias("_d"),
        )
    )
    # One row per airline and month, so these windows stay small.
    total = lambda column, *keys: F.sum(column).over(Window.partitionBy(*keys))
    overall = (total("_d") + 1) / (total("_n") + 2)
    drawn = lambda late, n, to: (late + weight * to) / (n + weight)
    rates = monthly.withColumn("_all", overall).withColumns(
        {
            "_airline": drawn(total("_d", "Reporting_Airline"), total("_n", "Reporting_Airline"), F.col("_all")),
            "_month": drawn(total("_d", "Month"), total("_n", "Month"), F.col("_all")),
        }
    )
    expected = F.least(F.lit(1.0), F.col("_airline") * F.col("_month") / F.col("_all"))
    return rates.where("flights > 0").select(
        "Reporting_Airline", "Month", "flights",
        F.round(F.col("_late") / F.col("flights") * 100, 2).alias("actual_rate_pct"),
        F.round(drawn(F.col("_d"), F.col("_n"), expected) * 100, 2).alias("forecast_rate_pct"),
    )


def route_delay_limits(enriched: DataFrame, percent: int = 90) -> DataFrame:
    """Per route: arrived flights, and the smallest delay that at least ``percent`` of them do not exceed.

    Exact, from the counts of each delay value, so a busy route is summed up
    before it is sorted.
    """
    counts = enriched.where("ArrDelayMinutes is not null").groupBy("Origin", "Dest", "ArrDelayMinutes").agg(flights().alias("n"))
    route = Window.partitionBy("Origin", "Dest")
    ranked = counts.withColumns({"_within": F.sum("n").over(route.orderBy("ArrDelayMinutes")), "past_flights": F.sum("n").over(route)})
    return (
        ranked.where(F.col("_within") * 100 >= F.col("past_flights") * percent)
        .groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("destination"))
        .agg(F.first("past_flights").alias("past_flights"), F.min("ArrDelayMinutes").alias(f"p{percent}_delay_minutes"))
    )
