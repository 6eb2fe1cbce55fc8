"""The five summary marts built from enriched flights.

Each mart is one ``groupBy`` with partial (map-side) aggregation, so a hot
group key such as a hub airport is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import derived
from flightdeck.functions.measures import avg2, cancelled, delayed, flights, safe_pct


def airline_performance(enriched: DataFrame) -> DataFrame:
    """Per Reporting_Airline: flight, delay and cancellation counts, average delays and rates."""
    agg = enriched.groupBy("Reporting_Airline").agg(
        flights().alias("total_flights"),
        delayed().alias("delayed_flights"),
        cancelled().alias("cancelled_flights"),
        avg2(F.col("ArrDelayMinutes")).alias("avg_arr_delay_min"),
        avg2(F.col("DepDelayMinutes")).alias("avg_dep_delay_min"),
    )
    return agg.withColumns(
        {
            "delay_rate_pct": safe_pct(F.col("delayed_flights"), F.col("total_flights")),
            "cancellation_rate_pct": safe_pct(F.col("cancelled_flights"), F.col("total_flights")),
        }
    )


def route_performance(enriched: DataFrame) -> DataFrame:
    """Per (RouteID, Origin, OriginCityName, Dest, DestCityName): counts and averages.

    City names are part of the key, so a spelling variant splits a route.
    """
    return enriched.groupBy("RouteID", "Origin", "OriginCityName", "Dest", "DestCityName").agg(
        flights().alias("total_flights"),
        delayed().alias("delayed_flights"),
        avg2(F.col("ArrDelayMinutes")).alias("avg_arr_delay_min"),
        avg2(F.col("DepDelayMinutes")).alias("avg_dep_delay_min"),
        avg2(F.col("Distance")).alias("avg_distance_miles"),
    )


def departure_stats(enriched: DataFrame) -> DataFrame:
    """Per Origin as AirportCode: departures, delayed (arrival-based) and cancelled counts, avg departure delay."""
    return enriched.groupBy(F.col("Origin").alias("AirportCode")).agg(
        flights().alias("dep_total_flights"),
        delayed().alias("dep_delayed_flights"),
        cancelled().alias("dep_cancelled_flights"),
        avg2(F.col("DepDelayMinutes")).alias("avg_dep_delay_min"),
    )


def arrival_stats(enriched: DataFrame) -> DataFrame:
    """Per Dest as AirportCode: arrivals, delayed count and average arrival delay."""
    return enriched.groupBy(F.col("Dest").alias("AirportCode")).agg(
        flights().alias("arr_total_flights"),
        delayed().alias("arr_delayed_flights"),
        avg2(F.col("ArrDelayMinutes")).alias("avg_arr_delay_min"),
    )


def airport_performance(enriched: DataFrame) -> DataFrame:
    """Departure and arrival figures per airport side by side, with combined totals.

    Equivalent to a full outer join of :func:`departure_stats` and
    :func:`arrival_stats` on AirportCode, but computed in one pass: each
    flight is emitted once per airport it touches (tagged departure or
    arrival) and a single aggregation with side-conditional measures builds
    both halves. That is one shuffle instead of two aggregations plus a join,
    and no join skew on a hub. A side an airport never appears on stays NULL;
    the totals read it as 0.
    """
    sides = enriched.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("Origin").alias("AirportCode"),
                    F.lit(True).alias("is_dep"),
                    F.col("IsDelayed").alias("IsDelayed"),
                    F.col("Cancelled").alias("Cancelled"),
                    F.col("DepDelayMinutes").alias("delay_min"),
                ),
                F.struct(
                    F.col("Dest").alias("AirportCode"),
                    F.lit(False).alias("is_dep"),
                    F.col("IsDelayed").alias("IsDelayed"),
                    F.col("Cancelled").alias("Cancelled"),
                    F.col("ArrDelayMinutes").alias("delay_min"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    dep, arr = F.col("is_dep"), ~F.col("is_dep")
    agg = sides.groupBy("AirportCode").agg(
        F.count_if(dep).alias("_dep"),
        F.count_if(dep & F.col("IsDelayed")).alias("_dep_delayed"),
        F.count_if(dep & (F.col("Cancelled") == 1)).alias("_dep_cancelled"),
        F.round(F.avg(F.when(dep, F.col("delay_min"))), 2).alias("avg_dep_delay_min"),
        F.count_if(arr).alias("_arr"),
        F.count_if(arr & F.col("IsDelayed")).alias("_arr_delayed"),
        F.round(F.avg(F.when(arr, F.col("delay_min"))), 2).alias("avg_arr_delay_min"),
    )
    has_dep, has_arr = F.col("_dep") > 0, F.col("_arr") > 0
    total = F.col("_dep") + F.col("_arr")
    total_delayed = F.col("_dep_delayed") + F.col("_arr_delayed")
    return agg.select(
        "AirportCode",
        F.when(has_dep, F.col("_dep")).alias("dep_total_flights"),
        F.when(has_dep, F.col("_dep_delayed")).alias("dep_delayed_flights"),
        F.when(has_dep, F.col("_dep_cancelled")).alias("dep_cancelled_flights"),
        "avg_dep_delay_min",
        F.when(has_arr, F.col("_arr")).alias("arr_total_flights"),
        F.when(has_arr, F.col("_arr_delayed")).alias("arr_delayed_flights"),
        "avg_arr_delay_min",
        total.alias("total_flights"),
        total_delayed.alias("total_delayed_flights"),
        safe_pct(total_delayed, total).alias("overall_delay_rate_pct"),
    )


def monthly_trends(enriched: DataFrame) -> DataFrame:
    """Per (Year, Month, Season): totals, averages and delay rate; unparsable dates form (NULL, NULL, 'Fall')."""
    agg = enriched.groupBy("Year", "Month", "Season").agg(
        flights().alias("total_flights"),
        delayed().alias("total_delayed"),
        cancelled().alias("total_cancelled"),
        avg2(F.col("ArrDelayMinutes")).alias("avg_arr_delay_min"),
        avg2(F.col("DepDelayMinutes")).alias("avg_dep_delay_min"),
    )
    return agg.withColumn("delay_rate_pct", safe_pct(F.col("total_delayed"), F.col("total_flights")))


def delay_reasons(enriched: DataFrame) -> DataFrame:
    """Per (PrimaryDelayReason, Year) of attributed flights: incident count and minutes of the named cause.

    Sorted by Year (NULL first), incident_count descending, then reason.
    IsDelayed is not required; only the winning cause's minutes count.
    """
    reason = F.col("PrimaryDelayReason")
    attributed = enriched.filter(reason.isNotNull() & (reason != "None"))
    agg = attributed.groupBy("PrimaryDelayReason", "Year").agg(
        flights().alias("incident_count"),
        F.round(F.sum(derived.primary_delay_minutes(reason)), 2).alias("total_delay_minutes"),
    )
    return order_delay_reasons(agg)


def order_delay_reasons(df: DataFrame) -> DataFrame:
    """Sort delay-reason rows: Year ascending NULLs first, incident_count descending, reason ascending."""
    return df.orderBy(
        F.asc_nulls_first("Year"), F.desc_nulls_last("incident_count"), F.asc_nulls_last("PrimaryDelayReason")
    )


def build_marts(enriched: DataFrame) -> dict[str, DataFrame]:
    """The five marts from one enriched input, keyed by mart name."""
    return {
        "airline_performance": airline_performance(enriched),
        "route_performance": route_performance(enriched),
        "airport_performance": airport_performance(enriched),
        "monthly_trends": monthly_trends(enriched),
        "delay_reasons": delay_reasons(enriched),
    }
