"""Approximate reports: distinct counts (HyperLogLog++) and percentiles (quantile sketches).

Both are mergeable sketches, so Spark builds them partially per task and
merges them after the shuffle; the exact alternative would shuffle every
distinct value. The relative standard deviation and accuracy below keep the
estimates well inside 5% (distinct counts) and 1% of rank (percentiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.measures import flights

# Relative standard deviation of the HyperLogLog++ distinct-count sketches.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_tails_per_airline(enriched: DataFrame) -> DataFrame:
    """Per airline: estimated distinct non-NULL tail numbers."""
    return enriched.groupBy("Reporting_Airline").agg(
        F.approx_count_distinct("Tail_Number", DISTINCT_RSD).cast("double").alias("tails_est")
    )


def approx_arrival_delay_percentiles(enriched: DataFrame) -> DataFrame:
    """Per airline: count of non-NULL arrival delays and approximate p50, p90 and p99."""
    pct = F.percentile_approx("ArrDelayMinutes", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = enriched.groupBy("Reporting_Airline").agg(
        F.count("ArrDelayMinutes").alias("n_values"), pct.alias("_p")
    )
    return agg.select(
        "Reporting_Airline",
        "n_values",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"),
    )


def approx_distinct_routes_by_month(enriched: DataFrame) -> DataFrame:
    """Per (year, month) of parsable dates: estimated distinct routes and exact flights."""
    return (
        enriched.filter(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Year", "Month")
        .agg(
            F.approx_count_distinct("RouteID", DISTINCT_RSD).cast("double").alias("routes_est"),
            flights().alias("flights"),
        )
    )
