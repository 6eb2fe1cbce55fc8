"""The dashboard views, built from the ingested live flight status table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import events
from flightdeck.schemas import EVENT_COLUMNS
from flightdeck.sources import tables

VIEWS = {
    "live_flight_feed": events.live_flight_feed,
    "airline_avg_delay": events.airline_avg_delay,
    "busiest_routes": events.busiest_routes,
    "status_breakdown": events.status_breakdown,
}


def refresh_views(spark: SparkSession, live: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Write every view of the live table as a table of its own, replacing an earlier one; returns them as written."""
    for name, view in VIEWS.items():
        tables.write_table(view(live), f"{out_root.rstrip('/')}/{name}")
    return {name: tables.read_table(spark, f"{out_root.rstrip('/')}/{name}") for name in VIEWS}


def all_views(views: dict[str, DataFrame]) -> DataFrame:
    """The rows of all views in one table, with the view's name; columns that a view lacks are NULL."""
    named = [view.withColumn("view", F.lit(name)) for name, view in views.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    return together.select("view", *EVENT_COLUMNS, "event_count", "avg_delay_minutes", "share_pct")
