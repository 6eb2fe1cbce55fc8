"""Bringing the stored enriched flights and their marts up to date with newly landed rows.

Only the stored tables and the new rows are read. A flight key holds the
flight's date, so all its rows fall in one Year and Month partition, and only
partitions that new rows fall in are merged, and only those that this changes
are replaced.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.operators import cleaning, enrichment
from flightdeck.plans import batch, incremental
from flightdeck.schemas import FLIGHT_COLUMNS
from flightdeck.sources import tables

# Rejected rows of each landing batch.
QUARANTINE_PATH = "rejected/landed_flights"

REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in ("Year", "Month")]
    + [T.StructField(c, T.LongType()) for c in ("flights_before", "flights_after", "new_flights", "replaced_flights")]
)


def _in_months(months: list[Row]) -> Column:
    return reduce(lambda a, b: a | b, (F.col("Year").eqNullSafe(r.Year) & F.col("Month").eqNullSafe(r.Month) for r in months))


def refresh_enriched(spark: SparkSession, typed_rows: DataFrame, out_root: str, landing_batch: str) -> DataFrame:
    """Merge typed rows into the enriched table under ``out_root`` and rebuild the marts from it.

    Afterwards the table equals one enriched from all rows landed so far;
    merging the same rows again changes nothing. Rejected rows replace those
    of the same ``landing_batch`` in the quarantine table. Without a stored
    table the rows start one.

    Returns one row per Year and Month of the table (unparsable dates: NULL):
    flights before and after, new flight keys, and keys whose row changed.
    """
    path = f"{out_root.rstrip('/')}/{batch.ENRICHED_PATH}"
    incremental.write_quarantine(cleaning.rejected_flights(typed_rows), f"{out_root.rstrip('/')}/{QUARANTINE_PATH}", landing_batch)
    stored = tables.read_table(spark, path) if tables.table_exists(spark, path) else None

    # Rows marked new sort after stored ones, so a stored row only gives way to a different one.
    # Repeated rows among the new ones are dropped together with those that are stored.
    incoming = enrichment.enrich_flights(cleaning.valid_flights(typed_rows)).select("Year", "Month", *FLIGHT_COLUMNS, F.lit(True).alias("_new"))
    staging = f"{out_root.rstrip('/')}/staging/refresh-{uuid.uuid4().hex[:8]}"
    tables.write_table(incoming, f"{staging}/incoming")
    incoming = tables.read_table(spark, f"{staging}/incoming")
    # Lists of months: one entry for each partition of the table.
    touched = incoming.select("Year", "Month").distinct().collect()
    counts = {} if stored is None else {(r.Year, r.Month): (r["count"], r["count"], 0, 0) for r in stored.groupBy("Year", "Month").count().collect()}
    if touched:
        merged = incoming
        if stored is not None:
            merged = stored.where(_in_months(touched)).select("Year", "Month", *FLIGHT_COLUMNS, F.lit(False).alias("_new")).union(incoming)
        flights = cleaning.dedup_flights(merged.drop("Year", "Month"), in_order_of="FlightDate")
        marked = enrichment.enrich_flights(flights, carry=("_new",))
        tables.write_table(marked, f"{staging}/merged")
        marked = tables.read_table(spark, f"{staging}/merged")
        changed = []
        for r in marked.groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("after"), F.count_if("_new").alias("changed")).collect():
            before = counts.get((r.Year, r.Month), (0,))[0]
            if r.changed:
                changed.append(r)
            counts[r.Year, r.Month] = (before, r.after, r.after - before, r.changed - (r.after - before))
        if changed:
            tables.replace_partitions(marked.where(_in_months(changed)).drop("_new"), path, clustered=True)
    # Both staged copies were made by this call and are no longer read.
    tables.remove_own_folder(spark, staging)
    if counts:
        batch.build_marts_job(spark, tables.read_table(spark, path), out_root)
    return spark.createDataFrame([(*month, *found) for month, found in counts.items()], REPORT_SCHEMA)
