"""Incremental cleaning: merge newly landed raw files into an existing cleaned table.

The cleaned table is partitioned by the flight month taken from the
FlightDate text (``yyyy-MM``, or ``unparsed`` when the text does not start
with one). Every row of one flight key has the same FlightDate, so a key
lives in exactly one partition, and merging a landing batch only has to
rewrite the partitions its valid rows fall in: read those partitions
(partition pruning), union the batch, deduplicate with the same rule as a
full rebuild, stage the result, then replace just those partitions with
dynamic partition overwrite. The outcome equals a full rebuild over all
rows landed so far, and merging the same batch twice changes nothing.

Rejected rows go to a quarantine table partitioned by landing batch; a
batch replaces its own quarantine partition, so a repeated batch does not
duplicate them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import cleaning
from flightdeck.schemas import FLIGHT_COLUMNS
from flightdeck.sources.tables import remove_own_folder, replace_partitions, table_exists

PARTITION_COLUMN = "flight_month"
BATCH_COLUMN = "landing_batch"
UNPARSED = "unparsed"

# Year and month a landing file is named for, as in ``ontime_2024_05_b000.csv``.
FILE_MONTH_PATTERN = r"_([0-9]{4})_([0-9]{2})_"


def landing_month(source_file: Column) -> Column:
    """``yyyymm`` the landing file is named for, as an int (NULL when the name has none)."""
    year = F.regexp_extract(source_file, FILE_MONTH_PATTERN, 1)
    month = F.regexp_extract(source_file, FILE_MONTH_PATTERN, 2)
    return F.when(year != "", (F.concat(year, month)).cast("int"))


def flight_month(flight_date: Column) -> Column:
    """Partition value of a flight: ``yyyy-MM`` from the FlightDate text, else ``unparsed``.

    Besides ``yyyy-MM-dd``, the month is also taken from ``MM/dd/yyyy`` and
    unpadded ``yyyy-M-d`` spellings, so rows with such dates land in their
    month's partition instead of piling up in one catch-all partition that
    every batch would rewrite. It is only a storage key: a key's rows all
    share one FlightDate text, so they always share one partition.
    """
    iso = F.regexp_extract(flight_date, r"^([0-9]{4}-[0-9]{2})", 1)
    us = F.regexp_extract(flight_date, r"^([0-9]{1,2})/[0-9]{1,2}/([0-9]{4})$", 1)
    us_year = F.regexp_extract(flight_date, r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4})$", 1)
    short = F.regexp_extract(flight_date, r"^([0-9]{4})-([0-9]{1,2})-[0-9]{1,2}$", 2)
    short_year = F.regexp_extract(flight_date, r"^([0-9]{4})-[0-9]{1,2}-[0-9]{1,2}$", 1)
    return (
        F.when(iso != "", iso)
        .when(us != "", F.concat(us_year, F.lit("-"), F.lpad(us, 2, "0")))
        .when(short != "", F.concat(short_year, F.lit("-"), F.lpad(short, 2, "0")))
        .otherwise(F.lit(UNPARSED))
    )


def write_quarantine(rejected: DataFrame, quarantine_path: str, batch: str) -> None:
    """Store the rejected rows of one landing batch, replacing those stored for it before."""
    (
        rejected.withColumn(BATCH_COLUMN, F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(quarantine_path)
    )


def merge_batch(
    spark: SparkSession,
    typed_batch: DataFrame,
    table_path: str,
    quarantine_path: str,
    batch: str,
    staging_root: str,
) -> None:
    """Upsert one landing batch of typed rows into the cleaned table by flight key."""
    write_quarantine(cleaning.rejected_flights(typed_batch), quarantine_path, batch)
    # Repeated rows of the batch are dropped together with those that the table holds.
    incoming = cleaning.valid_flights(typed_batch).withColumn(PARTITION_COLUMN, flight_month(F.col("FlightDate")))
    # The set of touched partitions is bounded by the number of flight months.
    touched = [r[0] for r in incoming.select(PARTITION_COLUMN).distinct().collect()]
    if not touched:
        return
    merged = incoming
    if table_exists(spark, table_path):
        existing = spark.read.parquet(table_path).filter(F.col(PARTITION_COLUMN).isin(touched))
        merged = existing.select(*FLIGHT_COLUMNS, PARTITION_COLUMN).unionByName(incoming)
    deduped = cleaning.dedup_flights(merged, keys=[*cleaning.FLIGHT_KEY, PARTITION_COLUMN], in_order_of="FlightDate")
    staging = f"{staging_root.rstrip('/')}/{batch}-{uuid.uuid4().hex[:8]}"
    deduped.write.mode("overwrite").parquet(staging)
    replace_partitions(spark.read.parquet(staging), table_path, (PARTITION_COLUMN,), clustered=True)
    # The staged copy was made by this call and is fully written out now.
    remove_own_folder(spark, staging)


def incremental_flight_merge(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    initial_through: int = 202212,
) -> DataFrame:
    """Build the cleaned table from rows landed up to ``initial_through`` (yyyymm), then merge
    every later landing month in ascending order. Returns the final cleaned table.

    ``raw`` must carry ``source_file``. Output tables: ``<root>/cleaned``
    (partitioned by flight month) and ``<root>/rejected`` (by landing batch).
    """
    table_path = f"{root.rstrip('/')}/cleaned"
    quarantine_path = f"{root.rstrip('/')}/rejected"
    staging_root = f"{root.rstrip('/')}/_staging"
    # Land the typed rows once, partitioned by landing month, so each batch
    # below reads only its own partition.
    landed_path = f"{root.rstrip('/')}/_landed-{uuid.uuid4().hex[:8]}"
    (
        cleaning.typed_flights(raw, carry=("source_file",))
        .withColumn("_landing", F.coalesce(landing_month(F.col("source_file")), F.lit(0)))
        .drop("source_file")
        .write.mode("overwrite")
        .partitionBy("_landing")
        .parquet(landed_path)
    )
    flights = spark.read.parquet(landed_path)
    initial = flights.filter(F.col("_landing") <= initial_through).drop("_landing")
    merge_batch(spark, initial, table_path, quarantine_path, f"upto-{initial_through}", staging_root)
    # One value per landing month: a small, bounded list read from the partition folders.
    later = sorted(
        r[0]
        for r in flights.select("_landing").distinct().filter(F.col("_landing") > initial_through).collect()
    )
    for month in later:
        batch = flights.filter(F.col("_landing") == month).drop("_landing")
        merge_batch(spark, batch, table_path, quarantine_path, f"m{month}", staging_root)
    remove_own_folder(spark, landed_path)
    return spark.read.parquet(table_path).select(*FLIGHT_COLUMNS)
