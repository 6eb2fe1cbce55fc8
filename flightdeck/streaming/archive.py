"""A history of the live status table by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightdeck.schemas import EVENT_SCHEMA
from flightdeck.sources.tables import MAX_RECORDS_PER_FILE

HISTORY_TABLE = "flight_event_history"


def start_archive(spark: SparkSession, live_path: str, history_path: str, checkpoint: str) -> StreamingQuery:
    """Add what is new in the live table to the history table, then stop.

    The live table's files are read as a stream, so each row is added exactly
    once, however often the job runs, and only dates with new rows get a file.
    Rows without an event time go to the null date. A run writes one file for
    each date, or more where a date has very many rows.
    """
    event_date = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    live = spark.readStream.schema(EVENT_SCHEMA).parquet(live_path).withColumn("event_date", event_date)
    return (
        live.repartition("event_date")
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", history_path)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def events_by_date(spark: SparkSession, history_path: str) -> DataFrame:
    """Rows of the history table for each event date."""
    return spark.read.schema(T.StructType([*EVENT_SCHEMA, T.StructField("event_date", T.DateType())])).parquet(history_path).groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))
