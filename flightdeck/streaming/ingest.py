"""Live ingest: decode flight event messages and append them to the live status table.

One stateless Structured Streaming query: message source -> decode -> sink.
The sink is either

* a Parquet table, written by Spark's file sink, which commits each
  micro-batch atomically through its metadata log: exactly once, and a
  restart from the checkpoint neither repeats nor loses rows; or
* a JDBC table (``live_flight_status``), appended per micro-batch with
  ``foreachBatch``. A micro-batch that fails half way is retried from the
  checkpoint, so JDBC delivery is at least once.

A checkpoint location is always required.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightdeck.operators.events import decode_events
from flightdeck.sources.warehouse import JdbcSettings, write_jdbc

LIVE_TABLE = "live_flight_status"


@dataclass
class ParquetSink:
    """A Parquet table folder, appended exactly once by the file sink."""

    path: str


@dataclass
class JdbcSink:
    """A JDBC table appended once per micro-batch."""

    settings: JdbcSettings
    table: str = LIVE_TABLE


def preview_batch(batch_df: DataFrame, batch_id: int, n: int = 20) -> None:
    """Print the micro-batch id and its first ``n`` rows."""
    print(f"micro-batch {batch_id}")
    batch_df.show(n, truncate=False)


def _jdbc_writer(sink: JdbcSink, preview: bool):
    def write(batch_df: DataFrame, batch_id: int) -> None:
        if preview:
            # The batch is read twice (preview and write); keep it for both.
            batch_df = batch_df.persist()
            try:
                preview_batch(batch_df, batch_id)
                write_jdbc(batch_df, sink.settings, sink.table, "append")
            finally:
                batch_df.unpersist()
        else:
            write_jdbc(batch_df, sink.settings, sink.table, "append")

    return write


def start_ingest(
    messages: DataFrame,
    sink: ParquetSink | JdbcSink,
    checkpoint: str,
    preview: bool = False,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest query. ``available_now`` processes what is there and stops."""
    decoded = decode_events(messages)
    if isinstance(sink, ParquetSink):
        writer = decoded.writeStream.format("parquet").option("path", sink.path)
        if preview:
            raise ValueError("preview is only available with the JDBC sink")
    else:
        writer = decoded.writeStream.foreachBatch(_jdbc_writer(sink, preview))
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint).queryName(f"ingest_{LIVE_TABLE}")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_stream(
    spark,
    source,
    sink: ParquetSink | JdbcSink,
    checkpoint: str,
    preview: bool = False,
    available_now: bool = False,
) -> StreamingQuery:
    """The live ingest job: subscribe to the message source, decode, append to the live table.

    ``source`` is a :class:`flightdeck.sources.messages.KafkaSource` (topic
    ``flight-events`` from the earliest offset) or a ``FileSource``. Restarting
    with the same ``checkpoint`` resumes where the last run stopped.
    """
    from flightdeck.sources.messages import read_message_stream

    return start_ingest(read_message_stream(spark, source), sink, checkpoint, preview=preview, available_now=available_now)
