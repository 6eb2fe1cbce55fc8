"""Flight-operations analytics on Apache Spark.

Batch: raw on-time flight CSV exports are read as text, typed, validated,
deduplicated by flight key, enriched with calendar/delay/route columns and
summarised into five marts that can be published over JDBC.

Stream: flight event messages (JSON on a message topic) are decoded into typed
rows, appended to a live status table and summarised for dashboards.

Every transformation is a DataFrame -> DataFrame (or Column -> Column)
function built from Spark's own expressions, so Catalyst prunes columns,
pushes filters to the Parquet scan and plans partial aggregation.
"""

__version__ = "0.1.0"
