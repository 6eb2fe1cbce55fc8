"""Intermediate results stored in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightdeck.session import new_run_root
from flightdeck.sources.tables import read_table


def stored(result: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write a result as Parquet beside the session's checkpoints and read it back, so that losing an executor repeats nothing before it."""
    path = new_run_root(result.sparkSession, purpose)
    result.write.parquet(path, compression=compression)
    return read_table(result.sparkSession, path)
