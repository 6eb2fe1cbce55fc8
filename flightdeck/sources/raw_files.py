"""Raw flight files in a landing folder: inventory, probe and text-only CSV reads."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators.cleaning import MissingColumnsError, combine_raw
from flightdeck.schemas import FLIGHT_COLUMNS, text_schema


log = logging.getLogger(__name__)


class NoRawDataError(RuntimeError):
    """Raised when the landing folder holds no data file or no data row."""


def raw_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-empty data file under ``root`` (searched recursively): path and length in bytes.

    Paths are reported relative to ``root`` with a leading ``/``. Only file
    metadata is read: the ``binaryFile`` source prunes the unused content
    column. Zero-byte files and hidden (``_``/``.``-prefixed) files are not
    data files. A missing folder raises; use :func:`check_raw_files` to also
    fail on an empty one.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    base = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(base).toString().rstrip("/")
    return files.select(
        F.when(F.startswith(F.col("path"), F.lit(prefix)), F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
        .otherwise(F.col("path"))
        .alias("path"),
        F.col("length"),
    ).filter(F.col("length") > 0)


def check_raw_files(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The inventory and its file count; fails when the landing folder holds no data file."""
    inventory = raw_file_inventory(spark, root)
    count = inventory.count()
    if count == 0:
        raise NoRawDataError(f"no raw data files under {root}")
    log.info("found %d raw data files under %s", count, root)
    return inventory, count


def layout_folders(spark: SparkSession, root: str) -> list[str]:
    """The immediate sub-folders of a landing folder, one per header layout (hidden ones skipped)."""
    base = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(
        status.getPath().toString()
        for status in fs.listStatus(base)
        if status.isDirectory() and not status.getPath().getName().startswith(("_", "."))
    )


def layout_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header of the first file of a layout folder."""
    return spark.read.option("header", "true").option("recursiveFileLookup", "true").csv(path).columns


def read_layout(spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = False) -> DataFrame:
    """Read every CSV file of one header layout as text columns, never inferring types.

    The declared layout (``columns``, by default the header of the layout's
    first file) is checked against every file's header
    (``enforceSchema=false``), so a file whose header differs fails the read
    instead of having its columns silently matched by position. Every data line
    gives a row: fields that a short line lacks are NULL, and those that a long
    one has too many are left out.

    ``multi_line`` accepts quoted fields with line breaks; it makes each file
    a single split, so it is off by default (the exports have none).
    """
    columns = columns or layout_header(spark, path)
    return (
        spark.read.schema(text_schema(columns))
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("recursiveFileLookup", "true")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )


def read_raw_flights(
    spark: SparkSession, layouts: Iterable[str | tuple[str, list[str]]], multi_line: bool = False
) -> DataFrame:
    """Read raw flight CSV of several header layouts, combined by column name.

    Each layout is a folder path, or ``(path, columns)`` to declare its
    header. Columns a layout lacks are NULL. Returns the 30 flight columns as
    text; fails naming any flight column missing from every layout.
    """
    frames = []
    for layout in layouts:
        path, columns = (layout, None) if isinstance(layout, str) else layout
        frames.append(read_layout(spark, path, columns, multi_line))
    seen = {c for f in frames for c in f.columns}
    missing = [c for c in FLIGHT_COLUMNS if c not in seen]
    if missing:
        raise MissingColumnsError(f"flight columns missing from every layout: {', '.join(missing)}")
    combined = combine_raw(frames)
    return combined.select(*FLIGHT_COLUMNS)


def require_rows(df: DataFrame) -> DataFrame:
    """Read at most one row and fail when there is none; returns that one-row frame."""
    probe = df.limit(1)
    if probe.isEmpty():
        raise NoRawDataError("no raw flight row could be read")
    return probe


def status_summary(probe: DataFrame, dataset: str = "flights") -> DataFrame:
    """The one-row status summary written after a successful probe."""
    return probe.select(F.lit(dataset).alias("dataset"), F.lit("connection_ok").alias("check_status"))


def write_status_summary(summary: DataFrame, path: str) -> None:
    """Write the status summary as headered CSV in one file, replacing an earlier one."""
    summary.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
