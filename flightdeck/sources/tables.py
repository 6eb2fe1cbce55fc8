"""Parquet table storage for cleaned, rejected, enriched and mart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows per written file, so one hot partition value does not
# become one huge file.
MAX_RECORDS_PER_FILE = 5_000_000


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; partition columns are recovered from folder names."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet, replacing any earlier one."""
    df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: tuple[str, ...] = ("Year", "Month"), clustered: bool = False) -> None:
    """Replace the whole table, partitioned by ``by``; NULL values go to the default partition.

    Rows are clustered by the partition columns with a ``rebalance`` hint, so
    each task writes few partitions while adaptive execution splits a hot
    partition value across several tasks (and coalesces tiny ones);
    ``maxRecordsPerFile`` caps the size of each file. Rows that are
    ``clustered`` already, as when partitioned by ranges of date, stay in place.
    """
    (
        (df if clustered else df.hint("rebalance", *by))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*by)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, by: tuple[str, ...] = ("Year", "Month"), clustered: bool = False) -> None:
    """Replace only the partitions that ``df`` has rows for; all others stay as they are. ``clustered`` is as in :func:`write_partitioned`."""
    (
        (df if clustered else df.hint("rebalance", *by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*by)
        .parquet(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder or file at the path."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def read_partition(spark: SparkSession, path: str, **values) -> DataFrame:
    """Read a partitioned table filtered on partition columns; Spark prunes the other folders."""
    df = spark.read.parquet(path)
    for name, value in values.items():
        df = df.filter(F.col(name) == value)
    return df


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself (never pass a user-supplied path)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
