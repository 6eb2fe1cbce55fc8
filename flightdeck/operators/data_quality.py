"""Data-quality reports over raw flight rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.parsing import is_decimal_text, strict_date
from flightdeck.operators.cleaning import is_valid, typed_flights
from flightdeck.schemas import FLIGHT_COLUMNS, NUMERIC_COLUMNS

# Year and month a landing file is named for, as in ``ontime_2024_05_b000.csv``.
FILE_MONTH_PATTERN = r"_([0-9]{4})_([0-9]{2})_"


def numeric_parse_failures(raw: DataFrame) -> DataFrame:
    """Per numeric flight column: present values (non-blank) and those that are not a decimal number.

    One scan computes all 30 counters; the result is then unpivoted into one
    row per column. A column the input lacks counts nothing.
    """
    aggs = []
    for c in NUMERIC_COLUMNS:
        text = F.col(c).cast("string") if c in raw.columns else F.lit(None).cast("string")
        present = text.isNotNull() & (F.trim(text) != "")
        aggs.append(F.count_if(present).alias(f"p_{c}"))
        aggs.append(F.count_if(present & ~F.coalesce(is_decimal_text(text), F.lit(False))).alias(f"f_{c}"))
    counts = raw.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"p_{c}").alias("present_rows"),
                    F.col(f"f_{c}").alias("failed_rows"),
                )
                for c in NUMERIC_COLUMNS
            ]
        )
    )
    return counts.select(stacked.alias("r")).select("r.*")


def schema_layout_check(spark: SparkSession, layouts: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per (layout, flight column it lacks); exact, case-sensitive names.

    Only the layouts' schemas are read, never their rows.
    """
    rows = [(name, c) for name, df in layouts for c in FLIGHT_COLUMNS if c not in set(df.columns)]
    schema = T.StructType([T.StructField("layout", T.StringType()), T.StructField("missing_column", T.StringType())])
    return spark.createDataFrame(rows, schema)


def file_quality_report(raw: DataFrame) -> DataFrame:
    """Per source file: rows, rejected rows, valid rows with an unparsable date, and rows landed late.

    A row is late when its parsed flight month is earlier than the year and
    month the file is named for.
    """
    typed = typed_flights(raw, carry=("source_file",))
    flight_day = strict_date(F.col("FlightDate"))
    flight_month = F.year(flight_day) * 100 + F.month(flight_day)
    file_month = (
        F.regexp_extract("source_file", FILE_MONTH_PATTERN, 1).try_cast("int") * 100
        + F.regexp_extract("source_file", FILE_MONTH_PATTERN, 2).try_cast("int")
    )
    valid = is_valid()
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~valid).alias("rejected_rows"),
        F.count_if(valid & flight_day.isNull()).alias("bad_date_rows"),
        F.count_if(F.coalesce(flight_month < file_month, F.lit(False))).alias("late_rows"),
    )
