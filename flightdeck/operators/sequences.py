"""Ordered chains within groups (row number and previous-row values), balanced whatever the group sizes.

A window partitioned by a group key runs each group in one task, so one large
group, such as a placeholder tail number shared by a third of all rows, would
land in a single task. :func:`ordered_chain` range-partitions all rows by
(group, order) into slices instead and numbers each slice by itself. Only a
slice's first and last group can go on in a neighbouring slice; their row
counts and last rows, at most two rows a slice, give the offsets and previous
values that join the slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.session import new_run_root
from flightdeck.sources.tables import read_table, write_table


def _order(columns: list[str]) -> list[Column]:
    return [F.asc_nulls_last(c) for c in columns]


def _order_key(columns: list[str]) -> Column:
    # (is_null, value) per column: compares like ascending order with NULLs last.
    return F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in columns])


def ordered_chain(
    rows: DataFrame, group: list[str], order: list[str], previous: dict[str, Column], position: str = "position"
) -> DataFrame:
    """``rows`` plus the 1-based ``position`` within its group (by ``order``, NULLs last) and,
    for each ``name -> expr`` in ``previous``, column ``name`` = ``expr`` on the previous row.

    The (group, order) columns should identify a row, so the order is total.
    The slices are stored as Parquet, so that numbering and stitching see the
    same ones and each reads only its own columns.
    """
    values = {f"_v_{name}": expr for name, expr in previous.items()}
    path = new_run_root(rows.sparkSession, "slices")
    write_table(rows.withColumns(values).repartitionByRange(*_order(group + order)).withColumn("_slice", F.spark_partition_id()), path)
    sliced = read_table(rows.sparkSession, path).withColumn("_group", _order_key(group))
    by_slice = Window.partitionBy("_slice", "_group").orderBy(*_order(order))
    local = sliced.select(
        "*", F.row_number().over(by_slice).alias("_local"), *[F.lag(F.col(v)).over(by_slice).alias(f"_lp_{v}") for v in values]
    )

    borders = (
        sliced.groupBy("_slice")
        .agg(F.min("_group").alias("first"), F.max("_group").alias("last"))
        .select("_slice", F.explode(F.array_distinct(F.array("first", "last"))).alias("_group"))
    )
    last_row = F.struct(F.lit(1).alias("_any"), *[F.col(v) for v in values])
    earlier = Window.partitionBy("_group").orderBy("_slice")
    stitches = (
        sliced.join(F.broadcast(borders), ["_slice", "_group"])
        .groupBy("_slice", "_group")
        .agg(F.count(F.lit(1)).alias("_n"), F.max_by(last_row, _order_key(order)).alias("_last"))
        .select(
            "_slice",
            "_group",
            F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
            F.lag("_last").over(earlier).alias("_prev"),
        )
    )
    return local.join(F.broadcast(stitches), ["_slice", "_group"], "left").select(
        *rows.columns,
        (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("int").alias(position),
        *[
            F.when(F.col("_local") == 1, F.col(f"_prev.{v}")).otherwise(F.col(f"_lp_{v}")).alias(name)
            for v, name in zip(values, previous)
        ],
    )
