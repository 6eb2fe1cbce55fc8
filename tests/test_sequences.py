"""Ordered chains equal a brute-force chain, and number one very large group rightly."""

from __future__ import annotations

import pathlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightdeck.operators.sequences import ordered_chain
from flightdeck.plans import flight_queries
from flightdeck.session import checkpoint_dir


def brute_force(rows):
    """Position and previous value per (g, o1, o2) with ascending, NULLs-last order."""
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    out = {}
    for g, members in groups.items():
        members.sort(key=lambda r: ((r[1] is None, r[1] or 0), (r[2] is None, r[2] or 0)))
        prev = None
        for i, r in enumerate(members, start=1):
            out[(g, r[1], r[2])] = (i, prev)
            prev = r[3]
    return out


@pytest.fixture(scope="module")
def skewed_rows(spark):
    # Made-up rows: one group far larger than the others, NULLs in the order columns.
    rows = []
    for i in range(120):
        rows.append(("HOT", None if i % 17 == 0 else i % 40, i, float(i)))
    for g in range(30):
        for i in range(3):
            rows.append((f"G{g}", None if i == 2 else 10 - i, i, float(g * 10 + i)))
    return rows, spark.createDataFrame(rows, "g string, o1 int, o2 int, v double")


def test_chain_matches_brute_force(skewed_rows):
    rows, df = skewed_rows
    chained = ordered_chain(df, ["g"], ["o1", "o2"], {"prev_v": F.col("v")})
    got = {(r["g"], r["o1"], r["o2"]): (r["position"], r["prev_v"]) for r in chained.collect()}
    assert got == brute_force(rows)


def test_one_large_group_is_numbered_once(spark):
    """One group of 250,000 rows, cut into many slices, beside small groups and a NULL group."""
    n = 250_000
    group = F.when(F.col("id") < n, F.lit("HOT")).when(F.col("id") % 7 == 0, None).otherwise(F.col("id").cast("string"))
    df = spark.range(n + 1000).select(group.alias("g"), ((F.col("id") * 7919) % 1_000_003).alias("o"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        chained = ordered_chain(df, ["g"], ["o"], {"before": F.col("o")})
        hot = chained.where("g = 'HOT'").orderBy("position").toPandas()
        others = chained.where("g is null").orderBy("position").toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for found in (hot, others):
        assert found["position"].tolist() == list(range(1, len(found) + 1))
        assert found["o"].is_monotonic_increasing
        assert found["before"].tolist()[1:] == found["o"].tolist()[:-1]
    assert len(hot) == n


def test_slices_take_little_room(spark):
    root = pathlib.Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(root.rglob("*"))
    rows = spark.range(100_000).select((F.col("id") % 100).cast("string").alias("g"), F.col("id").alias("o"), F.lit("a route").alias("name"))
    assert ordered_chain(rows, ["g"], ["o"], {"before": F.col("o")}).count() == 100_000
    assert sum(p.stat().st_size for p in set(root.rglob("*")) - before if p.is_file()) < 20 * 100_000


def test_streaks_are_built_from_stored_slices_alone(spark, sf0001):
    plan = flight_queries.route_on_time_streaks(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "CancellationCode" not in plan
