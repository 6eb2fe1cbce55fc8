"""The flown route network: connected airport groups, airport importance and hop distances.

Airports are nodes and flights are edges. Each algorithm is an iterative
Spark job over two small derived tables: the edge list (one row per flown
airport pair, with its flight count) and a per-airport state table. Every
iteration is a join of the edge list with the state followed by a
``groupBy``; lineage is cut with ``checkpoint()`` into the session's shared
checkpoint folder so long loops neither grow their plans nor depend on
executors that may be lost.

Adaptive execution picks each join's strategy from the sizes it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.session import checkpoint_dir

DAMPING = 0.85


def route_edges(enriched: DataFrame) -> DataFrame:
    """Directed edges ``src -> dst`` with ``w`` = flights on that pair."""
    return enriched.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(F.count(F.lit(1)).alias("w"))


def airport_nodes(edges: DataFrame) -> DataFrame:
    """Every code seen as an edge end."""
    return edges.select(F.col("src").alias("code")).union(edges.select(F.col("dst").alias("code"))).distinct()


def airport_components(enriched: DataFrame) -> DataFrame:
    """Connected groups of airports, edges taken as undirected.

    Min-label propagation: every airport starts labelled with its own code
    and repeatedly takes the smallest label among itself and its neighbours,
    until no label changes. Returns AirportCode, component (the smallest
    code of its group) and component_size.
    """
    checkpoint_dir(enriched.sparkSession)
    directed = route_edges(enriched).select("src", "dst")
    edges = directed.union(directed.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    edges = edges.checkpoint()
    nodes = airport_nodes(edges).checkpoint()
    labels = nodes.select("code", F.col("code").alias("label"))
    while True:
        state = labels
        offers = edges.join(state, edges["src"] == state["code"]).select(F.col("dst").alias("code"), "label")
        updated = labels.union(offers).groupBy("code").agg(F.min("label").alias("label")).checkpoint()
        changed = (
            updated.alias("u")
            .join(labels.alias("o"), "code")
            .filter(F.col("u.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("code").alias("AirportCode"), F.col("label").alias("component"), "component_size"
    )


def airport_rank(
    enriched: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-7,
    block: int = 10,
    max_iterations: int = 1000,
) -> DataFrame:
    """Flight-weighted PageRank of airports; ranks sum to 1.

    Airports without departures spread their rank evenly over all airports,
    as does the teleport term. Because both use the uniform distribution,
    the ranks are proportional to the solution of
    ``x = (1 - d) / N + d * P^T x`` with no dangling correction, which this
    iterates and then normalises. Each iteration is then a pure join and
    aggregation, so ``block`` iterations are chained lazily between
    checkpoints and the convergence check (largest relative change over a
    block) needs one small action per block instead of one per iteration.
    Raises RuntimeError if ranks still change by more than ``tolerance`` after
    ``max_iterations``.
    """
    spark = enriched.sparkSession
    checkpoint_dir(spark)
    edges = route_edges(enriched).checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    nodes = airport_nodes(edges).checkpoint()
    n = nodes.count()
    base = (1.0 - damping) / n
    zeros = nodes.select(F.col("code").alias("dst"), F.lit(0.0).alias("c"))
    x = nodes.select("code", F.lit(base).alias("x"))
    done = 0
    while done < max_iterations:
        previous = x
        for _ in range(block):
            state = x
            # Every airport gets a zero contribution so that airports nobody
            # flies to keep their teleport share; one aggregation per step.
            contrib = transitions.join(state, transitions["src"] == state["code"]).select(
                "dst", (F.col("x") * F.col("p")).alias("c")
            )
            x = (
                contrib.unionByName(zeros)
                .groupBy("dst")
                .agg((F.lit(base) + F.lit(damping) * F.sum("c")).alias("x"))
                .withColumnRenamed("dst", "code")
            )
        x = x.checkpoint()
        done += block
        change = (
            x.alias("a")
            .join(previous.alias("b"), "code")
            .agg(F.max(F.abs(F.col("a.x") - F.col("b.x")) / F.col("a.x")).alias("d"))
            .first()["d"]
        )
        if change is None or change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change after {done} iterations")
    total = x.agg(F.sum("x").alias("s")).first()["s"]
    return x.select(F.col("code").alias("AirportCode"), (F.col("x") / F.lit(total)).alias("rank"))


def busiest_origin(edges: DataFrame) -> str | None:
    """The origin with the most flights (from a weighted edge list), ties to the smaller code."""
    top = (
        edges.groupBy("src")
        .agg(F.sum("w").alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("src"))
        .first()
    )
    return None if top is None else top["src"]


def hub_min_hops(enriched: DataFrame, source: str | None = None) -> DataFrame:
    """Fewest directed flight legs from ``source`` (default: the busiest origin) to every reachable airport.

    Breadth-first search as a loop of frontier expansions: each step joins
    the current frontier with the edge list and removes airports already
    reached (anti join), until the frontier is empty.
    """
    spark = enriched.sparkSession
    checkpoint_dir(spark)
    weighted = route_edges(enriched).checkpoint()
    edges = weighted.select("src", "dst")
    if source is None:
        source = busiest_origin(weighted)
    schema = "AirportCode string, hops int"
    if source is None:
        return spark.createDataFrame([], schema)
    reached = spark.createDataFrame([(source, 0)], schema)
    frontier = reached
    hops = 0
    while True:
        hops += 1
        nxt = (
            edges.join(frontier, edges["src"] == frontier["AirportCode"])
            .select(F.col("dst").alias("AirportCode"))
            .distinct()
            .join(reached, "AirportCode", "left_anti")
            .select("AirportCode", F.lit(hops).cast("int").alias("hops"))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        reached = reached.union(nxt).checkpoint()
        frontier = nxt
    return reached
