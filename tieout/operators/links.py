"""Graph operations on id links: successor chain resolution and connected components.

Both need a number of iterations logarithmic in the length of the longest chain. Each iteration is
checkpointed to shared storage, so losing an executor only recomputes part of one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tieout.operators.skew import find_hot_keys_if_large, salted_join
from tieout.sources.workspace import IterationStore


def resolve_successor_chains(successors: DataFrame) -> DataFrame:
    """Return ``id, final_id, hops`` for each ``id, next_id`` row of ``successors``.

    An id has at most one successor, and a chain ends at an id that has none. ``final_id`` and
    ``hops`` are null if the chain starts in a cycle or leads into one.

    Uses pointer jumping: each iteration replaces an id's pointer with its successor's pointer,
    doubling the distance covered. A terminating chain has an id at every distance from its end,
    so each iteration resolves at least one. Once none is resolved, the rest are in or lead into
    cycles.
    """
    store = IterationStore(successors.sparkSession, "chains")
    paths = store.advance(
        successors.select(
            "id",
            "next_id",
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("arrived"),
        )
    )
    prev_pending_count = None
    pending_count = paths.count()
    while pending_count not in (0, prev_pending_count):
        pending = paths.filter(~col("arrived"))
        next_hops = paths.select(
            col("id").alias("next_id"),
            struct("next_id", "hops", "arrived").alias("onward"),
        )
        hot_keys = find_hot_keys_if_large(pending, "next_id", pending_count)
        advanced = salted_join(pending, next_hops, "next_id", hot=hot_keys).select(
            "id",
            coalesce("onward.next_id", "next_id").alias("next_id"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.arrived", lit(True)).alias("arrived"),
        )
        paths = store.advance(
            paths.filter("arrived").unionByName(advanced).hint("rebalance")
        )
        prev_pending_count = pending_count
        pending_count = paths.filter(~col("arrived")).count()

    is_resolved = col("arrived")
    return paths.select(
        "id",
        when(is_resolved, col("next_id")).alias("final_id"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``id, family_id`` for every id in the two integer columns of ``links``.

    Links are treated as undirected edges, and ``family_id`` is the minimum id in the connected
    component. Implements the alternating large-star and small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The edge count never increases.
    """
    links = links.toDF("first", "second").dropna()
    store = IterationStore(links.sparkSession, "families")
    high, low = col("high"), col("low")
    edges = store.advance(
        links.select(
            greatest("first", "second").alias("high"),
            least("first", "second").alias("low"),
        )
        .filter(high != low)
        .distinct()
    )
    # An iteration only lowers endpoint ids or merges edges, so unchanged totals imply convergence.
    stat_exprs = [count("*").alias("n_edges"), F.sum(high.cast("decimal(20,0)") + low)]
    prev_stats = None
    stats = edges.agg(*stat_exprs).first()
    while stats != prev_stats:
        edges = store.advance(
            _small_star(_large_star(edges, stats.n_edges), stats.n_edges)
        )
        prev_stats = stats
        stats = edges.agg(*stat_exprs).first()

    vertices = links.select(explode(array("first", "second")).alias("id"))
    return (
        edges.select(high.alias("id"), low.alias("family_id"))
        .unionByName(vertices.withColumn("family_id", col("id")))
        .groupBy("id")
        .agg(F.min("family_id").alias("family_id"))
    )


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of it and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("id")).agg(
        F.min("low").alias("lowest")
    )
    hot_keys = find_hot_keys_if_large(edges, "low", edge_count)
    return salted_join(
        edges, min_neighbours.withColumnRenamed("id", "low"), "low", hot=hot_keys
    ).select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    hot_keys = find_hot_keys_if_large(edges, "high", edge_count)
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        salted_join(edges, min_neighbours, "high", "inner", hot_keys)
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )
