"""Balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents are first distributed evenly. In each round they move to the shard that most of
their links point to, subject to quotas (Ugander and Backstrom, 2013). Unlinked documents do not
affect the edge cut, so they are assigned last to equalise the shard weights.

All steps are joins, aggregations and bounded windows. The driver collects one number per shard.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from cargomix.functions.numbers import coalesce_zero, safe_divide
from cargomix.llm.expressions import count_at_most
from cargomix.llm.offsets import with_offsets
from cargomix.operators.lookups import join_lookup, unique_column_name
from cargomix.workspace import materialize, materialize_with_metrics

# Moves are prioritised by log2 of their gain; gains of 2 ** 7 and above share the top tier.
_GAIN_TIERS = 8


def build_edges_by_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Build ``(left, right)`` edges from each document to the lowest id with the same non-null key."""
    id_ranges = docs.groupBy(key_col).agg(
        F.min("doc_id").alias("right"), F.max("doc_id").alias("last")
    )
    shared_keys = id_ranges.filter(col("right") < col("last")).drop("last")
    edges = join_lookup(
        docs.select(key_col, col("doc_id").alias("left")), shared_keys, [key_col]
    )
    return edges.select("left", "right").filter(col("left") != col("right"))


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    weight: Column,
    max_rounds: int = 20,
) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    ``weight`` is an integer per row, such as its size in bytes or 1; nulls and values below 1 count
    as 1. Shard weights are equal to within a few rows, and a linked group that exceeds that weight
    is split. ``links`` holds undirected edges between the ids ``left`` and ``right``. Duplicate
    links increase the edge weight, and links to unknown ids are ignored. Linked rows with the same
    ``doc_id`` share a shard, and rows with a null id are unlinked. Ties are broken by a hash of the
    id. Existing ``shard`` and ``slot`` columns are overwritten and all others are preserved. Empty
    input returns no rows.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    weight_col = unique_column_name(docs, "weight")
    node_col = unique_column_name(docs, "node")
    weighted_docs = docs.withColumns(
        {
            weight_col: greatest(weight.cast("long"), lit(1)),
            node_col: col("doc_id").cast("long"),
        }
    ).drop("shard", "slot")
    (total_weight,) = weighted_docs.agg(coalesce_zero(F.sum(weight_col))).first()

    endpoints = links.select(col("left").cast("long"), col("right").cast("long"))
    symmetric_edges = endpoints.union(endpoints.select("right", "left")).toDF(
        "node", "neighbour"
    )
    edges = materialize(
        symmetric_edges.filter(col("node") != col("neighbour")), "edges"
    )
    degrees = edges.groupBy("node").agg(count("*").alias("degree"))
    node_weights = weighted_docs.groupBy(col(node_col).alias("node")).agg(
        F.sum(weight_col).alias("weight")
    )
    nodes, metrics = materialize_with_metrics(
        node_weights.join(degrees, "node"),
        "nodes",
        weight=coalesce_zero(F.sum("weight")),
    )
    placement = _assign_by_capacity(
        nodes, col("weight"), "node", [metrics["weight"] / num_shards] * num_shards
    )
    placement = _propagate_labels(
        materialize(placement, "placement"),
        edges,
        -(-total_weight // num_shards),
        max_rounds,
    )

    loads = dict(placement.groupBy("shard").sum("weight").collect())
    capacities = _compute_remaining_capacity(
        [loads.get(shard, 0) for shard in range(num_shards)], total_weight
    )
    joined = join_lookup(
        weighted_docs,
        placement.select(col("node").alias(node_col), "shard"),
        [node_col],
        "left",
    )
    unlinked = joined.filter(col("shard").isNull())
    sharded_unlinked = _assign_by_capacity(
        unlinked, col(weight_col), node_col, capacities
    )
    sharded = joined.dropna(subset="shard").unionByName(sharded_unlinked)
    with_slots = with_offsets(
        materialize(sharded, "shards"), "slot", lit(1), [node_col], ["shard"]
    )
    output_cols = (
        name for name in weighted_docs.columns if name not in (weight_col, node_col)
    )
    return with_slots.select(*(f"`{name}`" for name in output_cols), "shard", "slot")


def _assign_by_capacity(
    rows: DataFrame, weight: Column, id_col: str, capacities: list[float]
) -> DataFrame:
    """Assign each row to the shard whose cumulative weight range contains the row's midpoint."""
    offset_col = unique_column_name(rows, "offset")
    doubled_boundaries = [
        round(2 * boundary) for boundary in accumulate(capacities[:-1])
    ]
    shard = count_at_most(doubled_boundaries, 2 * col(offset_col) + weight)
    return (
        with_offsets(rows, offset_col, weight, [id_col])
        .withColumn("shard", shard)
        .drop(offset_col)
    )


def _compute_remaining_capacity(loads: list[int], total_weight: int) -> list[float]:
    """Return each shard's share of the unassigned weight, balancing loads by water-filling."""
    sorted_loads = sorted(loads)
    while sorted_loads[-1] * len(sorted_loads) > total_weight:
        total_weight -= sorted_loads.pop()
    return [max(total_weight / len(sorted_loads) - load, 0) for load in loads]


def _propagate_labels(
    placement: DataFrame, edges: DataFrame, capacity: int, max_rounds: int
) -> DataFrame:
    """Run label propagation; each round either reduces the edge cut or changes nothing.

    Stops after two consecutive idle rounds, since both priority orders have then been tried.
    """
    idle_rounds = 0
    for round_number in range(max_rounds):
        candidates, metrics = materialize_with_metrics(
            _find_candidate_moves(placement, edges), "wishes", count=count("*")
        )
        if not metrics["count"]:
            break
        eligible_moves = materialize(
            _resolve_move_conflicts(candidates, edges, round_number % 2), "movers"
        )
        accepted_moves = _apply_move_quotas(eligible_moves, placement, capacity)
        placement, metrics = materialize_with_metrics(
            placement.join(accepted_moves, "node", "left").withColumn(
                "shard", coalesce("target", "shard")
            ),
            "placement",
            moved=count("target"),
        )
        placement = placement.drop("target")
        idle_rounds = 0 if metrics["moved"] else idle_rounds + 1
        if idle_rounds == 2:
            break
    return placement


def _find_candidate_moves(placement: DataFrame, edges: DataFrame) -> DataFrame:
    """Find nodes with more edges to a ``target`` shard than to their own, and the ``gain`` of moving."""
    neighbours = placement.select(
        col("node").alias("neighbour"), col("shard").alias("target")
    )
    edge_counts = (
        join_lookup(edges, neighbours, ["neighbour"]).groupBy("node", "target").count()
    )
    best = F.max(struct("count", xxhash64("node", "target"), "target"))
    internal_degree = coalesce_zero(
        F.sum(when(col("target") == col("shard"), col("count")))
    )
    return (
        edge_counts.join(placement, "node")
        .groupBy("node", "weight", "degree", "shard")
        .agg(
            best["target"].alias("target"),
            (best["count"] - internal_degree).alias("gain"),
        )
        .filter("gain > 0")
    )


def _resolve_move_conflicts(
    candidates: DataFrame, edges: DataFrame, high_degree_first: bool
) -> DataFrame:
    """Allow at most one of two adjacent nodes to move, so they cannot swap shards indefinitely.

    Low-degree nodes take priority, which co-locates a star graph in one round. The order is
    reversed on alternate rounds so that a node without quota does not block its neighbours.
    """
    rank = struct(
        col("degree") * (-1 if high_degree_first else 1), xxhash64("node"), "node"
    )
    ranks = candidates.select("node", rank.alias("rank"))
    # Edges of high-degree nodes are only probed, never grouped by node, so Spark can split the skew.
    conflicts = edges.join(ranks, "node").join(
        ranks.toDF("neighbour", "rival"), "neighbour"
    )
    deferred_nodes = (
        conflicts.filter(col("rival") < col("rank")).select("node").distinct()
    )
    return candidates.join(deferred_nodes, "node", "left_anti")


def _apply_move_quotas(
    moves: DataFrame, placement: DataFrame, capacity: int
) -> DataFrame:
    """Keep the moves that fit the quota for their shard pair, prioritising higher gains.

    Two shards may always swap equal weights. Excess demand shares the target's free capacity.
    """
    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    swap_weight = when(
        count("*").over(pair_window) == 2, F.min("demand").over(pair_window)
    ).otherwise(0)
    excess = col("demand") - col("swapped")
    free_capacity = greatest(capacity - col("load"), lit(0))
    grant_ratio = least(
        safe_divide(free_capacity, F.sum(excess).over(Window.partitionBy("target"))),
        lit(1),
    )
    loads = placement.groupBy(col("shard").alias("target")).agg(
        F.sum("weight").alias("load")
    )
    quotas = (
        moves.groupBy("shard", "target")
        .agg(F.sum("weight").alias("demand"))
        .withColumn("swapped", swap_weight)
        .join(loads, "target")
        .select(
            "shard", "target", (col("swapped") + excess * grant_ratio).alias("quota")
        )
    )
    gain_tier = -least(floor(log2("gain")), lit(_GAIN_TIERS - 1))
    ranked_moves = with_offsets(
        moves, "before", col("weight"), ["node"], ["shard", "target"], gain_tier
    )
    accepted_moves = join_lookup(ranked_moves, quotas, ["shard", "target"]).filter(
        "before + weight <= quota"
    )
    return accepted_moves.select("node", "target")
