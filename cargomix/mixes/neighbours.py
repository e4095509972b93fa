"""k-nearest-neighbour search over route product mixes, without a cross join.

Mixes are partitioned into Voronoi cells around pivots (Lu, Shen, Chen and Ooi, 2012). A route's
home cell is searched first to get an upper bound on its neighbour distances. Other cells are
searched only if they fall within that bound. Candidates are never dropped by capping or sampling.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cargomix.columns import ROUTE_KEY
from cargomix.mixes.geometry import (
    apply_in_chunks,
    find_nearest_neighbours,
    find_nearest_pivot,
    find_candidate_cells,
)
from cargomix.operators.ranking import top_n_per_group
from cargomix.workspace import materialize, materialize_with_metrics

PEER_KEY = ("peer_origin_city", "peer_destination_city")

# Target number of routes per cell. Query and member blocks are each twice this size.
ROUTES_PER_CELL = 1024
# Pivots are sent to every task, so cap their number and truncate each to its largest shares.
MAX_PIVOTS = 8192
PIVOT_PRODUCTS = 32


def find_nearest_routes(
    mixes: DataFrame,
    k: int = 5,
    tolerance: float = 0.01,
    cell_routes: int = ROUTES_PER_CELL,
) -> DataFrame:
    """Return the ``k`` nearest other routes for each route, with exact distances.

    ``mixes`` is the output of ``compute_route_mixes``. Each distance exceeds the optimal one for
    its rank by at most ``tolerance``; a tolerance of 0 gives an exact search.
    """
    entry = struct("share", xxhash64("product").alias("product"))
    vectors, metrics = materialize_with_metrics(
        mixes.groupBy(*ROUTE_KEY).agg(
            sort_array(collect_list(entry), asc=False).alias("mix")
        ),
        "mixes",
        routes=count("*"),
    )
    pivots = _sample_pivots(
        vectors, min(MAX_PIVOTS, math.ceil(metrics["routes"] / cell_routes))
    )
    routes = materialize(
        vectors.withColumn("cell", _assign_nearest_cell(pivots)), "cells"
    )
    # A search never needs more than k + 1 routes with an identical mix.
    members = materialize(
        top_n_per_group(routes, ["mix"], ROUTE_KEY, k + 1, "copy"), "members"
    )

    def select_nearest(candidates: DataFrame) -> DataFrame:
        return top_n_per_group(
            candidates, ROUTE_KEY, ["distance", *PEER_KEY], k, "peer_rank"
        )

    nearest = select_nearest(_search_cells(routes, members, k, 2 * cell_routes))
    if len(pivots) > 1:
        home_cell_peers = materialize(nearest, "neighbours")
        bounds = home_cell_peers.filter(col("peer_rank") == k).select(
            *ROUTE_KEY, "distance"
        )
        radius = coalesce(col("distance") - tolerance, lit(math.inf))
        probes = (
            routes.join(bounds, list(ROUTE_KEY), "left")
            .filter(radius > 0)
            .select(
                *ROUTE_KEY,
                "mix",
                explode_outer(_find_cells_within_radius(pivots, radius)).alias("cell"),
            )
        )
        other_cell_peers = _search_cells(
            materialize(probes, "visits"), members, k, 2 * cell_routes
        )
        nearest = select_nearest(
            home_cell_peers.drop("peer_rank").unionByName(other_cell_peers)
        )
    return nearest.select(*ROUTE_KEY, "peer_rank", *PEER_KEY, "distance")


def _sample_pivots(vectors: DataFrame, num_pivots: int) -> pa.ListArray:
    """Sample distinct mixes uniformly, so that dense regions get more cells."""
    distinct = vectors.select(F.slice("mix", 1, PIVOT_PRODUCTS).alias("mix")).distinct()
    return (
        distinct.orderBy(xxhash64("mix"))
        .limit(num_pivots)
        .toArrow()["mix"]
        .combine_chunks()
    )


def _assign_nearest_cell(pivots: pa.ListArray) -> Column:
    @arrow_udf("bigint")
    def nearest_cell_udf(mixes: pa.Array) -> pa.Array:
        return apply_in_chunks(find_nearest_pivot, pivots, mixes)

    return nearest_cell_udf("mix")


def _find_cells_within_radius(pivots: pa.ListArray, radius: Column) -> Column:
    @arrow_udf("array<bigint>")
    def candidate_cells_udf(
        mixes: pa.Array, home_cells: pa.Array, radii: pa.Array
    ) -> pa.Array:
        return apply_in_chunks(find_candidate_cells, pivots, mixes, home_cells, radii)

    return candidate_cells_udf("mix", "cell", radius)


def _search_cells(
    queries: DataFrame, members: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Find each query's nearest other routes in every block of its ``cell``.

    To handle skew, both sides of a cell are split into blocks of about ``block_rows`` rows, so a
    large cell becomes many small groups. Each group emits only the top matches per query rather
    than all pairs.
    """

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / block_rows).alias(f"{block_col}s")
        )

    # Safe to broadcast: one row per cell, so at most MAX_PIVOTS rows.
    block_counts = broadcast(
        count_blocks(queries, "query_block").join(
            count_blocks(members, "member_block"), "cell"
        )
    )

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        salted = df.join(block_counts, "cell").select(
            # Re-alias to avoid ambiguous columns, since both sides of the cogroup share lineage.
            *(col(name).alias(name) for name in ("cell", *ROUTE_KEY, "mix")),
            pmod(xxhash64(*ROUTE_KEY), col(f"{block_col}s")).alias(block_col),
            explode(sequence(lit(0), col(f"{other_block_col}s") - 1)).alias(
                other_block_col
            ),
        )
        return salted.groupBy("cell", "query_block", "member_block")

    output_cols = [*ROUTE_KEY, *PEER_KEY, "distance"]

    def search_block(query_block: pa.Table, member_block: pa.Table) -> pa.Table:
        if query_block.num_rows and member_block.num_rows:
            mixes = (
                query_block["mix"].combine_chunks(),
                member_block["mix"].combine_chunks(),
            )
            peer_indices, distances = find_nearest_neighbours(*mixes, k + 1)
        else:
            peer_indices = np.empty((0, 0), dtype=int)
            distances = np.empty((0, 0))
        query_indices = np.repeat(np.arange(len(peer_indices)), peer_indices.shape[1])
        route_keys = query_block.select(ROUTE_KEY).take(query_indices).columns
        peer_keys = member_block.select(ROUTE_KEY).take(peer_indices.ravel()).columns
        return pa.table([*route_keys, *peer_keys, distances.ravel()], output_cols)

    schema = ", ".join(
        [*(f"{name} string" for name in output_cols[:-1]), "distance double"]
    )
    pairs = (
        group_by_block_pair(queries, "query_block", "member_block")
        .cogroup(group_by_block_pair(members, "member_block", "query_block"))
        .applyInArrow(search_block, schema)
    )
    return pairs.filter(array(*ROUTE_KEY) != array(*PEER_KEY))
