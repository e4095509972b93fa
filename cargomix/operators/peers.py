"""Features that compare a product's share across routes.

The panel is read several times, so materialize it first. Pass its row count if known.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, element_at, expr

from cargomix.columns import build_schema_ddl
from cargomix.operators.lookups import join_by_month, join_lookup
from cargomix.operators.quantiles import exact_quantiles
from cargomix.small_tables import create_small_df

QUARTILE_EDGES = {"edge_25": 0.25, "edge_50": 0.5, "edge_75": 0.75}


def add_size_quartiles(panel: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add ``route_size_quartile``: 1 plus the number of quartile edges below ``total_weight``.

    The edges are exact monthly quartiles over panel rows, so a route counts once per product.
    Equal totals always fall in the same quartile, even when edges coincide.
    """
    probabilities = list(QUARTILE_EDGES.values())
    quartiles_by_month = exact_quantiles(
        panel, "date", "total_weight", probabilities, max_rows
    )
    edges = create_small_df(
        panel.sparkSession,
        [(month, *quartiles) for month, quartiles in quartiles_by_month.items()],
        build_schema_ddl("date", *QUARTILE_EDGES),
    )
    edges_below_sql = " + ".join(
        f"int({edge} < total_weight)" for edge in QUARTILE_EDGES
    )
    return (
        join_by_month(panel, edges)
        .withColumn("route_size_quartile", expr(f"1 + {edges_below_sql}"))
        .drop(*QUARTILE_EDGES)
    )


def add_peer_features(panel: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add each product's mean monthly share across all routes and within the route's size quartile.

    A window partitioned by product and month would be skewed by popular products, so the means
    are aggregated separately and joined back.
    """
    with_quartiles = add_size_quartiles(panel, max_rows)
    quartile_means = (
        expr(f"avg(weight_share) FILTER (WHERE route_size_quartile = {quartile})")
        for quartile in range(1, len(QUARTILE_EDGES) + 2)
    )
    mean_shares = with_quartiles.groupBy("product", "date").agg(
        avg("weight_share").alias("product_avg_share"),
        array(*quartile_means).alias("by_quartile"),
    )
    peer_mean = element_at("by_quartile", col("route_size_quartile"))
    return (
        join_lookup(with_quartiles, mean_shares, ["product", "date"])
        .withColumn("similar_routes_performance", peer_mean)
        .withColumn("share_vs_peers", expr("weight_share - similar_routes_performance"))
        .drop("by_quartile")
    )
