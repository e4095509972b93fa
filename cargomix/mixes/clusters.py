"""K-means clustering of routes by product mix."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    expr,
    from_json,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from cargomix.columns import ROUTE_KEY
from cargomix.concurrency import run_concurrently
from cargomix.operators.lookups import join_lookup
from cargomix.small_tables import create_empty_like
from cargomix.workspace import checkpoint, materialize, materialize_with_metrics

# Centroids are dense and sent to every task. Networks with more products are rejected, not truncated.
MAX_PRODUCTS = 4_000_000
NUM_INITIALIZATIONS = 3
# Refinement converges when at most this fraction of routes is closer to another centroid.
CONVERGENCE_FRACTION = 0.005
# Squared distances below this are treated as floating-point error.
ZERO_DISTANCE_TOLERANCE = 1e-14


def cluster_routes(
    mixes: DataFrame, num_clusters: int = 8, seed: int = 42
) -> DataFrame:
    """Assign each route from ``compute_route_mixes`` a ``cluster_no`` and centroid ``distance``.

    Runs MLlib k-means on sparse vectors over all products. In the rare case that this leaves
    misassigned routes or an empty cluster, the assignments are refined until convergence.
    Each refinement reduces the sum of squared distances, which guarantees termination.
    """
    mixes = materialize(mixes, "mixes")
    if mixes.isEmpty():
        return create_empty_like(
            mixes.select(*ROUTE_KEY), cluster_no="int", distance="double"
        )

    assignments = _k_means(mixes, num_clusters, seed)
    assigned_sq_dist = element_at("squared", col("cluster_no"))
    min_sq_dist = array_min("squared")
    is_misassigned = assigned_sq_dist > min_sq_dist + ZERO_DISTANCE_TOLERANCE
    while True:
        distances, metrics = materialize_with_metrics(
            _add_squared_centroid_distances(mixes, assignments, num_clusters),
            "distances",
            misplaced=avg(is_misassigned.cast("int")),
            in_use=collect_set("cluster_no"),
            farthest=F.max(struct(assigned_sq_dist.alias("squared"), *ROUTE_KEY)),
        )
        empty_clusters = set(range(1, num_clusters + 1)) - set(metrics["in_use"])
        if metrics["misplaced"] > CONVERGENCE_FRACTION:
            new_cluster = when(
                is_misassigned, expr("int(array_position(squared, array_min(squared)))")
            )
        elif empty_clusters and metrics["farthest"][0] > ZERO_DISTANCE_TOLERANCE:
            new_cluster = when(
                array(*ROUTE_KEY) == lit(list(metrics["farthest"][1:])),
                min(empty_clusters),
            )
        else:
            break
        assignments = distances.select(
            *ROUTE_KEY, new_cluster.otherwise(col("cluster_no")).alias("cluster_no")
        )
    distance = when(
        assigned_sq_dist > ZERO_DISTANCE_TOLERANCE, sqrt(assigned_sq_dist)
    ).otherwise(0.0)
    return distances.select(*ROUTE_KEY, "cluster_no", distance.alias("distance"))


def _to_sparse_vectors(mixes: DataFrame) -> DataFrame:
    """Encode each route's mix as a sparse ``features`` vector with one dimension per product."""
    products, metrics = materialize_with_metrics(
        mixes.select("product").distinct(), "products", count=count("*")
    )
    if metrics["count"] > MAX_PRODUCTS:
        raise ValueError(
            f"the mixes have more than the {MAX_PRODUCTS} products that are supported"
        )
    product_indices = products.selectExpr(
        "product", "row_number() OVER (ORDER BY product) - 1 AS axis"
    )
    entries = sort_array(collect_list(struct("axis", "share")))
    vector_struct = struct(
        lit(0).alias("type"),
        lit(metrics["count"]).alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    # No built-in function creates a sparse vector, but from_json supports VectorUDT.
    vector_json = to_json(struct(vector_struct.alias("mix")))
    vector = from_json(vector_json, StructType().add("mix", VectorUDT()))["mix"]
    return (
        join_lookup(mixes, product_indices, ["product"])
        .groupBy(*ROUTE_KEY)
        .agg(vector.alias("features"))
    )


def _k_means(mixes: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Fit k-means with several initializations and return the lowest-cost model's assignments."""
    vectors = checkpoint(_to_sparse_vectors(mixes).sortWithinPartitions(*ROUTE_KEY))
    fit_tasks = {
        run_index: partial(
            KMeans(k=num_clusters, seed=seed + run_index, maxIter=100).fit, vectors
        )
        for run_index in range(NUM_INITIALIZATIONS)
    }
    models = run_concurrently(mixes.sparkSession, fit_tasks).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select(
        *ROUTE_KEY, (col("prediction") + 1).alias("cluster_no")
    )


def _add_squared_centroid_distances(
    mixes: DataFrame, assignments: DataFrame, num_clusters: int
) -> DataFrame:
    """Add ``squared``, an array of each route's squared distance to every unweighted centroid.

    Only the products a route carries are scanned; the centroid's norm accounts for the rest.
    """
    cluster_sizes = dict(assignments.groupBy("cluster_no").count().collect())
    cluster_numbers = range(1, num_clusters + 1)
    clustered_mixes = mixes.join(assignments, list(ROUTE_KEY))
    centroids = clustered_mixes.groupBy("product").agg(
        *(
            (expr(f"sum(if(cluster_no = {cluster_no}, share, 0))") / size).alias(
                f"mean_{cluster_no}"
            )
            for cluster_no, size in cluster_sizes.items()
        )
    )
    centroids, squared_norms = materialize_with_metrics(
        centroids,
        "means",
        **{
            f"mean_{cluster_no}": F.sum(F.pow(f"mean_{cluster_no}", 2))
            for cluster_no in cluster_sizes
        },
    )
    squared_distances = [
        (
            expr(f"sum(share * (share - 2 * mean_{cluster_no}))")
            + squared_norms[f"mean_{cluster_no}"]
            if cluster_no in cluster_sizes
            else lit(float("inf"))
        )
        for cluster_no in cluster_numbers
    ]
    return (
        join_lookup(clustered_mixes, centroids, ["product"])
        .groupBy(*ROUTE_KEY, "cluster_no")
        .agg(array(*squared_distances).alias("squared"))
    )
