"""Connected components using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from cargomix.operators.lookups import join_lookup
from cargomix.workspace import materialize, materialize_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(left, right)``, map each ``node`` to its component's minimum node, ``root``.

    Root nodes are omitted. In each iteration, a node takes its smallest neighbour as its parent,
    parent edges are redirected to the grandparent (pointer jumping), and all other edges are
    redirected to their endpoints' parents. Path lengths halve, the edge count never grows, and no
    task holds an entire component.
    """
    edges = materialize(_canonicalize_edges(input_edges, "left", "right"), "links")
    while True:
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        low_parents = parents.toDF("low", "above")
        edges_with_parents = join_lookup(
            join_lookup(edges, parents, ["high"]), low_parents, ["low"], "left"
        )
        is_parent_edge = col("low") == col("parent")
        updated_edges = edges_with_parents.select(
            when(is_parent_edge, col("high")).otherwise(col("parent")).alias("near"),
            coalesce("above", "low").alias("far"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        edges, metrics = materialize_with_metrics(
            _canonicalize_edges(updated_edges, "near", "far", "moved"),
            "links",
            moved=count_if("moved"),
        )
        if not metrics["moved"]:
            return parents.toDF("node", "root")


def _canonicalize_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    non_loop_edges = edges.filter(col(src_col) != col(dst_col))
    return non_loop_edges.select(
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
        *extra_cols
    )
