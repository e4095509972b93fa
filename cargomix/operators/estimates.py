"""Single-pass estimates using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from cargomix.columns import ACTUAL_WEIGHT, REVENUE, ROUTE_KEY
from cargomix.functions.months import format_month
from cargomix.operators.cleaning import clean, filter_valid_shipments
from cargomix.operators.lookups import join_lookup
from cargomix.operators.peers import QUARTILE_EDGES
from cargomix.workspace import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# HyperLogLog with 2**14 registers estimates distinct counts with a standard error of 0.8%.
DISTINCT_PRECISION = 14
HEAVY_HITTER_FRACTION = 0.01


def _estimate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    count_col: str,
    quantiles: dict[str, float],
) -> DataFrame:
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return df.groupBy(*group_cols).agg(
        count("*").alias(count_col),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def estimate_size_quartiles(panel: DataFrame) -> DataFrame:
    """Estimate monthly quartiles of total route weight, counting each route once per product."""
    return _estimate_percentiles(
        panel, ["date"], col("total_weight"), "panel_rows", QUARTILE_EDGES
    )


def _filter_positive_weight(shipments: DataFrame) -> DataFrame:
    return clean(shipments).filter(col(ACTUAL_WEIGHT) > 0)


def estimate_yield_quantiles(shipments: DataFrame) -> DataFrame:
    """Estimate quantiles of shipment-level revenue per kg by product and month."""
    valid_df = _filter_positive_weight(shipments).filter(col(REVENUE).isNotNull())
    revenue_per_kg = col(REVENUE).cast("double") / col(ACTUAL_WEIGHT)
    quantiles = {"yield_25": 0.25, "yield_50": 0.5, "yield_75": 0.75, "yield_95": 0.95}
    return _estimate_percentiles(
        valid_df, ["product", "date"], revenue_per_kg, "shipment_rows", quantiles
    )


def estimate_active_routes(shipments: DataFrame) -> DataFrame:
    """Estimate distinct routes and waybills per product, by month and overall (period ``all``).

    The overall estimates merge the monthly sketches to avoid a second scan.
    """
    keys = {"routes": xxhash64(*ROUTE_KEY), "waybills": col("shipment_id")}
    monthly_sketches = (
        _filter_positive_weight(shipments)
        .groupBy("product", "date")
        .agg(
            count("*").alias("rows"),
            *(
                hll_sketch_agg(key, DISTINCT_PRECISION).alias(name)
                for name, key in keys.items()
            ),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(format_month(), lit("all")))
        )
        .groupBy("product", "period")
        .agg(
            F.sum("rows").alias("shipment_rows"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys),
        )
    )


def find_heavy_hitter_routes(
    shipments: DataFrame, min_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find the routes that carry at least ``min_fraction`` of a product's shipments.

    Counts per product and route are partially aggregated in each task and cost less than the
    monthly rollup, so no sketch is needed and the results are exact.
    """
    route_counts = materialize(
        filter_valid_shipments(shipments)
        .groupBy("product", *ROUTE_KEY)
        .agg(count("*").alias("rows")),
        "route-counts",
    )
    product_totals = route_counts.groupBy("product").agg(
        F.sum("rows").alias("product_rows")
    )
    return (
        join_lookup(route_counts, product_totals, ["product"])
        .filter(col("rows") / col("product_rows") >= min_fraction)
        .select(
            "product", *ROUTE_KEY, "product_rows", col("rows").alias("estimated_rows")
        )
    )
