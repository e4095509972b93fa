"""Low-cost approximate queries for exploring a very large route network."""

from pyspark.sql import DataFrame, SparkSession

from cargomix.operators import estimates
from cargomix.plans import inputs


def approx_route_size_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the route size quartile boundaries for each month."""
    return estimates.estimate_size_quartiles(inputs.shares(spark, data_dir))


def approx_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of shipment revenue per kg by product and month, as price benchmarks."""
    return estimates.estimate_yield_quantiles(inputs.shipments(spark, data_dir))


def approx_active_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route and waybill counts for each product, per month and overall."""
    return estimates.estimate_active_routes(inputs.shipments(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that carry at least 1% of a product's shipments."""
    return estimates.find_heavy_hitter_routes(inputs.shipments(spark, data_dir))
