"""Commercial reports on route performance, demand trends, service gaps and portfolio risk."""

from pyspark.sql import DataFrame, SparkSession

from cargomix.columns import PANEL_KEY
from cargomix.mixes.clusters import cluster_routes
from cargomix.mixes.neighbours import find_nearest_routes
from cargomix.mixes.vectors import compute_route_mixes
from cargomix.models.smoothing import forecast_volumes
from cargomix.operators import network_reports, trend_reports
from cargomix.operators.backhaul import compute_imbalances
from cargomix.operators.cleaning import roll_up
from cargomix.operators.peers import add_peer_features, add_size_quartiles
from cargomix.operators.share_shift import decompose_shifts
from cargomix.operators.shares import materialize_latest_month
from cargomix.operators.substitution import compute_substitutions
from cargomix.plans import inputs
from cargomix.sources.tables import read_table

_SHARES = (*PANEL_KEY, "total_weight", "weight_share")


def strong_routes_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten routes by latest share relative to similarly sized routes."""
    panel = inputs.trends(spark, data_dir).select(*_SHARES, "product_trend")
    latest, span = materialize_latest_month(panel)
    return network_reports.strongest_routes(add_peer_features(latest, span.rows))


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products that each route does not carry but its peers do."""
    latest, span = materialize_latest_month(
        inputs.shares(spark, data_dir).select(*_SHARES)
    )
    return network_reports.missing_products(add_size_quartiles(latest, span.rows))


def rising_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's new or growing products in the latest month, with their trend slopes."""
    return trend_reports.find_rising_products(inputs.trends(spark, data_dir))


def route_concentration_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by product concentration."""
    return network_reports.concentration_ranking(inputs.shares(spark, data_dir))


def portfolio_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return over-concentrated or shrinking routes and their revenue at risk."""
    return network_reports.risk_flags(inputs.trends(spark, data_dir))


def routes_without_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known routes that have no forecast because the panel's latest month omits them."""
    return network_reports.dropped_routes(roll_up(inputs.shipments(spark, data_dir)))


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard totals by product, month and trend class."""
    return trend_reports.compute_trend_totals(inputs.trends(spark, data_dir))


def trend_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month transitions between trend classes to measure their stability."""
    return trend_reports.transitions(inputs.trends(spark, data_dir))


def leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaks of consecutive months in which a product had a route's highest share."""
    return trend_reports.find_leader_streaks(inputs.shares(spark, data_dir))


def product_yield_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's yield premium relative to all cargo on the same routes."""
    return network_reports.yield_positioning(inputs.shares(spark, data_dir))


def corridor_product_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product shares by origin and destination region."""
    cities = read_table(spark, data_dir, "cities")
    return network_reports.corridor_shares(inputs.shares(spark, data_dir), cities)


def backhaul_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outbound/return weight imbalance per route and the yield in each direction."""
    return compute_imbalances(roll_up(inputs.shipments(spark, data_dir)))


def product_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of a product's lost weight moves to substitutes or leaves its routes."""
    return compute_substitutions(inputs.shares(spark, data_dir))


def network_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose product network share changes into within-route, mix, entry and exit effects."""
    return decompose_shifts(inputs.shares(spark, data_dir))


def route_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's total weight (kg) per route, to which the predicted shares apply."""
    return forecast_volumes(roll_up(inputs.shipments(spark, data_dir)))


def similar_routes_by_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's five nearest neighbours by product mix."""
    return find_nearest_routes(compute_route_mixes(inputs.shares(spark, data_dir)))


def route_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into eight clusters by product mix."""
    return cluster_routes(compute_route_mixes(inputs.shares(spark, data_dir)))
