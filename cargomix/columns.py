"""Key columns and column groups shared across tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

ROUTE_KEY = ("origin_city", "destination_city")
MARKET_KEY = (*ROUTE_KEY, "date")
SERIES_KEY = (*ROUTE_KEY, "product")
PANEL_KEY = ("product", *ROUTE_KEY, "date")

ACTUAL_WEIGHT = "benchmark_actual_weight"
CHARGEABLE_WEIGHT = "benchmark_chargeable_weight"
REVENUE = "benchmark_revenue"
MEASURES = (ACTUAL_WEIGHT, CHARGEABLE_WEIGHT, REVENUE)

# Required columns for every shipment feed.
MARKET_COLUMNS = (*PANEL_KEY, *MEASURES)

WEIGHT_SHARE_COLUMNS = (*PANEL_KEY, ACTUAL_WEIGHT, "total_weight", "weight_share")

# Output column order of the share and trend table.
TREND_PANEL_COLUMNS = (
    *MARKET_COLUMNS,
    "total_weight",
    "weight_share",
    "weight_share_ma3",
    "product_trend",
    "active_count_ma3",
)

# Output column order of the feature table.
FEATURE_PANEL_COLUMNS = (
    *TREND_PANEL_COLUMNS,
    "total_revenue",
    "share_revenue",
    "month",
    "quarter",
    "t",
    "ma3_share_wt",
    "ma3_share_rev",
    "ma3_revenue",
    "lag1_actual_wt",
    "lag1_chargeable_wt",
    "lag1_revenue",
    "lag1_share",
    "weighted_revenue",
    "revenue_per_kg",
    "revenue_per_chargeable_kg",
    "chargeability_ratio",
    "market_concentration",
    "product_rank",
    "top3_concentration",
    "is_market_leader",
    "route_total_volume",
    "route_diversity",
    "route_maturity",
    "route_growth_trend",
    "product_avg_share",
    "route_size_quartile",
    "similar_routes_performance",
    "share_vs_peers",
)

LABEL = "weight_share"

# Input features, in the order that every model expects.
MODEL_FEATURES = (
    "total_revenue",
    "share_revenue",
    "lag1_share",
    "lag1_actual_wt",
    "lag1_chargeable_wt",
    "lag1_revenue",
    "month",
    "quarter",
    "t",
    "ma3_share_wt",
    "ma3_share_rev",
    "ma3_revenue",
    "revenue_per_kg",
    "revenue_per_chargeable_kg",
    "chargeability_ratio",
    "route_total_volume",
    "route_diversity",
    "route_growth_trend",
    "route_maturity",
    "market_concentration",
    "product_rank",
    "is_market_leader",
    "top3_concentration",
    "product_avg_share",
    "similar_routes_performance",
    "share_vs_peers",
)

# Shared columns not listed here default to double.
_COLUMN_TYPES = {
    **dict.fromkeys(
        ("product", *ROUTE_KEY, "product_trend", "split", "model", "feature"), "string"
    ),
    **dict.fromkeys(("month", "quarter", "t"), "int"),
    **dict.fromkeys(("product_rank", "is_market_leader", "route_size_quartile"), "int"),
    **dict.fromkeys(("shipment_rows", "active_count_ma3", "route_diversity"), "bigint"),
    "date": "date",
}


def build_schema_ddl(*columns: str) -> str:
    """Build a DDL schema string for the given panel columns."""
    return ", ".join(f"{name} {_COLUMN_TYPES.get(name, 'double')}" for name in columns)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` listing any required ``columns`` missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the columns: {', '.join(missing)}")
