"""Audits of how cleaning rules, duplicates and thresholds affect the panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    count,
    count_if,
    desc,
    first,
    inline,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from cargomix.columns import (
    ACTUAL_WEIGHT,
    MARKET_COLUMNS,
    PANEL_KEY,
    REVENUE,
    ROUTE_KEY,
)
from cargomix.functions.months import month_start, format_month
from cargomix.functions.numbers import measure, sum_money, total
from cargomix.functions.trends import TREND_CLASSES
from cargomix.functions.windows import market_window
from cargomix.operators.cleaning import rejection_reason, filter_valid_shipments
from cargomix.operators.shares import (
    MARKET_SIZE,
    add_market_totals,
    add_trends,
    add_weight_shares,
    filter_large_markets,
)
from cargomix.small_tables import create_small_df


def summarize_cleaning_outcomes(
    shipments: DataFrame, market_size: float = MARKET_SIZE
) -> DataFrame:
    """Aggregate row count, weight and revenue by month and outcome (rejected, small market, kept).

    A single scan covers all outcomes: valid rows are grouped by route-month, rejected rows by month.
    """
    is_valid = col("rejection").isNull()
    market_totals = (
        shipments.withColumn("rejection", rejection_reason())
        .groupBy(
            "rejection",
            month_start().alias("date"),
            *(when(is_valid, col(city_col)).alias(city_col) for city_col in ROUTE_KEY),
        )
        .agg(
            count("*").alias("rows"),
            count_if(measure(ACTUAL_WEIGHT).isNull()).alias("unweighed"),
            total(ACTUAL_WEIGHT).alias("weight"),
            sum_money(REVENUE).alias("revenue"),
        )
    )
    size_outcome = when(col("weight") > market_size, "kept").otherwise("small_market")
    return market_totals.groupBy(
        coalesce(format_month(), lit("unknown")).alias("period"),
        coalesce("rejection", size_outcome).alias("outcome"),
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("unweighed").alias("unweighed_rows"),
        F.sum("weight").alias("actual_weight"),
        sum_money("revenue").alias("revenue"),
    )


def measure_duplicate_impact(
    shipments: DataFrame, market_size: float = MARKET_SIZE
) -> DataFrame:
    """Return the panel rows that include duplicate shipments, with their deduplicated share.

    Duplicates match on ``shipment_id`` and all market columns. The deduplicated share is null if
    the route-month would no longer exceed ``market_size``.
    """
    counts_df = (
        filter_valid_shipments(shipments)
        .groupBy("shipment_id", *MARKET_COLUMNS)
        .count()
    )
    weight = measure(ACTUAL_WEIGHT)
    duplicate_count = col("count") - 1
    rollup = counts_df.groupBy("product", *ROUTE_KEY, month_start().alias("date")).agg(
        total(weight * col("count")).alias(ACTUAL_WEIGHT),
        total(weight).alias("weight_once"),
        F.sum(duplicate_count).alias("surplus_rows"),
        total(weight * duplicate_count).alias("surplus_weight"),
    )
    deduped_total = F.sum("weight_once").over(market_window())
    deduped_share = when(
        deduped_total > market_size, col("weight_once") / deduped_total
    )
    return (
        add_weight_shares(rollup, market_size)
        .withColumn("share_without_repeats", deduped_share)
        .filter("surplus_rows > 0")
        .select(
            *PANEL_KEY,
            "surplus_rows",
            "surplus_weight",
            "weight_share",
            "share_without_repeats",
        )
    )


def find_spelling_variants(panel: DataFrame) -> DataFrame:
    """Find product names that differ from another only in case, whitespace or Unicode form.

    ``usual_name`` is the spelling with the highest total weight. Names are matched exactly
    everywhere else, so each variant takes share from it and appears as a new product.
    """
    name_key = collate(
        trim(regexp_replace("product", r"[\s\p{Z}]+", " ")), "UNICODE_CI"
    )
    variant_window = Window.partitionBy(name_key).orderBy(
        desc("actual_weight"), "product"
    )
    return (
        panel.groupBy("product")
        .agg(
            count("*").alias("panel_rows"),
            F.sum(ACTUAL_WEIGHT).alias("actual_weight"),
            F.max("weight_share").alias("largest_share"),
        )
        .withColumn("usual_name", first("product").over(variant_window))
        .filter("product != usual_name")
    )


def measure_threshold_sensitivity(
    rollup: DataFrame, scenarios: Sequence[tuple[str, float, float]]
) -> DataFrame:
    """Compute panel size and trend counts for each ``(run_name, market_size, trend_threshold)``.

    All scenarios are evaluated together with a single shuffle of the rollup.
    """
    schema = "run_name string, market_size double, trend_threshold double"
    scenario_array = array(*(struct(*map(lit, scenario)) for scenario in scenarios))
    is_first_in_market = col("product") == F.min("product").over(market_window())
    candidates = add_market_totals(rollup).withColumn(
        "opens_market", is_first_in_market
    )
    panels = filter_large_markets(
        candidates.select("*", inline(scenario_array.cast(f"array<struct<{schema}>>"))),
        col("market_size"),
    )
    trend = col("product_trend")
    counts_df = (
        add_trends(panels, col("trend_threshold"), per=("run_name",))
        .groupBy("run_name")
        .agg(
            count_if("opens_market").alias("route_months"),
            count("*").alias("panel_rows"),
            F.sum(ACTUAL_WEIGHT).alias("actual_weight"),
            *(count_if(trend == name).alias(f"{name}_rows") for name in TREND_CLASSES),
        )
    )
    runs_df = create_small_df(rollup.sparkSession, scenarios, schema).select("run_name")
    return runs_df.join(counts_df, "run_name", "left").fillna(0)
