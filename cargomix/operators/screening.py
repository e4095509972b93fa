"""Outlier detection on shipment yield (revenue per kg), e.g. to catch misplaced decimal points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from cargomix.columns import ACTUAL_WEIGHT, PANEL_KEY, REVENUE, SERIES_KEY
from cargomix.functions.months import month_start
from cargomix.functions.numbers import round_for_comparison, measure, total
from cargomix.functions.windows import market_window
from cargomix.operators.cleaning import roll_up, filter_valid_shipments
from cargomix.operators.distributions import compute_medians
from cargomix.operators.lookups import join_lookup
from cargomix.operators.shares import MARKET_SIZE, add_market_totals

# A yield is an outlier if it differs from its series' median by more than this factor.
# Series with fewer than MIN_YIELD_SAMPLES yields are not screened.
YIELD_OUTLIER_FACTOR = 5.0
MIN_YIELD_SAMPLES = 5


def flag_yield_outliers(
    shipments: DataFrame,
    factor: float = YIELD_OUTLIER_FACTOR,
    min_samples: int = MIN_YIELD_SAMPLES,
) -> DataFrame:
    """Return valid shipments with ``revenue_per_kg``, series ``median_yield`` and ``is_suspect``.

    Yield is defined only for rows with positive weight and revenue; other rows are never flagged.
    """
    weight = measure(ACTUAL_WEIGHT)
    revenue = measure(REVENUE)
    with_yield = filter_valid_shipments(shipments).withColumn(
        "revenue_per_kg", when((weight > 0) & (revenue > 0), revenue / weight)
    )
    median_yields = (
        compute_medians(
            with_yield.dropna(subset="revenue_per_kg"), SERIES_KEY, "revenue_per_kg"
        )
        .filter(col("rows") >= min_samples)
        .select(*SERIES_KEY, col("median").alias("median_yield"))
    )
    ratio = round_for_comparison(try_divide("revenue_per_kg", "median_yield"))
    is_outlier = coalesce(~ratio.between(1 / factor, factor), lit(False))
    return join_lookup(with_yield, median_yields, SERIES_KEY, "left").withColumn(
        "is_suspect", is_outlier
    )


def add_outlier_share_impact(
    outliers: DataFrame, flagged_shipments: DataFrame, market_size: float = MARKET_SIZE
) -> DataFrame:
    """Truncate each outlier's date to the month and add its product's share with and without outliers.

    ``weight_share`` uses all of ``flagged_shipments``, while ``screened_share`` excludes outliers.
    Each is null if the resulting market is too small or the product has no shipments left.
    """
    is_outlier = col("is_suspect")
    rollup = roll_up(
        flagged_shipments,
        total(when(~is_outlier, col(ACTUAL_WEIGHT))).alias("kept_weight"),
        count_if(is_outlier).alias("suspect_rows"),
    )
    market_total = col("total_weight")
    screened_total = F.sum("kept_weight").over(market_window())
    has_screened_share = (screened_total > market_size) & (
        col("suspect_rows") < col("shipment_rows")
    )
    share_cols = {
        "weight_share": when(
            market_total > market_size, col(ACTUAL_WEIGHT) / market_total
        ),
        "screened_share": when(has_screened_share, col("kept_weight") / screened_total),
    }
    shares = (
        add_market_totals(rollup).withColumns(share_cols).filter("suspect_rows > 0")
    )
    monthly_outliers = outliers.withColumn("date", month_start())
    return join_lookup(
        monthly_outliers, shares.select(*PANEL_KEY, *share_cols), PANEL_KEY
    )
