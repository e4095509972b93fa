"""One-month-ahead weight forecasts using exponential smoothing with a per-route alpha."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from cargomix.columns import ACTUAL_WEIGHT, MARKET_KEY, ROUTE_KEY
from cargomix.functions.months import date_literal
from cargomix.functions.numbers import coalesce_zero
from cargomix.operators.shares import MARKET_SIZE
from cargomix.workspace import materialize_with_metrics

ALPHAS = tuple(tenths / 10 for tenths in range(1, 11))
# Sums of squared errors (SSE) within this relative tolerance of the minimum count as tied.
TIE_TOLERANCE = 1e-9


def forecast_volumes(
    rollup: DataFrame,
    market_size: float = MARKET_SIZE,
    alphas: Sequence[float] = ALPHAS,
) -> DataFrame:
    """Forecast the next month for each route whose monthly weight ever exceeded ``market_size``.

    A route's series runs from its first month to the latest month across all routes, with missing
    months filled with 0. The ``alpha`` with the lowest one-step-ahead SSE is selected, with ties
    going to the largest. ``last_value_rmse`` is the error of a naive forecast that repeats the
    previous month. Each series is a short array, so all fitting uses native Spark expressions.
    """
    monthly = rollup.groupBy(*MARKET_KEY).agg(F.sum(ACTUAL_WEIGHT).alias("weight"))
    weights_by_month = map_from_entries(collect_list(struct("date", "weight")))
    routes, metrics = materialize_with_metrics(
        monthly.groupBy(*ROUTE_KEY).agg(weights_by_month.alias("weights")),
        "route-series",
        latest=F.max(array_max(map_keys("weights"))),
    )
    latest = date_literal(metrics["latest"])
    months = sequence(array_min(map_keys("weights")), latest, expr("INTERVAL 1 MONTH"))
    series = transform(
        months, lambda month: coalesce_zero(try_element_at("weights", month))
    )
    fits = col("fits")
    tie_threshold = array_min(fits.squares) * (1 + TIE_TOLERANCE)
    tied_fits = F.filter(fits, lambda fit: fit.squares <= tie_threshold)

    def rmse(fit: Column) -> Column:
        return sqrt(try_divide(fit.squares, size("series") - 1))

    return (
        routes.filter(array_max(map_values("weights")) > market_size)
        .withColumn("series", series)
        .withColumn(
            "fits",
            transform(lit(list(map(float, alphas))), _apply_exponential_smoothing),
        )
        .withColumn("best", array_max(tied_fits))
        .select(
            *ROUTE_KEY,
            add_months(latest, 1).alias("date"),
            size("series").cast("bigint").alias("months"),
            element_at("series", -1).alias("latest_weight"),
            "best.alpha",
            col("best.level").alias("pred_weight"),
            rmse(col("best")).alias("rmse"),
            rmse(_apply_exponential_smoothing(lit(1.0))).alias("last_value_rmse"),
        )
    )


def _apply_exponential_smoothing(alpha: Column) -> Column:
    """Smooth ``series`` and return a struct of ``alpha``, final ``level`` and SSE (``squares``)."""

    def build_state(level: Column, sse: Column) -> Column:
        return struct(alpha.alias("alpha"), level.alias("level"), sse.alias("squares"))

    def update_state(state: Column, weight: Column) -> Column:
        error = weight - state.level
        return build_state(state.level + alpha * error, state.squares + error * error)

    return aggregate("series", build_state(col("series")[0], lit(0.0)), update_state)
