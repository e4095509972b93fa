"""Feature scaling to roughly 0-100, using one aggregation to fit and one projection to transform.

MLlib's scalers operate on vectors and map a constant column to the midpoint of the range. These
operate on named columns and map it to 0, while remaining compatible with ``pyspark.ml.Pipeline``.
"""

from abc import abstractmethod
from collections.abc import Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cargomix.columns import ACTUAL_WEIGHT, CHARGEABLE_WEIGHT, REVENUE
from cargomix.operators.cleaning import nan_to_null
from cargomix.operators.quantiles import exact_quantiles
from cargomix.small_tables import create_small_df

# Feature columns in table order, grouped by how DomainScaler scales them.
REVENUE_COLUMNS = (
    REVENUE,
    "total_revenue",
    "ma3_revenue",
    "lag1_revenue",
    "weighted_revenue",
)
FRACTION_COLUMNS = (
    "weight_share",
    "weight_share_ma3",
    "share_revenue",
    "ma3_share_wt",
    "ma3_share_rev",
    "lag1_share",
    "market_concentration",
    "top3_concentration",
    "is_market_leader",
    "product_avg_share",
    "similar_routes_performance",
)
RANGE_COLUMNS = (
    ACTUAL_WEIGHT,
    CHARGEABLE_WEIGHT,
    "total_weight",
    "active_count_ma3",
    "month",
    "quarter",
    "t",
    "lag1_actual_wt",
    "lag1_chargeable_wt",
    "revenue_per_kg",
    "revenue_per_chargeable_kg",
    "chargeability_ratio",
    "product_rank",
    "route_total_volume",
    "route_diversity",
    "route_maturity",
    "route_growth_trend",
    "route_size_quartile",
    "share_vs_peers",
)
CATEGORY_COLUMNS = ("route_size_quartile",)


class NotFittedError(RuntimeError):
    """Raised when ``transform`` is called on an unfitted scaler."""


class ColumnScale(NamedTuple):
    """``100 * (x - low) / width``, where ``x`` is ``ln(1 + max(value, 0))`` if ``is_logged``."""

    column: str
    is_logged: bool = False
    low: float = 0.0
    width: float = 1.0

    def expression(self) -> Column:
        """Build the scaling expression. Keep it short: the JVM won't compile 35 long ones in a row."""
        value = _scaler_input_sql(self.column, self.is_logged)
        shifted = f"({value} - {self.low!r}D)" if self.low else value
        return F.expr(f"{shifted} * {100 / self.width!r}D")


def _scaler_input_sql(column: str, is_logged: bool) -> str:
    value = f"double(`{column}`)"
    return f"log1p(if({value} < 0, 0, {value}))" if is_logged else value


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


class FittedScaler(Model):
    """Scales the fitted columns without clipping. Other columns and nulls pass through."""

    def __init__(self, scales: Sequence[ColumnScale]):
        super().__init__()
        self.scales = tuple(sorted(scales))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        applicable_scales = (
            scale for scale in self.scales if scale.column in dataset.columns
        )
        scaled_cols = {scale.column: scale.expression() for scale in applicable_scales}
        return nan_to_null(dataset, scaled_cols).withColumns(scaled_cols)


class _Scaler(Estimator):
    @abstractmethod
    def _choose_columns(
        self, dataset: DataFrame
    ) -> tuple[list[ColumnScale], list[ColumnScale]]:
        """Return the scales whose range must be fitted, and those with a fixed range."""

    def _fit(self, dataset: DataFrame) -> FittedScaler:
        scales_to_fit, scales = self._choose_columns(dataset)
        input_exprs = [
            _scaler_input_sql(scale.column, scale.is_logged) for scale in scales_to_fit
        ]
        min_max_exprs = (
            ", ".join(f"{agg}({expr})" for expr in input_exprs)
            for agg in ("min", "max")
        )
        cleaned = nan_to_null(dataset, (scale.column for scale in scales_to_fit))
        min_values, max_values = cleaned.agg(
            *(F.expr(f"array({sql})") for sql in min_max_exprs)
        ).first()
        for scale, low, high in zip(scales_to_fit, min_values, max_values, strict=True):
            has_values = low is not None
            scales.append(
                scale._replace(low=low, width=high - low or 1.0)
                if has_values
                else scale
            )
        return FittedScaler(scales)

    def transform(self, dataset: DataFrame) -> DataFrame:
        raise NotFittedError(
            "call fit() first, and scale with the model that it returns"
        )

    def fit_transform(self, dataset: DataFrame) -> DataFrame:
        return self.fit(dataset).transform(dataset)


class SimpleScaler(_Scaler):
    """Min-max scales every non-categorical numeric column to 0-100."""

    def _choose_columns(self, dataset):
        names = [
            name for name in numeric_columns(dataset) if name not in CATEGORY_COLUMNS
        ]
        return [ColumnScale(name) for name in names], []


class DomainScaler(_Scaler):
    """Log-scales revenue, converts fractions to percentages, and min-max scales other features.

    Ratios are not median-centred first, since min-max scaling would cancel the shift.
    """

    def _choose_columns(self, dataset):
        min_max_cols = [
            name
            for name in (*REVENUE_COLUMNS, *RANGE_COLUMNS)
            if name in dataset.columns
        ]
        return (
            [
                ColumnScale(name, is_logged=name in REVENUE_COLUMNS)
                for name in min_max_cols
            ],
            [ColumnScale(name) for name in FRACTION_COLUMNS if name in dataset.columns],
        )


SCALERS = {"simple": SimpleScaler, "domain": DomainScaler}


def column_statistics(features: DataFrame) -> DataFrame:
    """Compute each numeric column's exact min, max, median and IQR, with revenue on a log scale."""
    columns = [(name, name in REVENUE_COLUMNS) for name in numeric_columns(features)]
    values = features.selectExpr(
        f"posexplode(array({', '.join(starmap(_scaler_input_sql, columns))}))"
    )
    quantiles = exact_quantiles(values, "pos", "col", (0, 0.25, 0.5, 0.75, 1))
    return create_small_df(
        features.sparkSession,
        [
            (*columns[index], min_value, max_value, median, q3 - q1)
            for index, (min_value, q1, median, q3, max_value) in sorted(
                quantiles.items()
            )
        ],
        "feature string, is_logged boolean, min_value double, max_value double, "
        "median double, iqr double",
    )
