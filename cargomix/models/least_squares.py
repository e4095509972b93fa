"""Ordinary least squares using a single distributed QR decomposition.

Many features are perfectly collinear: within a year the month determines the time index, and
maturity can be constant. The normal equations then become singular and MLlib falls back to an
inexact iterative solver. A tall-and-skinny QR (Demmel, Grigori, Hoemmen and Langou, 2012) instead
reduces any number of rows to one small R factor in a single pass, identifies redundant columns,
and keeps full precision. R factors from different months can be merged.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, spark_partition_id, when

from cargomix.functions.months import MAX_MONTHS
from cargomix.models.base import ShareModel
from cargomix.operators.training_tables import feature_values
from cargomix.small_tables import collect_at_most

# Drop a feature when earlier features leave at most this fraction of its variance unexplained.
DEPENDENCE_TOLERANCE = 1e-9
# Treat a column as constant when its variation relative to its mean is within rounding error.
CONSTANT_TOLERANCE = 1e-12
# Per-partition R factors are first merged in this many buckets, so no task receives all of them.
MERGE_BUCKETS = 256


@dataclass(frozen=True)
class LinearModel(ShareModel):
    """A linear model with an intercept. Features without a coefficient have weight 0."""

    features: tuple[str, ...]
    intercept: float
    coefficients: Mapping[str, float]

    def weights(self) -> list[float]:
        return [self.coefficients.get(name, 0.0) for name in self.features]

    def score(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        terms = zip(self.weights(), feature_values(self.features), strict=True)
        products = (weight * value for weight, value in terms if weight)
        return rows.withColumn(output_col, sum(products, lit(self.intercept)))

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add Shapley values. ``rows`` is also the background dataset, so it is scanned twice."""
        values = feature_values(self.features)
        # Averaging a constant column can add rounding error, which would give spurious importance.
        mean_exprs = (
            when(F.min(v) == F.max(v), F.min(v)).otherwise(avg(v)) for v in values
        )
        means = [mean or 0.0 for mean in rows.agg(*mean_exprs).first()]
        terms = zip(self.weights(), values, means, strict=True)
        contributions = array(
            *(weight * (value - mean) for weight, value, mean in terms)
        )
        base_value = lit(self.intercept + float(np.dot(self.weights(), means)))
        return rows.withColumns(
            {"base_value": base_value, "contributions": contributions}
        )

    def importance(self) -> dict[str, float]:
        """Return the absolute value of each coefficient."""
        return dict(zip(self.features, map(abs, self.weights()), strict=True))


@dataclass(frozen=True)
class RFactor:
    """The R factor of a table with a leading intercept column; sufficient for least squares."""

    columns: tuple[str, ...]
    factor: np.ndarray

    @property
    def rows(self) -> int:
        return round(self.factor[0, 0] ** 2)

    def merge(self, other: RFactor) -> RFactor:
        stacked = np.vstack([self.factor, other.factor])
        return RFactor(self.columns, np.linalg.qr(stacked, mode="r"))

    def correlation(self, col_a: str, col_b: str) -> float | None:
        """Return the Pearson correlation, or ``None`` if either column is constant."""
        a, b = self._centred(col_a), self._centred(col_b)
        norm_product = np.linalg.norm(a) * np.linalg.norm(b)
        return float(np.clip(a @ b / norm_product, -1, 1)) if norm_product else None

    def solve(
        self, label: str, features: Sequence[str], fit_intercept: bool = True
    ) -> LinearModel:
        """Regress ``label`` on ``features``, skipping those collinear with earlier ones."""
        get_vector = self._centred if fit_intercept else self._column
        target = get_vector(label)
        selected, design = [], np.empty((len(target), 0))
        for name in features:
            column = get_vector(name)
            basis = np.linalg.qr(design).Q
            residual = column - basis @ (basis.T @ column)
            if residual @ residual > DEPENDENCE_TOLERANCE * (column @ column):
                selected.append(name)
                design = np.column_stack([design, column])

        basis, upper = np.linalg.qr(design)
        weights = np.linalg.solve(upper, basis.T @ target)
        intercept = self._mean(label) - np.dot(
            weights, [self._mean(name) for name in selected]
        )
        coefficients = dict(zip(selected, weights.tolist(), strict=True))
        return LinearModel(
            tuple(features), float(intercept) if fit_intercept else 0.0, coefficients
        )

    def _column(self, name: str) -> np.ndarray:
        return self.factor[:, 1 + self.columns.index(name)]

    def _mean(self, name: str) -> float:
        return self._column(name)[0] / self.factor[0, 0]

    def _centred(self, name: str) -> np.ndarray:
        """Return the column without its intercept component; exactly 0 if it is constant."""
        column = self._column(name)
        has_variance = np.linalg.norm(column[1:]) > CONSTANT_TOLERANCE * abs(column[0])
        return column[1:] * has_variance


def compute_grouped_r_factors(
    df: DataFrame, columns: Sequence[str], group_key: Column
) -> dict[Hashable, RFactor]:
    """Compute the ``RFactor`` of ``columns`` per low-cardinality ``group_key``, such as month.

    Each partition is reduced to one R factor per group. An R factor can substitute for the rows
    it was computed from, so the same reduction merges the partial factors after two small
    shuffles. Missing values are treated as 0.
    """
    num_cols = 1 + len(columns)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = {}
        for batch in batches:
            for group in batch["group"].unique():
                values = (
                    batch["values"].filter(pc.equal(batch["group"], group)).flatten()
                )
                rows = np.nan_to_num(values.to_numpy(zero_copy_only=False)).reshape(
                    -1, num_cols
                )
                factors[group] = np.linalg.qr(
                    np.vstack([factors.get(group, rows[:0]), rows]), "r"
                )
        for group, factor in factors.items():
            yield pa.record_batch(
                {"group": pa.repeat(group, len(factor)), "values": list(factor)}
            )

    rows = df.select(
        group_key.alias("group"), array(lit(1.0), *columns).alias("values")
    )
    partition_factors = rows.mapInArrow(reduce_partition, rows.schema)
    bucketed = partition_factors.withColumn(
        "lane", spark_partition_id() % MERGE_BUCKETS
    )
    bucket_factors = bucketed.repartition("group", "lane").mapInArrow(
        reduce_partition, rows.schema
    )
    merged = bucket_factors.repartition("group").mapInArrow(
        reduce_partition, rows.schema
    )

    rows_by_group = {}
    for group, values in collect_at_most(merged, MAX_MONTHS, "the set of triangles"):
        rows_by_group.setdefault(group, []).append(values)
    return {
        group: RFactor(tuple(columns), np.linalg.qr(np.array(values), mode="r"))
        for group, values in rows_by_group.items()
    }


def compute_r_factor(df: DataFrame, columns: Sequence[str]) -> RFactor | None:
    """Return the ``RFactor`` of all rows, or ``None`` if ``df`` is empty."""
    return compute_grouped_r_factors(df, columns, lit(0)).get(0)


def fit_least_squares(
    rows: DataFrame, label: str, features: Sequence[str], fit_intercept: bool = True
) -> LinearModel:
    """Fit without regularization, dropping constant and linearly dependent features."""
    r_factor = compute_r_factor(rows, (*features, label))
    if r_factor is None:
        raise ValueError("there are no rows to fit")
    return r_factor.solve(label, features, fit_intercept)
