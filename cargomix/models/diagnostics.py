"""Model diagnostics: feature correlations, backtesting and hyperparameter search."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import accumulate, combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cargomix.columns import LABEL
from cargomix.functions.numbers import mean_absolute, root_mean_square
from cargomix.models.base import ShareModel, TrainingSet
from cargomix.models.evaluation import select_best_model, evaluate
from cargomix.models.least_squares import (
    RFactor,
    compute_r_factor,
    compute_grouped_r_factors,
)
from cargomix.models.trees import TreeTrainer
from cargomix.operators.lookups import join_by_month
from cargomix.operators.training_tables import feature_values
from cargomix.settings import ForestSettings
from cargomix.small_tables import create_small_df

CORRELATION_DECIMALS = 6


def compute_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass; null if either column is constant."""
    r_factor = compute_r_factor(rows, columns)

    def build_row(col_a: str, col_b: str) -> tuple:
        correlation = r_factor.correlation(col_a, col_b) if r_factor else None
        rounded = (
            None if correlation is None else round(correlation, CORRELATION_DECIMALS)
        )
        return col_a, col_b, rounded, r_factor.rows if r_factor else 0

    return create_small_df(
        rows.sparkSession,
        [build_row(*pair) for pair in combinations(sorted(columns), 2)],
        "feature_a string, feature_b string, correlation double, samples bigint",
    )


def backtest(data: TrainingSet) -> DataFrame:
    """Run an expanding-window least squares backtest and return the errors per ``label_date``.

    Each month is scored by a model fitted on all earlier months. The data is scanned twice
    regardless of the number of months: once to compute the monthly R factors, from which all
    models are fitted, and once to score each month.
    """
    factors_by_month = compute_grouped_r_factors(
        data.table, (*data.features, data.label), col("label_date")
    )
    months = sorted(factors_by_month)
    fits = []
    cumulative_factors = accumulate(
        (factors_by_month[month] for month in months[:-1]), RFactor.merge
    )
    for month, r_factor in zip(months[1:], cumulative_factors, strict=True):
        model = r_factor.solve(data.label, data.features)
        fits.append((month, r_factor.rows, model.intercept, model.weights()))
    schema = (
        "label_date date, train_rows bigint, intercept double, weights array<double>"
    )
    monthly_models = create_small_df(data.spark, fits, schema)

    terms = (
        col("weights")[i] * value
        for i, value in enumerate(feature_values(data.features))
    )
    actual = col(data.label)
    return (
        join_by_month(data.table, monthly_models, "label_date")
        .withColumn("error", actual - sum(terms, col("intercept")))
        .groupBy("label_date", "train_rows")
        .agg(
            count("*").alias("samples"),
            root_mean_square(col("error")).alias("rmse"),
            mean_absolute("error").alias("mae"),
            root_mean_square(actual - col(LABEL)).alias("last_share_rmse"),
        )
    )


def tune_forest(
    data: TrainingSet,
    depths: Sequence[int] = (4, 6, 8),
    leaf_sizes: Sequence[int] = (2, 20),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Grid-search random forest depth and leaf size, returning train and validation RMSE.

    Splits are chosen top-down, so a shallow forest is a truncation of a deeper one with the same
    seed. Only the deepest forest is therefore fitted for each leaf size. Ties are broken in favour
    of the simplest forest.
    """
    schema = (
        "max_depth int, min_leaf_rows int, train_samples bigint, validation_samples bigint, "
        "train_rmse double, validation_rmse double, is_best boolean"
    )
    if not data.can_train:
        return create_small_df(data.spark, [], schema)
    trainer = TreeTrainer(data)

    def fit_all_depths(leaf_size: int) -> dict[int, ShareModel]:
        deepest = trainer.random_forest(
            replace(settings, max_depth=max(depths), min_leaf_rows=leaf_size)
        )
        return {depth: deepest.ensemble(max_depth=depth) for depth in depths}

    forests = trainer.run_fits(
        {size: partial(fit_all_depths, size) for size in leaf_sizes}
    )
    param_grid = {
        f"depth {depth}, leaves of {size}": (depth, size)
        for depth in sorted(depths)
        for size in sorted(leaf_sizes, reverse=True)
    }
    models = {name: forests[size][depth] for name, (depth, size) in param_grid.items()}
    splits = ("train", "validation")
    metrics = evaluate(data.rows(*splits), data.label, models)
    rmse = {(row.model, row.split): row.rmse for row in metrics}
    best_model = select_best_model(metrics, list(param_grid))
    split_sizes = [data.sizes[split] for split in splits]
    rows = [
        (
            *params,
            *split_sizes,
            *(rmse.get((name, split)) for split in splits),
            name == best_model,
        )
        for name, params in param_grid.items()
    ]
    return create_small_df(data.spark, rows, schema)
