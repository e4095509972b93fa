"""Check model queries with no SQL equivalent against NumPy, brute force and held-out accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from cargomix.columns import MODEL_FEATURES, ROUTE_KEY, SERIES_KEY
from cargomix.models.ensemble import Node
from cargomix.plans import (
    features_sql,
    inputs_sql,
    stored_models,
    stored_models_sql,
)
from tests.brute_force import shapley_values
from tests.tables import run_sql

FEATURES = list(MODEL_FEATURES)
LEAKY_FEATURES = ["share_vs_peers", "similar_routes_performance"]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def unscaled(data_dir):
    return run_sql(data_dir, features_sql.FEATURE_PANEL).to_pandas()


@pytest.fixture(scope="module")
def december(unscaled):
    return unscaled[unscaled.date.astype(str) == "2024-12-01"]


@pytest.fixture(scope="module")
def replayed(spark, data_dir):
    forecasts = to_pandas(stored_models.point_in_time_forecasts(spark, data_dir))
    return forecasts.set_index(list(SERIES_KEY)).sort_index()


@pytest.fixture(scope="module")
def next_month(data_dir):
    return run_sql(data_dir, features_sql.NEXT_MONTH_TRAINING_TABLE).to_pandas()


def rmse(errors) -> float:
    return np.sqrt(np.mean(np.square(errors)))


def predict_least_squares(train: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    def fit(cols, target):
        weights = np.linalg.lstsq(
            train[cols] - train[cols].mean(), target - target.mean()
        )[0]
        return (
            lambda df: (df[cols] - train[cols].mean()).to_numpy() @ weights
            + target.mean()
        )

    selected_features = []
    for feature in FEATURES:
        residuals = train[feature] - fit(selected_features, train[feature])(train)
        if (
            train[feature].nunique() > 1
            and residuals.var() > 1e-9 * train[feature].var()
        ):
            selected_features.append(feature)
    return fit(selected_features, train.next_share)(rows)


def compute_least_squares_residuals(
    train: pd.DataFrame, rows: pd.DataFrame
) -> pd.Series:
    return rows.next_share - predict_least_squares(train, rows)


class FitInterrupted(Exception):
    """Raised to abort model fitting once a test has captured the fit arguments."""


@pytest.mark.parametrize("month", ["2024-01", "2024-08", "2025-01"])
def test_point_in_time_forecast_uses_only_data_received_before_cutoff(
    data_dir, replayed, month
):
    forecast_month = pd.Period(month) + 1
    start = f"DATE '{forecast_month}-01'"
    as_of_sql = f"SELECT * FROM shipments WHERE date < {start} AND received_at < '{forecast_month}-11'"
    scored_sql = stored_models_sql.scored(
        inputs_sql.future(inputs_sql.features(as_of_sql), start)
    )
    expected = run_sql(
        data_dir, f"{scored_sql} WHERE model = 'boosted_trees'"
    ).to_pandas()
    expected = expected.set_index(list(SERIES_KEY)).sort_index()
    forecasts = replayed[replayed.date.astype(str) == f"{forecast_month}-01"]
    assert forecasts.index.equals(expected.index)
    np.testing.assert_allclose(forecasts.known_share, expected.weight_share, atol=1e-12)
    np.testing.assert_allclose(forecasts.pred_share, expected.pred_share, atol=1e-12)

    current_shares = (
        run_sql(data_dir, inputs_sql.shares()).to_pandas().set_index(list(SERIES_KEY))
    )
    for column, share_month in (
        ("restated_share", month),
        ("actual_share", forecast_month),
    ):
        shares = current_shares.weight_share[
            current_shares.date.astype(str) == f"{share_month}-01"
        ]
        has_market = forecasts.index.droplevel("product").isin(
            shares.index.droplevel("product")
        )
        np.testing.assert_allclose(
            forecasts[column],
            shares.reindex(forecasts.index).fillna(0).where(has_market),
        )


def load_tree_nodes(data_dir, model: str) -> list[Node]:
    table = run_sql(
        data_dir, f"SELECT * EXCLUDE (model) FROM tree_nodes WHERE model = '{model}'"
    )
    return [Node(**row) for row in table.to_pylist()]


def test_forecast_reasons_match_top_shapley_values_of_predicted_leader(spark, data_dir):
    reasons = to_pandas(stored_models.forecast_reasons(spark, data_dir))
    leaders = run_sql(data_dir, stored_models_sql.PREDICTED_LEADER_CHANGES).to_pandas()
    future = run_sql(data_dir, features_sql.FUTURE_FRAME).to_pandas()
    rows = future.merge(
        leaders.rename(columns={"predicted_leader": "product"}), on=list(SERIES_KEY)
    )
    shap_values = shapley_values(
        load_tree_nodes(data_dir, "boosted_trees"), rows, leaf_by_leaf=True
    )

    expected = (
        rows[list(SERIES_KEY)]
        .assign(**shap_values)
        .melt(list(SERIES_KEY), var_name="feature")
    )
    expected = expected.assign(order=-expected.value.abs().round(12))
    expected = (
        expected.sort_values([*ROUTE_KEY, "order", "feature"])
        .groupby(list(ROUTE_KEY))
        .head(3)
    )
    reasons = reasons.sort_values([*ROUTE_KEY, "reason_rank"])
    key_cols = [*SERIES_KEY, "feature"]
    assert (
        reasons[key_cols].to_numpy().tolist() == expected[key_cols].to_numpy().tolist()
    )
    np.testing.assert_allclose(reasons.contribution, expected.value, atol=1e-12)


def test_stored_tree_importance_is_the_mean_absolute_shapley_value(
    spark, data_dir, december
):
    importances = to_pandas(
        stored_models.stored_tree_shapley_importance(spark, data_dir)
    )
    assert len(importances) == 52
    for model, group in importances.sort_values("importance_rank").groupby("model"):
        shap_values = shapley_values(
            load_tree_nodes(data_dir, model), december, leaf_by_leaf=True
        )
        expected = [np.abs(shap_values[feature]).mean() for feature in group.feature]
        np.testing.assert_allclose(group.importance, expected, atol=1e-12)
        assert group.importance.is_monotonic_decreasing
