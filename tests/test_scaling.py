"""Tests for the feature scalers and the training tables built from their output."""

import logging

import numpy as np
import pytest
from pyspark.ml import Pipeline

from cargomix.operators.scaling import DomainScaler, NotFittedError, SimpleScaler
from cargomix.operators.shares import build_share_panel
from cargomix.operators.training_tables import (
    TimeSplit,
    build_model_input,
    build_next_month_input,
    deterministic_sample,
)
from cargomix.small_tables import create_small_df
from tests.tables import parse_date, make_feed_df, make_shipment, values


def column(spark, name, numbers):
    return create_small_df(spark, enumerate(numbers), f"id int, {name} double")


@pytest.mark.parametrize(
    ("name", "numbers", "expected"),
    [
        ("total_weight", [1, 2, 3, 10], [0, 100 / 9, 200 / 9, 100]),
        ("total_revenue", [-5, 0, 9, 99, None], [0, 0, 50, 100, None]),
        ("weight_share", [0.25, -0.5, 1.5], [25, -50, 150]),
        ("is_market_leader", [1, 1], [100, 100]),
        ("route_maturity", [4, 4, float("nan")], [0, 0, None]),
        ("unlisted", [1, 7], [1, 7]),
    ],
)
def test_domain_scaler_scales_by_feature_type(spark, name, numbers, expected):
    scaled_df = DomainScaler().fit_transform(column(spark, name, numbers))
    assert values(scaled_df, name, order=["id"]) == pytest.approx(expected)


def test_ratio_scaling_matches_robust_scaling_followed_by_min_max(spark):
    numbers = np.array([1.0, 2, 3, 10])
    q1, median, q3 = np.quantile(numbers, [0.25, 0.5, 0.75])
    robust_scaled = (numbers - median) / (q3 - q1)
    scaled_df = DomainScaler().fit_transform(column(spark, "revenue_per_kg", numbers))
    assert values(scaled_df, "revenue_per_kg") == pytest.approx(
        100 * (robust_scaled - robust_scaled[0]) / np.ptp(robust_scaled)
    )


def test_unseen_rows_are_scaled_with_fitted_range_without_clipping(spark):
    pipeline_model = Pipeline(stages=[SimpleScaler()]).fit(column(spark, "x", [1, 10]))
    assert values(pipeline_model.transform(column(spark, "x", [-8, 19])), "x") == [
        -100,
        200,
    ]


def test_simple_scaler_skips_categorical_columns(spark):
    df = create_small_df(
        spark, [("a", 1, 5), ("b", 4, 7)], "name string, route_size_quartile int, t int"
    )
    assert values(SimpleScaler().fit_transform(df), *df.columns) == [
        ("a", 1, 0),
        ("b", 4, 100),
    ]


@pytest.mark.parametrize("scaler", [SimpleScaler, DomainScaler])
def test_transform_before_fit_raises(spark, scaler):
    with pytest.raises(NotFittedError):
        scaler().transform(column(spark, "t", [1]))


def test_model_input_warns_on_missing_features_and_uses_available_ones(spark, caplog):
    panel = build_share_panel(
        make_feed_df(spark, [make_shipment("A", "A-B", "2024-12", 30000)])
    )
    with caplog.at_level(logging.WARNING):
        df = build_model_input(panel, features=["wind_speed", "total_weight"])
    assert "wind_speed" in caplog.text
    assert values(df, *df.columns[4:]) == [("validation", 1, 30000)]
    with pytest.raises(ValueError, match="none of"):
        build_model_input(panel, features=["wind_speed"])


def test_label_comes_from_next_calendar_month(spark):
    product_months = [
        ("A", "2024-01"),
        ("B", "2024-01"),
        ("A", "2024-02"),
        ("C", "2024-02"),
        ("B", "2024-04"),
    ]
    panel = build_share_panel(
        make_feed_df(
            spark,
            [make_shipment(p, "A-B", month, 30000) for p, month in product_months],
        )
    )
    split = TimeSplit(parse_date("2024-01-31"), parse_date("2024-02-29"))
    df = build_next_month_input(
        build_model_input(panel, split, features=["total_weight"]), split
    )
    assert values(df, "product", "label_date", "split", "next_share") == [
        ("A", parse_date("2024-02"), "validation", 0.5),
        ("B", parse_date("2024-02"), "validation", 0),
    ]


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id",
        "'A' AS product",
        "string(id) AS origin_city",
        "'' AS destination_city",
        "date '2024-01-01' AS date",
    )
    sampled_ids = values(deterministic_sample(df, 500), "id")
    assert len(set(sampled_ids)) == 500
    assert abs(np.mean(sampled_ids) - 2500) < 4 * 1443 / 500**0.5
    assert values(deterministic_sample(df.repartition(3), 500), "id") == sampled_ids
    assert values(deterministic_sample(df, 500, seed=7), "id") != sampled_ids
