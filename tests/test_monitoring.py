"""Tests for drift, outlier screening, share shifts, volume forecasts and vintages on small data."""

import numpy as np
import pytest

from cargomix.models.intervals import add_intervals
from cargomix.models.smoothing import forecast_volumes
from cargomix.operators import screening
from cargomix.operators.cleaning import roll_up
from cargomix.operators.distributions import compute_medians
from cargomix.operators.drift import measure_drift
from cargomix.operators.feature_panel import FeaturePanel
from cargomix.operators.share_shift import decompose_shifts
from cargomix.operators.shares import build_share_panel
from cargomix.operators.vintages import Vintages
from cargomix.small_tables import create_small_df
from tests.tables import (
    parse_date,
    make_feed_df,
    temporary_spark_conf,
    make_shipment,
    values,
)


def test_medians_are_exact_when_groups_span_partitions(spark):
    rng = np.random.default_rng(5)
    groups = {
        size: rng.integers(0, 300, size).astype(float)
        for size in (1, 2, 5, 6, 2000, 2001)
    }
    rows = [(size, value) for size, numbers in groups.items() for value in numbers]
    with temporary_spark_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        medians_df = compute_medians(
            create_small_df(spark, rows, "size int, x double"), ["size"], "x"
        )
        assert values(medians_df, "rows", "median") == [
            (size, np.median(x)) for size, x in groups.items()
        ]


def test_drift_is_flagged_only_for_non_calendar_features(spark):
    weights = {"2024-01": (1, 2, 3, 4), "2024-02": (1, 4, 5, 6)}
    rows = [
        make_shipment("A", f"{i}-X", month, kg)
        for month in weights
        for i, kg in enumerate(weights[month])
    ]
    panel = FeaturePanel.from_shipments(make_feed_df(spark, rows), market_size=0)
    drift_df = measure_drift(
        panel,
        parse_date("2024-01"),
        features=["month", "product_rank", "route_total_volume"],
    )
    actual = values(
        drift_df, "ks_distance", "outside_fraction", "is_drifted", order=["feature"]
    )
    assert actual == [(1, 1, False), (0, 0, False), (0.5, 0.5, True)]
    assert measure_drift(panel, parse_date("2023-12"), features=["month"]).isEmpty()


def test_yield_outliers_require_large_deviation_from_median_and_enough_samples(spark):
    revenues = {"A": (100, 100, 100, 20, 500, 501, 0, None), "B": (100, 100, 100, 9000)}
    rows = [
        make_shipment(product, "A-B", "2024-01", 100, revenue=revenue)
        for product in "AB"
        for revenue in revenues[product]
    ]
    rows += [make_shipment("A", "A-B", "2024-02-09", 2000, revenue=100)] * 2
    flagged_df = screening.flag_yield_outliers(make_feed_df(spark, rows))
    impact_df = screening.add_outlier_share_impact(
        flagged_df.filter("is_suspect"), flagged_df, market_size=1000
    )
    assert values(
        impact_df,
        "date",
        "revenue_per_kg",
        "median_yield",
        "weight_share",
        "screened_share",
    ) == [
        (parse_date("2024-01"), 5.01, 1, 8 / 12, 7 / 11),
        *[(parse_date("2024-02"), 0.05, 1, 1, None)] * 2,
    ]


def test_share_shift_decomposes_into_four_effects(spark):
    weights = {
        ("OLD-X", "2024-01"): (40, 0),
        ("ON-X", "2024-01"): (15, 45),
        ("ON-X", "2024-02"): (40, 40),
        ("NEW-X", "2024-02"): (5, 15),
        ("ON-X", "2024-04"): (1, 1),
    }
    rows = [
        make_shipment(product, *market, kg)
        for market in weights
        for product, kg in zip("AB", weights[market])
    ]
    (shift,) = (
        decompose_shifts(build_share_panel(make_feed_df(spark, rows), 0))
        .filter("product = 'A'")
        .collect()
    )
    assert shift.date == parse_date("2024-02")
    assert shift[2:] == pytest.approx((0.55, 0.45, 0.25 * 0.7, 0.2 * 0.375, 0.05, -0.4))


def test_route_volumes_are_smoothed_through_latest_network_month(spark):
    rows = [
        make_shipment("A", "END-X", "2024-01", 100),
        *(make_shipment("A", "FIX-X", month, 100) for month in ("2024-02", "2024-03")),
        make_shipment("A", "NEW-X", "2024-03", 100),
        make_shipment("A", "LOW-X", "2024-03", 50),
    ]
    forecast_df = forecast_volumes(roll_up(make_feed_df(spark, rows)), market_size=50)
    assert values(
        forecast_df,
        "origin_city",
        "months",
        "latest_weight",
        "alpha",
        "pred_weight",
        "rmse",
    ) == [
        ("END", 3, 0, 1, 0, pytest.approx(100 / 2**0.5)),
        ("FIX", 2, 100, 1, 100, 0),
        ("NEW", 1, 100, 1, 100, None),
    ]


def test_late_row_affects_only_vintages_closed_after_arrival(spark):
    rows = [
        make_shipment("A", "A-B", "2024-01", 30, received="2024-02-10 23:59:59"),
        make_shipment("B", "A-B", "2024-01", 10, received="2024-02-11"),
        make_shipment("A", "A-B", "2024-02", 30, received="2024-01-05"),
        make_shipment("A", "C-D", "2023-12", 30, received="2024-03-01"),
    ]
    future_df = Vintages(make_feed_df(spark, rows), market_size=0).future_rows()
    assert values(
        future_df, "date", "product", "origin_city", "weight_share", "lag1_share", "t"
    ) == [
        (parse_date("2024-02"), "A", "A", 1, 0, 2),
        (parse_date("2024-03"), "A", "A", 1, 0.75, 15),
    ]


@pytest.mark.parametrize(
    ("coverage", "expected"), [(0.7, (7, 0.5)), (0.9, (9, 1)), (0.95, (None, None))]
)
def test_prediction_interval_requires_enough_validation_rows(spark, coverage, expected):
    rows = [("validation", error) for error in range(1, 10)] + [
        ("test", -7),
        ("test", 8),
    ]
    scored_df = create_small_df(spark, rows, "split string, y double").selectExpr(
        "*", "0d AS pred_share"
    )
    assert set(
        values(add_intervals(scored_df, "y", coverage), "upper_share", "test_coverage")
    ) == {expected}


def test_empty_feed_produces_empty_outputs(spark):
    empty_df = make_feed_df(spark, [])
    vintages = Vintages(empty_df)
    assert vintages.with_outcomes(vintages.future_rows()).isEmpty()
    assert forecast_volumes(roll_up(empty_df)).isEmpty()
    assert decompose_shifts(build_share_panel(empty_df)).isEmpty()
    assert screening.flag_yield_outliers(empty_df).isEmpty()
    assert FeaturePanel.from_shipments(empty_df).future().isEmpty()
