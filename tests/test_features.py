"""Test the feature table against hand-computed examples and invariants."""

import numpy as np
import pytest
from pyspark.sql.functions import rand

from cargomix.columns import FEATURE_PANEL_COLUMNS, MARKET_KEY
from cargomix.operators import features, quantiles
from cargomix.operators.feature_panel import FeaturePanel
from cargomix.operators.peers import add_size_quartiles
from cargomix.operators.shares import add_trends, build_share_panel, build_trend_panel
from cargomix.plans import inputs
from tests.tables import (
    assert_tables_equal,
    parse_date,
    make_feed_df,
    make_shipment,
    values,
)


def make_panel(spark, rows):
    return build_share_panel(make_feed_df(spark, rows), market_size=0)


def test_ties_share_dense_rank_but_top3_concentration_uses_three_rows(spark):
    weights = zip("ABCDE", (300, 300, 195, 195, 10))
    panel = make_panel(
        spark, [make_shipment(product, "A-B", "2024-01", kg) for product, kg in weights]
    )
    rows = (
        features.add_route_features(features.add_competition(panel))
        .orderBy("product")
        .collect()
    )
    assert [row.product_rank for row in rows] == [1, 1, 2, 2, 3]
    assert [row.is_market_leader for row in rows] == [1, 1, 0, 0, 0]
    for row in rows:
        actual = row.market_concentration, row.top3_concentration, row.route_diversity
        assert actual == pytest.approx((0.25615, 0.795, 4))


def test_growth_looks_back_six_rows_or_six_months(spark):
    volumes = {"2024-01": 100, "2024-02": 200, "2024-07": 400}
    rows = [
        make_shipment(p, "A-B", month, kg / 4)
        for month, kg in volumes.items()
        for p in "ABCD"
    ]

    def compute_growth(basis):
        panel = features.add_route_features(make_panel(spark, rows), basis)
        assert set(values(panel, "route_maturity")) == {182 / 30}
        return values(panel, "route_growth_trend", order=["date", "product"])

    assert compute_growth("rows") == [0, 0, 0, 0, 0, 0, 1, 1, 3, 3, 1, 1]
    assert compute_growth("months") == [0, 0, 0, 0, 0, 0, 0, 0, 3, 3, 3, 3]
    with pytest.raises(ValueError, match="growth_basis"):
        compute_growth("weeks")


def test_window_sizes_are_configurable(spark):
    weights = {"2024-01": 1, "2024-02": 2, "2024-03": 3}
    rows = [make_shipment("A", "A-B", month, kg) for month, kg in weights.items()]
    rows += [make_shipment("B", "A-B", month, 4 - kg) for month, kg in weights.items()]
    panel = (
        features.add_revenue_shares(make_panel(spark, rows))
        .transform(add_trends, history_rows=1)
        .transform(features.add_moving_averages, rows=2)
        .transform(features.add_lags, offset=2)
        .transform(features.add_competition, top_products=1)
        .transform(features.add_route_features, diversity_floor=0.25)
    )
    last_row = panel.where("product = 'A' AND date = '2024-03-01'").first()
    assert (last_row.weight_share_ma3, last_row.ma3_share_wt, last_row.lag1_share) == (
        0.5,
        0.625,
        0.25,
    )
    assert (last_row.top3_concentration, last_row.route_diversity) == (0.75, 1)


@pytest.mark.parametrize(
    ("volumes", "quartiles"),
    [
        ([100, 200, 200, 200, 300, 400, 500, 600], [1, 1, 1, 1, 3, 3, 4, 4]),
        ([100, 100, 100, 200, 300, 300, 400, 500], [1, 1, 1, 2, 3, 3, 4, 4]),
        ([100], [1]),
    ],
)
def test_equal_volumes_get_same_quartile(spark, volumes, quartiles):
    rows = [make_shipment("A", f"{i}-X", "2024-01", kg) for i, kg in enumerate(volumes)]
    quartiles_df = add_size_quartiles(make_panel(spark, rows))
    assert (
        values(quartiles_df, "route_size_quartile", order=["origin_city"]) == quartiles
    )


def test_undefined_ratios_default_to_zero(spark):
    rows = [
        make_shipment("A", "A-B", "2024-01", 30, 33, 0.1),
        make_shipment("A", "A-B", "2024-01", 0, 0, 0.2),
        make_shipment("B", "A-B", "2024-01", -10, 0, -0.3),
    ]
    panel = features.add_yields(features.add_revenue_shares(make_panel(spark, rows)))
    columns = (
        "share_revenue",
        "revenue_per_kg",
        "revenue_per_chargeable_kg",
        "chargeability_ratio",
    )
    ratios_a, ratios_b = values(panel, *columns, order=["product"])
    assert ratios_a == pytest.approx((0, 0.01, 0.3 / 33, 1.1))
    assert ratios_b == (0, 0, 0, 0)


def test_future_frame_uses_latest_features_with_target_month_calendar(spark):
    rows = [
        make_shipment("A", "A-B", "2024-03", 30000),
        make_shipment("A", "A-B", "2024-12", 100),
        make_shipment("A", "A-B", "2025-01", 40000),
        make_shipment("A", "C-D", "2024-12", 50000),
    ]
    panel = FeaturePanel.from_shipments(make_feed_df(spark, rows))
    columns = "origin_city", "date", "month", "quarter", "t", "lag1_actual_wt"
    assert values(panel.future(), *columns) == [
        ("A", parse_date("2025-02"), 2, 1, 14, 30000)
    ]
    assert values(panel.rows, "t") == [3, 12, 13]
    assert values(panel.future(parse_date("2026-04")), *columns) == [
        ("A", parse_date("2026-04"), 4, 2, 28, 30000)
    ]


def test_empty_feed_returns_empty_panel_with_all_columns(spark):
    panel = FeaturePanel.from_shipments(make_feed_df(spark, []))
    assert panel.is_empty
    assert panel.future().isEmpty()
    assert tuple(panel.rows.columns) == FEATURE_PANEL_COLUMNS


def test_from_trend_panel_rejects_duplicate_keys(spark):
    trend_panel = build_trend_panel(
        make_feed_df(spark, [make_shipment("A", "A-B", "2024-03", 30000)])
    )
    with pytest.raises(ValueError, match="repeats"):
        FeaturePanel.from_trend_panel(trend_panel.union(trend_panel))


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return inputs.features(spark, data_dir).rows


def test_from_trend_panel_produces_same_features_for_shuffled_input(
    spark, data_dir, table
):
    shuffled_df = (
        inputs.shipments(spark, data_dir).repartition(5).sortWithinPartitions(rand(1))
    )
    assert_tables_equal(
        FeaturePanel.from_trend_panel(build_trend_panel(shuffled_df)).rows, table
    )


def test_large_table_quantile_path_produces_same_features(
    spark, data_dir, table, monkeypatch
):
    monkeypatch.setattr(quantiles, "SMALL_TABLE_ROWS", 0)
    assert_tables_equal(inputs.features(spark, data_dir).rows, table)


def test_feature_table_satisfies_invariants(table):
    pdf = table.toArrow().to_pandas()
    markets = pdf.groupby(list(MARKET_KEY))
    assert np.isfinite(pdf.select_dtypes("number")).all(axis=None)
    assert np.allclose(markets.weight_share.sum(), 1)
    assert (markets.is_market_leader.sum() >= 1).all()
    assert (markets.market_concentration.first() >= 1 / markets.size() - 1e-12).all()
    assert np.allclose(
        pdf.similar_routes_performance + pdf.share_vs_peers, pdf.weight_share
    )
