"""Tests for product substitution within a route against hand-computed values."""

from cargomix.operators.shares import build_share_panel
from cargomix.operators.substitution import compute_substitutions
from tests.tables import make_feed_df, get_query_plan, make_shipment, values


def make_panel(spark, *monthly_tonnes: dict):
    """Build a single-route share panel from monthly tonnes by product, starting in January."""
    rows = [
        make_shipment(product, "AMS-JFK", f"2024-{month:02}", 1000 * tonnes)
        for month, tonnes_by_product in enumerate(monthly_tonnes, 1)
        for product, tonnes in tonnes_by_product.items()
    ]
    return build_share_panel(make_feed_df(spark, rows))


def test_gains_are_allocated_pro_rata_to_losses_with_remainder_as_route_loss(spark):
    result_df = compute_substitutions(
        make_panel(spark, {"A": 90, "B": 20}, {"A": 30, "C": 40, "D": 20})
    )
    assert values(result_df, *result_df.columns) == [
        ("A", "C", 1, 60_000, 30_000, 15_000),
        ("B", "C", 1, 20_000, 10_000, 5_000),
    ]


def test_successor_is_chosen_by_name_on_ties_and_null_without_gains(spark):
    result_df = compute_substitutions(
        make_panel(spark, {"A": 50}, {"A": 40}, {"A": 35, "C": 30, "B": 30})
    )
    assert values(result_df, *result_df.columns) == [
        ("A", None, 1, 10_000, 0, 10_000),
        ("A", "B", 1, 5_000, 5_000, 0),
    ]


def test_skips_comparisons_across_missing_or_below_threshold_months(spark):
    assert compute_substitutions(
        make_panel(spark, {"A": 50}, {}, {"B": 50}, {"B": 1}, {"A": 50})
    ).isEmpty()
    assert compute_substitutions(make_panel(spark)).isEmpty()


def test_only_final_aggregation_adds_a_shuffle(spark):
    panel = make_panel(spark, {"A": 50}, {"B": 50})
    panel_plan, result_plan = (
        get_query_plan(df, "simple") for df in (panel, compute_substitutions(panel))
    )
    assert result_plan.count("Exchange") == panel_plan.count("Exchange") + 1
