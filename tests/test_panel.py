"""Tests for cleaning, the monthly rollup, shares and trend classes against hand-computed values."""

import math

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql.functions import isnan, lit

from cargomix.columns import ACTUAL_WEIGHT, REVENUE
from cargomix.functions.numbers import sum_money
from cargomix.operators import audits
from cargomix.operators.cleaning import clean, roll_up
from cargomix.operators.shares import (
    add_trends,
    zero_fill_missing_products,
    build_share_panel,
    build_trend_panel,
)
from cargomix.small_tables import create_small_df
from tests.tables import (
    assert_tables_equal,
    parse_date,
    make_feed_df,
    make_shipment,
    values,
)

JANUARY_SHIPMENTS = [
    make_shipment("GEN", "AMS-JFK", "2024-01-05", 20000, 22000, 50000),
    make_shipment("GEN", "AMS-JFK", "2024-01-20", 10000, 11000, 25000),
    make_shipment("PER", "AMS-JFK", "2024-01-31", 10000, 10000, 25000),
    make_shipment("DGR", "AMS-JFK", "2024-01-10", None),
    make_shipment("DGR", "AMS-JFK", "2024-01-11", math.nan, math.nan),
    make_shipment(None, "AMS-JFK", "2024-01-05", 1),
    make_shipment("GEN", (None, "JFK"), "2024-01-05", 30000),
    make_shipment("GEN", "AMS -JFK", "2024-01-05", 30000),
    make_shipment("GEN", "AMS-JFK", None, 1),
    make_shipment("", ("", "ÅÖZ"), "2024-01-05", 25001, 25001, 0),
    make_shipment("GEN", "AMS-SIN", "2024-01-05", 25000, 25000, 100),
]


def series(shares: dict[str, float]) -> list[tuple]:
    """Build 100000 kg of shipments per month, with the given share for A and the rest for B."""
    return [
        make_shipment(product, "AMS-JFK", month, round(100000 * product_share))
        for month, share in shares.items()
        for product, product_share in (("A", share), ("B", 1 - share))
    ]


def test_shares_include_only_valid_rows_in_markets_above_size_threshold(spark):
    panel = build_share_panel(make_feed_df(spark, JANUARY_SHIPMENTS))
    assert values(panel, "product", "total_weight", "weight_share", REVENUE) == [
        ("", 25001, 1, 0),
        ("DGR", 40000, 0, 0),
        ("GEN", 40000, 0.75, 75000),
        ("PER", 40000, 0.25, 25000),
    ]


def test_market_size_is_configurable(spark):
    assert "SIN" in values(
        build_share_panel(make_feed_df(spark, JANUARY_SHIPMENTS), market_size=24999),
        "destination_city",
    )


def test_cleaning_is_idempotent(spark):
    cleaned_df = clean(make_feed_df(spark, JANUARY_SHIPMENTS))
    assert cleaned_df.count() == 7
    assert cleaned_df.filter(isnan(ACTUAL_WEIGHT)).isEmpty()
    assert_tables_equal(clean(cleaned_df), cleaned_df)


def test_missing_required_column_raises(spark):
    with pytest.raises(ValueError, match=REVENUE):
        build_trend_panel(make_feed_df(spark, JANUARY_SHIPMENTS).drop(REVENUE))


def test_rollup_parses_string_dates_and_raises_on_format_mismatch(spark):
    df = make_feed_df(spark, JANUARY_SHIPMENTS[:1]).withColumn(
        "date", lit("05/03/2024")
    )
    assert values(roll_up(df, date_format="dd/MM/yyyy"), "date") == [
        parse_date("2024-03")
    ]
    with pytest.raises(DateTimeException):
        roll_up(df).collect()


def test_assigns_all_trend_classes_within_one_series(spark):
    shares = {"2024-01": 0, "2024-02": 0.5, "2024-03": 0.51, "2024-04": 0}
    shares |= {"2024-07": 0.75, "2024-08": 0.25, "2025-01": 0.52}
    panel = build_trend_panel(make_feed_df(spark, series(shares))).filter(
        "product = 'A'"
    )
    moving_averages, trends, active_counts = zip(
        *values(
            panel,
            "weight_share_ma3",
            "product_trend",
            "active_count_ma3",
            order=["date"],
        )
    )
    assert moving_averages == pytest.approx((None, None, 0.5, 0.505, 0.505, 0.63, 0.5))
    assert active_counts == (None, None, 1, 2, 2, 2, 2)
    # In double precision, 0.52 - 0.5 is just above the threshold of 0.02.
    assert trends == (
        "not_present",
        "new",
        "stable",
        "disappeared",
        "growth",
        "decline",
        "growth",
    )


def test_trend_threshold_is_configurable(spark):
    panel = build_trend_panel(
        make_feed_df(spark, series({"2024-01": 0.5, "2024-02": 0.75})),
        trend_threshold=0.25,
    )
    assert values(panel, "product_trend") == ["new", "new", "stable", "stable"]


def test_credit_notes_produce_shares_outside_unit_interval(spark):
    panel = build_trend_panel(make_feed_df(spark, series({"2024-01": -0.25})))
    assert values(panel, "weight_share", "product_trend") == [
        (-0.25, "not_present"),
        (1.25, "new"),
    ]


def test_missing_product_is_zero_filled_only_in_active_route_months(spark):
    months = ["2024-01", "2024-02", "2024-03", "2024-05", "2024-06", "2024-07"]
    rows = [make_shipment("A", "AMS-JFK", month, 30000) for month in months]
    rows.append(make_shipment("B", "AMS-JFK", "2024-02", 10000))
    filled_df = add_trends(
        zero_fill_missing_products(build_share_panel(make_feed_df(spark, rows)))
    )
    assert values(
        filled_df.filter("product = 'B'"), "date", "is_filled", "product_trend"
    ) == [
        (parse_date("2024-02"), False, "new"),
        (parse_date("2024-03"), True, "disappeared"),
        (parse_date("2024-05"), True, "disappeared"),
        (parse_date("2024-06"), True, "disappeared"),
        (parse_date("2024-07"), True, "not_present"),
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1, 0.2, -0.3], 0.0),
        ([None, math.nan], 0.0),
        ([0.0005, 1e-12], 0.0005 + 1e-12),
    ],
)
def test_sum_money_is_exact_without_rounding(spark, amounts, expected):
    df = create_small_df(spark, [(amount,) for amount in amounts], "amount double")
    assert df.agg(sum_money("amount")).first()[0] == expected


def test_cleaning_audit_accounts_for_every_row(spark):
    audit_df = audits.summarize_cleaning_outcomes(
        make_feed_df(spark, JANUARY_SHIPMENTS)
    )
    assert values(
        audit_df, "period", "outcome", "row_count", "unweighed_rows", "actual_weight"
    ) == [
        ("2024-01", "kept", 6, 2, 65001),
        ("2024-01", "long_code", 1, 0, 30000),
        ("2024-01", "missing_key", 2, 0, 30001),
        ("2024-01", "small_market", 1, 0, 25000),
        ("unknown", "missing_key", 1, 0, 1),
    ]


def test_deduplication_can_drop_market_below_size_threshold(spark):
    duplicate_row = make_shipment("A", "AMS-JFK", "2024-01-05", 20000)
    missing_weight_rows = [
        make_shipment("B", "AMS-JFK", "2024-01-05", weight)
        for weight in (None, math.nan)
    ]
    report_df = audits.measure_duplicate_impact(
        make_feed_df(spark, [duplicate_row, duplicate_row, *missing_weight_rows])
    )
    columns = (
        "product",
        "surplus_rows",
        "surplus_weight",
        "weight_share",
        "share_without_repeats",
    )
    assert values(report_df, *columns) == [("A", 1, 20000, 1, None)]


def test_variant_matching_normalizes_case_whitespace_and_unicode_but_not_accents(spark):
    variants = [" café noir", "CAFÉ\u00a0NOIR", "Cafe\u0301  Noir"]
    weights = {"Café Noir": 30000, "Cafe Noir": 1, **dict.fromkeys(variants, 1)}
    rows = [
        make_shipment(name, "AMS-JFK", "2024-01", weight)
        for name, weight in weights.items()
    ]
    variants_df = audits.find_spelling_variants(
        build_share_panel(make_feed_df(spark, rows))
    )
    assert values(variants_df, "product", "usual_name") == [
        (name, "Café Noir") for name in variants
    ]


def test_market_size_filter_applies_before_trend_classification(spark):
    weights = {"2024-01": 100, "2024-02": 300}
    rollup_df = roll_up(
        make_feed_df(
            spark, [make_shipment("A", "AMS-JFK", *entry) for entry in weights.items()]
        )
    )
    scenarios = [("all", 0.0, 0.02), ("large", 200.0, 0.02), ("none", math.inf, 0.02)]
    sensitivity_df = audits.measure_threshold_sensitivity(rollup_df, scenarios)
    assert values(
        sensitivity_df, "run_name", "route_months", "new_rows", "stable_rows"
    ) == [
        ("all", 2, 1, 1),
        ("large", 1, 1, 0),
        ("none", 0, 0, 0),
    ]
    assert audits.measure_threshold_sensitivity(rollup_df, []).isEmpty()
