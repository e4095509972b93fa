"""Test that sketch estimates stay within their stated error bounds."""

import math

import numpy as np
import pytest

from cargomix.operators.estimates import (
    estimate_active_routes,
    estimate_yield_quantiles,
)
from cargomix.plans import estimates
from cargomix.plans.inputs_sql import ROUTE, cleaned, shares
from tests.tables import make_feed_df, run_sql, make_shipment, values

POSITIVE_WEIGHT_SQL = f"SELECT * FROM ({cleaned()}) WHERE benchmark_actual_weight > 0"


@pytest.mark.parametrize(
    ("query", "exact_sql", "levels"),
    [
        (
            estimates.approx_route_size_quartiles,
            f"SELECT date, list(total_weight) FROM ({shares()}) GROUP BY ALL",
            (0.25, 0.5, 0.75),
        ),
        (
            estimates.approx_yield_quantiles,
            f"""SELECT product, date, list(benchmark_revenue / benchmark_actual_weight)
            FROM ({POSITIVE_WEIGHT_SQL}) WHERE benchmark_revenue IS NOT NULL GROUP BY ALL""",
            (0.25, 0.5, 0.75, 0.95),
        ),
    ],
    ids=["route sizes", "yields"],
)
def test_quantile_ranks_are_within_one_percent(
    spark, data_dir, query, exact_sql, levels
):
    exact_rows = [
        tuple(row.values()) for row in run_sql(data_dir, exact_sql).to_pylist()
    ]
    approx_rows = query(spark, data_dir).collect()
    for row, (*key, group_values) in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert list(row[: len(key) + 1]) == [*key, len(group_values)]
        for level, estimate in zip(levels, row[len(key) + 1 :], strict=True):
            assert (
                np.less(group_values, estimate).sum()
                <= (level + 0.01) * len(group_values) + 1
            )
            assert (
                np.less_equal(group_values, estimate).sum()
                >= (level - 0.01) * len(group_values) - 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
    SELECT product, coalesce(strftime(date, '%Y-%m'), 'all'), count(*), count(DISTINCT ({ROUTE})),
        count(DISTINCT shipment_id)
    FROM ({POSITIVE_WEIGHT_SQL}) GROUP BY GROUPING SETS ((product, date), (product))"""
    exact_rows = [
        tuple(row.values()) for row in run_sql(data_dir, exact_sql).to_pylist()
    ]
    approx_rows = estimates.approx_active_routes(spark, data_dir).collect()
    for row, exact_row in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert row[:3] == exact_row[:3]
        assert row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=3)


def test_estimates_exclude_rows_without_positive_weight(spark):
    rows = [
        make_shipment("A", "C-D", "2024-01", weight, revenue=1)
        for weight in (None, math.nan, 0, -1)
    ]
    rows += [
        make_shipment("A", "A-B", month, 2, revenue=-3)
        for month in ("2024-01", "2024-02")
    ]
    rows.append(make_shipment("A", ("AB", ""), "2024-02", 2, number=1))
    assert (
        values(
            estimate_yield_quantiles(make_feed_df(spark, rows)),
            "shipment_rows",
            "yield_95",
        )
        == [(1, -1.5)] * 2
    )
    assert values(
        estimate_active_routes(make_feed_df(spark, rows)),
        "period",
        "shipment_rows",
        "routes",
        "waybills",
    ) == [
        ("2024-01", 1, 1, 1),
        ("2024-02", 2, 2, 2),
        ("all", 3, 2, 2),
    ]
