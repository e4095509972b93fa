"""Tests for distributed quantiles, ranks and lookup joins against reference implementations."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from cargomix.operators.lookups import join_lookup
from cargomix.operators.quantiles import exact_quantiles
from cargomix.operators.ranking import add_global_rank, leaders
from cargomix.small_tables import collect_at_most, create_small_df
from tests.tables import assert_tables_equal, get_query_plan, values

QUANTILE_LEVELS = (0, 0.1, 0.25, 0.5, 0.75, 1)


def make_edge_case_groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "outlier": np.append(rng.normal(size=500), 1e15),
        "hot value": np.append(np.zeros(400), rng.exponential(size=200)),
        "neighbours": 1 + np.arange(300) * np.finfo(float).eps,
        "extremes": np.append(rng.normal(size=40), [-1.7e308, 1.7e308]),
        "constant": np.full(50, -7.0),
        "single": np.array([3.0]),
    }


@pytest.mark.parametrize("cells", [16, 4096])
def test_quantiles_are_exact_regardless_of_histogram_resolution(spark, cells):
    groups = make_edge_case_groups()
    rows = [
        (name, value) for name, group_values in groups.items() for value in group_values
    ]
    rows += [("single", None), ("single", math.nan), ("single", math.inf), (None, 1.0)]
    df = create_small_df(spark, rows, "name string, x double")
    actual = exact_quantiles(df, "name", "x", QUANTILE_LEVELS, cells=cells)
    assert actual.keys() == groups.keys()
    for name, group_values in groups.items():
        np.testing.assert_allclose(
            actual[name],
            np.quantile(group_values, QUANTILE_LEVELS),
            rtol=1e-15,
            err_msg=name,
        )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60))
def test_quantiles_match_numpy_on_generated_inputs(spark, numbers):
    df = create_small_df(spark, [(0, number) for number in numbers], "name int, x int")
    actual = exact_quantiles(df, "name", "x", QUANTILE_LEVELS, cells=8)
    assert actual[0] == pytest.approx(np.quantile(numbers, QUANTILE_LEVELS))


@pytest.mark.parametrize("buckets", [4, 1000])
def test_global_ranks_are_exact_on_skewed_data(spark, buckets):
    numbers = np.append(
        np.ones(300), np.random.default_rng(2).normal(size=600).round(2)
    )
    df = create_small_df(spark, enumerate(numbers), "id int, x double")
    ranked_df = add_global_rank(df, col("x"), ["id"], "rank", buckets)
    assert values(ranked_df, "rank", order=["id"]) == [
        1 + (numbers < x).sum() for x in numbers
    ]
    assert "SinglePartition" not in get_query_plan(ranked_df)
    assert add_global_rank(df.limit(0), col("x"), ["id"], "rank", buckets).isEmpty()


def test_leaders_break_ties_within_tolerance_by_product_code_point_order(spark):
    scores = {"é": 40.00005, "a": 40.0, "Z": 39.99999, "A": 20.0}
    schema = "origin_city string, destination_city string, product string, score double"
    df = create_small_df(
        spark, [("A", "B", *entry) for entry in scores.items()], schema
    )
    assert values(leaders(df, "score"), "product") == ["é"]
    assert values(leaders(df, "score", tolerance=1e-4), "product") == ["Z"]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_returns_same_rows_with_and_without_broadcast(spark, how):
    skewed_df = spark.range(600).withColumn(
        "key", expr("if(id < 300, 'hot', nullif(string(id % 7), '3'))")
    )
    lookup_df = create_small_df(
        spark, [("hot", 1), ("1", 2), ("1", 3), (None, 4)], "key string, found int"
    )
    broadcast_join_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    shuffle_join_df = join_lookup(
        skewed_df, lookup_df, ["key"], how, max_broadcast_bytes=10
    )
    assert "BroadcastHashJoin" in get_query_plan(broadcast_join_df)
    assert "BroadcastHashJoin" not in get_query_plan(shuffle_join_df)
    assert_tables_equal(broadcast_join_df, skewed_df.join(lookup_df, "key", how))
    assert_tables_equal(shuffle_join_df, broadcast_join_df)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "the table")) == 3
    with pytest.raises(ValueError, match="more than"):
        collect_at_most(spark.range(4), 3, "the table")
