"""Tests for least squares, tree models, metrics and feature attributions on small DataFrames."""

import time

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor

from cargomix.models import diagnostics, tree_math
from cargomix.models.base import MODEL_NAMES, TrainingSet
from cargomix.models.ensemble import Node, TreeEnsemble
from cargomix.models.evaluation import (
    Metrics,
    select_best_model,
    compute_error_metrics,
    evaluate,
)
from cargomix.models.least_squares import LinearModel, fit_least_squares
from cargomix.models.storage import (
    load_linear_model,
)
from cargomix.models.trees import (
    BoostingResult,
    TreeTrainer,
    find_early_stopping_rounds,
)
from cargomix.settings import BoostingSettings, ForestSettings
from cargomix.small_tables import create_small_df
from tests.brute_force import shapley_values
from tests.tables import temporary_spark_conf, values

FEATURES = ("a", "b", "c", "d", "e")


def make_numeric_df(spark, **columns):
    schema = ", ".join(["id int", *(f"{name} double" for name in columns)])
    return create_small_df(
        spark, ((i, *row) for i, row in enumerate(zip(*columns.values()))), schema
    )


def collect_predictions(model, df) -> np.ndarray:
    return np.array(values(model.score(df, "prediction"), "prediction", order=["id"]))


@pytest.mark.parametrize("fit_intercept", [True, False])
def test_least_squares_drops_collinear_features(spark, fit_intercept):
    a, b, noise = np.random.default_rng(4).normal(size=(3, 300))
    b, y = b + 1e4, 5 + 2 * a - 3 * b + noise
    df = make_numeric_df(spark, a=a, zero=0 * a, b=b, both=a + 2 * b, y=y)
    with temporary_spark_conf(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    ):
        model = fit_least_squares(df, "y", ["a", "zero", "b", "both"], fit_intercept)
    expected = np.linalg.lstsq(np.column_stack([np.full(300, fit_intercept), a, b]), y)[
        0
    ]
    assert list(model.coefficients) == ["a", "b"]
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(expected)


def test_least_squares_fits_single_row_and_rejects_empty_input(spark):
    df = make_numeric_df(spark, a=[None], b=[0.1], y=[7])
    assert fit_least_squares(df, "y", ["a", "b"]) == LinearModel(("a", "b"), 7, {})
    with pytest.raises(ValueError, match="no rows"):
        fit_least_squares(df.limit(0), "y", ["a"])


@pytest.mark.parametrize(
    ("labels", "guesses", "expected"),
    [
        ([10, 20, 30, 40], [12, 18, 33, 40], (4, 2.061553, 1.75, 0.966, 10)),
        ([0], [1], (1, 1, 1, None, 1e10)),
        ([5, 5], [5, 5], (2, 0, 0, 1, 0)),
        ([5, 5], [6, 5], (2, 0.707107, 0.5, 0, 10)),
    ],
)
def test_metrics(spark, labels, guesses, expected):
    df = make_numeric_df(spark, y=labels, prediction=guesses)
    metrics = compute_error_metrics(
        df.selectExpr("*", "'m' AS model", "'s' AS split"), "y"
    )
    assert metrics.first()[2:] == pytest.approx(expected)


def test_model_selection_prefers_validation_then_test_then_train_and_breaks_ties_by_order():
    rmse_by_split = {"validation": (2, 1, 1), "test": (3, 2, 1), "train": (0, 0, 0)}
    best_models = []
    while rmse_by_split:
        metrics = [
            Metrics(model, split, 9, rmse, 0, 0, 0)
            for split in rmse_by_split
            for model, rmse in zip(MODEL_NAMES, rmse_by_split[split])
        ]
        best_models.append(select_best_model(metrics, MODEL_NAMES))
        rmse_by_split.pop(next(iter(rmse_by_split)))
    assert best_models == ["random_forest", "linear_regression", "boosted_trees"]


def generate_random_tree(rng, tree_no, depth, node_no=1, rows=5000):
    if depth == 0 or rows < 2 or (node_no > 1 and rng.random() < 0.15):
        yield Node(tree_no, node_no, True, "", 0.0, rng.normal(), rows)
        return
    left_count = int(rng.integers(1, rows))
    yield Node(
        tree_no,
        node_no,
        False,
        FEATURES[rng.integers(4)],
        float(rng.integers(4)),
        0.0,
        rows,
    )
    yield from generate_random_tree(rng, tree_no, depth - 1, 2 * node_no, left_count)
    yield from generate_random_tree(
        rng, tree_no, depth - 1, 2 * node_no + 1, rows - left_count
    )


@pytest.mark.parametrize("rows", [2, 40])
def test_tree_contributions_match_brute_force_shapley_values(spark, rows):
    rng = np.random.default_rng(5)
    nodes = [
        node
        for depth in (0, 1, 3, 7)
        for node in generate_random_tree(rng, depth, depth)
    ]
    model = TreeEnsemble(nodes, FEATURES)
    df = make_numeric_df(
        spark, **{name: rng.integers(5, size=rows).tolist() for name in FEATURES}
    )
    for row in model.explain(model.score(df.coalesce(1))).collect():
        expected = shapley_values(nodes, row.asDict())
        assert row.contributions == pytest.approx(
            [expected[name] for name in FEATURES], abs=1e-12
        )
        assert row.base_value + sum(row.contributions) == pytest.approx(
            row.prediction, abs=1e-12
        )


def make_full_tree(rng, depth):
    if depth == 0:
        return rng.normal()
    split = int(rng.integers(4)), rng.random(), rng.uniform(0.1, 0.9)
    return *split, make_full_tree(rng, depth - 1), make_full_tree(rng, depth - 1)


@pytest.mark.parametrize("depth", [1, 3, 6])
def test_tree_contributions_deduplicate_rows_with_same_split_decisions(
    depth, monkeypatch
):
    rng = np.random.default_rng(8)
    tree = make_full_tree(rng, depth)
    columns = rng.random((5, 4000))
    original_add = tree_math.add_contributions
    rule = tree_math.build_quadrature_rule(depth)
    expected = np.ones_like(columns)
    actual = np.ones_like(columns)
    for start in range(0, 4000, 100):
        original_add(
            tree,
            columns[:, start : start + 100],
            rule,
            {},
            expected[:, start : start + 100],
        )

    leaf_row_counts = []

    def spy_add(branch, rows, *args):
        if not isinstance(branch, tuple):
            leaf_row_counts.append(rows.shape[1])
        original_add(branch, rows, *args)

    monkeypatch.setattr(tree_math, "add_contributions", spy_add)
    original_add(tree, columns, rule, {}, actual)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)
    assert (actual[4] == 1).all()
    assert len(leaf_row_counts) == 2 ** depth and max(leaf_row_counts) <= 512


STUMP = [
    Node(1, 1, False, "a", 0.5, 0.0, 4),
    Node(1, 2, True, "", 0.0, 10.0, 3),
    Node(1, 3, True, "", 0.0, 30.0, 1),
]


def test_rejects_invalid_stored_models(spark):
    with pytest.raises(ValueError, match="lacks a child"):
        TreeEnsemble(STUMP[:2], ["a"])
    with pytest.raises(ValueError, match="unknown features"):
        TreeEnsemble(STUMP, ["b"])
    with pytest.raises(ValueError, match="unknown terms"):
        load_linear_model(
            create_small_df(spark, [("wind", 1.0)], "term string, coefficient double")
        )


@pytest.fixture(scope="module")
def steps(spark) -> TrainingSet:
    """Return a noisy step function of ``a`` and ``b`` that trees fit better than linear models."""
    rng = np.random.default_rng(6)
    columns = dict(zip(FEATURES, rng.integers(-4, 5, size=(5, 900)).astype(float)))
    columns["e"][:] = 1
    label = 10 * (abs(columns["a"]) > 2) + 4 * (columns["b"] > 0) + rng.normal(size=900)
    df = make_numeric_df(spark, **columns, y=label)
    keyed_df = df.selectExpr(
        "*",
        "string(id) AS product",
        "'A' AS origin_city",
        "'B' AS destination_city",
        "date '2024-01-01' AS date",
        "if(id < 600, 'train', 'validation') AS split",
    )
    return TrainingSet(keyed_df, "y", FEATURES)


@pytest.mark.parametrize(
    ("errors", "patience", "expected"),
    [
        ([5, 4, 4, 6, 1], 2, (2, 4)),
        ([5, 4, 4, 6, 1], 3, (5, 5)),
        ([1, 2, 3], None, (1, 3)),
    ],
)
def test_find_early_stopping_rounds(errors, patience, expected):
    assert find_early_stopping_rounds(errors, patience) == expected


def test_early_stopping_fits_each_round_once_and_returns_best_model(steps, monkeypatch):
    fit_calls = []
    original_fit = RandomForestRegressor.fit
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    settings = BoostingSettings(trees=60, learning_rate=1.0, max_depth=1, patience=2)
    model, curve = TreeTrainer(steps).boosted_trees(settings)
    assert len(fit_calls) == len(curve) < 60
    (best_point,) = (point for point in curve if point.is_best)
    assert 2 < best_point.round_no == len(curve) - 2
    validation_df = steps.rows("validation")
    errors = collect_predictions(model, validation_df) - values(
        validation_df, "y", order=["id"]
    )
    assert np.sqrt(np.mean(errors**2)) == pytest.approx(best_point.validation_error)


@pytest.mark.parametrize("patience", [None, 5])
def test_boosting_supports_mae_eval_metric(steps, patience):
    settings = BoostingSettings(2, eval_metric="mae", patience=patience)
    model, curve = TreeTrainer(steps).boosted_trees(settings)
    train_metrics, validation_metrics = evaluate(steps.table, "y", {"boosted": model})
    assert curve[-1][1:3] == pytest.approx(
        (patience and train_metrics.mae, validation_metrics.mae)
    )


def test_early_stopping_applies_learning_rate_to_first_tree(steps):
    curve = TreeTrainer(steps).boosted_trees(BoostingSettings(1, patience=5)).curve
    assert 0.9 <= curve[0].train_error / np.std(values(steps.rows("train"), "y")) < 1


def test_forest_is_independent_of_default_parallelism(spark, monkeypatch):
    df = spark.range(8000).selectExpr(
        "id",
        "id % 97 AS a",
        "id % 13d AS y",
        "date '2024-01-01' AS date",
        "'train' AS split",
    )
    training_set = TrainingSet(df, "y", ["a"])
    forests = []
    for parallelism in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        forests.append(
            TreeTrainer(training_set).random_forest(ForestSettings(3, max_depth=2))
        )
    assert forests[0].ensemble().nodes == forests[1].ensemble().nodes


def test_forest_is_independent_of_histogram_memory_limit(spark, monkeypatch):
    columns = dict(
        zip("abcdey", np.random.default_rng(7).integers(999, size=(6, 2000)).tolist())
    )
    df = make_numeric_df(spark, **columns)
    train_df = df.selectExpr("*", "date '2024-01-01' AS date", "'train' AS split")
    trainer = TreeTrainer(TrainingSet(train_df, "y", FEATURES))
    # With this many bins, deeper levels exceed the histogram memory limit and need multiple passes.
    settings = ForestSettings(20, max_depth=5, max_bins=800)
    low_memory_forest = trainer.random_forest(settings)
    assert low_memory_forest.model.getMaxMemoryInMB() == 8
    monkeypatch.setattr("cargomix.models.trees.FOREST_HISTOGRAM_MB", 256)
    assert (
        trainer.random_forest(settings).ensemble().nodes
        == low_memory_forest.ensemble().nodes
    )


@pytest.fixture
def running_fits(monkeypatch) -> list[int]:
    """Stub tree training and record the number of concurrent fits as each one starts."""
    active_fits = []
    concurrency_counts = []
    stump = TreeEnsemble(STUMP, ["a"])
    stump.ensemble = lambda max_depth: stump

    def fake_fit(trainer, settings):
        active_fits.append(settings)
        concurrency_counts.append(len(active_fits))
        time.sleep(0.5)
        active_fits.remove(settings)
        return stump

    monkeypatch.setattr(TreeTrainer, "random_forest", fake_fit)
    monkeypatch.setattr(
        TreeTrainer, "boosted_trees", lambda *args: BoostingResult(fake_fit(*args), [])
    )
    return concurrency_counts


def test_early_stopping_fits_without_empty_partitions(steps, monkeypatch):
    partition_counts = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, rows):
        partition_counts.append(rows.rdd.getNumPartitions())
        return original_fit(estimator, rows)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    model, curve = TreeTrainer(steps).boosted_trees(
        BoostingSettings(6, max_depth=1, patience=9)
    )
    assert partition_counts == [1] * 6
    train_metrics, validation_metrics = evaluate(steps.table, "y", {"boosted": model})
    assert curve[-1][1:3] == pytest.approx(
        (train_metrics.rmse, validation_metrics.rmse)
    )


def test_forest_tuning_runs_sequentially_on_large_training_sets(
    steps, running_fits, monkeypatch
):
    monkeypatch.setitem(steps.sizes, "train", 3_000_000)
    assert diagnostics.tune_forest(steps, depths=(1,)).count() == 2
    assert running_fits == [1, 1]


def is_scored_in_batches(model, df) -> bool:
    return (
        "ArrowEvalPython"
        in model.score(df)._jdf.queryExecution().executedPlan().toString()
    )


def test_subsampling_and_min_gain_are_passed_to_estimators(steps):
    options = {
        "max_depth": 1,
        "row_fraction": 0.5,
        "feature_fraction": 0.4,
        "min_gain": 0.25,
    }
    trainer = TreeTrainer(steps)
    boosted = trainer.boosted_trees(BoostingSettings(1, **options)).model
    for model in (
        boosted.model,
        trainer.random_forest(ForestSettings(1, **options)).model,
    ):
        assert (model.getSubsamplingRate(), model.getFeatureSubsetStrategy()) == (
            0.5,
            "0.4",
        )
        assert model.getMinInfoGain() == 0.25


def test_boosting_skips_early_stopping_without_validation_rows(steps):
    training_set = TrainingSet(steps.rows("train"), "y", FEATURES)
    curve = (
        TreeTrainer(training_set)
        .boosted_trees(BoostingSettings(3, max_depth=1, patience=1))
        .curve
    )
    assert [point[2:] for point in curve] == [
        (None, False),
        (None, False),
        (None, True),
    ]


def test_backtest_trains_only_on_prior_months(spark):
    # A single-row fit predicts the mean. The first three rows are collinear; the last is not.
    df = make_numeric_df(
        spark, a=[None, 1, 2, 3], y=[1, 3, 5, 17], weight_share=[1] * 4
    )
    dated_df = df.selectExpr(
        "*",
        "add_months(date '2024-01-01', 2 * id) AS label_date",
        "label_date AS date",
        "'test' AS split",
    )
    report_df = diagnostics.backtest(TrainingSet(dated_df, "y", ["a"]))
    actual = values(report_df, "train_rows", "rmse", "last_share_rmse")
    np.testing.assert_allclose(actual, [(1, 2, 2), (2, 0, 4), (3, 10, 16)], atol=1e-9)


def test_forest_tuning_selects_simplest_model_on_ties(steps):
    constant_label_set = TrainingSet(steps.rows("train"), "e", ["a", "b"])
    grid_df = diagnostics.tune_forest(
        constant_label_set, (2, 1), (2, 20), ForestSettings(trees=2)
    )
    assert values(grid_df.filter("is_best"), "max_depth", "min_leaf_rows") == [(1, 20)]
    assert set(values(grid_df, "train_rmse", "validation_rmse")) == {(0, None)}
