"""Tests for the end-to-end jobs, their settings and the CLI, using small synthetic extracts."""

import csv
import logging
import math
import random
from pathlib import Path

import pytest

from cargomix import cli
from cargomix.jobs.deliveries import TrendStore
from cargomix.jobs.settings_file import FileRunConfig
from cargomix.plans import inputs
from cargomix.plans.inputs import MONTHLY_RUN
from cargomix.settings import (
    BoostingSettings,
    ForecastSettings,
    ForestSettings,
    ModelSettings,
    SettingsError,
)
from cargomix.small_tables import create_small_df
from tests.tables import (
    HEADER,
    parse_date,
    make_feed_df,
    make_shipment,
    values,
    write_lines,
)

TINY_MODELS = ModelSettings(
    BoostingSettings(2, max_depth=2), ForestSettings(2, max_depth=2)
)
SETTINGS = """
market_size = 25000
trend_threshold = 0.02
scaling_method = "domain"
prediction_date = "2025-04"
boosted_trees = { trees = 2, max_depth = 2 }
random_forest = { trees = 2, max_depth = 2 }
"""
RUN_SCHEMA = (
    "run_name string, data_source string, market_size double, trend_threshold double, "
    "scaling_method string, prediction_date string, output_path string"
)


@pytest.fixture(scope="module")
def extracts(tmp_path_factory) -> str:
    """Write an extract of six routes, where product ``Pn`` has the most weight on route ``Rn``."""
    rng = random.Random(7)
    months = [f"2024-{month:02d}" for month in range(7, 13)] + ["2025-01"]
    lines = [
        f"P{product}\tR{route}\tNAN\t{month}\t{weight}\t{weight * 1.2}\t{weight * rng.randint(1, 9)}"
        for route in range(6)
        for month in months
        for product in range(6)
        for weight in [rng.randint(1000, 9000) + 30000 * (product == route)]
    ]
    folder = tmp_path_factory.mktemp("extracts")
    write_lines(
        folder / "market.csv", HEADER, *lines, "P1\tR1\tNAN\tlast week\t1\t1\t1"
    )
    return str(folder)


def published(output_dir: Path) -> list[dict]:
    part_files = sorted(output_dir.glob("part-*.csv"))
    return [
        row
        for file in part_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def command(*args) -> int:
    return cli.main([str(arg) for arg in args])


def test_run_command_uses_settings_file_and_overwrites_on_rerun(
    spark, extracts, tmp_path
):
    settings_file = tmp_path / "run.toml"
    output = tmp_path / "out"
    uri_source = f'input_uri = "{Path(extracts).as_uri()}"\npublish = "all_products"'
    for source, expected_count in (
        (uri_source, 36),
        (f'data_source = "Local"\ninput_path = "{extracts}"', 6),
    ):
        settings_file.write_text(f'{source}\noutput_path = "{output}"{SETTINGS}')
        assert command("run", settings_file) == 0
        count_rows = (
            row
            for row in published(output / "report")
            if row["measure"] == "forecast_rows"
        )
        assert sum(float(row["value"]) for row in count_rows) == expected_count
        assert len(published(output / "forecast")) == expected_count


@pytest.mark.parametrize(
    "places",
    [
        'input_uri = "in"',
        'input_path = "in"\noutput_path = "out"',
        'input_uri = "in"\noutput_path = "out"\ndata_source = "tape"',
        'input_uri = "in"\noutput_path = "out"\npublish = "losers"',
        "no setting at all",
    ],
)
def test_rejects_settings_file_with_invalid_io_config(spark, tmp_path, places):
    (tmp_path / "run.toml").write_text(places + SETTINGS)
    with pytest.raises(SettingsError):
        FileRunConfig.load(spark, str(tmp_path / "run.toml"))
    assert command("run", tmp_path / "run.toml") == 1


def test_next_month_command_flags_leader_per_route(spark, extracts, tmp_path):
    (tmp_path / "run.toml").write_text(SETTINGS)
    path_args = "--input", extracts, "--output", tmp_path / "out"
    assert command("next-month", "--settings", tmp_path / "run.toml", *path_args) == 0
    leaders = [
        row["product"]
        for row in published(tmp_path / "out")
        if row["is_leader"] == "true"
    ]
    assert leaders == [f"P{n}" for n in range(6)]


def test_score_command_uses_model_saved_by_train(spark, extracts, tmp_path):
    (tmp_path / "run.toml").write_text(SETTINGS)
    common_args = (
        "--input",
        extracts,
        "--settings",
        tmp_path / "run.toml",
        "--model",
        tmp_path / "model",
    )
    assert command("train", *common_args) == 0
    assert command("score", *common_args, "--output", tmp_path / "out") == 0
    rows = published(tmp_path / "out")
    assert len(rows) == 36 and {row["date"] for row in rows} == {"2025-02"}
    high_share_keys = {
        (row["origin_city"], row["product"])
        for row in rows
        if float(row["pred_share"]) > 35
    }
    assert high_share_keys == {(f"R{n}", f"P{n}") for n in range(6)}


def test_validate_command_fails_on_malformed_file(spark, extracts):
    assert command("validate", "--input", extracts) == 1


def test_table_commands(spark, folder, tmp_path):
    table_path = tmp_path / "shipments.parquet"
    make_feed_df(spark, [make_shipment("A", "A-B", "2024-01", 300)]).write.parquet(
        str(table_path)
    )
    common_args = "--input", table_path, "--market-size", 100
    assert (
        command(
            "deliver", *common_args, "--name", "january", "--store", tmp_path / "batch"
        )
        == 0
    )
    assert command("stream", *common_args, "--store", tmp_path / "stream") == 0
    assert (
        command(
            "query",
            "panel.monthly_rollup",
            "--input",
            tmp_path,
            "--save",
            tmp_path / "q",
        )
        == 0
    )
    store_dfs = (TrendStore(folder / name).read() for name in ("batch", "stream"))
    for result_df in (*store_dfs, spark.read.parquet(str(tmp_path / "q"))):
        assert values(result_df, "benchmark_actual_weight") == [300]
    with pytest.raises(SystemExit):
        command("query", "panel.nothing", "--input", tmp_path)


def test_runs_command_uses_given_input_and_output_paths(spark, extracts, tmp_path):
    (tmp_path / "run.toml").write_text(SETTINGS)
    run_row = "r", "local", 25000.0, 0.02, None, "2025-02", "leaders"
    create_small_df(spark, [run_row], RUN_SCHEMA).write.parquet(str(tmp_path / "runs"))
    path_args = (
        "--input",
        extracts,
        "--output",
        tmp_path,
        "--learners",
        tmp_path / "run.toml",
    )
    assert command("runs", tmp_path / "runs", *path_args) == 0
    assert len(published(tmp_path / "leaders" / "run_name=r")) == 6


@pytest.mark.parametrize(
    "mistake",
    [
        {"market_size": None},
        {"market_size": "25000"},
        {"trend_threshold": -0.01},
        {"prediction_date": "2025-13"},
        {"prediction_date": "2025-2"},
        {"prediction_date": "2025-02\n"},
        {"growth_basis": "weeks"},
        {"train_end": "2025-06-30"},
        {"boosted_trees": {"leaves": 31}},
        {"boosted_trees": {"eval_metric": "auc"}},
        {"boosted_trees": {"row_fraction": 0}},
        {"boosted_trees": {"learning_rate": "fast"}},
        {"random_forest": {"trees": 0}},
        {"random_forest": {"min_gain": -1}},
    ],
)
def test_rejects_invalid_settings(mistake):
    valid_settings = {
        "market_size": 0,
        "trend_threshold": 0.02,
        "prediction_date": "2025-02",
    }
    assert ForecastSettings.from_mapping(valid_settings).target_month == parse_date(
        "2025-02"
    )
    with pytest.raises(SettingsError):
        ForecastSettings.from_mapping(valid_settings | mistake)


def test_example_settings_match_monthly_run():
    assert (
        cli.load_settings(Path(__file__).parent.parent / "settings.example.toml")
        == MONTHLY_RUN
    )
