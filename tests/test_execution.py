"""Tests for query plan and scratch storage properties that matter on a large cluster."""

import re
import zipfile
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles

from cargomix.plans import features, files, panel, reports, stored_models
from cargomix.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    distribute_library,
)
from tests.tables import get_query_plan, temporary_spark_conf


@pytest.mark.parametrize(
    "query",
    [
        panel.share_trend_panel,
        panel.calendar_filled_trends,
        features.competition_features,
        features.route_features,
        features.route_growth_six_months,
    ],
)
def test_window_queries_shuffle_once_for_rollup_and_once_by_route(
    spark, data_dir, query
):
    plan = get_query_plan(query(spark, data_dir))
    assert plan.count("hashpartitioning") == 2
    assert "partial_sum" in plan
    for forbidden in ("SinglePartition", "Python", "Join", "remarks", "received_at"):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "query", [features.domain_scaled_panel, stored_models.score_stored_models]
)
def test_wide_feature_table_is_not_reshuffled(spark, data_dir, query):
    assert "hashpartitioning" not in get_query_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query", [features.domain_scaled_panel, features.model_input_table]
)
def test_wide_projection_codegen_stays_within_jit_method_size_limit(
    spark, data_dir, query
):
    """Generated methods over 8000 bytes are not JIT-compiled and run about four times slower."""
    df = query(spark, data_dir)
    with temporary_spark_conf(spark, "spark.sql.adaptive.enabled", "false"):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
    assert max(map(int, method_sizes)) <= 8000


def test_future_frame_materializes_about_one_month_and_prunes_partitions(
    spark, data_dir
):
    future_df = features.future_frame(spark, data_dir)
    assert re.search(
        r"PartitionFilters: .*date#\d+ = 2025-01-01", get_query_plan(future_df)
    )
    partition_files = [file for file in future_df.inputFiles() if "date=" in file]
    latest_month_files = [file for file in partition_files if "date=2025-01-01" in file]
    assert spark.read.parquet(*latest_month_files).count() == future_df.count()
    assert spark.read.parquet(*partition_files).count() < 2 * future_df.count()


def test_service_gaps_avoids_cross_join(spark, data_dir):
    plan = get_query_plan(reports.service_gaps(spark, data_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_each_line_is_split_once(spark, data_dir):
    assert (
        get_query_plan(files.read_market_files(spark, data_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_materialize_writes_to_shared_folder(spark):
    shared_path = get_shared_folder(spark).uri().removeprefix("file:")
    assert all(
        shared_path in file for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark, "test")
        assert scoped_folder.exists()
    assert unscoped_folder.exists() and not scoped_folder.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_library_is_distributed_to_executors_once(spark):
    with scratch_scope():
        distribute_library(spark)
    distribute_library(spark)
    (name,) = (name for name in get_shared_folder(spark).names() if "-library-" in name)
    with zipfile.ZipFile(SparkFiles.get(f"{name}.zip")) as archive:
        assert "cargomix/sources/folders.py" in archive.namelist()
