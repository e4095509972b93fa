"""Tests for reading extracts and writing results. All malformed lines are synthetic."""

import csv
import gzip
import io
import random
import zlib

import pytest
from pyspark.errors import SparkRuntimeException
from cargomix.operators.cleaning import roll_up
from cargomix.small_tables import create_small_df
from cargomix.sources.folders import Folder
from cargomix.sources.outputs import read_csv, write_csv, write_csv_tables
from tests.tables import (
    assert_tables_equal,
    values,
    write_lines,
)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        "",
        None,
        " a ",
        "a,b",
        '55" Up',
        '""',
        "back\\slash\\",
        "NAN",
        "null",
        "特急便",
        "#1",
        "a\nb",
    ]
    numbers = [0.1 + 0.2, None, 1e-300, 1e22]
    df = create_small_df(
        spark, zip(texts, numbers * 3, range(12)), "text string, x double, id int"
    )
    write_csv(df, str(tmp_path))
    assert_tables_equal(read_csv(spark, str(tmp_path), df.schema), df, tolerance=0)


def test_rerun_overwrites_partial_output_of_interrupted_run(spark, tmp_path):
    write_lines(tmp_path / "part-cargomix-00007-stale.csv", "id", "99")
    write_lines(tmp_path / "_temporary" / "0" / "part-00001.csv", "id", "98")
    write_csv(spark.range(5).repartition(3), str(tmp_path), order_by=("id",))
    part_files = sorted(tmp_path.rglob("part-*.csv"))
    assert [
        line for file in part_files for line in file.read_text().split()[1:]
    ] == list("01234")
    assert (tmp_path / "_SUCCESS").exists()


def test_failed_write_preserves_all_previous_outputs(spark, tmp_path):
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    write_csv_tables({first_path: spark.range(1), second_path: spark.range(1)})
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
    with pytest.raises(SparkRuntimeException):
        write_csv_tables({first_path: spark.range(9), second_path: failing_df})
    assert [
        values(read_csv(spark, path, "id long"), "id")
        for path in (first_path, second_path)
    ] == [[0], [0]]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["first", "second"]


def test_failed_swap_rolls_back_to_previous_output(spark, tmp_path, monkeypatch):
    output = str(tmp_path / "out")
    original_move = Folder.move_to
    write_csv(spark.range(1), output)

    def fail_on_staging_move(source: Folder, target: Folder) -> None:
        if "replaced" not in source.path + target.path:
            raise OSError("the store is down")
        original_move(source, target)

    monkeypatch.setattr(Folder, "move_to", fail_on_staging_move)
    with pytest.raises(OSError, match="down"):
        write_csv(spark.range(9), output)
    assert values(read_csv(spark, output, "id long"), "id") == [0]


@pytest.mark.parametrize("target", [".", "part-00000.csv"])
def test_write_does_not_overwrite_files_from_other_writers(spark, tmp_path, target):
    write_lines(tmp_path / "part-00000.csv", "keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "part-00000.csv").read_text() == "keep me\n"
