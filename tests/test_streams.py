"""Tests for streaming correctness after each micro-batch and after batch replay on restart."""

import datetime as dt
import math
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from cargomix.columns import ACTUAL_WEIGHT
from cargomix.models.least_squares import LinearModel
from cargomix.operators.shares import build_trend_panel
from cargomix.streaming.alerts import MarketSizeAlertStream
from cargomix.streaming.extracts import ExtractStream
from cargomix.streaming.landing import LandingStream
from cargomix.streaming.panels import ForecastStream, TrendStream
from cargomix.streaming.runner import read_feed
from cargomix.streaming.totals import MonthCloseStream, RollupStream
from cargomix.workspace import get_shared_folder
from tests.tables import (
    HEADER,
    assert_tables_equal,
    parse_date,
    make_feed_df,
    make_shipment,
    values,
    write_lines,
)


def remove_last_commit(root: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash before Spark commits the batch."""
    for commits_dir in root.glob("job/checkpoint*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands rows, runs the streams and replays the batch as after a crash."""

    def ingest_and_replay(rows, *start_fns):
        landing = str(tmp_path / "landing")
        make_feed_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        for is_replay in (False, True):
            if is_replay:
                remove_last_commit(tmp_path)
            for start_fn in start_fns:
                start_fn(read_feed(spark, landing)).awaitTermination()

    return ingest_and_replay


def test_rollup_counts_rows_exactly_once_including_late_data(deliver, folder):
    job = RollupStream(folder / "job")
    deliver(
        [make_shipment("A", "A-B", "2024-01-09", 5, received="2026-06-01")] * 2,
        job.start,
    )
    deliver(
        [make_shipment("A", "A-B", "2024-01-01", math.nan, received="2024-01-02")],
        job.start,
    )
    totals = values(job.read(), ACTUAL_WEIGHT, "shipment_rows", "last_received_at")
    assert totals == [(10, 3, dt.datetime(2026, 6, 1))]


def backdate_files(*files: Path) -> None:
    a_month_ago = time.time() - 30 * 24 * 3600
    for file in files:
        os.utime(file, (a_month_ago, a_month_ago))


def test_files_are_ingested_regardless_of_modification_time(spark, folder, tmp_path):
    job = RollupStream(folder / "job")
    landing = tmp_path / "landing"
    for name in ("fresh", "archived"):
        make_feed_df(spark, [make_shipment("A", "A-B", "2024-01", 5)]).write.parquet(
            str(landing / name)
        )
        backdate_files(*landing.glob("archived/*"))
        job.start(read_feed(spark, str(landing))).awaitTermination()
    assert values(job.read(), ACTUAL_WEIGHT, "shipment_rows") == [(10, 2)]


def test_batch_size_limit_defers_files_without_data_loss(spark, folder):
    job = RollupStream(folder / "job")
    landing = (folder / "landing").path
    make_feed_df(spark, [make_shipment("A", "A-B", "2024-01", 5)] * 2).write.parquet(
        landing
    )
    query = job.start(read_feed(spark, landing, batch_bytes=1))
    query.awaitTermination()
    assert query.lastProgress.batchId > 0 and values(job.read(), "shipment_rows") == [2]


def test_rejects_new_checkpoint_for_existing_tables(deliver, folder, tmp_path):
    job = RollupStream(folder / "job")
    deliver([make_shipment("A", "A-B", "2024-01", 5)], job.start)
    (tmp_path / "job" / "checkpoint").rename(tmp_path / "lost")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver([make_shipment("A", "A-B", "2024-01", 7)], job.start)
    assert values(job.read(), ACTUAL_WEIGHT) == [5]


def test_running_stream_ingests_new_files_without_leaking_temp_files_or_conf(
    spark, folder
):
    landing = (folder / "landing").create()
    job = TrendStream(folder / "job")
    initial_conf = spark.conf.getAll
    initial_temp_files = get_shared_folder(spark).names()
    query = job.start(read_feed(spark, landing.path), every="100 milliseconds")
    try:
        for expected in (30000, 60000):
            batch_df = make_feed_df(
                spark, [make_shipment("A", "A-B", "2024-01", 30000)]
            )
            batch_df.write.mode("append").parquet(landing.path)
            query.processAllAvailable()
            assert values(job.read(), "total_weight") == [expected]
    finally:
        query.stop()
    assert (spark.conf.getAll, get_shared_folder(spark).names()) == (
        initial_conf,
        initial_temp_files,
    )


def test_streaming_panel_adds_and_removes_markets_crossing_size_threshold(
    spark, deliver, folder
):
    batches = [
        [
            make_shipment("A", "A-B", "2024-02", 30000),
            make_shipment("A", "A-B", "2024-01", 20000),
        ],
        [make_shipment("B", "A-B", "2024-01", 20000)],
        [make_shipment("A", "A-B", "2024-01", -15000)],
    ]
    job = TrendStream(folder / "job")
    ingested_rows = []
    for batch, expected_leader_count in zip(batches, (1, 3, 1)):
        deliver(batch, job.start)
        ingested_rows += batch
        assert_tables_equal(
            job.read().drop("is_market_leader"),
            build_trend_panel(make_feed_df(spark, ingested_rows)),
        )
        assert sum(values(job.read(), "is_market_leader")) == expected_leader_count


def test_batch_failing_between_table_writes_completes_on_restart(
    deliver, folder, monkeypatch
):
    failing_job = TrendStream(folder / "job")
    monkeypatch.setattr(failing_job.store, "restate", lambda update: 1 / 0)
    with pytest.raises(StreamingQueryException):
        deliver(
            [
                make_shipment("A", "A-B", "2024-01", 30000),
                make_shipment("A", "C-D", "2024-01", 30000),
            ],
            failing_job.start,
        )
    job = TrendStream(folder / "job")
    deliver([make_shipment("A", "A-B", "2024-01", 1)], job.start)
    assert values(job.read(), "total_weight") == [30000, 30001]


def test_landing_deduplicates_valid_rows_and_quarantines_invalid_rows(deliver, folder):
    job = LandingStream(folder / "job")
    original_row = make_shipment("A", "A-B", "2024-01-05", None, number=1)
    invalid_row = make_shipment("A", "LONG-B", "2024-01-05", 1)
    deliver([original_row, original_row, invalid_row], job.start, job.start_quarantine)
    duplicate_row = make_shipment(
        "A", "A-B", "2024-01-05", math.nan, number=1, received="2030-01-01"
    )
    next_day_row = make_shipment("A", "A-B", "2024-01-06", None, number=1)
    deliver([duplicate_row, next_day_row, invalid_row], job.start, job.start_quarantine)
    assert values(job.read(), "date") == [
        parse_date("2024-01-05"),
        parse_date("2024-01-06"),
    ]
    assert values(job.read_quarantine(), "reason") == ["long_code"] * 2


def test_month_closes_at_start_of_eleventh_day_of_next_month(deliver, folder):
    job = MonthCloseStream(folder / "job")
    arrivals = {"2024-02-10 23:59:59.999999": 25000, "2024-02-11": 1}
    rows = [
        make_shipment("A", "A-B", "2024-01-31", kg, received=received_at)
        for received_at, kg in arrivals.items()
    ]
    deliver(rows, job.start)
    assert values(job.read(), *job.read().columns[3:]) == [
        (1, 1, 25000, 1, False, True)
    ]


def test_alert_fires_once_at_first_threshold_crossing(deliver, folder):
    def make_event(route, received_time, weight):
        return make_shipment(
            "A", route, "2024-01", weight, received=f"2024-02-01 {received_time}"
        )

    job = MarketSizeAlertStream(folder / "job", market_size=10)
    spike_events = [
        make_event("A-B", "08:00:01", 11),
        make_event("A-B", "08:00:02", -11),
    ]
    simultaneous_events = [
        make_event("C-D", "08:00:01", 20),
        make_event("C-D", "08:00:01", -10),
    ]
    deliver(spike_events + simultaneous_events, job.start)
    later_events = [
        make_event("C-D", "09:00", None),
        make_event("C-D", "09:30", 0.5),
        make_event("C-D", "09:45", 5),
    ]
    deliver([make_event("A-B", "09:00", 50), *later_events], job.start)
    assert values(
        job.read(), "origin_city", "qualified_at", "weight_then", "rows_then"
    ) == [
        ("A", dt.datetime(2024, 2, 1, 8, 0, 1), 11, 1),
        ("C", dt.datetime(2024, 2, 1, 9, 30), 10.5, 4),
    ]


def test_forecast_advances_with_latest_month(deliver, folder):
    job = ForecastStream(
        folder / "job", LinearModel(("product_rank",), 0.0, {"product_rank": -1.0})
    )
    deliver([make_shipment("A", "A-B", "2024-01", 30000)], job.start)
    assert values(job.read(), "origin_city", "date") == [("A", parse_date("2024-02"))]
    deliver(
        [
            make_shipment("A", "C-D", "2024-02", 1),
            make_shipment("B", "C-D", "2024-02", 30000),
        ],
        job.start,
    )
    assert values(job.read(), "origin_city", "product", "date") == [
        ("C", "B", parse_date("2024-03"))
    ]


def test_extracts_are_ingested_exactly_once(folder, tmp_path):
    job = ExtractStream(folder / "job")
    landing = tmp_path / "landing"
    for name, expected in (("first", []), ("second", [(40000, 2)])):
        # The last line is intentionally malformed.
        write_lines(
            landing / name, HEADER, *["A\tA\tB\t2024-01\t10000"] * 2, "A\tA\tB\tsoon"
        )
        job.start(str(landing)).awaitTermination()
        remove_last_commit(tmp_path)
        job.start(str(landing)).awaitTermination()
        assert values(job.read(), "total_weight", "files") == expected
    assert values(job.read_quarantine(), "reason") == ["bad_date"] * 2


def test_ingests_late_extract_part_with_old_mtime_and_special_characters_in_name(
    folder, tmp_path
):
    job = ExtractStream(folder / "job", file_id=lit("one"))
    landing = tmp_path / "landing"
    for name, products in (("fresh", "AA"), ("old [50%] {é}*", "AB")):
        write_lines(
            landing / name,
            HEADER,
            *(f"{product}\tA\tB\t2024-01\t10000" for product in products),
        )
        backdate_files(*landing.glob("old*"))
        job.start(str(landing)).awaitTermination()
    assert values(job.read(), "product", "weight_share", "files") == [
        ("A", 0.75, 1),
        ("B", 0.25, 1),
    ]
