"""Test stored tables with repeated, interrupted and out-of-order deliveries and revisions."""

import datetime as dt
import random
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from cargomix.columns import ACTUAL_WEIGHT
from cargomix.jobs.deliveries import TrendStore
from cargomix.operators.cleaning import roll_up
from cargomix.operators.revisions import apply_revisions
from cargomix.operators.shares import build_trend_panel
from cargomix.plans import inputs, updates
from cargomix.small_tables import create_small_df
from cargomix.sources import keyed_table
from cargomix.sources.keyed_table import KeyedTable
from cargomix.streaming.runner import SHIPMENT_FIELDS
from tests.tables import (
    assert_tables_equal,
    parse_date,
    make_feed_df,
    get_query_plan,
    make_shipment,
    values,
)

SCHEMA = "name string, size int"


def sizes(spark, **size_by_name):
    return create_small_df(spark, size_by_name.items(), SCHEMA)


def content(rows) -> dict:
    return dict(rows.collect())


@pytest.fixture
def table(folder):
    return KeyedTable(folder, SCHEMA, ["name"])


def test_upsert_is_idempotent_and_earlier_versions_stay_readable(spark, table):
    assert table.is_new() and table.read().isEmpty()
    table.upsert("2024/01 [a]", sizes(spark, a=1, b=1))
    table.upsert("second", sizes(spark, b=2, c=None))
    table.upsert("2024/01 [a]", sizes(spark, a=9))
    assert content(table.read()) == {"a": 1, "b": 2, "c": None}
    assert content(table.read(before="second")) == {"a": 1, "b": 1}


def test_partial_replace_writes_only_changed_rows(spark, table):
    table.replace("first", sizes(spark, a=1, b=1, c=1, d=1))
    keys_df = sizes(spark, a=0, b=0, c=0, e=0).select("name")
    table.replace("second", sizes(spark, a=1, b=2, e=3), old=table.read(keys_df))
    assert content(table.read()) == {"a": 1, "b": 2, "d": 1, "e": 3}
    changes = values(table.changed_by("second"), "name", "is_deleted")
    assert changes == [("b", False), ("c", True), ("e", False)]


def test_uncommitted_update_is_ignored_and_can_be_retried(spark, table, tmp_path):
    table.upsert("first", sizes(spark, a=1))
    table.upsert("second", sizes(spark, a=2, b=2))
    next(tmp_path.glob("*second/_SUCCESS")).unlink()
    table = KeyedTable(table.folder, SCHEMA, ["name"])
    assert content(table.read()) == {"a": 1}
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            "second",
            spark.range(1).select(
                lit("a").alias("name"), raise_error("stop").alias("size")
            ),
        )
    assert content(table.read()) == {"a": 1}
    table.upsert("second", sizes(spark, a=3))
    assert content(table.read()) == {"a": 3}


def test_snapshots_bound_read_amplification(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "UPDATES_PER_SNAPSHOT", 2)
    for index, name in enumerate("abcdef"):
        table.upsert(name, sizes(spark, latest=index, **{name: index}).coalesce(1))
    assert content(table.read()) == dict(zip("abcdef", range(6)), latest=5)
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) <= 2


def get_partition_months(files) -> set[str]:
    return {
        month for file in files for month in re.findall(r"/date=(\d+-\d+)", str(file))
    }


def test_compaction_rewrites_only_frequently_updated_months(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "UPDATES_PER_SNAPSHOT", 2)
    schema = "date date, size int"
    table = KeyedTable(folder, schema, ["date"])
    for size, month in enumerate(["2024-01", "2024-02", "2024-02", "2024-02"]):
        table.upsert(
            str(size), create_small_df(spark, [(parse_date(month), size)], schema)
        )
    assert content(table.read()) == {parse_date("2024-01"): 0, parse_date("2024-02"): 3}
    assert get_partition_months(tmp_path.glob("*-months-*/*")) == {"2024-02"}
    february_df = table.read(months=[parse_date("2024-02")])
    assert len(february_df.inputFiles()) == 1
    assert re.search(
        r"PartitionFilters: .*date#\d+ = 2024-02-01", get_query_plan(february_df)
    )


HISTORICAL_SHIPMENTS = [
    make_shipment("A", "UP-X", "2024-01", 20000, revenue=0.1),
    make_shipment("A", "UP-X", "2024-02", 30000),
    make_shipment("A", "OUT-X", "2024-01", 26000),
    make_shipment("A", "OLD-X", "2024-01", 26000),
    make_shipment("A", "PAY-X", "2024-01", 26000),
]
LATE_SHIPMENTS = [
    make_shipment("A", "UP-X", "2024-01", 10000, revenue=0.2),
    make_shipment("A", "OUT-X", "2024-01", -1000),
    make_shipment("A", "PAY-X", "2024-01", None, revenue=5),
    make_shipment("B", "NEW-X", "2024-03", 1),
]


def test_late_rows_restate_stored_panel_after_interrupted_run(spark, folder):
    store = TrendStore(folder)
    store.apply("history", make_feed_df(spark, HISTORICAL_SHIPMENTS))
    # Simulate a run interrupted between the rollup and panel writes, then rerun it in full twice.
    store.rollup.merge("late", make_feed_df(spark, LATE_SHIPMENTS))
    for _ in range(2):
        TrendStore(folder).apply("late", make_feed_df(spark, LATE_SHIPMENTS))

    full_df = make_feed_df(spark, HISTORICAL_SHIPMENTS + LATE_SHIPMENTS)
    assert_tables_equal(store.rollup.read(), roll_up(full_df), tolerance=0)
    assert_tables_equal(
        store.read().drop("is_market_leader"), build_trend_panel(full_df), tolerance=0
    )
    assert values(
        store.change_log("late"),
        "origin_city",
        "date",
        "change",
        "old_trend",
        "new_trend",
    ) == [
        ("OUT", parse_date("2024-01"), "deleted", "new", None),
        ("UP", parse_date("2024-01"), "inserted", None, "new"),
        ("UP", parse_date("2024-02"), "updated", "new", "stable"),
    ]
    changes = values(
        store.rollup.with_changes("late"), "change", order=["origin_city", "date"]
    )
    assert changes == [
        "inserted",
        "unchanged",
        "updated",
        "updated",
        "updated",
        "unchanged",
    ]


def test_delivery_prunes_partitions_before_its_earliest_month(
    spark, folder, monkeypatch
):
    history = [
        make_shipment("A", "A-B", f"2024-0{month}", 30000 + month)
        for month in (1, 2, 3, 5)
    ]
    history += [
        make_shipment("B", "A-B", "2024-01", 9000),
        make_shipment("B", "A-B", "2024-02", 0),
    ]
    june_shipments = [
        make_shipment(product, "A-B", "2024-06", 20000) for product in "AB"
    ]
    store = TrendStore(folder)
    scanned_files = []
    original_scan = KeyedTable._scan
    store.apply("history", make_feed_df(spark, history))

    def scan_spy(table, parts):
        scanned_files.extend((df := original_scan(table, parts)).inputFiles())
        return df

    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    store.apply("june", make_feed_df(spark, june_shipments))
    assert min(get_partition_months(scanned_files)) == "2024-06"
    expected_df = build_trend_panel(make_feed_df(spark, history + june_shipments))
    assert_tables_equal(store.read().drop("is_market_leader"), expected_df, tolerance=0)


def test_deliveries_with_gaps_and_credit_notes_match_full_recomputation(spark, folder):
    rng = random.Random(4)
    store = TrendStore(folder, market_size=5)
    all_shipments = []
    for delivery_id in range(4):
        shipments = [
            make_shipment(
                rng.choice("ABC"),
                f"{route}-X",
                f"2024-0{month}",
                rng.choice((-9, 0, 4, 9)),
            )
            for route in range(40)
            for month in rng.choices(range(rng.randint(1, 9), 10), k=rng.randint(0, 12))
        ]
        all_shipments += shipments
        store.apply(str(delivery_id), make_feed_df(spark, shipments))
    store.apply("nothing", make_feed_df(spark, []))
    expected_df = build_trend_panel(make_feed_df(spark, all_shipments), market_size=5)
    assert_tables_equal(store.read().drop("is_market_leader"), expected_df, tolerance=0)


def test_revised_history_preserves_all_columns(spark, data_dir, tmp_path):
    updates.apply_shipment_revisions(spark, data_dir, str(tmp_path / "revised"))
    output_df = spark.read.parquet(str(tmp_path / "revised"))
    assert output_df.columns == [
        *inputs.shipments(spark, data_dir).columns,
        "is_revised",
    ]


def test_latest_revision_replaces_all_rows_of_its_shipment(spark):
    def make_revision(revision_id, shipment_id, hour, weight_kg):
        row = make_shipment("A", "A-B", "2024-01", weight_kg, number=shipment_id)[:-1]
        return revision_id, dt.datetime(2025, 1, 1, hour), weight_kg is None, *row

    history_df = make_feed_df(
        spark,
        [make_shipment("A", "A-B", "2024-01", 1, number=n) for n in (1, 1, 2, 3, 4, 4)],
    )
    revisions_df = create_small_df(
        spark,
        [
            *[
                make_revision(9, 1, 8, 10),
                make_revision(5, 1, 9, 11),
                make_revision(6, 1, 9, 12),
            ]
            * 2,
            *[make_revision(7, 2, 8, 20), make_revision(8, 2, 9, None)],
            *[make_revision(1, 3, 8, None), make_revision(2, 3, 9, 30)],
            make_revision(3, 5, 8, 50),
        ],
        f"revision_id long, revised_at timestamp_ntz, is_cancelled boolean, {SHIPMENT_FIELDS}",
    )
    revised_df = apply_revisions(history_df, revisions_df)
    assert values(revised_df, "shipment_id", ACTUAL_WEIGHT) == [
        (1, 12),
        (3, 30),
        (4, 1),
        (4, 1),
        (5, 50),
    ]
    assert_tables_equal(apply_revisions(revised_df, revisions_df), revised_df)
