"""Test helpers for building small DataFrames and comparing results."""

import datetime as dt
import io
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cargomix.columns import MARKET_COLUMNS
from cargomix.small_tables import create_small_df
from cargomix.streaming.runner import FEED_SCHEMA

HEADER = "\t".join(MARKET_COLUMNS)


def parse_date(text: str) -> dt.date:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM``, defaulting to the first day of the month."""
    return dt.date.fromisoformat(text if len(text) > 7 else f"{text}-01")


def make_shipment(
    product,
    route,
    date,
    actual_kg,
    chargeable_kg=None,
    revenue=None,
    number=0,
    received=None,
):
    """Build one shipment feed row. ``route`` is a pair of cities or a string like ``"AMS-JFK"``."""
    cities = route.split("-") if isinstance(route, str) else route
    return (
        number,
        product,
        *cities,
        parse_date(date) if date else None,
        None if actual_kg is None else float(actual_kg),
        None if chargeable_kg is None else float(chargeable_kg),
        None if revenue is None else Decimal(str(revenue)),
        dt.datetime.fromisoformat(received or "2025-01-01"),
    )


def make_feed_df(spark, rows) -> DataFrame:
    return create_small_df(spark, rows, FEED_SCHEMA)


def values(df: DataFrame, *columns: str, order=()) -> list:
    """Collect ``columns`` as tuples (scalars for one column), sorted by ``order`` or by value."""
    rows = df.orderBy(*(order or columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def temporary_spark_conf(spark, key: str, value: str):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so rounding errors cannot reorder uniquely keyed rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_tables_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
