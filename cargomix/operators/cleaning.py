"""Shipment validation and aggregation to one row per product, route and month."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, count, expr, to_date, when

from cargomix.columns import (
    ACTUAL_WEIGHT,
    CHARGEABLE_WEIGHT,
    MARKET_COLUMNS,
    MEASURES,
    PANEL_KEY,
    REVENUE,
    ROUTE_KEY,
    require_columns,
)
from cargomix.functions.months import date_literal, month_start
from cargomix.functions.numbers import sum_money, total

MAX_CITY_CODE_LENGTH = 3


def has_complete_key() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in PANEL_KEY))


def has_short_codes() -> Column:
    return expr(
        " AND ".join(f"length({name}) <= {MAX_CITY_CODE_LENGTH}" for name in ROUTE_KEY)
    )


def rejection_reason() -> Column:
    """Return the reason a shipment is rejected, or null if it is valid."""
    return when(~has_complete_key(), "missing_key").when(
        ~has_short_codes(), "long_code"
    )


def filter_valid_shipments(
    shipments: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Keep rows with a product, a date and two city codes of at most three characters.

    Strings are not trimmed or case-folded. ``date`` may be a date, a timestamp, or a string in
    ISO format or ``date_format``.
    """
    require_columns(shipments, MARKET_COLUMNS, "the shipment table")
    parsed_df = shipments.withColumn("date", to_date("date", date_format))
    return parsed_df.filter(has_complete_key() & has_short_codes())


def filter_by_month(shipments: DataFrame, month: dt.date) -> DataFrame:
    """Filter shipments to one month, using a date range to allow predicate pushdown."""
    first_day = month_start(date_literal(month))
    date = col("date")
    return shipments.filter((date >= first_day) & (date < add_months(first_day, 1)))


def nan_to_null(df: DataFrame, columns: Iterable[str] = MEASURES) -> DataFrame:
    """Replace NaN with null in ``columns``, skipping any that are not float or double."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    return df.withColumns(
        {name: expr(f"nanvl(`{name}`, NULL)") for name in columns if name in float_cols}
    )


def clean(shipments: DataFrame, date_format: str | None = None) -> DataFrame:
    """Keep valid shipments, truncate dates to the month and replace NaN with null.

    Duplicates are not removed.
    """
    return nan_to_null(filter_valid_shipments(shipments, date_format)).withColumn(
        "date", month_start()
    )


def measure_sum_exprs() -> list[Column]:
    """Return sums of the three measures, keeping their names. Also works on pre-aggregated data."""
    return [
        total(ACTUAL_WEIGHT).alias(ACTUAL_WEIGHT),
        total(CHARGEABLE_WEIGHT).alias(CHARGEABLE_WEIGHT),
        sum_money(REVENUE).alias(REVENUE),
    ]


def roll_up(
    shipments: DataFrame,
    *extra_aggs: Column,
    per: tuple[str, ...] = (),
    date_format: str | None = None,
) -> DataFrame:
    """Sum and count valid shipments by product, route, month and the columns in ``per``.

    ``extra_aggs`` are additional aggregate expressions. This is the only step in building the
    panel that reads individual shipments. Partial aggregation before the shuffle prevents skew
    from high-volume routes. Streaming DataFrames are also supported.
    """
    return (
        filter_valid_shipments(shipments, date_format)
        .groupBy("product", *ROUTE_KEY, month_start().alias("date"), *per)
        .agg(*measure_sum_exprs(), count("*").alias("shipment_rows"), *extra_aggs)
    )
