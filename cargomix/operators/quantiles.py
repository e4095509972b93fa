"""Exact quantiles for groups that are too large for a single task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
instead tracks each target rank with a bracket: a value range known to contain it. Each pass builds
a histogram using map-side aggregation and narrows every bracket to the bin containing its rank.
On realistic data, all brackets converge in two or three passes. Only histogram bins are sorted,
never the input rows.
"""

import math
from collections.abc import Hashable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, percentile

from cargomix.functions.months import MAX_MONTHS
from cargomix.small_tables import collect_at_most, create_small_df

# The first pass uses log-scale bins, which need no known range and are robust to outliers.
BINS_PER_LOG_UNIT = 64
# Later passes split each bracket into this many equal-width bins.
NUM_BINS = 1 << 14
MAX_GROUPS = MAX_MONTHS
# Inputs with up to this many rows fit in a single task's memory.
SMALL_TABLE_ROWS = 500_000


class _Bracket(NamedTuple):
    """A range ``[low, high]`` with ``rows`` of a group's ``size`` values; ``below`` are smaller."""

    group: Hashable
    size: int
    low: float
    high: float
    rows: int
    below: int


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probabilities: Sequence[float],
    max_rows: int | None = None,
    cells: int = NUM_BINS,
) -> dict[Hashable, list[float]]:
    """Compute quantiles per group, linearly interpolated at zero-based position ``q * (n - 1)``.

    Null and non-finite values are ignored. ``group`` must have low cardinality, such as months or
    column names. ``df`` is read once per pass, so it should be materialized. If ``max_rows`` is at
    most ``SMALL_TABLE_ROWS``, a single pass of Spark's ``percentile`` is used instead.
    """
    values = df.select(
        col(group).alias("group"), col(value).cast("double").alias("value")
    )
    values = values.filter("group IS NOT NULL AND abs(value) < double('inf')")
    if max_rows is not None and max_rows <= SMALL_TABLE_ROWS:
        quantiles = values.groupBy("group").agg(
            percentile("value", list(map(float, probabilities)))
        )
        return dict(quantiles.collect())
    return _refine_quantiles(values, probabilities, cells)


def _refine_quantiles(
    values: DataFrame, probabilities: Sequence[float], cells: int
) -> dict[Hashable, list[float]]:
    group_type = values.schema["group"].dataType.simpleString()
    schema = (
        f"group {group_type}, size long, low double, high double, rows long, below long"
    )
    log_bin = expr(f"floor(signum(value) * log1p(abs(value)) * {BINS_PER_LOG_UNIT})")
    histogram = _histogram(values, log_bin, "group").withColumns(
        {"size": F.sum("rows").over(Window.partitionBy("group")), "below": lit(0)}
    )
    resolved = {}
    while True:
        brackets = _find_quantile_bins(histogram, probabilities)
        for bracket in brackets:
            if bracket.low == bracket.high:
                resolved.setdefault(bracket.group, []).append(bracket)
        unresolved = [bracket for bracket in brackets if bracket.low < bracket.high]
        if not unresolved:
            break
        bounds = broadcast(create_small_df(values.sparkSession, unresolved, schema))
        values_in_range = values.join(bounds, "group").filter(
            "value BETWEEN low AND high"
        )
        histogram = _histogram(
            values_in_range, _bracket_bin(cells), "group", "size", "below"
        )
    return {
        group: [_interpolate_quantile(group_brackets, q) for q in probabilities]
        for group, group_brackets in resolved.items()
    }


def _histogram(values: DataFrame, bin_expr: Column, *group_cols: str) -> DataFrame:
    return values.groupBy(*group_cols, bin_expr).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("rows"),
    )


def _bracket_bin(cells: int) -> Column:
    """Build the bin expression. Small brackets get one bin per value and resolve in this pass."""
    # Normalize by the bracket's magnitude first so that its width cannot overflow.
    value, low, high = (
        f"{name} / greatest(-low, high)" for name in ("value", "low", "high")
    )
    equal_width_bin = f"floor(({value} - {low}) / ({high} - {low}) * {cells})"
    return expr(f"if(rows <= {cells}, value, {equal_width_bin})")


def _find_quantile_bins(
    histogram: DataFrame, probabilities: Sequence[float]
) -> list[_Bracket]:
    """Collect the bins containing the ranks adjacent to each quantile position (at most two)."""
    cumulative_count = F.sum("rows").over(
        Window.partitionBy("group", "below").orderBy("low")
    )
    with_offsets = histogram.withColumn(
        "below", col("below") + cumulative_count - col("rows")
    )
    positions = (f"{float(q)!r}D * (size - 1)" for q in probabilities)
    is_target_bin = " OR ".join(
        f"({pos} > below - 1 AND {pos} < below + rows)" for pos in positions
    )
    target_bins = with_offsets.filter(is_target_bin).select(*_Bracket._fields)
    max_bins = 2 * len(probabilities) * MAX_GROUPS
    return [
        _Bracket(*row)
        for row in collect_at_most(target_bins, max_bins, "the set of quantiles")
    ]


def _interpolate_quantile(brackets: list[_Bracket], q: float) -> float:
    position = q * (brackets[0].size - 1)
    lower, upper = (
        next(
            bracket.low
            for bracket in brackets
            if bracket.below <= rank < bracket.below + bracket.rows
        )
        for rank in (math.floor(position), math.ceil(position))
    )
    return lower + (upper - lower) * (position - math.floor(position))
