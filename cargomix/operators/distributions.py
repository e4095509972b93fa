"""Exact cumulative counts and order statistics, for any number of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from cargomix.operators.lookups import join_lookup
from cargomix.workspace import materialize


def compute_cumulative_counts(
    df: DataFrame, group: Sequence[str], value_col: str, **aggs: Column
) -> DataFrame:
    """Compute the count aggregates in ``aggs`` per group and distinct value, with running totals.

    ``<name>_up_to`` is the group's cumulative count up to and including the current value, and
    ``<name>_total`` is the group total. Distinct values are range-partitioned evenly, so a window
    never covers more than one partition of a group. Group and value columns must not be null.
    """
    counts = df.groupBy(*group, value_col).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    partitioned = counts.repartitionByRange(*group, value_col)
    materialized = materialize(
        partitioned.withColumn("range", spark_partition_id()), "value-counts"
    )

    def cumsum(name: str, partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum(name).over(Window.partitionBy(*partition_cols).orderBy(order_col))

    range_totals = materialized.groupBy(*group, "range").agg(
        *(F.sum(name).alias(name) for name in aggs)
    )
    offsets = range_totals.select(
        *group,
        "range",
        *(
            (cumsum(name, group, "range") - col(name)).alias(f"{name}_up_to")
            for name in aggs
        ),
        *(
            F.sum(name).over(Window.partitionBy(*group)).alias(f"{name}_total")
            for name in aggs
        ),
    )
    range_key = [*group, "range"]
    running_totals = {
        f"{name}_up_to": col(f"{name}_up_to") + cumsum(name, range_key, value_col)
        for name in aggs
    }
    return (
        join_lookup(materialized, offsets, range_key)
        .withColumns(running_totals)
        .drop("range")
    )


def compute_medians(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's median and row count, averaging the middle two values for even counts."""
    counts = compute_cumulative_counts(df, group, value_col, rows=count("*"))
    middle_values = counts.filter(
        "rows_total BETWEEN 2 * (rows_up_to - rows) AND 2 * rows_up_to"
    )
    return middle_values.groupBy(*group).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median"),
        F.max("rows_total").alias("rows"),
    )


def nth_smallest(df: DataFrame, value_col: str, n: int) -> float | None:
    """Return the nth smallest value (1-based, counting duplicates), or ``None`` if too few rows."""
    counts = compute_cumulative_counts(df, [], value_col, rows=count("*"))
    return counts.filter(col("rows_up_to") >= n).agg(F.min(value_col)).first()[0]
