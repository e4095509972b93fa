"""Distributed prefix sums over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cargomix.operators.lookups import join_lookup, unique_column_name

PREFIX_SUM_BUCKETS = 4096


def with_offsets(
    rows: DataFrame,
    output_col: str,
    weight: Column,
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    tier: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``weight`` per ``group_cols`` group.

    Rows are ordered by ``tier``, a small integer, and then in a pseudorandom order that depends
    only on ``key_cols``. Each tier of a group is hashed into ``PREFIX_SUM_BUCKETS`` buckets.
    Windows run within a bucket, so only a group's bucket totals are shuffled to a single task.
    """
    bucket_col = unique_column_name(rows, "lane")
    start_col = unique_column_name(rows, "lane_start")
    hash_bucket = pmod(xxhash64(*key_cols), lit(PREFIX_SUM_BUCKETS))
    bucketed = rows.withColumn(
        bucket_col,
        hash_bucket if tier is None else tier * PREFIX_SUM_BUCKETS + hash_bucket,
    )
    bucket_totals = bucketed.groupBy(*group_cols, bucket_col).agg(
        F.sum(weight).alias(start_col)
    )
    bucket_offsets = bucket_totals.withColumn(
        start_col, _exclusive_prefix_sum(col(start_col), group_cols, [bucket_col])
    )
    offset = col(start_col) + _exclusive_prefix_sum(
        weight, [*group_cols, bucket_col], key_cols
    )
    return (
        join_lookup(bucketed, bucket_offsets, [*group_cols, bucket_col])
        .withColumn(output_col, offset)
        .drop(bucket_col, start_col)
    )


def _exclusive_prefix_sum(
    weight: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight
