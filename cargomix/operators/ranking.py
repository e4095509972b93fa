"""Top-N rows per group, route leaders, and global ranking."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, min_by, rank, when, xxhash64

from cargomix.functions.numbers import as_column
from cargomix.functions.windows import route_window
from cargomix.small_tables import create_small_df

RANK_BUCKETS = 1000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rows: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``rows`` records of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so this is safe for skewed groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= rows)


def mark_leaders(
    month_panel: DataFrame, score: Column | str, tolerance: float = 0.0
) -> DataFrame:
    """Add ``is_leader``, true for the one product per route with the highest ``score``.

    Scores within ``tolerance`` of the maximum are tied; the first product in code-point order wins.
    """
    score, window = as_column(score), route_window()
    return (
        month_panel.withColumn("ties", F.max(score).over(window) - score <= tolerance)
        .withColumn(
            "is_leader",
            F.row_number().over(window.orderBy(desc("ties"), "product")) == 1,
        )
        .drop("ties")
    )


def leaders(
    month_panel: DataFrame, score: Column | str, tolerance: float = 0.0
) -> DataFrame:
    """Return the row of each route's leader, as selected by ``mark_leaders``."""
    return (
        mark_leaders(month_panel, score, tolerance)
        .filter("is_leader")
        .drop("is_leader")
    )


def add_global_rank(
    df: DataFrame,
    value: Column,
    key_cols: Sequence[str],
    rank_col: str,
    num_buckets: int = RANK_BUCKETS,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a smaller ``value``, which must be finite.

    An unpartitioned window would run in a single task. Instead, values are bucketed by approximate
    quantiles, ranked within each bucket, and offset by the row count of the lower buckets. A
    frequent value is always a bucket boundary, so its rows need no sorting and are salted by
    ``key_cols``. The ranks are exact. ``df`` is read three times, so materialize it first.
    """
    with_value = df.withColumn("_value", value.cast("double") + 0.0)
    approx_quantiles = with_value.approxQuantile(
        "_value", [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [float("-inf"), *sorted({0.0, *approx_quantiles}), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_bucket"
    ).transform(with_value)

    bucket_stats = sorted(
        bucketed.groupBy("_bucket", "_value")
        .count()
        .groupBy("_bucket")
        .agg(F.min("_value"), min_by("count", "_value"), F.sum("count").alias("size"))
        .collect()
    )
    start_offsets = accumulate((bucket.size for bucket in bucket_stats), initial=0)
    offset_lookup = create_small_df(
        df.sparkSession,
        [(*bucket[:3], offset) for bucket, offset in zip(bucket_stats, start_offsets)],
        "_bucket double, _lowest double, _lowest_rows long, _start long",
    )

    is_bucket_min = col("_value") == col("_lowest")
    salt = when(is_bucket_min, xxhash64(*key_cols))
    local_rank = rank().over(Window.partitionBy("_bucket", salt).orderBy("_value"))
    local_offset = when(is_bucket_min, 0).otherwise(col("_lowest_rows"))
    return bucketed.join(broadcast(offset_lookup), "_bucket").select(
        *df.columns, (col("_start") + local_offset + local_rank).alias(rank_col)
    )
