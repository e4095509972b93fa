"""Lookup joins for large tables that never broadcast a table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from cargomix.functions.numbers import coalesce_zero
from cargomix.workspace import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
# A hot key has at least this fraction of the rows, so there are at most 1 / HOT_KEY_FRACTION.
HOT_KEY_FRACTION = 0.001
NUM_SALT_BUCKETS = 1024

_BYTES_PER_FIELD = 16


def join_by_month(
    rows: DataFrame, monthly_lookup: DataFrame, month_col: str = "date"
) -> DataFrame:
    """Join a lookup with one row per month, which is always small enough to broadcast."""
    return rows.join(broadcast(monthly_lookup), month_col)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, handling skewed join keys in ``rows``.

    The lookup is materialized and its size estimated in one pass. If it fits within
    ``max_broadcast_bytes``, it is broadcast to avoid shuffling ``rows``; otherwise the join is
    salted. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    row_bytes = sum(_estimate_field_bytes(name, dtype) for name, dtype in lookup.dtypes)
    lookup, metrics = materialize_with_metrics(
        lookup, "lookup", size=coalesce_zero(F.sum(row_bytes))
    )
    if metrics["size"] <= max_broadcast_bytes:
        return rows.join(broadcast(lookup), list(join_keys), how)
    return _salted_join(rows, lookup, join_keys, how)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def _estimate_field_bytes(name: str, dtype: str) -> Column:
    if dtype in ("string", "binary"):
        return coalesce_zero(octet_length(name)).cast("long") + _BYTES_PER_FIELD
    if dtype.startswith(("array", "map", "struct")):
        # A nested value takes eight bytes in memory and at least two as JSON.
        return (
            coalesce_zero(octet_length(to_json(name))).cast("long") * 4
            + _BYTES_PER_FIELD
        )
    return lit(_BYTES_PER_FIELD)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a sort-merge join, salting hot keys by input partition ID.

    This distributes even identical rows and keeps the salts deterministic across task retries.
    Only the lookup rows for hot keys are replicated.
    """
    key_hash = xxhash64(*join_keys)
    salt_col = unique_column_name(rows, "_salt")
    num_salts = when(
        key_hash.isin(_find_hot_keys(rows.select(key_hash.alias("key")))),
        NUM_SALT_BUCKETS,
    ).otherwise(1)
    salted_rows = rows.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*join_keys, salt_col], how
    ).drop(salt_col)


def _find_hot_keys(key_hashes: DataFrame) -> list[int]:
    """Find candidate hot keys with ``freqItems``, then count them to remove false positives."""
    (candidates,) = key_hashes.freqItems(["key"], HOT_KEY_FRACTION).first()
    counts = dict(
        key_hashes.groupBy(when(col("key").isin(candidates), col("key")))
        .count()
        .collect()
    )
    min_count = max(NUM_SALT_BUCKETS, HOT_KEY_FRACTION * sum(counts.values()))
    return [
        key for key, count in counts.items() if key is not None and count >= min_count
    ]
