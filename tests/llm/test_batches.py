"""Tests that texts reach Python workers untruncated and in size-limited batches."""

import pytest
from pyspark.sql.functions import lit, repeat

from cargomix.llm.batches import (
    BATCH_BYTES,
    BATCH_ROWS,
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_CONF,
    map_texts,
)


@pytest.fixture(autouse=True)
def default_transfer_size(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)


def measure_batches(spark, rows: int, length: int) -> list:
    """Return each batch's row count, character count and parent Arrow batch size in bytes."""

    def get_batch_stats(batch) -> dict:
        texts = batch["text"]
        return {
            "rows": [len(texts)],
            "characters": [sum(map(len, texts.to_pylist()))],
            "transferred": [texts.get_total_buffer_size()],
        }

    docs = spark.range(rows, numPartitions=1).select(
        repeat(lit("x"), length).alias("text")
    )
    return map_texts(
        docs, get_batch_stats, "rows long, characters long, transferred long"
    ).collect()


@pytest.mark.parametrize(
    ("rows", "length"), [(20_000, 0), (600, 50_000), (3, 5_000_000)]
)
def test_batches_respect_size_limits_without_data_loss(spark, rows, length):
    row_counts, char_counts, arrow_bytes = zip(*measure_batches(spark, rows, length))
    assert (sum(row_counts), sum(char_counts)) == (rows, rows * length)
    assert max(row_counts) <= BATCH_ROWS and max(char_counts) <= BATCH_BYTES + length
    assert max(arrow_bytes) <= ARROW_BATCH_BYTES + length


def test_session_arrow_batch_size_is_not_overridden(spark):
    spark.conf.set(ARROW_BATCH_BYTES_CONF, "20m")
    batches = measure_batches(spark, 600, 50_000)
    assert max(batch.transferred for batch in batches) > 4 * ARROW_BATCH_BYTES
