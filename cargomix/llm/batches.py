"""Utilities for applying NumPy and Arrow functions to text in size-limited batches."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cargomix.llm.expressions import text_or_empty
from cargomix.workspace import distribute_library

# Intermediate arrays are roughly a dozen times the text size, so Spark's batches are split further.
BATCH_BYTES = 2 << 20
BATCH_ROWS = 1 << 12
# Each Arrow batch sent to Python is held twice in JVM off-heap memory and again in the worker.
ARROW_BATCH_BYTES = 2 * BATCH_BYTES
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select only the id and text, avoiding name collisions with an operator's own columns."""
    return docs.select(col(id_column).cast("long"), "text")


def map_texts(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to batches whose ``text`` is non-null, valid UTF-8.

    ``batch_fn`` returns a mapping of output column names to values.
    """
    sanitized_df = rows.withColumn("text", make_valid_utf8(text_or_empty()))
    return map_batches(
        sanitized_df, batch_fn, schema, lambda batch: pc.binary_length(batch["text"])
    )


def map_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    row_size_fn: Callable[[pa.RecordBatch], pa.Array],
) -> DataFrame:
    """Apply ``batch_fn`` to batches of up to ``BATCH_ROWS`` rows and ``BATCH_BYTES`` bytes.

    A batch may exceed the byte limit by one row.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = np.maximum(
                row_size_fn(batch).to_numpy(), BATCH_BYTES // BATCH_ROWS
            )
            chunk_ids = (
                np.cumsum(row_sizes, dtype=np.int64) - row_sizes
            ) // BATCH_BYTES
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
            ):
                yield pa.RecordBatch.from_pydict(
                    batch_fn(batch[start:end]), arrow_schema
                )
        # Workers are reused and would otherwise retain this memory during JVM-only stages.
        pa.default_memory_pool().release_unused()

    distribute_library(rows.sparkSession)
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``ARROW_BATCH_BYTES`` unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def flatten_list_array(
    list_array: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and lengths of numeric lists; the inverse of ``to_list_array``."""
    lengths = pc.list_value_length(list_array).to_numpy().astype(np.int64)
    return pc.list_flatten(list_array).to_numpy(), lengths
