"""Benchmark decontamination: detect short benchmark items inside long documents.

An item's containment in a document is the fraction of its distinct shingles that occur in the
document. Standard MinHash cannot detect this: a 20-shingle item inside a 20,000-shingle document
has a Jaccard similarity of 0.001. Instead, items are partitioned by size into powers of two. For
each partition, documents are split into windows of that size, each with its own MinHash signature.

For an item of q shingles, windows of w shingles and containment t, one hash function gives the
item and some window the same minimum with probability at least t q / (q + w - 1), regardless of
where the shared shingles occur. This bound determines the number of hash functions per partition.
Every candidate is then verified against the full document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, size

from cargomix.functions.numbers import coalesce_zero
from cargomix.llm.batches import (
    to_list_array,
    flatten_list_array,
    select_id_and_text,
    map_texts,
    concat_ranges,
    lengths_to_offsets,
)
from cargomix.llm.expressions import text_digest
from cargomix.llm.offsets import with_offsets
from cargomix.llm.words import mix64, split_words
from cargomix.operators.lookups import join_lookup, unique_column_name
from cargomix.workspace import materialize, materialize_with_metrics


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for matching benchmark items against documents.

    Words are lowercased runs of letters and digits, so punctuation changes do not hide a match.
    ``miss_probability`` bounds the false negative rate for pairs at the ``containment`` threshold.
    ``max_index_entries`` limits the number of shingles and signature values per broadcast. Larger
    benchmarks are split into blocks, each requiring one pass over the documents.
    """

    containment: float = 0.5
    shingle_words: int = 5
    miss_probability: float = 1e-6
    max_index_entries: int = 4_000_000

    def hash_functions(self, window_size: float) -> int:
        """Return the hash function count needed for items of at least ``window_size`` shingles."""
        miss_rate = 1 - self.containment / (2 - 1 / window_size)
        return (
            math.ceil(math.log(self.miss_probability, miss_rate))
            if miss_rate > 0
            else 1
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return each ``(doc_id, item_id)`` pair whose exact ``containment`` meets the threshold.

    ``benchmark`` has ``item_id`` and ``text``, and is deduplicated. Items shorter than one shingle
    are insufficient evidence and never match. Each row of ``docs``, including duplicates, is
    searched independently and in full, and null ids are preserved. Null or empty texts and empty
    inputs produce no rows. Other columns are ignored.
    """
    return _match_benchmark_items(
        select_id_and_text(docs), "doc_id", benchmark, settings
    )


def drop_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_leaks`` match, preserving all columns."""
    key_col = unique_column_name(docs, "digest")
    keyed_docs = docs.withColumn(key_col, text_digest())
    leaked_keys = (
        _match_benchmark_items(
            keyed_docs.select(key_col, "text"), key_col, benchmark, settings
        )
        .select(key_col)
        .distinct()
    )
    return join_lookup(keyed_docs, leaked_keys, [key_col], "left_anti").drop(key_col)


def _match_benchmark_items(
    texts: DataFrame,
    key_col: str,
    benchmark: DataFrame,
    settings: DecontaminationSettings,
) -> DataFrame:
    blocks = _iter_item_blocks(benchmark, settings)
    return reduce(
        DataFrame.union,
        [
            _search_index(texts, key_col, _ItemIndex(items, settings))
            for items in blocks
        ],
    )


def _iter_item_blocks(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> Iterator[pa.Table]:
    """Yield items' distinct shingles in blocks of up to ``max_index_entries`` plus one item."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        hashes, counts = words.shingles(settings.shingle_words)
        shingles = to_list_array(hashes.view(np.int64), counts)
        return {
            "item_id": batch["item_id"],
            "words": words.counts,
            "shingles": shingles,
        }

    texts = select_id_and_text(benchmark, "item_id").distinct()
    items = (
        map_texts(
            texts, shingle_batch, "item_id long, words long, shingles array<long>"
        )
        .where(col("words") >= settings.shingle_words)
        .select("item_id", array_distinct("shingles").alias("shingles"))
    )
    entry_count = size("shingles") + settings.hash_functions(math.inf)
    items, metrics = materialize_with_metrics(
        items, "items", entries=coalesce_zero(F.sum(entry_count))
    )
    max_entries = settings.max_index_entries
    if metrics["entries"] <= max_entries:
        yield items.toArrow()
        return
    items_with_offsets = materialize(
        with_offsets(items, "offset", entry_count, ["item_id", "shingles"]), "items"
    )
    for start in range(0, metrics["entries"], max_entries):
        yield items_with_offsets.where(
            col("offset").between(start, start + max_entries - 1)
        ).toArrow()


def _search_index(texts: DataFrame, key_col: str, index: "_ItemIndex") -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_batch(batch: pa.RecordBatch) -> dict:
        rows, item_ids, containments = broadcast_index.value.search(batch["text"])
        return {
            key_col: batch[key_col].take(rows),
            "item_id": item_ids,
            "containment": containments,
        }

    schema = (
        f"{key_col} {dict(texts.dtypes)[key_col]}, item_id long, containment double"
    )
    matches = materialize(map_texts(texts, search_batch, schema), "leaks")
    broadcast_index.unpersist()
    return matches


class _IndexPartition:
    """An inverted index of MinHash values for items with ``window`` to ``2 * window`` shingles."""

    def __init__(
        self,
        window_size: int,
        num_hashes: int,
        item_indices: np.ndarray,
        hashes: np.ndarray,
        sizes: np.ndarray,
    ):
        self.window = window_size
        seeds = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64))
        self.multipliers = seeds.astype(np.uint32) | 1
        keys, text_indices = self._signatures(hashes, sizes, 2 * window_size)
        unique_keys, self.lengths = np.unique(keys, return_counts=True)
        self.keys, self.starts = pd.Index(unique_keys), lengths_to_offsets(self.lengths)
        self.postings = item_indices[
            text_indices[np.argsort(keys, axis=None) % len(text_indices)]
        ]

    def candidates(
        self, hashes: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text index with the items sharing a MinHash value with any of its windows."""
        keys, text_indices = self._signatures(hashes, sizes, self.window)
        key_indices = self.keys.get_indexer(keys.ravel())
        hits = np.flatnonzero(key_indices >= 0)
        rows = text_indices[hits % max(len(text_indices), 1)]
        key_indices = key_indices[hits]
        for row in np.unique(rows):
            row_key_indices = np.unique(key_indices[rows == row])
            yield row, np.unique(
                self.postings[
                    concat_ranges(
                        self.starts[row_key_indices], self.lengths[row_key_indices]
                    )
                ]
            )

    def _signatures(
        self, hashes: np.ndarray, sizes: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one key per hash function and window, and the text index of each window."""
        window_counts = -(-sizes // window_size)
        text_indices = np.repeat(np.arange(len(sizes)), window_counts)
        local_offsets = (
            concat_ranges(0, window_counts) * window_size
            + np.arange(min(window_size, sizes.max() + 1))[:, None]
        )
        # Pad each text's last window with its last shingle, which does not affect the minimum.
        shingle_indices = lengths_to_offsets(sizes)[text_indices] + np.minimum(
            local_offsets, sizes[text_indices] - 1
        )
        values = hashes.astype(np.uint32)[shingle_indices]
        min_hashes = np.array(
            [(values * multiplier).min(axis=0) for multiplier in self.multipliers]
        )
        return np.arange(len(min_hashes))[:, None] << 32 | min_hashes, text_indices


class _ItemIndex:
    """A size-partitioned index of one block of items, with shingles for exact verification."""

    def __init__(self, items: pa.Table, settings: DecontaminationSettings):
        self.settings = settings
        self.item_ids = items["item_id"].combine_chunks()
        self.hashes, self.sizes = flatten_list_array(items["shingles"])
        self.starts = lengths_to_offsets(self.sizes)
        window_sizes = 1 << (np.frexp(self.sizes)[1] - 1)
        self.partitions = []
        for window_size in np.unique(window_sizes).tolist():
            item_indices = np.flatnonzero(window_sizes == window_size)
            num_hashes = settings.hash_functions(window_size)
            self.partitions.append(
                _IndexPartition(
                    window_size, num_hashes, item_indices, *self._shingles(item_indices)
                )
            )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, list[float]]:
        """Return the text index, item id and containment of every verified match."""
        hashes, sizes = split_words(texts).shingles(self.settings.shingle_words)
        hashes_by_text = np.split(hashes.view(np.int64), np.cumsum(sizes))
        rows, item_indices, containments = [], [], []
        for partition in self.partitions:
            for row, candidates in partition.candidates(hashes, sizes):
                candidate_hashes, counts = self._shingles(candidates)
                is_in_text = np.isin(candidate_hashes, hashes_by_text[row])
                overlaps = np.add.reduceat(
                    is_in_text, lengths_to_offsets(counts), dtype=int
                )
                is_match = overlaps / counts >= self.settings.containment
                rows.extend([row] * is_match.sum())
                item_indices.extend(candidates[is_match])
                containments.extend((overlaps / counts)[is_match])
        return (
            np.array(rows, int),
            self.item_ids.take(np.array(item_indices, int)),
            containments,
        )

    def _shingles(self, item_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.hashes[
                concat_ranges(self.starts[item_indices], self.sizes[item_indices])
            ],
            self.sizes[item_indices],
        )
