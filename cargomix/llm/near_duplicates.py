"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

Exact duplicates are collapsed first. Distinct texts are assigned to LSH buckets by the bands of
their BagMinHash signatures, and ``find_similarity_edges`` verifies candidate pairs by their exact
multiset overlap. Texts that share no bucket are read once, and only their band keys are shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    row_number,
    struct,
    to_json,
)

from cargomix.llm.bag_minhash import Bags, compute_band_keys, compute_signatures
from cargomix.llm.batches import (
    to_list_array,
    select_id_and_text,
    map_texts,
    lengths_to_offsets,
)
from cargomix.llm.bucket_links import find_similarity_edges
from cargomix.llm.components import connected_components
from cargomix.llm.expressions import text_digest
from cargomix.llm.words import split_words
from cargomix.operators.lookups import join_lookup, unique_column_name
from cargomix.workspace import materialize, materialize_with_metrics


@dataclass(frozen=True)
class DuplicateSettings:
    """Shingling and LSH settings for near-duplicate detection.

    Texts are lowercased and split on whitespace; one shorter than ``shingle_words`` is one shingle.

    Two texts with similarity s share no bucket with probability (1 - s ** band_slots) ** bands. By
    default that is 3e-6 at 0.8 and 4e-13 at 0.9; lower ``band_slots`` along with ``similarity``.
    ``block_shingles`` caps the work per task for skewed buckets and does not affect results.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_shingles: int = 100_000

    def bags(self, texts: pa.Array) -> Bags:
        hashes, sizes = split_words(texts, keep_punctuation=True).shingles(
            self.shingle_words
        )
        # Texts with no words all get the same placeholder shingle.
        return Bags.of(
            np.insert(hashes, lengths_to_offsets(sizes)[sizes == 0], 0),
            np.maximum(sizes, 1),
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Map each ``doc_id`` to ``class_id``, the minimum id in its cluster of near-duplicates.

    Clusters are connected components of the similarity graph. Null and blank texts are duplicates
    of each other. Rows that share an id are treated as one document, represented by the text with
    the greatest SHA-256. Rows with a null id are dropped. Texts are never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    return _classes(docs, settings).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Deduplicate to one row per cluster, keeping the minimum id and preserving all columns.

    Rows with a null id belong to no cluster and are kept.
    """
    is_canonical = col("doc_id") == col("class_id")
    duplicates, metrics = materialize_with_metrics(
        _classes(docs, settings).filter(~is_canonical | (col("rows") > 1)),
        "duplicates",
        repeated=count_if(is_canonical),
    )
    join_key = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    keyed_docs = docs.withColumn(join_key, col("doc_id").cast("long"))
    key_expr = col("doc_id").alias(join_key)
    deduplicated = join_lookup(
        keyed_docs, duplicates.select(key_expr), [join_key], "left_anti"
    )
    if metrics["repeated"]:
        duplicate_id_rows = join_lookup(
            keyed_docs,
            duplicates.filter(is_canonical).select(key_expr),
            [join_key],
            "left_semi",
        )
        dedup_window = Window.partitionBy(join_key).orderBy(
            text_digest().desc(), rank_col
        )
        ranked = duplicate_id_rows.withColumn(rank_col, to_json(struct("*")))
        ranked = ranked.withColumn(rank_col, row_number().over(dedup_window))
        deduplicated = deduplicated.union(
            ranked.filter(col(rank_col) == 1).drop(rank_col)
        )
    return deduplicated.drop(join_key)


def _classes(docs: DataFrame, settings: DuplicateSettings) -> DataFrame:
    hashed_docs = (
        select_id_and_text(docs)
        .dropna(subset="doc_id")
        .withColumn("digest", text_digest())
    )
    sketches = materialize(
        _deduplicate_by_id(_compute_sketches(hashed_docs, settings)), "sketches"
    )
    first_per_digest = sketches.groupBy("digest").agg(
        F.min(struct("doc_id", "size", "buckets")).alias("first"),
        count("*").alias("copies"),
    )
    distinct_texts = materialize(
        first_per_digest.select("digest", "copies", "first.*"), "distinct-texts"
    )

    bucket_entries = distinct_texts.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    members = materialize(
        join_lookup(bucket_entries, shared_buckets, ["bucket"]), "bucket-members"
    )
    candidates = join_lookup(
        hashed_docs, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    bags = materialize(
        _deduplicate_by_id(_compute_shingle_bags(candidates, settings)).select(
            "doc_id", "bag"
        ),
        "bags",
    )
    similarity_edges = find_similarity_edges(
        members, bags, settings.similarity, settings.block_shingles
    )

    canonical_ids = distinct_texts.filter("copies > 1").select(
        "digest", col("doc_id").alias("original")
    )
    exact_match_edges = join_lookup(sketches, canonical_ids, ["digest"]).select(
        "doc_id", "original"
    )
    components = connected_components(
        similarity_edges.union(exact_match_edges)
    ).withColumnRenamed("node", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id", coalesce("root", "doc_id").alias("class_id"), "rows"
    )


def _compute_sketches(docs: DataFrame, settings: DuplicateSettings) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        bags = settings.bags(batch["text"])
        band_keys = compute_band_keys(
            compute_signatures(bags, settings.bands * settings.band_slots),
            settings.bands,
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "size": bags.sizes,
            "buckets": to_list_array(
                band_keys.ravel(), np.full(len(band_keys), settings.bands)
            ),
        }

    return map_texts(
        docs, sketch_batch, "doc_id long, digest binary, size long, buckets array<long>"
    )


def _compute_shingle_bags(docs: DataFrame, settings: DuplicateSettings) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        bags = settings.bags(batch["text"])
        occurrences = to_list_array(bags.occurrences().view(np.int64), bags.sizes)
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "bag": occurrences,
        }

    return map_texts(docs, shingle_batch, "doc_id long, digest binary, bag array<long>")


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep each id's ``(doc_id, digest, ...)`` row with the greatest digest and add a row count."""
    max_record = F.max(struct(*df.columns[1:])).alias("judged")
    grouped = df.groupBy("doc_id").agg(max_record, count("*").alias("rows"))
    return grouped.select("doc_id", "judged.*", "rows")
