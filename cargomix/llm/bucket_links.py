"""Similarity verification within LSH buckets, without enumerating all candidate pairs.

1. Compare each member with its bucket's pivot. This resolves two-member buckets and assigns the
   same label to most near-duplicates of a text.
2. In buckets that still have multiple labels, count the shingles unique to each document and prune
   documents that cannot reach the threshold. This eliminates buckets caused by boilerplate.
3. Compare the remaining candidates across labels, in pairs of size-limited blocks. Large clusters
   recur in many bands, so buckets with the same pivot are merged. Tasks emit only edges that
   connect two labels.

Every edge is verified, and the connected components match those of an all-pairs comparison within
each bucket.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cargomix.functions.numbers import coalesce_zero
from cargomix.llm.batches import flatten_list_array, lengths_to_offsets
from cargomix.operators.lookups import join_lookup
from cargomix.workspace import materialize

_SIMILARITY_TOLERANCE = 1e-12


def find_similarity_edges(
    members: DataFrame, bags: DataFrame, similarity: float, block_shingles: int
) -> DataFrame:
    """Return edges ``(left, right)`` between directly or transitively similar documents.

    ``members`` has ``bucket``, ``crowd`` (bucket size), ``doc_id`` and ``size`` (shingle bag size).
    ``bags`` has one row per ``doc_id``, with its distinct shingle hashes in ``bag``.
    """
    non_pivots = materialize(_assign_pivots(members), "bucket-followers")
    pivot_edges = materialize(
        _find_pivot_edges(non_pivots, bags, similarity), "pivot-links"
    )
    labels = pivot_edges.groupBy("doc_id").agg(F.min("pivot")["doc_id"].alias("label"))
    labelled_members = (
        non_pivots.filter("crowd > 2")
        .join(labels, "doc_id", "left")
        .select(
            "bucket",
            "doc_id",
            "size",
            "pivot",
            coalesce("label", "doc_id").alias("label"),
        )
    )
    candidates_by_pivot = _prune_candidates(labelled_members, bags, similarity).select(
        col("pivot.doc_id").alias("bucket"), "doc_id", "size", "label"
    )
    candidates = materialize(candidates_by_pivot.distinct(), "open-members")
    block_pairs = (
        _assign_block_pairs(candidates, block_shingles)
        .join(bags, "doc_id")
        .groupBy("bucket", "a", "b")
    )
    cross_label_edges = block_pairs.applyInArrow(
        lambda block_pair: _find_spanning_edges(block_pair, similarity),
        "left long, right long",
    )
    return cross_label_edges.union(pivot_edges.select("doc_id", "pivot.doc_id"))


def _meets_jaccard_threshold(overlap, size, other_size, similarity: float):
    """Check weighted Jaccard similarity against the threshold, for Columns or NumPy arrays."""
    return overlap >= (similarity - _SIMILARITY_TOLERANCE) * (
        size + other_size - overlap
    )


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Return the non-pivot members, each joined with its bucket's pivot.

    The pivot is the member with the most bucket collisions across all bands. It lies near the
    centre of its cluster, so most of the cluster's buckets share the same pivot.
    """
    negative_centrality = -F.sum("crowd").over(Window.partitionBy("doc_id"))
    pivots = (
        members.withColumn("remoteness", negative_centrality)
        .groupBy("bucket")
        .agg(F.min(struct("remoteness", "doc_id", "size")).alias("pivot"))
    )
    return join_lookup(members, pivots, ["bucket"]).filter(
        col("doc_id") != col("pivot.doc_id")
    )


def _find_pivot_edges(
    non_pivots: DataFrame, bags: DataFrame, similarity: float
) -> DataFrame:
    sizes = col("size"), col("pivot.size")
    pairs = (
        non_pivots.filter(_meets_jaccard_threshold(least(*sizes), *sizes, similarity))
        .select("doc_id", "size", "pivot", col("pivot.doc_id").alias("pivot_id"))
        .distinct()
    )
    # Join the pivot's bag last, with no regrouping afterwards, so Spark can split skewed pivots.
    pairs_with_bags = pairs.join(bags, "doc_id").join(
        bags.toDF("pivot_id", "pivot_bag"), "pivot_id"
    )
    overlap = F.size(array_intersect("bag", "pivot_bag"))
    return pairs_with_bags.filter(
        _meets_jaccard_threshold(overlap, *sizes, similarity)
    ).select("doc_id", "pivot")


def _prune_candidates(
    labelled_members: DataFrame, bags: DataFrame, similarity: float
) -> DataFrame:
    """Keep members of multi-label buckets that share enough shingles to match the smallest one."""
    multi_label_buckets = (
        labelled_members.groupBy("bucket")
        .agg(
            F.min("size").alias("least_size"),
            (F.min("label") < F.max("label")).alias("mixed"),
        )
        .filter("mixed")
    )
    candidates = materialize(
        join_lookup(labelled_members, multi_label_buckets, ["bucket"]),
        "unsettled-members",
    )
    unshared_counts = (
        join_lookup(
            bags, candidates.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        .select("doc_id", explode("bag").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("size") - coalesce_zero("private")
    can_match = _meets_jaccard_threshold(
        max_overlap, col("size"), greatest("least_size", max_overlap), similarity
    )
    return candidates.join(unshared_counts, "doc_id", "left").filter(can_match)


def _assign_block_pairs(members: DataFrame, block_shingles: int) -> DataFrame:
    """Split buckets into blocks and replicate each member to every pair ``(a, b)`` with its block.

    A bucket's largest label by shingle count gets dedicated blocks, which do not need to be
    compared with each other.
    """

    def count_blocks(shingle_count: Column) -> Column:
        return ceil(shingle_count / block_shingles)

    largest_label = F.max(struct("size", "label"))
    layouts = (
        members.groupBy("bucket", "label")
        .agg(F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            largest_label["label"].alias("main_label"),
            count_blocks(largest_label["size"]).alias("main_blocks"),
            count_blocks(F.sum("size") - largest_label["size"]).alias("other_blocks"),
        )
        .filter("other_blocks > 0")
    )
    is_main = col("label") == col("main_label")
    doc_hash = xxhash64("doc_id")
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    block = when(is_main, other_blocks + pmod(doc_hash, main_blocks)).otherwise(
        pmod(doc_hash, other_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    replicated_df = join_lookup(members, layouts, ["bucket"]).select(
        "bucket",
        "doc_id",
        "label",
        block.alias("block"),
        explode(paired_blocks).alias("partner"),
    )
    return replicated_df.withColumns(
        {"a": least("block", "partner"), "b": greatest("block", "partner")}
    )


def _find_spanning_edges(block_pair: pa.Table, similarity: float) -> pa.Table:
    """Compare block ``a`` with block ``b``, returning at most one edge per document."""
    shingles, sizes = flatten_list_array(block_pair["bag"])
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    in_a, in_b = (
        pc.equal(block_pair["block"], block_pair[side]).to_numpy() for side in "ab"
    )
    starts = lengths_to_offsets(sizes)
    b_rows = np.flatnonzero(in_b)
    b_codes = codes[np.repeat(in_b, sizes)]
    b_starts = lengths_to_offsets(sizes[b_rows])

    labels = block_pair["label"].to_numpy()
    merged_labels = labels.copy()
    shingle_mask = np.zeros(len(unique_shingles), np.int32)
    for row in np.flatnonzero(in_a):
        if (merged_labels[b_rows] == merged_labels[row]).all():
            continue
        row_codes = codes[starts[row] : starts[row] + sizes[row]]
        shingle_mask[row_codes] = 1
        overlaps = np.add.reduceat(shingle_mask[b_codes], b_starts)
        shingle_mask[row_codes] = 0
        matches = b_rows[
            _meets_jaccard_threshold(overlaps, sizes[row], sizes[b_rows], similarity)
        ]
        merged_labels[np.isin(merged_labels, merged_labels[matches])] = merged_labels[
            row
        ]
    changed = merged_labels != labels
    return pa.table({"left": labels[changed], "right": merged_labels[changed]})
