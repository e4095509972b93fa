"""Tests comparing near-duplicate clusters with all-pairs weighted Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from cargomix.llm.bag_minhash import Bags, compute_signatures
from cargomix.llm.bucket_links import find_similarity_edges
from cargomix.llm.components import connected_components
from cargomix.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from cargomix.small_tables import create_small_df
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_words,
    create_documents_df,
    shingles,
)
from tests.tables import values


def get_component_labels(num_nodes: int, edges) -> list[int]:
    labels = np.arange(num_nodes)
    for edge in edges:
        endpoint_labels = labels[list(edge)]
        labels[labels == endpoint_labels.max()] = endpoint_labels.min()
    return labels.tolist()


@pytest.mark.parametrize(("distinct", "most"), [(1, 1000), (3, 9), (40, 30), (2000, 3)])
def test_signature_match_rate_approximates_weighted_jaccard(distinct, most):
    rng = np.random.default_rng(distinct)
    elements = rng.integers(2**64, size=distinct, dtype=np.uint64)
    counts = rng.integers(most, size=(2, distinct))
    bags = Bags.of(np.repeat(np.tile(elements, 2), counts.ravel()), counts.sum(axis=1))
    left, right = compute_signatures(bags, 20_000)
    assert np.mean(left == right) == pytest.approx(
        counts.min(0).sum() / counts.max(0).sum(), abs=0.012
    )


def test_clusters_match_brute_force(spark):
    chain = [generate_words(1, 120)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 2, step))
    variants = [
        replace_random_words(generate_words(2, 100), 1 + i % 5, i) for i in range(120)
    ]
    boilerplate = [
        generate_words(3, 60) + generate_words(10 + i, 5 + i % 20) for i in range(60)
    ]
    repeated = [generate_words(4, 10) * repeats for repeats in (1, 2, 10, 11, 30)]
    long_doc = generate_words(5, 50_000)
    texts = [
        " ".join(words)
        for words in (
            *chain,
            *variants,
            *boilerplate,
            *repeated,
            long_doc,
            replace_random_words(long_doc, 500, 1),
        )
    ]
    texts += [None, "", " \n", "a b", "A  b", "a b c", *texts[:3]]
    random.Random(1).shuffle(texts)

    bags = [shingles(text) for text in texts]
    sizes = [bag.total() for bag in bags]
    edges = [
        (a, b)
        for a, b in combinations(sorted(range(len(texts)), key=sizes.__getitem__), 2)
        if 9 * (bags[a] & bags[b]).total() >= 4 * (sizes[a] + sizes[b])
    ]
    actual = values(
        cluster_near_duplicates(documents(spark, texts)), "class_id", order=["doc_id"]
    )
    assert actual == get_component_labels(len(texts), edges)


def test_large_bucket_is_processed_in_blocks_without_emitting_all_pairs(spark):
    rng = random.Random(2)
    sets = [
        set(rng.sample(range(12 * (i % 5), 12 * (i % 5) + 26), rng.randint(18, 22)))
        for i in range(200)
    ]
    sets += [set(range(100, 120)) | {200 + i} for i in range(100)]
    members = [
        (7, len(sets), i, len(shingle_set)) for i, shingle_set in enumerate(sets)
    ]
    edges = find_similarity_edges(
        create_small_df(
            spark, members, "bucket long, crowd long, doc_id long, size long"
        ),
        create_small_df(
            spark, enumerate(map(list, sets)), "doc_id long, bag array<long>"
        ),
        similarity=0.8,
        block_shingles=1000,
    ).collect()
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert get_component_labels(len(sets), edges) == get_component_labels(
        len(sets), similar_pairs
    )
    max_blocks = sum(map(len, sets)) // 1000 + 2
    assert len(edges) <= max_blocks * len(sets) < len(similar_pairs)


def test_keeps_one_row_per_cluster(spark):
    text = " ".join(generate_words(1, 100))
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, None),
        (6, ""),
        (7, "x"),
        (7, "y"),
        *[(None, text)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert values(deduplicated_df, "doc_id") == [None, None, 3, 5, 7]
    assert_columns_preserved(deduplicated_df)


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(3).sample(range(40), 40)
    edges = [*zip(nodes, nodes[1:]), (41, 40), (40, 41), (42, 42), (None, 1)]
    roots = dict(
        connected_components(
            create_small_df(spark, edges, "left long, right long")
        ).collect()
    )
    assert roots == {**dict.fromkeys(range(1, 40), 0), 41: 40}
