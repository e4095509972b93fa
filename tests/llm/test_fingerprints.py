"""Tests comparing fingerprint similarity estimates with exact Jaccard similarity."""

import numpy as np
import pytest

from cargomix.llm.fingerprints import Fingerprinter, as_hex
from cargomix.small_tables import create_small_df
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_words,
    create_documents_df,
    shingles,
)
from tests.tables import get_query_plan, values


def errors(spark, fingerprinter: Fingerprinter, pairs) -> np.ndarray:
    texts = [(" ".join(left), " ".join(right)) for left, right in pairs]
    similarity = fingerprinter.likeness(*map(fingerprinter.fingerprint, "ab"))
    estimates = (
        create_small_df(spark, texts, "a string, b string").select(similarity).collect()
    )
    sets = [(set(shingles(left)), set(shingles(right))) for left, right in texts]
    return np.ravel(estimates) - [
        len(left & right) / len(left | right) for left, right in sets
    ]


@pytest.mark.parametrize(
    ("words", "value_bits"), [(6, 4), (40, 4), (1500, 4), (40, 1), (40, 16)]
)
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, words, value_bits):
    texts = [generate_words(seed, words) for seed in range(100)]
    residuals = errors(
        spark,
        Fingerprinter(value_bits=value_bits),
        [(text, text[: words * 5 // 6]) for text in texts],
    )
    # With only two shingles, a bin collision (probability 1/256) makes the estimate 0 or 1.
    assert abs(residuals.mean()) < 0.012 and np.quantile(abs(residuals), 0.95) < 0.09


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [
        (generate_words(seed, 3), generate_words(1000 + seed, 3)) for seed in range(200)
    ]
    assert errors(spark, Fingerprinter(), pairs).max() < 0.08


def test_long_texts_are_not_truncated(spark):
    prefix = generate_words(1, 60_000)
    assert (
        abs(
            errors(
                spark, Fingerprinter(), [(prefix, prefix + generate_words(2, 60_000))]
            )[0]
        )
        < 0.1
    )


def test_edge_case_rows_have_fixed_size_fingerprints(spark):
    docs = create_documents_df(
        spark, [(None, None), (1, ""), (1, " \n"), (2, "Ä b"), (3, "ä B ")]
    )
    result_df = Fingerprinter().add_to(docs).withColumn("hex", as_hex("fingerprint"))
    fingerprints = values(result_df, "hex", order=["doc_id"])
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
    ]
    assert {len(fingerprint) for fingerprint in fingerprints} == {256}
    assert "Python" not in get_query_plan(
        result_df
    ) and "Exchange" not in get_query_plan(result_df)
    assert_columns_preserved(result_df)
    assert Fingerprinter().add_to(docs.limit(0)).isEmpty()
