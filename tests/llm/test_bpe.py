"""Tests comparing BPE with the tokenizers library, and segment-tree merging with a linear scan."""

import hashlib
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cargomix.llm import queries
from cargomix.llm.bpe import ByteBpe, decode_documents, encode_documents
from cargomix.llm.merge_trees import MergeRules
from cargomix.small_tables import create_small_df
from tests.llm.corpus import documents, generate_words, create_documents_df
from tests.tables import get_query_plan, run_sql, values


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_corpus_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def assert_same_ids(tokenizer, library, texts: list[str]) -> None:
    ids, counts = tokenizer.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert tokenizer.decode(ids, counts) == texts


@pytest.mark.parametrize("pieces", [6, 400])
def test_merges_leftmost_lowest_rank_pair_first(pieces):
    # Some pairs are ranked ahead of the merges that produce their input tokens.
    merges = [
        (4, 0, 5),
        (0, 0, 2),
        (2, 2, 6),
        (1, 0, 3),
        (2, 1, 4),
        (3, 3, 7),
        (6, 6, 8),
    ]
    rules = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }

    def merge_by_linear_scan(ids: list[int]) -> list[int]:
        while candidates := [
            (*rules[pair], i) for i, pair in enumerate(pairwise(ids)) if pair in rules
        ]:
            _, merged, i = min(candidates)
            ids = [*ids[:i], merged, *ids[i + 2 :]]
        return ids

    rng = random.Random(pieces)
    rows = [rng.choices((0, 0, 1), k=rng.randint(1, 70)) for _ in range(pieces)]
    ids, lengths = MergeRules(merges).apply(
        np.concatenate(rows), np.array([*map(len, rows)])
    )
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [
        *map(merge_by_linear_scan, rows)
    ]


def test_whitespace_contractions_and_special_tokens_match_reference(tokenizer, library):
    fragments = [
        *"ab st'revmld \n\t  1!.é中\0\x1c\x85\xa0😀\u088f",
        "<|endoftext|>",
        "<|end",
        "'re",
        "'ll",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(5000)]
    assert_same_ids(tokenizer, library, [*texts, "a" * 30_001, " " * 999 + "x"])


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=1))
def test_encoding_arbitrary_text_matches_reference(tokenizer, library, texts):
    assert_same_ids(tokenizer, library, texts)


def test_edge_case_rows_round_trip(spark, tokenizer):
    long_text = " ".join(generate_words(1, 1000)) * 500
    docs = create_documents_df(
        spark, [(None, "x"), (1, None), (2, ""), (3, "é"), (3, "é"), (4, long_text)]
    )
    decoded_df = decode_documents(encode_documents(docs, tokenizer), tokenizer)
    assert values(decoded_df, "doc_id", "text") == [
        (None, "x"),
        (1, ""),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (4, long_text),
    ]
    assert "Exchange" not in get_query_plan(decoded_df)
    assert encode_documents(documents(spark, []), tokenizer).isEmpty()


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(
    spark, tokenizer, library
):
    rng = random.Random(2)
    sequences = [[*rng.choices(range(300), k=9), 50256, 99999] for _ in range(200)]
    encoded_df = create_small_df(
        spark,
        enumerate([*sequences, None, [None, -1]]),
        "doc_id long, token_ids array<int>",
    )
    expected = [*library.decode_batch(sequences, skip_special_tokens=False), "", ""]
    assert (
        values(decode_documents(encoded_df, tokenizer), "text", order=["doc_id"])
        == expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_query_matches_reference(spark, data_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        hashes = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        return doc_id, len(ids), *hashes

    docs = run_sql(
        data_dir, "SELECT doc_id, coalesce(text, '') AS text FROM documents ORDER BY 1"
    )
    df = queries.token_digests(spark, data_dir)
    assert values(df, *df.columns) == [
        build_expected_row(**row) for row in docs.to_pylist()
    ]
