"""Tests that shards are balanced, have contiguous slot numbers and keep the edge cut small."""

import random

import numpy as np
import pandas as pd
from pyspark.sql.functions import lit

from cargomix.llm import queries
from cargomix.llm.sharding import assign_shards, build_edges_by_key
from cargomix.small_tables import create_small_df
from tests.llm.corpus import assert_columns_preserved, documents, create_documents_df
from tests.tables import get_query_plan, run_sql


def collect_and_validate_shards(sharded_df) -> pd.DataFrame:
    pdf = sharded_df.toArrow().to_pandas()
    for _, slots in pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    return pdf


def test_colocates_communities_when_shards_are_at_capacity(spark):
    rng = random.Random(1)
    edges = np.array(
        [
            (node, rng.randrange(node % 2, 200, 2))
            for node in range(200)
            for _ in range(2)
        ]
    )
    edges_df = create_small_df(spark, edges.tolist(), "left long, right long")
    pdf = collect_and_validate_shards(
        assign_shards(documents(spark, [""] * 200), edges_df, 2, lit(1), max_rounds=4)
    )
    shard_ids = pdf.set_index("doc_id").shard.sort_index().to_numpy()
    assert np.bincount(shard_ids).tolist() == [100, 100]
    assert np.mean(shard_ids[edges[:, 0]] != shard_ids[edges[:, 1]]) < 0.3


def test_splits_oversized_group_and_assigns_edge_case_rows(spark):
    rows = [(i, "copy" if i < 40 else str(i)) for i in range(96)]
    docs = create_documents_df(
        spark,
        [*rows, (None, "copy"), (None, None), (95, "95"), (97, None), (0, "copy")],
    )
    edges_df = build_edges_by_key(docs, "text").union(
        create_small_df(spark, [(1, 999), (None, 2)], "a long, b long")
    )
    sharded_df = assign_shards(docs, edges_df, 4, lit(None))
    pdf = collect_and_validate_shards(sharded_df)
    assert sorted(pdf.shard.value_counts()) == [25, 25, 25, 26]
    assert pdf[pdf.text == "copy"].shard.value_counts().max() >= 25
    assert_columns_preserved(sharded_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert assign_shards(
        empty_df, build_edges_by_key(empty_df, "text"), 8, lit(1)
    ).isEmpty()


def test_shards_query_balances_bytes_and_colocates_duplicates(spark, data_dir):
    sharded_df = queries.balanced_shards(spark, data_dir)
    texts_pdf = run_sql(
        data_dir, "SELECT doc_id, coalesce(text, '') AS text FROM documents"
    ).to_pandas()
    pdf = collect_and_validate_shards(sharded_df).merge(
        texts_pdf, how="outer", validate="1:1"
    )
    loads = pdf.groupby("shard")["size"].sum()
    assert pdf["size"].tolist() == [len(text.encode()) + 1 for text in pdf.text]
    assert len(loads) == 8 and (loads - loads.mean()).abs().max() <= pdf["size"].max()
    assert pdf.groupby("text").shard.nunique().max() == 1
    assert "Python" not in get_query_plan(sharded_df)
