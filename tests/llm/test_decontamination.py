"""Tests comparing the containment search with a brute-force check of all item-document pairs."""

import pytest

from cargomix.llm import queries, queries_sql
from cargomix.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated_docs,
    find_leaks,
)
from cargomix.small_tables import create_small_df
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_words,
    create_documents_df,
    shingles,
)
from tests.tables import assert_tables_equal, run_sql, values


def benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


@pytest.mark.parametrize(
    "settings",
    [DecontaminationSettings(), DecontaminationSettings(0.3, max_index_entries=1000)],
)
def test_leaks_match_brute_force(spark, settings):
    items = [
        generate_words(size, size) for size in (5, 6, 9, 14, 20, 35, 36, 70, 300)
    ] + [generate_words(1, 3) * 40]
    items += [
        generate_words(2, 12) + generate_words(50 + i, i) for i in range(1, 20, 3)
    ]
    texts = [
        generate_words(7, 60_000) + items[3],
        generate_words(2, 12),
        [],
        items[0][:4],
    ]
    for i, item in enumerate(items):
        mid = len(item) // 2
        filler = generate_words(100 + i, 400)
        texts += [
            item,
            filler + replace_random_words(item, len(item) // 9, i),
            item[:mid] + filler + item[mid:],
        ]
    items, texts = (
        [" ".join(words) for words in word_lists] for word_lists in (items, texts)
    )

    benchmark_shingles = [set(shingles(item)) for item in items]
    expected = [
        (doc_id, item_id, score)
        for doc_id, doc_shingles in enumerate(set(shingles(text)) for text in texts)
        for item_id, item_shingles in enumerate(benchmark_shingles)
        if (score := len(item_shingles & doc_shingles) / len(item_shingles))
        >= settings.containment
    ]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, enumerate(items)), settings
    )
    assert values(leaks_df, "doc_id", "item_id", "containment") == expected


def test_rows_with_null_or_duplicate_ids_are_matched_by_text(spark):
    item = "What is the capital of Atlantis?"
    items_df = benchmark(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "the capital")],
    )
    docs = create_documents_df(
        spark,
        [
            (1, "Q: WHAT, is the\ncapital of atlantis"),
            (1, "the capital"),
            (None, item),
            (2, None),
        ],
    )
    assert values(find_leaks(docs, items_df), "doc_id", "item_id") == [
        (None, None),
        (None, 1),
        (1, None),
        (1, 1),
    ]
    clean_df = drop_contaminated_docs(docs, items_df)
    assert values(clean_df, "doc_id", "text") == [(1, "the capital"), (2, None)]
    assert_columns_preserved(clean_df)


def test_empty_tables_and_null_texts_have_no_leaks(spark):
    items_df = benchmark(spark, [(1, "a b c d e f")])
    docs = documents(spark, ["a b c d e f"])
    for inputs in (
        (docs, items_df.limit(0)),
        (docs.limit(0), items_df),
        (documents(spark, [None]), items_df),
    ):
        assert find_leaks(*inputs).isEmpty()


def test_benchmark_leaks_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.BENCHMARK_LEAKS)
    assert expected.num_rows > 0
    assert_tables_equal(queries.benchmark_leaks(spark, data_dir), expected)
