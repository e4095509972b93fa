"""Tests for the noisy-OR toxicity model. All words, including the insults, are synthetic."""

import pytest
from pyspark.sql.functions import avg, expr

from cargomix.llm import queries
from cargomix.llm.toxicity import ToxicityModel, TrainingSettings, fit_toxicity
from cargomix.llm.words import split_sentences
from cargomix.small_tables import create_small_df
from cargomix.sources.tables import read_table
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_words,
    create_documents_df,
)
from tests.tables import values


def text(seed: int, insult: str | None = None) -> str:
    sentences = [generate_words(100 * seed + i, 6) for i in range(1 + seed % 9)]
    sentences[seed % len(sentences)] += [insult] * bool(insult)
    return " ".join(f"{' '.join(words)}." for words in sentences)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        text(i, f"zorkl{generate_words(i, 1)[0]}" if i % 5 == 0 else None)
        for i in range(400)
    ]
    texts += ["Tulips bloom, you zorkling."] * 50
    label_rows = [
        (doc_id, int("zorkl" in doc_text)) for doc_id, doc_text in enumerate(texts)
    ]
    return documents(spark, [*texts, None]), labels(
        spark, [*label_rows * 2, (450, None), (None, 1), (999, 1)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_locates_toxic_sentence_from_document_level_labels(spark, model):
    toxic_text = "Größe 😀 is fine. What a ZORKLISH idea!  It is.\nSee you"
    (row,) = model.score(documents(spark, [toxic_text])).collect()
    assert row.score > 0.9
    assert [toxic_text[span.start : span.end] for span in row.offending] == [
        "What a ZORKLISH idea!"
    ]


def test_long_text_and_duplicated_context_do_not_cause_false_positives(spark, model):
    long_text = " ".join(text(seed) for seed in range(1000, 1400))
    scores = values(
        model.score(
            documents(spark, [long_text, "Tulips bloom.", f"{long_text} zorkl"])
        ),
        "score",
        order=["doc_id"],
    )
    assert max(scores[:2]) < 0.5 < scores[2]


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    even_odds_model = ToxicityModel({"bad": 40.0}, bias=-40.0, leak=0.0)
    texts = [None, "", "Bad bad.", "Bad. Good. Bad."]
    scores = values(
        even_odds_model.score(documents(spark, texts)), "score", order=["doc_id"]
    )
    assert scores == pytest.approx([0.5, 0.5, 0.75, 0.875])


def test_null_and_duplicate_rows_are_classified_by_text_only(spark, model):
    docs = create_documents_df(
        spark,
        [(1, "zorkl"), (1, "fine"), (None, "zorkl"), (None, None), *[(2, "")] * 2],
    )
    filtered_df = model.drop_toxic(docs)
    assert values(filtered_df, "doc_id", "text") == [
        (None, None),
        (1, "fine"),
        (2, ""),
        (2, ""),
    ]
    assert_columns_preserved(filtered_df)
    assert model.score(docs.limit(0)).isEmpty()


def test_learns_toxic_feature_with_capped_sample_size(examples):
    weights = fit_toxicity(*examples, TrainingSettings(max_sample_size=200)).weights
    assert max(weights, key=weights.get) in ("zork*", "zorkl*")


@pytest.mark.parametrize(
    "marks", [[], [(0, 0), (1, 0)], [(0, 0), (1, 0), (2, 0), (3, 1)]]
)
def test_drops_nothing_when_training_data_is_insufficient(spark, marks):
    docs = documents(spark, ["a", "b", "c", "d"])
    assert fit_toxicity(docs, labels(spark, marks)).drop_toxic(docs).count() == 4


@pytest.mark.parametrize("whole", ["", "\n\n", "a.b c... d?! \n e", "好。不", " . . "])
def test_sentence_splitting_is_lossless(whole):
    assert "".join(split_sentences(whole)) == whole and all(split_sentences(whole))


def test_held_out_accuracy_exceeds_baseline(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    accuracy, baseline = held_out_df.agg(
        expr("avg(int(predicted = toxic))"), 1 - avg("toxic")
    ).first()
    assert accuracy > max(baseline, 0.93)
    doc_count = read_table(spark, data_dir, "documents").count()
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == doc_count
