"""End-to-end pipeline tests on synthetic documents with a fictional insult and email address."""

import corpus_pipeline
from cargomix.small_tables import create_small_df
from tests.llm.corpus import generate_words, create_documents_df
from tests.tables import values

BENCHMARK_ITEM = "which of these five words comes first in the alphabet"


def write_tables(spark, folder, docs, labels, items) -> str:
    tables = {
        "documents": create_documents_df(spark, docs).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_small_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_df(
            spark, enumerate(items), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = [" ".join(generate_words(seed, 80)) for seed in range(100)]
    toxic = [
        f"{' '.join(generate_words(seed, 20))}. You zorkl." for seed in range(100, 130)
    ]
    to_drop = [
        clean[0],
        f"{clean[1]} again",
        f"Quiz: {BENCHMARK_ITEM}?",
        "Unlabelled zorkl!",
        "",
    ]
    texts = [*clean, *toxic, None, "Write to a.b@mail.example now", *to_drop]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(130)]
    docs = [*enumerate(texts), (5, clean[5]), (None, "No id")]

    tokens_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs, labels, [BENCHMARK_ITEM])
    )
    expected = [
        (None, "No id"),
        *enumerate(clean),
        (130, ""),
        (131, "Write to [EMAIL] now"),
    ]
    assert values(tokens_df, "doc_id", "decoded_text") == expected
    assert tokens_df.filter("n_tokens != size(token_ids)").isEmpty()


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_redaction_recomputes_n_chars(spark):
    text = "to someone@mail.example"
    docs = create_small_df(
        spark, [(1, text, len(text))], "doc_id long, text string, n_chars long"
    )
    redacted_df = corpus_pipeline.redact(spark, docs, "")
    assert redacted_df.dtypes == docs.dtypes and values(redacted_df, "n_chars") == [
        len("to [EMAIL]")
    ]
