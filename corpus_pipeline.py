"""Pipeline that filters, deduplicates, redacts and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

Null and empty texts are treated as clean and as duplicates of each other. Texts are never
truncated. Duplicate rows are reduced to one, rows with a null ID are never deduplicated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cargomix.llm.bpe import encode_documents
from cargomix.llm.decontamination import drop_contaminated_docs
from cargomix.llm.near_duplicates import drop_near_duplicates
from cargomix.llm.personal_data import redact_personal_data
from cargomix.llm.queries import load_corpus_tokenizer, load_training_labels
from cargomix.llm.toxicity import fit_toxicity
from cargomix.sources.tables import read_table
from cargomix.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled ``docs`` and drop every document it flags."""
    return fit_toxicity(docs, load_training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item."""
    return drop_contaminated_docs(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if the column exists."""
    updated_cols = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return redact_personal_data(docs).withColumns(updated_cols)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, ``n_tokens`` and round-tripped ``decoded_text``."""
    return encode_documents(docs, load_corpus_tokenizer(), decode=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
