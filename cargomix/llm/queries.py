"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

They read the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables as needed.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from cargomix.llm import toxicity
from cargomix.llm.bpe import ByteBpe, encode_documents
from cargomix.llm.decontamination import find_leaks
from cargomix.llm.expressions import text_digest, text_or_empty
from cargomix.llm.near_duplicates import cluster_near_duplicates
from cargomix.llm.personal_data import (
    DISCOVERED_KIND,
    PII_RECOGNIZERS,
    find_personal_data,
)
from cargomix.llm.sharding import assign_shards, build_edges_by_key
from cargomix.llm.url_filters import (
    ALLOW,
    BLOCK,
    DEFAULT_BLOCK_PATTERNS,
    classify_urls,
    build_rule_table,
)
from cargomix.sources.tables import read_table
from cargomix.workspace import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
FOLDS = 5
# Allow and block rules for the corpus, keyed by domain and path prefix.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the tokenizer from ``tokenizer_dir``, or the ``TOKENIZER_DIR`` environment variable."""
    return ByteBpe.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list offending sentences as ``start:end`` code points."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, load_training_labels(spark, data_dir))
    sentence_spans = transform(
        "offending", lambda span: concat_ws(":", span.start, span.end)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join(sentence_spans, ",").alias("offending_sentences"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least half the item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = load_corpus_tokenizer(tokenizer_dir)
    return encode_documents(docs, tokenizer, packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its cluster of exact and near-duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts.

    ``size`` includes a separator after the text, and ``text_crc32`` lets readers verify the text.
    ``law`` names the metric being balanced. Graph-based sharding cannot predict a row's shard
    after another shard is added, so ``grown_shard`` is null.
    """
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    docs = materialize(doc_stats, "document-sizes")
    return assign_shards(
        docs, build_edges_by_key(docs, "digest"), shards, col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``.

    Also includes a count per kind and a checksum of the spans of the built-in kinds.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("found", lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    known_spans = F.filter("found", lambda span: span.kind != DISCOVERED_KIND)
    return find_personal_data(read_table(spark, data_dir, "documents"), "found").select(
        "doc_id",
        *map(count_spans, PII_RECOGNIZERS),
        sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by ``SITE_RULES``, falling back to the default block patterns."""
    rules = build_rule_table(
        spark, SITE_RULES, dict.fromkeys(DEFAULT_BLOCK_PATTERNS, BLOCK)
    )
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(urls, rules).select(
        "page_id", "host", "path", "rule", "verdict", "pattern"
    )
