"""Document- and sentence-level toxicity detection, trained on document labels only.

This is multiple-instance learning: a document is toxic if any of its sentences is. Its score is the
noisy-or ``1 - (1 - leak) * product(1 - sentence score)``. The leak term accounts for toxic documents
that no known cue explains, which would otherwise inflate the scores of long documents. A sentence's
score is a logistic function of its cues, which are word and word-stem features.

Spark counts every word and stem across all labelled documents to select the cues. The weights are
then fitted on a bounded sample that represents each document by the positions of its cues.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, log, size, try_divide, xxhash64

from cargomix.functions.numbers import coalesce_zero
from cargomix.llm.batches import (
    to_list_array,
    flatten_list_array,
    select_id_and_text,
    map_texts,
    lengths_to_offsets,
)
from cargomix.llm.expressions import text_digest
from cargomix.llm.words import split_sentences, split_words
from cargomix.operators.lookups import join_lookup, unique_column_name
from cargomix.workspace import materialize_with_metrics

THRESHOLD = 0.5
STEM_LENGTHS = (4, 5, 6, 7)

_SCORES_SCHEMA = (
    "score double, offending array<struct<start: int, end: int, score: double>>"
)
_START_BIAS = -8.0
_START_LEAK = -3.0
_START_WEIGHT = 2.0


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for cue selection and model fitting.

    A cue must be at least ``min_lift`` times as common in toxic documents as in clean ones, with a
    likelihood ratio statistic of at least ``min_evidence``. The top ``max_cues`` by evidence are kept.

    ``max_sample_size`` limits the training sample, measured as documents plus their cues. Larger
    inputs are sampled by a hash of the document id. ``sparsity`` is the L1 penalty on a cue with
    the minimum evidence; the penalty decreases as evidence increases.
    """

    max_cues: int = 20_000
    min_lift: float = 4.0
    min_evidence: float = 7.0
    max_sample_size: int = 2_000_000
    sparsity: float = 0.2
    steps: int = 400
    learning_rate: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or toxicity classifier.

    ``weights`` is keyed by cue, with stems ending in ``*``. ``bias`` and ``leak`` are log-odds.
    """

    weights: Mapping[str, float]
    bias: float
    leak: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1 and ``offending`` sentences.

        Offending sentences have ``start`` and ``end`` code point offsets and their own ``score``.
        They are the sentences of a toxic document that reach ``THRESHOLD``, or its highest-scoring
        ones if none do. Null or empty text gets the leak probability, and long text is not
        truncated. Duplicate rows and null ids are preserved, other columns are ignored, and empty
        input returns no rows.
        """
        return self._scores(select_id_and_text(docs), "doc_id")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows whose text scores below ``threshold``, preserving all columns."""
        digest_col = unique_column_name(docs, "digest")
        with_digest = docs.withColumn(digest_col, text_digest())
        toxic_docs = self._scores(
            with_digest.select(digest_col, "text"), digest_col
        ).filter(col("score") >= threshold)
        return join_lookup(
            with_digest,
            toxic_docs.select(digest_col).distinct(),
            [digest_col],
            "left_anti",
        ).drop(digest_col)

    def _scores(self, texts: DataFrame, key_col: str) -> DataFrame:
        cues = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))

        def score_batch(batch: pa.RecordBatch) -> dict:
            sentences, sentence_counts = _flatten_sentences(batch["text"])
            doc_indices = np.repeat(np.arange(len(batch)), sentence_counts)
            sentence_indices, cue_indices = _match_cues(sentences, cues)
            logits = self.bias + np.bincount(
                sentence_indices, weights[cue_indices], len(sentences)
            )
            hazards = _softplus(self.leak) + np.bincount(
                doc_indices, _softplus(logits), len(batch)
            )
            doc_scores = -np.expm1(-hazards)
            sentence_scores = _logistic(logits)

            max_scores = np.zeros(len(batch))
            np.maximum.at(max_scores, doc_indices, sentence_scores)
            thresholds = np.where(
                doc_scores >= THRESHOLD, np.minimum(max_scores, THRESHOLD), np.inf
            )
            is_offending = sentence_scores >= thresholds[doc_indices]
            lengths = pc.utf8_length(sentences).to_numpy()
            text_starts = lengths_to_offsets(pc.utf8_length(batch["text"]).to_numpy())
            starts = lengths_to_offsets(lengths) - text_starts[doc_indices]
            trimmed_lengths = pc.utf8_length(
                pc.utf8_rtrim_whitespace(sentences.filter(is_offending))
            )
            spans = pa.StructArray.from_arrays(
                [
                    starts[is_offending],
                    starts[is_offending] + trimmed_lengths.to_numpy(),
                    sentence_scores[is_offending],
                ],
                ["start", "end", "score"],
            )
            offending_spans = to_list_array(
                spans, np.bincount(doc_indices[is_offending], minlength=len(batch))
            )
            return {
                key_col: batch[key_col],
                "score": doc_scores,
                "offending": offending_spans,
            }

        return map_texts(
            texts,
            score_batch,
            f"{key_col} {dict(texts.dtypes)[key_col]}, {_SCORES_SCHEMA}",
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as ``toxic`` (1) or not (0) by ``doc_id``.

    Null labels and ids are ignored. Documents are deduplicated by text and label, keeping the
    lowest id, so that harmless words in a heavily duplicated text do not become cues. If either
    class is missing, the model has no cues and scores all texts at roughly the toxic fraction.
    """
    texts = select_id_and_text(docs)
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    deduplicated_labels, class_counts = materialize_with_metrics(
        join_lookup(texts, valid_labels.distinct(), ["doc_id"])
        .groupBy(text_digest().alias("digest"), "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("digest"),
        "examples",
        toxic=count_if("toxic"),
        clean=count_if(~col("toxic")),
    )
    if not (class_counts["toxic"] and class_counts["clean"]):
        odds = (class_counts["toxic"] + 0.5) / (class_counts["clean"] + 1)
        return ToxicityModel({}, -np.inf, float(np.log(odds)))
    examples = join_lookup(texts, deduplicated_labels, ["doc_id"])
    cues = _select_cues(
        examples, class_counts["toxic"], class_counts["clean"], settings
    )
    sample = _sample_training_examples(examples, list(cues), settings)
    evidence = np.array(list(cues.values()))
    weights, bias, leak = _fit_noisy_or(sample, evidence, settings)
    nonzero_weights = {
        cue: weight
        for cue, weight in zip(cues, weights.tolist(), strict=True)
        if weight > 0
    }
    return ToxicityModel(nonzero_weights, bias, leak)


def _flatten_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    sentence_lists = pa.array(
        map(split_sentences, texts.to_pylist()), pa.list_(pa.string())
    )
    return sentence_lists.flatten(), sentence_lists.value_lengths().to_numpy().astype(
        np.int64
    )


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with null where a word is too short."""
    yield words
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _deduplicate_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, code) pairs, excluding negative codes."""
    pairs = np.sort((text_indices << 32 | codes)[codes >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _match_cues(sentences: pa.Array, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence indices and cue indices of all distinct matches."""
    words = split_words(sentences)
    cue_indices = [
        pc.index_in(terms, cues).fill_null(-1)
        for terms in _iter_words_and_stems(words.vocabulary)
    ]
    return _deduplicate_pairs(words.owners, np.array(cue_indices, int)[:, words.codes])


def _select_cues(
    examples: DataFrame,
    num_toxic_docs: int,
    num_clean_docs: int,
    settings: TrainingSettings,
) -> dict[str, float]:
    """Select the top cues and map each to its evidence (likelihood ratio statistic)."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        terms = pa.concat_arrays(
            list(_iter_words_and_stems(words.vocabulary))
        ).dictionary_encode()
        codes = (
            terms.indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
        )
        doc_indices, term_indices = _deduplicate_pairs(
            words.owners, codes[:, words.codes]
        )
        return {
            "cue": terms.dictionary,
            "toxic": np.bincount(
                term_indices[is_toxic[doc_indices]], minlength=len(terms.dictionary)
            ),
            "clean": np.bincount(
                term_indices[~is_toxic[doc_indices]], minlength=len(terms.dictionary)
            ),
        }

    toxic_count = col("toxic")
    clean_count = col("clean")

    def g_test_term(observed: Column, class_size: int) -> Column:
        expected = (toxic_count + clean_count) * (
            class_size / (num_toxic_docs + num_clean_docs)
        )
        return coalesce_zero(2 * observed * log(try_divide(observed, expected)))

    ranked_cues = (
        map_texts(examples, count_doc_frequencies, "cue string, toxic long, clean long")
        .groupBy("cue")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean"))
        .filter(
            toxic_count / num_toxic_docs
            >= settings.min_lift * clean_count / num_clean_docs
        )
        .withColumn(
            "evidence",
            g_test_term(toxic_count, num_toxic_docs)
            + g_test_term(clean_count, num_clean_docs),
        )
        .filter(col("evidence") >= settings.min_evidence)
        .orderBy(desc("evidence"), "cue")
    )
    return {row.cue: row.evidence for row in ranked_cues.take(settings.max_cues)}


def _sample_training_examples(
    examples: DataFrame, cues: list[str], settings: TrainingSettings
) -> pa.Table:
    """Collect a sample of examples, each encoded as its label, sentence count and cue matches."""
    cue_array = pa.array(cues, pa.string())

    def locate_cues(batch: pa.RecordBatch) -> dict:
        sentences, sentence_counts = _flatten_sentences(batch["text"])
        sentence_indices, cue_indices = _match_cues(sentences, cue_array)
        doc_indices = np.repeat(np.arange(len(batch)), sentence_counts)[
            sentence_indices
        ]
        match_counts = np.bincount(doc_indices, minlength=len(batch))
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "sentences": sentence_counts,
            "places": to_list_array(
                sentence_indices - lengths_to_offsets(sentence_counts)[doc_indices],
                match_counts,
            ),
            "cues": to_list_array(cue_indices, match_counts),
        }

    schema = (
        "doc_id long, toxic boolean, sentences long, places array<int>, cues array<int>"
    )
    features, metrics = materialize_with_metrics(
        map_texts(examples, locate_cues, schema),
        "cue-bags",
        size=F.sum(1 + size("cues")),
    )
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        features.filter(uniform_hash <= settings.max_sample_size / metrics["size"])
        .toArrow()
        .sort_by("doc_id")
    )


def _fit_noisy_or(
    sample: pa.Table, evidence: np.ndarray, settings: TrainingSettings
) -> tuple[np.ndarray, float, float]:
    """Maximise the penalised likelihood of the document labels with Adam.

    Weights are constrained to be non-negative so that a harmless word cannot offset a toxic one.
    The L1 penalty then prunes cues whose documents are already explained by stronger cues.
    """
    is_toxic = sample["toxic"].to_numpy()
    sentence_counts = sample["sentences"].to_numpy()
    (positions, match_counts), (cue_indices, _) = flatten_list_array(
        sample["places"]
    ), flatten_list_array(sample["cues"])
    sentence_keys = np.repeat(np.arange(len(sample)), match_counts) << 32 | positions
    unique_keys, sentence_indices = np.unique(sentence_keys, return_inverse=True)
    doc_indices = unique_keys >> 32
    unmatched_counts = sentence_counts - np.bincount(doc_indices, minlength=len(sample))
    penalties = settings.sparsity * settings.min_evidence / evidence

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        logits = bias + np.bincount(
            sentence_indices, weights[cue_indices], len(doc_indices)
        )
        hazards = _softplus(leak) + unmatched_counts * _softplus(bias)
        hazards += np.bincount(doc_indices, _softplus(logits), len(sample))
        hazard_grad = 1 + is_toxic / np.expm1(-hazards)
        logit_grad = hazard_grad[doc_indices] * _logistic(logits)
        weight_grad = (
            np.bincount(cue_indices, logit_grad[sentence_indices], len(evidence))
            + penalties
        )
        bias_grad = logit_grad.sum() + hazard_grad @ unmatched_counts * _logistic(bias)
        return np.append(weight_grad, [bias_grad, hazard_grad.sum() * _logistic(leak)])

    params = np.append(
        np.full(len(evidence), _START_WEIGHT), [_START_BIAS, _START_LEAK]
    )
    first_moment = second_moment = np.zeros_like(params)
    for step in range(1, settings.steps + 1):
        grad = compute_gradient(params[:-2], *params[-2:])
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
        )
        params -= settings.learning_rate * (1 - step / settings.steps) * direction
        params[:-2] = np.maximum(params[:-2], 0)
    return params[:-2], float(params[-2]), float(params[-1])


def _softplus(logit):
    """Convert a logit to ``-log(1 - p)``, which is additive under the noisy-or."""
    return np.logaddexp(0, logit)


def _logistic(logit):
    return -np.expm1(-_softplus(logit))
