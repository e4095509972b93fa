"""Detect each file's license from its own notice or the nearest license file up the tree.

Notices are matched by cosine similarity between sparse TF-IDF vectors of unigrams and bigrams. A
notice may appear anywhere, so each template is compared with every sentence window of similar
length. IDF is computed over licenses rather than files, which favors terms that distinguish
licenses and makes each file's result independent of the rest of the corpus.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_extract,
    sequence,
    struct,
    transform,
    when,
)

from cargomix.llm.batches import map_texts
from cargomix.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from cargomix.llm.words import TokenizedTexts, split_sentences, split_words
from cargomix.operators.lookups import join_lookup
from cargomix.workspace import materialize

MIN_SIMILARITY = 0.8
UNKNOWN_LICENSE = "NOASSERTION"
MAX_TEMPLATE_CHARACTERS = 4 << 20

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser))?\z"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Resolve the applicable license for each ``(doc_id, path, text)`` row.

    Returns ``doc_id``, ``path``, ``license``, the ``similarity`` of the notice to its template,
    and ``inherited_from``, the license file's path (null if the file has its own notice). The
    last three are null if no license applies. A license file that matches no template gets
    ``UNKNOWN_LICENSE`` and still overrides license files in ancestor folders. If a folder has
    several, the most similar is used, with ties going to the last by name. A file with a null
    path does not inherit a license.

    Null or empty texts have no notice of their own, and long texts are not truncated. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    is_license_file = col("path").rlike(_LICENSE_FILE_PATTERN)
    notices = find_notices(files, templates, min_similarity).withColumns(
        {
            "license": coalesce("license", when(is_license_file, UNKNOWN_LICENSE)),
            "folder": regexp_extract("path", "(?s)^.*/", 0),
        }
    )
    notices = materialize(notices, "notices")
    folder_licenses = (
        notices.filter(is_license_file)
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.max(struct("similarity", "path", "license")).alias("above"))
    )
    # Expand ancestors once per folder rather than once per file.
    depths = sequence(lit(0), regexp_count("folder", lit("/")))
    ancestors = transform(
        depths,
        lambda depth: when(depth == 0, "").otherwise(
            concat(
                call_function("substring_index", "folder", lit("/"), depth), lit("/")
            )
        ),
    )
    folder_ancestors = (
        notices.select("folder").distinct().withColumn("ancestor", explode(ancestors))
    )
    nearest_licenses = (
        join_lookup(folder_ancestors, folder_licenses, ["ancestor"])
        .groupBy("folder")
        .agg(max_by("above", length("ancestor")).alias("above"))
    )
    should_inherit = col("license").isNull()
    return join_lookup(notices, nearest_licenses, ["folder"], "left").select(
        "doc_id",
        "path",
        coalesce("license", "above.license").alias("license"),
        coalesce("similarity", when(should_inherit, col("above.similarity"))).alias(
            "similarity"
        ),
        when(should_inherit, col("above.path")).alias("inherited_from"),
    )


def find_notices(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``path`` with its notice's ``license`` and ``similarity``.

    The most similar notice is used, with ties going to the longer template. Many open licenses
    start with "All rights reserved", so it is used only if no other notice matches.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    matcher_bc = files.sparkSession.sparkContext.broadcast(
        _TemplateMatcher(templates, min_similarity)
    )

    def match_batch(batch: pa.RecordBatch) -> dict:
        licenses, similarities = zip(
            *matcher_bc.value.best_matches(batch["text"]), strict=True
        )
        return {
            "doc_id": batch["doc_id"],
            "path": batch["path"],
            "license": licenses,
            "similarity": similarities,
        }

    texts = files.select(col("doc_id").cast("long"), "path", "text")
    return map_texts(
        texts,
        match_batch,
        "doc_id long, path string, license string, similarity double",
    )


class _TemplateMatcher:
    """Matches texts against license templates stored as sparse, L2-normalized TF-IDF vectors."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        self.min_similarity = min_similarity
        self.licenses = [spdx_id for spdx_id, _ in templates]
        word_lists = _to_word_lists(
            split_words(pa.array([text for _, text in templates], pa.string()))
        )
        self.lengths = [len(words) for words in word_lists]

        licenses_by_term = defaultdict(set)
        for spdx_id, words in zip(self.licenses, word_lists, strict=True):
            for term in _count_terms(words):
                licenses_by_term[term].add(spdx_id)
        self.unseen_idf = 1 + math.log(1 + len(set(self.licenses)))
        self.idf = {
            term: self.unseen_idf - math.log(1 + len(ids))
            for term, ids in licenses_by_term.items()
        }
        self.vectors = [self._unit_vector(words) for words in word_lists]

        # Each word's contribution to each template's squared norm; bigrams are split evenly.
        contributions = defaultdict(lambda: np.zeros(len(templates)))
        for template_id, vector in enumerate(self.vectors):
            for term, weight in vector.items():
                for word in term:
                    contributions[word][template_id] += weight**2 / len(term)
        self.words = pa.array(list(contributions), pa.string())
        self.parts = np.array(list(contributions.values())).reshape(
            len(contributions), len(templates)
        )

    def best_matches(
        self, texts: pa.Array
    ) -> Iterator[tuple[str | None, float | None]]:
        """Yield each text's best-matching license and its similarity.

        Only texts with at least one candidate template are split into sentences.
        """
        candidates_by_text = [
            np.flatnonzero(
                self._within_reach(self.parts[np.unique(word_ids)].sum(axis=0))
            )
            for word_ids in self._known_words(split_words(texts))
        ]
        sentences_by_text = [
            split_sentences(text.as_py()) if len(template_ids) else []
            for text, template_ids in zip(texts, candidates_by_text, strict=True)
        ]
        tokenized = split_words(pa.array(chain(*sentences_by_text), pa.string()))
        sentences = zip(_to_word_lists(tokenized), self._known_words(tokenized))
        for template_ids, text_sentences in zip(
            candidates_by_text, sentences_by_text, strict=True
        ):
            matches = [
                (
                    self.licenses[i] != ALL_RIGHTS_RESERVED,
                    similarity,
                    self.lengths[i],
                    self.licenses[i],
                )
                for i, similarity in self._similarities(
                    [*islice(sentences, len(text_sentences))], template_ids
                )
                if similarity >= self.min_similarity
            ]
            _, similarity, _, spdx_id = max(matches, default=[None] * 4)
            yield spdx_id, similarity

    def _within_reach(self, coverage: np.ndarray) -> np.ndarray:
        """Check whether the upper bound on cosine similarity meets ``min_similarity``.

        The bound is the norm of the template vector restricted to the words present in the text.
        """
        return coverage >= self.min_similarity**2 - 1e-9

    def _similarities(
        self, sentences: list[tuple[list[str], np.ndarray]], template_ids: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Yield the template id and cosine similarity for each candidate sentence window.

        Windows start at each sentence and end at the sentence boundaries on either side of the
        template's length. Leading and trailing words that are not in the template, such as
        "this file is", are trimmed.
        """
        if not sentences:
            return
        word_lists, known_word_ids = zip(*sentences, strict=True)
        words = [word for word_list in word_lists for word in word_list]
        offsets = np.cumsum([0, *map(len, word_lists)])
        contributions = self.parts[:, template_ids]
        coverage = [contributions[word_ids].sum(axis=0) for word_ids in known_word_ids]
        coverage = np.cumsum([np.zeros(len(template_ids)), *coverage], axis=0)
        for template_id, prefix_sums in zip(template_ids, coverage.T, strict=True):
            vector = self.vectors[template_id]
            upper_ends = np.searchsorted(offsets, offsets + self.lengths[template_id])
            for ends in (upper_ends - 1, np.minimum(upper_ends, len(sentences))):
                for start in np.flatnonzero(
                    self._within_reach(prefix_sums[ends] - prefix_sums)
                ):
                    window = words[offsets[start] : offsets[ends[start]]]
                    match_indices = [
                        i for i, word in enumerate(window) if (word,) in vector
                    ] or [0]
                    window_vector = self._unit_vector(
                        window[match_indices[0] : match_indices[-1] + 1]
                    )
                    cosine = sum(
                        vector.get(term, 0) * weight
                        for term, weight in window_vector.items()
                    )
                    yield template_id, round(cosine, 9)

    def _known_words(self, tokenized: TokenizedTexts) -> list[np.ndarray]:
        """Map each text's words to row indices in ``parts``, skipping out-of-vocabulary words."""
        word_ids = (
            pc.index_in(tokenized.vocabulary, self.words)
            .fill_null(-1)
            .to_numpy()[tokenized.codes]
        )
        counts = np.bincount(
            tokenized.owners[word_ids >= 0], minlength=len(tokenized.counts)
        )
        return np.split(word_ids[word_ids >= 0], np.cumsum(counts)[:-1])

    def _unit_vector(self, words: list[str]) -> dict[tuple[str, ...], float]:
        counts = _count_terms(words).items()
        weights = {
            term: count * self.idf.get(term, self.unseen_idf) for term, count in counts
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def _to_word_lists(tokenized: TokenizedTexts) -> list[list[str]]:
    words = tokenized.vocabulary.to_numpy(zero_copy_only=False)[
        tokenized.codes
    ].tolist()
    return [
        words[start:end] for start, end in pairwise([0, *np.cumsum(tokenized.counts)])
    ]


def _count_terms(words: list[str]) -> Counter:
    return Counter([*zip(words), *pairwise(words)])
