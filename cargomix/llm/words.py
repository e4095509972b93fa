"""Sentence splitting, word tokenization and shingling for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_SENTENCE_PATTERN = re.compile(
    r"(?=.)(?:[^.!?。！？\n]++|[.!?]++(?!\s))*+[.!?。！？]*+\s*+", re.DOTALL
)


def split_sentences(text: str) -> list[str]:
    """Split after newlines and sentence-ending punctuation.

    Trailing whitespace is preserved, so the sentences concatenate to the original text.
    """
    return _SENTENCE_PATTERN.findall(text)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finalizer, deterministically across machines."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIER_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """The lowercased words of a batch of texts, in order, encoded as indices into ``vocabulary``.

    ``owners`` holds each word's text index and ``counts`` holds each text's word count.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all word shingles, in order, and the shingle count per text.

        A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
        """
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = pd.util.hash_array(vocab_bytes, categorize=False)[self.codes]
        words_left = np.cumsum(self.counts)[self.owners] - np.arange(len(word_hashes))
        shingle_hashes = word_hashes
        for offset in range(1, shingle_size):
            shingle_hashes = shingle_hashes * GOLDEN_GAMMA + np.roll(
                word_hashes, -offset
            ) * (words_left > offset)
        is_shingle_start = (words_left >= shingle_size) | (
            words_left == self.counts[self.owners]
        )
        shingle_counts = np.bincount(
            self.owners[is_shingle_start], minlength=len(self.counts)
        )
        return mix64(shingle_hashes[is_shingle_start]), shingle_counts


def split_words(texts: pa.Array, keep_punctuation: bool = False) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric words; ``keep_punctuation`` splits on whitespace only."""
    texts = pc.utf8_lower(texts)
    if not keep_punctuation:
        texts = pc.replace_substring_regex(texts, r"[^\pL\pN\pM\s]+", " ")
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_nonempty]
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty],
        text_indices,
        word_counts,
    )
