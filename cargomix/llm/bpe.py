"""Byte-level BPE encoding and decoding with a vocabulary in the ``tokenizer.json`` format.

Texts are split into pre-tokens, each roughly a word with its leading space. Pre-tokens are
deduplicated per batch, then merged using the segment trees in ``merge_trees``. No shuffle is
required.
"""

from __future__ import annotations

import json
import re
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from tokenizers import Regex, normalizers

from cargomix.llm.batches import (
    to_list_array,
    flatten_list_array,
    select_id_and_text,
    map_batches,
    map_texts,
    concat_ranges,
    lengths_to_offsets,
)
from cargomix.llm.merge_trees import MergeRules

MAX_TOKENIZER_BYTES = 64 << 20
# English contraction suffixes that byte-level tokenizers keep together with their apostrophe.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def encode_documents(
    docs: DataFrame, tokenizer: ByteBpe, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed``.
    ``decode`` adds ``decoded_text``, decoded from the ids in the same pass. Special tokens are not
    inserted, but any that appear literally in the text are mapped to their ids.

    Null or empty text produces no tokens, and text is never truncated. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids, counts = broadcast_tokenizer.value.encode(batch["text"])
        ids_per_doc = (
            _to_binary_array(ids.astype("<u4"), 4 * counts)
            if packed
            else to_list_array(ids, counts)
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": counts,
            "token_ids": ids_per_doc,
            "decoded_text": (
                broadcast_tokenizer.value.decode(ids, counts) if decode else None
            ),
        }

    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return map_texts(
        select_id_and_text(docs),
        encode_batch,
        schema + decode * ", decoded_text string",
    )


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's ``token_ids`` array, returning ``doc_id`` and ``text``.

    Null and unknown token ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)
    ids = coalesce(array_compact("token_ids"), array()).cast("array<long>")

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text": broadcast_tokenizer.value.decode(*flatten_list_array(batch["ids"])),
        }

    return map_batches(
        encoded_df.select(col("doc_id").cast("long"), ids.alias("ids")),
        decode_batch,
        "doc_id long, text string",
        lambda batch: pc.list_value_length(batch["ids"]),
    )


class ByteBpe:
    """A byte-level BPE tokenizer. Unsupported settings that affect token ids raise an error."""

    def __init__(self, definition: dict):
        _validate_tokenizer_definition(definition)
        vocabulary = definition["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        merges = definition["model"]["merges"]
        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in merges
        ]
        # Deduplicate merge pairs; the last occurrence determines the rank.
        pairs = reversed(dict.fromkeys(reversed(pairs)))
        self._rules = MergeRules(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._byte_ids = np.array([vocabulary[character] for character in alphabet])
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._classes = _build_character_classes()

        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocabulary.items()
            if token not in self._added
        } | {token_id: token.encode() for token, token_id in self._added.items()}
        # The last entry is an empty sentinel used for all unknown ids.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBpe:
        """Load a tokenizer from a driver-local file. Size is limited because it is broadcast."""
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(
                f"{path} is larger than the {MAX_TOKENIZER_BYTES} bytes supported"
            )
        return cls(json.loads(Path(path).read_bytes()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        pretokens, pretoken_counts = self._pieces(texts.to_pylist())
        pretokens = pretokens.dictionary_encode()
        unique_pretokens = pretokens.dictionary
        codes = pretokens.indices.to_numpy()
        data, lengths = _flatten_binary_array(unique_pretokens)
        ids, lengths = self._rules.apply(self._byte_ids[data], lengths)
        starts = lengths_to_offsets(lengths)

        added_tokens = pa.array([token.encode() for token in self._added], pa.binary())
        added_indices = (
            pc.index_in(unique_pretokens, added_tokens).fill_null(-1).to_numpy()
        )
        is_added = added_indices >= 0
        ids[starts[is_added]] = np.array(list(self._added.values()))[
            added_indices[is_added]
        ]
        lengths[is_added] = 1

        tokens_per_pretoken = lengths[codes]
        flat_ids = ids.astype(np.int32)[
            concat_ranges(starts[codes], tokens_per_pretoken)
        ]
        return flat_ids, _sums(tokens_per_pretoken, pretoken_counts)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Decode concatenated token ids into texts, given the token count per text."""
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, lengths = _flatten_binary_array(token_bytes)
        texts = _to_binary_array(data, _sums(lengths, counts)).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _pieces(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the UTF-8 pre-tokens of all texts and the pre-token count per text.

        A pre-token is an added token, a contraction, or a run of one character class: letters,
        numbers, whitespace or other. The last whitespace character before a run is split off, and
        is prepended to that run if it is a plain space.
        """
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        added_spans = self._added_spans(joined, text_offsets)
        hard_boundaries = np.zeros(len(code_points) + 1, bool)
        hard_boundaries[text_offsets] = hard_boundaries[added_spans.ravel()] = True

        classes = self._classes[code_points]
        splits = hard_boundaries.copy()
        splits[1:-1] |= classes[1:] != classes[:-1]
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & splits[1:-1] & ~hard_boundaries[1:-1]
        )
        splits[last_spaces] = True
        splits[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        for match in re.finditer("|".join(CONTRACTIONS), joined):
            start, end = match.span()
            if splits[start] and not hard_boundaries[start + 1 : end].any():
                splits[start + 1], splits[end] = False, True
        splits[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False

        data = np.frombuffer(joined.encode(), np.uint8)
        splits = np.flatnonzero(splits)
        character_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        pretokens = _to_binary_array(data, np.diff(character_starts[splits]))
        return pretokens, np.diff(np.searchsorted(splits, text_offsets))

    def _added_spans(self, joined: str, text_offsets: np.ndarray) -> np.ndarray:
        found_tokens = sorted(
            (token for token in self._added if token in joined), key=len, reverse=True
        )
        pattern = re.compile("|".join(map(re.escape, found_tokens)))
        text_bounds = zip(text_offsets, text_offsets[1:]) if found_tokens else ()
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(joined, *bounds)
        ]
        return np.array(spans, int).reshape(-1, 2)


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(name)
            for token in definition["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix or options is supported"
        )


def _build_byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest to U+0100 onward."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


@cache
def _build_character_classes() -> np.ndarray:
    """Classify each code point using the Unicode version of the ``tokenizers`` library."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = (
        code_points[(code_points < 0xD800) | (code_points > 0xDFFF)]
        .tobytes()
        .decode("utf-32-le")
    )
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
            characters
        )
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return classes


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split the buffer of ``data`` into binary values with the given byte lengths."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _flatten_binary_array(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``_to_binary_array``. ``values`` must not be a slice of another array."""
    lengths = pc.binary_length(values).to_numpy().astype(np.int64)
    return np.frombuffer(values.buffers()[2], np.uint8)[: lengths.sum()], lengths


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(lengths))])
