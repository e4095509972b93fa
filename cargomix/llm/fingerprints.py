"""Compact fingerprints for estimating the Jaccard similarity of two texts.

One-permutation MinHash hashes each shingle once and keeps the minimum hash per bin (Li, Owen
and Zhang, 2012). Optimal densification fills empty bins from non-empty ones (Shrivastava, 2017),
and only a few low bits of each bin are stored (Li and König, 2010).

Uses only native column expressions, so there is no shuffle and no Python runs on the executors.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    concat,
    expr,
    format_string,
    get,
    greatest,
    lit,
    lower,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cargomix.llm.expressions import let, text_or_empty

_BITS_PER_WORD = 64
_FAST_PATH_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Compute MinHash fingerprints with ``2 ** bin_bits`` bins of ``value_bits`` bits each.

    The defaults produce 128-byte fingerprints with an estimation error of about 0.03.

    Text is lowercased and split on whitespace. A text with fewer than ``shingle_words`` words forms
    a single shingle, so null and empty texts match each other exactly and match nothing else.
    """

    bin_bits: int = 8
    value_bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.value_bits not in (1, 2, 4, 8, 16)
            or self.bins * self.value_bits < _BITS_PER_WORD
        ):
            raise ValueError(
                "value_bits must be 1, 2, 4, 8 or 16, and all bins fill 64 bits"
            )

    @property
    def bins(self) -> int:
        return 1 << self.bin_bits

    def add_to(self, docs: DataFrame, output_col: str = "fingerprint") -> DataFrame:
        """Add the fingerprint of each row's ``text`` as ``output_col``.

        The fingerprint depends only on the full text. Duplicate rows and all other columns are
        preserved, and empty input returns no rows.
        """
        return docs.withColumn(output_col, self.fingerprint("text"))

    def fingerprint(self, text: Column | str) -> Column:
        """Return the bins packed into an array of 64-bit words."""
        return let(self._bin_minima(self._shingle_hashes(text)), self._pack)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) as the chance-corrected fraction of equal bins."""
        low_bit_mask = sum(
            1 << bit for bit in range(0, _BITS_PER_WORD, self.value_bits)
        )

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = (
                shiftrightunsigned(left_word.bitwiseXOR(right_word), bit)
                for bit in range(self.value_bits)
            )
            diff_bits = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return bit_count(
                diff_bits.bitwiseAND(low_bit_mask) if self.value_bits > 1 else diff_bits
            )

        mismatch_count = aggregate(
            zip_with(left, right, count_mismatches), lit(0), operator.add
        )
        return greatest(
            1 - mismatch_count / self.bins / (1 - 0.5**self.value_bits), lit(0.0)
        )

    def _shingle_hashes(self, text: Column | str) -> Column:
        """Hash shingles to even 64-bit integers; odd values are reserved as empty-bin sentinels."""

        def hash_shingles(words: Column) -> Column:
            shingle_count = greatest(size(words) - self.shingle_words + 1, lit(1))
            return transform(
                sequence(lit(1), shingle_count),
                lambda i: shiftleft(xxhash64(F.slice(words, i, self.shingle_words)), 1),
            )

        return let(
            array_remove(split(lower(text_or_empty(text)), r"(?U)\s+"), ""),
            hash_shingles,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin in order, or null for empty bins.

        A hash's high bits determine its bin. Each bin's maximum value is added as a sentinel before
        sorting, so every bin has a first element.
        """
        shift = _BITS_PER_WORD - self.bin_bits
        bin_ids = range(-self.bins // 2, self.bins // 2)
        sentinels = expr(
            f"array({', '.join(f'{((bin_id + 1) << shift) - 1}L' for bin_id in bin_ids)})"
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda x, i: ~shiftright(x, shift).eqNullSafe(
                    shiftright(get(sorted_hashes, i - 1), shift)
                ),
            )

        min_hashes = let(sort_array(concat(hashes, sentinels)), take_first_per_bin)
        return transform(min_hashes, lambda x: when(x.bitwiseAND(1) == 0, x))

    def _pack(self, min_hashes: Column) -> Column:
        bins_per_word = _BITS_PER_WORD // self.value_bits
        value_mask = (1 << self.value_bits) - 1

        def pack_words(non_empty_bins: Column) -> Column:
            def append_bin(word: Column, bin_index: Column) -> Column:
                # Rehash per bin so that bins densified from the same value collide independently.
                value = xxhash64(
                    self._densified(min_hashes, non_empty_bins, bin_index), bin_index
                ).bitwiseAND(value_mask)
                return shiftleft(word, self.value_bits).bitwiseOR(value)

            return transform(
                sequence(lit(0), lit(self.bins - 1), lit(bins_per_word)),
                lambda start: aggregate(
                    sequence(start, start + bins_per_word - 1),
                    lit(0).cast("long"),
                    append_bin,
                ),
            )

        all_bins = sequence(lit(0), lit(self.bins - 1))
        return let(F.filter(all_bins, lambda i: min_hashes[i].isNotNull()), pack_words)

    def _densified(
        self, min_hashes: Column, non_empty_bins: Column, bin_index: Column
    ) -> Column:
        """Return a bin's value, falling back to the first non-empty bin in its probe sequence.

        The sequence starts with a few independent random probes, followed by all bins ranked by
        hash. It is the same for every text and always reaches a non-empty bin.
        """
        probes = (
            min_hashes[F.hash(bin_index, lit(attempt)).bitwiseAND(self.bins - 1)]
            for attempt in range(_FAST_PATH_PROBES)
        )
        ranked_bins = transform(
            non_empty_bins,
            lambda i: shiftleft(xxhash64(bin_index, i), self.bin_bits).bitwiseOR(i),
        )
        fallback_bin = array_min(ranked_bins).bitwiseAND(self.bins - 1).cast("int")
        return coalesce(min_hashes[bin_index], *probes, min_hashes[fallback_bin])


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with 16 digits per 64-bit word."""
    return array_join(
        transform(fingerprint, lambda word: format_string("%016x", word)), ""
    )
