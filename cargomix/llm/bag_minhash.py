"""BagMinHash signatures for shingle multisets, or bags (Ertl, 2018).

Weights are counts, so discretizing them into levels 1, 2, 3, ... is lossless. Each level of each
shingle has its own Poisson process of rate 1, whose points are assigned to random signature slots.
A bag includes the levels up to each shingle's count, and each slot keeps the earliest point from
those levels. Two bags therefore match in a slot with probability equal to their weighted Jaccard
similarity.

To avoid iterating over every level, one process represents a range of levels and is bisected only
while its next point is early enough to affect the signature.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cargomix.llm.batches import BATCH_ROWS, concat_ranges
from cargomix.llm.words import GOLDEN_GAMMA, mix64

# Sort keys pack the batch row index into the high bits and the shingle hash into the rest.
_ROW_INDEX_BITS = (BATCH_ROWS - 1).bit_length()
_EMPTY_SLOT = np.iinfo(np.uint64).max
# The first pass samples enough points to fill every slot for about 90% of bags.
_EXTRA_POINTS_PER_SLOT = 2.3
_FIRST_POINT, _SPLIT, _LEVEL = range(3)


@dataclass(frozen=True)
class Bags:
    """Distinct shingles and counts per document in a batch. ``sizes`` holds each total count."""

    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, shingles: np.ndarray, sizes: np.ndarray) -> "Bags":
        bag_idx = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        keys = bag_idx << (64 - _ROW_INDEX_BITS) | shingles >> _ROW_INDEX_BITS
        keys, counts = np.unique(keys, return_counts=True)
        return cls(
            (keys >> (64 - _ROW_INDEX_BITS)).astype(int),
            keys << _ROW_INDEX_BITS,
            counts,
            sizes,
        )

    def occurrences(self) -> np.ndarray:
        """Hash each shingle occurrence, so multiset overlap can be computed as set overlap."""
        occurrence_idx = concat_ranges(0, self.counts).astype(np.uint64)
        return np.repeat(self.shingles, self.counts) + occurrence_idx * GOLDEN_GAMMA


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return one row of ``num_slots`` 32-bit values per bag. Empty bags share one signature."""
    min_keys = np.full((len(bags.sizes), num_slots), _EMPTY_SLOT)
    bag_time_limits = (
        num_slots
        * (np.log(num_slots) + _EXTRA_POINTS_PER_SLOT)
        / np.maximum(bags.sizes, 1)
    )
    is_incomplete = bags.sizes > 0
    while is_incomplete.any():
        shingle_mask = is_incomplete[bags.owners]
        bag_idx = bags.owners[shingle_mask]
        time_limits = bag_time_limits[bag_idx]
        levels = _find_active_levels(
            bags.shingles[shingle_mask], bags.counts[shingle_mask], time_limits
        )
        for shingle_idx, times, bits in _generate_poisson_points(*levels, time_limits):
            # Positive floats sort like their bit patterns, so the min key is the earliest point.
            time_bits = times.astype(np.float32).view(np.uint32).astype(np.uint64)
            point_ids = bits & 0xFFFFFFFF
            flat_idx = bag_idx[shingle_idx] * num_slots + (
                point_ids * num_slots >> 32
            ).astype(int)
            np.minimum.at(min_keys.reshape(-1), flat_idx, time_bits << 32 | point_ids)
        is_incomplete &= (min_keys == _EMPTY_SLOT).any(axis=1)
        bag_time_limits *= 2
    return min_keys.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit key per LSH band of each signature. Different bands do not share keys."""
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys + values)
    return keys.view(np.int64)


def _find_active_levels(
    shingles: np.ndarray, counts: np.ndarray, time_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle index, time and seed for bag levels whose first point is within the limit.

    The search starts from the ranges (0, 1], (1, 2], (2, 4], ... that cover a shingle's count. When
    a range is split, a random half inherits its point and the other adds a new exponential delay.
    """
    range_counts = np.frexp(counts - 1)[1] + 1
    shingle_idx = np.repeat(np.arange(len(shingles)), range_counts)
    high = 1 << concat_ranges(0, range_counts)
    low = high >> 1
    times = _to_exponential_samples(
        _hash_shingle_levels(shingles[shingle_idx], high, _FIRST_POINT)
    ) / (high - low)
    active_levels = []
    while len(shingle_idx):
        is_active = (times <= time_limits[shingle_idx]) & (low < counts[shingle_idx])
        leaf_idx = np.flatnonzero(is_active & (high - low == 1))
        seeds = _hash_shingle_levels(
            shingles[shingle_idx[leaf_idx]], high[leaf_idx], _LEVEL
        )
        active_levels.append((shingle_idx[leaf_idx], times[leaf_idx], seeds))

        split_idx = np.flatnonzero(is_active & (high - low > 1))
        shingle_idx = shingle_idx[split_idx]
        low = low[split_idx]
        high = high[split_idx]
        times = times[split_idx]
        mid = (low + high) >> 1
        bits = _hash_shingle_levels(shingles[shingle_idx], mid, _SPLIT)
        lower_first = (bits & 1).astype(bool)
        delay = _to_exponential_samples(bits) / (high - mid)
        times = np.append(times + delay * ~lower_first, times + delay * lower_first)
        shingle_idx = np.tile(shingle_idx, 2)
        low = np.append(low, mid)
        high = np.append(mid, high)
    return tuple(map(np.concatenate, zip(*active_levels, strict=True)))


def _generate_poisson_points(
    shingle_idx: np.ndarray,
    times: np.ndarray,
    seeds: np.ndarray,
    time_limits: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the shingle index, time and random bits of each level's points up to its time limit."""
    num_sampled = 0
    while len(shingle_idx):
        steps = np.arange(
            num_sampled, num_sampled + 1 + num_sampled // 2, dtype=np.uint64
        )
        bits = mix64(seeds + steps[:, None] * GOLDEN_GAMMA)
        arrivals = np.cumsum(np.vstack([times, _to_exponential_samples(bits)]), axis=0)
        within_limit = arrivals <= time_limits[shingle_idx]
        emit_mask = within_limit[:-1]
        is_active = within_limit[-1]
        yield np.broadcast_to(shingle_idx, bits.shape)[emit_mask], arrivals[:-1][
            emit_mask
        ], bits[emit_mask]
        shingle_idx = shingle_idx[is_active]
        times = arrivals[-1][is_active]
        seeds = seeds[is_active]
        num_sampled += len(steps)


def _hash_shingle_levels(
    shingles: np.ndarray, levels: np.ndarray, salt: int
) -> np.ndarray:
    return mix64(shingles + (levels * 3 + salt).astype(np.uint64) * GOLDEN_GAMMA)


def _to_exponential_samples(bits: np.ndarray) -> np.ndarray:
    """Convert the upper 32 bits of each value to an exponential sample with rate 1."""
    return -np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32)
