"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i holds ``rank * width + i`` for the pair starting at position i, and each internal node holds
the minimum of its children. The root is therefore the leftmost pair with the lowest rank. A merge
updates three leaves and propagates each update to the root, so an n-byte piece takes O(n log n).
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from cargomix.llm.batches import concat_ranges, lengths_to_offsets

_REMOVED_TOKEN = -1
# Break-even point: one vectorized step costs about as much as stepping this many trees in a loop.
_SMALL_PIECE_COUNT = 16


class MergeRules:
    """BPE merge rules ``(left id, right id, merged id)`` in rank order, with no duplicate pairs."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._rank_by_pair = {
            pair: rank for rank, pair in enumerate(self._pairs.tolist())
        }
        self._no_rank = len(merges)

    def apply(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each concatenated piece until no rule applies; return new ids and lengths."""
        ids = ids.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        widths = 1 << np.frexp(lengths)[1]
        for width in np.unique(widths).tolist():
            pieces = np.flatnonzero(widths == width)
            token_indices = concat_ranges(offsets[pieces], lengths[pieces])
            padded_indices = concat_ranges(
                np.arange(len(pieces)) * width, lengths[pieces]
            )
            # Rows are wider than their pieces, so each piece ends in padding that never merges.
            rows = np.full((len(pieces), width), _REMOVED_TOKEN)
            rows.ravel()[padded_indices] = ids[token_indices]
            if len(pieces) < _SMALL_PIECE_COUNT:
                rows = np.array([self._merge_one(row) for row in rows.tolist()])
            else:
                self._merge_side_by_side(rows)
            ids[token_indices] = rows.ravel()[padded_indices]
        keep_mask = ids != _REMOVED_TOKEN
        token_to_piece = np.repeat(np.arange(len(lengths)), lengths)
        return ids[keep_mask], np.bincount(
            token_to_piece[keep_mask], minlength=len(lengths)
        )

    def _merge_one(self, ids: list[int]) -> list[int]:
        """Merge one row. Each merge overwrites the left token and marks the right as removed."""
        width = len(ids)
        get_rank = self._rank_by_pair.get
        no_rank = self._no_rank
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            return get_rank(ids[pos] << 32 | ids[next_pos[pos]], no_rank) * width + pos

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in reversed(range(1, width)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < no_rank * width:
            rank, pos = divmod(tree[1], width)
            right = next_pos[pos]
            ids[pos], ids[right] = int(self._merged[rank]), _REMOVED_TOKEN
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for changed_pos in (prev_pos[pos], pos, right):
                node = width + changed_pos
                tree[node] = compute_leaf(changed_pos)
                while node := node >> 1:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return ids

    def _merge_side_by_side(self, rows: np.ndarray) -> None:
        """Run a vectorized ``_merge_one`` in place, applying one merge per row in each step."""
        num_rows, width = rows.shape
        ids = rows.ravel()
        positions = np.arange(rows.size).reshape(rows.shape)
        depth = _log2(width)
        next_pos = np.roll(positions, -1, axis=1).ravel()
        prev_pos = np.roll(positions, 1, axis=1).ravel()

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(ids[pos] << 32 | ids[next_pos[pos]])
            return np.where(ranks < 0, self._no_rank, ranks) << depth | pos & (
                width - 1
            )

        # One array per level across all trees, from the leaves up to the roots.
        levels = [compute_leaves(positions.ravel())]
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots, active = levels[-1], np.arange(num_rows)
        while len(active := active[roots[active] < self._no_rank * width]):
            pos = active << depth | roots[active] & (width - 1)
            right = next_pos[pos]
            ids[pos], ids[right] = self._merged[roots[active] >> depth], _REMOVED_TOKEN
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            nodes = np.concatenate([prev_pos[pos], pos, right])
            levels[0][nodes] = values = compute_leaves(nodes)
            for children, parents in zip(levels, levels[1:]):
                values = np.minimum(values, children[nodes ^ 1])
                nodes >>= 1
                parents[nodes] = values


def _log2(power_of_two: int) -> int:
    return power_of_two.bit_length() - 1
