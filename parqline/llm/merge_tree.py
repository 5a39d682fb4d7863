"""Byte-pair encoding (BPE) merges using segment trees, vectorized across many pieces of text.

Each piece has a segment tree over its byte positions. A leaf packs its position with the rank of the pair
that starts there, so the root holds the leftmost lowest-rank pair. A merge updates three leaves and
their ancestors, so a piece of n bytes takes O(n log n) time.
Pieces with too few others of similar length to vectorize are merged one at a time.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np

from parqline.llm.arrays import lengths_to_offsets, batch_slices, ranges

_POSITIONS_PER_FOREST = 1 << 16
_MIN_TREES_PER_FOREST = 16


class MergeTable:
    """BPE merge rules derived from token ranks: two tokens can merge if their concatenation is also a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        # Sentinel used both as the rank of an unmergeable pair and as the token at an empty position.
        self._none = max(ranks.values()) + 1
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs[self._none << 32 | self._none] = self._none
        self._pairs, self._pair_ranks = map(np.array, zip(*sorted(pairs.items())))

    def apply(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each piece concatenated in `data` and return the token starting at each byte, or -1 if none does."""
        tokens = self._byte_ids[data]
        starts = lengths_to_offsets(lengths)[:-1]
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            piece_ids = (depths == depth).nonzero()[0]
            for batch in batch_slices(
                np.full(len(piece_ids), 1 << depth), _POSITIONS_PER_FOREST
            ):
                sizes = lengths[piece_ids[batch]]
                source_idx = ranges(starts[piece_ids[batch]], sizes)
                padded_idx = ranges(np.arange(len(sizes)) << depth, sizes)
                padded = np.full(len(sizes) << depth, self._none)
                padded[padded_idx] = tokens[source_idx]
                if len(sizes) >= _MIN_TREES_PER_FOREST:
                    self._merge_in_step(padded, depth)
                else:
                    for piece in padded.reshape(len(sizes), -1):
                        piece[:] = self._merge_alone(piece, depth)
                tokens[source_idx] = padded[padded_idx]
        return np.where(tokens == self._none, -1, tokens)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self._none
        )

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))

    def _merge_alone(self, piece: np.ndarray, depth: int) -> list[int]:
        """Merge a single piece using Python ints. This is the scalar equivalent of `_merge_in_step`."""
        tree = _SegmentTree(self._rank(piece, np.roll(piece, -1)), depth)
        get_rank = self._rank_by_pair.get
        sentinel = self._none
        tokens = piece.tolist()
        next_positions = list(range(1, len(piece) + 1))
        prev_positions = [len(piece) - 1, *range(len(piece) - 1)]
        while (best_pair := tree.minimum())[0] < sentinel:
            rank, left_pos = best_pair
            right_pos = next_positions[left_pos]
            prev_pos = prev_positions[left_pos]
            next_pos = next_positions[right_pos]
            tokens[left_pos], tokens[right_pos] = rank, sentinel
            next_positions[left_pos], prev_positions[next_pos] = next_pos, left_pos
            tree.update(right_pos, sentinel)
            tree.update(left_pos, get_rank(rank << 32 | tokens[next_pos], sentinel))
            tree.update(prev_pos, get_rank(tokens[prev_pos] << 32 | rank, sentinel))
        return tokens

    def _merge_in_step(self, tokens: np.ndarray, depth: int) -> None:
        """Merge a batch of pieces in place. Each has `2 ** depth` positions, and at least the last must be padding."""
        width = 1 << depth
        forest = _SegmentForest(self._rank(tokens, np.roll(tokens, -1)), depth)
        next_positions = np.arange(1, len(tokens) + 1)
        prev_positions = np.arange(-1, len(tokens) - 1)
        prev_positions[::width] += width
        tree_offsets = np.arange(0, len(tokens), width)
        while True:
            rank, left_pos = forest.minimum(tree_offsets)
            if not (can_merge := rank < self._none).all():
                tree_offsets = tree_offsets[can_merge]
                rank = rank[can_merge]
                left_pos = left_pos[can_merge]
                if not len(tree_offsets):
                    return
            right_pos = next_positions[left_pos]
            prev_pos = prev_positions[left_pos]
            next_pos = next_positions[right_pos]
            tokens[left_pos], tokens[right_pos] = rank, self._none
            next_positions[left_pos], prev_positions[next_pos] = next_pos, left_pos
            forest.update(tree_offsets, right_pos, self._none)
            forest.update(tree_offsets, left_pos, self._rank(rank, tokens[next_pos]))
            forest.update(tree_offsets, prev_pos, self._rank(tokens[prev_pos], rank))


def _build_trees(ranks: np.ndarray, depth: int) -> np.ndarray:
    """Build one tree per `2 ** depth` ranks in a flat array. Node 1 is the root; node n has children 2n and 2n + 1."""
    width = 1 << depth
    nodes = np.zeros((len(ranks) >> depth, 2 * width), np.int64)
    nodes[:, width:] = ranks.reshape(-1, width) << depth | np.arange(width)
    for level in reversed(range(depth)):
        children = nodes[:, 2 << level : 4 << level]
        nodes[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    return nodes.ravel()


class _SegmentTree:
    """A single segment tree."""

    def __init__(self, ranks: np.ndarray, depth: int):
        self._depth = depth
        self._width = 1 << depth
        self._nodes = _build_trees(ranks, depth).tolist()

    def minimum(self) -> tuple[int, int]:
        """Return the minimum rank and its leftmost position."""
        return divmod(self._nodes[1], self._width)

    def update(self, position: int, rank: int) -> None:
        nodes = self._nodes
        node = position + self._width
        value = rank << self._depth | position
        while node and nodes[node] != value:
            nodes[node] = value
            if nodes[node ^ 1] < value:
                value = nodes[node ^ 1]
            node >>= 1


class _SegmentForest:
    """Segment trees of equal depth stored in one array. Each tree is identified by the offset of its first leaf."""

    def __init__(self, ranks: np.ndarray, depth: int):
        self._depth = depth
        self._width = 1 << depth
        self._levels = np.arange(depth + 1)[:, None]
        self._nodes = _build_trees(ranks, depth)

    def minimum(self, tree_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank in each tree and its leftmost position."""
        roots = self._nodes[2 * tree_offsets + 1]
        return roots >> self._depth, tree_offsets + (roots & self._width - 1)

    def update(
        self, tree_offsets: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per tree and recompute its ancestors as a running minimum of the leaf and the path's siblings."""
        leaves = positions - tree_offsets
        base = 2 * tree_offsets
        path = (leaves + self._width) >> self._levels
        values = np.empty_like(path)
        values[0] = ranks << self._depth | leaves
        values[1:] = self._nodes[base + (path[:-1] ^ 1)]
        self._nodes[base + path] = np.minimum.accumulate(values)
