"""Find fingerprints within a small Hamming distance using a binary trie self-join."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from parqline.llm.arrays import lengths_to_offsets, ranges, run_lengths

_PAIRS_PER_STEP = 1 << 16


class _Tries(NamedTuple):
    """Path-compressed binary tries in which each node covers a range of sorted fingerprints.

    `first` is the index of a node's first fingerprint. `open_bits` masks the bits below its common prefix
    and is zero for a leaf. Its children are `child` and `child + 1`. Root nodes are stored first.
    """

    first: np.ndarray
    open_bits: np.ndarray
    child: np.ndarray


def find_close_pairs(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all same-bucket fingerprints within Hamming distance `max_distance`.

    Each bucket must contain distinct unsigned fingerprints in ascending order. Nodes are traversed in
    pairs, and a pair is pruned once the prefix bits fixed in both nodes exceed the distance limit.
    Traversal is depth-first in bounded batches, so memory usage does not grow with the number of pairs.
    """
    tries = _build_tries(fingerprints, bucket_starts)
    prefixes = fingerprints[tries.first]
    roots = np.arange(len(bucket_starts))
    stack = [np.stack([roots, roots])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack.extend(np.array_split(pairs, 2, axis=1))
            continue
        left, right = pairs
        open_bits = tries.open_bits[left] | tries.open_bits[right]
        within_distance = (
            np.bitwise_count((prefixes[left] ^ prefixes[right]) & ~open_bits)
            <= max_distance
        )
        if (is_match := within_distance & (open_bits == 0) & (left != right)).any():
            yield tries.first[left[is_match]], tries.first[right[is_match]]
        if (should_expand := within_distance & (open_bits != 0)).any():
            stack.append(
                _expand_node_pairs(tries, left[should_expand], right[should_expand])
            )


def find_bucket_components(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each fingerprint with the smallest index in its connected component of same-bucket close pairs."""
    parent = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, bucket_starts, max_distance):
        while (is_disjoint := parent[left] != parent[right]).any():
            left = parent[left[is_disjoint]]
            right = parent[right[is_disjoint]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
    return parent


def _expand_node_pairs(
    tries: _Tries, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Expand node pairs by one level. A self-pair yields three pairs; otherwise, split the shorter-prefix node."""
    is_self_pair = left == right
    child = tries.child[left[is_self_pair]]
    left = left[~is_self_pair]
    right = right[~is_self_pair]
    split_left = tries.open_bits[left] >= tries.open_bits[right]
    split = tries.child[np.where(split_left, left, right)]
    unsplit = np.where(split_left, right, left)
    return np.hstack(
        [
            (child, child),
            (child, child + 1),
            (child + 1, child + 1),
            (split, unsplit),
            (split + 1, unsplit),
        ]
    )


def _build_tries(fingerprints: np.ndarray, bucket_starts: np.ndarray) -> _Tries:
    levels, num_nodes = [], 0
    starts = bucket_starts
    sizes = run_lengths(bucket_starts, len(fingerprints))
    while len(starts):
        open_bits = fingerprints[starts] ^ fingerprints[starts + sizes - 1]
        for shift in (1, 2, 4, 8, 16, 32):
            open_bits |= open_bits >> shift
        is_internal = open_bits != 0
        num_nodes += len(starts)
        levels.append((starts, open_bits, num_nodes + 2 * (is_internal.cumsum() - 1)))

        starts = starts[is_internal]
        sizes = sizes[is_internal]
        branch_bit = (open_bits ^ open_bits >> 1)[is_internal]
        is_left = fingerprints[ranges(starts, sizes)] & branch_bit.repeat(sizes) == 0
        num_left = np.add.reduceat(
            is_left, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        starts = np.column_stack([starts, starts + num_left]).ravel()
        sizes = np.column_stack([num_left, sizes - num_left]).ravel()
    return _Tries(*map(np.concatenate, zip(*levels)))
