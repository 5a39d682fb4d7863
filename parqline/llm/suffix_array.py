"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

The first phase sorts suffixes into groups that share their longest Lyndon prefix. The second sorts
within each group. Both are sequential within one text, so the work is vectorized across many short
texts: every NumPy call below advances all of them by one group or one suffix.
"""

import numpy as np

from parqline.llm.arrays import lengths_to_offsets, ranges, run_lengths, run_starts


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text concatenated in `data`, as byte offsets into `data`."""
    text_ids = np.arange(len(lengths), dtype=np.int32).repeat(lengths + 1)
    bounds = lengths_to_offsets(lengths + 1)
    # Terminate each text with a sentinel that is smaller than any byte.
    symbols = np.insert(data.astype(np.uint16) + 1, lengths_to_offsets(lengths)[1:], 0)
    group_of, next_smaller = _group_by_lyndon_prefix(symbols, text_ids, bounds)
    suffix_array = _order_groups(group_of, next_smaller, bounds)
    return np.delete(suffix_array - text_ids, bounds[:-1])


class _SuffixGroups:
    """An ordered partition of the suffixes. A group is identified by its first slot in the suffix array.

    Each group lists its members by position. A suffix that changes group is added to the new
    group's list, and its stale entry is skipped when the old list is read.
    """

    def __init__(self, symbols: np.ndarray, text_ids: np.ndarray):
        num_suffixes = len(symbols)
        (
            self.group_of,
            self._size,
            self._ending_at,
            self._list_start,
            self._list_size,
        ) = np.empty((5, num_suffixes), np.int32)
        self._lists = np.empty(2 * num_suffixes, np.int32)
        self._listed = 0

        by_symbol = symbols.argsort(kind="stable")
        members = by_symbol[
            text_ids[by_symbol]
            .astype(np.min_scalar_type(text_ids[-1]))
            .argsort(kind="stable")
        ]
        starts = run_starts(symbols[members], text_ids)
        self._open(starts, members, starts)

    def ending_before(self, slots: np.ndarray) -> np.ndarray:
        return self._ending_at[slots - 1]

    def members(self, groups: np.ndarray) -> np.ndarray:
        sizes = self._list_size[groups]
        entries = self._lists[ranges(self._list_start[groups], sizes)].astype(np.intp)
        return entries[self.group_of[entries] == groups.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes to new groups directly after their old ones, in ascending order of `repeat_counts`."""
        keys = self.group_of[suffixes].astype(np.int64) << 32 | repeat_counts
        order = keys.argsort(kind="stable")
        keys = keys[order]

        old_group_starts = run_starts(keys >> 32)
        old_groups = keys[old_group_starts] >> 32
        num_moved = run_lengths(old_group_starts, len(keys))
        self._size[old_groups] = num_remaining = self._size[old_groups] - num_moved
        self._ending_at[(old_groups + num_remaining - 1)[num_remaining > 0]] = (
            old_groups[num_remaining > 0]
        )

        starts = run_starts(keys)
        self._open(
            ranges(old_groups + num_remaining, num_moved)[starts],
            suffixes[order],
            starts,
        )

    def _open(
        self, groups: np.ndarray, members: np.ndarray, starts: np.ndarray
    ) -> None:
        sizes = run_lengths(starts, len(members))
        self.group_of[members] = groups.repeat(sizes)
        self._size[groups] = self._list_size[groups] = sizes
        self._ending_at[groups + sizes - 1] = groups
        self._list_start[groups] = self._listed + starts
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)


def _group_by_lyndon_prefix(
    symbols: np.ndarray, text_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's final group and its next smaller suffix, which starts where its Lyndon prefix ends.

    Groups are processed in descending order. The current group's prefix is complete, and it extends
    the prefix of each member's previous smaller suffix, which is therefore promoted. Unprocessed suffixes
    form a linked list, so the previous smaller suffix is the nearest predecessor outside the group.
    """
    groups = _SuffixGroups(symbols, text_ids)
    prev_links = np.arange(-1, len(symbols) - 1, dtype=np.int32)
    next_links = prev_links + 2
    min_slots = bounds[:-1] + 1
    processed_from = bounds[1:]

    while (is_active := processed_from > min_slots).any():
        min_slots = min_slots[is_active]
        processed_from = groups.ending_before(processed_from[is_active])
        members = groups.members(processed_from)

        # Consecutive members repeat the same prefix and share their previous smaller suffix.
        predecessors = prev_links[members].astype(np.intp)
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = predecessors[1:] != members[:-1]
        starts = is_run_start.nonzero()[0]
        repeat_counts = run_lengths(starts, len(members))
        previous_smaller = predecessors[starts]
        successors = next_links[members[starts + repeat_counts - 1]]
        next_links[previous_smaller], prev_links[successors] = (
            successors,
            previous_smaller,
        )

        in_text = symbols[previous_smaller] != 0
        groups.promote(previous_smaller[in_text], repeat_counts[in_text])

    next_links[bounds[1:] - 1] = len(symbols)
    return groups.group_of, next_links


def _order_groups(
    group_of: np.ndarray, next_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Fill the suffix arrays from left to right by induced sorting.

    Members of a group share a prefix, so they are ordered by their next smaller suffixes. When a
    suffix is visited, every suffix whose `next_smaller` points to it takes its group's first free slot.
    """
    dependents = next_smaller.argsort(kind="stable")
    dependent_counts = np.bincount(next_smaller).astype(np.int32)
    dependent_offsets = lengths_to_offsets(dependent_counts).astype(np.int32)
    next_free_slot = np.arange(len(group_of), dtype=np.int32)
    suffix_array = np.empty(len(group_of), np.intp)

    slots, ends = bounds[:-1], bounds[1:]
    suffix_array[slots] = ends - 1
    while len(slots):
        current = suffix_array[slots]
        induced = dependents[
            ranges(dependent_offsets[current], dependent_counts[current])
        ]
        groups = group_of[induced].astype(np.intp)
        target_slots = next_free_slot[groups]
        suffix_array[target_slots], next_free_slot[groups] = induced, target_slots + 1
        is_active = slots + 1 < ends
        slots = slots[is_active] + 1
        ends = ends[is_active]
    return suffix_array
