"""Split documents into segments so that identical text windows always get the same key.

A window is a fixed-length byte string, and its anchor (minimizer) is the shorter substring with the
smallest hash. Adjacent windows usually share an anchor, and a run of such windows forms one segment.
An anchor depends only on its window, so duplicates can only occur among segments with the same
anchor. Hashes are used only for partitioning: windows are compared by their bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from parqline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    batch_slices,
    ranges,
    run_lengths,
    run_starts,
)
from parqline.llm.batches import byte_lengths
from parqline.llm.suffix_array import build_suffix_arrays

SEGMENT_FIELDS = (
    "doc bigint, version bigint, start bigint, anchor bigint, content binary"
)
SPAN_FIELDS = "doc bigint, version bigint, start bigint, end bigint"
SEGMENT_BATCH_BYTES = 1 << 18

# Segments from several anchors are suffix-sorted as one text, with many such texts per batch.
_TEXT_BYTES = 512
_ANCHOR_GROUP_BYTES = 1024
_SORT_BATCH_BYTES = 1 << 20

_STEP_MULTIPLIERS = mix64(np.arange(1, 65, dtype=np.uint64)) | 1


class SegmentBounds(NamedTuple):
    """The source row, byte offset within that row, size and anchor hash of each segment."""

    row: np.ndarray
    offset: np.ndarray
    size: np.ndarray
    anchor: np.ndarray


def find_segment_bounds(
    content: pa.Array, window: int, anchor_bytes: int
) -> SegmentBounds:
    """Split texts of at least `window` bytes into segments, with each window in exactly one segment.

    A run also ends where its anchor is first replaced by an equal one. As a result, if an anchor has
    only one segment, or only identical segments, no window repeats within a segment.
    """
    data, offsets = _flatten_binary(content)
    candidates_per_window = window - anchor_bytes + 1
    hashes = _substring_hashes(data, anchor_bytes)
    min_hashes = _sliding_minimum(hashes, candidates_per_window)
    last_window = offsets[1:] - window

    is_run_start = np.ones(len(min_hashes), bool)
    is_run_start[1:] = min_hashes[1:] != min_hashes[:-1]
    is_run_start[offsets[:-1]] = is_run_start[last_window[:-1] + 1] = True
    is_boundary = is_run_start.copy()
    is_boundary[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    starts = is_boundary.nonzero()[0]
    starts = starts[is_run_start[starts] | np.roll(is_run_start[starts], 1)]

    window_counts = run_lengths(starts, len(min_hashes))
    row = offsets.searchsorted(starts, "right") - 1
    segment_counts = np.where(
        starts <= last_window[row], -(-window_counts // candidates_per_window), 0
    )
    offsets_in_run = ranges(0, segment_counts) * candidates_per_window
    starts = starts.repeat(segment_counts) + offsets_in_run
    row = row.repeat(segment_counts)
    sizes = (
        np.minimum(
            window_counts.repeat(segment_counts) - offsets_in_run, candidates_per_window
        )
        + window
        - 1
    )
    return SegmentBounds(
        row, starts - offsets[row], sizes, min_hashes[starts].view(np.int64)
    )


def extract_segments(batch: pa.RecordBatch, bounds: SegmentBounds) -> pa.RecordBatch:
    """Extract the segments defined by `bounds` from `batch`."""
    data, offsets = _flatten_binary(batch["content"])
    buffers = [
        lengths_to_offsets(bounds.size).astype(np.int32),
        data[ranges(offsets[bounds.row] + bounds.offset, bounds.size)],
    ]
    return pa.record_batch(
        {
            "doc": batch["doc"].take(bounds.row),
            "version": batch["version"].take(bounds.row),
            "start": batch["start"].to_numpy()[bounds.row] + bounds.offset,
            "anchor": bounds.anchor,
            "content": pa.Array.from_buffers(
                pa.binary(), len(bounds.row), [None, *map(pa.py_buffer, buffers)]
            ),
        }
    )


def resegment(
    segments: pa.RecordBatch, window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resegment the same windows with longer anchors, so that fewer windows share each anchor."""
    window_counts = byte_lengths(segments["content"]) - window + 1
    for rows in batch_slices(window_counts * window, _SORT_BATCH_BYTES):
        yield extract_segments(
            segments[rows],
            find_segment_bounds(segments[rows]["content"], window, anchor_bytes),
        )


def split_duplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments into first occurrences and later duplicates, in which every window is a repeat."""
    keys = [
        segments["content"].dictionary_encode().indices.to_numpy(),
        *_get_origin_columns(segments),
    ]
    order = np.lexsort(keys[::-1])
    order = order[run_starts(*(key[order] for key in keys))]
    first_occurrences = run_starts(keys[0][order])
    return segments.take(order[first_occurrences]), segments.take(
        np.delete(order, first_occurrences)
    )


def find_repeated_spans(
    segments: pa.RecordBatch, window: int, anchor_bytes: int
) -> Iterator[list[np.ndarray]]:
    """Yield the spans covered by windows that also occur earlier. Requires all segments of each input anchor."""
    segments, duplicates = split_duplicate_segments(segments)
    doc, version, start = _get_origin_columns(duplicates)
    yield [doc, version, start, start + byte_lengths(duplicates["content"])]

    segments = segments.take(
        np.lexsort(
            [*_get_origin_columns(segments)[::-1], segments["anchor"].to_numpy()]
        )
    )
    group_starts = run_starts(segments["anchor"].to_numpy())
    segment_counts = run_lengths(group_starts, len(segments))
    group_sizes = np.add.reduceat(byte_lengths(segments["content"]), group_starts)
    is_oversized = (
        (segment_counts > 1)
        & (group_sizes > max(_ANCHOR_GROUP_BYTES, 8 * window))
        & (anchor_bytes < window)
    )
    needs_sort = (segment_counts > 1) & ~is_oversized

    sort_starts = group_starts[needs_sort]
    sort_counts = segment_counts[needs_sort]
    sort_sizes = group_sizes[needs_sort]
    for groups in batch_slices(sort_sizes, _SORT_BATCH_BYTES):
        rows = ranges(sort_starts[groups], sort_counts[groups])
        yield _search_suffix_arrays(segments.take(rows), sort_sizes[groups], window)

    if is_oversized.any():
        next_anchor_bytes = (anchor_bytes + window + 1) // 2
        resegmented = resegment(
            segments.filter(is_oversized.repeat(segment_counts)),
            window,
            next_anchor_bytes,
        )
        yield from find_repeated_spans(
            pa.concat_batches(list(resegmented)), window, next_anchor_bytes
        )


def _search_suffix_arrays(
    segments: pa.RecordBatch, group_sizes: np.ndarray, window: int
) -> list[np.ndarray]:
    """Find repeated spans in segments sorted by anchor and then by origin.

    Identical windows are adjacent in a suffix array, and the one with the lowest offset occurs first.
    """
    data, offsets = _flatten_binary(segments["content"])
    text_sizes = np.add.reduceat(
        group_sizes, [groups.start for groups in batch_slices(group_sizes, _TEXT_BYTES)]
    )
    suffix_array = build_suffix_arrays(data, text_sizes)

    is_repeat = np.zeros(len(data), bool)
    is_repeat[ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    suffix_array = suffix_array[is_repeat[suffix_array]]
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))
    is_repeat[np.minimum.reduceat(suffix_array, run_starts(windows[suffix_array]))] = (
        False
    )

    run_start, run_end = (
        np.diff(is_repeat, prepend=False, append=False).nonzero()[0].reshape(-1, 2).T
    )
    row = offsets.searchsorted(run_start, "right") - 1
    doc, version, start = (column[row] for column in _get_origin_columns(segments))
    start += run_start - offsets[row]
    return [doc, version, start, start + run_end - run_start + window - 1]


def _get_origin_columns(segments: pa.RecordBatch) -> list[np.ndarray]:
    return [segments[name].to_numpy() for name in ("doc", "version", "start")]


def _flatten_binary(content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    content = content.cast(pa.large_binary())
    _, offsets, data = content.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(content) + 1, content.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from one element to `width` elements by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = data * GOLDEN_GAMMA
    for step, multiplier in zip(_doubling_steps(width), _STEP_MULTIPLIERS):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
