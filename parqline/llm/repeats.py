"""Deduplicate substrings across a corpus using suffix arrays, keeping the first occurrence.

A suffix array of the whole corpus would not fit in one task, so candidate matches are co-located first:

1. Split texts into segments (see `segments`) and count their anchors. Most anchors are unique, so
   their segments need no further processing.
2. Shuffle the remaining segments by anchor. Identical segments are deduplicated before and after the
   shuffle, keeping the earliest, so a passage with a million copies is sorted only once.
3. Build suffix arrays over each task's segments to find the repeated windows.

The result is exact and independent of how the corpus is partitioned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parqline.functions.sql import aliased_columns
from parqline.llm.batches import (
    as_bytes,
    split_batches_by_size,
    byte_lengths,
    map_batches,
    rebatch_by_group,
    with_computed_columns,
)
from parqline.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_EXPRS,
    unwrap_rows,
    wrap_rows,
)
from parqline.llm.segments import (
    SEGMENT_BATCH_BYTES,
    SEGMENT_FIELDS,
    SPAN_FIELDS,
    SegmentBounds,
    extract_segments,
    find_segment_bounds,
    split_duplicate_segments,
    resegment,
    find_repeated_spans,
)
from parqline.operators.skew import lookup_join
from parqline.scratch import materialize, materialize_step
from parqline.sources.tasks import repartition_work

_SEGMENTS_PER_SEARCH = 50_000


def find_repeats(
    docs_df: DataFrame, min_bytes: int = 100, hot_anchor_threshold: int = 20_000
) -> DataFrame:
    """Flag every byte covered by a `min_bytes`-byte substring that also starts earlier in the corpus.

    "Earlier" means a smaller `doc_id`, or a smaller offset in the same document. Texts are compared
    as UTF-8 bytes. Matches may overlap, never cross documents, and are all evaluated against the
    original input. Adds `removed`, the merged spans of flagged bytes as half-open `(start, end)`
    intervals, and `kept`, the remaining bytes.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered
    by hash. Rows with the same id and text count as one document and all receive the same result.

    To mitigate skew, anchors with more than `hot_anchor_threshold` segments are repartitioned by
    individual window. This bounds the work per task without affecting the result.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> list[list]:
        merged_spans = _merge_spans(spans)
        return [
            merged_spans,
            [
                b"".join(_iter_text_outside_spans(*document))
                for document in zip(as_bytes(texts), merged_spans)
            ],
        ]

    fields = "removed array<struct<start:bigint,end:bigint>>, kept binary"
    annotated_df = unwrap_rows(
        _with_repeated_spans(docs_df, min_bytes, hot_anchor_threshold), removed="spans"
    )
    return with_computed_columns(
        annotated_df, ["text", "removed"], fields, remove_spans
    )


def remove_repeats(
    docs_df: DataFrame, min_bytes: int = 100, hot_anchor_threshold: int = 20_000
) -> DataFrame:
    """Remove the spans flagged by `find_repeats` from `text` and add `n_removed`, the number of flagged bytes.

    Partially flagged characters are dropped entirely so the text remains valid UTF-8. Texts without
    repeats, including nulls, are unchanged.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> list:
        cleaned_texts = texts.cast(pa.binary()).to_pylist()
        merged_spans = _merge_spans(spans)
        for row_idx, (text, doc_spans) in enumerate(zip(cleaned_texts, merged_spans)):
            if doc_spans:
                fragments = _iter_text_outside_spans(text, doc_spans)
                cleaned_texts[row_idx] = "".join(
                    fragment.decode(errors="ignore") for fragment in fragments
                ).encode()
        removed_counts = [
            sum(end - start for start, end in doc_spans) for doc_spans in merged_spans
        ]
        return [pa.array(cleaned_texts, pa.binary()).view(pa.string()), removed_counts]

    annotated_df = unwrap_rows(
        _with_repeated_spans(docs_df, min_bytes, hot_anchor_threshold),
        n_removed="spans",
    )
    return with_computed_columns(
        annotated_df,
        ["text", "n_removed"],
        "text string, n_removed bigint",
        remove_spans,
    )


def _with_repeated_spans(
    docs_df: DataFrame, window: int, hot_anchor_threshold: int
) -> DataFrame:
    """Left-join the wrapped rows to their repeated `spans`, which are unsorted and may overlap."""
    if window < 2:
        raise ValueError("A repeat must have at least two bytes")
    spark = docs_df.sparkSession
    anchor_bytes = max(1, window * 2 // 5)
    chunks = _split_into_chunks(docs_df, window)
    bounds_df = materialize_step(
        spark,
        "cuts",
        lambda: _find_candidate_segments(
            chunks, window, anchor_bytes, hot_anchor_threshold
        ),
    )
    spans_df = materialize_step(
        spark,
        "repeats",
        lambda: _find_spans_by_document(chunks, bounds_df, window, anchor_bytes),
    )
    return wrap_rows(docs_df).join(spans_df, list(DOC_KEY_COLUMNS), "left")


def _split_into_chunks(docs_df: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size so that each window falls in exactly one chunk."""
    texts_df = docs_df.selectExpr(*DOC_KEY_EXPRS, "binary(text) AS content").filter(
        f"length(content) >= {window}"
    )
    starts_df = texts_df.selectExpr(
        "*",
        f"explode(sequence(0L, length(content) - {window}, {SEGMENT_BATCH_BYTES})) AS start",
    )
    chunk_expr = f"substr(content, int(start) + 1, {SEGMENT_BATCH_BYTES + window - 1})"
    return starts_df.selectExpr(*DOC_KEY_COLUMNS, "start", f"{chunk_expr} AS content")


def _find_candidate_segments(
    chunks: DataFrame, window: int, anchor_bytes: int, hot_anchor_threshold: int
) -> DataFrame:
    """Return `cuts` for each chunk: the bounds of segments whose anchor is shared with another segment."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_size(batches, "content", SEGMENT_BATCH_BYTES):
            bounds = find_segment_bounds(batch["content"], window, anchor_bytes)
            yield [
                *batch.drop_columns("content").take(bounds.row).columns,
                bounds.offset,
                bounds.size,
                bounds.anchor,
            ]

    schema = (
        "doc bigint, version bigint, start bigint, offset int, size int, anchor bigint"
    )
    anchors_df = materialize(map_batches(chunks, schema, extract_anchors), "anchors")
    counts_df = anchors_df.groupBy("anchor").count().filter("count > 1")
    shared_anchors_df = materialize_step(
        chunks.sparkSession,
        "shared",
        lambda: counts_df.selectExpr(
            "anchor", f"count > {hot_anchor_threshold} AS hot"
        ),
    )
    candidates_df = lookup_join(anchors_df, shared_anchors_df, ["anchor"])
    return candidates_df.groupBy(*DOC_KEY_COLUMNS, "start").agg(
        *aliased_columns(cuts="collect_set(struct(offset, size, anchor, hot))")
    )


def _find_spans_by_document(
    chunks: DataFrame, bounds_df: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the list of repeated `spans` for each document that has any."""

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_size(
            batches, "content", 16 * SEGMENT_BATCH_BYTES
        ):
            segments = pa.concat_batches(
                list(
                    map(
                        _extract_chunk_segments,
                        split_batches_by_size([batch], "content", SEGMENT_BATCH_BYTES),
                    )
                )
            )
            unique_segments, duplicates = split_duplicate_segments(segments)
            is_hot = unique_segments["hot"]
            unique_segments = unique_segments.drop_columns("hot")
            yield from _prepare_shuffle_rows(
                unique_segments.filter(pc.invert(is_hot)), duplicates
            )
            for single_windows in resegment(
                unique_segments.filter(is_hot), window, anchor_bytes=window
            ):
                yield from _prepare_shuffle_rows(
                    *split_duplicate_segments(single_windows)
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in rebatch_by_group(batches, "anchor", _SEGMENTS_PER_SEARCH):
            yield batch.select([*DOC_KEY_COLUMNS, "start", "end"]).drop_null().columns
            yield from find_repeated_spans(
                batch.drop_columns("end").drop_null(), window, anchor_bytes
            )

    candidates_df = materialize_step(
        chunks.sparkSession,
        "suspects",
        lambda: chunks.join(bounds_df, [*DOC_KEY_COLUMNS, "start"]),
    )
    segments_df = map_batches(
        candidates_df, f"{SEGMENT_FIELDS}, end bigint", emit_segments
    )
    spans_df = map_batches(
        repartition_work(segments_df, "anchor").sortWithinPartitions("anchor"),
        SPAN_FIELDS,
        search_partition,
    )
    return spans_df.groupBy(*DOC_KEY_COLUMNS).agg(
        *aliased_columns(spans="collect_list(struct(start, end))")
    )


def _extract_chunk_segments(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Extract the segments listed in each chunk's `cuts`, along with their anchor's `hot` flag."""
    *bounds_columns, is_hot = chunks["cuts"].flatten().flatten()
    row_indices = np.arange(len(chunks)).repeat(
        chunks["cuts"].value_lengths().to_numpy()
    )
    return extract_segments(
        chunks,
        SegmentBounds(row_indices, *(field.to_numpy() for field in bounds_columns)),
    ).append_column("hot", is_hot)


def _prepare_shuffle_rows(
    unique_segments: pa.RecordBatch, duplicates: pa.RecordBatch
) -> Iterator[list]:
    """Yield shuffle rows. Known duplicates carry only their span (`end` is set) and a synthetic key to avoid skew."""
    yield [*unique_segments.columns, pa.nulls(len(unique_segments), pa.int64())]
    doc, version, start = (column.to_numpy() for column in duplicates.columns[:3])
    ends = start + byte_lengths(duplicates["content"])
    yield [
        doc,
        version,
        start,
        doc ^ version ^ start,
        pa.nulls(len(duplicates), pa.binary()),
        ends,
    ]


def _merge_spans(spans: pa.ListArray) -> list[list[tuple[int, int]]]:
    """Merge overlapping and adjacent spans within each list."""
    all_starts, all_ends = (field.to_numpy() for field in spans.flatten().flatten())
    merged, offset = [], 0
    for count in spans.value_lengths().fill_null(0).to_pylist():
        starts = np.sort(all_starts[offset : offset + count])
        ends = np.sort(all_ends[offset : offset + count])
        is_gap = np.ones(count + 1, bool)
        is_gap[1:-1] = starts[1:] > ends[:-1]
        merged.append(
            list(zip(starts[is_gap[:-1]].tolist(), ends[is_gap[1:]].tolist()))
        )
        offset += count
    return merged


def _iter_text_outside_spans(
    text: bytes, spans: list[tuple[int, int]]
) -> Iterator[bytes]:
    offset = 0
    for start, end in spans:
        yield text[offset:start]
        offset = end
    yield text[offset:]
