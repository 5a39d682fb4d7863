"""Tests for suffix arrays and exact substring deduplication against brute-force implementations."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_digest

from parqline.llm.repeats import find_repeats, remove_repeats
from parqline.llm.segments import (
    extract_segments,
    find_segment_bounds,
    find_repeated_spans,
)
from parqline.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    corpus,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts

small_alphabet_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab", b"aaaaaaa"]), max_size=40
).map(b"".join)


def mark_repeated_bytes(texts: list[bytes], window: int) -> list[list[bool]]:
    seen, masks = set(), []
    for text in texts:
        masks.append([False] * len(text))
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                masks[-1][start : start + window] = [True] * window
            seen.add(text[start : start + window])
    return masks


def brute_force_repeats(rows: list[tuple], window: int) -> list[tuple]:
    def make_sort_key(doc_id, text):
        content = (text or "").encode()
        return (
            doc_id is None,
            doc_id or 0,
            int.from_bytes(xxh64_digest(content, 42), signed=True),
            content,
        )

    doc_keys = sorted({make_sort_key(*row) for row in rows})
    masks = dict(
        zip(
            doc_keys, mark_repeated_bytes([doc_key[-1] for doc_key in doc_keys], window)
        )
    )
    results = []
    for row in rows:
        doc_key = make_sort_key(*row)
        runs = [
            list(run)
            for is_repeated, run in groupby(
                range(len(doc_key[-1])), masks[doc_key].__getitem__
            )
            if is_repeated
        ]
        retained_bytes = bytes(
            byte
            for byte, is_repeated in zip(doc_key[-1], masks[doc_key])
            if not is_repeated
        )
        results.append(
            (
                row[0],
                [{"start": run[0], "end": run[-1] + 1} for run in runs],
                retained_bytes,
            )
        )
    return sort_rows(results)


@settings(deadline=None, database=None)
@given(st.lists(small_alphabet_bytes | st.binary(max_size=60), min_size=1, max_size=6))
def test_suffix_arrays_match_sorted_suffixes(texts):
    expected = []
    for text in texts:
        expected += [
            len(expected) + start
            for start in sorted(range(len(text)), key=lambda start: text[start:])
        ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    assert (
        build_suffix_arrays(data, np.array(list(map(len, texts)))).tolist() == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(small_alphabet_bytes, min_size=1, max_size=6),
    st.integers(2, 14),
    st.integers(1, 14),
)
def test_searching_only_shared_anchors_finds_all_repeats(texts, window, anchor_bytes):
    texts, anchor_bytes = [text.ljust(window, b"c") for text in texts], min(
        anchor_bytes, window
    )
    zeros = [0] * len(texts)
    batch = pa.record_batch(
        {"doc": range(len(texts)), "version": zeros, "start": zeros, "content": texts}
    )
    bounds = find_segment_bounds(batch["content"], window, anchor_bytes)
    anchors, counts = np.unique_counts(bounds.anchor)
    candidate_segments = extract_segments(batch, bounds).filter(
        np.isin(bounds.anchor, anchors[counts > 1])
    )

    masks = [[False] * len(text) for text in texts]
    for columns in find_repeated_spans(candidate_segments, window, anchor_bytes):
        for doc, _, start, end in zip(*columns):
            masks[doc][start:end] = [True] * (end - start)
    assert masks == mark_repeated_bytes(texts, window)


@pytest.mark.parametrize(
    ("window", "hot_anchor_segments"), [(100, 20_000), (100, 3), (24, 20_000)]
)
def test_matches_brute_force(spark, window, hot_anchor_segments):
    rng = random.Random(1)
    passage = prose("passage", 60)
    long_text = prose("long", 60_000)
    excerpts = [passage[rng.randrange(90) : -rng.randrange(1, 90)] for _ in range(150)]
    excerpt_rows = [
        (n, prose(n, 20) + excerpt + prose(-n, 20))
        for n, excerpt in enumerate(excerpts)
    ]
    rows = (
        excerpt_rows
        + make_edge_case_rows()
        + [
            (200, prose(200, 40) * 3),
            (201, "abcdefg" * 200),
            (202, long_text[225_000:255_000]),
            (990, long_text[:5000].replace("pan", "pun")),
            (991, prose("no id", 40)),
            (904, prose("one id", 40) + " and more"),
        ]
    )
    repeats_df = find_repeats(corpus(spark, rows), window, hot_anchor_segments)
    assert collect_sorted_tuples(
        repeats_df, "doc_id", "removed", "kept"
    ) == brute_force_repeats(rows, window)


def test_long_single_character_run_keeps_only_first_byte(spark):
    assert collect_sorted_tuples(
        remove_repeats(corpus(spark, [(1, "a" * 3_000_000)]))
    ) == [(1, "a", 2_999_999)]


def test_repeat_requires_full_window_within_one_document(spark):
    rows = [
        (1, "0123456789"),
        (2, "x012345678y"),
        (3, "z0123456789"),
        (4, "01234"),
        (5, "56789"),
    ]
    assert collect_by_key(
        remove_repeats(corpus(spark, rows), 10), "doc_id", "text", "n_removed"
    ) == {
        1: ("0123456789", 0),
        2: ("x012345678y", 0),
        3: ("z", 10),
        4: ("01234", 0),
        5: ("56789", 0),
    }


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    docs = corpus(spark, [(1, "012345678é"), (2, "<012345678è>"), (3, None)])
    result_df = remove_repeats(
        with_conflicting_columns(docs, "doc", "version", "row", "spans", "N_REMOVED"),
        10,
    )
    assert collect_by_key(result_df, "doc_id", "text", "n_removed") == {
        1: ("012345678é", 0),
        2: ("<>", 10),
        3: (None, 0),
    }
    assert {
        row[column]
        for row in collect_dicts(result_df)
        for column in ("doc", "version", "row", "spans", "a.b")
    } == {"mine"}


def test_empty_input(spark):
    assert find_repeats(corpus(spark, [])).isEmpty()
