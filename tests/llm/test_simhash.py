"""Tests for SimHash fingerprints, the trie self-join and connected components against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from parqline.llm.hamming_trie import find_close_pairs
from parqline.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    corpus,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_duplicates(rows, max_distance):
    fingerprints = [simhash(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (
            labels[i] != labels[j]
            and (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    results = []
    for (doc_id, _), fingerprint, component in zip(rows, fingerprints, labels):
        member_ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == component and row[0] is not None
        ]
        results.append(
            (
                doc_id,
                fingerprint - (fingerprint >> 63 << 64),
                min(member_ids, default=None),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_join_finds_each_close_pair_once_per_bucket(max_distance):
    rng, buckets = random.Random(1), []
    for size in (1, 2, 500, 60):
        base_hash = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
            for _ in range(size)
        )
        buckets.append(sorted({base_hash ^ mask for mask in flip_masks}))
    values = [
        (bucket_id, value)
        for bucket_id, bucket in enumerate(buckets)
        for value in bucket
    ]
    expected = [
        (i, j)
        for i, j in combinations(range(len(values)), 2)
        if values[i][0] == values[j][0]
        and (values[i][1] ^ values[j][1]).bit_count() <= max_distance
    ]
    bucket_offsets = np.cumsum([0, *map(len, buckets[:-1])])
    pair_batches = find_close_pairs(
        np.array([value for _, value in values], np.uint64),
        bucket_offsets,
        max_distance,
    )
    assert (
        sorted(tuple(sorted(pair)) for batch in pair_batches for pair in zip(*batch))
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(2, 50_000), (2, 12), (4, 50_000)]
)
def test_components_match_brute_force(
    spark, split_small_groups, max_distance, bucket_size
):
    words = prose("drifting", 1000).split()
    overlapping_rows = [(500 - n, " ".join(words[n : n + 800])) for n in range(120)]
    duplicate_rows = [
        (n, prose("copied", 30).upper() if n % 2 else prose("copied", 30))
        for n in range(100)
    ]
    rows = (
        overlapping_rows
        + duplicate_rows
        + [(700, "one"), (701, "one two"), (702, prose("no id", 40))]
        + make_edge_case_rows(40_000)
    )
    result_df = find_near_duplicates(
        corpus(spark, rows), max_distance=max_distance, bucket_size=bucket_size
    )
    assert collect_sorted_tuples(result_df) == brute_force_near_duplicates(
        rows, max_distance
    )


def test_keeps_one_row_per_duplicate_group(spark):
    original = prose(1, 2000)
    rows = [
        (3, original),
        (2, original + " more"),
        (None, original),
        (4, prose(4, 50)),
    ] + make_edge_case_rows(100)
    docs_df = with_conflicting_columns(
        corpus(spark, rows), "fingerprint", "row", "doc", "copy"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [2, 4, 900, None, 903, 904, 904, -905, 906, 907]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "fingerprint") == sort_rows(
        [(doc_id, "mine") for doc_id in expected]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(corpus(spark, [])).isEmpty()
