"""Near-duplicate detection with SimHash (Charikar, 2002).

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Two fingerprints
within Hamming distance d match exactly on at least one of any d + 1 disjoint bit blocks, so Spark
buckets them by those blocks. A bucket that is too large for a task is split the same way on its
remaining bits, without losing any matches. Each bucket is searched with a trie self-join that emits
at most one edge per fingerprint, and connected components are then computed on the cluster.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parqline.functions.sql import aliased_columns
from parqline.llm.arrays import run_starts
from parqline.llm.batches import (
    as_bytes,
    map_batches,
    rebatch_by_group,
    with_computed_columns,
)
from parqline.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_EXPRS,
    hash_all,
    split_words,
    wrap_rows,
)
from parqline.llm.hamming_trie import find_bucket_components
from parqline.operators.components import connected_components
from parqline.operators.skew import lookup_join
from parqline.scratch import materialize, materialize_step

_BITS = 64
_HASHES_PER_BATCH = 1 << 15
_FINGERPRINTS_PER_JOIN = 50_000


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a `fingerprint` column with the SimHash of each text as a signed 64-bit integer.

    A bit is set if it is set in over half the XXH64 hashes of the text's shingles, including duplicates.
    A shingle is `shingle_words` ASCII-lowercased words joined by spaces. A shorter text is a single
    shingle, and a text that is null or has no words has the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(_simhash(text, shingle_words) for text in as_bytes(texts)),
                "<i8",
            )
        ]

    return with_computed_columns(
        docs, ["text"], "fingerprint bigint", compute_fingerprints
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 50_000,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected, directly or transitively, by fingerprints that differ in at most
    `max_distance` bits. Texts without words get no special treatment. Matching uses only the text,
    not the id, and a component with only null ids has a null `component_id`. `bucket_size` limits
    the number of fingerprints per bucket and does not affect the result.
    """
    fingerprints = materialize(
        with_simhash(docs.select("doc_id", "text"), shingle_words).drop("text"),
        "fingerprints",
    )

    def label_components() -> DataFrame:
        members = _find_components(fingerprints, "doc_id", max_distance, bucket_size)
        component_ids = members.groupBy("root").agg(
            *aliased_columns(component_id="min(least)")
        )
        return lookup_join(members, component_ids, ["root"]).select(
            "fingerprint", "component_id"
        )

    labels = materialize_step(docs.sparkSession, "components", label_components)
    return lookup_join(fingerprints, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 50_000,
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by the smallest text hash,
    then by the smallest hash of the whole row.
    """

    def select_representatives() -> DataFrame:
        texts = docs.selectExpr(*DOC_KEY_EXPRS, "text")
        fingerprints = with_simhash(texts, shingle_words).drop("text")
        members = _find_components(
            fingerprints, "struct(doc, version)", max_distance, bucket_size
        )
        return (
            members.groupBy("root")
            .agg(*aliased_columns(least="min(least)"))
            .select("least.*")
        )

    representatives = wrap_rows(docs).join(
        materialize_step(docs.sparkSession, "originals", select_representatives),
        list(DOC_KEY_COLUMNS),
        "semi",
    )
    row_number_expr = "row_number() OVER (PARTITION BY doc, version ORDER BY xxhash64(string(row))) AS copy"
    return (
        representatives.selectExpr("row", row_number_expr)
        .filter("copy = 1")
        .select("row.*")
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = split_words(text)
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = hash_all(map(b" ".join, shingles)).astype("<u8", copy=False)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_components(
    fingerprints: DataFrame, rank_expr: str, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `rank_expr` as `least` and its component's `root`."""
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "The distance must not be negative, and a bucket must hold 2 ** distance fingerprints"
        )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            *aliased_columns(least=f"min({rank_expr})")
        ),
        "distinct",
    )
    edges = _build_edges(
        _assign_buckets(distinct.select("fingerprint"), max_distance, bucket_size),
        max_distance,
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left")
    return members.selectExpr(
        "fingerprint", "least", "coalesce(root, fingerprint) AS root"
    )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most `bucket_size` so that every pair within `max_distance` shares one.

    Returns `(bucket, fingerprint)` rows. A bucket holds the fingerprints that are equal under a bit mask.
    Only active masks are collected to the driver, and their count depends only on the distance and bucket size.
    """
    assignments, pending, masks = (
        [],
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
    )
    while masks:
        mask_map_sql = ", ".join(
            f"{mask}L, array({_expand_masks(mask, max_distance + 1)})" for mask in masks
        )
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(map({mask_map_sql})[mask]) AS mask"
        )
        bucketed = bucketed.selectExpr(
            "*", "xxhash64(mask, fingerprint & mask) AS bucket"
        )
        if assignments:
            # Deduplicate, since two masks can expand to the same mask.
            bucketed = materialize(bucketed.distinct(), "buckets")
        oversized = materialize(
            bucketed.groupBy("bucket", "mask").count().filter(f"count > {bucket_size}"),
            "large-buckets",
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            pending = lookup_join(bucketed, oversized, ["bucket", "mask"], "semi")
            bucketed = lookup_join(bucketed, oversized, ["bucket", "mask"], "anti")
        assignments.append(bucketed.select("bucket", "fingerprint"))
    return reduce(DataFrame.union, assignments)


def _expand_masks(mask: int, num_blocks: int) -> str:
    """Split the unset bits of `mask` into blocks and return a SQL list of `mask` combined with each block."""
    unset_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    bit_values = {
        bit: -(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in unset_bits
    }
    return ", ".join(
        f"{mask + sum(bit_values[bit] for bit in unset_bits[block::num_blocks])}L"
        for block in range(num_blocks)
    )


def _build_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Build `(node, root)` edges that give the same connected components as all pairs within `max_distance`."""

    def self_join_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for batch in rebatch_by_group(batches, "bucket", _FINGERPRINTS_PER_JOIN):
            fingerprints = batch["fingerprint"].to_numpy()
            starts = run_starts(batch["bucket"].to_numpy())
            roots = fingerprints[
                find_bucket_components(
                    fingerprints.view(np.uint64), starts, max_distance
                )
            ]
            yield [fingerprints[roots != fingerprints], roots[roots != fingerprints]]

    unsigned_sort_keys = (buckets["fingerprint"] < 0, "fingerprint")
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions(
        "bucket", *unsigned_sort_keys
    )
    return map_batches(sorted_buckets, "node bigint, root bigint", self_join_buckets)
