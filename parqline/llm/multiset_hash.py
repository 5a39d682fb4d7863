"""Document fingerprinting with a homomorphic multiset hash of paragraphs (based on Bellare and Micciancio, 1997).

Each paragraph is hashed to a vector of 512 lanes, and a fingerprint is the sum of those vectors modulo
2 ** 32. A fingerprint is therefore independent of paragraph order, can be updated incrementally from just
the inserted and deleted paragraphs, and equals the sum of the fingerprints of the document's parts.

The high 16 bits of each paragraph lane are random, which makes equality checks reliable. The low 16 bits hold
a small signed value, so their sum is a random projection used to estimate similarity. `grain` sets the unit
of comparison. With "paragraphs", the value is +1 or -1, and any edit makes a paragraph entirely different.
With "passages", it is a count sketch of the paragraph's 16-byte windows, so an edited paragraph remains
partially similar. Fingerprints can only be compared or added if they use the same `grain`.

A paragraph is a non-empty line, compared byte for byte.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import shake_128
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parqline.functions.sql import aliased_columns, quoted
from parqline.llm.arrays import GOLDEN_GAMMA, mix64, run_starts
from parqline.llm.batches import (
    BATCH_BYTES,
    as_bytes,
    split_batches_by_size,
    list_array,
    map_batches,
    with_computed_columns,
)

LANES = 512
_LANE_TYPE = np.dtype("<u4")
_EMPTY_FINGERPRINT = bytes(LANES * _LANE_TYPE.itemsize)
_PARAGRAPHS_PER_BATCH = 1024
_WINDOWS_PER_BATCH = 1 << 14

# A window is two 64-bit words, so this padding prevents any window from spanning two paragraphs.
_WORD_BYTES = 8
_PARAGRAPH_PADDING = b"\n" * (2 * _WORD_BYTES - 1)

Granularity = Literal["paragraphs", "passages"]


def with_fingerprint(df: DataFrame, grain: Granularity = "paragraphs") -> DataFrame:
    """Add a binary `fingerprint` column computed from `text`. Null text or text with no paragraphs gives all zeros."""

    def compute_fingerprints(texts: pa.Array) -> list[list[bytes]]:
        return [
            [
                _hash_multiset(_count_paragraphs(text), grain).tobytes()
                for text in as_bytes(texts)
            ]
        ]

    return with_computed_columns(
        df, ["text"], "fingerprint binary", compute_fingerprints
    )


def apply_edits(
    df: DataFrame,
    deleted_col: str = "deleted",
    inserted_col: str = "inserted",
    grain: Granularity = "paragraphs",
) -> DataFrame:
    """Incrementally update `fingerprint` from the paragraphs in the text columns `deleted_col` and `inserted_col`.

    The rest of the document is not needed. A null fingerprint or text is treated as empty. Deleting a
    paragraph that is not present leaves a negative count, which a later insertion cancels.
    """

    def update_fingerprints(
        deletions: pa.Array, insertions: pa.Array, fingerprints: pa.Array
    ) -> list[list[bytes]]:
        changes = (
            map(_count_paragraphs, as_bytes(texts)) for texts in (deletions, insertions)
        )
        edits = zip(as_bytes(fingerprints), *changes)
        return [
            [
                _update_fingerprint(
                    _to_lanes(fingerprint), deleted, inserted, grain
                ).tobytes()
                for fingerprint, deleted, inserted in edits
            ]
        ]

    return with_computed_columns(
        df,
        [deleted_col, inserted_col, "fingerprint"],
        "fingerprint binary",
        update_fingerprints,
    )


def compare_versions(
    df: DataFrame, version_cols: Sequence[str], grain: Granularity = "paragraphs"
) -> DataFrame:
    """Add `fingerprint` for `text`, plus `NAME_fingerprint` and `near_NAME` for each text column in `version_cols`.

    Each version's fingerprint is derived from the base fingerprint using the paragraphs that differ. The
    similarity score `near_NAME` is computed from the two fingerprints alone. It estimates the Dice coefficient
    of the paragraph or passage counts to within about 0.04, ranges from 0 to 1, and is 1 for equal fingerprints.
    The estimate is invalid if a paragraph or passage occurs more than 32,767 times in a text, but equality
    checks still work. Null text is treated as empty and is similar only to other empty text.
    """

    def compare_row(text: bytes, *versions: bytes) -> Iterator[bytes | float]:
        paragraphs = _count_paragraphs(text)
        fingerprint = _hash_multiset(paragraphs, grain)
        yield fingerprint.tobytes()
        for version in map(_count_paragraphs, versions):
            is_disjoint = paragraphs.keys().isdisjoint(version)
            version_fingerprint = (
                _hash_multiset(version, grain)
                if is_disjoint
                else _update_fingerprint(fingerprint, paragraphs, version, grain)
            )
            yield from (
                version_fingerprint.tobytes(),
                _similarity(fingerprint, version_fingerprint),
            )

    def compare_batch(*texts: pa.Array) -> list[tuple]:
        return list(zip(*map(compare_row, *map(as_bytes, texts))))

    version_fields = [
        f"{quoted(f'{name}_fingerprint')} binary, {quoted(f'near_{name}')} double"
        for name in version_cols
    ]
    return with_computed_columns(
        df,
        ["text", *version_cols],
        ", ".join(["fingerprint binary", *version_fields]),
        compare_batch,
    )


def combine_fingerprints(df: DataFrame, key_col: str) -> DataFrame:
    """Group by `key_col`, including null keys, and return the `fingerprint` of all paragraphs in each group.

    The result is independent of row order and partitioning. Each task pre-aggregates its own
    rows, so skewed keys are safe.
    """

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_size(batches, "fingerprint", 8 * BATCH_BYTES):
            group_ids = batch["key"].dictionary_encode("encode").indices.to_numpy()
            order = group_ids.argsort()
            group_starts = run_starts(group_ids[order])
            lanes = np.array(list(map(_to_lanes, as_bytes(batch["fingerprint"]))))
            sums = np.add.reduceat(lanes[order], group_starts, dtype=np.uint32).astype(
                np.int64
            )
            yield [
                batch["key"].take(order[group_starts]),
                list_array(sums.ravel(), [LANES] * len(group_starts)),
            ]

    keyed_df = df.selectExpr(f"{quoted(key_col)} AS key", "fingerprint")
    partial_sums_df = map_batches(
        keyed_df,
        keyed_df.selectExpr("key", "array(0L) AS lanes").schema.toNullable(),
        compute_partial_sums,
    )
    grouped_lanes = partial_sums_df.selectExpr(
        "key", "posexplode(lanes) AS (lane, value)"
    ).groupBy("key", "lane")
    lane_sums_df = grouped_lanes.agg(
        *aliased_columns(total=f"bigint(sum(CAST(value AS DECIMAL(28,0))) % {2**32})")
    )
    hex_bytes_sql = ", ".join(
        f"lpad(hex(shiftright(total, {shift}) & 255), 2, '0')"
        for shift in range(0, 32, 8)
    )
    fingerprint_agg = aliased_columns(
        fingerprint=f"unhex(listagg(concat({hex_bytes_sql})) WITHIN GROUP (ORDER BY lane))"
    )
    return (
        lane_sums_df.groupBy("key")
        .agg(*fingerprint_agg)
        .withColumnRenamed("key", key_col)
    )


def _count_paragraphs(text: bytes) -> Counter[bytes]:
    return Counter(filter(None, text.splitlines()))


def _to_lanes(fingerprint: bytes) -> np.ndarray:
    return np.frombuffer(fingerprint or _EMPTY_FINGERPRINT, _LANE_TYPE)


def _hash_multiset(paragraphs: Counter[bytes], grain: Granularity) -> np.ndarray:
    fingerprint = (
        _sketch_windows(paragraphs)
        if grain == "passages"
        else np.zeros(LANES, _LANE_TYPE)
    )
    texts = list(paragraphs)
    counts = np.array(list(paragraphs.values()), np.uint32)
    for start in range(0, len(texts), _PARAGRAPHS_PER_BATCH):
        batch = slice(start, start + _PARAGRAPHS_PER_BATCH)
        hashes = _to_lanes(
            b"".join(
                [
                    shake_128(text).digest(len(_EMPTY_FINGERPRINT))
                    for text in texts[batch]
                ]
            )
        ).reshape(-1, LANES)
        # Clear the low 16 bits. For "paragraphs", keep the 0x2 bit so that subtracting 1 gives +1 or -1.
        vectors = (
            hashes & 0xFFFF0000 if grain == "passages" else (hashes & 0xFFFF0002) - 1
        )
        fingerprint += (vectors * counts[batch, None]).sum(axis=0, dtype=np.uint32)
    return fingerprint


def _sketch_windows(paragraphs: Counter[bytes]) -> np.ndarray:
    """Build a count sketch: each window overlapping a paragraph adds +1 or -1, with lane and sign set by its hash."""
    data = _PARAGRAPH_PADDING.join([b"", *paragraphs.elements(), b""])
    words = np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1)
    counts = np.zeros(2 * LANES, np.int64)
    for start in range(0, len(words) - _WORD_BYTES, _WINDOWS_PER_BATCH):
        batch_words = words[start : start + _WINDOWS_PER_BATCH + _WORD_BYTES]
        hashes = mix64(
            batch_words[:-_WORD_BYTES] * GOLDEN_GAMMA + batch_words[_WORD_BYTES:]
        )
        counts += np.bincount(
            hashes.view(np.int64) & (len(counts) - 1), minlength=len(counts)
        )
    return (counts[:LANES] - counts[LANES:]).astype(_LANE_TYPE)


def _update_fingerprint(
    fingerprint: np.ndarray,
    deleted: Counter[bytes],
    inserted: Counter[bytes],
    grain: Granularity,
) -> np.ndarray:
    return (
        fingerprint
        - _hash_multiset(deleted - inserted, grain)
        + _hash_multiset(inserted - deleted, grain)
    )


def _similarity(left: np.ndarray, right: np.ndarray) -> float:
    if np.array_equal(left, right):
        return 1.0
    left, right = (lanes.astype(np.int16).astype(np.int64) for lanes in (left, right))
    return max(0.0, float(2 * (left @ right) / max(1, left @ left + right @ right)))
