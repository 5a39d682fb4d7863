"""Count the words and n-grams of a corpus with Spark and store them in sorted hash arrays.

Each task pre-aggregates its rows, and every shuffle is keyed by the hash of the full n-gram. This
avoids skew: a word or context contributes one row per upstream task, regardless of its frequency.

A corpus has nearly as many distinct trigrams as tokens, so one Spark row per trigram would be many
times the corpus size. Instead, each task sends each shard one compressed block of word ids, which
takes a few bytes per n-gram.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from parqline.functions.sql import aliased_columns
from parqline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    run_starts,
)
from parqline.llm.batches import as_bytes, split_batches_by_size, map_batches
from parqline.llm.documents import hash_all, split_words
from parqline.llm.hash_arrays import ShardedHashTable
from parqline.scratch import materialize_step, scratch_scope

# Highest-order n-grams store only a count. Lower orders store the continuation count (distinct preceding
# words) and, as contexts, the total count of their extensions and how many have a count of 1, 2 or 3+.
TOP_WIDTH = 1
LOWER_WIDTH = 5

# The vocabulary stores each word's id and count. Out-of-vocabulary words have no entry, so their id is 0.
VOCABULARY_WIDTH = 2
_START_ID = 1
_FIRST_WORD_ID = 2

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""

_COUNT_BATCH_BYTES = 8 << 20
_BLOCK_FIELDS = "shard int, size int, planes array<array<binary>>"


class Tokens(NamedTuple):
    """Concatenated word ids for a batch of texts, with each text left-padded with start tokens."""

    ids: np.ndarray
    places: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray


def tokenize(texts: pa.Array, vocabulary: ShardedHashTable, padding: int) -> Tokens:
    """Convert texts to word ids. `places` indexes the non-padding tokens; `frequencies` holds their training counts."""
    hashes, lengths = _hash_tokens(texts)
    encoded = pa.array(hashes).dictionary_encode()
    word_ids, frequencies = (
        vocabulary.look_up(encoded.dictionary.to_numpy())
        .take(encoded.indices.to_numpy(), 0)
        .T
    )
    positions = ranges(lengths_to_offsets(lengths + padding)[:-1] + padding, lengths)
    ids = np.full(
        len(hashes) + padding * len(lengths),
        _START_ID,
        np.min_scalar_type(word_ids.max()),
    )
    ids[positions] = word_ids
    return Tokens(ids, positions, frequencies, lengths)


def ngram_keys(words: Sequence[np.ndarray]) -> np.ndarray:
    """Hash n-grams given as one column of word ids per position."""
    keys = np.zeros(len(words[0]), np.uint64)
    for column in words:
        keys = mix64(keys + column + GOLDEN_GAMMA)
    return keys


def count_words(
    texts_df: DataFrame, output_dir: str, shard_size: int
) -> tuple[ShardedHashTable, int, int]:
    """Write the vocabulary and return it with the total and distinct token counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches_by_size(batches, "text", _COUNT_BATCH_BYTES):
            yield np.unique_counts(_hash_tokens(batch["text"])[0].view(np.int64))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = pa.concat_batches(list(batches))
        shard = rows["shard"][0].as_py()
        words = rows.drop_null()
        keys = words["word"].to_numpy().view(np.uint64)
        counts = words["count"].to_numpy()
        sort_idx = keys.argsort()
        # Rank within the shard so frequent words get small, compressible ids without a global sort.
        ranks = (-counts[sort_idx]).argsort(kind="stable").argsort()
        vocabulary.write(
            shard,
            keys[sort_idx],
            [ranks * vocabulary.shards + shard + _FIRST_WORD_ID, counts[sort_idx]],
        )
        yield [[int(counts.sum())]]

    spark = texts_df.sparkSession
    totals_df = (
        map_batches(texts_df, "word bigint, count bigint", count_partition)
        .groupBy("word")
        .agg(*aliased_columns(count="sum(count)"))
    )
    with scratch_scope(spark):
        words_df = materialize_step(spark, "words", lambda: totals_df)
        vocab_size = words_df.count()
        vocabulary = ShardedHashTable(
            output_dir, compute_shard_count(vocab_size, shard_size), VOCABULARY_WIDTH
        )
        sharded_df = words_df.selectExpr(
            f"int(pmod(word, {vocabulary.shards})) AS shard", "word", "count"
        )
        shard_totals_df = map_batches(
            _repartition_by_shard(sharded_df, vocabulary.shards, vocabulary.shards),
            "tokens bigint",
            write_shard,
        )
        return vocabulary, shard_totals_df.groupBy().sum().first()[0], vocab_size


def count_ngrams(
    texts_df: DataFrame,
    vocabulary: ShardedHashTable,
    tables: Sequence[ShardedHashTable],
) -> None:
    """Populate `tables`, one per n-gram order starting at 1. Each order is derived from the next higher one."""
    max_order = len(tables)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_size(batches, "text", _COUNT_BATCH_BYTES):
            tokens = tokenize(batch["text"], vocabulary, max_order - 1)
            words = [
                tokens.ids[tokens.places - lag] for lag in reversed(range(max_order))
            ]
            yield _Counts.summed(
                words, [np.ones(len(tokens.places), np.uint8)]
            ).to_blocks(tables[-1])

    blocks_df = map_batches(texts_df, _BLOCK_FIELDS, count_partition)
    for order in range(max_order, 0, -1):
        blocks_df = _write_ngram_order(blocks_df, tables[:order])
    blocks_df.write.format("noop").mode("append").save()


def compute_shard_count(num_entries: int, shard_size: int) -> int:
    return max(1, math.ceil(num_entries / shard_size))


class _Counts(NamedTuple):
    """Counts of distinct n-grams, sorted by hash. Each column uses the smallest dtype that fits its values."""

    keys: np.ndarray
    words: list[np.ndarray]
    values: list[np.ndarray]

    @staticmethod
    def summed(words: Sequence[np.ndarray], values: Sequence[np.ndarray]) -> "_Counts":
        keys = ngram_keys(words)
        sort_idx = keys.argsort()
        group_starts = run_starts(keys[sort_idx])
        sums = (
            np.add.reduceat(column[sort_idx], group_starts, dtype=np.uint64)
            for column in values
        )
        unique_idx = sort_idx[group_starts]
        return _Counts(
            keys[unique_idx],
            [column[unique_idx] for column in words],
            list(map(_downcast, sums)),
        )

    def shorter(self) -> Iterator["_Counts"]:
        """Yield partial counts for the next lower order: first for suffixes, then for contexts."""
        is_observed = self.values[0] > 0
        words = [column[is_observed] for column in self.words]
        counts = self.values[0][is_observed]
        suffixes = _Counts.summed(words[1:], [np.ones(len(counts), np.uint8)])
        yield suffixes._replace(
            values=suffixes.values
            + [np.zeros(len(suffixes.keys), np.uint8)] * (LOWER_WIDTH - 1)
        )
        contexts = _Counts.summed(
            words[:-1], [counts, counts == 1, counts == 2, counts > 2]
        )
        yield contexts._replace(
            values=[np.zeros(len(contexts.keys), np.uint8), *contexts.values]
        )

    def to_blocks(self, table: ShardedHashTable) -> list[list]:
        """Serialize to one block per shard, returned as columns. First-word ids are sorted and delta-encoded."""
        shards = table.shard_of(self.keys)
        sort_idx = self.words[0].argsort()
        sort_idx = sort_idx[shards[sort_idx].argsort(kind="stable")]
        shard_starts = run_starts(shards[sort_idx])
        compress = zstandard.ZstdCompressor(level=1).compress
        sizes, blocks = [], []
        for row_indices in np.split(sort_idx, shard_starts)[1:]:
            first_words, *other_columns = (
                column[row_indices] for column in self.words + self.values
            )
            columns = [
                np.diff(first_words, prepend=first_words.dtype.type(0)),
                *other_columns,
            ]
            blocks.append(
                [
                    [compress(plane) for plane in _to_byte_planes(column)]
                    for column in columns
                ]
            )
            sizes.append(len(row_indices))
        return [shards[sort_idx[shard_starts]].tolist(), sizes, blocks]

    @staticmethod
    def from_blocks(blocks: Iterable[dict], order: int, width: int) -> "_Counts":
        decompress = zstandard.ZstdDecompressor().decompress
        column_chunks = [[np.empty(0, np.uint8)] for _ in range(order + width)]
        for block in blocks:
            for column_idx, planes in enumerate(block["planes"] or []):
                column = _from_byte_planes(list(map(decompress, planes)), block["size"])
                column_chunks[column_idx].append(
                    column if column_idx else _downcast(column.cumsum(dtype=np.uint64))
                )
        columns = list(map(np.concatenate, column_chunks))
        return _Counts.summed(columns[:order], columns[order:])


def _write_ngram_order(
    blocks_df: DataFrame, tables: Sequence[ShardedHashTable]
) -> DataFrame:
    """Aggregate `blocks_df` into the last table in `tables` and return the blocks for the next lower order."""
    *lower_tables, table = tables

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, shard_blocks in groupby(rows, lambda block: block["shard"]):
            counts = _Counts.from_blocks(shard_blocks, len(tables), table.width)
            table.write(shard, counts.keys, counts.values)
            if lower_tables:
                yield from (
                    partial_counts.to_blocks(lower_tables[-1])
                    for partial_counts in counts.shorter()
                )

    num_partitions = min(
        table.shards,
        int(blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return map_batches(
        _repartition_by_shard(
            blocks_df, table.shards, num_partitions
        ).sortWithinPartitions("shard"),
        _BLOCK_FIELDS,
        write_shards,
    )


def _repartition_by_shard(
    df: DataFrame, num_shards: int, num_partitions: int
) -> DataFrame:
    """Assign shards to partitions round-robin, adding a null row per shard so empty shards are still written."""
    all_shards_df = df.sparkSession.range(num_shards, numPartitions=1).selectExpr(
        "int(id) AS shard"
    )
    return df.unionByName(all_shards_df, allowMissingColumns=True).repartitionById(
        num_partitions, "shard"
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes = [hash_all([*split_words(text), _END_TOKEN]) for text in as_bytes(texts)]
    return np.concatenate(hashes), np.array(list(map(len, hashes)))


def _downcast(column: np.ndarray) -> np.ndarray:
    return column.astype(np.min_scalar_type(column.max(initial=0)))


def _to_byte_planes(column: np.ndarray) -> list[bytes]:
    """Split a column into byte planes, least significant first, omitting unused high bytes."""
    return [
        (column >> shift).astype(np.uint8).tobytes()
        for shift in range(0, int(column.max()).bit_length(), 8)
    ]


def _from_byte_planes(planes: list[bytes], size: int) -> np.ndarray:
    column = np.zeros(size, np.min_scalar_type(256 ** len(planes) - 1))
    for byte_idx, plane in enumerate(planes):
        column |= np.frombuffer(plane, np.uint8).astype(column.dtype) << 8 * byte_idx
    return column
