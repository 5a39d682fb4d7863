"""A read-only lookup table from 64-bit hashes to counts, stored as sorted arrays that tasks memory-map."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from parqline.llm.arrays import mix64, run_starts
from parqline.sources.storage import create_file, locate

_MAX_CODE_BITS = 16
_HEADER_WORDS = 2

# Stay well below the operating system's per-process limit on memory mappings.
_MAX_MAPPED_SHARDS = 4096

# Per-task cache size limit for a table that cannot be memory-mapped.
_MAX_FETCHED_BYTES = 128 << 20


class Shard(NamedTuple):
    """Sorted hashes and their associated value rows.

    Most n-grams share one of a few thousand distinct rows of counts, so rows are dictionary-encoded
    where possible. The dictionary index replaces the lowest `code_bits` of the hash, so each n-gram
    takes eight bytes in total. If `code_bits` is zero, one row is stored per hash.
    """

    entries: np.ndarray
    rows: np.ndarray
    code_bits: int

    def values_at(self, indices: np.ndarray) -> np.ndarray:
        codes = (
            self.entries[indices] & ((1 << self.code_bits) - 1)
            if self.code_bits
            else indices
        )
        return self.rows.take(codes.astype(np.intp), axis=0)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.entries):
            return np.zeros((len(keys), self.rows.shape[1]), np.int64)
        keys = keys >> self.code_bits
        indices = np.minimum(
            self.entries.searchsorted(keys << self.code_bits), len(self.entries) - 1
        )
        return (
            self.values_at(indices)
            * (self.entries[indices] >> self.code_bits == keys)[:, None]
        )


class ShardedHashTable:
    """A hash table split across `shards` files under `folder`, with `width` values per hash.

    Lookups compare at least 48 bits of a hash within its shard. With a million hashes per shard, the
    false positive rate is below 1 in 200 million, regardless of table size.

    Files on a mounted file system are memory-mapped, so workers on the same machine share their pages.
    Files in an object store cannot be memory-mapped. Each task caches up to 128 MB of them and fetches
    the rest on every access.
    """

    def __init__(self, folder: str, shards: int, width: int):
        self.folder = folder
        self.shards = shards
        self.width = width
        self._kept: dict[int, Shard] = {}
        self._kept_bytes = 0

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard ID, matching `pmod(key, shards)` in Spark, which only has signed integers."""
        return (keys.view(np.int64) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )

    def write(
        self, shard_id: int, keys: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard from distinct keys in ascending order. Idempotent, so task retries are safe."""
        row_hashes = np.zeros(len(keys), np.uint64)
        for column in columns:
            row_hashes = mix64(row_hashes) + column.astype(np.uint64)
        encoded = pa.array(row_hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        num_rows = len(encoded.dictionary)
        code_bits = num_rows.bit_length()
        if code_bits > _MAX_CODE_BITS or num_rows == len(keys):
            codes = np.arange(len(keys))
            num_rows = len(keys)
            code_bits = 0
        else:
            keys = keys >> code_bits << code_bits | codes.astype(np.uint64)

        rows = np.empty((num_rows, self.width), np.int64)
        for column_index, column in enumerate(columns):
            rows[codes, column_index] = column
        with create_file(self._path(shard_id)) as file:
            for section in (
                np.array([len(keys), code_bits], np.int64),
                keys,
                rows.ravel(),
            ):
                file.write(np.ascontiguousarray(section).data)

    def read(self, shard_id: int) -> Shard:
        if shard_id in self._kept:
            return self._kept[shard_id]
        filesystem, path = locate(self._path(shard_id))
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as file:
            data = np.frombuffer(file.read_buffer(), np.int64)
        num_entries, code_bits = data[:_HEADER_WORDS].tolist()
        entries, rows = np.split(data[_HEADER_WORDS:], [num_entries])
        shard = Shard(entries.view(np.uint64), rows.reshape(-1, self.width), code_bits)
        if len(self._kept) < _MAX_MAPPED_SHARDS and (
            is_local or self._kept_bytes + data.nbytes <= _MAX_FETCHED_BYTES
        ):
            self._kept[shard_id] = shard
            self._kept_bytes += data.nbytes
        return shard

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return one value row per key, or zeros for a missing key. Each shard is searched once, in key order."""
        order = keys.argsort()
        shard_ids = self.shard_of(keys[order])
        shard_order = shard_ids.argsort(kind="stable")
        order = order[shard_order]
        shard_ids = shard_ids[shard_order]
        starts = run_starts(shard_ids)
        values = np.empty((len(keys), self.width), np.int64)
        for shard_id, indices in zip(
            shard_ids[starts].tolist(), np.split(order, starts[1:])
        ):
            values[indices] = self.read(shard_id).look_up(keys[indices])
        return values

    def _path(self, shard_id: int) -> str:
        return f"{self.folder}/shard-{shard_id:06d}.bin"
