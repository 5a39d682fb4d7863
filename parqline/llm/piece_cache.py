"""Cache token ids to avoid re-tokenizing repeated pieces of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from parqline.llm.batches import list_array

# Recommended input batch size. Every call rehashes the cached pieces, so small batches are inefficient.
CACHE_BATCH_BYTES = 6 << 20

_CAPACITY = 1_000_000
_PIECES_PER_CALL = 50_000


class PieceCache:
    """Bounded cache of `tokenize` results. Only cache misses are converted to Python objects.

    `tokenize` takes a list of pieces and returns their concatenated token ids and the token count per piece.
    """

    def __init__(
        self, tokenize: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    ):
        self._tokenize = tokenize
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids for each text, where a text is given as a list of pieces."""
        # On overflow, evict the newest entries: frequent pieces tend to be among the first seen.
        num_cached = (
            len(self._pieces) if len(self._pieces) <= _CAPACITY else _CAPACITY * 3 // 4
        )
        # Dictionary encoding preserves first-seen order, so cached pieces keep their indices.
        encoded = pa.concat_arrays(
            [self._pieces[:num_cached], texts.values.cast(pa.binary())]
        ).dictionary_encode()
        self._pieces, id_lists = encoded.dictionary, [self._ids[:num_cached]]
        for start in range(num_cached, len(self._pieces), _PIECES_PER_CALL):
            ids, counts = self._tokenize(
                self._pieces.slice(start, _PIECES_PER_CALL).to_pylist()
            )
            id_lists.append(list_array(ids.astype(np.int32), counts))
        self._ids = pa.concat_arrays(id_lists)
        ids_by_piece = self._ids.take(encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(texts.offsets), ids_by_piece.values
        )
