"""Byte-level BPE encoding and decoding using a tiktoken-style rank vocabulary.

Neither operation requires a shuffle. The vocabulary is serialized with the tasks, and each worker encodes
each distinct piece of text only once (see `merge_tree`).
"""

import base64
from collections.abc import Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from parqline.llm.arrays import lengths_to_offsets, ranges
from parqline.llm.batches import (
    as_strings,
    list_array,
    cache_per_worker,
    with_computed_columns,
)
from parqline.llm.merge_tree import MergeTable
from parqline.llm.piece_cache import CACHE_BATCH_BYTES, PieceCache
from parqline.sources.storage import open_file

# GPT-2 pre-tokenization pattern: splits text into contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TEXTS_PER_SPLIT = 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64 token and its rank per line. The rank is also the token ID."""
    with open_file(path) as file:
        lines = filter(None, map(bytes.split, file.read().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text in full and add a `token_ids` column. Null or empty text produces no tokens.

    `pattern` must not contain capturing groups. Each match is encoded independently: if it is not already
    a token, its lowest-ranked pair is merged (leftmost first) until no merge applies. Special tokens are
    not supported. `round_trip` also adds the output of `decode`, avoiding a second pass through Python.

    Letter and digit classes come from the installed `regex` package. A tiktoken build with older Unicode
    tables treats newly added characters as symbols and may split the surrounding text differently.
    """
    splitter = regex.compile(pattern)
    merges = MergeTable(ranks)
    tokens = _tokens_by_id(ranks)
    if splitter.groups:
        raise ValueError("The split pattern must have no capturing groups")
    get_cache = cache_per_worker(
        df.sparkSession,
        PieceCache(lambda pieces: _encode_pieces(pieces, ranks, merges)),
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        chunks = (
            map(splitter.findall, batch)
            for batch in batched(as_strings(texts), _TEXTS_PER_SPLIT)
        )
        ids = get_cache().encode(
            pa.concat_arrays(
                [pa.array(pieces, pa.list_(pa.string())) for pieces in chunks]
            )
        )
        return [ids, _decode(ids, tokens)] if round_trip else [ids]

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return with_computed_columns(df, ["text"], schema, encode_batch, CACHE_BATCH_BYTES)


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    A null list is treated as empty. The result is null if the list contains a null or out-of-vocabulary ID.
    """
    tokens = _tokens_by_id(ranks)
    return with_computed_columns(
        df, ["token_ids"], "decoded binary", lambda ids: [_decode(ids, tokens)]
    )


def _encode_pieces(
    pieces: list[bytes], ranks: Mapping[bytes, int], merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array(list(map(len, pieces)))
    offsets = lengths_to_offsets(lengths)
    tokens = merges.apply(np.frombuffer(b"".join(pieces), np.uint8), lengths)
    # A piece found in the vocabulary is encoded as one token, even if no merge sequence produces it.
    piece_ids = np.array([ranks.get(piece, -1) if piece else -1 for piece in pieces])
    starts = offsets[:-1][piece_ids >= 0]
    tokens[ranges(starts, lengths[piece_ids >= 0])] = -1
    tokens[starts] = piece_ids[piece_ids >= 0]
    return tokens[tokens >= 0], np.diff(lengths_to_offsets(tokens >= 0)[offsets])


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return token bytes indexed by ID, with nulls for unused IDs and a trailing null sentinel."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary())


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    token_bytes = tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    return pc.binary_join(
        list_array(token_bytes, id_lists.value_lengths().fill_null(0).to_numpy()), b""
    )
