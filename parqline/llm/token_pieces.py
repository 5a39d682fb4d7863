"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from parqline.llm.batches import as_strings, cache_per_worker, with_computed_columns
from parqline.llm.piece_cache import CACHE_BATCH_BYTES, PieceCache
from parqline.sources.storage import open_file

ID_TYPE = np.dtype("<u4")

# A rare string inserted between words to mark where each word's tokens end.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 256


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int = 4096,
    word_by_word: bool = False,
) -> DataFrame:
    """Return one row per document piece, with `doc_id`, zero-based `piece`, `start`, `length` and `token_ids`.

    Texts are encoded with the `tokenizers` file at `tokenizer_path`. The only special token added is
    `eos_token_id`. Documents longer than `max_tokens` are split into pieces of that length plus a remainder.
    `token_ids` holds little-endian unsigned 32-bit integers. A null or empty text yields only the EOS
    token, and duplicate rows are tokenized separately. Other columns are dropped.

    `word_by_word` is several times faster, because a worker tokenizes each distinct word only once. It is
    only correct for tokenizers that split on whitespace and discard it.
    """
    with open_file(tokenizer_path) as file:
        encoder = _Encoder(file.read().decode())
    get_cache = cache_per_worker(docs.sparkSession, PieceCache(encoder.words))

    def split_into_pieces(ids: np.ndarray | list[int]) -> list[tuple]:
        tokens = np.append(ids, eos_token_id).astype(ID_TYPE)
        pieces = (
            tokens[start : start + max_tokens]
            for start in range(0, len(tokens), max_tokens)
        )
        return [
            (index, index * max_tokens, len(piece), piece.tobytes())
            for index, piece in enumerate(pieces)
        ]

    def tokenize_batch(texts: pa.Array) -> list[list]:
        if word_by_word:
            words = pc.ascii_split_whitespace(texts.fill_null(""))
            encoded = (ids.values.to_numpy() for ids in get_cache().encode(words))
        else:
            encoded = map(encoder.ids, as_strings(texts))
        return [list(map(split_into_pieces, encoded))]

    fields = "text array<struct<piece:int,start:bigint,length:bigint,token_ids:binary>>"
    tokenized = with_computed_columns(
        docs.select("doc_id", "text"),
        ["text"],
        fields,
        tokenize_batch,
        CACHE_BATCH_BYTES,
    )
    return tokenized.selectExpr("doc_id", "inline(text)")


class _Encoder:
    """A tokenizer that is built lazily from its definition in the first task that uses it."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count per word."""
        texts = [word.decode(errors="replace") for word in words]
        ids, counts = zip(*map(self._some_words, batched(texts, _WORDS_PER_CALL)))
        return np.concatenate(ids), np.concatenate(counts)

    def _some_words(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words in one call, or individually if the separator is not a single token or occurs in them."""
        separator_ids = self.ids(_SEPARATOR)
        if len(separator_ids) == 1:
            ids = np.array(self.ids(f" {_SEPARATOR} ".join([*words, ""])), ID_TYPE)
            ends = (ids == separator_ids[0]).nonzero()[0]
            if len(ends) == len(words):
                return ids[ids != separator_ids[0]], np.diff(ends, prepend=-1) - 1
        ids_per_word = list(map(self.ids, words))
        return np.fromiter(chain.from_iterable(ids_per_word), ID_TYPE), np.array(
            list(map(len, ids_per_word))
        )
