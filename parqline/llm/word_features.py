"""Hashed bag-of-words features of full texts, for use in linear models."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parqline.llm.batches import as_bytes, as_strings
from parqline.llm.documents import hash_all

_STEM_LETTERS = 5
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—·"


class WordCounts(NamedTuple):
    """A sparse COO matrix with one row per text, sorted by row, plus the number of words in each text."""

    rows: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def count_features(texts: pa.Array, vocabulary: np.ndarray | None = None) -> WordCounts:
    """Count lowercased words and their five-letter stems by 32-bit hash. A null text is treated as empty.

    Stems let a model generalize across forms of a word. If `vocabulary` is given, only those hashes are counted.
    """
    normalized = pa.array(
        [text.encode().translate(_PUNCTUATION_TO_SPACE) for text in as_strings(texts)],
        pa.binary(),
    )
    word_lists = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(normalized.view(pa.string()))
    )
    lengths = word_lists.value_lengths().to_numpy()
    encoded = word_lists.flatten().dictionary_encode()
    words = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _OTHER_PUNCTUATION)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS), "", "-"
    )

    word_indices = encoded.indices.to_numpy()
    row_indices = np.arange(len(texts)).repeat(lengths)
    packed_keys = []
    for terms in (words, stems):
        hashes = hash_all(as_bytes(terms)).astype(np.uint32)
        in_vocabulary = (
            slice(None)
            if vocabulary is None
            else np.isin(hashes, vocabulary)[word_indices]
        )
        packed_keys.append(
            row_indices[in_vocabulary] << 32 | hashes[word_indices[in_vocabulary]]
        )
    unique_keys, counts = np.unique_counts(np.concatenate(packed_keys))
    return WordCounts(
        (unique_keys >> 32).astype(np.int32),
        unique_keys.astype(np.uint32),
        counts.astype(np.int32),
        lengths,
    )
