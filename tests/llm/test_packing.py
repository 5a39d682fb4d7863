"""Tests for tokenizing documents into pieces and packing them under token, document and attention limits."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parqline.llm import piece_cache
from parqline.llm.packing import (
    Capacity,
    FitRule,
    assemble_sequences,
    best_fit,
    pack_pieces,
)
from parqline.llm.token_pieces import tokenize_pieces
from tests.llm.corpus import (
    corpus,
    sort_rows,
    make_edge_case_rows,
    prose,
    get_tokenizer_path,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_dicts, frame

WORD_BPE_FILE = "word_bpe_49k.json"


def contents(lengths, sequence_ids, offsets):
    """Return each sequence's piece lengths in offset order, asserting that the pieces are contiguous."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(zip(sequence_ids, offsets, lengths)):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    return list(lengths_by_sequence.values())


def pack(lengths, capacity, rule=FitRule()):
    return contents(lengths, *best_fit(np.array(lengths), capacity, rule))


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(WORD_BPE_FILE, True), (WORD_BPE_FILE, False), ("byte_bpe_50k.json", False)],
)
def test_pieces_match_tokenizer_ids_with_eos_appended(spark, name, word_by_word):
    rows = (
        [(n, "a " * n) for n in (62, 63, 64, 127, 128)]
        + [(1, "e \u0301 ΟΔΟΣ x\x01 don't 's")]
        + make_edge_case_rows()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = np.split(ids, range(64, len(ids), 64))
        expected += [
            (doc_id, n, n * 64, len(piece), piece.tobytes())
            for n, piece in enumerate(pieces)
        ]
    docs = with_conflicting_columns(corpus(spark, rows), "piece", "length")
    assert collect_sorted_tuples(
        tokenize_pieces(docs, get_tokenizer_path(name), 1, 64, word_by_word)
    ) == sort_rows(expected)


def test_fit_rule_determines_sequence_assignment():
    assert pack([7, 6, 2], Capacity(10)) == [[7, 2], [6]]
    assert pack([7, 6, 2], Capacity(10), FitRule("dot_product")) == [[7], [6, 2]]
    assert pack([6, 6, 2], Capacity(10)) == [[6, 2], [6]]


def test_weights_determine_capacity_priority():
    lengths = [17, 8, 7, 2]
    capacity = Capacity(20, documents=3)
    assert pack(lengths, capacity, FitRule(weights=(1, 0, 0))) == [[17, 2], [8, 7]]
    assert pack(lengths, capacity, FitRule(weights=(0, 1, 0))) == [[17], [8, 7, 2]]


def test_capacity_limits_are_enforced_at_boundary():
    assert pack([5, 5, 1], Capacity(10)) == [[5, 5], [1]]
    assert pack([1, 1, 1], Capacity(10, documents=2)) == [[1, 1], [1]]
    assert pack([4, 3, 1], Capacity(10, attention=25)) == [[4, 3], [1]]
    assert pack([11, 6, 1], Capacity(10, attention=25)) == [[11], [6], [1]]


@pytest.mark.parametrize("measure", ["residual_norm", "dot_product"])
def test_no_capacity_is_exceeded(measure):
    lengths = random.Random(1).choices(range(1, 70), k=2000)
    packed = pack(
        lengths, Capacity(128, documents=5, attention=5000), FitRule(measure, (1, 1, 1))
    )
    assert all(
        sum(sequence) <= 128
        and len(sequence) <= 5
        and np.dot(sequence, sequence) <= 5000
        for sequence in packed
    )


def test_distributed_packing_uses_near_optimal_sequence_count(spark):
    rng = random.Random(1)
    lengths = (
        [min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(4000)]
        + [300] * 2000
        + [None]
    )
    pieces_df = with_conflicting_columns(
        frame(spark, "length int", list(zip(lengths))), "offset", "sequence_id"
    )
    rows = collect_sorted_tuples(
        pack_pieces(pieces_df, pieces_per_task=1600).fillna(0),
        "length",
        "sequence_id",
        "offset",
    )
    packed = contents(*zip(*rows))
    assert sorted(sum(packed, [])) == sorted(length or 0 for length in lengths)
    assert max(map(sum, packed)) <= 4096
    assert len(packed) <= 1.005 * math.ceil(sum(lengths[:-1]) / 4096)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    pieces_df = tokenize_pieces(
        corpus(spark, [(n, prose(n, n)) for n in range(40)]),
        get_tokenizer_path(WORD_BPE_FILE),
        1,
        64,
    )
    packed_df = pack_pieces(pieces_df, Capacity(64))
    sequences = {
        row["sequence_id"]: row for row in collect_dicts(assemble_sequences(packed_df))
    }
    for piece in collect_dicts(packed_df):
        sequence = sequences[piece["sequence_id"]]
        assert sequence["token_ids"][4 * piece["offset"] :].startswith(
            piece["token_ids"]
        )
        assert piece["doc_id"] in sequence["doc_ids"] and len(
            sequence["token_ids"]
        ) == 4 * sum(sequence["lengths"])


def test_empty_input(spark):
    assert assemble_sequences(
        pack_pieces(
            tokenize_pieces(corpus(spark, []), get_tokenizer_path(WORD_BPE_FILE), 1)
        )
    ).isEmpty()


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(piece_cache, "_CAPACITY", 4)
    cache_misses = []

    def encode_bytes_as_ids(pieces):
        cache_misses.extend(pieces)
        return np.frombuffer(b"".join(pieces), np.uint8), np.array(
            list(map(len, pieces))
        )

    cache = piece_cache.PieceCache(encode_bytes_as_ids)
    for texts in ([["a", "bb", "a"], []], [["c", "", "d", "bb"]], [["d", "a"], ["e"]]):
        assert cache.encode(pa.array(texts)).to_pylist() == [
            list("".join(text).encode()) for text in texts
        ]
    assert cache_misses == [b"a", b"bb", b"c", b"", b"d", b"d", b"e"]
