"""Tests for byte-level BPE encoding and decoding, using tiktoken as the reference."""

import random

import pytest
import tiktoken

from parqline.llm.byte_bpe import SPLIT_PATTERN, decode, encode, read_ranks
from tests.llm.corpus import (
    corpus,
    sort_rows,
    make_edge_case_rows,
    get_tokenizer_path,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_by_key, frame

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def encode_with_tiktoken(rows, ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return sort_rows(
        [
            (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in rows
        ]
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_encode_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(1)
    ranks = read_ranks(get_tokenizer_path(name))
    characters = [
        *map(chr, range(0x250)),
        *"   \n\n''stdlm中文😀\u0301\u2003\u200b\u2028\ufeff²٣",
    ]
    rows = [
        (n, "".join(rng.choices(characters, k=300))) for n in range(100)
    ] + make_edge_case_rows()
    rows += [
        (100 + n, "".join(rng.choices("etaoinsh", k=2**n + delta)))
        for n in range(12)
        for delta in (-1, 0, 1)
    ]
    rows.append((200, "an" * 40_000))
    docs = with_conflicting_columns(corpus(spark, rows), "token_ids", "decoded")
    expected = encode_with_tiktoken(rows, ranks)
    assert (
        collect_sorted_tuples(
            decode(encode(docs, ranks), ranks), "doc_id", "token_ids", "decoded"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            encode(docs, ranks, round_trip=True), "doc_id", "token_ids", "decoded"
        )
        == expected
    )


def test_encode_matches_tiktoken_for_arbitrary_rank_order(spark):
    rng = random.Random(2)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)
    )
    ranks = SINGLE_BYTES | {token: 256 + i for i, token in enumerate(tokens)}
    rows = [(n, "".join(rng.choices("ab", k=n % 70))) for n in range(500)]
    encoded_df = encode(corpus(spark, rows), ranks, round_trip=True)
    assert collect_sorted_tuples(
        encoded_df, "doc_id", "token_ids", "decoded"
    ) == encode_with_tiktoken(rows, ranks)


def test_ties_merge_leftmost_and_exact_token_match_skips_merges(spark):
    docs = corpus(spark, [(1, "aaa"), (2, "xyz"), (3, "xyzx")])
    assert collect_by_key(
        encode(docs, SINGLE_BYTES | {b"aa": 256, b"xyz": 257}), "doc_id", "token_ids"
    ) == {
        1: [256, 97],
        2: [257],
        3: list(b"xyzx"),
    }


def test_decode_handles_empty_null_and_unknown_token_ids(spark):
    token_id_lists = [[97, 300], [], None, [97, None], [-1], [256], [301], [10**6]]
    df = frame(
        spark, "place int, token_ids array<int>", list(enumerate(token_id_lists))
    )
    decoded = collect_by_key(
        decode(df, SINGLE_BYTES | {b"bc": 300}), "place", "decoded"
    )
    assert decoded == dict(enumerate([b"abc", b"", b"", None, None, None, None, None]))


def test_empty_input(spark):
    assert decode(encode(corpus(spark, []), SINGLE_BYTES), SINGLE_BYTES).isEmpty()
