"""Tests for the built-in queries on full tables against plain Python reference implementations."""

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from parqline.llm import queries
from parqline.llm.__main__ import main
from parqline.llm.byte_bpe import read_ranks
from tests.llm import (
    test_byte_bpe,
    test_kneser_ney,
    test_multi_index,
    test_packing,
    test_repeats,
    test_simhash,
)
from tests.llm.corpus import sort_rows, get_tokenizer_path, collect_sorted_tuples
from tests.support import data_dir, read_table_rows

SECRET_PATTERNS = {
    "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]{6,}""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def documents(folder):
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(folder, "documents")
    ]


def digest(content):
    return sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def test_page_texts(spark):
    expected = []
    for page in read_table_rows(data_dir("sf0.01"), "pages"):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(
        queries.page_texts(spark, data_dir("sf0.01"))
    ) == sort_rows(expected)


def test_language_model_scores(spark, folder, documents):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in documents
    }
    model = test_kneser_ney.ReferenceModel(
        [text for doc_id, text in documents if not held_out[doc_id]], 3
    )
    actual = collect_sorted_tuples(queries.language_model_scores(spark, folder))
    for row, (doc_id, text) in zip(actual, sort_rows(documents), strict=True):
        n_tokens, n_known, *scores = model.results(text)
        assert row[:5] == (
            doc_id,
            held_out[doc_id],
            n_tokens,
            n_known,
            model.frequencies.total(),
        )
        assert row[5:] == pytest.approx(scores)


def test_repeated_passages(spark, folder, documents):
    sizes = {doc_id: len(text.encode()) for doc_id, text in documents}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(removed_spans),
            digest(retained_bytes),
        )
        for doc_id, removed_spans, retained_bytes in test_repeats.brute_force_repeats(
            documents, 100
        )
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, folder)) == sort_rows(
        expected
    )


def test_secret_spans(spark):
    expected = []
    for row in read_table_rows(data_dir("sf0.01"), "documents"):
        matches = {
            kind: list(re.finditer(pattern, row["text"]))
            for kind, pattern in SECRET_PATTERNS.items()
        }
        spans = sorted(
            (match.start(), kind, match.end())
            for kind in SECRET_PATTERNS
            for match in matches[kind]
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, kind, end in spans
        )
        expected.append(
            (
                row["doc_id"],
                *map(len, matches.values()),
                digest(serialized_spans),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        queries.secret_spans(spark, data_dir("sf0.01"))
    ) == sort_rows(expected)


def test_packed_pieces(spark, folder, documents):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            (doc_id, n, n * 4096, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    rows = collect_sorted_tuples(queries.packed_pieces(spark, folder))
    assert [row[:5] for row in rows] == sort_rows(expected)
    sequence_lengths = list(
        map(sum, test_packing.contents(*zip(*((row[3], *row[5:]) for row in rows))))
    )
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) < sum(sequence_lengths) / 4096 + 2
    )


def test_near_duplicate_components(spark, folder, documents):
    components = test_simhash.brute_force_near_duplicates(documents, 2)
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in components
    ]
    assert collect_sorted_tuples(
        queries.near_duplicate_components(spark, folder)
    ) == sort_rows(expected)


def test_nearest_neighbours(spark):
    rows = sorted(
        read_table_rows(data_dir("sf0.1"), "embeddings"), key=lambda row: row["vec_id"]
    )
    ground_truth = test_multi_index.brute_force_neighbors(
        np.array([row["embedding"] for row in rows]), range(0, len(rows), 100)
    )
    actual = collect_sorted_tuples(
        queries.nearest_neighbours(spark, data_dir("sf0.1")),
        "query_id",
        "vec_id",
        "score",
    )
    assert len(actual) == len(ground_truth)
    assert sum(
        (query_id, vec_id, score) in actual
        for query_id, _, vec_id, score in ground_truth
    ) >= 0.9 * len(ground_truth)


def test_token_round_trip(spark, folder, documents):
    encoded = test_byte_bpe.encode_with_tiktoken(
        documents, read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    )
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_sorted_tuples(queries.token_round_trip(spark, folder)) == sort_rows(
        expected
    )


def test_toxicity_scores(spark, folder, documents):
    rows = collect_sorted_tuples(queries.toxicity_scores(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(doc_id for doc_id, _ in documents)
    assert all(toxic == (probability > 0.5) for _, toxic, probability in rows)


def test_cli_writes_query_result(spark, folder, documents, tmp_path):
    main(["document_fingerprints", folder, f"{tmp_path}/result.parquet"])
    output_rows = read_table_rows(tmp_path, "result")
    assert len(output_rows) == len(documents)
    assert len({row["fingerprint"] for row in output_rows}) == len(
        {text for _, text in documents}
    )
