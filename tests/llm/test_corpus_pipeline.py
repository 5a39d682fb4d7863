"""The whole pipeline over a corpus that is made up for the test, as are its insults and credentials."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from parqline.llm.queries import packed_pieces, read_table
from parqline.scratch import materialize
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_rows,
    prose,
    get_tokenizer_path,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, collect_dicts, frame, write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

PASSAGE = prose("passage", 60)
ORIGINAL = prose("original", 2000)
CLEAN_DOCS = {doc_id: prose(doc_id, 40) for doc_id in range(60)}
TOXIC_DOCS = {doc_id: f"{prose(doc_id, 40)} nitwit buffoon" for doc_id in range(60, 80)}
INJECTED_DOCS = {
    100: ORIGINAL,
    101: f"{ORIGINAL} again",
    102: f"First:{PASSAGE}!",
    103: f"Second<{PASSAGE}>end",
    104: ORIGINAL[:200],
    105: "Log in with password=made-up-1 today",
}


def with_all_columns(rows):
    return [
        (doc_id, text, None, "test", text and len(text) or None)
        for doc_id, text in rows
    ]


def write_tables(folder, documents, labels):
    write_parquet(
        folder / "documents.parquet",
        make_arrow_table(DOCUMENTS_SCHEMA, with_all_columns(documents)),
    )
    write_parquet(folder / "labels.parquet", make_arrow_table(LABELS_SCHEMA, labels))
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [(doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in range(5, 75)]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(),
        labels,
    )


def test_packed_tokens_reflect_all_stages(spark, folder):
    expected_texts = CLEAN_DOCS | {
        100: ORIGINAL,
        102: INJECTED_DOCS[102],
        103: "Second<>end",
        105: "Log in with password=[REDACTED] today",
    }
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    token_ids_by_doc = defaultdict(list)
    for piece in collect_dicts(corpus_pipeline.run(spark, folder).orderBy("piece")):
        token_ids_by_doc[piece["doc_id"]] += np.frombuffer(
            piece["token_ids"], "<u4"
        ).tolist()
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_returns_documents_schema(
    spark, folder, name, stage
):
    rows = with_all_columns(make_edge_case_rows())
    conflicting_columns = (
        "toxic",
        "low_quality",
        "fingerprint",
        "row",
        "n_removed",
        "n_secrets",
    )
    result_df = materialize(
        stage(
            spark,
            with_conflicting_columns(
                frame(spark, DOCUMENTS_SCHEMA, rows), *conflicting_columns
            ),
            folder,
        ),
        name,
    )
    expected = {
        "toxicity": rows,
        "simhash_near_dedup": [rows[0], rows[3], *rows[6:]],
        "suffix_array_dedup": rows[:-1] + with_all_columns([(907, "a")]),
        "secret_scan": rows[:-1] + with_all_columns([(907, "[REDACTED]")]),
    }
    assert result_df.dtypes == frame(spark, DOCUMENTS_SCHEMA, []).dtypes
    assert collect_sorted_tuples(result_df) == sort_rows(expected[name])


def test_packing_emits_one_first_piece_per_edge_case_row(spark, folder):
    docs = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, with_all_columns(make_edge_case_rows())),
        "length",
        "offset",
    )
    first_pieces_df = corpus_pipeline.pack_sequences(spark, docs, folder).filter(
        "piece = 0"
    )
    assert collect_sorted_tuples(first_pieces_df, "doc_id") == collect_sorted_tuples(
        docs, "doc_id"
    )


def test_single_token_documents_fill_sequences(spark, tmp_path):
    folder = write_tables(tmp_path, [(doc_id, "") for doc_id in range(12_000)], [])
    stage_output_df = corpus_pipeline.pack_sequences(
        spark, read_table(spark, folder, "documents"), folder
    )
    for packed_df in (stage_output_df, packed_pieces(spark, folder)):
        assert sorted(
            row["count"]
            for row in collect_dicts(packed_df.groupBy("sequence_id").count())
        ) == [3808, 4096, 4096]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).isEmpty()
