"""Tests for paragraph multiset fingerprints: equality, incremental updates, aggregation and similarity."""

from collections import Counter

import pytest

from parqline.llm.multiset_hash import (
    apply_edits,
    combine_fingerprints,
    compare_versions,
    with_fingerprint,
)
from tests.llm.corpus import (
    corpus,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts, frame


@pytest.fixture(params=["paragraphs", "passages"])
def grain(request):
    return request.param


def fingerprints(spark, *texts, grain="paragraphs"):
    fingerprints_by_id = collect_by_key(
        with_fingerprint(corpus(spark, list(enumerate(texts))), grain),
        "doc_id",
        "fingerprint",
    )
    return [fingerprints_by_id[doc_id] for doc_id in range(len(texts))]


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprint_ignores_order_but_depends_on_content_and_multiplicity(
    spark, grain
):
    assert (
        len(
            set(fingerprints(spark, "a\nb\nb", "b\na\nb", "b\r\n\nb\na\n", grain=grain))
        )
        == 1
    )
    distinct_texts = [
        "a\nb",
        "a\nb\nb",
        "a\na\nb",
        "ab",
        "a b",
        "a\nB",
        "a\nb ",
        "",
        "a\n" * 65_536,
    ]
    assert len(set(fingerprints(spark, *distinct_texts, grain=grain))) == len(
        distinct_texts
    )
    assert set(fingerprints(spark, None, "", "\n", grain=grain)) == {bytes(2048)}


def test_edge_case_fingerprints_match_iff_texts_match(spark, grain):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_rows()), "fingerprint")
    rows = collect_sorted_tuples(with_fingerprint(docs, grain), "text", "fingerprint")
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        ((text_a or "") == (text_b or "")) == (hash_a == hash_b)
        for text_a, hash_a in rows
        for text_b, hash_b in rows
    )


def test_apply_edits_needs_only_changed_paragraphs(spark, grain):
    edits = [
        ("a\nb\nb\nc", "b\nc", "d"),
        ("a", None, None),
        (None, None, "a"),
        ("a", "a", ""),
        ("a", "x", "x"),
    ]
    rows = [(i, *edit) for i, edit in enumerate(edits)]
    edits_df = frame(
        spark, "place int, text string, deleted string, inserted string", rows
    )
    updated = collect_by_key(
        apply_edits(with_fingerprint(edits_df, grain).drop("text"), grain=grain),
        "place",
        "fingerprint",
    )
    assert updated == dict(
        enumerate(fingerprints(spark, "a\nb\nd", "a", "a", "", "a", grain=grain))
    )


def test_combined_fingerprints_match_full_document_fingerprint(spark, grain):
    docs = corpus(
        spark,
        [(1, lines([number])) for number in range(3000)]
        + [(None, "a"), (None, "b"), (2, None)],
    )
    combined = collect_by_key(
        combine_fingerprints(with_fingerprint(docs, grain), "doc_id"),
        "doc_id",
        "fingerprint",
    )
    assert combined == dict(
        zip(
            [1, None, 2],
            fingerprints(spark, lines(range(3000)), "a\nb", "", grain=grain),
        )
    )


def test_similarity_estimates_paragraph_overlap(spark):
    pairs = [
        (lines(range(2000)), lines(range(shift, 2000 + shift)))
        for shift in (0, 200, 1000, 1800, 2000)
    ]
    pairs += [("a\nb\nc\nd", "a\nb\nc\ne"), ("a", None), (None, "")]
    pairs_df = with_conflicting_columns(
        frame(spark, "text string, other string", pairs), "near_other"
    )
    comparisons = collect_dicts(compare_versions(pairs_df, ["other"]))
    assert [row["other_fingerprint"] for row in comparisons] == fingerprints(
        spark, *(row["other"] for row in comparisons)
    )
    for row in comparisons:
        left, right = (
            Counter((row[column] or "").splitlines()) for column in ("text", "other")
        )
        expected_similarity = (
            1
            if left == right
            else pytest.approx(
                2 * (left & right).total() / (left + right).total(), abs=0.12
            )
        )
        assert row["near_other"] == expected_similarity and 0 <= row["near_other"] <= 1


def test_passage_similarity_detects_partial_paragraph_overlap(spark):
    def count_shingles(text):
        padded = [
            b"\n" * 15 + line + b"\n" * 15
            for line in (text or "").encode().splitlines()
            if line
        ]
        return Counter(
            line[start : start + 16]
            for line in padded
            for start in range(len(line) - 15)
        )

    def dot_product(left, right):
        return sum(count * right[shingle] for shingle, count in left.items())

    line, filler = (prose(seed, 8000).replace("\n", " ") for seed in ("line", "filler"))
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    pairs = [
        (line, line[:prefix_len] + filler[prefix_len:])
        for prefix_len in (0, len(line) // 4, len(line) * 3 // 4, len(line) - 1)
    ]
    pairs += [
        (cjk_text, cjk_text[:128]),
        (prose("a", 300), prose("a", 300)[400:]),
        ("a", None),
    ]
    comparisons = collect_dicts(
        compare_versions(
            frame(spark, "text string, other string", pairs), ["other"], "passages"
        )
    )
    expected_fingerprints = fingerprints(
        spark, *(row["other"] for row in comparisons), grain="passages"
    )
    assert [row["other_fingerprint"] for row in comparisons] == expected_fingerprints
    for row in comparisons:
        left, right = count_shingles(row["text"]), count_shingles(row["other"])
        expected_similarity = (
            2
            * dot_product(left, right)
            / (dot_product(left, left) + dot_product(right, right))
        )
        assert row["near_other"] == pytest.approx(expected_similarity, abs=0.12)


def test_empty_input(spark):
    assert combine_fingerprints(with_fingerprint(corpus(spark, [])), "doc_id").isEmpty()
