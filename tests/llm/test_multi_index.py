"""Tests for the inverted multi-index against brute-force nearest neighbor search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from parqline.llm.codebooks import Codebooks
from parqline.llm.multi_index import build_index, measure_recall, search
from tests.llm.corpus import sort_rows, collect_sorted_tuples, with_conflicting_columns
from tests.support import frame

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbors(vectors, query_ids):
    results = []
    for query_id in query_ids:
        distances = np.sqrt(
            np.square(vectors.astype(float) - vectors[query_id]).sum(axis=1)
        ).tolist()
        nearest = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )[:10]
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return sort_rows(results)


def test_cells_are_visited_once_in_summed_distance_order():
    rng = np.random.default_rng(1)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    cell_distances = np.add.outer(*codebooks.half_distances(query)).ravel()
    assert list(codebooks.cells_by_distance(query)) == cell_distances.argsort().tolist()
    assert codebooks.cell_of(query[None]) == [cell_distances.argmin()]

    cell_sizes = rng.integers(5, size=codebooks.cells)
    cell_order = cell_distances.argsort()
    assert codebooks.entries_before(query, cell_order, cell_sizes).tolist() == [
        0,
        *cell_sizes[cell_order].cumsum()[:-1],
    ]


@pytest.mark.parametrize(
    ("spread", "most_visited"), [(0, 0.8), (3, 0.1)], ids=["shapeless", "clustered"]
)
def test_recall_against_brute_force(spark, spread, most_visited):
    rng = np.random.default_rng(2)
    centroids = spread * rng.normal(size=(60, 32))[rng.integers(60, size=6000)]
    vectors = (centroids + rng.normal(size=(6000, 32))).astype("f4")
    vectors_df = frame(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, sample_rows=3000)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert index.cell_sizes.sum() == len(
        vectors
    ) and index.candidates < most_visited * len(vectors)

    ground_truth = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_neighbors(
            vectors, range(0, 6000, 50)
        )
    }
    recall = len(
        ground_truth
        & set(
            collect_sorted_tuples(
                search(index, queries_df), "query_id", "vec_id", "score"
            )
        )
    ) / len(ground_truth)
    assert recall >= 0.9 and measure_recall(index, queries_df) == pytest.approx(recall)


def test_search_depth_is_calibrated_to_full_table_with_small_sample(spark):
    vectors = np.random.default_rng(4).normal(size=(8000, 12)).astype("f4")
    vectors_df = frame(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, recall=0.95, min_candidates=1, sample_rows=300)
    actual = collect_sorted_tuples(
        search(index, vectors_df.filter("vec_id % 50 = 0")), "query_id", "vec_id"
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbors(vectors, range(0, 8000, 50))
    }
    assert 0.9 <= len(ground_truth & set(actual)) / len(ground_truth) <= 0.98


def test_exhaustive_search_is_exact_when_duplicate_vectors_span_shards(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 5)).astype("f4")
    vectors[::3] = vectors[0]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))),
        "cell",
        "shard",
        "score",
    )
    neighbors_df = search(
        replace(build_index(vectors_df), candidates=900),
        vectors_df.filter("vec_id % 50 = 0"),
        shard_rows=70,
    )
    assert collect_sorted_tuples(neighbors_df) == brute_force_neighbors(
        vectors, range(0, 900, 50)
    )


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    valid_embedding_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (2, [9.0, 9.0]),
        (3, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = frame(
        spark,
        VECTORS_SCHEMA,
        [*valid_embedding_rows, *enumerate(invalid_embeddings, 10)],
    )
    assert collect_sorted_tuples(
        search(build_index(vectors_df), vectors_df.filter("vec_id != 3"))
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 4.0),
    ]


def test_empty_and_single_row_indexes_return_no_neighbors(spark):
    single_row_df = frame(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert search(build_index(single_row_df), single_row_df).isEmpty()
    assert search(
        build_index(frame(spark, VECTORS_SCHEMA, [])), single_row_df
    ).isEmpty()
