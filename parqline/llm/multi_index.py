"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is assigned to a cell (see `codebooks`). The cells are concatenated and split into equal-sized
shards, so a large cell spans several shards. A query probes cells in order of increasing distance and is
routed only to the shards that contain them, where its candidates are reranked by exact distance.
Only a bounded sample, the centroids and the cell sizes are ever collected or sent to every task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from parqline.functions.sql import aliased_columns
from parqline.llm.arrays import (
    mix64,
    lengths_to_offsets,
    ranges,
    run_lengths,
    run_starts,
)
from parqline.llm.batches import (
    BATCH_BYTES,
    split_batches_by_size,
    list_array,
    map_batches,
    with_computed_columns,
)
from parqline.llm.codebooks import Codebooks
from parqline.scratch import materialize_step
from parqline.session import task_slots
from parqline.sources.tasks import with_fields

_VECTORS_PER_CELL = 8
_MAX_CENTROIDS = 512
_PROBES = 256


@dataclass(frozen=True)
class MultiIndex:
    """`entries` holds each `vec_id` with its `embedding` and `cell`. A query scans at least `candidates` entries."""

    entries: DataFrame
    dimension: int
    codebooks: Codebooks
    cell_sizes: np.ndarray
    candidates: int


def build_index(
    vectors_df: DataFrame,
    recall: float = 0.96,
    k: int = 10,
    min_candidates: int = 400,
    sample_rows: int = 20_000,
) -> MultiIndex:
    """Build an index over `vectors_df`, which has an integer `vec_id` and an array `embedding`.

    The centroids are fitted on at most `sample_rows` vectors. For 256 of these, a brute-force search finds the
    true `k` nearest neighbours among all entries, and the candidate count is calibrated to reach `recall`.
    Neighbours are closer in a larger table, so the fraction that a query scans shrinks as the table grows.

    A row is excluded if its id is null, or if its vector is null, is all zeros, has a null or non-finite
    component, or differs from the most common dimension. Duplicate ids are indexed once, keeping the
    lexicographically smallest vector. If no rows remain, the index is empty and searches return no results.
    """
    dimension_counts_df = (
        _filter_valid_vectors(vectors_df)
        .groupBy(*aliased_columns(size="size(embedding)"))
        .count()
        .orderBy(desc("count"), "size")
    )
    dimension, num_vectors = dimension_counts_df.first() or (1, 0)
    valid_df = _deduplicate_by_id(vectors_df, dimension)

    sampled_df = valid_df.filter(
        f"pmod(xxhash64(vec_id), {max(num_vectors, 1)}) < {sample_rows}"
    )
    sample_table = (
        sampled_df.orderBy(F.hash("vec_id"), "vec_id").limit(sample_rows).toArrow()
    )
    sample = (
        _to_matrix(sample_table["embedding"].combine_chunks())
        if len(sample_table)
        else np.zeros((1, dimension))
    )
    codebooks = Codebooks.fit(
        sample, min(_MAX_CENTROIDS, math.isqrt(num_vectors // _VECTORS_PER_CELL) + 1)
    )

    assigned_df = with_computed_columns(
        valid_df,
        ["embedding"],
        "cell int",
        lambda vectors: [codebooks.cell_of(_to_matrix(vectors))],
    )
    entries_df = materialize_step(
        vectors_df.sparkSession, "multi-index", lambda: assigned_df
    )
    cell_sizes = np.zeros(codebooks.cells, np.int64)
    cells, counts = entries_df.groupBy("cell").count().toArrow().columns
    cell_sizes[cells.to_numpy()] = counts.to_numpy()

    search_depths = [0]
    for probe_idx, cells in _find_neighbour_cells(
        entries_df, sample_table["vec_id"].to_numpy()[:_PROBES], sample[:_PROBES], k
    ):
        search_depths.extend(
            codebooks.entries_before(sample[probe_idx], np.array(cells), cell_sizes) + 1
        )
    num_candidates = math.ceil(np.quantile(search_depths, recall))
    return MultiIndex(
        entries_df,
        dimension,
        codebooks,
        cell_sizes,
        max(num_candidates, min_candidates),
    )


def search(
    index: MultiIndex, queries_df: DataFrame, k: int = 10, shard_rows: int = 50_000
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries_df` has the same columns as the indexed table and is filtered and deduplicated the same way. An
    entry with the query's own id is excluded. `score` is the exact Euclidean distance in double precision, and
    ties are broken by ascending `vec_id`. Each task holds about `shard_rows` entries and streams its queries.
    """
    num_entries = int(index.cell_sizes.sum())
    parallelism = queries_df.sparkSession.sparkContext.defaultParallelism
    shard_rows = min(shard_rows, num_entries // parallelism + 1)
    cell_offsets = lengths_to_offsets(index.cell_sizes)
    cell_sizes = index.cell_sizes
    codebooks = index.codebooks
    min_candidates = max(index.candidates, k + 1)

    def assign_shards(
        vectors: pa.Array, ids: pa.Array, cells: pa.Array
    ) -> list[np.ndarray]:
        offsets_in_cell = (mix64(ids.to_numpy().view(np.uint64)) >> 1).astype(
            np.int64
        ) % cell_sizes[cells]
        return [(cell_offsets[cells] + offsets_in_cell) // shard_rows]

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sizes = cell_sizes.tolist()
        for batch in batches:
            for row_idx, vector in enumerate(_to_matrix(batch["embedding"])):
                cells = np.fromiter(
                    _select_candidate_cells(
                        codebooks.cells_by_distance(vector), sizes, min_candidates
                    ),
                    np.int32,
                )
                shards, cell_lists = _group_cells_by_shard(
                    np.sort(cells), cell_offsets, shard_rows
                )
                yield [
                    *batch.take(np.full(len(shards), row_idx)).columns,
                    shards,
                    cell_lists,
                ]

    # Queries are small but expensive to route. AQE sizes partitions by bytes and would coalesce them into one task.
    valid_queries_df = _deduplicate_by_id(queries_df, index.dimension).repartition(
        task_slots(queries_df.sparkSession)
    )
    routed_df = map_batches(
        valid_queries_df,
        with_fields(valid_queries_df.schema, "shard int, cells array<int>"),
        route_queries,
    )
    entries_df = with_computed_columns(
        index.entries, ["embedding", "vec_id", "cell"], "shard int", assign_shards
    )
    sharded_df = entries_df.unionByName(
        routed_df, allowMissingColumns=True
    ).repartitionById(num_entries // shard_rows + 1, "shard")
    candidates_df = map_batches(
        sharded_df.sortWithinPartitions(asc_nulls_last("cell")),
        "query_id bigint, vec_id bigint, score double",
        lambda batches: _rerank(batches, k),
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return candidates_df.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def measure_recall(index: MultiIndex, queries_df: DataFrame, k: int = 10) -> float:
    """Return the recall@k of `search` on `queries_df`, or 1 if there are no true neighbours.

    The ground truth compares every query with every entry, so limit the input to a few hundred queries.
    """
    exact_df = search(
        replace(index, candidates=int(index.cell_sizes.sum())), queries_df, k
    )
    approx_df = search(index, queries_df, k).selectExpr(
        "query_id", "vec_id", "1.0D AS hit"
    )
    return (
        exact_df.join(approx_df, ["query_id", "vec_id"], "left")
        .selectExpr("coalesce(avg(zeroifnull(hit)), 1)")
        .first()[0]
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    df = vectors_df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value != 0)"
    )


def _deduplicate_by_id(vectors_df: DataFrame, dimension: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors_df).filter(
        f"size(embedding) = {dimension}"
    )
    return valid_df.groupBy("vec_id").agg(*aliased_columns(embedding="min(embedding)"))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _find_neighbour_cells(
    entries_df: DataFrame, probe_ids: np.ndarray, probes: np.ndarray, k: int
) -> list[Row]:
    """Return each probe vector's index and the cells of its `k` nearest entries, excluding its own id.

    Runs in a single pass, with each task keeping only a running top-k per probe.
    """

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        scores, cells = np.empty((len(probes), 0)), np.empty((len(probes), 0), np.int32)
        for batch in split_batches_by_size(batches, "embedding", BATCH_BYTES):
            vectors = _to_matrix(batch["embedding"])
            # Half the squared distance, minus a per-probe constant that does not affect the ranking.
            batch_scores = np.square(vectors).sum(axis=1) / 2 - probes @ vectors.T
            batch_scores[probe_ids[:, None] == batch["vec_id"].to_numpy()] = np.inf
            scores = np.hstack([scores, batch_scores])
            cells = np.hstack(
                [cells, np.broadcast_to(batch["cell"].to_numpy(), batch_scores.shape)]
            )
            if scores.shape[1] > k:
                top_k = scores.argpartition(k, axis=1)[:, :k]
                scores, cells = (
                    np.take_along_axis(matrix, top_k, axis=1)
                    for matrix in (scores, cells)
                )
        is_valid = scores < np.inf
        yield [is_valid.nonzero()[0], scores[is_valid], cells[is_valid]]

    candidates_df = map_batches(
        entries_df, "probe bigint, score double, cell int", find_partition_top_k
    )
    ranked_df = candidates_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY probe ORDER BY score, cell) AS rank"
    )
    return (
        ranked_df.filter(f"rank <= {k}")
        .groupBy("probe")
        .agg(*aliased_columns(cells="collect_list(cell)"))
        .collect()
    )


def _select_candidate_cells(
    cells: Iterator[int], cell_sizes: list[int], entries_needed: int
) -> Iterator[int]:
    """Yield non-empty cells in order until their combined size reaches `entries_needed`."""
    for cell in cells:
        if cell_sizes[cell]:
            yield cell
            if (entries_needed := entries_needed - cell_sizes[cell]) <= 0:
                return


def _group_cells_by_shard(
    cells: np.ndarray, cell_offsets: np.ndarray, shard_rows: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the shards that contain any of `cells`, and the cells in each. `cells` must be sorted ascending."""
    first_shards = cell_offsets[cells] // shard_rows
    shard_counts = (cell_offsets[cells + 1] - 1) // shard_rows - first_shards + 1
    shards = ranges(first_shards, shard_counts)
    starts = run_starts(shards)
    return shards[starts], list_array(
        cells.repeat(shard_counts), run_lengths(starts, len(shards))
    )


def _rerank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[list[np.ndarray]]:
    """Yield each query's `k` nearest entries in one shard. Entries must precede queries and be sorted by cell."""
    entry_batches, shard = [], None
    for batch in batches:
        first_query_idx = len(batch) - batch["cell"].null_count
        if first_query_idx:
            entry_batches.append(batch[:first_query_idx])
        if entry_batches and (queries := batch[first_query_idx:]).num_rows:
            shard = shard or _Shard(pa.concat_batches(entry_batches), k)
            query_cells = (cells.values.to_numpy() for cells in queries["cells"])
            results = map(
                shard.nearest,
                queries["vec_id"].to_pylist(),
                _to_matrix(queries["embedding"]),
                query_cells,
            )
            yield list(map(np.concatenate, zip(*results)))


class _Shard:
    def __init__(self, entries: pa.RecordBatch, k: int):
        self._ids = entries["vec_id"].to_numpy()
        self._cells = entries["cell"].to_numpy()
        self._vectors = _to_matrix(entries["embedding"])
        self._neighbours = k

    def nearest(
        self, query_id: int, vector: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the `query_id`, `vec_id` and `score` columns for the query's nearest entries in `cells`."""
        cell_starts = self._cells.searchsorted(cells)
        row_indices = ranges(
            cell_starts, self._cells.searchsorted(cells, "right") - cell_starts
        )
        row_indices = row_indices[self._ids[row_indices] != query_id]
        diffs = self._vectors.take(row_indices, axis=0)
        diffs -= vector
        ids = self._ids[row_indices]
        scores = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        if len(row_indices) > self._neighbours:
            within_cutoff = (
                scores <= np.partition(scores, self._neighbours)[self._neighbours]
            )
            ids = ids[within_cutoff]
            scores = scores[within_cutoff]
        top_k = np.lexsort([ids, scores])[: self._neighbours]
        return np.full(len(top_k), query_id), ids[top_k], scores[top_k]
