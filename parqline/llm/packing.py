"""Pack document pieces into training sequences using best-fit vector bin packing.

Each sequence has three capacity limits: tokens, documents and attention cost (the sum of squared
piece lengths). Pieces are assigned longest first to the best-fitting sequence that satisfies all
three limits (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Pieces are repartitioned round-robin so that each partition reflects the corpus's length distribution.
Partitions are packed independently, which wastes about one sequence per partition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from parqline.functions.sql import aliased_columns
from parqline.llm.batches import map_batches
from parqline.scratch import materialize
from parqline.sources.tasks import with_fields


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits. The attention limit defaults to the cost of one full-length document."""

    tokens: int = 4096
    documents: int = 256
    attention: int | None = None

    def as_vector(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], float
        )


@dataclass(frozen=True)
class FitRule:
    """Heuristic for choosing a sequence. `weights` apply to tokens, documents and attention, normalized by capacity.

    `residual_norm` minimizes the remaining capacity, which produces the fewest sequences.
    `dot_product` maximizes alignment between remaining capacity and the piece's demand, which balances load better.
    """

    measure: Literal["residual_norm", "dot_product"] = "residual_norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def costs(
        self, remaining: np.ndarray, demand: np.ndarray, capacity: np.ndarray
    ) -> np.ndarray:
        scale = np.array(self.weights) / capacity**2
        return (
            -remaining * demand
            if self.measure == "dot_product"
            else np.square(remaining - demand)
        ) @ scale


def pack_pieces(
    pieces_df: DataFrame,
    capacity: Capacity = Capacity(),
    rule: FitRule = FitRule(),
    pieces_per_task: int = 12_000,
) -> DataFrame:
    """Assign each row a `sequence_id` and a contiguous `offset` in that sequence, based on its `length` in tokens.

    Every row is assigned, including duplicates, and a null length is treated as 0. A piece that exceeds
    any limit on its own gets a dedicated sequence. Ties go to the earliest opened sequence. Sequence ids
    are unique but not consecutive, and the assignment depends on input row order.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        batches = list(batches)
        lengths = pa.chunked_array(
            [batch["length"].cast(pa.int64()) for batch in batches], pa.int64()
        )
        local_ids, offsets = best_fit(lengths.fill_null(0).to_numpy(), capacity, rule)
        sequence_ids = local_ids * num_partitions + TaskContext.get().partitionId()
        for batch in batches:
            yield [*batch.columns, sequence_ids[: len(batch)], offsets[: len(batch)]]
            sequence_ids = sequence_ids[len(batch) :]
            offsets = offsets[len(batch) :]

    materialized_df = materialize(pieces_df.drop("sequence_id", "offset"), "pieces")
    num_partitions = max(1, math.ceil(materialized_df.count() / pieces_per_task))
    return map_batches(
        materialized_df.repartition(num_partitions),
        with_fields(materialized_df.schema, "sequence_id bigint, offset bigint"),
        pack_partition,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `token_ids` and per-piece `doc_ids` and `lengths` in order."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        *aliased_columns(
            pieces="array_sort(collect_list(struct(offset, length, doc_id, token_ids)))"
        )
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, X'', (joined, ids) -> concat(joined, ids)) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def best_fit(
    lengths: np.ndarray, capacity: Capacity, rule: FitRule
) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit decreasing and return each piece's zero-based sequence id and offset."""
    limits = capacity.as_vector()
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]
    )
    remaining = np.tile(limits, (len(lengths), 1))
    num_sequences = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for piece_idx in (-lengths).argsort(kind="stable").tolist():
        demand = demands[piece_idx]
        candidates = (remaining[:num_sequences, 0] >= demand[0]).nonzero()[0]
        candidates = candidates[
            (remaining[candidates, 1] >= demand[1])
            & (remaining[candidates, 2] >= demand[2])
        ]
        if len(candidates):
            sequence_id = candidates[
                rule.costs(remaining.take(candidates, axis=0), demand, limits).argmin()
            ]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            limits[0] - remaining[sequence_id, 0],
        )
        remaining[sequence_id] -= demand
    return sequence_ids, offsets
