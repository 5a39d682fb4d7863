"""Score documents with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Training counts every n-gram in Spark, without pruning, and stores the counts as sorted hash arrays.
Scoring requires no shuffle: each worker memory-maps the arrays and searches them. Only a few
aggregates are collected to the driver.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parqline.llm.arrays import lengths_to_offsets
from parqline.llm.batches import map_batches, with_computed_columns
from parqline.llm.hash_arrays import ShardedHashTable
from parqline.llm.ngram_counts import (
    LOWER_WIDTH,
    TOP_WIDTH,
    VOCABULARY_WIDTH,
    Tokens,
    count_ngrams,
    count_words,
    ngram_keys,
    compute_shard_count,
    tokenize,
)
from parqline.scratch import scratch_path
from parqline.sources.folders import (
    write_small_file,
    exists,
    qualify_path,
    read_small_file,
)

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]

_METADATA_FILE = "model.json"
_SCORE_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model stored in `folder`. `shards` and `discounts` have one entry per n-gram order, starting at 1.

    `empty_context` holds the statistics for the empty context, in the layout the tables use for other contexts.
    """

    folder: str
    tokens: int
    distinct_tokens: int
    vocabulary_shards: int
    shards: list[int]
    discounts: list[list[float]]
    empty_context: list[int]


def train_model(
    df: DataFrame,
    folder: str | None = None,
    order: int = 3,
    shard_size: int = 1_500_000,
) -> LanguageModel:
    """Train a model on all texts using n-grams of up to `order` tokens, and save it to a new `folder`.

    Each text is tokenized into ASCII-lowercased words plus an end token, with start tokens padding the
    initial context. Null text is treated as empty, and rows are not deduplicated. A model trained on no
    rows assigns probability 1 to every token. Each task counts about `shard_size` n-grams at a time.
    If `folder` is omitted, the model is stored in a scratch directory for the lifetime of this process.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = df.sparkSession
    texts_df = df.select("text")
    folder = (
        qualify_path(spark, folder) if folder else scratch_path(spark, "language-model")
    )
    if exists(spark, f"{folder}/{_METADATA_FILE}"):
        raise FileExistsError(f"{folder} already holds a model")

    vocabulary, num_tokens, vocab_size = count_words(
        texts_df, f"{folder}/words", shard_size
    )
    higher_order_shards = max(
        compute_shard_count(num_tokens, shard_size),
        spark.sparkContext.defaultParallelism,
    )
    shard_counts = [max(vocabulary.shards, higher_order_shards // 4)] + [
        higher_order_shards
    ] * (order - 1)
    tables = _tables(folder, shard_counts)
    count_ngrams(texts_df, vocabulary, tables)

    counts_of_counts = _compute_counts_of_counts(spark, tables)
    total, n1, n2, *n3_plus = counts_of_counts[0]
    discounts = [_estimate_discounts(*counts[1:5]) for counts in counts_of_counts]
    model = LanguageModel(
        folder,
        num_tokens,
        vocab_size,
        vocabulary.shards,
        shard_counts,
        discounts,
        [total, n1, n2, sum(n3_plus)],
    )
    write_small_file(
        spark, f"{folder}/{_METADATA_FILE}", json.dumps(asdict(model)).encode()
    )
    return model


def load_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by `train_model` from `folder`, which may be its original location or a copy."""
    folder = qualify_path(spark, folder)
    return LanguageModel(
        **json.loads(read_small_file(spark, f"{folder}/{_METADATA_FILE}"))
        | {"folder": folder}
    )


def score_documents(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `score` (the log10 probability of the full text) and per-token `perplexity` columns.

    Also adds `n_tokens`, `n_known` (the number of in-vocabulary tokens) and `base_score`, a baseline
    log10 probability from a unigram model with add-0.5 smoothing. Null or empty text contains only the
    end token. All out-of-vocabulary words share one token's probability mass in the uniform distribution.
    """
    vocabulary = ShardedHashTable(
        f"{model.folder}/words", model.vocabulary_shards, VOCABULARY_WIDTH
    )
    tables = _tables(model.folder, model.shards)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        tokens = tokenize(texts, vocabulary, padding=len(tables) - 1)
        doc_starts = lengths_to_offsets(tokens.lengths)[:-1]
        unigram_probs = (tokens.frequencies + 0.5) / (
            model.tokens + 0.5 * (model.distinct_tokens + 1)
        )
        scores = np.add.reduceat(
            np.log10(_compute_token_probabilities(tokens, model, tables)), doc_starts
        )
        known_counts = np.add.reduceat(
            tokens.frequencies > 0, doc_starts, dtype=np.int64
        )
        base_scores = np.add.reduceat(np.log10(unigram_probs), doc_starts)
        return [
            tokens.lengths,
            known_counts,
            base_scores,
            scores,
            10 ** (-scores / tokens.lengths),
        ]

    schema = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"
    return with_computed_columns(df, ["text"], schema, score_batch, _SCORE_BATCH_BYTES)


def _tables(folder: str, shard_counts: list[int]) -> list[ShardedHashTable]:
    return [
        ShardedHashTable(
            f"{folder}/{order}-grams",
            num_shards,
            TOP_WIDTH if order == len(shard_counts) else LOWER_WIDTH,
        )
        for order, num_shards in enumerate(shard_counts, start=1)
    ]


def _compute_token_probabilities(
    tokens: Tokens, model: LanguageModel, tables: list[ShardedHashTable]
) -> np.ndarray:
    """Compute token probabilities by interpolating one order at a time, starting from the uniform distribution."""
    probabilities = np.full(len(tokens.places), 1 / (model.distinct_tokens + 1))
    context_stats = np.array([model.empty_context])
    shifted_ids = []
    for table, discounts in zip(tables, np.array(model.discounts)):
        total = context_stats[:, 0].copy()
        backoff_mass = (context_stats[:, 1:] * discounts[1:]).sum(axis=1)
        shifted_ids.insert(0, np.roll(tokens.ids, len(shifted_ids)))
        ngram_stats = table.look_up(ngram_keys(shifted_ids))
        counts = ngram_stats[tokens.places, 0]
        context_stats = ngram_stats[tokens.places - 1, 1:]
        mass = counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
        np.divide(mass, total, out=probabilities, where=total > 0)
    return probabilities


def _compute_counts_of_counts(
    spark: SparkSession, tables: list[ShardedHashTable]
) -> list[list[int]]:
    """Return, for each order, the total count and the number of n-grams with counts of 1, 2, 3, 4 and 5+."""

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for order, table in enumerate(tables):
                if shard_id < table.shards:
                    shard = table.read(shard_id)
                    counts = shard.values_at(np.arange(len(shard.entries)))[:, 0]
                    frequencies = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
                    yield [
                        [int(value)] for value in (order, counts.sum(), *frequencies)
                    ]

    count_columns = (
        "total",
        "once",
        "twice",
        "three_times",
        "four_times",
        "more_often",
    )
    schema = ", ".join(f"{name} bigint" for name in ("length", *count_columns))
    shard_stats_df = map_batches(
        spark.range(max(table.shards for table in tables)), schema, aggregate_shards
    )
    return [
        list(row[1:])
        for row in sorted(
            shard_stats_df.groupBy("length").sum(*count_columns).collect()
        )
    ]


def _estimate_discounts(*frequencies: int) -> list[float]:
    """Estimate the discounts for one order from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(frequencies):
        return FALLBACK_DISCOUNTS
    scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
    discounts = [
        count - (count + 1) * scale * frequencies[count] / frequencies[count - 1]
        for count in (1, 2, 3)
    ]
    return [0.0, *discounts] if min(discounts) > 0 else FALLBACK_DISCOUNTS
