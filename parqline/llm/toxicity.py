"""Multi-label toxicity classification with a classifier chain.

The chain is trained on a bounded sample of labelled documents and has at most a thousand words per category,
so it is small enough to serialize with each task. Inference reads each text once, in full, and needs no shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from parqline.functions.sql import aliased_columns, quoted
from parqline.llm.batches import list_array, with_computed_columns
from parqline.llm.classifier_chain import ClassifierChain, fit_chain
from parqline.llm.word_features import WordCounts, count_features
from parqline.scratch import materialize, scratch_scope

_MAX_CATEGORIES = 12
_FEATURE_BATCH_BYTES = 2 << 20


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_rows: int = 12_000,
    sample_features: int = 6_000_000,
    num_folds: int = 4,
) -> ClassifierChain:
    """Fit a chain that predicts `categories` in order. Each is a 0/1 or boolean column of `labels`.

    The sample is limited to `sample_rows` documents and `sample_features` word count entries in total.
    It is selected by id hash, stratified evenly by label combination to cover rare ones, and reweighted
    to the original distribution. Identical texts are assigned to the same cross-validation fold.

    Labels with a null id or no matching document are ignored. Duplicate label rows for an id are merged
    with OR, and the id is ignored if any category is still null. If several texts share an id, the one
    with the smallest hash is used. With no training data, every probability is 0.5.
    """
    if not 0 < len(categories) <= _MAX_CATEGORIES:
        raise ValueError(f"A chain has from 1 to {_MAX_CATEGORIES} categories")
    with scratch_scope(docs.sparkSession):
        word_counts, sample = _read_sample(
            docs, _sample_labels(labels, categories, sample_rows), sample_features
        )
    pa.default_memory_pool().release_unused()

    combination, weights, version = (
        sample[name].to_numpy() for name in ("combination", "weight", "version")
    )
    targets = {
        category: combination >> bit & 1 == 1 for bit, category in enumerate(categories)
    }
    return fit_chain(
        word_counts,
        targets,
        weights * len(weights) / max(weights.sum(), 1),
        version % num_folds,
    )


def classify(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """For each category NAME, add `NAME_probability` and a boolean `NAME` that is true above `threshold`.

    A null text is treated as empty.
    """
    vocabulary = chain.features

    def predict(texts: pa.Array) -> list[np.ndarray]:
        probabilities = chain.predict(count_features(texts, vocabulary))
        return [
            column
            for probability in probabilities
            for column in (probability, probability > threshold)
        ]

    fields = ", ".join(
        f"{quoted(f'{name}_probability')} double, {quoted(name)} boolean"
        for name in chain.categories
    )
    return with_computed_columns(docs, ["text"], fields, predict, _FEATURE_BATCH_BYTES)


def _sample_labels(
    labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct ids, each with its label bitmask (`combination`) and sample `weight`."""
    bitmask_expr = " + ".join(
        f"max(int(boolean({quoted(name)}))) * {1 << bit}"
        for bit, name in enumerate(categories)
    )
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(*aliased_columns(combination=bitmask_expr))
        .dropna()
    )
    strata = sorted(
        (count, combination)
        for combination, count in valid_labels.groupBy("combination").count().collect()
    )

    # Redistribute the unused quota of rare combinations to the more common ones.
    weights = [1.0] * (1 << len(categories))
    remaining = max_rows
    for index, (count, combination) in enumerate(strata):
        quota = min(count, remaining / (len(strata) - index))
        weights[combination], remaining = count / quota, remaining - quota

    weighted_labels = valid_labels.withColumn(
        "weight", lit(weights)[col("combination")]
    )
    sampled_labels = weighted_labels.filter(
        f"pmod(xxhash64(doc_id), {2**32}) * weight < {2**32}"
    )
    return materialize(
        sampled_labels.orderBy(F.hash("doc_id"), "doc_id").limit(max_rows), "labels"
    )


def _read_sample(
    docs: DataFrame, sampled_labels: DataFrame, max_features: int
) -> tuple[WordCounts, pa.Table]:
    """Collect the word counts and remaining columns of the sampled documents, sorted by id."""

    def compute_features(texts: pa.Array) -> list:
        word_counts = count_features(texts)
        sizes = np.bincount(word_counts.rows, minlength=len(texts))
        return [
            list_array(word_counts.features.view(np.int32), sizes),
            list_array(word_counts.counts, sizes),
            word_counts.lengths,
        ]

    # Both broadcasts have one row per sampled id, so their size is bounded.
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("version", xxhash64("text"))
    )
    fields = "features array<int>, counts array<int>, words int"
    featurized = materialize(
        with_computed_columns(
            texts, ["text"], fields, compute_features, _FEATURE_BATCH_BYTES
        ).drop("text"),
        "sample",
    )
    featurized = featurized.selectExpr(
        "*", "struct(_metadata.file_name, _metadata.row_index) AS place"
    )

    deduplicated = featurized.groupBy("doc_id").agg(
        *aliased_columns(first="min(struct(version, size(features) AS size, place))")
    )
    sizes = (
        deduplicated.selectExpr("hash(doc_id) AS draw", "first.size")
        .toArrow()
        .sort_by("draw")
    )
    over_budget_hashes = sizes["draw"].to_numpy()[
        sizes["size"].to_numpy().cumsum() > max_features
    ]
    within_budget = deduplicated.filter(
        f"hash(doc_id) < {min(over_budget_hashes, default=2**31)}"
    ).select("first.place")
    sample = featurized.join(broadcast(within_budget), "place", "semi").toArrow()
    order = sample["doc_id"].to_numpy().argsort()
    return _to_word_counts(sample, order), sample.drop_columns(
        ["features", "counts"]
    ).take(order)


def _to_word_counts(sample: pa.Table, order: np.ndarray) -> WordCounts:
    """Convert the `sample` rows indexed by `order` to `WordCounts`, copying once into the smallest dtypes."""

    def flatten_column(name: str, dtype: np.dtype) -> np.ndarray:
        arrays = [sample[name][row].values.to_numpy() for row in order.tolist()]
        return np.concatenate(arrays or [[]], dtype=dtype, casting="unsafe")

    sizes = pc.list_value_length(sample["features"]).to_numpy()[order]
    rows = np.arange(len(order), dtype=np.min_scalar_type(len(order))).repeat(sizes)
    lengths = sample["words"].to_numpy()[order]
    # A word and its stem may share a hash, so a count can be up to twice the number of words.
    counts = flatten_column(
        "counts", np.min_scalar_type(2 * int(lengths.max(initial=0)))
    )
    return WordCounts(
        rows, flatten_column("features", np.dtype(np.uint32)), counts, lengths
    )
