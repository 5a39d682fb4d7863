"""Tests for the Kneser-Ney language model against a dict-based implementation of the textbook formulas."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from pyspark import TaskContext

from parqline.llm import hash_arrays
from parqline.llm.hash_arrays import ShardedHashTable
from parqline.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    load_model,
    score_documents,
    train_model,
)
from tests.llm.corpus import (
    corpus,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_dicts


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.frequencies = Counter(token for text in texts for token in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.counts = {}
        self.discounts = {}
        self.totals = Counter()
        self.released = defaultdict(float)
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[length] = FALLBACK_DISCOUNTS
            if all(n[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[length] = (
                    [0, *estimates] if min(estimates) > 0 else FALLBACK_DISCOUNTS
                )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.released[ngram[:-1]] += self.discounts[length][min(count, 3)]
            self.counts |= counts
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.frequencies) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts.get(ngram, 0)
        if not self.totals[context]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.released[context] * lower_order_prob
        ) / self.totals[context]

    def results(self, text):
        counts = [self.frequencies[token] for token in tokenize(text)]
        smoothed_total = self.frequencies.total() + 0.5 * (len(self.frequencies) + 1)
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


@pytest.mark.parametrize(
    ("order", "shard_size"), [(1, 10**6), (2, 10**6), (3, 3000), (5, 20_000)]
)
def test_matches_reference_model(spark, order, shard_size):
    train_rows = [(n, prose(n % 40, 50)) for n in range(60)] + make_edge_case_rows()
    reference = ReferenceModel([text for _, text in train_rows], order)
    model = train_model(corpus(spark, train_rows), order=order, shard_size=shard_size)
    assert (model.tokens, model.distinct_tokens) == (
        reference.frequencies.total(),
        len(reference.frequencies),
    )
    assert order > 3 or FALLBACK_DISCOUNTS not in model.discounts

    scored_df = score_documents(
        corpus(spark, [*train_rows, (70, prose(70, 300)), (71, "never seen ba")]), model
    )
    rows = collect_sorted_tuples(
        scored_df, "text", "n_tokens", "n_known", "base_score", "score", "perplexity"
    )
    assert len(rows) == len(train_rows) + 2
    for text, *results in rows:
        assert results == pytest.approx(reference.results(text), rel=1e-9)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([prose(n, 200) for n in range(20)], 3)
    for context in [("start", "start"), (b"ba", b"ke"), (b"unknown", b"ba")]:
        assert sum(
            model.probability((*context, word))
            for word in [*model.frequencies, b"unknown"]
        ) == pytest.approx(1)


def test_saved_model_scores_fluent_text_above_shuffled_text(spark, tmp_path):
    train_df = corpus(spark, [(n, f"the {n} cats sat on the mat") for n in range(20)])
    train_model(with_conflicting_columns(train_df, "word", "shard"), tmp_path / "model")
    rows = [(1, "The cats sat on the mat"), (2, "mat the on sat cats the")]
    docs = with_conflicting_columns(corpus(spark, rows), "score")
    fluent, shuffled = collect_dicts(
        score_documents(docs, load_model(spark, tmp_path / "model")).orderBy("doc_id")
    )
    assert fluent["base_score"] == pytest.approx(shuffled["base_score"])
    assert fluent["score"] > shuffled["score"] + 3 and fluent["a.b"] == "mine"
    with pytest.raises(FileExistsError):
        train_model(train_df, tmp_path / "model")


def test_training_tolerates_task_retries_after_shard_writes(spark, monkeypatch):
    docs = corpus(spark, [(n, prose(n, 50)) for n in range(20)])
    original_map_in_arrow = type(docs).mapInArrow

    def fail_first_attempt(df, func, schema):
        def run(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError

        return original_map_in_arrow(df, run, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", fail_first_attempt)
    scores = dict(
        collect_sorted_tuples(
            score_documents(docs, train_model(docs, order=2)), "text", "score"
        )
    )
    reference = ReferenceModel(scores, 2)
    assert scores == pytest.approx(
        {text: reference.results(text)[3] for text in scores}
    )


def test_model_trained_on_empty_input(spark):
    model = train_model(corpus(spark, []))
    assert score_documents(corpus(spark, []), model).isEmpty()
    assert collect_sorted_tuples(
        score_documents(corpus(spark, [(1, "a b")]), model)
    ) == [(1, "a b", 3, 0, 0.0, 0.0, 1.0)]


@pytest.mark.parametrize(
    "distinct_values", [1, 300, 10**9], ids=["one row", "shared rows", "a row per key"]
)
def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(
    tmp_path, distinct_values
):
    rng = np.random.default_rng(1)
    keys, missing_keys = np.sort(
        rng.integers(2**64, size=(2, 200_000), dtype=np.uint64)
    )
    values = rng.integers(distinct_values, size=len(keys)) + 2**40
    table = ShardedHashTable(str(tmp_path), shards=3, width=1)
    for shard in range(3):
        table.write(
            shard,
            keys[table.shard_of(keys) == shard],
            [values[table.shard_of(keys) == shard]],
        )
    assert (table.look_up(keys[::-1])[:, 0] == values[::-1]).all()
    assert not table.look_up(missing_keys).any()


def test_remote_shard_cache_respects_size_limit(tmp_path, monkeypatch):
    keys = np.arange(3000, dtype=np.uint64)
    table = ShardedHashTable(str(tmp_path), shards=3, width=1)
    fetched_paths = []
    for shard in range(3):
        table.write(shard, keys[shard::3], [keys[shard::3]])

    def locate_as_remote(path):
        fetched_paths.append(path)
        return fs.SubTreeFileSystem("/", fs.LocalFileSystem()), path.lstrip("/")

    monkeypatch.setattr(hash_arrays, "locate", locate_as_remote)
    monkeypatch.setattr(hash_arrays, "_MAX_FETCHED_BYTES", 40_000)
    assert all((table.look_up(keys)[:, 0] == keys).all() for _ in range(4))
    assert sorted(Counter(fetched_paths).values()) == [1, 1, 4]
