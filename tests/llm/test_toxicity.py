"""Classifier chains, by held-out accuracy. The abusive texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from parqline.llm.classifier_chain import fit_chain
from parqline.llm.toxicity import classify, train_classifier
from parqline.llm.word_features import count_features
from tests.llm.corpus import (
    corpus,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_by_key, data_dir, frame

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, severe int"
INSULTS = ["nitwit", "Dunce!", "“buffoon”", "oafish", "oafishly"]
THREATS = ["pummel", "THRASH", "wallop"]


def labelled(number):
    """Generate a text and its three labels, seeded by `number`. Severe means both an insult and a threat."""
    rng = random.Random(number)
    is_insult = rng.random() < 0.2
    is_threat = rng.random() < 0.2
    words = prose(number, rng.choice([5, 60, 400])).split()
    words += rng.choices(INSULTS, k=2 * is_insult) + rng.choices(
        THREATS, k=2 * is_threat
    )
    rng.shuffle(words)
    return " ".join(words), (is_insult, is_threat, is_insult and is_threat)


@pytest.mark.parametrize(
    "bounds",
    [{}, {"sample_rows": 400, "sample_features": 60_000}],
    ids=["all", "sampled"],
)
def test_predicts_every_category_on_held_out_texts(spark, bounds):
    texts, true_labels = zip(*map(labelled, range(1600)))
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [(doc_id, *map(int, true_labels[doc_id])) for doc_id in range(1200)],
    )
    docs_df = corpus(spark, list(enumerate(texts)))
    chain = train_classifier(docs_df, labels_df, CATEGORIES, **bounds)
    predictions = collect_by_key(
        classify(docs_df.filter("doc_id >= 1200"), chain), "doc_id", *CATEGORIES
    )
    assert (
        np.mean(
            [
                prediction == true_labels[doc_id]
                for doc_id, prediction in predictions.items()
            ]
        )
        >= 0.99
    )
    assert (chain.links[2].context_weights[2:] > 1).all()


def test_chain_trains_on_out_of_fold_probabilities():
    """Random labels can be memorised, but their out-of-fold predictions give the next classifier no signal."""
    rng = np.random.default_rng(1)
    groups = np.arange(1800) // 30
    labels = (rng.random(60) < 0.5).repeat(30)
    features = count_features(pa.array([f"w{group}" for group in groups]))

    def fit_context_weight(fold_ids):
        return (
            fit_chain(
                features, {"first": labels, "second": labels}, np.ones(1800), fold_ids
            )
            .links[1]
            .context_weights[2]
        )

    assert (
        fit_context_weight(fold_ids=groups % 4) < 0.5
        and fit_context_weight(fold_ids=np.arange(1800) % 4) > 2
    )


def test_handles_edge_case_documents_and_labels(spark):
    texts, true_labels = zip(*map(labelled, range(300)))
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (950, prose(950, 60_000) + " nitwit dunce" * 20),
    ]
    label_rows = [
        (doc_id, *map(int, doc_labels)) for doc_id, doc_labels in enumerate(true_labels)
    ] * 2
    label_rows += [
        (None, 1, 1, 1),
        (900, 0, 0, 0),
        (903, 0, 0, 0),
        (904, 0, 0, 0),
        (906, None, 1, 0),
        (5000, 1, 1, 1),
    ]
    docs_df = with_conflicting_columns(
        corpus(spark, rows), "insult", "weight", "features"
    )
    chain = train_classifier(
        docs_df,
        with_conflicting_columns(frame(spark, LABELS_SCHEMA, label_rows), "text"),
        CATEGORIES,
    )
    predictions = collect_sorted_tuples(
        classify(docs_df, chain).filter(
            "doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 299"
        ),
        "doc_id",
        "insult",
    )
    assert len(predictions) == len(make_edge_case_rows()) + 1 and [
        doc_id for doc_id, is_insult in predictions if is_insult
    ] == [950]

    retrained_chain = train_classifier(
        corpus(spark, rows[::-1], partitions=5),
        frame(spark, LABELS_SCHEMA, label_rows),
        CATEGORIES,
    )
    assert all(
        np.array_equal(left.weights, right.weights)
        for left, right in zip(chain.links, retrained_chain.links)
    )


def test_flags_nothing_without_positive_examples(spark):
    docs_df = corpus(spark, [(1, "nitwit"), (2, None)])
    unlabelled_chain = train_classifier(
        docs_df, frame(spark, LABELS_SCHEMA, []), CATEGORIES
    )
    assert (
        collect_sorted_tuples(
            classify(docs_df, unlabelled_chain), "severe_probability", "severe"
        )
        == [(0.5, False)] * 2
    )
    negative_only_chain = train_classifier(
        docs_df, frame(spark, LABELS_SCHEMA, [(1, 0, 0, 0)]), CATEGORIES
    )
    assert (
        classify(docs_df, negative_only_chain)
        .filter("insult OR threat OR severe")
        .isEmpty()
    )
    assert classify(corpus(spark, []), negative_only_chain).isEmpty()


def test_held_out_precision_and_recall_on_labelled_documents(spark):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    chain = train_classifier(
        docs_df, labels_df.filter("doc_id % 4 != 0"), ["quality", "toxic"]
    )
    test_labels_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic AS truth"
    )
    metric_exprs = (
        "avg(if(toxic, truth, NULL))",
        "avg(if(truth = 1, int(toxic), NULL))",
    )
    precision, recall = (
        classify(docs_df, chain)
        .join(test_labels_df, "doc_id")
        .selectExpr(*metric_exprs)
        .first()
    )
    assert precision >= 0.95 and recall >= 0.9
