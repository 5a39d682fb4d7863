"""Tests that evaluate the models on held-out data."""

import math
import random
from statistics import mean, median

import pytest

from parqline.operators.error_templates import assign_templates
from parqline.operators.predictions import (
    DurationModel,
    FailureModel,
    duration_examples,
    failure_examples,
)
from parqline.queries import models
from parqline.sources.tables import load_table
from tests.support import (
    at,
    collect_by_key,
    data_dir,
    collect_dicts,
    make_event,
    frame,
    read_table_rows,
)

RUNS_SCHEMA = "file_size bigint, actual_seconds double"
UPLOADS_SCHEMA = "file_name string, file_size bigint, failed boolean"


def test_duration_examples_use_only_features_known_before_run(spark):
    events = [
        make_event("a", 1, "PENDING", file_size=10),
        make_event("a", 2, "RUNNING", file_size=20),
        make_event("a", 5, "COMPLETED", file_size=30),
        make_event("a", 6, "RUNNING"),
        make_event("a", 7, "FAILED"),
        make_event("sizeless", 1, "RUNNING", file_size=5),
        make_event("sizeless", 2, "COMPLETED"),
    ]
    assert collect_by_key(
        duration_examples(frame(spark, "job_events", events)),
        "seq",
        "file_size",
        "actual_seconds",
    ) == {2: (10, 180.0)}


def test_duration_model_outperforms_median_baseline(spark):
    examples = collect_dicts(
        duration_examples(load_table(spark, data_dir("sf0.01"), "job_events"))
    )
    baseline = median(
        run["actual_seconds"]
        for run in examples
        if run["known_at"] < models.TRAINING_CUTOFF
    )
    held_out = collect_dicts(models.run_duration_model(spark, data_dir("sf0.01")))
    model_error = median(
        abs(math.log(run["predicted_seconds"] / run["actual_seconds"]))
        for run in held_out
    )
    assert model_error <= 0.5 * median(
        abs(math.log(baseline / run["actual_seconds"])) for run in held_out
    )


@pytest.mark.parametrize(
    ("training", "expected"), [([], 180), ([(5, 7.0)], 7), ([(5, 2.0), (5, 8.0)], 4)]
)
def test_duration_model_handles_empty_and_tiny_training_sets(spark, training, expected):
    model = DurationModel.fit(frame(spark, RUNS_SCHEMA, training))
    predicted = collect_by_key(
        model.predict(frame(spark, RUNS_SCHEMA, [(1, None), (2**63 - 1, None)])),
        "file_size",
        "predicted_seconds",
    )
    assert list(predicted.values()) == pytest.approx([expected] * 2)


def test_failure_examples_use_first_event_and_first_outcome(spark):
    events = [
        make_event("recovered", 1, "PENDING", file_name="first"),
        make_event("recovered", 2, "FAILED", file_name="later", file_size=1),
        make_event("recovered", 3, "COMPLETED"),
        make_event("waiting", 1, "PENDING"),
        make_event("unregistered", 1, "FAILED"),
    ]
    examples = failure_examples(frame(spark, "job_events", events))
    assert collect_by_key(
        examples, "job_id", "known_at", "file_name", "file_size", "failed"
    ) == {"recovered": (at(minutes=1), "first", None, True)}


def test_failure_model_meets_auc_and_calibration_thresholds(spark):
    held_out = collect_dicts(models.job_failure_model(spark, data_dir("sf0.01")))
    positive_scores, negative_scores = (
        [job["risk"] for job in held_out if job["failed"] is label]
        for label in (True, False)
    )
    assert (
        mean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.72
    )
    assert (
        abs(
            mean(positive_scores + negative_scores)
            - len(positive_scores) / len(held_out)
        )
        <= 0.05
    )


def test_failure_risk_is_valid_probability_for_edge_case_uploads(spark):
    unseen_uploads = frame(
        spark,
        UPLOADS_SCHEMA,
        [(None, None, None), ("", -1, None), ("🚕", 2**63 - 1, None)],
    )
    assert {
        job["risk"]
        for job in collect_dicts(
            FailureModel.fit(frame(spark, UPLOADS_SCHEMA, [])).predict(unseen_uploads)
        )
    } == {0.5}
    for training in ([("a", 1, True)], [("a", 1, True), (None, None, False)]):
        assert all(
            0 < job["risk"] < 1
            for job in collect_dicts(
                FailureModel.fit(frame(spark, UPLOADS_SCHEMA, training)).predict(
                    unseen_uploads
                )
            )
        )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (models.run_duration_model, "predicted_seconds"),
        (models.job_failure_model, "risk"),
    ],
)
def test_predictions_are_finite_and_positive_on_all_datasets(
    spark, tables, query, column
):
    assert all(
        0 < row[column] < math.inf for row in collect_dicts(query(spark, tables))
    )


def test_assign_templates_recovers_source_templates(spark):
    # Synthetic error messages and stack traces.
    rng = random.Random(2)

    def generate_word():
        return "".join(rng.choices("bcdfghjklm", k=7))

    message_factories = {
        "Disk <*> is full at <*> percent": lambda: f"Disk {generate_word()} is full at {rng.randrange(100)} percent",
        "User <*> may not read <*>": lambda: f"User {generate_word()} may not read /disk7/my\n{generate_word()} {generate_word()}",
        "Peer hung up: retry later": lambda: rng.choice(
            ["Peer hung up: retry later"] * 3 + [" peer hung up : Retry later"]
        ),
    }
    expected = {"silent": "(no message)"}
    events = [make_event("silent", 1, "FAILED")]
    for index in range(300):
        template = expected[str(index)] = rng.choice(list(message_factories))
        stack_trace = "".join(
            f"\n\tat {generate_word()}.run(Native Method)"
            for _ in range(rng.choice([0, 0, 1, 30]))
        )
        events.append(
            make_event(
                str(index),
                1,
                "FAILED",
                error_message=message_factories[template]() + stack_trace,
            )
        )
    assert (
        collect_by_key(
            assign_templates(frame(spark, "job_events", events)), "job_id", "template"
        )
        == expected
    )


def test_every_failure_gets_exactly_one_template(spark, tables):
    failures = {
        (row["job_id"], row["seq"])
        for row in read_table_rows(tables, "job_events")
        if row["status"] == "FAILED"
    }
    assigned = collect_dicts(models.error_templates(spark, tables))
    assert sorted((row["job_id"], row["seq"]) for row in assigned) == sorted(failures)
    assert sum(
        {row["template_id"]: row["template_failures"] for row in assigned}.values()
    ) == len(failures)
