"""Machine learning queries over the job log. Models are trained on earlier data and score the held-out remainder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from parqline.functions.sql import instant
from parqline.operators.error_templates import assign_templates
from parqline.operators.predictions import (
    DurationModel,
    FailureModel,
    duration_examples,
    failure_examples,
)
from parqline.scratch import materialize
from parqline.sources.tables import load_table

TRAINING_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def _train_test_split(
    cutoff: datetime, examples: DataFrame
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(examples, "examples")
    return materialized.filter(f"known_at < {instant(cutoff)}"), materialized.filter(
        f"known_at >= {instant(cutoff)}"
    )


def run_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration of each successful run since `cutoff`."""
    train, test = _train_test_split(
        cutoff, duration_examples(load_table(spark, data_dir, "job_events"))
    )
    return DurationModel.fit(train).predict(test).drop("known_at")


def job_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted failure risk and actual outcome of each job registered since `cutoff`."""
    train, test = _train_test_split(
        cutoff, failure_examples(load_table(spark, data_dir, "job_events"))
    )
    return FailureModel.fit(train).predict(test).select("job_id", "failed", "risk")


def error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each failure to a template learned from the error messages."""
    return assign_templates(load_table(spark, data_dir, "job_events"))
