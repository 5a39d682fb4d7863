"""Models trained on the job log to predict run duration and upload failure."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parqline.functions.sql import aliased_columns
from parqline.functions.times import seconds_between
from parqline.model import COMPLETED, IS_FAILED, IS_OUTCOME, IS_PENDING, IS_RUNNING
from parqline.operators.job_history import scan_job_events
from parqline.operators.ordered import lead_value, last_non_null_before

# Fallback predictions for when there is no training data.
DEFAULT_DURATION_SECONDS = 180.0
DEFAULT_FAILURE_RISK = 0.5

_POLYNOMIAL_DEGREE = 3
_NUM_HASHED_FEATURES = 1 << 13


def duration_examples(events: DataFrame) -> DataFrame:
    """Return each successful run with its start time (`known_at`), `file_size` as of then, and `actual_seconds`."""
    enriched_events = scan_job_events(
        events.select("job_id", "seq", "event_at", "status", "file_size"),
        {
            "ending": lead_value("struct(status, event_at)"),
            "known_size": last_non_null_before("file_size"),
        },
    )
    runs = enriched_events.filter(
        f"{IS_RUNNING} AND ending.status = '{COMPLETED}' AND ending.event_at > event_at AND known_size > 0"
    )
    return runs.selectExpr(
        "job_id",
        "seq",
        "event_at AS known_at",
        "known_size AS file_size",
        f"{seconds_between('event_at', 'ending.event_at')} AS actual_seconds",
    )


@dataclass(frozen=True)
class DurationModel:
    """Regression of run duration on file size, stored as a SQL `formula` that any query can use.

    Startup time dominates for small files and size dominates for large ones, so the model fits a cubic
    in log-log space. Sizes and predictions are clamped to the training range to avoid extrapolation.
    """

    formula: str

    @classmethod
    def fit(cls, examples: DataFrame) -> "DurationModel":
        log_size = "ln(file_size)"
        duration = "actual_seconds"
        bounds = examples.agg(
            *aliased_columns(
                smallest=f"min({log_size})",
                largest=f"max({log_size})",
                fastest=f"min({duration})",
                slowest=f"max({duration})",
            )
        ).first()
        if bounds.smallest is None:
            return cls(f"{DEFAULT_DURATION_SECONDS}D")

        midpoint = (bounds.smallest + bounds.largest) / 2
        centered_log_size = (
            f"({_clamp(log_size, bounds.smallest, bounds.largest)} - {midpoint}D)"
        )
        powers = [
            f"pow({centered_log_size}, {degree})"
            for degree in range(1, _POLYNOMIAL_DEGREE + 1)
        ]
        training_data = examples.select(
            array_to_vector(expr(f"array({', '.join(powers)})")).alias("features"),
            *aliased_columns(label=f"ln({duration})"),
        )
        model = LinearRegression(regParam=1e-6).fit(training_data)
        terms = " + ".join(
            f"{weight}D * {power}" for weight, power in zip(model.coefficients, powers)
        )
        return cls(
            _clamp(f"exp({model.intercept}D + {terms})", bounds.fastest, bounds.slowest)
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add `predicted_seconds` to rows with a `file_size`."""
        return runs.selectExpr("*", f"{self.formula} AS predicted_seconds")


def failure_examples(events: DataFrame) -> DataFrame:
    """Return each finished job's file name and size at registration (`known_at`) and whether its first run `failed`."""
    jobs = events.groupBy("job_id").agg(
        *aliased_columns(
            first="min_by(struct(status, event_at AS known_at, file_name, file_size), seq)",
            failed=f"min_by({IS_FAILED}, seq) FILTER (WHERE {IS_OUTCOME})",
        )
    )
    return (
        jobs.select("job_id", "first.*", "failed")
        .filter(f"{IS_PENDING} AND failed IS NOT NULL")
        .drop("status")
    )


@dataclass(frozen=True)
class FailureModel:
    """Logistic regression on file name tokens and power-of-two file size thresholds.

    Feature hashing fixes the number of weights, so the SQL `formula` does not grow with the job log.
    """

    formula: str

    @classmethod
    def fit(cls, examples: DataFrame) -> "FailureModel":
        example_count, failure_count = examples.selectExpr(
            "count(1)", "count_if(failed)"
        ).first()
        if failure_count in (0, example_count):
            return cls(
                f"{(failure_count + DEFAULT_FAILURE_RISK) / (example_count + 1)}D"
            )

        # Many uploads have identical features. Collapsing them into weighted rows keeps solver iterations cheap.
        weighted_examples = examples.groupBy(
            *aliased_columns(traits=_hashed_features_expr(), label="double(failed)")
        ).agg(*aliased_columns(weight="count(1)"))
        hashing_tf = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
        )
        training_data = hashing_tf.transform(weighted_examples)
        # An L2 penalty of 1 / example_count is a standard normal prior on each weight, which more data outweighs.
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / example_count,
            standardization=False,
            tol=1e-3,
        ).fit(training_data)

        weights = (
            f"from_json('{model.coefficients.toArray().tolist()}', 'array<double>')"
        )
        # HashingTF and SQL's `hash` produce the same hash for an integer.
        weight = f"{weights}[pmod(hash(trait), {_NUM_HASHED_FEATURES})]"
        return cls(
            f"1 / (1 + exp(-aggregate({_hashed_features_expr()}, {model.intercept}D, (score, trait) -> score + {weight})))"
        )

    def predict(self, uploads: DataFrame) -> DataFrame:
        """Add `risk`, the probability of failure, to rows with a `file_name` and a `file_size`."""
        return uploads.selectExpr("*", f"{self.formula} AS risk")


def _hashed_features_expr() -> str:
    name_tokens = r"regexp_extract_all(lower(file_name), r'\p{L}+|[^\p{L}\p{N}]', 0)"
    size_tokens = (
        "transform(sequence(0, int(log2(file_size))), power -> concat('size ', power))"
    )
    features = f"array_union(coalesce({name_tokens}, array('no name')), if(file_size > 0, {size_tokens}, array('no size')))"
    return f"transform({features}, trait -> hash(trait))"


def _clamp(value: str, low: float, high: float) -> str:
    return f"least(greatest({value}, {low}D), {high}D)"
