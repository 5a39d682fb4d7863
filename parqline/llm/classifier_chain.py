"""Chained logistic regression on word counts (Read et al., "Classifier Chains for Multi-label Classification").

Each model uses word counts, text length and the probabilities from earlier models as features.
Training uses out-of-fold probabilities, predicted by models that never saw the text. This avoids label
leakage, so each model weights earlier predictions by how reliable they are on unseen data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from parqline.llm.arrays import ranges, run_starts
from parqline.llm.word_features import WordCounts

_FEATURES_PER_MODEL = 1000

# G-test critical value: only consider words whose association with a category is significant at p < 0.001.
_MIN_G_STATISTIC = 10.83

_MAX_NEWTON_STEPS = 30
_MAX_CG_STEPS = 25
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model. `context_weights` covers the intercept, length and each earlier probability."""

    features: np.ndarray
    weights: np.ndarray
    context_weights: np.ndarray

    def predict(
        self, words: WordCounts, prev_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        is_known = np.isin(words.features, self.features)
        terms = self.weights[
            self.features.searchsorted(words.features[is_known])
        ] * np.log1p(words.counts[is_known])
        logits = np.bincount(words.rows[is_known], terms, len(words.lengths))
        return _sigmoid(
            logits
            + sum(
                map(
                    np.multiply,
                    self.context_weights,
                    _build_context_features(words, prev_probs),
                )
            )
        )


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    links: tuple[LogisticModel, ...]

    @property
    def features(self) -> np.ndarray:
        return np.unique(np.concatenate([model.features for model in self.links]))

    def predict(self, words: WordCounts) -> list[np.ndarray]:
        """Predict probabilities for each category, in chain order."""
        probabilities: list[np.ndarray] = []
        for model in self.links:
            probabilities.append(model.predict(words, probabilities))
        return probabilities


def fit_chain(
    words: WordCounts,
    labels: dict[str, np.ndarray],
    weights: np.ndarray,
    fold_ids: np.ndarray,
) -> ClassifierChain:
    """Fit one model per category in the boolean `labels`, in order, using the given sample weights and folds."""
    trainer = _Trainer(words)
    models = []
    prev_probs = []
    for y in labels.values():
        models.append(trainer.fit(y, weights, prev_probs)[0])
        if len(models) < len(labels):
            out_of_fold = np.empty(len(y))
            for fold in np.unique(fold_ids):
                held_out = fold_ids == fold
                out_of_fold[held_out] = trainer.fit(y, weights * ~held_out, prev_probs)[
                    1
                ][held_out]
            prev_probs.append(out_of_fold)
    return ClassifierChain(tuple(labels), tuple(models))


class _Trainer:
    """Indexes the training data by feature once so it can be reused to fit multiple models."""

    def __init__(self, words: WordCounts):
        order = words.features.argsort()
        self._words = words
        self._rows = words.rows[order]
        self._counts = words.counts[order]
        starts = run_starts(words.features[order])
        self._features = words.features[order[starts]]
        self._bounds = np.append(starts, len(order))

    def fit(
        self, y: np.ndarray, weights: np.ndarray, prev_probs: Sequence[np.ndarray]
    ) -> tuple[LogisticModel, np.ndarray]:
        """Return a model and its probabilities for all rows. Fitting and feature selection ignore zero-weight rows."""
        selected, log_ratios = self._select(y & (weights > 0), ~y & (weights > 0))
        context = _build_context_features(self._words, prev_probs)
        sizes = self._bounds[selected + 1] - self._bounds[selected]
        entries = ranges(self._bounds[selected], sizes)
        inputs = _SparseMatrix(
            rows=np.concatenate(
                [np.tile(np.arange(len(y)), len(context)), self._rows[entries]]
            ),
            columns=np.arange(len(context) + len(selected)).repeat(
                [len(y)] * len(context) + sizes.tolist()
            ),
            values=np.concatenate(
                [*context, np.log1p(self._counts[entries], dtype=float)]
            ),
            shape=(len(y), len(context) + len(selected)),
        )
        # Apply a stronger L2 penalty to words whose frequency differs less between the classes.
        penalties = np.concatenate(
            [[0.01, 1.0], np.full(len(prev_probs), 0.1), 16 / (log_ratios**4 + 1e-9)]
        )
        coefs = _fit_logistic(inputs, penalties, y, weights)
        model = LogisticModel(
            self._features[selected], coefs[len(context) :], coefs[: len(context)]
        )
        return model, _sigmoid(inputs.times(coefs))

    def _select(
        self, positive: np.ndarray, negative: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the most discriminative features by G-test and return their indices and log frequency ratios."""
        class_sizes = np.array([[positive.sum()], [negative.sum()]])
        if not class_sizes.all():
            return np.empty(0, np.intp), np.empty(0)
        starts = self._bounds[:-1]
        doc_counts = np.stack(
            [
                np.add.reduceat(mask[self._rows], starts, dtype=np.int32)
                for mask in (positive, negative)
            ]
        )
        candidates = (doc_counts.sum(axis=0) > 1).nonzero()[0]
        g_statistic = 0
        for observed in (
            doc_counts[:, candidates],
            class_sizes - doc_counts[:, candidates],
        ):
            expected = (
                np.maximum(observed.sum(axis=0), 1) * class_sizes / class_sizes.sum()
            )
            g_statistic += 2 * (
                observed * np.log(np.maximum(observed, 1) / expected)
            ).sum(axis=0)
        top_indices = (-g_statistic).argsort(kind="stable")[:_FEATURES_PER_MODEL]
        selected = np.sort(
            candidates[top_indices[g_statistic[top_indices] > _MIN_G_STATISTIC]]
        )
        frequencies = doc_counts[:, selected] / class_sizes + 1 / class_sizes.sum()
        return selected, np.log(frequencies[0] / frequencies[1])


@dataclass(frozen=True)
class _SparseMatrix:
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(
            self.columns, self.values**power * vector[self.rows], self.shape[1]
        )


def _fit_logistic(
    inputs: _SparseMatrix, penalties: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with backtracking line search."""

    def loss(candidate: np.ndarray) -> float:
        logits = inputs.times(candidate)
        return (
            weights @ (np.logaddexp(0, logits) - y * logits)
            + penalties @ candidate**2 / 2
        )

    def apply_hessian(vector: np.ndarray) -> np.ndarray:
        return (
            inputs.transposed_times(variances * inputs.times(vector))
            + penalties * vector
        )

    coefs = np.zeros(len(penalties))
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = _sigmoid(inputs.times(coefs))
        gradient = (
            inputs.transposed_times(weights * (probabilities - y)) + penalties * coefs
        )
        if np.abs(gradient).max() < _TOLERANCE:
            break
        variances = weights * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            apply_hessian, inputs.transposed_times(variances, 2) + penalties, gradient
        )
        prev_loss = loss(coefs)
        while loss(coefs - step) > prev_loss:
            step /= 2
        coefs -= step
    return coefs


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system using conjugate gradients with a Jacobi preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    for _ in range(_MAX_CG_STEPS):
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = residual @ (residual / diagonal), error
        if error < initial_error / 100:
            break
        direction = residual / diagonal + error / prev_error * direction
    return solution


def _build_context_features(
    words: WordCounts, prev_probs: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the intercept, the log length relative to a typical text, and the earlier models' probabilities."""
    return [np.ones(len(words.lengths)), np.log((words.lengths + 1) / 256), *prev_probs]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -500)))
