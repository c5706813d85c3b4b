"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008), fitted on a bounded sample.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. A lasso logistic regression then selects and weights a small subset of the rules. The
result is a human-readable, native column expression that Spark can compile.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when


class Condition(NamedTuple):
    """Threshold condition: ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a column expression over a struct of features."""
        terms = (
            when(_evaluate_rule(r, features), w).otherwise(0.0)
            for r, w in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        rules = (
            f"{w:+.3f} if {' and '.join(map(str, r))}" for r, w in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


@dataclass(frozen=True)
class RuleLearner:
    """Estimator holding the hyperparameters for rule generation and lasso regularisation."""

    n_trees: int = 30
    depth: int = 3
    min_leaf_rows: int = 2
    learning_rate: float = 0.3
    # The L1 penalty is this value times sqrt(row count), which matches the scale that the
    # gradient of an uninformative rule reaches by chance.
    penalty: float = 0.03
    seed: int = 0

    def fit(
        self, samples: np.ndarray, labels: np.ndarray, feature_names: Sequence[str]
    ) -> RuleEnsemble:
        """Fit an ensemble on one feature row per label; labels must be between 0 and 1."""
        features = dict(zip(feature_names, np.ascontiguousarray(samples.T)))
        rules_by_coverage = {}
        for rule in sorted(self._propose(features, labels), key=len):
            rules_by_coverage.setdefault(
                np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
            )
        rules = list(rules_by_coverage.values())
        design_matrix = np.array(
            [np.ones(len(labels), bool), *(_evaluate_rule(r, features) for r in rules)]
        ).T
        intercept, *weights = _fit_logistic_lasso(
            design_matrix, labels, self.penalty * math.sqrt(len(labels))
        )
        return RuleEnsemble(
            intercept, {rule: w for rule, w in zip(rules, weights) if w}
        )

    def _propose(
        self, features: dict[str, np.ndarray], labels: np.ndarray
    ) -> Iterator[Rule]:
        """Yield candidate rules from boosted least-squares trees, each on a random half of the features."""
        rng = np.random.default_rng(self.seed)
        sort_orders = {
            name: np.argsort(values, kind="stable") for name, values in features.items()
        }
        residuals = labels - labels.mean()
        for _ in range(self.n_trees):
            sampled_features = rng.choice(
                list(features), (len(features) + 1) // 2, replace=False
            ).tolist()
            node_stack = [((), np.ones(len(labels), bool))]
            while node_stack:
                path, node_mask = node_stack.pop()
                splits = [
                    (
                        *self._best_split(
                            features[n],
                            residuals,
                            sort_orders[n][node_mask[sort_orders[n]]],
                        ),
                        n,
                    )
                    for n in (sampled_features if len(path) < self.depth else [])
                ]
                gain, threshold, name = max(splits, default=(0, 0, ""))
                if gain < 1e-9:
                    residuals[node_mask] -= (
                        self.learning_rate * residuals[node_mask].mean()
                    )
                    continue
                for above in (False, True):
                    condition = Condition(name, above, threshold)
                    # Drop earlier conditions on the same feature and direction; the new one is tighter.
                    rule = (*(c for c in path if c[:2] != condition[:2]), condition)
                    node_stack.append((rule, node_mask & condition.holds(features)))
                    yield rule

    def _best_split(
        self, values: np.ndarray, residuals: np.ndarray, sorted_indices: np.ndarray
    ) -> tuple[float, float]:
        """Return ``(gain, threshold)`` for the split that most reduces the squared error."""
        values = values[sorted_indices]
        residuals = residuals[sorted_indices]
        n_left = np.flatnonzero(values[1:] > values[:-1]) + 1
        n_left = n_left[np.minimum(n_left, len(values) - n_left) >= self.min_leaf_rows]
        if not len(n_left):
            return 0.0, 0.0
        left_sums = np.cumsum(residuals - residuals.mean())[n_left - 1]
        gains = left_sums**2 * len(values) / (n_left * (len(values) - n_left))
        split_index = n_left[gains.argmax()]
        low, high = values[split_index - 1 : split_index + 1].tolist()
        return float(gains.max()), min((low + high) / 2, math.nextafter(high, low))


def _fit_logistic_lasso(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float, max_iter: int = 300
) -> list[float]:
    """Fit a logistic lasso on boolean columns by coordinate descent; column 0 is not penalised."""
    packed = np.ascontiguousarray(np.packbits(design_matrix, axis=1))
    # Deduplicate rows that match the same rules and weight each group by its row count.
    _, unique_indices, group_ids, n_rows = np.unique_all(
        packed.view(f"V{packed.shape[1]}").ravel()
    )
    n_positive = np.bincount(group_ids, labels)
    rows_by_column = [
        np.flatnonzero(column) for column in design_matrix[unique_indices].T
    ]
    weights = np.zeros(len(rows_by_column))
    log_odds = np.zeros(len(unique_indices))

    def update_weight(column: int) -> float:
        rows = rows_by_column[column]
        probability = 1 / (1 + np.exp(-log_odds[rows]))
        expected = n_rows[rows] * probability
        curvature = expected @ (1 - probability) + 1e-9
        newton_estimate = (
            weights[column] + (n_positive[rows].sum() - expected.sum()) / curvature
        )
        shrinkage = penalty / curvature if column else 0
        soft_thresholded = math.copysign(
            max(abs(newton_estimate) - shrinkage, 0), newton_estimate
        )
        # Clip the step because the quadratic approximation of the loss is only valid locally.
        step = min(max(soft_thresholded - weights[column], -1), 1)
        weights[column] += step
        log_odds[rows] += step
        return abs(step)

    for iteration in range(max_iter):
        is_full_pass = iteration % 10 == 0
        columns = range(len(weights)) if is_full_pass else np.flatnonzero(weights)
        if max(map(update_weight, columns), default=0) < 1e-3 and is_full_pass:
            break
    return weights.tolist()
