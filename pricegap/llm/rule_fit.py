"""Fit a sparse rule ensemble to an in-memory sample using RuleFit (Friedman and Popescu 2008)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.2
_ROW_SHARE, _FEATURE_SHARE = 0.7, 0.6
_MIN_SAMPLES_LEAF = 2
_TOLERANCE = 1e-6


class Condition(NamedTuple):
    """A split condition on one feature: ``value > threshold`` if ``above``, otherwise ``value <= threshold``."""

    feature: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def fit_rules(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
    seed: int,
) -> tuple[float, dict[Rule, float]]:
    """Fit the ensemble and return the intercept and non-zero rule weights, as log odds of label 1.

    Each gradient-boosted tree node yields a candidate rule: the conditions on its decision path. Lasso logistic
    regression then selects a sparse subset. If either class is missing, no rules are returned and the intercept is
    the log odds of the smoothed positive rate.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return prior, {}
    rules_by_mask = {}
    for rule in sorted(
        _boosted_paths(
            features, labels, prior, trees, depth, np.random.default_rng(seed)
        ),
        key=len,
    ):
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    design = np.array(
        [evaluate_rule(rule, features) for rule in ((), *rules)], np.float32
    )
    weights = fit_lasso_logistic(design, labels, penalty / np.sqrt(len(labels)))
    return float(weights[0]), {
        rule: float(weight) for rule, weight in zip(rules, weights[1:]) if weight
    }


def evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    mask = np.ones(len(features), bool)
    for feature, above, threshold in rule:
        mask &= (features[:, feature] > threshold) == above
    return mask


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimise mean log loss plus ``penalty`` times their L1 norm.

    The ``design`` matrix has one row per term; the first is the unpenalised intercept. Each Newton step is solved by
    coordinate descent over an active set: the intercept, the terms with non-zero weights, and those with the largest
    violations of the optimality (KKT) conditions.
    """
    penalties = np.append(0.0, np.full(len(design) - 1, penalty))
    weights, logits = np.zeros(len(design)), np.zeros(len(labels))

    def compute_loss(weights: np.ndarray, logits: np.ndarray) -> float:
        return np.mean(np.logaddexp(0, logits) - labels * logits) + penalties @ np.abs(
            weights
        )

    for _ in range(100):
        probs = _sigmoid(logits)
        gradient = (design @ (probs - labels).astype(np.float32)).astype(float) / len(
            labels
        )
        violations = np.where(
            weights == 0,
            np.abs(gradient) - penalties,
            np.abs(gradient + penalties * np.sign(weights)),
        )
        if violations.max() < penalty / 100:
            break
        active = np.union1d(np.flatnonzero(weights), [0, *np.argsort(-violations)[:16]])
        active_design = design[active].astype(float)
        hessian = (
            (active_design * (probs * (1 - probs) + _TOLERANCE))
            @ active_design.T
            / len(labels)
        )
        step = np.zeros(len(design))
        step[active] = (
            _coordinate_descent(
                hessian, gradient[active], weights[active], penalties[active]
            )
            - weights[active]
        )
        logit_step = step[active] @ active_design
        current_loss = compute_loss(weights, logits)
        while (
            compute_loss(weights + step, logits + logit_step) > current_loss
            and np.abs(step).max() > _TOLERANCE
        ):
            step, logit_step = step / 2, logit_step / 2
        weights, logits = weights + step, logits + logit_step
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by soft-thresholding one weight at a time."""
    weights = weights.copy()
    gradient = gradient.copy()
    for _ in range(100):
        previous_weights = weights.copy()
        for term, row in enumerate(hessian):
            rho = row[term] * weights[term] - gradient[term]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[term], 0) / row[term]
            gradient += row * (new_weight - weights[term])
            weights[term] = new_weight
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _boosted_paths(
    features: np.ndarray,
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, yielding the path to each non-root node."""
    logits = np.full(len(labels), prior)
    sort_orders = np.argsort(features.T, kind="stable")
    for _ in range(trees):
        probs = _sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sample_mask = rng.random(len(labels)) < _ROW_SHARE
        sampled_cols = rng.permutation(len(sort_orders))[
            : round(_FEATURE_SHARE * len(sort_orders))
        ].tolist()
        paths = [()]
        while paths:
            path = paths.pop()
            node_mask = evaluate_rule(path, features)
            mask = node_mask & sample_mask
            sorted_rows = {
                col: sort_orders[col][mask[sort_orders[col]]]
                for col in sampled_cols
                if len(path) < depth
            }
            if split := _find_best_split(features, residuals, hessians, sorted_rows):
                children = [
                    (*path, Condition(split[0], above, split[1]))
                    for above in (False, True)
                ]
                paths += children
                yield from children
            else:
                logits[node_mask] += (
                    _LEARNING_RATE * residuals[mask].sum() / (hessians[mask].sum() + 1)
                )


def _find_best_split(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    sorted_rows: dict[int, np.ndarray],
) -> tuple[int, float] | None:
    """Return the feature and threshold with the highest second-order gain, or None if no split has positive gain."""
    best_split, best_gain = None, 0.0
    for feature, rows in sorted_rows.items():
        values = features[rows, feature]
        cum_residual = np.cumsum(residuals[rows])
        cum_hessian = np.cumsum(hessians[rows])
        splits = np.flatnonzero(values[:-1] < values[1:])
        splits = splits[
            (splits + 1 >= _MIN_SAMPLES_LEAF)
            & (splits + 1 <= len(rows) - _MIN_SAMPLES_LEAF)
        ]
        if len(splits):
            left_scores = cum_residual[splits] ** 2 / (cum_hessian[splits] + 1)
            right_scores = (cum_residual[-1] - cum_residual[splits]) ** 2 / (
                cum_hessian[-1] - cum_hessian[splits] + 1
            )
            gains = (
                left_scores
                + right_scores
                - cum_residual[-1] ** 2 / (cum_hessian[-1] + 1)
            )
            if gains.max() > best_gain:
                split_index = splits[gains.argmax()]
                best_split = (
                    feature,
                    float(values[split_index] + values[split_index + 1]) / 2,
                )
                best_gain = gains.max()
    return best_split
