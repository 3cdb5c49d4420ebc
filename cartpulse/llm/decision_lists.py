"""Learns decision lists by sequential covering, based on IREP (Fürnkranz and Widmer, 1994).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the
remaining third. The examples it covers are then removed, and the next rule is learned on the rest.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Mapping[str, Any]) -> Any:
        """Evaluate the condition on a Spark column or a NumPy array."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def holds(self, features: Mapping[str, Any]) -> Any:
        """Evaluate whether all conditions hold, on Spark columns or NumPy arrays."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for the positive class. Examples that match no rule are negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(examples: Examples, is_positive: np.ndarray) -> DecisionList:
    """Learn rules for the positive class, stopping when a rule fails on the holdout set.

    No rules are learned unless both classes are present. Ties between conditions go to the earlier
    feature, and ties between rules go to the shorter rule.
    """
    rules = []
    remaining = np.ones(len(is_positive), bool)
    while True:
        holdout = np.zeros_like(remaining)
        for class_mask in (remaining & is_positive, remaining & ~is_positive):
            holdout[np.flatnonzero(class_mask)[1::3]] = True
        conditions = _grow_rule(examples, is_positive, remaining & ~holdout)
        rule = _prune_rule(conditions, examples, is_positive, holdout)
        if rule is None:
            return DecisionList(tuple(rules))
        rules.append(rule)
        remaining &= ~rule.holds(examples)


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions = []
    while condition := _find_best_condition(examples, is_positive, covered):
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_condition(
    examples: Examples, is_positive: np.ndarray, covered: np.ndarray
) -> Condition | None:
    """Find the split with the highest FOIL gain, at the midpoint of two adjacent observed values."""
    labels = is_positive[covered]
    if labels.all() or not labels.any():
        return None
    best_condition, best_gain = None, 1e-9
    for feature, values in examples.items():
        distinct, inverse = np.unique(values[covered], return_inverse=True)
        positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
        total_below = np.cumsum(np.bincount(inverse))[:-1]
        counts_by_side = {
            True: (labels.sum() - positives_below, len(labels) - total_below),
            False: (positives_below, total_below),
        }
        for above, (positives, total) in counts_by_side.items():
            gain = positives * np.log2(np.maximum(positives, 1) / total / labels.mean())
            if gain.max(initial=0) > best_gain:
                split, best_gain = gain.argmax(), gain.max()
                best_condition = Condition(
                    feature, above, float(distinct[split : split + 2].mean())
                )
    return best_condition


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    is_positive: np.ndarray,
    holdout: np.ndarray,
) -> Rule | None:
    """Return the rule prefix with the best holdout score, or None if no score is positive."""
    best_rule, best_score = None, 0
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        labels = is_positive[holdout & rule.holds(examples)]
        if (score := labels.sum() - (~labels).sum()) > best_score:
            best_rule, best_score = rule, score
    return best_rule
