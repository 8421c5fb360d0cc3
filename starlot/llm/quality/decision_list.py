"""Decision lists, learned by sequential covering with reduced-error pruning.

Each rule is grown on two thirds of the examples not covered by earlier rules, then pruned
on the remaining third. See Cohen, "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Rules evaluate the same way on in-memory NumPy arrays and DataFrame columns.
Values = TypeVar("Values", np.ndarray, Column)
Examples = Mapping[str, np.ndarray]

GROW_SET_FRACTION = 2 / 3


@dataclass(frozen=True)
class Condition:
    """A predicate of the form `feature > threshold` or `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Mapping[str, Values]) -> Values:
        return reduce(operator.and_, (cond.holds(features) for cond in self.conditions))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules that predict the positive class, in evaluation order."""

    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.covers(features), str(rule))
        return case_expr

    def __str__(self) -> str:
        return "\n".join(
            f"{number}. {rule}" for number, rule in enumerate(self.rules, 1)
        )


def learn_decision_list(
    examples: Examples,
    is_positive: np.ndarray,
    min_precision: float = 0.75,
    seed: int = 0,
) -> DecisionList:
    """Learn rules until no positives remain or the next rule would fall below `min_precision`.

    Precision is Laplace-smoothed, so a rule also needs sufficient support.
    """
    rng, rules = np.random.default_rng(seed), []
    while is_positive.any():
        grow_mask = rng.random(len(is_positive)) < GROW_SET_FRACTION
        conditions = _grow_rule(_subset(examples, grow_mask), is_positive[grow_mask])
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _subset(examples, ~grow_mask), is_positive[~grow_mask]
        )
        covered = rule.covers(examples)
        fails_holdout = _smoothed_precision(is_positive[covered & ~grow_mask]) < 0.5
        if fails_holdout or _smoothed_precision(is_positive[covered]) < min_precision:
            break
        rules.append(rule)
        examples = _subset(examples, ~covered)
        is_positive = is_positive[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(examples: Examples, is_positive: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until no negatives are covered or no gain remains."""
    conditions = []
    while is_positive.any() and not is_positive.all():
        candidates = _best_conditions(examples, is_positive)
        gain, condition = max(candidates, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples)
        examples = _subset(examples, covered)
        is_positive = is_positive[covered]
    return conditions


def _best_conditions(
    examples: Examples, is_positive: np.ndarray
) -> Iterator[tuple[float, Condition]]:
    """Yield the highest FOIL information gain and its condition for each feature and direction."""
    for feature, values in examples.items():
        unique_values, inverse = np.unique(values, return_inverse=True)
        if len(unique_values) == 1:
            continue
        cum_counts = np.bincount(inverse).cumsum()[:-1]
        cum_positives = np.bincount(inverse, is_positive).cumsum()[:-1]
        for above, n_positives, n_covered in (
            (False, cum_positives, cum_counts),
            (True, is_positive.sum() - cum_positives, len(is_positive) - cum_counts),
        ):
            gains = n_positives * np.log2(
                np.maximum(n_positives, 1) / n_covered / is_positive.mean()
            )
            best = gains.argmax()
            yield gains[best], Condition(
                feature, above, _split_threshold(*unique_values[best : best + 2])
            )


def _prune_rule(
    conditions: list[Condition], examples: Examples, is_positive: np.ndarray
) -> Rule:
    """Return the shortest prefix of the conditions that maximizes holdout accuracy."""

    def score_rule(rule: Rule) -> int:
        covered_labels = is_positive[rule.covers(examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    prefixes = (Rule(tuple(conditions[: i + 1])) for i in range(len(conditions)))
    pruned = max(prefixes, key=score_rule)
    # Keep the last condition per feature and direction, since it is always the tightest bound.
    return Rule(
        tuple({(cond.feature, cond.above): cond for cond in pruned.conditions}.values())
    )


def _split_threshold(low: float, high: float) -> float:
    midpoint = (low + high) / 2
    return float(midpoint if midpoint < high else low)


def _smoothed_precision(is_positive: np.ndarray) -> float:
    return (is_positive.sum() + 1) / (len(is_positive) + 2)


def _subset(examples: Examples, mask: np.ndarray) -> Examples:
    return {feature: values[mask] for feature, values in examples.items()}
