"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the rows that no earlier rule covers and pruned on the other
third, as in Cohen, "Fast Effective Rule Induction" (1995).
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Sample = Mapping[str, np.ndarray]

MAX_CONDITIONS = 4

# Minimum rule coverage, as a row count and a sample fraction, to avoid overfitting label noise.
MIN_COVERED_ROWS = 3
MIN_COVERED_SHARE = 0.002

# The z-score a rule must exceed to count as better than random guessing.
CONFIDENCE = 1.64


@dataclass(frozen=True)
class Condition:
    """Threshold predicate: `measure > threshold` if `above`, otherwise `measure < threshold`."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<'} {self.threshold:.12g}"

    def holds(self, value):
        """Evaluate the condition on a Spark column or a NumPy array."""
        return value > self.threshold if self.above else value < self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction (logical AND) of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def holds(self, get_feature: Callable):
        return reduce(
            and_, (cond.holds(get_feature(cond.measure)) for cond in self.conditions)
        )


def first_match(
    rules: tuple[Rule, ...], get_feature: Callable[[str], Column]
) -> Column:
    """Build a single `CASE WHEN` that returns the first matching rule as a string, or null."""
    initial = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(get_feature), str(rule)), rules, initial
    )


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of `[low, high]`."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _find_best_split(
    sample: Sample, target: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Return the split with the highest information gain, breaking ties by the widest margin."""
    best_split, best_score = None, (1e-9, 0.0)
    num_rows = mask.sum()
    num_positives = target[mask].sum()
    for name, column in sample.items():
        order = np.argsort(column[mask], kind="stable")
        values = column[mask][order]
        cumulative_positives = np.cumsum(target[mask][order])
        split_indices = np.flatnonzero(np.diff(values) > 0)
        if not split_indices.size:
            continue
        below = (False, cumulative_positives[split_indices], split_indices + 1)
        above = (
            True,
            num_positives - cumulative_positives[split_indices],
            num_rows - split_indices - 1,
        )
        for is_above, true_positives, coverage in (above, below):
            gains = true_positives * np.log(
                np.maximum(true_positives, 1) / coverage * num_rows / num_positives
            )
            low, high = values[split_indices[gains.argmax()] :][:2]
            score = (gains.max(), (high - low) / values.std())
            if score > best_score:
                best_split = Condition(
                    name, is_above, _choose_round_threshold(low, high)
                )
                best_score = score
    return best_split


def _grow_rule(sample: Sample, target: np.ndarray, mask: np.ndarray) -> list[Condition]:
    conditions = []
    while len(conditions) < MAX_CONDITIONS and target[mask].any():
        condition = _find_best_split(sample, target, mask)
        if condition is None:
            break
        conditions.append(condition)
        mask = mask & condition.holds(sample[condition.measure])
    return conditions


def _net_coverage(target: np.ndarray, covered: np.ndarray) -> int:
    """Return true positives minus false positives among the covered rows."""
    return int(2 * target[covered].sum() - covered.sum())


def _prune_rule(
    conditions: list[Condition], sample: Sample, target: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest rule prefix that maximizes net coverage on the held-out rows."""
    prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
    return max(
        prefixes, key=lambda rule: _net_coverage(target, mask & rule.holds(sample.get))
    )


def learn_rules(sample: Sample, target: np.ndarray) -> tuple[Rule, ...]:
    """Learn rules that predict where `target` is true. The rows must be in random order.

    Stops at the first rule that has too little coverage or is not significantly better than chance.
    """
    min_coverage = max(MIN_COVERED_ROWS, MIN_COVERED_SHARE * len(target))
    holdout_mask = np.where(target, np.cumsum(target), np.cumsum(~target)) % 3 == 0
    uncovered = np.ones(len(target), bool)
    rules = []
    while conditions := _grow_rule(sample, target, uncovered & ~holdout_mask):
        rule = _prune_rule(conditions, sample, target, uncovered & holdout_mask)
        covered = uncovered & rule.holds(sample.get)
        is_significant = _net_coverage(target, covered) > CONFIDENCE * math.sqrt(
            covered.sum()
        )
        if covered.sum() < min_coverage or not is_significant:
            break
        rules.append(rule)
        uncovered &= ~covered
    return tuple(rules)
