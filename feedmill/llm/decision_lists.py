"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown by information gain on two thirds of the uncovered examples and pruned on the other third, as in
incremental reduced-error pruning (Fuernkranz and Widmer, 1994; Cohen, 1995).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, statistics: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def _best_condition(
    examples: Examples, is_positive: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Return the condition with the highest positive FOIL gain on ``rows``, or None. Ties go to the widest margin."""
    total_positives = is_positive[rows].sum()
    best_condition = None
    best_score = (0.0, np.inf)
    for name, values in examples.items():
        order = rows[np.argsort(values[rows], kind="stable")]
        sorted_values = values[order]
        splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
        if not len(splits):
            continue
        margins = (sorted_values[splits + 1] - sorted_values[splits]) / (
            sorted_values[-1] - sorted_values[0]
        )
        positives_below = np.cumsum(is_positive[order])[splits]
        for above, true_positives, coverage in (
            (False, positives_below, splits + 1),
            (True, total_positives - positives_below, len(rows) - splits - 1),
        ):
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) * len(rows) / (coverage * total_positives)
            )
            index = np.lexsort((margins, gains))[-1]
            if (gains[index], margins[index]) > best_score:
                best_score = gains[index], margins[index]
                best_condition = Condition(
                    name,
                    above,
                    float(sorted_values[splits[index] : splits[index] + 2].mean()),
                )
    return best_condition


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    conditions = []
    while 0 < is_positive[rows].sum() < len(rows) and (
        condition := _best_condition(examples, is_positive, rows)
    ):
        conditions.append(condition)
        rows = rows[condition.holds(examples)[rows]]
    return conditions


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    is_positive: np.ndarray,
    rows: np.ndarray,
) -> Rule:
    """Return the shortest prefix of ``conditions`` that maximizes Laplace-smoothed precision on ``rows``."""

    def laplace_precision(rule: Rule) -> float:
        covered_rows = rows[rule.holds(examples)[rows]]
        return (is_positive[covered_rows].sum() + 1) / (len(covered_rows) + 2)

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=laplace_precision,
    )


def learn_decision_list(
    examples: Examples,
    is_positive: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules that cover the positive examples and return them in evaluation order.

    Training stops at the first rule that covers fewer than ``min_support`` of the remaining positive examples or has
    precision below ``min_precision``. No rules are returned if all examples belong to one class.
    """
    rules = []
    rows = np.argsort(is_positive, kind="stable")
    while True:
        is_holdout = np.arange(len(rows)) % 3 == 2
        conditions = _grow_rule(examples, is_positive, rows[~is_holdout])
        if not conditions:
            return rules
        rule = _prune_rule(conditions, examples, is_positive, rows[is_holdout])
        is_covered = rule.holds(examples)[rows]
        if is_positive[rows[is_covered]].sum() < max(
            min_support, min_precision * is_covered.sum()
        ):
            return rules
        rules.append(rule)
        rows = rows[~is_covered]
