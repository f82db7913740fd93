"""Decision lists: ordered rules of threshold conditions, learned by sequential covering.

The learner follows incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995).
It grows a rule on two thirds of the examples, prunes it on the other third, removes the examples
that it covers and repeats.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Conditions accept either a pandas DataFrame or a mapping of feature names to Spark columns.
Features = pd.DataFrame | Mapping[str, Column]


@dataclass(frozen=True)
class Threshold:
    """The condition `feature > value` if `above`, else `feature <= value`."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Features) -> pd.Series | Column:
        column = features[self.feature]
        return column > self.value if self.above else column <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more threshold conditions."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features: Features) -> pd.Series | Column:
        condition = self.thresholds[0].holds(features)
        for threshold in self.thresholds[1:]:
            condition = condition & threshold.holds(features)
        return condition

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def first_match(cases: Sequence[tuple[str, Column]]) -> Column:
    """Build a CASE expression that returns the name of the first matching condition, or null."""
    expression = when(lit(False), lit(None).cast("string"))
    for name, condition in cases:
        expression = expression.when(condition, name)
    return expression


def learn_rules(
    features: pd.DataFrame, labels: pd.Series, min_support: int = 2
) -> list[Rule]:
    """Learn rules that cover the positive examples, in the order they should be applied.

    Every third example of each class is held out for pruning, so the input should be in random
    order. Learning stops at the first rule whose precision is at most 0.5, on the holdout set or
    on all remaining examples, or that has fewer than `min_support` true positives.
    """
    rules: list[Rule] = []
    while labels.any():
        is_holdout = labels.groupby(labels).cumcount() % 3 == 2
        thresholds = _grow_rule(features[~is_holdout], labels[~is_holdout])
        if not thresholds:
            break
        rule = _prune_rule(thresholds, features[is_holdout], labels[is_holdout])
        covered = rule.holds(features)
        low_precision = (
            labels[covered].mean() <= 0.5 or labels[covered & is_holdout].mean() <= 0.5
        )
        if low_precision or labels[covered].sum() < min_support:
            break
        rules.append(rule)
        features = features[~covered]
        labels = labels[~covered]
    return rules


def _grow_rule(features: pd.DataFrame, labels: pd.Series) -> list[Threshold]:
    """Greedily add thresholds until only positive examples are covered or no split has any gain."""
    thresholds: list[Threshold] = []
    while not labels.all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(features[name], labels.to_numpy())
        ]
        if not splits:
            break
        thresholds.append(max(splits, key=lambda split: split[0])[1])
        covered = thresholds[-1].holds(features)
        features, labels = features[covered], labels[covered]
    return thresholds


def _find_best_splits(
    feature: pd.Series, labels: np.ndarray
) -> list[tuple[tuple, Threshold]]:
    """Return a feature's best (score, threshold) pair for each direction with positive gain.

    The score is the FOIL information gain, with the relative gap at the split as a tiebreaker.
    """
    values, inverse = np.unique(feature.to_numpy(), return_inverse=True)
    if len(values) < 2:
        return []
    cum_pos = np.bincount(inverse, labels).cumsum()
    cum_rows = np.bincount(inverse).cumsum()
    gaps = np.diff(values) / (np.abs(values[1:]) + np.abs(values[:-1]))
    sides = {
        False: (cum_pos[:-1], cum_rows[:-1]),
        True: (cum_pos[-1] - cum_pos[:-1], cum_rows[-1] - cum_rows[:-1]),
    }
    splits = []
    for above, (true_pos, covered) in sides.items():
        gains = true_pos * np.log2(
            np.maximum(true_pos, 1) * cum_rows[-1] / (covered * cum_pos[-1])
        )
        best = np.argmax(gains)
        if gains[best] > 0:
            threshold = Threshold(
                feature.name, above, _round_between(*values[best : best + 2])
            )
            splits.append(((gains[best], gaps[best]), threshold))
    return splits


def _round_between(low: float, high: float) -> float:
    """Return a rounded value near the midpoint of [low, high), to keep rules readable."""
    midpoint = round(float(low + high) / 2, 1 - math.floor(math.log10(high - low)))
    return midpoint if low <= midpoint < high else float(low)


def _prune_rule(
    thresholds: list[Threshold], features: pd.DataFrame, labels: pd.Series
) -> Rule:
    """Return the shortest prefix with minimal holdout error, or the full rule if no positives."""
    prefixes = [
        Rule(tuple(thresholds[: length + 1])) for length in range(len(thresholds))
    ]
    if not labels.any():
        return prefixes[-1]
    return max(prefixes, key=lambda rule: (rule.holds(features) == labels).sum())
