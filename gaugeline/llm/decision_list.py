"""Decision lists, learned by sequential covering with reduced-error pruning (Cohen 1995)."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray] | Mapping[str, Column]

# Stop after this many consecutive random splits fail to produce an acceptable rule.
_ATTEMPTS = 5


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays, or build the equivalent Spark expression."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the rule on NumPy arrays, or build the equivalent Spark expression."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` that returns the text of the first matching rule, or null."""
    expression = when(lit(False), "")
    for rule in rules:
        expression = expression.when(rule.holds(features), str(rule))
    return expression


def learn_rules(
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    min_precision: float,
    min_support: int,
    max_conditions: int,
    seed: int,
) -> list[Rule]:
    """Learn an ordered list of rules that match the examples where ``target`` is true.

    Each iteration uses the examples not covered by an earlier rule. One candidate per feature is
    grown on two thirds of them and pruned on the remaining third. The most precise candidate is
    accepted if it covers at least ``min_support`` positives and reaches ``min_precision``. Each
    condition counts as an extra false positive, which favours short rules with high coverage.
    """
    rng = np.random.default_rng(seed)
    rules, uncovered, failures = [], np.ones(len(target), bool), 0

    def score_rule(rule: Rule) -> float:
        labels = target[rule.holds(features) & uncovered]
        positives = labels.sum()
        return (
            positives / (len(labels) + len(rule.conditions))
            if positives >= min_support
            else 0
        )

    while failures < _ATTEMPTS and (target & uncovered).sum() >= min_support:
        grow_mask = rng.random(len(target)) < 2 / 3
        grown = (
            _grow_rule(name, features, target, uncovered & grow_mask)
            for name in features
        )
        pruned = (
            _prune_rule(
                list(islice(conditions, max_conditions)),
                features,
                target,
                uncovered & ~grow_mask,
            )
            for conditions in grown
        )
        best_rule = max(filter(None, pruned), key=score_rule, default=None)
        failures += 1
        if best_rule and score_rule(best_rule) >= min_precision:
            rules.append(best_rule)
            uncovered, failures = uncovered & ~best_rule.holds(features), 0
    return rules


def _grow_rule(
    first_feature: str,
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    covered: np.ndarray,
) -> Iterator[Condition]:
    """Greedily yield conditions until only positives are covered or no split has a positive gain.

    The first condition uses ``first_feature``; later ones may use any feature.
    """
    feature_names = [first_feature]
    while 0 < target[covered].sum() < covered.sum():
        splits = (
            _best_split(name, above, features[name][covered], target[covered])
            for name in feature_names
            for above in (True, False)
        )
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            return
        yield condition
        feature_names, covered = list(features), covered & condition.holds(features)


def _best_split(
    feature: str, above: bool, values: np.ndarray, target: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL information gain on one feature and the condition that gives it."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(target[order])
    split_indices = np.flatnonzero(np.diff(values))
    if not len(split_indices):
        return 0, None
    positives = cum_positives[split_indices]
    n_covered = split_indices + 1
    if above:
        positives = cum_positives[-1] - positives
        n_covered = len(values) - n_covered
    gains = positives * np.log2(np.maximum(positives, 1) / n_covered / target.mean())
    index = split_indices[gains.argmax()]
    return gains.max(), Condition(
        feature, above, _round_between(values[index], values[index + 1])
    )


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of the interval."""
    middle = (low + high) / 2
    candidates = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in candidates if abs(x - middle) < (high - low) / 4), float(low)
    )


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    holdout_mask: np.ndarray,
) -> Rule | None:
    """Return a rule from the shortest prefix of ``conditions`` with the best holdout score.

    Returns ``None`` if no prefix covers more positives than negatives in the holdout set.
    """
    best_rule, best_score = None, 0.0
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        labels = target[rule.holds(features) & holdout_mask]
        score = (2 * labels.sum() - len(labels)) / (len(labels) + 2)
        if score > best_score:
            best_rule, best_score = rule, score
    return best_rule
