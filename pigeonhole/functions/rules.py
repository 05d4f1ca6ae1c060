"""Classification of rows by ordered rules."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_match(
    rules: Mapping[str | int, Column], default: str | int | None = None
) -> Column:
    """Return the label of the first matching rule. A rule that evaluates to null does not match."""
    (label, condition), *remaining_rules = rules.items()
    result = F.when(condition, label)
    for label, condition in remaining_rules:
        result = result.when(condition, label)
    return result.otherwise(default)


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules, in alphabetical order."""
    return F.array_compact(
        F.array(*(F.when(rules[label], label) for label in sorted(rules)))
    )


def cohort_slot(row_id: Column | str, weights: Sequence[int]) -> Column:
    """Map an id to a non-negative slot modulo `sum(weights)`, independently of other rows."""
    if not weights or min(weights) <= 0:
        raise ValueError("cohort weights must be positive")
    return F.pmod(row_id, F.lit(sum(weights))).cast("int")


def cohort(slot: Column, weights: Sequence[int]) -> Column:
    """Map a slot to its 1-based cohort. Each weight is a cohort's number of consecutive slots."""
    return first_match(
        {number: slot < end for number, end in enumerate(accumulate(weights), 1)}
    )
