"""Helpers for combining conditions and identifying which check a row fails."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(
    cases: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none is true."""
    case_expr = when(lit(False), default)
    for condition, label in cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that evaluates to false or null; null if all checks pass."""
    return first_matching_label(
        (~check.eqNullSafe(True), name) for name, check in checks.items()
    )
