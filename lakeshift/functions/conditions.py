"""Helpers for conditional column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, lit, when


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def case_when(*cases: tuple[Column, Column | str | None], otherwise=None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. The first match wins."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    names = array(*(when(condition, name) for name, condition in conditions.items()))
    return array_except(names.cast("array<string>"), lit([None]))
