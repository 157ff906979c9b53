"""Arithmetic on counts and sizes."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nullif

from lakeshift.functions.conditions import null_as_false


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond 2**53. Return null for a zero divisor."""
    return call_function("div", dividend, nullif(lit(divisor), lit(0)))


def exceeds_limit(value: Column, limit: int) -> Column:
    """Check whether the value exceeds the limit. False for null; a limit <= 0 disables the check."""
    return null_as_false(value > limit) if limit > 0 else lit(False)
