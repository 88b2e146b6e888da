"""General-purpose helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    lit,
    sort_array,
    transform,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once per row, however often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def empty_string_array() -> Column:
    """Return an empty ``array<string>``."""
    return array().cast("array<string>")


def sorted_distinct(values: Column | str) -> Column:
    """Return the distinct non-null elements of an array in ascending order."""
    return sort_array(array_except(values, array(lit(None))))


def sum_or_zero(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(values), lit(0))
