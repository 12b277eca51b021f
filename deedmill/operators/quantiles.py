"""Exact quantiles for groups of any size.

Spark's built-in exact percentile holds all of a group's values in one task's memory. This module
counts each distinct value first, then accumulates the counts in a window that splits large groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from deedmill.operators.ordering import group_sum, running_sum, with_window_measures
from deedmill.workspace import materialize


def ranked_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct non-null `value`s, to be aggregated with the functions below.

    `at_or_below` is the cumulative count through this value, and `value_count` is the group total.
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, col(value_col).alias("value"))
        .count()
    )
    return with_window_measures(
        materialize(counts),
        keys,
        ["value"],
        at_or_below=running_sum("count"),
        value_count=group_sum("count"),
    )


def percentile(percent: int) -> Column:
    """Return the smallest value with at least `percent` percent of the values at or below it."""
    return expr(
        f"min(value) FILTER (WHERE at_or_below * 100 >= value_count * {percent})"
    )


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper = expr("min(value) FILTER (WHERE at_or_below * 2 > value_count)")
    return (percentile(50) + upper) / 2
