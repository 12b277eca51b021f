"""Helpers for building array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    get,
    map_from_arrays,
    sort_array,
    struct,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it for reuse in `body`.

    Spark does not eliminate common subexpressions inside lambdas, so an expression repeated there
    would be recomputed for every element.
    """
    return transform(array(value), body)[0]


def pairs_to_map(pairs: Column) -> Column:
    """Convert an array of `[key, value]` arrays to a map.

    Null keys are dropped. For duplicate keys, the last value is kept even if it is null.
    """
    indexed_entries = transform(
        pairs,
        lambda pair, i: struct(
            get(pair, 0).alias("key"), i.alias("n"), get(pair, 1).alias("value")
        ),
    )

    def deduplicate_keys(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: entry["key"].isNotNull()
            & ~entry["key"].eqNullSafe(get(sorted_entries, i + 1)["key"]),
        )

    unique_entries = array_sort(
        let(sort_array(indexed_entries), deduplicate_keys), lambda a, b: a["n"] - b["n"]
    )
    return let(
        unique_entries,
        lambda entries: map_from_arrays(entries["key"], entries["value"]),
    )
