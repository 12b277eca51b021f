"""Window functions that stay parallel under heavy key skew.

A regular window sends all rows of a key to one task, and an unpartitioned window sends the whole
table. This module range-partitions rows by key and sort order into roughly equal chunks, using
sampled boundaries. The window runs within each chunk, and the contribution from the rest of the
group comes from a summary with at most two rows per chunk. Sampling affects only the balance of
the chunks, never the result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    last,
    left,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, NumericType, StringType

from deedmill.operators.joins import is_broadcastable
from deedmill.workspace import materialize, shuffle_partitions

MAX_CHUNKS = 32_768
MIN_CHUNK_ROWS = 10_000
SAMPLES_PER_CHUNK = 32
BOUNDARY_CHARS = 128

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Measure:
    """A window function split into a chunk-local result and a carry-over from other chunks."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column | str) -> Measure:
    """Return the value from the group's previous row, or null for its first row."""
    return _offset_measure(value, F.lag, max_by)


def lead(value: Column | str) -> Measure:
    """Return the value from the group's next row, or null for its last row."""
    return _offset_measure(value, F.lead, min_by)


def running_sum(value: Column | str) -> Measure:
    """Sum a non-null value from the group's first row through the current row."""
    return Measure(
        inside=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=F.sum(value),
        carried=lambda total, chunk_window: F.sum(total).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local, carried: local + coalesce(carried, lit(0)),
    )


def group_sum(value: Column | str) -> Measure:
    """Sum a non-null value over the whole group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Measure(
        inside=lambda window: F.sum(value).over(window.rowsBetween(*full_frame)),
        summary=F.sum(value),
        carried=lambda total, chunk_window: F.sum(total).over(
            chunk_window.rowsBetween(*full_frame)
        ),
        combine=lambda local, carried: coalesce(carried, local),
    )


def last_non_null(value: Column) -> Measure:
    """Return the last non-null value from the group's first row through the current row."""
    return Measure(
        inside=lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=max_by(value, when(value.isNotNull(), col("_position"))),
        carried=lambda last_value, chunk_window: last(
            last_value, ignorenulls=True
        ).over(chunk_window.rowsBetween(Window.unboundedPreceding, -1)),
        combine=coalesce,
    )


def row_number() -> Measure:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_size() -> Measure:
    return group_sum(lit(1))


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted ascending by `order_by`.

    `order_by` must be unique within each group. `df` is read several times, so materialize it
    first unless it is cheap to compute.
    """
    key_hash = xxhash64(*keys)
    chunked, boundary_keys = _with_chunks(df, key_hash, order_by)
    window = Window.partitionBy("_chunk", *keys).orderBy(*order_by)
    local_results = (
        chunked.drop("_position")
        .repartitionById(len(boundary_keys) + 1, "_chunk")
        .withColumns(
            {
                f"_inside_{name}": measure.inside(window)
                for name, measure in measures.items()
            }
        )
    )
    carried = _chunk_offsets(
        chunked.filter(key_hash.isin(set(boundary_keys))), keys, measures
    )
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `_of_{key}`" for key in ("_chunk", *keys))
    )
    return local_results.join(
        _broadcast_if_small(carried), join_condition, "left"
    ).select(
        *df.columns,
        *(
            measure.combine(col(f"_inside_{name}"), col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def with_ordinal(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers from `start`, ascending by `order_by`.

    As with `with_window_measures`, `df` is read several times.
    """
    chunked, boundary_keys = _with_chunks(df, lit(0), order_by)
    sizes = dict(chunked.groupBy("_chunk").count().collect())
    offsets = accumulate(
        (sizes.get(chunk, 0) for chunk in range(len(boundary_keys))), initial=start - 1
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[col("_chunk")]
    local_row_number = row_number().inside(
        Window.partitionBy("_chunk").orderBy(*order_by)
    )
    partitioned = chunked.drop("_position").repartitionById(
        len(boundary_keys) + 1, "_chunk"
    )
    return partitioned.select(
        (offset + local_row_number).alias(output_col), *df.columns
    )


def _with_chunks(
    df: DataFrame, key_hash: Column, order_by: Sequence[Column | str]
) -> tuple[DataFrame, list[int]]:
    """Add `_position` and `_chunk` columns, and also return the key hash of each boundary."""
    sort_cols = (
        col(column) if isinstance(column, str) else column for column in order_by
    )
    fields = (column.alias(f"by{i}") for i, column in enumerate(sort_cols))
    with_position = df.withColumn("_position", struct(key_hash.alias("key"), *fields))
    boundaries, boundary_keys = _compute_boundaries(with_position.select("_position"))
    chunk_id = _search_boundaries(col("_position"), boundaries, len(boundary_keys))
    return with_position.withColumn("_chunk", chunk_id), boundary_keys


def _broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Broadcast the chunk summary if it is small enough.

    Only groups at a chunk boundary are summarized, so there are at most 2 * MAX_CHUNKS rows. That
    bounds the size of a numeric summary; one with strings or arrays has to be measured.
    """
    if all(isinstance(field.dataType, NumericType) for field in summary.schema):
        return broadcast(summary)
    materialized = materialize(summary)
    return broadcast(materialized) if is_broadcastable(materialized) else materialized


def _offset_measure(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> Measure:
    # Wrap the value in a struct to distinguish a null in the adjacent row from no adjacent row.
    wrapped = struct((col(value) if isinstance(value, str) else value).alias("value"))
    return Measure(
        inside=lambda window: offset_fn(wrapped).over(window),
        summary=boundary_agg(wrapped, "_position"),
        carried=lambda boundary_value, chunk_window: offset_fn(boundary_value).over(
            chunk_window
        ),
        combine=lambda local, carried: coalesce(local, carried)["value"],
    )


def _compute_boundaries(positions: DataFrame) -> tuple[Column, list[int]]:
    """Return fewer than MAX_CHUNKS sorted boundaries as a constant array, and their key hashes."""
    spark = positions.sparkSession
    row_count = positions.count()
    target_chunks = max(
        spark.sparkContext.defaultParallelism, row_count // MIN_CHUNK_ROWS
    )
    chunk_count = min(target_chunks, shuffle_partitions(spark), MAX_CHUNKS)
    sample_size = chunk_count * SAMPLES_PER_CHUNK
    # Any value is a valid boundary, so long strings can be truncated to a prefix.
    truncated = col("_position")
    for field in positions.schema[0].dataType:
        if isinstance(field.dataType, StringType):
            prefix = left(col("_position")[field.name], lit(BOUNDARY_CHARS))
            truncated = truncated.withField(field.name, prefix)
    sample = positions.sample(sample_size / max(row_count, sample_size), seed=0)
    evenly_spaced = expr(
        f"filter(sample, (_, n) -> n > 0 AND n % ceil(size(sample) / {chunk_count}) = 0)"
    )
    boundaries_json = (
        sample.agg(sort_array(collect_list(truncated)).alias("sample"))
        .select(to_json(evenly_spaced, _JSON_OPTIONS))
        .first()[0]
    )
    boundaries = from_json(
        lit(boundaries_json), ArrayType(positions.schema[0].dataType), _JSON_OPTIONS
    )
    return sort_array(boundaries), [
        boundary["key"] for boundary in json.loads(boundaries_json)
    ]


def _search_boundaries(
    position: Column, boundaries: Column, boundary_count: int
) -> Column:
    """Count the boundaries at or before `position` using binary search."""
    strides = lit([1 << bit for bit in range(boundary_count.bit_length(), -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            try_element_at(boundaries, acc + stride) <= position, acc + stride
        ).otherwise(acc),
    )


def _chunk_offsets(
    split_groups: DataFrame, keys: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    """For each chunk of a split group, compute the carry-over from the group's other chunks."""
    summary = split_groups.groupBy(
        col("_position.key").alias("_key"), "_chunk", *keys
    ).agg(
        *(
            measure.summary.alias(f"_summary_{name}")
            for name, measure in measures.items()
        )
    )
    chunk_window = Window.partitionBy("_key", *keys).orderBy("_chunk")
    return summary.select(
        *(col(key).alias(f"_of_{key}") for key in ("_chunk", *keys)),
        *(
            measure.carried(col(f"_summary_{name}"), chunk_window).alias(
                f"_carried_{name}"
            )
            for name, measure in measures.items()
        ),
    )
