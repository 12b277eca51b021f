"""Ruled table detection: merge shape edges into rulings, then find the cells they enclose.

Every window and aggregation here is keyed by page, so all steps share one shuffle, and documents
with very many pages do not cause skew.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    col,
    concat_ws,
    explode,
    expr,
    lag,
    lit,
    when,
)

from deedmill.functions.batches import (
    apply_in_chunks,
    list_offsets,
    struct_lists_to_tuples,
)
from deedmill.workspace import shuffle_partitions

PAGE = ("doc_id", "page_no")

# In points: the maximum distance for snapping parallel edges, the maximum gap bridged in a ruling,
# the minimum ruling length, and how far a horizontal ruling is extended past its endpoints.
SNAP_TOLERANCE = 3
JOIN_TOLERANCE = 3
MIN_RULING_LENGTH = 3
HORIZONTAL_REACH = 3

# How many rulings a task holds as Python objects at once, together with their cells.
RULINGS_PER_CHUNK = 5_000

# A ruling is (position, extended start, extended end); a cell is (top, x0, bottom, x1).
_Ruling = tuple[float, float, float]
_Cell = tuple[float, float, float, float]


@dataclass(frozen=True)
class RulingProfile:
    """Which shapes count as rulings, and how far vertical rulings extend past their endpoints."""

    name: str
    kinds: tuple[str, ...]
    vertical_reach: float


# MASK is lenient and excludes regions from free text; GRID is strict and selects tables to extract.
MASK = RulingProfile("mask", ("line", "rect", "curve"), vertical_reach=10)
GRID = RulingProfile("grid", ("line", "rect"), vertical_reach=3)


def shape_edges(shapes: DataFrame, profiles: Sequence[RulingProfile]) -> DataFrame:
    """Explode each page's array of `shapes` into their bounding box edges.

    Profiles that match the same shapes on a page share its edges; `profiles` lists their names.
    """
    kinds_by_profile = {
        profile.name: array_intersect(lit(list(profile.kinds)), "shapes.kind")
        for profile in profiles
    }
    matching_profiles = (
        when(kinds == col("kinds"), name) for name, kinds in kinds_by_profile.items()
    )
    return (
        shapes.withColumn(
            "kinds", explode(array_distinct(array(*kinds_by_profile.values())))
        )
        .select(
            *PAGE,
            concat_ws(",", *matching_profiles).alias("profiles"),
            "kinds",
            "shapes",
        )
        # Shapes are small but expensive to process, so partitions must not be coalesced by size.
        .repartition(shuffle_partitions(shapes.sparkSession), *PAGE, "profiles")
        .selectExpr(*PAGE, "profiles", "kinds", "inline(shapes)")
        .filter("array_contains(kinds, kind)")
        .selectExpr(
            *PAGE,
            "profiles",
            """stack(4, 'h', top, x0, x1,
                        'h', nullif(bottom, top), x0, x1,
                        'v', x0, top, bottom,
                        'v', nullif(x1, x0), top, bottom)
               AS (orientation, position, span_start, span_end)""",
        )
        .filter("position IS NOT NULL AND span_end > span_start")
    )


def find_rulings(shapes: DataFrame, profiles: Sequence[RulingProfile]) -> DataFrame:
    """Snap nearly collinear edges to one `position` and merge touching edges into rulings."""
    partition_keys = (*PAGE, "profiles", "orientation")
    position_window = Window.partitionBy(*partition_keys).orderBy(
        "position", "span_start", "span_end"
    )
    banded = (
        shape_edges(shapes, profiles)
        .withColumn("step", col("position") - lag("position").over(position_window))
        .withColumn("band", _running_count(f"step > {SNAP_TOLERANCE}", position_window))
    )

    span_window = Window.partitionBy(*partition_keys, "band").orderBy(
        "span_start", "span_end", "position"
    )
    full_frame = span_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_frame = span_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        banded.withColumns(
            {
                "snapped": expr("avg(if(step = 0, NULL, position))").over(full_frame),
                "gap": col("span_start") - F.max("span_end").over(preceding_frame),
            }
        )
        .withColumn("piece", _running_count(f"gap > {JOIN_TOLERANCE}", span_window))
        .groupBy(*partition_keys, "snapped", "piece")
        .agg(
            F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")
        )
        .filter(f"span_end - span_start >= {MIN_RULING_LENGTH}")
        .selectExpr(
            *PAGE,
            "profiles",
            "explode(split(profiles, ',')) AS profile",
            "orientation",
            "snapped AS position",
            "span_start",
            "span_end",
        )
    )


def find_tables(shapes: DataFrame, profiles: Sequence[RulingProfile]) -> DataFrame:
    """Return the array of `tables` for each `profile` and page that has rulings.

    A table is a sorted array of cell bounding boxes. Tables are ordered by their first cell.
    """
    extension = when(col("orientation") == "h", HORIZONTAL_REACH)
    for profile in profiles:
        extension = extension.when(
            col("profile") == profile.name, profile.vertical_reach
        )
    rulings_sql = "collect_list(struct(position, span_start - reach, span_end + reach))"
    return (
        find_rulings(shapes, profiles)
        .withColumn("reach", extension)
        .groupBy(*PAGE, "profiles", "profile")
        .agg(
            expr(f"{rulings_sql} FILTER (WHERE orientation = 'h') AS horizontals"),
            expr(f"{rulings_sql} FILTER (WHERE orientation = 'v') AS verticals"),
        )
        .select(
            *PAGE, "profile", _detect_tables("horizontals", "verticals").alias("tables")
        )
    )


def _running_count(condition: str, window: WindowSpec) -> Column:
    return expr(f"count_if({condition})").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _detect_tables(horizontals_col: str, verticals_col: str) -> Column:
    def process_chunk(horizontals: pa.Array, verticals: pa.Array) -> pa.Array:
        pages = zip(
            struct_lists_to_tuples(horizontals),
            struct_lists_to_tuples(verticals),
            strict=True,
        )
        cell_type = pa.struct(
            dict.fromkeys(("top", "x0", "bottom", "x1"), pa.float64())
        )
        return pa.array(
            [_group_connected_cells(_find_cells(*page)) for page in pages],
            pa.list_(pa.list_(cell_type)),
        )

    @arrow_udf(
        "array<array<struct<top: double, x0: double, bottom: double, x1: double>>>"
    )
    def detect_tables(horizontals: pa.Array, verticals: pa.Array) -> pa.Array:
        sizes = np.diff(list_offsets(horizontals) + list_offsets(verticals))
        return apply_in_chunks(
            process_chunk, [horizontals, verticals], sizes, RULINGS_PER_CHUNK
        )

    # Marked nondeterministic so that a filter on the tables does not evaluate the UDF twice.
    return detect_tables.asNondeterministic()(horizontals_col, verticals_col)


def _find_cells(
    horizontals: list[_Ruling], verticals: list[_Ruling]
) -> Iterator[_Cell]:
    """Yield the smallest ruled rectangle to the lower right of each intersection on a page.

    An intersection below and one to the right complete a rectangle when their rulings intersect.
    """
    bottom_extents = defaultdict(dict)
    right_extents = defaultdict(dict)
    verticals = sorted(verticals)
    positions = [x for x, _, _ in verticals]
    for y, left, right in sorted(horizontals):
        verticals_in_span = verticals[
            bisect_left(positions, left) : bisect_right(positions, right)
        ]
        for x, top, bottom in verticals_in_span:
            if top <= y <= bottom:
                bottom_extents[y][x], right_extents[x][y] = bottom, right
    intersection_ys = {x: list(column) for x, column in right_extents.items()}
    for y, row in bottom_extents.items():
        intersection_xs = list(row)
        for x in row:
            column = right_extents[x]
            candidates = (
                (y, x, y1, x1)
                for y1 in _values_in_range(intersection_ys[x], y, row[x])
                for x1 in _values_in_range(
                    intersection_xs, x, min(column[y], column[y1])
                )
                if y1 <= row[x1]
            )
            if x < intersection_xs[-1] and (cell := next(candidates, None)):
                yield cell


def _values_in_range(
    sorted_values: list[float], start: float, end: float
) -> Iterator[float]:
    """Return the values between `start` (exclusive) and `end` (inclusive)."""
    indices = range(
        bisect_right(sorted_values, start), bisect_right(sorted_values, end)
    )
    return map(sorted_values.__getitem__, indices)


def _group_connected_cells(cells: Iterable[_Cell]) -> list[list[_Cell]]:
    """Group cells into connected components by shared corners, and drop isolated cells."""
    cells = list(cells)
    cells_by_corner = defaultdict(list)
    for cell in cells:
        for corner in product(cell[0::2], cell[1::2]):
            cells_by_corner[corner].append(cell)
    tables, seen = [], set()
    for start_cell in cells:
        table, stack = [], [start_cell]
        while stack:
            if (cell := stack.pop()) not in seen:
                seen.add(cell)
                table.append(cell)
                for corner in product(cell[0::2], cell[1::2]):
                    stack += cells_by_corner.pop(corner, ())
        if len(table) > 1:
            tables.append(sorted(table))
    return tables
