"""Page layout extraction: combine each page's characters with its detected tables.

A page is the unit of work. Its objects are collected into arrays, whose size is bounded by the
physical page size; objects are deduplicated before the shuffle.

In those arrays, `top` is adjacent to `bottom` and `x0` to `x1`. Objects in a line share the first
pair and objects in a column the second, so shuffle compression encodes each pair as one repeat.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from deedmill.functions.arrays import pairs_to_map
from deedmill.functions.geometry import main_table, table_boxes, table_grid
from deedmill.functions.page_text import box_texts, page_text
from deedmill.operators.joins import prefilter_by_keys
from deedmill.operators.ruled_tables import PAGE, RulingProfile, find_tables
from deedmill.workspace import materialize_in_small_batches

# Pages are bucketed into half-inch horizontal strips. The first and last strips are open-ended.
STRIP_HEIGHT = 36
LAST_STRIP = 63


def select_pages(objects: DataFrame, page_numbers: Sequence[int] = (0,)) -> DataFrame:
    return objects.filter(col("page_no").isin(*page_numbers))


def prefilter_by_table_strips(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Drop objects that cannot be in any of their page's `cells`, without shuffling them.

    An object is kept if its midpoint is in a strip overlapping a table. False positives may remain.
    """

    def strip_index(y: Column) -> Column:
        return floor(least(greatest(y / STRIP_HEIGHT, lit(0)), lit(LAST_STRIP)))

    table_strips = sequence(
        strip_index(array_min("cells.top")), strip_index(array_max("cells.bottom"))
    )
    strip_keys = tables.select(*PAGE, explode(table_strips).alias("_strip"))
    bucketed = objects.withColumn(
        "_strip", strip_index((col("top") + col("bottom")) / 2)
    )
    return prefilter_by_keys(bucketed, strip_keys, PAGE, section="_strip").drop(
        "_strip"
    )


def page_chars(objects: DataFrame) -> DataFrame:
    """Return one row per page that has any object, with its array of `chars`."""
    return objects.groupBy(*PAGE).agg(
        expr("""collect_set(struct(obj_id, text, top, bottom, x0, x1))
               FILTER (WHERE kind = 'char' AND text IS NOT NULL) AS chars""")
    )


def page_shapes(objects: DataFrame) -> DataFrame:
    """Return one row per page that has a shape, with its array of `shapes`."""
    shapes = collect_set(struct("kind", "x0", "x1", "top", "bottom"))
    return objects.filter("kind != 'char'").groupBy(*PAGE).agg(shapes.alias("shapes"))


def with_tables(
    pages: DataFrame,
    shapes: DataFrame,
    profiles: Sequence[RulingProfile],
    read_if: Column | None = None,
) -> DataFrame:
    """Add one column per profile, named after it, with the page's possibly empty array of tables.

    If `read_if`, a predicate on those arrays, is given, only pages with rulings are returned. Pages
    that fail it have no tables and usually null contents, which avoids shuffling those contents.
    """
    by_profile = expr(
        "map_from_entries(collect_list(struct(profile, tables))) AS _tables"
    )
    detected = find_tables(shapes, profiles).groupBy(*PAGE).agg(by_profile)
    tables = {
        profile.name: coalesce(col("_tables")[profile.name], array())
        for profile in profiles
    }
    if read_if is None:
        joined = pages.join(detected, list(PAGE), "left")
    else:
        matching_tables = when(read_if, col("_tables")).alias("_tables")
        detected = materialize_in_small_batches(
            detected.withColumns(tables).select(*PAGE, matching_tables)
        )
        # Spark pushes this key filter below the aggregation that builds the pages.
        filtered_pages = prefilter_by_keys(
            pages, detected.filter("_tables IS NOT NULL"), PAGE
        )
        # Force a sort-merge join: pages compress so well that Spark might broadcast them.
        joined = detected.join(filtered_pages.hint("merge"), list(PAGE), "left")
    return joined.withColumns(tables).drop("_tables")


def page_layouts(
    objects: DataFrame, profiles: Sequence[RulingProfile], read_if: Column | None = None
) -> DataFrame:
    """Return one row per page with its `chars` and its tables for each profile.

    `read_if` is a predicate on the tables that selects which pages need `chars`; see `with_tables`.
    """
    return with_tables(page_chars(objects), page_shapes(objects), profiles, read_if)


def text_outside_tables(profile: RulingProfile, runs: bool = False) -> Column:
    """Return the text of the `chars` outside the bounding boxes of a profile's tables."""
    return page_text("chars", outside=table_boxes(profile.name), runs=runs)["text"]


def with_grid(tables: DataFrame, runs: bool = False) -> DataFrame:
    """Add `texts`, indexed by row and column, from a page's `chars` and one table's `cells`."""
    with_texts = tables.withColumn("texts", box_texts("chars", "cells", runs))
    return with_texts.withColumn("texts", table_grid("cells", "texts"))


def with_key_values(
    pages: DataFrame, profile: RulingProfile, runs: bool = False
) -> DataFrame:
    """Add `table_dict`, mapping the first column of each page's main table to the second.

    It is null when `error` is `no_table` or `short_row` (a single-column table).
    """
    error = expr("""CASE WHEN cells IS NULL THEN 'no_table'
                WHEN array_min(cells.x0) = array_max(cells.x0) THEN 'short_row' END""")
    table_dict = when(error.isNull(), pairs_to_map(col("texts")))
    return (
        with_grid(pages.withColumn("cells", main_table(profile.name)), runs)
        .withColumns({"table_dict": table_dict, "error": error})
        .drop("cells", "texts")
    )
