"""Column expressions for bounding boxes and tables on a page.

A box is a struct with `x0`, `top`, `x1` and `bottom`, in points from the page's top left corner.
A table is an array of cell boxes, sorted by `top`, then `x0`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    expr,
    flatten,
    get,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from deedmill.functions.arrays import let


def table_boxes(tables_col: str) -> Column:
    """Return the bounding box of each table."""
    return expr(f"""transform({tables_col}, t -> struct(
            array_min(t.x0) AS x0, array_min(t.top) AS top,
            array_max(t.x1) AS x1, array_max(t.bottom) AS bottom))""")


def main_table(tables_col: str) -> Column:
    """Return the table with the most cells (the first on a tie), or null if there are no tables."""
    return expr(
        f"aggregate({tables_col}, get({tables_col}, 0), (best, t) -> if(size(t) > size(best), t, best))"
    )


def covers_exactly(cells: Column, boxes: Column) -> Column:
    """Check that every point lies in as many `cells` as `boxes`, with no gaps or overhangs.

    This holds if and only if the signed corners cancel out. A cell's top left and bottom right
    corners count as positive and its other two as negative; the signs are reversed for a box.
    Unlike summing areas, this has no floating-point rounding error.
    """

    def collect_corners(positive: Column, negative: Column) -> Column:
        def get_points(rects: Column, x_field: str, y_field: str) -> Column:
            return transform(rects, lambda box: array(box[x_field], box[y_field]))

        main_diagonal = get_points(positive, "x0", "top"), get_points(
            positive, "x1", "bottom"
        )
        anti_diagonal = get_points(negative, "x0", "bottom"), get_points(
            negative, "x1", "top"
        )
        return sort_array(concat(*main_diagonal, *anti_diagonal))

    return collect_corners(cells, boxes) == collect_corners(boxes, cells)


def table_grid(table_col: str, texts_col: str) -> Column:
    """Arrange cell texts in a grid, with nulls in the extra positions spanned by merged cells.

    The cells are sorted together with a null placeholder for every grid position. Each placeholder
    sorts just before the cell that starts there, if any, which avoids scanning the table for each
    row or position.
    """

    def make_entry(top: Column, left: Column, text: Column) -> Column:
        return struct(top.alias("top"), left.alias("left"), text.alias("text"))

    def fill_placeholders(entries: Column) -> Column:
        text_pairs = transform(
            entries, lambda entry, i: array(entry["text"], get(entries, i + 1)["text"])
        )
        return transform(
            F.filter(text_pairs, lambda pair: pair[0].isNull()), lambda pair: pair[1]
        )

    def build_grid(lefts: Column) -> Column:
        tops = array_distinct(f"{table_col}.top")
        width = size(lefts)
        null_text = expr("string(NULL)")
        placeholders = transform(
            tops,
            lambda top: transform(lefts, lambda x0: make_entry(top, x0, null_text)),
        )
        cells = zip_with(
            table_col,
            texts_col,
            lambda cell, text: make_entry(cell["top"], cell["x0"], text),
        )
        return let(
            let(sort_array(concat(flatten(placeholders), cells)), fill_placeholders),
            lambda flat_grid: transform(
                tops, lambda _, row: F.slice(flat_grid, row * width + 1, width)
            ),
        )

    return let(sort_array(array_distinct(f"{table_col}.x0")), build_grid)
