"""Tests for tolerances and boundary conditions in table detection and text assembly."""

from deedmill.functions.geometry import table_boxes
from deedmill.operators.layout import page_layouts, text_outside_tables, with_key_values
from deedmill.operators.ruled_tables import GRID, MASK
from deedmill.plans.extracts.page_text import extract_text_lines
from tests.support import create_df, to_tuples


def create_page_objects_df(spark, *pages):
    rows = [
        (doc_id, 0, obj_id, kind, text, *map(float, bbox))
        for doc_id, page in enumerate(pages)
        for obj_id, (kind, text, *bbox) in enumerate(page)
    ]
    return create_df(spark, "page_objects", rows)


def make_table_grid(vertical_tops=(100, 100, 100)):
    """Build a 2x2 grid from (100, 100) to (300, 200). Vertical lines start at `vertical_tops`."""
    vertical_lines = [
        ("line", None, x, y, x, 200)
        for x, y in zip((100, 200, 300), vertical_tops, strict=True)
    ]
    return vertical_lines + [("line", None, 100, y, 300, y) for y in (100, 150, 200)]


def char_at(text, x, y):
    return "char", text, x - 1, y - 1, x + 1, y + 1


def test_profiles_differ_in_tolerance_for_short_vertical_lines(spark):
    pages = create_page_objects_df(
        spark,
        make_table_grid(),
        make_table_grid([110] * 3),
        make_table_grid([111] * 3),
        make_table_grid([100, 150, 100]),
    )
    layouts = page_layouts(pages, [MASK, GRID])
    cell_counts = layouts.selectExpr("doc_id", "size(mask[0])", "size(grid[0])")
    assert sorted(to_tuples(cell_counts)) == [
        (0, 4, 4),
        (1, 4, 2),
        (2, 2, 2),
        (3, 3, 3),
    ]
    bbox = layouts.filter("doc_id = 2").select(table_boxes("mask")[0]).first()[0]
    assert tuple(bbox) == (100, 150, 300, 200)


def test_table_bounds_include_only_left_and_top_edges(spark):
    inside = [char_at("a", 150, 150), char_at("b", 100, 150), char_at("c", 150, 100)]
    outside = [char_at("d", 99.5, 150), char_at("e", 300, 150), char_at("f", 150, 200)]
    layouts = page_layouts(
        create_page_objects_df(
            spark, make_table_grid() + inside + outside, inside, make_table_grid()
        ),
        [MASK],
    )
    texts = layouts.select("doc_id", text_outside_tables(MASK))
    assert sorted(to_tuples(texts)) == [(0, "d e\nf"), (1, "c\nb a"), (2, "")]


def test_key_value_map_handles_merged_and_blank_cells(spark):
    merged_top_row = make_table_grid([100, 150, 100]) + [
        char_at("a", 250, 120),
        char_at("b", 250, 170),
    ]
    one_column = [("rect", None, 0, 0, 50, 20), ("rect", None, 0, 20, 50, 40)]
    layouts = page_layouts(
        create_page_objects_df(spark, merged_top_row, one_column, one_column[:1]),
        [GRID],
    )
    key_values = (
        with_key_values(layouts, GRID).orderBy("doc_id").select("table_dict", "error")
    )
    assert [tuple(row) for row in key_values.collect()] == [
        ({"a": None, "": "b"}, None),
        (None, "short_row"),
        (None, "no_table"),
    ]


def test_large_table_is_extracted_without_truncation(spark):
    row_count = 20_000
    keys = [chr(0x4E00 + n) for n in range(20_000)]
    page = [("line", None, x, 0, x, 10 * row_count) for x in (0, 50, 100)]
    page += [("line", None, 0, 10 * n, 100, 10 * n) for n in range(row_count + 1)]
    page += [char_at(key, 25, 10 * n + 5) for n, key in enumerate(keys)]
    page += [char_at(str(n % 10), 75, 10 * n + 5) for n in range(row_count)]
    key_values = with_key_values(
        page_layouts(create_page_objects_df(spark, page), [GRID]), GRID
    )
    assert key_values.select("table_dict").first()[0] == {
        key: str(n % 10) for n, key in enumerate(keys)
    }


def test_gaps_of_exactly_three_points_do_not_split_words_or_lines(spark):
    page = [
        char_at("a", 0, 0),
        char_at("b", 5, 3),
        char_at("c", 10.5, 6),
        char_at("d", 0, 9.5),
    ]
    lines = extract_text_lines(
        create_page_objects_df(spark, page + [char_at(" ", 0, 50)])
    )
    assert sorted(to_tuples(lines)) == [(0, 0, 0, "ab c", 2), (0, 0, 1, "d", 1)]
