"""Tests for multi-page table stitching: shuffle size and handling of malformed rows."""

import random

import pytest
from pyspark.sql.functions import collect_set, lit, struct

from deedmill.operators import joins
from deedmill.operators.layout import page_chars, page_shapes
from deedmill.operators.ruled_tables import PAGE
from deedmill.plans.extracts import page_tables
from deedmill.plans.extracts.page_tables import stitch_tables
from tests.support import assert_same_rows, create_df, measure_shuffle_bytes
from tests.test_layout import char_at, create_page_objects_df, make_table_grid


@pytest.mark.parametrize(
    ("gather", "kind", "fields"),
    [(page_chars, "char", ["obj_id", "text"]), (page_shapes, "rect", ["kind"])],
)
def test_page_aggregation_shuffles_fewer_bytes_than_schema_order_baseline(
    spark, setting, tmp_path, gather, kind, fields
):
    random_choice = random.Random(0).choice
    page = [
        (
            kind,
            random_choice("abcdefgh"),
            5.3 * x,
            12.7 * y,
            5.3 * x + 4.9,
            12.7 * y + 9.1,
        )
        for y in range(50)
        for x in range(40)
    ]
    create_page_objects_df(spark, page).coalesce(1).write.parquet(f"{tmp_path}/page")
    objects_df = spark.read.parquet(f"{tmp_path}/page")
    schema_order_agg = collect_set(struct(*fields, "x0", "top", "x1", "bottom"))
    with setting("spark.sql.adaptive.enabled", "false"):
        baseline_bytes = measure_shuffle_bytes(
            objects_df.groupBy(*PAGE).agg(schema_order_agg)
        )
        assert 0 < measure_shuffle_bytes(gather(objects_df)) < 0.9 * baseline_bytes


def test_characters_far_from_main_table_are_not_shuffled(spark, setting, monkeypatch):
    def measure_stitch_shuffle_bytes(chars_per_line):
        non_table_chars = [
            char_at("x", x, y) for x in range(chars_per_line) for y in (20, 700)
        ]
        objects_df = create_page_objects_df(
            spark,
            [*make_table_grid(), char_at("a", 110, 110), *non_table_chars],
            non_table_chars,
        )
        return measure_shuffle_bytes(stitch_tables(objects_df.coalesce(1)))

    monkeypatch.setattr(page_tables, "materialize_in_small_batches", lambda df: df)
    with setting("spark.sql.adaptive.enabled", "false"):
        assert (
            0
            < measure_stitch_shuffle_bytes(500)
            < 1.1 * measure_stitch_shuffle_bytes(1)
        )


@pytest.mark.parametrize("bitmap_rows", [1, joins.BITMAP_ROWS])
def test_cell_text_is_preserved_regardless_of_table_position(
    spark, monkeypatch, bitmap_rows
):
    def make_two_cells(top, bottom):
        return [("rect", None, x, top, x + 100, bottom) for x in (100, 200)]

    def make_boundary_chars(top, bottom):
        y_by_char = {
            "a": top,
            "b": bottom - 0.5,
            "x": top - 0.5,
            "y": bottom,
            "z": float("nan"),
        }
        return [char_at(text, 150, y) for text, y in y_by_char.items()]

    monkeypatch.setattr(joins, "BITMAP_ROWS", bitmap_rows)
    spans = [(72, 144), (107.5, 145), (-500, -400), (-50, 50), (5000, 5100), (0, 1e12)]
    pages = [make_two_cells(*span) + make_boundary_chars(*span) for span in spans]
    tall_char_page = [*make_two_cells(400, 420), ("char", "c", 149, 10, 151, 810)]
    # The two cells span y=400 to y=420, but no object's midpoint is near that range.
    distant_midpoints_page = [
        ("rect", None, 0, 0, 400, 400),
        ("rect", None, 50, 420, 350, 2000),
        *(("line", None, x, 400, x, 900) for x in (100, 200, 300)),
    ]
    assert_same_rows(
        stitch_tables(
            create_page_objects_df(
                spark, *pages, tall_char_page, distant_midpoints_page
            )
        ),
        [
            (doc_id, 0, 0, col_no, 0, text)
            for doc_id, first_cell_text in enumerate(["a\nb"] * len(spans) + ["c", ""])
            for col_no, text in enumerate([first_cell_text, ""])
        ],
    )


def test_handles_nulls_duplicate_rows_repeated_ids_and_empty_pages(spark):
    chars = [char_at("a", 110, 110), char_at("b", 110, 110), char_at(None, 210, 110)]
    first_page_df = create_page_objects_df(spark, make_table_grid() + chars)
    later_page_dfs = [
        create_page_objects_df(spark, page).withColumn("page_no", lit(page_no))
        for page_no, page in enumerate(
            [make_table_grid(), chars, make_table_grid() + chars[:1] * 2], 1
        )
    ]
    # Synthetic rows that are deliberately malformed.
    malformed_rows = [
        (0, 0, len(make_table_grid()), "char", "c", 109.0, 159.0, 111.0, 161.0),
        (0, 0, None, "char", "d", 209.0, 159.0, 211.0, 161.0),
        (0, 0, 50, "char", "e", None, 109.0, 211.0, 111.0),
    ]
    objects_df = create_df(spark, "page_objects", malformed_rows)
    for page_df in (
        first_page_df,
        first_page_df,
        *later_page_dfs,
        *(first_page_df.withColumn(key, lit(None)) for key in PAGE),
    ):
        objects_df = objects_df.union(page_df)
    expected = [
        (0, 0, 0, ["ab", ""]),
        (0, 1, 0, ["c", "d"]),
        (0, 2, 1, ["", ""]),
        (0, 3, 1, ["", ""]),
        (3, 0, 3, ["aa", ""]),
        (3, 1, 3, ["", ""]),
    ]
    assert_same_rows(
        stitch_tables(objects_df),
        [
            (0, start_page, run_row_no, col_no, page_no, text)
            for start_page, run_row_no, page_no, texts in expected
            for col_no, text in enumerate(texts)
        ],
    )
    assert stitch_tables(create_page_objects_df(spark)).count() == 0
