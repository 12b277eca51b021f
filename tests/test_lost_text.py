"""Check that the lost-text audit shuffles only candidate pages, with no false negatives."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, lit

from deedmill.functions.geometry import covers_exactly
from deedmill.operators import joins
from deedmill.plans.extracts import page_text as text_jobs
from deedmill.plans.extracts.page_text import lost_text
from deedmill.workspace import SMALL_BATCH_BYTES
from tests.support import assert_same_rows, create_df, measure_shuffle_bytes, to_tuples
from tests.test_layout import char_at, create_page_objects_df, make_table_grid

SECOND_TABLE = [("rect", None, 0, 300, 50, 320), ("rect", None, 0, 320, 50, 340)]


def create_filler_chars_df(spark, num_docs, chars_per_page):
    """Create filler characters in the first `make_table_grid` cell on page 0 of each document."""
    return spark.range(num_docs * chars_per_page).selectExpr(
        f"id % {num_docs}",
        "0",
        "id + 100",
        "'char'",
        "'x'",
        "110D",
        "110D",
        "112D",
        "112D",
    )


def test_characters_on_non_candidate_pages_are_not_shuffled(
    spark, setting, monkeypatch
):
    monkeypatch.setattr(text_jobs, "materialize_in_small_batches", lambda df: df)
    pages = create_page_objects_df(
        spark,
        *[make_table_grid()] * 20,
        [*make_table_grid(), *SECOND_TABLE, char_at("a", 25, 310)],
    )
    with setting("spark.sql.adaptive.enabled", "false"):
        sparse_bytes = measure_shuffle_bytes(
            lost_text(pages.union(create_filler_chars_df(spark, 20, 1)))
        )
        dense_bytes = measure_shuffle_bytes(
            lost_text(pages.union(create_filler_chars_df(spark, 20, 1000)))
        )
    assert 0 < dense_bytes < 1.1 * sparse_bytes


def test_reports_text_in_table_gaps_or_masked_outside_main_table(spark):
    corner_missing = [
        ("rect", None, x, y, x + 50, y + 50)
        for x, y in ((100, 100), (150, 100), (100, 150))
    ]
    curves = [("curve", *shape[1:]) for shape in make_table_grid()]
    chars = [char_at("a", 120, 120), char_at("b", 170, 170), char_at("c", 25, 310)]
    layouts = [
        make_table_grid(),
        [],
        corner_missing,
        curves,
        make_table_grid([110] * 3),
        make_table_grid() + SECOND_TABLE,
    ]
    assert_same_rows(
        lost_text(
            create_page_objects_df(spark, *(shapes + chars for shapes in layouts))
        ),
        [(2, 0, 3, 1, "b"), (3, 0, 3, 2, "a\nb"), (4, 0, 3, 1, "a"), (5, 0, 3, 1, "c")],
    )


def test_handles_nulls_duplicate_rows_duplicate_ids_and_empty_pages(spark):
    shapes = make_table_grid() + SECOND_TABLE
    chars = [char_at("a", 10, 310), char_at(None, 12, 310), char_at("", 14, 310)]
    pages = create_page_objects_df(
        spark, shapes + chars, shapes, [*shapes, char_at(" ", 10, 310)]
    )
    # Synthetic rows, deliberately corrupted with a duplicate ID or a null field.
    corrupt_rows = [
        (0, 0, len(shapes), "char", "b", 19.0, 309.0, 21.0, 311.0),
        (0, 0, None, "char", "c", 29.0, 309.0, 31.0, 311.0),
        (0, 0, 50, "char", "d", None, 309.0, 41.0, 311.0),
        (0, 0, 51, None, "e", 39.0, 309.0, 41.0, 311.0),
    ]
    df = pages.union(pages).union(create_df(spark, "page_objects", corrupt_rows))
    for key in ("doc_id", "page_no"):
        df = df.union(pages.withColumn(key, lit(None)))
    assert_same_rows(lost_text(df), [(0, 0, 3, 3, "a b c")])
    assert lost_text(create_page_objects_df(spark)).count() == 0


def test_candidate_pages_are_processed_in_small_batches(spark, setting, monkeypatch):
    @arrow_udf("text string, char_count bigint")
    def report_batch_size(batch: pa.Array) -> pa.Array:
        return pa.array([{"text": str(batch.nbytes), "char_count": 1}] * len(batch))

    monkeypatch.setattr(
        text_jobs, "page_text", lambda chars, **_: report_batch_size(chars)
    )
    pages = create_page_objects_df(
        spark, *[make_table_grid() + SECOND_TABLE] * 200
    ).union(create_filler_chars_df(spark, 200, 1500))
    with setting("spark.sql.shuffle.partitions", "1"):
        batch_sizes = [
            int(size) for (size,) in to_tuples(lost_text(pages).select("lost_text"))
        ]
    assert len(batch_sizes) == 200
    assert 0.5 * SMALL_BATCH_BYTES < max(batch_sizes) < 1.5 * SMALL_BATCH_BYTES


def test_covers_exactly_rejects_gap_despite_equal_area_overlap(spark):
    def make_cell_row(*spans):
        return [{"x0": x0, "top": 0.0, "x1": x1, "bottom": 1.0} for x0, x1 in spans]

    boxes_type = "array<struct<x0: double, top: double, x1: double, bottom: double>>"
    cases = [
        make_cell_row((0, 1), (1, 4)),
        make_cell_row((0, 2), (1, 3)),
        make_cell_row((0, 1), (1 + 1e-12, 4)),
    ]
    df = create_df(
        spark,
        f"cells {boxes_type}, boxes {boxes_type}",
        [(cells, make_cell_row((0, 4))) for cells in cases],
    )
    assert to_tuples(df.select(covers_exactly(df.cells, df.boxes))) == [
        (True,),
        (False,),
        (False,),
    ]


@pytest.mark.parametrize(
    ("bitmap_rows", "at_most"), [(1, 10_000), (joins.BITMAP_ROWS, 1010)]
)
def test_bitmap_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, bitmap_rows, at_most
):
    monkeypatch.setattr(joins, "BITMAP_ROWS", bitmap_rows)
    join_keys = spark.range(0, 10_000, 10)
    filtered_rows = to_tuples(
        joins.prefilter_by_keys(spark.range(10_000), join_keys.union(join_keys), ["id"])
    )
    assert set(to_tuples(join_keys)) <= set(filtered_rows)
    assert len(filtered_rows) == len(set(filtered_rows)) <= at_most
