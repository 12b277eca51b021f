"""Extract ruling lines, cells and key/value pairs from ruled tables on decoded pages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode_outer, expr, lit, posexplode, struct

from deedmill.functions.geometry import main_table
from deedmill.operators.layout import (
    prefilter_by_table_strips,
    page_chars,
    page_layouts,
    page_shapes,
    select_pages,
    with_grid,
    with_key_values,
)
from deedmill.operators.ordering import (
    last_non_null,
    lag,
    running_sum,
    with_window_measures,
)
from deedmill.operators.ruled_tables import GRID, MASK, PAGE, find_rulings, find_tables
from deedmill.sources.inputs import load
from deedmill.workspace import materialize, materialize_in_small_batches


def first_page_maps(objects: DataFrame) -> DataFrame:
    """Return `doc_id`, `table_dict` and `error` for the documents with objects on page 0."""
    layouts = page_layouts(select_pages(objects), [GRID])
    return with_key_values(layouts, GRID).select("doc_id", "table_dict", "error")


def profile_keys(documents: DataFrame) -> DataFrame:
    """Compute document frequency and value statistics for each key in `table_dict`."""
    documents = materialize_in_small_batches(documents.select("table_dict")).dropna()
    non_empty_filter = "FILTER (WHERE field_value != '')"
    return (
        documents.select(_fields())
        .groupBy("field_key", "field_value")
        .agg(count("*").alias("docs"))
        .groupBy("field_key")
        .agg(
            F.sum("docs").alias("doc_count"),
            (F.sum("docs") / documents.count()).alias("doc_share"),
            expr(f"coalesce(sum(docs) {non_empty_filter}, 0) AS filled_count"),
            expr(f"count(*) {non_empty_filter} AS distinct_values"),
            expr(
                f"min_by(field_value, struct(-docs, field_value)) {non_empty_filter} AS top_value"
            ),
        )
    )


def stitch_tables(objects: DataFrame) -> DataFrame:
    """Number main table rows continuously across consecutive pages with the same column count.

    Page runs are detected from table dimensions alone, using window scans that distribute a long
    document across tasks. Characters are joined afterwards, prefiltered to the vertical extent
    of a main table.
    """
    tables = materialize(
        find_tables(page_shapes(objects), [GRID])
        .select(*PAGE, main_table("tables").alias("cells"))
        .selectExpr(
            "*",
            "size(array_distinct(cells.top)) AS height",
            "size(array_distinct(cells.x0)) AS width",
        )
    ).filter("width > 0")
    row_offsets = with_window_measures(
        tables.drop("cells"),
        ["doc_id"],
        ["page_no"],
        before=lag(struct("page_no", "width")),
        rows_so_far=running_sum("height"),
    ).selectExpr(
        *PAGE,
        "rows_so_far - height AS rows_before",
        "(before.page_no = page_no - 1 AND before.width = width) IS NOT TRUE AS starts_run",
    )
    runs = with_window_measures(
        materialize(row_offsets),
        ["doc_id"],
        ["page_no"],
        start=last_non_null(expr("if(starts_run, struct(page_no, rows_before), NULL)")),
    )
    table_objects = prefilter_by_table_strips(objects, tables)
    # Add a key-only row to retain an empty table's page even if all its objects were filtered out.
    table_objects = table_objects.unionByName(
        tables.select(*PAGE), allowMissingColumns=True
    )
    # Force a sort-merge join: the characters compress so well that Spark might broadcast them.
    pages = (
        page_chars(table_objects)
        .hint("merge")
        .join(tables.join(runs, list(PAGE)), list(PAGE))
    )
    return _explode_table_cells(pages, *PAGE, "start", "rows_before").selectExpr(
        "doc_id",
        "start.page_no AS start_page",
        "rows_before - start.rows_before + row_no AS run_row_no",
        "col_no",
        "page_no",
        "cell_text",
    )


def page_ruling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each page's shapes into horizontal and vertical ruling lines, for both profiles."""
    rulings = find_rulings(
        page_shapes(load(spark, data_dir, "page_objects")), [MASK, GRID]
    )
    partition_cols = (*PAGE, "profile", "orientation")
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("position", "span_start")
    )
    return rulings.select(
        *partition_cols,
        (row_number - 1).alias("ruling_no"),
        "position",
        "span_start",
        "span_end",
    )


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell bounding boxes of every ruled table, for both profiles."""
    tables = find_tables(
        page_shapes(load(spark, data_dir, "page_objects")), [MASK, GRID]
    )
    table_keys = (*PAGE, "profile", "table_no")
    return (
        tables.select(*PAGE, "profile", posexplode("tables").alias("table_no", "cells"))
        .select(*table_keys, posexplode("cells").alias("cell_no", "cell"))
        .select(*table_keys, "cell_no", "cell.x0", "cell.top", "cell.x1", "cell.bottom")
    )


def page_table_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ruled table's text by row and column, with nulls where merged cells extend."""
    layouts = page_layouts(load(spark, data_dir, "page_objects"), [GRID])
    tables = layouts.select(
        *PAGE, "chars", posexplode(GRID.name).alias("table_no", "cells")
    )
    return _explode_table_cells(tables, *PAGE, "table_no")


def first_page_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key/value pairs of the main table on each document's first page, or an error."""
    objects = load(spark, data_dir, "page_objects")
    without_first_page = (
        objects.groupBy("doc_id")
        .agg(expr("bool_or(page_no = 0) AS has_first_page"))
        .filter("NOT has_first_page")
        .select("doc_id", lit("no_table").alias("error"))
    )
    documents = first_page_maps(objects).unionByName(
        without_first_page, allowMissingColumns=True
    )
    return documents.select("doc_id", _fields(), "error")


def extract_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and completeness of each field key in the archived extracts."""
    return profile_keys(first_page_maps(load(spark, data_dir, "page_objects")))


def multi_page_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each multi-page table into one continuously numbered sequence of rows."""
    return stitch_tables(load(spark, data_dir, "page_objects"))


def _fields() -> Column:
    return explode_outer("table_dict").alias("field_key", "field_value")


def _explode_table_cells(tables: DataFrame, *keep_cols: str) -> DataFrame:
    grids = materialize_in_small_batches(with_grid(tables).select(*keep_cols, "texts"))
    rows = grids.select(*keep_cols, posexplode("texts").alias("row_no", "row"))
    return rows.select(
        *keep_cols, "row_no", posexplode("row").alias("col_no", "cell_text")
    )
