"""Extract full and non-table text from decoded pages, and audit text that extraction drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, inline, posexplode, size, split

from deedmill.functions.geometry import covers_exactly, main_table, table_boxes
from deedmill.functions.page_text import page_text
from deedmill.operators.layout import page_chars, page_layouts, text_outside_tables
from deedmill.operators.ruled_tables import GRID, MASK, PAGE
from deedmill.sources.inputs import load
from deedmill.workspace import materialize_in_small_batches


def extract_text_lines(objects: DataFrame) -> DataFrame:
    """Return each page's lines from top to bottom, with words joined by single spaces."""
    lines = array_remove(split(page_text("chars")["text"], "\n"), "")
    return materialize_in_small_batches(
        page_chars(objects)
        .select(*PAGE, posexplode(lines).alias("line_no", "line_text"))
        .withColumn("word_count", size(split("line_text", " ")))
    )


def lost_text(objects: DataFrame) -> DataFrame:
    """Return pages with text inside a table mask but outside every cell of the main table."""
    mask_boxes = table_boxes(MASK.name)
    cells = main_table(GRID.name)
    can_lose_text = (size(MASK.name) > 0) & (
        cells.isNull() | ~covers_exactly(cells, mask_boxes)
    )
    dropped_text = page_text("chars", inside=mask_boxes, outside=cells)
    return materialize_in_small_batches(
        page_layouts(objects, [MASK, GRID], read_if=can_lose_text)
        # Use a generator so that the text expression is not re-evaluated for the filter.
        .select(*PAGE, "chars", inline(array(dropped_text)))
        .filter("char_count > 0")
        .withColumn("page_chars", page_text("chars")["char_count"])
        .selectExpr(
            *PAGE, "page_chars", "char_count AS lost_chars", "text AS lost_text"
        )
    )


def page_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each page's characters into lines in reading order."""
    return extract_text_lines(load(spark, data_dir, "page_objects"))


def page_non_table_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's text with all tables masked out."""
    texts = page_layouts(load(spark, data_dir, "page_objects"), [MASK]).select(
        *PAGE,
        size(MASK.name).alias("table_count"),
        text_outside_tables(MASK).alias("non_table_text"),
    )
    return materialize_in_small_batches(texts)


def page_lost_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silently dropped text that is in neither the non-table text nor the main table."""
    return lost_text(load(spark, data_dir, "page_objects"))
