"""Extract free text and a key/value map from the first page of each PDF."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, monotonically_increasing_id, when

from deedmill.operators.layout import text_outside_tables, with_key_values, with_tables
from deedmill.operators.ruled_tables import GRID, MASK, RulingProfile
from deedmill.sources.extract_format import decode_extract
from deedmill.sources.pdf import Decoder, decode_pages
from deedmill.workspace import materialize, small_batches, repartition_small_input


def extract_first_pages(
    files: DataFrame,
    keep_cols: Sequence[str],
    decoder: Decoder = decode_extract,
    mask: RulingProfile = MASK,
    grid: RulingProfile = GRID,
) -> DataFrame:
    """Return `keep_cols`, `page_count`, `non_table_text`, `table_dict` and `error` for each file.

    Tables detected with the `mask` profile are excluded from the text. The map is built from the
    main table detected with the `grid` profile. On a `bad_pdf` error all extracted columns are
    null; on `no_table` or `short_row` only the map is null.
    """
    # Materialize the pages so their ids are stable and text and shapes share one decoding pass.
    with small_batches(files.sparkSession):
        decoded = decode_pages(files, keep_cols, decoder, pages={0})
        pages = materialize(decoded.withColumn("doc_id", monotonically_increasing_id()))
    shapes = pages.withColumn("shapes", expr("filter(marks, m -> m.kind != 'char')"))
    text_runs = repartition_small_input(pages).withColumn(
        "chars", expr("filter(marks, m -> m.kind = 'char' AND m.text IS NOT NULL)")
    )
    layouts = with_tables(text_runs, shapes, [mask] if mask == grid else [mask, grid])
    is_readable = isnull("failure")
    with_text = layouts.withColumn("text", text_outside_tables(mask, runs=True))
    return with_key_values(with_text, grid, runs=True).select(
        *keep_cols,
        "page_count",
        when(is_readable, col("text")).alias("non_table_text"),
        "table_dict",
        when(is_readable, col("error")).otherwise("bad_pdf").alias("error"),
    )
