"""Decode PDF bytes into rows of positioned characters and shapes.

Decoders return text runs rather than individual characters, which makes the data serialized from
Python, stored and shuffled several times smaller.
"""

from collections.abc import Callable, Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from deedmill.functions.batches import slice_batches
from deedmill.functions.content import is_complete_pdf
from deedmill.sources.extract_format import PdfElement, decode_extract

# Takes the file content and the page numbers to decode (None for all). Returns one item per page
# in the file: its elements in drawing order, or None if the page was not requested.
Decoder = Callable[
    [bytes, Collection[int] | None], Sequence[Sequence[PdfElement] | None]
]

_BOX_FIELDS = dict.fromkeys(("x0", "top", "x1", "bottom"), pa.float64())
_ELEMENT_TYPE = pa.struct(
    {"obj_id": pa.int64(), "kind": pa.string(), "text": pa.string(), **_BOX_FIELDS}
)
_DECODED_PAGE_TYPE = pa.struct(
    {
        "page_count": pa.int32(),
        "page_no": pa.int32(),
        "marks": pa.list_(_ELEMENT_TYPE),
        "failure": pa.string(),
    }
)
_FILES_PER_BATCH = 256


def decode_pages(
    files: DataFrame,
    keep_columns: Sequence[str],
    decoder: Decoder = decode_extract,
    pages: Collection[int] | None = None,
) -> DataFrame:
    """Decode `content` into one row per requested page.

    Rows contain `keep_columns`, `page_count`, `page_no`, `marks` and `failure`. A file with none of
    the requested pages still yields one row, with a null `page_no`. If decoding fails, `failure`
    holds the reason and `page_count` is null.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _FILES_PER_BATCH):
            yield _decode_batch(batch, decoder, pages)

    content = col("content")
    input_df = files.select(
        *keep_columns, when(is_complete_pdf(content), content).alias("content")
    )
    decoded_field = StructField("decoded", from_arrow_type(_DECODED_PAGE_TYPE))
    schema = StructType([*input_df.schema[:-1], decoded_field])
    return input_df.mapInArrow(decode_batches, schema).select(
        *keep_columns, "decoded.*"
    )


def page_objects(pages: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode decoded pages into one row per shape or character, splitting up text runs."""

    def char_boundary_expr(index_expr: str) -> str:
        return f"x0 + (x1 - x0) * ({index_expr}) / length(text)"

    return (
        pages.selectExpr(*keep_columns, "page_no", "inline(marks)")
        .selectExpr("*", "posexplode_outer(split(nullif(text, ''), '')) AS (n, letter)")
        .selectExpr(
            *keep_columns,
            "page_no",
            "obj_id + coalesce(n, 0) AS obj_id",
            "kind",
            "coalesce(letter, text) AS text",
            f"if(n IS NULL, x0, {char_boundary_expr('n')}) AS x0",
            "top",
            f"if(n IS NULL, x1, {char_boundary_expr('n + 1')}) AS x1",
            "bottom",
        )
    )


def _decode_batch(
    batch: pa.RecordBatch, decoder: Decoder, requested_pages: Collection[int] | None
) -> pa.RecordBatch:
    file_indices, rows = [], []
    for file_index, content in enumerate(batch["content"].to_pylist()):
        file_rows = _decode_file(content, decoder, requested_pages)
        file_indices += [file_index] * len(file_rows)
        rows += file_rows
    passthrough_batch = batch.drop_columns("content").take(file_indices)
    return passthrough_batch.append_column(
        "decoded", pa.array(rows, _DECODED_PAGE_TYPE)
    )


def _decode_file(
    content: bytes | None, decoder: Decoder, requested_pages: Collection[int] | None
) -> list[tuple]:
    if content is None:
        return [(None, None, [], "not a whole PDF file")]
    try:
        pages = decoder(content, requested_pages)
    except Exception as error:
        return [(None, None, [], f"{type(error).__name__}: {error}")]
    rows = [
        (len(pages), page_no, list(_assign_object_ids(elements)), None)
        for page_no, elements in enumerate(pages)
        if elements is not None
        and (requested_pages is None or page_no in requested_pages)
    ]
    return rows or [(len(pages), None, [], None)]


def _assign_object_ids(elements: Sequence[PdfElement]) -> Iterator[tuple]:
    obj_id = 0
    for element in elements:
        yield obj_id, *element
        obj_id += len(element[1] or " ")
