"""Tests that Python memory usage for page extraction does not grow with pages per task."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, map_keys

from deedmill.functions.batches import apply_in_chunks
from deedmill.functions.page_text import CHARS_PER_CHUNK, box_texts, page_text
from deedmill.jobs import JOBS
from deedmill.operators import layout
from deedmill.plans.extracts import page_text as text_jobs
from deedmill.plans.extracts.documents import extract_manifests
from deedmill.sources.downloads import RecordedDownloader
from deedmill.sources.inputs import input_path
from deedmill.streaming.downloads import extract_new_downloads
from deedmill.workspace import SMALL_BATCH_BYTES, small_batches
from tests.support import NOON, create_df, to_tuples
from tests.test_layout import create_page_objects_df, make_table_grid

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_apply_in_chunks_preserves_order_and_keeps_oversized_rows():
    chunks = []

    def record_chunk(chunk):
        chunks.append(chunk.to_pylist())
        return chunk

    sizes = pa.array([2, 3, 0, 9, 1, 4, 1])
    assert apply_in_chunks(record_chunk, [sizes], sizes.to_numpy(), 5) == sizes
    assert chunks == [[2, 3, 0], [9], [1, 4], [1]]


@pytest.mark.parametrize("function", [page_text, box_texts])
def test_peak_memory_does_not_scale_with_page_count(spark, monkeypatch, function):
    box = {"x0": 0.0, "top": 0.0, "x1": 500.0, "bottom": 10.0}
    text = "x" * (CHARS_PER_CHUNK // 20)
    # Bypass the UDF wrapper to run on Arrow arrays in this process, where memory can be traced.
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)

    def measure_peak_memory(page_count):
        pages = pa.array([[{"obj_id": 0, "text": text, **box}]] * page_count)
        boxes = pa.array([[box]] * page_count)
        extra_args = (
            [pa.array([[]] * page_count, boxes.type)] if function is page_text else []
        )
        tracemalloc.start()
        try:
            result = function(pages, boxes, *extra_args, runs=True)
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert (
            result.field("text") if extra_args else result.flatten()
        ).to_pylist() == [text] * page_count
        return peak_bytes

    measure_peak_memory(1)
    assert measure_peak_memory(400) < 1.5 * measure_peak_memory(40)


def test_small_batches_restores_session_config(spark, setting):
    with small_batches(spark):
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == str(SMALL_BATCH_BYTES)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    with setting(MAX_BATCH_BYTES_KEY, "1m"):
        with small_batches(spark):
            assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1m"


@pytest.fixture
def cells_show_batch_size(monkeypatch, setting):
    """Run all pages in one task and replace each cell's text with its Arrow batch size in bytes."""

    @arrow_udf("array<string>")
    def batch_size_udf(pages: pa.Array, boxes: pa.Array) -> pa.Array:
        return pa.array([[str(pages.nbytes)] * len(cells) for cells in boxes])

    monkeypatch.setattr(
        layout, "box_texts", lambda chars, boxes, runs: batch_size_udf(chars, boxes)
    )
    with (
        setting("spark.sql.shuffle.partitions", "1"),
        setting("spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture(scope="module")
def full_pages(spark, tmp_path_factory):
    """Create a data directory with 200 pages, each with four cells and 1,500 characters."""
    input_dir = str(tmp_path_factory.mktemp("pages"))
    chars_df = spark.range(200 * 1500).selectExpr(
        "id % 200", "0", "id + 10", "'char'", "'x'", "110D", "110D", "112D", "112D"
    )
    create_page_objects_df(spark, *[make_table_grid()] * 200).union(
        chars_df
    ).write.parquet(input_path(input_dir, "page_objects"))
    return input_dir


@pytest.mark.parametrize("name", ["multi_page_table_rows", "page_table_grids"])
def test_table_extraction_uses_small_batches(
    spark, full_pages, cells_show_batch_size, name
):
    batch_sizes = [
        int(size)
        for (size,) in to_tuples(JOBS[name](spark, full_pages).select("cell_text"))
    ]
    assert len(batch_sizes) == 200 * 4
    assert max(batch_sizes) < 1.5 * SMALL_BATCH_BYTES


def test_table_extraction_uses_small_batches_despite_large_session_limit(
    spark, full_pages, cells_show_batch_size, setting
):
    with setting(MAX_BATCH_BYTES_KEY, "256m"):
        cells = to_tuples(
            JOBS["page_table_grids"](spark, full_pages).select("cell_text")
        )
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "256m"
    assert len(cells) == 200 * 4
    assert max(int(size) for (size,) in cells) < 1.5 * SMALL_BATCH_BYTES


def test_key_catalog_uses_small_batches(spark, full_pages, cells_show_batch_size):
    catalog_df = JOBS["extract_key_catalog"](spark, full_pages)
    page_counts_by_batch_size = dict(
        to_tuples(catalog_df.select("field_key", "doc_count"))
    )
    assert sum(page_counts_by_batch_size.values()) == 200
    assert max(map(int, page_counts_by_batch_size)) < 1.5 * SMALL_BATCH_BYTES


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("page_text_lines", "line_text"),
        ("page_non_table_text", "non_table_text"),
        ("page_lost_text_audit", "lost_text"),
    ],
)
def test_text_extraction_uses_small_batches(
    spark, full_pages, cells_show_batch_size, monkeypatch, name, column
):
    @arrow_udf("text string, char_count bigint")
    def batch_size_udf(pages: pa.Array) -> pa.Array:
        return pa.array([{"text": str(pages.nbytes), "char_count": 1}] * len(pages))

    for module in (layout, text_jobs):
        monkeypatch.setattr(
            module, "page_text", lambda chars, **_: batch_size_udf(chars)
        )
    batch_sizes = [
        int(size) for (size,) in to_tuples(JOBS[name](spark, full_pages).select(column))
    ]
    assert len(batch_sizes) == 200
    assert max(batch_sizes) < 1.5 * SMALL_BATCH_BYTES


def test_manifest_pdf_extraction_uses_small_batches(
    spark, cells_show_batch_size, tmp_path
):
    # Synthetic URLs and PDFs; a stub decoder returns one full page per file.
    urls = [f"https://deeds.example/{n}.pdf" for n in range(60)]
    page = [*make_table_grid(), *[("char", "x", 110, 110, 112, 112)] * 5000]
    responses = [
        (n, url, NOON, 200, None, 1, b"%PDF-1.4\n%%EOF\n") for n, url in enumerate(urls)
    ]
    documents_df = extract_manifests(
        create_df(spark, "manifest_files", [(1, NOON, "\n".join(["pdf_urls", *urls]))]),
        RecordedDownloader(create_df(spark, "pdf_responses", responses)),
        str(tmp_path),
        lambda content, wanted: [page],
    )
    batch_sizes = [
        int(size)
        for (size,) in to_tuples(documents_df.select(map_keys("table_dict")[0]))
    ]
    assert len(batch_sizes) == len(urls)
    assert max(batch_sizes) < 1.5 * SMALL_BATCH_BYTES


def test_streaming_pdf_extraction_uses_small_batches(
    spark, cells_show_batch_size, tmp_path
):
    # Synthetic URLs and PDFs; a stub decoder returns one full page per file.
    urls = [f"https://deeds.example/{n}.pdf" for n in range(60)]
    page = [*make_table_grid(), *[("char", "x", 110, 110, 112, 112)] * 5000]
    responses = [
        (n, url, NOON, 200, None, 1, b"%PDF-1.4\n%%EOF\n") for n, url in enumerate(urls)
    ]
    responses_df = create_df(spark, "pdf_responses", responses)
    responses_df.write.parquet(f"{tmp_path}/landed")
    responses_stream = spark.readStream.schema(responses_df.schema).parquet(
        f"{tmp_path}/landed"
    )
    extract_new_downloads(
        responses_stream, str(tmp_path), lambda content, wanted: [page]
    )
    documents_df = spark.read.parquet(f"{tmp_path}/documents")
    batch_sizes = [
        int(size)
        for (size,) in to_tuples(documents_df.select(map_keys("table_dict")[0]))
    ]
    assert len(batch_sizes) == len(urls)
    assert max(batch_sizes) < 1.5 * SMALL_BATCH_BYTES
