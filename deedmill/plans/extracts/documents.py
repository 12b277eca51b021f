"""Build parsed documents from manifests and downloaded PDFs."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, explode_outer, expr

from deedmill.operators.extraction import extract_first_pages
from deedmill.operators.joins import salted_join
from deedmill.plans.downloads.archive import archive_manifests
from deedmill.sources.downloads import Downloader, RecordedDownloader, latest_downloads
from deedmill.sources.extract_format import decode_extract
from deedmill.sources.inputs import load
from deedmill.sources.pdf import Decoder, decode_pages, page_objects
from deedmill.sources.tables import ParquetTable, Table, publish
from deedmill.workspace import (
    materialize,
    create_scratch_folder,
    small_batches,
    repartition_small_input,
)

log = logging.getLogger(__name__)


def extract_manifests(
    manifests: DataFrame,
    downloader: Downloader,
    out_dir: str,
    decoder: Decoder = decode_extract,
) -> DataFrame:
    """Download, archive and parse each PDF, then write and return one row per manifest entry.

    Duplicate URLs are fetched and parsed only once. Entries that fail at any step are retained
    with the `error` column set.
    """
    archive = archive_manifests(manifests, downloader, out_dir)
    extracted = extract_first_pages(
        repartition_small_input(archive.downloads), ["pdf_urls"], decoder
    )
    entries = archive.entries.withColumnRenamed("error", "download_error")
    documents = salted_join(
        entries, extracted, ["pdf_urls"], "left", spread_by="sl_no"
    ).select(
        "sl_no",
        "pdf_urls",
        "save_path",
        "non_table_text",
        "table_dict",
        coalesce("download_error", "error").alias("error"),
    )
    with small_batches(manifests.sparkSession):
        return publish(documents, f"{out_dir}/documents")


def decode_objects(
    files: DataFrame,
    key_col: str,
    quarantine: Table,
    decoder: Decoder = decode_extract,
    pages: Collection[int] | None = None,
) -> DataFrame:
    """Decode each file's `content` into one row per character or shape on the selected `pages`.

    Overwrites `quarantine` with the `key_col` and `failure` of files that cannot be decoded.
    """
    decoded = materialize(decode_pages(files, [key_col], decoder, pages))
    if failure_count := quarantine.write(
        decoded.filter("failure IS NOT NULL").select(key_col, "failure")
    ):
        log.warning("%d files could not be read; see %s", failure_count, quarantine)
    return page_objects(decoded, [key_col])


def audit_later_pages(
    files: DataFrame, key_col: str, decoder: Decoder = decode_extract
) -> DataFrame:
    """Count characters and shapes after the first page of each multi-page file.

    Both counts are zero if the later pages are blank or scanned images.
    """
    return (
        decode_pages(files, [key_col], decoder)
        .filter("page_count > 1")
        .selectExpr(
            key_col, "page_count", "page_no > 0 AS later", "inline_outer(marks)"
        )
        .withColumn("chars", expr("if(kind = 'char', coalesce(length(text), 1), 0)"))
        .groupBy(key_col, "page_count")
        .agg(
            expr("sum(if(later, 0, chars)) AS first_page_chars"),
            expr("sum(if(later, chars, 0)) AS later_chars"),
            expr("count_if(later AND kind != 'char') AS later_shapes"),
        )
    )


def pdf_manifest_extraction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract non-table text and key/value pairs from the first page of every listed PDF."""
    documents = extract_manifests(
        repartition_small_input(load(spark, data_dir, "manifest_files")),
        RecordedDownloader(load(spark, data_dir, "pdf_responses")),
        out_dir or create_scratch_folder(spark),
    )
    fields = explode_outer("table_dict").alias("field_key", "field_value")
    return documents.select(
        "sl_no", "pdf_urls", "save_path", "non_table_text", fields, "error"
    )


def pdf_object_decoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode all pages of every downloaded PDF into characters and shapes with coordinates."""
    responses = repartition_small_input(load(spark, data_dir, "pdf_responses")).filter(
        "status = 200"
    )
    quarantine = ParquetTable(f"{out_dir or create_scratch_folder(spark)}/unreadable")
    return decode_objects(responses, "response_id", quarantine)


def later_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report multi-page extracts, since extraction only reads the first page."""
    return audit_later_pages(
        latest_downloads(load(spark, data_dir, "pdf_responses")), "url"
    )
