"""Identify pending PDF downloads and build a rate-limited download schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, struct, trim

from deedmill.functions.content import is_complete_pdf
from deedmill.functions.urls import extract_host, is_http_url
from deedmill.operators.ordering import row_number, with_window_measures, with_ordinal
from deedmill.sources.downloads import PAUSE_SECONDS
from deedmill.sources.inputs import load
from deedmill.sources.manifests import (
    files_without_urls,
    parse_manifest_entries,
    write_manifest,
)
from deedmill.sources.tables import ParquetTable
from deedmill.workspace import (
    materialize,
    create_scratch_folder,
    repartition_small_input,
)


def pending_links(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Return listed URLs without a complete PDF download, numbered by first occurrence."""
    links = (
        records.filter(is_http_url(col("index2_url")))
        .groupBy(col("index2_url").alias("pdf_urls"))
        .agg(count("*").alias("record_count"), F.min("row_index").alias("first_row"))
    )
    attempt_stats = (
        responses.withColumn(
            "whole", (col("status") == 200) & is_complete_pdf(col("content"))
        )
        .groupBy(col("url").alias("pdf_urls"))
        .agg(
            count("*").alias("attempts"),
            max_by("status", struct("fetched_at", "response_id")).alias("last_status"),
            bool_or("whole").alias("done"),
        )
    )
    pending = (
        links.join(attempt_stats, "pdf_urls", "left")
        .filter("done IS NOT TRUE")
        .fillna(0, "attempts")
    )
    numbered = with_ordinal(materialize(pending), ["first_row"], "sl_no", start=1)
    return numbered.drop("first_row", "done")


def schedule_downloads(
    entries: DataFrame, pause_seconds: int = PAUSE_SECONDS
) -> DataFrame:
    """Assign each distinct HTTP(S) URL a start offset, spaced `pause_seconds` apart per host."""
    urls = (
        entries.groupBy(trim("pdf_urls").alias("url"))
        .agg(F.min("sl_no").alias("first_sl_no"), count("*").alias("entry_count"))
        .select(
            "url", extract_host(col("url")).alias("host"), "first_sl_no", "entry_count"
        )
        .filter(is_http_url(col("url")) & (col("host") != ""))
    )
    queued = with_window_measures(
        materialize(urls), ["host"], ["first_sl_no"], turn=row_number()
    )
    return queued.select(
        *urls.columns, ((col("turn") - 1) * pause_seconds).alias("start_second")
    )


def manifest_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all manifest URLs numbered in file order, quarantining files with no URL column."""
    quarantine = ParquetTable(
        f"{out_dir or create_scratch_folder(spark)}/unusable_manifests"
    )
    return parse_manifest_entries(
        repartition_small_input(load(spark, data_dir, "manifest_files")), quarantine
    )


def manifest_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report manifests missing the URL column, with their headers and skipped record counts."""
    return files_without_urls(
        repartition_small_input(load(spark, data_dir, "manifest_files"))
    )


def download_schedule(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Schedule the deduplicated manifest URLs, limited to one request per host every two seconds."""
    return schedule_downloads(manifest_entries(spark, data_dir, out_dir))


def pending_download_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return a manifest of the listed URLs without a complete PDF download."""
    pending = materialize(
        pending_links(
            load(spark, data_dir, "deed_records"),
            load(spark, data_dir, "pdf_responses"),
        )
    )
    write_manifest(pending, f"{out_dir or create_scratch_folder(spark)}/manifest")
    return pending
