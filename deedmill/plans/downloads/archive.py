"""Download the PDFs listed in manifests and archive them as files."""

import posixpath
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    first,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)

from deedmill.functions.content import is_complete_pdf
from deedmill.functions.text import format_template
from deedmill.operators.joins import salted_join
from deedmill.operators.ordering import with_ordinal
from deedmill.operators.ranking import latest
from deedmill.sources.downloads import Downloader, RecordedDownloader
from deedmill.sources.extract_format import decode_extract
from deedmill.sources.files import list_files, save_files, with_contents
from deedmill.sources.inputs import load
from deedmill.sources.manifests import parse_manifest_entries
from deedmill.sources.pdf import Decoder, decode_pages
from deedmill.sources.tables import ParquetTable, publish
from deedmill.workspace import (
    materialize,
    create_scratch_folder,
    scratch_tables,
    repartition_small_input,
)

# Path template for an entry's file, relative to the output folder.
SAVE_PATH = "out/{}.pdf"

_DOWNLOADS_SCHEMA = "pdf_urls string, content binary, size_bytes bigint, sha256 string, failure string, run string"


class Archive(NamedTuple):
    """`entries` has one row per manifest entry; `downloads` one per successfully fetched URL."""

    entries: DataFrame
    downloads: DataFrame


def archive_manifests(
    manifests: DataFrame, downloader: Downloader, out_dir: str
) -> Archive:
    """Fetch each listed URL once and save a numbered file for every entry that lists it.

    The `download_log` table in `out_dir` records each entry's file, or its `error` and the
    client's `failure` message. Fetched content persists in the `downloads` table, so a rerun
    after an interruption or with more manifests requests only the missing URLs.
    """
    quarantine_table = ParquetTable(f"{out_dir}/unusable_manifests")
    entries = materialize(
        parse_manifest_entries(manifests, quarantine_table).select("sl_no", "pdf_urls")
    )
    urls = entries.select(col("pdf_urls").alias("url")).dropna().distinct()
    downloads = _fetch_missing(urls, downloader, ParquetTable(f"{out_dir}/downloads"))
    fetched = salted_join(
        entries, downloads, ["pdf_urls"], "left", spread_by="sl_no"
    ).withColumns(
        {
            "save_path": when(
                isnotnull("sha256"), format_template(SAVE_PATH, col("sl_no"))
            ),
            "error": expr("""CASE WHEN pdf_urls IS NULL THEN 'missing_url'
                        WHEN sha256 IS NULL THEN 'fetch_failed' END"""),
        }
    )
    save_files(fetched.filter("content IS NOT NULL"), out_dir, "save_path", "content")
    log = fetched.select(
        *entries.columns, "save_path", "size_bytes", "sha256", "error", "failure"
    )
    return Archive(
        publish(log, f"{out_dir}/download_log"),
        downloads.filter("content IS NOT NULL").select("pdf_urls", "content"),
    )


def audit_archive(
    spark: SparkSession, out_dir: str, decoder: Decoder = decode_extract
) -> DataFrame:
    """Read the saved PDFs and reconcile them against the `download_log`.

    Each file that is logged or found gets a `verdict`: `missing` from the folder, `unlisted` in
    the log, `altered` since it was saved, `unreadable` as a PDF, or `intact`.
    """
    folder = posixpath.dirname(SAVE_PATH)
    logged_files = spark.read.parquet(f"{out_dir}/download_log").filter(
        "save_path IS NOT NULL"
    )
    files = list_files(spark, out_dir, ["pdf"]).filter(
        col("name").startswith(f"{folder}/")
    )
    hashed_files = with_contents(files, out_dir).selectExpr(
        "name AS save_path",
        "bigint(length(content)) AS size_bytes",
        "sha2(content, 256) AS found",
        "content",
    )
    decoded_files = decode_pages(
        hashed_files, ["save_path", "size_bytes", "found"], decoder, pages=()
    )
    verdict = """CASE WHEN found IS NULL THEN 'missing' WHEN sha256 IS NULL THEN 'unlisted'
                      WHEN found != sha256 THEN 'altered' WHEN page_count IS NULL THEN 'unreadable'
                      ELSE 'intact' END AS verdict"""
    return (
        logged_files.select("save_path", "sl_no", "sha256")
        .join(decoded_files, "save_path", "full")
        .selectExpr("save_path", "sl_no", "size_bytes", "page_count", verdict)
    )


def store_contents(responses: DataFrame, out_dir: str) -> DataFrame:
    """Store complete PDFs deduplicated by hash, and return response and URL statistics for each.

    In `out_dir`, the `contents` table maps `sha256` to the bytes and `current_files` maps each
    URL to the `sha256` of its latest complete PDF.
    """
    valid_responses = responses.filter(
        (col("status") == 200) & is_complete_pdf(col("content"))
    )
    versions = materialize(
        valid_responses.groupBy(sha2("content", 256).alias("sha256"), "url").agg(
            first("content").alias("content"),
            F.max(length("content").cast("bigint")).alias("size_bytes"),
            count("*").alias("responses"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max(struct("fetched_at", "response_id")).alias("last_response"),
        )
    )
    publish(
        versions.select("sha256", "content").dropDuplicates(["sha256"]),
        f"{out_dir}/contents",
    )
    current_files = publish(
        latest(versions, ["url"], ["last_response"]).select("url", "sha256"),
        f"{out_dir}/current_files",
    )
    return (
        versions.unionByName(current_files, allowMissingColumns=True)
        .groupBy("sha256")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            F.sum("responses").alias("response_count"),
            count("responses").alias("url_count"),
            count_if(isnull("responses")).alias("current_url_count"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
    )


def pdf_download_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save every listed PDF as its own numbered file, using the recorded responses."""
    archive = archive_manifests(
        repartition_small_input(load(spark, data_dir, "manifest_files")),
        RecordedDownloader(load(spark, data_dir, "pdf_responses")),
        out_dir or create_scratch_folder(spark),
    )
    return archive.entries.drop("failure")


def pdf_content_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each distinct downloaded file once, and report which are shared or superseded."""
    responses = repartition_small_input(load(spark, data_dir, "pdf_responses"))
    return store_contents(responses, out_dir or create_scratch_folder(spark))


def _fetch_missing(
    urls: DataFrame, downloader: Downloader, table: ParquetTable
) -> DataFrame:
    """Append missing downloads to `table` in batches. Return its files and this run's failures."""
    spark = urls.sparkSession
    run_id = uuid.uuid4().hex

    def read_downloads() -> DataFrame:
        return spark.read.schema(_DOWNLOADS_SCHEMA).parquet(table.path)

    if table.exists(spark):
        downloaded_urls = (
            read_downloads()
            .filter("sha256 IS NOT NULL")
            .select(col("pdf_urls").alias("url"))
        )
        urls = urls.join(downloaded_urls, "url", "left_anti")
    for batch in _batch_urls(urls, downloader.urls_per_wave):
        fetched = downloader.fetch(batch).selectExpr(
            "url AS pdf_urls",
            "content",
            "bigint(length(content)) AS size_bytes",
            "sha2(content, 256) AS sha256",
            "failure",
        )
        table.write(fetched.withColumn("run", lit(run_id)), "append")
    return read_downloads().filter(isnotnull("sha256") | (col("run") == run_id))


def _batch_urls(urls: DataFrame, batch_size: int | None) -> Iterator[DataFrame]:
    if batch_size is None:
        yield urls
        return
    with scratch_tables(urls.sparkSession) as store:
        # Order by hash so that every batch has a mix of hosts.
        queue = store(with_ordinal(store(urls), [xxhash64("url"), "url"], "turn"))
        for offset in range(0, queue.count(), batch_size):
            yield queue.filter(col("turn").between(offset, offset + batch_size - 1))
