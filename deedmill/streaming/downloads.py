"""Streaming jobs for downloads: PDF extraction, outage detection and overdue link tracking."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from deedmill.functions.urls import extract_host, is_http_url
from deedmill.operators.extraction import extract_first_pages
from deedmill.operators.joins import salted_join
from deedmill.sources.downloads import filter_successful_responses
from deedmill.sources.extract_format import decode_extract
from deedmill.sources.pdf import Decoder
from deedmill.sources.tables import publish
from deedmill.sources.upserts import UpsertTable
from deedmill.streaming.replay import replay
from deedmill.streaming.runs import (
    await_queries,
    read_batches,
    start_foreach_batch,
    start_upserting,
    write_batch,
)
from deedmill.workspace import materialize, create_scratch_folder, small_batches

BURST_GAP = timedelta(minutes=5)
MIN_BURST_FAILURES = 3
DOWNLOAD_DEADLINE = timedelta(hours=48)


def extract_new_downloads(
    responses: DataFrame, out_dir: str, decoder: Decoder = decode_extract
) -> None:
    """Append the first page of each new download to `documents`, including unreadable files."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        documents = extract_first_pages(batch_df, ["response_id", "url"], decoder)
        with small_batches(documents.sparkSession):
            write_batch(documents, f"{out_dir}/documents", batch_id)

    await_queries(
        start_foreach_batch(
            filter_successful_responses(responses),
            process_batch,
            f"{out_dir}/checkpoints/documents",
        )
    )


def track_outages(responses: DataFrame, out_dir: str) -> DataFrame:
    """Ingest new failures, then recompute, write and return the full `outages` table."""
    failures = track_failures(responses, out_dir).read(responses.sparkSession)
    return publish(detect_outages(failures), f"{out_dir}/outages")


def track_failures(responses: DataFrame, out_dir: str) -> UpsertTable:
    """Upsert failure counts per URL and time slot into `failures`.

    Slots are tumbling windows of length `BURST_GAP`, so failures in one slot share a burst.
    """
    slot_expr = f"(fetched_at - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL {BURST_GAP.seconds} SECONDS"
    failure_counts = (
        responses.filter(
            "(status IS NULL OR status = 429 OR status >= 500) AND url LIKE '%://%'"
        )
        .groupBy("url", expr(slot_expr).alias("slot"))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("failures"),
        )
    )
    failures_table = UpsertTable(f"{out_dir}/failures", ["url", "slot"])
    await_queries(
        start_upserting(
            failure_counts, failures_table, f"{out_dir}/checkpoints/failures"
        )
    )
    return failures_table


def detect_outages(failures: DataFrame) -> DataFrame:
    """Sessionize each host's failure slots into bursts. A late failure can merge two bursts."""
    failures = materialize(failures.withColumn("host", extract_host(col("url"))))
    time_range_aggs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    # Each window partition has at most one row per time slot, however many downloads failed.
    host_window = Window.partitionBy("host").orderBy("slot")
    bursts = (
        failures.groupBy("host", "slot")
        .agg(*time_range_aggs)
        .withColumn("pause", col("started_at") - F.lag("ended_at").over(host_window))
        .withColumn("burst", count_if(col("pause") > BURST_GAP).over(host_window))
        .select("host", "slot", "burst")
    )
    return (
        salted_join(failures, bursts, ["host", "slot"], "inner", spread_by="url")
        .groupBy("host", "burst")
        .agg(
            *time_range_aggs,
            F.sum("failures").alias("failures"),
            count_distinct("url").alias("url_count"),
        )
        .filter(col("failures") >= MIN_BURST_FAILURES)
        .drop("burst")
    )


def track_links(records: DataFrame, responses: DataFrame, out_dir: str) -> UpsertTable:
    """Upsert each link's first listing time, first download time and status into `links`.

    The two streams are unioned and aggregated by URL. Unlike a stream-stream join, this needs no
    watermark to report a missing download, and its state is two timestamps per link, not every row.
    """
    listed = records.selectExpr("index2_url AS url", "scraped_at AS listed_at")
    downloaded = responses.filter("status = 200").selectExpr(
        "url", "fetched_at AS downloaded_at"
    )
    lag = col("downloaded_at") - col("listed_at")
    download_status = (
        when(lag.isNull(), "missing")
        .when(lag < timedelta(0), "early")
        .when(lag <= DOWNLOAD_DEADLINE, "on_time")
        .otherwise("late")
    )
    link_statuses = (
        listed.unionByName(downloaded, allowMissingColumns=True)
        .filter(is_http_url(col("url")))
        .groupBy("url")
        .agg(
            F.min("listed_at").alias("listed_at"),
            F.min("downloaded_at").alias("downloaded_at"),
        )
        .filter("listed_at IS NOT NULL")
        .withColumn("verdict", download_status)
    )
    links_table = UpsertTable(f"{out_dir}/links", ["url"])
    await_queries(
        start_upserting(link_statuses, links_table, f"{out_dir}/checkpoints/links")
    )
    return links_table


def stream_pdf_extraction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the recorded downloads as a stream and return the extraction result for each."""
    out_dir = out_dir or create_scratch_folder(spark)
    for responses in replay(spark, data_dir, "pdf_responses", out_dir):
        extract_new_downloads(responses, out_dir)
    return read_batches(spark, f"{out_dir}/documents").selectExpr(
        "response_id",
        "url",
        "page_count",
        "non_table_text",
        "if(error IS NULL, size(table_dict), NULL) AS field_count",
        "error",
    )


def stream_download_outages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the recorded downloads as a stream and return each host's bursts of failures."""
    out_dir = out_dir or create_scratch_folder(spark)
    for responses in replay(spark, data_dir, "pdf_responses", out_dir):
        failures_table = track_failures(responses, out_dir)
    return detect_outages(failures_table.read(spark))


def stream_link_download_lag(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay records and downloads as two streams and return each link's download status."""
    out_dir = out_dir or create_scratch_folder(spark)
    record_replay = replay(spark, data_dir, "deed_records", out_dir)
    response_replay = replay(spark, data_dir, "pdf_responses", out_dir)
    for records, responses in zip(record_replay, response_replay, strict=True):
        links_table = track_links(records, responses, out_dir)
    return links_table.read(spark)
