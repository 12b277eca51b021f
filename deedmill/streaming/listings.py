"""Streaming jobs that incrementally update the English table, current deeds and search alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from deedmill.listing import CELLS, DEED_KEY, DEED_VALUES
from deedmill.operators.glossary import Glossary
from deedmill.operators.html import (
    accepted_records,
    extract_listing_rows,
    rejected_rows,
)
from deedmill.operators.search import search
from deedmill.operators.translation import (
    DEFAULT_SOURCE,
    ERROR_COLUMN,
    Translator,
    translate_records,
)
from deedmill.plans.register.deeds import SCRAPE_ORDER
from deedmill.plans.register.history import HAS_KEY, LACKS_KEY
from deedmill.sources.inputs import load
from deedmill.sources.upserts import UpsertTable
from deedmill.streaming.replay import replay
from deedmill.streaming.runs import (
    await_queries,
    read_batches,
    start_appending,
    start_foreach_batch,
    start_upserting,
    write_batch,
)
from deedmill.workspace import create_scratch_folder

ALERT_SALT_BUCKETS = 64


def refresh_listings(
    pages: DataFrame, translator: Translator, out_dir: str, src: str = DEFAULT_SOURCE
) -> None:
    """Append translated deeds from new pages to `english`, and rejected rows to `quarantine`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = extract_listing_rows(batch_df, ["captured_at"]).persist()
        try:
            write_batch(rejected_rows(rows), f"{out_dir}/quarantine", batch_id)
            records = accepted_records(rows).selectExpr(
                "page_id", "row_no", "date(captured_at) AS capture_date", *CELLS
            )
            write_batch(
                translate_records(records, translator, src),
                f"{out_dir}/english",
                batch_id,
            )
        finally:
            rows.unpersist()

    await_queries(
        start_foreach_batch(pages, process_batch, f"{out_dir}/checkpoints/english")
    )


def upsert_deeds(records: DataFrame, out_dir: str) -> UpsertTable:
    """Upsert new records into `current_deeds` and append those without a key to `keyless`.

    A late-arriving record counts toward `times_seen` but never overwrites a newer one.
    """
    latest_record = max_by(
        struct("row_index", *DEED_VALUES, "scraped_at"), struct(*SCRAPE_ORDER)
    )
    deeds = (
        records.filter(HAS_KEY)
        .groupBy(*DEED_KEY)
        .agg(
            latest_record.alias("newest"),
            F.min("scraped_at").alias("first_seen_at"),
            count("*").alias("times_seen"),
        )
        .select(*DEED_KEY, "newest.*", "first_seen_at", "times_seen")
    )
    deeds_table = UpsertTable(f"{out_dir}/current_deeds", DEED_KEY)
    keyless_records = records.filter(LACKS_KEY)
    await_queries(
        start_upserting(deeds, deeds_table, f"{out_dir}/checkpoints/current_deeds"),
        start_appending(
            keyless_records, f"{out_dir}/keyless", f"{out_dir}/checkpoints/keyless"
        ),
    )
    return deeds_table


def raise_alerts(records: DataFrame, requests: DataFrame, out_dir: str) -> None:
    """Append each (request, deed) pair to `alerts` the first time a record matches."""
    alert_key = ["request_id", *DEED_KEY]
    # Streaming deduplication has no partial aggregation, so deduplicate on a salted key first to
    # reduce skew from frequently scraped deeds.
    alerts = (
        search(records.filter(HAS_KEY), requests, spread_by="row_index")
        .selectExpr(
            *alert_key,
            "row_index",
            f"pmod(xxhash64(row_index), {ALERT_SALT_BUCKETS}) AS salt",
        )
        .dropDuplicates([*alert_key, "salt"])
        .drop("salt")
        .dropDuplicates(alert_key)
    )
    await_queries(
        start_appending(alerts, f"{out_dir}/alerts", f"{out_dir}/checkpoints/alerts")
    )


def listing_daily_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the captured pages through the daily refresh and return the English table."""
    out_dir = out_dir or create_scratch_folder(spark)
    glossary = Glossary(load(spark, data_dir, "glossary"))
    for pages in replay(spark, data_dir, "result_pages", out_dir):
        refresh_listings(pages, glossary, out_dir)
    return read_batches(spark, f"{out_dir}/english").drop(ERROR_COLUMN)


def stream_deed_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored records as a stream and return the table of current deeds."""
    out_dir = out_dir or create_scratch_folder(spark)
    for records in replay(spark, data_dir, "deed_records", out_dir):
        deeds_table = upsert_deeds(records, out_dir)
    return deeds_table.read(spark)


def stream_search_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored records as a stream and return one alert per saved search and deed."""
    out_dir = out_dir or create_scratch_folder(spark)
    requests = load(spark, data_dir, "search_requests")
    for records in replay(spark, data_dir, "deed_records", out_dir):
        raise_alerts(records, requests, out_dir)
    return spark.read.parquet(f"{out_dir}/alerts")
