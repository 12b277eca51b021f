"""Streaming recovery tests: a crash after a write must not lose or duplicate rows on restart."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from deedmill.operators.glossary import Glossary
from deedmill.operators.joins import BROADCAST_LIMIT_SETTING
from deedmill.sources import upserts
from deedmill.sources.tables import ParquetTable
from deedmill.streaming.downloads import (
    extract_new_downloads,
    track_links,
    track_outages,
)
from deedmill.streaming.listings import raise_alerts, refresh_listings, upsert_deeds
from deedmill.streaming.runs import read_batches, read_landing_stream
from deedmill.streaming.translation import track_usage
from tests.support import (
    NOON,
    assert_same_rows,
    create_df,
    make_listing_row,
    build_pdf,
    draw_pdf_text,
    make_result_page,
    to_tuples,
)


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that appends rows to a table's landing directory and returns its stream."""

    def append_and_read_stream(table, *rows):
        create_df(spark, table, rows).coalesce(1).write.parquet(
            f"{tmp_path}/{table}", mode="append"
        )
        return read_landing_stream(spark, f"{tmp_path}/{table}", table)

    return append_and_read_stream


def simulate_crash_after_write(monkeypatch, path_fragment, run_job):
    original_write = ParquetTable.write

    def write_then_fail(table, *args):
        written_df = original_write(table, *args)
        if path_fragment in table.path:
            raise ConnectionError("lost before the batch was committed")
        return written_df

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(ParquetTable, "write", write_then_fail)
        run_job()


def remove_last_commit(out_dir):
    """Delete the latest checkpoint commit to simulate a crash between write and commit."""
    (commits_dir,) = out_dir.glob("checkpoints/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_refresh_listings_processes_each_page_exactly_once(
    spark, land, tmp_path, monkeypatch
):
    glossary = Glossary(create_df(spark, "glossary", []))
    out_dir = f"{tmp_path}/out"
    pages_stream = land(
        "result_pages", make_result_page(1, make_listing_row("1"), "<tr id=tbdata>")
    )
    simulate_crash_after_write(
        monkeypatch,
        "/english/",
        lambda: refresh_listings(pages_stream, glossary, out_dir),
    )
    pages_stream = land("result_pages", make_result_page(2, make_listing_row("2")))
    for _ in range(2):
        refresh_listings(pages_stream, glossary, out_dir)
        translated_df = read_batches(spark, f"{out_dir}/english")
        assert_same_rows(
            translated_df.select("page_id", "doc_no"), [(1, "1"), (2, "2")]
        )
        assert read_batches(spark, f"{out_dir}/quarantine").count() == 1


def test_upsert_counts_late_record_without_overwriting_latest(
    spark, land, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "COMPACT_AFTER", 2)
    out_dir = f"{tmp_path}/out"
    deed = {"office": "o", "reg_year": "2020", "doc_no": "1", "scraped_at": NOON}
    records_stream = land(
        "deed_records", {**deed, "row_index": 1}, {**deed, "row_index": 2, "office": ""}
    )
    simulate_crash_after_write(
        monkeypatch, "/changes/", lambda: upsert_deeds(records_stream, out_dir)
    )
    late_record = {**deed, "row_index": 3, "scraped_at": NOON - timedelta(days=30)}
    current_df = upsert_deeds(land("deed_records", late_record), out_dir).read(spark)
    assert to_tuples(current_df.select("row_index", "first_seen_at", "times_seen")) == [
        (1, late_record["scraped_at"], 2)
    ]
    assert all("snapshots" in file for file in current_df.inputFiles())
    assert to_tuples(spark.read.parquet(f"{out_dir}/keyless").select("row_index")) == [
        (2,)
    ]


def test_late_failure_merges_two_bursts_into_one_outage(
    spark, land, tmp_path, monkeypatch
):
    def make_failed_response(minute):
        return minute, f"https://Host/{minute % 2}", NOON + timedelta(minutes=minute)

    out_dir = f"{tmp_path}/out"
    responses_stream = land("pdf_responses", *map(make_failed_response, (0, 1, 11, 12)))
    simulate_crash_after_write(
        monkeypatch, "/changes/", lambda: track_outages(responses_stream, out_dir)
    )
    assert track_outages(responses_stream, out_dir).isEmpty()
    assert to_tuples(
        track_outages(land("pdf_responses", make_failed_response(6)), out_dir)
    ) == [("host", NOON, NOON + timedelta(minutes=12), 5, 2)]


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_alerts_are_deduplicated_across_crashes_and_include_new_searches(
    spark, land, setting, tmp_path, broadcast_limit
):
    scope = {"search_year": "2020", "district": "d", "taluka": "t", "village": "v"}
    deed = {**scope, "office": "o", "reg_year": "2020", "doc_no": "1"}
    for row_index, request_ids in enumerate(([1], [1, 2])):
        search_requests = [{**scope, "request_id": n} for n in request_ids]
        records_stream = land("deed_records", {**deed, "row_index": row_index})
        with setting(BROADCAST_LIMIT_SETTING, broadcast_limit):
            raise_alerts(
                records_stream,
                create_df(spark, "search_requests", search_requests),
                str(tmp_path),
            )
            remove_last_commit(tmp_path)
            raise_alerts(
                records_stream,
                create_df(spark, "search_requests", search_requests),
                str(tmp_path),
            )
    alerts_df = spark.read.parquet(f"{tmp_path}/alerts")
    assert_same_rows(alerts_df.select("request_id", "row_index"), [(1, 0), (2, 1)])


def test_download_is_extracted_exactly_once_despite_crash(
    spark, land, tmp_path, monkeypatch
):
    def make_response(response_id):
        return (
            response_id,
            "https://a",
            NOON,
            200,
            None,
            None,
            build_pdf(draw_pdf_text(str(response_id), 0, 0)),
        )

    out_dir = f"{tmp_path}/out"
    responses_stream = land("pdf_responses", make_response(1))
    simulate_crash_after_write(
        monkeypatch,
        "/documents/",
        lambda: extract_new_downloads(responses_stream, out_dir),
    )
    extract_new_downloads(land("pdf_responses", make_response(2)), out_dir)
    documents_df = read_batches(spark, f"{out_dir}/documents")
    assert_same_rows(
        documents_df.select("response_id", "non_table_text"), [(1, "1"), (2, "2")]
    )


def test_link_listed_before_crash_is_matched_to_later_download(
    spark, land, tmp_path, monkeypatch
):
    out_dir = f"{tmp_path}/out"
    downloaded_at = NOON + timedelta(hours=1)
    records_stream = land(
        "deed_records", {"row_index": 1, "index2_url": "https://a", "scraped_at": NOON}
    )
    responses_stream = land("pdf_responses", (1, "https://a", NOON, 500))
    simulate_crash_after_write(
        monkeypatch,
        "/changes/",
        lambda: track_links(records_stream, responses_stream, out_dir),
    )
    links_table = track_links(
        records_stream,
        land("pdf_responses", (2, "https://a", downloaded_at, 200)),
        out_dir,
    )
    assert to_tuples(links_table.read(spark)) == [
        ("https://a", NOON, downloaded_at, "on_time")
    ]


def test_translation_call_is_counted_exactly_once_despite_crash(
    spark, land, tmp_path, monkeypatch
):
    out_dir = f"{tmp_path}/out"
    calls_stream = land("translation_log", (1, NOON, "four", 429))
    simulate_crash_after_write(
        monkeypatch, "/changes/", lambda: track_usage(calls_stream, out_dir)
    )
    usage_df = track_usage(land("translation_log", (2, NOON, "ab", 200)), out_dir).read(
        spark
    )
    assert to_tuples(usage_df.drop("window_start")) == [(2, 6, 1, 1)] * 4
