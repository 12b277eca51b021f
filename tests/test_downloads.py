"""Tests for manifests, downloads, file storage and PDF decoding."""

import re
import time
from itertools import pairwise

import pytest
from pyspark import TaskContext

from deedmill.plans.downloads.archive import (
    archive_manifests,
    audit_archive,
    store_contents,
)
from deedmill.plans.extracts.documents import decode_objects, audit_later_pages
from deedmill.sources.downloads import LiveDownloader, RecordedDownloader, http_get
from deedmill.sources.extract_format import decode_extract
from deedmill.sources.files import read_files, read_manifest_files, save_files
from deedmill.sources.inputs import load
from deedmill.sources.manifests import parse_manifest_entries, write_manifest
from deedmill.sources.tables import ParquetTable
from tests.support import (
    NOON,
    CallLog,
    assert_same_rows,
    make_echo_client,
    create_df,
    build_pdf,
    draw_pdf_text,
    get_query_plan,
    to_tuples,
)


def test_manifest_round_trip_preserves_order(spark, tmp_path):
    urls = [
        "https://a.example/?x=1,2",
        ' https://a.example/"q" ',
        "https://a.example/दस्त",
    ]
    entries = create_df(
        spark, "sl_no bigint, pdf_urls string", list(enumerate(urls, 1))[::-1]
    )
    write_manifest(entries, f"{tmp_path}/manifest", entries_per_file=1)
    files = read_manifest_files(spark, f"{tmp_path}/manifest")
    assert files.count() == len(urls)
    parsed_entries = parse_manifest_entries(files, ParquetTable(f"{tmp_path}/unusable"))
    assert_same_rows(parsed_entries.select("sl_no", "pdf_urls"), entries)


def test_live_downloads_deduplicate_urls_save_per_entry_and_continue_on_error(
    spark, tmp_path, caplog
):
    call_log = CallLog(tmp_path / "calls.jsonl")
    output_dir = tmp_path / "an archive"
    csv_texts = [
        'pdf_urls\nhttps://a\n""\nhttps://refused\nhttps://a\n',
        "links\nhttps://b\n",
    ]
    manifests = create_df(
        spark, "manifest_files", [(n, NOON, text) for n, text in enumerate(csv_texts)]
    )
    downloader = LiveDownloader(make_echo_client(call_log), pause_seconds=0)
    for run in (1, 2):
        archive = archive_manifests(manifests, downloader, str(output_dir))
        assert sorted(call_log.read()) == ["https://a"] + ["https://refused"] * run
    assert_same_rows(
        archive.entries.select("sl_no", "error", "failure"),
        [
            (1, None, None),
            (2, "missing_url", None),
            (3, "fetch_failed", "OSError: refused"),
            (4, None, None),
        ],
    )
    saved_files = {
        file.name: file.read_bytes() for file in (output_dir / "out").iterdir()
    }
    assert saved_files == {"1.pdf": b"https://a", "4.pdf": b"https://a"}
    assert not any((output_dir / "_staging").iterdir())
    assert "1 manifests lack the column pdf_urls" in caplog.text
    assert to_tuples(spark.read.parquet(f"{output_dir}/unusable_manifests")) == [
        (1, NOON, "links", 1)
    ]


def test_interrupted_run_resumes_after_completed_batches(spark, tmp_path):
    call_log = CallLog(tmp_path / "calls.jsonl")
    urls = [f"https://a/{n}" for n in range(6)]
    manifests = create_df(
        spark, "manifest_files", [(1, NOON, "\n".join(["pdf_urls", *urls]))]
    )

    class InterruptingDownloader(LiveDownloader):
        def fetch(self, batch):
            if call_log.path.exists() and len(call_log.read()) == 4:
                raise InterruptedError
            return super().fetch(batch)

    with pytest.raises(InterruptedError):
        archive_manifests(
            manifests,
            InterruptingDownloader(make_echo_client(call_log), 2, 0, 2),
            str(tmp_path),
        )
    archive_manifests(
        manifests, LiveDownloader(make_echo_client(call_log), 2, 0), str(tmp_path)
    )
    assert sorted(call_log.read()) == urls
    assert [(tmp_path / "out" / f"{n + 1}.pdf").read_text() for n in range(6)] == urls


def test_recorded_downloader_fetch_plan_has_no_sort_or_shuffle(spark, data_dir):
    responses = load(spark, data_dir, "pdf_responses")
    downloads = RecordedDownloader(responses).fetch(
        create_df(spark, "url string", [("https://a",)])
    )
    assert not re.search("Sort|Window|Exchange (hash|range)", get_query_plan(downloads))


def test_per_host_rate_limit_applies_across_connections(spark):
    downloader = LiveDownloader(lambda url: b"%f" % time.time(), pause_seconds=0.3)
    urls = [(f"https://{host}/{n}",) for host in ("a", "A") for n in range(2)]
    downloads = downloader.fetch(create_df(spark, "url string", urls))
    request_times = sorted(float(content) for _, content, _ in to_tuples(downloads))
    assert all(later - earlier >= 0.3 for earlier, later in pairwise(request_times))
    assert LiveDownloader().pause_seconds == 2


def test_many_hosts_use_all_connections(spark):
    downloader = LiveDownloader(
        lambda url: b"%d" % TaskContext.get().partitionId(), 8, 0
    )
    downloads = downloader.fetch(
        spark.range(200).selectExpr("'https://' || id AS url").distinct()
    )
    assert len({partition_id for _, partition_id, _ in to_tuples(downloads)}) == 8


def test_read_files_includes_hidden_nested_and_empty_files(spark, tmp_path):
    names = [
        ".d.pdf",
        "B.PDF",
        "_c.pdf",
        "_sub/k=v/a b%20दस्त.pdf",
        "a.pdf",
        "empty.pdf",
    ]
    contents = dict.fromkeys([*names, "notes.txt", "_staging/half.pdf"], b"x") | {
        "empty.pdf": b""
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    assert_same_rows(
        read_files(spark, str(tmp_path), ["pdf"]).select("file_no", "name", "content"),
        [(n, name, contents[name]) for n, name in enumerate(names)],
    )


def test_audit_archive_reports_status_of_each_file(spark, tmp_path):
    payloads = [("a", build_pdf("", "")), ("b", b"made-up error page")]
    responses = [
        (n, url, NOON, 200, None, None, data) for n, (url, data) in enumerate(payloads)
    ]
    manifests = create_df(
        spark, "manifest_files", [(1, NOON, "pdf_urls\na\nb\na\na\nfailed")]
    )
    downloader = RecordedDownloader(create_df(spark, "pdf_responses", responses))
    archive_manifests(manifests, downloader, str(tmp_path))
    (tmp_path / "out/3.pdf").write_bytes(b"")
    (tmp_path / "out/4.pdf").rename(tmp_path / "out/_4.PDF")
    assert_same_rows(
        audit_archive(spark, str(tmp_path)).drop("size_bytes"),
        [
            ("out/1.pdf", 1, 2, "intact"),
            ("out/2.pdf", 2, None, "unreadable"),
            ("out/3.pdf", 3, None, "altered"),
            ("out/4.pdf", 4, None, "missing"),
            ("out/_4.PDF", None, 2, "unlisted"),
        ],
    )


def test_audit_later_pages_reports_scanned_second_page(spark):
    text_page = draw_pdf_text("abc", 0, 0)
    scanned_page = "q 600 0 0 800 0 0 cm /Im0 Do Q"
    contents = [
        build_pdf(text_page),
        build_pdf(text_page, scanned_page),
        build_pdf(scanned_page, text_page + "0 0 9 9 re S", ""),
    ]
    files = create_df(spark, "id int, content binary", enumerate(contents))
    assert_same_rows(audit_later_pages(files, "id"), [(1, 2, 3, 0, 0), (2, 3, 0, 3, 1)])


def test_http_get_rejects_file_urls():
    with pytest.raises(ValueError, match="not a web address"):
        http_get("file:///etc/hostname")


def test_save_files_rejects_path_traversal(spark, tmp_path):
    files = create_df(spark, "path string, content binary", [("a/../../escaped", b"x")])
    with pytest.raises(Exception, match="inside the output folder"):
        save_files(files, f"{tmp_path}/out", "path", "content")


def test_failed_save_leaves_no_partial_file(spark, tmp_path):
    (tmp_path / "taken by a folder").mkdir()
    files = create_df(
        spark, "path string, content binary", [("taken by a folder", b"x")]
    )
    with pytest.raises(Exception, match="directory"):
        save_files(files, str(tmp_path), "path", "content")
    assert not any(path.is_file() for path in tmp_path.rglob("*"))


def test_content_store_deduplicates_files(spark, tmp_path):
    old_pdf = build_pdf("")
    new_pdf = build_pdf("", "")
    payloads = [("a", old_pdf), ("b", old_pdf), ("a", new_pdf), ("b", new_pdf[:-9])]
    responses = [
        (n, url, NOON, 200, None, None, data) for n, (url, data) in enumerate(payloads)
    ]
    store_contents(create_df(spark, "pdf_responses", responses), str(tmp_path))
    contents = spark.read.parquet(f"{tmp_path}/contents")
    current_files = spark.read.parquet(f"{tmp_path}/current_files").join(
        contents, "sha256"
    )
    assert contents.count() == 2
    assert_same_rows(
        current_files.select("url", "content"), [("a", new_pdf), ("b", old_pdf)]
    )


def test_decoder_computes_text_and_path_bounding_boxes():
    content_stream = (
        "BT /F1 10 Tf 20 700 Td <0061> Tj <0062> Tj 0 -20 Td <0915> Tj ET\n"
        "% 1 1 m 2 2 l S\n"
        "q 2 0 0 2 10 0 cm 0 0 5 -5 re f /Im0 Do Q\n"
        "1 2 m 3 4 l S 0 0 m 1 0 l 1 1 l S 0 0 9 9 re W n"
    )
    assert decode_extract(build_pdf("", content_stream, compress=True), {1}) == [
        None,
        [
            ("char", "a", 20, 90, 25, 100),
            ("char", "b", 25, 90, 30, 100),
            ("char", "क", 20, 110, 25, 120),
            ("rect", None, 10, 800, 20, 810),
            ("line", None, 1, 796, 3, 798),
            ("curve", None, 0, 799, 1, 800),
        ],
    ]


def test_decode_objects_reports_unreadable_files_and_continues(spark, tmp_path):
    # Files 1 to 3 are deliberately corrupt or unsupported by the decoder.
    valid_pdf = build_pdf(draw_pdf_text("skipped", 0, 0), draw_pdf_text("ab", 0, 0))
    contents = [
        valid_pdf,
        valid_pdf[:50],
        b"%PDF-1.4 nothing %%EOF",
        build_pdf("", "BT (plain) Tj ET"),
    ]
    unreadable_table = ParquetTable(str(tmp_path))
    files = create_df(spark, "id int, content binary", enumerate(contents))
    objects = decode_objects(files, "id", unreadable_table, pages=[1])
    assert_same_rows(
        objects.select("id", "page_no", "obj_id", "text", "x1"),
        [(0, 1, 0, "a", 5.0), (0, 1, 1, "b", 10.0)],
    )
    assert_same_rows(unreadable_table.read(spark).select("id"), [(1,), (2,), (3,)])


def test_decode_objects_accepts_custom_decoder(spark, tmp_path):
    def stub_decoder(content, page_numbers):
        return [[("char", None, 0, 0, 1, 1), ("char", "x", 1, 0, 2, 1)]]

    files = create_df(spark, "id int, content binary", [(1, b"%PDF-2.0 %%EOF")])
    objects = decode_objects(files, "id", ParquetTable(str(tmp_path)), stub_decoder)
    assert_same_rows(objects.select("obj_id", "text"), [(0, None), (1, "x")])
