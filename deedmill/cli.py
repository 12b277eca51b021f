"""Turn property-deed listings and PDF extracts into tables.

A TABLE is a Parquet location, or db:NAME for a table of the database that the Spark settings
spark.deedmill.jdbc.* describe.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from deedmill.jobs import JOBS, run_job
from deedmill.listing import PARTY_NAMES, SALE_PARTY_NAMES
from deedmill.operators.glossary import Glossary, PhraseGlossary
from deedmill.operators.headers import with_cell_names
from deedmill.operators.translation import (
    DEFAULT_SOURCE,
    DistinctTranslator,
    ServiceTranslator,
    Translator,
)
from deedmill.plans.downloads.archive import archive_manifests, audit_archive
from deedmill.plans.extracts.documents import decode_objects, extract_manifests
from deedmill.plans.listings.database import configured_table, store_records
from deedmill.plans.listings.scrape import append_pages, scrape_pages
from deedmill.plans.listings.searches import search_to_english
from deedmill.plans.quotes.messages import SCHEDULE, fetch_replies, get_daily_messages
from deedmill.plans.translation.slices import translate_in_slices
from deedmill.plans.translation.tables import translate_table
from deedmill.session import build_session
from deedmill.sources.downloads import (
    Downloader,
    LiveDownloader,
    RecordedDownloader,
    http_get,
)
from deedmill.sources.extract_format import decode_extract
from deedmill.sources.files import (
    list_files,
    read_manifest_files,
    read_page_files,
    with_contents,
)
from deedmill.sources.tables import ParquetTable, Table, publish
from deedmill.sources.translation_service import HttpTranslationService
from deedmill.streaming.downloads import (
    extract_new_downloads,
    track_links,
    track_outages,
)
from deedmill.streaming.listings import raise_alerts, refresh_listings, upsert_deeds
from deedmill.streaming.runs import read_landing_stream
from deedmill.streaming.translation import track_usage
from deedmill.workspace import materialize, repartition_small_input

API_KEY_VARIABLE = "DEEDMILL_TRANSLATION_KEY"

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deedmill").setLevel(logging.INFO)
    options.command(build_session(f"deedmill {options.command.__name__}"), options)


def scrape(spark: SparkSession, options: Options) -> None:
    """Replace or extend the raw table with the deeds on captured pages."""
    job = append_pages if options.append else scrape_pages
    raw = _get_table(spark, options.raw)
    quarantine = ParquetTable(options.quarantine)
    job(_read_pages(spark, options), raw, quarantine, options.run_date)


def search(spark: SparkSession, options: Options) -> None:
    """Run saved searches on captured pages, and store the deeds raw and in English."""
    search_to_english(
        _read_table(spark, options.requests),
        _read_pages(spark, options),
        _build_translator(spark, options),
        raw=_get_table(spark, options.raw),
        english=_get_table(spark, options.english),
        quarantine=ParquetTable(options.quarantine),
        src=options.source_language,
    )


def translate(spark: SparkSession, options: Options) -> None:
    """Translate a raw table into a new English table."""
    headers = (
        _build_translator(spark, options, PhraseGlossary)
        if options.translate_headers
        else None
    )
    translate_table(
        spark,
        _get_table(spark, options.raw),
        _get_table(spark, options.english),
        _build_translator(spark, options),
        src=options.source_language,
        replace=options.replace,
        header_translator=headers,
        party_names=SALE_PARTY_NAMES if options.giver_is_seller else PARTY_NAMES,
    )


def translate_slices(spark: SparkSession, options: Options) -> None:
    """Translate a raw table in slices of 100 rows, resuming where the last run stopped."""
    translate_in_slices(
        with_cell_names(_read_table(spark, options.raw)),
        options.out,
        _build_translator(spark, options),
        src=options.source_language,
        first_slice=options.first_slice,
    )


def copy(spark: SparkSession, options: Options) -> None:
    """Copy the index and the nine cells of a raw table, into or out of a database."""
    records = with_cell_names(_read_table(spark, options.raw))
    store_records(
        records,
        _get_table(spark, options.to),
        "replace" if options.replace else "create",
    )


def download(spark: SparkSession, options: Options) -> None:
    """Download the PDFs that manifests list, one numbered file per entry."""
    archive_manifests(
        _read_manifests(spark, options), _build_downloader(spark, options), options.out
    )


def extract(spark: SparkSession, options: Options) -> None:
    """Download the PDFs that manifests list, and read the text and table of each first page."""
    downloader = _build_downloader(spark, options)
    extract_manifests(
        _read_manifests(spark, options), downloader, options.out, options.decoder
    )


def verify(spark: SparkSession, options: Options) -> None:
    """Check the files of a download folder against its log, and store a verdict for each."""
    verdicts = publish(
        audit_archive(spark, options.archive, options.decoder), options.report
    )
    verdicts.groupBy("verdict").count().show()


def decode(spark: SparkSession, options: Options) -> None:
    """Expand PDFs into positioned characters and shapes, in the shape of page_objects."""
    if options.pdf_folder:
        listed = list_files(spark, options.pdf_folder, ["pdf"])
        listed = publish(
            listed.withColumnRenamed("file_no", "doc_id"), f"{options.out}/files"
        )
        files = with_contents(listed, options.pdf_folder)
    else:
        responses = repartition_small_input(
            _read_table(spark, options.responses)
        ).filter("status = 200")
        files = responses.withColumnRenamed("response_id", "doc_id")
    unreadable = ParquetTable(f"{options.out}/unreadable")
    objects = decode_objects(
        files, "doc_id", unreadable, options.decoder, options.page_numbers
    )
    ParquetTable(f"{options.out}/page_objects.parquet").write(objects)


def quote(spark: SparkSession, options: Options) -> None:
    """Append the day's date and quotation messages to a table. Missed days are not caught up."""
    if options.url:
        replies = fetch_replies(spark, options.url, options.client)
    else:
        replies = _read_table(spark, options.replies)
    messages = materialize(get_daily_messages(replies, options.day))
    _get_table(spark, options.to).write(messages, "append")
    messages.select("date_message", "quote_message").show(truncate=False)


def refresh(spark: SparkSession, options: Options) -> None:
    """Add the deeds of newly landed pages to the English table, then stop."""
    pages = read_landing_stream(
        spark, f"{options.landing}/result_pages", "result_pages"
    )
    refresh_listings(
        pages, _build_translator(spark, options), options.out, options.source_language
    )


def follow(spark: SparkSession, options: Options) -> None:
    """Bring a table up to date with newly landed records, downloads or calls, then stop."""

    def landed(table: str) -> DataFrame:
        return read_landing_stream(spark, f"{options.landing}/{table}", table)

    match options.table:
        case "current_deeds":
            upsert_deeds(landed("deed_records"), options.out)
        case "alerts":
            requests = _read_table(spark, f"{options.landing}/search_requests")
            raise_alerts(landed("deed_records"), requests, options.out)
        case "documents":
            extract_new_downloads(landed("pdf_responses"), options.out, options.decoder)
        case "outages":
            track_outages(landed("pdf_responses"), options.out)
        case "links":
            track_links(landed("deed_records"), landed("pdf_responses"), options.out)
        case "usage":
            track_usage(landed("translation_log"), options.out)


def run(spark: SparkSession, options: Options) -> None:
    """Run a job on a folder of input tables, and store its result and whatever else it writes."""
    run_job(spark, options.job, options.data, options.out)


def _get_table(spark: SparkSession, location: str) -> Table:
    if location.startswith("db:"):
        return configured_table(spark, location.removeprefix("db:"))
    return ParquetTable(location)


def _read_table(spark: SparkSession, location: str) -> DataFrame:
    return _get_table(spark, location).read(spark)


def _read_pages(spark: SparkSession, options: Options) -> DataFrame:
    if options.html_folder:
        return read_page_files(
            spark, options.html_folder, options.page_url, options.scope
        )
    return repartition_small_input(_read_table(spark, options.pages))


def _read_manifests(spark: SparkSession, options: Options) -> DataFrame:
    if options.csv_folder:
        return read_manifest_files(spark, options.csv_folder)
    return _read_table(spark, options.manifests)


def _build_downloader(spark: SparkSession, options: Options) -> Downloader:
    if options.responses:
        return RecordedDownloader(_read_table(spark, options.responses))
    return LiveDownloader(options.client, options.connections)


def _build_translator(
    spark: SparkSession, options: Options, glossary: type[Glossary] = Glossary
) -> Translator:
    if options.glossary:
        return glossary(_read_table(spark, options.glossary))
    api_key = os.environ.get(API_KEY_VARIABLE)
    service = options.service or HttpTranslationService(options.service_url, api_key)
    # Only slices are retried by a later run. Other commands must not store an outage as nulls.
    stops = options.command is not translate_slices
    return DistinctTranslator(
        ServiceTranslator(
            service, connections=options.connections, stop_on_outage=stops
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *option_sets: Callable, **locations: str):
        name = command.__name__.replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for option, kind in locations.items():
            sub.add_argument(f"--{option}", required=True, metavar=kind)
        for add_options in option_sets:
            add_options(sub)
        return sub

    sub = add(scrape, _reading_pages, raw="TABLE", quarantine="FOLDER")
    sub.add_argument("--append", action="store_true", help="keep the stored rows")
    sub.add_argument(
        "--run-date", type=date.fromisoformat, help="load date; today by default"
    )

    tables = {"raw": "TABLE", "english": "TABLE"}
    add(
        search,
        _reading_pages,
        _translating,
        requests="TABLE",
        **tables,
        quarantine="FOLDER",
    )

    sub = add(translate, _translating, _replacing, **tables)
    names = sub.add_mutually_exclusive_group()
    names.add_argument(
        "--translate-headers", action="store_true", help="translate column names"
    )
    names.add_argument(
        "--giver-is-seller", action="store_true", help="swap the two party names"
    )

    sub = add(translate_slices, _translating, raw="TABLE", out="FOLDER")
    sub.add_argument(
        "--first-slice", type=int, help="translate again from this slice on"
    )

    add(copy, _replacing, raw="TABLE", to="TABLE")
    add(download, _downloading, out="FOLDER")
    add(extract, _downloading, _decoding, out="FOLDER")
    add(verify, _decoding, archive="FOLDER", report="FOLDER")

    sub = add(decode, _decoding, out="FOLDER")
    _add_exclusive_options(sub, responses="TABLE", pdf_folder="FOLDER")
    sub.add_argument(
        "--page-numbers", type=int, nargs="+", help="from 0; all pages by default"
    )

    sub = add(quote, to="TABLE")
    sub.epilog = f"Run it from cron with the schedule {SCHEDULE}"
    _add_exclusive_options(sub, url="URL", replies="TABLE")
    _add_plugin_option(sub, "--client", http_get)
    sub.add_argument("--day", type=date.fromisoformat, help="today by default")

    add(refresh, _translating, landing="FOLDER", out="FOLDER")

    sub = add(follow, _decoding, landing="FOLDER", out="FOLDER")
    followed = ("current_deeds", "alerts", "documents", "outages", "links", "usage")
    sub.add_argument(
        "table", choices=followed, help="alerts also reads FOLDER/search_requests"
    )

    sub = add(run, data="FOLDER", out="FOLDER")
    sub.add_argument("job", choices=JOBS, metavar="JOB")
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    return parser


def _add_exclusive_options(
    parser: argparse.ArgumentParser, **alternatives: str
) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    for option, kind in alternatives.items():
        group.add_argument(f"--{option.replace('_', '-')}", metavar=kind)


def _add_plugin_option(
    parser: argparse.ArgumentParser, option: str, default: Callable | None = None
) -> None:
    parser.add_argument(
        option, type=resolve_name, default=default, metavar="MODULE:FUNCTION"
    )


def _reading_pages(parser: argparse.ArgumentParser) -> None:
    _add_exclusive_options(parser, pages="TABLE", html_folder="FOLDER")
    parser.add_argument(
        "--page-url", help="what relative links in saved pages resolve against"
    )
    parser.add_argument(
        "--scope",
        nargs=4,
        metavar=("YEAR", "DISTRICT", "TALUKA", "VILLAGE"),
        help="what the saved pages were searched for; by default their four subfolders say so",
    )


def _translating(parser: argparse.ArgumentParser) -> None:
    service = parser.add_mutually_exclusive_group(required=True)
    service.add_argument("--glossary", metavar="TABLE")
    service.add_argument(
        "--service-url", metavar="URL", help=f"key in ${API_KEY_VARIABLE}"
    )
    _add_plugin_option(service, "--service")
    parser.add_argument(
        "--source-language", default=DEFAULT_SOURCE, help="hi, mr or auto"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="parallel calls to a service"
    )


def _downloading(parser: argparse.ArgumentParser) -> None:
    _add_exclusive_options(parser, manifests="TABLE", csv_folder="FOLDER")
    parser.add_argument(
        "--responses", metavar="TABLE", help="answer from this, not the network"
    )
    _add_plugin_option(parser, "--client", http_get)
    parser.add_argument(
        "--connections", type=int, default=8, help="hosts served at once"
    )


def _decoding(parser: argparse.ArgumentParser) -> None:
    _add_plugin_option(parser, "--decoder", decode_extract)


def _replacing(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--replace", action="store_true", help="overwrite an existing table"
    )
