"""Validate saved searches and run them against captured pages or stored records."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, nullif, struct, when

from deedmill.listing import CELLS, PLACE, SEARCH_SCOPE
from deedmill.operators.glossary import Glossary
from deedmill.operators.headers import with_source_headers
from deedmill.operators.html import (
    accepted_records,
    extract_listing_rows,
    rejected_rows,
)
from deedmill.operators.ordering import with_ordinal
from deedmill.operators.search import filter_requested_pages, search
from deedmill.operators.translation import DEFAULT_SOURCE, ERROR_COLUMN, Translator
from deedmill.plans.translation.tables import validate_target_location, translate_table
from deedmill.sources.inputs import load
from deedmill.sources.tables import ParquetTable, Table
from deedmill.workspace import (
    materialize,
    create_scratch_folder,
    repartition_small_input,
)

log = logging.getLogger(__name__)


class SearchReport(NamedTuple):
    rows_scraped: int
    rows_written: int


def search_to_english(
    requests: DataFrame,
    pages: DataFrame,
    translator: Translator,
    *,
    raw: Table,
    english: Table,
    quarantine: Table,
    src: str = DEFAULT_SOURCE,
) -> SearchReport:
    """Run each request against `pages` and write the matching deeds to the raw and English tables.

    Only requested pages are parsed, once each even if several requests match. The raw table is
    fully written before translation starts, so a translation service failure loses no scraped data.
    """
    spark = pages.sparkSession
    validate_target_location(spark, raw, english)
    rows = materialize(
        extract_listing_rows(filter_requested_pages(pages, requests), SEARCH_SCOPE)
    )
    quarantine.write(rejected_rows(rows))

    order_by = ["request_id", "page_id", "row_no"]
    matches = search(accepted_records(rows), requests, spread_by="page_id").select(
        *order_by, *CELLS
    )
    numbered = with_ordinal(materialize(matches), order_by, "row_index")
    report = SearchReport(
        raw.write(with_source_headers(numbered)),
        translate_table(spark, raw, english, translator, src=src, replace=True),
    )
    log.info("scraped %d rows and wrote %d in English", *report)
    return report


def validate_requests(requests: DataFrame, villages: DataFrame) -> DataFrame:
    """Report each request's first invalid dropdown and the earliest request it duplicates, if any."""
    dedup_key = struct(*SEARCH_SCOPE, "free_text")
    enriched = requests.withColumn("form", dedup_key)
    enriched = enriched.join(
        enriched.groupBy("form").agg(F.min("request_id").alias("first")), "form"
    )
    verdict = when(
        ~expr(r"search_year RLIKE '\\A[0-9]{4}\\z'").eqNullSafe(True), "bad_year"
    )
    for depth, level in enumerate(PLACE, start=1):
        valid_options = villages.select(
            *PLACE[:depth], lit(True).alias(f"has_{level}")
        ).distinct()
        enriched = enriched.join(valid_options, list(PLACE[:depth]), "left")
        verdict = verdict.when(isnull(f"has_{level}"), f"unknown_{level}")
    return enriched.select(
        "request_id",
        verdict.otherwise("ok").alias("verdict"),
        nullif("first", "request_id").alias("repeats_request"),
    )


def listing_search_to_english_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every saved search on the captured pages and return the matching deeds in English."""
    out_dir = out_dir or create_scratch_folder(spark)
    english = ParquetTable(f"{out_dir}/english")
    search_to_english(
        load(spark, data_dir, "search_requests"),
        repartition_small_input(load(spark, data_dir, "result_pages")),
        Glossary(load(spark, data_dir, "glossary")),
        raw=ParquetTable(f"{out_dir}/raw"),
        english=english,
        quarantine=ParquetTable(f"{out_dir}/quarantine"),
    )
    return english.read(spark).drop(ERROR_COLUMN)


def saved_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored records matching each saved search, with the cell that matched the query."""
    records = load(spark, data_dir, "deed_records")
    matches = search(
        records, load(spark, data_dir, "search_requests"), spread_by="row_index"
    )
    return matches.select("request_id", "row_index", "office", "doc_no", "matched_cell")


def search_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag saved searches that are duplicates or use values missing from the portal's dropdowns."""
    return validate_requests(
        load(spark, data_dir, "search_requests"),
        load(spark, data_dir, "portal_villages"),
    )
