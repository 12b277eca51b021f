"""Ingest captured result pages into the raw deed records table."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_date, lit, posexplode

from deedmill.listing import CELLS, SEARCH_SCOPE
from deedmill.operators.headers import (
    with_cell_names,
    with_row_index,
    with_source_headers,
)
from deedmill.operators.html import (
    accepted_records,
    extract_listing_rows,
    rejected_rows,
)
from deedmill.operators.ordering import with_ordinal
from deedmill.sources.inputs import load
from deedmill.sources.tables import ParquetTable, Table, publish
from deedmill.workspace import (
    materialize,
    create_scratch_folder,
    repartition_small_input,
)

log = logging.getLogger(__name__)

RAW_COLUMNS = (
    "row_index",
    "page_id",
    "row_no",
    *SEARCH_SCOPE,
    *CELLS,
    "scraped_at",
    "load_date",
)


class AppendReport(NamedTuple):
    rows_added: int
    rows_in_all: int


def scrape_pages(
    pages: DataFrame, raw: Table, quarantine: Table, run_date: date | None = None
) -> int:
    """Overwrite `raw` with the deeds listed on `pages` and return the row count.

    Records are indexed from 0 in page and row order, and use the portal's headers as column
    names. `quarantine` is overwritten with the rejected rows.
    """
    rows = _materialize_listing_rows(pages)
    quarantine.write(rejected_rows(rows))
    return raw.write(with_source_headers(_build_raw_records(rows, 0, run_date)))


def append_pages(
    pages: DataFrame, raw: Table, quarantine: Table, run_date: date | None = None
) -> AppendReport:
    """Append the deeds listed on `pages` to `raw`, continuing its row index.

    New rows have `load_date` set to `run_date`, which defaults to the current date.
    """
    spark = pages.sparkSession
    existing_count, start_index = 0, 0
    existing = raw.read(spark) if raw.exists(spark) else None
    if existing is not None:
        stats = with_row_index(existing).selectExpr(
            "count(*)", "coalesce(max(row_index) + 1, 0)"
        )
        existing_count, start_index = stats.first()
    rows = _materialize_listing_rows(pages)
    records = _build_raw_records(rows, start_index, run_date)
    aligned = (
        with_source_headers(records)
        if existing is None
        else _align_to_schema(records, existing)
    )
    quarantine.write(rejected_rows(rows), "append")
    rows_added = raw.write(aligned, "append")
    log.info("added %d rows, %d in all", rows_added, existing_count + rows_added)
    return AppendReport(rows_added, existing_count + rows_added)


def import_records(records: DataFrame, raw: Table) -> int:
    """Overwrite `raw` with historical records, using nulls for their unknown pages and load dates."""
    missing_cols = {"page_id": "bigint", "row_no": "int", "load_date": "date"}
    padded = records.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing_cols.items()}
    )
    return raw.write(with_source_headers(padded.select(*RAW_COLUMNS)))


def listing_row_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing cell, with the extract URL in place of its link text."""
    rows = extract_listing_rows(
        repartition_small_input(load(spark, data_dir, "result_pages"))
    )
    return rows.select(
        "page_id", "row_no", posexplode("cells").alias("cell_no", "cell_value")
    )


def listing_rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return listing rows that do not have nine cells or lack the extract URL."""
    out_dir = out_dir or create_scratch_folder(spark)
    rows = extract_listing_rows(
        repartition_small_input(load(spark, data_dir, "result_pages"))
    )
    return publish(rejected_rows(rows), f"{out_dir}/quarantine").drop("cells")


def listing_scrape_to_raw_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the raw table from all captured pages and return its records."""
    out_dir = out_dir or create_scratch_folder(spark)
    raw = ParquetTable(f"{out_dir}/raw")
    pages = repartition_small_input(load(spark, data_dir, "result_pages"))
    scrape_pages(pages, raw, ParquetTable(f"{out_dir}/quarantine"))
    return with_cell_names(raw.read(spark)).select(
        "row_index", "page_id", "row_no", *CELLS
    )


def raw_table_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = date(2024, 4, 1),
) -> DataFrame:
    """Copy the stored records to a raw table, append the captured pages and return all rows.

    The default run date is fixed for reproducibility; `append_pages` defaults to the current date.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    raw = ParquetTable(f"{out_dir}/raw")
    import_records(load(spark, data_dir, "deed_records"), raw)
    pages = repartition_small_input(load(spark, data_dir, "result_pages"))
    append_pages(pages, raw, ParquetTable(f"{out_dir}/quarantine"), run_date)
    return with_cell_names(raw.read(spark)).select(
        "row_index", *CELLS, "scraped_at", "load_date"
    )


def _materialize_listing_rows(pages: DataFrame) -> DataFrame:
    return materialize(extract_listing_rows(pages, [*SEARCH_SCOPE, "captured_at"]))


def _build_raw_records(
    rows: DataFrame, start_index: int, run_date: date | None
) -> DataFrame:
    return (
        with_ordinal(
            accepted_records(rows), ["page_id", "row_no"], "row_index", start_index
        )
        .withColumnRenamed("captured_at", "scraped_at")
        .withColumn("load_date", lit(run_date) if run_date else current_date())
        .select(*RAW_COLUMNS)
    )


def _align_to_schema(records: DataFrame, target: DataFrame) -> DataFrame:
    return records.select(with_row_index(with_cell_names(target)).columns).toDF(
        *target.columns
    )
