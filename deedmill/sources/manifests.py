"""Parse and write the CSV manifests that list the PDFs to download.

Spark's CSV reader assumes all files share a header and does not preserve record order. Each
manifest has its own header and its entries are numbered in file order, so manifests are parsed
with column expressions instead.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from deedmill.operators.ordering import with_ordinal
from deedmill.sources.tables import Table
from deedmill.workspace import materialize

log = logging.getLogger(__name__)

URL_COLUMN = "pdf_urls"
# Each manifest is parsed by a single task, so cap the size of the ones written here.
ENTRIES_PER_FILE = 50_000

# RFC 4180 with LF or CRLF. Possessive quantifiers avoid a regex stack overflow on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"?'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def parse_manifest_entries(
    files: DataFrame, quarantine: Table, url_column: str = URL_COLUMN
) -> DataFrame:
    """Return `sl_no`, `file_id`, `entry_no` and `pdf_urls` for every record of every manifest.

    `sl_no` counts from 1 across files and `entry_no` within each file. An empty or missing field
    yields a null URL. Files without the URL column are skipped and recorded in `quarantine`, which
    is overwritten.
    """
    if skipped_count := quarantine.write(files_without_urls(files, url_column)):
        log.warning(
            "%d manifests lack the column %s; see %s",
            skipped_count,
            url_column,
            quarantine,
        )
    entries = (
        _parse_manifests(files, url_column)
        .filter("url_field >= 0")
        .select(
            "file_id",
            "url_field",
            posexplode_outer("records").alias("entry_no", "record"),
        )
        .filter("entry_no > 0")
        .withColumn("raw_url", get(_raw_fields(col("record")), "url_field"))
        .select("file_id", "entry_no", _field_value(col("raw_url")).alias(URL_COLUMN))
    )
    return with_ordinal(materialize(entries), ["file_id", "entry_no"], "sl_no", start=1)


def files_without_urls(files: DataFrame, url_column: str = URL_COLUMN) -> DataFrame:
    """Return the manifests without the URL column, with their `headers` and `record_count`."""
    invalid_files = _parse_manifests(files, url_column).filter(
        "(url_field >= 0) IS NOT TRUE"
    )
    return invalid_files.selectExpr(
        *files.drop("csv_text").columns,
        "concat_ws(',', headers) AS headers",
        "greatest(size(records) - 1, 0) AS record_count",
    )


def write_manifest(
    entries: DataFrame, folder: str, entries_per_file: int = ENTRIES_PER_FILE
) -> None:
    """Overwrite `folder` with CSV manifests that list `pdf_urls` in `sl_no` order."""
    sorted_entries = entries.orderBy("sl_no").select("sl_no", URL_COLUMN)
    sorted_entries.write.option("maxRecordsPerFile", entries_per_file).csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _parse_manifests(files: DataFrame, url_column: str) -> DataFrame:
    """Add `records` (header first), `headers` and `url_field` (URL column index, -1 if missing)."""
    text = regexp_replace("csv_text", _BYTE_ORDER_MARK, "")
    header = regexp_extract(text, _RECORD, 0)
    return files.withColumns(
        {
            "records": regexp_extract_all(text, lit(_RECORD), 0),
            "headers": transform(_raw_fields(header), _field_value),
        }
    ).withColumn("url_field", (array_position("headers", url_column) - 1).cast("int"))


def _raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def _field_value(raw: Column) -> Column:
    unquoted = regexp_replace(raw, r'\A"((?:[^"]++|"")*+)"?', "$1")
    value = when(raw.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        raw
    )
    return when(~raw.isin("", '"', '""'), value)
