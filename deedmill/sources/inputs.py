"""Schemas and loader for the job inputs, each stored as a Parquet table in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.listing import CELLS, SEARCH_SCOPE

_SCOPE_DDL = ", ".join(f"{name} string" for name in SEARCH_SCOPE)
_CELLS_DDL = ", ".join(f"{name} string" for name in CELLS)

SCHEMAS = {
    "portal_villages": "village_id bigint, district string, taluka string, village string",
    "search_requests": f"request_id bigint, {_SCOPE_DDL}, free_text string",
    "glossary": "src_lang string, dst_lang string, term string, translation string",
    "result_pages": f"page_id bigint, url string, html string, {_SCOPE_DDL}, captured_at timestamp_ntz",
    "deed_records": f"row_index bigint, {_SCOPE_DDL}, {_CELLS_DDL}, scraped_at timestamp_ntz",
    "manifest_files": "file_id bigint, landed_at timestamp_ntz, csv_text string",
    "pdf_responses": (
        "response_id bigint, url string, fetched_at timestamp_ntz, status int,"
        " content_type string, elapsed_ms int, content binary"
    ),
    "page_objects": (
        "doc_id bigint, page_no int, obj_id bigint, kind string, text string,"
        " x0 double, top double, x1 double, bottom double"
    ),
    "translation_log": (
        "call_id bigint, called_at timestamp_ntz, source_text string, status int,"
        " detected_lang string, english string"
    ),
    "quote_responses": "reply_id bigint, fetched_at timestamp_ntz, status int, body string",
    "party_reviews": "pair_id bigint, name_a string, name_b string, same_party boolean",
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))
