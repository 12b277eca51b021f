"""Filters that replicate the portal's search form: four dropdowns and a text box."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deedmill.listing import CELLS, SEARCH_SCOPE
from deedmill.operators.joins import broadcast_or_salted_join


def filter_requested_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the pages whose dropdown values match at least one request."""
    scopes = requests.select(*SEARCH_SCOPE)
    return broadcast_or_salted_join(
        pages, scopes, SEARCH_SCOPE, "left_semi", spread_by="page_id"
    )


def search(
    records: DataFrame,
    requests: DataFrame,
    spread_by: str,
    search_cols: Sequence[str] = CELLS,
) -> DataFrame:
    """Return each record once per matching request, with `request_id` and `matched_cell`.

    The dropdown values must be equal. A request's text, unless null or empty, must be a literal
    substring of one of `search_cols`; `matched_cell` names the first matching column.
    """
    queries = requests.selectExpr(
        "request_id", *SEARCH_SCOPE, "nullif(free_text, '') AS free_text"
    )
    when_clauses = " ".join(
        f"WHEN contains({name}, free_text) THEN '{name}'" for name in search_cols
    )
    return (
        broadcast_or_salted_join(records, queries, SEARCH_SCOPE, "inner", spread_by)
        .withColumn("matched_cell", expr(f"CASE {when_clauses} END"))
        .filter("free_text IS NULL OR matched_cell IS NOT NULL")
        .drop("free_text")
    )
