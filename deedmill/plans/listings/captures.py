"""Data quality checks on captured pages: completeness, changes, headers and coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    to_json,
    unhex,
)

from deedmill.functions.text import to_ascii_digits, extract_first_number
from deedmill.listing import DEED_KEY, DEED_VALUES, SEARCH_SCOPE
from deedmill.operators.glossary import Glossary
from deedmill.operators.headers import column_name
from deedmill.operators.html import accepted_records, extract_listing_rows, parse_pages
from deedmill.operators.ordering import lead, lag, with_window_measures
from deedmill.sources.inputs import load
from deedmill.workspace import materialize, repartition_small_input

SEARCH_YEARS = tuple(str(year) for year in range(2018, 2024))


def check_completeness(pages: DataFrame) -> DataFrame:
    """Compare each page's reported result count with its actual row count."""
    flagged = pages.withColumn("no_html", expr("coalesce(html, '') = ''"))
    return (
        parse_pages(flagged, ["page_id", "no_html"])
        .withColumn("stated_total", extract_first_number(to_ascii_digits("total")))
        .withColumn("listed_rows", size("rows").cast("bigint"))
        .selectExpr(
            "page_id",
            "stated_total",
            "listed_rows",
            """CASE WHEN no_html THEN 'no_html'
                    WHEN stated_total IS NULL THEN 'no_result'
                    WHEN listed_rows < stated_total THEN 'incomplete'
                    WHEN listed_rows > stated_total THEN 'excess'
                    ELSE 'complete' END AS verdict""",
        )
    )


def compare_captures(pages: DataFrame) -> DataFrame:
    """Return the deeds added, removed or changed between consecutive captures of a URL.

    Captures with no records are skipped. Deeds are compared by a hash of their values to avoid
    shuffling the full text.
    """
    digest = unhex(sha2(to_json(struct(*DEED_VALUES)), 256)).alias("digest")
    captures = materialize(
        accepted_records(extract_listing_rows(pages, ["captured_at"]))
        .withColumn("deed", struct(*DEED_KEY, "row_no", digest))
        .groupBy("page_id", "url", "captured_at")
        .agg(collect_list("deed").alias("deeds"))
    )
    linked_captures = with_window_measures(
        captures,
        ["url"],
        ["captured_at", "page_id"],
        before=lag("page_id"),
        after=lead("page_id"),
    )
    # Emit each capture twice: as the new side of one comparison and the old side of the next.
    comparison_sides = linked_captures.selectExpr(
        "url",
        "deeds",
        """stack(2, page_id, before, true,
                    after, page_id, false) AS (later_page_id, previous_page_id, is_later)""",
    ).dropna(subset=["later_page_id", "previous_page_id"])
    return (
        comparison_sides.select(
            "url", "later_page_id", "previous_page_id", "is_later", inline("deeds")
        )
        .groupBy(
            col("later_page_id").alias("page_id"), *DEED_KEY, "previous_page_id", "url"
        )
        .agg(
            expr("max_by(digest, row_no) FILTER (WHERE NOT is_later) AS old"),
            expr("max_by(digest, row_no) FILTER (WHERE is_later) AS new"),
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "* EXCEPT (old, new)",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
        )
    )


def profile_headers(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Count pages by header and position, and include each header's translated column name.

    `collides` flags headers on the same page that map to the same column name. Pages are
    pre-aggregated by full header row, so each distinct row is translated only once.
    """
    header_counts = parse_pages(pages, ["page_id"]).groupBy("headers").count()
    return (
        header_counts.select("*", posexplode("headers").alias("header_no", "term"))
        .join(terms, "term", "left")
        .withColumn("english_name", column_name(coalesce("translation", "term")))
        .groupBy("headers", "count", "english_name")
        .agg(
            expr("collect_list(struct(header_no, term AS source_header)) AS namesakes")
        )
        .select("*", (size("namesakes") > 1).alias("collides"), inline("namesakes"))
        .groupBy("header_no", "source_header", "collides", "english_name")
        .agg(F.sum("count").alias("page_count"))
    )


def coverage(
    villages: DataFrame,
    records: DataFrame,
    pages: DataFrame,
    years: Sequence[str] = SEARCH_YEARS,
) -> DataFrame:
    """Count records and pages per village and year, with zeros for unscraped combinations."""
    scrape_events = records.selectExpr(
        *SEARCH_SCOPE, "true AS is_record", "scraped_at AS seen"
    ).union(pages.selectExpr(*SEARCH_SCOPE, "false", "captured_at"))
    totals = scrape_events.groupBy(*SEARCH_SCOPE).agg(
        expr("count_if(is_record) AS record_count"),
        expr("count_if(NOT is_record) AS page_count"),
        F.max("seen").alias("last_seen"),
    )
    return (
        villages.withColumn("search_year", explode(lit(list(years))))
        .join(totals, list(SEARCH_SCOPE), "left")
        .fillna(0, ["record_count", "page_count"])
        .select("village_id", *totals.columns)
    )


def capture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each captured page lists all its results, so that bad captures can be retried."""
    return check_completeness(
        repartition_small_input(load(spark, data_dir, "result_pages"))
    )


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deeds added, removed or changed between captures of the same search."""
    return compare_captures(
        repartition_small_input(load(spark, data_dir, "result_pages"))
    )


def listing_header_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the portal's headers to English column names, including variants and name collisions."""
    terms = Glossary(load(spark, data_dir, "glossary")).terms("mr")
    return profile_headers(
        repartition_small_input(load(spark, data_dir, "result_pages")), terms
    )


def scrape_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts, page counts and the latest scrape time per village and year."""
    return coverage(
        load(spark, data_dir, "portal_villages"),
        load(spark, data_dir, "deed_records"),
        load(spark, data_dir, "result_pages"),
    )
