"""Parse typed fields from downloaded extracts and reconcile them with the listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from deedmill.functions.text import (
    parse_amount,
    to_ascii_digits,
    parse_dmy_date,
    regexp_extract_or_null,
)
from deedmill.operators.extraction import extract_first_pages
from deedmill.operators.joins import salted_join
from deedmill.plans.register.deeds import load_deeds
from deedmill.sources.downloads import latest_downloads
from deedmill.sources.inputs import load
from deedmill.sources.tables import publish
from deedmill.workspace import materialize, create_scratch_folder, small_batches

# Field keys in an extract's table, and the heading pattern for its deed number and year.
TYPE_KEY = "दस्त प्रकार"
DATE_KEY = "दिनांक"
AMOUNT_KEYS = {
    "price": "मोबदला",
    "official_value": "बाजारभाव",
    "stamp_duty": "मुद्रांक शुल्क",
}
DEED_HEADING = r"(?dm)^दस्त: ([0-9]+)/([0-9]+)"


def parse_extract_fields(responses: DataFrame) -> DataFrame:
    """Parse deed number, year, type, amounts and date from each URL's latest download, if readable."""

    def get_field(key: str) -> Column:
        return col("table_dict")[key]

    def extract_heading_group(group_index: int) -> Column:
        return regexp_extract_or_null(
            to_ascii_digits("non_table_text"), DEED_HEADING, group_index
        )

    documents = extract_first_pages(latest_downloads(responses), ["url"])
    return documents.filter("page_count IS NOT NULL").select(
        "url",
        extract_heading_group(1).try_cast("bigint").alias("deed_no"),
        extract_heading_group(2).try_cast("int").alias("deed_year"),
        get_field(TYPE_KEY).alias("doc_type"),
        *(
            parse_amount(to_ascii_digits(get_field(key))).alias(name)
            for name, key in AMOUNT_KEYS.items()
        ),
        parse_dmy_date(to_ascii_digits(get_field(DATE_KEY))).alias("deed_date"),
        expr("if(table_dict IS NULL, 0, size(table_dict)) AS field_count"),
    )


def reconcile(deeds: DataFrame, extracts: DataFrame) -> DataFrame:
    """Compare each deed's price and date with its extract's, and include unmatched extracts.

    Placeholder URLs shared by many deeds can skew the join key, so the full outer join is
    implemented as a salted left join plus an anti join on distinct URLs.
    """
    listings = materialize(
        deeds.selectExpr(
            "row_index",
            "index2_url AS url",
            "price AS listing_price",
            "deed_date AS listing_date",
        )
    )
    with small_batches(extracts.sparkSession):
        extract_values = materialize(
            extracts.selectExpr(
                "url",
                "price AS extract_price",
                "deed_date AS extract_date",
                "true AS has_extract",
            )
        )
    unmatched_extracts = extract_values.join(
        listings.select("url").distinct(), "url", "left_anti"
    )
    joined = salted_join(
        listings, extract_values, ["url"], "left", spread_by="row_index"
    )
    return joined.unionByName(unmatched_extracts, allowMissingColumns=True).selectExpr(
        "row_index",
        "url",
        "listing_price",
        "extract_price",
        "listing_date",
        "extract_date",
        """CASE WHEN has_extract IS NULL THEN 'no_extract'
                WHEN row_index IS NULL THEN 'no_listing'
                WHEN listing_price != extract_price OR listing_date != extract_date THEN 'differs'
                WHEN listing_price = extract_price OR listing_date = extract_date THEN 'agrees'
                ELSE 'not_comparable' END AS verdict""",
    )


def extract_field_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return one typed row per URL with a readable extract."""
    extracts = parse_extract_fields(load(spark, data_dir, "pdf_responses"))
    with small_batches(spark):
        return publish(extracts, f"{out_dir or create_scratch_folder(spark)}/extracts")


def listing_extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the price and date of every listed deed with its PDF extract."""
    extracts = parse_extract_fields(load(spark, data_dir, "pdf_responses"))
    return reconcile(load_deeds(spark, data_dir), extracts)
