"""Build the register from each deed's latest scrape, parsing its details into typed columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from deedmill.functions.text import (
    parse_amount,
    to_ascii_digits,
    parse_dmy_date,
    regexp_extract_or_null,
)
from deedmill.listing import PARTY_CELLS, PLACE
from deedmill.operators.ranking import latest
from deedmill.sources.inputs import load
from deedmill.sources.tables import publish
from deedmill.workspace import create_scratch_folder, repartition_small_input

REGISTER_KEY = ("office", "deed_year", "deed_no")
SCRAPE_ORDER = ("scraped_at", "row_index")
PROPERTY = (*PLACE, "property_no")

# Field labels in `other_info`, and conversion factors from area units to square metres.
LABELS = {
    "property": "मिळकत",
    "date": "दिनांक",
    "price": "मोबदला",
    "official_value": "बाजारभाव",
    "area": "क्षेत्र",
    "citation": "मूळ दस्त",
}
AREA_UNITS = {"चौ.मी.": 1.0, "चौ.फूट": 0.09290304}

_TEXT_COLUMNS = (*PARTY_CELLS, "other_info")


def with_register_key(records: DataFrame) -> DataFrame:
    """Add `deed_year` and `deed_no`, or an error code in `fault` if the key is invalid."""

    def is_invalid_number(col_name: str, digit_count: str) -> Column:
        return isnull(col_name) | ~col(col_name).rlike(
            rf"\A[0-9०-९]{{{digit_count}}}\z"
        )

    def parse_number(col_name: str, data_type: str) -> Column:
        return when(isnull("fault"), to_ascii_digits(col_name).cast(data_type))

    validation_error = (
        when(expr("coalesce(trim(office), '') = ''"), "no_office")
        .when(is_invalid_number("reg_year", "4"), "bad_year")
        .when(is_invalid_number("doc_no", "1,18"), "bad_number")
    )
    return records.withColumn("fault", validation_error).withColumns(
        {
            "deed_year": parse_number("reg_year", "int"),
            "deed_no": parse_number("doc_no", "bigint"),
        }
    )


def current_deeds(records: DataFrame) -> DataFrame:
    """Return each deed's latest scrape as a typed row, with the three text columns last.

    Details are parsed before the shuffle, so the text columns are not shuffled if the caller
    drops them.
    """
    valid_df = with_register_key(records).filter("fault IS NULL")
    citation_pattern = r"\A([0-9]+)/([0-9]+)\z"
    typed_df = _with_labelled_values(valid_df).select(
        *REGISTER_KEY,
        "row_index",
        *PLACE,
        "doc_type",
        "index2_url",
        expr("nullif(property, '') AS property_no"),
        parse_dmy_date(col("date")).alias("deed_date"),
        parse_amount(col("price")).alias("price"),
        parse_amount(col("official_value")).alias("official_value"),
        _square_metres(col("area")).alias("area_sqm"),
        regexp_extract_or_null("citation", citation_pattern, 1)
        .try_cast("bigint")
        .alias("cited_no"),
        regexp_extract_or_null("citation", citation_pattern, 2)
        .try_cast("int")
        .alias("cited_year"),
        *_TEXT_COLUMNS,
        "scraped_at",
    )
    return latest(typed_df, REGISTER_KEY, SCRAPE_ORDER).drop("scraped_at")


def load_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_deeds(repartition_small_input(load(spark, data_dir, "deed_records")))


def deed_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the typed register, quarantining records with invalid keys."""
    out_dir = out_dir or create_scratch_folder(spark)
    keyed_df = with_register_key(load(spark, data_dir, "deed_records"))
    publish(keyed_df.filter("fault IS NOT NULL"), f"{out_dir}/quarantine")
    return publish(
        load_deeds(spark, data_dir).drop(*_TEXT_COLUMNS), f"{out_dir}/register"
    )


def _with_labelled_values(records: DataFrame) -> DataFrame:
    """Parse the `label: value` pairs in `other_info` into one column per label.

    A repeated label yields its last value, and a missing label yields an empty string.
    """

    def extract_value(label: str) -> Column:
        # A missing label returns the whole string, whose leading semicolon gives an empty value.
        after_label = substring_index("pieces", f";{label}:", -1)
        return to_ascii_digits(trim(substring_index(after_label, ";", 1)))

    label_pattern = f"; *({'|'.join(LABELS.values())}) *:"
    normalized_info = regexp_replace(
        concat(lit(";"), "other_info"), label_pattern, ";$1:"
    )
    value_cols = {name: extract_value(label) for name, label in LABELS.items()}
    return records.withColumn("pieces", normalized_info).withColumns(value_cols)


def _square_metres(area: Column) -> Column:
    area_value = regexp_extract_or_null(
        area, r"\A([0-9]+(?:\.[0-9]+)?) [^ ]+\z", 1
    ).try_cast("double")
    factor = coalesce(
        *(
            when(area.endswith(f" {unit}"), sqm_per_unit)
            for unit, sqm_per_unit in AREA_UNITS.items()
        )
    )
    return nullif(area_value * factor, lit(float("inf")))
