"""Data quality reports for scraped records: column profiles and gaps in deed numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, trim, when

from deedmill.functions.text import has_devanagari
from deedmill.listing import CELLS
from deedmill.operators.ordering import lag, with_window_measures
from deedmill.plans.register.deeds import REGISTER_KEY, with_register_key
from deedmill.sources.inputs import load
from deedmill.workspace import materialize, repartition_small_input


def profile_cells(records: DataFrame) -> DataFrame:
    """Profile the nine scraped columns per district.

    Values are pre-aggregated so that each check runs once per distinct value.
    """

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    value = col("value")
    return (
        records.unpivot("district", list(CELLS), "cell_name", "value")
        .groupBy("district", "cell_name", "value")
        .count()
        .groupBy("district", "cell_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count_where(value == "").alias("empty_count"),
            count_where((value != "") & (trim(value) == "")).alias("blank_count"),
            count_where(has_devanagari(value)).alias("devanagari_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_number_gaps(records: DataFrame) -> DataFrame:
    """Return the ranges of missing numbers between scraped deeds, per office and year."""
    deed_numbers_df = (
        with_register_key(records)
        .filter("fault IS NULL")
        .select(*REGISTER_KEY, "row_index")
    )
    return (
        with_window_measures(
            materialize(deed_numbers_df),
            ["office", "deed_year"],
            ["deed_no", "row_index"],
            before=lag("deed_no"),
        )
        .filter("deed_no - before > 1")
        .selectExpr(
            "office",
            "deed_year",
            "before + 1 AS gap_start",
            "deed_no - 1 AS gap_end",
            "deed_no - before - 1 AS missing_count",
        )
    )


def record_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scraped column's completeness, cardinality and maximum length per district."""
    return profile_cells(repartition_small_input(load(spark, data_dir, "deed_records")))


def deed_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of deed numbers missing from each office's scraped records."""
    return find_number_gaps(load(spark, data_dir, "deed_records"))
