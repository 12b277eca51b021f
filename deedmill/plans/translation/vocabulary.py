"""Glossary jobs: phrase translation, source language detection and missing-term reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, isnull, sort_array

from deedmill.functions.text import has_devanagari, extract_words
from deedmill.listing import TEXT_CELLS
from deedmill.operators.glossary import Glossary
from deedmill.operators.translation import DEFAULT_SOURCE
from deedmill.sources.inputs import load
from deedmill.workspace import repartition_small_input


def untranslated_words(
    records: DataFrame, glossary: Glossary, src: str = DEFAULT_SOURCE
) -> DataFrame:
    """Count Devanagari words missing from the `src` glossary, adding any Marathi entry."""
    # Flag duplicates in each record's sorted words so `record_count` counts a record once per word.
    flagged_words_sql = "transform(words, (word, n) -> struct(word, word <=> get(words, n - 1) AS repeated))"
    word_counts_df = (
        records.withColumn(
            "words", sort_array(extract_words(concat_ws(" ", *TEXT_CELLS)))
        )
        .selectExpr("row_index", f"inline({flagged_words_sql})")
        .groupBy("word")
        .agg(
            count("*").alias("occurrences"),
            expr("count_if(NOT repeated) AS record_count"),
            F.min("row_index").alias("first_row_index"),
        )
    )
    return (
        word_counts_df.join(
            glossary.terms(src).toDF("word", "known_as"), "word", "left"
        )
        .filter(isnull("known_as") & has_devanagari("word"))
        .join(glossary.terms("mr").toDF("word", "marathi_translation"), "word", "left")
        .drop("known_as")
    )


def glossary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report untranslated Devanagari words as candidates for new glossary entries."""
    return untranslated_words(
        repartition_small_input(load(spark, data_dir, "deed_records")),
        Glossary(load(spark, data_dir, "glossary")),
    )


def auto_source_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each record's `other_info` from the language with the most glossary matches."""
    records_df = repartition_small_input(load(spark, data_dir, "deed_records")).select(
        "row_index", "other_info"
    )
    glossary = Glossary(load(spark, data_dir, "glossary"))
    return glossary.detect_and_translate(records_df, ["other_info"]).selectExpr(
        "row_index",
        "other_info.src_lang",
        "coalesce(other_info.known_words, 0) AS known_words",
        "other_info.english",
    )


def phrase_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate `office` and `other_info` from Marathi, matching phrases before single words."""
    text_cols = ["office", "other_info"]
    records_df = repartition_small_input(load(spark, data_dir, "deed_records")).select(
        "row_index", *text_cols
    )
    glossary = Glossary(load(spark, data_dir, "glossary"))
    return glossary.translate_phrases(records_df, text_cols, "mr").selectExpr(
        "row_index",
        "office.english AS office",
        "other_info.english AS other_info",
        "coalesce(office.phrase_count, 0) + coalesce(other_info.phrase_count, 0) AS phrase_count",
    )
