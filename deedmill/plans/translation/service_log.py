"""Analyze the translation service's call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    min_by,
    sha2,
    struct,
    when,
)

from deedmill.operators.ordering import lag, with_window_measures
from deedmill.operators.ranking import latest, top_per_group
from deedmill.sources.inputs import load

IS_SUCCESSFUL_CALL = "status = 200 AND english IS NOT NULL"
CALL_ORDER = ("called_at", "call_id")


def last_replies(calls: DataFrame) -> DataFrame:
    """Return the latest successful call for each source text."""
    return latest(calls.filter(IS_SUCCESSFUL_CALL), ["source_text"], CALL_ORDER)


def summarize_translation_drift(calls: DataFrame) -> DataFrame:
    """Summarize the changes for each source text with more than one distinct translation."""
    successful_calls_df = with_window_measures(
        calls.filter(IS_SUCCESSFUL_CALL),
        ["source_text"],
        CALL_ORDER,
        english_before=lag("english"),
    )
    has_changed = col("english") != col("english_before")
    variants_df = successful_calls_df.groupBy("source_text", "english").agg(
        count("*").alias("calls"),
        count_if(has_changed).alias("changes"),
        F.min(struct(*CALL_ORDER)).alias("first_call"),
        F.max(struct(*CALL_ORDER)).alias("last_call"),
        F.max(when(has_changed, col("called_at"))).alias("changed_at"),
    )
    return (
        variants_df.groupBy("source_text")
        .agg(
            F.sum("calls").alias("call_count"),
            count("*").alias("wording_count"),
            F.sum("changes").alias("change_count"),
            min_by("english", "first_call").alias("first_english"),
            max_by("english", "last_call").alias("last_english"),
            F.max("changed_at").alias("last_changed_at"),
        )
        .filter("wording_count > 1")
    )


def sample_replies(calls: DataFrame, sample_size: int = 50) -> DataFrame:
    """Take a uniform, deterministic sample per language by selecting the lowest text hashes."""
    text_hash = sha2("source_text", 256)
    sample_df = top_per_group(
        last_replies(calls), ["detected_lang"], [text_hash], sample_size, "sample_rank"
    )
    return sample_df.select(
        "call_id", "detected_lang", "sample_rank", "source_text", "english"
    )


def translation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the texts for which the service returned more than one distinct translation."""
    return summarize_translation_drift(load(spark, data_dir, "translation_log"))


def translation_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 50 translations per language for manual review."""
    return sample_replies(load(spark, data_dir, "translation_log"))
