"""Cache translations to avoid paying for repeat calls, and report what is still untranslated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, length, lit

from deedmill.listing import PARTY_NAMES, TEXT_CELLS
from deedmill.operators.glossary import Glossary
from deedmill.operators.ordering import with_ordinal
from deedmill.operators.translation import (
    BATCH_SIZE,
    DEFAULT_SOURCE,
    EMPTY_TEXT,
    Translator,
    cell_values,
    look_up_cells,
    translate_texts,
)
from deedmill.plans.translation.service_log import IS_SUCCESSFUL_CALL, last_replies
from deedmill.sources.inputs import load
from deedmill.sources.upserts import UpsertTable
from deedmill.workspace import (
    materialize,
    create_scratch_folder,
    repartition_small_input,
)


def update_translation_memory(calls: DataFrame, memory_table: UpsertTable) -> None:
    """Upsert the latest successful translation of each logged text into `memory_table`."""
    spark = calls.sparkSession
    translations_df = last_replies(calls).select("source_text", "english")
    if memory_table.exists(spark):
        translations_df = translations_df.join(
            memory_table.read(spark), translations_df.columns, "left_anti"
        )
    memory_table.upsert(translations_df)


def translate_with_memory(
    records: DataFrame,
    memory_table: UpsertTable,
    translator: Translator,
    src: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Translate the five text columns, sending only distinct values missing from `memory_table`.

    New translations are upserted into `memory_table`. Failures stay null and are retried on the
    next run. `memory_hits` counts the values in each row that were cached before this call.
    """
    cached_df = memory_table.read(records.sparkSession).filter("source_text != ''")
    texts_df = cell_values(records, TEXT_CELLS).select("source_text").distinct()
    # Avoid an anti join: Spark may push it below the distinct, where the join key is skewed.
    cache_misses_df = texts_df.join(cached_df, "source_text", "left").filter(
        "english IS NULL"
    )
    translated_df = translate_texts(
        cache_misses_df.select("source_text"), translator, src
    )
    translated_df = translated_df.filter("english IS NOT NULL").select(
        cached_df.columns
    )
    memory_table.upsert(translated_df)
    memory_table.compact(records.sparkSession)

    lookup_df = cached_df.withColumn("hit", lit(1)).union(
        translated_df.withColumn("hit", lit(0))
    )
    return look_up_cells(
        records, "row_index", TEXT_CELLS, lookup_df, EMPTY_TEXT
    ).selectExpr(
        "row_index",
        *(f"{name}.english AS {PARTY_NAMES.get(name, name)}" for name in TEXT_CELLS),
        " + ".join(f"coalesce({name}.hit, 0)" for name in TEXT_CELLS)
        + " AS memory_hits",
    )


def untranslated_values(
    records: DataFrame, calls: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch the distinct values with no successful translation, most frequent first."""
    value_counts_df = cell_values(records, TEXT_CELLS).groupBy("source_text").count()
    call_stats_df = calls.groupBy("source_text").agg(
        count("*").alias("calls"), expr(f"bool_or({IS_SUCCESSFUL_CALL}) AS answered")
    )
    pending_df = materialize(
        value_counts_df.join(call_stats_df, "source_text", "left")
        .filter("answered IS NOT TRUE")
        .selectExpr(
            "source_text",
            "count AS cell_count",
            "length(source_text) AS char_count",
            "coalesce(calls, 0) AS failed_calls",
        )
    )
    return with_ordinal(
        pending_df, [-col("cell_count"), "source_text"], "position"
    ).selectExpr(*pending_df.columns, f"position DIV {batch_size} AS batch_no")


def estimate_translation_volume(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Count texts and characters per column for all, distinct and untranslated distinct values."""
    translated_df = (
        calls.filter(IS_SUCCESSFUL_CALL)
        .select("source_text", lit(True).alias("known"))
        .distinct()
    )
    return (
        cell_values(records, TEXT_CELLS)
        .groupBy("cell_name", "source_text")
        .count()
        .join(translated_df, "source_text", "left")
        .withColumn("chars", length("source_text"))
        .groupBy("cell_name")
        .agg(
            expr("sum(count) AS all_texts"),
            expr("sum(count * chars) AS all_chars"),
            expr("count(*) AS distinct_texts"),
            expr("sum(chars) AS distinct_chars"),
            expr("count_if(known IS NULL) AS new_texts"),
            expr("sum(if(known IS NULL, chars, 0)) AS new_chars"),
        )
    )


def translation_with_memory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Translate the stored records, reusing earlier translations and caching new ones."""
    memory_table = UpsertTable(
        f"{out_dir or create_scratch_folder(spark)}/memory", ["source_text"]
    )
    update_translation_memory(load(spark, data_dir, "translation_log"), memory_table)
    records_df = repartition_small_input(load(spark, data_dir, "deed_records"))
    return translate_with_memory(
        records_df, memory_table, Glossary(load(spark, data_dir, "glossary"))
    )


def translation_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that still need the translation service, in batches of 100."""
    return untranslated_values(
        repartition_small_input(load(spark, data_dir, "deed_records")),
        load(spark, data_dir, "translation_log"),
    )


def translation_call_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the translation volume for the stored records, with and without caching."""
    return estimate_translation_volume(
        repartition_small_input(load(spark, data_dir, "deed_records")),
        load(spark, data_dir, "translation_log"),
    )
