"""Translate a raw table into English, either in full or as a corrective backfill."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from deedmill.listing import CELLS, ENGLISH_CELLS, PARTY_NAMES, SEARCH_SCOPE, TEXT_CELLS
from deedmill.operators.glossary import Glossary, PhraseGlossary
from deedmill.operators.headers import (
    translate_headers,
    with_cell_names,
    with_source_headers,
)
from deedmill.operators.translation import (
    DEFAULT_SOURCE,
    ERROR_COLUMN,
    Translator,
    translate_records,
)
from deedmill.sources.inputs import input_path, load
from deedmill.sources.tables import ParquetTable, Table, publish
from deedmill.sources.upserts import UpsertTable
from deedmill.workspace import (
    materialize,
    create_scratch_folder,
    repartition_small_input,
)


def validate_target_location(spark: SparkSession, source: Table, target: Table) -> None:
    """Raise ValueError if `target` is or contains `source`. Call this before writing."""
    if f"{source.identity(spark)}/".startswith(f"{target.identity(spark)}/"):
        raise ValueError(
            f"writing {target} would destroy the untranslated table {source}"
        )


def translate_table(
    spark: SparkSession,
    source: Table,
    target: Table,
    translator: Translator,
    *,
    src: str = DEFAULT_SOURCE,
    replace: bool = False,
    header_translator: Translator | None = None,
    party_names: Mapping[str, str] = PARTY_NAMES,
) -> int:
    """Translate the raw table `source` into the new table `target`; return the row count.

    The scraped columns in `source` may use the portal's headers or their canonical names. All
    other columns, including the index, pass through unchanged. The target has fixed English column
    names, unless a `header_translator` is given to translate the portal's headers.
    """
    validate_target_location(spark, source, target)
    if not replace and target.exists(spark):
        raise FileExistsError(f"{target} already exists")
    records_df = with_cell_names(repartition_small_input(source.read(spark)))
    if header_translator:
        col_names = translate_headers(
            with_source_headers(records_df), header_translator
        ).columns
        translated_df = translate_records(records_df, translator, src).toDF(
            *col_names, ERROR_COLUMN
        )
    else:
        translated_df = translate_records(
            records_df, translator, src, party_names=party_names
        )
    return target.write(translated_df, "replace" if replace else "create")


def correct_translations(
    records: DataFrame,
    target: UpsertTable,
    translator: Translator,
    src: str,
    changes_path: str,
) -> DataFrame:
    """Retranslate `records` from `src` and upsert only the changed rows into `target`.

    A change log of old and new values is written to `changes_path` and returned. Rows that fail
    to retranslate keep their existing translation.
    """
    text_cols = [PARTY_NAMES.get(name, name) for name in TEXT_CELLS]
    existing_df = target.read(records.sparkSession)
    old_values_df = existing_df.select("row_index", struct(*text_cols).alias("old"))
    changed_rows_df = materialize(
        translate_records(records, translator, src)
        .join(old_values_df, "row_index")
        .filter(isnull(ERROR_COLUMN) & (col("old") != struct(*text_cols)))
    )
    stack_args = ", ".join(f"'{name}', old.{name}, {name}" for name in text_cols)
    unpivoted_df = changed_rows_df.selectExpr(
        "row_index",
        f"stack({len(text_cols)}, {stack_args}) AS (cell_name, old_text, new_text)",
    )
    change_log_df = publish(
        unpivoted_df.filter("old_text IS DISTINCT FROM new_text"), changes_path
    )
    target.upsert(changed_rows_df.select(existing_df.columns))
    return change_log_df


def stored_table_translation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Translate the stored raw table into a new English table and return its rows."""
    target = ParquetTable(f"{out_dir or create_scratch_folder(spark)}/english")
    source = ParquetTable(input_path(data_dir, "deed_records"))
    translate_table(spark, source, target, Glossary(load(spark, data_dir, "glossary")))
    return target.read(spark).select("row_index", *ENGLISH_CELLS)


def table_with_translated_headers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Translate the stored raw table, using its translated headers as column names."""
    target = ParquetTable(f"{out_dir or create_scratch_folder(spark)}/english")
    source = ParquetTable(input_path(data_dir, "deed_records"))
    terms_df = load(spark, data_dir, "glossary")
    translate_table(
        spark,
        source,
        target,
        Glossary(terms_df),
        header_translator=PhraseGlossary(terms_df),
    )
    return target.read(spark).drop(*SEARCH_SCOPE, "scraped_at", ERROR_COLUMN)


def retranslation_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Translate the records from Hindi, retranslate from Marathi and return the change log."""
    out_dir = out_dir or create_scratch_folder(spark)
    records_df = repartition_small_input(load(spark, data_dir, "deed_records")).select(
        "row_index", *CELLS
    )
    glossary = Glossary(load(spark, data_dir, "glossary"))
    target = UpsertTable(f"{out_dir}/english", ["row_index"])
    target.replace(translate_records(records_df, glossary, "hi"))
    return correct_translations(
        records_df, target, glossary, "mr", f"{out_dir}/changed_cells"
    )
