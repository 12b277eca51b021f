"""Translate a raw table in slices so that an interrupted run can resume.

Tasks write translated slices to a journal as they complete. Each run first commits any journal
left by an interrupted run to the English table, then commits its own when it finishes.
"""

import time
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from deedmill.listing import CELLS, ENGLISH_CELLS, TEXT_CELLS
from deedmill.operators.glossary import Glossary
from deedmill.operators.headers import with_row_index
from deedmill.operators.ordering import with_ordinal
from deedmill.operators.translation import (
    BATCH_SIZE,
    DEFAULT_SOURCE,
    ERROR_COLUMN,
    ServiceTranslator,
    Translator,
    translate_records,
)
from deedmill.sources.files import SharedFolder
from deedmill.sources.inputs import load
from deedmill.sources.upserts import UpsertTable
from deedmill.workspace import hadoop_path, create_scratch_folder, shuffle_partitions

# A glossary translates thousands of slices a minute, so buffer them to avoid many small files.
GLOSSARY_FLUSH_SECONDS = 30

_POSITION_COLUMNS = ("row_index", "slice_no")


def translate_in_slices(
    records: DataFrame,
    path: str,
    translator: Translator,
    *,
    src: str = DEFAULT_SOURCE,
    first_slice: int | None = None,
    slice_size: int = BATCH_SIZE,
    flush_seconds: float = 0,
) -> DataFrame:
    """Translate `records` in index-ordered slices, upsert them at `path` and return the table.

    By default, only rows that are missing from the table or have a `translation_error` are
    translated. If `first_slice` is set, all rows from that slice onward are translated instead.
    Tasks buffer completed slices and flush them at intervals of `flush_seconds`. A translator that
    requires a join, such as a very large glossary, makes no service calls and commits in one step.
    """
    spark = records.sparkSession
    target = UpsertTable(path, ["row_index"])
    _commit_journal(spark, target)
    indexed_df = with_row_index(records).select("row_index", *CELLS)
    numbered_df = with_ordinal(indexed_df, ["row_index"], "position")
    pending_df = numbered_df.selectExpr(
        "row_index", f"position DIV {slice_size} AS slice_no", *CELLS
    )
    if first_slice is not None:
        pending_df = pending_df.filter(col("slice_no") >= first_slice)
    elif target.exists(spark):
        completed_df = target.read(spark).filter(isnull(ERROR_COLUMN))
        pending_df = pending_df.join(completed_df, list(_POSITION_COLUMNS), "left_anti")

    if service := translator.in_task():
        journal = SharedFolder.at(spark, _journal_path(spark, target))
        _translate_to_journal(pending_df, service, src, journal, flush_seconds)
        _commit_journal(spark, target)
        pending_df = pending_df.limit(0)
    if not (service and target.exists(spark)):
        target.upsert(translate_records(pending_df, translator, src, empty=""))
    return target.read(spark)


def batched_table_translation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Translate the stored records in slices of 100 rows, resuming an earlier run in `out_dir`."""
    return translate_in_slices(
        load(spark, data_dir, "deed_records"),
        f"{out_dir or create_scratch_folder(spark)}/english",
        Glossary(load(spark, data_dir, "glossary")),
        flush_seconds=GLOSSARY_FLUSH_SECONDS,
    ).drop(ERROR_COLUMN)


def _translate_to_journal(
    records: DataFrame,
    service: ServiceTranslator,
    src: str,
    journal: SharedFolder,
    flush_seconds: float,
) -> None:
    def flush(slices: list[pa.RecordBatch]) -> None:
        if slices:
            stream = pa.BufferOutputStream()
            pq.write_table(pa.Table.from_batches(slices), stream)
            journal.write(
                f"from-{slices[0]['row_index'][0]}.parquet", stream.getvalue()
            )
            slices.clear()

    def translate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, flushed_at = [], time.monotonic()
        try:
            for batch in _split_into_slices(batches):
                *translations, errors = service.translate_arrays(
                    batch.select(TEXT_CELLS).columns, src
                )
                translated_cols = dict(zip(TEXT_CELLS, translations, strict=True))
                columns = [
                    *(
                        translated_cols.get(name, batch[name])
                        for name in batch.column_names
                    ),
                    errors,
                ]
                buffer.append(
                    pa.record_batch(
                        columns, [*_POSITION_COLUMNS, *ENGLISH_CELLS, ERROR_COLUMN]
                    )
                )
                if time.monotonic() - flushed_at >= flush_seconds:
                    flush(buffer)
                    flushed_at = time.monotonic()
        finally:
            flush(buffer)
        return iter(())

    num_partitions = service.connections or shuffle_partitions(records.sparkSession)
    partitioned_df = records.repartition(
        num_partitions, "slice_no"
    ).sortWithinPartitions("row_index")
    partitioned_df.mapInArrow(translate_partition, "nothing int").write.save(
        format="noop", mode="append"
    )


def _split_into_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start_offsets = np.flatnonzero(
            np.diff(batch["slice_no"].to_numpy(), prepend=-1)
        )
        for start, end in pairwise([*start_offsets, len(batch)]):
            yield batch.slice(start, end - start)


def _journal_path(spark: SparkSession, target: UpsertTable) -> str:
    """Return the journal path for the next table version. It is unused once that is committed."""
    return f"{target.path}/journal/{target.next_version(spark)}"


def _commit_journal(spark: SparkSession, target: UpsertTable) -> None:
    journal_dir = _journal_path(spark, target)
    filesystem, glob_path = hadoop_path(spark, f"{journal_dir}/*.parquet")
    if filesystem.globStatus(glob_path):
        # Deduplicate because a retried task may have written the same slice twice.
        target.upsert(spark.read.parquet(journal_dir).dropDuplicates(["row_index"]))
