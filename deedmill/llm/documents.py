"""Helpers for keying documents, processing their texts in batches and joining results back."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedmill.llm.arrays import sizes_to_offsets, run_starts
from deedmill.operators.joins import is_broadcastable, salted_join

# Composite key that identifies a document even when ids are null or duplicated.
KEY = ("key", "tag")
KEY_SCHEMA = "key bigint, tag int"

# Target bytes of text that a task processes at once. A longer text is never split.
SLICE_BYTES = 1 << 18
# Maximum number of 64-bit words (8 MiB) in the bitmap of documents with findings.
BITMAP_CELLS = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `KEY` and `columns`. `key` is the id, or a surrogate if null; `tag` is a text hash."""
    surrogate_key = lit(np.iinfo(np.int64).max) - shiftrightunsigned(
        xxhash64("text"), 16
    )
    key = coalesce(col("doc_id").cast("bigint"), surrogate_key)
    return docs.select(key.alias("key"), F.hash("text").alias("tag"), *columns)


def to_keyed_structs(docs: DataFrame) -> DataFrame:
    """Select `KEY` and nest the original columns in a `row` struct to avoid name collisions."""
    return select_with_key(docs, struct("*").alias("row"))


def join_findings(df: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join materialized findings on `KEY`; `how` is `left`, `inner` or `left_anti`.

    Small findings are broadcast, so no text is shuffled. Otherwise, only rows that pass a bitmap
    prefilter on the findings' keys are shuffled. Both strategies give the same result.
    """
    if is_broadcastable(findings):
        return df.join(broadcast(findings), list(KEY), how)
    candidates, unmatched = split_by_bitmap(df, findings)
    # Duplicate rows differ only by partition, so salt on the partition id to spread hot keys.
    with_partition_id = candidates.withColumn("origin", spark_partition_id())
    joined = salted_join(
        with_partition_id, findings, KEY, how, spread_by="origin"
    ).drop("origin")
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bitmap(df: DataFrame, findings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `KEY` may be in `findings` and rows whose `KEY` cannot be."""
    word_index = pmod(xxhash64(*KEY), lit(BITMAP_CELLS))
    bit_index = pmod(F.hash(*KEY), lit(64))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = findings.groupBy(word_index.alias("cell")).agg(bit_or(mask).alias("marks"))
    joined = df.withColumn("cell", word_index).join(broadcast(bitmap), "cell", "left")
    may_match = getbit("marks", bit_index).eqNullSafe(1)
    return joined.where(may_match).select(*df.columns), joined.where(~may_match).select(
        *df.columns
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about SLICE_BYTES of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            run_starts(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def take_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> dict[str, np.ndarray]:
    """Return the `KEY` columns at the given row indices."""
    return {name: batch[name].to_numpy()[row_indices] for name in KEY}


def scan_texts(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `partition_fn` to each partition's slices; it must yield `schema`'s columns by name."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers are reused, and Arrow's pool would otherwise retain memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        for columns in partition_fn(slice_text_batches(batches)):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def compute_text_features(
    df: DataFrame, feature_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace the `text` column with the `schema` columns that `feature_fn` computes from it."""
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {name: batch[name] for name in passthrough_cols} | dict(
                feature_fn(batch["text"])
            )

    return scan_texts(
        df,
        compute_features,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )


def merge_spans(starts: str, ends: str) -> Column:
    """Merge half-open spans, given as sorted starts and ends, into `start`, `end` structs."""
    return expr(f"""zip_with(
            filter({starts}, (start, n) -> n = 0 OR start > get({ends}, n - 1)),
            filter({ends}, (end, n) -> n + 1 = size({ends}) OR get({starts}, n + 1) > end),
            (start, end) -> named_struct('start', start, 'end', end)
        )""")


def count_span_words(spans: str) -> Column:
    """Count the words covered by disjoint spans, returning 0 for a null array."""
    return expr(
        f"coalesce(aggregate({spans}, 0L, (sum, s) -> sum + s.end - s.start), 0)"
    )
