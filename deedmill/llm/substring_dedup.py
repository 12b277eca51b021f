"""Cross-document substring deduplication with a count-min sketch prefilter.

The first pass counts all word windows in a count-min sketch, keyed by each window's minimizer (the
smallest hash of its shorter n-grams). Identical windows share counters, so counts are never
underestimated. Adjacent windows usually share them too, and are then counted as one run. The second
pass groups only the candidate duplicates, using a 96-bit hash of the full window.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    sort_array,
    transform,
    when,
)

from deedmill.functions.batches import list_parent_indices, struct_fields
from deedmill.llm import count_min
from deedmill.llm.arrays import group_chunks, concat_ranges, run_starts
from deedmill.llm.documents import (
    KEY,
    KEY_SCHEMA,
    Columns,
    select_with_key,
    take_keys,
    merge_spans,
    scan_texts,
    slice_text_batches,
    to_keyed_structs,
    join_findings,
    count_span_words,
)
from deedmill.llm.words import OTHER_BASE, Words
from deedmill.workspace import materialize, scratch_tables

WINDOW_WORDS = 50

_WINDOWS_PER_BLOCK = 1 << 19
_WINDOW_SCHEMA = f"hash bigint, check int, {KEY_SCHEMA}, start int, beaten boolean"


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    hashes_per_block: float = count_min.HASHES_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_removed`, removed `spans` and remaining `text`.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    falls within `window` consecutive words that also occur in the original text of a document with
    a smaller id. The first document therefore keeps the passage, and repeats within one id are
    retained. Removing a word also removes its trailing whitespace; everything else is preserved,
    and null text stays null. `hashes_per_block` sizes the sketch and only affects performance.
    """
    return _apply_span_removal(docs, window, hashes_per_block).select(
        "row.doc_id",
        "cut.n_words",
        count_span_words("spans").alias("n_removed"),
        coalesce("spans", array()).alias("spans"),
        "text",
    )


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate `text` as in `remove_repeated_spans`, preserving all rows and columns.

    Rows are kept even if their text becomes empty. If present, `n_chars` is recomputed for the
    modified rows.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    updated = when(col("spans").isNull(), col("row")).otherwise(row).alias("row")
    return (
        _apply_span_removal(docs, window, count_min.HASHES_PER_BLOCK)
        .select(updated)
        .select("row.*")
    )


def _apply_span_removal(
    docs: DataFrame, window: int, hashes_per_block: float
) -> DataFrame:
    rows = join_findings(
        to_keyed_structs(docs), _find_repeated_spans(docs, window, hashes_per_block)
    )
    removal_result = arrow_udf(_remove_spans, "n_words bigint, text string")(
        "row.text", "spans"
    )
    text = when(col("spans").isNull(), col("row.text")).otherwise(col("cut.text"))
    return rows.withColumn("cut", removal_result).withColumn("text", text)


def _find_repeated_spans(
    docs: DataFrame, window: int, hashes_per_block: float
) -> DataFrame:
    """Find and materialize the word `spans` to remove from each affected document."""
    texts = select_with_key(docs, "text")
    with scratch_tables(docs.sparkSession) as store:
        with scratch_tables(docs.sparkSession) as store_prefilter:
            runs = store_prefilter(_window_runs(texts, window))
            num_blocks = count_min.block_count(runs.count(), hashes_per_block)
            sketch = store_prefilter(
                count_min.build_sketch(runs, "address", num_blocks)
            )
            candidate_runs = count_min.filter_probable_duplicates(
                runs, "address", sketch, num_blocks, "key"
            )
            candidate_spans = store(_spans_by_document(candidate_runs))
        windows = _hash_candidate_windows(
            join_findings(texts, candidate_spans, "inner"), window
        )
        # Windows already marked as duplicates within their block need no global comparison. To limit
        # skew, each block adds only its first document to a group, however common the passage.
        by_hash = Window.partitionBy("hash", "check", when(col("beaten"), col("key")))
        with_first_key = windows.withColumn("first", F.min("key").over(by_hash))
        starts = (
            with_first_key.filter("beaten OR key > first")
            .groupBy(*KEY)
            .agg(sort_array(collect_set("start")).alias("starts"))
        )
        bounds = starts.withColumn(
            "ends", transform("starts", lambda start: start + window)
        )
        return materialize(
            bounds.select(*KEY, merge_spans("starts", "ends").alias("spans"))
        )


def _window_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each half-open run [`start`, `end`) of windows that share a sketch `address`."""

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = Words(batch["text"])
            positions, counts, addresses = words.winnow(window, gram=(window + 1) // 2)
            rows = words.owners[positions]
            start = positions - words.borders[rows]
            columns = {
                "address": addresses.view(np.int64),
                "start": start,
                "end": start + counts,
            }
            yield take_keys(batch, rows) | columns

    return scan_texts(
        texts, generate_runs, f"{KEY_SCHEMA}, address bigint, start int, end int"
    )


def _spans_by_document(runs: DataFrame) -> DataFrame:
    return (
        runs.groupBy(*KEY)
        .agg(
            *(
                sort_array(collect_set(bound)).alias(f"{bound}s")
                for bound in ("start", "end")
            )
        )
        .select(*KEY, merge_spans("starts", "ends").alias("spans"))
    )


def _hash_candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Hash windows starting in `spans`; `beaten` flags duplicates of a smaller id in the block."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"])
        span_starts, span_ends = struct_fields(batch["spans"], "start", "end")
        rows = np.repeat(list_parent_indices(batch["spans"]), span_ends - span_starts)
        start = concat_ranges(span_starts, span_ends - span_starts)
        positions = words.borders[rows] + start
        hashes = {
            "hash": words.gram_hashes(window)[positions].view(np.int64),
            "check": words.gram_hashes(window, OTHER_BASE)[positions].astype(np.int32),
        }
        return pa.record_batch(
            hashes | take_keys(batch, rows) | {"start": start.astype(np.int32)}
        )

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in group_chunks(
            map(hash_batch, _skip_consecutive_duplicates(batches)), _WINDOWS_PER_BLOCK
        ):
            table = pa.Table.from_batches(block)
            order = np.argsort(table["hash"].to_numpy())
            columns = {
                name: table[name].to_numpy()[order] for name in table.column_names
            }
            is_group_start = run_starts(columns["hash"]) | run_starts(columns["check"])
            min_keys = np.minimum.reduceat(
                columns["key"], np.flatnonzero(is_group_start)
            )
            yield columns | {
                "beaten": columns["key"] > min_keys[np.cumsum(is_group_start) - 1]
            }

    # Sort within partitions so that a retried task produces the same blocks.
    return scan_texts(
        texts.sortWithinPartitions(*KEY), generate_windows, _WINDOW_SCHEMA
    )


def _skip_consecutive_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Skip rows with the same document key as the previous row."""
    last_key = None
    for batch in batches:
        keys = [last_key, *zip(*(batch[name].to_pylist() for name in KEY), strict=True)]
        if keep_indices := [
            row for row, (prev, key) in enumerate(pairwise(keys)) if key != prev
        ]:
            yield batch.take(keep_indices)
        last_key = keys[-1]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Count each text's words and remove its spans. Rows with null spans return empty text."""
    results = []
    for batch in slice_text_batches([pa.record_batch({"text": texts, "spans": spans})]):
        words, cleaned_texts = Words(batch["text"]), [b""] * len(batch)
        for row in np.flatnonzero(batch["spans"].is_valid()):
            text_start = words.text_starts[row]
            text_end = words.text_starts[row + 1] - 1
            word_starts = np.append(
                words.starts[slice(*words.borders[row : row + 2])], text_end
            )
            bounds = np.column_stack(
                struct_fields(batch["spans"].slice(row, 1), "start", "end")
            )
            keep_ranges = np.r_[
                text_start, word_starts[bounds.ravel()], text_end
            ].reshape(-1, 2)
            cleaned_texts[row] = b"".join(
                words.data[start:end].data for start, end in keep_ranges
            )
        fields = [
            pa.array(words.counts),
            pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        ]
        results.append(pa.StructArray.from_arrays(fields, ["n_words", "text"]))
    return pa.concat_arrays(results)
