"""Benchmark decontamination by winnowing.

Each window of consecutive words is fingerprinted by its minimum k-gram hash. Identical windows
have the same fingerprint, so joining documents and benchmark items on it finds every shared
window. Each matching fingerprint is then expanded to the windows that selected it. These are
verified word for word, and overlapping matches are merged into spans.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    expr,
    inline,
    sort_array,
    struct,
)

from deedmill.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from deedmill.llm.counters import HashFilter
from deedmill.llm.documents import (
    KEY,
    Columns,
    compute_text_features,
    select_with_key,
    merge_spans,
    to_keyed_structs,
    join_findings,
    count_span_words,
)
from deedmill.llm.words import ALPHANUMERIC, Words
from deedmill.operators.joins import broadcast_or_salted_join
from deedmill.workspace import materialize, scratch_tables

WINDOW_WORDS = 10
GRAM_WORDS = 7
# Sizes the 8 MiB bitmap used to prefilter fingerprints before the join.
FILTER_BITS = 26

_RUNS_SCHEMA = "runs array<struct<fingerprint bigint, size bigint, start bigint, words array<string>>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and the matched `spans` and `item_ids` for each row.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A word is
    contaminated if it is part of `window` consecutive words that also occur in a benchmark `text`;
    a shorter item must match in full. Spans are half-open ranges of word indices. An item without
    words matches nothing. An item with a null `item_id` can match but is omitted from `item_ids`.
    """
    word_counts, hits = _scan_for_hits(docs, benchmark, window)
    return join_findings(word_counts, hits).select(
        "doc_id",
        "n_words",
        count_span_words("spans").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match. Empty texts are kept."""
    _, hits = _scan_for_hits(docs, benchmark, window)
    return join_findings(to_keyed_structs(docs), hits.select(*KEY), "left_anti").select(
        "row.*"
    )


def _scan_for_hits(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Scan the texts once and return per-row word counts and per-document benchmark hits."""
    with scratch_tables(docs.sparkSession) as store:
        benchmark_runs = store(_fingerprint_benchmark(benchmark, window))
        sizes = [row.size for row in benchmark_runs.select("size").distinct().collect()]
        prefilter = HashFilter(benchmark_runs, "fingerprint", FILTER_BITS)

        def fingerprint_docs(texts: pa.Array) -> Columns:
            words = Words(texts, ALPHANUMERIC, lower=True)
            runs = _extract_runs(
                words, sizes, lambda _size, _starts, hashes: prefilter.may_hold(hashes)
            )
            return {"n_words": words.counts, "runs": runs}

        texts = select_with_key(docs, "doc_id", "text")
        features = materialize(
            compute_text_features(
                texts, fingerprint_docs, f"n_words bigint, {_RUNS_SCHEMA}"
            )
        )
        candidate_runs = broadcast_or_salted_join(
            features.select(*KEY, inline("runs")),
            benchmark_runs.select("fingerprint", "size").distinct(),
            ["fingerprint", "size"],
            "left_semi",
            spread_by="key",
        )
        matched_windows = broadcast_or_salted_join(
            _explode_windows(candidate_runs, *KEY),
            store(
                _explode_windows(benchmark_runs, "item_id")
                .select("window", "item_id")
                .distinct()
            ),
            ["window"],
            "inner",
            spread_by="key",
        )
        hits = (
            matched_windows.groupBy(*KEY)
            .agg(
                collect_set(struct("start", "end")).alias("windows"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
            .withColumns(
                {
                    f"{bound}s": sort_array(f"windows.{bound}")
                    for bound in ("start", "end")
                }
            )
            .select(*KEY, merge_spans("starts", "ends").alias("spans"), "item_ids")
        )
        return features.drop("runs"), materialize(hits)


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """Fingerprint each benchmark item, capping the window size at the item's word count."""

    def fingerprint_items(texts: pa.Array) -> Columns:
        words = Words(texts, ALPHANUMERIC, lower=True)
        capped_sizes = np.minimum(words.counts, window)[words.owners]
        sizes = np.unique(capped_sizes).tolist()
        return {
            "runs": _extract_runs(
                words, sizes, lambda size, starts, _: capped_sizes[starts] == size
            )
        }

    items = compute_text_features(
        benchmark.select("item_id", "text"), fingerprint_items, _RUNS_SCHEMA
    )
    return items.select("item_id", inline("runs"))


def _extract_runs(
    words: Words, sizes: list[int], predicate: Callable[..., np.ndarray]
) -> pa.Array:
    """Return each text's runs of windows that satisfy `predicate`, with the words they span."""
    selected_runs = [np.empty((4, 0), dtype=np.int64)]
    for size in sizes:
        starts, counts, fingerprints = words.winnow(size, min(size, GRAM_WORDS))
        runs = (
            fingerprints.view(np.int64),
            np.full_like(starts, size),
            starts,
            counts + size - 1,
        )
        indices = np.flatnonzero(predicate(size, starts, fingerprints))
        selected_runs.append(np.stack([column[indices] for column in runs]))
    selected_runs = np.hstack(selected_runs)
    fingerprints, size, starts, lengths = selected_runs.take(
        np.argsort(selected_runs[2], kind="stable"), axis=1
    )
    fields = {
        "fingerprint": fingerprints,
        "size": size,
        "start": starts - words.borders[words.owners[starts]],
        "words": to_list_array(
            words.strings(concat_ranges(starts, lengths)), sizes_to_offsets(lengths)
        ),
    }
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(structs, np.searchsorted(starts, words.borders))


def _explode_windows(runs: DataFrame, *id_cols: str) -> DataFrame:
    """Explode runs into one row per window, with its space-joined words, start and end."""
    windows_expr = """transform(sequence(0L, size(words) - size), n -> named_struct(
        'window', array_join(slice(words, int(n + 1), int(size)), ' '),
        'start', start + n,
        'end', start + n + size
    ))"""
    return runs.select(*id_cols, inline(expr(windows_expr)))
