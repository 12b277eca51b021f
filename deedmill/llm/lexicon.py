"""Corpus word counts and the open vocabulary that the language models build from them.

A model predicts a word in two steps. It first predicts the word's symbol: the most frequent words
each have their own symbol, and all other words are bucketed into classes by first and last byte.
It then predicts the word within that symbol, in proportion to its smoothed count. This keeps the
number of symbols fixed while still giving every word in the corpus its own probability.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
)

from deedmill.llm.arrays import (
    SortedHashes,
    to_list_array,
    mix64,
    iter_value_counts,
    top_bits,
)
from deedmill.llm.documents import Columns, scan_texts
from deedmill.llm.words import Words
from deedmill.operators.joins import salted_join

SMOOTHING = 0.1
CLASS_BITS = 9
CLASSES = 1 << CLASS_BITS
# End-of-text symbol, also used to pad the context before the start of a text.
END = CLASSES
# Maximum number of word counts shipped to each task. Rarer words are looked up with a join.
RESIDENT_WORDS = 1 << 20

WORD_TOTALS_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, rare_words array<bigint>"
)


@dataclass(frozen=True)
class Lexicon:
    """Word statistics held in memory by each task: common word counts and per-symbol totals.

    `counts` and `symbols` are aligned with `resident`, with a trailing 0 for all other words.
    """

    resident: SortedHashes
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int

    def encode(self, words: Words) -> tuple[np.ndarray, Columns]:
        """Return the END-terminated symbols of all texts, and their WORD_TOTALS_SCHEMA columns.

        `log_counts` sums the log10 of each token's smoothed count. Like `n_known`, it treats
        `rare_words` as unseen until `with_rare_counts` has looked them up.
        """
        ids = word_ids(words)
        indices = self.resident.find(ids)
        counts = self.counts[indices]
        word_symbols = self.symbols[indices]
        symbols = np.where(
            word_symbols > 0,
            word_symbols,
            (ids & np.uint64(CLASSES - 1)).astype(word_symbols.dtype),
        )
        rare_indices = np.flatnonzero(counts == 0)
        log_counts = np.bincount(
            words.owners, np.log10(counts + SMOOTHING), len(words.counts)
        )
        totals = {
            "n_tokens": words.counts + 1,
            "n_known": words.count_by_text(counts > 0) + (self.texts > 0),
            "log_counts": log_counts + np.log10(self.texts + SMOOTHING),
            "rare_words": to_list_array(
                ids[rare_indices].view(np.int64),
                np.searchsorted(rare_indices, words.borders),
            ),
        }
        return np.insert(symbols, words.borders[1:], END), totals

    def symbol_scores(
        self, symbols: np.ndarray, log10_probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the term to add to each text's `log_counts` to get its model log10 probability."""
        starts = np.append(0, np.flatnonzero(symbols == END)[:-1] + 1)
        return np.add.reduceat(
            log10_probabilities - np.log10(self.masses)[symbols], starts
        )


def count_words(
    docs: DataFrame,
    symbol_count: int,
    lower: bool,
    store: Callable[[DataFrame], DataFrame],
    max_resident_words: int = RESIDENT_WORDS,
) -> tuple[Lexicon, DataFrame]:
    """Count all words. Return the lexicon and a (`word`, `count`) DataFrame of words not in it."""
    if not END < symbol_count <= 1 << 15:
        raise ValueError(f"the number of symbols must be from {END + 1} to {1 << 15}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for ids, counts in iter_value_counts(
            word_ids(Words(b["text"], lower=lower)) for b in batches
        ):
            yield {"word": ids.view(np.int64), "count": counts}

    partial_counts = scan_texts(
        docs.select("text"), count_partition, "word bigint, count bigint"
    )
    word_counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    count_bucket = floor(8 * log2("count"))
    summary = word_counts.groupBy(count_bucket, pmod("word", lit(CLASSES))).agg(
        count("*"), F.sum("count")
    )
    buckets, classes, sizes, totals = (
        col.to_numpy() for col in summary.toArrow().columns
    )
    words_at_or_above = np.cumsum(np.bincount(buckets, sizes)[::-1])[::-1]
    is_resident = count_bucket >= int((words_at_or_above > max_resident_words).sum())

    ids, counts = (
        col.to_numpy() for col in word_counts.filter(is_resident).toArrow().columns
    )
    order = np.argsort(ids.view(np.uint64))
    ids, counts = ids[order], counts[order]
    top_indices = np.argsort(-counts, kind="stable")[: symbol_count - END - 1]
    symbols = np.zeros(len(ids) + 1, dtype=np.int16)
    symbols[top_indices] = END + 1 + np.arange(len(top_indices))

    num_texts = docs.count()
    word_masses = counts[top_indices] + SMOOTHING
    # Each class reserves one pseudocount for all of its unseen words.
    class_masses = np.bincount(classes, totals + SMOOTHING * sizes, CLASSES) + SMOOTHING
    class_masses -= np.bincount(ids[top_indices] % CLASSES, word_masses, CLASSES)
    lexicon = Lexicon(
        resident=SortedHashes(ids.view(np.uint64)),
        counts=np.append(counts, 0),
        symbols=symbols,
        masses=np.concatenate([class_masses, [num_texts + SMOOTHING], word_masses]),
        texts=num_texts,
        tokens=int(totals.sum()) + num_texts,
        distinct_tokens=int(sizes.sum()) + (num_texts > 0),
    )
    return lexicon, word_counts.filter(~is_resident)


def word_ids(words: Words) -> np.ndarray:
    """Return each word's hash, with its class stored in the lowest bits."""
    boundary_bytes = (
        words.data[words.starts].astype(np.uint64) << np.uint64(8)
        | words.data[words.ends - 1]
    )
    classes = top_bits(mix64(boundary_bytes), CLASS_BITS).view(np.uint64)
    return words.hashes & ~np.uint64(CLASSES - 1) | classes


def histories(symbols: np.ndarray, length: int) -> list[np.ndarray]:
    """Return `symbols` lagged by 1 to `length` positions, padded with END before each text."""
    lags = [np.roll(symbols, 1)]
    while len(lags) < length:
        lags.append(np.where(lags[0] == END, END, np.roll(lags[-1], 1)))
    return lags[:length]


def with_rare_counts(
    word_totals: DataFrame,
    rare_counts: DataFrame,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Update each row's WORD_TOTALS_SCHEMA columns with the counts of its `rare_words`."""
    rows = store(word_totals.withColumn("row", monotonically_increasing_id()))
    occurrences = rows.select("row", explode("rare_words").alias("word"))
    rare_totals = (
        salted_join(occurrences, rare_counts, ["word"], "inner", spread_by="row")
        .groupBy("row")
        .agg(
            count("*").alias("more_known"),
            F.sum(log10(F.col("count") / SMOOTHING + 1)).alias("more_counts"),
        )
    )
    updated_columns = {
        "n_known": expr("n_known + coalesce(more_known, 0)"),
        "log_counts": expr("log_counts + coalesce(more_counts, 0)"),
    }
    joined = rows.drop("rare_words").join(rare_totals, "row", "left")
    return joined.withColumns(updated_columns).drop("row", "more_known", "more_counts")
