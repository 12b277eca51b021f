"""An interpolated, modified Kneser-Ney model over the symbols of a lexicon.

Spark counts the n-grams of all texts without pruning. The model stores each order's n-grams and
contexts as sorted hash arrays, with parallel arrays of discounted probabilities and backoff weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmill.llm.arrays import SortedHashes, mix64, iter_value_counts
from deedmill.llm.documents import Columns, scan_texts
from deedmill.llm.lexicon import Lexicon, histories
from deedmill.llm.words import Words

# Maximum n-grams per model, regardless of corpus size: the model must fit in each task's memory.
MAX_NGRAMS = 1 << 24

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = np.array([0.5, 1.0, 1.5])


class HashedValues:
    """A lookup table from n-gram codes to values, sorted by hash."""

    def __init__(self, codes: np.ndarray, values: np.ndarray, default: float):
        hashes = mix64(codes.view(np.uint64))
        sort_order = np.argsort(hashes)
        self._hashes = SortedHashes(hashes[sort_order])
        self._values = np.append(values[sort_order], default).astype(np.float32)

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        return self._values[self._hashes.find(mix64(codes.view(np.uint64)))]


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and context backoff weights per order, unigrams first."""

    symbol_count: int
    levels: list[tuple[HashedValues, HashedValues]]

    @classmethod
    def from_counts(
        cls, codes: np.ndarray, counts: np.ndarray, symbol_count: int, order: int
    ) -> "KneserNey":
        """Estimate the model from counts of the highest-order n-grams, encoded by `ngram_codes`."""
        levels = []
        for length in range(order, 0, -1):
            contexts, context_ids = np.unique(
                codes // symbol_count, return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounts = estimate_discounts(counts)[counts.clip(max=3) - 1]
            discounted = HashedValues(
                codes, (counts - discounts) / totals[context_ids], default=0
            )
            backoff = HashedValues(
                contexts, np.bincount(context_ids, discounts) / totals, default=1
            )
            levels.insert(0, (discounted, backoff))
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            codes, counts = np.unique(
                codes % symbol_count ** (length - 1), return_counts=True
            )
        return cls(symbol_count, levels)

    def log10_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol. `symbols` must contain complete texts."""
        probabilities = np.full(len(symbols), 1 / self.symbol_count)
        for length, (discounted, backoff) in enumerate(self.levels, start=1):
            codes = ngram_codes(symbols, self.symbol_count, length)
            probabilities = (
                discounted[codes] + backoff[codes // self.symbol_count] * probabilities
            )
        return np.log10(probabilities)


def fit_kneser_ney(docs: DataFrame, lexicon: Lexicon, order: int) -> KneserNey:
    """Count the n-grams of every text and estimate the model."""
    symbol_count = len(lexicon.masses)
    if symbol_count**order > MAX_NGRAMS:
        raise ValueError(f"symbols ** order must be at most {MAX_NGRAMS}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded = (lexicon.encode(Words(batch["text"]))[0] for batch in batches)
        for codes, counts in iter_value_counts(
            ngram_codes(symbols, symbol_count, order) for symbols in encoded
        ):
            yield {"code": codes, "count": counts}

    partial_counts = scan_texts(
        docs.select("text"), count_ngrams, "code bigint, count bigint"
    )
    codes, counts = partial_counts.groupBy("code").agg(F.sum("count")).toArrow().columns
    return KneserNey.from_counts(
        codes.to_numpy(), counts.to_numpy(), symbol_count, order
    )


def ngram_codes(symbols: np.ndarray, symbol_count: int, length: int) -> np.ndarray:
    """Encode the n-gram ending at each symbol as a base-`symbol_count` integer."""
    codes = symbols.astype(np.int64)
    for lag, lagged_symbols in enumerate(histories(symbols, length - 1), start=1):
        codes += lagged_symbols * np.int64(symbol_count**lag)
    return codes


def estimate_discounts(counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts for 1 to 4."""
    count_of_counts = np.bincount(counts.clip(max=5), minlength=6)[1:5]
    if not count_of_counts.all():
        return _FALLBACK_DISCOUNTS
    k = np.arange(1, 4)
    base_discount = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = k - (k + 1) * base_discount * count_of_counts[1:] / count_of_counts[:-1]
    return discounts if (discounts > 0).all() else _FALLBACK_DISCOUNTS
