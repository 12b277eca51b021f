"""Quality filters based on text statistics and per-language perplexity bands.

A Kneser-Ney model is trained on the corpus itself. Texts with unusually high perplexity for their
language are treated as noise, and texts with unusually low perplexity as boilerplate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    log10,
    percentile,
    regexp_count,
    size,
    split,
    struct,
)

from deedmill.llm.arrays import SortedHashes, span_mask, distinct, mix64, run_starts
from deedmill.llm.documents import Columns, compute_text_features
from deedmill.llm.kneser_ney import fit_kneser_ney
from deedmill.llm.lexicon import (
    RESIDENT_WORDS,
    WORD_TOTALS_SCHEMA,
    count_words,
    with_rare_counts,
)
from deedmill.llm.words import SPACE_PATTERN, Words, build_word_byte_table
from deedmill.operators.joins import broadcast_or_salted_join
from deedmill.workspace import materialize, scratch_tables

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WORDS = 3

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_LETTERS_AND_DIGITS = build_word_byte_table(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Rules:
    """Settings for base rule thresholds, language model size and perplexity band width.

    A language's band extends the given numbers of robust standard deviations below and above its
    median log-perplexity, and at least a factor of `min_factor` each way. The lower side is wider
    because good texts also have low perplexity when duplicated in the corpus. A language with fewer
    than `min_documents` passing the base rules falls back to the corpus-wide band.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 2
    symbols: int = 2048
    deviations_below: float = 7.5
    deviations_above: float = 3.5
    min_factor: float = 1.5
    min_documents: int = 20
    resident_words: int = RESIDENT_WORDS


def apply_quality_rules(
    docs: DataFrame, rules: Rules = Rules(), trusted: DataFrame | None = None
) -> DataFrame:
    """Evaluate each row's `text` and `lang`, and return the filter decision with its metrics.

    By default the model is trained on all of `docs`, so frequent low-quality text scores as normal.
    Pass `trusted` texts to train on those instead. Every word contributes to the log-likelihood,
    but perplexity is normalized only by the end token and the words that are not purely ASCII
    punctuation. Otherwise predictable separators would mask the unlikely words in a keyword list.

    Words are split on ASCII whitespace. The output has `doc_id`, `lang`, `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier one), `n_repeat_words`
    (words in repeated trigrams), `base_failed`, `perplexity`, the band's `lower` and `upper`
    bounds, and `kept`. Empty text fails the base rules. A null language forms its own group.
    Duplicate rows contribute to the model and the bands once per occurrence.
    """
    stats = _compute_statistics(
        docs, docs if trusted is None else trusted, rules
    ).withColumn(
        "base_failed",
        (col("n_words") < rules.min_words)
        | (100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")),
    )
    # Wrap the join key in a struct, which is never null, so null languages match in an equi-join.
    stats = stats.withColumn("language", struct("lang"))
    base_passed = stats.filter("NOT base_failed")
    global_band = _compute_perplexity_bands(base_passed.groupBy(), rules).first()
    bands = _compute_perplexity_bands(base_passed.groupBy("language"), rules)
    bands = materialize(bands.filter(col("documents") >= rules.min_documents))
    with_bands = broadcast_or_salted_join(
        stats, bands, ["language"], "left", spread_by="doc_id"
    ).withColumns(
        {
            bound: coalesce(bound, lit(global_band[bound]))
            for bound in ("lower", "upper")
        }
    )
    in_band = col("log_perplexity").between(col("lower"), col("upper"))
    return with_bands.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~col("base_failed") & in_band).alias("kept"),
        "lang",
        F.pow(10.0, "log_perplexity").alias("perplexity"),
        *(F.pow(10.0, bound).alias(bound) for bound in ("lower", "upper")),
    )


def _compute_statistics(
    docs: DataFrame, train_docs: DataFrame, rules: Rules
) -> DataFrame:
    """Compute and materialize each row's text statistics and log10 perplexity."""
    with scratch_tables(docs.sparkSession) as store:
        lexicon, rare = count_words(
            train_docs, rules.symbols, False, store, rules.resident_words
        )
        model = fit_kneser_ney(train_docs, lexicon, rules.order)

        def extract_features(texts: pa.Array) -> Columns:
            words = Words(texts)
            symbols, totals = lexicon.encode(words)
            return {
                **totals,
                "log_symbols": lexicon.symbol_scores(
                    symbols, model.log10_probabilities(symbols)
                ),
                "n_words": words.counts,
                "n_repeat_words": _count_repeated_words(words),
                "n_terms": _count_terms(words),
            }

        texts = docs.select("doc_id", "lang", "text", *_character_counts())
        counts_schema = "n_words bigint, n_repeat_words bigint, n_terms bigint"
        schema = f"{WORD_TOTALS_SCHEMA}, log_symbols double, {counts_schema}"
        stats = with_rare_counts(
            compute_text_features(texts, extract_features, schema), rare, store
        )
        log_perplexity = expr("-(log_counts + log_symbols) / (n_terms + 1)")
        return materialize(stats.withColumn("log_perplexity", log_perplexity))


def _character_counts() -> list[Column]:
    text = coalesce("text", lit(""))
    lines = F.filter(
        split(text, "\n"), lambda line: ~line.rlike(rf"\A{SPACE_PATTERN}*+\z")
    )
    counts = {
        "word_chars": length(text) - regexp_count(text, lit(SPACE_PATTERN)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    return [count.cast("bigint").alias(name) for name, count in counts.items()]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by a REPEAT_WORDS-gram that repeats in that text."""
    starts = words.window_starts(REPEAT_WORDS)
    hashes = mix64(
        words.gram_hashes(REPEAT_WORDS)[starts] + words.owners[starts].view(np.uint64)
    )
    sorted_hashes = np.sort(hashes)
    duplicates = SortedHashes(distinct(sorted_hashes[~run_starts(sorted_hashes)]))
    repeat_starts = starts[duplicates.find(hashes) < len(duplicates)]
    return words.count_by_text(
        span_mask(repeat_starts, repeat_starts + REPEAT_WORDS, len(words))
    )


def _count_terms(words: Words) -> np.ndarray:
    """Count the words in each text that are not purely ASCII punctuation."""
    is_alnum = np.frombuffer(
        words.data.tobytes().translate(_LETTERS_AND_DIGITS), dtype=bool
    )
    return words.count_by_text(np.logical_or.reduceat(is_alnum, words.starts))


def _compute_perplexity_bands(groups: GroupedData, rules: Rules) -> DataFrame:
    """Return each group's `documents` count and its `lower` and `upper` log-perplexity bounds."""
    # An exact percentile buffers every distinct value, so round to limit the cardinality.
    quartiles = percentile(F.round("log_perplexity", 3), [0.25, 0.5, 0.75])
    q1, median, q3 = (quartiles[i] for i in range(3))
    stddev = (q3 - q1) / _IQR_PER_STDDEV
    min_half_width = log10(lit(rules.min_factor))
    return groups.agg(
        F.count("*").alias("documents"),
        (median - greatest(rules.deviations_below * stddev, min_half_width)).alias(
            "lower"
        ),
        (median + greatest(rules.deviations_above * stddev, min_half_width)).alias(
            "upper"
        ),
    )
