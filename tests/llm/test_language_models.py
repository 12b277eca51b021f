import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from deedmill.llm.kneser_ney import KneserNey, ngram_codes
from deedmill.llm.lexicon import CLASSES, END, SMOOTHING, count_words
from deedmill.llm.log_bilinear import LogBilinear, Settings, score_texts
from deedmill.llm.quality_rules import Rules, apply_quality_rules
from deedmill.llm.words import Words
from deedmill.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import ascii_lower, generate_words, windows, split_words
from tests.support import assert_same_rows, create_df, to_tuples


def build_continuations(context, symbol_count):
    """Return flattened texts that extend the context with each symbol, and the symbol positions."""
    texts = np.array(
        [[*context, symbol, END] for symbol in range(symbol_count)], dtype=np.int16
    )
    return texts.ravel(), np.arange(symbol_count) * texts.shape[1] + len(context)


def test_counts_and_base_scores_are_exact_when_most_words_need_join(docs, documents):
    def is_held_out(doc_id):
        return doc_id is not None and doc_id % 3 == 0

    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in documents
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    scores = to_tuples(
        score_texts(
            docs, col("doc_id") % 3 == 0, Settings(resident_words=50, max_epochs=1)
        )
    )
    assert all(-math.inf < row[-1] < 0 for row in scores)
    assert_same_rows(
        [row[:-1] for row in scores],
        [
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
            )
            + (
                counts.total(),
                sum(math.log10((counts[token] + 0.1) / total) for token in tokens),
            )
            for doc_id, tokens in tokenized_docs
        ],
    )


def test_symbol_mass_equals_sum_of_smoothed_word_counts(spark):
    words = generate_words(0, 5000)
    texts_df = create_df(spark, "text string", [(" ".join(words),)])
    lexicon, _ = count_words(texts_df, END + 20, False, materialize)
    counts = Counter(words)
    symbols, _ = lexicon.encode(Words(pa.array([" ".join(counts)])))
    expected_masses = np.bincount(symbols, np.array([*counts.values(), 1]) + SMOOTHING)
    expected_masses[:CLASSES] += SMOOTHING
    assert expected_masses == pytest.approx(lexicon.masses)


@pytest.mark.parametrize("context", [(), (3,), (END + 2, 5)])
def test_log_bilinear_probabilities_sum_to_one(context):
    model = LogBilinear.untrained(Settings(), np.arange(1.0, END + 11))
    model = replace(model, parameters=8 * model.parameters)
    symbols, positions = build_continuations(context, END + 10)
    assert (10 ** model.log10_probabilities(symbols)[positions]).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = LogBilinear.untrained(Settings(dimensions=3), np.ones(6))
    model = replace(model, parameters=rng.normal(0, 1, len(model.parameters)))
    contexts, targets, noise = (
        rng.integers(6, size=shape) for shape in ((8, 2), 8, (2, 5))
    )

    def loss(parameters):
        inputs, outputs, position_weights, biases = model.parts(parameters)
        logits = (
            inputs[contexts].reshape(8, -1) @ position_weights @ outputs.T
            + biases
            - math.log(5)
        )
        target_logits = logits[range(8), targets]
        noise_logits = np.take_along_axis(logits, noise.repeat(4, 0), 1)
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        ) / 8

    steps = 1e-6 * np.eye(len(model.parameters))
    numerical_gradient = [
        (loss(model.parameters + h) - loss(model.parameters - h)) / 2e-6 for h in steps
    ]
    assert model.gradient(contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_kneser_ney_matches_reference_formula_and_sums_to_one(order):
    rng, vocab_size = random.Random(order), END + 1
    texts = [
        [int(rng.paretovariate(0.7)) % 90 for _ in range(n)] + [END] for n in range(50)
    ]
    codes = ngram_codes(np.concatenate(texts[:-2]), vocab_size, order)
    model = KneserNey.from_counts(
        *np.unique(codes, return_counts=True), vocab_size, order
    )

    ngrams = [windows([END] * (order - 1) + text, order) for text in texts]
    counts = Counter(sum(ngrams[:-2], []))
    expected = [
        brute_force.kneser_ney(counts, ngram, vocab_size)
        for ngram in sum(ngrams[-2:], [])
    ]
    actual = 10 ** model.log10_probabilities(np.concatenate(texts[-2:]))
    assert actual == pytest.approx(expected, rel=1e-5)
    for context in ((), (1, 1), (300, 1), (300, 301)):
        symbols, positions = build_continuations(context, vocab_size)
        assert (
            10 ** model.log10_probabilities(symbols)[positions]
        ).sum() == pytest.approx(1)


def test_base_statistics_match_brute_force(docs, documents):
    results = to_tuples(apply_quality_rules(docs, Rules(resident_words=50)))
    assert_same_rows(
        [row[:7] for row in results],
        [(doc_id, *brute_force.text_statistics(text)) for doc_id, text in documents],
    )
    for *_, base_failed, kept, _, perplexity, lower, upper in results:
        assert kept == (not base_failed and lower <= perplexity <= upper)


def test_perplexity_bounds_are_computed_per_language(spark):
    rng = random.Random(0)

    # Synthetic languages: one with a small vocabulary and one with a large one.
    def generate_text(prefix, vocab_size):
        return " ".join(f"{prefix}{rng.randrange(vocab_size)}" for _ in range(150))

    rows = [(n, generate_text("s", 60), "small") for n in range(100)]
    rows += [(n, generate_text("l", 20_000), None) for n in range(100, 200)]
    rows += [
        (-1, generate_text("l", 20_000), "small"),
        (-2, generate_text("s", 60), None),
    ]
    rows += [(-3, generate_text("s", 60), "too rare for a band")]
    result_df = apply_quality_rules(
        create_df(spark, "doc_id bigint, text string, lang string", rows)
    )
    rejected_df = result_df.filter("NOT kept").selectExpr(
        "doc_id", "perplexity > upper"
    )
    assert_same_rows(rejected_df, [(-1, True), (-2, False)])


def test_keyword_lists_are_rejected_despite_separators(spark):
    rng = random.Random(0)

    # Synthetic texts: prose from a small vocabulary, and keyword lists from a large one.
    def generate_text(separator, vocab_size):
        return separator.join(f"w{rng.randrange(vocab_size)}" for _ in range(150))

    rows = [(n, generate_text(" ", 120), "en") for n in range(200)]
    rows += [(-n, generate_text(" | ", 20_000), "en") for n in range(1, 21)]
    rows += [
        (200, f"{generate_text(' ', 120)} - {generate_text(' ', 120)} ...", "en"),
        (201, "| - ...", "en"),
    ]
    result_df = apply_quality_rules(
        create_df(spark, "doc_id bigint, text string, lang string", rows)
    )
    rejected_df = result_df.filter("NOT kept").select("doc_id", "base_failed")
    assert_same_rows(rejected_df, [(-n, False) for n in range(1, 21)] + [(201, True)])
