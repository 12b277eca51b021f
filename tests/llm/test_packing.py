from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedmill.llm.packing import assemble_sequences, pack_pieces
from deedmill.llm.packing_plan import (
    length_patterns,
    non_negative_least_squares,
    plan_sequences,
)
from deedmill.llm.queries import TOKENIZER_FILE
from deedmill.llm.tokenization import TextEncoder, WordEncoder, tokenize_in_pieces
from tests.support import assert_same_rows, create_df, to_tuples


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")


def test_packing_round_trip_preserves_all_pieces(
    docs, documents, tokenizer, tokenizer_dir
):
    pieces_df = tokenize_in_pieces(
        docs, f"{tokenizer_dir}/{TOKENIZER_FILE}", 2048, 0, by_word=True
    )
    packed_df = pack_pieces(pieces_df)
    expected = []
    for doc_id, text in documents:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequences = to_tuples(assemble_sequences(packed_df))
    unpacked = []
    for _, length, ids, doc_ids, offsets in sequences:
        assert len(ids) == 4 * length <= 4 * 2048 and offsets[0] == 0
        parts = np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        unpacked += [
            (doc_id, part.tobytes())
            for doc_id, part in zip(doc_ids, parts, strict=True)
        ]
    assert Counter(unpacked) == Counter((row[0], row[-1]) for row in expected)
    assert sorted(row[0] for row in sequences) == list(range(len(sequences)))


def test_whole_text_tokenization_preserves_whitespace(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    text = "  Spaces   count\n\nhere. "
    docs = create_df(spark, "doc_id bigint, text string", [(1, text)])
    ids = b"".join(
        row[-1] for row in sorted(to_tuples(tokenize_in_pieces(docs, path, 4, 50256)))
    )
    assert (
        Tokenizer.from_file(path).decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        == text
    )


def test_word_cache_does_not_change_token_ids(tokenizer):
    small_cache_encoder = WordEncoder(tokenizer, slot_bits=3, pool_size=16)
    fragments = [*" \n\t ́\x1c\x85ΣJ̌İ'.1é", "'s", "cat", "<|endoftext|>"]

    @settings(deadline=None)
    @given(st.lists(st.lists(st.sampled_from(fragments)).map("".join), min_size=1))
    def assert_encodings_match(texts):
        cached, uncached = (
            encoder.encode(pa.array(texts))
            for encoder in (small_cache_encoder, TextEncoder(tokenizer))
        )
        assert all(map(np.array_equal, cached, uncached))

    assert_encodings_match()


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**9), min_size=1, max_size=40))
def test_plan_assigns_each_piece_exactly_once(counts):
    histogram = np.array([0, *counts])
    assigned_counts = np.zeros(len(counts) + 1, dtype=int)
    for layout, repeats in plan_sequences(histogram, bins=16):
        assert repeats > 0 and sum(length * copies for length, copies in layout) <= len(
            counts
        )
        for length, copies in layout:
            assigned_counts[length] += copies * repeats
    assert assigned_counts.tolist() == histogram.tolist()


def test_patterns_find_optimal_packing_that_best_fit_misses():
    histogram = np.bincount([51, 26, 23] * 600 + [40, 30, 30] * 300, minlength=101)
    assert sum(repeats for _, repeats in plan_sequences(histogram)) == 900


def test_padding_overhead_is_negligible_for_skewed_histogram():
    lengths = np.random.default_rng(0).lognormal(6.2, 1, 200_000).astype(int) % 2048 + 1
    plan = plan_sequences(np.bincount(lengths, minlength=2049))
    assert sum(repeats for _, repeats in plan) < 1.001 * lengths.sum() / 2048


def test_patterns_fill_a_sequence_exactly():
    assert list(length_patterns(5, 3, 5)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_reaches_the_constrained_optimum(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 30))
    target = rng.normal(1, 1, 12)
    solution = non_negative_least_squares(matrix, target)
    gradient = matrix.T @ (matrix @ solution - target)
    assert (
        solution.min() >= 0
        and gradient.min() > -1e-6
        and abs(gradient @ solution) < 1e-6
    )


def test_packing_handles_length_skew_and_column_name_collisions(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "7L AS doc_id",
        "0 AS piece",
        "3 AS length",
        "'old' AS offset",
        "'kept' AS `row`",
    )
    assignments = to_tuples(
        pack_pieces(pieces_df, capacity=10).select("sequence_id", "offset", "row")
    )
    assert sorted(assignments) == [(n // 3, n % 3 * 3, "kept") for n in range(30_000)]


def test_rejects_oversized_or_null_length_pieces(spark):
    pieces_df = create_df(
        spark, "doc_id bigint, piece int, length int", [(1, 0, 11), (2, 0, None)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, capacity=10)
