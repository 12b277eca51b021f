import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deedmill.llm.arrays import SortedHashes, sliding_minimum, iter_value_counts
from deedmill.llm.words import Words
from tests.llm.corpus import ascii_lower, windows, split_words

TEXTS = st.lists(st.none() | st.text("abAÉ😀\x00  \t\n\x0b", max_size=60), min_size=1)
HASHES = st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1) | st.just(2**64 - 1))


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_reference_regex(texts):
    words = Words(pa.array(["skipped", *texts]).slice(1), lower=True)
    expected = [split_words(ascii_lower(text)) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(words))).to_pylist() == sum(expected, [])


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, size):
    words = Words(pa.array(texts, pa.string()))
    expected = [window for text in texts for window in windows(split_words(text), size)]
    hashes = words.gram_hashes(size)[words.window_starts(size)].tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=40), min_size=1),
    st.integers(1, 6),
)
def test_winnowing_assigns_same_fingerprint_to_equal_windows(texts, ngram_size):
    words = Words(pa.array([" ".join(text) for text in texts]))
    _, counts, fingerprints = words.winnow(6, ngram_size)
    expected = [window for text in texts for window in windows(text, 6)]
    assert len(set(zip(expected, np.repeat(fingerprints, counts), strict=True))) == len(
        set(expected)
    )


@settings(deadline=None)
@given(HASHES, HASHES)
def test_sorted_hashes_find_returns_index_or_sentinel(keys, probes):
    keys = sorted(set(keys))
    indices = SortedHashes(np.array(keys, np.uint64)).find(
        np.array(keys + probes, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(n) if n in keys else len(keys) for n in keys + probes
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 99)), st.integers(1, 12))
def test_sliding_minimum(values, width):
    assert sliding_minimum(np.array(values), width).tolist() == [
        *map(min, windows(values, width))
    ]


def test_batched_value_counts_preserve_total():
    totals = np.zeros(7, dtype=int)
    batches = list(iter_value_counts((np.arange(n) % 7 for n in range(30)), limit=50))
    for values, counts in batches:
        totals[values] += counts
    assert len(batches) > 1 and totals.sum() == sum(range(30))
