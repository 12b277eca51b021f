"""Pure Python reference implementations of the exact operators, over (id, text) pairs."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import ascii_lower, windows, split_words


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def shingles(text, size=5):
    words = split_words(ascii_lower(text))
    return frozenset(windows(words, min(size, len(words))) if words else ())


def similar_sets(sets, threshold_pct=75):
    """Yield pairs of distinct, non-empty sets whose Jaccard similarity meets `threshold_pct`."""
    for a, b in combinations(filter(None, set(sets)), 2):
        intersection_size = len(a & b)
        if 100 * intersection_size >= threshold_pct * (
            len(a) + len(b) - intersection_size
        ):
            yield a, b


def components(documents, threshold_pct=75, size=5):
    """Return each row's shingle count and the row indices in its connected component."""
    sets = [shingles(text, size) for _, text in documents]
    clusters = {shingle_set: {shingle_set} for shingle_set in sets}
    for a, b in similar_sets(sets, threshold_pct):
        if clusters[a] is not clusters[b]:
            clusters[a].update(clusters[b])
            clusters.update(dict.fromkeys(clusters[b], clusters[a]))
    return [
        (
            len(key),
            (
                [i for i, other in enumerate(sets) if other in clusters[key]]
                if key
                else [row]
            ),
        )
        for row, key in enumerate(sets)
    ]


def deduplicated_words(documents, size=50):
    """Yield each row's words, excluding n-grams that occur in a document with a smaller ID."""
    min_rank = defaultdict(lambda: math.inf)
    for doc_id, text in documents:
        for ngram in windows(split_words(text), size):
            min_rank[ngram] = min(min_rank[ngram], rank(doc_id))
    for doc_id, text in documents:
        words = split_words(text)
        starts = (
            i
            for i, ngram in enumerate(windows(words, size))
            if min_rank[ngram] < rank(doc_id)
        )
        duplicate_positions = {
            pos for start in starts for pos in range(start, start + size)
        }
        yield [word for pos, word in enumerate(words) if pos not in duplicate_positions]


def contamination(documents, benchmark_items, size=10):
    """Yield each row's word count, contaminated word positions and matching benchmark item IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for ngram in windows(words, min(size, len(words))) if words else ():
            item_ids_by_ngram[ngram].add(item_id)
    for _, text in documents:
        words = tokenize(text)
        positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    positions.update(range(start, start + length))
                    matched_ids.update(item_ids_by_ngram[ngram])
        yield len(words), sorted(positions), sorted(matched_ids - {None})


def text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def kneser_ney(counts, ngram, vocab_size):
    """Return the Kneser-Ney probability of an n-gram's last token, given same-order counts."""
    if not ngram:
        return 1 / vocab_size
    p_lower = kneser_ney(Counter(gram[1:] for gram in counts), ngram[1:], vocab_size)
    n = Counter(counts.values())
    discount = {0: 0, 1: 0.5, 2: 1, 3: 1.5}
    if all(n[count] for count in range(1, 5)):
        y = n[1] / (n[1] + 2 * n[2])
        estimated = {k: k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)}
        discount |= estimated if min(estimated.values()) > 0 else {}
    next_counts = [count for gram, count in counts.items() if gram[:-1] == ngram[:-1]]
    if not next_counts:
        return p_lower
    discounted = counts[ngram] - discount[min(counts[ngram], 3)]
    return (discounted + p_lower * sum(discount[min(c, 3)] for c in next_counts)) / sum(
        next_counts
    )
