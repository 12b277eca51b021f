"""In-memory reference implementations of the party graph algorithms."""

from collections import Counter
from os.path import commonprefix

from tests.brute_force.common import components, rows


def one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def trigrams(text):
    return {text[i : i + 3] for i in range(len(text) - 2)}


def page_rank(edge_weights, iterations):
    nodes = {node for edge in edge_weights for node in edge}
    out_weights = Counter()
    for (src, _), weight in edge_weights.items():
        out_weights[src] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (src, dst), weight in edge_weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * value
            for node, value in contributions.items()
        }
    return scores
