"""Shared helpers for the reference implementations."""

from collections import defaultdict
from functools import cache

import pyarrow.parquet as pq

ASCII_DIGITS = str.maketrans("०१२३४५६७८९", "0123456789")


@cache
def rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def components(nodes, edges):
    """Return the connected components of `nodes` using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, result = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                other for node in frontier for other in neighbours[node]
            } - component
        unvisited -= component
        result.append(component)
    return result
