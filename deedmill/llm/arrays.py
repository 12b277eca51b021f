"""NumPy and Arrow steps on hashes and ragged lists, shared by the tasks of the operators."""

from collections.abc import Iterable, Iterator, Sized
from functools import cached_property

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer.
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that any of their bits can pick a cell."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> np.uint64(31)
    return mixed


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each hash in a table of `2 ** bits` cells."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The `sizes[i]` numbers from each `starts[i]` on, laid end to end."""
    borders = sizes_to_offsets(sizes)
    return np.arange(borders[-1]) + np.repeat(starts - borders[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Mark each value that differs from the one before it."""
    changed = np.ones(len(values), dtype=bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; sorting beats `np.unique` on hashes."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def iter_value_counts(
    chunks: Iterable[np.ndarray], limit: int = 1 << 22
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ascending values with their counts, each time the chunks have brought `limit` more."""
    for block in group_chunks(chunks, limit):
        ordered = np.concatenate(block)
        ordered.sort()
        firsts = np.flatnonzero(run_starts(ordered))
        yield ordered[firsts], np.diff(firsts, append=len(ordered))


def group_chunks(chunks: Iterable[Sized], limit: int) -> Iterator[list]:
    """Group consecutive chunks into blocks that end once their lengths add up to `limit`."""
    block, size = [], 0
    for chunk in chunks:
        block.append(chunk)
        size += len(chunk)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mark the places below `size` that lie in at least one half-open span."""
    opened = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(opened[:size]) > 0


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def to_list_array(values: np.ndarray | pa.Array, borders: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(borders.astype(np.int32), values)


class SortedHashes:
    """Looks hashes up in their ascending array, starting from a directory of their top bits."""

    def __init__(self, ascending: np.ndarray):
        self._size = len(ascending)
        self._hashes = np.append(ascending, ~np.uint64(0))
        self._bits = self._size.bit_length() + 1

    def __len__(self) -> int:
        return self._size

    @cached_property
    def _directory(self) -> np.ndarray:
        return sizes_to_offsets(np.bincount(top_bits(self._hashes, self._bits))).astype(
            np.int32
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in the array, or the array's length if it is absent."""
        places = self._directory[top_bits(hashes, self._bits)].astype(np.int64)
        behind = np.flatnonzero(self._hashes[places] < hashes)
        while len(behind):
            places[behind] += 1
            behind = behind[self._hashes[places[behind]] < hashes[behind]]
        return np.where(self._hashes[places] == hashes, places, self._size)
