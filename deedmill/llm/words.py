"""Vectorized word splitting and hashing on flat arrays, with no Python object per word."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedmill.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    run_starts,
    sliding_minimum,
)


def build_word_byte_table(pattern: bytes) -> bytes:
    """Build a lookup table that flags word bytes. Separators must be ASCII and include newline."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


SPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_SPACE = build_word_byte_table(rb"[^\x20\x09-\x0D]")
# Matches digits, a-z and all non-ASCII bytes. Assumes A-Z has already been lowercased.
ALPHANUMERIC = build_word_byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# Odd bases for two independent polynomial hashes.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD6E8FEB86659FD93

_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


class Words:
    """The words in a batch of texts, indexed in reading order.

    Word `n` is `data[starts[n]:ends[n]]`. Text `t` has `counts[t]` words, starting at word index
    `borders[t]`.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NON_SPACE, lower: bool = False
    ):
        texts = texts.cast(pa.binary()).fill_null(b"")
        joined = pc.binary_join(to_list_array(texts, np.array([0, len(texts)])), b"\n")[
            0
        ].as_buffer()
        # Pad the buffer so hashing can read eight bytes from any offset in a word.
        data = b"".join([b"\n", joined, b"\n" * 8])
        data = data.lower() if lower else data
        in_word = np.frombuffer(data.translate(alphabet), dtype=bool)
        self.data = np.frombuffer(data, dtype=np.uint8)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        self.borders = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.borders)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, covering all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        sums = uint64_view[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        sums += lengths.view(np.uint64) * np.uint64(BASE)
        if len(long_indices := np.flatnonzero(lengths > 8)):
            chunk_counts = (lengths[long_indices] - 1) // 8
            word_indices = np.repeat(long_indices, chunk_counts)
            offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
            tail_chunks = uint64_view[self.starts[word_indices] + offsets]
            tail_chunks &= _BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
            tail_chunks += offsets.view(np.uint64) * np.uint64(OTHER_BASE)
            sums[long_indices] += np.add.reduceat(
                mix64(tail_chunks), sizes_to_offsets(chunk_counts)[:-1]
            )
        return mix64(sums)

    def gram_hashes(self, size: int, base: int = BASE) -> np.ndarray:
        """Return the polynomial hash of every n-gram of `size` words in the batch.

        Some n-grams cross text boundaries; `window_starts` lists those that do not.
        """
        sums, width = self.hashes, 1
        for bit in f"{size:b}"[1:]:
            sums = sums[:-width] * np.uint64(pow(base, width, 1 << 64)) + sums[width:]
            width *= 2
            if bit == "1":
                sums = sums[:-1] * np.uint64(base) + self.hashes[width:]
                width += 1
        return mix64(sums)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that lies within one text."""
        return concat_ranges(self.borders[:-1], np.maximum(self.counts - size + 1, 0))

    def winnow(self, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint each window of `size` words by its minimum n-gram hash, with n = `gram`.

        Consecutive windows often share a fingerprint. For each such run, return its first word
        index, window count and fingerprint. Identical windows get the same fingerprint regardless
        of position.
        """
        starts = self.window_starts(size)
        minima = sliding_minimum(self.gram_hashes(gram), size - gram + 1)[starts]
        run_offsets = np.flatnonzero(
            run_starts(minima) | run_starts(self.owners[starts])
        )
        return (
            starts[run_offsets],
            np.diff(run_offsets, append=len(starts)),
            mix64(minima[run_offsets]),
        )

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as an Arrow string array."""
        offsets = pa.py_buffer(np.append(self._edges, len(self.data)).astype(np.int32))
        buffers = [None, offsets, pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.string(), len(self._edges), buffers
        )
        return words_and_separators.take(2 * indices)

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.borders))
