"""Parity sketches for pruning dissimilar pairs of sets using one or two bits per element.

Each element flips the bit selected by its hash. Shared elements flip the same bits in both
sketches, so the Hamming distance between sketches is a lower bound on the size of the sets'
symmetric difference. This is the bitmap filter of Sandes, Teodoro and Melo (2017), with a bitmap
length that scales with the set size.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, bit_count, least, lit, sequence, size

from deedmill.llm.arrays import top_bits

_CELL_BITS = 64


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Sketch distinct 64-bit hashes in a power-of-two number of cells, at least 1 bit per hash."""
    num_bits = max(_CELL_BITS, 1 << (len(hashes) - 1).bit_length())
    flip_counts = np.bincount(top_bits(hashes, 31) & (num_bits - 1), minlength=num_bits)
    return np.packbits(flip_counts & 1).view(np.int64)


def may_be_similar(left: Column, right: Column, min_percent: int) -> Column:
    """Return a predicate that is false only if Jaccard similarity is below `min_percent`.

    `left` and `right` each describe a set as a struct of `size` and `parity`.
    """
    num_cells = least(size(left["parity"]), size(right["parity"]))

    def fold_cell(sketch: Column, cell: Column) -> Column:
        """Return a cell's value after XOR-folding the sketch to the shorter sketch's length."""
        indices = sequence(cell, size(sketch["parity"]) - 1, num_cells)
        return aggregate(
            indices,
            lit(0).cast("bigint"),
            lambda acc, i: acc.bitwiseXOR(sketch["parity"][i]),
        )

    hamming_distance = aggregate(
        sequence(lit(0), num_cells - 1),
        lit(0).cast("bigint"),
        lambda acc, cell: acc
        + bit_count(fold_cell(left, cell).bitwiseXOR(fold_cell(right, cell))),
    )
    return hamming_distance * (100 + min_percent) <= (left["size"] + right["size"]) * (
        100 - min_percent
    )
