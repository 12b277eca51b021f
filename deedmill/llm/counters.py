"""Fixed-size count tables and bitmaps, built across partitions and collected to the driver."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned

from deedmill.llm.arrays import top_bits
from deedmill.llm.documents import Columns, scan_texts

_CELLS_PER_BLOCK = 1 << 14
_BLOCK_SCHEMA = "first int, width int, counts binary"


def count_cells(
    texts: DataFrame,
    bucket_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
) -> np.ndarray:
    """Count occurrences of each bucket index returned by `bucket_fn` over all rows of `texts`.

    Each partition builds a partial count table, and these are summed in parallel by block.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_buckets, dtype=np.int64)
        for batch in batches:
            np.add.at(counts, bucket_fn(batch), 1)
        for offset in range(0, num_buckets, _CELLS_PER_BLOCK):
            if (block := counts[offset : offset + _CELLS_PER_BLOCK]).any():
                yield _serialize_block(offset, block)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.int64(0)
        for batch in batches:
            for offset, block in _deserialize_blocks(batch):
                total = total + block
        yield pa.record_batch(_serialize_block(offset, total))

    partial_counts = scan_texts(texts, count_partition, _BLOCK_SCHEMA)
    totals = partial_counts.groupBy("first").applyInArrow(sum_blocks, _BLOCK_SCHEMA)
    counts = np.zeros(num_buckets, dtype=np.int64)
    for offset, block in _deserialize_blocks(totals.toArrow()):
        counts[offset : offset + len(block)] = block
    return counts


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest unsigned dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max()))


def _serialize_block(offset: int, counts: np.ndarray) -> Columns:
    counts = downcast_counts(counts)
    return {
        "first": np.int32([offset]),
        "width": np.int32([counts.itemsize]),
        "counts": [counts.tobytes()],
    }


def _deserialize_blocks(
    blocks: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for block in blocks.to_pylist():
        yield block["first"], np.frombuffer(
            block["counts"], f"u{block['width']}"
        ).astype(np.int64)


class HashFilter:
    """An approximate membership filter for a hash column, backed by a `2 ** bits`-bit bitmap."""

    def __init__(self, df: DataFrame, hash_col: str, bits: int):
        buckets = df.select(shiftrightunsigned(hash_col, 64 - bits).alias("cell"))
        bitmap_words = (
            buckets.groupBy(expr("cell >> 6 AS word"))
            .agg(expr("bit_or(1L << int(cell & 63)) AS bits"))
            .toArrow()
        )
        self._bits = bits
        self._words = np.zeros(1 << max(bits - 6, 0), dtype=np.int64)
        self._words[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with no false negatives and few false positives."""
        buckets = top_bits(hashes, self._bits)
        return (self._words[buckets >> 6] >> (buckets & 63)) & 1 == 1
