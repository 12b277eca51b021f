"""A distributed count-min sketch that scales with its input and need not fit on one machine.

The sketch is split into blocks of 64 counters, and a hash maps to one counter in each row of its
block. Counters saturate at 2, since the sketch is only used to detect duplicates. Each partition
builds a partial sketch, and these are merged in parallel by shard (a range of blocks).
"""

import math
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import getbit, shiftright, shiftrightunsigned

from deedmill.llm.arrays import to_list_array, run_starts, iter_value_counts
from deedmill.operators.joins import broadcast_or_salted_join

# Two hashes per block give a false positive rate of about 0.6% for hashes that occur once.
HASHES_PER_BLOCK = 2

_ROWS = 2
_COLUMN_BITS = 5
_COLUMNS = 1 << _COLUMN_BITS
_BLOCK = _ROWS * _COLUMNS
_COUNTERS_PER_SHARD = _BLOCK << 15
_COUNTERS_PER_PARTIAL_SKETCH = 1 << 21


def block_count(num_hashes: int, hashes_per_block: float = HASHES_PER_BLOCK) -> int:
    return max(1, math.ceil(num_hashes / hashes_per_block))


def build_sketch(df: DataFrame, hash_col: str, num_blocks: int) -> DataFrame:
    """Build a sketch of 64-bit hashes; `full` is the bitmask of saturated counters per `block`."""

    def build_partial_sketches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index_chunks = (
            column.to_numpy() for batch in batches for column in batch.columns
        )
        for indices, counts in iter_value_counts(
            index_chunks, _COUNTERS_PER_PARTIAL_SKETCH
        ):
            # Partial sketches are sparse, so emit each counter's offset once per increment.
            shards, offsets = np.divmod(
                np.repeat(indices, counts.clip(max=2)), _COUNTERS_PER_SHARD
            )
            starts = np.flatnonzero(run_starts(shards))
            increments = to_list_array(
                offsets.astype(np.int32), np.append(starts, len(offsets))
            )
            yield pa.record_batch({"shard": shards[starts], "units": increments})

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS_PER_SHARD, dtype=np.int64)
        for batch in batches:
            np.add.at(counts, batch["units"].flatten().to_numpy(), 1)
        saturated = (counts >= 2).reshape(-1, _ROWS, _COLUMNS)
        candidate_blocks = np.flatnonzero(saturated.any(axis=2).all(axis=1))
        first_block = batch["shard"][0].as_py() * len(saturated)
        bitmasks = np.packbits(saturated[candidate_blocks], bitorder="little").view(
            "<i8"
        )
        yield pa.record_batch(
            {"block": first_block + candidate_blocks, "full": bitmasks}
        )

    block, slots = _counter_address(hash_col, num_blocks)
    return (
        df.select(
            *((block * _BLOCK + slot).alias(f"row{n}") for n, slot in enumerate(slots))
        )
        .mapInArrow(build_partial_sketches, "shard bigint, units array<int>")
        .groupBy("shard")
        .applyInArrow(merge_shard, "block bigint, full bigint")
    )


def filter_probable_duplicates(
    df: DataFrame, hash_col: str, sketch: DataFrame, num_blocks: int, spread_by: str
) -> DataFrame:
    """Keep rows whose minimum counter in a materialized sketch is 2.

    The result contains every duplicate and a few false positives.
    """
    block, slots = _counter_address(hash_col, num_blocks)
    with_block = df.withColumn("block", block)
    joined = broadcast_or_salted_join(with_block, sketch, ["block"], "inner", spread_by)
    all_saturated = reduce(and_, (getbit("full", slot) == 1 for slot in slots))
    return joined.filter(all_saturated).select(*df.columns)


def _counter_address(hash_col: str, num_blocks: int) -> tuple[Column, list[Column]]:
    """Return a hash's block index and its counter slot for each row of that block."""
    shifted_hashes = (shiftright(hash_col, row * _COLUMN_BITS) for row in range(_ROWS))
    slots = [
        shifted.bitwiseAND(_COLUMNS - 1).cast("int") + row * _COLUMNS
        for row, shifted in enumerate(shifted_hashes)
    ]
    return shiftrightunsigned(hash_col, _ROWS * _COLUMN_BITS) % num_blocks, slots
