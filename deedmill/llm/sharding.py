"""Sharding by weighted rendezvous hashing, in built-in functions only.

Every shard draws a waiting time for a record from a hash of the two, and the shortest wait wins.
A shard's draws do not depend on the other shards. So adding a shard moves records only into it,
removing one moves only its own, and each gets a share in proportion to its weight.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from deedmill.operators.ordering import row_number, with_window_measures
from deedmill.workspace import materialize

# A number of equal shards counted from 0, or the weight of each shard by its number.
Shards = int | Mapping[int, float]

_UNIFORM_BITS = 52


def rendezvous_shard(key: Column | str, shards: Shards) -> Column:
    """The shard of a key. Keys count by their text, and all null keys are one key."""
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("give at least one shard, and each a positive, finite weight")
    numbers = lit(list(weights))
    rates = lit([float(weight) for weight in weights.values()])
    key_hash = xxhash64((col(key) if isinstance(key, str) else key).cast("string"))

    def draw(shard: Column, rate: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(key_hash, shard), 64 - _UNIFORM_BITS)
        wait = -log((bits + 0.5) / 2.0**_UNIFORM_BITS) / rate
        return struct(wait.alias("wait"), shard.alias("shard"))

    return array_min(zip_with(numbers, rates, draw))["shard"]


def assign_shards(
    records: DataFrame, key: str, shards: Shards, ties: Sequence[str] = ()
) -> DataFrame:
    """Give each row its `shard` and a `slot` in it, counted from 0 without gaps.

    Slots follow a hash of the key and then of the columns `ties`, so a shard is shuffled in a
    repeatable order. Rows with one key share a shard, and each has a slot of its own. A shard is
    numbered by many tasks. Columns that already have one of the two new names are replaced.
    """
    rows = materialize(
        records.select(
            rendezvous_shard(key, shards).alias("shard"),
            xxhash64(key, *ties).alias("draw"),
            monotonically_increasing_id().alias("tie"),
            struct("*").alias("row"),
        )
    )
    numbered = with_window_measures(
        rows, ["shard"], ["draw", "tie"], number=row_number()
    )
    row = (
        col("row").withField("shard", col("shard")).withField("slot", col("number") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def moved_records(
    records: DataFrame, key: str, before: Shards, after: Shards
) -> DataFrame:
    """The `key`, `old_shard` and `new_shard` of each row that a change of shards moves."""
    return records.select(
        col(key).alias("key"),
        rendezvous_shard(key, before).alias("old_shard"),
        rendezvous_shard(key, after).alias("new_shard"),
    ).filter("old_shard != new_shard")


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Create `path` with a folder per shard, whose Parquet files hold ranges of its slots."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
