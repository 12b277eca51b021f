"""Joins that handle key skew on the larger side."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from deedmill.workspace import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.deedmill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
MAX_SALTS = 1024
MIN_ROWS_PER_SALT = 200
STREAM_SALTS = 32
BITMAP_ROWS = 1 << 19
_KEY_RANGES = 8 * MAX_SALTS


def is_broadcastable(df: DataFrame) -> bool:
    """Scan `df` and return whether its JSON-serialized size is within the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
    return (size_bytes or 0) <= limit


def prefilter_by_keys(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], section: str | None = None
) -> DataFrame:
    """Drop rows whose `keys` are definitely not in `table`, without shuffling `facts`.

    Works like a Bloom filter: only a bitmap of key hashes is broadcast, capped at BITMAP_ROWS rows
    regardless of the size of `table`. The false positive rate is about 3% for a million keys.

    `section` names a column of small integers that must also match. Each section of a key sets a
    bit in the same bitmap row.
    """
    bitmap_row = pmod(xxhash64(*keys), lit(BITMAP_ROWS))
    bit_offset = F.hash(*keys).cast("bigint") + (col(section) if section else 0)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(bit_offset, lit(64))
    )
    bitmap = table.groupBy(bitmap_row.alias("_bitmap_row")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (bitmap_row == col("_bitmap_row")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return facts.join(broadcast(bitmap), is_bit_set, "left_semi")


def salt_count(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression for the number of salts each key needs to avoid overloading a task.

    A first pass counts rows per hash bucket. A second pass counts individual keys, and runs only
    for oversized buckets. Fewer than MAX_SALTS keys can get more than one salt.
    """
    num_tasks = min(max(shuffle_partitions(facts.sparkSession), 2), MAX_SALTS)
    key_hash = xxhash64(*keys)
    key_bucket = pmod(key_hash, lit(_KEY_RANGES))
    bucket_counts = dict(facts.groupBy(key_bucket).count().collect())
    rows_per_task = max(
        MIN_ROWS_PER_SALT, math.ceil(sum(bucket_counts.values()) / num_tasks)
    )
    if hot_buckets := [
        bucket for bucket, count in bucket_counts.items() if count > rows_per_task
    ]:
        key_counts = (
            facts.filter(key_bucket.isin(hot_buckets)).groupBy(key_hash).count()
        )
        if hot_keys := dict(key_counts.filter(col("count") > rows_per_task).collect()):
            num_salts = [
                math.ceil(count / rows_per_task) for count in hot_keys.values()
            ]
            salts_by_key = map_from_arrays(
                lit(list(hot_keys)).cast("array<bigint>"), lit(num_salts)
            )
            return when(
                key_hash.isin(list(hot_keys)), salts_by_key[key_hash]
            ).otherwise(1)
    return lit(1)


def salted_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join `facts` to `table`, salting each hot key in proportion to its row count.

    Only rows with hot keys are salted, using a hash of the `spread_by` column, and only their
    matching rows in `table` are replicated. `how` is `inner`, `left`, `left_semi` or `left_anti`.
    The keys of `facts` are scanned before the join, so materialize it first if it is expensive to
    compute.
    """
    return join_with_salt_count(
        facts, table, keys, how, spread_by, salt_count(facts, keys)
    )


def broadcast_or_salted_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Use a broadcast join if `table` is small enough, and a salted shuffle join otherwise.

    Hot keys cannot be detected in advance on a streaming DataFrame, so all of its keys are salted.
    """
    if is_broadcastable(table):
        return facts.join(broadcast(table), list(keys), how)
    if facts.isStreaming:
        return join_with_salt_count(
            facts, table, keys, how, spread_by, lit(STREAM_SALTS)
        )
    return salted_join(facts, table, keys, how, spread_by)


def join_with_salt_count(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    num_salts: Column,
) -> DataFrame:
    """Join using `num_salts` salts per key. The expression must depend only on the join keys."""
    salted = facts.withColumn("_salt", pmod(xxhash64(spread_by), num_salts).cast("int"))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
