from collections import Counter, defaultdict

import pytest

from deedmill.llm.sharding import (
    assign_shards,
    moved_records,
    rendezvous_shard,
    write_shards,
)
from tests.support import assert_same_rows, get_query_plan, to_tuples

NUM_KEYS = 60_000


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in to_tuples(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(rendezvous_shard("id", {3: 1, 5: 2, 40: 3}))
        .count()
    )
    assert dict(to_tuples(counts_df)) == pytest.approx(
        {3: 10_000, 5: 20_000, 40: 30_000}, rel=0.04
    )


def test_adding_shard_moves_only_its_share_of_records(spark):
    moved_counts = Counter(
        row[2] for row in to_tuples(moved_records(spark.range(NUM_KEYS), "id", 16, 17))
    )
    assert moved_counts == pytest.approx({16: NUM_KEYS / 17}, rel=0.06)


def test_removing_shard_moves_only_its_records(spark):
    moved_df = moved_records(spark.range(NUM_KEYS), "id", 4, {0: 1, 2: 1, 3: 1})
    assert {row[1:] for row in to_tuples(moved_df)} == {(1, 0), (1, 2), (1, 3)}


def test_shard_round_trip_preserves_edge_case_documents(spark, docs, tmp_path):
    write_shards(
        assign_shards(docs, "doc_id", 5), str(tmp_path / "shards"), rows_per_file=50
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored_df.drop("shard", "slot"), docs)
    assert_contiguous_slots(stored_df)
    assert stored_df.filter(
        stored_df["shard"] != rendezvous_shard("doc_id", 5)
    ).isEmpty()


def test_hot_key_slots_are_assigned_across_multiple_partitions(spark):
    skewed_df = spark.range(NUM_KEYS).selectExpr(
        "if(id % 2 = 0, NULL, id) AS id", "'old' AS slot"
    )
    sharded_df = assign_shards(skewed_df, "id", 2)
    assert_contiguous_slots(sharded_df)
    assert (
        sharded_df.filter("id IS NULL")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
    assert "Python" not in get_query_plan(sharded_df) and "Arrow" not in get_query_plan(
        sharded_df
    )


@pytest.mark.parametrize("shards", [0, {0: 1, 1: 0}, {0: float("nan")}])
def test_rejects_invalid_shard_count_or_weights(spark, shards):
    with pytest.raises(ValueError, match="positive"):
        rendezvous_shard("id", shards)
