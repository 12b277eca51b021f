"""Tests for the generic operators against brute-force implementations on skewed data."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, pairwise, product
from statistics import median as plain_median

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from deedmill.operators import ordering
from deedmill.operators.graph import connected_components, page_rank, trace_roots
from deedmill.operators.intervals import join_events_to_periods
from deedmill.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_or_salted_join,
    salt_count,
    salted_join,
)
from deedmill.operators.quantiles import median, percentile, ranked_values
from deedmill.operators.ranking import latest, top_per_group
from tests.brute_force import parties
from tests.brute_force.common import components, group_by
from tests.support import assert_same_rows, create_df, get_query_plan, to_tuples

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
AUTO_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def get_max_partition_size(df):
    with_partition_id_df = df.withColumn("partition", spark_partition_id())
    return max(Counter(row[-1] for row in to_tuples(with_partition_id_df)).values())


def test_window_measures_match_per_group_loop(spark):
    rng = random.Random(1)
    keys = ["hot"] * 30 + [None] * 10 + [f"cold {n}" for n in range(40)]
    data = [(rng.choice(keys), n, rng.choice([None] * 30 + [n])) for n in range(3000)]
    expected = []
    for group in group_by(data, lambda row: row[0]).values():
        values = [None, *(row[2] for row in group), None]
        running_sums = list(accumulate(row[1] for row in group))
        forward_filled = list(
            accumulate(values, lambda acc, x: acc if x is None else x)
        )
        for n, row in enumerate(group):
            expected.append(
                (
                    *row,
                    values[n],
                    values[n + 2],
                    running_sums[n],
                    running_sums[-1],
                    forward_filled[n + 1],
                )
            )

    result_df = ordering.with_window_measures(
        create_df(spark, "key string, n bigint, value bigint", data).repartition(5),
        ["key"],
        ["n"],
        before=ordering.lag("value"),
        after=ordering.lead("value"),
        so_far=ordering.running_sum("n"),
        in_all=ordering.group_sum("n"),
        known=ordering.last_non_null(col("value")),
    )
    assert_same_rows(result_df, expected)


def test_window_measures_do_not_split_on_or_broadcast_long_strings(spark, setting):
    texts_df = spark.range(200).selectExpr(
        "id", "repeat(lpad(string(id), 3, '0'), 9000) AS text"
    )
    with setting(AUTO_BROADCAST_THRESHOLD_KEY, "-1"), setting(
        BROADCAST_LIMIT_SETTING, "20000"
    ):
        lagged_df = ordering.with_window_measures(
            texts_df.withColumn("key", lit(0)),
            ["key"],
            ["text"],
            before=ordering.lag("text"),
        )
        assert "Broadcast" not in get_query_plan(lagged_df)
        result_df = lagged_df.selectExpr("id", "coalesce(int(right(before, 3)), -1)")
        assert_same_rows(result_df, [(n, n - 1) for n in range(200)])


def test_ordinal_is_contiguous_and_spans_multiple_partitions(spark, setting):
    with setting(COALESCE_PARTITIONS_KEY, "false"):
        numbered_df = ordering.with_ordinal(
            spark.range(0, 40_000, 2), [-col("id")], "n", start=5
        )
        assert_same_rows(numbered_df, list(enumerate(range(39_998, -1, -2), 5)))
        assert get_max_partition_size(numbered_df) < 20_000 / 3


def test_ordinal_handles_empty_input(spark):
    assert to_tuples(ordering.with_ordinal(spark.range(0), ["id"], "n")) == []


def test_latest_reduces_map_side_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "id")
    latest_df = latest(df, ["key"], ["id"])
    assert "Partial" in get_query_plan(latest_df).partition("Exchange")[2]
    assert_same_rows(latest_df, [(0, 98), (1, 99)])


def test_top_per_group_rejects_limit_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_per_group(spark.range(1), ["id"], ["id"], 5000, "rank")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, setting, how):
    facts_df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 97, 5)) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("id AS key", "id * 2 AS value")
    with setting(COALESCE_PARTITIONS_KEY, "false"), setting(
        AUTO_BROADCAST_THRESHOLD_KEY, "-1"
    ):
        joined_df = salted_join(facts_df, lookup_df, ["key"], how, spread_by="id")
        assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
        assert get_max_partition_size(joined_df) < 2500


def test_only_hot_keys_are_salted_in_proportion_to_row_count(spark):
    facts_df = spark.range(80_000).selectExpr(
        "CASE WHEN id < 40000 THEN -1 ELSE id END AS key"
    )
    salt_counts_df = facts_df.groupBy(salt_count(facts_df, ["key"])).count()
    assert_same_rows(salt_counts_df, [(4, 40_000), (1, 40_000)])


def test_lookup_table_is_broadcast_only_within_size_limit(spark, setting):
    facts_df = spark.range(100)
    lookup_df = spark.range(10)
    with setting(AUTO_BROADCAST_THRESHOLD_KEY, "-1"):
        assert "Broadcast" in get_query_plan(
            broadcast_or_salted_join(facts_df, lookup_df, ["id"], "inner", "id")
        )
        with setting(BROADCAST_LIMIT_SETTING, "10"):
            shuffled_df = broadcast_or_salted_join(
                facts_df, lookup_df, ["id"], "inner", "id"
            )
        assert "Broadcast" not in get_query_plan(shuffled_df)
    assert shuffled_df.count() == 10


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(300) for _ in range(size)] for size in (1, 2, 20, 21, 900)
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    ranked_df = ranked_values(create_df(spark, "key int, x int", data), ["key"], "x")
    assert_same_rows(
        ranked_df.groupBy("key").agg(median(), percentile(95)),
        [
            (
                size,
                float(plain_median(values)),
                sorted(values)[(size * 95 + 99) // 100 - 1],
            )
            for size, values in groups.items()
        ],
    )


def test_connected_components_handles_long_path_and_hub_with_small_blocks(spark):
    rng = random.Random(3)
    nodes = [rng.randbytes(16) for _ in range(900)]
    edges = [*pairwise(nodes[:400]), *((nodes[400], node) for node in nodes[400:800])]
    edges += zip(nodes[800::2], nodes[801::2], strict=True)
    rng.shuffle(edges)
    labels = to_tuples(
        connected_components(create_df(spark, "a binary, b binary", edges), 40)
    )
    actual = group_by(labels, lambda row: row[1]).values()
    assert len(labels) == len(nodes)
    expected = set(map(frozenset, components(nodes, edges)))
    assert {frozenset(node for node, _ in members) for members in actual} == expected


def test_trace_roots_handles_long_chain(spark):
    chain = [(n, n - 1 if n % 70 else None, f"label {n}") for n in range(100)]
    assert_same_rows(
        trace_roots(
            create_df(spark, "node bigint, parent bigint, label string", chain)
        ),
        [(n, n - n % 70, n % 70, f"label {n - n % 70}") for n in range(100)],
    )


def test_grouped_page_rank_matches_pairwise_page_rank(spark):
    groups = [({0}, {n % 40}) for n in range(600)] + [
        ({n, 3}, {n % 7, 3}) for n in range(20)
    ]
    groups += [
        (set(range(30, 330)), set(range(300, 700))),
        ({900}, {900}),
        ({901}, set()),
    ]
    members = [
        (n, node, node in senders, node in receivers)
        for n, (senders, receivers) in enumerate(groups)
        for node in senders | receivers
    ]
    edge_weights = Counter(
        (a, b) for group in groups for a, b in product(*group) if a != b
    )
    schema = "`group` int, node int, sends boolean, receives boolean"
    ranks_df = page_rank(create_df(spark, schema, members), iterations=3)
    assert_same_rows(ranks_df, parties.page_rank(edge_weights, 3).items())


def test_interval_join_matches_nested_loop(spark):
    rng = random.Random(4)

    def random_date():
        return date(2020, 1, 1) + timedelta(rng.randrange(6))

    events = [(n, rng.choice(["a", "a", "b", None]), random_date()) for n in range(80)]
    periods = [
        (n, rng.choice("aac"), random_date(), random_date() if n % 2 else None)
        for n in range(30)
    ]
    joined_df = join_events_to_periods(
        create_df(spark, "event int, key string, day date", events),
        create_df(spark, "period int, key string, opens date, closes date", periods),
        ["key"],
        day="day",
        between=("opens", "closes"),
        ids=("event", "period"),
        events_per_shard=2,
    )
    assert_same_rows(
        joined_df.select("event", "period"),
        [
            (event_id, period_id)
            for (event_id, event_key, day), (
                period_id,
                period_key,
                start,
                end,
            ) in product(events, periods)
            if event_key == period_key and start < day and (end is None or day < end)
        ],
    )
