"""Point-in-interval range join between dated events and periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, collect_list, count, struct

from deedmill.operators.joins import salted_join
from deedmill.workspace import materialize

EVENTS_PER_SHARD = 1000


def join_events_to_periods(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    *,
    day: str,
    between: tuple[str, str],
    ids: tuple[str, str],
    events_per_shard: int = EVENTS_PER_SHARD,
) -> DataFrame:
    """Join events to periods on `keys` where `day` lies strictly between start and end.

    `between` names the start and end columns; a null end means the period is open-ended. `ids`
    names a unique column on each side.

    Joining on the keys alone would compare every event with every period for that key. Instead,
    each period looks up the days on which its key has events (a list bounded by the number of
    calendar days) and is equi-joined on key and day, so no pairs need filtering afterwards. Days
    with many events are split into shards.
    """
    start, end = between
    event_id, period_id = ids
    events = events.dropna(subset=[*keys, day])
    shard_counts = events.groupBy(*keys, day).agg(
        ceil(count("*") / events_per_shard).alias("_shards")
    )
    sharded = salted_join(
        events, shard_counts, [*keys, day], "inner", spread_by=event_id
    ).selectExpr("* EXCEPT (_shards)", f"pmod(xxhash64({event_id}), _shards) AS _shard")
    days_by_key = shard_counts.groupBy(*keys).agg(
        collect_list(struct(day, "_shards")).alias("_days")
    )
    days_in_period = (
        f"filter(_days, d -> d.{day} > {start} AND ({end} IS NULL OR d.{day} < {end}))"
    )
    period_days = materialize(
        salted_join(periods, days_by_key, keys, "inner", spread_by=period_id)
        .selectExpr(*periods.columns, f"inline({days_in_period})")
        .selectExpr("* EXCEPT (_shards)", "explode(sequence(0, _shards - 1)) AS _shard")
    )
    pairs = salted_join(
        period_days, sharded, [*keys, day, "_shard"], "inner", spread_by=period_id
    )
    return pairs.drop("_shard")
