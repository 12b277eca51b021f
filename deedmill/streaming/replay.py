"""Backfill an incremental job from a stored table."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedmill.sources.inputs import load
from deedmill.streaming.runs import read_landing_stream
from deedmill.workspace import repartition_small_input

REPLAY_BATCHES = 3


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> Iterator[DataFrame]:
    """Write an input table under `out_dir` in batches, yielding the landing stream after each.

    Batches are equal ranges of the table's sequential ID, which preserves arrival order. The
    landing directory must not already exist, or rows written twice would be double-counted.
    """
    df = load(spark, data_dir, table)
    id_col = col(df.columns[0])
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(id_col), F.max(id_col)).first()
    )
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    landing_dir = f"{out_dir}/landing/{table}"
    for batch_no, (start, end) in enumerate(pairwise(bounds)):
        batch_df = repartition_small_input(df.filter(id_col.between(start, end - 1)))
        batch_df.write.parquet(
            landing_dir, mode="append" if batch_no else "errorifexists"
        )
        yield read_landing_stream(spark, landing_dir, table)
