"""Top-k rows per group.

Spark plans a row number with a small limit as a partial top-k before the shuffle
(`WindowGroupLimit`), so each input partition emits at most that many rows per group, regardless
of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

_PARTIAL_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep each group's first `limit` rows by `order_by`, numbered from 1 in `rank_col`."""
    if limit > int(df.sparkSession.conf.get(_PARTIAL_LIMIT_SETTING)):
        raise ValueError(
            f"raise {_PARTIAL_LIMIT_SETTING} to keep {limit} rows per group"
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep each group's last row when sorted ascending by `order_by`."""
    return top_per_group(df, keys, [desc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )
