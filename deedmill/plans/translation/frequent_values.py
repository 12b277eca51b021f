"""Find values frequent enough to justify reviewing their translations."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from deedmill.listing import TEXT_CELLS
from deedmill.operators.translation import cell_values
from deedmill.sources.inputs import load

# Number of partition sketches merged by one task, before the final merge per column.
_SKETCHES_PER_MERGE = 256


def frequent_values(records: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the approximate frequent values of each text column.

    Every value with a relative frequency of at least `min_support` is included, and none below
    half that threshold. A fixed-size frequent-items sketch per column avoids shuffling the
    distinct values. With `n` counters, the error is at most `3.5 / n` of the total count.
    """
    num_counters = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    return (
        cell_values(records, TEXT_CELLS)
        .withColumn("merger", expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}"))
        .groupBy("cell_name", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(source_text, {num_counters}) AS sketch"),
            count("*").alias("value_total"),
        )
        .groupBy("cell_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("value_total").alias("value_total"),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(col("count") >= col("value_total") * (0.75 * min_support))
        .selectExpr(
            "cell_name", "item AS cell_value", "count AS count_estimate", "value_total"
        )
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent values in the five text columns without exact counts."""
    return frequent_values(load(spark, data_dir, "deed_records"))
