"""Monitor translation service usage against its quota."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window

from deedmill.sources.upserts import UpsertTable
from deedmill.streaming.replay import replay
from deedmill.streaming.runs import await_queries, start_upserting
from deedmill.workspace import create_scratch_folder


def track_usage(calls_df: DataFrame, out_dir: str) -> UpsertTable:
    """Aggregate new calls into the `usage` table, using 1-hour windows sliding by 15 minutes."""
    totals_df = (
        calls_df.selectExpr("called_at", "status", "length(source_text) AS chars")
        .groupBy(window("called_at", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("calls"),
            F.sum("chars").alias("chars_sent"),
            expr("count_if(status IS DISTINCT FROM 200) AS failed_calls"),
            expr("count_if(status = 429) AS throttled_calls"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    usage_table = UpsertTable(f"{out_dir}/usage", ["window_start"])
    await_queries(
        start_upserting(totals_df, usage_table, f"{out_dir}/checkpoints/usage")
    )
    return usage_table


def stream_translation_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the log as a stream and return call, character and failure counts per window."""
    out_dir = out_dir or create_scratch_folder(spark)
    for calls_df in replay(spark, data_dir, "translation_log", out_dir):
        usage_table = track_usage(calls_df, out_dir)
    return usage_table.read(spark)
