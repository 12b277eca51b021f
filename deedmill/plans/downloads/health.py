"""Download health metrics per host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, struct

from deedmill.functions.content import has_pdf_header
from deedmill.functions.urls import extract_host
from deedmill.operators.quantiles import percentile, ranked_values
from deedmill.sources.inputs import load


def host_health(responses: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, bytes and exact p95 latency per host and day.

    A false success is a response with status 200 that does not contain a PDF.
    """
    # Use a struct as the join key so that rows with a null host still match.
    attempts = responses.withColumn(
        "day",
        struct(
            extract_host(col("url")).alias("host"),
            expr("date(fetched_at) AS fetch_date"),
        ),
    )
    not_pdf = ~has_pdf_header(col("content")).eqNullSafe(True)
    totals = attempts.groupBy("day").agg(
        count("*").alias("attempts"),
        count_distinct("url").alias("url_count"),
        expr("count_if(status IS NULL) AS timeouts"),
        expr("count_if(status != 200) AS http_errors"),
        count_if((col("status") == 200) & not_pdf).alias("false_successes"),
        expr("sum(coalesce(length(content), 0)) AS total_bytes"),
    )
    latency = (
        ranked_values(attempts, ["day"], "elapsed_ms")
        .groupBy("day")
        .agg(percentile(95).alias("p95_ms"))
    )
    return totals.join(latency, "day", "left").selectExpr("day.*", "* EXCEPT (day)")


def download_host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily download success, volume and latency for each host."""
    return host_health(load(spark, data_dir, "pdf_responses"))
