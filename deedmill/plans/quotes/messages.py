"""Build daily date and quote messages from a quote service's JSON response."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_date, expr, lit

from deedmill.functions.text import json_member, format_template
from deedmill.sources.downloads import Client, LiveDownloader, http_get
from deedmill.sources.inputs import load

# Message templates and the cron schedule for the nightly run.
DATE_MESSAGE = "Today is {}"
QUOTE_MESSAGE = 'Quote of the day: "{}"'
SCHEDULE = "0 23 * * *"


def fetch_replies(
    spark: SparkSession, url: str, client: Client = http_get
) -> DataFrame:
    """Call the service once and return the response with the `quote_responses` schema."""
    downloader = LiveDownloader(client, connections=1, pause_seconds=0)
    return downloader.fetch(spark.range(1).select(lit(url).alias("url"))).selectExpr(
        "unix_micros(current_timestamp()) AS reply_id",
        "localtimestamp() AS fetched_at",
        "if(failure IS NULL, 200, NULL) AS status",
        "make_valid_utf8(string(content)) AS body",
    )


def format_quote_messages(responses: DataFrame) -> DataFrame:
    """Format both messages for each response. The date message is set even without a quote."""
    parsed_df = responses.select(
        "reply_id",
        expr("date(fetched_at) AS run_date"),
        json_member(col("body"), "content").alias("content"),
    )
    return parsed_df.select(
        "reply_id",
        "run_date",
        format_template(DATE_MESSAGE, col("run_date")).alias("date_message"),
        "content",
        format_template(QUOTE_MESSAGE, col("content")).alias("quote_message"),
    )


def get_daily_messages(responses: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return the messages for `run_date` (default: today). Missed days are not backfilled."""
    return format_quote_messages(responses).filter(
        col("run_date") == (run_date or current_date())
    )


def daily_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and quote messages for every recorded response."""
    return format_quote_messages(load(spark, data_dir, "quote_responses"))
