"""SparkSession setup for the CLI. Library functions use the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up an iteration's checkpoint once the next one replaces it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism are left to `spark-submit`."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
