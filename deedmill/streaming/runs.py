"""Stream files from a landing directory and write each micro-batch exactly once.

Rows can arrive days late and none may be dropped, so these jobs do not set a watermark. State
grows with the number of keys; on a cluster, use Spark's RocksDB state store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deedmill.sources.inputs import SCHEMAS
from deedmill.sources.tables import ParquetTable
from deedmill.sources.upserts import UpsertTable
from deedmill.workspace import scratch_scope

# Limit the input size per micro-batch so that a large backlog is committed incrementally.
MAX_BATCH_BYTES = 256 * 1024**3


def read_landing_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files in `landing_dir` using the schema of the input `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(landing_dir)


def start_appending(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append to a Parquet sink, whose metadata log hides files left by failed micro-batches."""
    return _start(stream.writeStream.format("parquet").option("path", path), checkpoint)


def start_upserting(
    aggregates: DataFrame, table: UpsertTable, checkpoint: str
) -> StreamingQuery:
    """Upsert the aggregates updated by each micro-batch."""

    def upsert(batch_df: DataFrame, batch_no: int) -> None:
        table.upsert(batch_df, version=batch_no)
        table.compact(batch_df.sparkSession)

    return _start(
        aggregates.writeStream.outputMode("update").foreachBatch(upsert), checkpoint
    )


def start_foreach_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> StreamingQuery:
    """Pass each micro-batch to `process_batch`, which must write its output with `write_batch`."""

    def process_with_cleanup(batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_no)

    return _start(stream.writeStream.foreachBatch(process_with_cleanup), checkpoint)


def write_batch(df: DataFrame, path: str, batch_no: int) -> None:
    """Write a micro-batch to its own partition under `path`, overwriting it on replay."""
    ParquetTable(f"{path}/batch_no={batch_no}").write(df)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_no")


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to process all available data. If one fails, stop the rest and raise."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _start(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
