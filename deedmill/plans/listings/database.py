"""Read and write raw records in a relational database over JDBC."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from deedmill.listing import CELLS
from deedmill.operators.headers import (
    with_cell_names,
    with_row_index,
    with_source_headers,
)
from deedmill.sources.inputs import load
from deedmill.sources.tables import JdbcTable, Table, WriteMode

# `spark.deedmill.jdbc.url` is the database URL; `splitColumn` is a numeric column to partition
# reads by. Other settings under this prefix, such as `user` and `password`, become JDBC options.
JDBC_CONFIG_PREFIX = "spark.deedmill.jdbc."
RAW_TABLE = "raw_deed_records"


def configured_table(spark: SparkSession, table_name: str) -> JdbcTable:
    """Return a JDBC table using the connection settings in the Spark session config."""
    options = {
        key.removeprefix(JDBC_CONFIG_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_CONFIG_PREFIX)
    }
    if "url" not in options:
        raise ValueError(f"set {JDBC_CONFIG_PREFIX}url to the database's JDBC address")
    url = options.pop("url")
    partition_col = options.pop("splitColumn", None)
    return JdbcTable(url, table_name, options, partition_col)


def embedded_table(spark: SparkSession, database: str, table_name: str) -> JdbcTable:
    """Return a table in an in-memory Derby database, which is only accessible in local mode."""
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"on a cluster, set {JDBC_CONFIG_PREFIX}url to a database all executors reach"
        )
    # Derby would otherwise write a log file into the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return JdbcTable(
        f"jdbc:derby:memory:{quote(database, safe='')};create=true", table_name
    )


def store_records(records: DataFrame, table: Table, mode: WriteMode = "replace") -> int:
    """Write the row index and nine listing columns with source headers; return the row count."""
    indexed = with_row_index(records).select("row_index", *CELLS)
    return table.write(with_source_headers(indexed), mode)


def database_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored records into a database table and read the table back in parallel.

    In local mode, falls back to an embedded database if none is configured.
    """
    if spark.conf.get(f"{JDBC_CONFIG_PREFIX}url", None):
        table = configured_table(spark, RAW_TABLE)
    else:
        table = embedded_table(spark, data_dir, RAW_TABLE)
    store_records(load(spark, data_dir, "deed_records"), table)
    return with_cell_names(table.read(spark))
