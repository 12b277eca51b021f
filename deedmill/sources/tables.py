"""Read and write tables backed by Parquet folders or a relational database."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count

from deedmill.listing import INDEX_COLUMNS
from deedmill.workspace import hadoop_path, scratch_tables

log = logging.getLogger(__name__)

WriteMode = Literal["create", "replace", "append"]
_SAVE_MODES = {"create": "errorifexists", "replace": "overwrite", "append": "append"}

LOAD_RETRIES = 2

# SQLSTATE codes for a missing table in PostgreSQL, MySQL, Db2, SQL Server and Derby.
_TABLE_NOT_FOUND_SQL_STATES = ("42P01", "42S02", "42704", "S0002", "42X05")


class Table(Protocol):
    """A table that a job can use as a source or sink."""

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows using the stored schema."""

    def write(self, df: DataFrame, mode: WriteMode = "replace") -> int:
        """Write `df` and return its row count. Mode `create` fails if the table exists."""

    def identity(self, spark: SparkSession) -> str:
        """Return a canonical identifier, equal for all references to the same table."""


@dataclass(frozen=True)
class ParquetTable:
    """A table stored as a folder of Parquet files.

    Mode `replace` materializes the new rows before overwriting, so a failure while computing them
    leaves the table unchanged. It raises if the folder holds something other than a table.
    """

    path: str

    def exists(self, spark: SparkSession) -> bool:
        filesystem, path = hadoop_path(spark, self.path)
        return filesystem.exists(path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def write(self, df: DataFrame, mode: WriteMode = "replace") -> int:
        spark = df.sparkSession
        if mode != "replace" or not self.exists(spark):
            return self._save(df, mode)
        if self._holds_no_table(spark):
            raise ValueError(
                f"{self.path} was not written by Spark, so it will not be replaced"
            )
        with scratch_tables(spark) as write_scratch:
            return self._save(write_scratch(df), mode)

    def identity(self, spark: SparkSession) -> str:
        return hadoop_path(spark, self.path)[1].toString()

    def _save(self, df: DataFrame, mode: WriteMode) -> int:
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            self.path, _SAVE_MODES[mode]
        )
        row_count = observation.get["rows"]
        log.info("wrote %d rows to %s", row_count, self.path)
        return row_count

    def _holds_no_table(self, spark: SparkSession) -> bool:
        filesystem, path = hadoop_path(spark, self.path)
        if not filesystem.listStatusIterator(path).hasNext():
            return False
        return not filesystem.globStatus(path.suffix("/{_SUCCESS,_temporary,part-*}"))


@dataclass(frozen=True)
class JdbcTable:
    """A database table. `properties` are Spark's JDBC options, such as `user` and `password`.

    At most `connections` tasks connect to the database concurrently. Reads are range-partitioned on
    the numeric `split_column`, which defaults to the table's index column if it has one.
    """

    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = None
    connections: int = 8

    def exists(self, spark: SparkSession) -> bool:
        try:
            self._load(spark, dbtable=self.name)
        except (Py4JJavaError, CapturedException) as error:
            if _is_table_not_found_error(spark, error):
                return False
            raise
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        unpartitioned_df = self._load(spark, dbtable=self.name)
        index_columns = (
            name for name in INDEX_COLUMNS if name in unpartitioned_df.columns
        )
        if not (partition_column := self.split_column or next(index_columns, None)):
            return unpartitioned_df
        quoted_column = f'"{partition_column}"'
        lower, upper = self._aggregate(
            spark, f"MIN({quoted_column}) lo, MAX({quoted_column}) hi"
        )
        if lower is None:
            return unpartitioned_df
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": lower,
            "upperBound": upper,
        }
        return self._load(spark, dbtable=self.name, **partition_options)

    def write(self, df: DataFrame, mode: WriteMode = "replace") -> int:
        """Write `df` and validate the table's row count.

        Each task commits independently, so retrying a task lost just after its commit inserts
        duplicates. On a row count mismatch, a full load is retried and an append raises.
        """
        # Materialize first so the whole cluster computes the rows, not just the few JDBC tasks.
        with scratch_tables(df.sparkSession) as write_scratch:
            return self._insert(write_scratch(df), mode)

    def identity(self, spark: SparkSession) -> str:
        return f"{self.url} {self.name.lower()}"

    def _insert(self, df: DataFrame, mode: WriteMode) -> int:
        spark, row_count = df.sparkSession, df.count()
        initial_count = (
            self._count(spark) if mode == "append" and self.exists(spark) else 0
        )
        retry_modes = [] if mode == "append" else ["replace"] * LOAD_RETRIES
        for attempt_mode in [mode, *retry_modes]:
            writer = df.write.format("jdbc").options(
                **self._options(), dbtable=self.name
            )
            writer.save(mode=_SAVE_MODES[attempt_mode])
            if self._count(spark) == initial_count + row_count:
                log.info("wrote %d rows to the database table %s", row_count, self.name)
                return row_count
        raise RuntimeError(
            f"{self.name} does not hold the {initial_count + row_count} rows expected"
        )

    def _count(self, spark: SparkSession) -> int:
        return self._aggregate(spark, "COUNT(*) n")[0]

    def _aggregate(self, spark: SparkSession, aggregates: str) -> Row:
        return self._load(spark, query=f"SELECT {aggregates} FROM {self.name}").first()

    def _load(self, spark: SparkSession, **options: str | int) -> DataFrame:
        return spark.read.format("jdbc").options(**self._options(), **options).load()

    def _options(self) -> dict[str, str | int]:
        # Without a fetch size, some databases return a task's entire partition at once.
        defaults = {
            "url": self.url,
            "numPartitions": self.connections,
            "fetchsize": 10_000,
        }
        return {**defaults, **self.properties}


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    ParquetTable(path).write(df)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_table_not_found_error(
    spark: SparkSession, error: Py4JJavaError | CapturedException
) -> bool:
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error._origin
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState() in _TABLE_NOT_FOUND_SQL_STATES
        cause = cause.getCause()
    return False
