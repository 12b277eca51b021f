"""Utilities for shared scratch storage that survives executor loss, and for task parallelism."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SMALL_BATCH_BYTES = 4 * 1024 * 1024

# Minimum compressed input size that justifies a separate task.
_MIN_BYTES_PER_TASK = 64 * 1024

# Number of narrow rows that a task can sort without spilling to disk.
_ROWS_PER_SORT = 2_000_000

_scratch_scope_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, a local session uses a temporary directory that is deleted on exit. On a
    cluster this raises an error instead, because other nodes could not read a local directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        if not current_dir.startswith(
            f"{hadoop_path(spark, configured_dir)[1].toString()}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        fs, temp_dir = hadoop_path(
            spark, f"file://{tempfile.mkdtemp(prefix='deedmill-')}"
        )
        fs.deleteOnExit(temp_dir)
        sc.setCheckpointDir(temp_dir.toString())
    return sc.getCheckpointDir()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sort_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a shuffle partition count large enough to sort `num_rows` narrow rows in memory."""
    return max(shuffle_partitions(spark), math.ceil(num_rows / _ROWS_PER_SORT))


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and fully qualified Path for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted when its `scratch_scope` or application exits."""
    fs, path = hadoop_path(
        spark, f"{get_checkpoint_dir(spark)}/deedmill-{uuid.uuid4().hex}"
    )
    fs.mkdirs(path)
    if scope := _scratch_scope_stack.get():
        scope.callback(fs.delete, path, True)
    else:
        fs.deleteOnExit(path)
    return path.toString()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the `with` block on exit. Write out results first."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope_stack.reset, _scratch_scope_stack.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared Parquet files and read it back, for reuse across multiple passes.

    Later passes benefit from column pruning, and counts read only the file footers.
    """
    return _store(df, create_scratch_folder(df.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `materialize` whose files are deleted when the `with` block exits."""
    scratch_dir = create_scratch_folder(spark)
    try:
        yield lambda df: _store(df, scratch_dir)
    finally:
        fs, path = hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def _store(df: DataFrame, scratch_dir: str) -> DataFrame:
    """Write `df` and read it back, letting Spark delete shuffle files that are no longer needed."""
    spark = df.sparkSession
    location = f"{scratch_dir}/{uuid.uuid4().hex}"
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(location)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup)
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size for jobs that send wide rows, such as pages, to Python.

    Each Python worker holds two batches at once. A smaller session limit is left unchanged.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING, None)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        if previous_limit is None:
            spark.conf.set(_BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
            stack.callback(spark.conf.unset, _BATCH_BYTES_SETTING)
        elif parse_bytes(previous_limit) > SMALL_BATCH_BYTES:
            spark.conf.set(_BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
            stack.callback(spark.conf.set, _BATCH_BYTES_SETTING, previous_limit)
        yield


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize `df` under the Arrow batch cap for wide rows; lazy evaluation would bypass it."""
    with small_batches(df.sparkSession):
        return materialize(df)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage. Intended for narrow state in iterative algorithms."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small stored input to use idle cores before expensive per-row processing.

    A few megabytes of compressed pages take seconds to parse but form only one input split. An
    input that already has enough partitions is returned unchanged, avoiding a shuffle.
    """
    spark = df.sparkSession
    num_tasks = spark.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if 2 * num_splits > num_tasks:
        return df
    if files := df.inputFiles():
        paths = (hadoop_path(spark, unquote(file)) for file in files)
        total_bytes = sum(fs.getFileStatus(path).getLen() for fs, path in paths)
        num_tasks = min(num_tasks, total_bytes // _MIN_BYTES_PER_TASK)
    return df.repartition(num_tasks) if num_tasks > num_splits else df
