"""Read whole files into DataFrame rows and write rows out as individual files.

Tasks list, read and write shared storage directly through PyArrow filesystems, because Spark's
`binaryFile` source silently skips empty files and files whose names start with `_` or `.`.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    size,
    split,
    when,
)

from deedmill.functions.batches import slice_batches
from deedmill.listing import SEARCH_SCOPE
from deedmill.operators.ordering import with_ordinal
from deedmill.workspace import (
    hadoop_path,
    materialize,
    scratch_tables,
    shuffle_partitions,
    small_batches,
)

STAGING_FOLDER = "_staging"

# Folders used by this module and by Spark for in-progress writes.
_UNFINISHED_FOLDERS = (STAGING_FOLDER, "_temporary")
_FILES_PER_BATCH = 16
_ENTRY_SCHEMA = pa.schema(
    {"name": pa.string(), "is_folder": pa.bool_(), "modified_at": pa.timestamp("us")}
)


@dataclass(frozen=True)
class SharedFolder:
    """A shared storage folder accessed by tasks. Paths are relative to it and cannot escape it."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "SharedFolder":
        uri = hadoop_path(spark, location)[1].toUri().toASCIIString()
        return cls(re.sub(r"\As3a:", "s3:", uri))

    def entries(self, subfolder: str) -> Iterator[dict]:
        """List the direct children of `subfolder` ("" for the root), skipping staging folders."""
        filesystem, root = self._opened
        for info in filesystem.get_file_info(
            FileSelector(posixpath.join(root, subfolder))
        ):
            is_folder = info.type == FileType.Directory
            if not (is_folder and info.base_name in _UNFINISHED_FOLDERS):
                name = posixpath.join(subfolder, info.base_name)
                yield {"name": name, "is_folder": is_folder, "modified_at": info.mtime}

    def read(self, name: str) -> bytes:
        with self._opened[0].open_input_stream(
            self._inside(name), compression=None
        ) as stream:
            return stream.read()

    def write(self, name: str, data: pa.Buffer) -> None:
        """Write to a staging path, then move into place, so retries never leave a partial file."""
        filesystem = self._opened[0]
        target_path = self._inside(name)
        staging_path = self._inside(f"{STAGING_FOLDER}/{uuid.uuid4().hex}")
        for parent in {
            posixpath.dirname(staging_path),
            posixpath.dirname(target_path),
        } - self._created:
            filesystem.create_dir(parent)
            self._created.add(parent)
        try:
            with filesystem.open_output_stream(
                staging_path, compression=None
            ) as stream:
                stream.write(data)
            filesystem.move(staging_path, target_path)
        except OSError:
            if filesystem.get_file_info(staging_path).type == FileType.File:
                filesystem.delete_file(staging_path)
            raise

    @cached_property
    def _opened(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri)

    @cached_property
    def _created(self) -> set[str]:
        return set()

    def _inside(self, name: str) -> str:
        normalized = posixpath.normpath(name)
        if normalized.split("/")[0] in ("", ".", ".."):
            raise ValueError(f"{name!r} does not name a file inside the output folder")
        return f"{self._opened[1]}/{normalized}"


def list_files(
    spark: SparkSession, folder: str, extensions: Sequence[str]
) -> DataFrame:
    """Recursively list a folder's files as `file_no`, `name`, `path` and `modified_at`.

    File extensions are matched case-insensitively. Files are numbered from 0 in order of `name`,
    their path relative to the folder. Folders at the same depth are listed in parallel.
    """
    shared_folder = SharedFolder.at(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subfolder in batch["name"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(shared_folder.entries(subfolder)), _ENTRY_SCHEMA
                )

    with scratch_tables(spark) as write_scratch:
        levels, subfolders = [], spark.range(0, 1, 1, 1).select(lit("").alias("name"))
        while True:
            schema = "name string, is_folder boolean, modified_at timestamp_ntz"
            levels.append(write_scratch(subfolders.mapInArrow(list_entries, schema)))
            subfolders = levels[-1].filter("is_folder")
            if subfolders.isEmpty():
                break
            subfolders = subfolders.repartition(shuffle_partitions(spark))
        extension = lower(regexp_extract("name", r"\.([^./]*)\z", 1))
        is_matching_file = ~col("is_folder") & extension.isin(*extensions)
        files = (
            reduce(DataFrame.union, levels).filter(is_matching_file).drop("is_folder")
        )
        numbered_files = materialize(with_ordinal(files, ["name"], "file_no"))
    return numbered_files.withColumn(
        "path", concat(lit(f"{shared_folder.uri}/"), "name")
    )


def with_contents(files: DataFrame, folder: str) -> DataFrame:
    """Add a binary `content` column by reading each row's file `name` from `folder`."""
    shared_folder = SharedFolder.at(files.sparkSession, folder)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _FILES_PER_BATCH):
            contents = [shared_folder.read(name) for name in batch["name"].to_pylist()]
            yield batch.append_column("content", pa.array(contents, pa.binary()))

    schema = files.withColumn("content", lit(b"")).schema
    return files.repartition(shuffle_partitions(files.sparkSession)).mapInArrow(
        read_contents, schema
    )


def read_files(
    spark: SparkSession, folder: str, extensions: Sequence[str]
) -> DataFrame:
    """Return the rows of `list_files` with their `content`."""
    return with_contents(list_files(spark, folder, extensions), folder)


def read_page_files(
    spark: SparkSession,
    folder: str,
    page_url: str | None = None,
    scope: Sequence[str] | None = None,
) -> DataFrame:
    """Read saved UTF-8 result pages into the `result_pages` schema.

    Saved files do not record their source URL, so links resolve against `page_url` (default: the
    file's path). The search scope (year, district, taluka and village) comes from `scope` if given,
    otherwise from the first four subfolders in the file's path, and is null if there are fewer.
    """
    path_parts = split("name", "/")
    scope_from_path = (when(size(path_parts) > 4, path_parts[n]) for n in range(4))
    scope_values = map(lit, scope) if scope else scope_from_path
    return read_files(spark, folder, ["html", "htm"]).select(
        col("file_no").alias("page_id"),
        (lit(page_url) if page_url else col("path")).alias("url"),
        _as_text("content").alias("html"),
        *(
            value.alias(name)
            for name, value in zip(SEARCH_SCOPE, scope_values, strict=True)
        ),
        col("modified_at").alias("captured_at"),
    )


def read_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read UTF-8 CSV manifests into the `manifest_files` schema, plus a `path` column."""
    return read_files(spark, folder, ["csv"]).select(
        col("file_no").alias("file_id"),
        col("modified_at").alias("landed_at"),
        _as_text("content").alias("csv_text"),
        "path",
    )


def save_files(
    df: DataFrame, folder: str, path_column: str, content_column: str
) -> None:
    """Write each row's `content_column` to the path in `path_column`, relative to `folder`."""
    shared_folder = SharedFolder.at(df.sparkSession, folder)

    def write_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(
                batch[path_column].to_pylist(), batch[content_column], strict=True
            ):
                shared_folder.write(name, data.as_buffer())
            yield batch.select([path_column])

    saved_paths = df.select(path_column, content_column).mapInArrow(
        write_contents, f"`{path_column}` string"
    )
    with small_batches(df.sparkSession):
        saved_paths.write.save(format="noop", mode="append")


def _as_text(content_column: str) -> Column:
    return make_valid_utf8(col(content_column).cast("string"))
