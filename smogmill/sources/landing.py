"""Landing area I/O: nested directories of plain and gzip files, one JSON document per file.

Executors list and read the files through Arrow because Spark's built-in file sources would lose
data: they skip empty files and names that begin with a dot or an underscore, fail on a colon in a
name or a truncated archive, and truncate modification times to milliseconds.
"""

import gzip
import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import cache, partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StringType, StructField, StructType

from smogmill.session import small_tasks
from smogmill.sources.folders import Folder
from smogmill.sources.scratch import checkpoint_rows

GZIP_SUFFIX = ".gz"

_FILES_PER_TASK = 256
_FILES_IN_MEMORY = 16
_ENTRIES_IN_MEMORY = 10_000
_LISTING_DEPTH = 2
_ENTRY_DDL = (
    "file_name string, is_folder boolean, modified_micros bigint, stored_bytes bigint"
)
_ENTRY_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "is_folder": pa.bool_(),
        "modified_micros": pa.int64(),
        "stored_bytes": pa.int64(),
    }
)

_RESTORED_MTIMES_PATH = "_restored/modified_at"
# The only paths that are not landing data: metadata and temporary files created by `write_files`.
_INTERNAL_FILE_PATTERN = re.compile(
    rf"(?s){_RESTORED_MTIMES_PATH}|(.*/)?\.[0-9a-f]{{32}}\.part"
)


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Recursively list the files under `root` without opening them.

    Returns file_name, modified_at, stored_bytes and root. `pattern` is a glob for the base name.
    """
    return _build_file_listing(spark.range(1, numPartitions=1), root, pattern)


def stream_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream the output of `list_files`, relisting on the executors at every trigger.

    The loader tracks processed files in a table and skips them. As a result, no single node holds
    all file names, files are discovered regardless of age, and rewritten files are picked up again.
    """
    triggers = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return _build_file_listing(triggers, root, "*")


def with_body(files: DataFrame) -> DataFrame:
    """Add each file's content as `body`; null for a missing file, corrupt gzip or invalid UTF-8.

    Files are range-partitioned by name, so the files of a date directory stay together.
    """
    files = checkpoint_rows(files)
    schema = StructType([*files.drop("root").schema, StructField("body", StringType())])
    partitioned = files.repartitionByRange(
        _get_task_count(files.sparkSession, files.count()), "file_name"
    )
    return partitioned.mapInArrow(_read_batches, schema)


def is_gzip(file_name: Column) -> Column:
    """Return whether the file name has the gzip suffix."""
    return file_name.endswith(GZIP_SUFFIX)


def get_parent_folder(file_name: Column) -> Column:
    """Return the parent directory, or an empty string for a file in the root."""
    return regexp_extract(file_name, r"(?s)\A(.*)/", 1)


def write_files(files: DataFrame, root: str) -> int:
    """Write each `body` to its `file_name` on the executors and return the number of new files.

    Each write is atomic and existing files are skipped, so tasks and runs are safe to retry. An
    optional `modified_at` column sets the modification time. Tasks can only set it on mounted file
    systems; elsewhere it is stored in a hidden table and applied when the files are listed.
    """
    folder = Folder(files.sparkSession, root)
    folder.create()
    modified_micros = lit(None).cast("bigint")
    if "modified_at" in files.columns:
        if _is_mounted(folder.uri):
            modified_micros = unix_micros("modified_at")
        else:
            mtimes = files.select("file_name", "modified_at")
            mtimes.write.mode("append").parquet(f"{folder.uri}/{_RESTORED_MTIMES_PATH}")

    counts = (
        files.select("file_name", "body", modified_micros.alias("modified_micros"))
        .repartition(_get_task_count(files.sparkSession, files.count()), "file_name")
        .mapInArrow(partial(_write_batches, folder.uri), "n_written bigint")
    )
    with small_tasks(files.sparkSession):
        return counts.agg(F.sum("n_written")).first()[0] or 0


def _get_task_count(spark: SparkSession, n_files: int) -> int:
    """Return a task count based on file count, not bytes, that amortizes Python startup cost."""
    return max(spark.sparkContext.defaultParallelism, n_files // _FILES_PER_TASK)


def _build_file_listing(triggers: DataFrame, root: str, pattern: str) -> DataFrame:
    """List files once per trigger row: the top levels in one task, deeper levels in parallel."""
    spark = triggers.sparkSession
    folder = Folder(spark, root)
    if not folder.has(""):
        raise FileNotFoundError(f"the landing area {folder.uri} does not exist")
    files = (
        triggers.select(lit("").alias("file_name"), lit(True).alias("is_folder"))
        .mapInArrow(
            partial(_list_batches, folder.uri, pattern, _LISTING_DEPTH), _ENTRY_DDL
        )
        .repartition(spark.sparkContext.defaultParallelism, "file_name")
        .mapInArrow(partial(_list_batches, folder.uri, pattern, None), _ENTRY_DDL)
        .select(
            "file_name",
            timestamp_micros("modified_micros").alias("modified_at"),
            "stored_bytes",
            lit(folder.uri).alias("root"),
        )
    )
    if not folder.has(_RESTORED_MTIMES_PATH):
        return files
    mtimes = spark.read.parquet(f"{folder.uri}/{_RESTORED_MTIMES_PATH}")
    earliest_mtimes = mtimes.groupBy("file_name").agg(
        F.min("modified_at").alias("_kept")
    )
    joined = files.join(earliest_mtimes, "file_name", "left")
    return joined.withColumn("modified_at", coalesce("_kept", "modified_at")).drop(
        "_kept"
    )


def _is_mounted(uri: str) -> bool:
    return uri.startswith("file:")


def _open_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop URI."""
    return arrow_fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _FILES_IN_MEMORY):
            yield batch.slice(start, _FILES_IN_MEMORY)


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_filesystem = cache(_open_filesystem)
    for batch in _slice_batches(batches):
        paths = zip(batch["root"].to_pylist(), batch["file_name"].to_pylist())
        bodies = [
            _read_file(*get_filesystem(root), file_name) for root, file_name in paths
        ]
        yield batch.drop_columns("root").append_column(
            "body", pa.array(bodies, pa.string())
        )


def _read_file(fs: arrow_fs.FileSystem, base_path: str, file_name: str) -> str | None:
    try:
        with fs.open_input_stream(
            f"{base_path}/{file_name}", compression=None
        ) as stream:
            content = stream.read()
        return (
            gzip.decompress(content) if file_name.endswith(GZIP_SUFFIX) else content
        ).decode()
    except (
        FileNotFoundError,
        gzip.BadGzipFile,
        EOFError,
        zlib.error,
        UnicodeDecodeError,
    ):
        return None


def _list_batches(
    root: str, pattern: str, depth: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively expand directories into files, yielding directories at `depth` unexpanded."""
    fs, base_path = _open_filesystem(root)

    def expand(entry: dict, level: int) -> Iterator[dict]:
        if not entry["is_folder"] or level == depth:
            yield entry
            return
        for info in fs.get_file_info(
            arrow_fs.FileSelector(f"{base_path}/{entry['file_name']}")
        ):
            name = posixpath.join(entry["file_name"], info.base_name)
            is_folder = info.type == arrow_fs.FileType.Directory
            should_include = (
                is_folder or info.is_file and fnmatchcase(info.base_name, pattern)
            )
            if should_include and not _INTERNAL_FILE_PATTERN.fullmatch(name):
                child = name, is_folder, (info.mtime_ns or 0) // 1000, info.size
                yield from expand(dict(zip(_ENTRY_SCHEMA.names, child)), level + 1)

    input_entries = (entry for batch in batches for entry in batch.to_pylist())
    expanded_entries = (child for entry in input_entries for child in expand(entry, 0))
    while entries := list(islice(expanded_entries, _ENTRIES_IN_MEMORY)):
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _write_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = _open_filesystem(root)
    for batch in _slice_batches(batches):
        n_written = sum(
            _write_file(fs, base_path, **file) for file in batch.to_pylist()
        )
        yield pa.record_batch({"n_written": [n_written]})


def _write_file(
    fs: arrow_fs.FileSystem,
    base_path: str,
    file_name: str,
    body: str,
    modified_micros: int | None,
) -> bool:
    if {"", ".", ".."} & set(file_name.split("/")):
        raise ValueError(f"{file_name!r} is not a path below the landing root")
    target_path = f"{base_path}/{file_name}"
    if fs.get_file_info(target_path).is_file:
        return False

    content = body.encode()
    if file_name.endswith(GZIP_SUFFIX):
        content = gzip.compress(content, compresslevel=6, mtime=0)
    parent_dir = posixpath.dirname(target_path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    if modified_micros is not None:
        os.utime(temp_path, ns=(modified_micros * 1000, modified_micros * 1000))
    fs.move(temp_path, target_path)
    return True
