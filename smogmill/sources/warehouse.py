"""Warehouse storage: a directory of plain Parquet tables, partitioned by snapshot date.

Parquet has no transactions, so each table supports only one writer at a time, and every write in
this module is safe to retry after an interruption.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from smogmill.functions import clock
from smogmill.schema import DATE, TIME, ddl
from smogmill.session import small_tasks, temporary_settings
from smogmill.sources import scratch
from smogmill.sources.folders import Folder
from smogmill.sources.tables import PUBLISHED, Table

Dates = Collection[date] | None
"""The date partitions that an operation covers; None means the whole table."""

_BATCH = "batch"
_BATCH_FOLDER = re.compile(f"{_BATCH}=")
_DATE_FOLDER = re.compile(rf"{DATE}=(\d{{4}}-\d\d-\d\d)")

# Write cost is per file, so many small date partitions coalesced by AQE would be written serially.
PARALLEL_DATE_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
# Spark decodes up to 4,096 rows of a row group at once, which takes gigabytes for documents.
SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "32"}
# Snappy, the default, only compresses repeated sequences. Bit-packed readings have few of those,
# but their skewed value distribution suits zstd's entropy coding.
_COMPRESSION = {"compression": "zstd"}
# A rewritten date partition of documents gets one file, plus one per multiple of this size.
DOCUMENT_BYTES_PER_FILE = 32 * 2**20
# Shuffle by date only if the output files would otherwise average fewer rows than this.
MIN_ROWS_PER_FILE = 20_000


def collect_distinct_dates(df: DataFrame, time: str = TIME) -> set[date]:
    """Collect a column's distinct dates. The result is bounded by date range, not row count."""
    return {
        row[DATE]
        for row in df.select(clock.measurement_date(time)).distinct().collect()
    }


def is_clustered_by_date(df: DataFrame, time: str = TIME) -> bool:
    """Scan the time column to check whether tasks span few enough dates to skip a shuffle."""
    rows_per_file = df.groupBy(
        spark_partition_id(), clock.measurement_date(time)
    ).count()
    stats = rows_per_file.agg(count("*"), count_distinct(DATE), F.sum("count"))
    with small_tasks(df.sparkSession):
        n_files, n_dates, n_rows = stats.first()
    return n_files <= n_dates + (n_rows or 0) // MIN_ROWS_PER_FILE


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the write settings. Concurrent writes must share one `with` block."""
    with small_tasks(spark), temporary_settings(spark, PARALLEL_DATE_WRITE_SETTINGS):
        yield


class Warehouse:
    """Reads and writes the tables of `smogmill.sources.tables` under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"))

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open a warehouse, raising if it has no published tables to catch a mistyped root."""
        warehouse = cls(spark, root)
        if not any(map(warehouse.has, PUBLISHED)):
            raise FileNotFoundError(f"there is no warehouse in {warehouse.root}")
        return warehouse

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return self._folder.has(table.path)

    def dates(self, table: Table) -> set[date]:
        """Return the table's partition dates."""
        matches = map(_DATE_FOLDER.fullmatch, self._folder.children(table.path))
        return {date.fromisoformat(match[1]) for match in matches if match}

    def appended_dates(self, table: Table) -> set[date]:
        """Return the partition dates with batches appended since their last overwrite."""
        entries = {
            day: self._folder.children(_get_partition_path(table, day))
            for day in self.dates(table)
        }
        return {
            day
            for day, names in entries.items()
            if any(map(_BATCH_FOLDER.match, names))
        }

    def read(self, table: Table, dates: Dates = None) -> DataFrame:
        """Read the table, listing files only for `dates`. A missing table reads as empty."""
        if dates is None:
            paths = [table.path] if self.has(table) else []
        else:
            paths = [
                _get_partition_path(table, day)
                for day in self.dates(table).intersection(dates)
            ]
        if not paths:
            return self._no_rows(table)
        if table.append_only:
            # Appended batches are subdirectories next to the files from the last overwrite.
            reader = self.spark.read.schema(ddl(table.columns)).option(
                "recursiveFileLookup", True
            )
        else:
            reader = self.spark.read.schema(ddl(table.columns | {DATE: "date"}))
            reader = reader.option("basePath", f"{self.root}/{table.path}")
        df = reader.parquet(*(f"{self.root}/{path}" for path in paths))
        return df.select(*table.columns)

    def replace(
        self, table: Table, df: DataFrame, dates: Dates = None, by_date: bool = False
    ) -> None:
        """Overwrite the whole table, or only the given date partitions, with `df`.

        All rows must fall within those dates. An interrupted write can leave the partitions empty,
        so use this only for data that can be recomputed; otherwise use `update`. Set `by_date` to
        skip the shuffle when `df` is already clustered by date.
        """
        self._apply_staged(table)
        self._overwrite(table, df, dates, by_date)

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self.replace(table, self._no_rows(table))

    def append(
        self, table: Table, df: DataFrame, batch_id: int | Column | None = None
    ) -> None:
        """Append a batch to an append-only table. Reusing a batch ID overwrites that batch.

        Each batch is written to its own directories. Spark's append mode is avoided because it
        also commits the files left behind by a previously killed job.
        """
        self._apply_staged(table)
        batch_col = lit(uuid.uuid4().hex if batch_id is None else batch_id)
        self._write(_build_writer(table, df, batch_col), table, "dynamic")

    def update(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        dates: Dates = None,
    ) -> None:
        """Overwrite the given date partitions with `transform` applied to their existing rows.

        The result is staged before the table is modified. If the job is interrupted during the
        overwrite, the next write or `recover` completes it, so no data is lost.
        """
        self._apply_staged(table)
        updated = transform(self.read(table, dates)).select(*table.columns)
        updated.write.mode("overwrite").options(**_get_write_options(table)).parquet(
            self._staging(table)
        )
        iso_dates = None if dates is None else [day.isoformat() for day in dates]
        self.remember(_get_staging_marker_name(table), {"dates": iso_dates})
        self._apply_staged(table)

    def recover(self, *tables: Table) -> None:
        """Complete interrupted updates. Jobs must call this before deriving data from a table."""
        for table in tables:
            self._apply_staged(table)

    def recall(self, key: str) -> Any:
        """Return the value last saved under `key` by `remember`, or None."""
        return self._folder.read_json(f"state/notes/{key}.json")

    def remember(self, key: str, value: Any) -> None:
        """Save a small JSON value, such as job progress, as warehouse metadata."""
        self._folder.write_json(f"state/notes/{key}.json", value)

    def stream_checkpoint(self, job: str) -> str:
        """Return the job's checkpoint location, stored with its tables to keep offsets in sync."""
        return f"{self.root}/state/streams/{job}"

    def _write(self, writer: DataFrameWriter, table: Table, mode: str) -> None:
        with writing(self.spark):
            writer.option("partitionOverwriteMode", mode).parquet(
                f"{self.root}/{table.path}"
            )

    def _overwrite(
        self, table: Table, df: DataFrame, dates: Dates, by_date: bool = False
    ) -> None:
        mode = "static" if dates is None else "dynamic"
        partition_paths = [_get_partition_path(table, day) for day in dates or ()]
        old_files = {path: self._folder.children(path) for path in partition_paths}
        self._write(_build_writer(table, df, by_date=by_date), table, mode)
        # Dynamic overwrite skips partitions that receive no rows, so clear their stale files.
        for path, files in old_files.items():
            if files and self._folder.has(f"{path}/{files[0]}"):
                empty_df = self._no_rows(table).drop(DATE)
                empty_df.write.mode("overwrite").parquet(f"{self.root}/{path}")

    def _apply_staged(self, table: Table) -> None:
        marker = self.recall(_get_staging_marker_name(table))
        if marker:
            iso_dates = marker["dates"]
            dates = (
                None
                if iso_dates is None
                else [date.fromisoformat(day) for day in iso_dates]
            )
            staged = self.spark.read.schema(ddl(table.columns)).parquet(
                self._staging(table)
            )
            self._overwrite(table, staged, dates)
            self.remember(_get_staging_marker_name(table), None)

    def _staging(self, table: Table) -> str:
        return f"{self.root}/state/staged/{table.name}"

    def _no_rows(self, table: Table) -> DataFrame:
        return self.spark.createDataFrame([], ddl(table.columns)).limit(0)


def _get_staging_marker_name(table: Table) -> str:
    return f"staged_{table.name}"


def _get_partition_path(table: Table, day: date) -> str:
    return f"{table.path}/{DATE}={day.isoformat()}"


def target_file_count() -> Column:
    """Return an aggregate expression for the output file count of a rewritten document group."""
    n_bytes = coalesce(F.sum(octet_length("json_data")), lit(0))
    return 1 + floor(n_bytes / DOCUMENT_BYTES_PER_FILE)


def _get_write_options(table: Table) -> dict[str, str]:
    return SMALL_ROW_GROUPS if table.holds_documents else _COMPRESSION


def _build_writer(
    table: Table, df: DataFrame, batch_col: Column | None = None, by_date: bool = False
) -> DataFrameWriter:
    """Build a writer that produces a small number of evenly sized, sorted files."""
    df = df.select(
        *(col(name).cast(sql_type) for name, sql_type in table.columns.items())
    )
    partition_cols = (
        {DATE: clock.measurement_date(table.dated_by)} if table.dated_by else {}
    )
    if batch_col is not None:
        partition_cols[_BATCH] = batch_col
    df = df.withColumns(partition_cols)

    if table.holds_documents:
        # Document batches are already clustered by the loader and too large to shuffle again.
        df = _repartition_by_file_size(df) if batch_col is None else df
    elif not table.dated_by:
        df = df.hint("rebalance")
    elif table.is_compact:
        df = df.repartition(df.sparkSession.sparkContext.defaultParallelism, DATE)
    elif not by_date:
        # Unlike `repartition`, rebalancing splits a skewed date across as many tasks as needed.
        df = df.hint("rebalance", DATE)

    if table.sorted_by:
        df = df.sortWithinPartitions(*partition_cols, *table.sorted_by)
    return (
        df.write.mode("overwrite")
        .options(**_get_write_options(table))
        .partitionBy(*partition_cols)
    )


def _repartition_by_file_size(documents: DataFrame) -> DataFrame:
    # Safe to broadcast: there is only one row per date.
    file_counts = broadcast(
        documents.groupBy(DATE).agg(target_file_count().alias("_n_files"))
    )
    bucket = pmod(xxhash64("id"), col("_n_files"))
    return (
        documents.join(file_counts, DATE, "left")
        .repartition(DATE, bucket)
        .drop("_n_files")
    )
