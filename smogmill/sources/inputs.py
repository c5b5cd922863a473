"""Input table definitions. Each table is stored as `<name>.parquet` in one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smogmill.schema import (
    DATE,
    LINEAGE_COLUMNS,
    LOCATION_COLUMNS,
    READING_COLUMNS,
    STATION_COLUMNS,
    TIME_COLUMN,
    VALUE_COLUMNS,
    Columns,
    ddl,
)
from smogmill.session import read_in_small_tasks

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory with an explicit schema.

    `is_dense` marks tables whose rows take only a few bytes on disk, so that an input split of
    Spark's default size would hold tens of millions of rows.
    """

    name: str
    columns: Columns
    is_dense: bool = False

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        schema = ddl(self.columns)
        path = f"{data_dir}/{self.name}.parquet"
        if self.is_dense:
            return read_in_small_tasks(spark, schema, path)
        return spark.read.schema(schema).parquet(path)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a stream of existing and new files, regardless of file age."""
        # `read` fails fast on a mistyped path, whereas a stream would wait indefinitely.
        reader = spark.readStream.schema(self.read(spark, data_dir).schema)
        reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        # A stream treats a plain path as a directory; a brace glob also matches a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


POLL_RESPONSES = InputTable(
    "poll_responses",
    {
        "poll_id": "bigint",
        "fetched_at": "timestamp",
        "status_code": "int",
        "body": "string",
    },
)
LANDING_FILES = InputTable(
    "landing_files",
    {"file_name": "string", "modified_at": "timestamp", "body": "string"},
)
RAW_SNAPSHOTS = InputTable(
    "raw_snapshots",
    {"id": "bigint"}
    | TIME_COLUMN
    | {"json_data": "string", "record_count": "bigint", "json_version": "string"}
    | LINEAGE_COLUMNS,
)
POLLUTANT_READINGS = InputTable(
    "pollutant_readings",
    {"id": "bigint"}
    | TIME_COLUMN
    | LOCATION_COLUMNS
    | READING_COLUMNS
    | LINEAGE_COLUMNS,
    is_dense=True,
)
STATION_HOURS = InputTable(
    "station_hours", TIME_COLUMN | LOCATION_COLUMNS | VALUE_COLUMNS, is_dense=True
)
SNAPSHOT_REVISIONS = InputTable(
    "snapshot_revisions",
    TIME_COLUMN | {"delivered_at": "timestamp"} | LOCATION_COLUMNS | VALUE_COLUMNS,
)
DASHBOARD_REQUESTS = InputTable(
    "dashboard_requests",
    {"request_id": "bigint"}
    | STATION_COLUMNS
    | {DATE: "date", "measurement_time": "timestamp_ntz"},
)

ALL = (
    POLL_RESPONSES,
    LANDING_FILES,
    RAW_SNAPSHOTS,
    POLLUTANT_READINGS,
    STATION_HOURS,
    SNAPSHOT_REVISIONS,
    DASHBOARD_REQUESTS,
)
