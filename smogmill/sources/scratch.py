"""Working space in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from smogmill.session import small_tasks, temporary_settings
from smogmill.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Intermediate tables are mostly IDs and hashes, where dictionary encoding only adds overhead.
_TABLE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
# Writer options for tables with low-cardinality columns, such as names and small values.
WITH_DICTIONARIES = {"parquet.enable.dictionary": "true"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; it is made the checkpoint folder if none is set.

    Only a local session may do without any; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="smogmill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory.

    This truncates lineage, so the result survives executor loss and ignores later input changes.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a compressed Parquet table with accurate size statistics.

    By contrast, `checkpoint_rows` keeps the plan's size estimate. Joins multiply estimates, so
    over twenty iterations of a loop they grow to numbers that take minutes to compute.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, "table"))


def _store(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    spark = rows.sparkSession
    # The write's shuffle files are never reused, so delete them without waiting for GC.
    with temporary_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        rows.write.options(**{**_TABLE_OPTIONS, **(options or {})}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Workspace:
    """Context manager that stores a job's intermediate tables in a directory deleted on exit.

    Results needed afterwards must go through `materialize_as_parquet` or `checkpoint_rows` inside
    the `with` block.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_scratch_path(spark, "workspace"))
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove("")

    def table(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize `rows` for the lifetime of the workspace, passing `options` to the writer."""
        name = uuid.uuid4().hex
        materialized = _store(rows, f"{self._folder.uri}/{name}", options)
        self._names[materialized] = name
        return materialized

    def drop(self, *tables: DataFrame) -> None:
        """Delete the given tables without waiting for the workspace to close."""
        for table in tables:
            self._folder.remove(self._names.pop(table))


def materialize_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Checkpoint `rows` and register the result as a session-scoped temporary view."""
    checkpointed = checkpoint_rows(rows)
    checkpointed.createOrReplaceTempView(name)
    return checkpointed


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed.

    The cache is populated eagerly so that concurrent jobs do not each start populating it. This
    does the computation for the subsequent writes, so it uses the same small task size as they do.
    """
    try:
        with small_tasks(rows.sparkSession):
            rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
