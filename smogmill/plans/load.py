"""Load files from the landing area into the raw table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    current_timestamp,
    floor,
    octet_length,
)

from smogmill.functions import clock
from smogmill.operators import ingest
from smogmill.operators.joins import fits_broadcast, join_null_safe
from smogmill.plans import backlog
from smogmill.session import run_concurrently
from smogmill.sources import landing, tables
from smogmill.sources.scratch import Workspace, checkpoint_rows
from smogmill.sources.warehouse import (
    DOCUMENT_BYTES_PER_FILE,
    SMALL_ROW_GROUPS,
    Warehouse,
    writing,
)

log = logging.getLogger(__name__)

MAX_LOGGED_FILES = 10


@dataclass(frozen=True)
class LoadReport:
    """Counts by load outcome for files that were not yet in the raw table."""

    n_loaded: int
    n_invalid: int
    n_held_back: int


def load_landing(
    warehouse: Warehouse,
    landing_root: str,
    *,
    abort_folder: bool,
    trust_listing: bool = False
) -> LoadReport:
    """Run `load_files` on all files in the landing area."""
    files = landing.list_files(warehouse.spark, landing_root)
    return load_files(
        warehouse, files, abort_folder=abort_folder, trust_listing=trust_listing
    )


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    *,
    abort_folder: bool,
    trust_listing: bool = False
) -> LoadReport:
    """Append new valid files to the raw table and record invalid files in quarantine.

    Files are identified by name and checksum, so loads are idempotent and modified files are loaded
    again. Only new or modified files are parsed. With `trust_listing`, a file already processed
    with the same size and modification time is skipped without being opened. With `abort_folder`,
    one invalid file blocks all new files in its folder from loading.
    """
    warehouse.recover(tables.RAW, tables.SEEN_FILES)
    seen = warehouse.read(tables.SEEN_FILES)
    files = checkpoint_rows(
        files.join(seen, seen.columns, "anti") if trust_listing else files
    )
    if files.isEmpty():
        return LoadReport(0, 0, 0)

    raw = warehouse.read(tables.RAW)
    with Workspace(warehouse.spark) as workspace:
        parsed = ingest.with_headers(
            landing.with_body(_find_unloaded_files(files, raw))
        )
        with_sizes = parsed.withColumn("_n_bytes", octet_length("json_data"))
        documents = workspace.table(with_sizes, SMALL_ROW_GROUPS)
        headers = documents.drop("json_data")
        accepted = ingest.get_loadable_files(headers, abort_folder=abort_folder)
        n_new, n_invalid = headers.agg(count("*"), count("problem")).first()
        n_accepted, n_bytes, dates = accepted.agg(
            count("*"), F.sum("_n_bytes"), collect_set(clock.measurement_date())
        ).first()

        def append_accepted() -> None:
            if n_accepted:
                backlog.add(warehouse, dates)
                with_ids = ingest.with_load_ids(
                    accepted, raw.agg(F.max("id")).first()[0] or 0
                )
                batch = _repartition_documents(documents, with_ids, n_bytes)
                warehouse.append(tables.RAW, _with_load_time(batch))

        def quarantine_invalid() -> None:
            if n_invalid:
                log.warning(
                    "%d files are invalid; see %s", n_invalid, tables.INVALID_FILES.path
                )
                _quarantine(warehouse, ingest.get_invalid_files(headers))

        with writing(warehouse.spark):
            run_concurrently(warehouse.spark, append_accepted, quarantine_invalid)
        if abort_folder:
            blocked = headers.join(accepted, "_stg_file_name", "anti")
            files = files.join(
                blocked, col("file_name") == col("_stg_file_name"), "anti"
            )
        # Mark files as seen last, so that after a failure they are reread rather than skipped.
        warehouse.append(tables.SEEN_FILES, files.join(seen, seen.columns, "anti"))

    report = LoadReport(n_accepted, n_invalid, n_new - n_accepted - n_invalid)
    log.info("%s", report)
    return report


def _find_unloaded_files(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Return new or modified files. Only files with an already loaded name need a checksum."""
    name_matches = col("file_name") == col("_stg_file_name")
    matched = files.join(raw, name_matches, "semi")
    if matched.isEmpty():
        return files
    checksums = landing.with_body(matched).select(*ingest.lineage_columns())
    return files.join(
        checksums.join(raw, ingest.FILE_KEY, "semi"), name_matches, "anti"
    )


def _repartition_documents(
    documents: DataFrame, headers: DataFrame, n_bytes: int
) -> DataFrame:
    """Join documents to the load ids in `headers` and repartition by date and uncompressed size.

    Each task sorts its output, and compressed size is a poor estimate of that cost. For the same
    reason, the join avoids sorting documents and its partition count is based on uncompressed size.
    """
    day = clock.measurement_date()
    cumulative_bytes = F.sum("_n_bytes").over(Window.partitionBy(day).orderBy("id"))
    bucket = floor(cumulative_bytes / DOCUMENT_BYTES_PER_FILE).alias("_part")
    ids = headers.select("_stg_file_name", "id", bucket)
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, n_bytes // DOCUMENT_BYTES_PER_FILE)
    if fits_broadcast(ids):
        ids = broadcast(ids)
    else:
        documents = documents.repartition(n_partitions, "_stg_file_name")
        ids = ids.repartition(n_partitions, "_stg_file_name").hint("shuffle_hash")
    return documents.join(ids, "_stg_file_name").repartition(n_partitions, day, "_part")


def _quarantine(warehouse: Warehouse, invalid: DataFrame) -> None:
    quarantined = warehouse.read(tables.INVALID_FILES)
    new_invalid = join_null_safe(invalid, quarantined, ingest.FILE_KEY, "anti")
    warehouse.append(tables.INVALID_FILES, _with_load_time(new_invalid))
    for name, reason in invalid.select("_stg_file_name", "problem").take(
        MAX_LOGGED_FILES
    ):
        log.info("invalid file %s: %s", name, reason)


def _with_load_time(df: DataFrame) -> DataFrame:
    return df.withColumn("_copy_data_ts", current_timestamp())
