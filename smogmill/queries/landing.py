"""Queries that write, inspect and load landing files.

The input table `landing_files` is a landing area packed into Parquet. These queries unpack it
unchanged and then operate on the extracted files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from smogmill.functions import documents
from smogmill.operators import ingest
from smogmill.plans import compact, land, load, rebuild
from smogmill.quality import feed
from smogmill.queries import sql
from smogmill.sources import inputs, landing, scratch, tables
from smogmill.sources.warehouse import Warehouse


def unpack_landing(spark: SparkSession, data_dir: str) -> str:
    """Unpack the landing area into the shared scratch folder and return its root path."""
    root = scratch.new_scratch_path(spark, "landing")
    landing.write_files(inputs.LANDING_FILES.read(spark, data_dir), root)
    return root


def _read_landed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.with_body(landing.list_files(spark, unpack_landing(spark, data_dir)))


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write successful poll responses to the landing area as gzip files and verify they exist."""
    polls = inputs.POLL_RESPONSES.read(spark, data_dir)
    return land.land_polls(polls, scratch.new_scratch_path(spark, "landing"))


LANDED_FILES_SQL = """
SELECT strftime(local, 'india/%Y_%m_%d/air_quality_data_%Y_%m_%d_%H_%M_%S.json.gz') AS file_name,
       local::DATE AS fetch_date, poll_id,
       CASE WHEN json_type(body, '$.records') = 'ARRAY'
            THEN json_array_length(body, '$.records')::BIGINT END AS n_records
FROM (SELECT *, timezone('Asia/Kolkata', fetched_at) AS local FROM poll_responses)
WHERE status_code = 200 AND json_valid(body)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at, poll_id) = 1"""


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files with their folder, modification time and sizes."""
    return ingest.build_inventory(_read_landed_texts(spark, data_dir))


LANDING_INVENTORY_SQL = """
SELECT file_name, regexp_replace(file_name, '/?[^/]*$', '') AS folder, modified_at,
       suffix(file_name, '.gz') AS is_gzip, strlen(body) AS content_bytes
FROM landing_files"""


def landing_arrival_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly file completeness and arrival delay per folder, using only the listing."""
    return feed.summarize_arrivals(
        landing.list_files(spark, unpack_landing(spark, data_dir))
    )


ARRIVALS_SQL = r"""
SELECT regexp_replace(file_name, '/?[^/]*$', '') AS folder, count(*) AS n_files,
       count(*) - count(fetched) AS n_misnamed, max(modified_at) AS last_modified_at,
       count(DISTINCT date_trunc('hour', fetched)) AS n_hours, max(fetched) AS last_fetch_time,
       floor(max(epoch_us(modified_at) - epoch_us(fetched)) / 1e6)::BIGINT + 19800
           AS max_delay_seconds
FROM (
    SELECT *, try_strptime(
        regexp_extract(file_name, '(^|/)air_quality_data_(\d{4}(_\d\d){5})\.json(\.gz)?$', 2),
        '%Y_%m_%d_%H_%M_%S') AS fetched
    FROM landing_files)
GROUP BY folder"""


def scan_snapshot_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's lineage, header and load rejection reason, if any."""
    return ingest.scan_headers(_read_landed_texts(spark, data_dir))


SNAPSHOT_HEADERS_SQL = f"SELECT * EXCLUDE (json_data, document) FROM {sql.HEADERS}"


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landing files with the raw table as loaded, rewritten, pending or gone."""
    raw = inputs.RAW_SNAPSHOTS.read(spark, data_dir)
    return feed.reconcile(_read_landed_texts(spark, data_dir), raw)


LANDING_RECONCILIATION_SQL = """
SELECT coalesce(l.file_name, r._stg_file_name) AS file_name,
       CASE WHEN count(id) = 0 THEN 'pending' WHEN count(body) = 0 THEN 'gone'
            WHEN bool_or(md5(body) = _stg_file_md5) THEN 'loaded'
            ELSE 'rewritten' END AS load_status,
       count(id) AS n_loads, max(id) AS last_id
FROM landing_files l
FULL JOIN (SELECT * FROM raw_snapshots WHERE _stg_file_name IS NOT NULL) r
  ON l.file_name = r._stg_file_name
GROUP BY 1"""


def load_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new files to the raw table, skipping any folder with an invalid new file."""
    warehouse = Warehouse.temporary(spark)
    rebuild.import_raw(warehouse, inputs.RAW_SNAPSHOTS.read(spark, data_dir))
    load.load_landing(warehouse, unpack_landing(spark, data_dir), abort_folder=True)
    return warehouse.read(tables.RAW).drop("json_data")


RAW_AFTER_LOAD_SQL = f"""
SELECT idx_record_ts, record_count, json_version, _stg_file_name, _stg_file_load_ts, _stg_file_md5
FROM (
    SELECT * FROM raw_snapshots
    UNION ALL BY NAME
    SELECT * FROM {sql.NEW_HEADERS}
    QUALIFY count(problem) OVER (PARTITION BY regexp_replace(_stg_file_name, '[^/]*$', '')) = 0)"""


def compact_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table's half-hourly files and return each row with its data file."""
    warehouse = Warehouse.temporary(spark)
    rebuild.import_raw_in_batches(warehouse, inputs.RAW_SNAPSHOTS.read(spark, data_dir))
    compact.compact_raw(warehouse)
    n_records = coalesce(documents.count_records(col("json_data")), lit(0))
    raw_with_counts = warehouse.read(tables.RAW).withColumn("n_records", n_records)
    return compact.with_stored_file(raw_with_counts.drop("json_data"))


COUNTED_RAW_FILES_SQL = """
SELECT * EXCLUDE (json_data),
       coalesce(json_array_length(TRY_CAST(json_data AS JSON), '$.records'), 0)::BIGINT AS n_records
FROM raw_snapshots"""
