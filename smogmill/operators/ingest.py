"""Convert collector responses to landing files, and landing files to raw table rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    isnotnull,
    isnull,
    md5,
    octet_length,
    regexp_replace,
    row_number,
    substring,
    translate,
    when,
)

from smogmill.functions import clock, documents, numbers
from smogmill.operators.joins import join_null_safe
from smogmill.operators.ordering import ascending, number_rows
from smogmill.schema import TIME
from smogmill.sources import landing

# Landing files are named after the fetch date and time in India's time zone.
FETCH_ZONE = "Asia/Kolkata"
FILE_NAME_FORMAT = "india/%s/air_quality_data_%s.json.gz"
HTTP_OK = 200
_FILE_NAME_PATTERN = (
    r"(?s)\A(?:.*/)?air_quality_data_(\d{4})" + r"_(\d\d)" * 5 + r"\.json(?:\.gz)?\z"
)

FILE_KEY = ["_stg_file_name", "_stg_file_md5"]


def prepare_landing_files(polls: DataFrame) -> DataFrame:
    """Assign file names to successful polls with valid JSON, keeping the earliest per second."""
    local_time = col("_local_time")
    timestamp = translate(substring(local_time.cast("string"), 1, 19), "-: ", "___")
    file_name = format_string(FILE_NAME_FORMAT, substring(timestamp, 1, 10), timestamp)
    dedup_window = Window.partitionBy("file_name").orderBy("fetched_at", "poll_id")
    return (
        polls.where(col("status_code") == HTTP_OK)
        .where(documents.is_well_formed(col("body")))
        .withColumn("_local_time", clock.to_local_time("fetched_at", FETCH_ZONE))
        .withColumn("file_name", file_name)
        .withColumn("_rank", row_number().over(dedup_window))
        .where(col("_rank") == 1)
        .select(
            "file_name", local_time.cast("date").alias("fetch_date"), "poll_id", "body"
        )
    )


def parse_fetch_time(file_name: Column) -> Column:
    """Parse the local time from a collector file name; null for other names or invalid times."""
    day_first = regexp_replace(file_name, _FILE_NAME_PATTERN, "$3-$2-$1 $4:$5:$6")
    return when(file_name.rlike(_FILE_NAME_PATTERN), clock.parse_feed_time(day_first))


def build_inventory(files: DataFrame) -> DataFrame:
    """Return each file's folder, modification time and sizes. Requires the `body` column."""
    file_name = col("file_name")
    return files.select(
        file_name,
        landing.get_parent_folder(file_name).alias("folder"),
        "modified_at",
        landing.is_gzip(file_name).alias("is_gzip"),
        octet_length("body").cast("bigint").alias("content_bytes"),
        "stored_bytes",
    )


def lineage_columns() -> list[Column]:
    """Return the raw table's lineage columns: file name, modification time and MD5 digest."""
    return [
        col("file_name").alias("_stg_file_name"),
        col("modified_at").alias("_stg_file_load_ts"),
        md5("body").alias("_stg_file_md5"),
    ]


def with_headers(files: DataFrame) -> DataFrame:
    """Return each file's lineage, body (`json_data`), header fields and first error (`problem`).

    The snapshot time comes from the first record. `total` is not validated against the records.
    """
    body, header = col("body"), col("_header")
    fields = documents.parse_document(body, ["total", "version"], ["last_update"])
    parsed_header = when(documents.is_json_object(body), fields).alias("_header")
    parsed = files.select(*lineage_columns(), body.alias("json_data"), parsed_header)
    headers = parsed.withColumns(
        {
            TIME: clock.parse_feed_time(get(header["records"], 0)["last_update"]),
            "record_count": numbers.whole_number(header["total"]),
            "json_version": header["version"],
        }
    )
    validation_error = (
        when(header.isNull(), "not_json_object")
        .when(isnull(TIME), "bad_time")
        .when(isnull("record_count"), "bad_total")
        .when(isnull("json_version"), "no_version")
    )
    return headers.withColumn("problem", validation_error).drop("_header")


def scan_headers(files: DataFrame) -> DataFrame:
    """Return the output of `with_headers` without the `json_data` column."""
    return with_headers(files).drop("json_data")


def get_invalid_files(headers: DataFrame) -> DataFrame:
    """Return the files that failed validation and cannot be loaded."""
    return headers.where(isnotnull("problem"))


def get_loadable_files(headers: DataFrame, *, abort_folder: bool) -> DataFrame:
    """Return the valid files. With `abort_folder`, skip folders that contain an invalid file."""
    valid = headers.where(isnull("problem"))
    if not abort_folder:
        return valid
    folder = landing.get_parent_folder(col("_stg_file_name")).alias("_folder")
    invalid_folders = get_invalid_files(headers).select(folder).distinct()
    return join_null_safe(
        valid.select("*", folder), invalid_folders, ["_folder"], "anti"
    ).drop("_folder")


def with_load_ids(headers: DataFrame, last_id: int) -> DataFrame:
    """Assign files sequential ids after `last_id`, ordered by modification time."""
    numbered = number_rows(
        headers, ascending("_stg_file_load_ts", "_stg_file_name"), "id"
    )
    return numbered.withColumn("id", col("id") + last_id)
