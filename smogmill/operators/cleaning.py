"""Parse raw documents into typed readings, one per station, snapshot and pollutant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, inline, isnotnull, row_number

from smogmill.functions import documents, numbers
from smogmill.operators.joins import broadcast_if_small
from smogmill.operators.ordering import descending
from smogmill.schema import COORDINATES, LINEAGE, LOCATION, READING, TIME
from smogmill.sources.scratch import checkpoint_rows


def rank_latest_files(raw: DataFrame, per_snapshot: int = 1) -> DataFrame:
    """Return the latest files for each snapshot, ranked from 1 in `latest_file_rank`.

    Files are ordered by modification time, not load order. Files without a snapshot time are
    ignored. Spark also applies the limit before the shuffle, so many versions of one snapshot do
    not cause skew. Only file metadata is ranked and returned, so JSON payloads are not shuffled.
    """
    newest_first = descending(
        "_stg_file_load_ts", "_stg_file_name", "_stg_file_md5", "id"
    )
    rank = row_number().over(Window.partitionBy(TIME).orderBy(*newest_first))
    ranked_df = (
        raw.drop("json_data")
        .where(isnotnull(TIME))
        .withColumn("latest_file_rank", rank)
    )
    return ranked_df.where(col("latest_file_rank") <= per_snapshot)


def get_latest_files(raw: DataFrame) -> DataFrame:
    """Return the latest file for each snapshot, including its JSON payload.

    Uses an anti join against the superseded files, as there are usually few of them.
    """
    superseded_ids = checkpoint_rows(
        raw.select("id").join(rank_latest_files(raw), "id", "anti")
    )
    return raw.join(broadcast_if_small(superseded_ids), "id", "anti")


def flatten_records(raw: DataFrame) -> DataFrame:
    """Explode files into one row per record, with string fields and the file's id, time and lineage."""
    records = documents.parse_records(col("json_data"), (*LOCATION, *READING))
    return raw.select("id", TIME, inline(records), *LINEAGE)


def current_records(raw: DataFrame) -> DataFrame:
    """Return the records of each snapshot's latest file. Stations only in older files are dropped."""
    return flatten_records(get_latest_files(raw))


def parse_readings(records: DataFrame) -> DataFrame:
    """Keep records with valid or null coordinates, and cast the coordinates to decimals."""
    return records.where(~has_invalid_coordinate()).withColumns(cast_coordinates())


def cast_coordinates() -> dict[str, Column]:
    """Return `withColumns` expressions that cast the coordinates to decimals."""
    return {name: col(name).try_cast("decimal(12,7)") for name in COORDINATES}


def unreadable_records(records: DataFrame) -> DataFrame:
    """Return the records that `parse_readings` rejects, unmodified."""
    return records.where(has_invalid_coordinate())


def has_invalid_coordinate() -> Column:
    """Check whether a record has a non-null coordinate that is not a plain number."""
    is_valid_latitude, is_valid_longitude = (
        numbers.is_coordinate(col(name)) for name in COORDINATES
    )
    return (is_valid_latitude & is_valid_longitude).eqNullSafe(False)
