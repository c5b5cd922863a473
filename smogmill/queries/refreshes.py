"""Incremental refresh queries. Each one loads the initial tables, then applies the changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from smogmill.operators import cleaning, revisions
from smogmill.operators.joins import join_null_safe
from smogmill.operators.rollups import CITY_HOUR_KEY
from smogmill.plans import derive, rebuild, revise
from smogmill.queries import sql
from smogmill.queries.landing import unpack_landing
from smogmill.schema import DATE, TIME
from smogmill.sources import inputs, tables
from smogmill.sources.scratch import checkpoint_rows
from smogmill.sources.warehouse import Warehouse


def _before_and_after_revisions(
    spark: SparkSession,
    data_dir: str,
    table: tables.Table,
    compared: Sequence[str] = ("*",),
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse.temporary(spark)
    revise.import_station_hours(warehouse, inputs.STATION_HOURS.read(spark, data_dir))
    derive.build(warehouse, through=table)
    before_df = checkpoint_rows(warehouse.read(table).select(*compared))

    revise.merge_revisions(warehouse, inputs.SNAPSHOT_REVISIONS.read(spark, data_dir))
    derive.refresh(warehouse)
    return before_df, warehouse.read(table)


def refresh_star_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new landing files into the star schema and return the facts with their source file."""
    warehouse = Warehouse.temporary(spark)
    rebuild.import_raw(warehouse, inputs.RAW_SNAPSHOTS.read(spark, data_dir))
    derive.build(warehouse, through=tables.FACT)
    rebuild.load_incremental(warehouse, unpack_landing(spark, data_dir))

    latest_files_df = cleaning.rank_latest_files(warehouse.read(tables.RAW)).select(
        TIME, "_stg_file_name"
    )
    return join_null_safe(
        warehouse.read(tables.FACT).drop(DATE), latest_files_df, [TIME]
    )


REFRESHED_FACTS_SQL = f"""
WITH raw AS MATERIALIZED {sql.RAW_WITH_NEW_FILES}
SELECT idx_record_ts, latitude, longitude, {sql.VALUES}, {sql.SCORES}, _stg_file_name
FROM {sql.transformed_readings(sql.cleaned_readings("raw"))} JOIN {sql.ranked_files("raw")} USING (idx_record_ts)
WHERE file_rank = 1"""


def merge_snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected snapshots into the station hours, replacing whole snapshots."""
    warehouse = Warehouse.temporary(spark)
    revise.import_station_hours(warehouse, inputs.STATION_HOURS.read(spark, data_dir))
    revise.merge_revisions(warehouse, inputs.SNAPSHOT_REVISIONS.read(spark, data_dir))
    return warehouse.read(tables.STATION_HOURS)


REVISED_STATION_HOURS_SQL = f"SELECT * FROM {sql.REVISED_HOURS}"


def refresh_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply revisions to the location dimension and return the kept, added and removed rows."""
    versions = _before_and_after_revisions(spark, data_dir, tables.LOCATION_DIM)
    return revisions.diff_locations(*versions)


LOCATION_CHANGES_SQL = f"""
WITH old AS {sql.LOCATIONS}, new AS (SELECT DISTINCT {sql.LOCATION} FROM {sql.REVISED_HOURS})
SELECT *, 'kept' AS change_type FROM (FROM old INTERSECT FROM new)
UNION ALL SELECT *, 'added' FROM (FROM new EXCEPT FROM old)
UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT FROM new)"""


def refresh_city_hour_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply revisions to the hourly city table and return it with each row's previous AQI."""
    compared = (*CITY_HOUR_KEY, "aqi")
    versions = _before_and_after_revisions(spark, data_dir, tables.CITY_HOURS, compared)
    return revisions.with_previous_aqi(*versions)


REFRESHED_CITY_HOURS_SQL = f"""
SELECT new.*, old.aqi AS previous_aqi
FROM {sql.city_hours(sql.REVISED_HOURS)} new
LEFT JOIN {sql.city_hours()} old
  ON {sql.null_safe_equal("measurement_time, country, state, city", "new", "old")}"""


def refresh_city_day_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply revisions to the daily city table and return the inserted, updated and deleted rows."""
    return revisions.diff_city_days(
        *_before_and_after_revisions(spark, data_dir, tables.CITY_DAYS)
    )


RESTATED_CITY_DAYS_SQL = f"""
SELECT coalesce(new.measurement_date, old.measurement_date) AS measurement_date,
       coalesce(new.country, old.country) AS country, coalesce(new.state, old.state) AS state,
       coalesce(new.city, old.city) AS city,
       {sql.for_each_pollutant("new.{v}")}, new.prominent_pollutant, new.aqi, old.aqi AS previous_aqi,
       CASE WHEN old.aqi IS NULL THEN 'inserted' WHEN new.aqi IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type
FROM {sql.city_days(sql.REVISED_HOURS)} new
FULL JOIN {sql.city_days()} old
  ON {sql.null_safe_equal("measurement_date, country, state, city", "new", "old")}
WHERE {sql.for_each_pollutant("new.{v} IS DISTINCT FROM old.{v}", " OR ")}"""
