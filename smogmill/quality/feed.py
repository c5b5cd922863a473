"""Data quality checks for the raw table: load totals, completeness, latency and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    explode,
    inline,
    isnotnull,
    lit,
    md5,
    unix_micros,
    when,
)

from smogmill.functions import clock, documents
from smogmill.operators import cleaning, ingest, quantiles
from smogmill.operators.joins import broadcast_if_small
from smogmill.operators.ordering import ascending, number_rows
from smogmill.schema import RECORD_FIELDS, TIME
from smogmill.sources import landing
from smogmill.sources.scratch import checkpoint_rows

# The collector requests at most this many records, and files are loaded every 30 minutes.
FETCH_LIMIT = 4000
LOAD_INTERVAL_SECONDS = 1800
# Timestamps in file names are in UTC+05:30; this is that offset in microseconds.
FETCH_UTC_OFFSET_MICROS = 11 * clock.MICROS_PER_HOUR // 2


def summarize_loads(raw: DataFrame) -> DataFrame:
    """Return one row of totals for all loaded files, including superseded ones."""
    n_files = count("*")
    n_snapshots = count_distinct(TIME)
    return raw.agg(
        n_files.alias("n_files"),
        n_snapshots.alias("n_snapshots"),
        (n_files - n_snapshots).alias("n_superseded"),
        coalesce(F.sum("record_count"), lit(0)).alias("declared_records"),
        F.max(TIME).alias("newest_snapshot"),
    )


def get_recent_files(raw: DataFrame, n: int = 10) -> DataFrame:
    """Return `n` files from the latest snapshots, each with its rank within its snapshot."""
    ranked = cleaning.rank_latest_files(raw, per_snapshot=n)
    return ranked.orderBy(desc(TIME), "latest_file_rank").limit(n)


def check_completeness(raw: DataFrame, fetch_limit: int = FETCH_LIMIT) -> DataFrame:
    """Count actual versus declared records, stations and mismatched timestamps per file."""

    def is_time_mismatch(time_text: Column) -> Column:
        return ~clock.parse_feed_time(time_text).eqNullSafe(col(TIME))

    def size(array: Column) -> Column:
        return coalesce(array_size(array), lit(0)).cast("bigint")

    records = documents.parse_records(col("json_data"), ("station", "last_update"))
    n_records = size(col("records"))
    return raw.withColumn("records", records).select(
        "id",
        TIME,
        "record_count",
        n_records.alias("n_records"),
        (col("record_count") - n_records).alias("n_short"),
        (n_records >= fetch_limit).alias("at_limit"),
        size(array_compact(array_distinct("records.station"))).alias("n_stations"),
        size(F.filter("records.last_update", is_time_mismatch)).alias("n_other_time"),
    )


def corrections(raw: DataFrame) -> DataFrame:
    """Return the readings added, removed or changed between each snapshot's two latest files."""
    is_latest = col("latest_file_rank") == 1
    average = col("pollutant_avg")
    snapshot_window = Window.partitionBy(TIME)
    versions = checkpoint_rows(
        cleaning.rank_latest_files(raw, per_snapshot=2)
        .withColumns(
            {
                "old_id": F.max(when(~is_latest, col("id"))).over(snapshot_window),
                "new_id": F.max(when(is_latest, col("id"))).over(snapshot_window),
            }
        )
        .where(isnotnull("old_id"))
        .select("id", "old_id", "new_id", "latest_file_rank")
    )
    records = documents.parse_records(
        col("json_data"), ("station", "pollutant_id", "pollutant_avg")
    )
    reading_key = (TIME, "station", "pollutant_id", "old_id", "new_id")
    change_type = (
        when(bool_and(is_latest), "added")
        .when(~bool_or(is_latest), "removed")
        .otherwise("changed")
    )
    return (
        raw.join(broadcast_if_small(versions), "id")
        .select(TIME, "old_id", "new_id", "latest_file_rank", inline(records))
        .dropna(subset=["station", "pollutant_id"])
        .groupBy(*reading_key)
        .agg(
            change_type.alias("change_type"),
            F.max(when(~is_latest, average)).alias("old_avg"),
            F.max(when(is_latest, average)).alias("new_avg"),
        )
        .where((col("change_type") != "changed") | ~equal_null("old_avg", "new_avg"))
    )


def detect_schema_drift(raw: DataFrame) -> DataFrame:
    """Report record field names and JSON types per feed version, with first and last seen times."""
    records = documents.extract_type_tagged_records(col("json_data"))
    field_key = ("json_version", "field_name", "json_type")
    per_file = (
        raw.select("id", TIME, "json_version", explode(records).alias("record"))
        .select(
            "id", TIME, "json_version", inline(documents.field_types(col("record")))
        )
        .groupBy(*field_key, "id", TIME)
        .agg(count("*").alias("n_records"))
    )
    return per_file.groupBy(*field_key).agg(
        F.sum("n_records").alias("n_records"),
        count("*").alias("n_files"),
        F.min(TIME).alias("first_seen"),
        F.max(TIME).alias("last_seen"),
        col("field_name").isin(*RECORD_FIELDS).alias("is_known"),
    )


def find_missing_hours(raw: DataFrame) -> DataFrame:
    """Find runs of consecutive hours with no snapshot, between the first and last snapshots."""
    snapshot_hours = raw.select(clock.hour_number()).distinct()
    numbered = number_rows(snapshot_hours, ascending("hour_number"), "position")
    hour = col("hour_number")
    position = col("position")
    gap_starts = numbered.select(position, (hour + 1).alias("first"))
    gap_ends = numbered.select(
        (position - 1).alias("position"), (hour - 1).alias("last")
    )
    gaps = gap_starts.join(gap_ends, "position").where(col("first") <= col("last"))
    return gaps.select(
        clock.hour_start(col("first")).alias("gap_start"),
        clock.hour_start(col("last")).alias("gap_end"),
        (col("last") - col("first") + 1).cast("bigint").alias("n_hours"),
    )


def load_latency(raw: DataFrame, sla_seconds: int = LOAD_INTERVAL_SECONDS) -> DataFrame:
    """Compute exact percentiles of landing-to-load latency, in seconds, per UTC landing date."""
    latency_micros = unix_micros("_copy_data_ts") - unix_micros("_stg_file_load_ts")
    latencies = raw.where(
        isnotnull("_stg_file_load_ts") & isnotnull("_copy_data_ts")
    ).select(
        clock.to_local_time("_stg_file_load_ts", "UTC")
        .cast("date")
        .alias("landing_date"),
        clock.micros_to_seconds(latency_micros).alias("seconds"),
    )
    n_late = when(col("seconds") > sla_seconds, col("n_equal")).otherwise(0)
    return (
        quantiles.histogram(latencies, ["landing_date"], "seconds")
        .groupBy("landing_date")
        .agg(
            F.sum("n_equal").alias("n_files"),
            F.sum(n_late).alias("n_late"),
            quantiles.percentile("seconds", 50).alias("p50_seconds"),
            quantiles.percentile("seconds", 95).alias("p95_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def summarize_arrivals(files: DataFrame) -> DataFrame:
    """Summarize fetch hour coverage and maximum arrival delay per folder of a file listing."""
    fetch_time = col("fetch_time")
    arrivals = files.select(
        landing.get_parent_folder(col("file_name")).alias("folder"),
        "modified_at",
        ingest.parse_fetch_time(col("file_name")).alias("fetch_time"),
    )
    delay = (
        unix_micros("modified_at")
        - clock.epoch_micros("fetch_time")
        + FETCH_UTC_OFFSET_MICROS
    )
    return arrivals.groupBy("folder").agg(
        count("*").alias("n_files"),
        count_if(fetch_time.isNull()).alias("n_misnamed"),
        F.max("modified_at").alias("last_modified_at"),
        count_distinct(clock.hour_number("fetch_time")).alias("n_hours"),
        F.max(fetch_time).alias("last_fetch_time"),
        F.max(clock.micros_to_seconds(delay)).alias("max_delay_seconds"),
    )


def reconcile(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Classify each file in the landing area or raw table as loaded, rewritten, pending or gone."""
    checksums = checkpoint_rows(files.select("file_name", md5("body").alias("md5")))
    landed = checksums.withColumn("is_landed", lit(True))
    loaded = (
        raw.where(isnotnull("_stg_file_name"))
        .groupBy(col("_stg_file_name").alias("file_name"), "_stg_file_md5")
        .agg(count("*").alias("n_rows"), F.max("id").alias("id"))
    )
    status = (
        when(count("id") == 0, "pending")
        .when(count("is_landed") == 0, "gone")
        .when(bool_or(col("md5") == col("_stg_file_md5")), "loaded")
        .otherwise("rewritten")
    )
    # Use a left join and a union because AQE cannot split a skewed key in a full outer join.
    merged = loaded.join(landed, "file_name", "left").unionByName(
        landed, allowMissingColumns=True
    )
    return merged.groupBy("file_name").agg(
        status.alias("load_status"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_loads"),
        F.max("id").alias("last_id"),
    )
