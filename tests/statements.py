"""Mapping from query names to the reference SQL that defines their expected results."""

from smogmill.queries import (
    audits,
    dashboard,
    landing,
    layers,
    lookups,
    refreshes,
    reports,
    streams,
)

STATEMENTS = {
    "land_snapshots": landing.LANDED_FILES_SQL,
    "landing_inventory": landing.LANDING_INVENTORY_SQL,
    "landing_arrival_check": landing.ARRIVALS_SQL,
    "scan_snapshot_headers": landing.SNAPSHOT_HEADERS_SQL,
    "landing_reconciliation": landing.LANDING_RECONCILIATION_SQL,
    "load_raw_snapshots": landing.RAW_AFTER_LOAD_SQL,
    "compact_raw_table": landing.COUNTED_RAW_FILES_SQL,
    "build_cleaned_readings": layers.CLEANED_READINGS_SQL,
    "pivot_pollutants": layers.PIVOTED_POLLUTANTS_SQL,
    "numeric_readings": layers.NUMERIC_READINGS_SQL,
    "build_transformed_readings": layers.TRANSFORMED_READINGS_SQL,
    "scored_readings": layers.SCORED_READINGS_SQL,
    "sql_aqi_range": layers.SCORE_RANGES_SQL,
    "build_date_dim": layers.DATE_DIM_SQL,
    "build_location_dim": layers.LOCATION_DIM_SQL,
    "build_aqi_fact": layers.AQI_FACT_SQL,
    "build_city_hour_aqi": layers.CITY_HOUR_AQI_SQL,
    "build_city_day_aqi": layers.CITY_DAY_AQI_SQL,
    "city_day_aqi_counted_once": layers.CITY_DAYS_COUNTED_ONCE_SQL,
    "rebuild_from_landing": layers.CITY_DAYS_OF_LANDING_SQL,
    "sorted_star_export": layers.SORTED_STAR_SQL,
    "refresh_star_from_landing": refreshes.REFRESHED_FACTS_SQL,
    "merge_snapshot_revisions": refreshes.REVISED_STATION_HOURS_SQL,
    "refresh_location_dim": refreshes.LOCATION_CHANGES_SQL,
    "refresh_city_hour_aqi": refreshes.REFRESHED_CITY_HOURS_SQL,
    "refresh_city_day_aqi": refreshes.RESTATED_CITY_DAYS_SQL,
    "stream_ingest_raw": streams.VALID_FILES_SQL,
    "stream_landing_to_city_day": streams.CITY_DAYS_OF_ALL_FILES_SQL,
    "stream_station_scores": streams.STATION_SCORES_SQL,
    "stream_city_hour_aqi": streams.LIVE_CITY_HOURS_SQL,
    "stream_station_latest": streams.STATION_BOARD_SQL,
    "stream_pollution_episodes": streams.POLLUTION_EPISODES_SQL,
    "stream_sliding_city_pm": streams.SLIDING_CITY_PM_SQL,
    "list_states": dashboard.STATES_SQL,
    "list_cities": dashboard.CITIES_SQL,
    "list_stations": dashboard.STATIONS_SQL,
    "list_dates": dashboard.DATES_SQL,
    "station_trend": dashboard.STATION_TREND_SQL,
    "station_headline": dashboard.STATION_HEADLINE_SQL,
    "station_history": dashboard.STATION_HISTORY_SQL,
    "station_map_points": dashboard.STATION_MAP_POINTS_SQL,
    "station_pollutant_series": dashboard.POLLUTANT_SERIES_SQL,
    "latest_map": dashboard.LATEST_MAP_SQL,
    "serve_dashboard_from_star": dashboard.ALL_PANELS_SQL,
    "first_readings": lookups.FIRST_READINGS_SQL,
    "first_city_hours": lookups.FIRST_CITY_HOURS_SQL,
    "station_long_readings": lookups.LONG_READINGS_SQL,
    "station_wide_readings": lookups.WIDE_READINGS_SQL,
    "fact_lookup": lookups.REQUESTED_FACTS_SQL,
    "dimension_key_lookup": lookups.REQUESTED_DIMENSION_ROWS_SQL,
    "city_hour_lookup": lookups.REQUESTED_CITY_HOURS_SQL,
    "city_day_lookup": lookups.REQUESTED_CITY_DAYS_SQL,
    "station_aqi_as_of": lookups.INDEX_AS_OF_SQL,
    "raw_load_counts": audits.LOAD_COUNTS_SQL,
    "file_rank_audit": audits.RECENT_FILES_SQL,
    "snapshot_completeness": audits.COMPLETENESS_SQL,
    "snapshot_correction_diff": audits.CORRECTIONS_SQL,
    "feed_schema_drift": audits.SCHEMA_DRIFT_SQL,
    "missing_snapshot_hours": audits.MISSING_HOURS_SQL,
    "load_latency": audits.LOAD_LATENCY_SQL,
    "unreadable_records": audits.UNREADABLE_RECORDS_SQL,
    "unreadable_station_hours": audits.UNREADABLE_STATION_HOURS_SQL,
    "duplicate_reading_conflicts": audits.READING_CONFLICTS_SQL,
    "sensor_quality_profile": audits.SENSOR_PROFILE_SQL,
    "location_key_collisions": audits.KEY_COLLISIONS_SQL,
    "insufficient_data_report": audits.INSUFFICIENT_DATA_SQL,
    "stuck_sensor_runs": audits.STUCK_RUNS_SQL,
    "station_outages": audits.OUTAGES_SQL,
    "zero_fill_bias": audits.ZERO_FILL_BIAS_SQL,
    "station_city_outliers": audits.CITY_OUTLIERS_SQL,
    "reconcile_layers": audits.RECORD_FATES_SQL,
    "worst_cities_per_day": reports.WORST_CITIES_SQL,
    "city_band_days": reports.BAND_DAYS_SQL,
    "prominent_pollutant_mix": reports.POLLUTANT_MIX_SQL,
    "city_diurnal_profile": reports.DIURNAL_PROFILE_SQL,
    "region_month_summary": reports.MONTH_SUMMARY_SQL,
    "pollutant_correlations": reports.CORRELATIONS_SQL,
    "rolling_station_means": reports.ROLLING_MEANS_SQL,
    "fill_sensor_gaps": reports.FILLED_PM25_SQL,
    "station_identities": reports.IDENTITIES_SQL,
    "nearest_stations": reports.NEAREST_SITES_SQL,
    "aqi_surface_grid": reports.SURFACE_GRID_SQL,
    "pollution_regions": reports.POLLUTION_REGIONS_SQL,
    "approx_frequent_exceeders": reports.FREQUENT_EXCEEDERS_SQL,
}
