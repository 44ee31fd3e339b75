"""Every job with a SQL statement of its result is compared with DuckDB on the small and odd tables."""

import os

import pytest

from ridelake.plans import analytics, checks, ingest, models, reporting
from ridelake.streaming import jobs as streams
from tests import oracle

CASES = [
    (models.build_rides_dwh, models.RIDES_DWH_SQL),
    (models.build_pass_purchases_dwh, models.PASS_PURCHASES_DWH_SQL),
    (models.build_rides_datamart, models.RIDES_DATAMART_SQL),
    (analytics.rides_latest_by_key, analytics.RIDES_LATEST_BY_KEY_SQL),
    (ingest.days_to_refresh, ingest.DAYS_TO_REFRESH_SQL),
    (analytics.vehicle_daily_usage, analytics.VEHICLE_DAILY_USAGE_SQL),
    (analytics.vehicle_idle_gaps, analytics.VEHICLE_IDLE_GAPS_SQL),
    (analytics.overlapping_vehicle_rides, analytics.OVERLAPPING_VEHICLE_RIDES_SQL),
    (analytics.ride_distance_speed, analytics.RIDE_DISTANCE_SPEED_SQL),
    (analytics.od_cell_matrix, analytics.OD_CELL_MATRIX_SQL),
    (analytics.top_vehicles_by_revenue, analytics.TOP_VEHICLES_BY_REVENUE_SQL),
    (analytics.peak_vehicles_in_use, analytics.PEAK_VEHICLES_IN_USE_SQL),
    (analytics.pass_savings, analytics.PASS_SAVINGS_SQL),
    (analytics.open_trip_release, analytics.OPEN_TRIP_RELEASE_SQL),
    (analytics.passed_over_vehicles, analytics.PASSED_OVER_VEHICLES_SQL),
    (analytics.cell_stock_needed, analytics.CELL_STOCK_NEEDED_SQL),
    (models.keyed_rides_datamart, models.KEYED_RIDES_DATAMART_SQL),
    (reporting.restated_day_revenue, reporting.RESTATED_DAY_REVENUE_SQL),
    (reporting.pass_revenue_statement, reporting.PASS_REVENUE_STATEMENT_SQL),
    (reporting.pass_share_drift, reporting.PASS_SHARE_DRIFT_SQL),
    (ingest.discover_source_files, ingest.DISCOVER_SOURCE_FILES_SQL),
    (ingest.source_gate, ingest.SOURCE_GATE_SQL),
    (ingest.validate_load_spec, ingest.VALIDATE_LOAD_SPEC_SQL),
    (ingest.schema_drift_files, ingest.SCHEMA_DRIFT_FILES_SQL),
    (checks.key_checks, checks.KEY_CHECKS_SQL),
    (checks.duplicate_ride_ids, checks.DUPLICATE_RIDE_IDS_SQL),
    (checks.null_key_rows, checks.NULL_KEY_ROWS_SQL),
    (checks.unknown_pass_refs, checks.UNKNOWN_PASS_REFS_SQL),
    (checks.pass_price_conflicts, checks.PASS_PRICE_CONFLICTS_SQL),
    (checks.invalid_durations, checks.INVALID_DURATIONS_SQL),
    (checks.coordinate_faults, checks.COORDINATE_FAULTS_SQL),
    (checks.repeated_file_loads, checks.REPEATED_FILE_LOADS_SQL),
    (checks.late_arrivals, checks.LATE_ARRIVALS_SQL),
    (reporting.list_cities, reporting.LIST_CITIES_SQL),
    (reporting.cities_array, reporting.CITIES_ARRAY_SQL),
    (reporting.city_report, reporting.CITY_REPORT_SQL),
    (reporting.city_report_per_group_peak, reporting.CITY_REPORT_PER_GROUP_PEAK_SQL),
    (reporting.all_cities_report, reporting.ALL_CITIES_REPORT_SQL),
    (reporting.hourly_rides, reporting.HOURLY_RIDES_SQL),
    (reporting.busiest_slot, reporting.BUSIEST_SLOT_SQL),
    (reporting.peak_hour_per_group, reporting.PEAK_HOUR_PER_GROUP_SQL),
    (reporting.rides_per_pass, reporting.RIDES_PER_PASS_SQL),
    (reporting.daily_city_revenue, reporting.DAILY_CITY_REVENUE_SQL),
    (reporting.revenue_rollup, reporting.REVENUE_ROLLUP_SQL),
    (reporting.weekday_hour_demand, reporting.WEEKDAY_HOUR_DEMAND_SQL),
    (reporting.dropped_report_rides, reporting.DROPPED_REPORT_RIDES_SQL),
    (analytics.pass_utilization, analytics.PASS_UTILIZATION_SQL),
    (analytics.unused_passes, analytics.UNUSED_PASSES_SQL),
    (analytics.pass_revenue_reconciliation, analytics.PASS_REVENUE_RECONCILIATION_SQL),
    (analytics.rides_before_purchase, analytics.RIDES_BEFORE_PURCHASE_SQL),
    (analytics.pass_first_ride_delay, analytics.PASS_FIRST_RIDE_DELAY_SQL),
    (analytics.pass_week_cohorts, analytics.PASS_WEEK_COHORTS_SQL),
    (streams.stream_distinct_rides, streams.STREAM_DISTINCT_RIDES_SQL),
    (streams.stream_city_hour_counts, streams.STREAM_CITY_HOUR_COUNTS_SQL),
    (streams.stream_rides_per_pass, streams.STREAM_RIDES_PER_PASS_SQL),
    (streams.stream_city_revenue_sliding, streams.STREAM_CITY_REVENUE_SLIDING_SQL),
    (streams.stream_vehicle_sessions, streams.STREAM_VEHICLE_SESSIONS_SQL),
    (streams.stream_late_ride_alerts, streams.STREAM_LATE_RIDE_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.exists(os.path.join(data_dir, "rides_raw.parquet")):
        pytest.skip(f"no tables in {data_dir}")
    problems = oracle.diff(job(spark, data_dir), data_dir, sql)
    assert not problems, "\n".join(problems)
