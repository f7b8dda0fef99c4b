"""Each query with SQL beside it returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import pytest
from helpers import duck_for
from helpers import assert_same_rows

from kerbside.config import WAREHOUSE_TABLES
from kerbside.plans import feed, flagship, histories, register, staff, test_reports, vehicle_tests, warehouse_jobs

CASES = {
    "passes_by_colour": (flagship.passes_by_colour, flagship.PASSES_BY_COLOUR_PLAIN_SQL),
    "passes_by_colour_sql": (flagship.passes_by_colour_sql, flagship.PASSES_BY_COLOUR_SQL),
    "mileage_bands": (test_reports.mileage_bands, test_reports.MILEAGE_BANDS_SQL),
    "result_labels": (test_reports.result_labels, test_reports.RESULT_LABELS_SQL),
    "result_code_lookup": (test_reports.result_code_lookup, test_reports.RESULT_CODE_LOOKUP_SQL),
    "monthly_results_pivot": (test_reports.monthly_results_pivot, test_reports.MONTHLY_RESULTS_PIVOT_SQL),
    "results_grouping_sets": (test_reports.results_grouping_sets, test_reports.RESULTS_GROUPING_SETS_SQL),
    "tests_above_average_mileage": (
        test_reports.tests_above_average_mileage, test_reports.TESTS_ABOVE_AVERAGE_MILEAGE_SQL),
    "mileage_band_range_join": (test_reports.mileage_band_range_join, test_reports.MILEAGE_BAND_RANGE_JOIN_SQL),
    "tests_by_week_and_weekday": (
        test_reports.tests_by_week_and_weekday, test_reports.TESTS_BY_WEEK_AND_WEEKDAY_SQL),
    "moving_daily_pass_rate": (test_reports.moving_daily_pass_rate, test_reports.MOVING_DAILY_PASS_RATE_SQL),
    "area_monthly_report": (test_reports.area_monthly_report, test_reports.AREA_MONTHLY_REPORT_SQL),
    "most_tested_vehicles": (test_reports.most_tested_vehicles, test_reports.MOST_TESTED_VEHICLES_SQL),
    "tests_page": (test_reports.tests_page, test_reports.TESTS_PAGE_SQL),
    "top_mileage_per_area": (test_reports.top_mileage_per_area, test_reports.TOP_MILEAGE_PER_AREA_SQL),
    "tests_in_areas": (test_reports.tests_in_areas, test_reports.TESTS_IN_AREAS_SQL),
    "area_result_map": (test_reports.area_result_map, test_reports.AREA_RESULT_MAP_SQL),
    "dedupe_tests": (test_reports.dedupe_tests, test_reports.DEDUPE_TESTS_SQL),
    "first_rows_preview": (test_reports.first_rows_preview, test_reports.FIRST_ROWS_PREVIEW_SQL),
    "make_test_summary": (vehicle_tests.make_test_summary, vehicle_tests.MAKE_TEST_SUMMARY_SQL),
    "tests_with_vehicle_details": (
        vehicle_tests.tests_with_vehicle_details, vehicle_tests.TESTS_WITH_VEHICLE_DETAILS_SQL),
    "tested_vehicles": (vehicle_tests.tested_vehicles, vehicle_tests.TESTED_VEHICLES_SQL),
    "untested_vehicles": (vehicle_tests.untested_vehicles, vehicle_tests.UNTESTED_VEHICLES_SQL),
    "orphan_tests": (vehicle_tests.orphan_tests, vehicle_tests.ORPHAN_TESTS_SQL),
    "vehicle_test_coverage": (vehicle_tests.vehicle_test_coverage, vehicle_tests.VEHICLE_TEST_COVERAGE_SQL),
    "vehicles_with_high_mileage_fail": (
        vehicle_tests.vehicles_with_high_mileage_fail, vehicle_tests.VEHICLES_WITH_HIGH_MILEAGE_FAIL_SQL),
    "tests_for_make_models": (vehicle_tests.tests_for_make_models, vehicle_tests.TESTS_FOR_MAKE_MODELS_SQL),
    "all_vehicle_ids": (vehicle_tests.all_vehicle_ids, vehicle_tests.ALL_VEHICLE_IDS_SQL),
    "vehicles_failed_and_passed": (
        vehicle_tests.vehicles_failed_and_passed, vehicle_tests.VEHICLES_FAILED_AND_PASSED_SQL),
    "vehicles_failed_never_passed": (
        vehicle_tests.vehicles_failed_never_passed, vehicle_tests.VEHICLES_FAILED_NEVER_PASSED_SQL),
    "unmatched_failures": (vehicle_tests.unmatched_failures, vehicle_tests.UNMATCHED_FAILURES_SQL),
    "latest_test_per_vehicle": (vehicle_tests.latest_test_per_vehicle, vehicle_tests.LATEST_TEST_PER_VEHICLE_SQL),
    "vehicle_latest_test_nested": (
        vehicle_tests.vehicle_latest_test_nested, vehicle_tests.VEHICLE_LATEST_TEST_NESTED_SQL),
    "vehicle_result_history": (vehicle_tests.vehicle_result_history, vehicle_tests.VEHICLE_RESULT_HISTORY_SQL),
    "parse_first_use_date": (vehicle_tests.parse_first_use_date, vehicle_tests.PARSE_FIRST_USE_DATE_SQL),
    "colour_fuel_grid": (vehicle_tests.colour_fuel_grid, vehicle_tests.COLOUR_FUEL_GRID_SQL),
    "distinct_make_model": (vehicle_tests.distinct_make_model, vehicle_tests.DISTINCT_MAKE_MODEL_SQL),
    "vehicle_attributes_unpivot": (
        vehicle_tests.vehicle_attributes_unpivot, vehicle_tests.VEHICLE_ATTRIBUTES_UNPIVOT_SQL),
    "next_test_due": (vehicle_tests.next_test_due, vehicle_tests.NEXT_TEST_DUE_SQL),
    "mileage_between_tests": (histories.mileage_between_tests, histories.MILEAGE_BETWEEN_TESTS_SQL),
    "odometer_rollback": (histories.odometer_rollback, histories.ODOMETER_ROLLBACK_SQL),
    "test_episodes": (histories.test_episodes, histories.TEST_EPISODES_SQL),
    "retest_after_failure_asof": (histories.retest_after_failure_asof, histories.RETEST_AFTER_FAILURE_ASOF_SQL),
    "retest_chain_resolution": (histories.retest_chain_resolution, histories.RETEST_CHAIN_RESOLUTION_SQL),
    "staff_by_department": (staff.staff_by_department, staff.STAFF_BY_DEPARTMENT_SQL),
    "tests_of_deleted_vehicles": (register.tests_of_deleted_vehicles, register.TESTS_OF_DELETED_VEHICLES_SQL),
    "create_table_from_query": (warehouse_jobs.create_table_from_query, warehouse_jobs.CREATE_TABLE_FROM_QUERY_SQL),
    "normalize_colour_update": (warehouse_jobs.normalize_colour_update, warehouse_jobs.NORMALIZE_COLOUR_UPDATE_SQL),
    "write_tests_by_month": (warehouse_jobs.write_tests_by_month, warehouse_jobs.WRITE_TESTS_BY_MONTH_SQL),
    "tests_routed_by_area": (warehouse_jobs.tests_routed_by_area, warehouse_jobs.TESTS_ROUTED_BY_AREA_SQL),
    "apply_vehicle_updates": (register.apply_vehicle_updates, register.APPLY_VEHICLE_UPDATES_SQL),
    "vehicles_as_of": (register.vehicles_as_of, register.VEHICLES_AS_OF_SQL),
    "current_passes_by_colour": (register.current_passes_by_colour, register.CURRENT_PASSES_BY_COLOUR_SQL),
    "register_changes_diff": (register.register_changes_diff, register.REGISTER_CHANGES_DIFF_SQL),
    "make_spelling_variants": (vehicle_tests.make_spelling_variants, vehicle_tests.MAKE_SPELLING_VARIANTS_SQL),
    "annual_mileage": (vehicle_tests.annual_mileage, vehicle_tests.ANNUAL_MILEAGE_SQL),
    "first_time_pass_rate_by_make_age": (
        vehicle_tests.first_time_pass_rate_by_make_age, vehicle_tests.FIRST_TIME_PASS_RATE_BY_MAKE_AGE_SQL),
    "load_warehouse": (warehouse_jobs.load_warehouse, warehouse_jobs.WAREHOUSE_COUNTS_SQL),
    "parquet_check": (warehouse_jobs.parquet_check, warehouse_jobs.PARQUET_CHECK_SQL),
    "qualified_table_read": (warehouse_jobs.qualified_table_read, warehouse_jobs.STORED_TESTS_SQL),
    "custom_sink_write": (warehouse_jobs.custom_sink_write, warehouse_jobs.STORED_TESTS_SQL),
    "feed_custom_source": (warehouse_jobs.feed_custom_source, warehouse_jobs.FEED_LINES_SQL),
    "declared_schema_read": (warehouse_jobs.declared_schema_read, warehouse_jobs.DECLARED_VEHICLES_SQL),
    "register_cogroup_merge": (register.register_cogroup_merge, register.REGISTER_COGROUP_MERGE_SQL),
    "vehicle_history_versions": (register.vehicle_history_versions, register.VEHICLE_HISTORY_VERSIONS_SQL),
    "staff_reporting_depth": (staff.staff_reporting_depth, staff.STAFF_REPORTING_DEPTH_SQL),
    "staff_headcount_rollup": (staff.staff_headcount_rollup, staff.STAFF_HEADCOUNT_ROLLUP_SQL),
    "tests_bucketed_by_vehicle": (warehouse_jobs.tests_bucketed_by_vehicle, warehouse_jobs.TESTS_BUCKETED_BY_VEHICLE_SQL),
    "drop_tables": (warehouse_jobs.drop_tables, warehouse_jobs.DROP_TABLES_SQL),
    "table_report": (warehouse_jobs.table_report, warehouse_jobs.TABLE_REPORT_SQL),
    "warehouse_report": (warehouse_jobs.warehouse_report, warehouse_jobs.WAREHOUSE_REPORT_SQL),
    "column_null_profile": (warehouse_jobs.column_null_profile, warehouse_jobs.COLUMN_NULL_PROFILE_SQL),
    "join_strategy_passes_by_colour": (
        flagship.join_strategy_passes_by_colour, flagship.JOIN_STRATEGY_PASSES_BY_COLOUR_SQL),
    "query_with_aliases": (flagship.query_with_aliases, flagship.PASSES_BY_COLOUR_SQL),
    "saved_query_run": (flagship.saved_query_run, flagship.PASSES_BY_COLOUR_SQL),
    "result_history_measures": (vehicle_tests.result_history_measures, vehicle_tests.RESULT_HISTORY_MEASURES_SQL),
    "area_retest_rate": (histories.area_retest_rate, histories.AREA_RETEST_RATE_SQL),
    "ingest_test_feed": (feed.ingest_test_feed, feed.INGEST_TEST_FEED_SQL),
    "test_feed_quarantine": (feed.test_feed_quarantine, feed.TEST_FEED_QUARANTINE_SQL),
    "feed_file_profile": (feed.feed_file_profile, feed.FEED_FILE_PROFILE_SQL),
    "feed_repeated_lines": (feed.feed_repeated_lines, feed.FEED_REPEATED_LINES_SQL),
    "feed_resent_conflicts": (feed.feed_resent_conflicts, feed.FEED_RESENT_CONFLICTS_SQL),
    "upsert_tests_from_feed": (feed.upsert_tests_from_feed, feed.UPSERT_TESTS_FROM_FEED_SQL),
    "append_feed_files": (feed.append_feed_files, feed.APPEND_FEED_FILES_SQL),
}


@pytest.fixture(scope="module")
def duck(mid_dir):
    return duck_for(mid_dir, WAREHOUSE_TABLES)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(name, spark, mid_dir, duck):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, mid_dir), duck, sql)
