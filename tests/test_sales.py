"""Sales reports, reference checks and failures by age against DuckDB, on ordinary tables."""

from __future__ import annotations

import pytest
from helpers import duck_for, plan_text

from kerbside.operators import distribute
from kerbside.plans import clean_register, sales, vehicle_ages, vehicle_tests

TABLES = ("vehicles", "vehicle_updates", "tests", "lineitem", "orders", "customer", "supplier", "part", "nation", "region")


def _exact(row):
    """What tells rows apart without sums that differ in their last digits."""
    return str([x for x in row if not isinstance(x, float)])


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (sales.order_pricing_summary, sales.ORDER_PRICING_SUMMARY_SQL),
        (sales.large_volume_orders, sales.LARGE_VOLUME_ORDERS_SQL),
        (sales.supplier_market_share, sales.SUPPLIER_MARKET_SHARE_SQL),
        (sales.warehouse_reference_check, sales.WAREHOUSE_REFERENCE_CHECK_SQL),
        (vehicle_tests.tests_per_vehicle_age_band, vehicle_tests.TESTS_PER_VEHICLE_AGE_BAND_SQL),
        (vehicle_tests.area_failures_vs_expected, vehicle_tests.AREA_FAILURES_VS_EXPECTED_SQL),
        (sales.customer_cohort_retention, sales.CUSTOMER_COHORT_RETENTION_SQL),
        (sales.parts_bought_together, sales.PARTS_BOUGHT_TOGETHER_SQL),
        (clean_register.publish_clean_register, clean_register.PUBLISH_CLEAN_REGISTER_SQL),
        (vehicle_ages.fleet_attrition_by_age, vehicle_ages.FLEET_ATTRITION_BY_AGE_SQL),
        (vehicle_ages.mileage_outliers_for_age, vehicle_ages.MILEAGE_OUTLIERS_FOR_AGE_SQL),
        (vehicle_ages.failure_factors, vehicle_ages.FAILURE_FACTORS_SQL),
    ],
)
def test_same_rows_as_duckdb(spark, small_dir, query, sql):
    found = map(tuple, query(spark, small_dir).collect())
    wanted = duck_for(small_dir, TABLES).execute(sql).fetchall()
    for got, want in zip(sorted(found, key=_exact), sorted(wanted, key=_exact), strict=True):
        assert got == tuple(pytest.approx(x) if isinstance(x, float) else x for x in want)


def test_items_are_paired_in_tasks_of_bounded_size(spark, small_dir, monkeypatch):
    monkeypatch.setattr(distribute, "TASK_ROWS", 100)
    tasks = -(-spark.read.parquet(f"{small_dir}/lineitem.parquet").filter("l_partkey IS NOT NULL").count() // 100)
    assert "hashpartitioning(order#" in (plan := plan_text(sales.parts_bought_together(spark, small_dir)))
    assert f", {tasks}), REPARTITION_BY_NUM" in plan
