"""KPIs at other grains, declared metrics, test selection, freshness and key profiles."""

import datetime as dt

import pytest

from cartwheel.operators import kpis
from cartwheel.operators.quality import (WAREHOUSE_TESTS, check_accepted_values, check_relationships,
                                         check_unique, quality_report, select_tests)
from cartwheel.operators.sources_audit import freshness, key_profile

from .conftest import rows


def _orders(spark):
    return rows(spark, "raw_orders", [
        dict(order_id="1", order_date="2024-01-01", customer_id="A", status="delivered",
             total_amount=10, store_id="S1", shipping_method="express", discount_amount=1),
        dict(order_id="2", order_date="2024-01-03", customer_id="A", status="returned",
             total_amount=20, store_id=None),
        dict(order_id="3", order_date="2024-02-10", customer_id="B", status="cancelled",
             total_amount=40, store_id="S1"),
        dict(order_id="4", order_date="2024-02-11", customer_id="B", status=" returned",
             total_amount=None, store_id="S1"),
    ])


def test_kpis_at_any_grain(spark):
    sold = _orders(spark).filter("status IS NOT NULL AND status <> 'cancelled'")
    by_customer = {r.customer_id: r.repeat_customer_rate
                   for r in kpis.kpi("repeat_customer_rate", sold, ["customer_id"]).collect()}
    assert by_customer == {"A": 100.0, "B": 0.0}
    overall = kpis.kpi("return_rate", sold).first().return_rate
    assert overall == pytest.approx(100.0 / 3)
    assert kpis.kpi("express_shipping_pct", sold).first().express_shipping_pct == pytest.approx(
        100.0 / 3)
    assert [k.name for k in kpis.CATALOG][:3] == ["total_revenue", "total_orders",
                                                  "average_order_value"]
    assert kpis.kpi_catalog(spark).count() == 15
    with pytest.raises(ValueError, match="unknown KPI"):
        kpis.kpi("net_promoter_score", sold)


def test_test_selection_by_tag_and_model():
    assert {t.name for t in select_tests(tag="scd2")} == {"check_scd2_no_overlaps",
                                                          "check_scd2_one_current"}
    assert {t.name for t in select_tests(model="dim_customer_scd1")} == {
        "check_customer_status", "check_orphan_orders", "check_order_after_signup"}
    assert len(select_tests()) == len(WAREHOUSE_TESTS) == 10
    assert sum(t.critical for t in WAREHOUSE_TESTS) == 6


def test_quality_report_counts(spark):
    orders = _orders(spark).filter("status IS NOT NULL AND status <> 'cancelled'")
    bad = orders.withColumn("total_amount", orders.total_amount * -1)
    report = quality_report({"fact_orders": bad}, select_tests(tag="kpi_sanity")[:1]).first()
    assert (report.check_name, report.violations, report.status, report.is_critical) == (
        "check_revenue_non_negative", 2, "fail", True)


def test_generic_checks(spark):
    orders = _orders(spark)
    assert check_unique(orders.unionByName(orders), "order_id").count() == 4
    bad = {r.bad_value: r.rows for r in check_accepted_values(
        orders, "status", ("delivered", "returned", "cancelled")).collect()}
    assert bad == {" returned": 1}
    customers = rows(spark, "raw_customers", [dict(customer_id="A", signup_date="2020-01-01")])
    assert [r.order_id for r in check_relationships(orders, "customer_id", customers,
                                                    "customer_id").collect()] == ["3", "4"]


@pytest.mark.parametrize("loaded,status", [
    ("2025-12-31 12:00:00", "pass"), ("2025-12-31 11:59:59", "warn"),
    ("2025-12-31 00:00:00", "warn"), ("2025-12-30 23:59:59", "error"),
    ("2026-01-02 00:00:00", "pass")])
def test_freshness_classes(spark, loaded, status):
    orders = rows(spark, "raw_orders", [dict(order_id="1", order_date="2024-01-01",
                                             customer_id="A", _loaded_at=loaded)])
    r = freshness("raw_orders", orders, dt.datetime(2026, 1, 1)).first()
    assert r.status == status
    expected = (dt.datetime(2026, 1, 1) - dt.datetime.fromisoformat(loaded)).total_seconds() / 3600
    assert r.age_hours == pytest.approx(expected)


def test_freshness_of_an_empty_source_is_an_error(spark):
    empty = rows(spark, "raw_orders", [])
    r = freshness("raw_orders", empty, dt.datetime(2026, 1, 1)).first()
    assert (r.max_loaded_at, r.age_hours, r.status) == (None, None, "error")


def test_key_profile(spark):
    orders = _orders(spark)
    doubled = orders.unionByName(orders.filter("order_id = '1'"))
    r = key_profile("raw_orders", doubled, "order_id").first()
    assert (r.row_count, r.null_key_rows, r.repeated_key_rows) == (5, 0, 2)
    r = key_profile("customer_updates", doubled, None).first()
    assert (r.row_count, r.repeated_key_rows) == (5, 0)


def test_critical_is_a_second_tag_and_an_unknown_tag_gives_an_empty_report(spark):
    assert {t.name for t in select_tests(tag="critical")} == {t.name for t in WAREHOUSE_TESTS if t.critical}
    report = quality_report({}, select_tests(tag="no such tag"))
    assert report.count() == 0 and "status" in report.columns


def test_subcategories_with_unknown_categories(spark, tmp_path):
    from cartwheel.plans import queries
    rows(spark, "raw_categories", [dict(category_id="c1", category_name="One")]).write.parquet(
        f"{tmp_path}/raw_categories.parquet")
    rows(spark, "raw_subcategories", [
        dict(subcategory_id="s1", subcategory_name="a", category_id="c1"),
        dict(subcategory_id="s2", subcategory_name="b", category_id="C1"),
        dict(subcategory_id="s3", subcategory_name="c")]).write.parquet(f"{tmp_path}/raw_subcategories.parquet")
    found = queries.check_subcategory_category(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("s2", "C1")]
