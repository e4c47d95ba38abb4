"""Reports over a few hand-made rows, with the rows they must give."""

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.operators import analyses, kpis
from cartwheel.operators.quality import column_tests
from cartwheel.operators.reconciliation import column_profile
from cartwheel.plans import queries, warehouse

from .conftest import rows


def write(spark, folder, **tables):
    for name, records in tables.items():
        rows(spark, name, records).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def shop(spark, folder):
    """Two categories, one order of known products and one line of an unknown product."""
    line = dict(order_id="O1", quantity=1, discount_pct=0)
    return write(
        spark, folder,
        raw_customers=[dict(customer_id="L", signup_date="2025-01-01", customer_status="active")],
        raw_products=[dict(product_id="P1", product_name="a", category="A", subcategory="s", list_price=5, is_active=True),
                      dict(product_id="P2", product_name="b", category="B", subcategory="t", list_price=9, is_active=True),
                      dict(product_id="P3", product_name="c", list_price=1, is_active=True)],
        raw_subcategories=[dict(subcategory_id="S1", subcategory_name="s", category_id="C1"),
                           dict(subcategory_id="S2", subcategory_name="t", category_id="C9")],
        raw_categories=[dict(category_id="C1", category_name="A")],
        raw_orders=[dict(order_id="O1", order_date="2025-12-01", customer_id="K", status="delivered", total_amount=114)],
        raw_order_items=[dict(line, order_item_id="1", product_id="P1", unit_price=5),
                         dict(line, order_item_id="2", product_id="P2", unit_price=9),
                         dict(line, order_item_id="3", product_id="P9", unit_price=100)])


def test_revenue_per_sku_leaves_out_unknown_products(spark, tmp_path):
    found = queries.revenue_per_sku(spark, shop(spark, tmp_path)).collect()
    assert {r.category: (r.revenue, r.active_products) for r in found} == {
        "A": (Decimal(5), 1), "B": (Decimal(9), 1), None: (Decimal(0), 1)}


def test_revenue_by_category_starts_with_the_highest(spark, tmp_path):
    found = [r.revenue for r in queries.revenue_by_category(spark, shop(spark, tmp_path)).collect()]
    assert found == sorted(found, reverse=True) and len(found) >= 2


def test_unknown_category_of_a_subcategory_gives_no_category_id(spark, tmp_path):
    found = queries.int_product_snowflake(spark, shop(spark, tmp_path)).collect()
    assert {r.product_id: (r.subcategory_id, r.category_id, r.category_name) for r in found} == {
        "P1": ("S1", "C1", "A"), "P2": ("S2", None, None), "P3": (None, None, None)}


def test_column_profile_compares_by_value(spark):
    df = spark.createDataFrame([(9, "b", True, Decimal("10.50")), (10, "", False, Decimal("9.00")),
                                (10, None, None, None)], "n int, t string, f boolean, d decimal(5,2)")
    found = {r.column_name: tuple(r)[2:] for r in column_profile("x", df).collect()}
    assert found == {"n": (3, 0, 2, "9", "10"), "t": (3, 1, 2, "", "b"), "f": (3, 1, 2, "false", "true"),
                     "d": (3, 1, 2, "9.00", "10.50")}


def test_column_profile_of_repeated_missing_and_no_rows(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, None), ("A ", None)], "t string, n int")
    found = {r.column_name: tuple(r)[2:] for r in column_profile("x", df).collect()}
    assert found == {"t": (4, 1, 2, "A ", "a"), "n": (4, 4, 0, None, None)}
    assert {tuple(r)[1:] for r in column_profile("x", df.limit(0)).collect()} == {("t", 0, 0, 0, None, None), ("n", 0, 0, 0, None, None)}


def test_column_tests_count_repeats_missing_values_and_orphans(spark):
    subcategories = spark.createDataFrame([("S1", "C1"), ("S1", "C9"), ("S1", None), (None, "C1")],
                                          "subcategory_id string, category_id string")
    categories = spark.createDataFrame([("C1",)], "category_id string")
    found = column_tests({"stg_subcategories": subcategories, "stg_categories": categories}).collect()
    assert {(r.model_name[4:], r.column_name, r.test_name): (r.failures, r.status) for r in found} == {
        ("subcategories", "subcategory_id", "unique"): (1, "fail"),
        ("subcategories", "subcategory_id", "not_null"): (1, "fail"),
        ("subcategories", "category_id", "not_null"): (1, "fail"),
        ("subcategories", "category_id", "relationships"): (1, "fail"),
        ("categories", "category_id", "unique"): (0, "pass"), ("categories", "category_id", "not_null"): (0, "pass")}


def test_every_model_has_its_column_tests(spark, data_dir):
    found = queries.model_column_tests(spark, f"{data_dir}/sf0.001")
    assert found.count() == found.select("model_name", "column_name", "test_name").distinct().count() == 40


def test_unknown_models_are_refused_and_layers_known():
    assert warehouse.select_models(["facts", "dim_store"]) == ["dim_store", "fact_orders", "fact_order_items"]
    with pytest.raises(ValueError):
        warehouse.select_models(["fact_order"])


def test_customers_count_at_month_ends_through_their_version_in_force(spark):
    history = spark.createDataFrame(
        [("a", "x", "2023-01-31", "2023-02-28 00:00:00"), ("b", "x", "2023-02-28", None), ("a", "y", "2023-03-02", None)],
        "status string, region string, valid_from string, valid_to string").selectExpr(
        "status", "region", "CAST(valid_from AS date) valid_from", "CAST(valid_to AS timestamp_ntz) valid_to")
    found = analyses.customer_base_monthly(history, dt.date(2023, 1, 1), dt.date(2023, 3, 31)).collect()
    assert {(r.month_end.month, r.status, r.region, r.customers) for r in found} == {
        (1, "a", "x", 1), (2, "b", "x", 1), (3, "b", "x", 1), (3, "a", "y", 1)}


def test_kpi_cards_label_every_value(spark):
    scores = spark.createDataFrame([("total_revenue", 12.5), ("not in the catalogue", 1.0)],
                                   "kpi_name string, value double")
    found = {r.kpi_name: r for r in kpis.kpi_cards(scores, kpis.kpi_catalog(spark)).collect()}
    assert found["total_revenue"].value == 12.5 and found["total_revenue"].kpi_display_name
    assert found["not in the catalogue"].kpi_display_name is None
