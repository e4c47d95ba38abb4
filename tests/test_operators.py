"""Operators on small tables built here, including NULLs, repeats and orphans."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.functions import date_key
from cartwheel.operators import analyses, staging
from cartwheel.operators.dimensions import dim_date, dim_customer_scd1
from cartwheel.operators.facts import fact_orders, int_order_items_enriched, line_fact
from cartwheel.operators.history import as_of_join, customer_history, dim_customer_scd2
from cartwheel.operators.quality import check_scd2_no_overlaps, check_scd2_one_current

from .conftest import rows


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_margin_fraction_and_zero_price(spark):
    products = rows(spark, "raw_products", [
        dict(product_id="A", product_name="a", unit_cost=45, list_price="89.99", is_active=True),
        dict(product_id="B", product_name="b", unit_cost=5, list_price=0, is_active=None),
    ])
    staged = by_key(staging.stg_products(products), "product_id")
    assert staged["A"].margin_pct == Decimal("0.4999")
    assert staged["B"].margin_pct is None
    assert staged["B"].product_status == "Discontinued"


def test_null_inputs_give_false_flags_and_null_name(spark):
    orders = rows(spark, "raw_orders", [
        dict(order_id="O1", order_date="2024-01-05", customer_id="C1", status=None),
        dict(order_id="O2", order_date="2024-01-05", customer_id="C1", status="Delivered",
             shipping_method="Express"),
    ])
    staged = by_key(staging.stg_orders(orders), "order_id")
    for r in staged.values():
        assert r.is_completed is False and r.is_express_shipping is False
        assert r.has_discount is False
    assert [r.order_id for r in fact_orders(staging.stg_orders(orders)).collect()] == ["O2"]
    customers = rows(spark, "raw_customers", [dict(customer_id="C1", first_name="Ann",
                                                   last_name=None, signup_date="2023-01-01",
                                                   acquisition_channel="affiliate")])
    c = staging.stg_customers(customers).first()
    assert c.full_name is None and c.is_active is False and c.acquisition_type == "other"


def test_orphan_lines(spark):
    lines = rows(spark, "raw_order_items", [
        dict(order_item_id="L1", order_id="NOPE", product_id="P1", quantity=1, unit_price=1,
             discount_pct=0),
        dict(order_item_id="L2", order_id="O1", product_id="P404", quantity=1, unit_price=1,
             discount_pct=0),
    ])
    orders = rows(spark, "raw_orders", [dict(order_id="O1", order_date="2024-01-01",
                                             customer_id="C1", status="returned")])
    products = rows(spark, "raw_products", [dict(product_id="P1", product_name="p",
                                                 unit_cost=1, list_price=2)])
    enriched = by_key(int_order_items_enriched(lines, orders, products), "order_item_id")
    assert set(enriched) == {"L1", "L2"}
    assert enriched["L1"].order_date is None and enriched["L1"].is_completed is False
    fact = line_fact(lines, orders, products).collect()
    assert [r.order_item_id for r in fact] == ["L2"] and fact[0].profit is None


def test_calendar_and_date_key(spark):
    cal = by_key(dim_date(spark, dt.date(2023, 1, 1), dt.date(2023, 1, 31)), "date")
    first = cal[dt.date(2023, 1, 1)]
    assert (first.week_of_year, first.day_of_week, first.day_name, first.is_weekend) == (
        52, 1, "SUN", True)
    assert first.month_name == "January" and first.fiscal_quarter == "Q1"
    assert len(cal) == 31
    key = spark.range(1).select(date_key(F.lit(dt.date(2023, 1, 18))).alias("k")).first().k
    assert key == "e818cae790c7a81f0459965377c2c95c"


def _history_inputs(spark):
    customers = rows(spark, "raw_customers", [dict(
        customer_id="C1", signup_date="2024-01-10", email="new@x", customer_status="churned",
        region="EU")])
    updates = rows(spark, "customer_updates", [
        dict(customer_id="C1", email_change_date="2024-03-01", old_email="old@x",
             new_email="new@x", old_status="active", new_status="churned",
             old_region="NA", new_region="EU"),
        dict(customer_id="C1", email_change_date="2024-03-01", old_email="old@x",
             new_email="new@x", old_status="active", new_status="churned",
             old_region="NA", new_region="EU"),
        dict(customer_id="GHOST", email_change_date="2024-03-01"),
    ])
    return customers, updates


def test_documented_history_and_as_of(spark):
    customers, updates = _history_inputs(spark)
    history = customer_history(customers, updates)
    versions = sorted(history.collect(), key=lambda r: r.valid_from)
    assert [(v.valid_from, v.valid_to, v.status, v.is_current) for v in versions] == [
        (dt.date(2024, 1, 10), dt.datetime(2024, 3, 1), "active", False),
        (dt.date(2024, 3, 1), None, "churned", True)]
    orders = rows(spark, "raw_orders", [
        dict(order_id=o, order_date=d, customer_id="C1", status="delivered")
        for o, d in (("before_signup", "2024-01-01"), ("day_before", "2024-02-29"),
                     ("on_change", "2024-03-01"))])
    documented = by_key(as_of_join(orders, history, "customer_id", "order_date", ["status"]),
                        "order_id")
    assert set(documented) == {"day_before", "on_change"}
    assert documented["day_before"].status == "active"
    assert documented["on_change"].status == "churned"
    coded = by_key(as_of_join(orders, dim_customer_scd2(customers, updates), "customer_id",
                              "order_date", ["status"]), "order_id")
    assert {k: r.status for k, r in coded.items()} == {"day_before": "churned",
                                                       "on_change": "churned"}


def test_scd2_checks_strict_and_loose(spark):
    dim = spark.createDataFrame(
        [("k1", "A", dt.date(2024, 1, 1), None, True), ("k2", "A", dt.date(2024, 2, 1), None, True),
         ("k3", "B", dt.date(2024, 1, 1), dt.datetime(2024, 2, 1), False)],
        "customer_key string, customer_id string, valid_from date, valid_to timestamp_ntz, "
        "is_current boolean")
    assert check_scd2_no_overlaps(dim).count() == 0
    assert check_scd2_no_overlaps(dim, strict=True).count() == 2
    assert [r.customer_id for r in check_scd2_one_current(dim).collect()] == ["A"]
    assert {r.customer_id for r in check_scd2_one_current(dim, strict=True).collect()} == {
        "A", "B"}


def test_coded_scd2_keeps_repeats_and_unknown_customers(spark):
    customers, updates = _history_inputs(spark)
    dim = dim_customer_scd2(customers, updates)
    assert dim.count() == 4
    assert dim.filter("version_type = 'historical'").select("customer_key").distinct().count() == 2


def test_scd1_stamp(spark):
    customers, _ = _history_inputs(spark)
    row = dim_customer_scd1(customers, dt.datetime(2026, 1, 1)).first()
    assert row.updated_at == dt.datetime(2026, 1, 1) and row.status == "churned"


@pytest.mark.parametrize("large_order", [1, 2, 1000])
def test_product_pairs_against_brute_force(spark, large_order):
    # Two repeated lines of one product, an order row arriving twice, a NULL product.
    pairs = [("O1", "A"), ("O1", "A"), ("O1", "B"), ("O1", "C"), ("O2", "B"), ("O2", "C"),
             ("O2", None), ("O2", "C"), ("O1", "B")]
    lines = spark.createDataFrame(pairs, "order_id string, product_id string")
    got = {(r.product_a, r.product_b): r.pairs for r in analyses.product_pairs(lines, large_order).collect()}
    expected = {}
    for i, (o1, p1) in enumerate(pairs):
        for j, (o2, p2) in enumerate(pairs):
            if i != j and o1 == o2 and p1 is not None and p2 is not None and p1 < p2:
                expected[(p1, p2)] = expected.get((p1, p2), 0) + 1
    assert got == expected


def test_cohort_retention_small(spark):
    orders = rows(spark, "raw_orders", [
        dict(order_id="1", order_date="2024-01-05", customer_id="A", status="delivered"),
        dict(order_id="2", order_date="2024-03-05", customer_id="A", status="returned"),
        dict(order_id="3", order_date="2024-01-20", customer_id="B", status="delivered"),
        dict(order_id="4", order_date="2024-02-20", customer_id="B", status="cancelled"),
        dict(order_id="5", order_date="2024-02-01", customer_id="C", status=None),
    ])
    got = {(r.cohort_month, r.months_since): (r.active_customers, r.cohort_size, r.retention)
           for r in analyses.cohort_retention(orders).collect()}
    jan = dt.date(2024, 1, 1)
    assert got == {(jan, 0): (2, 2, 1.0), (jan, 2): (1, 2, 0.5)}
