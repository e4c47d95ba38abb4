"""KPIs, analyses and checks over one hand-made month of orders, with their expected results."""

import datetime as dt

import pytest

from cartwheel.plans import queries

from .test_expected_rows import write


@pytest.fixture(scope="module")
def month(spark, tmp_path_factory):
    """Four sold orders and a cancelled one; one customer and one product are unknown."""
    line = dict(discount_pct=0)
    return write(
        spark, tmp_path_factory.mktemp("month"),
        raw_customers=[dict(customer_id="A", first_name="Ann", last_name="Lee", signup_date="2024-02-02", customer_status="active"),
                       dict(customer_id="B", signup_date="2024-02-03", customer_status="vip")],
        raw_products=[dict(product_id="P1", product_name="a", category="X", unit_cost=4, list_price=10, is_active=True),
                      dict(product_id="P2", product_name="b", category="X", unit_cost=5, list_price=5, is_active=True),
                      dict(product_id="P3", product_name="c", category="Y", unit_cost=1, list_price=4, is_active=False)],
        raw_orders=[
            dict(order_id="O1", customer_id="A", order_date="2024-02-01", status="delivered", total_amount=100,
                 shipping_method="express", discount_amount=5),
            dict(order_id="O2", customer_id="A", order_date="2024-02-02", status="returned", total_amount=50, discount_amount=0),
            dict(order_id="O3", customer_id="B", order_date="2024-02-03", status="delivered", total_amount=30, discount_amount=0),
            dict(order_id="O4", customer_id="B", order_date="2024-02-03", status="cancelled", total_amount=999,
                 shipping_method="express", discount_amount=9),
            dict(order_id="O5", customer_id="Z", order_date="2024-02-04", status="pending", total_amount=-20)],
        raw_order_items=[
            dict(line, order_item_id="L1", order_id="O1", product_id="P1", quantity=2, unit_price=10),
            dict(order_item_id="L2", order_id="O1", product_id="P2", quantity=1, unit_price=5, discount_pct=20),
            dict(line, order_item_id="L3", order_id="O2", product_id="P1", quantity=0, unit_price=10),
            dict(line, order_item_id="L4", order_id="O4", product_id="P1", quantity=1, unit_price=10),
            dict(line, order_item_id="L5", order_id="O5", product_id="P9", quantity=1, unit_price=7)])


@pytest.mark.parametrize("name, expected", {
    "total_revenue": 160, "total_orders": 2, "average_order_value": 40, "total_customers": 2,
    "customer_lifetime_value": 160 / 3, "conversion_rate": 200 / 3, "return_rate": 25, "repeat_customer_rate": 100 / 3,
    "express_shipping_pct": 25, "discount_rate": 25, "total_profit": 11, "profit_margin": 1100 / 31,
    "avg_products_per_order": 4 / 3}.items())
def test_monthly_kpi(spark, month, name, expected):
    (found,) = getattr(queries, f"kpi_{name}")(spark, month).collect()
    assert (found.order_year, found.order_month) == (2024, 2)
    assert float(found[name]) == pytest.approx(expected)


def test_product_kpis(spark, month):
    assert {r[0]: float(r[1]) for r in queries.kpi_product_margin(spark, month).collect() if r[1] is not None} == {"X": 0.3}
    assert {r[0]: r[1] for r in queries.kpi_active_product_count(spark, month).collect() if r[1]} == {"X": 2}


@pytest.mark.parametrize("name, expected", {
    "check_revenue_non_negative": {"O5"}, "check_profit_validity": {"L2"}, "check_quantity_positive": {"L3"},
    "check_order_status": {"O5"}, "check_customer_status": {"B"}, "check_orphan_items": set(),
    "check_orphan_orders": {"O5"}, "check_order_after_signup": {"O1"}}.items())
def test_check_lists_violations(spark, month, name, expected):
    assert {r[0] for r in getattr(queries, name)(spark, month).collect()} == expected


def test_analyses(spark, month):
    def day(n):
        return dt.date(2024, 2, n)

    (units,) = queries.avg_units_per_order(spark, month).first()
    assert float(units) == pytest.approx(4 / 3)
    assert {r[0] for r in queries.revenue_drop_alert(spark, month).collect()} == {day(2), day(3), day(4)}
    assert {tuple(r) for r in queries.new_customers_daily(spark, month).collect()} == {(day(1), 1), (day(3), 1)}
    star = queries.star_revenue(spark, month).collect()
    assert [(r.category, r.region, float(r.revenue), r.orders) for r in star] == [("X", None, 24.0, 2)]
