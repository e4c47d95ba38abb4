"""Tier history, restated revenue, product rankings and tested releases over hand-made rows."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from cartwheel.operators.analyses import customer_tier_history, revenue_restatement_monthly, sku_rationalization
from cartwheel.operators.sources_audit import row_counts
from cartwheel.plans import warehouse
from cartwheel.sources import SOURCE_NAMES, TableStore

from .conftest import rows


def day(text):
    return dt.date.fromisoformat(text)


def test_tiers_begin_on_the_day_that_reaches_them(spark):
    def order(customer, date, status="delivered"):
        return dict(order_id="o", customer_id=customer, order_date=date, status=status)

    orders = rows(spark, "raw_orders", [
        order("A", "2024-01-01"), order("A", "2024-01-01"), order("A", "2024-02-01", "cancelled"), order("A", "2024-02-02", None),
        order("A", "2024-03-01"), *[order("A", "2024-04-01")] * 3,
        *[order("B", "2024-05-01")] * 6,  # two tiers are passed over on one day
        order("unknown", "2024-01-01")])
    customers = rows(spark, "raw_customers", [dict(customer_id=c, signup_date="2024-01-01") for c in "ABC"])
    found = sorted(map(tuple, customer_tier_history(customers, orders).collect()))
    assert found == sorted([
        ("A", "Low Value", day("2024-01-01"), day("2024-03-01"), False, 2),
        ("A", "Medium Value", day("2024-03-01"), day("2024-04-01"), False, 3),
        ("A", "High Value", day("2024-04-01"), None, True, 6),
        ("B", "High Value", day("2024-05-01"), None, True, 6)])


def test_restated_revenue_tells_late_orders_from_changed_ones(spark):
    def version(order, loaded, date="2024-01-20", status="delivered", total=10):
        return dict(order_id=order, _loaded_at=dt.datetime.fromisoformat(loaded), customer_id="c",
                    order_date=date, status=status, total_amount=total)

    orders = rows(spark, "raw_orders", [
        version("kept", "2024-01-20"), version("kept", "2024-01-20"),
        version("cancelled later", "2024-01-21", total=5), version("cancelled later", "2024-02-03", status="cancelled"),
        version("late", "2024-02-01", total=7),  # loaded at the very moment January closes
        version("corrected before", "2024-01-22", total=1), version("corrected before", "2024-01-31 23:59:59", total=2),
        version("moved", "2024-01-25", total=100), version("moved", "2024-02-10", date="2024-02-09", total=100),
        version("no amount", "2024-03-05", date="2024-03-05", total=None)])
    found = {r.order_month: tuple(r)[1:] for r in revenue_restatement_monthly(orders).collect()}
    amount = Decimal
    assert found == {
        day("2024-01-01"): (4, amount(117), 3, amount(19), amount(-98), 1),
        day("2024-02-01"): (1, amount(100), 1, amount(100), amount(0), 0),
        day("2024-03-01"): (1, amount(0), 1, amount(0), amount(0), 0)}


@pytest.mark.parametrize("slices", [1, 7])
def test_products_rank_by_revenue_across_slices(spark, slices):
    products = rows(spark, "raw_products", [
        *[dict(product_id=f"P{i}", product_name="p", category="A", unit_cost=1, list_price=1, is_active=True) for i in range(9)],
        dict(product_id="gone", product_name="p", category="A", list_price=1, is_active=False),
        dict(product_id="none", product_name="p", list_price=1, is_active=True)])
    line = dict(order_id="O", quantity=2, discount_pct=0)
    lines = rows(spark, "raw_order_items", [
        *[dict(line, order_item_id=str(i), product_id=f"P{i}", unit_price=max(0, 5 - i // 2)) for i in range(8)],
        dict(line, order_item_id="x", product_id="gone", unit_price=99)])
    orders = rows(spark, "raw_orders", [dict(order_id="O", order_date="2024-01-01", customer_id="c", status="delivered")])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(slices == 1).lower())
    try:
        found = {r.product_id: r for r in sku_rationalization(products, lines, orders).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [found[f"P{i}"].revenue_rank for i in range(9)] == list(range(1, 10))
    sold = [10, 10, 8, 8, 6, 6, 4, 4, 0]
    assert [found[f"P{i}"].cumulative_share for i in range(9)] == pytest.approx([sum(sold[:i + 1]) / 56 for i in range(9)])
    assert found["P8"][3:7] == (Decimal(0), 0, None, None)
    assert found["P0"][3:7] == (Decimal(10), 2, Decimal(8), day("2024-01-01"))
    assert (found["none"].revenue_rank, found["none"].cumulative_share) == (1, None)
    assert set(found) == {*(f"P{i}" for i in range(9)), "none"}


def raw_shop(spark, quantities):
    """One sold order with a line per quantity; the tables it doesn't need are empty."""
    made = {name: rows(spark, name, []) for name in SOURCE_NAMES}
    made["raw_products"] = rows(spark, "raw_products", [dict(product_id="P", product_name="p", unit_cost=1, list_price=3)])
    made["raw_orders"] = rows(spark, "raw_orders", [
        dict(order_id="O", order_date="2024-01-01", customer_id="C", status="delivered", total_amount=3)])
    made["raw_order_items"] = rows(spark, "raw_order_items", [
        dict(order_item_id=str(n), order_id="O", product_id="P", quantity=quantity, unit_price=3, discount_pct=0)
        for n, quantity in enumerate(quantities)])
    made["raw_customers"] = rows(spark, "raw_customers", [dict(customer_id="C", signup_date="2023-01-01")])
    return made


def test_only_models_that_pass_are_released(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="cartwheel-test-"))
    first = {r.model_name: r for r in warehouse.tested_release(store, raw_shop(spark, [1, 1])).collect()}
    assert len(first) == 10 and all(r.released and r.rows_before is None and r.rows_after == r.rows_built for r in first.values())
    old = {name: store.read(name).collect() for name in ("fact_orders", "fact_order_items")}

    broken = raw_shop(spark, [0])  # a line without quantity: neither fact is released
    broken["raw_customers"] = broken["raw_customers"].union(rows(spark, "raw_customers", [
        dict(customer_id="D", signup_date="2023-01-01")]))
    second = {r.model_name: r for r in warehouse.tested_release(store, broken).collect()}
    assert {n for n, r in second.items() if not r.released} == {"fact_orders", "fact_order_items"}
    assert second["fact_orders"].violations == second["fact_order_items"].violations == 1
    assert tuple(second["fact_order_items"])[3:] == (2, 1, 2)
    assert tuple(second["dim_customer_scd1"])[3:] == (1, 2, 2)
    assert {name: store.read(name).collect() for name in old} == old
    assert store.read("candidate_fact_order_items").first().quantity == 0


def test_a_release_counts_old_and_new_versions_once(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(warehouse, "row_counts", lambda tables: counted.append(len(tables)) or row_counts(tables))
    store = TableStore(spark, tempfile.mkdtemp(prefix="cartwheel-test-"))
    store.write("dim_store", spark.range(3))
    found = {r.model_name: tuple(r)[3:] for r in warehouse.tested_release(store, raw_shop(spark, [1])).collect()}
    assert counted == [1, 10]
    assert found["dim_store"] == (3, 0, 0) and found["fact_orders"] == (None, 1, 1)
    assert {name: store.read(name).count() for name in found} == {name: after for name, (_, _, after) in found.items()}


def test_a_failed_release_leaves_all_published_tables(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="cartwheel-test-"))
    for name, n in (("a", 1), ("b", 2), ("new_a", 3)):
        store.write(name, spark.range(n))
    with pytest.raises(Exception):
        store.replace_by({"a": "new_a", "b": "missing"})
    assert [store.read(name).count() for name in ("a", "b", "new_a")] == [1, 2, 3]
    store.replace_by({"a": "new_a"})
    assert store.read("a").count() == 3 and not store.exists("new_a")
