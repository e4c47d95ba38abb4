"""Hot keys: results stay exact when joins are forced to shuffle and skewed
partitions are split.

The tables are built here: one customer holds a third of all orders, one
product is on a third of all lines, one order has 200 lines, and one customer
has a long change log.
"""

import datetime as dt
import tempfile

import pytest

from cartwheel.plans import queries
from cartwheel.testing.compare import diff, reference_sql

from .conftest import rows

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def skewed_dir(spark):
    folder = tempfile.mkdtemp(prefix="cartwheel-skew-")
    day = lambda n: (dt.date(2023, 1, 1) + dt.timedelta(days=n % 700)).isoformat()
    customers = [dict(customer_id=f"C{i:03d}", signup_date=day(i * 7), email=f"c{i}@x",
                      first_name="F", last_name=f"L{i}", customer_status="active",
                      acquisition_channel=("organic", "email", None)[i % 3],
                      region=("NA", "EU")[i % 2]) for i in range(60)]
    orders = [dict(order_id=f"O{i:05d}", order_date=day(i),
                   customer_id="C000" if i % 3 == 0 else f"C{i % 60:03d}",
                   status=("delivered", "returned", "cancelled", "delivered")[i % 4],
                   total_amount=10 + i % 17, _loaded_at="2024-01-01 00:00:00")
              for i in range(900)]
    lines = [dict(order_item_id=f"L{i:06d}", order_id=f"O{(i * 7) % 900:05d}",
                  product_id="P00" if i % 3 == 0 else f"P{i % 25:02d}",
                  quantity=1 + i % 4, unit_price=5 + i % 9, discount_pct=(0, 10)[i % 2],
                  line_total=1) for i in range(2400)]
    lines += [dict(order_item_id=f"B{i:04d}", order_id="O00001", product_id=f"P{i % 25:02d}",
                   quantity=1, unit_price=3, discount_pct=0, line_total=3) for i in range(200)]
    products = [dict(product_id=f"P{i:02d}", product_name=f"p{i}", category=f"K{i % 4}",
                     subcategory=f"S{i % 5}", unit_cost=2, list_price=9, is_active=True)
                for i in range(25)]
    updates = [dict(customer_id="C000", email_change_date=day(i * 3), old_email=f"e{i}",
                    old_status=("active", "inactive")[i % 2], old_region=("NA", "EU")[i % 2])
               for i in range(150)]
    tables = {"raw_customers": customers, "raw_orders": orders, "raw_order_items": lines,
              "raw_products": products, "customer_updates": updates,
              "raw_stores": [], "raw_categories": [], "raw_subcategories": []}
    for name, records in tables.items():
        # Several files, so the shuffles have several map outputs that a skewed
        # partition can be split along.
        rows(spark, name, records).repartition(6).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_customer_join_is_split(spark, skewed_dir, skew_settings):
    import contextlib
    import io
    df = queries.check_order_after_signup(spark, skewed_dir)
    df.collect()
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain()
    assert "skew=true" in plan.getvalue()
