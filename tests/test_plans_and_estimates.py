"""Physical plans stay on built-in operators; estimates stay within their bounds."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.facts import fact_order_items, fact_orders
from cartwheel.operators.reconciliation import column_profile
from cartwheel.operators.staging import stg_orders
from cartwheel.plans import queries, warehouse
from cartwheel.sources import SOURCE_NAMES, TableStore, read_source, read_sources
from cartwheel.sources.store import OPEN_FILES
from cartwheel.testing.compare import duckdb_rows, reference_sql

# Jobs that store tables or run streams are checked through their operators elsewhere.
SIDE_EFFECTS = ("dim_", "fact_", "rpt_", "warehouse_", "raw_source_", "stream_")
PLAIN_JOBS = sorted(n for n in reference_sql() if not n.startswith(SIDE_EFFECTS))
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF")


def physical_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_scans_are_pruned_and_filtered(spark, data_dir):
    plan = physical_plan(queries.kpi_total_revenue(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,cancelled))]" in plan
    assert "ReadSchema: struct<order_date:date,customer_id:string,status:string" not in plan
    assert "ReadSchema: struct<order_date:date,status:string,total_amount:decimal(12,2)>" in plan


def test_as_of_join_uses_keys_and_overlap_check_needs_no_join(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    plan = physical_plan(queries.order_customer_as_of(spark, base))
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
    assert "Join" not in physical_plan(queries.check_scd2_no_overlaps(spark, base))


def test_approx_daily_unique_customers_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.order_date: r.unique_customers
           for r in queries.approx_daily_unique_customers(spark, base).collect()}
    _, exact = duckdb_rows("""SELECT order_date, count(DISTINCT customer_id) FROM raw_orders
        WHERE status IS NOT NULL AND status <> 'cancelled' GROUP BY order_date""", base)
    assert len(got) == len(exact)
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_percentiles_are_actual_values_near_their_rank(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.month_start: r for r in queries.approx_order_value_percentiles(spark, base).collect()}
    _, totals = duckdb_rows("""SELECT CAST(date_trunc('month', order_date) AS DATE), total_amount
        FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'
        AND total_amount IS NOT NULL""", base)
    by_month = {}
    for month, amount in totals:
        by_month.setdefault(month, []).append(float(amount))
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            estimate = got[month][name]
            assert estimate in values
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_products_cover_every_clear_leader(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.product_id: r.lines for r in queries.approx_top_products(spark, base).collect()}
    _, exact = duckdb_rows("""SELECT product_id, count(*) AS n FROM raw_order_items
        WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY n DESC, product_id""", base)
    total = sum(n for _, n in exact)
    twentieth = exact[19][1]
    assert len(got) == 20
    for pid, n in exact:
        if n > twentieth + 0.001 * total:
            assert pid in got
        if pid in got:
            assert abs(got[pid] - n) <= 0.001 * total


def test_date_filter_reaches_the_orders_scan(spark, data_dir):
    plan = physical_plan(queries.revenue_by_category(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in plan


@pytest.mark.parametrize("name", ["kpis_by_calendar_level", "product_pairs", "star_revenue", "order_amount_reconciliation", "return_rate_by_category"])
def test_orders_are_told_apart_without_a_table_of_all_of_them(spark, data_dir, name):
    # Rows of an order meet in the join already; a hash table of orders would fill a task's memory.
    plan = physical_plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    keys = re.findall(r"\) HashAggregate.*\nInput.*\nKeys.*: \[(.*)\]", plan)
    assert "Window" in plan and not any("order_id" in k for k in keys)


def test_lines_are_brought_together_by_month_before_their_amounts_are_derived(spark, data_dir):
    lines, orders, products = (read_source(spark, f"{data_dir}/sf0.001", f"raw_{t}") for t in ("order_items", "orders", "products"))
    plan = physical_plan(fact_order_items(lines, orders, products, ["order_year", "order_month"]))
    moved = re.findall(r"\) Exchange\nInput.*: \[(.*)\]\nArguments: .*REBALANCE", plan)
    assert len(moved) == 1 and "order_month" in moved[0]
    assert not any(amount in moved[0] for amount in ("net_line_total", "cost_total", "profit"))


def test_line_fact_is_stored_by_year_without_moving_its_wide_rows(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    raw = read_sources(spark, base, *SOURCE_NAMES)
    fact = dict(warehouse.build_models(spark, raw, warehouse.DEFAULT_AS_OF))["fact_order_items"]
    assert "REBALANCE" not in physical_plan(fact)
    warehouse.full_refresh(spark, base, str(tmp_path), only=["fact_order_items"])
    store = TableStore(spark, str(tmp_path))
    assert store.partitioning("fact_order_items") == ["order_year"]
    assert store.read("fact_order_items").count() == fact.count()


def test_order_fact_is_written_by_the_tasks_that_read_the_orders(spark, data_dir, tmp_path):
    orders = stg_orders(read_source(spark, f"{data_dir}/sf0.001", "raw_orders"))
    store = TableStore(spark, str(tmp_path))
    warehouse.write_all(store, [("fact_orders", fact_orders(orders.repartition(3)))])
    stored = spark.table(store.table("fact_orders"))
    files = stored.groupBy("order_year").agg(F.countDistinct("_metadata.file_path").alias("files")).collect()
    assert files and all(r.files == 3 for r in files)  # one of each task: rows of a year were not brought together
    assert sorted(map(str, store.read("fact_orders").collect())) == sorted(map(str, fact_orders(orders).collect()))


def test_tasks_write_several_partitions_without_sorting_by_them(spark, tmp_path):
    spark.conf.unset(OPEN_FILES)
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 100, 1, 1).select("id", (F.col("id") % 20).alias("part"))
    store.write("numbers", rows, ["part"], spread=True)  # more partitions than files are open at once
    assert int(spark.conf.get(OPEN_FILES)) > 1
    assert sorted(map(tuple, store.read("numbers").collect())) == [(i, i % 20) for i in range(100)]
    spark.conf.set(OPEN_FILES, 3)
    TableStore(spark, str(tmp_path))
    assert spark.conf.get(OPEN_FILES) == "3"  # the session's own choice stays
    spark.conf.unset(OPEN_FILES)


def test_column_profile_holds_the_values_of_one_column_in_a_task(spark, data_dir):
    lines = read_source(spark, f"{data_dir}/sf0.001", "raw_order_items")
    read = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(column_profile("raw_order_items", lines)))
    assert sorted(x.split(":")[0] for x in read if x.count(":") == 1) == sorted(lines.columns)
