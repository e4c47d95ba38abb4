"""Stored tables, snapshots, incremental loads, CSV seeds and streams."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from cartwheel.sources import (RAW_SCHEMAS, SchemaMismatch, TableStore, conform, load_csv,
                              write_csv)
from cartwheel.streaming import daily_revenue, order_lines_quarantine, orders_latest_state, read_batches

from .conftest import rows


def fresh_dir():
    return tempfile.mkdtemp(prefix="cartwheel-test-")


def test_store_keeps_previous_version_when_a_write_fails(spark):
    store = TableStore(spark, fresh_dir())
    store.write("t", spark.createDataFrame([(1, "a")], "id int, v string"))
    failing = spark.range(3).select(
        (F.lit(1) / F.when(F.col("id") == 2, F.lit(0)).otherwise(1)).cast("int").alias("id"),
        F.raise_error(F.lit("boom")).cast("string").alias("v"))
    with pytest.raises(Exception):
        store.write("t", failing)
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a")]


def test_store_restores_partitioned_column_order(spark):
    store = TableStore(spark, fresh_dir())
    df = spark.createDataFrame([(2024, "a", 1)], "order_year int, k string, n bigint")
    store.write("t", df, ("order_year",))
    assert store.read("t").columns == ["order_year", "k", "n"]
    assert store.read("t").schema == df.schema
    store.write("t", df.drop("n"), ("k",))  # other columns and partitions replace the table as a whole
    assert [tuple(r) for r in store.read("t").collect()] == [(2024, "a")]
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_replacing_partitions_leaves_the_files_of_others(spark):
    store = TableStore(spark, fresh_dir())
    df = spark.createDataFrame([("a/1 %", 1), ("b", 2), ("it's", 3), ("d", 4)], "k string, n int")
    store.write("t", df, ("k",))
    before = _files(store, "t")
    emptied = store.partitions_of("t", df.where("n >= 3"))
    store.replace_partitions("t", spark.createDataFrame([("a/1 %", 9), ("it's", 8), ("new", 7)], "k string, n int"), emptied)
    assert sorted(map(tuple, store.read("t").collect())) == [("a/1 %", 9), ("b", 2), ("it's", 8), ("new", 7)]
    assert len(before & _files(store, "t")) == 1


def test_storing_a_partitioned_table_reads_none_of_its_rows(spark):
    store, context = TableStore(spark, fresh_dir()), spark.sparkContext
    df = spark.range(9).select("id", F.when(F.col("id") < 6, F.col("id") % 2).alias("part"))
    context.setJobGroup("store", "store a table")
    store.write("t", df, ["part"], spread=True)
    context.setJobGroup("other", "read it")
    assert len(context.statusTracker().getJobIdsForGroup("store")) == 1  # the write itself
    assert store.read("t").count() == 9 and store.read("t").where("part IS NULL").count() == 3
    store.replace_partitions("t", spark.createDataFrame([(7, None)], df.schema))  # rows without a value have a partition too
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4, 5, 7]


def _snapshot_source(spark, run_time, ids, updated=()):
    data = [(i, f"{i}@x" if i not in updated else f"{i}@new", run_time) for i in ids]
    return spark.createDataFrame(data, "customer_id string, email string, updated_at timestamp_ntz")


def _orders(spark, specs):
    return rows(spark, "raw_orders", [
        dict(order_id=o, order_date=d, customer_id="C", status=s, _loaded_at=l)
        for o, d, s, l in specs])


def _files(store, name):
    return {r[0] for r in store.read(name).select(F.input_file_name()).distinct().collect()}


def test_conform_fails_on_missing_or_mistyped_columns(spark):
    orders = _orders(spark, [("B", "2024-01-05", "delivered", "2024-01-06 00:00:00")])
    with pytest.raises(SchemaMismatch):
        conform(orders.drop("status"), RAW_SCHEMAS["raw_orders"])
    with pytest.raises(SchemaMismatch):
        conform(orders.withColumn("quantity", F.lit(1)).withColumn(
            "total_amount", F.col("total_amount").cast("double")), RAW_SCHEMAS["raw_orders"])


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up customers with awkward text: padding, quotes, commas, NA, Unicode, empty vs NULL.
    customers = rows(spark, "raw_customers", [
        dict(customer_id="C1", email="  Mixed@Case.com ", first_name='Zoë "Z"', last_name="O'Neil, Jr",
             signup_date="2021-06-30", customer_status="active ", region="NA", country="",
             lifetime_value="-12.50", _loaded_at="2024-02-03 04:05:06.123456"),
        dict(customer_id="C2", email=None, first_name="line\nbreak", last_name=None,
             signup_date="2025-01-01", customer_status=None, region=None, country="Ísland",
             lifetime_value=None),
    ])
    path = fresh_dir() + "/csv"
    write_csv(customers, path)
    back = load_csv(spark, path, RAW_SCHEMAS["raw_customers"])
    assert back.schema == customers.schema
    assert back.exceptAll(customers).count() == 0 and customers.exceptAll(back).count() == 0


def test_csv_load_fails_on_malformed_row(spark):
    path = fresh_dir() + "/bad.csv"
    with open(path, "w") as f:
        f.write("customer_id,email,first_name,last_name,signup_date,customer_status,"
                "acquisition_channel,lifetime_value,region,country,_loaded_at\n"
                "C1,a@b,A,B,not-a-date,active,email,1.00,EU,FR,2024-01-01 00:00:00.000000\n")
    with pytest.raises(Exception):
        load_csv(spark, path, RAW_SCHEMAS["raw_customers"]).collect()


def _write_order_batches(spark, folder, batches):
    """Each batch becomes one more Parquet file in the raw_orders folder."""
    for i, specs in enumerate(batches):
        _orders(spark, specs).coalesce(1).write.mode("append").parquet(
            f"{folder}/raw_orders.parquet")


def test_streams_keep_newest_version_across_batches_and_restarts(spark):
    raw = fresh_dir()
    out = fresh_dir()
    _write_order_batches(spark, raw, [
        [("A", "2024-01-01", "delivered", "2024-01-03 00:00:00"),
         ("B", "2024-01-01", "delivered", "2024-01-01 00:00:00"),
         ("D", "2024-03-01", "delivered", "2024-03-01 00:00:00")],
    ])
    orders_latest_state(spark, raw, out, max_files_per_trigger=1)
    daily_revenue(spark, raw, out + "/daily", max_files_per_trigger=1)
    # A late, older version of A must not win; B becomes cancelled and leaves its day.
    _write_order_batches(spark, raw, [
        [("A", "2024-01-01", "pending", "2024-01-02 00:00:00"),
         ("B", "2024-01-01", "cancelled", "2024-01-05 00:00:00"),
         ("C", "2024-01-02", "delivered", "2024-01-02 00:00:00")],
    ])
    latest = orders_latest_state(spark, raw, out, max_files_per_trigger=1)
    daily = daily_revenue(spark, raw, out + "/daily", max_files_per_trigger=1)
    assert {r.order_id: r.status for r in latest.collect()} == {
        "A": "delivered", "B": "cancelled", "C": "delivered", "D": "delivered"}
    assert latest.columns == ["order_id", "order_date", "customer_id", "status",
                              "total_amount", "store_id", "_loaded_at"]
    days = {r.order_date: r.orders for r in daily.collect()}
    assert days == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 2): 1, dt.date(2024, 3, 1): 1}
    # Restarting with nothing new changes nothing.
    again = orders_latest_state(spark, raw, out, max_files_per_trigger=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, latest.collect()))


def test_streams_follow_an_order_to_another_day_and_month(spark):
    raw, out = fresh_dir(), fresh_dir()
    for version in (("A", "2024-01-30", "delivered", "2024-01-30 00:00:00"),
                    ("A", "2024-01-31", "delivered", "2024-01-31 00:00:00"),
                    ("A", "2024-02-01", "delivered", "2024-02-01 00:00:00")):
        _write_order_batches(spark, raw, [[version, ("B", "2024-01-31", "delivered", "2024-01-31 00:00:00")]])
        latest = {r.order_id: r.order_date for r in orders_latest_state(spark, raw, out).collect()}
        assert latest == {"A": dt.date.fromisoformat(version[1]), "B": dt.date(2024, 1, 31)}
        days = {r.order_date: r.orders for r in daily_revenue(spark, raw, out).collect()}
        expected = {}
        for day in latest.values():
            expected[day] = expected.get(day, 0) + 1
        assert days == expected


def test_a_batch_reads_and_writes_only_the_buckets_of_its_orders(spark):
    raw, out = fresh_dir(), fresh_dir()
    _write_order_batches(spark, raw, [[(f"O{i}", "2024-01-01", "pending", "2024-01-01 00:00:00") for i in range(40)]])
    orders_latest_state(spark, raw, out, buckets=8)
    store = TableStore(spark, out)
    before = _files(store, "orders_latest")
    _write_order_batches(spark, raw, [[("O3", "2024-02-01", "delivered", "2024-02-01 00:00:00")]])
    latest = orders_latest_state(spark, raw, out, buckets=5)  # the table keeps the buckets it has
    assert len(before) == 8 and len(before & _files(store, "orders_latest")) == 7
    stored = spark.table(store.table("orders_latest"))
    assert stored.count() == latest.count() == 40 and latest.where("status = 'delivered'").count() == 1


def test_a_replayed_batch_adds_nothing_twice(spark, monkeypatch):
    raw, out = fresh_dir(), fresh_dir()
    _write_order_batches(spark, raw, [[("A", "2024-01-01", "delivered", "2024-01-03 00:00:00"),
                                       ("B", "2024-01-02", "delivered", "2024-01-02 00:00:00")]])
    daily_revenue(spark, raw, out)
    _write_order_batches(spark, raw, [[("A", "2024-01-02", "delivered", "2024-01-04 00:00:00")]])
    replace, calls = TableStore.replace_partitions, []

    def stops(*args):
        calls.append(args)
        raise RuntimeError("stopped between the two tables")

    monkeypatch.setattr(TableStore, "replace_partitions", stops)
    with pytest.raises(Exception):
        daily_revenue(spark, raw, out)
    monkeypatch.setattr(TableStore, "replace_partitions", replace)
    assert calls
    for _ in range(2):
        found = daily_revenue(spark, raw, out).collect()
        assert [(r.order_date, r.revenue, r.orders) for r in found] == [(dt.date(2024, 1, 2), None, 2)]


def test_stored_jobs_replace_their_table_and_streams_resume(spark, data_dir):
    from cartwheel.plans import queries
    from cartwheel.session import home_dir
    base = f"{data_dir}/sf0.001"
    home = home_dir(spark, "warehouse", base)
    assert home == home_dir(spark, "warehouse", base + "/") != home_dir(spark, "warehouse", data_dir + "/sf0.01")
    first = queries.dim_store(spark, base).count()
    before = _files(TableStore(spark, home), "dim_store")
    assert queries.dim_store(spark, base).count() == first
    assert not before & _files(TableStore(spark, home), "dim_store")
    orders = queries.stream_orders_latest_state(spark, base).count()
    assert queries.stream_orders_latest_state(spark, base).count() == orders > 0


def test_line_quarantine_drops_repeats_across_batches(spark):
    raw = fresh_dir()
    out = fresh_dir()
    rows(spark, "raw_products", [dict(product_id="P1", product_name="p", list_price=1)]) \
        .write.parquet(f"{raw}/raw_products.parquet")
    line = dict(order_item_id="L1", order_id="O1", product_id="P1", quantity=1, unit_price=1,
                discount_pct=0, line_total=1)
    bad = [dict(line, order_item_id="L2", quantity=0), dict(line, order_item_id="L3",
                                                            product_id="P9"),
           dict(line, order_item_id="L4", product_id=None), dict(line, order_item_id="L5",
                                                                 line_total=None)]
    for batch in ([line] + bad, [line]):
        rows(spark, "raw_order_items", batch).coalesce(1).write.mode("append").parquet(
            f"{raw}/raw_order_items.parquet")
    order_lines_quarantine(spark, raw, out, max_files_per_trigger=1)
    schema = RAW_SCHEMAS["raw_order_items"]
    clean = read_batches(spark, f"{out}/clean_lines", schema.fieldNames(), schema)
    assert [r.order_item_id for r in clean.collect()] == ["L1"]
    quarantined = spark.read.parquet(f"{out}/quarantined_lines")
    assert {r.order_item_id: r.reason for r in quarantined.collect()} == {
        "L2": "non_positive_quantity", "L3": "unknown_product", "L4": "missing_product_id",
        "L5": "missing_line_total"}


def test_views_publish_staging_and_stored_models_for_sql(spark, data_dir):
    from cartwheel.plans import warehouse
    base = f"{data_dir}/sf0.001"
    target = fresh_dir()
    warehouse.full_refresh(spark, base, target, threads=2)
    names = warehouse.register_views(spark, base, target)
    assert {"stg_orders", "fact_orders", "dim_date"} <= set(names)
    sold = spark.sql("SELECT count(*) AS n FROM stg_orders "
                     "WHERE status IS NOT NULL AND status <> 'cancelled'").first().n
    assert spark.sql("SELECT count(*) AS n FROM fact_orders").first().n == sold
    assert spark.sql("SELECT count(*) AS n FROM dim_date").first().n == 1096
