"""Named jobs over a folder of raw tables.

Every function here takes a SparkSession and the folder that holds the raw
Parquet tables (``<folder>/<table>.parquet``), runs one job over the whole
tables and returns its result as a DataFrame. Jobs whose model is stored
write it to a new table version under the session's shared folder and
return the stored table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analyses, kpis, staging
from ..operators.dimensions import (DEFAULT_CALENDAR, dim_date_for, dim_customer_scd1 as build_scd1, dim_product_snowflake as
                                    build_snowflake, dim_product_star as build_star,
                                    dim_store as build_store, int_product_snowflake as
                                    build_int_snowflake)
from ..operators.facts import (fact_order_items as build_fact_items, fact_orders as
                               build_fact_orders, int_order_items_enriched as build_enriched,
                               line_fact, sold_orders)
from ..operators.history import (customer_history, dim_customer_scd2 as build_scd2,
                                 replay_changes, status_since as current_status_since)
from ..operators.quality import (check_accepted_values as accepted_values, check_customer_status
                                 as customer_status_check, check_order_after_signup as
                                 after_signup_check, check_orphan_items as orphan_items_check,
                                 check_orphan_orders as orphan_orders_check,
                                 check_profit_validity as profit_check, check_quantity_positive
                                 as quantity_check, check_relationships as relationships,
                                 check_revenue_non_negative as revenue_check,
                                 check_order_status as order_status_check,
                                 check_scd2_no_overlaps as overlaps_check,
                                 check_scd2_one_current as one_current_check,
                                 check_unique, null_counts)
from ..operators.reconciliation import column_profile, compare_totals, order_amounts
from ..operators.sources_audit import freshness, key_profile, union_all
from ..session import home_dir
from ..sources import (ACCEPTED_VALUES, KEYED_SOURCES, RAW_SCHEMAS, REQUIRED_COLUMNS, SOURCE_KEYS,
                       SOURCE_NAMES, TableStore, read_source)
from .. import streaming
from . import warehouse

BUILD_TIME = dt.datetime(2026, 1, 1)
REVENUE_SINCE = dt.date(2025, 1, 1)
FISCAL_YEAR_START = dt.date(2024, 1, 1)
MONTH = ["order_year", "order_month"]


def _src(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, base_dir, n) for n in names]


def _stored(spark: SparkSession, base_dir: str, name: str, df: DataFrame,
            partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace table ``name`` in the warehouse of ``base_dir`` by ``df`` and return the stored table."""
    store = TableStore(spark, home_dir(spark, "warehouse", base_dir))
    store.write(name, df, partition_by, spread=name in warehouse.SPREAD)
    return store.read(name)


def _lines_of_sold_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold lines without product attributes, for jobs that need none."""
    lines, orders = _src(spark, base_dir, "raw_order_items", "raw_orders")
    sold = sold_orders(orders).select("order_id", "order_date", F.col("status").alias("order_status"))
    return lines.join(sold, "order_id").select("*", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))


def _sold_lines(spark: SparkSession, base_dir: str, product_how: str = "left") -> DataFrame:
    lines, orders, products = _src(spark, base_dir, "raw_order_items", "raw_orders",
                                   "raw_products")
    return line_fact(lines, orders, products, product_how=product_how)


def _sold_orders_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = _src(spark, base_dir, "raw_orders")
    return sold_orders(orders).select(
        "*", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))


# --- staging views -------------------------------------------------------------------

def stg_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw customers with full name, an exact 'active' flag and a coarse acquisition type."""
    return staging.stg_customers(read_source(spark, base_dir, "raw_customers"))


def stg_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw products with a status label, margin amount and margin as a fraction of list price."""
    return staging.stg_products(read_source(spark, base_dir, "raw_products"))


def stg_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders with completion, return-or-cancel, express and discount flags and date parts."""
    return staging.stg_orders(read_source(spark, base_dir, "raw_orders"))


def stg_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order lines with a discount flag, per-unit discount, gross and net amounts."""
    return staging.stg_order_items(read_source(spark, base_dir, "raw_order_items"))


def stg_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw stores with flagship and international flags and the opening year."""
    return staging.stg_stores(read_source(spark, base_dir, "raw_stores"))


def stg_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product categories: id, name and description as landed."""
    return staging.stg_categories(read_source(spark, base_dir, "raw_categories"))


def stg_subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product subcategories: id, name and parent category id as landed."""
    return staging.stg_subcategories(read_source(spark, base_dir, "raw_subcategories"))


# --- intermediate views, dimensions and facts -----------------------------------------

def int_order_items_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line, cancelled and orphaned too, with order context and product attributes."""
    return build_enriched(*_src(spark, base_dir, "raw_order_items", "raw_orders",
                                "raw_products"))


def int_product_snowflake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products resolved to subcategories by exact name and on to categories, unmatched kept."""
    return build_int_snowflake(*_src(spark, base_dir, "raw_products", "raw_subcategories",
                                     "raw_categories"))


def dim_product_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored star product dimension: staged product columns plus category, department and brand
    copies.
    """
    return _stored(spark, base_dir, "dim_product_star",
                   build_star(read_source(spark, base_dir, "raw_products")))


def dim_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored store dimension: every staged store column."""
    return _stored(spark, base_dir, "dim_store", build_store(read_source(spark, base_dir, "raw_stores")))


def dim_product_snowflake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored snowflake product dimension: staged columns plus subcategory and category keys and
    names.
    """
    return _stored(spark, base_dir, "dim_product_snowflake", build_snowflake(
        *_src(spark, base_dir, "raw_products", "raw_subcategories", "raw_categories")))


def dim_customer_scd1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored type 1 customer dimension, overwritten on each build and stamped with the build
    time.
    """
    return _stored(spark, base_dir, "dim_customer_scd1",
                   build_scd1(read_source(spark, base_dir, "raw_customers"), BUILD_TIME))


def dim_customer_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored type 2 customer dimension as the warehouse codes it (current rows plus zero-length
    change rows).
    """
    return _stored(spark, base_dir, "dim_customer_scd2",
                   build_scd2(*_src(spark, base_dir, "raw_customers", "customer_updates")))


def fact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored order-grain fact of sold orders, partitioned by order year."""
    orders = staging.stg_orders(read_source(spark, base_dir, "raw_orders"))
    return _stored(spark, base_dir, "fact_orders", build_fact_orders(orders), warehouse.PARTITIONED["fact_orders"])


def fact_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored line-grain fact of sold lines with order context, product attributes, cost and
    profit, by order year.
    """
    return _stored(spark, base_dir, "fact_order_items", build_fact_items(
        *_src(spark, base_dir, "raw_order_items", "raw_orders", "raw_products")), warehouse.PARTITIONED["fact_order_items"])


# --- history ----------------------------------------------------------------------------

def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_history(*_src(spark, base_dir, "raw_customers", "customer_updates"))


def customer_history_from_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 customer history with contiguous, non-overlapping validity ranges built from the
    change log.
    """
    return _history(spark, base_dir)


def order_customer_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sold order with the customer status and region in force on its order date."""
    (orders,) = _src(spark, base_dir, "raw_orders")
    return analyses.orders_with_customer_as_of(orders, _history(spark, base_dir)).select(
        "order_id", "order_date", "customer_id", "customer_status", "region")


def status_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every customer now churned, the date that status began."""
    return current_status_since(_history(spark, base_dir), "churned")


def revenue_by_region_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by the region each customer was in on the order date."""
    (orders,) = _src(spark, base_dir, "raw_orders")
    return analyses.revenue_by_region_as_of(orders, _history(spark, base_dir))


def kpis_by_region_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue, delivered orders, average order value and return rate per
    customer region as of the order date."""
    (orders,) = _src(spark, base_dir, "raw_orders")
    return analyses.kpis_by_region_monthly(orders, _history(spark, base_dir))


def snapshot_history_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer history rebuilt from the change log as daily snapshot runs, one per change date."""
    return replay_changes(*_src(spark, base_dir, "raw_customers", "customer_updates"))


# --- reports ------------------------------------------------------------------------------


# --- KPIs ---------------------------------------------------------------------------------

def _monthly_order_kpi(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return kpis.kpi(name, _sold_orders_by_month(spark, base_dir), MONTH)
    job.__name__ = f"kpi_{name}"
    job.__doc__ = f"Monthly {kpis.KPIS[name].display_name}: {kpis.KPIS[name].definition}"
    return job


def _monthly_line_kpi(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        lines = _lines_of_sold_orders if name == "avg_products_per_order" else _sold_lines
        return kpis.kpi(name, lines(spark, base_dir), MONTH)
    job.__name__ = f"kpi_{name}"
    job.__doc__ = f"Monthly {kpis.KPIS[name].display_name}: {kpis.KPIS[name].definition}"
    return job


def _category_product_kpi(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        products = staging.stg_products(read_source(spark, base_dir, "raw_products"))
        return kpis.kpi(name, products, ["category"])
    job.__name__ = f"kpi_{name}"
    job.__doc__ = f"{kpis.KPIS[name].display_name} per category: {kpis.KPIS[name].definition}"
    return job


kpi_total_revenue = _monthly_order_kpi("total_revenue")
kpi_total_orders = _monthly_order_kpi("total_orders")
kpi_average_order_value = _monthly_order_kpi("average_order_value")
kpi_total_customers = _monthly_order_kpi("total_customers")
kpi_customer_lifetime_value = _monthly_order_kpi("customer_lifetime_value")
kpi_conversion_rate = _monthly_order_kpi("conversion_rate")
kpi_return_rate = _monthly_order_kpi("return_rate")
kpi_repeat_customer_rate = _monthly_order_kpi("repeat_customer_rate")
kpi_express_shipping_pct = _monthly_order_kpi("express_shipping_pct")
kpi_discount_rate = _monthly_order_kpi("discount_rate")
kpi_total_profit = _monthly_line_kpi("total_profit")
kpi_profit_margin = _monthly_line_kpi("profit_margin")
kpi_avg_products_per_order = _monthly_line_kpi("avg_products_per_order")
kpi_product_margin = _category_product_kpi("product_margin")
kpi_active_product_count = _category_product_kpi("active_product_count")


def kpis_by_calendar_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """All order and sales KPIs for every year, quarter, month and day, to drill down from year to day."""
    lines, orders, products = _src(spark, base_dir, "raw_order_items", "raw_orders", "raw_products")
    return kpis.kpis_by_calendar_level(sold_orders(orders), line_fact(lines, orders, products))


def kpi_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-history KPI values with display names, categories and definitions."""
    return kpis.kpi_cards(kpi_scorecard(spark, base_dir), kpis.kpi_catalog(spark))


def kpi_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """All fifteen catalogue KPIs over the whole history as (name, value) rows."""
    lines, orders, products = _src(spark, base_dir, "raw_order_items", "raw_orders",
                                   "raw_products")
    return kpis.kpi_scorecard(sold_orders(orders), line_fact(lines, orders, products),
                              staging.stg_products(products))


# --- declared metrics ------------------------------------------------------------------------


# --- analyses ------------------------------------------------------------------------------

def star_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue and distinct orders by fiscal quarter, customer region and product category."""
    return analyses.star_revenue(*_src(spark, base_dir, "raw_order_items", "raw_orders", "raw_products", "raw_customers"))


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue and distinct orders per product category since the start of 2025."""
    return analyses.revenue_by_category(_sold_lines(spark, base_dir), REVENUE_SINCE)


def snowflake_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue since the start of 2025 per category name reached through the subcategory
    table.
    """
    subcategories, categories = _src(spark, base_dir, "raw_subcategories", "raw_categories")
    return analyses.snowflake_revenue(_sold_lines(spark, base_dir, "inner"), subcategories,
                                      categories, REVENUE_SINCE)


def revenue_by_store_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue and sold orders per store type."""
    orders, stores = _src(spark, base_dir, "raw_orders", "raw_stores")
    return analyses.revenue_by_store_type(orders, stores)


def customer_trend_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly customers with a delivered order and whether they grow, hold or decline."""
    (orders,) = _src(spark, base_dir, "raw_orders")
    return analyses.customer_trend_monthly(orders)


def calendar_for_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar dimension spanning the first to the last order date."""
    return dim_date_for(read_source(spark, base_dir, "raw_orders"))


def revenue_by_fiscal_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of sold orders per quarter of fiscal 2024."""
    (orders,) = _src(spark, base_dir, "raw_orders")
    return analyses.revenue_by_fiscal_quarter(orders, FISCAL_YEAR_START)


def customer_revenue_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 customers with the most revenue from sold orders, with their names."""
    orders, customers = _src(spark, base_dir, "raw_orders", "raw_customers")
    return analyses.customer_revenue_ranking(orders, customers, 100)


def ltv_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and lifetime revenue per acquisition channel, over all customers and over buyers.
    """
    orders, customers = _src(spark, base_dir, "raw_orders", "raw_customers")
    return analyses.ltv_by_channel(orders, customers)


def avg_units_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold per distinct sold order that has lines."""
    lines, orders = _src(spark, base_dir, "raw_order_items", "raw_orders")
    pairs = lines.select("order_id", "quantity").join(
        sold_orders(orders).select("order_id"), "order_id")
    return analyses.avg_units_per_order(pairs)


def revenue_drop_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order days whose revenue fell more than 30% against the previous day with orders."""
    (orders,) = _src(spark, base_dir, "raw_orders")
    return analyses.revenue_drop_alert(orders, -30.0)


def new_customers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers counted on the date of their first delivered order."""
    (orders,) = _src(spark, base_dir, "raw_orders")
    return analyses.new_customers_daily(orders)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active customers per first-order month and months since, with their share of the cohort."""
    (orders,) = _src(spark, base_dir, "raw_orders")
    return analyses.cohort_retention(orders)


def return_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of sold orders returned per category, with a quality score and an alert flag."""
    return analyses.return_rate_by_category(_sold_lines(spark, base_dir))


def revenue_per_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue per active product in each category with active products."""
    (products,) = _src(spark, base_dir, "raw_products")
    return analyses.revenue_per_sku(_sold_lines(spark, base_dir, "inner"), products)


def product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought together: line pairs of one order per product pair."""
    lines, orders = _src(spark, base_dir, "raw_order_items", "raw_orders")
    sold = lines.select("order_id", "product_id").join(
        sold_orders(orders).select("order_id"), "order_id")
    return analyses.product_pairs(sold)


def approx_daily_unique_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers of sold orders per order day."""
    (orders,) = _src(spark, base_dir, "raw_orders")
    return analyses.approx_daily_unique_customers(orders)


def approx_order_value_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per month."""
    (orders,) = _src(spark, base_dir, "raw_orders")
    return analyses.approx_order_value_percentiles(orders)


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 products on the most order lines."""
    (lines,) = _src(spark, base_dir, "raw_order_items")
    return analyses.top_products(lines, 20)


# --- data-quality checks ----------------------------------------------------------------------

def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values seen more than once in each keyed raw source, with their counts."""
    parts = []
    for name in KEYED_SOURCES:
        key = SOURCE_KEYS[name]
        dupes = check_unique(read_source(spark, base_dir, name), key)
        parts.append(dupes.select(F.lit(name).alias("table_name"),
                                  F.col(key).alias("key_value"), "occurrences"))
    return union_all(parts)


def check_not_null_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of every column the sources declare required."""
    parts = []
    for name, columns in REQUIRED_COLUMNS.items():
        counts = null_counts(read_source(spark, base_dir, name), columns)
        parts.append(counts.select(F.lit(name).alias("table_name"), "column_name",
                                   "null_rows"))
    return union_all(parts)


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose order id or product id has no parent row."""
    lines, orders, products = _src(spark, base_dir, "raw_order_items", "raw_orders",
                                   "raw_products")
    missing_order = relationships(lines, "order_id", orders, "order_id").select(
        "order_item_id", F.lit("order").alias("relationship"),
        F.col("order_id").alias("missing_key"))
    missing_product = relationships(lines, "product_id", products, "product_id").select(
        "order_item_id", F.lit("product").alias("relationship"),
        F.col("product_id").alias("missing_key"))
    return missing_order.unionByName(missing_product)


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside the accepted lists of the enumerated source columns, with counts."""
    parts = []
    for table, column, values in ACCEPTED_VALUES:
        bad = accepted_values(read_source(spark, base_dir, table), column, values)
        parts.append(bad.select(F.lit(f"{table}.{column}").alias("column_name"),
                                "bad_value", "rows"))
    return union_all(parts)


def _fact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return sold_orders(read_source(spark, base_dir, "raw_orders"))


def check_revenue_non_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold orders with a negative total."""
    return revenue_check(_fact_orders(spark, base_dir))


def check_profit_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold lines whose profit is negative or above their net revenue."""
    return profit_check(_sold_lines(spark, base_dir))


def check_quantity_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold lines with a zero or negative quantity."""
    return quantity_check(_lines_of_sold_orders(spark, base_dir))


def check_order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold lines whose order status is outside the known statuses."""
    return order_status_check(_lines_of_sold_orders(spark, base_dir))


def check_customer_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose status is outside the known statuses."""
    return customer_status_check(read_source(spark, base_dir, "raw_customers"),
                                 "customer_status")


def check_orphan_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold lines whose order is missing from the order fact."""
    return orphan_items_check(_lines_of_sold_orders(spark, base_dir), _fact_orders(spark, base_dir))


def check_orphan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold orders whose customer is missing from the customer dimension."""
    return orphan_orders_check(_fact_orders(spark, base_dir),
                               read_source(spark, base_dir, "raw_customers"))


def check_order_after_signup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold orders placed before their customer signed up."""
    return after_signup_check(_fact_orders(spark, base_dir),
                              read_source(spark, base_dir, "raw_customers"))


def check_scd2_no_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions of the coded type 2 dimension that overlap another version of the customer."""
    return overlaps_check(build_scd2(*_src(spark, base_dir, "raw_customers",
                                           "customer_updates")))


def check_scd2_one_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with more than one current row in the coded type 2 dimension."""
    return one_current_check(build_scd2(*_src(spark, base_dir, "raw_customers",
                                              "customer_updates")))


# --- sources and warehouse runs -----------------------------------------------------------------

def raw_source_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the eight sources with their declared schemas, land them as typed
    tables, and profile the landed tables' keys."""
    store = TableStore(spark, home_dir(spark, "landing", base_dir))
    with ThreadPoolExecutor(max_workers=warehouse.DEFAULT_THREADS) as pool:
        for future in [pool.submit(store.write, name, read_source(spark, base_dir, name))
                       for name in SOURCE_NAMES]:
            future.result()
    return union_all([key_profile(name, store.read(name), SOURCE_KEYS[name])
                      for name in SOURCE_NAMES])


def check_subcategory_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subcategories whose category does not exist; a missing category is not reported."""
    subcategories, categories = _src(spark, base_dir, "raw_subcategories", "raw_categories")
    return subcategories.select("subcategory_id", "category_id").where("category_id IS NOT NULL").join(
        categories.select("category_id"), "category_id", "left_anti").select("subcategory_id", "category_id")


# How stores sell in the holiday season and on weekends.
STORE_SEASONS = """
SELECT s.store_id, s.store_name, f.order_year, d.is_holiday_season, d.is_weekend,
       count(*) AS orders, sum(f.total_amount) AS revenue
FROM fact_orders f JOIN dim_store s ON f.store_id = s.store_id JOIN dim_date d ON f.date_key = d.date_key
GROUP BY ALL
"""


def models_by_sql(spark: SparkSession, base_dir: str, question: str = STORE_SEASONS) -> DataFrame:
    """The answer to a question in SQL, in which every model of the warehouse can be read by its name."""
    warehouse.register_views(spark, base_dir, as_of=BUILD_TIME)
    return spark.sql(question)


def quality_report_by_tag(spark: SparkSession, base_dir: str, tag: str = "critical") -> DataFrame:
    """The data tests that carry ``tag``, run after building only the models they read."""
    return warehouse.test_run(spark, base_dir, home_dir(spark, "warehouse", base_dir), tag=tag,
                              as_of=BUILD_TIME).select("check_name", "violations", "status")


def source_freshness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age of each source's newest load at the build time, as pass, warn or error."""
    return union_all([freshness(name, read_source(spark, base_dir, name), BUILD_TIME)
                      for name in SOURCE_NAMES])


def warehouse_full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild and store every warehouse model, then report their row counts."""
    return warehouse.full_refresh(spark, base_dir, home_dir(spark, "warehouse", base_dir), BUILD_TIME)


def warehouse_test_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the warehouse, run its ten data tests and store the report."""
    return warehouse.test_run(spark, base_dir, home_dir(spark, "warehouse", base_dir), as_of=BUILD_TIME)


def model_column_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique keys, required values and parent links of all models, after building them."""
    return warehouse.column_test_run(spark, base_dir, home_dir(spark, "warehouse", base_dir), as_of=BUILD_TIME)


def warehouse_build_selected(spark: SparkSession, base_dir: str, models: tuple[str, ...] = ("facts",)) -> DataFrame:
    """Rebuild only the chosen models (by default the facts) and count their rows per order year."""
    chosen = warehouse.select_models(models)
    home = home_dir(spark, "warehouse", base_dir)
    warehouse.full_refresh(spark, base_dir, home, BUILD_TIME, only=chosen)
    stored = warehouse.stored_models(spark, home, chosen)
    return union_all([df.groupBy(F.lit(name).alias("model_name"), df["order_year"] if "order_year" in df.columns
                                 else F.lit(None).cast("int").alias("order_year"))
                      .agg(F.count(F.lit(1)).alias("row_count")) for name, df in stored.items()])


def source_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, missing and distinct values, smallest and largest value of every source column."""
    return union_all([column_profile(name, read_source(spark, base_dir, name)) for name in SOURCE_NAMES])


def order_amount_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose amounts disagree with their lines or with each other."""
    return order_amounts(*_src(spark, base_dir, "raw_orders", "raw_order_items"))


def discount_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and profit per category and discount level, with low margins flagged."""
    return analyses.discount_effectiveness(_sold_lines(spark, base_dir))


def customer_base_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per status and region at every month end of the calendar."""
    return analyses.customer_base_monthly(_history(spark, base_dir), *DEFAULT_CALENDAR)


def customer_tier_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Since when each customer has been of low, medium or high value."""
    return analyses.customer_tier_history(*_src(spark, base_dir, "raw_customers", "raw_orders"))


def revenue_restatement_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of each month as known at its close against now: what late orders, returns and cancellations changed."""
    return analyses.revenue_restatement_monthly(read_source(spark, base_dir, "raw_orders"))


def sku_rationalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active products of each category by revenue with their cumulative share, to find the long tail to drop."""
    return analyses.sku_rationalization(*_src(spark, base_dir, "raw_products", "raw_order_items", "raw_orders"))


# --- streams --------------------------------------------------------------------------------------

def stream_orders_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream raw orders into an upserted table of each order's newest version."""
    return streaming.orders_latest_state(spark, base_dir, home_dir(spark, "streams", base_dir))


def stream_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream raw orders into per-day revenue and order counts, late versions included."""
    return streaming.daily_revenue(spark, base_dir, home_dir(spark, "streams", base_dir))


def stream_order_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream raw lines into a deduplicated clean table; invalid lines are quarantined."""
    out = streaming.order_lines_quarantine(spark, base_dir, home_dir(spark, "streams", base_dir))
    schema = RAW_SCHEMAS["raw_order_items"]
    return streaming.read_batches(spark, f"{out}/clean_lines", schema.fieldNames(), schema)
