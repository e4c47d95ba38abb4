"""Analyst queries over the facts: revenue cuts, rankings, cohorts, baskets, alerts.

Sold order rows and sold lines (lines paired with every sold row of their
order) are the inputs throughout. Aggregations run before joins wherever the
result allows, and the only unpartitioned windows run over results bounded
by the number of calendar days or by a top-k limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (equals, first_within, fiscal_quarter, flag, is_not_cancelled, month_start, percent, ratio,
                         round_half_up_cents)
from ..session import cut
from .facts import sold_orders
from .history import as_of_join, midnight
from .kpis import KPIS
from .reports import customer_tier
from .staging import full_name, net_amount


def star_revenue(lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue and distinct orders by fiscal quarter, customer region and category.

    Sold lines of known products and customers count; quarters pool all years.
    Orders take on their customer's region before they meet the lines, so
    lines are never shuffled by customer.
    """
    regional = (sold_orders(orders).select("order_id", "order_date", "customer_id")
                .join(customers.select("customer_id", "region"), "customer_id").drop("customer_id"))
    sales = (lines.select("order_id", "product_id", net_amount().alias("net"))
             .join(products.select("product_id", "category"), "product_id").join(regional, "order_id"))
    cell = ["fiscal_quarter", "region", "category"]
    return (sales.withColumn("fiscal_quarter", fiscal_quarter("order_date"))
            .select(*cell, "net", first_within("order_id", *cell).alias("first")).groupBy(*cell)
            .agg(F.sum("net").cast("decimal(38,6)").alias("revenue"), F.count_if("first").alias("orders")))


def revenue_by_category(lines: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Net revenue and distinct orders per category, optionally from a start date; highest revenue first."""
    if since is not None:
        lines = lines.filter(F.col("order_date") >= F.lit(since))
    return lines.groupBy("category").agg(
        F.sum("net_line_total").cast("decimal(38,6)").alias("revenue"),
        F.countDistinct("order_id").alias("orders")).orderBy(F.desc("revenue"), "category")


def snowflake_revenue(lines: DataFrame, raw_subcategories: DataFrame,
                      raw_categories: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Net revenue per category name reached through the subcategory table.

    Lines join subcategories by exact name and categories by id, both inner;
    a subcategory name held twice counts its lines twice.
    """
    if since is not None:
        lines = lines.filter(F.col("order_date") >= F.lit(since))
    taxonomy = (
        raw_subcategories.select("subcategory_name", "category_id")
        .join(raw_categories.select("category_id", "category_name"), "category_id", "inner"))
    return (lines.join(taxonomy, lines["subcategory"] == taxonomy["subcategory_name"], "inner")
            .groupBy("category_name")
            .agg(F.sum("net_line_total").cast("decimal(38,6)").alias("revenue")))


def revenue_by_fiscal_quarter(orders: DataFrame, year_start: dt.date) -> DataFrame:
    """Revenue per quarter of the fiscal year starting at ``year_start``."""
    year_end = year_start.replace(year=year_start.year + 1)
    in_year = sold_orders(orders).filter(
        (F.col("order_date") >= F.lit(year_start)) & (F.col("order_date") < F.lit(year_end)))
    return in_year.groupBy(fiscal_quarter("order_date").alias("fiscal_quarter")).agg(
        F.sum("total_amount").alias("revenue"))


def customer_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per customer_id over sold order rows."""
    return sold_orders(orders).groupBy("customer_id").agg(
        F.sum("total_amount").alias("customer_revenue"))


def customer_revenue_ranking(orders: DataFrame, customers: DataFrame,
                             limit: int = 100) -> DataFrame:
    """The ``limit`` customers with the most revenue, ties broken by customer_id.

    The top-k runs as a bounded take-ordered, so no global sort happens.
    """
    order = [F.col("customer_revenue").desc_nulls_last(), F.col("customer_id").asc()]
    ranked = (customer_revenue(orders)
              .join(customers.select("customer_id", full_name().alias("full_name")),
                    "customer_id", "inner")
              .orderBy(*order).limit(limit))
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "full_name", "customer_revenue")


def ltv_by_channel(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per acquisition channel: customers, revenue per customer over all customers
    (to cents, half away from zero) and over buyers only."""
    per_customer = customers.select("customer_id", "acquisition_channel").join(
        customer_revenue(orders), "customer_id", "left")
    grouped = per_customer.groupBy("acquisition_channel").agg(
        F.countDistinct("customer_id").alias("customer_count"),
        F.sum("customer_revenue").alias("_revenue"),
        F.count("customer_revenue").alias("_buyers"))
    return grouped.select(
        "acquisition_channel", "customer_count",
        round_half_up_cents("_revenue", "customer_count").alias("avg_ltv"),
        ratio(F.col("_revenue"), F.col("_buyers")).alias("ltv"))


def avg_units_per_order(lines: DataFrame) -> DataFrame:
    """Units over distinct orders among sold lines (one row)."""
    return lines.agg(ratio(F.sum("quantity"), F.countDistinct("order_id"))
                     .alias("units_per_order"))


def daily_revenue(orders: DataFrame) -> DataFrame:
    return sold_orders(orders).groupBy("order_date").agg(
        F.sum("total_amount").alias("daily_revenue"))


def revenue_drop_alert(orders: DataFrame, threshold: float = -30.0) -> DataFrame:
    """Order days whose revenue fell more than ``-threshold`` percent against the
    previous day with orders.

    The previous day comes from a window over the daily totals, which hold
    one row per calendar day; days after a zero or unknown revenue are skipped.
    """
    daily = daily_revenue(orders)
    prev = F.lag("daily_revenue").over(Window.orderBy("order_date"))
    with_prev = daily.select(F.col("order_date").alias("metric_date"),
                             prev.alias("prev_revenue"), "daily_revenue")
    pct = (F.lit(100.0) * (F.col("daily_revenue") - F.col("prev_revenue")).cast("double")
           / F.col("prev_revenue").cast("double"))
    return (with_prev.filter(F.col("prev_revenue") > 0)
            .select("metric_date", "prev_revenue", "daily_revenue", pct.alias("pct_change"))
            .filter(F.col("pct_change") < threshold))


def orders_with_customer_as_of(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Sold order rows with the customer status and region in force on the order date."""
    sold = sold_orders(orders).select("order_id", "order_date", "customer_id", "total_amount")
    joined = as_of_join(sold, history, "customer_id", "order_date", ["status", "region"])
    return joined.withColumnRenamed("status", "customer_status")


def revenue_by_region_as_of(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue by the region each customer was in on the order date."""
    return (orders_with_customer_as_of(orders, history)
            .groupBy("region").agg(F.sum("total_amount").alias("revenue")))


def new_customers_daily(orders: DataFrame) -> DataFrame:
    """Customers counted on the date of their first delivered order."""
    firsts = (orders.filter(equals("status", "delivered"))
              .groupBy("customer_id").agg(F.min("order_date").alias("first_order_date")))
    return firsts.groupBy("first_order_date").agg(F.count(F.lit(1)).alias("new_customers"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per first-order month and months since, with their share.

    Sold rows are first reduced to distinct customer-months (at most one row
    per customer and month), so the per-customer window holds a bounded
    number of rows even for a customer with very many orders.
    """
    months = (sold_orders(orders)
              .groupBy("customer_id", month_start("order_date").alias("activity_month"))
              .agg(F.lit(1).alias("_one")).drop("_one"))
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    tagged = months.select("customer_id", "activity_month", cohort.alias("cohort_month"))
    active = tagged.groupBy(
        "cohort_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", "months_since", "active_customers",
        size.alias("cohort_size"),
        ratio(F.col("active_customers"), size).alias("retention"))


def return_rate_by_category(lines: DataFrame, alert_above: float = 10.0) -> DataFrame:
    """Percent of distinct sold orders returned, per category, with a quality score."""
    returned = equals("order_status", "returned")
    orders = lines.select("category", first_within("order_id", "category").alias("first"),
                          (returned & first_within("order_id", "category", returned)).alias("first_returned"))
    rate = percent(F.count_if("first_returned"), F.count_if("first"))
    return orders.groupBy("category").agg(rate.alias("return_rate")).select(
        "category", "return_rate",
        (F.lit(100.0) - F.col("return_rate")).alias("quality_score"),
        (F.col("return_rate") > alert_above).alias("alert"))


def revenue_per_sku(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue per active product, per category with active products.

    ``lines`` are sold lines of known products; others belong to no category.
    Categories compare NULL-safely, so a NULL category is a group of its own.
    """
    revenue = lines.groupBy("category").agg(F.sum("net_line_total").alias("_revenue"))
    active = (products.groupBy("category")
              .agg(F.count_if(F.coalesce(F.col("is_active"), F.lit(False)))
                   .alias("active_products"))
              .filter(F.col("active_products") > 0))
    joined = active.join(revenue, active["category"].eqNullSafe(revenue["category"]), "left")
    total = F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(38,6)")
    return joined.select(
        active["category"], total.alias("revenue"), "active_products",
        ratio(total, F.col("active_products")).alias("revenue_per_sku"))


LARGE_ORDER = 1000  # distinct products


def product_pairs(lines: DataFrame, large_order: int = LARGE_ORDER) -> DataFrame:
    """Counts of line pairs of one order per product pair (product_a < product_b).

    Lines are first counted per order and product, so an order contributes one
    row per pair of distinct products it holds (weighted by the product of
    their line counts) instead of one row per pair of lines. Each product then
    takes along the smaller ones of its order. Only an order with more than
    ``large_order`` products meets itself in a join: it is cut into slices of
    about that many, and each slice meets the whole order on its own, so its
    pairs spread over many tasks.
    """
    same = Window.partitionBy("order_id", "product_id")
    per_order = (lines.filter(F.col("product_id").isNotNull())
                 .select("order_id", "product_id", F.count(F.lit(1)).over(same).alias("n"),
                         F.count(F.lit(1)).over(same.rowsBetween(Window.unboundedPreceding, 0)).alias("copy"))
                 .filter("copy = 1").select("*", F.count(F.lit(1)).over(Window.partitionBy("order_id")).alias("size")))

    smaller = F.collect_list(F.when(F.col("size") <= large_order, F.struct("product_id", "n"))).over(
        Window.partitionBy("order_id").orderBy("product_id").rowsBetween(Window.unboundedPreceding, -1))
    met = per_order.select("product_id", "n", smaller.alias("smaller")).filter(F.size("smaller") > 0)
    # Dealt out again, so that the tasks that sort lines don't hold the pairs as well.
    small = (met.hint("rebalance").select(F.col("product_id").alias("product_b"), "n", F.explode("smaller").alias("a"))
             .select(F.col("a.product_id").alias("product_a"), "product_b", (F.col("a.n") * F.col("n")).alias("pairs")))

    sliced = per_order.filter(F.col("size") > large_order).withColumn("slices", F.ceil(F.col("size") / large_order))
    a = sliced.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("slices")).alias("slice"),
                      F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    b = sliced.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
                      F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    large = (a.join(b, ["order_id", "slice"]).filter(F.col("product_a") < F.col("product_b"))
             .select("product_a", "product_b", (F.col("n_a") * F.col("n_b")).alias("pairs")))
    return small.union(large).groupBy("product_a", "product_b").agg(F.sum("pairs").cast("bigint").alias("pairs"))


def approx_daily_unique_customers(orders: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct customers per order day.

    One HyperLogLog sketch per day is merged from partial sketches, so the
    shuffle carries a row per day and task, not per customer. With 14 bits the
    standard error is below one percent, and small days are counted exactly.
    """
    sketch = F.hll_sketch_agg("customer_id", sketch_bits)
    return sold_orders(orders).groupBy("order_date").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("unique_customers"))


def approx_order_value_percentiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per month.

    Each estimate is an actual total of the month, with rank error at most
    1/accuracy of the month's rows.
    """
    q = F.percentile_approx(F.col("total_amount"), [0.5, 0.9, 0.99], accuracy)
    return (sold_orders(orders).groupBy(month_start("order_date").alias("month_start"))
            .agg(q.alias("_q"))
            .select("month_start", *[F.col("_q")[i].cast("double").alias(name)
                                      for i, name in enumerate(("p50", "p90", "p99"))]))


def top_products(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products on the most lines, ties by product_id.

    Line counts per product are exact: a grouped count with map-side partial
    aggregation costs no more than a sketch and has no error.
    """
    counts = (lines.filter(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")))
    return counts.orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(k)


def revenue_by_store_type(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly revenue and order rows of sold orders per store type.

    Orders of unknown or missing stores form the NULL store type.
    """
    types = stores.select("store_id", "store_type")
    return (sold_orders(orders).join(types, "store_id", "left")
            .groupBy(month_start("order_date").alias("month_start"), "store_type")
            .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")))


def customer_trend_monthly(orders: DataFrame) -> DataFrame:
    """Customers with a delivered order per month, against the previous month.

    ``trend`` is Growing, Flat or Declining (NULL for the first month) and
    ``alert`` flags a decline. The window runs over one row per month.
    """
    delivered = orders.filter(equals("status", "delivered") & F.col("customer_id").isNotNull())
    monthly = (delivered.groupBy(month_start("order_date").alias("month_start"), "customer_id")
               .agg(F.lit(1).alias("_one"))
               .groupBy("month_start").agg(F.count(F.lit(1)).alias("total_customers")))
    prev = F.lag("total_customers").over(Window.orderBy("month_start"))
    with_prev = monthly.select("month_start", "total_customers",
                               prev.alias("prev_total_customers"))
    change = F.col("total_customers") - F.col("prev_total_customers")
    trend = (F.when(change > 0, "Growing").when(change == 0, "Flat")
             .when(change < 0, "Declining"))
    return with_prev.select("month_start", "total_customers", "prev_total_customers",
                            change.alias("change"), trend.alias("trend"),
                            F.coalesce(change < 0, F.lit(False)).alias("alert"))


REGION_KPIS = ("total_revenue", "total_orders", "average_order_value", "return_rate")


def kpis_by_region_monthly(orders: DataFrame, history: DataFrame,
                           names: tuple[str, ...] = REGION_KPIS) -> DataFrame:
    """Order KPIs per month and the customer region in force on the order date.

    Sold orders take their customer's region from the point-in-time join, so
    revenue stays with the region the customer was in when buying; orders
    before the customer's first version drop out. The KPIs share one
    aggregation pass.
    """
    sold = sold_orders(orders).select("order_id", "order_date", "customer_id", "status",
                                      "total_amount", "shipping_method", "discount_amount")
    placed = as_of_join(sold, history, "customer_id", "order_date", ["region"])
    by = [F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
          "region"]
    return placed.groupBy(*by).agg(*[KPIS[n].value().alias(n) for n in names])


def discount_effectiveness(lines: DataFrame, investigate_below: float = 15.0) -> DataFrame:
    """What each discount level sells and earns per category; low margins are flagged.

    ``lines`` are sold lines; unknown products belong to the NULL category.
    """
    net, profit = F.sum("net_line_total"), F.sum("profit")
    given = F.sum(F.col("gross_line_total") - F.col("net_line_total"))
    return (lines.groupBy("category", "discount_pct").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        net.cast("decimal(38,6)").alias("net_revenue"), given.cast("decimal(38,6)").alias("discount_given"),
        profit.cast("decimal(38,6)").alias("total_profit"), percent(profit, net).alias("profit_margin"))
        .withColumn("investigate", flag(F.col("profit_margin") < investigate_below)))


def customer_base_monthly(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Customers per status and region at the end of each month from ``first`` to ``last``.

    A customer counts through the version in force on the month's last day.
    Each version gives a row per month end it covers, which are counted
    before they are shuffled.
    """
    start = F.trunc(F.greatest(F.col("valid_from").cast("date"), F.lit(first)), "month")
    stop = F.least(F.coalesce(F.col("valid_to").cast("date"), F.lit(last)), F.lit(last))
    months = (history.filter(start <= stop)
              .select("status", "region", "valid_from", "valid_to",
                      F.explode(F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))).alias("month"))
              .withColumn("month_end", F.last_day("month")))
    covered = (F.col("valid_from") <= F.col("month_end")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > midnight("month_end")))
    return months.filter(covered).groupBy("month_end", "status", "region").agg(F.count(F.lit(1)).alias("customers"))


def customer_tier_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Since when each known customer has been of which value tier.

    A row per customer and tier held at the end of some day, from the first
    sold order on. Order rows are counted per customer and day before anything
    else, so the running count of a customer sees at most one row a day.
    """
    days = (sold_orders(orders).groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("rows"))
            .join(customers.select("customer_id"), "customer_id", "left_semi"))
    per_customer = Window.partitionBy("customer_id")
    so_far = days.select("customer_id", "order_date",
                         F.sum("rows").over(per_customer.orderBy("order_date")).alias("orders"))
    # Orders only add up, so a tier never comes back once it is left.
    tiers = so_far.groupBy("customer_id", customer_tier(F.col("orders")).alias("tier")).agg(
        F.min("order_date").alias("valid_from"), F.min("orders").alias("orders"))
    valid_to = F.lead("valid_from").over(per_customer.orderBy("valid_from"))
    return tiers.select("customer_id", "tier", "valid_from", valid_to.alias("valid_to"),
                        valid_to.isNull().alias("is_current"), "orders")


def revenue_restatement_monthly(orders: DataFrame) -> DataFrame:
    """Orders and revenue of each month as known when it closed, and as known now.

    ``orders`` holds every version of an order that was ever loaded. A month
    closes when the next one begins; a version is the one known at that moment
    if it was loaded before and the next version was not. Repeated loads of
    one version go before the versions of an order are put in a row.
    """
    month = month_start("order_date")
    versions = orders.select(
        "order_id", "_loaded_at", month.alias("order_month"), is_not_cancelled("status").alias("counts"), "total_amount").distinct()
    loads = Window.partitionBy("order_id")
    closes = midnight(F.add_months("order_month", 1))
    following = F.lead("_loaded_at").over(loads.orderBy("_loaded_at"))
    known = versions.select(
        "order_month", "counts", "total_amount",
        ((F.col("_loaded_at") < closes) & (following.isNull() | (following >= closes))).alias("at_close"),
        following.isNull().alias("now"),
        (F.min("_loaded_at").over(loads) >= closes).alias("late")).where("counts AND (at_close OR now)")

    def revenue(state: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(state), F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)")

    return known.groupBy("order_month").agg(
        F.count_if("at_close").alias("orders_at_close"), revenue("at_close").alias("revenue_at_close"),
        F.count_if("now").alias("orders_now"), revenue("now").alias("revenue_now"),
        F.count_if(F.col("now") & F.col("late")).alias("late_orders")).select(
        "order_month", "orders_at_close", "revenue_at_close", "orders_now", "revenue_now",
        (F.col("revenue_now") - F.col("revenue_at_close")).alias("restated"), "late_orders")


def sku_rationalization(products: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Active products ranked by net revenue within their category, with the share of all up to each.

    Sales are added up per product before they meet the products. One category
    may hold most products, so the ranking doesn't gather a category in one
    task: products are dealt out in ranking order, each task ranks its slice,
    and the totals of the slices ahead are added.
    """
    sales = (lines.select("order_id", "product_id", "quantity", net_amount().alias("net"))
             .join(sold_orders(orders).select("order_id", "order_date"), "order_id")
             .groupBy("product_id").agg(F.sum("net").alias("net"), F.sum("quantity").alias("sold"),
                                        F.max("order_date").alias("last_sold")))
    listed = products.where("is_active").join(sales, "product_id", "left").select(
        "product_id", "product_name", "category",
        F.coalesce("net", F.lit(0)).cast("decimal(38,6)").alias("net_revenue"),
        F.coalesce("sold", F.lit(0)).cast("bigint").alias("units"),
        (F.col("net") - F.col("unit_cost") * F.col("sold")).cast("decimal(38,6)").alias("total_profit"), "last_sold")

    ranking = [F.desc("net_revenue"), F.col("product_id")]
    dealt = cut(listed.repartitionByRange("category", *ranking).withColumn("slice", F.spark_partition_id()))
    slices = dealt.groupBy(F.col("category").alias("of_category"), F.col("slice").alias("of_slice")).agg(
        F.count(F.lit(1)).alias("size"), F.sum("net_revenue").alias("revenue"))
    category = Window.partitionBy("of_category")
    ahead = category.orderBy("of_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("of_category", "of_slice", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("ranked_ahead"),
                           F.coalesce(F.sum("revenue").over(ahead), F.lit(0)).alias("revenue_ahead"),
                           F.sum("revenue").over(category).alias("category_revenue"))
    within = Window.partitionBy("category", "slice").orderBy(*ranking)
    up_to_here = F.sum("net_revenue").over(within.rowsBetween(Window.unboundedPreceding, 0)) + F.col("revenue_ahead")
    return dealt.join(slices, F.col("category").eqNullSafe(F.col("of_category")) & (F.col("slice") == F.col("of_slice"))).select(
        *listed.columns, (F.row_number().over(within) + F.col("ranked_ahead")).cast("int").alias("revenue_rank"),
        F.when(F.col("category_revenue") > 0, ratio(up_to_here, F.col("category_revenue"))).alias("cumulative_share"))
