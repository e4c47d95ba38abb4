"""Business KPIs evaluated at any grain, plus the KPI catalogue and a scorecard.

Each KPI is an aggregate over one of three inputs: sold order rows (the order
fact), sold lines (the line fact) or products. ``kpi(name, frame, by)``
groups by any columns and returns them plus one column named after the KPI.
Ratios and distinct counts are always recomputed from the facts at the
requested grain, never added up from a finer grain.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import equals, first_within, flag, percent, ratio


@dataclass(frozen=True)
class Kpi:
    name: str
    display_name: str
    source: str  # "orders", "lines" or "products"
    value: Callable[[], Column]
    definition: str
    formula: str
    grain: str
    filters: str
    owner: str
    category: str


def _delivered_customer() -> Column:
    return F.when(equals("status", "delivered"), F.col("customer_id"))


CATALOG: tuple[Kpi, ...] = (
    Kpi("total_revenue", "Total Revenue", "orders",
        lambda: F.sum("total_amount"),
        "All money taken on sold orders, tax, shipping and returns included.",
        "sum(total_amount) over sold orders", "Order", "Cancelled orders excluded",
        "Finance", "Revenue"),
    Kpi("total_orders", "Total Orders", "orders",
        lambda: F.count_if(equals("status", "delivered")),
        "How many orders reached the customer.",
        "count of orders with status delivered", "Order", "Delivered orders only",
        "Operations", "Orders"),
    Kpi("average_order_value", "Average Order Value", "orders",
        lambda: ratio(F.sum("total_amount"), F.count(F.lit(1))),
        "Revenue per sold order.",
        "sum(total_amount) / count of sold orders", "Order", "Cancelled orders excluded",
        "Marketing", "Revenue"),
    Kpi("total_customers", "Total Customers", "orders",
        lambda: F.countDistinct(_delivered_customer()),
        "Customers who received at least one order.",
        "distinct customer_id with a delivered order", "Customer",
        "Delivered orders only", "Marketing", "Customers"),
    Kpi("customer_lifetime_value", "Customer Lifetime Value", "orders",
        lambda: ratio(F.sum("total_amount"), F.countDistinct("customer_id")),
        "Revenue per ordering customer; the stored lifetime value is not used.",
        "sum(total_amount) / distinct customer_id over sold orders", "Customer",
        "Cancelled orders excluded", "Marketing", "Customers"),
    Kpi("conversion_rate", "Conversion Rate", "orders",
        lambda: percent(F.countDistinct(_delivered_customer()), F.countDistinct("customer_id")),
        "Share of ordering customers who had an order delivered, in percent.",
        "100 * distinct delivered customers / distinct ordering customers", "Customer",
        "Cancelled orders excluded", "Growth", "Customers"),
    Kpi("return_rate", "Return Rate", "orders",
        lambda: percent(F.count_if(equals("status", "returned")), F.count(F.lit(1))),
        "Share of sold orders that came back, in percent.",
        "100 * returned orders / sold orders", "Order", "Cancelled orders excluded",
        "Operations", "Quality"),
    Kpi("repeat_customer_rate", "Repeat Customer Rate", "orders",
        lambda: None,
        "Share of ordering customers with two or more sold orders, in percent.",
        "100 * customers with >= 2 sold orders / customers with any", "Customer",
        "Cancelled orders excluded", "Marketing", "Customers"),
    Kpi("product_margin", "Product Margin", "products",
        lambda: F.avg(F.when(flag(F.col("is_active")), F.col("margin_pct").cast("double"))),
        "Unweighted mean margin fraction of the active catalogue.",
        "avg(margin_pct) over active products", "Product", "Active products only",
        "Merchandising", "Products"),
    Kpi("express_shipping_pct", "Express Shipping Share", "orders",
        lambda: percent(F.count_if(equals("shipping_method", "express")), F.count(F.lit(1))),
        "Share of sold orders shipped express, in percent.",
        "100 * express orders / sold orders", "Order", "Cancelled orders excluded",
        "Logistics", "Operations"),
    Kpi("discount_rate", "Discount Rate", "orders",
        lambda: percent(F.count_if(flag(F.col("discount_amount") > 0)), F.count(F.lit(1))),
        "Share of sold orders carrying a discount, in percent.",
        "100 * orders with discount_amount > 0 / sold orders", "Order",
        "Cancelled orders excluded", "Marketing", "Revenue"),
    Kpi("total_profit", "Total Profit", "lines",
        lambda: F.sum("profit").cast("decimal(38,6)"),
        "Net line revenue minus product cost over sold lines.",
        "sum(profit) over sold lines", "Line", "Cancelled orders excluded",
        "Finance", "Profitability"),
    Kpi("profit_margin", "Profit Margin", "lines",
        lambda: percent(F.sum("profit"), F.sum("net_line_total")),
        "Profit as a percent of net line revenue.",
        "100 * sum(profit) / sum(net_line_total) over sold lines", "Line",
        "Cancelled orders excluded", "Finance", "Profitability"),
    Kpi("active_product_count", "Active Products", "products",
        lambda: F.count_if(flag(F.col("is_active"))),
        "Number of products currently for sale.",
        "count of products with is_active", "Product", "Active products only",
        "Merchandising", "Products"),
    Kpi("avg_products_per_order", "Lines per Order", "lines",
        lambda: ratio(F.count(F.lit(1)), F.countDistinct("order_id")),
        "Order lines per distinct sold order; counts lines, not units.",
        "count of sold lines / distinct order_id", "Order", "Cancelled orders excluded",
        "Merchandising", "Orders"),
)

KPIS: dict[str, Kpi] = {k.name: k for k in CATALOG}


def repeat_customer_rate(orders: DataFrame, by: list[str]) -> DataFrame:
    """100 * customers with two or more sold order rows / customers with any, per group."""
    per_customer = orders.groupBy(*by, "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_customer.groupBy(*by).agg(
        percent(F.count_if(F.col("_n") >= 2), F.count(F.lit(1))).alias("repeat_customer_rate"))


def kpi(name: str, frame: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Evaluate one KPI over ``frame`` grouped by ``by``.

    ``frame`` is the KPI's source: sold order rows, sold lines, or products.
    """
    if name not in KPIS:
        raise ValueError(f"unknown KPI {name!r}; known: {', '.join(KPIS)}")
    by = list(by)
    if name == "repeat_customer_rate":
        return repeat_customer_rate(frame, by)
    return frame.groupBy(*by).agg(KPIS[name].value().alias(name))


LEVELS = ("year", "quarter", "month", "day")


def _period(level: str, date: Column | None = None) -> Column:
    """The first day of the period of ``level`` that ``date`` (the order date, by default) lies in."""
    date = F.col("order_date") if date is None else date
    return date if level == "day" else F.trunc(date, level)


def _roll_up(days: DataFrame, sums: list[str], counts: list[str]) -> DataFrame:
    """Daily rows summed up per period of every level.

    ``sums`` add up at any level. Each of ``counts`` has a column per level,
    named like ``buyers_month``, with the day's share in the count of that level.
    """
    periods = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), _period(level).alias("period_start"),
                                           *(F.col(f"{c}_{level}").alias(c) for c in counts)) for level in LEVELS)))
    return (days.select(periods.alias("p"), *sums).groupBy("p.level", "p.period_start")
            .agg(*(F.sum(c).alias(c) for c in sums), *(F.sum(f"p.{c}").alias(c) for c in counts)))


def kpis_by_calendar_level(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order and line KPI for each year, quarter, month and day with sold orders.

    ``orders`` are sold order rows, ``lines`` sold lines. A customer or order
    counts on its first day within a period, so one row per day holds all that
    the longer levels need, and distinct counts are exact at every level.
    """
    def times(condition: Column) -> Column:
        return F.count_if(flag(condition))

    sums = ["sold", "revenue", "delivered", "returned", "express", "discounted"]
    customer_days = orders.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("sold"), F.sum("total_amount").alias("revenue"),
        times(equals("status", "delivered")).alias("delivered"), times(equals("status", "returned")).alias("returned"),
        times(equals("shipping_method", "express")).alias("express"), times(F.col("discount_amount") > 0).alias("discounted"))
    in_time = Window.partitionBy("customer_id").orderBy("order_date")
    day = F.struct("order_date", "sold")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    customer_days = customer_days.select(
        "*", F.lag(day).over(in_time).alias("before"), F.lag(day, 2).over(in_time).alias("two_before"),
        F.max(F.when(F.col("delivered") > 0, F.struct("order_date"))).over(earlier).alias("delivery"))

    def shares(level: str) -> list[Column]:
        def new_since(past: str) -> Column:
            return F.col(past).isNull() | ~_period(level, F.col(past)["order_date"]).eqNullSafe(_period(level))

        known, first = F.col("customer_id").isNotNull(), new_since("before")
        # The second sold row of a period comes on its first day, or on the next one.
        second = F.when(first, F.col("sold") >= 2).otherwise((F.col("before.sold") == 1) & new_since("two_before"))
        return [F.count_if(first).alias(f"customers_{level}"), F.count_if(first & known).alias(f"buyers_{level}"),
                F.count_if((F.col("delivered") > 0) & new_since("delivery") & known).alias(f"receivers_{level}"),
                F.count_if(second).alias(f"repeaters_{level}")]

    periods = _roll_up(customer_days.groupBy("order_date").agg(
        *(F.sum(c).alias(c) for c in sums), *(share for level in LEVELS for share in shares(level))),
        sums, ["customers", "buyers", "receivers", "repeaters"])
    sold, revenue, buyers, receivers = F.col("sold"), F.col("revenue").cast("decimal(22,2)"), F.col("buyers"), F.col("receivers")
    by_orders = periods.select(
        "level", "period_start", revenue.alias("total_revenue"), F.col("delivered").alias("total_orders"),
        ratio(revenue, sold).alias("average_order_value"), receivers.alias("total_customers"),
        ratio(revenue, buyers).alias("customer_lifetime_value"), percent(receivers, buyers).alias("conversion_rate"),
        percent(F.col("returned"), sold).alias("return_rate"),
        percent(F.col("repeaters"), F.col("customers")).alias("repeat_customer_rate"),
        percent(F.col("express"), sold).alias("express_shipping_pct"),
        percent(F.col("discounted"), sold).alias("discount_rate"))

    firsts = lines.select("order_date", "profit", "net_line_total", *(
        first_within("order_id", _period(level)).alias(f"first_{level}") for level in LEVELS))
    line_periods = _roll_up(firsts.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("profit").alias("profit"), F.sum("net_line_total").alias("net"),
        *(F.count_if(f"first_{level}").alias(f"orders_{level}") for level in LEVELS)), ["lines", "profit", "net"], ["orders"])
    by_lines = line_periods.select(
        "level", "period_start", F.col("profit").cast("decimal(38,6)").alias("total_profit"),
        percent(F.col("profit"), F.col("net")).alias("profit_margin"),
        ratio(F.col("lines"), F.col("orders")).alias("avg_products_per_order"))
    return by_orders.join(by_lines, ["level", "period_start"], "left")


def kpi_scorecard(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """All catalogue KPIs over all dates as (kpi_name, value) rows.

    KPIs of one source share a single aggregation pass; the repeat rate needs
    its own per-customer pass. The one-row results are unpivoted and unioned.
    """
    sources = {"orders": orders, "lines": lines, "products": products}
    parts = []
    for source, frame in sources.items():
        names = [k.name for k in CATALOG if k.source == source
                 and k.name != "repeat_customer_rate"]
        wide = frame.agg(*[KPIS[n].value().cast("double").alias(n) for n in names])
        parts.append(wide.unpivot([], names, "kpi_name", "value"))
    parts.append(repeat_customer_rate(orders, []).select(
        F.lit("repeat_customer_rate").alias("kpi_name"),
        F.col("repeat_customer_rate").cast("double").alias("value")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def kpi_catalog(spark: SparkSession) -> DataFrame:
    """The KPI catalogue as a small dimension for labelling KPI results."""
    rows = [(k.name, k.display_name, k.definition, k.formula, k.grain, k.filters, k.owner,
             "Refreshed daily", k.category) for k in CATALOG]
    return spark.createDataFrame(
        rows, "kpi_name string, kpi_display_name string, business_definition string, "
              "formula string, grain string, filters string, owner string, "
              "sla_notes string, category string")


def kpi_cards(scorecard: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scorecard values labelled for dashboard cards with the catalogue's names.

    The catalogue has one row per KPI, a fixed bound, so it is broadcast.
    """
    labels = F.broadcast(catalog.select("kpi_name", "kpi_display_name", "category",
                                        "business_definition"))
    return scorecard.join(labels, "kpi_name", "left").select(
        "kpi_name", "kpi_display_name", "category", "value", "business_definition")
