"""Order-grain and line-grain sales facts.

A sold order is any order row whose status is not NULL and not exactly
'cancelled'. Repeated order rows are kept, so a line pairs with every sold
row of its order. Lines join orders on ``order_id`` with a shuffle join (both
sides grow with the business); Spark broadcasts products
while their measured size is small, which also keeps a hot product from
skewing a shuffle, and splits skewed partitions beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import date_key, equals, flag, is_not_cancelled
from .staging import LINE_AMOUNT, LINE_COLUMNS, line_amounts, margin_amount, margin_fraction


def sold_orders(orders: DataFrame) -> DataFrame:
    """Order rows that count as sales: status not NULL and not 'cancelled'."""
    return orders.filter(is_not_cancelled("status"))


def fact_orders(stg_orders: DataFrame) -> DataFrame:
    """Order-grain fact of sold orders with a date key and a delivery flag."""
    return sold_orders(stg_orders).select(
        "order_id", "order_date", "customer_id", "store_id", "status", "subtotal",
        "tax_amount", "shipping_cost", "discount_amount", "total_amount", "payment_method",
        "shipping_method", "is_completed", "is_returned_or_cancelled", "has_discount",
        "order_year", "order_month", "order_quarter",
        date_key("order_date").alias("date_key"),
        F.col("customer_id").alias("customer_key_scd1"),
        F.when(equals("status", "delivered"), 1).otherwise(0).alias("is_delivered_flag"),
    )


def product_attributes(products: DataFrame) -> DataFrame:
    """The product columns the line facts carry, keyed by product_id."""
    return products.select(
        "product_id", "product_name", "category", "subcategory", "department", "brand",
        F.col("unit_cost").alias("product_unit_cost"),
        F.col("list_price").alias("product_list_price"),
        margin_amount().alias("product_margin_amount"),
        margin_fraction().alias("product_margin_pct"),
    )


def _order_context(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id", "order_date", "customer_id", "store_id",
        F.col("status").alias("order_status"),
        equals("status", "delivered").alias("is_completed"),
        flag(F.col("status").isin("returned", "cancelled")).alias("is_returned_or_cancelled"),
        "shipping_method",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        F.quarter("order_date").alias("order_quarter"),
    )


def line_fact(raw_lines: DataFrame, raw_orders: DataFrame, raw_products: DataFrame,
              product_how: str = "left", together: Sequence[str] = ()) -> DataFrame:
    """Every pair of a raw line and a sold order row with its order_id.

    Product attributes come from a left join (NULL for unknown products);
    ``cost_total`` and ``profit`` are NULL when the product or its cost is
    unknown. ``product_how="inner"`` keeps only lines of known products. Rows
    that agree in the order columns ``together`` are brought together for a
    partitioned table.
    """
    orders = _order_context(sold_orders(raw_orders))
    products = product_attributes(raw_products)
    # Derived amounts are computed after the join: the shuffle then carries the
    # narrow raw columns, and the arithmetic runs in the parallel post-shuffle stage.
    joined = (raw_lines.select(*LINE_COLUMNS).join(orders, "order_id", "inner")
              .join(products, "product_id", product_how))
    if together:
        joined = joined.hint("rebalance", *together)
    cost = (F.col("quantity") * F.col("product_unit_cost")).cast(LINE_AMOUNT)
    return joined.select(
        *LINE_COLUMNS, *line_amounts(),
        *[c for c in joined.columns if c not in LINE_COLUMNS],
        date_key("order_date").alias("date_key"),
        cost.alias("cost_total"),
        (F.col("net_line_total") - cost).cast(LINE_AMOUNT).alias("profit"),
    )


FACT_ORDER_ITEMS_COLUMNS = (
    "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct",
    "line_total", "has_discount", "discount_amount", "gross_line_total", "net_line_total",
    "order_date", "customer_id", "store_id", "order_status", "is_completed", "order_year",
    "order_month", "order_quarter", "category", "subcategory", "department", "brand",
    "product_margin_amount", "product_margin_pct", "date_key", "cost_total", "profit")


def fact_order_items(raw_lines: DataFrame, raw_orders: DataFrame, raw_products: DataFrame,
                     together: Sequence[str] = ()) -> DataFrame:
    """Line-grain fact of sold lines with order context, product attributes and profit; see ``line_fact``."""
    return line_fact(raw_lines, raw_orders, raw_products, together=together).select(*FACT_ORDER_ITEMS_COLUMNS)


def int_order_items_enriched(raw_lines: DataFrame, raw_orders: DataFrame,
                             raw_products: DataFrame) -> DataFrame:
    """Every line, cancelled and orphaned too, with order context and product attributes."""
    orders = _order_context(raw_orders).drop("is_completed", "is_returned_or_cancelled")
    products = product_attributes(raw_products)
    joined = (raw_lines.select(*LINE_COLUMNS).join(orders, "order_id", "left")
              .join(products, "product_id", "left"))
    return joined.select(
        *LINE_COLUMNS, *line_amounts(),
        "order_date", "customer_id", "order_status",
        equals("order_status", "delivered").alias("is_completed"),
        flag(F.col("order_status").isin("returned", "cancelled"))
        .alias("is_returned_or_cancelled"),
        "shipping_method", "store_id", "order_year", "order_month", "order_quarter",
        "product_name", "category", "subcategory", "department", "brand",
        "product_unit_cost", "product_list_price", "product_margin_amount",
        "product_margin_pct",
    )
