"""Staging: one cleaned, typed view per raw source.

Staging keeps every raw row (repeats included), drops the load timestamp and
passes raw values through unchanged; it only adds derived columns. Flags are
false, never NULL, on NULL input, and text comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import hundredth, equals, flag

LINE_AMOUNT = "decimal(24,6)"


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def acquisition_type(channel: str = "acquisition_channel") -> Column:
    c = F.col(channel)
    return (F.when(c.isin("organic", "referral"), "organic")
            .when(c.isin("paid_search", "social", "email"), "paid")
            .otherwise("other"))


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(
        "customer_id", "first_name", "last_name", "email", "signup_date",
        "customer_status", "acquisition_channel", "lifetime_value", "region", "country",
        full_name().alias("full_name"),
        equals("customer_status", "active").alias("is_active"),
        acquisition_type().alias("acquisition_type"),
    )


def margin_amount(list_price: str = "list_price", unit_cost: str = "unit_cost") -> Column:
    return F.col(list_price) - F.col(unit_cost)


def margin_fraction(list_price: str = "list_price", unit_cost: str = "unit_cost") -> Column:
    """(list - cost) / list rounded half away from zero to 4 places; NULL if list is 0."""
    return F.round(F.try_divide(margin_amount(list_price, unit_cost), F.col(list_price)),
                   4).cast("decimal(24,4)")


PRODUCT_COLUMNS = ("product_id", "product_name", "sku", "category", "subcategory",
                   "department", "brand", "unit_cost", "list_price", "weight_kg",
                   "is_active", "launch_date")


def stg_products(raw_products: DataFrame) -> DataFrame:
    return raw_products.select(
        *PRODUCT_COLUMNS,
        F.when(flag(F.col("is_active")), "Active").otherwise("Discontinued")
        .alias("product_status"),
        margin_amount().alias("margin_amount"),
        margin_fraction().alias("margin_pct"),
    )


def order_flags_and_parts() -> list[Column]:
    return [
        equals("status", "delivered").alias("is_completed"),
        flag(F.col("status").isin("returned", "cancelled")).alias("is_returned_or_cancelled"),
        equals("shipping_method", "express").alias("is_express_shipping"),
        flag(F.col("discount_amount") > 0).alias("has_discount"),
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        F.quarter("order_date").alias("order_quarter"),
    ]


ORDER_COLUMNS = ("order_id", "order_date", "customer_id", "status", "subtotal", "tax_amount",
                 "shipping_cost", "discount_amount", "total_amount", "payment_method",
                 "shipping_method", "store_id", "notes")


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.select(*ORDER_COLUMNS, *order_flags_and_parts())


LINE_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                "discount_pct", "line_total")


def net_amount(unit_price: str = "unit_price", quantity: str = "quantity",
               discount_pct: str = "discount_pct") -> Column:
    """unit_price * quantity * (1 - pct/100), exact with six places."""
    return (F.col(unit_price) * F.col(quantity)
            * (F.lit(1) - F.col(discount_pct) * hundredth())).cast(LINE_AMOUNT)


def line_amounts() -> list[Column]:
    """Derived line columns; the per-unit discount ignores quantity by design."""
    return [
        flag(F.col("discount_pct") > 0).alias("has_discount"),
        (F.col("unit_price") * F.col("discount_pct") * hundredth()).cast(LINE_AMOUNT)
        .alias("discount_amount"),
        (F.col("unit_price") * F.col("quantity")).cast(LINE_AMOUNT).alias("gross_line_total"),
        net_amount().alias("net_line_total"),
    ]


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    return raw_order_items.select(*LINE_COLUMNS, *line_amounts())


STORE_COLUMNS = ("store_id", "store_name", "store_type", "address", "city", "state",
                 "country", "region", "manager", "opened_date")


def stg_stores(raw_stores: DataFrame) -> DataFrame:
    return raw_stores.select(
        *STORE_COLUMNS,
        equals("store_type", "flagship").alias("is_flagship"),
        equals("store_type", "international").alias("is_international"),
        F.year(F.col("opened_date").cast("date")).alias("opened_year"),
    )


def stg_categories(raw_categories: DataFrame) -> DataFrame:
    return raw_categories.select("category_id", "category_name", "category_description")


def stg_subcategories(raw_subcategories: DataFrame) -> DataFrame:
    return raw_subcategories.select("subcategory_id", "subcategory_name", "category_id")
