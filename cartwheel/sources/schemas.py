"""Declared schemas of the eight raw commerce sources.

Keys are opaque strings; money is decimal(12,2), percents decimal(5,2) on a
0-100 scale, weights decimal(8,2). ``_loaded_at`` is the wall-clock UTC time
the loader landed the row, stored without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PERCENT = T.DecimalType(5, 2)
WEIGHT = T.DecimalType(8, 2)
LOADED_AT = T.StructField("_loaded_at", T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields] + [LOADED_AT])


S = T.StringType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": _schema(
        ("customer_id", S), ("email", S), ("first_name", S), ("last_name", S),
        ("signup_date", T.DateType()), ("customer_status", S), ("acquisition_channel", S),
        ("lifetime_value", MONEY), ("region", S), ("country", S)),
    "raw_products": _schema(
        ("product_id", S), ("product_name", S), ("sku", S), ("category", S),
        ("subcategory", S), ("department", S), ("brand", S), ("unit_cost", MONEY),
        ("list_price", MONEY), ("weight_kg", WEIGHT), ("is_active", T.BooleanType()),
        ("launch_date", T.DateType())),
    "raw_stores": _schema(
        ("store_id", S), ("store_name", S), ("store_type", S), ("address", S), ("city", S),
        ("state", S), ("country", S), ("region", S), ("manager", S),
        ("opened_date", T.DateType())),
    "raw_categories": _schema(
        ("category_id", S), ("category_name", S), ("category_description", S)),
    "raw_subcategories": _schema(
        ("subcategory_id", S), ("subcategory_name", S), ("category_id", S)),
    "raw_orders": _schema(
        ("order_id", S), ("order_date", T.DateType()), ("customer_id", S), ("status", S),
        ("subtotal", MONEY), ("tax_amount", MONEY), ("shipping_cost", MONEY),
        ("discount_amount", MONEY), ("total_amount", MONEY), ("payment_method", S),
        ("shipping_method", S), ("store_id", S), ("notes", S)),
    "raw_order_items": _schema(
        ("order_item_id", S), ("order_id", S), ("product_id", S), ("quantity", T.IntegerType()),
        ("unit_price", MONEY), ("discount_pct", PERCENT), ("line_total", MONEY)),
    "customer_updates": _schema(
        ("customer_id", S), ("email_change_date", T.DateType()), ("old_email", S),
        ("new_email", S), ("old_status", S), ("new_status", S), ("old_region", S),
        ("new_region", S)),
}

SOURCE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The declared key of each source: its first column. The change log has none.
SOURCE_KEYS: dict[str, str | None] = {
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_stores": "store_id",
    "raw_categories": "category_id",
    "raw_subcategories": "subcategory_id",
    "raw_orders": "order_id",
    "raw_order_items": "order_item_id",
    "customer_updates": None,
}

KEYED_SOURCES: tuple[str, ...] = tuple(n for n, k in SOURCE_KEYS.items() if k)

# Columns the sources declare required, beyond each keyed table's first column.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("customer_id",),
    "raw_products": ("product_id",),
    "raw_stores": ("store_id",),
    "raw_categories": ("category_id",),
    "raw_subcategories": ("subcategory_id",),
    "raw_orders": ("order_id", "customer_id", "order_date"),
    "raw_order_items": ("order_item_id", "order_id", "product_id"),
}

# Values each enumerated column accepts; anything else (other case, padding)
# is a data-quality finding. Order: (table, column, accepted values).
ACCEPTED_VALUES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("raw_orders", "status", ("delivered", "returned", "cancelled")),
    ("raw_customers", "customer_status", ("active", "inactive", "churned")),
    ("raw_customers", "acquisition_channel",
     ("organic", "referral", "paid_search", "social", "email")),
    ("raw_orders", "shipping_method", ("standard", "express")),
    ("raw_stores", "store_type", ("flagship", "standard", "international")),
)
