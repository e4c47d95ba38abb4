"""Dimensions: product (star and snowflake), store, calendar and type 1 customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import date_key, fiscal_quarter, ntz
from .staging import stg_customers, stg_products, stg_stores


def dim_product_star(raw_products: DataFrame) -> DataFrame:
    """Denormalised product dimension: staged columns plus category, department, brand copies."""
    return stg_products(raw_products).select(
        "*",
        F.col("category").alias("product_category"),
        F.col("department").alias("product_department"),
        F.col("brand").alias("product_brand"),
    )


def dim_store(raw_stores: DataFrame) -> DataFrame:
    return stg_stores(raw_stores)


def _resolve_taxonomy(products: DataFrame, raw_subcategories: DataFrame,
                      raw_categories: DataFrame, how: str = "left") -> DataFrame:
    """Products to subcategories by exact name, then to categories by id.

    The category columns, its id included, come from the category row, so they are
    NULL when a subcategory names an unknown category. A subcategory name held twice yields two rows per product.
    """
    categories = raw_categories.select(
        F.col("category_id").alias("_category"), "category_id", "category_name", "category_description")
    taxonomy = (raw_subcategories.select("subcategory_id", "subcategory_name",
                                         F.col("category_id").alias("_category"))
                .join(categories, "_category", "left"))
    return products.join(
        taxonomy, products["subcategory"] == taxonomy["subcategory_name"], how)


def int_product_snowflake(raw_products: DataFrame, raw_subcategories: DataFrame,
                          raw_categories: DataFrame) -> DataFrame:
    """Products resolved through the normalised taxonomy, keeping unmatched products."""
    staged = stg_products(raw_products).drop("launch_date")
    resolved = _resolve_taxonomy(staged, raw_subcategories, raw_categories)
    return resolved.select(
        *staged.columns, "subcategory_id", "subcategory_name", "category_id",
        "category_name", "category_description")


def dim_product_snowflake(raw_products: DataFrame, raw_subcategories: DataFrame,
                          raw_categories: DataFrame) -> DataFrame:
    """Snowflake product dimension: staged columns plus taxonomy keys and names."""
    staged = stg_products(raw_products)
    resolved = _resolve_taxonomy(staged, raw_subcategories, raw_categories)
    return resolved.select(
        *staged.columns, "subcategory_id", "category_id", "category_name",
        "category_description")


DEFAULT_CALENDAR = (dt.date(2023, 1, 1), dt.date(2025, 12, 31))


def calendar_from_range(bounds: DataFrame) -> DataFrame:
    """One calendar row per day from ``start`` to ``end`` of each row of ``bounds``.

    Both ends are included. Weekends are Sunday (1) and Saturday (7); the
    fiscal year is the calendar year.
    """
    days = bounds.select(F.explode(F.sequence("start", "end")).alias("date"))
    d = F.col("date")
    month = F.month(d)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        month.alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.upper(F.date_format(d, "E")).alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        month.isin(11, 12).alias("is_holiday_season"),
        F.trunc(d, "year").alias("fiscal_year_start"),
        F.trunc(d, "month").alias("fiscal_month_start"),
        fiscal_quarter(d).alias("fiscal_quarter"),
        F.concat(F.lit("H"), F.ceil(month / 6).cast("string")).alias("fiscal_half"),
    )


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_CALENDAR[0],
             end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """Calendar dimension over a fixed range (default 2023-01-01 to 2025-12-31)."""
    bounds = spark.createDataFrame([(start, end)], "start date, end date")
    return calendar_from_range(bounds)


def dim_date_for(orders: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Calendar spanning every date of ``date_col`` in ``orders``."""
    bounds = orders.agg(F.min(date_col).alias("start"), F.max(date_col).alias("end"))
    return calendar_from_range(bounds.filter(F.col("start").isNotNull()))


def dim_customer_scd1(raw_customers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type 1 customer dimension: latest staged values stamped with the build time."""
    return stg_customers(raw_customers).select(
        "customer_id", "first_name", "last_name", "email", "signup_date",
        F.col("customer_status").alias("status"),
        "acquisition_channel", "lifetime_value", "region", "country", "full_name",
        "is_active", "acquisition_type",
        ntz(as_of).alias("updated_at"),
    )
