"""Data-quality checks: each returns the violating rows; an empty result passes.

A NULL predicate is never a violation. Generic checks (unique, not NULL,
relationships, accepted values) take column names and work on any table;
the warehouse tests are written against the built facts and dimensions.
Anti and semi joins are written as such, so Spark never materialises a
left outer join only to filter its NULLs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import CUSTOMER_STATUSES, ORDER_STATUSES, ntz
from .history import midnight


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` seen on more than one row, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def null_counts(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """(column_name, null_rows) for each column, in one pass over ``df``."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "null_rows")


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field``."""
    keys = parent.select(F.col(field).alias("_parent_key"))
    return (child.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison), with row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(F.col(column).alias("bad_value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def negative_revenue() -> Column:
    return F.col("total_amount") < 0


def check_revenue_non_negative(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.filter(negative_revenue()).select("order_id")


def invalid_profit(allow_negative: bool = False) -> Column:
    bad = F.col("profit") > F.col("net_line_total")
    return bad if allow_negative else bad | (F.col("profit") < 0)


def check_profit_validity(fact_lines: DataFrame, allow_negative: bool = False) -> DataFrame:
    """Sold lines whose profit exceeds their net revenue (or is negative, by default)."""
    return fact_lines.filter(invalid_profit(allow_negative)).select("order_item_id")


def no_quantity() -> Column:
    return F.col("quantity") <= 0


def check_quantity_positive(fact_lines: DataFrame) -> DataFrame:
    return fact_lines.filter(no_quantity()).select("order_item_id", "quantity")


def unknown_order_status() -> Column:
    return ~F.col("order_status").isin(*ORDER_STATUSES)


def check_order_status(fact_lines: DataFrame) -> DataFrame:
    """One row per sold line whose order status is outside the known statuses."""
    return fact_lines.filter(unknown_order_status()).select("order_id", "order_status")


def unknown_customer_status(status: str = "status") -> Column:
    return ~F.col(status).isin(*CUSTOMER_STATUSES)


def check_customer_status(dim_customers: DataFrame, status: str = "status") -> DataFrame:
    return (dim_customers.filter(unknown_customer_status(status))
            .select("customer_id", F.col(status).alias("status")))


def check_orphan_items(fact_lines: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Sold lines whose order_id (NULL included) is missing from the order fact."""
    keys = fact_orders.select(F.col("order_id").alias("_order_id"))
    return (fact_lines.join(keys, F.col("order_id") == F.col("_order_id"), "left_anti")
            .select("order_item_id"))


def check_orphan_orders(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sold orders whose customer_id (NULL included) is not in the customer dimension."""
    keys = dim_customers.select(F.col("customer_id").alias("_customer_id"))
    return (fact_orders.join(keys, F.col("customer_id") == F.col("_customer_id"), "left_anti")
            .select("order_id"))


def check_order_after_signup(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sold orders placed before their customer signed up (the same day passes)."""
    signups = dim_customers.select(F.col("customer_id").alias("_customer_id"), "signup_date")
    joined = fact_orders.join(signups, F.col("customer_id") == F.col("_customer_id"), "inner")
    return (joined.filter(F.col("order_date") < F.col("signup_date"))
            .select("order_id", "order_date", "signup_date"))


def check_scd2_no_overlaps(dim_scd2: DataFrame, strict: bool = False) -> DataFrame:
    """Versions that overlap another version (other key) of the same customer.

    Version a overlaps b when a starts before b ends and a is open or ends
    after b starts. As coded, an open b never overlaps; ``strict`` treats an
    open b as ending never.

    A customer's versions are swept once in order of time, so the cost grows
    with their number. When a version ends, all that started before it have
    been passed; it overlaps one of them if the latest end among those with
    another key is after its own start. For that the sweep keeps the latest
    end, and the latest one under any other key than that one's. Repeats of a
    version are counted before the sweep and given back after it.
    """
    versions = (dim_scd2.where("customer_id IS NOT NULL").groupBy("customer_id", "customer_key", "valid_from", "valid_to")
                .agg(F.count(F.lit(1)).cast("int").alias("copies")))
    end = F.coalesce("valid_to", ntz(dt.datetime.max)) if strict else F.col("valid_to")
    # Each version passes twice: when it starts, and when it ends and asks for overlaps.
    passes = versions.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("asks")).select(
        "*", F.when(F.col("asks"), F.col("valid_to")).otherwise(midnight("valid_from")).alias("at"),
        F.when(~F.col("asks") & end.isNotNull(), F.struct(end.alias("end"), F.col("customer_key").alias("key"))).alias("started"))
    # What starts at the very moment a version ends comes after it; open versions ask last of all.
    in_time = Window.partitionBy("customer_id").orderBy(F.col("at").asc_nulls_last(), F.col("asks") == F.col("at").isNull())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    swept = passes.withColumn("latest", F.max("started").over(so_far)).withColumn("before", F.lag("latest").over(in_time))
    # The earlier of two ends with different keys is the latest one under another key, or was so before.
    passed_over = F.when(F.col("before").isNotNull() & F.col("started").isNotNull()
                         & ~F.col("before.key").eqNullSafe(F.col("started.key")), F.least("before", "started"))
    swept = swept.withColumn("other", F.max(passed_over).over(so_far))
    others_end = F.when(F.col("latest.key").eqNullSafe(F.col("customer_key")), F.col("other.end")).otherwise(F.col("latest.end"))
    return (swept.where(F.col("asks") & (midnight("valid_from") < others_end))
            .select("customer_id", "valid_from", "valid_to", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
            .drop("copy"))


def check_scd2_one_current(dim_scd2: DataFrame, strict: bool = False) -> DataFrame:
    """Customers with more than one current row (``strict``: other than exactly one)."""
    counts = dim_scd2.groupBy("customer_id").agg(
        F.count_if(F.col("is_current")).alias("current_rows"))
    bad = (F.col("current_rows") != 1) if strict else (F.col("current_rows") > 1)
    return counts.filter(bad)


# The key of every model: never missing, never repeated.
MODEL_KEYS = {
    "stg_customers": "customer_id", "stg_products": "product_id", "stg_orders": "order_id",
    "stg_order_items": "order_item_id", "stg_stores": "store_id", "stg_categories": "category_id",
    "stg_subcategories": "subcategory_id", "int_product_snowflake": "product_id",
    "int_order_items_enriched": "order_item_id", "dim_customer_scd1": "customer_id",
    "dim_product_star": "product_id", "dim_product_snowflake": "product_id", "dim_store": "store_id",
    "dim_date": "date_key", "fact_orders": "order_id", "fact_order_items": "order_item_id",
}
# Further columns without repeats, and further ones that must hold a value.
UNIQUE_COLUMNS = {"dim_customer_scd2": ("customer_key",)}
REQUIRED_VALUES = {
    "dim_customer_scd2": ("customer_id", "is_current"), "fact_orders": ("total_amount",),
    "rpt_customer_performance": ("total_revenue",), "rpt_product_performance": ("total_revenue",),
    "stg_subcategories": ("category_id",),
}
TESTED_MODELS = tuple(dict.fromkeys([*MODEL_KEYS, *UNIQUE_COLUMNS, *REQUIRED_VALUES]))


def column_tests(models: dict[str, DataFrame]) -> DataFrame:
    """The column tests of ``models``, a row each: ``failures`` and ``status`` (pass or fail).

    A unique column fails once per repeated value, a required one once per
    missing value. With both taxonomy models, subcategories of unknown
    categories are counted too. One count per value answers both tests of a key.
    """
    found = []

    def add(model: str, counts: DataFrame, column: Column, test: Column) -> None:
        found.append(counts.select(F.lit(model).alias("model_name"), column.alias("column_name"),
                                   test.alias("test_name"), "failures"))

    for name, df in models.items():
        key = MODEL_KEYS.get(name)
        for column in ((key,) if key else ()) + UNIQUE_COLUMNS.get(name, ()):
            values = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            tests = {"unique": F.count_if(F.col("value").isNotNull() & (F.col("rows") > 1))}
            if column == key:
                tests["not_null"] = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).cast("bigint")
            counts = values.agg(*(count.alias(test) for test, count in tests.items()))
            add(name, counts.unpivot([], list(tests), "test", "failures"), F.lit(column), F.col("test"))
        if name in REQUIRED_VALUES:
            counts = null_counts(df, REQUIRED_VALUES[name]).withColumnRenamed("null_rows", "failures")
            add(name, counts, F.col("column_name"), F.lit("not_null"))
    if {"stg_subcategories", "stg_categories"} <= set(models):
        orphans = check_relationships(models["stg_subcategories"], "category_id", models["stg_categories"], "category_id")
        add("stg_subcategories", orphans.agg(F.count(F.lit(1)).alias("failures")), F.lit("category_id"), F.lit("relationships"))
    status = F.when(F.col("failures") > 0, "fail").otherwise("pass")
    return reduce(DataFrame.unionByName, found).withColumn("status", status)


@dataclass(frozen=True)
class WarehouseTest:
    """A test of the built warehouse and where it belongs.

    ``run`` returns the violating rows. Where a single row of the first model
    shows the violation, ``row`` is the condition for it.
    """
    name: str
    tag: str
    critical: bool
    models: tuple[str, ...]
    run: Callable[[dict[str, DataFrame]], DataFrame]
    row: Callable[[], Column] | None = None


REPORT_SCHEMA = "check_name string, tag string, is_critical boolean, violations bigint, status string"

WAREHOUSE_TESTS: tuple[WarehouseTest, ...] = (
    WarehouseTest("check_revenue_non_negative", "kpi_sanity", True, ("fact_orders",),
                  lambda m: check_revenue_non_negative(m["fact_orders"]), negative_revenue),
    WarehouseTest("check_profit_validity", "kpi_sanity", True, ("fact_order_items",),
                  lambda m: check_profit_validity(m["fact_order_items"]), invalid_profit),
    WarehouseTest("check_quantity_positive", "data_quality", True, ("fact_order_items",),
                  lambda m: check_quantity_positive(m["fact_order_items"]), no_quantity),
    WarehouseTest("check_order_status", "data_quality", False, ("fact_order_items",),
                  lambda m: check_order_status(m["fact_order_items"]), unknown_order_status),
    WarehouseTest("check_customer_status", "data_quality", False, ("dim_customer_scd1",),
                  lambda m: check_customer_status(m["dim_customer_scd1"]), unknown_customer_status),
    WarehouseTest("check_orphan_items", "referential_integrity", True,
                  ("fact_order_items", "fact_orders"),
                  lambda m: check_orphan_items(m["fact_order_items"], m["fact_orders"])),
    WarehouseTest("check_orphan_orders", "referential_integrity", False,
                  ("fact_orders", "dim_customer_scd1"),
                  lambda m: check_orphan_orders(m["fact_orders"], m["dim_customer_scd1"])),
    WarehouseTest("check_order_after_signup", "data_quality", False,
                  ("fact_orders", "dim_customer_scd1"),
                  lambda m: check_order_after_signup(m["fact_orders"], m["dim_customer_scd1"])),
    WarehouseTest("check_scd2_no_overlaps", "scd2", True, ("dim_customer_scd2",),
                  lambda m: check_scd2_no_overlaps(m["dim_customer_scd2"])),
    WarehouseTest("check_scd2_one_current", "scd2", True, ("dim_customer_scd2",),
                  lambda m: check_scd2_one_current(m["dim_customer_scd2"])),
)


def select_tests(tag: str | None = None, model: str | None = None) -> list[WarehouseTest]:
    """Tests carrying ``tag`` and/or touching ``model``; all tests when both are None.

    Critical tests carry ``critical`` as a second tag.
    """
    return [t for t in WAREHOUSE_TESTS
            if (tag is None or t.tag == tag or (tag == "critical" and t.critical)) and (model is None or model in t.models)]


def quality_report(models: dict[str, DataFrame], tests: list[WarehouseTest]) -> DataFrame:
    """One row per test: name, tag, criticality, violation count, pass or fail.

    All tests that look at single rows of one model share one pass over it;
    each of the others counts its violations in its own. Only the counts are
    brought together.
    """
    counts = [t.run(models).agg(F.count(F.lit(1)).alias("violations")).select(F.lit(t.name).alias("check_name"), "violations")
              for t in tests if t.row is None]
    by_row: dict[str, list[WarehouseTest]] = {}
    for t in tests:
        if t.row is not None:
            by_row.setdefault(t.models[0], []).append(t)
    for model, own in by_row.items():
        wide = models[model].agg(*(F.count_if(t.row()).alias(t.name) for t in own))
        counts.append(wide.unpivot([], [t.name for t in own], "check_name", "violations"))
    if not counts:
        return SparkSession.active().createDataFrame([], REPORT_SCHEMA)

    def of_test(value: Callable[[WarehouseTest], object]) -> Column:
        return F.element_at(F.create_map(*(F.lit(x) for t in tests for x in (t.name, value(t)))), F.col("check_name"))

    return reduce(DataFrame.unionByName, counts).select(
        "check_name", of_test(lambda t: t.tag).alias("tag"), of_test(lambda t: t.critical).alias("is_critical"), "violations",
        F.when(F.col("violations") > 0, "fail").otherwise("pass").alias("status"))
