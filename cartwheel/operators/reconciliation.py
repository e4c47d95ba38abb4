"""Comparisons of amounts that should agree, and profiles of whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import flag
from .incremental import latest_per_key

AMOUNT = "decimal(38,6)"


def order_amounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose subtotal differs from their lines, or whose total differs from its parts.

    Orders count in their newest version and lines once, so loading a row
    twice changes nothing. A difference with a missing amount is NULL and
    reported too.
    """
    newest = latest_per_key(orders.select("order_id", "subtotal", "tax_amount", "shipping_cost", "discount_amount",
                                          "total_amount", "_loaded_at"), "order_id", "_loaded_at")
    # One sort by order and line tells copies and the last line of each order, which then takes the order's total.
    in_order = Window.partitionBy("order_id").orderBy("order_item_id", "line_total")
    line = F.struct("order_item_id", "line_total")
    once = lines.select("order_id", F.when(~F.lag(line).over(in_order).eqNullSafe(line), F.col("line_total")).alias("line_total"),
                        F.lead(F.lit(True)).over(in_order).isNull().alias("last"))
    total = F.sum("line_total").over(Window.partitionBy("order_id"))
    sums = once.select("order_id", "last", total.cast("decimal(22,2)").alias("lines_total")).filter("last").drop("last")
    parts = F.col("subtotal") + F.col("tax_amount") + F.col("shipping_cost") - F.col("discount_amount")
    compared = newest.join(sums, "order_id", "left").select(
        "order_id", "subtotal", "total_amount", "lines_total",
        (F.col("subtotal") - F.col("lines_total")).cast("decimal(23,2)").alias("lines_difference"),
        (F.col("total_amount") - parts).cast("decimal(16,2)").alias("parts_difference"))
    return compared.filter(~(flag(F.col("lines_difference") == 0) & flag(F.col("parts_difference") == 0)))


def compare_totals(totals: list[tuple[str, str, DataFrame, Column]]) -> DataFrame:
    """Each (measure, model, table, total) against the first model listed for its measure.

    All totals of one table are taken in one pass over it.
    """
    tables: dict[int, tuple[DataFrame, list[Column]]] = {}
    measures = set()
    for measure, model, df, total in totals:
        tables.setdefault(id(df), (df, []))[1].append(F.struct(
            F.lit(measure).alias("measure"), F.lit(model).alias("model_name"), total.cast(AMOUNT).alias("value"),
            F.lit(measure not in measures).alias("first")))
        measures.add(measure)
    values = reduce(DataFrame.unionByName, [df.agg(F.array(*own).alias("totals")).select(F.inline("totals"))
                                            for df, own in tables.values()])
    base = F.max(F.when(F.col("first"), F.col("value"))).over(Window.partitionBy("measure"))
    difference = (F.col("value") - base).cast(AMOUNT)
    return values.select("measure", "model_name", "value", difference.alias("difference"), flag(difference == 0).alias("agrees"))


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """A row per column of ``df``: rows, missing and distinct values, smallest and largest value as text.

    Distinct values are grouped as (column, text) pairs, which spreads every
    column over all tasks. Each task reads a single column, so it holds the
    different values of that one only.
    """
    def text(value: Column, kind: str) -> Column:
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS") if kind.startswith("timestamp") else value.cast("string")

    summary = df.agg(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(c).isNull()).alias("null_count"),
        text(F.min(c), kind).alias("min_value"), text(F.max(c), kind).alias("max_value")) for c, kind in df.dtypes])
        .alias("columns")).select(F.inline("columns"))
    values = reduce(DataFrame.union, [
        df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    distinct = values.groupBy("column_name").agg(F.count_distinct("value").alias("distinct_count"))
    return summary.join(distinct, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", "row_count", "null_count",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"), "min_value", "max_value")
