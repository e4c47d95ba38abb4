"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Text that stands for NULL inside a surrogate key, so that a NULL part still
# yields a key (the convention of the dbt_utils surrogate key macro).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Status values that the sources promise; anything else is a data-quality finding.
ORDER_STATUSES = ("delivered", "returned", "cancelled")
CUSTOMER_STATUSES = ("active", "inactive", "churned")
ACQUISITION_CHANNELS = ("organic", "referral", "paid_search", "social", "email")
SHIPPING_METHODS = ("standard", "express")
STORE_TYPES = ("flagship", "standard", "international")


def hundredth() -> Column:
    """The exact decimal 0.01; multiplying by it keeps decimal arithmetic exact."""
    return F.lit(Decimal("0.01"))


def ntz(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ``date`` (taken as wall time)."""
    return F.lit(value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
                 ).cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """A boolean that is false, never NULL, when the condition is NULL."""
    return F.coalesce(condition, F.lit(False))


def is_not_cancelled(status: str | Column = "status") -> Column:
    """An order counts as sold unless its status is NULL or exactly 'cancelled'."""
    s = col(status)
    return s.isNotNull() & (s != F.lit("cancelled"))


def equals(c: str | Column, value: str) -> Column:
    """Exact text comparison as a non-NULL flag (case and spaces matter)."""
    return flag(col(c) == F.lit(value))


def date_text(c: str | Column) -> Column:
    """A date as ``yyyy-MM-dd`` text (the cast is faster than a format pattern)."""
    return col(c).cast("date").cast("string")


def surrogate_key(*parts: str | Column) -> Column:
    """Deterministic hex MD5 key of the parts joined by '-'.

    Dates hash as ``yyyy-MM-dd`` and NULL parts as a fixed marker, so the
    same values always give the same key on any engine.
    """
    texts = []
    for p in parts:
        c = col(p)
        texts.append(F.coalesce(c.cast("string"), F.lit(SURROGATE_NULL)))
    return F.md5(F.concat_ws("-", *texts))


def date_key(c: str | Column) -> Column:
    """Surrogate key of a calendar date."""
    return F.md5(date_text(c))


def first_within(key: str, *values: str | Column) -> Column:
    """True on one row per distinct combination of ``values`` among the rows of a ``key``.

    Counting these rows counts distinct keys per combination. It needs a row's
    key only, not a table of all keys, so rows that a join left grouped by
    ``key`` are counted in passing. Meant for few combinations per key.
    """
    value = F.struct(*values)
    so_far = Window.partitionBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return ~F.array_contains(F.collect_set(value).over(so_far), value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double, NULL when the divisor is 0."""
    return F.when(denominator != 0,
                  F.lit(100.0) * numerator.cast("double") / denominator.cast("double"))


def guarded_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """scale * numerator / denominator as a double, 0 unless the divisor is positive."""
    return F.when(denominator > 0,
                  F.lit(scale) * numerator.cast("double") / denominator.cast("double")
                  ).otherwise(F.lit(0.0))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def week_start(c: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(col(c), "week")


def fiscal_quarter(c: str | Column) -> Column:
    """'Q1'..'Q4'; the fiscal year is the calendar year."""
    return F.concat(F.lit("Q"), F.quarter(col(c)).cast("string"))


def round_half_up_cents(total: str, count: str) -> Column:
    """total / count rounded half away from zero to cents, exactly.

    ``total`` names a decimal column with two places and ``count`` a positive
    integer column. The quotient is taken on whole cents with integer
    division, so no intermediate rounding of a long decimal quotient can flip
    a half.
    """
    cents = f"cast({total} * 100 as bigint)"
    magnitude = F.expr(f"(abs({cents}) * 2 + {count}) div ({count} * 2)")
    signed = F.when(F.expr(cents) < 0, -magnitude).otherwise(magnitude)
    return F.when(F.col(count) > 0,
                  (signed.cast("decimal(38,0)") * hundredth()).cast("decimal(24,2)"))
