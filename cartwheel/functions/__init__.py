"""Column expressions shared by the operators."""

from .columns import (ACQUISITION_CHANNELS, CUSTOMER_STATUSES, hundredth, ORDER_STATUSES,
                      SHIPPING_METHODS, STORE_TYPES, SURROGATE_NULL, date_key, date_text,
                      equals, first_within, fiscal_quarter, flag, guarded_ratio, is_not_cancelled,
                      month_start, ntz, percent, ratio, round_half_up_cents, surrogate_key,
                      week_start)

__all__ = [
    "ACQUISITION_CHANNELS", "CUSTOMER_STATUSES", "hundredth", "ORDER_STATUSES",
    "SHIPPING_METHODS", "STORE_TYPES", "SURROGATE_NULL", "date_key", "date_text", "equals",
    "first_within", "fiscal_quarter", "flag", "guarded_ratio", "is_not_cancelled", "month_start", "ntz", "percent",
    "ratio", "round_half_up_cents", "surrogate_key", "week_start",
]
