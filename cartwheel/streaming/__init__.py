"""Structured Streaming jobs over the raw tables."""

from .jobs import (daily_revenue, line_problems, order_lines_quarantine, orders_latest_state,
                   read_batches, stream_source, upsert_orders)

__all__ = ["daily_revenue", "line_problems", "order_lines_quarantine", "orders_latest_state",
           "read_batches", "stream_source", "upsert_orders"]
