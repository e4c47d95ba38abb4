"""Compare a Spark result with a DuckDB result as multisets of rows.

Decimals and doubles compare numerically with a small relative tolerance,
dates and timestamps by value, and rows in any order.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "plans" / "sql"
TABLES = ("raw_customers", "raw_products", "raw_stores", "raw_categories", "raw_subcategories",
          "raw_orders", "raw_order_items", "customer_updates")


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name, from the .sql files beside the jobs."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def duckdb_rows(sql: str, base_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float, int)):
        x = float(v)
        if math.isnan(x):
            return "nan"
        if x == 0:
            return 0.0
        digits = 9 - int(math.floor(math.log10(abs(x))))
        return round(x, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _coarse(v):
    """A sort key that puts nearly equal numbers next to each other."""
    v = _norm(v)
    if isinstance(v, float) and v != 0:
        return ("n", round(v, 5 - int(math.floor(math.log10(abs(v))))))
    return ("n", v) if isinstance(v, (int, float)) and not isinstance(v, bool) else (
        "z", "" if v is None else str(v))


def _close(x, y, rel: float = 1e-9) -> bool:
    x, y = _norm(x), _norm(y)
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= rel * max(abs(x), abs(y), 1e-12)
    return x == y


def diff(spark_names, spark_rows, ref_names, ref_rows, limit: int = 5) -> str | None:
    """None when the results agree, else a short description of the difference.

    Rows are compared as multisets; numbers that differ only in the last
    digits of a double (summation order) count as equal.
    """
    if list(spark_names) != list(ref_names):
        return f"columns differ: {list(spark_names)} vs {list(ref_names)}"
    a, b = normalise(spark_rows), normalise(ref_rows)
    if a == b:
        return None
    if len(spark_rows) == len(ref_rows):
        key = lambda r: tuple(_coarse(v) for v in r)
        pairs = zip(sorted(spark_rows, key=key), sorted(ref_rows, key=key))
        bad = [(x, y) for x, y in pairs if not all(_close(u, v) for u, v in zip(x, y))]
        if not bad:
            return None
        return f"{len(bad)} rows differ, for example {[tuple(map(_norm, p)) for p in bad[0]]}"
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"rows {sum(a.values())} vs {sum(b.values())}; only in job: {only_a}; "
            f"only in reference: {only_b}")
