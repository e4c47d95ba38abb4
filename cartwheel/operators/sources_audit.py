"""Audits of the raw sources: key counts, required columns, load freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ntz

WARN_AFTER_HOURS = 12.0
ERROR_AFTER_HOURS = 24.0


def key_profile(name: str, df: DataFrame, key: str | None) -> DataFrame:
    """One row: source_name, row_count, null_key_rows, repeated_key_rows.

    Rows are first counted per key value (partially aggregated on the map
    side), then the counts are summed, so a hot key costs nothing extra.
    """
    if key is None:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source_name"), "row_count",
            F.lit(0).cast("bigint").alias("null_key_rows"),
            F.lit(0).cast("bigint").alias("repeated_key_rows"))
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("null_key_rows"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0))
        .alias("repeated_key_rows"),
    ).select(F.lit(name).alias("source_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("row_count", "null_key_rows", "repeated_key_rows")])


def freshness(name: str, df: DataFrame, as_of: dt.datetime, loaded_at: str = "_loaded_at",
              warn_hours: float = WARN_AFTER_HOURS,
              error_hours: float = ERROR_AFTER_HOURS) -> DataFrame:
    """One row: how old the newest load is at ``as_of`` and whether that passes.

    ``error`` past ``error_hours`` or for an empty table, ``warn`` past
    ``warn_hours``, else ``pass``; a load exactly on a limit takes the milder class.
    """
    newest = df.agg(F.max(F.col(loaded_at).cast("timestamp_ntz")).alias("max_loaded_at"))
    age = (F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), ntz(as_of))
           .cast("double") / F.lit(3_600_000_000.0))
    status = (F.when(F.col("max_loaded_at").isNull() | (F.col("age_hours") > error_hours),
                     "error")
              .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"))
    return (newest.select(F.lit(name).alias("source_name"), "max_loaded_at",
                          age.alias("age_hours"))
            .select("source_name", "max_loaded_at", "age_hours", status.alias("status")))


def row_counts(tables: dict[str, DataFrame], name_col: str = "model_name") -> DataFrame:
    """One row per table with its row count, as a post-build audit.

    Each count runs on the executors (Parquet tables answer from file
    footers); only the counts are unioned.
    """
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias(name_col), "row_count")
                      for name, df in tables.items()])


def union_all(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
