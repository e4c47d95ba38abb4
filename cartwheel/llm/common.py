"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import cartwheel
from cartwheel.session import cut

__all__ = ["cut", "is_held_out", "join_groups", "table", "text_of"]

HOT_SHARE = 1000
PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(cartwheel.__file__)))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder.

    Also tells Python workers on this machine (or a shared disk) where the
    driver found this package; elsewhere it is installed or sent by --py-files.
    """
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, PACKAGE_ROOT]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with a missing one as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def is_held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of ids that no model learns from (crc32 of the id as text, mod 5 = 0)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))

def join_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``groups``, which has one row per ``key`` and its number of rows as ``size``.

    Keys that hold over a thousandth of the grouped rows are fewer than a
    thousand, so every task gets those and their rows need no shuffle; only
    the rows of the other keys are dealt by key. ``how`` may be "left" to keep
    rows without a group.
    """
    groups = cut(groups)
    hot = groups.where(F.col("size") > F.lit((groups.agg(F.sum("size")).first()[0] or 0) // HOT_SHARE))
    cold = groups.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key, how))
