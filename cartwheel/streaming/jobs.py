"""Structured Streaming jobs over raw tables as they land.

Each job reads a raw table as a file stream (the checkpoint records which
files were processed) and applies each batch to stored tables in
``foreachBatch``, in a way that a replay after a restart does not repeat.

- ``orders_latest_state``: the newest version of every order, whatever order
  the versions arrive in and whatever they change, dates included.
- ``daily_revenue``: revenue and order counts per order date, changed by what
  the orders of the batch change.
- ``order_lines_quarantine``: deduplicated valid lines in a clean table,
  invalid lines with a reason in a quarantine table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..functions import is_not_cancelled
from ..operators.incremental import latest_per_key
from ..session import cut
from ..sources import RAW_SCHEMAS, TableStore
from ..sources.tables import source_path

BUCKET, BUCKETS = "bucket", 16  # more buckets keep each at a few GB when there are billions of orders
MAX_FILES = 1000  # files per batch, so that a backlog is worked off in bounded steps
LATEST_ORDER_COLUMNS = ("order_id", "order_date", "customer_id", "status", "total_amount",
                        "store_id", "_loaded_at")


def stream_source(spark: SparkSession, base_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream with its declared schema.

    The path is a glob naming exactly the table, so it works whether the
    table is one file or a folder of files; new files are picked up as they land.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source_path(base_dir, name)
    return reader.parquet(path[:-1] + f"[{path[-1]}]")


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _order_schema() -> T.StructType:
    return T.StructType([RAW_SCHEMAS["raw_orders"][c] for c in LATEST_ORDER_COLUMNS])


def _progress(store: TableStore, name: str, buckets: int) -> str:
    """The checkpoint folder of the stream that feeds the orders table ``name``, which is made if there is none.

    The folder belongs to the table, so a stream whose table is gone from the
    catalog starts again from the first file.
    """
    if store.mark(name, "progress") is None:
        empty = store.spark.createDataFrame([], _order_schema().add(BUCKET, T.IntegerType()))
        store.write(name, empty, (BUCKET,), LATEST_ORDER_COLUMNS)
        store.set_mark(name, "buckets", str(buckets))
        store.set_mark(name, "progress", uuid.uuid4().hex)
    return f"{store.root}/_checkpoints/{name}-{store.mark(name, 'progress')}"


def merge_orders(store: TableStore, name: str, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored rows in the buckets that a batch's orders fall in, and what those buckets should hold."""
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(int(store.mark(name, "buckets")))).cast("int")
    new = cut(latest_per_key(batch, "order_id", "_loaded_at").withColumn(BUCKET, bucket))
    before = store.rows_in(name, store.partitions_of(name, new))
    return before, latest_per_key(before.unionByName(new), "order_id", "_loaded_at")


def upsert_orders(store: TableStore, name: str, batch: DataFrame) -> None:
    """Merge a batch of order versions into the stored table; replaying the batch changes nothing."""
    store.replace_partitions(name, merge_orders(store, name, batch)[1])


def orders_latest_state(spark: SparkSession, raw_dir: str, out_dir: str, max_files_per_trigger: int | None = MAX_FILES,
                        buckets: int = BUCKETS) -> DataFrame:
    """Keep the stored table ``orders_latest`` at one row per order, its newest version, and return it.

    The table is partitioned into ``buckets`` by hashed order id, and a batch
    reads and rewrites only the buckets of its orders. Processes everything
    available, then stops; rerunning resumes from the checkpoint and applies
    only new files.
    """
    store = TableStore(spark, out_dir)
    progress = _progress(store, "orders_latest", buckets)
    stream = stream_source(spark, raw_dir, "raw_orders", max_files_per_trigger).select(*LATEST_ORDER_COLUMNS)
    _run(stream.writeStream.outputMode("append")
         .foreachBatch(lambda batch, _: upsert_orders(store, "orders_latest", batch)), progress)
    return store.read("orders_latest")


DAILY_SCHEMA = "order_date date, revenue decimal(22,2), orders bigint, priced bigint"


def daily_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changes per order date when the orders ``before`` become those ``after``.

    An order that moved to another day is taken off its old one. ``priced``
    counts the orders that have a total.
    """
    def signed(orders: DataFrame, sign: int) -> DataFrame:
        return orders.filter(is_not_cancelled("status")).select(
            "order_date", (F.col("total_amount") * sign).alias("revenue"), F.lit(sign).alias("orders"),
            F.when(F.col("total_amount").isNotNull(), sign).otherwise(0).alias("priced"))

    return _per_day(signed(before, -1).unionByName(signed(after, 1)))


def _per_day(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("order_date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.sum("orders").alias("orders"), F.sum("priced").alias("priced"))
        .where("orders <> 0 OR priced <> 0 OR revenue <> 0"))


def daily_revenue(spark: SparkSession, raw_dir: str, out_dir: str, max_files_per_trigger: int | None = MAX_FILES,
                  buckets: int = BUCKETS) -> DataFrame:
    """Keep the stored table ``daily_revenue``: per order date, revenue and count
    of sold orders, counting only each order's newest version; returns it.

    A batch adds to the days what its orders change, found by comparing the
    touched buckets of the latest orders before and after. The daily table's
    data folder names the batch, so a replay after a stop adds nothing twice.
    """
    store = TableStore(spark, out_dir)
    daily_schema = spark.createDataFrame([], DAILY_SCHEMA).schema
    progress = _progress(store, "daily_revenue_orders", buckets)
    run = progress.rsplit("-", 1)[-1]

    def apply(batch: DataFrame, batch_id: int) -> None:
        before, after = merge_orders(store, "daily_revenue_orders", batch)
        after, done = cut(after), f"{run}-{batch_id}"
        known = store.exists("daily_revenue") and store.folder("daily_revenue").startswith(run)
        if not known or not store.folder("daily_revenue").startswith(f"{done}-"):
            days = daily_changes(before, after)
            if known:
                days = _per_day(store.read("daily_revenue").unionByName(days))
            store.write("daily_revenue", days, label=done)
        store.replace_partitions("daily_revenue_orders", after)

    _run(stream_source(spark, raw_dir, "raw_orders", max_files_per_trigger).select(*LATEST_ORDER_COLUMNS)
         .writeStream.outputMode("append").foreachBatch(apply), progress)
    return store.read("daily_revenue", daily_schema).select(
        "order_date", F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue"), "orders")


LINE_COLUMNS = tuple(RAW_SCHEMAS["raw_order_items"].fieldNames())


def line_problems(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with a ``reason``: NULL for valid lines, else why the line is invalid."""
    known = (products.select(F.col("product_id").alias("_pid"))
             .distinct().withColumn("_known", F.lit(True)))
    joined = lines.join(known, F.col("product_id") == F.col("_pid"), "left")
    reason = (F.when(F.col("quantity") <= 0, "non_positive_quantity")
              .when(F.col("product_id").isNull(), "missing_product_id")
              .when(F.col("_known").isNull(), "unknown_product")
              .when(F.col("line_total").isNull(), "missing_line_total"))
    return joined.select(*LINE_COLUMNS, reason.alias("reason"))


def order_lines_quarantine(spark: SparkSession, raw_dir: str, out_dir: str,
                           max_files_per_trigger: int | None = MAX_FILES) -> str:
    """Stream raw lines into ``clean_lines`` and ``quarantined_lines`` under ``out_dir``.

    Repeated lines are dropped across batches by the state store (keyed on
    order_item_id, whose repeats are identical). Each batch writes its own
    partition of both tables, overwriting it if the batch is replayed, so a
    restart never duplicates rows. Returns ``out_dir``.
    """
    products = spark.read.schema(RAW_SCHEMAS["raw_products"]).parquet(
        source_path(raw_dir, "raw_products"))
    stream = stream_source(spark, raw_dir, "raw_order_items", max_files_per_trigger)
    checked = line_problems(stream.dropDuplicates(["order_item_id"]), products)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (batch.filter(F.col("reason").isNull()).select(*LINE_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/clean_lines/batch_id={batch_id}"))
        (batch.filter(F.col("reason").isNotNull())
         .write.mode("overwrite").parquet(f"{out_dir}/quarantined_lines/batch_id={batch_id}"))
        batch.unpersist()

    _run(checked.writeStream.outputMode("append").foreachBatch(apply),
         f"{out_dir}/_checkpoints/order_lines")
    return out_dir


def read_batches(spark: SparkSession, path: str, columns: tuple[str, ...] | list[str],
                 schema) -> DataFrame:
    """All batch partitions of a table written by ``order_lines_quarantine``."""
    try:
        df = spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch_id=*")
    except AnalysisException:
        return spark.createDataFrame([], schema).select(*columns)
    return df.select(*columns)
