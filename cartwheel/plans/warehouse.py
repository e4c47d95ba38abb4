"""Full refresh of the warehouse and its data-test run.

``full_refresh`` builds every stored model from the raw sources in
dependency order: staging views first (lazy DataFrames), then dimensions,
facts and reports. Each model is written to a new folder, and its
table switches there only after the write succeeded, so a failed run leaves the
previous tables readable. Facts are partitioned by order year. Independent
models are written concurrently, and the data tests read the stored tables
back instead of recomputing them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..sources import TableStore, read_source, read_sources
from ..sources.schemas import SOURCE_NAMES
from ..operators.dimensions import (DEFAULT_CALENDAR, dim_customer_scd1, dim_date,
                                    dim_product_snowflake, dim_product_star, dim_store,
                                    int_product_snowflake)
from ..operators.facts import fact_order_items, fact_orders, int_order_items_enriched
from ..operators.history import dim_customer_scd2
from ..operators.quality import TESTED_MODELS, WarehouseTest, column_tests, quality_report, select_tests
from ..operators.kpis import kpi_catalog
from ..operators.reports import kpi_daily_metrics, rpt_customer_performance, rpt_product_performance
from ..operators.sources_audit import row_counts
from ..operators.staging import (stg_categories, stg_customers, stg_order_items, stg_orders,
                                 stg_products, stg_stores, stg_subcategories)

DEFAULT_AS_OF = dt.datetime(2026, 1, 1)
DEFAULT_THREADS = 4

# Stored models in the order they are built; facts are partitioned by order year.
STORED_MODELS = ("dim_date", "dim_store", "dim_product_star", "dim_product_snowflake",
                 "dim_customer_scd1", "dim_customer_scd2", "fact_orders",
                 "fact_order_items", "rpt_customer_performance", "rpt_product_performance")
LAYERS = {"dimensions": "dim_", "facts": "fact_", "reports": "rpt_"}
PARTITIONED = {"fact_orders": ("order_year",), "fact_order_items": ("order_year",)}

# Facts written by the tasks that read or join them: there are few years, so that gives large files without moving wide rows.
SPREAD = ("fact_orders", "fact_order_items")


def build_models(spark: SparkSession, raw: dict[str, DataFrame], as_of: dt.datetime,
                 calendar: tuple[dt.date, dt.date] = DEFAULT_CALENDAR):
    """Yield (model name, DataFrame) in dependency order, all lazy."""
    yield "dim_date", dim_date(spark, *calendar)
    yield "dim_store", dim_store(raw["raw_stores"])
    yield "dim_product_star", dim_product_star(raw["raw_products"])
    yield "dim_product_snowflake", dim_product_snowflake(
        raw["raw_products"], raw["raw_subcategories"], raw["raw_categories"])
    yield "dim_customer_scd1", dim_customer_scd1(raw["raw_customers"], as_of)
    yield "dim_customer_scd2", dim_customer_scd2(raw["raw_customers"], raw["customer_updates"])
    yield "fact_orders", fact_orders(stg_orders(raw["raw_orders"]))
    yield "fact_order_items", fact_order_items(
        raw["raw_order_items"], raw["raw_orders"], raw["raw_products"])
    yield "rpt_customer_performance", rpt_customer_performance(
        raw["raw_customers"], raw["raw_orders"])
    yield "rpt_product_performance", rpt_product_performance(
        raw["raw_products"], raw["raw_order_items"], raw["raw_orders"])


def write_all(store: TableStore, models, threads: int = DEFAULT_THREADS, prefix: str = "") -> None:
    """Write (name, DataFrame) pairs, up to ``threads`` Spark jobs at a time.

    ``prefix`` goes before the names of the tables.

    Stored models depend only on the raw sources, so they can be written
    concurrently; each still becomes current only when its own write has
    succeeded. The first failure is raised after the running writes finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = [pool.submit(store.write, prefix + name, df, PARTITIONED.get(name, ()), spread=name in SPREAD)
                   for name, df in models]
        for future in futures:
            future.result()


def full_refresh(spark: SparkSession, raw_dir: str, warehouse_dir: str,
                 as_of: dt.datetime = DEFAULT_AS_OF, threads: int = DEFAULT_THREADS,
                 only: Collection[str] = STORED_MODELS) -> DataFrame:
    """Rebuild the stored models in ``only`` (all of them by default) from ``raw_dir`` into ``warehouse_dir``.

    Models are built from lazily staged views and written with up to
    ``threads`` concurrent jobs. Returns one row per stored model with its
    row count, counted from the stored table.
    """
    store = TableStore(spark, warehouse_dir)
    raw = read_sources(spark, raw_dir, *SOURCE_NAMES)
    write_all(store, [(n, df) for n, df in build_models(spark, raw, as_of) if n in only], threads)
    return row_counts({name: store.read(name) for name in STORED_MODELS if name in only})


def select_models(chosen: Collection[str]) -> list[str]:
    """The stored models that ``chosen`` names, one by one or by layer (``dimensions``, ``facts``, ``reports``)."""
    unknown = sorted(set(chosen) - set(LAYERS) - set(STORED_MODELS))
    if unknown:
        raise ValueError(f"unknown models: {', '.join(unknown)}")
    prefixes = tuple(LAYERS[c] for c in chosen if c in LAYERS)
    return [name for name in STORED_MODELS if name in chosen or name.startswith(prefixes)]


def column_test_run(spark: SparkSession, raw_dir: str, warehouse_dir: str, models: Collection[str] = TESTED_MODELS,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build ``models`` and run their column tests; see ``column_tests``."""
    stored = [name for name in STORED_MODELS if name in models]
    if stored:
        full_refresh(spark, raw_dir, warehouse_dir, as_of, only=stored)
    raw = read_sources(spark, raw_dir, *SOURCE_NAMES)
    built = {name: build(raw[source]) for name, (source, build) in STAGING_VIEWS.items()}
    built["int_product_snowflake"] = int_product_snowflake(
        raw["raw_products"], raw["raw_subcategories"], raw["raw_categories"])
    built["int_order_items_enriched"] = int_order_items_enriched(
        raw["raw_order_items"], raw["raw_orders"], raw["raw_products"])
    built |= stored_models(spark, warehouse_dir, stored)
    return column_tests({name: built[name] for name in TESTED_MODELS if name in models})


STAGING_VIEWS = {
    "stg_customers": ("raw_customers", stg_customers),
    "stg_products": ("raw_products", stg_products),
    "stg_orders": ("raw_orders", stg_orders),
    "stg_order_items": ("raw_order_items", stg_order_items),
    "stg_stores": ("raw_stores", stg_stores),
    "stg_categories": ("raw_categories", stg_categories),
    "stg_subcategories": ("raw_subcategories", stg_subcategories),
}


def register_views(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> list[str]:
    """Publish every model of the warehouse under its own name for SQL access
    (``spark.sql("SELECT ... FROM fact_orders")``); returns the names.

    These are temporary views, computed from the raw tables when a question
    needs them. With ``warehouse_dir``, the stored models are read from there.
    """
    raw = read_sources(spark, raw_dir, *SOURCE_NAMES)
    models = {view: build(raw[source]) for view, (source, build) in STAGING_VIEWS.items()}
    models["int_order_items_enriched"] = int_order_items_enriched(
        raw["raw_order_items"], raw["raw_orders"], raw["raw_products"])
    models["int_product_snowflake"] = int_product_snowflake(
        raw["raw_products"], raw["raw_subcategories"], raw["raw_categories"])
    models["kpi_catalog"] = kpi_catalog(spark)
    models["kpi_daily_metrics"] = kpi_daily_metrics(raw["raw_orders"], raw["raw_order_items"], raw["raw_products"])
    models |= build_models(spark, raw, as_of) if warehouse_dir is None else stored_models(spark, warehouse_dir)
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return list(models)


def stored_models(spark: SparkSession, warehouse_dir: str,
                  names: Collection[str] = STORED_MODELS) -> dict[str, DataFrame]:
    """The stored tables of ``names`` (all models by default)."""
    store = TableStore(spark, warehouse_dir)
    return {name: store.read(name) for name in names}


def test_run(spark: SparkSession, raw_dir: str, warehouse_dir: str,
             tag: str | None = None, model: str | None = None,
             as_of: dt.datetime = DEFAULT_AS_OF, build: bool = True) -> DataFrame:
    """Build the models that the data tests read (unless ``build`` is False), run
    the tests over the stored tables, store the report and return it.

    ``tag`` or ``model`` selects a subset of the tests.
    """
    tests = select_tests(tag, model)
    read = {name for test in tests for name in test.models}
    if build and read:
        full_refresh(spark, raw_dir, warehouse_dir, as_of, only=read)
    report = quality_report(stored_models(spark, warehouse_dir, read), tests)
    store = TableStore(spark, warehouse_dir)
    store.write("data_test_report", report)
    return store.read("data_test_report")


CANDIDATE = "candidate_"  # goes before the name of a model that is not released yet
RELEASE_SCHEMA = ("model_name string, violations bigint, released boolean, "
                  "rows_before bigint, rows_built bigint, rows_after bigint")


def release_groups(tests: Collection[WarehouseTest]) -> list[set[str]]:
    """The stored models in groups that are released together: those that one test reads."""
    groups = [{name} for name in STORED_MODELS]
    for test in tests:
        touched = [g for g in groups if g & set(test.models)]
        groups = [g for g in groups if g not in touched] + [set().union(*touched)]
    return groups


def tested_release(store: TableStore, raw: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF,
                   threads: int = DEFAULT_THREADS) -> DataFrame:
    """Rebuild all models next to the published ones and publish those that pass their critical tests.

    The new versions are built and tested as tables of their own, so readers
    see the old ones until the tests are done. Models that one critical test
    reads are published together or not at all. A rejected version stays in
    its candidate table, where its rows can be looked into, until the next
    release. If the run fails, all published tables stay as they are.

    Returns one row per model: the violations found, whether it was released,
    and the rows of the old version (missing if there was none), of the new
    one, and of the one that readers see now.
    """
    def count(names: dict[str, str]) -> dict[str, int]:
        tables = {model: store.read(table) for model, table in names.items() if store.exists(table)}
        return {r["model_name"]: r["row_count"] for r in row_counts(tables).collect()} if tables else {}

    published = {name: name for name in STORED_MODELS}
    candidates = {name: CANDIDATE + name for name in STORED_MODELS}
    before = count(published)
    write_all(store, build_models(store.spark, raw, as_of), threads, CANDIDATE)
    built = count(candidates)

    tests = select_tests("critical")
    report = quality_report({name: store.read(table) for name, table in candidates.items()}, tests)
    found = {r["check_name"]: r["violations"] for r in report.collect()}
    violations = {}
    for group in release_groups(tests):
        total = sum(found[test.name] for test in tests if group & set(test.models))
        violations |= dict.fromkeys(group, total)
        if total == 0:
            store.replace_by({name: candidates[name] for name in sorted(group)})
    after = {name: built[name] if violations[name] == 0 else before.get(name) for name in STORED_MODELS}
    return store.spark.createDataFrame(
        [(name, violations[name], violations[name] == 0, before.get(name), built[name], after[name])
         for name in STORED_MODELS], RELEASE_SCHEMA)
