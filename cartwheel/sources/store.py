"""Stored tables in the session's catalog.

A table is an ordinary external Parquet table of Spark's catalog. Data is
always written to a new folder first. Only then does the catalog point the
table, or the partitions concerned, to that folder, so a failed write leaves
everything as it was, and other partitions keep their files. Old folders are
left for a retention job of the storage to remove.

The catalog is the session's own. With a persistent one (a Hive metastore, for
instance) tables outlast the application; the in-memory catalog of a plain
session forgets them at its end, and the next run builds them anew.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER = "column_order"
COMPRESSION = "zstd"  # smaller files than Spark's default, for little more time

# A task keeps the files of so many partitions open at once. Without that, it sorts
# its wide rows by partition first, and large tasks spill them to disk.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 16


def _text(value: object) -> str:
    return "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition(row: Row) -> str:
    return "PARTITION (" + ", ".join(f"`{k}` = {_text(v)}" for k, v in row.asDict().items()) + ")"


def _is(row: Row):
    match = F.lit(True)
    for name, value in row.asDict().items():
        match = match & F.col(name).eqNullSafe(F.lit(value))
    return match


class TableStore:
    """The tables of one warehouse folder, kept in a catalog database of their own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = "cartwheel_" + hashlib.sha256(self.root.encode()).hexdigest()[:16]
        if int(spark.conf.get(OPEN_FILES, "0")) == 0:
            spark.conf.set(OPEN_FILES, MOST_OPEN_FILES)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_text(self.root)}")

    def table(self, name: str) -> str:
        """The name of a table in SQL."""
        return f"{self.database}.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def mark(self, name: str, key: str) -> str | None:
        """A note kept with the table, such as the last run that changed it."""
        notes = dict(map(tuple, self.spark.sql(f"SHOW TBLPROPERTIES {self.table(name)}").collect())) if self.exists(name) else {}
        return notes.get(key)

    def set_mark(self, name: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.table(name)} SET TBLPROPERTIES ({_text(key)} = {_text(value)})")

    def folder(self, name: str) -> str:
        """The last part of the folder that holds the table's data; see ``write``."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(name)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"].rstrip("/").rsplit("/", 1)[-1]

    def partitioning(self, name: str) -> list[str]:
        """The columns the table is partitioned by."""
        return [c.name for c in self.spark.catalog.listColumns(self.table(name)) if c.isPartition]

    def _save(self, name: str, df: DataFrame, partition_by: Sequence[str], label: str = "data", spread: bool = False) -> str:
        """Write ``df`` to a new folder, and return that."""
        path = f"{self.root}/{name}/{label}-{uuid.uuid4().hex}"
        if not partition_by:
            df.write.parquet(path, compression=COMPRESSION)
            return path
        # Rows of one partition come together first, so it gets a few large files.
        arranged = df if spread else df.hint("rebalance", *partition_by)
        arranged.write.partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
        return path

    def _partitions_in(self, path: str, df: DataFrame, partition_by: Sequence[str]) -> list[tuple[Row, str]]:
        """The partitions that ``df`` was written to under ``path``, with their folders."""
        place = F.regexp_extract("_metadata.file_path", r"((?:/[^/]+=[^/]*){%d})/[^/]*$" % len(partition_by), 1)
        written = self.spark.read.schema(T.StructType([df.schema[c] for c in partition_by])).parquet(path)
        found = written.select(F.struct(*partition_by).alias("values"), place.alias("place")).distinct().collect()
        # The metadata gives paths as URLs.
        return [(r["values"], path + unquote(r["place"])) for r in found]

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), columns: Sequence[str] | None = None,
              label: str = "data", spread: bool = False) -> None:
        """Replace the whole table by ``df``.

        ``columns`` are those that ``read`` returns (default: all of them), and
        ``label`` begins the name of the new data folder, which changes together
        with the data. With ``spread``, every task writes its own file to each
        partition that it has rows for. That saves a shuffle, and suits large
        tables with few partitions.
        """
        path = self._save(name, df, partition_by, label, spread)
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
        order = ",".join(columns or df.columns)
        if not partition_by and self.exists(name) and self.mark(name, ORDER) == order and not self.partitioning(name):
            now = self.spark.table(self.table(name)).schema
            if [f.dataType for f in now] == [f.dataType for f in df.schema] and now.fieldNames() == df.columns:
                self.spark.sql(f"ALTER TABLE {self.table(name)} SET LOCATION {_text(path)}")
                return
        new = self.table(f"{name}_{uuid.uuid4().hex[:8]}")
        self.spark.sql(f"CREATE TABLE {new} ({', '.join(fields)}) USING parquet "
                       + (f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) " if partition_by else "")
                       + f"LOCATION {_text(path)} TBLPROPERTIES ('{ORDER}' = {_text(order)})")
        if partition_by:  # the catalog finds them by their folders, without reading a row
            self.spark.catalog.recoverPartitions(new)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")
        self.spark.sql(f"ALTER TABLE {new} RENAME TO {self.table(name)}")

    def replace_by(self, newer: dict[str, str]) -> None:
        """Let each table of ``newer`` take the place of the one it is listed for: all of them, or none.

        If a step fails, the tables that already changed places change back.
        """
        moved, replaced = [], []

        def rename(old: str, new: str) -> None:
            self.spark.sql(f"ALTER TABLE {self.table(old)} RENAME TO {self.table(new)}")
            moved.append((old, new))

        try:
            for name, candidate in newer.items():
                if self.exists(name):
                    replaced.append(f"{name}_{uuid.uuid4().hex[:8]}")
                    rename(name, replaced[-1])
                rename(candidate, name)
        except Exception:
            for old, new in reversed(moved[:]):
                rename(new, old)
            raise
        for name in replaced:
            self.spark.sql(f"DROP TABLE {self.table(name)}")

    def replace_partitions(self, name: str, df: DataFrame, emptied: Collection[Row] = ()) -> None:
        """Replace the partitions that ``df`` has rows for, and drop those of ``emptied`` that it has none for."""
        table, by = self.table(name), self.partitioning(name)
        partitions = self._partitions_in(self._save(name, df, by), df, by)
        if partitions:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(
                f"{_partition(values)} LOCATION {_text(path)}" for values, path in partitions))
        for values, path in partitions:  # those that were there already still have their old folder
            self.spark.sql(f"ALTER TABLE {table} {_partition(values)} SET LOCATION {_text(path)}")
        for values in set(emptied) - {values for values, _ in partitions}:
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_partition(values)}")

    def partitions_of(self, name: str, df: DataFrame) -> list[Row]:
        """The partitions that the rows of ``df`` lie in."""
        return df.select(*self.partitioning(name)).distinct().collect()

    def rows_in(self, name: str, partitions: Collection[Row]) -> DataFrame:
        """The rows of some partitions, with the partition columns."""
        wanted = F.lit(False)
        for row in partitions:
            wanted = wanted | _is(row)
        return self.spark.table(self.table(name)).where(wanted)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table with the columns it was written with.

        With ``schema``, an absent table reads as an empty one; without it, an
        absent table is an error.
        """
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(f"there is no stored table {name} for {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.table(self.table(name)).select(*self.mark(name, ORDER).split(","))
