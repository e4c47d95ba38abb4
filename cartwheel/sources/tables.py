"""Typed reads of the raw sources and headed-CSV seed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with another type."""


def source_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, name: str = "source") -> DataFrame:
    """Select the declared columns in declared order, failing on any mismatch.

    Extra columns are ignored; a missing column or a column of another type
    raises ``SchemaMismatch`` before any data is read.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw source from ``base_dir`` and conform it to its declared schema."""
    return conform(spark.read.parquet(source_path(base_dir, name)), RAW_SCHEMAS[name], name)


def read_sources(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_source(spark, base_dir, n) for n in names}


CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


# Stands for an unquoted empty field while reading; never expected in real text.
NULL_MARKER = "\u0000<null>\u0000"


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load headed CSV seed files as a typed table.

    Empty unquoted fields are NULL, a quoted empty string stays empty, spaces
    and case are kept, and ``NA`` is ordinary text. A row that does not parse
    against ``schema`` fails the job (FAILFAST); nothing is inferred.
    """
    # The CSV parser reports an unquoted empty field as the null marker and a
    # quoted "" as the empty value; giving NULL a private marker keeps the two apart.
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("nullValue", NULL_MARKER).option("emptyValue", "")
            .option("mode", "FAILFAST").option("enforceSchema", "false")
            .csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV that ``load_csv`` reads back unchanged.

    Empty strings are quoted so they stay distinct from NULL, which is written
    as an empty unquoted field.
    """
    (df.write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("quoteAll", "false").option("emptyValue", '""')
     .csv(path))
