"""Raw sources and sinks: declared schemas, typed reads, CSV seeds, stored tables."""

from .schemas import ACCEPTED_VALUES, KEYED_SOURCES, RAW_SCHEMAS, REQUIRED_COLUMNS, SOURCE_KEYS, SOURCE_NAMES
from .store import TableStore
from .tables import SchemaMismatch, conform, load_csv, read_source, read_sources, source_path, write_csv

__all__ = [
    "ACCEPTED_VALUES",
    "KEYED_SOURCES", "RAW_SCHEMAS", "REQUIRED_COLUMNS", "SOURCE_KEYS", "SOURCE_NAMES",
    "TableStore", "SchemaMismatch", "conform", "load_csv", "read_source", "read_sources",
    "source_path", "write_csv",
]
