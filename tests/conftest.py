import datetime as dt
import os
from decimal import Decimal

import pytest

from cartwheel.session import build_session
from cartwheel.sources import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "cartwheel-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


LOADED = dt.datetime(2024, 1, 1, 0, 0, 0)


def rows(spark, table, records):
    """A raw table from dicts; missing columns are NULL, _loaded_at defaults to LOADED."""
    schema = RAW_SCHEMAS[table]
    data = []
    for r in records:
        r = {"_loaded_at": LOADED, **r}
        data.append(tuple(_coerce(r.get(f.name), f.dataType.simpleString()) for f in schema))
    return spark.createDataFrame(data, schema)


def _coerce(value, type_name):
    if value is None:
        return None
    if type_name.startswith("decimal"):
        return Decimal(str(value))
    if type_name == "date" and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if type_name == "timestamp_ntz" and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value
