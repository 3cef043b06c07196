"""Every query of a table folder gives a result with columns when all tables are empty."""

import inspect
import os

import pytest

from prepkit.plans import queries
from prepkit.session import scratch_path

NAMES = sorted(
    name for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
)
# These always have rows: one sum over everything, and one row per column of every table.
SOME_ROWS = {"approx_distinct_words", "source_data_profile"}


@pytest.fixture(scope="module")
def empty_dir(spark, sf_small):
    folder = scratch_path(spark, "empty")
    for name in queries.SOURCE_TABLES:
        spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_query_over_empty_tables(spark, empty_dir, name):
    found = getattr(queries, name)(spark, empty_dir)
    assert found.columns and (found.isEmpty() or name in SOME_ROWS)
