"""Column profiles against DuckDB's own counts."""

import os

import duckdb
import pytest

from prepkit.operators import audit
from prepkit.operators.audit import profile
from prepkit.plans.queries import SOURCE_TABLES, source_data_profile


def test_profile_tells_values_apart(spark):
    rows = [
        (0.0, [None, "a"], bytearray(b"\0"), " "), (-0.0, ["null", "a"], bytearray(b"0"), "\t"), (float("nan"), [None, "a"], None, ""),
        (float("nan"), None, bytearray(b"\0"), "x" * 200), (1.0, [], None, "x" * 201), (None, ["a", None], None, " " * 70),
    ]
    table = spark.createDataFrame(rows, "`a number` double, list array<string>, bytes binary, text string")
    assert sorted(map(tuple, profile(table, "t").collect())) == [
        ("t", "a number", 6, 1, None, 3), ("t", "bytes", 6, 3, None, 2), ("t", "list", 6, 1, None, 4), ("t", "text", 6, 0, 3, 6),
    ]
    assert sorted(map(tuple, profile(table.limit(0).select("text", "list"), "t").collect())) == [
        ("t", "list", 0, 0, None, 0), ("t", "text", 0, 0, 0, 0),
    ]


def test_orphans_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(audit, "VALUES_PER_TASK", 100)
    # 7 fills half of the source and is known; -1 is an orphan with many rows.
    source = spark.range(2000).selectExpr("CASE WHEN id < 1000 THEN 7 WHEN id < 1500 THEN -1 WHEN id > 1500 THEN id END AS value")
    target = spark.range(1990).selectExpr("CAST(id AS int) AS value")
    lost = audit.orphans(source, target.union(target).union(spark.sql("SELECT CAST(NULL AS int)")), "a.b")
    assert lost.rdd.getNumPartitions() == 60
    assert sorted(map(tuple, lost.collect())) == sorted([("a.b", "-1", 500)] + [("a.b", str(i), 1) for i in range(1990, 2000)])
    assert audit.orphans(source.limit(0), target.limit(0), "a.b").collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_tables(spark, data_root, folder):
    base, expected = os.path.join(data_root, folder), []
    for table in SOURCE_TABLES:
        source = f"'{base}/{table}.parquet'"
        for name, kind, *_ in duckdb.sql(f"DESCRIBE SELECT * FROM {source}").fetchall():
            blanks = f"count_if(trim({name}, ' ') = '')" if kind == "VARCHAR" else "NULL"
            counts = f"SELECT count(*), count_if({name} IS NULL), {blanks}, count(DISTINCT {name}) FROM {source}"
            expected.append((table, name, *duckdb.sql(counts).fetchall()[0]))
    assert sorted(map(tuple, source_data_profile(spark, base).collect())) == sorted(expected)
