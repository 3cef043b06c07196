"""Table loads that readers see as a whole: the connector and the catalog replacement."""

import pytest
from pyspark.sql import functions as F

from prepkit.plans.jobs import ride_report_export
from prepkit.session import scratch_path, unique_table_name
from prepkit.sinks import published
from prepkit.sinks.files import save_table_create, save_table_replace
from prepkit.sources import storage


def failing(df, at):
    """``df`` whose row with id ``at`` cannot be computed."""
    return df.withColumn("id", F.when(F.col("id") == at, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")))


def ids(df):
    return sorted(r["id"] for r in df.collect())


@pytest.fixture()
def root(spark):
    published.register(spark)
    return scratch_path(spark, "published")


def read(spark, root):
    return spark.read.format(published.FORMAT).load(root)


def test_connector_replaces_and_appends_whole_loads(spark, root):
    rows = spark.range(0, 50, 1, 4).withColumn("at", F.lit("2026-06-01 10:00:00").cast("timestamp_ntz"))
    published.save_through_connector(rows, published.FORMAT, path=root)
    assert read(spark, root).schema.simpleString() == rows.schema.simpleString()
    assert sorted(read(spark, root).collect()) == sorted(rows.collect())
    published.save_through_connector(rows.where("id < 3"), published.FORMAT, "append", path=root)
    assert ids(read(spark, root)) == sorted([*range(50), 0, 1, 2])
    with pytest.raises(Exception, match="other columns"):
        published.save_through_connector(rows.drop("at"), published.FORMAT, "append", path=root)
    published.save_through_connector(rows.limit(0), published.FORMAT, path=root)
    assert read(spark, root).columns == ["id", "at"] and read(spark, root).isEmpty()


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_failed_task_leaves_no_rows_and_the_old_load_readable(spark, root, mode):
    published.save_through_connector(spark.range(5), published.FORMAT, path=root)
    # The other partitions finish and write their files before the last one fails.
    with pytest.raises(Exception, match="made to fail"):
        published.save_through_connector(failing(spark.range(0, 40_000, 1, 4), 39_999), published.FORMAT, mode, path=root)
    assert len(storage.list_names(root, "part-*")) > 1
    assert ids(read(spark, root)) == [0, 1, 2, 3, 4]


def test_failed_replacement_keeps_the_old_table(spark):
    table, location = unique_table_name("kept"), scratch_path(spark, "kept")
    save_table_replace(spark.range(3), table, location)
    with pytest.raises(Exception, match="made to fail"):
        save_table_replace(failing(spark.range(0, 100, 1, 4), 99), table, location)
    assert ids(spark.table(table)) == [0, 1, 2]


def test_replacement_changes_rows_columns_and_format(spark):
    table = unique_table_name("changing")
    save_table_create(spark.range(3), table)
    open_reader = spark.table(table)
    save_table_replace(spark.range(5, 7), table)
    assert ids(spark.table(table)) == [5, 6] and ids(open_reader) == [0, 1, 2]
    save_table_replace(spark.range(1).withColumn("name", F.lit("a")), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(0, "a")]
    save_table_replace(spark.range(2).withColumn("name", F.lit("b")), table, None, "csv", header="true")
    assert sorted(map(tuple, spark.table(table).collect())) == [(0, "b"), (1, "b")]
    names = [t.name for t in spark.catalog.listTables()]
    assert not [n for n in names if n.startswith(f"{table}_load")]


def test_ride_report_replaces_the_last_one(spark, root):
    schema = """trip_id long, bikeid long, starttime string, start_station_id long, usertype string,
        start_station_latitude double, start_station_longitude double, end_station_latitude double, end_station_longitude double"""
    ride = lambda i, bike, at, station, user: (i, bike, at, station, user, 40.0, -74.0, 40.0, None)
    first = [ride(1, 1, "2026-06-01 08:00:00", 7, "")]
    second = [
        ride(1, 1, "2026-06-01 08:00:00", 7, ""), ride(1, 1, "2026-06-01 08:00:00", 7, ""),
        ride(2, 1, "6/30/2026 08:00:00", 7, None), ride(3, 2, "unknown", None, None),
    ]
    for rows in (first, second):
        ride_report_export(spark.createDataFrame(rows, schema), published.FORMAT, path=root)
    found = {(r["level"], str(r["month"]), r["start_station_id"], r["usertype"]): (r["rides"], r["bikes"], r["miles"])
             for r in read(spark, root).collect()}
    assert found == {
        (3, "2026-06-01", 7, ""): (1, 1, 0.0), (3, "2026-06-01", 7, None): (1, 1, 0.0), (3, "None", None, None): (1, 1, 0.0),
        (2, "2026-06-01", 7, None): (2, 1, 0.0), (2, "None", None, None): (1, 1, 0.0),
        (1, "2026-06-01", None, None): (2, 1, 0.0), (1, "None", None, None): (1, 1, 0.0), (0, "None", None, None): (3, 2, 0.0),
    }
