"""JSON checks, the alerts refresh, save modes, the drop-folder intake and keyed merges."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from prepkit.functions.json import parse_complete_json
from prepkit.operators import feed
from prepkit.plans.jobs import csv_to_table
from prepkit.sinks.files import (
    save_table_create, save_table_replace, write_csv_single, write_parquet_append,
)
from prepkit.streaming import inbox as inbox_stream


def _scratch(label):
    return tempfile.mkdtemp(prefix=f"prepkit-{label}-")


@pytest.mark.parametrize("body,valid", [
    ('{"a": 1}', True), ('  [1, 2]\n', True), ('"text"', True), ("3", True), ("[]", True),
    ('{"a": 1} x', False), ('{"a": 1}}', False), ("[1],[2", False), ("1]", False), ('{"a":', False),
    ("<html></html>", False), ("", False),
])
def test_complete_json_check(spark, body, valid):
    got = spark.createDataFrame([(body,)], "b string").select(parse_complete_json("b").isNotNull()).first()[0]
    assert got is valid


def test_fetch_failure_reasons(spark):
    # Made-up responses, one per failure kind.
    rows = [(1, "u", None, None), (2, "u", 503, "<html/>"), (3, "u", 200, "  \n"), (4, "u", 200, '{"a":'),
            (5, "u", 200, '{"a": 1}'), (6, "u", 200, None)]
    df = spark.createDataFrame(rows, "response_id long, url string, http_status int, body string") \
        .withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
    got = {r.response_id: r.reason for r in feed.fetch_failures(df).collect()}
    assert got == {1: "timeout", 2: "http_error", 3: "empty_body", 4: "invalid_json", 6: "empty_body"}


def _served(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return "file://" + path


def test_save_modes(spark):
    folder = _scratch("sinks")
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "word string, count long")
    out = os.path.join(folder, "csv")
    write_csv_single(df, out, ["word"])
    with pytest.raises(AnalysisException):
        write_csv_single(df, out, ["word"])
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    assert open(os.path.join(out, parts[0])).read().splitlines() == ["word,count", "a,1", "b,2", "c,3"]
    write_csv_single(df.limit(1), out, ["word"], mode="overwrite")
    assert spark.read.option("header", True).csv(out).count() == 1
    pq = os.path.join(folder, "pq")
    write_parquet_append(df, pq)
    write_parquet_append(df, pq)
    assert spark.read.parquet(pq).count() == 6
    save_table_create(df, "created_t", os.path.join(folder, "t1"))
    with pytest.raises(AnalysisException):
        save_table_create(df, "created_t", os.path.join(folder, "t1"))
    save_table_replace(df.limit(1), "replaced_t", os.path.join(folder, "t2"))
    save_table_replace(df, "replaced_t", os.path.join(folder, "t2"))
    assert spark.table("replaced_t").count() == 3


def _deliver(inbox, name, text):
    with open(os.path.join(inbox, name), "w") as fh:
        fh.write(text)


def test_inbox_stream_reused_name_and_idle_restart(spark):
    root = _scratch("stream")
    inbox, archive, sink, ckpt = (os.path.join(root, x) for x in ("inbox", "archive", "sink", "ckpt"))
    os.makedirs(inbox)
    _deliver(inbox, "purchases.csv", "a")
    _deliver(inbox, "skip.part", "b")
    inbox_stream.ingest_stream(spark, inbox, archive, sink, ckpt).awaitTermination()
    _deliver(inbox, "purchases.csv", "cc")
    inbox_stream.ingest_stream(spark, inbox, archive, sink, ckpt).awaitTermination()
    inbox_stream.ingest_stream(spark, inbox, archive, sink, ckpt).awaitTermination()
    rows = sorted((r.file_name, r.length) for r in spark.read.parquet(sink).collect())
    assert rows == [("purchases.csv", 1), ("purchases.csv", 2)]
    assert os.listdir(inbox) == ["skip.part"]


def test_claimed_files_stay_with_their_batch_after_a_stop(spark):
    root = _scratch("claims")
    inbox, archive, sink, ckpt = (os.path.join(root, x) for x in ("inbox", "archive", "sink", "ckpt"))
    os.makedirs(inbox)
    reader = inbox_stream.InboxStreamReader({"path": inbox, "archive": archive, "glob": "*.csv"})
    # Two planned batches whose query stopped before its tasks ran, the first of them half read.
    _deliver(inbox, "a.csv", "a")
    _deliver(inbox, "b.csv", "bb")
    assert reader.latestOffset() == {"batch": 0}
    assert os.path.exists(os.path.join(inbox, "a.csv"))
    assert [r[0] for r in reader.read(reader.partitions({"batch": -1}, {"batch": 0})[0])] == ["a.csv"]
    _deliver(inbox, "a.csv", "aaa")
    assert reader.latestOffset() == {"batch": 1} and reader.latestOffset() == {"batch": 1}
    inbox_stream.ingest_stream(spark, inbox, archive, sink, ckpt).awaitTermination()
    _deliver(inbox, "b.csv", "bbbb")
    inbox_stream.ingest_stream(spark, inbox, archive, sink, ckpt).awaitTermination()
    rows = sorted((r.file_name, r.length) for r in spark.read.parquet(sink).collect())
    assert rows == [("a.csv", 1), ("a.csv", 3), ("b.csv", 2), ("b.csv", 4)] and os.listdir(inbox) == []


def test_one_batch_gathers_deliveries_that_reuse_a_name(monkeypatch):
    root = _scratch("gather")
    inbox, archive = os.path.join(root, "inbox"), os.path.join(root, "archive")
    os.makedirs(inbox)
    reader = inbox_stream.InboxStreamReader({"path": inbox, "archive": archive, "glob": "*.csv", "gather": "60"})
    assert reader.latestOffset() == {"batch": -1}
    # The next file comes as soon as its name is free.
    coming = ["bb", "ccc"]
    monkeypatch.setattr(
        inbox_stream.time, "sleep",
        lambda _: coming and not os.path.exists(os.path.join(inbox, "a.csv")) and _deliver(inbox, "a.csv", coming.pop(0)),
    )
    _deliver(inbox, "a.csv", "a")
    assert reader.latestOffset() == {"batch": 2} and os.listdir(inbox) == []
    taken = [row for part in reader.partitions({"batch": -1}, {"batch": 2}) for row in reader.read(part)]
    assert taken == [("a.csv", 1, b"a"), ("a.csv", 2, b"bb"), ("a.csv", 3, b"ccc")]


def test_csv_becomes_a_table_of_strings(spark):
    folder = _scratch("csv-table")
    _deliver(folder, "in.csv", 'id,name,size\n007,"a, b",1.50\n8,,\n')
    csv_to_table(spark, os.path.join(folder, "in.csv"), "loaded_csv", os.path.join(folder, "table"))
    found = spark.table("loaded_csv")
    assert found.dtypes == [("id", "string"), ("name", "string"), ("size", "string")]
    assert sorted(map(tuple, found.collect())) == [("007", "a, b", "1.50"), ("8", None, None)]
