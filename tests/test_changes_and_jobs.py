"""Feed fields, repeated keys, spread fetches, keyed merges by bucket and submitted jobs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from prepkit.operators import feed
from prepkit.plans import jobs
from prepkit.sinks.files import write_partitions_replace


def _served(path, text):
    path.write_text(text)
    return f"file://{path}"


def test_page_with_a_repeated_key_is_read_with_its_last_value(spark):
    # Made-up page: the station sends its id and the page its ttl twice.
    page = '{"data":{"stations":[{"station_id":"7","station_id":"8","num_docks_available":0}]},"ttl":1,"ttl":2}'
    rows = [(1, "x/v2/station_status.json", 200, page), (2, "x/v2/station_status.json", 200, page + " 5")]
    df = spark.createDataFrame(rows, "response_id long, url string, http_status int, body string") \
        .withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    assert [r.response_id for r in feed.fetch_failures(df).collect()] == [2]
    assert [(r.station_id, r.docks) for r in feed.station_reports(df).collect()] == [(8, 0)]


def test_text_folders_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"folder{i}").mkdir()
        (tmp_path / f"folder{i}" / "lines.txt").write_text(f"The cat {i}\n")
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, context, group = spark.conf.get(key), spark.sparkContext, str(tmp_path)
    context.setJobGroup(group, "listing")
    try:
        lines = jobs.text_folder_lines(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [k for job in status.getJobIdsForGroup(group) for k in status.getJobInfo(job).stageIds]
    assert [status.getStageInfo(k).numTasks for k in stages] == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
    assert spark.conf.get(key) == before
    assert sorted(r.value for r in lines.collect()) == sorted(f"The cat {i}" for i in range(40))


def test_dates_that_an_export_does_not_write_survive(spark, tmp_path):
    out = str(tmp_path / "days")
    write_partitions_replace(spark.sql("select * from values (1, 'a'), (2, 'b') t(x, day)"), out, ["day"])
    write_partitions_replace(spark.sql("select * from values (3, 'b') t(x, day)"), out, ["day"])
    assert sorted((r.x, r.day) for r in spark.read.parquet(out).collect()) == [(1, "a"), (3, "b")]


def test_customer_job_writes_every_id(spark, tmp_path):
    lines = [f"c{i:02},500" for i in range(30) for _ in range(4)]
    (tmp_path / "in.csv").write_text("\n".join(["user_id,purchase_amount", *lines]))
    _, job = jobs.COMMANDS["frequent-customers-csv"]
    job(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert spark.read.option("header", True).csv(str(tmp_path / "out")).count() == 30


def test_job_that_makes_a_table_needs_a_lasting_catalog(spark):
    with pytest.raises(SystemExit):
        jobs.need_lasting_catalog(spark)
