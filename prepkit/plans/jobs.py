"""End-to-end batch jobs: a source, operators and a sink with an explicit save mode.

Every job takes its paths and table names as arguments. ``main`` exposes them as a
command line::

    spark-submit --py-files prepkit.zip prepkit/plans/jobs.py word-count IN_DIR OUT_DIR
    python -m prepkit.plans.jobs word-count IN_DIR OUT_DIR
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.text import DEFAULT_STOPWORDS
from prepkit.functions.times import parse_ride_time
from prepkit.operators import inbox, purchases, rides, text
from prepkit.plans.feed_load import api_to_table
from prepkit.plans.ingest import ingest_and_archive
from prepkit.plans.merge import merge_accounts, merge_trips
from prepkit.session import settings
from prepkit.sinks.files import (
    save_table_create,
    save_table_replace,
    write_csv,
    write_csv_single,
    write_parquet_append,
    write_partitions_replace,
)
from prepkit.sinks.published import FORMAT, register, save_through_connector
from prepkit.sources.files import read_csv_inferred, read_csv_strings, read_text_lines

WORD_COUNT_SCHEMA = "word string, count bigint"


def text_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """``read_text_lines`` with the folders listed in as many tasks as the session's shuffles have.

    By default Spark starts a task for every folder, up to 10,000, which costs far more than the listing."""
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    with settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks}):
        return read_text_lines(spark, path)


def word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count every word of the text files under ``input_path`` into one CSV sorted by word.
    Fails without writing when ``output_path`` exists."""
    counts = text.word_counts(text_folder_lines(spark, input_path))
    write_csv_single(counts, output_path, ["word"], mode="errorifexists")


def word_count_exclude_stopwords(
    spark: SparkSession, input_path: str, output_path: str, stopwords=DEFAULT_STOPWORDS
) -> None:
    """As ``word_count`` without the stopwords; replaces earlier output at ``output_path``."""
    counts = text.word_counts(text_folder_lines(spark, input_path), stopwords=stopwords)
    write_csv_single(counts, output_path, ["word"], mode="overwrite")


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a word-count CSV back with its declared schema (no type inference)."""
    return spark.read.option("header", True).schema(WORD_COUNT_SCHEMA).csv(path)


def stopword_free_word_count_table(
    spark: SparkSession, input_path: str, table: str, location: str | None = None, stopwords=DEFAULT_STOPWORDS
) -> None:
    """Save stopword-free word counts as catalog table ``table``, replacing its contents."""
    counts = text.word_counts(text_folder_lines(spark, input_path), stopwords=stopwords)
    save_table_replace(counts, table, location)


def frequent_customers_csv(spark: SparkSession, input_path: str) -> DataFrame:
    """Ids with more than 3 purchases totalling more than 1000 in a header CSV of
    ``user_id,purchase_amount`` read with inferred types; ascending, NULL first."""
    return purchases.frequent_customers(read_csv_inferred(spark, input_path), "user_id", "purchase_amount")


def trip_distance_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Append the trips of a Parquet dataset, with distance in miles, to ``output_path``."""
    trips = spark.read.parquet(input_path)
    write_parquet_append(rides.add_distance(trips, decimals=2), output_path)


def filtered_distances(spark: SparkSession, input_path: str, output_path: str, min_miles: float) -> None:
    """Write ``(bike_id, distance)`` of the trips of at least ``min_miles`` to Parquet."""
    trips = spark.read.parquet(input_path)
    rides.filter_by_distance(trips, min_miles).write.mode("errorifexists").parquet(output_path)


def csv_to_table(spark: SparkSession, input_path: str, table: str, location: str | None = None) -> None:
    """Load a header CSV into new catalog table ``table`` with every column a string."""
    save_table_create(read_csv_strings(spark, input_path), table, location)


def trips_partitioned_export(spark: SparkSession, trips: DataFrame, output_path: str) -> None:
    """Write de-duplicated rides partitioned by ride date, replacing only the dates written.
    Rides whose start time does not parse go to the default (NULL) partition."""
    d = rides.distinct_trips(trips).withColumn("ride_date", F.to_date(parse_ride_time("starttime")))
    write_partitions_replace(d.hint("rebalance", "ride_date"), output_path, ["ride_date"])


def ride_report_export(trips: DataFrame, fmt: str, **options) -> None:
    """Replace the monthly ride report in the table that connector ``fmt`` finds by ``options``."""
    save_through_connector(rides.monthly_ride_report(trips), fmt, "overwrite", **options)


def _publish_ride_report(spark: SparkSession, source: str, root: str) -> None:
    register(spark)
    ride_report_export(spark.read.parquet(source), FORMAT, path=root)


def split_outcome(df: DataFrame, path: str, ok_col: str) -> None:
    """Write a classified frame as two tables, ``ok_col=true`` (clean) and ``ok_col=false``
    (quarantine), under ``path``. Either may be empty and still has its columns."""
    for value in ("true", "false"):
        df.where(f"{ok_col} = {value}").drop(ok_col).write.mode("overwrite").parquet(f"{path}/{ok_col}={value}")


def trip_validation_quarantine(spark: SparkSession, trips: DataFrame, output_path: str) -> None:
    """Load valid rides (one per trip id) and quarantine the others with their reason."""
    split_outcome(rides.trip_validation(trips), output_path, "valid")


def purchases_clean(spark: SparkSession, rows: DataFrame, output_path: str) -> None:
    """Load valid purchases once each, normalised, and quarantine the rest with a reason."""
    checked = purchases.validate_purchases(rows).withColumn("valid", F.col("reason").isNull())
    split_outcome(checked, output_path, "valid")


def inbox_csv_parse(spark: SparkSession, files: DataFrame, output_path: str) -> None:
    """Parse delivered purchase CSVs: typed good rows and quarantined bad lines."""
    lines = inbox.inbox_csv_lines(files).withColumn("valid", F.col("reason").isNull())
    split_outcome(lines, output_path, "valid")


def read_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Both outcome partitions, with the partition column typed back to boolean."""
    return spark.read.parquet(path).withColumn("valid", F.col("valid").cast("boolean"))


def read_outcome(spark: SparkSession, path: str, valid: bool) -> DataFrame:
    """The clean (``valid=True``) or quarantine (``valid=False``) part of a split output."""
    return read_outcomes(spark, path).where(F.col("valid") == valid)


def need_lasting_catalog(spark: SparkSession) -> None:
    """Stop a submitted job whose table would be forgotten when its session ends."""
    conf = spark.conf
    if conf.get("spark.sql.catalogImplementation") == "in-memory" and not conf.get("spark.sql.catalog.spark_catalog", ""):
        raise SystemExit("tables need a lasting catalog, such as --conf spark.sql.catalogImplementation=hive")


# Submitted jobs: the arguments of each, and what it runs.
COMMANDS = {
    "word-count": (("input", "output"), word_count),
    "word-count-exclude-stopwords": (("input", "output"), word_count_exclude_stopwords),
    "stopword-free-table": (("input", "table"), stopword_free_word_count_table),
    "trip-distance": (("input", "output"), trip_distance_job),
    "filtered-distances": (("input", "output", "min_miles"), filtered_distances),
    "frequent-customers-csv": (
        ("input", "output"), lambda spark, source, out: write_csv(frequent_customers_csv(spark, source), out)
    ),
    "csv-to-table": (("input", "table"), csv_to_table),
    "ride-report": (("input", "output"), _publish_ride_report),
    "refresh-alerts": (("url", "stage", "table"), api_to_table),
    "ingest": (("inbox", "dataset", "archive"), ingest_and_archive),
    "merge-trips": (
        ("input", "root", "batch_id"),
        lambda spark, source, root, batch: merge_trips(spark, root, spark.read.parquet(source), batch),
    ),
    "merge-accounts": (
        ("input", "root", "batch_id"),
        lambda spark, source, root, batch: merge_accounts(spark, root, spark.read.parquet(source), batch),
    ),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="prepkit.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (arguments, _) in COMMANDS.items():
        command = sub.add_parser(name)
        for argument in arguments:
            command.add_argument(argument, type=float if argument == "min_miles" else str)
    args = parser.parse_args(argv)

    from prepkit.session import build_session

    spark = build_session(f"prepkit-{args.job}")
    arguments, job = COMMANDS[args.job]
    if "table" in arguments:
        need_lasting_catalog(spark)
    job(spark, *[getattr(args, a) for a in arguments])


if __name__ == "__main__":
    main(sys.argv[1:])
