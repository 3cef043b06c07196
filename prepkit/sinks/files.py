"""Writers with explicit save modes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_csv_single(df: DataFrame, path: str, sort_by: Sequence[str], mode: str = "errorifexists") -> None:
    """One header CSV part file with rows ascending by ``sort_by``.

    ``repartition(1)`` followed by a sort within that partition needs no range sampling,
    unlike a global ``orderBy`` followed by ``coalesce(1)``. Values are written as they are:
    no trimming of surrounding blanks.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*sort_by)
        .write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Header CSV in parallel part files; blanks are kept and NULL is an empty field."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_parquet_append(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet dataset; a rerun appends them again."""
    df.write.mode("append").parquet(path)


def write_json_stage(df: DataFrame, path: str) -> None:
    """Stage rows as JSON lines at a fixed path, replacing the previous stage."""
    df.write.mode("overwrite").json(path)


def save_table_create(df: DataFrame, table: str, location: str | None = None, fmt: str = "parquet", **options) -> None:
    """Create catalog table ``table``; fails (and leaves it untouched) if it exists."""
    w = df.write.format(fmt).options(**options).mode("errorifexists")
    if location:
        w = w.option("path", location)
    w.saveAsTable(table)


def save_table_replace(df: DataFrame, table: str, location: str | None = None, fmt: str = "parquet", **options) -> None:
    """Replace the rows and schema of catalog table ``table`` (created when missing).

    The rows go to a new folder under ``location`` (by default the table's folder in the warehouse),
    and only a finished load changes the catalog entry. A load that fails leaves the old rows
    readable. With the same columns and format the entry moves to the new folder in one step;
    otherwise a new entry takes the old one's name. Folders of earlier loads stay for readers that
    still use them; remove them by the retention rule of the storage.
    """
    spark, load = df.sparkSession, uuid.uuid4().hex[:12]
    home = location or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table.replace('.', '/')}"
    folder = f"{home.rstrip('/')}/load-{load}"
    df.write.format(fmt).options(**options).save(folder)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, folder, fmt, df.schema, **options)
        return
    provider = next(r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect() if r["col_name"] == "Provider")
    if not options and provider.lower() == fmt.lower() and spark.table(table).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        return
    new, old = f"{table}_load_{load}", f"{table}_before_{load}"
    spark.catalog.createTable(new, folder, fmt, df.schema, **options)
    spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
    except Exception:
        spark.sql(f"ALTER TABLE {old} RENAME TO {table}")
        raise
    if spark.catalog.getTable(old).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {old}")


def write_partitions_replace(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write Parquet partitioned by ``partition_cols``, replacing only the partitions present
    in ``df`` and keeping all others (dynamic partition overwrite). NULL partition values go
    to Hive's default partition."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
