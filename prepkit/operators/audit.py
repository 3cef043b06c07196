"""Checks of source tables before they are joined or loaded."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType, StringType, StructField

LONGEST_PLAIN = 64
VALUES_PER_TASK = 500_000


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["value", "known"]).aggregate([([], "count_all")])
        yield from counts.select(["value", "known", "count_all"]).rename_columns(["value", "known", "rows"]).to_batches()


def orphans(source: DataFrame, target: DataFrame, reference: str) -> DataFrame:
    """Values of ``source(value)`` that ``target(value)`` lacks, with their number of rows.

    Nulls point nowhere and are left out. Both tables are counted together, by value. Equal values are
    combined within each batch before the shuffle, so one that fills much of a table stays cheap. Ids are often
    all different and a task keeps each of its own in memory, so the number of tasks follows the tables' rows."""
    tasks = -(-(source.count() + target.count()) // VALUES_PER_TASK) or 1
    values = source.select("value", F.lit(False).alias("known")).unionByName(
        target.select("value", F.lit(True).alias("known"))
    ).where("value IS NOT NULL")
    kind = values.schema["value"].dataType.simpleString()
    partial = values.mapInArrow(_count_batches, f"value {kind}, known boolean, rows long")
    counts = partial.repartition(tasks, "value").groupBy("value").agg(
        F.sum("rows").alias("rows"), F.bool_or("known").alias("known")
    )
    lost = counts.where("NOT known")
    return lost.select(F.lit(reference).alias("reference"), F.col("value").cast("string").alias("value"), "rows")


def _comparable(field: StructField) -> F.Column:
    """A short text that is equal for equal values only; long values become their digest."""
    column, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, BinaryType):
        text = F.hex(column)
    elif isinstance(kind, (FloatType, DoubleType)):
        text = (column + F.lit(0.0)).cast("string")
    elif kind.typeName() in ("array", "struct", "map"):
        text = F.to_json(column, {"ignoreNullFields": "false"})
    else:
        text = column.cast("string")
    return F.when(F.length(text) > LONGEST_PLAIN, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(text)


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: ``rows``, ``nulls``, ``blanks`` (empty or only spaces; null unless text) and
    the exact number of ``distinct_values``.

    All columns are counted in one pass: every row gives one short value per column, equal ones are
    combined before the shuffle, and an empty table still has a row per column."""
    cells = [
        F.struct(
            F.lit(f.name).alias("column_name"), _comparable(f).alias("value"),
            (F.trim(f"`{f.name}`") == "" if isinstance(f.dataType, StringType) else F.lit(False)).alias("blank"),
        ) for f in table.schema
    ]
    values = table.select(F.inline(F.array(*cells))).groupBy("column_name", "value", "blank").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("n"))).alias("blanks"), F.count("value").alias("distinct_values"),
    )
    columns = [(f.name, isinstance(f.dataType, StringType)) for f in table.schema]
    given = table.sparkSession.createDataFrame(columns, "column_name string, is_text boolean")
    number = lambda column: F.coalesce(column, F.lit(0)).alias(column)
    return given.join(counts, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", number("rows"), number("nulls"),
        F.when(F.col("is_text"), F.coalesce("blanks", F.lit(0))).alias("blanks"), number("distinct_values"),
    )
