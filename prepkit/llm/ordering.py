"""Running totals over a global order, and cut-off values, without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from prepkit.session import write_through

PROBES = 31


def running_total(rows: DataFrame, order: list[Column], size: str, label: str) -> DataFrame:
    """``rows`` with ``before``, the sum of ``size`` over all rows earlier in ``order``, and ``place``,
    a number that is unique and rises along the order.

    The rows are range-partitioned and sorted, each task adds up its own range, and the totals of the
    earlier ranges (one number a task) are added afterwards. ``size`` is a long without nulls.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, total = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            sizes = batch.column(batch.schema.get_field_index(size)).to_numpy(zero_copy_only=False)
            ends = total + np.cumsum(sizes)
            columns = [*batch.columns, pa.array(ends - sizes), pa.array(np.arange(place, place + len(sizes)))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "before", "place"])
            place += len(sizes)
            total = int(ends[-1]) if len(ends) else total

    schema = StructType([*rows.schema.fields]).add("before", LongType()).add("place", LongType())
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    summed = write_through(ranged.mapInArrow(add_up, schema), label).withColumn("range", F.shiftright("place", 33))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summed.groupBy("range").agg(F.sum(size).alias("total")).select(
        "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")
    )
    return summed.join(F.broadcast(offsets), "range").select(
        *rows.columns, (F.col("before") + F.col("offset")).alias("before"), "place"
    )


def cutoff(rows: DataFrame, value: Column, k: int) -> int:
    """The smallest number that at least ``k`` of the whole-numbered ``value`` do not exceed.

    Bisection by exact counts: each job counts at 31 thresholds, which halves the range five times.
    ``k`` lies between 1 and the number of rows.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        probes = sorted({low + (high - low) * i // (PROBES + 1) for i in range(PROBES + 1)})
        counts = rows.agg(*[F.count_if(value <= F.lit(p)) for p in probes]).first()
        reached = [p for p, n in zip(probes, counts) if n >= k]
        missed = [p for p, n in zip(probes, counts) if n < k]
        low, high = (missed[-1] + 1 if missed else low), (reached[0] if reached else high)
    return low
