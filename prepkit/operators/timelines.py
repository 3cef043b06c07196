"""Joins and counts along time, cut into hours so that no task holds all of a busy key.

Each operator works within the hours in parallel and carries a small value per hour (the latest
row, or a sum) from one hour to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.times import truncate_to_hour


def as_of_join(
    left: DataFrame, right: DataFrame, keys: tuple[str, str], times: tuple[str, str], newest_by: Sequence[str] = ()
) -> DataFrame:
    """``left`` with ``match``: the latest row of ``right`` with the same key, at or before its time.

    ``keys`` and ``times`` name the columns of the left and of the right side. Rows of ``right`` with
    equal key and time count as one: the greatest by ``newest_by``. ``match`` is null without such a
    row and for a null key. Left rows without a time are left out.
    """
    (left_key, right_key), (left_time, right_time) = keys, times
    known = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
    known = known.groupBy(F.col(right_key).alias("key"), F.col(right_time).alias("time")).agg(
        F.max(F.struct(*newest_by, *[c for c in right.columns if c not in newest_by])).alias("match")
    )
    asking = left.where(F.col(left_time).isNotNull()).select(
        F.col(left_key).alias("key"), F.col(left_time).alias("time"), F.struct(*left.columns).alias("row")
    )
    events = asking.unionByName(known, allowMissingColumns=True).withColumn("hour", truncate_to_hour(F.col("time")))

    hours = events.groupBy("key", "hour").agg(F.max_by("match", F.when(F.col("match").isNotNull(), F.col("time"))).alias("last"))
    earlier = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.where(F.col("key").isNotNull()).select(
        "key", "hour", F.last("last", ignorenulls=True).over(earlier).alias("carried")
    )
    # A right row at the very time of a left row comes first.
    so_far = Window.partitionBy("key", "hour").orderBy("time", F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = events.withColumn("within", F.last("match", ignorenulls=True).over(so_far)).where(F.col("row").isNotNull())
    return within.join(carried, ["key", "hour"], "left").select("row.*", F.coalesce("within", "carried").alias("match"))


def daily_peaks(intervals: DataFrame, start: str, stop: str) -> DataFrame:
    """Per day: ``peak``, the most intervals open at one moment, and ``peak_at``, the first such moment.

    A sweep over all starts (plus one) and stops (minus one): the running sum is the number of open
    intervals. Every interval also marks the beginning of each day that it touches, where it may still
    be open from the day before. Intervals that do not end after their start are left out.
    """
    moment = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    days = F.sequence(F.to_date(start), F.to_date(stop))
    marks = F.transform(days, lambda day: moment(day.cast("timestamp_ntz"), 0))
    moments = intervals.where(F.col(start) < F.col(stop)).select(
        F.inline(F.concat(F.array(moment(F.col(start), 1), moment(F.col(stop), -1)), marks))
    )
    changes = moments.groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", truncate_to_hour(F.col("at")))

    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")
    )
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = changes.select("hour", "at", F.sum("change").over(so_far).alias("within")).join(carried, "hour")
    # The least pair of minus the number and the moment is the greatest number, at its first moment.
    best = F.min(F.struct((-F.col("within") - F.col("carried")).alias("n"), "at")).alias("best")
    return opened.groupBy(F.to_date("at").alias("day")).agg(best).where("best.n < 0").select(
        "day", (-F.col("best.n")).alias("peak"), F.col("best.at").alias("peak_at")
    )
