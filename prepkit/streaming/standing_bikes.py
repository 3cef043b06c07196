"""A live list of bikes that nobody has ridden for a day, kept by timers on event time.

The stream's clock is the newest ride start seen so far. Each bike has one state row, its latest ride,
and one timer, due ``STANDING`` after the bike was last seen. The timer lists the bike though no
ride of its own arrives; a later ride takes it off the list again. State and timers live in the
checkpoint, so a restarted query goes on with the same list.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from prepkit.functions.times import parse_ride_time
from prepkit.plans.merge import read_current
from prepkit.session import RECOMMENDED_CONF
from prepkit.streaming.jobs import merge_changes, read_parquet_stream, with_trigger

STANDING = timedelta(hours=24)
# The stream's watermark stays this far behind its clock, so that no late ride is dropped. It costs no
# state, as there is one row per bike in any case.
LATENESS = timedelta(days=3650)
CHANGES = "bikeid long, last_seen long, trip_id long, station_id long, standing boolean"
MICROSECOND = timedelta(microseconds=1)
STORE = "spark.sql.streaming.stateStore.providerClass"


class LatestRide(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.latest = handle.getValueState("latest", "last_seen long, trip_id long, station_id long")
        self.due = handle.getValueState("due", "at long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held = self.latest.get()
        newest = max(((r["last_seen"], r["trip_id"], r["station_id"]) for r in rows), key=lambda ride: ride[:2])
        if held is not None and newest[:2] <= tuple(held)[:2]:
            return
        self.latest.update(newest)
        if self.due.exists():
            self.handle.deleteTimer(self.due.get()[0])
        # Timers count in milliseconds and compare with the watermark, not with the clock.
        at = -((LATENESS - STANDING) // MICROSECOND - newest[0]) // 1000
        self.due.update((at,))
        self.handle.registerTimer(at)
        yield Row(bikeid=key[0], last_seen=newest[0], trip_id=newest[1], station_id=newest[2], standing=False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.due.clear()
        last_seen, trip_id, station_id = self.latest.get()
        yield Row(bikeid=key[0], last_seen=last_seen, trip_id=trip_id, station_id=station_id, standing=True)


def standing_bikes_stream(
    spark: SparkSession, source: str, schema, snapshot: str, checkpoint: str,
    available_now: bool = True, interval: str = "1 minute", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the table at ``snapshot`` in step with the arriving rides; read it with ``standing_bikes``.

    A bike was last seen at the later of its latest ride's start and stop, or the one that parses.
    Rides with neither are left out. Ties go to the greater trip id, and repeated rides change nothing.
    """
    rides = read_parquet_stream(spark, source, schema, max_files_per_trigger)
    start, stop = (parse_ride_time(c).cast("timestamp") for c in ("starttime", "stoptime"))
    # A ride without a start must neither advance the clock nor come too late for it.
    seen = rides.select(
        "bikeid", "trip_id", F.col("end_station_id").alias("station_id"),
        F.unix_micros(F.greatest(start, stop)).alias("last_seen"),
        F.coalesce(start, stop - F.lit(LATENESS / 2)).alias("clock"),
    ).where(F.col("last_seen").isNotNull())
    changes = seen.withWatermark("clock", f"{LATENESS.days} days").groupBy("bikeid").transformWithState(
        LatestRide(), CHANGES, "Update", "EventTime"
    )

    merge = merge_changes(snapshot, "bikeid", "newest", ("last_seen", "trip_id", "standing"))
    out = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    # Timers need this kind of state store. A query keeps the setting it starts with.
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, RECOMMENDED_CONF[STORE])
    try:
        return with_trigger(out, available_now, interval).start()
    finally:
        spark.conf.set(STORE, before)


def standing_bikes(spark: SparkSession, snapshot: str) -> DataFrame:
    """The bikes on the list now, where they stand and since when."""
    since = F.timestamp_micros("last_seen").cast("timestamp_ntz").alias("standing_since")
    return read_current(spark, snapshot).where("standing").select("bikeid", "trip_id", "station_id", since)
