"""Rides matched with the station catalogue as it stood at the time of the ride.

The change log becomes periods that do not overlap, so every ride end matches one period at
most and the join never multiplies rides. The join key is the station; adaptive execution
splits the rides of a busy station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.codes import normalise_user_id
from prepkit.functions.geo import haversine_metres
from prepkit.functions.times import parse_ride_time
from prepkit.operators.rides import COORDINATES, distinct_trips, miles


def station_periods(changes: DataFrame) -> DataFrame:
    """The change log with ``valid_to``, the station's next change (NULL for the newest). Of
    several changes at one moment the one entered last holds."""
    values = [c for c in changes.columns if c not in ("station_id", "valid_from", "change_id")]
    held = changes.groupBy("station_id", "valid_from").agg(F.max(F.struct("change_id", *values)).alias("c"))
    later = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("valid_from"))
    return held.select("station_id", "valid_from", later.alias("valid_to"), "c.*")


def _holds_at(moment: str) -> F.Column:
    at = F.col(moment)
    return (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))


def ride_table(trips: DataFrame, ride_accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """One typed row per ride: account, times, station names valid at those times, miles."""
    d = distinct_trips(
        trips, "bikeid", "usertype", "starttime", "stoptime", "start_station_id", "end_station_id", *COORDINATES
    ).select(
        "trip_id", "bikeid", "usertype", "start_station_id", "end_station_id",
        parse_ride_time("starttime").alias("started_at"), parse_ride_time("stoptime").alias("stopped_at"),
        miles(2).alias("distance"),
    )
    owner = ride_accounts.groupBy("trip_id").agg(F.max(normalise_user_id("user_id")).alias("user_id"))
    d = d.join(owner, "trip_id", "left")
    periods = station_periods(changes)
    for side, moment in (("start", "started_at"), ("end", "stopped_at")):
        names = periods.select(
            F.col("station_id").alias("_station"), "valid_from", "valid_to",
            F.col("station_name").alias(f"{side}_station_name"),
        )
        held = (F.col(f"{side}_station_id") == F.col("_station")) & _holds_at(moment)
        d = d.join(names, held, "left").drop("_station", "valid_from", "valid_to")
    return d.select(
        "trip_id", "bikeid", "usertype", "user_id", "started_at", "stopped_at", "start_station_id",
        "start_station_name", "end_station_id", "end_station_name", "distance",
    )


def station_position_audit(trips: DataFrame, changes: DataFrame, max_offset_m: float = 50.0) -> DataFrame:
    """Per catalogue period with a position: ride ends reported in it, and those more than
    ``max_offset_m`` away. Ride ends at exactly 0.0, 0.0 carry no position and are left out."""
    def side(end: str, time: str) -> F.Column:
        return F.struct(
            F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_station_latitude").alias("lat"),
            F.col(f"{end}_station_longitude").alias("lon"), parse_ride_time(time).alias("at"),
        )

    d = distinct_trips(trips, "starttime", "stoptime", "start_station_id", "end_station_id", *COORDINATES)
    ends = d.select(F.inline(F.array(side("start", "starttime"), side("end", "stoptime"))))
    ends = ends.dropna().where((F.col("lat") != 0.0) | (F.col("lon") != 0.0))
    periods = station_periods(changes)
    placed = periods.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    hits = ends.join(placed, "station_id").where(_holds_at("at")).groupBy("change_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(haversine_metres("lat", "lon", "latitude", "longitude") > max_offset_m).alias("reports_off"),
    )
    return placed.join(hits, "change_id", "left").select(
        "change_id", "station_id", "valid_from",
        F.coalesce("reports", F.lit(0)).alias("reports"), F.coalesce("reports_off", F.lit(0)).alias("reports_off"),
    )
