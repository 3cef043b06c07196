"""Bike ride operators: distance, validation and station/bike statistics.

Rides are keyed by ``trip_id``; equal ids are identical re-delivered copies. Operators
that count "each trip once" drop copies with one shuffle on ``trip_id`` (uniform keys)
and then aggregate partially, so the hub station that starts a tenth of all rides is
combined on the map side rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.geo import haversine_metres, haversine_miles
from prepkit.functions.times import parse_ride_time, seconds_between, truncate_to_hour
from prepkit.operators.timelines import daily_peaks

COORDINATES = (
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
)

# A decimal number with optional sign and exponent, optionally surrounded by spaces.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def distinct_trips(trips: DataFrame, *columns: str, key: str = "trip_id") -> DataFrame:
    """Each trip once. Copies of a trip are identical, so with ``columns`` the rows are
    projected to the key plus those columns and de-duplicated as whole rows: a hash
    aggregate that shuffles only the needed columns. Without ``columns`` every column is
    kept."""
    if columns:
        return trips.select(key, *[c for c in dict.fromkeys(columns) if c != key]).distinct()
    return trips.dropDuplicates([key])


def miles(decimals: int | None = None) -> F.Column:
    return haversine_miles(*COORDINATES, decimals=decimals)


def cast_coordinates(trips: DataFrame, columns=COORDINATES) -> DataFrame:
    """Cast coordinate texts to double in place; anything but a decimal number gives NULL.

    The pattern guard makes the result independent of ANSI mode and of the wider literal
    forms Java accepts (hex floats, ``1d``, ``Infinity``).
    """
    def to_double(c: str) -> F.Column:
        text = F.col(c).cast("string")
        return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))

    return trips.withColumns({c: to_double(c) for c in columns})


def add_distance(trips: DataFrame, decimals: int | None = 2, out: str = "distance") -> DataFrame:
    """Append great-circle miles between start and end station as the last column."""
    return trips.withColumn(out, miles(decimals))


def filter_by_distance(trips: DataFrame, min_miles: float, decimals: int | None = 2) -> DataFrame:
    """``(bike_id, distance)`` for rides of at least ``min_miles`` (rounded miles)."""
    with_d = add_distance(trips, decimals)
    return with_d.where(F.col("distance") >= min_miles).select(
        F.col("bikeid").alias("bike_id"), "distance"
    )


def station_trip_stats(trips: DataFrame) -> DataFrame:
    """Per start station: rides, total and mean unrounded miles."""
    d = distinct_trips(trips, "start_station_id", *COORDINATES).where(F.col("start_station_id").isNotNull())
    d = d.withColumn("d", miles())
    return d.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.coalesce(F.sum("d"), F.lit(0.0)).alias("miles_total"),
        F.avg("d").alias("miles_avg"),
    )


def station_pair_flows(trips: DataFrame) -> DataFrame:
    """Per ordered (start, end) station pair: rides and mean reported duration."""
    d = distinct_trips(trips, "start_station_id", "end_station_id", "tripduration").where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    return d.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("tripduration").alias("avg_tripduration")
    )


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    """Per station and day: departures, arrivals and arrivals minus departures.

    Each ride is read once and emits its departure and arrival side by side through one
    ``explode``, instead of scanning the rides twice and unioning.
    """
    sides = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date(parse_ride_time("starttime")).alias("day"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date(parse_ride_time("stoptime")).alias("day"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    events = distinct_trips(trips, "start_station_id", "starttime", "end_station_id", "stoptime").select(
        F.explode(sides).alias("e")
    ).select("e.*")
    events = events.where(F.col("station_id").isNotNull() & F.col("day").isNotNull())
    agg = events.groupBy("station_id", "day").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    return agg.withColumn("net", F.col("arrivals") - F.col("departures"))


def bike_daily_mileage(trips: DataFrame) -> DataFrame:
    """Per bike and ride day: rides and unrounded miles (0.0 when no distance is known)."""
    d = distinct_trips(trips, "bikeid", "starttime", *COORDINATES).select(
        "bikeid", F.to_date(parse_ride_time("starttime")).alias("day"), miles().alias("d")
    ).where(F.col("day").isNotNull())
    return d.groupBy("bikeid", "day").agg(
        F.count(F.lit(1)).alias("rides"), F.coalesce(F.sum("d"), F.lit(0.0)).alias("miles")
    )


def hourly_departures(trips: DataFrame) -> DataFrame:
    """Departures per start station and clock hour (local time, no zone)."""
    start = parse_ride_time("starttime")
    d = distinct_trips(trips, "start_station_id", "starttime").select(
        "start_station_id", truncate_to_hour(start).alias("hour_start")
    )
    d = d.where(F.col("start_station_id").isNotNull() & F.col("hour_start").isNotNull())
    return d.groupBy("start_station_id", "hour_start").agg(F.count(F.lit(1)).alias("departures"))


def trip_distance_buckets(trips: DataFrame, width: float = 0.5) -> DataFrame:
    """Histogram of unrounded ride miles in buckets of ``width`` miles."""
    d = distinct_trips(trips, *COORDINATES).select(miles().alias("d")).where(F.col("d").isNotNull())
    bucket = F.floor(F.col("d") / width) * width
    return d.groupBy(bucket.cast("double").alias("bucket_start")).agg(F.count(F.lit(1)).alias("rides"))


def usertype_trip_summary(trips: DataFrame) -> DataFrame:
    """Per rider type as given: rides, mean duration and mean miles."""
    d = distinct_trips(trips, "usertype", "tripduration", *COORDINATES).withColumn("d", miles())
    return d.groupBy("usertype").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg("tripduration").alias("avg_tripduration"),
        F.avg("d").alias("avg_miles"),
    )


def monthly_ride_report(trips: DataFrame) -> DataFrame:
    """Rides, different bikes and miles per month, start station and rider type, with subtotals.

    ``level`` 3 has all three groups, 2 month and station, 1 the month and 0 the grand total. Rides
    whose start time does not parse have no month; a ride without a distance adds no miles. Rides are
    first reduced to one row per group and bike, so the subtotals copy those rows and not the rides.
    """
    groups = ("month", "start_station_id", "usertype")
    month = F.trunc(F.to_date(parse_ride_time("starttime")), "month").alias("month")
    ridden = distinct_trips(trips, "starttime", "start_station_id", "usertype", "bikeid", *COORDINATES).select(
        month, "start_station_id", "usertype", "bikeid", F.coalesce(miles(), F.lit(0.0)).alias("d")
    )
    bikes = ridden.groupBy(*groups, "bikeid").agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("d"))
    report = bikes.rollup(*groups).agg(
        F.grouping_id().alias("id"), F.sum("n").alias("rides"), F.count_distinct("bikeid").alias("bikes"),
        F.sum("d").alias("miles"),
    )
    return report.select((3 - F.bit_count("id")).cast("int").alias("level"), *groups, "rides", "bikes", "miles")


def daily_peak_rides(trips: DataFrame) -> DataFrame:
    """Per day with a ride under way: the most at one moment, and the first such moment. A ride is
    under way from its start up to, but not including, its stop."""
    times = distinct_trips(trips, "starttime", "stoptime").select(
        parse_ride_time("starttime").alias("start"), parse_ride_time("stoptime").alias("stop")
    )
    return daily_peaks(times, "start", "stop")


def distance_quantiles(trips: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate miles quantiles per rider type and over all rides (group ``all``).

    One ``rollup`` pass builds the per-type sketches and the overall sketch together.
    """
    d = distinct_trips(trips, "usertype", *COORDINATES).select("usertype", miles().alias("d")).where(F.col("d").isNotNull())
    agg = d.rollup("usertype").agg(
        F.percentile_approx("d", list(qs), accuracy).alias("v"), F.grouping_id().alias("g")
    )
    group = F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("usertype"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("miles"))
    return agg.select(group.alias("usertype_group"), F.inline(pairs))


def approx_distinct_bikes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct bikes per start station (copies change nothing)."""
    d = trips.where(F.col("start_station_id").isNotNull())
    est = d.groupBy("start_station_id").agg(F.approx_count_distinct("bikeid", rsd).alias("bikes_est"))
    return est.select("start_station_id", F.col("bikes_est").cast("bigint"))


def bike_rebalancing_moves(trips: DataFrame) -> DataFrame:
    """Consecutive rides of one bike where the next start differs from the previous end.

    Rides are ordered per bike by start time, then trip id. The ordering window runs per bike
    and ride day, so even a bike with a large share of all rides is split into day-sized
    pieces. The first ride of a day takes its predecessor from the last ride of the bike's
    previous active day, found with a mergeable ``max`` per (bike, day) and a window over
    that one-row-per-day table.
    """
    d = distinct_trips(trips, "bikeid", "starttime", "start_station_id", "end_station_id")
    d = d.withColumn("ts", parse_ride_time("starttime")).where(F.col("ts").isNotNull())
    d = d.withColumn("day", F.to_date("ts"))
    w = Window.partitionBy("bikeid", "day").orderBy("ts", "trip_id")
    within = d.select(
        "bikeid", "day", "trip_id", "start_station_id",
        F.row_number().over(w).alias("_n"),
        F.lag("trip_id").over(w).alias("_prev_trip"),
        F.lag("end_station_id").over(w).alias("_prev_end"),
    )
    last = d.groupBy("bikeid", "day").agg(F.max(F.struct("ts", "trip_id", "end_station_id")).alias("_last"))
    carried = last.select(
        "bikeid", "day",
        F.lag("_last").over(Window.partitionBy("bikeid").orderBy("day")).alias("_carry"),
    )
    joined = within.join(carried, ["bikeid", "day"], "left")
    first = F.col("_n") == 1
    moves = joined.select(
        "bikeid",
        F.when(first, F.col("_carry.trip_id")).otherwise(F.col("_prev_trip")).alias("from_trip_id"),
        F.col("trip_id").alias("to_trip_id"),
        F.when(first, F.col("_carry.end_station_id")).otherwise(F.col("_prev_end")).alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"),
    )
    return moves.where(
        F.col("from_trip_id").isNotNull() & F.col("from_station_id").isNotNull() & F.col("to_station_id").isNotNull()
        & (F.col("from_station_id") != F.col("to_station_id"))
    )


def bike_idle_time(trips: DataFrame) -> DataFrame:
    """Per ride that has a next ride of the same bike: the station where the bike stood and the
    seconds until that next ride (negative when the two overlap).

    As in ``bike_rebalancing_moves``, the window covers one bike and day; the last ride of a day
    takes its successor from the bike's next active day.
    """
    d = distinct_trips(trips, "bikeid", "starttime", "stoptime", "end_station_id").select(
        "trip_id", "bikeid", "end_station_id",
        parse_ride_time("starttime").alias("ts"), parse_ride_time("stoptime").alias("stopped"),
    )
    d = d.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    ride = F.struct("ts", "trip_id")
    within = d.withColumn("_next", F.lead(ride).over(Window.partitionBy("bikeid", "day").orderBy("ts", "trip_id")))
    first = d.groupBy("bikeid", "day").agg(F.min(ride).alias("_first"))
    carried = first.select(
        "bikeid", "day", F.lead("_first").over(Window.partitionBy("bikeid").orderBy("day")).alias("_carry")
    )
    joined = within.join(carried, ["bikeid", "day"]).withColumn("_next", F.coalesce("_next", "_carry"))
    return joined.where(F.col("_next").isNotNull()).select(
        "bikeid", "trip_id", F.col("_next.trip_id").alias("next_trip_id"), F.col("end_station_id").alias("station_id"),
        seconds_between(F.col("stopped"), F.col("_next.ts")).alias("idle_seconds"),
    )


def implausible_speed_trips(trips: DataFrame, max_mph: float = 25.0) -> DataFrame:
    """Rides whose straight-line miles over reported duration exceed ``max_mph``."""
    d = distinct_trips(trips, "bikeid", "tripduration", *COORDINATES).withColumn("miles", miles())
    d = d.where(F.col("miles").isNotNull() & (F.col("tripduration") > 0))
    d = d.withColumn("mph", F.col("miles") / (F.col("tripduration") / 3600.0))
    return d.where(F.col("mph") > max_mph).select("trip_id", "bikeid", "miles", "mph")


def _station_reports(trips: DataFrame, with_coords: bool, with_names: bool) -> DataFrame:
    def side(p: str) -> F.Column:
        fields = [F.col(f"{p}_station_id").alias("station_id")]
        if with_names:
            fields.append(F.col(f"{p}_station_name").alias("station_name"))
        if with_coords:
            fields += [F.col(f"{p}_station_latitude").alias("lat"), F.col(f"{p}_station_longitude").alias("lon")]
        return F.struct(*fields)

    needed = [f"{p}_station_{f}" for p in ("start", "end") for f in
              ["id", *(["name"] if with_names else []), *(["latitude", "longitude"] if with_coords else [])]]
    d = distinct_trips(trips, *needed)
    return d.select(F.explode(F.array(side("start"), side("end"))).alias("r")).select("r.*")


def station_name_variants(trips: DataFrame) -> DataFrame:
    """(station, name, reports) for stations reported under two or more distinct names."""
    reports = _station_reports(trips, with_coords=False, with_names=True)
    reports = reports.where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
    counts = reports.groupBy("station_id", "station_name").agg(F.count(F.lit(1)).alias("reports"))
    names = counts.withColumn("_names", F.count(F.lit(1)).over(Window.partitionBy("station_id")))
    return names.where(F.col("_names") >= 2).drop("_names")


def station_coordinate_drift(trips: DataFrame, stations: DataFrame, max_offset_m: float = 50.0) -> DataFrame:
    """Catalogue stations whose ride reports sit more than ``max_offset_m`` from the catalogue
    point."""
    reports = _station_reports(trips, with_coords=True, with_names=False)
    reports = reports.where(
        F.col("station_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
        & ~((F.col("lat") == 0.0) & (F.col("lon") == 0.0))
    )
    catalogue = stations.select("station_id", F.col("latitude").alias("clat"), F.col("longitude").alias("clon"))
    joined = reports.join(catalogue, "station_id").withColumn(
        "offset_m", haversine_metres("lat", "lon", "clat", "clon")
    )
    off = joined.where(F.col("offset_m") > max_offset_m)
    return off.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("reports_off"), F.max("offset_m").alias("max_offset_m")
    )


def _coordinates_bad() -> F.Column:
    lat1, lon1, lat2, lon2 = (F.col(c) for c in COORDINATES)
    missing = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    out_of_range = (
        ~lat1.between(-90.0, 90.0) | ~lat2.between(-90.0, 90.0)
        | ~lon1.between(-180.0, 180.0) | ~lon2.between(-180.0, 180.0)
    )
    zero_pair = ((lat1 == 0.0) & (lon1 == 0.0)) | ((lat2 == 0.0) & (lon2 == 0.0))
    return missing | out_of_range | zero_pair


def trip_validation(trips: DataFrame) -> DataFrame:
    """One row per trip id with ``reason`` = the first failing validity check (or NULL)."""
    start, stop = parse_ride_time("starttime"), parse_ride_time("stoptime")
    reason = (
        F.when(start.isNull() | stop.isNull(), F.lit("bad_time"))
        .when(stop < start, F.lit("negative_duration"))
        .when(F.col("start_station_id").isNull() | F.col("end_station_id").isNull(), F.lit("missing_station"))
        .when(_coordinates_bad(), F.lit("bad_coordinates"))
    )
    return distinct_trips(trips).withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
