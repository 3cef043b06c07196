"""Distances, coordinate casts, time parsing, validation and plan shape for rides."""

import math

import pytest

from prepkit.functions.geo import haversine_miles
from prepkit.functions.times import parse_ride_time
from prepkit.operators import rides

GOLDEN = [
    (27937, 40.69102925677968, -73.99183362722397, 40.6763947, -73.99869893, 1.07),
    (15933, 40.75724567911726, -73.97805914282799, 40.74444921, -73.98303529, 0.92),
    (27084, 40.75660359, -73.9979009, 40.73314259, -73.97573881, 1.99),
]
COORDS = "bikeid long, start_station_latitude double, start_station_longitude double, " \
         "end_station_latitude double, end_station_longitude double"


def _trips(spark, rows):
    return spark.createDataFrame(rows, COORDS)


def test_golden_distances(spark):
    df = rides.add_distance(_trips(spark, [g[:5] for g in GOLDEN]))
    got = {r.bikeid: r.distance for r in df.collect()}
    assert got == {g[0]: g[5] for g in GOLDEN}


def test_distance_edge_cases(spark):
    rows = [
        (1, 40.7, -74.0, 40.7, -74.0),
        (2, 0.0, 179.5, 0.0, -179.5),
        (3, 8.0, 0.0, -8.0, 180.0),
        (4, None, -74.0, 40.7, -74.0),
    ]
    got = {r.bikeid: r.distance for r in rides.add_distance(_trips(spark, rows)).collect()}
    assert got == {1: 0.0, 2: 69.09, 3: 12436.8, 4: None}


def test_distance_is_symmetric_and_never_nan(spark):
    import random

    rnd = random.Random(3)
    rows = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180), rnd.uniform(-90, 90), rnd.uniform(-180, 180))
            for i in range(300)]
    rows += [(1000 + i, la, lo, -la, lo + 180.0) for i, (la, lo) in enumerate([(8.0, 0.0), (45.0, 10.0), (0.0, 0.0)])]
    df = _trips(spark, rows)
    fwd = haversine_miles("start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude")
    back = haversine_miles("end_station_latitude", "end_station_longitude", "start_station_latitude", "start_station_longitude")
    for r in df.select(fwd.alias("a"), back.alias("b")).collect():
        assert not math.isnan(r.a) and r.a <= 12450 and abs(r.a - r.b) < 1e-9


def test_filter_by_distance(spark):
    df = _trips(spark, [g[:5] for g in GOLDEN])
    got = sorted(r.bike_id for r in rides.filter_by_distance(df, 1.07).collect())
    assert got == [27084, 27937]


def test_cast_coordinates_accepts_only_decimal_text(spark):
    texts = [" 1.5 ", "-2e3", ".5", "abc", "", "0x1p3", "1d", "Infinity", None, "12"]
    df = spark.createDataFrame([(t, t, t, t) for t in texts], ", ".join(f"{c} string" for c in rides.COORDINATES))
    got = [r[0] for r in rides.cast_coordinates(df).select(rides.COORDINATES[0]).collect()]
    assert got == [1.5, -2000.0, 0.5, None, None, None, None, None, None, 12.0]


@pytest.mark.parametrize("text,expected", [
    ("2026-06-01 00:04:08", "2026-06-01 00:04:08"),
    ("2026-06-01 00:04:08.1444", "2026-06-01 00:04:08.1444"),
    ("6/1/2026 17:20:04", "2026-06-01 17:20:04"),
    ("12/31/2026 23:59:59", "2026-12-31 23:59:59"),
    ("2026-02-30 00:00:00", None),
    ("2026-06-01 24:00:00", None),
    ("2026-06-01T00:04:08", None),
    ("2026-06-01 00:04:08.1234567", None),
    ("", None),
])
def test_parse_ride_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string").select(parse_ride_time("t").cast("string").alias("p"))
    got = df.first().p
    assert (got.rstrip("0").rstrip(".") if got else got) == (expected.rstrip("0").rstrip(".") if expected else expected)


def test_validation_reasons_in_order(spark):
    cols = ("trip_id long, starttime string, stoptime string, start_station_id long, end_station_id long, "
            "start_station_latitude double, start_station_longitude double, end_station_latitude double, "
            "end_station_longitude double")
    rows = [
        (1, "2026-06-01 10:00:00", "2026-06-01 10:10:00", 1, 2, 40.0, -74.0, 40.1, -74.1),
        (2, "bad", "2026-06-01 10:10:00", None, 2, None, -74.0, 40.1, -74.1),
        (3, "2026-06-01 10:10:00", "2026-06-01 10:00:00", None, 2, 40.0, -74.0, 40.1, -74.1),
        (4, "2026-06-01 10:00:00", "2026-06-01 10:10:00", 1, None, 40.0, -74.0, 40.1, -74.1),
        (5, "2026-06-01 10:00:00", "2026-06-01 10:10:00", 1, 2, 40.0, -74.0, 0.0, 0.0),
        (6, "2026-06-01 10:00:00", "2026-06-01 10:10:00", 1, 2, 95.0, -74.0, 40.1, -74.1),
        (6, "2026-06-01 10:00:00", "2026-06-01 10:10:00", 1, 2, 95.0, -74.0, 40.1, -74.1),
    ]
    got = {r.trip_id: r.reason for r in rides.trip_validation(spark.createDataFrame(rows, cols)).collect()}
    assert got == {1: None, 2: "bad_time", 3: "negative_duration", 4: "missing_station",
                   5: "bad_coordinates", 6: "bad_coordinates"}


def test_distance_plan_stays_native_and_prunes(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/trips.parquet")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = rides.filter_by_distance(df, 2.0)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "Exchange" not in plan
    read = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "bikeid" in read and "starttime" not in read and "start_station_name" not in read


def test_rebalancing_moves_across_days_match_brute_force(spark):
    import random

    rnd = random.Random(11)
    rows, tid = [], 0
    for bike in (1, 2):
        for _ in range(60):
            tid += 1
            day, hour = rnd.randint(1, 5), rnd.randint(0, 23)
            start = f"2026-06-0{day} {hour:02d}:{rnd.randint(0, 59):02d}:00"
            rows.append((tid, bike, start, rnd.choice([10, 11, 12, None]), rnd.choice([10, 11, 12, None])))
    rows.append((999, 1, "bad time", 10, 11))
    cols = "trip_id long, bikeid long, starttime string, start_station_id long, end_station_id long"
    got = sorted(tuple(r) for r in rides.bike_rebalancing_moves(spark.createDataFrame(rows, cols)).collect())
    want = []
    for bike in (1, 2):
        ordered = sorted((r for r in rows if r[1] == bike and r[2] != "bad time"), key=lambda r: (r[2], r[0]))
        for prev, cur in zip(ordered, ordered[1:]):
            if prev[4] is not None and cur[3] is not None and prev[4] != cur[3]:
                want.append((bike, prev[0], cur[0], prev[4], cur[3]))
    assert got == sorted(want)


def test_hour_buckets_ignore_the_session_zone(spark):
    cols = "trip_id long, starttime string, start_station_id long"
    rows = [(1, "2026-03-08 02:30:00", 5), (2, "3/8/2026 02:59:59", 5), (3, "2026-11-01 01:30:00", 5)]
    df = spark.createDataFrame(rows, cols)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted((str(r.hour_start), r.departures) for r in rides.hourly_departures(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [("2026-03-08 02:00:00", 2), ("2026-11-01 01:00:00", 1)]
