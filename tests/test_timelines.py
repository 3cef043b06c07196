"""Time and place matching against plain versions, on small rows with ties and copies."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from prepkit.functions.geo import haversine_metres
from prepkit.operators.nearest import nearest
from prepkit.operators.purchases import purchase_sessions
from prepkit.operators.timelines import as_of_join, daily_peaks

DAY = datetime(2026, 6, 1)


def at(minutes):
    return DAY + timedelta(minutes=minutes)


def test_as_of_join_takes_the_latest_earlier_row(spark):
    pick = random.Random(3)
    left = [(i, pick.choice([1, 1, 1, 2, None]), at(pick.randrange(0, 4000, 10))) for i in range(300)] + [(300, 1, None)]
    right = [(pick.choice([1, 1, 2, 3]), at(pick.randrange(0, 4000, 40)), i % 5, i) for i in range(150)] + [(None, at(0), 1, 1)]
    found = as_of_join(
        spark.createDataFrame(left, "id long, match_key long, time timestamp_ntz").repartition(3),
        spark.createDataFrame(right, "key long, time timestamp_ntz, fetched int, value int"),
        ("match_key", "key"), ("time", "time"), newest_by=("fetched", "value"),
    ).select("id", "match.value").collect()
    expected = []
    for i, key, time in left[:-1]:
        known = [(t, f, v) for k, t, f, v in right if k == key and key is not None and t <= time]
        expected.append((i, max(known)[2] if known else None))
    assert sorted(map(tuple, found)) == expected


def test_daily_peaks_count_open_intervals(spark):
    pick = random.Random(4)
    rows = [(at(a), at(a + pick.choice([0, 5, 30, 700, -10]))) for a in (pick.randrange(0, 6000, 5) for _ in range(200))]
    rows += [(at(-1440), at(0)), (at(20_000), at(20_000 + 3 * 1440)), (None, at(5)), (at(5), None)]
    real = [(a, b) for a, b in rows if a and b and a < b]
    expected = {}
    for minute in range(-1440, 26_000, 5):
        n = sum(a <= at(minute) < b for a, b in real)
        day = at(minute).date()
        if n > expected.get(day, (0, None))[0]:
            expected[day] = (n, at(minute))
    found = daily_peaks(spark.createDataFrame(rows, "start timestamp_ntz, stop timestamp_ntz"), "start", "stop").collect()
    assert {r["day"]: (r["peak"], r["peak_at"]) for r in found} == expected and len(found) == len(expected)


def test_purchase_sessions_end_after_a_gap(spark):
    rows = [
        (1, "u1", at(1430), 5), (2, " U1", at(1441), None), (3, "u1", at(1470.999), -2), (4, "u1", at(1500.999), 1),
        (4, "u1", at(1500.999), 1), (5, "u1", at(1500.999), 1), (6, "u2", at(1430), None), (7, " ", at(0), 1), (8, None, at(0), 1),
    ]
    df = spark.createDataFrame(rows, "purchase_id long, user_id string, purchased_at timestamp_ntz, purchase_amount long")
    for given in (df, df.orderBy(F.desc("purchase_id")).union(df)):
        assert sorted(map(tuple, purchase_sessions(given).collect())) == [
            ("u1", at(1430), at(1470.999), 3, 3), ("u1", at(1500.999), at(1500.999), 2, 2), ("u2", at(1430), at(1430), 1, 0),
        ]


@pytest.mark.parametrize("finest", [3, 17])
def test_nearest_equals_comparing_all(spark, finest):
    pick = random.Random(6)
    places = [(i, pick.uniform(40.6, 40.8), pick.uniform(-74.1, -73.9)) for i in range(80)]
    places += [(80 + i, 40.7, -74.0) for i in range(6)]
    places += [(90, -89.9, 10.0), (91, 89.99, -170.0), (92, 10.0, 179.999), (93, 10.0, -179.999), (94, 90.0, 180.0), (95, None, 1.0)]
    df = spark.createDataFrame(places, "id long, latitude double, longitude double")
    points, sites = df.where("id % 3 = 0"), df.where("id % 3 != 0").withColumnRenamed("id", "site")
    pairs = points.join(sites.select("site", F.col("latitude").alias("a"), F.col("longitude").alias("b")), how="cross").select(
        "id", "site", haversine_metres("latitude", "longitude", "a", "b").alias("metres")
    ).where("metres IS NOT NULL").collect()
    expected = []
    for point in {p["id"] for p in pairs}:
        near = sorted((p["metres"], p["site"]) for p in pairs if p["id"] == point)[:3]
        expected += [(point, rank, site) for rank, (_, site) in enumerate(near, 1)]
    found = nearest(points, sites, "id", "site", 3, finest)
    assert sorted(map(tuple, found.drop("metres").collect())) == sorted(expected)
    assert nearest(points, sites.where("site < 3"), "id", "site", 3, finest).count() == 2 * points.where("latitude IS NOT NULL").count()
