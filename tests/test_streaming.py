"""Streaming jobs across stops and restarts, on small hand-built deliveries."""

import json
import os
import tempfile
from datetime import datetime

import pytest
from prepkit.streaming.standing_bikes import standing_bikes, standing_bikes_stream

PURCHASE_SCHEMA = "purchase_id long, user_id string, purchase_amount long, purchased_at timestamp_ntz, channel string"


def _dirs():
    root = tempfile.mkdtemp(prefix="prepkit-stream-")
    return [os.path.join(root, x) for x in ("src", "out", "ckpt")]


def _drop(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


RIDE_SCHEMA = "trip_id long, bikeid long, starttime string, stoptime string, start_station_id long, end_station_id long"


def _ride(trip, bike, start, stop=None, station=7):
    return (trip, bike, start, stop, station, station)


def test_bikes_are_listed_after_a_day_without_a_ride_across_restarts(spark):
    src, out, ckpt = _dirs()

    def after(*rows):
        if rows:
            _drop(spark, rows, RIDE_SCHEMA, src)
        standing_bikes_stream(spark, src, RIDE_SCHEMA, out, ckpt).awaitTermination()
        return {r.bikeid: (r.trip_id, r.station_id, str(r.standing_since)) for r in standing_bikes(spark, out).collect()}

    assert after(
        _ride(1, 1, "2026-06-01 09:00:00", "2026-06-01 10:00:00"), _ride(2, 2, "6/1/2026 12:00:00"),
        _ride(3, 3, "unknown", "2026-06-02 08:00:00", None), _ride(4, 4, "unknown"),
    ) == {}
    # Exactly 24 hours after bike 1 was last seen, another bike's ride lists it.
    first = (1, 7, "2026-06-01 10:00:00")
    assert after(_ride(5, 5, "2026-06-02 09:59:59")) == {}
    assert after(_ride(6, 5, "2026-06-02 10:00:00")) == {1: first}
    assert after() == {1: first}
    # A late copy and a late earlier ride change nothing; a later ride, though late, does.
    assert after(_ride(1, 1, "2026-06-01 09:00:00", "2026-06-01 10:00:00"), _ride(7, 1, "2026-05-01 09:00:00")) == {1: first}
    assert after(_ride(8, 1, "2026-06-01 13:00:00", None, 9)) == {}
    assert after(_ride(9, 5, "2026-06-04 00:00:00")) == {
        1: (8, 9, "2026-06-01 13:00:00"), 2: (2, 7, "2026-06-01 12:00:00"), 3: (3, None, "2026-06-02 08:00:00"),
    }


RESPONSE_SCHEMA = "response_id long, url string, fetched_at timestamp_ntz, http_status int, body string"


def _alert(response, alert, station, start, end):
    seconds = [int(datetime.fromisoformat(f"{t}+00:00").timestamp()) for t in (start, end)]
    window = {"start": seconds[0], "end": seconds[1]}
    body = json.dumps({"alert_id": alert, "type": "closure", "station_ids": [str(station)], "times": [window, window]})
    return (response, "https://feed.example/v2/system_alerts.json", datetime(2026, 6, 1), 200, body)
