"""Delivered-file parsing and feed flattening on hand-built rows."""

import json
from datetime import datetime

from prepkit.operators import feed

FILES = "delivery_id long, file_name string, delivered_at timestamp_ntz, length long, content binary"


def _files(spark, items):
    t = datetime(2026, 6, 1)
    rows = [(i, name, t, len(data), bytearray(data)) for i, (name, data) in enumerate(items)]
    return spark.createDataFrame(rows, FILES)


RESP = "response_id long, url string, fetched_at timestamp_ntz, http_status int, content_type string, body string"


def test_status_pages_flatten_drifting_fields(spark):
    # Made-up status pages: a count sent as a string, a missing report time, a vehicle list.
    page = {"last_updated": 1, "data": {"stations": [
        {"station_id": "7", "num_bikes_available": 0, "num_bikes_disabled": 1, "num_docks_available": "12",
         "is_renting": 1, "last_reported": 1780316749},
        {"station_id": "8", "num_bikes_available": 3, "num_bikes_disabled": 0, "num_docks_available": 0,
         "is_renting": 0, "vehicle_types_available": [{"vehicle_type_id": "ebike", "count": 2},
                                                      {"vehicle_type_id": "classic", "count": 1}]},
    ]}}
    t = datetime(2026, 6, 1)
    rows = [
        (1, "https://x/v2/station_status.json?page=1", t, 200, "application/json", json.dumps(page)),
        (2, "https://x/v2/station_status.json?page=1", t, 200, "application/json", json.dumps(page)[:-3]),
        (3, "https://x/v2/station_status.json?page=1", t, 503, "text/html", "<html/>"),
    ]
    got = sorted(tuple(r) for r in feed.station_reports(spark.createDataFrame(rows, RESP)).drop("fetched_at").collect())
    assert got == [
        (1, 7, 0, 1, 12, True, datetime(2026, 6, 1, 12, 25, 49), None),
        (1, 8, 3, 0, 0, False, None, 2),
    ]


def test_alerts_object_or_array(spark):
    alert = {"alert_id": "a1", "type": "closure", "station_ids": ["1", "2"],
             "times": [{"start": 0, "end": 3600}], "summary": "s", "last_updated": 5}
    t = datetime(2026, 6, 1)
    rows = [
        (1, "https://x/v2/system_alerts.json", t, 200, "application/json", json.dumps(alert)),
        (2, "https://x/v2/system_alerts.json", t, 200, "application/json", json.dumps([alert, alert])),
        (3, "https://x/v2/system_alerts.json", t, 200, "application/json", "[]"),
    ]
    got = sorted(tuple(r) for r in feed.alert_station_impacts(spark.createDataFrame(rows, RESP)).collect())
    start, end = datetime(1970, 1, 1, 0, 0), datetime(1970, 1, 1, 1, 0)
    assert got == [("a1", 1, "closure", start, end), ("a1", 2, "closure", start, end)]


def test_latest_availability_tie_breaks(spark):
    def page(sid, bikes, reported):
        s = {"station_id": str(sid), "num_bikes_available": bikes, "num_docks_available": 1}
        if reported is not None:
            s["last_reported"] = reported
        return json.dumps({"data": {"stations": [s]}})

    url = "https://x/v2/station_status.json?page=1"
    t1, t2 = datetime(2026, 6, 1, 1), datetime(2026, 6, 1, 2)
    rows = [
        (1, url, t1, 200, "application/json", page(10, 1, 100)),
        (2, url, t2, 200, "application/json", page(10, 2, 100)),   # same report time, later fetch: wins
        (3, url, t2, 200, "application/json", page(10, 3, 50)),
        (4, url, t1, 200, "application/json", page(11, 4, None)),  # only report lacks a time: still used
        (5, url, t2, 200, "application/json", page(12, 5, 100)),   # not in the catalogue
    ]
    stations = spark.createDataFrame([(10, "Ten"), (11, "Eleven"), (13, "Thirteen")], "station_id long, station_name string")
    got = sorted((r.station_id, r.station_name, r.bikes) for r in
                 feed.station_availability_latest(spark.createDataFrame(rows, RESP), stations).collect())
    assert got == [(10, "Ten", 2), (11, "Eleven", 4)]


def test_spend_groups_unknown_and_missing_status(spark):
    from prepkit.operators import purchases

    t = datetime(2026, 6, 1)
    buys = spark.createDataFrame(
        [(1, "u1", 10, t, "web"), (1, "u1", 10, t, "web"), (2, "u2", 5, t, "app"), (3, None, 7, t, None),
         (4, "ghost", None, t, "web"), (5, "u3", 1, t, "web")],
        "purchase_id long, user_id string, purchase_amount long, purchased_at timestamp_ntz, channel string",
    )
    accounts = spark.createDataFrame(
        [("u1", "n", "active", None, t), ("u2", "n", None, None, t), ("u3", "n", "active", None, t)],
        "user_id string, name string, status string, email string, updated_at timestamp_ntz",
    )
    got = sorted(tuple(r) for r in purchases.spend_by_account_status(buys, accounts).collect())
    assert got == [("active", 2, 2, 11), ("none", 1, 1, 5), ("unknown", 1, 2, 7)]
