"""Customer totals, thresholds, ranking, late data and account versions."""

from datetime import datetime, timedelta


from prepkit.operators import accounts, purchases

SCHEMA = "user_id string, purchase_amount bigint"


def test_frequent_customers_fixture(spark):
    rows = [("kim", 10), ("lou", 990), ("kim", 700), ("kim", 45), ("lou", 80), ("kim", 246), ("max", 5000)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [r.user_id for r in purchases.frequent_customers(df).collect()] == ["kim"]


def test_frequent_customer_thresholds_are_strict(spark):
    rows = (
        [("three", 700)] * 2 + [("three", 600)]
        + [("exact", 250)] * 4
        + [("nulls", None)] * 4
        + [("in", 400)] * 3 + [("in", None)]
        + [(None, 500)] * 4
    )
    df = spark.createDataFrame(rows, SCHEMA)
    got = purchases.frequent_customers(df).collect()
    assert [r.user_id for r in got] == [None, "in"]
    totals = {r.user_id: (r.txn_count, r.total_purchase) for r in purchases.customer_totals(df).collect()}
    assert totals["in"] == (4, 1200) and totals["nulls"] == (4, None)


def test_spend_rank_shares_ties(spark):
    rows = [(f"u{i}", i // 2, datetime(2026, 6, 1), i) for i in range(300)]
    df = spark.createDataFrame(rows, "user_id string, purchase_amount bigint, purchased_at timestamp_ntz, purchase_id bigint")
    ranked = purchases.customer_spend_rank(df, top=5).collect()
    totals = sorted((r.total, r.spend_rank) for r in ranked)
    assert totals == [(147, 5), (147, 5), (148, 3), (148, 3), (149, 1), (149, 1)]


def test_late_arrivals_match_a_brute_force_scan(spark):
    base = datetime(2026, 6, 1)
    offsets = [0, 5, 1, 90, 20, 200, 3, 150, 260, 30, 29, 400, 100, 399]
    rows = [(i, base + timedelta(minutes=m), 0, i) for i, m in enumerate(offsets)]
    df = spark.createDataFrame(rows, "purchase_id long, purchased_at timestamp_ntz, f long, pos long")
    got = purchases.late_arrivals(df, ["f", "pos"], chunk_rows=3)
    got = sorted((r.purchase_id, r.lateness_seconds) for r in got.collect())
    expected, high = [], None
    for i, m in enumerate(offsets):
        t = base + timedelta(minutes=m)
        if high is not None and (high - t).total_seconds() > 3600:
            expected.append((i, (high - t).total_seconds()))
        high = t if high is None else max(high, t)
    assert got == expected


def test_latest_version_prefers_greatest_fields_with_null_lowest(spark):
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 2, 1)
    rows = [
        ("u1", "x", "active", "e", t1), ("u1", "y", "inactive", "e", t2), ("u1", "z", None, "e", t2),
        ("u2", None, "active", None, t1), ("u2", "n", "active", None, t1),
    ]
    df = spark.createDataFrame(rows, "user_id string, name string, status string, email string, updated_at timestamp_ntz")
    latest = {r.user_id: (r.name, r.status) for r in accounts.latest_user_status(df).collect()}
    assert latest == {"u1": ("y", "inactive"), "u2": ("n", "active")}
    active = {r.user_id: r.is_active for r in accounts.current_active_flag(df).collect()}
    assert active == {"u1": False, "u2": True}


def test_lateness_ignores_the_session_zone(spark):
    # Made-up purchases around a daylight-saving change in New York.
    rows = [(1, datetime(2026, 3, 8, 4, 0, 0, 500000), 0, 0), (2, datetime(2026, 3, 8, 2, 30), 0, 1)]
    df = spark.createDataFrame(rows, "purchase_id long, purchased_at timestamp_ntz, f long, pos long")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [(r.purchase_id, r.lateness_seconds) for r in purchases.late_arrivals(df, ["f", "pos"]).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(2, 5400.5)]
