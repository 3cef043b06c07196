"""Approximate queries stay within their stated error bounds, checked against exact answers."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from prepkit.functions.text import punct_words
from prepkit.plans import queries


def test_distinct_bikes_within_bound(spark, sf_small):
    est = {r.start_station_id: r.bikes_est for r in queries.approx_distinct_bikes_per_station(spark, sf_small).collect()}
    trips = spark.read.parquet(f"{sf_small}/trips.parquet").where(F.col("start_station_id").isNotNull())
    exact = {r[0]: r[1] for r in trips.groupBy("start_station_id").agg(F.count_distinct("bikeid")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n + 2


def test_distinct_words_within_bound(spark, sf_small):
    est = {r.file_name: r.distinct_est for r in queries.approx_distinct_words(spark, sf_small).collect()}
    lines = spark.read.parquet(f"{sf_small}/text_lines.parquet")
    words = lines.select("file_name", F.explode(punct_words("value")).alias("w"))
    exact = {r[0]: r[1] for r in words.groupBy("file_name").agg(F.count_distinct("w")).collect()}
    exact[None] = words.select(F.count_distinct("w")).first()[0]
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n + 2


def _check_quantiles(rows, values_by_group):
    for group, q, value in rows:
        vals = sorted(values_by_group[group])
        n = len(vals)
        lo, hi = bisect.bisect_left(vals, value), bisect.bisect_right(vals, value)
        assert lo < hi, (group, q, value)
        target_lo, target_hi = q * n - 0.01 * n, q * n + 0.01 * n
        assert hi >= target_lo and lo <= target_hi, (group, q, value, lo, hi, n)


def test_purchase_quantiles_within_rank_error(spark, sf_small):
    rows = [(r.channel, r.q, r.amount) for r in queries.purchase_amount_quantiles(spark, sf_small).collect()]
    p = spark.read.parquet(f"{sf_small}/purchases.parquet").dropDuplicates(["purchase_id"]).where(
        F.col("purchase_amount").isNotNull())
    groups = defaultdict(list)
    for r in p.select("channel", "purchase_amount").collect():
        groups[r.channel].append(r.purchase_amount)
    assert len(rows) == 3 * len(groups)
    _check_quantiles(rows, groups)


def test_distance_quantiles_within_rank_error(spark, sf_small):
    from prepkit.operators.rides import miles

    rows = [(r.usertype_group, r.q, r.miles) for r in queries.trip_distance_quantiles(spark, sf_small).collect()]
    t = spark.read.parquet(f"{sf_small}/trips.parquet").dropDuplicates(["trip_id"])
    d = t.select("usertype", miles().alias("d")).where(F.col("d").isNotNull())
    groups = defaultdict(list)
    for r in d.collect():
        groups[r.usertype].append(r.d)
        groups["all"].append(r.d)
    assert len(rows) == 3 * len(groups)
    _check_quantiles(rows, groups)


def test_heavy_hitters_meet_the_bounds(spark, sf_small):
    got = {r.word: r.count_est for r in queries.heavy_hitter_words(spark, sf_small).collect()}
    lines = spark.read.parquet(f"{sf_small}/text_lines.parquet")
    counts = {r[0]: r[1] for r in lines.select(F.explode(punct_words("value")).alias("w")).groupBy("w").count().collect()}
    n = sum(counts.values())
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.0005 * n
