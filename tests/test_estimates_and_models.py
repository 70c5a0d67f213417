"""Approximate reports within their error bounds, and models against simple baselines."""

import math

import numpy as np
from pyspark.sql import functions as F

from lakebatch.functions import parse_us_date
from lakebatch.plans import bikes, rides, stations, words
from lakebatch.plans.weather import current_weather


def test_distinct_bikes_estimate(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/bike_trips.parquet")
    exact = {r[0]: r[1] for r in trips.where(F.col("start_station_id").isNotNull())
             .groupBy("start_station_id").agg(F.count_distinct("bikeid")).collect()}
    est = {r[0]: r[1] for r in bikes.approx_distinct_bikes_per_station(trips).collect()}
    assert est.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(est[k] - e) <= (1 if e < 100 else 0.05 * e)


def test_distinct_addresses_estimate(spark, sf001):
    r = spark.read.parquet(f"{sf001}/ride_requests.parquet")
    d = parse_us_date("DATE")
    exact = {x[0]: x[1] for x in r.groupBy(d).agg(F.count_distinct("PICK_UP_ADDRESS")).collect()}
    est = {x[0]: x[1] for x in rides.approx_distinct_addresses_per_day(r).collect()}
    assert est.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(est[k] - e) <= 0.05 * e


def test_duration_quantile_ranks(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/bike_trips.parquet")
    groups = {}
    for r in trips.where("tripduration > 0 AND tripduration <= 86400").select("usertype", "tripduration").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in bikes.approx_duration_quantiles(trips).collect():
        vals = sorted(groups[r.usertype])
        n = len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_words_bounds(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    exact = {r.word: r["count"] for r in words.word_count(lines).collect()}
    n = sum(exact.values())
    got = {r.word: r["count"] for r in words.approx_top_words(lines).collect()}
    for w, c in exact.items():
        if c > 0.001 * n:
            assert w in got
    for w, c in got.items():
        assert exact[w] - 0.001 * n <= c <= exact[w]
        assert exact[w] >= 0.0005 * n


def test_station_graph_reports(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/bike_trips.parquet")
    comps = stations.station_components(trips).collect()
    ids = {r.station_id for r in comps}
    assert all(r.component <= r.station_id for r in comps)
    assert sum(1 for r in comps if r.component == r.station_id) == len({r.component for r in comps})
    ranks = stations.station_rank(trips).collect()
    assert {r.station_id for r in ranks} == ids
    assert abs(sum(r.score for r in ranks) - 1.0) < 1e-6
    zones = stations.station_clusters(trips).collect()
    assert len({r.zone for r in zones}) > 1
    assert len(zones) == len({r.station_id for r in zones})

    # Zones must be tighter in space than the network as a whole.
    def spread(points):
        la = sum(p[0] for p in points) / len(points)
        lo = sum(p[1] for p in points) / len(points)
        return sum((p[0] - la) ** 2 + (p[1] - lo) ** 2 for p in points)

    pts = [(r.latitude, r.longitude) for r in zones]
    by_zone = {}
    for r in zones:
        by_zone.setdefault(r.zone, []).append((r.latitude, r.longitude))
    assert sum(spread(v) for v in by_zone.values()) < 0.8 * spread(pts)


def test_merging_snapshots_day_by_day_gives_the_current_table(spark, sf001):
    from lakebatch.plans.weather import merge_current, upsert_weather_current

    # Days are merged in landing order, one snapshot at a time, from an empty table.
    w = spark.read.parquet(f"{sf001}/weather_days.parquet")
    days = sorted(r[0] for r in w.select("processing_date").distinct().collect())[:40]
    part = w.where(F.col("processing_date").isin(days))
    current = current_weather(part.limit(0))
    for d in days:
        current = merge_current(current, part.where(F.col("processing_date") == d)).checkpoint()
    merged = current.select("date", "hum_avg", "temp_avg", "precip_sum", "processing_date", "versions")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, upsert_weather_current(part).collect()))


def test_station_rank_matches_power_iteration_on_trips(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/bike_trips.parquet")
    got = {r.station_id: r.score for r in stations.station_rank(trips).collect()}
    nodes = sorted({r.id for r in stations.station_nodes(trips).collect()})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for r in stations.station_edges(trips).collect():
        m[index[r.dst], index[r.src]] += r.w
    out = m.sum(axis=0)
    dangling = out == 0
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    x = np.full(n, 1.0 / n)
    for _ in range(1000):
        x = 0.15 / n + 0.85 * (p @ x + x[dangling].sum() / n)
    assert set(got) == set(nodes)
    for v, i in index.items():
        assert abs(got[v] - x[i]) <= 1e-4 * x[i]
