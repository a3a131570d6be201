"""Sketches and models checked against exact answers and held-out data."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.sketches import heavy_hitters
from tidewater.plans import models, orders, readings
from tidewater.sources.tables import read_source


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.1")


def test_approx_daily_active_devices_within_bounds(spark, sf):
    got = {r.event_day: r.approx_devices for r in readings.approx_daily_active_devices(spark, sf).collect()}
    exact = readings._dated(read_source(spark, sf, "device_readings")).groupBy("event_day") \
        .agg(F.count_distinct("device_id").alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        if r.n <= 100:
            assert got[r.event_day] == r.n
        else:
            assert abs(got[r.event_day] - r.n) <= 0.05 * r.n


def test_approx_distinct_customers_within_bounds(spark, sf):
    got = {r.product: r.approx_customers for r in orders.approx_distinct_customers(spark, sf).collect()}
    exact = read_source(spark, sf, "shop_orders").groupBy("product").agg(F.count_distinct("customer_name").alias("n"))
    for r in exact.collect():
        assert got[r.product] == r.n if r.n <= 100 else abs(got[r.product] - r.n) <= 0.05 * r.n


def test_heavy_devices_guarantees(spark, sf):
    df = read_source(spark, sf, "device_readings")
    total = df.count()
    exact = {r.device_id: r["count"] for r in df.where(F.col("device_id").isNotNull()).groupBy("device_id").count().collect()}
    got = readings.approx_heavy_devices(spark, sf).collect()
    assert len(got) <= 20
    reported = {r.device_id for r in got}
    for device, n in exact.items():
        if n >= 0.01 * total:
            assert device in reported
    for r in got:
        assert exact[r.device_id] >= 0.005 * total
        assert abs(r.approx_count - exact[r.device_id]) <= 0.001 * total
        assert r.share == pytest.approx(r.approx_count / total)


def test_heavy_hitters_on_built_rows(spark):
    rnd = random.Random(3)
    keys = ["hot"] * 3000 + ["warm"] * 500 + [f"k{rnd.randint(0, 400)}" for _ in range(7000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    assert [tuple(r) for r in df.agg(heavy_hitters("k", 2)).first()[0]] == [("hot", 3000), ("warm", 500)]


def test_approx_quantiles_rank_error(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    raw = read_source(spark, sf, "device_readings").dropDuplicates(["reading_id"]) \
        .where(F.col("device_id").isNotNull() & F.col("metric").isNotNull()).toPandas()
    values = raw.groupby("device_id")["metric"].apply(sorted).to_dict()
    for r in readings.approx_metric_quantiles(spark, sf).collect():
        xs = values[r.device_id]
        n = len(xs)
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = max(1, math.ceil(q * n))
            tol = max(1, int(0.01 * n))
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_sampled_estimate_matches_formula_and_covers(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    est = models.sampled_amount_estimate(spark, sf, fraction=0.2, seed=11)
    sample = read_source(spark, sf, "amount_entries").sample(False, 0.2, 11).toPandas()
    exact = read_source(spark, sf, "amount_entries").groupBy("category") \
        .agg(F.sum("amount").alias("t"), F.count(F.lit(1)).alias("n")).toPandas()
    covered = big = 0
    for r in est.collect():
        part = sample[sample.category.isna()] if r.category is None else sample[sample.category == r.category]
        y = part.amount.sum()
        assert r.sampled_rows == len(part)
        assert r.estimated_total == pytest.approx(y / 0.2)
        row = exact[exact.category.isna()] if r.category is None else exact[exact.category == r.category]
        if int(row.n.iloc[0]) >= 200:
            big += 1
            covered += r.total_low <= float(row.t.iloc[0]) <= r.total_high
    assert big > 0 and covered >= 0.8 * big


def test_forecast_beats_flat_mean_on_held_out_week(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    volume = models.daily_site_volume(read_source(spark, sf, "device_readings"),
                                      read_source(spark, sf, "device_registry"))
    cut = dt.date(2024, 3, 24)
    fc = models.forecast_weekly(volume, 7, until=cut).select("site", F.col("forecast_day").alias("day"),
                                                             "forecast_readings")
    actual = volume.where(F.col("day") > F.lit(cut))
    flat = volume.where(F.col("day") <= F.lit(cut)).groupBy("site").agg(F.avg("volume").alias("flat"))
    joined = actual.join(fc, ["site", "day"]).join(flat, "site").toPandas()
    assert len(joined) > 0
    err = (joined.volume - joined.forecast_readings).abs().mean()
    base = (joined.volume - joined.flat).abs().mean()
    assert err <= base * 1.05


def test_fault_classifier_learns_planted_signal(spark):
    # Made-up devices for the test: faulty ones report the sentinel value far more often.
    rnd = random.Random(5)
    registry, rows = [], []
    rid = 0
    for i in range(300):
        faulty = i % 4 == 0
        label = None if i % 10 == 9 else faulty
        registry.append((f"d{i}", "s", "m", "prod", None, label))
        for k in range(30):
            rid += 1
            sentinel = rnd.random() < (0.4 if faulty else 0.02)
            rows.append((rid, f"d{i}", f"2024-01-{1 + k % 28:02d}", -1 if sentinel else rnd.randint(0, 100),
                         None, dt.datetime(2024, 1, 1 + k % 28, 12, tzinfo=dt.timezone.utc), "1.0",
                         '{"battery": 50, "rssi": -70}'))
    reg = spark.createDataFrame(registry, "device_id string, site string, model string, environment string, "
                                          "installed_at timestamp, fault_reported boolean")
    rd = spark.createDataFrame(rows, "reading_id long, device_id string, event_date string, metric long, "
                                     "recorded_at timestamp, ingested_at timestamp, firmware string, attrs string")
    scores, auc = models.fault_scores(reg, rd, seed=1)
    assert scores.count() == 300
    assert auc is not None and auc > 0.9
    probs = [r.fault_probability for r in scores.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_nearest_rank_percentiles_split_one_hot_group(spark):
    from tidewater.operators.percentiles import nearest_rank_percentiles
    rnd = random.Random(9)
    rows = [("hot", rnd.randint(-50, 5000)) for _ in range(4000)] + [("cold", v) for v in (3, 1, 2, 2)] + [("one", 7)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(5)
    got = {r.g: r for r in nearest_rank_percentiles(df, "g", "v", (50, 95), partitions=16).collect()}
    for g in ("hot", "cold", "one"):
        xs = sorted(v for k, v in rows if k == g)
        n = len(xs)
        assert got[g].n_values == n
        assert got[g].p50 == xs[math.ceil(0.5 * n) - 1] and got[g].p95 == xs[math.ceil(0.95 * n) - 1]
