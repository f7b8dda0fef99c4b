"""Approximate, sampled, learned and forecast answers within their stated bounds."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from kerbside.config import read_input
from kerbside.functions.text import make_key_or_unknown
from kerbside.plans import approx, models, test_reports
from helpers import plan_text


def test_distinct_vehicles_within_five_percent(spark, mid_dir):
    tests = read_input(spark, mid_dir, "tests")
    exact = {r[0]: (r[1], r[2]) for r in tests.groupBy("postcode_area").agg(
        F.count_distinct("vehicle_id"), F.count(F.lit(1))).collect()}
    got = approx.approx_distinct_vehicles_per_area(spark, mid_dir).collect()
    assert {r.postcode_area for r in got} == set(exact)
    for r in got:
        true, n = exact[r.postcode_area]
        assert abs(r.approx_vehicles - true) <= max(0.05 * true, 2)
        assert r.n_tests == n


def test_quantiles_within_rank_error(spark, mid_dir):
    got = {r.make_key: r for r in approx.approx_mileage_quantiles_by_make(spark, mid_dir).collect()}
    v = read_input(spark, mid_dir, "vehicles").dropDuplicates(["vehicle_id"]).select(
        "vehicle_id", make_key_or_unknown(F.col("make")).alias("make_key"))
    t = read_input(spark, mid_dir, "tests").dropDuplicates(["test_id"]).filter("test_mileage IS NOT NULL")
    groups = {}
    for r in t.join(v, "vehicle_id").select("make_key", "test_mileage").collect():
        groups.setdefault(r.make_key, []).append(r.test_mileage)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[key][field]
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_heavy_vehicles_bounds(spark, mid_dir):
    tests = read_input(spark, mid_dir, "tests")
    counts = Counter(r[0] for r in tests.select("vehicle_id").collect())
    n = sum(counts.values())
    got = {r.vehicle_id: r.approx_count for r in approx.approx_heavy_vehicles(spark, mid_dir).collect()}
    for vid, c in counts.items():
        if c >= 0.002 * n:
            assert vid in got
    for vid, est in got.items():
        assert counts[vid] >= 0.0005 * n
        assert abs(est - counts[vid]) <= 0.0005 * n


def test_heavy_vehicles_on_many_small_tasks(spark, mid_dir):
    tests = read_input(spark, mid_dir, "tests").repartition(37)
    counts = Counter(r[0] for r in tests.select("vehicle_id").collect())
    n = sum(counts.values())
    got = {r.vehicle_id: r.approx_count for r in approx.heavy_vehicles(tests).collect()}
    top = max(counts, key=counts.get)
    assert top in got and abs(got[top] - counts[top]) <= 0.0005 * n


def test_stratified_sample_sizes_and_seed(spark, mid_dir):
    sample = test_reports.stratified_test_sample(spark, mid_dir, seed=11)
    again = test_reports.stratified_test_sample(spark, mid_dir, seed=11)
    assert sorted(r.test_id for r in sample.collect()) == sorted(r.test_id for r in again.collect())
    population = Counter(r[0] for r in read_input(spark, mid_dir, "tests").dropDuplicates(["test_id"])
                         .select("test_result").collect())
    kept = Counter(r[0] for r in sample.select("test_result").collect())
    for code, f in test_reports.SAMPLE_FRACTIONS.items():
        n = population.get(code, 0)
        assert abs(kept.get(code, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    ids = [r.test_id for r in sample.collect()]
    assert len(ids) == len(set(ids))


def _auc(scored):
    pos = [p for p, y in scored if y == 1]
    neg = [p for p, y in scored if y == 0]
    wins = 0.0
    negs = sorted(neg)
    import bisect

    for p in pos:
        lo = bisect.bisect_left(negs, p)
        hi = bisect.bisect_right(negs, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_failure_model_auc(spark, mid_dir):
    scores = models.predict_test_failure(spark, mid_dir)
    truth = read_input(spark, mid_dir, "tests").dropDuplicates(["test_id"]).select(
        "test_id", (F.col("test_result") == "F").cast("int").alias("y"), "test_date")
    joined = scores.join(truth, "test_id").collect()
    assert all(r.test_date.isoformat() >= models.CUTOFF for r in joined)
    assert all(0.0 <= r.p_fail <= 1.0 for r in joined)
    assert _auc([(r.p_fail, r.y) for r in joined]) >= 0.58


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, mid_dir):
    tests = read_input(spark, mid_dir, "tests").dropDuplicates(["test_id"])
    cut = "2023-12-03"
    history = tests.filter(F.col("test_date") <= cut)
    forecast = models.forecast_volume(history, horizon_days=28)
    actual = (tests.filter(F.col("test_date") > cut)
              .select(F.upper(F.trim("postcode_area")).alias("postcode_area"), "test_date")
              .groupBy("postcode_area", F.col("test_date").alias("forecast_date")).count())
    rows = forecast.join(actual, ["postcode_area", "forecast_date"], "left").fillna(0, ["count"]).collect()
    err = sum(abs(r.expected_tests - r["count"]) for r in rows)
    flat = {}
    for r in rows:
        flat.setdefault(r.postcode_area, []).append(r.expected_tests)
    flat_mean = {a: sum(v) / len(v) for a, v in flat.items()}
    flat_err = sum(abs(flat_mean[r.postcode_area] - r["count"]) for r in rows)
    assert err <= flat_err


def test_failure_model_joins_its_examples_once(spark, small_dir):
    vehicles, tests = (read_input(spark, small_dir, name) for name in ("vehicles", "tests"))
    scored = models.predict_failures(vehicles, tests)
    assert "Join" not in plan_text(scored) and scored.count() > 0
