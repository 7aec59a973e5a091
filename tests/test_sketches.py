"""Heavy-hitter places and order quantiles against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

from shiftcast.operators.sketches import approx_heavy_hitters, approx_order_quantiles


def test_heavy_hitters_meet_their_error_bounds(spark):
    rng = random.Random(7)
    # One key holds about a third of the weight; the rest is a long tail.
    rows = [(1, 3000)] + [(k, rng.randint(1, 40)) for k in range(2, 3000)] + [(k, 150) for k in range(5000, 5006)]
    weights = spark.createDataFrame(rows, "place_id BIGINT, orders BIGINT").repartition(6)
    total = sum(w for _, w in rows)
    truth: dict[int, int] = {}
    for k, w in rows:
        truth[k] = truth.get(k, 0) + w
    got = {r["place_id"]: r["est_orders"] for r in approx_heavy_hitters(weights, "place_id", "orders").collect()}
    for k, c in truth.items():
        if c >= 0.01 * total:
            assert k in got
    for k, est in got.items():
        assert truth[k] >= 0.005 * total
        assert abs(est - truth[k]) <= 0.005 * total


def test_quantiles_are_within_one_percent_of_rank(spark):
    rng = random.Random(3)
    rows = [(p, dt.date(2024, 1, 1), h, rng.randint(1, 60 if p == 1 else 8)) for p in (1, 2) for h in range(4000 if p == 1 else 50)]
    demand = spark.createDataFrame(rows, "place_id BIGINT, date DATE, hour INT, orders BIGINT")
    out = {r["place_id"]: r for r in approx_order_quantiles(demand).collect()}
    for p in (1, 2):
        values = sorted(o for q, _, _, o in rows if q == p)
        n = len(values)
        assert out[p]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            v = out[p][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
        assert out[p]["p50"] <= out[p]["p90"] <= out[p]["p99"]
