"""Ranks and interpolated quantiles against a brute-force computation on generated groups with
ties, negative values, zeros and nulls."""

from __future__ import annotations

import math
import random

import pytest

from panelkit.operators.order_stats import interpolated_quantile, rank_within


def _groups(seed: int):
    rng = random.Random(seed)
    rows = []
    for g in range(6):
        n = rng.choice([1, 2, 3, 17, 200])
        pool = [rng.choice([0.0, -1.5, 2.25, 1e-9]) for _ in range(3)] + [rng.uniform(-50, 50) for _ in range(5)]
        for _ in range(n):
            v = rng.choice(pool) if rng.random() < 0.5 else rng.lognormvariate(0, 3) * rng.choice([1, -1])
            rows.append((g, None if rng.random() < 0.05 else v))
    return rows


def _linear(values, q):
    xs = sorted(values)
    h = q * (len(xs) - 1)
    lo = math.floor(h)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_matches_brute_force(spark, seed):
    rows = _groups(seed)
    df = spark.createDataFrame(rows, "g int, v double")
    got = [(r.g, r.v, r.rk) for r in rank_within(df, "g", "v", "rk").collect()]
    expected = []
    for g, v in rows:
        same = [x for gg, x in rows if gg == g]
        if v is None:
            rank = sum(1 for x in same if x is not None) + 1
        else:
            rank = 1 + sum(1 for x in same if x is not None and x > v)
        expected.append((g, v, rank))
    def key(t):
        return (t[0], -math.inf if t[1] is None else t[1], t[2])

    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("q", [0.0, 0.5, 0.95, 1.0])
def test_quantile_matches_brute_force(spark, seed, q):
    rows = _groups(seed)
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.p for r in interpolated_quantile(df, "g", "v", q, "p").collect()}
    for g in {g for g, _ in rows}:
        values = [v for gg, v in rows if gg == g and v is not None]
        if not values:
            assert g not in got
            continue
        assert got[g] == pytest.approx(_linear(values, q), rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("bucket", ["day", "hour", "year"])
def test_later_minimum_matches_brute_force(spark, bucket):
    import datetime as dt

    from panelkit.operators.audit import later_minimum

    rng = random.Random(5)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(300):
        order = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20))
        rows.append((i, order, base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 40))))
    df = spark.createDataFrame(rows, "id int, t timestamp_ntz, v timestamp_ntz")
    got = {r.id: r.m for r in later_minimum(df, "t", "v", "m", bucket).collect()}
    for i, t, _ in rows:
        later = [v for _, tt, v in rows if tt > t]
        assert got[i] == (min(later) if later else None)


def test_two_column_groups(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(3), rng.randrange(2), rng.choice([None, 1.0, 2.5, rng.uniform(0, 9)])) for _ in range(300)]
    df = spark.createDataFrame(rows, "a int, b int, v double")
    got = {(r.a, r.b): r.p for r in interpolated_quantile(df, ["a", "b"], "v", 0.95, "p").collect()}
    ranks = [(r.a, r.b, r.v, r.rk) for r in rank_within(df, ["a", "b"], "v", "rk").collect()]
    for key in {(a, b) for a, b, _ in rows}:
        values = [v for a, b, v in rows if (a, b) == key and v is not None]
        assert got[key] == pytest.approx(_linear(values, 0.95))
    assert len(ranks) == len(rows)
    for a, b, v, rk in ranks:
        same = [x for aa, bb, x in rows if (aa, bb) == (a, b)]
        expected = (sum(1 for x in same if x is not None) + 1) if v is None else 1 + sum(1 for x in same if x is not None and x > v)
        assert rk == expected
