"""Blend weights, weight search, seasonal filling and bandit arm state against
brute-force Python on small made-up inputs."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from foldwise.plans import blends, energy, replays


def _flat(spark, seed=3, rounds=40, arms=3):
    rng = random.Random(seed)
    rows = []
    for ep in (1, 2):
        for r in range(1, rounds + 1):
            for a in (0, 1):
                # made-up replay rows: few arms so pulls collide often
                rows.append((ep, r, a, rng.randrange(arms), rng.randrange(2), float(rng.randrange(100))))
    return rows, spark.createDataFrame(
        rows, "episode_id long, round int, agent int, action int, reward int, threshold double")


def test_arm_history_brute_force(spark):
    rows, df = _flat(spark)
    got = {(r["episode_id"], r["round"], r["agent"]): r for r in replays.arm_history(df).collect()}
    assert len(got) == len(rows)
    d = 0.97
    for ep, rnd, ag, arm, rew, thr in rows:
        hist = [x for x in rows if x[0] == ep and x[1] <= rnd and x[3] == arm]
        own = [x for x in hist if x[2] == ag]
        s = sum(x[4] for x in own)
        f = len(own) - s
        o = len(hist) - len(own)
        t = s + f + o
        g = got[(ep, rnd, ag)]
        assert (g["own_pulls"], g["successes"], g["other_pulls"], g["total_pulls"]) == (len(own), s, o, t)
        disc = 0.0
        for x in own:
            tx = sum(1 for y in rows if y[0] == ep and y[1] <= x[1] and y[3] == arm)
            disc += x[4] * d ** tx
        assert math.isclose(g["disc_cum_success"], disc, abs_tol=1e-9)
        other_seq = [x[3] for x in sorted(rows) if x[0] == ep and x[2] == 1 - ag and x[1] <= rnd]
        rep = 0
        if other_seq and other_seq[-1] == arm:
            for v in reversed(other_seq):
                if v != arm:
                    break
                rep += 1
        assert g["repeat"] == rep
        base = s - f + o - (1.5 if o > 0 else 0.0)
        assert math.isclose(g["estimate_1"], base / t)
        assert math.isclose(g["estimate_2"], (base + rep) / t * d ** t)
        recent = [x for x in hist if x[1] > rnd - 10]
        assert g["recent_own_pulls"] == sum(1 for x in recent if x[2] == ag)
        assert g["recent_other_pulls"] == sum(1 for x in recent if x[2] != ag)
        last = [x[4] for x in sorted(own)][-10:]
        assert math.isclose(g["recent_reward"], sum(last) / len(last))
        assert g["target"] == thr


def test_weight_grid_band():
    grid = blends.weight_grid(3, 0.1)
    assert all(0.93 < sum(g) < 1.03 for g in grid)
    assert min(map(sum, grid)) < 0.99 and max(map(sum, grid)) > 1.01
    splits = [c for c in itertools.product(range(11), repeat=3) if sum(c) == 10]
    assert {tuple(x / 10 for x in c) for c in splits} <= set(grid)
    assert len(set(grid)) == len(grid) == 5 * len(splits)


def test_weight_search_matches_numpy(spark):
    rng = np.random.default_rng(0)
    p = rng.uniform(0, 50, size=(300, 3))
    y = p @ np.array([0.2, 0.5, 0.3]) + rng.normal(0, 0.5, 300).clip(-1, 1)
    df = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(p, y)], "a double, b double, c double, y double")
    grid = blends.weight_grid(3, 0.1)
    got = blends.search_blend_weights(df.repartition(5), ["a", "b", "c"], "y", grid).orderBy("rank").collect()
    errs = [math.sqrt(np.mean((np.log1p(np.maximum(p @ np.array(g), 0)) - np.log1p(y)) ** 2)) for g in grid]
    best = int(np.argmin(errs))
    assert (got[0]["w_a"], got[0]["w_b"], got[0]["w_c"]) == grid[best]
    assert math.isclose(got[0]["rmsle"], errs[best], rel_tol=1e-9)


def test_low_correlation_weights_hand_case(spark):
    # made-up forecasts: a and b nearly equal, c weakly related, d unrelated noise
    rng = np.random.default_rng(1)
    base = rng.uniform(1, 100, 200)
    a = base
    b = base * rng.uniform(0.98, 1.02, 200)
    c = base * rng.uniform(0.5, 1.5, 200)
    d = rng.uniform(1, 100, 200)
    df = spark.createDataFrame([(1, *map(float, r)) for r in zip(a, b, c, d)], "g int, a double, b double, c double, d double")
    w = blends.low_correlation_weights(df, ["g"], ["a", "b", "c", "d"]).collect()[0]
    la, lb, lc, ld = (np.log1p(x) for x in (a, b, c, d))
    cors = {}
    for (n1, x1), (n2, x2) in itertools.combinations(zip("abcd", (la, lb, lc, ld)), 2):
        cors[(n1, n2)] = np.corrcoef(x1, x2)[0, 1]
    kept = sorted((v, k) for k, v in cors.items() if 0.7 <= v < 1)
    m = len(kept)
    expect = dict.fromkeys("abcd", 0.0)
    for n, (_, (x1, x2)) in enumerate(kept):
        expect[x1] += (m - n) / m / 2
        expect[x2] += (m - n) / m / 2
    tot = sum(expect.values())
    for k in "abcd":
        assert math.isclose(w[f"w_{k}"], expect[k] / tot, rel_tol=1e-9)


def test_seasonal_fill_restores_a_daily_profile(spark):
    import datetime as dt
    start = dt.datetime(2016, 3, 1)
    rows = []
    for h in range(24 * 6):
        v = 10.0 + 5.0 * math.sin(2 * math.pi * (h % 24) / 24)
        if h % 24 in (5, 6) and h // 24 == 3:
            continue  # a gap of two hours on day four
        rows.append((1, start + dt.timedelta(hours=h), round(v, 1)))
    df = spark.createDataFrame(rows, "site_id long, timestamp timestamp_ntz, air_temperature double")
    out = {r["timestamp"]: r for r in energy.seasonal_fill(df, ["site_id"], "timestamp", "air_temperature").collect()}
    for h in (3 * 24 + 5, 3 * 24 + 6):
        r = out[start + dt.timedelta(hours=h)]
        assert r["air_temperature"] is None
        expect = round(10.0 + 5.0 * math.sin(2 * math.pi * (h % 24) / 24), 1)
        assert abs(r["filled"] - expect) <= 0.11


def test_seasonal_fill_skips_sparse_series(spark):
    import datetime as dt
    start = dt.datetime(2016, 3, 1)
    rows = [(2, start + dt.timedelta(hours=h), 1.0) for h in range(0, 48, 3)]
    df = spark.createDataFrame(rows, "site_id long, timestamp timestamp_ntz, air_temperature double")
    out = energy.seasonal_fill(df, ["site_id"], "timestamp", "air_temperature")
    assert out.where(F.col("air_temperature").isNull() & F.col("filled").isNotNull()).count() == 0
