import math

import numpy as np
import pytest

from ledgerlens.operators.smoothing import lowess


def test_lowess_reproduces_a_line(spark):
    # made-up points on y = 2x + 1, with repeated x values
    rows = [(float(x), 2.0 * x + 1.0) for x in range(60)] + [(10.0, 21.0), (10.0, 21.0)]
    fit = {r["x"]: r["fitted"] for r in lowess(spark.createDataFrame(rows, "x double, y double"), "x", "y", 0.2).collect()}
    assert len(fit) == 60
    for x, y in fit.items():
        assert math.isclose(y, 2 * x + 1, rel_tol=1e-9, abs_tol=1e-9)


def test_lowess_resists_an_outlier(spark):
    # made-up points: a flat line with small deterministic noise and one gross outlier
    rows = [(float(x), 5.0 + 0.1 * math.sin(x)) for x in range(100)] + [(50.0, 500.0)]
    fit = {r["x"]: r["fitted"] for r in lowess(spark.createDataFrame(rows, "x double, y double"), "x", "y", 0.1, 3).collect()}
    assert abs(fit[50.0] - 5.0) < 0.5
    assert abs(fit[10.0] - 5.0) < 0.2


def plain_lowess(x, y, frac, iterations):
    """One fit for every observation, one after the other."""
    k, weight, fitted = math.ceil(frac * len(x)), np.ones(len(x)), np.zeros(len(x))
    for _ in range(iterations + 1):
        for i in range(len(x)):
            d = np.abs(x - x[i])
            t = weight * np.clip(1 - (d / np.sort(d)[k - 1]) ** 3, 0, None) ** 3
            slope, level = np.polyfit(x - x[i], y, 1, w=np.sqrt(t))
            fitted[i] = level
        error = np.abs(y - fitted)
        off = error / (6 * np.sort(error)[(len(x) - 1) // 2])
        weight = np.where(off < 1, (1 - off**2) ** 2, 0)
    return fitted


@pytest.mark.parametrize("most_bins,within", [(1000, 1e-3), (120, 0.05)])
def test_groups_equal_a_plain_fit(spark, most_bins, within):
    pick, rows, want = np.random.default_rng(4), [], {}
    for group, size in (("a", 500), (None, 240)):  # made-up noisy waves
        x = np.sort(pick.uniform(0, 10, size))
        y = np.sin(x) + pick.normal(0, 0.1, size) + (pick.random(size) < 0.02) * 20
        rows += [(group, float(a), float(b)) for a, b in zip(x, y)]
        want |= {(group, float(a)): f for a, f in zip(x, plain_lowess(x, y, 0.2, 3))}
    rows += [("a", None, 1.0), ("a", 3.0, float("nan")), ("one", 2.0, 7.0)]
    points = spark.createDataFrame(rows, "team string, x double, y double")
    got = {(r.team, r.x): r.fitted for r in lowess(points, "x", "y", 0.2, 3, by="team", most_bins=most_bins).collect()}
    assert got.pop(("one", 2.0)) == 7.0
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < within
    assert lowess(points.limit(0), "x", "y").count() == 0
