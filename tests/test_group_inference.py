"""Totals, coverage and Gaussian fits per group, against plain loops over made-up rows."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.inference import exceedance_probability, gaussian_score, interval_coverage, total_moments

pick = random.Random(5)
ROWS = [(i, pick.choice(["a", "b", None]), pick.randrange(40), pick.gauss(50, 9), pick.gauss(0, 2)) for i in range(600)]
ROWS += [(600 + i, "flat", i % 3, 7.0, 1.0) for i in range(9)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "id int, g string, entity int, x double, y double").cache()


def grouped(by):
    groups = defaultdict(list)
    for row in ROWS:
        groups[row[1] if by else "all"].append(row)
    return groups


@pytest.mark.parametrize("by", [(), ("g",)])
def test_totals_against_their_own_population(rows, by):
    want = {}
    for group, members in grouped(by).items():
        entities = defaultdict(list)
        for _, _, entity, x, _ in members:
            entities[entity].append(x)
        values = np.array([m[3] for m in members])
        for n in {len(v) for v in entities.values()}:
            totals = np.array([sum(v) for v in entities.values() if len(v) == n])
            sd = math.sqrt(n * values.var())
            tail = 0.5 * math.erfc((500 - n * values.mean()) / sd / math.sqrt(2)) if sd else None
            want[group, n] = (len(totals), totals.mean(), totals.std(), n * values.mean(), sd, (totals > 500).mean(), tail)
    moments = {(r.g if by else "all", r.n): r for r in total_moments(rows, "entity", "x", by).collect()}
    above = {(r.g if by else "all", r.n): r for r in exceedance_probability(rows, "entity", "x", 500, by).collect()}
    assert moments.keys() == above.keys() == want.keys()
    for key, (count, mean, deviation, expected, sd, share, tail) in want.items():
        m, e = moments[key], above[key]
        assert (m.customers, e.customers) == (count, count)
        found = (m.mean_total, m.sd_total, m.expected_total, m.expected_sd_total, e.observed_share)
        assert found == pytest.approx((mean, deviation, expected, sd, share), abs=1e-7)
        assert e.normal_probability == (None if tail is None else pytest.approx(tail, abs=1e-7))


@pytest.mark.parametrize("by", [(), ("g",)])
def test_gaussian_fits(rows, by):
    found = {r.id: r for r in gaussian_score(rows, "id", "x", "y", by).collect()}
    assert len(found) == len(ROWS)
    for group, members in grouped(by).items():
        points = np.array([m[3:] for m in members])
        if group == "flat":
            assert {found[m[0]].density for m in members} == {None}
            continue
        inverse = np.linalg.inv(np.cov(points.T))
        for m, d in zip(members, points - points.mean(axis=0)):
            density = math.exp(-d @ inverse @ d / 2) * math.sqrt(np.linalg.det(inverse)) / (2 * math.pi)
            r = found[m[0]]
            assert (r.density, r.score_x, r.score_y) == pytest.approx((density, *(-inverse @ d)), rel=1e-6, abs=1e-9)


def test_coverage_per_group(rows):
    flag = F.col("x") > 50
    whole = {r.g: r for r in interval_coverage(rows, [F.col("entity")], flag, 0.5, by=["g"]).collect()}
    for group in grouped(True):
        own = rows.where(F.col("g").eqNullSafe(F.lit(group)))
        alone = interval_coverage(own, [F.col("entity")], flag, 0.5).first()
        assert (whole[group].groups, whole[group].covered) == (alone.groups, alone.covered)
