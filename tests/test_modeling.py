import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import inference as I
from ledgerlens.operators import models as MD
from ledgerlens.plans import modeling as MO
from tests.frames import assert_matches_sql


@pytest.fixture(scope="module")
def line(spark):
    return spark.createDataFrame([(1.0, 2.0), (2.0, 5.0), (3.0, 5.0), (4.0, 12.0)], "x double, y double")


def test_closed_form_slopes(line):
    assert math.isclose(dict(MD.least_squares(line, ["x"], "y"))["x"], 3.0, rel_tol=1e-12)
    assert math.isclose(dict(MD.least_squares(line, ["x"], "y", ridge=1.0))["x"], 2.5, rel_tol=1e-12)
    assert math.isclose(dict(MD.lasso(line, ["x"], "y", alpha=0.1))["x"], 2.92, rel_tol=1e-9)


def _fit_matrix(spark, sf001):
    rows = MO._fit_rows(spark, sf001).select(*MO.FIT_FEATURES, "total_users").collect()
    x = np.array([[float(v) for v in r[:-1]] for r in rows])
    y = np.array([float(r[-1]) for r in rows])
    return x, y


def test_linear_and_ridge_match_numpy(spark, sf001):
    x, y = _fit_matrix(spark, sf001)
    xc, yc = x - x.mean(0), y - y.mean()
    for name, alpha in (("linear_regression_fit", 0.0), ("ridge_regression_fit", 0.1)):
        beta = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
        got = {r["term"]: r["coefficient"] for r in getattr(MO, name)(spark, sf001).collect()}
        for f, b in zip(MO.FIT_FEATURES, beta):
            assert math.isclose(got[f], b, rel_tol=1e-6, abs_tol=1e-8)
        assert math.isclose(got["intercept"], y.mean() - x.mean(0) @ beta, rel_tol=1e-6)


def test_lasso_satisfies_optimality(spark, sf001):
    x, y = _fit_matrix(spark, sf001)
    got = {r["term"]: r["coefficient"] for r in MO.lasso_regression_fit(spark, sf001).collect()}
    beta = np.array([got[f] for f in MO.FIT_FEATURES])
    resid = y - got["intercept"] - x @ beta
    grad = -(x.T @ resid) / len(y)
    for g, b in zip(grad, beta):
        if b != 0:
            assert abs(g + 0.1 * np.sign(b)) < 1e-6
        else:
            assert abs(g) <= 0.1 + 1e-9


def test_logistic_gradient_vanishes(spark, sf001):
    from ledgerlens.operators.profiling import missing_as_null
    from ledgerlens.plans.patients import patients_table

    p = missing_as_null(patients_table(spark, sf001), ["weight"]).filter(F.col("weight").isNotNull())
    rows = p.select(*MO.LOGISTIC_FEATURES, "label").collect()
    x = np.array([[1.0] + [float(v) for v in r[:-1]] for r in rows])
    y = np.array([float(r[-1]) for r in rows])
    got = {r["term"]: r["coefficient"] for r in MO.logistic_regression_fit(spark, sf001).collect()}
    w = np.array([got["intercept"]] + [got[f] for f in MO.LOGISTIC_FEATURES])
    prob = 1 / (1 + np.exp(-(x @ w)))
    grad = x.T @ (prob - y)
    grad[1:] += w[1:]
    assert np.abs(grad).max() < 1e-6 * max(1.0, np.abs(x.T @ y).max())


def test_knn_matches_brute_force(spark, sf001):
    assert_matches_sql(MO.knn_regression(spark, sf001), MO.KNN_REGRESSION_SQL, sf001, rel=1e-9)


@pytest.mark.parametrize("name", ["select_by_correlation", "select_by_mutual_info", "select_by_anova"])
def test_selectors_match_sql(spark, sf001, name):
    assert_matches_sql(getattr(MO, name)(spark, sf001), getattr(MO, name.upper() + "_SQL"), sf001)


def test_welch_known_answer(spark):
    # made-up arms from the textbook example
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 5]] + [("b", float(v)) for v in [2, 4, 6, 8, 10]]
    df = spark.createDataFrame(rows, "arm string, v double")
    r = I.welch_test(df, "arm", "a", "b", ["v"]).first()
    assert math.isclose(r["t"], -1.897367, rel_tol=1e-6)
    assert math.isclose(r["df"], 5.882353, rel_tol=1e-6)
    assert math.isclose(r["p_value"], 0.107531, rel_tol=1e-5)
    assert r["evidence"] == "none"


def test_spread_test_known_answer(spark):
    pooled = spark.createDataFrame([(400.0, 0.55)], "n double, share double")
    lo, hi = I.wald_interval(F.col("share"), F.col("n"))
    s = pooled.select(lo.alias("lo"), hi.alias("hi")).first()
    assert math.isclose(s["lo"], 0.501247, rel_tol=1e-5) and math.isclose(s["hi"], 0.598753, rel_tol=1e-5)
    r = I.spread_test(pooled).first()
    assert math.isclose(r["z_stat"], 2.010076, rel_tol=1e-6)
    assert math.isclose(r["p_value"], 0.044423, rel_tol=1e-4)
    assert r["significant"] is True
