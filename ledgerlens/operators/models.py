"""Model fitting and scoring on Spark.

* Linear models (least squares, ridge, lasso) are fitted from sufficient
  statistics - n, means, X'X and X'y - gathered in two aggregate passes; the
  p x p system is solved on the driver, so cost is two scans at any row count.
* Logistic regression runs Newton's method: each step is one aggregate pass
  for the gradient and Hessian.
* Nearest neighbours are found approximately by locality-sensitive hashing; the
  exact search is in ``neighbours``.
* Trees, forests, boosting and the multilayer perceptron are MLlib estimators.
* Kernel models use random Fourier features (Rahimi and Recht, 2007) in front
  of a linear model, which keeps training distributed.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.neighbours import knn_candidates
from ledgerlens.session import checkpoint_root

# ---------------------------------------------------------------------------
# Linear models from sufficient statistics


def gram(df: DataFrame, features: list[str], label: str) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, float]:
    """n, feature means, centred X'X, centred X'y and y mean.

    A first pass takes the means and a second one sums products of deviations,
    which keeps the digits of columns that vary little around a large value.
    """
    p = len(features)
    d = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)], F.col(label).cast("double").alias("y"))
    names = [f"x{i}" for i in range(p)]
    first = d.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in [*names, "y"]]).first()
    off = {c: F.col(c) - F.lit(first[c]) for c in [*names, "y"]}
    products = [F.sum(off[names[i]] * off["y"]).alias(f"xy{i}") for i in range(p)]
    products += [F.sum(off[names[i]] * off[names[j]]).alias(f"xx{i}_{j}") for i in range(p) for j in range(i, p)]
    row = d.agg(*products).first()
    xx = np.array([[row[f"xx{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)])
    xy = np.array([row[f"xy{i}"] for i in range(p)])
    return first["n"], np.array([first[c] for c in names]), xx, xy, first["y"]


def _coefficients(features: list[str], intercept: float, beta: np.ndarray) -> list[tuple[str, float]]:
    return [("intercept", float(intercept))] + [(f, float(b)) for f, b in zip(features, beta)]


def least_squares(df: DataFrame, features: list[str], label: str, ridge: float = 0.0) -> list[tuple[str, float]]:
    """Minimise the sum of squared errors + ``ridge`` x sum of squared coefficients (intercept free).

    With collinear features and no penalty the minimum-norm minimiser is returned.
    """
    n, mx, xx, xy, my = gram(df, features, label)
    beta = np.linalg.lstsq(xx + ridge * np.eye(len(features)), xy, rcond=None)[0]
    return _coefficients(features, my - mx @ beta, beta)


def lasso(
    df: DataFrame, features: list[str], label: str, alpha: float, tol: float = 1e-13, max_sweeps: int = 100_000
) -> list[tuple[str, float]]:
    """Minimise (1 / 2n) SSE + alpha x sum |coefficients| by coordinate descent on the Gram matrix."""
    n, mx, xx, xy, my = gram(df, features, label)
    a, c = xx / n, xy / n
    beta = np.zeros(len(features))
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(len(features)):
            if a[j, j] <= 0:
                continue
            rho = c[j] - a[j] @ beta + a[j, j] * beta[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / a[j, j]
            delta = max(delta, abs(new - beta[j]))
            beta[j] = new
        if delta <= tol * max(1.0, np.abs(beta).max()):
            break
    else:
        raise RuntimeError(f"lasso did not converge in {max_sweeps} sweeps")
    return _coefficients(features, my - mx @ beta, beta)


def logistic_newton(
    df: DataFrame, features: list[str], label: str, C: float = 1.0, iterations: int = 100, tol: float = 1e-12
) -> list[tuple[str, float]]:
    """Minimise 1/2 ||w||^2 + C x sum of log-losses (intercept not penalised) by Newton steps.

    Each step aggregates the gradient and Hessian in one pass; the system is
    (p + 1) x (p + 1), solved on the driver.
    """
    cols = ["_one", *features]
    d = df.select(F.lit(1.0).alias("_one"), *[F.col(c).cast("double") for c in features], F.col(label).cast("double").alias("_y"))
    d = d.cache()
    k = len(cols)
    w = np.zeros(k)
    penalty = np.eye(k) / C
    penalty[0, 0] = 0.0
    try:
        for _ in range(iterations):
            z = sum(F.lit(float(w[i])) * F.col(cols[i]) for i in range(k))
            p = 1 / (1 + F.exp(-z))
            aggs = [F.sum((p - F.col("_y")) * F.col(cols[i])).alias(f"g{i}") for i in range(k)]
            aggs += [
                F.sum(p * (1 - p) * F.col(cols[i]) * F.col(cols[j])).alias(f"h{i}_{j}")
                for i in range(k)
                for j in range(i, k)
            ]
            row = d.agg(*aggs).first()
            g = C * np.array([row[f"g{i}"] for i in range(k)]) + penalty @ w
            h = np.zeros((k, k))
            for i in range(k):
                for j in range(i, k):
                    h[i, j] = h[j, i] = C * row[f"h{i}_{j}"]
            step = np.linalg.solve(h + penalty, g)
            w = w - step
            if np.abs(step).max() <= tol * max(1.0, np.abs(w).max()):
                break
        else:
            raise RuntimeError(f"logistic regression did not converge in {iterations} steps")
    finally:
        d.unpersist()
    return _coefficients(features, w[0], w[1:])


# ---------------------------------------------------------------------------
# Nearest neighbours


def knn_predict(neighbours: DataFrame, k: int, weights: str = "uniform") -> DataFrame:
    """Mean of the first k neighbours' targets; with distance weights an exact match takes all weight."""
    top = neighbours.filter(F.col("rank") <= k)
    if weights == "distance":
        exact = F.max((F.col("dist") == 0).cast("int"))
        pred = F.when(
            exact == 1, F.avg(F.when(F.col("dist") == 0, F.col("y")))
        ).otherwise(
            F.sum(F.try_divide(F.col("y"), F.col("dist"))) / F.sum(F.try_divide(F.lit(1.0), F.col("dist")))
        )
    else:
        pred = F.avg("y")
    return top.groupBy("qid").agg(pred.alias("prediction"))


def knn_approx_candidates(
    queries: DataFrame, refs: DataFrame, coords: list[str], k: int, tables: int = 8, seed: int = 42
) -> DataFrame:
    """Approximate k nearest references from locality-sensitive hashing.

    Each hash table is a grid of cubes, turned and shifted at random; rows meet
    in a common cube, so a query meets about as many references however many
    there are.  The reach, half a cube's side, starts from the data's spread; it
    doubles for queries with fewer than k references within it.  A query that is
    still open when the reach exceeds the spread lies far from the references, and
    is searched exactly.  With fewer than k references, all of them are
    neighbours.  Points asked for repeatedly are searched once, and of references
    at one point only the first k can matter.
    """
    checkpoint_root(queries.sparkSession)
    numbers = [F.col(c).cast("double").alias(c) for c in coords]
    same_point = Window.partitionBy(*coords).orderBy("rid")
    placed = refs.select("rid", "y", *numbers).withColumn("place", F.row_number().over(same_point))
    known = placed.filter(F.col("place") <= k).drop("place").checkpoint(eager=True)
    asked = queries.select("qid", *numbers)
    stats = known.agg(*[F.stddev_pop(c).alias(c) for c in coords], F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return knn_candidates(queries, refs, coords, k)
    k = min(k, stats["n"])
    scale = max(math.sqrt(sum((stats[c] or 0.0) ** 2 for c in coords)), 1e-9)
    reach = scale * (4.0 * k / stats["n"]) ** (1.0 / len(coords))
    rng = np.random.default_rng(seed)
    grids = [(np.linalg.qr(rng.normal(size=(len(coords),) * 2))[0], rng.uniform(size=len(coords))) for _ in range(tables)]

    def cubes(side: float) -> Column:
        """A key for the cube of each grid that the row lies in."""
        keys = []
        for i, (axes, shifts) in enumerate(grids):
            along = [sum(F.col(c) * float(w) for c, w in zip(coords, axis)) for axis in axes]
            keys.append(F.xxhash64(F.lit(i), *[F.floor(x / side + float(shift)) for x, shift in zip(along, shifts)]))
        return F.explode(F.array(*keys))

    pending = asked.select(*coords).distinct().checkpoint(eager=True)
    found = []
    while True:
        others = known.select("rid", "y", *[F.col(c).alias(f"{c}_ref") for c in coords], cubes(2 * reach).alias("cube"))
        dist = F.sqrt(sum((F.col(c) - F.col(f"{c}_ref")) ** 2 for c in coords))
        met = pending.select(*coords, cubes(2 * reach).alias("cube")).join(others.hint("merge"), "cube")
        near = met.select(*coords, "rid", "y", dist.alias("dist")).filter(F.col("dist") <= reach).dropDuplicates([*coords, "rid"])
        w = Window.partitionBy(*coords)
        ranked = near.withColumns({"rank": F.row_number().over(w.orderBy("dist", "rid")), "met": F.count(F.lit(1)).over(w)})
        found.append(ranked.filter((F.col("rank") <= k) & (F.col("met") >= k)).drop("met").checkpoint(eager=True))
        pending = pending.join(found[-1].filter(F.col("rank") == 1), coords, "left_anti").checkpoint(eager=True)
        reach *= 2
        if pending.isEmpty() or reach > scale:
            break
    out = asked.join(reduce(DataFrame.unionByName, found), coords).select("qid", "rid", "dist", "y", "rank")
    if not pending.isEmpty():
        out = out.unionByName(knn_candidates(asked.join(pending, coords, "left_semi"), known, coords, k))
    return out


# ---------------------------------------------------------------------------
# Random Fourier features for kernel models


def random_fourier(df: DataFrame, inputs: str, output: str, dim: int, gamma: float, n_features: int, seed: int = 42) -> DataFrame:
    """Map vector column ``inputs`` to ``sqrt(2/D) cos(W x + b)`` approximating the RBF kernel exp(-gamma |x-y|^2).

    The projection is a dense matrix product per Arrow batch (numpy inside a
    pandas UDF), which keeps the plan small however many features are drawn.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(dim, n_features))
    b = rng.uniform(0, 2 * math.pi, size=n_features)
    scale = math.sqrt(2.0 / n_features)

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=object)
        z = scale * np.cos(np.stack(x.to_numpy()) @ w + b)
        return pd.Series(list(z))

    return df.withColumn(output, array_to_vector(project(vector_to_array(F.col(inputs)))))


# ---------------------------------------------------------------------------
# MLlib estimators used by the model comparisons


def classifiers(label: str = "label", n: int = 1, seed: int = 42) -> dict[str, object]:
    """Logistic regression (L2, C = 1 over ``n`` rows), tree and forest; the RBF classifier is separate."""
    return {
        "logistic_regression": LogisticRegression(
            labelCol=label, maxIter=3000, regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False
        ),
        "decision_tree": DecisionTreeClassifier(labelCol=label, maxDepth=30, seed=seed),
        "random_forest": RandomForestClassifier(labelCol=label, numTrees=100, seed=seed),
    }


def fit_rbf_classifier(train: DataFrame, label: str, dim: int, n_features: int = 200, seed: int = 42):
    """RBF support-vector classifier: random Fourier features (gamma = 1/dim) and a linear SVM."""
    gamma = 1.0 / max(dim, 1)
    t = random_fourier(train, "features", "rff", dim, gamma, n_features, seed)
    model = LinearSVC(labelCol=label, featuresCol="rff", regParam=1.0 / max(train.count(), 1), maxIter=200).fit(t)

    def transform(df: DataFrame) -> DataFrame:
        return model.transform(random_fourier(df, "features", "rff", dim, gamma, n_features, seed))

    return transform


def fit_kernel_regression(
    train: DataFrame, label: str, dim: int, C: float = 1.0, kernel: str = "rbf", n_features: int = 200, seed: int = 42
):
    """Kernel ridge-style regression with Huber loss: RBF random features or the raw (linear) features."""
    gamma = 1.0 / max(dim, 1)

    def prep(df: DataFrame) -> DataFrame:
        if kernel == "rbf":
            return random_fourier(df, "features", "kf", dim, gamma, n_features, seed)
        return df.withColumn("kf", F.col("features"))

    n = max(train.count(), 1)
    model = LinearRegression(
        labelCol=label, featuresCol="kf", loss="huber", regParam=1.0 / (C * n), elasticNetParam=0.0, maxIter=200
    ).fit(prep(train))

    def transform(df: DataFrame) -> DataFrame:
        return model.transform(prep(df))

    return transform


def mlp_classifier(layers: list[int], label: str = "label", epochs: int = 50, seed: int = 42) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(labelCol=label, layers=layers, maxIter=epochs, blockSize=32, seed=seed, tol=0.0)


def assemble(df: DataFrame, features: list[str], output: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=output, handleInvalid="keep").transform(df)
