"""Robust locally weighted linear regression (LOWESS) on Spark.

A group's observations are counted into a bounded number of bins with equal
shares of them; with fewer distinct x than that, each x is a bin of its own.
Lines are fitted at the bins, from sums over the k = ceil(frac n) observations
nearest to each, and joined up in between.  So every pass takes time in
proportion to the observations, and the fits see the bins only.

Weights are tricube in distance times robust ones: Tukey's bisquare of the
residual over six median absolute residuals, found anew ``iterations`` times.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import value_places
from ledgerlens.operators.skew import spread_join
from ledgerlens.session import checkpoint_root

SUMS = ["n", "w", "wx", "wxx", "wy", "wxy"]


def fit_lines(bins: pd.DataFrame, frac: float) -> np.ndarray:
    """The fitted value at each bin's mean x, from the columns ``x`` and ``SUMS``; NaN where no observation has weight."""
    at = bins["x"].to_numpy()
    n, w, wx, wxx, wy, wxy = bins[SUMS].to_numpy().T
    near = max(2, int(np.ceil(frac * n.sum())))
    distance = np.abs(at[:, None] - at)
    order = np.argsort(distance, axis=1, kind="stable")
    reached = np.cumsum(n[order], axis=1) >= min(near, n.sum())
    width = np.take_along_axis(distance, order, axis=1)[np.arange(len(at)), reached.argmax(axis=1)][:, None]
    share = np.where(width > 0, distance / np.where(width > 0, width, 1), distance > 0)
    tricube = np.where(share < 1, (1 - np.minimum(share, 1) ** 3) ** 3, 0)
    s0, s1, s2, t0, t1 = (tricube @ part for part in (w, wx, wxx, wy, wxy))
    spread = s0 * s2 - s1 * s1
    steep = np.abs(spread) > 1e-12 * s0 * s0
    slope = np.where(steep, (s0 * t1 - s1 * t0) / np.where(steep, spread, 1), 0)
    return np.where(s0 > 0, (t0 - slope * s1) / np.where(s0 > 0, s0, 1) + slope * at, np.nan)


def curve_of(bins: pd.DataFrame, frac: float) -> pd.DataFrame:
    """The bins of one group with their fits, and the slopes of the joined-up curve on both sides."""
    bins = bins.sort_values("bin")
    fitted = fit_lines(bins, frac)
    fitted = np.where(np.isnan(fitted), bins["before"], fitted)  # an old fit stays where nothing has weight now
    slopes = np.diff(fitted) / np.diff(bins["x"]) if len(bins) > 1 else np.zeros(0)
    ends = (slopes[:1], slopes[-1:]) if len(slopes) else ([0.0], [0.0])
    left, right = np.concatenate([ends[0], slopes]), np.concatenate([slopes, ends[1]])
    return pd.DataFrame({"g": bins["g"], "bin": bins["bin"], "at": bins["x"], "fit": fitted, "left": left, "right": right})


def lowess(
    points: DataFrame, x: str, y: str, frac: float = 0.1, iterations: int = 3, by: str | None = None, most_bins: int = 1000
) -> DataFrame:
    """Smoothed value at every distinct ``x`` of every group: columns ``x`` and ``fitted``, after ``by`` if given.

    Observations with a NULL, NaN or infinite coordinate are left out.
    """
    checkpoint_root(points.sparkSession)
    finite = [F.abs(F.col(c).cast("double")) < float("inf") for c in (x, y)]
    name = F.to_json(F.struct(F.col(by).alias("by"))) if by else F.lit("")  # text, as NULL keys would not join
    pts = points.where(finite[0] & finite[1]).select(
        name.alias("g"), *([F.col(by).alias("key")] if by else []), F.col(x).cast("double").alias("v"), F.col(y).cast("double").alias("y")
    )
    places = value_places(pts, ["g"], "v").select("g.g", "v", "c", "end", "n")
    groups = places.groupBy("g").agg(F.count(F.lit(1)).alias("values"), F.min("v").alias("low"))
    share = F.floor((F.col("end") - F.col("c")) * most_bins / F.col("n"))
    own = F.when(F.col("values") <= most_bins, F.col("end")).otherwise(share)
    binned = spread_join(places, groups, ["g"], ["v"]).select("g", "v", own.alias("bin"), (F.col("v") - F.col("low")).alias("x"))
    pts = pts.join(binned, ["g", "v"]).checkpoint(eager=True)

    def fits(weighted: DataFrame) -> DataFrame:
        """Observations with the curve that fits them: column ``fitted``."""
        w, px, py = F.col("weight"), F.col("x"), F.col("y")
        sums = weighted.groupBy("g", "bin").agg(
            F.avg(px).alias("x"), F.count(px).cast("double").alias("n"), F.sum(w).alias("w"), F.sum(w * px).alias("wx"),
            F.sum(w * px * px).alias("wxx"), F.sum(w * py).alias("wy"), F.sum(w * px * py).alias("wxy"), F.avg("fitted").alias("before"),
        )
        curves = sums.groupBy("g").applyInPandas(
            lambda bins: curve_of(bins, frac), "g string, bin long, at double, fit double, left double, right double"
        )
        away = F.col("x") - F.col("at")
        value = F.col("fit") + away * F.when(away > 0, F.col("right")).otherwise(F.col("left"))
        return weighted.drop("weight", "fitted").join(curves, ["g", "bin"]).select(*pts.columns, value.alias("fitted")).checkpoint(eager=True)

    fitted = fits(pts.withColumns({"weight": F.lit(1.0), "fitted": F.lit(None).cast("double")}))
    for _ in range(iterations):
        error = F.abs(F.col("y") - F.col("fitted"))
        scales = fitted.groupBy("g").agg((6 * F.percentile_approx(error, 0.5)).alias("scale"), F.avg(F.abs("y")).alias("level"))
        off = error / F.col("scale")
        robust = F.when(off < 1, F.pow(1 - off * off, 2)).otherwise(0.0)
        # where residuals are negligible, the fit is already exact for most observations
        weight = F.when(F.col("scale") <= 1e-7 * F.col("level"), 1.0).otherwise(robust)
        fitted = fits(spread_join(fitted, scales, ["g"], ["v", "y"]).withColumn("weight", weight).drop("scale", "level"))
    keys = [F.first("key").alias(by)] if by else []
    found = fitted.groupBy("g", F.col("v").alias("x")).agg(*keys, F.first("fitted").alias("fitted"))
    return found.select(*([by] if by else []), "x", "fitted")
