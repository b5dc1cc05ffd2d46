"""Statistical inference as grouped aggregates.

Tests are computed for any number of groups in one job: moments come from
Spark aggregates and the distribution tails from Commons Math on the
aggregated rows (see :mod:`ledgerlens.functions.distributions`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.distributions import (
    Z_975,
    normal_two_sided_p,
    normal_upper_tail,
    student_t_two_sided_p,
)
from ledgerlens.operators.profiling import missing_as_null
from ledgerlens.operators.skew import spread_join


def weighted_proportion(df: DataFrame, pct: str, weight: str, by: Sequence[str] = ()) -> DataFrame:
    """Pooled share sum(w * pct / 100) / sum(w) and n = sum(w), rows with a weight only."""
    d = df.filter(F.col(weight).isNotNull() & F.col(pct).isNotNull())
    return d.groupBy(*by).agg(
        F.sum(weight).cast("double").alias("n"),
        (F.sum(F.col(weight) * F.col(pct) / 100) / F.sum(weight)).alias("share"),
    )


def wald_interval(p: Column, n: Column, z: float = Z_975) -> tuple[Column, Column]:
    half = z * F.sqrt(p * (1 - p) / n)
    return p - half, p + half


def pooled_shares(df: DataFrame, candidates: dict[str, str], weight: str, by: Sequence[str] = ()) -> DataFrame:
    """Each candidate's pooled share with a Wald interval (not clipped), for every group of ``by``."""
    parts = None
    for name, col in candidates.items():
        part = weighted_proportion(df, col, weight, by).select(*by, F.lit(name).alias("candidate"), "n", "share")
        parts = part if parts is None else parts.unionByName(part)
    lo, hi = wald_interval(F.col("share"), F.col("n"))
    return parts.select(*by, "candidate", "n", "share", lo.alias("ci_low"), hi.alias("ci_high"))


def spread_test(pooled: DataFrame, alpha: float = 0.05, z: float = Z_975, by: Sequence[str] = ()) -> DataFrame:
    """Lead d = 2p - 1 of a two-option race: interval, z statistic and two-sided p-value.

    ``pooled`` has a row per race; ``by`` names the columns that tell races apart.
    """
    p, n = F.col("share"), F.col("n")
    se = 2 * F.sqrt(p * (1 - p) / n)
    d = 2 * p - 1
    z_stat = d / se
    return pooled.select(
        *by,
        d.alias("spread"),
        se.alias("se"),
        (d - z * se).alias("ci_low"),
        (d + z * se).alias("ci_high"),
        z_stat.alias("z_stat"),
    ).withColumn("p_value", normal_two_sided_p(F.col("z_stat"))).withColumn(
        "significant", F.col("p_value") < alpha
    )


def welch_test(df: DataFrame, arm: str, a: str, b: str, metrics: list[str], by: Sequence[str] = ()) -> DataFrame:
    """Unequal-variance t test of arm ``a`` against arm ``b`` for each metric and group of ``by``.

    Moments per (metric, arm) come from one grouped aggregate over the
    unpivoted table; evidence is strong below 0.05, moderate below 0.1.  A metric
    keeps its row if it has values in one arm only, or too few for a test.
    """
    d = missing_as_null(df.filter(F.col(arm).isin(a, b)).select(*by, arm, *metrics), metrics)
    long = d.unpivot([*by, arm], metrics, "metric", "value").filter(F.col("value").isNotNull())
    m = long.groupBy(*by, "metric").agg(
        *[
            agg(F.when(F.col(arm) == lbl, F.col("value"))).alias(f"{name}_{tag}")
            for lbl, tag in ((a, "a"), (b, "b"))
            for name, agg in (("mean", F.avg), ("var", F.var_samp), ("n", F.count))
        ]
    )
    va = F.try_divide("var_a", "n_a")
    vb = F.try_divide("var_b", "n_b")
    t = F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(va + vb))
    dof = F.try_divide(
        F.pow(va + vb, 2),
        F.try_divide(F.pow(va, 2), F.col("n_a") - 1) + F.try_divide(F.pow(vb, 2), F.col("n_b") - 1),
    )
    out = m.select(*by, "metric", "n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dof.alias("df"))
    # a metric without variance in both arms has no test
    out = out.withColumn("p_value", F.when(F.col("df").isNotNull(), student_t_two_sided_p(F.col("t"), F.col("df"))))
    return out.withColumn(
        "evidence",
        F.when(F.col("p_value") < 0.05, "strong").when(F.col("p_value") < 0.1, "moderate").otherwise("none"),
    )


def normal_fit(df: DataFrame, col: str, points: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """Mean and population deviation, and the fitted density on an even grid from min to max, per group of ``by``."""
    x = df.select(*by, F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = x.groupBy(*by).agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi")
    )
    grid = stats.select(
        *by, "mean", "sd", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn("x", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / (points - 1))
    z = F.try_divide(F.col("x") - F.col("mean"), "sd")  # equal values have no density
    dens = F.try_divide(F.exp(-z * z / 2), F.col("sd") * math.sqrt(2 * math.pi))
    return grid.select(*by, F.col("point").cast("int"), "x", dens.alias("density"), "mean", "sd")


def beside_group(rows: DataFrame, stats: DataFrame, by: Sequence[str], apart: str) -> DataFrame:
    """Each row with the numbers that ``stats`` has for its group; a null in ``by`` is a group too.

    Rows of a large group are dealt to many tasks by ``apart``.
    """
    measures = [c for c in stats.columns if c not in by]
    if not by:
        found = stats.first()
        return rows.withColumns({c: F.lit(found[c]).cast("double") for c in measures})
    group = F.struct(*by).alias("_group")
    return spread_join(rows.select("*", group), stats.select(group, *measures), ["_group"], [apart]).drop("_group")


def entity_totals(df: DataFrame, entity: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Per entity and group of ``by``: payment count N, total and average."""
    return df.groupBy(*by, entity).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(value).cast("double").alias("total"),
    ).withColumn("average", F.col("total") / F.col("n"))


def _population(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        F.avg(value).cast("double").alias("mu"), F.var_pop(value).alias("var")
    )


def total_moments(df: DataFrame, entity: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Spread of entity totals and averages per count N beside N mu, sqrt(N var) and sqrt(var / N).

    With ``by``, mu and var are those of the group.
    """
    n = F.col("n")
    per = entity_totals(df, entity, value, by).groupBy(*by, "n").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("total").alias("mean_total"),
        F.stddev_pop("total").alias("sd_total"),
        F.avg("average").alias("mean_average"),
        F.stddev_pop("average").alias("sd_average"),
    )
    return beside_group(per, _population(df, value, by), by, "n").select(
        *by, "n", "customers", "mean_total", "sd_total", "mean_average", "sd_average",
        (n * F.col("mu")).alias("expected_total"),
        F.sqrt(n * F.col("var")).alias("expected_sd_total"),
        F.sqrt(F.col("var") / n).alias("expected_sd_average"),
    )


def exceedance_probability(
    df: DataFrame, entity: str, value: str, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Observed share of entities with total above ``threshold`` per N, beside the normal approximation.

    With ``by``, the approximation uses the moments of the group; it is null where all values are equal.
    """
    per = entity_totals(df, entity, value, by).groupBy(*by, "n").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg((F.col("total") > threshold).cast("double")).alias("observed_share"),
    )
    z = F.try_divide(F.lit(float(threshold)) - F.col("n") * F.col("mu"), F.sqrt(F.col("n") * F.col("var")))
    return beside_group(per, _population(df, value, by), by, "n").withColumn("z", z).select(
        *by, "n", "customers", "observed_share",
        F.when(F.col("z").isNotNull(), normal_upper_tail(F.col("z"))).alias("normal_probability"),
    )


def interval_coverage(
    df: DataFrame, groups: list[Column], flag: Column, truth: float, z: float = Z_975, by: Sequence[str] = ()
) -> DataFrame:
    """Share of groups whose Wald interval for the flag rate contains ``truth``, ends included.

    With ``by``, a row for each of its values, over the groups within.
    """
    per = df.groupBy(*by, *groups).agg(F.count(F.lit(1)).alias("n"), F.avg(flag.cast("double")).alias("p"))
    lo, hi = wald_interval(F.col("p"), F.col("n"), z)
    covered = ((lo <= truth) & (hi >= truth)).cast("long")
    return per.groupBy(*by).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(covered).alias("covered"),
    ).withColumn("coverage", F.col("covered") / F.col("groups"))


def gaussian_score(df: DataFrame, id_col: str, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a 2-D Gaussian (mean, sample covariance); give each row its density and score -inv(S) d.

    With ``by``, each group has a fit of its own.  Where all points of a fit lie on a line, the results are null.
    """
    d = missing_as_null(df.select(*by, id_col, x, y), [x, y]).filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = d.groupBy(*by).agg(
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.var_samp(x).alias("_sxx"),
        F.var_samp(y).alias("_syy"),
        F.covar_samp(x, y).alias("_sxy"),
    )
    det = F.col("_sxx") * F.col("_syy") - F.col("_sxy") * F.col("_sxy")
    fit = fit.withColumn("_det", F.when(det > 0, det))
    ixx, iyy, ixy = F.col("_syy") / F.col("_det"), F.col("_sxx") / F.col("_det"), -F.col("_sxy") / F.col("_det")
    dx, dy = F.col(x) - F.col("_mx"), F.col(y) - F.col("_my")
    quad = dx * dx * ixx + 2 * dx * dy * ixy + dy * dy * iyy
    return beside_group(d, fit, by, id_col).select(
        *by,
        F.col(id_col),
        (F.exp(-quad / 2) / (2 * math.pi * F.sqrt("_det"))).alias("density"),
        (-(ixx * dx + ixy * dy)).alias("score_x"),
        (-(ixy * dx + iyy * dy)).alias("score_y"),
    ).withColumns(
        {
            "magnitude": F.sqrt(F.col("score_x") ** 2 + F.col("score_y") ** 2),
            "direction": F.atan2(F.col("score_y"), F.col("score_x")),
        }
    )
