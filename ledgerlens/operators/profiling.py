"""Distributed profiling: summaries, distributions and associations of table columns.

Every statistic is computed by Spark aggregates; only bounded fitted values
(a handful of moments, ranges or a category vocabulary) reach the driver, and
they come back as literals in the next stage.  Reshaping from wide to long
uses ``stack``/``explode`` rather than joins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.quantiles import grouped_quantiles, value_places
from ledgerlens.operators.skew import spread_join


def missing_as_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """NaN becomes NULL in the given double/float columns."""
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType
        col = F.col(c).cast("double")
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            col = F.when(F.isnan(col), F.lit(None)).otherwise(col)
        out[c] = col
    return df.withColumns(out)


def _long(df: DataFrame, cols: list[str], name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into (name, value) rows, keeping the other columns."""
    keep = [c for c in df.columns if c not in cols]
    return df.unpivot(keep, cols, name, value) if keep else df.unpivot([], cols, name, value)


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    long = _long(missing_as_null(df.select(cols), cols), cols).filter(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = grouped_quantiles(long, ["column"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return stats.join(quartiles, "column").select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest) and its frequency."""
    long = _long(df.select(cols), cols).filter(F.col("value").isNotNull())
    freq = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))
    return freq.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        best.getField("v").alias("top"),
        (-best.getField("neg")).alias("freq"),
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Rows, type and missing count (NULL, or NaN in floating columns) for every column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*aggs)
    types = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    return (
        _long(wide, [f.name for f in df.schema.fields], "column", "null_count")
        .select(
            "column",
            types[F.col("column")].alias("data_type"),
            F.col("__rows").alias("rows"),
            F.col("null_count").cast("long").alias("null_count"),
        )
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency and share of each non-NULL value."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.withColumn("share", F.col("count") / F.lit(total))


def group_summary(df: DataFrame, by: list[str], cols: list[str]) -> DataFrame:
    """Mean, sample deviation, count and sum of each metric per group."""
    long = _long(missing_as_null(df.select(*by, *cols), cols), cols, "metric", "value")
    return long.groupBy(*by, "metric").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.count("value").alias("count"),
        F.sum("value").alias("sum"),
    )


def histogram(df: DataFrame, col: str, bins: int = 20, by: str | None = None) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin includes the maximum; empty bins kept.

    With ``by``, every group is counted in the same bins, so groups compare.
    """
    keys = [by] if by else []
    x = df.select(*keys, F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    lo, hi = x.agg(F.min("x"), F.max("x")).first()
    at = F.col("bin")
    if lo is None:
        edge = F.lit(0.0)
        return x.select(*keys, F.lit(0).alias("bin"), edge.alias("lower"), edge.alias("upper"), F.lit(0).cast("long").alias("count"))
    width = (hi - lo) / bins
    idx = F.floor((F.col("x") - lo) / width) if width > 0 else F.lit(0)
    counts = x.groupBy(*keys, F.least(idx.cast("int"), F.lit(bins - 1)).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    filled = counts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts"))
    return filled.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))).select(
        *keys,
        "bin",
        (F.lit(lo) + at * width).alias("lower"),
        (F.lit(lo) + (at + 1) * width).alias("upper"),
        F.coalesce(F.try_element_at("counts", at), F.lit(0)).cast("long").alias("count"),
    )


def _densities(df: DataFrame, col: str, by: list[str], points: int, at) -> DataFrame:
    """Gaussian kernel density of each group at ``points`` places, with Scott's bandwidth s n^(-1/5).

    ``at`` gives a place from its number and the group's range ``lo`` to ``hi``.
    Returns the keys, ``lo``, ``hi``, ``point``, ``x``, ``density`` and ``count``,
    the group's values in the point's share of the range.  A group of equal
    values has one point and no density.

    Equal values are counted once.  Each then adds to every point of its own
    group, and rows of a large group are dealt to many tasks.
    """
    group = F.struct(*[F.col(c) for c in by], F.lit(0).alias("_")).alias("g")  # equal to itself with NULLs inside
    x = df.select(group, F.col(col).cast("double").alias("v")).filter(F.abs("v") < float("inf"))
    groups = x.groupBy("g").agg(
        F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    counts = x.groupBy("g", "v").agg(F.count(F.lit(1)).alias("m"))
    last = F.when(F.col("hi") > F.col("lo"), points - 1).otherwise(0)
    share = F.least(F.floor(points * (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo"))), F.lit(points - 1))
    every = (
        spread_join(counts, groups, ["g"], ["v"])
        .withColumn("share", F.when(F.col("hi") > F.col("lo"), share).otherwise(0))
        .withColumn("point", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("x", at(F.col("point"), F.col("lo"), F.col("hi")))
    )
    h = F.col("s") * F.pow("n", F.lit(-0.2))
    kernel = F.exp(-F.pow((F.col("x") - F.col("v")) / h, 2) / 2) / math.sqrt(2 * math.pi)
    density = F.sum(F.when(F.col("hi") > F.col("lo"), F.col("m") * kernel / (F.col("n") * h)))
    summed = every.groupBy("g", "lo", "hi", "point", "x").agg(
        density.alias("density"), F.sum(F.when(F.col("share") == F.col("point"), F.col("m")).otherwise(0)).alias("count")
    )
    return summed.select(*[F.col("g")[c].alias(c) for c in by], "lo", "hi", "point", "x", "density", "count")


def kde(df: DataFrame, col: str, grid: int = 200, by: str | None = None) -> DataFrame:
    """Gaussian kernel density on an even grid from the least to the greatest value, of each group on its own range.

    Groups whose values are all equal are left out.
    """
    keys = [by] if by else []
    found = _densities(df, col, keys, grid, lambda i, lo, hi: lo + i * (hi - lo) / (grid - 1))
    return found.filter("density is not null").select(*keys, "point", "x", "density")


def distributions(df: DataFrame, cols: list[str], by: str, bins: int = 15) -> DataFrame:
    """Histogram and density of each column for each group, in equal bins of the group's own range.

    Empty bins are kept and the density is taken at their middle.  A group of
    equal values has one bin without a density; NULL, NaN and infinite values
    are left out.
    """
    long = df.select(by, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot([by], cols, "feature", "value")
    found = _densities(long, "value", ["feature", by], bins, lambda i, lo, hi: lo + (i + 0.5) * (hi - lo) / bins)
    width = (F.col("hi") - F.col("lo")) / bins
    return found.select(
        "feature",
        by,
        F.col("point").alias("bin"),
        (F.col("lo") + F.col("point") * width).alias("lower"),
        F.when(F.col("point") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("point") + 1) * width).alias("upper"),
        "count",
        "density",
    )


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier count per group."""
    x = df.select(by, F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    q = grouped_quantiles(x, [by], "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumns(
        {
            "lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    # values outside the whiskers are exactly those outside the fences
    counts = x.groupBy(by, "x").agg(F.count(F.lit(1)).alias("c"))
    return spread_join(counts, q, [by], ["x"]).groupBy(by, "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= F.col("lo"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("hi"), F.col("x"))).alias("upper_whisker"),
        F.sum(F.when((F.col("x") < F.col("lo")) | (F.col("x") > F.col("hi")), F.col("c")).otherwise(0)).alias("outlier_count"),
    )


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts and row shares for every observed row value and observed column value, zeros included."""
    data = df.filter(F.col(row).isNotNull())
    labels = sorted(r[0] for r in data.select(col).distinct().collect() if r[0] is not None)
    observed = data.groupBy(row, col).agg(F.count(F.lit(1)).alias("count"))
    totals = data.groupBy(row).agg(F.count(F.lit(1)).alias("row_total"))
    cells = totals.withColumn(col, F.explode(F.array(*[F.lit(v) for v in labels])))
    return cells.join(observed, [row, col], "left").select(
        row,
        col,
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.coalesce("count", F.lit(0)) / F.col("row_total")).alias("row_share"),
    )


def _pairs(cols: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for a in cols for b in cols]


def pearson_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Correlation of each ordered pair over the rows where both are present.

    One pass: for each pair, sample covariance and deviations restricted to
    complete pairs; a constant column gives NULL instead of an error.
    """
    d = missing_as_null(df.select(cols), cols)
    aggs = []
    for a, b in _pairs(cols):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        r = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
        aggs.append(r.alias(f"{a}\u0001{b}"))
    wide = d.agg(*aggs)
    long = _long(wide, wide.columns, "pair", "correlation")
    return long.select(
        F.split("pair", "\u0001")[0].alias("col_a"),
        F.split("pair", "\u0001")[1].alias("col_b"),
        F.when(F.isnan("correlation"), None).otherwise(F.col("correlation")).alias("correlation"),
    )


def average_ranks(df: DataFrame, key: list[str], value: str) -> DataFrame:
    """Average rank (ties averaged) of each distinct ``value`` within ``key``, less the mean rank."""
    places = value_places(df, key, value)
    rank = F.col("end") - (F.col("c") - 1) / 2.0 - (F.col("n") + 1) / 2.0
    return places.select(*[F.col("g")[k].alias(k) for k in key], F.col("v").alias(value), rank.alias(f"{value}_rank"))


def spearman_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of average ranks, ranked over each pair's complete rows.

    Each unordered pair is computed once, from the counts of its joint values.
    """
    d = missing_as_null(df.select(cols), cols)
    pairs = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("x"), F.col(b).alias("y"))
        for i, a in enumerate(cols)
        for b in cols[i:]
    ]
    rows = d.select(F.inline(F.array(*pairs))).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    key = ["col_a", "col_b"]
    joint = rows.groupBy(*key, "x", "y").agg(F.count(F.lit(1)).alias("m"))
    ranked = spread_join(joint, average_ranks(rows, key, "x"), [*key, "x"], ["y"])
    ranked = spread_join(ranked, average_ranks(rows, key, "y"), [*key, "y"], ["x"])

    def total(a: str, b: str):
        return F.sum(F.col("m") * F.col(a) * F.col(b))

    r = F.try_divide(total("x_rank", "y_rank"), F.sqrt(total("x_rank", "x_rank")) * F.sqrt(total("y_rank", "y_rank")))
    both_orders = F.array_distinct(F.array(F.struct("col_a", "col_b"), F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"))))
    return (
        ranked.groupBy(*key)
        .agg(r.alias("correlation"))
        .select(F.explode(both_orders).alias("pair"), "correlation")
        .select("pair.*", "correlation")
    )


def cramers_v(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Cramér's V of each feature against ``target``; Yates-corrected on 2 x 2 tables.

    Cells of each feature's r x k table (empty cells included) come from its
    row and column margins; the table size is bounded by the category counts.
    """
    long = _long(df.select(*features, target), features, "feature", "value").filter(
        F.col("value").isNotNull() & F.col(target).isNotNull()
    )
    obs = long.groupBy("feature", "value", target).agg(F.count(F.lit(1)).alias("o"))
    rows = obs.groupBy("feature", "value").agg(F.sum("o").alias("r_tot"))
    cols = obs.groupBy("feature", target).agg(F.sum("o").alias("c_tot"))
    size = obs.groupBy("feature").agg(
        F.sum("o").alias("n"),
        F.count_distinct("value").alias("r"),
        F.count_distinct(target).alias("k"),
    )
    cells = (
        rows.join(cols, "feature")
        .join(obs, ["feature", "value", target], "left")
        .join(size, "feature")
        .withColumn("e", F.col("r_tot") * F.col("c_tot") / F.col("n"))
        .withColumn("o", F.coalesce("o", F.lit(0)))
    )
    diff = F.abs(F.col("o") - F.col("e"))
    yates = (F.col("r") == 2) & (F.col("k") == 2)
    diff = F.when(yates, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    chi = cells.groupBy("feature", "n", "r", "k").agg(F.sum(diff * diff / F.col("e")).alias("chi2"))
    m = F.least(F.col("r"), F.col("k")) - 1
    return chi.select(
        "feature",
        F.when(m > 0, F.sqrt(F.col("chi2") / (F.col("n") * m))).alias("cramers_v"),
    )


def outcome_rates(matches: DataFrame) -> DataFrame:
    played = matches.filter(F.col("status").isNotNull())
    return played.agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg((F.col("status") == 1).cast("double")).alias("home_win_rate"),
        F.avg((F.col("status") == 2).cast("double")).alias("draw_rate"),
        F.avg((F.col("status") == 3).cast("double")).alias("away_win_rate"),
        F.avg("home_goals").alias("avg_home_goals"),
        F.avg("away_goals").alias("avg_away_goals"),
    )
