"""Feature engineering: derived columns, scalers, encoders and reproducible splits.

Anything learned from data (moments, ranges, quantiles, vocabularies) is
fitted on the rows passed as ``train`` and then applied unchanged to every
row, so test rows never influence fitted state.  Fitted state is small and is
applied as literals, keeping the transform a narrow, codegen-friendly
projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.time import first_token_date
from ledgerlens.operators.profiling import missing_as_null
from ledgerlens.operators.quantiles import grouped_quantiles
from ledgerlens.operators.ranking import global_rank


# ---------------------------------------------------------------------------
# Derived columns


def elapsed_years(start: Column, end: Column) -> Column:
    """Days between two dates / 365.25, rounded to one decimal, half to even."""
    return F.bround(F.datediff(end, start) / 365.25, 1)


def body_mass_index(weight: Column, height_text: Column) -> Column:
    """weight / (height in metres)^2 from text such as '172 cm' or '172cm'."""
    cm = F.regexp_replace(F.regexp_replace(height_text, "cm", ""), " ", "").try_cast("double")
    w = F.when(~F.isnan(weight), weight)
    return F.try_divide(w, F.pow(cm / 100, 2))


@dataclass(frozen=True)
class DelayBuckets:
    """Surgery delay buckets in days, upper edges inclusive."""

    early: int = 14
    intermediate: int = 30
    late: int = 1000


def delay_bucket(days: Column, edges: DelayBuckets = DelayBuckets()) -> Column:
    return (
        F.when(days.isNull(), "no_surgery")
        .when(days <= edges.early, "early_surgery(<14d)")
        .when(days <= edges.intermediate, "intermediate_surgery(14-30d)")
        .when(days <= edges.late, "late_surgery(>30d)")
        .otherwise("no_surgery")
    )


def patient_features(patients: DataFrame) -> DataFrame:
    """Clean dates, age at diagnosis, BMI, surgery flag, delay and bucket, filled symptoms."""
    birth = first_token_date(F.col("birth_date"), "yyyy-MM-dd")
    diag = first_token_date(F.col("diagnosis_date"), "yyyy-MM-dd")
    surg = first_token_date(F.col("surgery_date"), "yyyy-MM-dd")
    d = patients.select(
        "id",
        birth.alias("birth_date"),
        diag.alias("diagnosis_date"),
        surg.alias("surgery_date"),
        body_mass_index(F.col("weight"), F.col("height")).alias("bmi"),
        F.coalesce(F.col("symptoms"), F.lit("No_Symptoms")).alias("symptoms_filled"),
    )
    delay = F.datediff("surgery_date", "diagnosis_date")
    return d.select(
        "id",
        "birth_date",
        "diagnosis_date",
        "surgery_date",
        elapsed_years(F.col("birth_date"), F.col("diagnosis_date")).alias("age_at_diagnosis"),
        "bmi",
        F.col("surgery_date").isNotNull().cast("int").alias("has_surgery"),
        delay.alias("surgery_delay_days"),
        delay_bucket(delay).alias("surgery_timing"),
        "symptoms_filled",
    )


# Cyclic periods: month 12, day 31, weekday 7, day of year 365, ISO week 52.
CYCLIC_PERIODS = {"month": 12, "day": 31, "weekday": 7, "day_of_year": 365, "week": 52}


def heat_index(t: Column, h: Column) -> Column:
    """0.5 (t + 61 + 1.2 (t - 68) + 0.094 h) when t >= 80, else t."""
    return F.when(t >= 80, 0.5 * (t + 61 + 1.2 * (t - 68) + 0.094 * h)).otherwise(t)


def rental_features(rentals: DataFrame) -> DataFrame:
    """Calendar, weather-interaction and cyclic features per rental day."""
    d = missing_as_null(rentals, ["temperature", "feels_like_temp", "humidity", "wind_speed"])
    date = first_token_date(F.col("date"), "dd-MM-yyyy")
    d = d.withColumn("pdate", date)
    t, h = F.col("temperature"), F.col("humidity")
    cal = {
        "month": F.month("pdate"),
        "day": F.dayofmonth("pdate"),
        "day_of_year": F.dayofyear("pdate"),
        "iso_week": F.weekofyear("pdate"),
    }
    d = d.withColumns(cal)
    cyc = {}
    sources = {"month": "month", "day": "day", "weekday": "weekday", "day_of_year": "day_of_year", "week": "iso_week"}
    for name, period in CYCLIC_PERIODS.items():
        angle = 2 * math.pi * F.col(sources[name]).cast("double") / period
        cyc[f"{name}_sin"] = F.sin(angle)
        cyc[f"{name}_cos"] = F.cos(angle)
    return d.select(
        "id",
        F.col("pdate").alias("date"),
        "month",
        "day",
        "day_of_year",
        "iso_week",
        ((F.col("is_holiday") == 1) & (F.col("weekday") >= 5)).cast("int").alias("holiday_weekend"),
        (t * t).alias("temp_sq"),
        (F.col("feels_like_temp") - t).alias("feels_diff"),
        (t * h / 100).alias("temp_humidity"),
        (F.col("wind_speed") * t).alias("wind_temp"),
        heat_index(t, h).alias("heat_index"),
        *[v.alias(k) for k, v in cyc.items()],
    )


def column_roles(df: DataFrame, multi: tuple[str, ...] = (), exclude: tuple[str, ...] = ()) -> DataFrame:
    """Numeric, binary (2 distinct), categorical (3-9 distinct), declared multi-valued, or no role."""
    cols = [f for f in df.schema.fields if f.name not in exclude]
    text = [f.name for f in cols if isinstance(f.dataType, T.StringType) and f.name not in multi]
    counts = df.agg(*[F.count_distinct(c).alias(c) for c in text]).first().asDict() if text else {}
    rows = []
    for f in cols:
        if f.name in multi:
            role = "multi"
        elif isinstance(f.dataType, T.NumericType):
            role = "numeric"
        elif f.name in counts:
            k = counts[f.name]
            role = "binary" if k == 2 else ("categorical" if 3 <= k <= 9 else None)
        else:
            role = None
        rows.append((f.name, role))
    return df.sparkSession.createDataFrame(rows, "column string, role string")


# ---------------------------------------------------------------------------
# Scalers: fit on training rows, apply to all


def fit_standard(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    d = missing_as_null(train.select(cols), cols)
    row = d.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"] or 1.0) for c in cols}


def standard_scale(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / population deviation (1 when zero), fitted on ``train``."""
    fit = fit_standard(train, cols)
    d = missing_as_null(df, cols)
    return d.withColumns({c: (F.col(c) - m) / s for c, (m, s) in fit.items()})


def minmax_scale(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - min) / (max - min) with the training range, not clipped (divisor 1 when flat)."""
    d = missing_as_null(train.select(cols), cols)
    row = d.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = missing_as_null(df, cols)
    exprs = {}
    for c in cols:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        span = (hi - lo) if hi is not None and hi != lo else 1.0
        exprs[c] = (F.col(c) - lo) / span
    return out.withColumns(exprs)


def robust_scale(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - median) / IQR with training quantiles (linear interpolation); divisor 1 when IQR is 0."""
    d = missing_as_null(train.select(cols), cols).select([F.col(c).cast("double").alias(c) for c in cols])
    quartiles = grouped_quantiles(
        d.unpivot([], cols, "column", "value"), ["column"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    row = {r["column"]: (r["q1"], r["median"], r["q3"]) for r in quartiles.collect()}
    out = missing_as_null(df, cols)
    exprs = {}
    for c in cols:
        q1, med, q3 = row[c]
        iqr = (q3 - q1) or 1.0
        exprs[c] = (F.col(c) - med) / iqr
    return out.withColumns(exprs)


def recode(column: Column, mapping: dict, default=None) -> Column:
    """The value that ``mapping`` gives for each value of ``column``; ``default`` for all others and NULL."""
    if not mapping:
        return F.lit(default)
    pairs = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return F.coalesce(F.try_element_at(pairs, column), F.lit(default))


# ---------------------------------------------------------------------------
# Encoders


MOST_CATEGORIES = 10_000  # that a plan may hold


def vocabulary(values: DataFrame) -> list:
    """Distinct non-NULL values of the only column, sorted in its own order (code points for text).

    More than ``MOST_CATEGORIES`` are an error: one indicator for each would help no model.
    """
    col = values.columns[0]
    found = values.distinct().filter(F.col(col).isNotNull()).orderBy(col).take(MOST_CATEGORIES + 1)
    if len(found) > MOST_CATEGORIES:
        raise ValueError(f"{col} has more than {MOST_CATEGORIES} values, too many for one indicator each")
    return [r[0] for r in found]


def label_encode(train: DataFrame, df: DataFrame, col: str, out: str) -> DataFrame:
    """Number values from 0 in their sorted order; those not in ``train``, and NULL, give NULL.

    Codes of a column with many values are joined to it instead of held in the plan.
    """
    known = train.select(col).distinct().filter(F.col(col).isNotNull())
    if known.count() > MOST_CATEGORIES:
        codes = global_rank(known, [col], out).withColumn(out, F.col(out) - 1)
        return df.drop(out).join(codes, col, "left").select(*[c for c in df.columns if c != out], out)
    vocab = vocabulary(known)
    mapping = F.create_map(*[x for i, v in enumerate(vocab) for x in (F.lit(v), F.lit(i))])
    return df.withColumn(out, F.try_element_at(mapping, F.col(col)).cast("int"))


def one_hot_long(train: DataFrame, df: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """One row per id, feature and vocabulary value with a 0/1 indicator (NULL gives 0 everywhere)."""
    entries = []
    for c in cols:
        for v in vocabulary(train.select(c)):
            entries.append(
                F.struct(
                    F.lit(c).alias("feature"),
                    F.lit(v).alias("category"),
                    F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias("indicator"),
                )
            )
    return df.select(id_col, F.explode(F.array(*entries)).alias("e")).select(id_col, "e.*")


def one_hot_wide(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """Indicator columns ``<col>_<value>`` for every training category, sources dropped."""
    exprs = {}
    for c in cols:
        for v in vocabulary(train.select(c)):
            exprs[f"{c}_{v}"] = F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))
    return df.withColumns(exprs).drop(*cols)


def label_list(text: Column, sep: str = ",") -> Column:
    """Split at ``sep``, trim, upper-case and drop empty pieces; NULL stays NULL."""
    pieces = F.transform(F.split(text, sep), lambda x: F.upper(F.trim(x)))
    return F.filter(pieces, lambda x: x != "")


def label_vocabulary(train: DataFrame, col: str) -> list[str]:
    return vocabulary(train.select(F.explode(label_list(F.col(col))).alias(col)))


def multi_hot_long(train: DataFrame, df: DataFrame, id_col: str, col: str, out: str = "drug") -> DataFrame:
    """One row per id and vocabulary label: 1 if held, 0 if not, NULL for a NULL or empty list."""
    vocab = label_vocabulary(train, col)
    labels = label_list(F.col(col))
    known = F.when(F.size(labels) > 0, labels)
    entries = [
        F.struct(F.lit(v).alias(out), F.array_contains(known, F.lit(v)).cast("int").alias("present"))
        for v in vocab
    ]
    return df.select(id_col, F.explode(F.array(*entries)).alias("e")).select(id_col, "e.*")


# ---------------------------------------------------------------------------
# Reproducible splits


def unit_hash(seed: int, key: Column) -> Column:
    """A uniform value in [0, 1) from the first 8 hex digits of md5('seed:key')."""
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8)
    return F.conv(h, 16, 10).cast("double") / float(16**8)


def random_split(df: DataFrame, id_col: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """'train' or 'test' from a hash of seed and id; independent of partitioning and order."""
    return df.select(
        id_col, F.when(unit_hash(seed, F.col(id_col)) < test, "test").otherwise("train").alias("split")
    )


def stratified_split(
    df: DataFrame, id_col: str, label: str, test: float = 0.2, seed: int = 42, buckets: int = 4096
) -> DataFrame:
    """Hold-out of round(test x class size) ids per class, smallest hashes first.

    An exact per-class selection without sorting a whole class in one task:
    hashes are counted per (class, bucket), the bucket holding each class's
    cut is found from those bounded counts, and only rows of that one bucket
    are ranked.  Ties in hash are broken by id.
    """
    h = df.select(id_col, label, unit_hash(seed, F.col(id_col)).alias("u")).withColumn(
        "b", F.floor(F.col("u") * buckets).cast("int")
    )
    counts = h.groupBy(label, "b").agg(F.count(F.lit(1)).alias("c")).collect()
    per_class: dict = {}
    for r in counts:
        per_class.setdefault(r[label], []).append((r["b"], r["c"]))
    cut = []  # (label, bucket of the cut, rows to take from that bucket)
    for lbl, bc in per_class.items():
        total = sum(c for _, c in bc)
        need = int(math.floor(test * total + 0.5))
        for b, c in sorted(bc):
            if need <= c:
                cut.append((lbl, b, need))
                break
            need -= c
    cuts = {lbl: (b, take) for lbl, b, take in cut}
    bucket_of = F.create_map(*[x for lbl, (b, _) in cuts.items() for x in (F.lit(lbl), F.lit(b))])
    take_of = F.create_map(*[x for lbl, (_, t) in cuts.items() for x in (F.lit(lbl), F.lit(t))])
    hb = h.withColumns({"cb": bucket_of[F.col(label)], "take": take_of[F.col(label)]})
    edge = hb.filter(F.col("b") == F.col("cb")).withColumn(
        "r", F.row_number().over(Window.partitionBy(label).orderBy("u", id_col))
    )
    edge_test = edge.filter(F.col("r") <= F.col("take")).select(id_col, F.lit(True).alias("edge_test"))
    marked = hb.join(edge_test, id_col, "left")
    is_test = (F.col("b") < F.col("cb")) | F.coalesce(F.col("edge_test"), F.lit(False))
    return marked.select(id_col, F.when(is_test, "test").otherwise("train").alias("split"))


def stratified_folds(df: DataFrame, id_col: str, label: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Fold numbers 0..folds-1 that spread every class evenly, to within one row.

    Rows are put in one order of class and hash; consecutive rows of a class
    take turns.  The order comes from a range-partitioned sort.
    """
    ranked = global_rank(df, [label, unit_hash(seed + 1, F.col(id_col)), id_col], "_turn")
    return ranked.withColumn("fold", (F.col("_turn") % folds).cast("int")).drop("_turn")


def kfold_assign(df: DataFrame, id_col: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Fold numbers 0..folds-1 from a hash of seed and id.

    For targets without classes; :func:`stratified_folds` balances classes.
    """
    return df.withColumn("fold", F.floor(unit_hash(seed + 1, F.col(id_col)) * folds).cast("int"))
