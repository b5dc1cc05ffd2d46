"""Model studies at scale: feature preparation, hold-outs, comparisons and forecasts.

Every learned transform (imputation means, scalers, vocabularies, selectors,
drug-list forests) is fitted on training rows only.  Independent fits run in
a thread pool against the same session, so Spark schedules them side by side
(as ``CrossValidator(parallelism=...)`` does).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as E
from ledgerlens.operators import features as FE
from ledgerlens.operators import models as MD
from ledgerlens.operators import ratings as RT
from ledgerlens.operators import selection as SE
from ledgerlens.operators import standings as ST
from ledgerlens.operators.forests import forest_predictions
from ledgerlens.operators.imputation import impute_multilabel
from ledgerlens.operators.neighbours import knn_candidates
from ledgerlens.operators.profiling import missing_as_null
from ledgerlens.operators.recommend import fit_rating_factors, predicted_ratings, recommend_items
from ledgerlens.plans.matches import draw_table, matches_table
from ledgerlens.plans.patients import patients_table
from ledgerlens.plans.rentals import labelled, rentals_table
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.sinks import write_table
from ledgerlens.sources.tables import read_table

PARALLEL_FITS = 8


def _parallel(fn, items):
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        return list(pool.map(fn, items))


def _stratified_folds(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(id, fold) as a table of known size, so that joining it leaves the partitioning of the larger side."""
    return write_table(spark, FE.stratified_folds(df.select("id", "label"), "id", "label", 5, 42).select("id", "fold"), "folds")


def _impute_means(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULL (and NaN) with training means."""
    means = missing_as_null(train.select(cols), cols).agg(*[F.avg(c).alias(c) for c in cols]).first()
    d = missing_as_null(df, cols)
    return d.withColumns({c: F.coalesce(F.col(c), F.lit(means[c] if means[c] is not None else 0.0)) for c in cols})


def _linear_predict(df: DataFrame, coefs: list[tuple[str, float]], out: str = "prediction") -> DataFrame:
    c = dict(coefs)
    expr = F.lit(c.pop("intercept"))
    for f, b in c.items():
        expr = expr + F.lit(b) * F.col(f)
    return df.withColumn(out, expr)


# ---------------------------------------------------------------------------
# Rental regression comparison

RENTAL_WEATHER = [
    "temperature", "feels_like_temp", "humidity", "wind_speed", "temp_sq", "feels_diff", "temp_humidity",
    "wind_temp", "heat_index",
]
RENTAL_MODEL_FEATURES = [
    "season_id", "year", "is_holiday", "is_workingday", "weather_condition", *RENTAL_WEATHER, "holiday_weekend",
    "month_sin", "month_cos", "day_sin", "day_cos", "weekday_sin", "weekday_cos", "day_of_year_sin",
    "day_of_year_cos", "week_sin", "week_cos",
]


def rental_design(rentals: DataFrame) -> DataFrame:
    """Rental days with raw and derived features (cyclic sources dropped)."""
    derived = FE.rental_features(rentals).drop("date", "month", "day", "day_of_year", "iso_week")
    raw = rentals.select(
        "id", "season_id", "year", "is_holiday", "is_workingday", "weather_condition", "temperature",
        "feels_like_temp", "humidity", "wind_speed", F.col("total_users").cast("double").alias("label"),
    )
    d = raw.join(derived, "id")
    return d.withColumns({c: F.col(c).cast("double") for c in RENTAL_MODEL_FEATURES})


def _prepare_rentals(days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and other days by column ``split``, every transform fitted on the training days."""
    d = _impute_means(days.filter(F.col("split") == "train"), days, RENTAL_MODEL_FEATURES)
    for scale, cols in ((FE.standard_scale, RENTAL_WEATHER), (FE.minmax_scale, ["humidity"]), (FE.robust_scale, ["wind_speed"])):
        d = scale(d.filter(F.col("split") == "train"), d, cols)
    return d.filter(F.col("split") == "train").checkpoint(eager=True), d.filter(F.col("split") == "test").checkpoint(eager=True)


def _names(selected: DataFrame) -> list[str]:
    return sorted(r["feature"] for r in selected.collect())


def _rental_feature_sets(train: DataFrame) -> dict[str, list[str]]:
    feats = RENTAL_MODEL_FEATURES
    corr = SE.select_by_correlation(train, feats, "label")
    freg = SE.select_by_f_regression(train, feats, "label")
    mi = SE.select_by_mutual_info(train, feats, "label", k=10)
    vote = SE.select_by_vote([corr, freg, mi])
    sets = {
        "all": list(feats),
        "correlation": _names(corr),
        "f_regression": _names(freg),
        "mutual_info": _names(mi),
        "voted": _names(vote),
    }
    return sets


RENTAL_MODELS = [
    "linear_regression", "ridge", "lasso", "random_forest", "boosting", "boosting_columns", "kernel_rbf",
]


def _fit_score_rental(train: DataFrame, test: DataFrame, model: str, cols: list[str]) -> DataFrame:
    if not cols:  # nothing was selected: every model is its intercept
        return test.withColumn("prediction", F.lit(train.agg(F.avg("label")).first()[0]))
    if model in ("linear_regression", "ridge", "lasso"):
        if model == "lasso":
            coefs = MD.lasso(train, cols, "label", alpha=0.1)
        else:
            coefs = MD.least_squares(train, cols, "label", ridge=0.1 if model == "ridge" else 0.0)
        return _linear_predict(test, coefs)
    tr = MD.assemble(train, cols)
    te = MD.assemble(test, cols)
    if model == "kernel_rbf":
        return MD.fit_kernel_regression(tr, "label", len(cols), C=1.0, kernel="rbf")(te)
    est = {
        "random_forest": RandomForestRegressor(labelCol="label", numTrees=100, maxDepth=10, seed=42),
        "boosting": GBTRegressor(labelCol="label", maxIter=200, maxDepth=5, stepSize=0.05, subsamplingRate=0.8, seed=42),
        "boosting_columns": GBTRegressor(
            labelCol="label", maxIter=300, maxDepth=6, stepSize=0.05, subsamplingRate=0.7,
            featureSubsetStrategy="0.8", seed=42,
        ),
    }[model]
    return est.fit(tr).transform(te)


def rental_regression_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Seven regressors on five feature sets, scored on the hold-out and ranked by R2 per set."""
    checkpoint_root(spark)
    days = rental_design(labelled(rentals_table(spark, base)))
    train, test = _prepare_rentals(days.join(FE.random_split(days, "id", 0.2, 42), "id"))
    sets = _rental_feature_sets(train)
    tasks = [(m, s) for s in sets for m in RENTAL_MODELS]

    def run(task):
        model, fs = task
        scored = _fit_score_rental(train, test, model, sets[fs])
        row = E.regression_metrics(scored).first()
        return (model, fs, row["mse"], row["rmse"], row["r2"], row["mae"], row["mape"])

    rows = _parallel(run, tasks)
    res = spark.createDataFrame(rows, "model string, feature_set string, mse double, rmse double, r2 double, mae double, mape double")
    ranked = res.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("feature_set").orderBy(F.desc("r2"))).cast("int")
    )
    return write_table(spark, ranked, "rental_regression_comparison")


def forecast_rentals(rentals: DataFrame, model: str, feature_set: str) -> DataFrame:
    """Fit one model on all labelled days, scalers and feature selection included, and predict the others."""
    days = rental_design(rentals).withColumn("split", F.when(F.col("label").isNull(), "test").otherwise("train"))
    train, asked = _prepare_rentals(days)
    scored = _fit_score_rental(train, asked, model, _rental_feature_sets(train)[feature_set])
    return scored.select("id", F.lit(model).alias("model"), F.lit(feature_set).alias("feature_set"), "prediction")


def rental_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Rentals of every unlabelled day by the model and feature set with the lowest hold-out error."""
    best = rental_regression_comparison(spark, base).orderBy("mse", "model", "feature_set").first()
    forecast = forecast_rentals(rentals_table(spark, base), best["model"], best["feature_set"])
    return write_table(spark, forecast, "rental_forecast")


# ---------------------------------------------------------------------------
# Survival classifiers

PATIENT_NUMERIC = ["weight", "tumor_size", "radiation_sessions", "age_at_diagnosis", "bmi"]
PATIENT_TEXT = [
    "urban_rural", "occupation", "insurance_type", "family_history", "cancer_type", "stage_at_diagnosis",
    "immunotherapy", "targeted_therapy", "recurrence_status", "smoking_history", "alcohol_use",
    "symptoms_filled", "surgery_timing",
]
IMPUTE_CATEGORICAL = ["cancer_type", "stage_at_diagnosis", "immunotherapy", "targeted_therapy"]


def patient_base(patients: DataFrame) -> DataFrame:
    feats = FE.patient_features(patients).select(
        "id", "age_at_diagnosis", "bmi", "surgery_timing", "symptoms_filled"
    )
    return patients.select(
        "id", "label", "weight", "tumor_size", "radiation_sessions", "chemotherapy_drugs",
        *[c for c in PATIENT_TEXT if c in patients.columns],
    ).join(feats.hint("merge"), "id")


def patient_design(patients: DataFrame, train_ids: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric, encoded and multi-hot features, every transform fitted on ``train_ids`` rows."""
    base = patient_base(patients)
    drugs = impute_multilabel(
        patients, train_ids, "id", "chemotherapy_drugs", IMPUTE_CATEGORICAL, ["radiation_sessions"]
    )
    # Stored once, as every learned transform reads it: else each would predict the drug lists again.
    # Merge joins keep patients out of the driver's memory.
    d = write_table(patients.sparkSession, base.join(drugs.hint("merge"), "id"), "patients_with_drugs")
    train = write_table(patients.sparkSession, d.join(train_ids.hint("merge"), "id"), "training_patients")
    d, train = (_impute_means(train, part, PATIENT_NUMERIC) for part in (d, train))
    d = FE.standard_scale(train, d, PATIENT_NUMERIC)
    roles = {r["column"]: r["role"] for r in FE.column_roles(train.select(*PATIENT_TEXT)).collect()}
    binary = [c for c in PATIENT_TEXT if roles.get(c) == "binary"]
    categorical = [c for c in PATIENT_TEXT if roles.get(c) == "categorical"]
    for c in binary:
        d = FE.label_encode(train, d, c, f"{c}_code")
    d = FE.one_hot_wide(train, d, categorical)
    vocab = sorted({x for r in train.select(F.explode("drugs").alias("x")).distinct().collect() for x in [r["x"]]})
    d = d.withColumns({f"drug_{v}": F.array_contains("drugs", v).cast("int") for v in vocab})
    feature_cols = (
        PATIENT_NUMERIC
        + [f"{c}_code" for c in binary]
        + [c for c in d.columns if any(c.startswith(f"{k}_") for k in categorical)]
        + [f"drug_{v}" for v in vocab]
    )
    d = d.select("id", F.col("label").cast("double").alias("label"),
                 *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feature_cols])
    return write_table(patients.sparkSession, d, "patient_features"), feature_cols


SURVIVAL_MODELS = ["logistic_regression", "svm_rbf", "decision_tree", "random_forest"]


def _fit_score_classifier(train: DataFrame, test: DataFrame, model: str, cols: list[str]) -> DataFrame:
    tr, te = MD.assemble(train, cols), MD.assemble(test, cols)
    if model == "svm_rbf":
        return MD.fit_rbf_classifier(tr, "label", len(cols))(te)
    if model == "logistic_regression":
        est = MD.classifiers("label", n=tr.count())["logistic_regression"]
    elif model == "decision_tree":
        est = DecisionTreeClassifier(labelCol="label", maxDepth=30, seed=42)
    else:
        est = RandomForestClassifier(labelCol="label", numTrees=100, seed=42)
    return est.fit(tr).transform(te)


def _accuracy(scored: DataFrame) -> float:
    return scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]


def _survival_sets(train: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    return {
        "all": cols,
        "anova": _names(SE.select_by_anova(train, cols, "label", k=15)),
        "mutual_info": _names(SE.select_by_mutual_info(train, cols, "label", k=15)),
        "forest": _names(SE.select_by_forest(train, cols, "label", k=15)),
    }


def survival_classifier_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Four classifiers on four feature sets: hold-out metrics and 5-fold accuracy on training rows."""
    checkpoint_root(spark)
    patients = patients_table(spark, base)
    split = FE.stratified_split(patients, "id", "label", 0.2, 42).checkpoint(eager=True)
    train_ids = split.filter(F.col("split") == "train").select("id")
    d, cols = patient_design(patients, train_ids)
    d = d.join(split, "id")
    train = d.filter(F.col("split") == "train")
    train = train.join(_stratified_folds(spark, train), "id").checkpoint(eager=True)
    test = d.filter(F.col("split") == "test").checkpoint(eager=True)
    sets = _survival_sets(train, cols)
    tasks = [(m, s) for s in sets for m in SURVIVAL_MODELS]

    def run(task):
        model, fs = task
        m = E.binary_metrics(_fit_score_classifier(train, test, model, sets[fs])).first()
        folds = [
            _accuracy(_fit_score_classifier(
                train.filter(F.col("fold") != k), train.filter(F.col("fold") == k), model, sets[fs]))
            for k in range(5)
        ]
        return (model, fs, m["accuracy"], m["precision"], m["recall"], m["f1"], sum(folds) / len(folds))

    rows = _parallel(run, tasks)
    best = max(range(len(rows)), key=lambda i: rows[i][2])
    out = [r + (i == best,) for i, r in enumerate(rows)]
    res = spark.createDataFrame(
        out, "model string, feature_set string, accuracy double, precision double, recall double, f1 double, "
        "cv_accuracy double, best boolean",
    )
    return write_table(spark, res, "survival_classifier_comparison")


def cross_validate_classifiers(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the four classifiers on each of five folds, every transform fitted on the other four."""
    checkpoint_root(spark)
    patients = patients_table(spark, base)
    folds = _stratified_folds(spark, patients)

    def run_fold(k: int):
        train_ids = folds.filter(F.col("fold") != k).select("id")
        d, cols = patient_design(patients, train_ids)
        d = write_table(spark, d.join(folds.select("id", "fold").hint("merge"), "id"), "dealt_patients")
        tr, te = d.filter(F.col("fold") != k), d.filter(F.col("fold") == k)
        return [(m, k, _accuracy(_fit_score_classifier(tr, te, m, cols))) for m in SURVIVAL_MODELS]

    rows = [r for part in _parallel(run_fold, range(5)) for r in part]
    return spark.createDataFrame(rows, "model string, fold int, accuracy double")


def survival_risk_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's predicted risk of death, by a logistic model of the four fifths of patients without this one.

    Folds depend on the id alone, so a patient's own label has no part in the score.
    """
    checkpoint_root(spark)
    patients = patients_table(spark, base)
    folds = write_table(spark, FE.kfold_assign(patients.select("id"), "id", 5, 42), "folds")

    def score(k: int) -> DataFrame:
        d, cols = patient_design(patients, folds.filter(F.col("fold") != k).select("id"))
        d = write_table(spark, d.join(folds.hint("merge"), "id"), "dealt_patients")
        scored = _fit_score_classifier(d.filter(F.col("fold") != k), d.filter(F.col("fold") == k), "logistic_regression", cols)
        return scored.select("id", vector_to_array("probability")[1].alias("p_deceased")).checkpoint(eager=True)

    scores = reduce(DataFrame.unionByName, _parallel(score, range(5)))
    return write_table(spark, scores.withColumn("predicted", (F.col("p_deceased") >= 0.5).cast("int")), "survival_risk_scores")


def impute_drug_lists(spark: SparkSession, base: str) -> DataFrame:
    """Fill missing chemotherapy lists from per-drug forests trained on patients with a list."""
    checkpoint_root(spark)
    patients = patients_table(spark, base)
    return impute_multilabel(
        patients, patients.select("id"), "id", "chemotherapy_drugs", IMPUTE_CATEGORICAL, ["radiation_sessions"]
    )


# ---------------------------------------------------------------------------
# Match outcome network

DIF = ST.DIF_COLUMNS
HIDDEN = [128, 64, 32]


def _train_outcome_network(spark: SparkSession, train: DataFrame, epochs: int = 50):
    """Standardise on training rows and fit the 3-class network.

    Returns its predictor and the training loss per epoch, also written as a table.
    """
    scaler = FE.fit_standard(train, DIF)

    def scale(df: DataFrame) -> DataFrame:
        return df.withColumns({c: (F.col(c) - m) / s for c, (m, s) in scaler.items()})

    tr = MD.assemble(scale(train).withColumn("label", (F.col("status") - 1).cast("double")), DIF)
    model = MD.mlp_classifier([len(DIF), *HIDDEN, 3], "label", epochs=epochs).fit(tr)
    summary = model.summary() if callable(model.summary) else model.summary
    # the first value is the loss before any update
    losses = list(enumerate(summary.objectiveHistory[1:], start=1))
    history = spark.createDataFrame([(int(e), float(v)) for e, v in losses], "epoch int, loss double")
    history = write_table(spark, history, "match_outcome_loss")

    def predict(df: DataFrame) -> DataFrame:
        scored = model.transform(MD.assemble(scale(df), DIF))
        p = vector_to_array("probability")
        return scored.withColumns(
            {"p_home": p[0], "p_draw": p[1], "p_away": p[2], "predicted": (F.col("prediction") + 1).cast("int")}
        )

    return predict, history


def _non_cup(spark: SparkSession, base: str) -> DataFrame:
    return matches_table(spark, base).filter((F.col("wcm") == 0) & F.col("status").isNotNull())


def _split_matches(spark: SparkSession, base: str) -> DataFrame:
    m = _non_cup(spark, base)
    return m.join(FE.stratified_split(m, "match_id", "status", 0.3, 42), "match_id")


def match_outcome_loss(spark: SparkSession, base: str) -> DataFrame:
    """Mean cross-entropy of the match outcome network after each training epoch."""
    checkpoint_root(spark)
    return _train_outcome_network(spark, _split_matches(spark, base).filter(F.col("split") == "train"))[1]


def match_outcome_model(spark: SparkSession, base: str) -> DataFrame:
    """Train on 70% of past non-cup matches (stratified) and score the held-out 30%."""
    checkpoint_root(spark)
    d = _split_matches(spark, base)
    predict, _ = _train_outcome_network(spark, d.filter(F.col("split") == "train"))
    scored = predict(d.filter(F.col("split") == "test"))
    return scored.select("match_id", "p_home", "p_draw", "p_away", "predicted")


def match_outcome_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Group-stage standings from the network's most probable result per pairing (no history: draw)."""
    checkpoint_root(spark)
    predict, _ = _train_outcome_network(spark, _non_cup(spark, base))
    draw = draw_table(spark, base)
    feats = ST.matchup_features(ST.round_robin_pairs(draw), matches_table(spark, base))
    known = predict(feats.filter(F.col("source").isNotNull()))
    results = known.select("group_name", "home_team", "away_team", F.col("predicted").alias("status")).unionByName(
        feats.filter(F.col("source").isNull()).select("group_name", "home_team", "away_team", F.lit(2).alias("status"))
    )
    table = ST.group_standings(draw, results)
    return write_table(spark, table, "match_outcome_forecast")


# ---------------------------------------------------------------------------
# Rating model search

RATING_FEATURES = ["user_mean", "user_count", "item_mean", "item_count", "trusted_mean"]
KNN_GRID = [(k, w, m) for k in (3, 5, 7, 10) for w in ("uniform", "distance") for m in ("euclidean", "manhattan")]
FOREST_GRID = [(t, d) for t in (50, 100) for d in (None, 10, 20)]
BOOST_GRID = [(t, r, d) for t in (50, 100) for r in (0.01, 0.1) for d in (3, 5)]
KERNEL_GRID = [(c, k) for c in (0.1, 1.0, 10.0) for k in ("linear", "rbf")]
RIDGE_GRID = [0.1, 1.0, 10.0]


def _rating_split(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training and held-out ratings (id, user_id, item_id, label), and the trust edges."""
    checkpoint_root(spark)
    ratings = RT.dedup_ratings(read_table(spark, base, "ratings")).withColumn("id", F.concat_ws(":", "user_id", "item_id"))
    ratings = ratings.join(FE.random_split(ratings.select("id"), "id", 0.2, 42), "id").checkpoint(eager=True)
    train, held_out = (ratings.filter(F.col("split") == part).drop("split") for part in ("train", "test"))
    return train, held_out, RT.clean_trust_edges(read_table(spark, base, "trust_edges"))


def _rating_examples(examples: DataFrame, known: DataFrame, edges: DataFrame) -> DataFrame:
    """``examples`` with features from the ``known`` ratings other than the example's own."""
    features = RT.rating_features(examples, known, edges, leave_out=True)
    return examples.join(features, "id").checkpoint(eager=True)


def _scale_ratings(train: DataFrame, df: DataFrame) -> DataFrame:
    gmean = train.agg(F.avg("label")).first()[0]
    d = df.withColumns({c: F.coalesce(F.col(c), F.lit(gmean)) for c in ("user_mean", "item_mean", "trusted_mean")})
    t = train.withColumns({c: F.coalesce(F.col(c), F.lit(gmean)) for c in ("user_mean", "item_mean", "trusted_mean")})
    d = FE.minmax_scale(t, d, ["user_mean", "item_mean", "trusted_mean"])
    d = FE.standard_scale(t, d, ["user_count", "item_count"])
    return d.withColumns({c: F.col(c).cast("double") for c in RATING_FEATURES})


def _knn_scores(train: DataFrame, test: DataFrame, metric: str) -> DataFrame:
    nb = knn_candidates(
        test.select(F.col("id").alias("qid"), *RATING_FEATURES),
        train.select(F.col("id").alias("rid"), F.col("label").alias("y"), *RATING_FEATURES),
        RATING_FEATURES, k=10, metric=metric,
    )
    return nb.checkpoint(eager=True)


def _candidate_predict(name: str, params, train: DataFrame, test: DataFrame, knn_cache=None) -> DataFrame:
    if name == "knn":
        k, weights, metric = params
        nb = knn_cache[metric] if knn_cache else _knn_scores(train, test, metric)
        pred = MD.knn_predict(nb, k, weights)
        return test.join(pred.withColumnRenamed("qid", "id"), "id")
    if name == "ridge":
        return _linear_predict(test, MD.least_squares(train, RATING_FEATURES, "label", ridge=params))
    if name == "forest":
        scored = forest_predictions(train, test, RATING_FEATURES, "label", [params])
        return scored.withColumn("prediction", F.col("predictions")[0])
    tr, te = MD.assemble(train, RATING_FEATURES), MD.assemble(test, RATING_FEATURES)
    if name == "boosting":
        trees, rate, depth = params
        est = GBTRegressor(labelCol="label", maxIter=trees, stepSize=rate, maxDepth=depth, seed=42)
    else:
        c, kernel = params
        return MD.fit_kernel_regression(tr, "label", len(RATING_FEATURES), C=c, kernel=kernel)(te)
    return est.fit(tr).transform(te)


def _mse(scored: DataFrame) -> float:
    return scored.agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]


@dataclass
class RatingSearch:
    """Cross-validated error of every candidate, and the ratings and trust edges behind it."""

    errors: dict[tuple, float]
    train: DataFrame
    holdout: DataFrame
    edges: DataFrame

    def best(self, model: str | None = None) -> tuple:
        """The candidate with the lowest error, of one kind of model or of all."""
        return min((c for c in self.errors if model in (None, c[0])), key=self.errors.__getitem__)


RATING_CANDIDATES = (
    [("knn", p) for p in KNN_GRID] + [("forest", p) for p in FOREST_GRID] + [("boosting", p) for p in BOOST_GRID]
    + [("kernel", p) for p in KERNEL_GRID] + [("ridge", p) for p in RIDGE_GRID]
)


def _search_rating_models(spark: SparkSession, base: str, folds: int = 5, candidates: list[tuple] = RATING_CANDIDATES) -> RatingSearch:
    """Try the candidates on ``folds`` folds of the training ratings; a fifth of all ratings is held out.

    Features of a fold are taken from the other folds, so no label is ever among
    the features of its own example or of one that is fitted to predict it.
    """
    train, holdout, edges = _rating_split(spark, base)
    dealt = FE.kfold_assign(train, "id", folds, 42).checkpoint(eager=True)

    def fold(k: int):
        known = dealt.filter(F.col("fold") != k)
        tr, te = (_rating_examples(part, known, edges) for part in (known, dealt.filter(F.col("fold") == k)))
        return _scale_ratings(tr, tr).checkpoint(eager=True), _scale_ratings(tr, te).checkpoint(eager=True)

    parts = _parallel(fold, range(folds))

    def boosting(rate: float, depth: int, k: int) -> dict[tuple, float]:
        # boosting without row subsampling is deterministic and sequential, so the
        # 50-tree candidate is the first 50 trees of the 100-tree one: one fit
        # scores both through the held-out error after each tree
        tr, te = parts[k]
        trees = [t for t, r, d in settings["boosting"] if (r, d) == (rate, depth)]
        est = GBTRegressor(labelCol="label", maxIter=max(trees), stepSize=rate, maxDepth=depth, seed=42)
        curve = est.fit(MD.assemble(tr, RATING_FEATURES)).evaluateEachIteration(MD.assemble(te, RATING_FEATURES), "squared")
        return {("boosting", (t, rate, depth)): curve[t - 1] for t in trees}

    def neighbours(metric: str, k: int) -> dict[tuple, float]:
        """All settings of one metric from one search for the most neighbours."""
        tr, te = parts[k]
        cache = {metric: _knn_scores(tr, te, metric)}
        own = [p for p in settings["knn"] if p[2] == metric]
        return {("knn", p): _mse(_candidate_predict("knn", p, tr, te, cache)) for p in own}

    def forests(k: int) -> dict[tuple, float]:
        """All settings from the trees of one forest."""
        scored = forest_predictions(*parts[k], RATING_FEATURES, "label", settings["forest"])
        errors = [F.avg(F.pow(F.col("label") - F.col("predictions")[i], 2)) for i in range(len(settings["forest"]))]
        return {("forest", p): mse for p, mse in zip(settings["forest"], scored.agg(*errors).first())}

    def other(candidate: tuple, k: int) -> dict[tuple, float]:
        return {candidate: _mse(_candidate_predict(*candidate, *parts[k]))}

    # the longest fits first, so that none is left alone at the end
    settings = {name: [p for n, p in candidates if n == name] for name in ("boosting", "forest", "knn")}
    tasks = [(boosting, r, d) for r, d in sorted({(r, d) for _, r, d in settings["boosting"]}, key=lambda x: -x[1])]
    tasks += [(forests,)] if settings["forest"] else []
    tasks += [(neighbours, m) for m in sorted({m for *_, m in settings["knn"]})]
    tasks += [(other, c) for c in candidates if c[0] not in settings]
    found = _parallel(lambda task: task[0][0](*task[0][1:], task[1]), [(t, k) for t in tasks for k in range(folds)])
    errors = {c: sum(part[c] for part in found if c in part) / folds for c in candidates}
    return RatingSearch(errors, train, holdout, edges)


def _fitted_parts(known: DataFrame, asked: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scaled examples of the ``known`` ratings to fit on, and of the ``asked`` pairs to predict."""
    own = _rating_examples(known, known, edges)
    return _scale_ratings(own, own), _scale_ratings(own, _rating_examples(asked, known, edges))


def rating_model_search(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated search over 39 candidates; the winner, refitted on all examples, predicts every requested pair."""
    search = _search_rating_models(spark, base)
    name, params = search.best()
    rmse = _mse(_candidate_predict(name, params, *_fitted_parts(search.train, search.holdout, search.edges))) ** 0.5
    chosen = [(name, str(params), float(search.errors[name, params]), float(rmse))]
    write_table(
        spark,
        spark.createDataFrame(chosen, "model string, params string, cv_mse double, holdout_rmse double"),
        "rating_model_search_report",
    )

    every = search.train.unionByName(search.holdout)
    pairs = read_table(spark, base, "rating_pairs")
    asked = pairs.withColumn("label", F.lit(None).cast("double"))
    scored = _candidate_predict(name, params, *_fitted_parts(every, asked, search.edges))
    mean = every.agg(F.avg("label")).first()[0]
    out = pairs.select("id").join(scored.select("id", "prediction"), "id", "left").select(
        "id", F.coalesce(F.col("prediction"), F.lit(mean)).alias("prediction")
    )
    return write_table(spark, out, "rating_predictions")


def rating_holdout_report(spark: SparkSession, base: str) -> DataFrame:
    """The best setting of each kind of rating model, with its cross-validated and hold-out errors."""
    search = _search_rating_models(spark, base)
    full, hold = _fitted_parts(search.train, search.holdout, search.edges)
    winner = search.best()

    def report(model: str):
        _, params = candidate = search.best(model)
        m = E.regression_metrics(_candidate_predict(model, params, full, hold)).first()
        return (
            model, str(params), float(search.errors[candidate]), m["rmse"], m["mae"], m["mse"], m["r2"], candidate == winner,
        )

    rows = _parallel(report, sorted({name for name, _ in RATING_CANDIDATES}))
    out = spark.createDataFrame(
        rows,
        "model string, parameters string, cv_mse double, rmse double, mae double, mse double, r2 double, chosen boolean",
    )
    return write_table(spark, out, "rating_holdout_report")


def item_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Five items for every user that they have not rated and would probably rate highest.

    Errors on a held-out fifth of the ratings are written beside the recommendations.
    """
    train, holdout, _ = _rating_split(spark, base)
    errors = E.regression_metrics(predicted_ratings(fit_rating_factors(train), holdout))
    write_table(spark, errors.select("rmse", "mae", "mse", "r2"), "item_recommendations_report")
    every = train.unionByName(holdout)
    return write_table(spark, recommend_items(fit_rating_factors(every), every), "item_recommendations")
