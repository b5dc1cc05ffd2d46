"""Laws of the model studies, whose exact values depend on the fitted models."""

import math

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.features import label_list
from ledgerlens.plans import studies as S
from ledgerlens.plans.patients import patients_table


def test_impute_drug_lists_keeps_known_lists(spark, sf001):
    out = {r["id"]: r["drugs"] for r in S.impute_drug_lists(spark, sf001).collect()}
    p = patients_table(spark, sf001).select("id", label_list(F.col("chemotherapy_drugs")).alias("l")).collect()
    vocab = {x for r in p if r["l"] for x in r["l"]}
    assert len(out) == len(p)
    for r in p:
        if r["l"]:
            assert out[r["id"]] == sorted(set(r["l"]))
        else:
            assert out[r["id"]] == ["No_chemo"] or set(out[r["id"]]) <= vocab


def test_match_outcome_model_probabilities(spark, sf001):
    rows = S.match_outcome_model(spark, sf001).collect()
    assert rows
    for r in rows:
        probs = [r["p_home"], r["p_draw"], r["p_away"]]
        assert math.isclose(sum(probs), 1.0, rel_tol=1e-9)
        assert r["predicted"] == 1 + probs.index(max(probs))


def test_match_outcome_forecast_laws(spark, sf001):
    rows = S.match_outcome_forecast(spark, sf001).collect()
    assert len(rows) == 32
    groups = {}
    for r in rows:
        groups.setdefault(r["group_name"], []).append(r)
    for g in groups.values():
        assert sum(r["wins"] for r in g) == sum(r["losses"] for r in g)
        assert sum(r["wins"] + r["draws"] + r["losses"] for r in g) == 12
        assert sum(1 for r in g if r["qualified"]) == 2


def test_rental_comparison_ranks_follow_r2(spark, sf001):
    rows = S.rental_regression_comparison(spark, sf001).collect()
    assert {r["model"] for r in rows} == set(S.RENTAL_MODELS)
    by_set = {}
    for r in rows:
        by_set.setdefault(r["feature_set"], []).append(r)
    assert "all" in by_set
    for rs in by_set.values():
        ordered = sorted(rs, key=lambda r: -r["r2"])
        assert ordered[0]["rank"] == 1
        for a, b in zip(ordered, ordered[1:]):
            assert b["rank"] == a["rank"] + (0 if a["r2"] == b["r2"] else 1)


def test_survival_comparison_marks_one_best(spark, sf001):
    rows = S.survival_classifier_comparison(spark, sf001).collect()
    assert len(rows) == 16
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["accuracy"] == max(r["accuracy"] for r in rows)
    assert all(0 <= r["cv_accuracy"] <= 1 for r in rows)


def test_cross_validation_covers_five_folds(spark, sf001):
    rows = S.cross_validate_classifiers(spark, sf001).collect()
    assert sorted({(r["model"], r["fold"]) for r in rows}) == sorted(
        (m, k) for m in S.SURVIVAL_MODELS for k in range(5)
    )


def test_rating_search_predicts_every_pair(spark, sf001):
    out = S.rating_model_search(spark, sf001)
    pairs = spark.read.parquet(f"{sf001}/rating_pairs.parquet")
    assert out.count() == pairs.count()
    assert out.filter(F.col("prediction").isNull()).count() == 0
    assert out.select("id").distinct().count() == pairs.count()


@pytest.mark.parametrize("model,features", [("ridge", "all"), ("random_forest", "voted")])
def test_forecast_covers_every_unlabelled_day(spark, odd, model, features):
    rentals = spark.read.parquet(f"{odd}/rentals.parquet")
    got = {r.id: r.prediction for r in S.forecast_rentals(rentals, model, features).collect()}
    assert set(got) == {r.id for r in rentals.filter("total_users IS NULL").collect()}
    assert all(p is not None and math.isfinite(p) for p in got.values())


def test_risk_scores_do_not_see_their_patient(spark, sf001, tmp_path):
    before = {r.id: r for r in S.survival_risk_scores(spark, sf001).collect()}
    patients = patients_table(spark, sf001)
    assert set(before) == {r.id for r in patients.select("id").collect()}
    assert all(0 <= r.p_deceased <= 1 and r.predicted == (r.p_deceased >= 0.5) for r in before.values())
    changed = min(before)
    flipped = patients.withColumn("label", F.when(F.col("id") == changed, 1 - F.col("label")).otherwise(F.col("label")).cast("int"))
    flipped.write.parquet(str(tmp_path / "patients.parquet"))
    after = {r.id: r.p_deceased for r in S.survival_risk_scores(spark, str(tmp_path)).collect()}
    assert after[changed] == pytest.approx(before[changed].p_deceased, abs=1e-6)
    assert any(abs(after[i] - before[i].p_deceased) > 1e-6 for i in after)


def test_drug_lists_are_predicted_once(spark, sf001, monkeypatch):
    predicted = spark.sparkContext.accumulator(0)

    def lists(patients, *_):
        @F.udf("array<string>")
        def one(patient):
            predicted.add(1)
            return ["A" if hash(patient) % 2 else "B"]

        return patients.select("id", one("id").alias("drugs"))

    monkeypatch.setattr(S, "impute_multilabel", lists)
    patients = patients_table(spark, sf001)
    S.patient_design(patients, patients.select("id"))
    assert predicted.value == patients.count()
