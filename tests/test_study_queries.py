import pytest

from ledgerlens.plans import matches as MT
from ledgerlens.plans import patients as PT
from ledgerlens.plans import payments as P
from ledgerlens.plans import ratings as RA
from ledgerlens.plans import rentals as RE
from ledgerlens.plans import polls as SV
from tests.frames import assert_matches_sql

CASES = [
    (RE, "describe_numeric"), (RE, "box_stats"), (RE, "pearson_matrix"), (RE, "histogram"), (RE, "normal_fit"),
    (RE, "gaussian_score"), (RE, "rental_features"), (RE, "random_split"), (RE, "standard_scale"),
    (RE, "minmax_scale"), (RE, "robust_scale"), (RE, "regression_metrics"), (RE, "season_weekday_rentals"),
    (PT, "crosstab"), (PT, "spearman_matrix"), (PT, "cramers_v"), (PT, "describe_categorical"),
    (PT, "value_counts"), (PT, "one_hot"), (PT, "multi_hot"), (PT, "label_encode"), (PT, "patient_features"),
    (PT, "binary_metrics"),
    (SV, "poll_pooled_share"), (SV, "drop_missing"), (SV, "group_summary"), (SV, "select_cohort"),
    (RA, "kde"), (RA, "interaction_overview"), (RA, "item_stats"), (RA, "top_items"), (RA, "user_activity"),
    (RA, "trust_degrees"), (RA, "clean_trust_edges"), (RA, "dedup_ratings"), (RA, "duplicate_ratings"),
    (RA, "trusted_rating"), (RA, "rating_features"),
    (MT, "outcome_rates"), (MT, "round_robin_pairs"), (MT, "matchup_features"), (MT, "resolve_outcome"),
    (MT, "team_standings"), (MT, "group_stage_from_history"), (MT, "confusion_matrix"),
    (MT, "classification_report"),
    (P, "total_moments"), (P, "interval_coverage"),
]
IDS = [name for _, name in CASES]


@pytest.mark.parametrize("mod,name", CASES, ids=IDS)
def test_query_matches_sql(spark, sf001, mod, name):
    assert_matches_sql(getattr(mod, name)(spark, sf001), getattr(mod, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("mod,name", CASES, ids=IDS)
def test_query_on_odd_rows(spark, odd, mod, name):
    assert_matches_sql(getattr(mod, name)(spark, odd), getattr(mod, name.upper() + "_SQL"), odd)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_weekly_trial_effects(spark, request, table):
    base = request.getfixturevalue(table)
    found = SV.trial_effects_by_week(spark, base).cache()
    assert_matches_sql(found.drop("p_value", "evidence"), SV.TRIAL_EFFECTS_BY_WEEK_SQL, base)
    for r in found.collect():
        grade = None if r.p_value is None else "strong" if r.p_value < 0.05 else "moderate" if r.p_value < 0.1 else "none"
        assert r.evidence == grade and (r.p_value is None) == (r.df is None)


def test_week_without_a_test_keeps_its_row(spark, tmp_path):
    # made-up subjects: week 0 has one per arm, week 1 has no variance, week 2 has one arm only
    rows = [(0, "Drug", 1.0), (0, "Placebo", 2.0)] + [(1, t, 3.0) for t in ("Drug", "Drug", "Placebo", "Placebo")] + [(2, "Drug", 4.0), (2, "drug", 5.0)]
    subjects = spark.createDataFrame(rows, "week int, trx string, wbc double").selectExpr(
        "*", "double('NaN') AS rbc", "1 AS num_effects", "CASE WHEN week = 0 THEN 'Yes' ELSE 'yes' END AS adverse_effects"
    )
    subjects.write.parquet(str(tmp_path / "trial_subjects.parquet"))
    got = {(r.week, r.metric): r for r in SV.trial_effects_by_week(spark, str(tmp_path)).collect()}
    assert set(got) == {(w, m) for w in range(3) for m in ("wbc", "num_effects")} | {(0, "adverse_effects")}
    assert all((r.t, r.df, r.p_value, r.evidence) == (None,) * 4 for r in got.values())
    assert (got[2, "wbc"].n_a, got[2, "wbc"].n_b, got[2, "wbc"].mean_a, got[2, "wbc"].mean_b) == (1, 0, 4.0, None)
